"""Star construction: hash-keyed entity dimensions, the calendar and the fact.

Keys are computed from each staged row's own values, never looked up, so the
fact keeps exactly one row per staged record even where two different tuples
share a key (the separator is not escaped).  The trial view attaches labels
from the same row for the same reason, which also spares the four dimension
joins a report would otherwise shuffle on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.functions import date_key, hash_key, label
from clinstar.operators import cleaning
from clinstar.schema import CALENDAR_END, CALENDAR_START, TRIAL_STAR, DimensionSpec, StarSpec


def add_hash_key(df: DataFrame, name: str, cols, escaped: bool = False) -> DataFrame:
    return df.withColumn(name, hash_key(list(cols), escaped=escaped))


def build_dimension(stg: DataFrame, spec: DimensionSpec, escaped: bool = False) -> DataFrame:
    """One row per distinct staged tuple (NULL equal to NULL): key, then labels.

    The key is hashed before labels are filled, so a missing value hashes as
    ``UNKNOWN`` while it displays as ``Unknown``.
    """
    src = list(spec.source_columns)
    distinct = stg.select(*src).distinct()
    return distinct.select(
        hash_key(src, escaped=escaped).alias(spec.key),
        *[label(s).alias(d) for s, d in spec.columns],
    )


def build_dimensions(stg: DataFrame, star: StarSpec = TRIAL_STAR) -> dict[str, DataFrame]:
    return {d.name: build_dimension(stg, d) for d in star.dimensions}


def date_spine(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (a generated, bounded table)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date_value")
    )


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The calendar: key, date, year, month, month name, quarter, ISO week, day, day name, weekend."""
    d = F.col("date_value")
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def fact_columns(star: StarSpec = TRIAL_STAR) -> list:
    """The fact's columns as expressions over a staged row."""
    return [
        F.col(star.source_id).alias(star.fact_id),
        date_key(star.date_column).alias("date_key"),
        F.col(star.date_column),
        *[hash_key(list(d.source_columns)).alias(d.key) for d in star.dimensions],
        *[F.col(a) for a in star.fact_attributes],
    ]


def build_fact(stg: DataFrame, star: StarSpec = TRIAL_STAR) -> DataFrame:
    """The fact: id, date key, date, one key per dimension and the fact's own attributes.

    A pure projection of staging: no join, one output row per staged row, and
    the fact's own attributes keep their NULLs.
    """
    return stg.select(*fact_columns(star))


def trial_view(stg: DataFrame, star: StarSpec = TRIAL_STAR, keep: Sequence[str] = ()) -> DataFrame:
    """Each staged trial with its fact attributes and its own dimension labels.

    Labels come from the trial's own tuple ('Unknown' for NULL), exactly as the
    dimension shows that tuple, so a key shared by two tuples never counts a
    trial twice.  Includes ``date_key`` for calendar joins, and the columns ``keep``.
    """
    return stg.select(
        *keep,
        F.col(star.source_id).alias(star.fact_id),
        date_key(star.date_column).alias("date_key"),
        F.col(star.date_column),
        *[F.col(a) for a in star.fact_attributes],
        *[label(s).alias(d) for dim in star.dimensions for s, d in dim.columns],
    )


def attribute_view(raw: DataFrame, attributes: Sequence[str], star: StarSpec = TRIAL_STAR) -> DataFrame:
    """``date_key``, the date and the named attributes of each staged trial, as in :func:`trial_view`.

    Reports name what they show, so only those columns of the raw export are staged.
    """
    sources = {d: s for dim in star.dimensions for s, d in dim.columns}
    date = star.date_column
    columns = dict.fromkeys([date, *[sources.get(a, a) for a in attributes]])
    shown = [label(sources[a]).alias(a) if a in sources else F.col(a) for a in attributes if a != date]
    return cleaning.stage_columns(raw, list(columns)).select(date_key(date).alias("date_key"), date, *shown)


def business_view(stg: DataFrame, calendar: DataFrame, star: StarSpec = TRIAL_STAR) -> DataFrame:
    """Trials under business names with calendar attributes; no hash or date keys.

    The calendar is a fixed, bounded table (one row per day of the report range),
    so it is broadcast and the fact is never shuffled.
    """
    cal = F.broadcast(calendar.select("date_key", "year", "month", "month_name"))
    view = trial_view(stg, star).join(cal, "date_key", "left")
    return view.select(
        star.fact_id,
        star.date_column,
        *star.fact_attributes,
        *[d for dim in star.dimensions for d in dim.label_columns],
        "year",
        "month",
        "month_name",
    )
