"""Report queries over the trial view: counts, breakdowns, trends and distinct counts.

Every breakdown is one scan with map-side partial aggregation, so a hot value
(one sponsor holding a large share of trials) collapses to one partial row per
task before the shuffle.  The calendar is a bounded, generated table and is
always broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinstar.schema import CALENDAR_START, SELECTABLE_ATTRIBUTES, SLICE_END_EXCLUSIVE, TRIAL_STAR

DIMENSION_ATTRIBUTES = frozenset(TRIAL_STAR.label_columns)
DATE_ATTRIBUTE = "start_date"


def attribute_value(attr: str) -> Column:
    """The text a trial shows for a selectable attribute (dates as yyyy-MM-dd, NULL kept)."""
    if attr == DATE_ATTRIBUTE:
        return F.date_format(F.col(attr), "yyyy-MM-dd")
    return F.col(attr).cast("string")


def slice_dates(
    view: DataFrame,
    calendar: DataFrame,
    start: str | None = CALENDAR_START,
    end: str | None = SLICE_END_EXCLUSIVE,
    date_col: str = "start_date",
) -> DataFrame:
    """Keep trials whose date key is in the calendar and whose date is in ``[start, end)``.

    Adds the calendar's ``year``, ``month`` and ``month_name``.  The date range is
    a plain comparison on the column, so it reaches the scan as a pushed filter.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (F.col(date_col) < F.to_date(F.lit(end)))
    cal = F.broadcast(calendar.select("date_key", "year", "month", "month_name"))
    return view.where(cond).join(cal, "date_key", "inner")


def count_by(df: DataFrame, attr: str, measure: str = "trials") -> DataFrame:
    """Rows per value of ``attr`` (NULL its own group), most first, ties by value with NULL last."""
    return (
        df.groupBy(attr)
        .agg(F.count(F.lit(1)).alias(measure))
        .orderBy(F.col(measure).desc(), F.col(attr).asc_nulls_last())
    )


def count_rows(view: DataFrame, calendar: DataFrame) -> DataFrame:
    """All trials, trials in the default slice, undated trials and trials outside the calendar."""
    d = F.col("start_date")
    in_range = (d >= F.to_date(F.lit(CALENDAR_START))) & (d < F.to_date(F.lit(SLICE_END_EXCLUSIVE)))
    cal = F.broadcast(calendar.select("date_key", F.lit(True).alias("_in_calendar")))
    joined = view.select("date_key", "start_date").join(cal, "date_key", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("all_trials"),
        F.count_if(in_range & F.col("_in_calendar").isNotNull()).alias("sliced_trials"),
        F.count_if(d.isNull()).alias("undated_trials"),
        F.count_if(d.isNotNull() & ~in_range).alias("outside_calendar"),
    )


def trials_by_year(sliced: DataFrame, attr: str = "phases") -> DataFrame:
    """Trials per calendar year and attribute value (the flagship trend)."""
    return (
        sliced.groupBy("year", attr)
        .agg(F.count(F.lit(1)).alias("trials"))
        .orderBy("year", F.col(attr).asc_nulls_last())
    )


def trials_by_month(sliced: DataFrame, attr: str = "phases") -> DataFrame:
    """Trials per year, month and attribute value; months ordered by number."""
    return (
        sliced.groupBy("year", "month", "month_name", attr)
        .agg(F.count(F.lit(1)).alias("trials"))
        .orderBy("year", "month", F.col(attr).asc_nulls_last())
        .select("year", "month", "month_name", attr, "trials")
    )


def unpivot_attributes(
    view: DataFrame, attrs: Sequence[str] = SELECTABLE_ATTRIBUTES, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per trial and selectable attribute: ``ordinal``, ``attribute``, ``value``.

    A single ``Expand`` over the scan; aggregations above it combine map-side.
    """
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("ordinal"), F.lit(a).alias("attribute"), attribute_value(a).alias("value"))
                for i, a in enumerate(attrs)
            ]
        )
    ).alias("_attr")
    return view.select(*keep, stacked).select(*keep, "_attr.ordinal", "_attr.attribute", "_attr.value")


def trials_by_attribute(sliced: DataFrame, attrs: Sequence[str] = SELECTABLE_ATTRIBUTES) -> DataFrame:
    """Trials per (attribute, value) for every selectable attribute at once."""
    return (
        unpivot_attributes(sliced, attrs)
        .groupBy("ordinal", "attribute", "value")
        .agg(F.count(F.lit(1)).alias("trials"))
        .orderBy("ordinal", F.col("trials").desc(), F.col("value").asc_nulls_last())
    )


def trials_by_year_and_attribute(sliced: DataFrame, attrs: Sequence[str] = SELECTABLE_ATTRIBUTES) -> DataFrame:
    """Trials per (year, attribute, value) for every selectable attribute at once."""
    return (
        unpivot_attributes(sliced, attrs, keep=["year"])
        .groupBy("year", "ordinal", "attribute", "value")
        .agg(F.count(F.lit(1)).alias("trials"))
        .orderBy("year", "ordinal", F.col("value").asc_nulls_last())
    )


def attribute_catalog(spark, attrs: Sequence[str] = SELECTABLE_ATTRIBUTES) -> DataFrame:
    """The selectable attributes with their ordinals (a fixed 16-row table)."""
    return spark.createDataFrame([(i, a) for i, a in enumerate(attrs)], "ordinal int, attribute string")


def cardinality_profile(view: DataFrame, attrs: Sequence[str] = SELECTABLE_ATTRIBUTES) -> DataFrame:
    """Exact distinct values per attribute, case-sensitive, NULL one value when present.

    Distinct (attribute, value) pairs first -- partial aggregation removes
    repeats before the shuffle -- then a count per attribute.  Every attribute
    gets a row, zero included.
    """
    distinct = unpivot_attributes(view, attrs).select("ordinal", "value").distinct()
    counts = distinct.groupBy("ordinal").agg(F.count(F.lit(1)).alias("distinct_values"))
    catalog = F.broadcast(attribute_catalog(view.sparkSession, attrs))
    return (
        catalog.join(counts, "ordinal", "left")
        .select("ordinal", "attribute", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))
        .orderBy("ordinal")
    )


def distinct_dates(view: DataFrame, date_col: str = "start_date") -> DataFrame:
    """Distinct dates (NULL one value when present), earliest and latest."""
    return view.agg(
        F.count_distinct(F.struct(date_col)).alias(f"distinct_{date_col}s"),
        F.min(date_col).alias("earliest"),
        F.max(date_col).alias("latest"),
    )


def title_rollup(view: DataFrame, short: str = "study_short_title", official: str = "study_official_title") -> DataFrame:
    """Trials per title pair, with a subtotal per short title and a grand total.

    Labels are never NULL, so ``grouping_id`` alone tells the levels apart.
    """
    rolled = view.rollup(short, official).agg(F.count(F.lit(1)).alias("trials"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "pair").when(F.col("_gid") == 1, "short").otherwise("total")
    return rolled.select(level.alias("level"), short, official, "trials").orderBy(
        F.col(short).asc_nulls_last(), F.col(official).asc_nulls_first()
    )


def count_table(view: DataFrame, attr: str, total: bool = False, measure: str = "trials") -> DataFrame:
    """Trials per value of a many-valued attribute, optionally with a total row."""
    counts = view.groupBy(attr).agg(F.count(F.lit(1)).alias(measure))
    if not total:
        return counts.orderBy(F.col(measure).desc(), F.col(attr).asc_nulls_last())
    rolled = view.rollup(attr).agg(F.count(F.lit(1)).alias(measure), F.grouping_id().alias("_gid"))
    return rolled.select(attr, (F.col("_gid") == 1).alias("is_total"), measure).orderBy(
        "is_total", F.col(measure).desc(), F.col(attr).asc_nulls_last()
    )


def top_k(view: DataFrame, attr: str, k: int = 10, measure: str = "trials") -> DataFrame:
    """The ``k`` values with most trials, ties by value; ranked from 1.

    The limit is the feature here (a top-k report); Spark plans it as a
    per-partition take followed by a final merge of at most k rows per task.
    """
    counts = view.groupBy(attr).agg(F.count(F.lit(1)).alias(measure))
    top = counts.orderBy(F.col(measure).desc(), F.col(attr).asc()).limit(k)
    w = Window.orderBy(F.col(measure).desc(), F.col(attr).asc())
    return top.select(F.row_number().over(w).alias("rank"), attr, measure).orderBy("rank")


def distinct_values(dim: DataFrame, col: str, measure: str = "members") -> DataFrame:
    """Distinct values of a dimension column with the number of members carrying each, sorted."""
    return dim.groupBy(col).agg(F.count(F.lit(1)).alias(measure)).orderBy(col)


def activity_periods(sliced: DataFrame, attr: str = "organization_full_name", longest_gap: int = 365) -> DataFrame:
    """Per value of ``attr`` the periods in which trials started, with no more than ``longest_gap`` days between two.

    Trials are counted per day first, so even the largest sponsor is no longer than the calendar.
    """
    days = sliced.groupBy(attr, "start_date").agg(F.count("*").alias("trials"))
    by_date = Window.partitionBy(attr).orderBy("start_date")
    gap = F.datediff("start_date", F.lag("start_date").over(by_date))
    starts = days.withColumn("begins", (gap.isNull() | (gap > longest_gap)).cast("int"))
    return (
        starts.withColumn("period", F.sum("begins").over(by_date).cast("int"))
        .groupBy(attr, "period")
        .agg(F.min("start_date").alias("first_start_date"), F.max("start_date").alias("last_start_date"), F.sum("trials").alias("trials"))
    )


def organization_profile(view: DataFrame) -> DataFrame:
    """Per sponsor: trials, distinct condition and intervention labels, start-date span.

    One scan; Catalyst expands the two distinct counts and de-duplicates
    (sponsor, label) pairs map-side, so a sponsor holding a large share of
    trials never sends all its rows to one task.
    """
    org = "organization_full_name"
    return (
        view.groupBy(org)
        .agg(
            F.count(F.lit(1)).alias("trials"),
            F.count_distinct("condition_name").alias("conditions"),
            F.count_distinct("intervention_name").alias("interventions"),
            F.min("start_date").alias("first_start_date"),
            F.max("start_date").alias("last_start_date"),
        )
        .orderBy(org)
    )


def condition_intervention_pairs(stg: DataFrame) -> DataFrame:
    """Trials per single condition and single intervention, with each one's own total.

    Lists are split at ``|`` and at a comma with a space; an entry repeated within a trial counts once.
    """

    def entries(c: str) -> Column:
        return F.array_distinct(F.filter(F.transform(F.split(c, r"\||, "), lambda x: F.trim(x)), lambda x: x != ""))

    lists = stg.select(entries("conditions").alias("c"), entries("interventions").alias("i"))
    conditions = lists.select(F.explode("c").alias("condition")).groupBy("condition").agg(F.count("*").alias("condition_trials"))
    interventions = lists.select(F.explode("i").alias("intervention")).groupBy("intervention").agg(
        F.count("*").alias("intervention_trials")
    )
    pairs = lists.select(F.explode("c").alias("condition"), "i").select("condition", F.explode("i").alias("intervention"))
    pairs = pairs.groupBy("condition", "intervention").agg(F.count("*").alias("trials"))
    return pairs.join(conditions, "condition").join(interventions, "intervention").select(
        "condition", "intervention", "trials", "condition_trials", "intervention_trials"
    )
