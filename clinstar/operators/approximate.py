"""Approximate profiles for very large stars: distinct counts, heavy hitters and quantiles.

Each trades exactness for bounded memory per task while reading every row:
HyperLogLog++ for distinct counts (made exact where the estimate is small),
a frequent-items sketch for the most frequent labels, and
Greenwald-Khanna quantile sketches (``percentile_approx``) for start dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinstar.operators import reports
from clinstar.schema import SELECTABLE_ATTRIBUTES

# Attributes whose estimate is at most this many values are counted exactly.
EXACT_BELOW = 1000
HLL_RELATIVE_ERROR = 0.01


def approx_cardinality_profile(view: DataFrame, attrs: Sequence[str] = SELECTABLE_ATTRIBUTES) -> DataFrame:
    """Estimated distinct values per attribute (NULL one value), exact for small attributes.

    Pass one reads every row into one HLL sketch per attribute (16 numbers reach
    the driver).  Pass two counts exactly only the attributes whose estimate is
    small, so its distinct set is bounded by ``EXACT_BELOW`` per attribute.
    """
    stacked = reports.unpivot_attributes(view, attrs)
    estimates = stacked.groupBy("ordinal").agg(
        (F.approx_count_distinct("value", HLL_RELATIVE_ERROR) + F.max(F.col("value").isNull().cast("int"))).alias("est")
    )
    small = [r["ordinal"] for r in estimates.where(F.col("est") <= EXACT_BELOW).select("ordinal").collect()]
    exact = (
        stacked.where(F.col("ordinal").isin(small))
        .select("ordinal", "value")
        .distinct()
        .groupBy("ordinal")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    catalog = F.broadcast(reports.attribute_catalog(view.sparkSession, attrs))
    return (
        catalog.join(estimates, "ordinal", "left")
        .join(exact, "ordinal", "left")
        .select(
            "ordinal",
            "attribute",
            F.coalesce("exact", "est", F.lit(0)).cast("bigint").alias("distinct_values"),
        )
        .orderBy("ordinal")
    )


def approx_top_k(view: DataFrame, attr: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent labels: a sketch finds them, a second pass counts those few exactly.

    The sketch tracks ``tracked`` labels, so it can miss only labels that hold a small part of all rows.
    Where labels are about equally frequent it may name fewer than ``k``; then some of the others, drawn
    by their hash, are as good and fill the list.
    """
    rows = view.select(F.col(attr).alias("label"), F.xxhash64(attr).alias("hash")).where("label is not null")
    frequent = rows.agg(F.expr(f"approx_top_k(label, {k}, {tracked})").alias("top")).select(F.explode("top.item").alias("label"))
    others = rows.groupBy(F.pmod("hash", F.lit(16 * k)).alias("part")).agg(F.min("hash").alias("hash"))
    # At most 17 labels for each one asked for.
    named = F.broadcast(frequent.select(F.xxhash64("label").alias("hash")).union(others.select("hash")).distinct())
    counts = rows.join(named, "hash", "left_semi").groupBy("label").agg(F.count("*").alias("trials"))
    top = counts.orderBy(F.col("trials").desc(), "label").limit(k)
    place = F.row_number().over(Window.orderBy(F.col("trials").desc(), "label"))
    return top.select(place.alias("rank"), F.col("label").alias(attr), "trials").orderBy("rank")


QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_quantiles(df: DataFrame, col: str, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of a date column; each answer is a value from the data (rank error 1/accuracy)."""
    qs = list(quantiles)
    agg = df.where(F.col(col).isNotNull()).agg(F.percentile_approx(col, qs, accuracy).alias("_q"))
    return agg.select(
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "quantile"), "_q"
    ).select(F.col("quantile").cast("double"), F.element_at("_q", F.col("_i") + 1).alias(col)).orderBy("quantile")


def approx_cardinality_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from clinstar.plans.reports import trial_view

    return approx_cardinality_profile(trial_view(spark, source_dir, *SELECTABLE_ATTRIBUTES))


def approx_top_conditions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from clinstar.plans.reports import trial_view

    return approx_top_k(trial_view(spark, source_dir, "condition_name"), "condition_name", 10)


def approx_start_date_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from clinstar.plans.reports import staging

    return approx_quantiles(staging(spark, source_dir), "start_date")
