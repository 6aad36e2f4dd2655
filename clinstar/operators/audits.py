"""Data-quality audits of a star: key uniqueness, declared non-NULL columns, orphans, collisions.

The model declares these constraints but no load enforces them; each audit is
a Spark job that reports violations instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.functions import hash_key
from clinstar.schema import TRIAL_STAR, StarSpec


def audit_unique_keys(dims: dict[str, DataFrame], calendar: DataFrame, star: StarSpec = TRIAL_STAR) -> DataFrame:
    """(table_name, key_value, rows) for every key held by more than one row."""
    parts = [
        dims[d.name].groupBy(F.col(d.key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1").select(F.lit(d.name).alias("table_name"), "key_value", "rows")
        for d in star.dimensions
    ]
    parts.append(
        calendar.groupBy(F.date_format("date_value", "yyyy-MM-dd").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .select(F.lit(star.calendar_name).alias("table_name"), "key_value", "rows")
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "key_value")


def audit_not_null(
    fact: DataFrame, dims: dict[str, DataFrame], calendar: DataFrame, star: StarSpec = TRIAL_STAR
) -> DataFrame:
    """NULL counts of the columns the model declares non-nullable, zeros included (one scan per table)."""
    fact_cols = [star.fact_id, "date_key", *[d.key for d in star.dimensions]]
    rows = [fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in fact_cols]).select(
        F.explode(F.array(*[F.struct(F.lit(star.fact_name).alias("table_name"), F.lit(c).alias("column_name"),
                                     F.col(c).alias("null_rows")) for c in fact_cols])).alias("v")
    ).select("v.*")]
    for d in star.dimensions:
        if d.short_name == "organization":
            continue  # the model leaves the organization key nullable
        rows.append(
            dims[d.name].agg(F.count_if(F.col(d.key).isNull()).alias("null_rows")).select(
                F.lit(d.name).alias("table_name"), F.lit(d.key).alias("column_name"), "null_rows"
            )
        )
    rows.append(
        calendar.agg(F.count_if(F.col("date_key").isNull()).alias("null_rows")).select(
            F.lit(star.calendar_name).alias("table_name"), F.lit("date_key").alias("column_name"), "null_rows"
        )
    )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def audit_orphans(
    fact: DataFrame, dims: dict[str, DataFrame], calendar: DataFrame, star: StarSpec = TRIAL_STAR
) -> DataFrame:
    """Per relationship, fact rows whose non-NULL key has no dimension row, and rows whose key is NULL.

    Dimension keys are de-duplicated before the anti-join; the calendar side is a
    bounded generated table and is broadcast.
    """
    def one(name: str, fact_key: str, keys: DataFrame) -> DataFrame:
        hits = keys.select(F.col(keys.columns[0]).alias("_k")).distinct().withColumn("_hit", F.lit(True))
        joined = fact.select(F.col(fact_key).alias("_k")).join(hits, "_k", "left")
        return joined.agg(
            F.count_if(F.col("_k").isNotNull() & F.col("_hit").isNull()).alias("orphan_rows"),
            F.count_if(F.col("_k").isNull()).alias("null_rows"),
        ).select(F.lit(name).alias("relationship"), "orphan_rows", "null_rows")

    out = None
    for d in star.dimensions:
        row = one(d.short_name, d.key, dims[d.name].select(d.key))
        out = row if out is None else out.unionByName(row)
    cal = F.broadcast(calendar.select("date_key"))
    return out.unionByName(one("date", "date_key", cal))


def hash_key_collisions(stg: DataFrame, star: StarSpec = TRIAL_STAR) -> DataFrame:
    """(dimension, member_key, tuples, trials) for keys carried by two or more distinct tuples.

    Tuples are counted per key after a map-side distinct; the trial count is
    a plain partial aggregation, so a popular member never skews a task.
    """
    out = None
    for d in star.dimensions:
        src = list(d.source_columns)
        keyed = stg.select(hash_key(src).alias("member_key"), *src)
        per_tuple = keyed.groupBy("member_key", *src).agg(F.count(F.lit(1)).alias("n"))
        per_key = (
            per_tuple.groupBy("member_key")
            .agg(F.count(F.lit(1)).alias("tuples"), F.sum("n").cast("bigint").alias("trials"))
            .where("tuples > 1")
            .select(F.lit(d.short_name).alias("dimension"), "member_key", "tuples", "trials")
        )
        out = per_key if out is None else out.unionByName(per_key)
    return out.orderBy("dimension", "member_key")
