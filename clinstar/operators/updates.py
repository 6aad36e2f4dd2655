"""Weekly update batches: what they add, what they change, and the insert-only merge.

The merge semantics are those of an insert-only ``MERGE``: a dimension member
is inserted when its key is absent, a fact row when its trial id is absent
(a NULL id matches nothing, so it is always inserted), and nothing is ever
updated or deleted.  Applying pending batches one after another is expressed
declaratively: a row is inserted exactly when its key is absent from the
current table and its batch is the first pending batch, in apply order,
holding that key.  One job therefore applies any number of pending batches
with the same result as a loop over them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinstar.functions import hash_key, label, parse_id
from clinstar.operators import cleaning, star
from clinstar.operators.reports import unpivot_attributes
from clinstar.schema import (
    CODED_ATTRIBUTES,
    CONTENT_COLUMNS,
    FACT_COLUMNS,
    ID_COLUMN,
    TRIAL_STAR,
    UPDATE_META_COLUMNS,
    StarSpec,
)


def _value_text(c: str) -> Column:
    if c == "start_date":
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def new_trial_ids(staged_known: DataFrame, updates: DataFrame) -> DataFrame:
    """Converted update ids absent from the loaded staging, with where each first appears."""
    known = staged_known.where(F.col(ID_COLUMN).isNotNull()).select(F.col(ID_COLUMN).alias("trial_id")).distinct()
    upd = cleaning.clean_and_type(updates, keep=UPDATE_META_COLUMNS).withColumnRenamed(ID_COLUMN, "trial_id")
    fresh = upd.where(F.col("trial_id").isNotNull()).join(known, "trial_id", "left_anti")
    first = F.min(F.struct("batch_no", "exported_at"))
    return (
        fresh.groupBy("trial_id")
        .agg(
            first.alias("_first"),
            F.min("landed_at").alias("first_landed_at"),
            F.count_distinct(F.struct(*CONTENT_COLUMNS)).alias("versions"),
        )
        .select(
            "trial_id",
            F.col("_first.batch_no").alias("first_batch_no"),
            F.col("_first.exported_at").alias("first_exported_at"),
            "first_landed_at",
            "versions",
        )
        .orderBy("trial_id")
    )


def changed_values(staged_known: DataFrame, updates: DataFrame) -> DataFrame:
    """(trial_id, batch_no, column_name, old_value, new_value) where an update differs from the loaded row."""
    loaded = staged_known.where(F.col(ID_COLUMN).isNotNull()).select(
        F.col(ID_COLUMN).alias("trial_id"), *[F.col(c).alias(f"old_{c}") for c in CONTENT_COLUMNS]
    )
    upd = cleaning.clean_and_type(updates, keep=["batch_no"]).withColumnRenamed(ID_COLUMN, "trial_id")
    joined = upd.where(F.col("trial_id").isNotNull()).join(loaded, "trial_id")
    diffs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    (~F.col(c).eqNullSafe(F.col(f"old_{c}"))).alias("differs"),
                    _value_text(f"old_{c}").alias("old_value"),
                    _value_text(c).alias("new_value"),
                )
                for c in CONTENT_COLUMNS
            ]
        )
    ).alias("d")
    return (
        joined.select("trial_id", "batch_no", diffs)
        .where("d.differs")
        .select("trial_id", "batch_no", "d.column_name", "d.old_value", "d.new_value")
        .distinct()
        .orderBy("trial_id", "batch_no", "column_name", F.col("new_value").asc_nulls_first())
    )


def batch_summary(staged_known: DataFrame, updates: DataFrame) -> DataFrame:
    """Per batch: rows, repeats, unusable ids, known and new ids, and whether it landed late.

    ``late`` compares a batch with every batch exported after it: the summary
    holds one row per batch (a count bounded by the export calendar, not by the
    data), so a single ordered window over it is cheap.
    """
    raw_cols = [ID_COLUMN, *CONTENT_COLUMNS]
    known = staged_known.where(F.col(ID_COLUMN).isNotNull()).select(F.col(ID_COLUMN).alias("_id")).distinct()
    upd = updates.withColumn("_id", parse_id(ID_COLUMN))
    per_row = upd.groupBy("batch_no", "exported_at", "landed_at", *raw_cols, "_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    ids = (
        upd.where(F.col("_id").isNotNull())
        .select("batch_no", "_id")
        .distinct()
        .join(known.withColumn("_known", F.lit(True)), "_id", "left")
        .groupBy("batch_no")
        .agg(F.count_if(F.col("_known").isNotNull()).alias("known_ids"), F.count_if(F.col("_known").isNull()).alias("new_ids"))
    )
    base = per_row.groupBy("batch_no").agg(
        F.first("exported_at").alias("exported_at"),
        F.first("landed_at").alias("landed_at"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("_id").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("unusable_ids"),
    )
    by_time = base.withColumn("_t", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', exported_at)"))
    later = Window.orderBy(F.col("_t").desc()).rangeBetween(Window.unboundedPreceding, -1)
    return (
        by_time.join(ids, "batch_no", "left")
        .withColumn("_min_later_landing", F.min("landed_at").over(later))
        .select(
            "batch_no",
            "exported_at",
            "landed_at",
            "rows",
            (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
            "unusable_ids",
            F.coalesce("known_ids", F.lit(0)).alias("known_ids"),
            F.coalesce("new_ids", F.lit(0)).alias("new_ids"),
            F.coalesce(F.col("_min_later_landing") < F.col("landed_at"), F.lit(False)).alias("late"),
        )
        .orderBy("batch_no")
    )


def batch_drift(staged_known: DataFrame, staged_batches: DataFrame, attributes: Sequence[str] = CODED_ATTRIBUTES) -> DataFrame:
    """Per batch and coded attribute: rows, rows with a value never loaded before, and how far the mix has shifted.

    ``distance`` is half the summed difference between the values' shares in the batch and in the loaded
    rows.  Shares add up to one on both sides, so that is what the batch has in excess, and values that
    only the loaded rows have need no look.  It is worked out in whole numbers and divided once.  Without
    loaded rows it is NULL.
    """
    batch = [*UPDATE_META_COLUMNS, "attribute"]
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    before = unpivot_attributes(staged_known, attributes).groupBy(F.col("attribute").alias("_attribute"), F.col("value").alias("_value"))
    found = unpivot_attributes(staged_batches, attributes, keep=UPDATE_META_COLUMNS).groupBy(*batch, "value").agg(F.count("*").alias("n"))
    found = found.withColumn("rows", F.sum("n").over(Window.partitionBy(*batch)))
    same = (F.col("attribute") == F.col("_attribute")) & F.col("value").eqNullSafe(F.col("_value"))
    compared = found.join(before.agg(F.count("*").alias("loaded")), same, "left")
    compared = compared.withColumn("all_loaded", staged_known.agg(F.count("*")).scalar())
    excess = whole("n") * whole("all_loaded") - F.coalesce(whole("loaded"), F.lit(0)) * whole("rows")
    return compared.groupBy(*batch, "rows", "all_loaded").agg(
        F.sum(F.when(F.col("loaded").isNull(), F.col("n")).otherwise(0)).alias("unseen_rows"),
        F.sum(F.greatest(excess, F.lit(0))).cast("double").alias("excess"),
    ).select(*batch, "rows", "unseen_rows", F.try_divide("excess", (whole("rows") * whole("all_loaded")).cast("double")).alias("distance"))


def greatest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The greatest row of each key, compared column by column in order, NULL lowest."""
    others = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_row")).select(*keys, "_row.*")


def _first_pending(df: DataFrame, key: str, order: str) -> DataFrame:
    """Rows of ``df`` whose ``order`` is the smallest among rows sharing ``key``.

    The per-key minimum is a partial aggregation (a hot key collapses map-side)
    and the join back is an equi-join that AQE splits if one key is skewed.
    """
    firsts = df.groupBy(key).agg(F.min(order).alias("_first"))
    return df.join(firsts, key).where(F.col(order) == F.col("_first")).drop("_first")


def new_members(rows: DataFrame, dims: dict[str, DataFrame], star_spec: StarSpec = TRIAL_STAR) -> dict[str, DataFrame]:
    """Dimension rows whose key is absent so far; ``rows`` have their batch's place in ``_order``."""
    found = {}
    for d in star_spec.dimensions:
        src = list(d.source_columns)
        keyed = rows.select(*src, "_order").distinct().withColumn(d.key, hash_key(src))
        absent = keyed.join(dims[d.name].select(d.key).distinct(), d.key, "left_anti")
        first = _first_pending(absent, d.key, "_order")
        found[d.name] = first.select(
            d.key, *[label(s).alias(t) for s, t in d.columns], F.col("_order.batch_no").alias("load_batch")
        )
    return found


def new_trial_rows(rows: DataFrame, fact: DataFrame, trial_id: str = TRIAL_STAR.fact_id) -> DataFrame:
    """Rows without an id, and those of the first batch (by ``_order``) that has an id absent from the fact."""
    known = fact.select(trial_id).where(F.col(trial_id).isNotNull()).distinct()
    fresh = rows.where(F.col(trial_id).isNotNull()).join(known, trial_id, "left_anti")
    return rows.where(F.col(trial_id).isNull()).unionByName(_first_pending(fresh, trial_id, "_order"))


def pending_inserts(
    staged: DataFrame,
    dims: dict[str, DataFrame],
    fact: DataFrame,
    order_cols: Sequence[str],
    star_spec: StarSpec = TRIAL_STAR,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Rows an insert-only merge of the staged pending batches adds, tagged with ``batch_no``.

    ``staged``: pending batches staged per batch (``stage_batches``) with
    ``batch_no`` and the ``order_cols`` that fix the apply order.
    """
    rows = staged.withColumn("_order", F.struct(*order_cols, "batch_no"))
    built = rows.select(*star.fact_columns(star_spec), "_order")
    new_fact = new_trial_rows(built, fact, star_spec.fact_id).select(*FACT_COLUMNS, F.col("_order.batch_no").alias("load_batch"))
    return new_members(rows, dims, star_spec), new_fact
