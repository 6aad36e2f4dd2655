"""Versions of each trial over time: validity intervals, status changes and counts at past moments.

All steps work on rows grouped by trial and ordered by export time, so the versions take one shuffle
and one sort, and the order in which batches landed never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinstar.operators import cleaning
from clinstar.schema import CONTENT_COLUMNS, ID_COLUMN


def trial_versions(staged: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every trial: ``trial_id``, ``version`` from 1, ``valid_from``, ``valid_to``,
    ``is_current`` and the staged content.

    ``staged`` holds the first export, older than any update, so its versions have no ``valid_from``.
    Rows without a usable id are left out.  Of several rows of a trial with one export time the one with
    the largest ``batch_no`` counts, then the greatest content (column by column, NULL lowest).  A
    version that changes nothing is dropped.
    """
    first = staged.select(F.lit(None).cast("bigint").alias("batch_no"), F.lit(None).alias("exported_at"), *staged.columns)
    later = cleaning.clean_and_type(updates, keep=["batch_no", "exported_at"])
    rows = first.unionByName(later).where(F.col(ID_COLUMN).isNotNull())

    trial = Window.partitionBy(ID_COLUMN)
    by_time = trial.orderBy(F.col("exported_at").asc_nulls_first())
    best_first = trial.orderBy(
        F.col("exported_at").asc_nulls_first(),
        F.col("batch_no").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in CONTENT_COLUMNS],
    )
    content = F.struct(*CONTENT_COLUMNS)
    one_per_time = (
        rows.withColumns({"_place": F.row_number().over(best_first), "_before": F.lag("exported_at").over(best_first)})
        .where((F.col("_place") == 1) | ~F.col("exported_at").eqNullSafe(F.col("_before")))
    )
    changed = (
        one_per_time.withColumns({"_place": F.row_number().over(by_time), "_content": F.lag(content).over(by_time)})
        .where((F.col("_place") == 1) | ~content.eqNullSafe(F.col("_content")))
    )
    return changed.select(
        F.col(ID_COLUMN).alias("trial_id"),
        F.row_number().over(by_time).alias("version"),
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(by_time).alias("valid_to"),
        F.lead(F.lit(False), 1, True).over(by_time).alias("is_current"),
        *CONTENT_COLUMNS,
    )


def status_transitions(versions: DataFrame) -> DataFrame:
    """How often trials moved from one status to another, how many trials did, and when last."""
    by_version = Window.partitionBy("trial_id").orderBy("version")
    moves = versions.select(
        "trial_id",
        "version",
        "valid_from",
        F.lag("overall_status").over(by_version).alias("from_status"),
        F.col("overall_status").alias("to_status"),
    ).where((F.col("version") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    # One row per trial and kind of move, so that the distinct count is a plain count.
    per_trial = moves.groupBy("from_status", "to_status", "trial_id").agg(
        F.count("*").alias("n"), F.max("valid_from").alias("last")
    )
    return per_trial.groupBy("from_status", "to_status").agg(
        F.sum("n").alias("transitions"), F.count("*").alias("trials"), F.max("last").alias("last_changed_at")
    )


def counts_as_of(versions: DataFrame, moments: DataFrame, attribute: str = "overall_status") -> DataFrame:
    """Trials per value of ``attribute`` at each time in ``moments`` (one column, one row per export).

    A version adds one when it starts and takes one away when it ends; running totals of these changes
    give the counts at every moment, whatever the number of versions.
    """
    starts = versions.select(attribute, F.col("valid_from").alias("at"), F.lit(1).alias("change"))
    ends = versions.where("valid_to is not null").select(attribute, F.col("valid_to").alias("at"), F.lit(-1).alias("change"))
    changes = starts.unionByName(ends).groupBy(attribute, "at").agg(F.sum("change").alias("change"))
    by_time = Window.partitionBy(attribute).orderBy(F.col("at").asc_nulls_first())
    totals = changes.select(attribute, "at", F.lead("at").over(by_time).alias("until"), F.sum("change").over(by_time).alias("trials"))
    # The export calendar: as many entries as there were exports.
    times = moments.select(F.col(moments.columns[0]).alias("as_of")).agg(F.collect_set("as_of")).scalar()
    held = F.filter(
        "times",
        lambda t: (F.col("at").isNull() | (t >= F.col("at"))) & (F.col("until").isNull() | (t < F.col("until"))),
    )
    return totals.where("trials > 0").withColumn("times", times).select(F.explode(held).alias("as_of"), attribute, "trials")
