"""Continuous insert-only load: update batches are applied to the star as they land.

Every micro-batch hands its export batches to the same insert-only merge as
the batch job, ordered by landing time; the applied-batch log makes a
replayed micro-batch a no-op, so each batch is applied exactly once across
stops and restarts.  A late batch is applied when it lands, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinstar.plans.updates import LANDING_ORDER, IncrementalStar
from clinstar.schema import FACT_COLUMNS
from clinstar.sources.registry import read_trial_export, table_version
from clinstar.streaming.common import run_available, stable_root, stream_table


def stream_incremental_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Apply the update stream to a star loaded from the first export; the fact after all landed batches."""
    root = stable_root(spark, "stream_incremental_load", source_dir, root)
    root = f"{root}/{table_version(spark, source_dir, 'trial_export')}"  # a replaced export starts a new star
    inc = IncrementalStar(spark, root)
    inc.initialize(read_trial_export(spark, source_dir))

    def apply(batch: DataFrame, batch_id: int) -> None:
        inc.apply(batch, LANDING_ORDER)

    run_available(stream_table(spark, source_dir, "trial_update").writeStream.foreachBatch(apply), f"{root}/_checkpoint")
    return inc.fact().select(*FACT_COLUMNS)
