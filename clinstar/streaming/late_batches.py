"""Update batches that land too late for the weekly status counts, with the watermark each one met.

The stream keeps a log of arrived rows per batch, one partition per micro-batch.  A replayed micro-batch
rewrites its own partition, and parts of a batch that arrive in different runs add up, so stops and
restarts never change the result.  The watermarks follow from the log alone: batches meet them in landing
order, whatever order their files were read in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinstar.schema import UPDATE_META_COLUMNS
from clinstar.sources.warehouse import Warehouse
from clinstar.streaming.common import run_available, stable_root, stream_table
from clinstar.streaming.weekly_status import WATERMARK_DELAY_DAYS

ARRIVALS = "batch_arrivals"
ARRIVALS_SCHEMA = "batch_no bigint, exported_at timestamp_ntz, landed_at timestamp_ntz, rows bigint, micro_batch bigint"


class LateBatches:
    def __init__(self, spark: SparkSession, root: str, delay_days: int = WATERMARK_DELAY_DAYS):
        self.wh = Warehouse(spark, root)
        self.checkpoint = f"{root}/_checkpoint"
        self.delay_days = delay_days

    def process(self, rows: DataFrame, micro_batch: int) -> None:
        arrived = rows.groupBy(*UPDATE_META_COLUMNS).agg(F.count("*").alias("rows"))
        arrived = arrived.withColumn("micro_batch", F.lit(micro_batch).cast("bigint"))
        self.wh.overwrite_partitions(arrived, "core", ARRIVALS, ["micro_batch"])

    def run(self, source: DataFrame) -> None:
        run_available(source.writeStream.foreachBatch(self.process), self.checkpoint)

    def dropped(self) -> DataFrame:
        """Batches exported before the watermark they met: the latest export landed earlier, less the delay."""
        log = self.wh.read("core", ARRIVALS, ARRIVALS_SCHEMA)
        batches = log.groupBy(*UPDATE_META_COLUMNS).agg(F.sum("rows").alias("rows"))
        # One row per export batch: as long as the export calendar, however large the batches are.
        earlier = Window.orderBy("landed_at", "batch_no", "exported_at").rowsBetween(Window.unboundedPreceding, -1)
        watermark = F.max("exported_at").over(earlier) - F.expr(f"INTERVAL {self.delay_days} DAYS")
        met = batches.select(*UPDATE_META_COLUMNS, watermark.alias("watermark"), "rows")
        return met.where(F.col("exported_at") < F.col("watermark"))


def dropped_late_batches(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Read the update stream to its end and list the batches that came too late."""
    job = LateBatches(spark, stable_root(spark, "dropped_late_batches", source_dir, root))
    job.run(stream_table(spark, source_dir, "trial_update"))
    return job.dropped()
