"""Running counts of update rows per export week and status, with a three-day event-time watermark.

Event time is a batch's export time.  When a batch lands, the watermark is
the latest export time among batches that landed before it, minus the delay;
a batch exported before the watermark is dropped whole and recorded.  The
job keeps its state in two tables under its folder: a ledger with one row
per seen batch (its times and whether it was dropped) and the counts each
kept batch contributes, one partition per batch.  A replayed micro-batch
finds its batches already in the ledger or rewrites the same partitions, so
stops and restarts never change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinstar.operators import cleaning
from clinstar.schema import UPDATE_META_COLUMNS
from clinstar.sources.shared import keep
from clinstar.sources.warehouse import Warehouse
from clinstar.streaming.common import run_available, stable_root, stream_table

WATERMARK_DELAY_DAYS = 3

LEDGER_SCHEMA = "exported_at timestamp_ntz, landed_at timestamp_ntz, dropped boolean, batch_no bigint"


def week_start(ts: str):
    """The Monday on or before the date of ``ts``."""
    return F.date_sub(F.next_day(F.to_date(F.col(ts)), "Mon"), 7)


class WeeklyStatusCounts:
    def __init__(self, spark: SparkSession, root: str, delay_days: int = WATERMARK_DELAY_DAYS):
        self.spark = spark
        self.wh = Warehouse(spark, root)
        self.checkpoint = f"{root}/_checkpoint"
        self.delay_days = delay_days

    def ledger(self) -> DataFrame:
        return self.wh.read("core", "batch_ledger", LEDGER_SCHEMA).select(*UPDATE_META_COLUMNS, "dropped")

    def process(self, rows: DataFrame, batch_id: int) -> None:
        seen = self.ledger()
        arrived = rows.select(*UPDATE_META_COLUMNS).distinct().join(seen.select("batch_no"), "batch_no", "left_anti")
        # One row per export batch ever seen: a table bounded by the export calendar, so a
        # single ordered window over it is cheap.
        timeline = seen.select(*UPDATE_META_COLUMNS, F.lit(False).alias("_new")).unionByName(
            arrived.withColumn("_new", F.lit(True))
        )
        before = Window.orderBy("landed_at", "batch_no").rowsBetween(Window.unboundedPreceding, -1)
        judged = timeline.withColumn("_wm", F.max("exported_at").over(before)).where("_new").select(
            *UPDATE_META_COLUMNS,
            F.coalesce(
                F.col("exported_at") < F.col("_wm") - F.expr(f"INTERVAL {self.delay_days} DAYS"), F.lit(False)
            ).alias("dropped"),
        )
        judged = keep(judged)
        kept = rows.join(judged.where(~F.col("dropped")).select("batch_no"), "batch_no", "left_semi")
        staged = cleaning.stage_batches(kept, UPDATE_META_COLUMNS)
        counts = staged.groupBy("batch_no", week_start("exported_at").alias("week_start"), "overall_status").agg(
            F.count(F.lit(1)).alias("rows")
        )
        self.wh.overwrite_partitions(counts, "core", "status_counts", ["batch_no"])
        # One partition per batch: a stop during this write never touches what was judged before.
        self.wh.overwrite_partitions(judged, "core", "batch_ledger", ["batch_no"])

    def run(self, source: DataFrame) -> None:
        run_available(source.writeStream.foreachBatch(self.process), self.checkpoint)

    def result(self) -> DataFrame:
        kept = self.ledger().where(~F.col("dropped")).select("batch_no")
        if not self.wh.exists("core", "status_counts"):
            return self.spark.createDataFrame([], "week_start date, overall_status string, rows bigint")
        counts = self.wh.read("core", "status_counts").join(kept, "batch_no", "left_semi")
        return (
            counts.groupBy("week_start", "overall_status")
            .agg(F.sum("rows").cast("bigint").alias("rows"))
            .orderBy("week_start", F.col("overall_status").asc_nulls_last())
        )

    def dropped_batches(self) -> DataFrame:
        return self.ledger().where("dropped").orderBy("batch_no")


def stream_weekly_status_counts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the weekly status counts over the update stream; the counts after every landed batch."""
    root = stable_root(spark, "stream_weekly_status_counts", source_dir, root)
    job = WeeklyStatusCounts(spark, root)
    job.run(stream_table(spark, source_dir, "trial_update"))
    return job.result()
