"""Continuous raw ingestion: landed export files are parsed and appended as they arrive.

Each micro-batch's accepted records are written to the partition named by the
micro-batch id (dynamic partition overwrite), and quarantined files and
records likewise.  A micro-batch replayed after a failure rewrites the same
partition, and the checkpoint never replays a committed one, so every
accepted record lands exactly once and a file is never half loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.operators import ingest
from clinstar.schema import RAW_COLUMNS
from clinstar.sources.csv_text import split_records
from clinstar.sources.shared import keep
from clinstar.sources.warehouse import Warehouse
from clinstar.streaming.common import run_available, stable_root, stream_table


class RawFileIngest:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.wh = Warehouse(spark, root)
        self.checkpoint = f"{root}/_checkpoint"

    def process(self, files: DataFrame, batch_id: int) -> None:
        records = keep(split_records(files)).withColumn("ingest_batch", F.lit(batch_id).cast("bigint"))
        rows = ingest.raw_rows(records, keep=["landed_at", "ingest_batch"])
        self.wh.overwrite_partitions(rows, "raw", "raw_trials", ["ingest_batch"])
        bad_records = ingest.quarantined_records(records).withColumn("ingest_batch", F.lit(batch_id).cast("bigint"))
        self.wh.overwrite_partitions(bad_records, "raw", "quarantine_records", ["ingest_batch"])
        bad_files = ingest.header_audit(records).where("not accepted").withColumn("ingest_batch", F.lit(batch_id).cast("bigint"))
        self.wh.overwrite_partitions(bad_files, "raw", "quarantine_files", ["ingest_batch"])

    def run(self, source: DataFrame) -> None:
        run_available(source.writeStream.foreachBatch(self.process), self.checkpoint)

    def table(self) -> DataFrame:
        if not self.wh.exists("raw", "raw_trials"):
            schema = "source_file string, landed_at timestamp, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
            return self.spark.createDataFrame([], schema)
        return self.wh.read("raw", "raw_trials").select("source_file", "landed_at", *RAW_COLUMNS)


def stream_raw_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the landed files as a stream (resuming from the checkpoint); the raw table so far."""
    job = RawFileIngest(spark, stable_root(spark, "stream_raw_ingest", source_dir, root))
    job.run(stream_table(spark, source_dir, "export_files"))
    return job.table()
