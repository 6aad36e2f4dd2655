"""Shared pieces of the streaming jobs: file-table sources and stable job folders."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from clinstar.sources.registry import table_path
from clinstar.sources.warehouse import job_root


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of ``source_dir`` as a file stream: new Parquet files arrive as micro-batches."""
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def stable_root(spark: SparkSession, job: str, source_dir: str, root: str | None) -> str:
    if root is not None:
        return root
    return job_root(spark, job, hashlib.sha1(source_dir.encode()).hexdigest()[:10])


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
