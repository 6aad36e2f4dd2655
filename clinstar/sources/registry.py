"""Readers for registry tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(source_dir, name))


def table_version(spark: SparkSession, source_dir: str, name: str) -> str:
    """A short code for the files of a table: their paths, sizes and times, not their content."""
    files = spark.read.format("binaryFile").load(table_path(source_dir, name)).select("path", "length", "modificationTime")
    code = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
    return f"{int(code or 0) % 2**48:012x}"


def read_trial_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "trial_export")


def read_trial_update(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "trial_update")


def read_export_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "export_files")


def read_report_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "report_requests")
