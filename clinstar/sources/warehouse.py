"""Layered table storage: raw, stg and core tables as Parquet folders.

Tables live under one root folder, one sub-folder per layer and table, and are
registered in the session catalog as external tables of their layer's schema.
The root defaults to a folder under the cluster's shared folder
(``spark.checkpoint.dir``).  All
writes replace whole tables or whole partitions, so a job that is retried after
a failure leaves the same files as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinstar.sources.shared import shared_folder

LAYERS: tuple[str, ...] = ("raw", "stg", "core", "sandbox")


def job_root(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's tables under the cluster's shared folder."""
    return f"{shared_folder(spark)}/clinstar/{job}" + (f"/{run_id}" if run_id else "")


class Warehouse:
    """Tables of a star and its layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", catalog_prefix: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.catalog_prefix = catalog_prefix

    # -- paths and catalog -------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def qualified(self, layer: str, table: str) -> str:
        schema = f"{self.catalog_prefix}_{layer}" if self.catalog_prefix else layer
        return f"{schema}.{table}"

    def create_layers(self, layers: Iterable[str] = LAYERS) -> None:
        """Create the layer schemas in the session catalog if absent."""
        for layer in layers:
            schema = f"{self.catalog_prefix}_{layer}" if self.catalog_prefix else layer
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")

    def exists(self, layer: str, table: str) -> bool:
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path(layer, table))
        fs = jpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def create_table(self, layer: str, table: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
        """Create an empty typed table if absent, and register it in the catalog."""
        if not self.exists(layer, table):
            writer = self.spark.createDataFrame([], schema).write.mode("ignore").format(self.fmt)
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.save(self.path(layer, table))
        self.register(layer, table)

    def register(self, layer: str, table: str) -> None:
        """Point the catalog's table at the folder just written, whichever folder it named before."""
        name, path = self.qualified(layer, table), self.path(layer, table)
        if not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(name, path=path, source=self.fmt)
        else:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path.replace(chr(39), chr(92) + chr(39))}'")
            self.spark.catalog.refreshTable(name)

    # -- reads and writes ----------------------------------------------------
    def read(self, layer: str, table: str, schema: str | None = None) -> DataFrame:
        """A table's rows; with a ``schema``, a folder without files yet is an empty table."""
        if schema and not self.exists(layer, table):
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.format(self.fmt)
        return (reader.schema(schema) if schema else reader).load(self.path(layer, table))

    def overwrite(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = ()) -> None:
        """Replace a table's contents (empty, then reload)."""
        writer = df.write.mode("overwrite").format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(layer, table))

    def overwrite_partitions(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str]) -> None:
        """Replace only the partitions present in ``df``; a retry rewrites the same files."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .format(self.fmt)
            .save(self.path(layer, table))
        )

    def load_typed(self, df: DataFrame, layer: str, table: str, schema: T.StructType) -> None:
        """Write ``df`` with a fixed schema, columns aligned by name.

        ``DataFrame.to`` would fill a missing column with NULL, so names are checked first.
        """
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"columns missing for {layer}.{table}: {missing}")
        self.overwrite(df.to(schema), layer, table)

    def row_count(self, layer: str, table: str) -> int:
        return self.read(layer, table).count()


def describe_columns(df: DataFrame) -> list[tuple[str, str]]:
    """Column names and types in order."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
