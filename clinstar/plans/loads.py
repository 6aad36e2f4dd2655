"""Load jobs: raw ingestion, staging, the full star build and exports.

Each job writes through :class:`~clinstar.sources.warehouse.Warehouse` under a
stable folder per job and source, replacing whole tables, so a rerun -- or a
restart after a failure at any step -- leaves the same tables as one run.
Dimensions and the calendar are written before the fact, so a reader never
sees a fact key whose member is still missing.  Row counts are read back from
the written tables, not recomputed from the plan.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.operators import cleaning, ingest, lineage, star
from clinstar.schema import TRIAL_STAR, calendar_schema, dimension_schema, fact_schema, raw_schema, staging_schema
from clinstar.sources.csv_text import split_records
from clinstar.sources.registry import read_export_files, read_trial_export
from clinstar.sources.shared import keep
from clinstar.sources.warehouse import Warehouse, describe_columns, job_root


def job_warehouse(spark: SparkSession, job: str, source_dir: str, root: str | None) -> Warehouse:
    if root is None:
        tag = hashlib.sha1(source_dir.encode()).hexdigest()[:10]
        root = job_root(spark, job, tag)
    return Warehouse(spark, root)


def create_star_tables(wh: Warehouse) -> None:
    """Create the layer schemas and the typed, empty star tables if absent."""
    wh.create_layers()
    wh.create_table("stg", TRIAL_STAR.staging_name, staging_schema())
    for d in TRIAL_STAR.dimensions:
        wh.create_table("core", d.name, dimension_schema(d))
    wh.create_table("core", TRIAL_STAR.calendar_name, calendar_schema())
    wh.create_table("core", TRIAL_STAR.fact_name, fact_schema())


def load_star(spark: SparkSession, wh: Warehouse, stg_source: DataFrame) -> list[tuple[str, str]]:
    """Write staging, then every dimension and the calendar, then the fact; return (layer, table) pairs.

    Later steps read the written staging table, so the deduplication shuffle
    runs once and the star is built from a cut lineage.
    """
    create_star_tables(wh)
    wh.load_typed(stg_source, "stg", TRIAL_STAR.staging_name, staging_schema())
    stg = wh.read("stg", TRIAL_STAR.staging_name)
    written = [("stg", TRIAL_STAR.staging_name)]
    for d in TRIAL_STAR.dimensions:
        wh.load_typed(star.build_dimension(stg, d), "core", d.name, dimension_schema(d))
        written.append(("core", d.name))
    wh.load_typed(star.dim_date(spark), "core", TRIAL_STAR.calendar_name, calendar_schema())
    written.append(("core", TRIAL_STAR.calendar_name))
    wh.load_typed(star.build_fact(stg), "core", TRIAL_STAR.fact_name, fact_schema())
    written.append(("core", TRIAL_STAR.fact_name))
    for layer, table in written:
        wh.register(layer, table)
    return written


def table_counts(spark: SparkSession, wh: Warehouse, tables: list[tuple[str, str]]) -> DataFrame:
    """(table_name, rows) read back from the written tables, as one union of counts."""
    out = None
    for layer, table in tables:
        part = wh.read(layer, table).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def stage_trials(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the staging table from the raw export (replacing it) and return it as read back."""
    wh = job_warehouse(spark, "stage_trials", source_dir, root)
    wh.create_layers()
    wh.create_table("stg", TRIAL_STAR.staging_name, staging_schema())
    wh.load_typed(cleaning.stage_trials(read_trial_export(spark, source_dir)), "stg", TRIAL_STAR.staging_name,
                  staging_schema())
    return wh.read("stg", TRIAL_STAR.staging_name)


def _stored_dimension(spark: SparkSession, source_dir: str, short_name: str, root: str | None) -> DataFrame:
    """Replace one dimension table from the raw export and return it as read back."""
    spec = TRIAL_STAR.dimension(short_name)
    wh = job_warehouse(spark, spec.name, source_dir, root)
    wh.create_layers()
    rows = star.build_dimension(cleaning.stage_trials(read_trial_export(spark, source_dir)), spec)
    wh.load_typed(rows, "core", spec.name, dimension_schema(spec))
    wh.register("core", spec.name)
    return wh.read("core", spec.name)


def dim_organization(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stored_dimension(spark, source_dir, "organization", root)


def dim_condition(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stored_dimension(spark, source_dir, "condition", root)


def dim_intervention(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stored_dimension(spark, source_dir, "intervention", root)


def dim_study(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stored_dimension(spark, source_dir, "study", root)


def fact_trials(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replace the star, dimensions before the fact, and return the fact as read back."""
    wh = job_warehouse(spark, "fact_trials", source_dir, root)
    load_star(spark, wh, cleaning.stage_trials(read_trial_export(spark, source_dir)))
    return wh.read("core", TRIAL_STAR.fact_name)


def trial_calendar(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replace the calendar table and return each of its days with the number of trials that start then."""
    wh = job_warehouse(spark, "trial_calendar", source_dir, root)
    wh.create_layers()
    wh.load_typed(star.dim_date(spark), "core", TRIAL_STAR.calendar_name, calendar_schema())
    wh.register("core", TRIAL_STAR.calendar_name)
    fact = star.build_fact(cleaning.stage_trials(read_trial_export(spark, source_dir)))
    days = fact.where("date_key is not null").groupBy("date_key").agg(F.count("*").alias("trials"))
    calendar = wh.read("core", TRIAL_STAR.calendar_name)
    return calendar.join(days, "date_key", "left").select(
        *calendar.columns, F.coalesce("trials", F.lit(0)).cast("bigint").alias("trials")
    ).orderBy("date_key")


def layer_columns(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every column of every layer table after a full load: place, type and number of NULLs."""
    wh = job_warehouse(spark, "layer_columns", source_dir, root)
    tables = {"raw_trials": read_trial_export(spark, source_dir).select(*raw_schema().names)}
    for layer, name in load_star(spark, wh, cleaning.stage_trials(tables["raw_trials"])):
        tables[name] = wh.read(layer, name)
    parts = []
    for name, table in tables.items():
        nulls = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns])
        described = [
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"), F.col(c).alias("nulls"))
            for i, (c, kind) in enumerate(describe_columns(table), 1)
        ]
        parts.append(nulls.select(F.lit(name).alias("table_name"), F.explode(F.array(*described)).alias("c")).select("table_name", "c.*"))
    return reduce(DataFrame.unionByName, parts)


def build_star(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build the whole star from the raw export, replacing earlier contents; rows per written table."""
    wh = job_warehouse(spark, "build_star", source_dir, root)
    written = load_star(spark, wh, cleaning.stage_trials(read_trial_export(spark, source_dir)))
    return table_counts(spark, wh, written)


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in every layer of a full load of the raw export (computed, not written)."""
    raw = read_trial_export(spark, source_dir)
    stg = cleaning.stage_trials(raw)
    parts = [("raw_trials", raw), (TRIAL_STAR.staging_name, stg)]
    parts += [(d.name, star.build_dimension(stg, d)) for d in TRIAL_STAR.dimensions]
    parts += [(TRIAL_STAR.calendar_name, star.dim_date(spark)), (TRIAL_STAR.fact_name, star.build_fact(stg))]
    out = None
    for name, df in parts:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def invalid_id_quarantine(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Raw rows whose id does not convert; written to a quarantine table and returned as read back."""
    wh = job_warehouse(spark, "invalid_id_quarantine", source_dir, root)
    wh.create_layers()
    wh.overwrite(cleaning.invalid_ids(read_trial_export(spark, source_dir)), "raw", "quarantine_invalid_ids")
    wh.register("raw", "quarantine_invalid_ids")
    return wh.read("raw", "quarantine_invalid_ids")


def partitioned_fact_export(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the fact partitioned by start year (undated trials in the NULL partition); rows per partition.

    The folder is replaced; partition discovery on read-back restores the
    column, and the row counts come from the written folder.
    """
    wh = job_warehouse(spark, "partitioned_fact_export", source_dir, root)
    fact = star.build_fact(cleaning.stage_trials(read_trial_export(spark, source_dir)))
    wh.overwrite(fact.withColumn("start_year", F.year("start_date")), "core", "fact_by_start_year",
                 partition_by=["start_year"])
    back = wh.spark.read.schema(fact_schema().add("start_year", "integer")).parquet(wh.path("core", "fact_by_start_year"))
    return back.groupBy("start_year").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("start_year").asc_nulls_first())


def read_partitioned_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact as written by :func:`partitioned_fact_export`, with its 13 columns and types."""
    return spark.read.schema(fact_schema().add("start_year", "integer")).parquet(path).select(*fact_schema().names)


# -- landed files -----------------------------------------------------------------

def export_header_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.header_audit(split_records(read_export_files(spark, source_dir))).orderBy("file_name")


def sanitize_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.header_spellings(split_records(read_export_files(spark, source_dir)))


def malformed_export_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.malformed_records(split_records(read_export_files(spark, source_dir))).orderBy(
        "file_name", "record_no"
    )


def export_file_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file, how many of its records were set aside, dropped as duplicates or staged."""
    return lineage.file_reconciliation(keep(split_records(read_export_files(spark, source_dir))))


def ingest_files(spark: SparkSession, wh: Warehouse, files: DataFrame) -> None:
    """Parse landed files into the raw table and the quarantine, replacing both."""
    records = keep(split_records(files))
    wh.create_layers()
    wh.overwrite(ingest.raw_rows(records), "raw", "raw_trials")
    wh.overwrite(ingest.quarantined_records(records), "raw", "quarantine_records")
    wh.overwrite(ingest.header_audit(records).where(~F.col("accepted")), "raw", "quarantine_files")
    for t in ("raw_trials", "quarantine_records", "quarantine_files"):
        wh.register("raw", t)


def raw_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Parse every landed file into the raw table (replacing it), setting bad files and records aside."""
    wh = job_warehouse(spark, "raw_ingest", source_dir, root)
    ingest_files(spark, wh, read_export_files(spark, source_dir))
    return wh.read("raw", "raw_trials")


def full_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Landed files to raw, staging and the star, every table replaced; rows per written table."""
    wh = job_warehouse(spark, "full_refresh", source_dir, root)
    ingest_files(spark, wh, read_export_files(spark, source_dir))
    raw = wh.read("raw", "raw_trials").select(*raw_schema().names)
    written = load_star(spark, wh, cleaning.stage_trials(raw))
    return table_counts(spark, wh, [("raw", "raw_trials"), *written])
