"""Update-batch jobs: new and changed trials, batch summaries, and stars kept up to date batch by batch.

The incremental load keeps the star in partitions by ``load_batch`` (-1 for
the first export) and an applied-batch log.  Each run reads the tables
restricted to logged batches, computes the inserts of every pending batch in
one plan, overwrites exactly those batches' partitions and then logs them.
A run stopped anywhere is repaired by the next one: unlogged partitions are
ignored on read and rewritten identically, so every batch is applied once.

Two more stars work the same way: one also keeps the totals behind the report charts, the other takes
over changes to known trials.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.operators import cleaning, reports, star, updates
from clinstar.schema import CONTENT_COLUMNS, FACT_COLUMNS, ID_COLUMN, TRIAL_STAR, UPDATE_META_COLUMNS
from clinstar.sources.registry import read_trial_export, read_trial_update, table_version
from clinstar.sources.shared import keep
from clinstar.sources.warehouse import Warehouse, job_root

INITIAL_LOAD = -1
EXPORT_ORDER = ("exported_at",)
LANDING_ORDER = ("landed_at",)


def new_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = cleaning.stage_trials(read_trial_export(spark, source_dir))
    return updates.new_trial_ids(stg, read_trial_update(spark, source_dir))


def changed_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = cleaning.stage_trials(read_trial_export(spark, source_dir))
    return updates.changed_values(stg, read_trial_update(spark, source_dir))


def update_batch_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = cleaning.stage_trials(read_trial_export(spark, source_dir))
    return updates.batch_summary(stg, read_trial_update(spark, source_dir))


def update_batch_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each batch's coded values have shifted from the loaded registry, and which it never had."""
    stg = cleaning.stage_trials(read_trial_export(spark, source_dir))
    batches = cleaning.stage_batches(read_trial_update(spark, source_dir), UPDATE_META_COLUMNS)
    return updates.batch_drift(stg, batches)


class IncrementalStar:
    """A star loaded insert-only, batch by batch, with a log of applied batches."""

    fact_name = TRIAL_STAR.fact_name

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.wh = Warehouse(spark, root)

    def initialized(self) -> bool:
        return self.wh.exists("core", "_initial_done")

    def initialize(self, raw: DataFrame) -> None:
        """Load the first export as ``load_batch = -1`` (replacing any earlier attempt)."""
        if self.initialized():
            return
        # Staged once: every table below reads the stored rows.
        self.wh.overwrite(cleaning.stage_trials(raw), "stg", TRIAL_STAR.staging_name)
        stg = self.wh.read("stg", TRIAL_STAR.staging_name)
        self.before_first_load(stg)
        for d in TRIAL_STAR.dimensions:
            dim = star.build_dimension(stg, d).withColumn("load_batch", F.lit(INITIAL_LOAD).cast("bigint"))
            self.wh.overwrite(dim, "core", d.name, partition_by=["load_batch"])
        fact = self.first_fact(stg).withColumn("load_batch", F.lit(INITIAL_LOAD).cast("bigint"))
        self.wh.overwrite(fact, "core", self.fact_name, partition_by=["load_batch"])
        self.spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(
            self.wh.path("core", "_initial_done")
        )

    def before_first_load(self, stg: DataFrame) -> None:
        """What else a star keeps of the first export's staged rows."""

    def first_fact(self, stg: DataFrame) -> DataFrame:
        return star.build_fact(stg)

    def applied(self) -> DataFrame:
        return self.wh.read("core", "applied_batches", "applied_as bigint, batch_no bigint")

    def pending(self, batches: DataFrame) -> DataFrame:
        return batches.join(self.applied().select("batch_no"), "batch_no", "left_anti")

    def log(self, pending: DataFrame) -> None:
        """Note batches as applied.  One partition each: a stop here never touches what was logged before."""
        done = pending.select("batch_no").distinct().withColumn("applied_as", F.col("batch_no"))
        self.wh.overwrite_partitions(done, "core", "applied_batches", ["batch_no"])

    def _committed(self, df: DataFrame) -> DataFrame:
        logged = self.applied().select(F.col("batch_no").alias("load_batch"))
        initial = df.where(F.col("load_batch") == INITIAL_LOAD)
        return initial.unionByName(df.join(logged, "load_batch", "left_semi"))

    def dimension(self, name: str) -> DataFrame:
        return self._committed(self.wh.read("core", name))

    def fact(self) -> DataFrame:
        return self._committed(self.wh.read("core", self.fact_name))

    def apply(self, batches: DataFrame, order_cols: Sequence[str]) -> None:
        """Apply every batch of ``batches`` not yet logged, in ``order_cols`` order, insert-only."""
        pending = self.pending(batches)
        staged = cleaning.stage_batches(pending, UPDATE_META_COLUMNS)
        dims = {d.name: self.dimension(d.name) for d in TRIAL_STAR.dimensions}
        new_dims, new_fact = updates.pending_inserts(staged, dims, self.fact(), order_cols)
        # Dimensions before the fact; each write replaces only the pending batches' partitions.
        for name, rows in new_dims.items():
            self.wh.overwrite_partitions(rows, "core", name, ["load_batch"])
        self.wh.overwrite_partitions(new_fact, "core", self.fact_name, ["load_batch"])
        self.log(pending)


class CountedStar(IncrementalStar):
    """A star loaded insert-only that keeps the totals behind every report chart.

    Each load counts only the trials it inserts and adds these counts to the stored totals, so no report
    and no batch needs a recount.
    """

    COUNTS, TOTALS = "report_counts_by_load", "report_totals"

    def _add_counts(self, view: DataFrame) -> None:
        """Count trials that have ``load_batch``, before the load that inserts them is marked as done."""
        calendar = F.broadcast(star.dim_date(self.spark).select("date_key", "year", "month"))
        keys = ["load_batch", "year", "month"]
        values = reports.unpivot_attributes(view.join(calendar, "date_key", "left"), keep=keys)
        counts = values.groupBy(*values.columns).agg(F.count("*").alias("trials"))
        self.wh.overwrite_partitions(counts, "core", self.COUNTS, ["load_batch"])

    def before_first_load(self, stg: DataFrame) -> None:
        first = stg.withColumn("load_batch", F.lit(INITIAL_LOAD).cast("bigint"))
        self._add_counts(star.trial_view(first, keep=["load_batch"]))

    def apply(self, batches: DataFrame, order_cols: Sequence[str] = EXPORT_ORDER) -> None:
        staged = cleaning.stage_batches(self.pending(batches), UPDATE_META_COLUMNS)
        rows = star.trial_view(staged.withColumn("_order", F.struct(*order_cols, "batch_no")), keep=["_order"])
        inserted = updates.new_trial_rows(rows, self.fact())
        self._add_counts(inserted.withColumn("load_batch", F.col("_order.batch_no")))
        super().apply(batches, order_cols)
        self._store_totals()

    def _store_totals(self) -> None:
        counts = self._committed(self.wh.read("core", self.COUNTS))
        added = F.when(F.col("load_batch") != INITIAL_LOAD, F.col("trials")).otherwise(0)
        totals = counts.groupBy("ordinal", "attribute", "value", "year", "month").agg(
            F.sum("trials").alias("trials"), F.sum(added).alias("added_trials")
        )
        self.wh.overwrite(totals, "core", self.TOTALS)

    def totals(self) -> DataFrame:
        """Trials per attribute value and month, and how many of them came with update batches."""
        return self.wh.read("core", self.TOTALS)


class CurrentStar(IncrementalStar):
    """A star in which every trial has its latest values.

    Each load stores its newest row per trial as a partition of its own.  The fact then takes each
    trial's newest row of all loads, by export time and batch number.  So a late batch never replaces newer
    values, and neither the order of landing nor repeated delivery matters.
    """

    fact_name = "trial_changes"
    UNUSABLE = "quarantine_invalid_ids"

    def initialize(self, raw: DataFrame) -> None:
        if not self.initialized():
            self._set_aside(raw.withColumn("load_batch", F.lit(INITIAL_LOAD).cast("bigint")))
        super().initialize(raw)

    def _set_aside(self, rows: DataFrame) -> None:
        unusable = cleaning.invalid_ids(rows).select("load_batch", ID_COLUMN, *CONTENT_COLUMNS)
        self.wh.overwrite_partitions(unusable, "raw", self.UNUSABLE, ["load_batch"])

    def first_fact(self, stg: DataFrame) -> DataFrame:
        newest = updates.greatest_rows(stg.where(F.col(ID_COLUMN).isNotNull()), [ID_COLUMN])
        return newest.select(F.lit(None).cast("timestamp_ntz").alias("exported_at"), *star.fact_columns())

    def apply(self, batches: DataFrame, order_cols: Sequence[str] = EXPORT_ORDER) -> None:
        pending = self.pending(batches)
        self._set_aside(pending.withColumn("load_batch", F.col("batch_no")))
        rows = cleaning.clean_and_type(pending, keep=["exported_at", "batch_no"]).where(F.col(ID_COLUMN).isNotNull())
        newest = keep(updates.greatest_rows(rows, [ID_COLUMN, "batch_no"]))
        dims = {d.name: self.dimension(d.name) for d in TRIAL_STAR.dimensions}
        members = updates.new_members(newest.withColumn("_order", F.struct(*order_cols, "batch_no")), dims)
        for name, new in members.items():
            self.wh.overwrite_partitions(new, "core", name, ["load_batch"])
        changes = newest.select(
            F.col("exported_at").cast("timestamp_ntz"), *star.fact_columns(), F.col("batch_no").alias("load_batch")
        )
        self.wh.overwrite_partitions(changes, "core", self.fact_name, ["load_batch"])
        self.log(pending)
        loads = self.fact().select("exported_at", "load_batch", *FACT_COLUMNS)
        current = updates.greatest_rows(loads, [TRIAL_STAR.fact_id])
        self.wh.overwrite(current.select(*FACT_COLUMNS), "core", TRIAL_STAR.fact_name)

    def current(self) -> DataFrame:
        return self.wh.read("core", TRIAL_STAR.fact_name)


def _root(spark: SparkSession, job: str, source_dir: str, root: str | None) -> str:
    """The job's folder for the export as it is now; a replaced export starts a new star."""
    root = root or job_root(spark, job, hashlib.sha1(source_dir.encode()).hexdigest()[:10])
    return f"{root}/{table_version(spark, source_dir, 'trial_export')}"


def incremental_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Apply the update batches in export order to a star loaded from the first export; the final fact."""
    inc = IncrementalStar(spark, _root(spark, "incremental_load", source_dir, root))
    inc.initialize(read_trial_export(spark, source_dir))
    inc.apply(read_trial_update(spark, source_dir), EXPORT_ORDER)
    return inc.fact().select(*FACT_COLUMNS)


def incremental_report_totals(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The totals behind every report chart, kept current while the update batches are applied."""
    inc = CountedStar(spark, _root(spark, "incremental_report_totals", source_dir, root))
    inc.initialize(read_trial_export(spark, source_dir))
    inc.apply(read_trial_update(spark, source_dir))
    return inc.totals()


def upsert_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bring all update batches into the star, changes to known trials included; the fact with one row per trial."""
    current = CurrentStar(spark, _root(spark, "upsert_load", source_dir, root))
    current.initialize(read_trial_export(spark, source_dir))
    current.apply(read_trial_update(spark, source_dir))
    return current.current()
