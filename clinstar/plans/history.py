"""Jobs over the registry's whole past: the first export and every weekly update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinstar.operators import cleaning, history
from clinstar.plans.loads import job_warehouse
from clinstar.sources.registry import read_trial_export, read_trial_update

HISTORY = "trial_history"


def versions(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = cleaning.stage_trials(read_trial_export(spark, source_dir))
    return history.trial_versions(staged, read_trial_update(spark, source_dir))


def trial_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replace the table of all trial versions and return it as read back."""
    wh = job_warehouse(spark, "trial_history", source_dir, root)
    wh.create_layers()
    wh.overwrite(versions(spark, source_dir), "core", HISTORY)
    wh.register("core", HISTORY)
    return wh.read("core", HISTORY)


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often trials moved from one recruitment status to another across the weekly updates."""
    return history.status_transitions(versions(spark, source_dir))


def trials_by_status_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trials in each recruitment status after every weekly export, as the registry was then."""
    exports = read_trial_update(spark, source_dir).select("exported_at").distinct()
    return history.counts_as_of(versions(spark, source_dir), exports)
