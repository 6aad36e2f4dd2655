"""Loads and streams: folder tables, restarts, replaced exports, the catalog, and odd CSV text.

All rows are made up for these tests.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinstar.operators import cleaning, profiling
from clinstar.plans import loads, updates
from clinstar.plans import reports as report_jobs
from clinstar.schema import CONTENT_COLUMNS, RAW_COLUMNS
from clinstar.sources.csv_text import split_records
from clinstar.streaming.incremental import stream_incremental_load
from clinstar.streaming.raw_files import stream_raw_ingest
from clinstar.streaming.weekly_status import stream_weekly_status_counts


@pytest.fixture(scope="module")
def folder_tables(spark, tiny_dir, tmp_path_factory):
    """The smallest tables again, each as a folder of several part files."""
    root = tmp_path_factory.mktemp("folders")
    for name in ("trial_export", "trial_update", "export_files"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("job", [stream_weekly_status_counts, stream_raw_ingest, stream_incremental_load])
def test_stream_reads_folders_like_files(spark, tiny_dir, folder_tables, tmp_path, job):
    one = Counter(map(tuple, job(spark, tiny_dir, root=str(tmp_path / "file")).collect()))
    assert one and one == Counter(map(tuple, job(spark, folder_tables, root=str(tmp_path / "folder")).collect()))


@pytest.mark.parametrize("stop_in", ["dim_study", "fact_clinical_trial", "applied_batches"])
def test_incremental_load_restarts_after_a_stop(spark, tiny_dir, tmp_path, monkeypatch, stop_in):
    whole = Counter(map(tuple, updates.incremental_load(spark, tiny_dir, root=str(tmp_path / "whole")).collect()))
    write = updates.Warehouse.overwrite_partitions

    def stop(self, df, layer, table, partition_by):
        if table == stop_in:
            raise InterruptedError(table)
        write(self, df, layer, table, partition_by)

    root = str(tmp_path / "stopped")
    with monkeypatch.context() as patch:
        patch.setattr(updates.Warehouse, "overwrite_partitions", stop)
        with pytest.raises(InterruptedError):
            updates.incremental_load(spark, tiny_dir, root=root)
    for _ in range(2):
        assert Counter(map(tuple, updates.incremental_load(spark, tiny_dir, root=root).collect())) == whole


def test_incremental_load_follows_a_replaced_export(spark, folder_tables, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "star")
    export = spark.read.parquet(f"{folder_tables}/trial_export.parquet")
    spark.read.parquet(f"{folder_tables}/trial_update.parquet").limit(0).write.parquet(f"{source}/trial_update.parquet")
    export.limit(20).write.parquet(f"{source}/trial_export.parquet")
    few = updates.incremental_load(spark, source, root=root).count()
    export.write.mode("overwrite").parquet(f"{source}/trial_export.parquet")
    assert few < updates.incremental_load(spark, source, root=root).count() == cleaning.stage_trials(export).count()


def test_catalog_shows_the_newest_build(spark, tiny_dir, sf_dir, tmp_path):
    for number, folder in enumerate((tiny_dir, sf_dir)):
        fact = loads.fact_trials(spark, folder, root=str(tmp_path / str(number)))
        assert spark.table("core.fact_clinical_trial").count() == fact.count()


def test_csv_records(spark):
    long = "x" * 200_000
    text = f'id,a\r\n1,one\rtwo\n\n2,"say ""hi"",\nyou"\n3,{long}\n4,\n'
    files = spark.createDataFrame([("f", None, text), ("empty", None, ""), ("none", None, None)], "file_name string, landed_at timestamp, content string")
    rows = {(r.file_name, r.record_no): r.fields for r in split_records(files).collect()}
    assert rows == {
        ("f", 0): ["id", "a"],
        ("f", 1): ["1", "one\rtwo"],
        ("f", 2): ["2", 'say "hi",\nyou'],
        ("f", 3): ["3", long],
        ("f", 4): ["4", None],
        ("empty", 0): [],
        ("none", 0): [],
    }


def test_line_breaks_are_no_part_of_ids_and_dates(spark):
    raw = spark.createDataFrame([("123\n", "2020\n"), ("123", "2020")], "source_id string, start_date string")
    typed = cleaning.type_staging(raw).collect()
    assert [(r.source_id, str(r.start_date)) for r in typed] == [(None, "None"), (123, "2020-01-01")]


def test_outlier_lookup_has_one_row_per_raw_row(spark):
    raw = spark.createDataFrame([("0123", "1950"), ("123", "1960")], "source_id string, start_date string")
    found = profiling.outlier_date_lookup(raw, cleaning.type_staging(raw)).collect()
    assert [r.source_id for r in found] == ["0123", "123"]


def test_case_folding_maps_letters_one_by_one(spark):
    rows = spark.createDataFrame([("İx",), ("ix",), ("ΑΣ",), ("ασ",)], "title string")
    row = profiling.case_folded_cardinality(rows, ["title"]).first()
    assert (row.exact_values, row.folded_values) == (4, 2)


def test_calendar_counts_trials_by_day(spark, tiny_dir, tmp_path):
    days = loads.trial_calendar(spark, tiny_dir, root=str(tmp_path))
    staged = report_jobs.staging(spark, tiny_dir).where("start_date between '1990-01-01' and '2024-12-31'")
    assert days.count() == 12_784
    assert days.agg(F.sum("trials")).first()[0] == staged.count()


def test_layer_columns_count_nulls(spark, tiny_dir, tmp_path):
    rows = loads.layer_columns(spark, tiny_dir, root=str(tmp_path)).collect()
    assert len(rows) == 70
    raw = spark.read.parquet(f"{tiny_dir}/trial_export.parquet").toPandas()
    assert {r.column_name: r.nulls for r in rows if r.table_name == "raw_trials"} == {c: raw[c].isna().sum() for c in RAW_COLUMNS}


def test_condition_intervention_pairs_split_lists(spark):
    rows = [("A|B", "X, Placebo"), ("A| A ", "X"), ("B", None), (None, "X")]
    empty = {c: F.lit(None).cast("string") for c in CONTENT_COLUMNS if c not in ("conditions", "interventions")}
    staged = spark.createDataFrame(rows, "conditions string, interventions string").withColumns(empty)
    from clinstar.operators.reports import condition_intervention_pairs

    assert {tuple(r) for r in condition_intervention_pairs(staged).collect()} == {
        ("A", "X", 2, 2, 3), ("A", "Placebo", 1, 2, 1), ("B", "X", 1, 2, 3), ("B", "Placebo", 1, 2, 1),
    }
