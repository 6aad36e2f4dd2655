"""Row lineage, file reconciliation and late batches against plain Python; files and batches are made up here."""

from __future__ import annotations

import datetime
from collections import Counter

from clinstar.plans import loads, reports
from clinstar.schema import CONTENT_COLUMNS, RAW_COLUMNS
from clinstar.sources.registry import read_trial_export, read_trial_update
from clinstar.streaming.late_batches import LateBatches, dropped_late_batches
from tests.oracle import same_rows, spark_rows


def test_lineage_names_the_kept_row_and_adds_up(spark, sf_dir):
    kept = {}
    raw = [tuple(r) for r in read_trial_export(spark, sf_dir).select(*RAW_COLUMNS).collect()]
    for source_id, *content in raw:
        kept[tuple(content)] = min(source_id, kept.get(tuple(content), source_id))
    rows = reports.record_lineage(spark, sf_dir).collect()
    assert {r.source_id: r.kept_source_id for r in rows} == {i: kept[tuple(content)] for i, *content in raw}
    assert len(rows) == len(raw)
    outcomes = Counter(r.outcome for r in rows)
    totals = reports.trial_count(spark, sf_dir).first()
    assert outcomes["duplicate"] == len(raw) - totals.all_trials > 0
    assert (outcomes["undated"], outcomes["outside_calendar"], outcomes["reported"]) == (
        totals.undated_trials, totals.outside_calendar, totals.sliced_trials
    )


def _file(names, *records):
    return "\n".join(",".join(r) for r in [names, *records]) + "\n"


def test_every_record_of_every_file_is_accounted_for(spark, tmp_path):
    header = ["", *CONTENT_COLUMNS]
    row = lambda i, title: [i, *[title] * 16]
    day = lambda d: datetime.datetime(2025, 1, d)
    files = [
        ("a.csv", day(2), _file(header, row("5", "x"), row("7", "y"), ["8", "short"], row("bad", "z"))),
        ("b.csv", day(1), _file(header, row("5", "x"), row("6", "y"), row("", "v"))),
        ("c.csv", day(3), _file(["", "other"], ["1", "x"], ["2", "y", "z"])),
        ("d.csv", day(4), ""),
        ("e.csv", day(5), _file(header)),
    ]
    spark.createDataFrame(files, "file_name string, landed_at timestamp_ntz, content string").write.parquet(f"{tmp_path}/export_files.parquet")
    rows = {r.file_name: tuple(r)[2:] for r in loads.export_file_reconciliation(spark, str(tmp_path)).collect()}
    assert rows == {
        # accepted, records, malformed, raw, duplicate, staged, null ids; "x" stays in b.csv, which landed first
        "a.csv": (True, 4, 1, 3, 2, 1, 1),
        "b.csv": (True, 3, 0, 3, 0, 3, 1),
        "c.csv": (False, 2, 1, 0, 0, 0, 0),
        "d.csv": (False, 0, 0, 0, 0, 0, 0),
        "e.csv": (True, 0, 0, 0, 0, 0, 0),
    }


def test_reconciliation_adds_up_to_a_full_load(spark, sf_dir, tmp_path):
    rows = loads.export_file_reconciliation(spark, sf_dir).collect()
    loaded = {r.table_name: r.rows for r in loads.full_refresh(spark, sf_dir, root=str(tmp_path)).collect()}
    assert sum(r.raw_rows for r in rows) == loaded["raw_trials"]
    assert sum(r.staged_rows for r in rows) == loaded["stg_trials"]
    assert all(r.raw_rows == r.duplicate_rows + r.staged_rows for r in rows)


def test_late_batches_meet_the_watermark_of_what_landed_before(spark, sf_dir, tmp_path):
    updates = read_trial_update(spark, sf_dir)
    sizes = Counter((r.batch_no, r.exported_at, r.landed_at) for r in updates.collect())
    expected, latest = [], None
    for batch in sorted(sizes, key=lambda b: (b[2], b[0], b[1])):
        watermark = latest and latest - datetime.timedelta(days=3)
        if watermark and batch[1] < watermark:
            expected.append((*batch, watermark, sizes[batch]))
        latest = max(latest or batch[1], batch[1])
    for _ in range(2):  # a second run finds nothing new
        ok, why = same_rows(spark_rows(dropped_late_batches(spark, sf_dir, root=str(tmp_path / "whole"))), expected)
        assert expected and ok, why

    # The same rows in three runs, batches torn apart between them, one run delivered twice.
    job = LateBatches(spark, str(tmp_path / "parts"))
    for number, part in [(0, 0), (1, 1), (1, 1), (2, 2)]:
        job.process(updates.where(f"crc32(source_id) % 3 = {part}" + (" or source_id is null" if part == 0 else "")), number)
    ok, why = same_rows(spark_rows(job.dropped()), expected)
    assert ok, why
