"""Trial versions, status changes and past counts against a plain Python loop over the same rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from clinstar.operators import cleaning, history
from clinstar.plans import history as jobs
from clinstar.schema import CONTENT_COLUMNS
from clinstar.sources.registry import read_trial_export, read_trial_update
from tests.oracle import same_rows, spark_rows


def _loop_versions(staged, updates):
    """Versions of each trial; ``staged`` and ``updates`` are cleaned rows."""

    def order(values):
        return [(v is not None, v.encode() if isinstance(v, str) else v) for v in values]

    best = defaultdict(dict)
    for r in staged + updates:
        batch, at, trial, content = r.get("batch_no"), r.get("exported_at"), r["source_id"], tuple(r[c] for c in CONTENT_COLUMNS)
        if trial is not None:
            rank = (-1 if batch is None else batch, order(content))
            if at not in best[trial] or best[trial][at][0] < rank:
                best[trial][at] = (rank, content)
    rows = []
    for trial, times in best.items():
        kept = []
        for at in sorted(times, key=lambda t: (t is not None, t)):
            if not kept or kept[-1][1] != times[at][1]:
                kept.append((at, times[at][1]))
        ends = [at for at, _ in kept[1:]] + [None]
        rows += [(trial, i + 1, at, end, end is None, *content) for i, ((at, content), end) in enumerate(zip(kept, ends, strict=True))]
    return rows


@pytest.fixture(scope="module")
def expected(spark, tiny_dir):
    staged = cleaning.stage_trials(read_trial_export(spark, tiny_dir))
    updates = cleaning.clean_and_type(read_trial_update(spark, tiny_dir), keep=["batch_no", "exported_at"])
    return _loop_versions([r.asDict() for r in staged.collect()], [r.asDict() for r in updates.collect()])


def test_history_of_every_trial(spark, tiny_dir, expected, tmp_path):
    assert max(r[1] for r in expected) > 1
    for _ in range(2):  # a second run replaces the table by an equal one
        table = jobs.trial_history(spark, tiny_dir, root=str(tmp_path))
        ok, why = same_rows(spark_rows(table), expected)
        assert ok, why


def test_landing_order_and_repeated_rows_change_nothing(spark, tiny_dir, expected):
    updates = read_trial_update(spark, tiny_dir).collect()
    random.Random(3).shuffle(updates)
    again = spark.createDataFrame(updates + updates[:50], read_trial_update(spark, tiny_dir).schema)
    versions = history.trial_versions(cleaning.stage_trials(read_trial_export(spark, tiny_dir)), again)
    ok, why = same_rows(spark_rows(versions), expected)
    assert ok, why


def test_status_transitions(spark, tiny_dir, expected):
    status = 5 + CONTENT_COLUMNS.index("overall_status")
    by_trial = {(r[0], r[1]): r for r in expected}
    moves = defaultdict(list)
    for (trial, version), r in by_trial.items():
        before = by_trial.get((trial, version - 1))
        if before and before[status] != r[status]:
            moves[before[status], r[status]].append((trial, r[2]))
    rows = [(*k, len(v), len({t for t, _ in v}), max(at for _, at in v)) for k, v in moves.items()]
    ok, why = same_rows(spark_rows(jobs.status_transitions(spark, tiny_dir)), rows)
    assert rows and ok, why


def test_counts_at_past_moments(spark, tiny_dir, expected):
    status = 5 + CONTENT_COLUMNS.index("overall_status")
    moments = {r.exported_at for r in read_trial_update(spark, tiny_dir).collect()}
    counts = Counter(
        (at, r[status]) for at in moments for r in expected if (r[2] is None or r[2] <= at) and (r[3] is None or r[3] > at)
    )
    ok, why = same_rows(spark_rows(jobs.trials_by_status_as_of(spark, tiny_dir)), [(*k, n) for k, n in counts.items()])
    assert len(moments) > 5 and ok, why
