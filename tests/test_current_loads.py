"""Stars kept current by update batches, against plain Python and full recounts."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clinstar.operators import cleaning, reports, star
from clinstar.plans import history, updates
from clinstar.schema import CODED_ATTRIBUTES, SELECTABLE_ATTRIBUTES, TRIAL_STAR, UPDATE_META_COLUMNS
from clinstar.sources.registry import read_trial_export, read_trial_update
from tests.oracle import same_rows, spark_rows


class Stopped(Exception):
    pass


def _stop(*_):
    raise Stopped


@pytest.fixture(scope="module")
def newest(spark, tiny_dir):
    """The fact that the current version of every trial gives."""
    versions = history.versions(spark, tiny_dir).where("is_current").withColumnRenamed("trial_id", "source_id")
    return spark_rows(star.build_fact(versions))


def test_every_trial_has_its_latest_values(spark, tiny_dir, tmp_path, newest):
    for _ in range(2):  # a second run finds nothing new
        ok, why = same_rows(spark_rows(updates.upsert_load(spark, tiny_dir, root=str(tmp_path))), newest)
        assert ok, why
    before = spark_rows(star.build_fact(cleaning.stage_trials(read_trial_export(spark, tiny_dir))))
    assert len(set(newest) - set(before)) > len(newest) - len(before)  # some known trials have changed


def test_landing_order_and_stops_change_nothing(spark, tiny_dir, tmp_path, monkeypatch, newest):
    current = updates.CurrentStar(spark, str(tmp_path))
    raw, batches = read_trial_export(spark, tiny_dir), read_trial_update(spark, tiny_dir)
    current.initialize(raw)
    numbers = sorted(r.batch_no for r in batches.select("batch_no").distinct().collect())
    with monkeypatch.context() as m:
        m.setattr(current, "log", _stop)  # stopped after the writes, before they are noted
        with pytest.raises(Stopped):
            current.apply(batches.where(F.col("batch_no").isin(numbers[-2:])))
    late = numbers[:3]
    current.apply(batches.where(~F.col("batch_no").isin(late)))
    current.apply(batches)
    ok, why = same_rows(spark_rows(current.current()), newest)
    assert ok, why
    for d in TRIAL_STAR.dimensions:
        assert current.current().join(current.dimension(d.name), d.key, "left_anti").count() == 0
    aside = cleaning.invalid_ids(raw).count() + cleaning.invalid_ids(batches).count()
    assert current.wh.read("raw", current.UNUSABLE).count() == aside > 0


def test_totals_equal_a_recount_after_every_batch(spark, tiny_dir, tmp_path, monkeypatch):
    counted = updates.CountedStar(spark, str(tmp_path))
    first = cleaning.stage_trials(read_trial_export(spark, tiny_dir))
    batches = read_trial_update(spark, tiny_dir)
    counted.initialize(read_trial_export(spark, tiny_dir))

    shown = lambda rows: star.business_view(rows, star.dim_date(spark))
    columns = [reports.attribute_value(a).alias(a) for a in SELECTABLE_ATTRIBUTES]
    values = lambda rows: [r.asDict() for r in shown(rows).select("trial_id", "year", "month", *columns).collect()]
    trials, expected = values(first), Counter()
    known = {t["trial_id"] for t in trials if t["trial_id"] is not None}

    def count(new, added):
        for t in new:
            for i, a in enumerate(SELECTABLE_ATTRIBUTES):
                expected[i, a, t[a], t["year"], t["month"], "trials"] += 1
                expected[i, a, t[a], t["year"], t["month"], "added"] += added

    count(trials, 0)
    order = [r.batch_no for r in batches.select("batch_no", "exported_at").distinct().orderBy("exported_at", "batch_no").collect()]
    for step in (order[:1], order[1:2], order[2:]):
        for number in step:
            new = [t for t in values(cleaning.stage_trials(batches.where(F.col("batch_no") == number))) if t["trial_id"] not in known]
            known |= {t["trial_id"] for t in new if t["trial_id"] is not None}
            count(new, 1)
        part = batches.where(F.col("batch_no").isin(step))
        with monkeypatch.context() as m:
            m.setattr(counted, "log", _stop)
            with pytest.raises(Stopped):
                counted.apply(part)
        counted.apply(part)
        rows = [(*k[:5], n, expected[(*k[:5], "added")]) for k, n in expected.items() if k[5] == "trials"]
        ok, why = same_rows(spark_rows(counted.totals()), rows)
        assert ok, why
    assert sum(r[6] for r in rows) > 0
    ok, why = same_rows(spark_rows(updates.incremental_report_totals(spark, tiny_dir, root=f"{tmp_path}/whole")), rows)
    assert ok, why


def test_the_first_export_is_staged_once(spark, tiny_dir, tmp_path, monkeypatch):
    raw, calls, stage = read_trial_export(spark, tiny_dir), [], cleaning.stage_trials
    monkeypatch.setattr(cleaning, "stage_trials", lambda rows: calls.append(rows) or stage(rows))
    counted = updates.CountedStar(spark, str(tmp_path))
    counted.initialize(raw)
    stored = counted.wh.read("stg", TRIAL_STAR.staging_name)
    ok, why = same_rows(spark_rows(stored), spark_rows(stage(raw)))
    assert ok and len(calls) == 1, why
    assert "stg_trials" not in {f.split("/")[-2] for f in counted.fact().inputFiles()}


def _shares(rows, attribute):
    return {v: n / len(rows) for v, n in Counter(r[attribute] for r in rows).items()}


def test_drift_of_each_batch(spark, tiny_dir):
    loaded = cleaning.stage_trials(read_trial_export(spark, tiny_dir))
    staged = cleaning.stage_batches(read_trial_update(spark, tiny_dir), UPDATE_META_COLUMNS)
    by_batch = defaultdict(list)
    for r in staged.collect():
        by_batch[tuple(r[c] for c in UPDATE_META_COLUMNS)].append(r)
    known, expected = loaded.collect(), []
    for batch, rows in by_batch.items():
        for a in CODED_ATTRIBUTES:
            old, new = _shares(known, a), _shares(rows, a)
            distance = sum(abs(old.get(v, 0) - new.get(v, 0)) for v in {*old, *new}) / 2
            expected.append((*batch, a, len(rows), sum(r[a] not in old for r in rows), distance))
    ok, why = same_rows(spark_rows(updates.update_batch_drift(spark, tiny_dir)), expected)
    assert ok, why
    nothing = updates.updates.batch_drift(loaded.limit(0), staged).collect()
    assert len(nothing) == len(expected) and all(r.distance is None and r.unseen_rows == r.rows for r in nothing)
