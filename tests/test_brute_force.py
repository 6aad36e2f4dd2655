"""Jobs without reference SQL, checked against brute-force Python over the same sf0.01 tables."""

from __future__ import annotations

import csv
import io
import itertools
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from clinstar.operators import approximate, families, similarity
from clinstar.plans import loads, reports, updates

CONTENT = [
    "organization_full_name", "organization_class", "responsible_party", "brief_title", "full_title",
    "overall_status", "start_date", "standard_age", "conditions", "primary_purpose", "interventions",
    "intervention_description", "study_type", "phases", "outcome_measure", "medical_subject_headings",
]
EXPECTED = ["source_id", *CONTENT]


def _sanitize(name: str) -> str:
    s = re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")
    return s[:128]


def _parse(text: str):
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return recs


def _files(sf_dir):
    return pd.read_parquet(os.path.join(sf_dir, "export_files.parquet"))


def test_raw_ingest_matches_python_csv(spark, sf_dir, tmp_path):
    expected = []
    for _, f in _files(sf_dir).iterrows():
        recs = _parse(f["content"])
        if not recs:
            continue
        names = [_sanitize(n) for n in recs[0]]
        if names and names[0] == "":
            names[0] = "source_id"
        if sorted(names) != sorted(EXPECTED) or names[0] != "source_id":
            continue
        for rec in recs[1:]:
            if len(rec) != len(names):
                continue
            row = dict(zip(names, rec))
            expected.append((f["file_name"], *[row[c] if row[c] != "" else None for c in EXPECTED]))
    got = [tuple(r) for r in loads.raw_ingest(spark, sf_dir, root=str(tmp_path / "wh")).collect()]
    assert Counter(got) == Counter(expected)


def test_header_audit_accepts_exactly_clean_headers(spark, sf_dir):
    rows = {r.file_name: r for r in loads.export_header_audit(spark, sf_dir).collect()}
    for _, f in _files(sf_dir).iterrows():
        recs = _parse(f["content"])
        names = [_sanitize(n) for n in recs[0]]
        if names[0] == "":
            names[0] = "source_id"
        ok = sorted(names) == sorted(EXPECTED) and names[0] == "source_id"
        assert rows[f["file_name"]].accepted == ok
        assert rows[f["file_name"]].header_columns == len(names)


def test_sanitize_names_laws(spark, sf_dir):
    for r in loads.sanitize_column_names(spark, sf_dir).collect():
        assert r.clean_name == _sanitize(r.raw_name)
        assert _sanitize(r.clean_name) == r.clean_name


def _staged(spark, sf_dir):
    return reports.staging(spark, sf_dir).toPandas()


def test_title_families_match_union_find(spark, sf_dir):
    stg = _staged(spark, sf_dir)
    stg = stg[stg["source_id"].notna()].reset_index(drop=True)
    parent = list(range(len(stg)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for col in ("brief_title", "full_title"):
        for rows in stg[stg[col].notna()].groupby(col).groups.values():
            for other in rows[1:]:
                parent[find(other)] = find(rows[0])
    members = defaultdict(list)
    for row, trial in enumerate(stg["source_id"]):
        members[find(row)].append(int(trial))
    expected = Counter((i, min(m), len(m)) for m in members.values() for i in m)
    assert Counter(map(tuple, families.duplicate_title_families_job(spark, sf_dir).collect())) == expected


def test_connected_components_on_a_long_chain(spark):
    n = 200
    nodes = spark.range(n).withColumnRenamed("id", "node")
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, n - 1) if i != 99], "u long, v long")
    comp = {r.node: r.component for r in families.connected_components(nodes, edges).collect()}
    assert all(comp[i] == 0 for i in range(100))
    assert all(comp[i] == 100 for i in range(100, n))


def _words(t):
    return frozenset(re.findall(r"[^\W_]+", t.lower()))


def test_near_duplicates_match_brute_force(spark, sf_dir):
    stg = _staged(spark, sf_dir)
    stg = stg[stg["source_id"].notna() & stg["full_title"].notna()]
    docs = [(int(i), _words(t)) for i, t in zip(stg["source_id"], stg["full_title"])]
    docs = [(i, w) for i, w in docs if w]
    expected = set()
    for (a, wa), (b, wb) in itertools.combinations(docs, 2):
        if 5 * len(wa & wb) >= 4 * len(wa | wb):
            expected.add((min(a, b), max(a, b)))
    got = similarity.near_duplicate_titles_job(spark, sf_dir).collect()
    pairs = [(r.a_id, r.b_id) for r in got]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == expected
    for r in got:
        wa = dict(docs)[r.a_id]
        wb = dict(docs)[r.b_id]
        assert r.similarity == pytest.approx(len(wa & wb) / len(wa | wb))


def test_approximate_jobs_within_bounds(spark, sf_dir):
    exact = {r.attribute: r.distinct_values for r in reports.cardinality_profile(spark, sf_dir).collect()}
    for r in approximate.approx_cardinality_profile_job(spark, sf_dir).collect():
        e = exact[r.attribute]
        if e <= 100:
            assert r.distinct_values == e
        assert abs(r.distinct_values - e) <= 0.05 * e
    view = reports.trial_view(spark, sf_dir, "condition_name").toPandas()
    f = len(view)
    counts = view["condition_name"].value_counts()
    tenth = sorted(counts.values, reverse=True)[min(9, len(counts) - 1)]
    top = approximate.approx_top_conditions_job(spark, sf_dir).collect()
    assert len(top) == min(10, len(counts))
    assert len({r.condition_name for r in top}) == len(top)
    for r in top:
        assert abs(r.trials - counts[r.condition_name]) <= 0.005 * f
        assert counts[r.condition_name] >= tenth - 0.01 * f
    dates = sorted(d for d in reports.staging(spark, sf_dir).toPandas()["start_date"] if d is not None)
    n = len(dates)
    prev = None
    for r in approximate.approx_start_date_quantiles_job(spark, sf_dir).collect():
        ranks = [k + 1 for k, d in enumerate(dates) if d == r.start_date]
        assert any(abs(k / n - r.quantile) <= 0.01 for k in ranks)
        assert prev is None or r.start_date >= prev
        prev = r.start_date


def _stage_python(df: pd.DataFrame, group_extra=()):
    """Brute-force staging: dedup by content (per extra keys), then clean ids the simple way."""
    key = list(group_extra) + CONTENT
    df = df.copy()
    filled = df[key].astype(object).where(df[key].notna(), "\0NULL")
    df["_k"] = list(map(tuple, filled.values))
    keep = df.sort_values("source_id").groupby("_k", sort=False).head(1)
    return keep


def _to_id(s):
    t = s.strip(" ") if s is not None else None
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def test_incremental_load_matches_batch_loop(spark, sf_dir, tmp_path):
    raw = pd.read_parquet(os.path.join(sf_dir, "trial_export.parquet"))
    upd = pd.read_parquet(os.path.join(sf_dir, "trial_update.parquet"))
    initial = _stage_python(raw)
    ids = {_to_id(s) for s in initial["source_id"]} - {None}
    expected = Counter(_to_id(s) for s in initial["source_id"])
    order = upd[["batch_no", "exported_at"]].drop_duplicates().sort_values(["exported_at", "batch_no"])
    for b in order["batch_no"]:
        staged = _stage_python(upd[upd["batch_no"] == b])
        new = [_to_id(s) for s in staged["source_id"]]
        for i in new:
            if i is None or i not in ids:
                expected[i] += 1
        ids |= {i for i in new if i is not None}
    got = Counter(r.trial_id for r in updates.incremental_load(spark, sf_dir, root=str(tmp_path / "inc")).collect())
    assert got == expected
    again = Counter(r.trial_id for r in updates.incremental_load(spark, sf_dir, root=str(tmp_path / "inc")).collect())
    assert again == expected


def test_weekly_status_stream_matches_watermark_rule(spark, sf_dir, tmp_path):
    from clinstar.streaming.weekly_status import stream_weekly_status_counts

    upd = pd.read_parquet(os.path.join(sf_dir, "trial_update.parquet"))
    batches = upd[["batch_no", "exported_at", "landed_at"]].drop_duplicates().sort_values(["landed_at", "batch_no"])
    kept, latest = [], None
    for _, b in batches.iterrows():
        if latest is None or b["exported_at"] >= latest - pd.Timedelta(days=3):
            kept.append(b["batch_no"])
        latest = b["exported_at"] if latest is None else max(latest, b["exported_at"])
    expected = Counter()
    for b in kept:
        staged = _stage_python(upd[upd["batch_no"] == b])
        for _, r in staged.iterrows():
            status = r["overall_status"]
            status = status.strip(" ") if status is not None else None
            if status is not None and status.lower() in ("", "unknown", "n/a", "na", "null", "none"):
                status = None
            d = r["exported_at"].date()
            week = d - pd.Timedelta(days=d.weekday())
            expected[(week, status)] += 1
    got = {(r.week_start, r.overall_status): r.rows for r in
           stream_weekly_status_counts(spark, sf_dir, root=str(tmp_path / "wk")).collect()}
    assert got == dict(expected)
