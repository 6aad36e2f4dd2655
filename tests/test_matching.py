"""Title families, similar titles, frequent labels and sponsor names on rows made up here."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from clinstar.operators import approximate, families, organizations, similarity


def test_equal_ids_do_not_link_families(spark):
    rows = [(123, "a", None), (123, "b", None), (1, "a", "x"), (2, "b", "y"), (3, None, None), (None, "a", "x")]
    got = families.title_families(spark.createDataFrame(rows, "source_id bigint, brief_title string, full_title string"))
    assert Counter(map(tuple, got.collect())) == Counter([(123, 1, 2), (123, 2, 2), (1, 1, 2), (2, 2, 2), (3, 3, 1)])


def test_a_pair_of_ids_comes_once(spark):
    words = "a study of one drug in ten old patients at home"
    rows = [(5, words), (9, words), (9, words + " again"), (9, words.upper()), (7, "other words"), (8, " - ")]
    got = similarity.near_duplicates(spark.createDataFrame(rows, "source_id bigint, full_title string"))
    assert [tuple(r) for r in got.collect()] == [(5, 9, 1.0)]


def test_few_titles_meet_by_chance(spark):
    """Titles made up of common words: only similar ones may become candidates in numbers."""
    dice = random.Random(7)
    titles = [frozenset(dice.sample(range(120), 20)) for _ in range(1_500)]
    titles += [t - {min(t)} | {999} for t in titles[:40]] + [t - {max(t)} for t in titles[20:60]]
    similar = {(i, j) for (i, a), (j, b) in itertools.combinations(enumerate(titles), 2) if 5 * len(a & b) >= 4 * len(a | b)}
    rows = spark.createDataFrame([(i, " ".join(f"w{w}" for w in t)) for i, t in enumerate(titles)], "source_id bigint, full_title string")
    assert {(r.a_id, r.b_id) for r in similarity.near_duplicates(rows).collect()} == similar and len(similar) >= 80

    found = Counter(w for t in titles for w in t)
    ordered = [sorted((found[w], w) for w in t) for t in titles]
    sets = spark.createDataFrame([([w for _, w in o], [n for n, _ in o]) for o in ordered], "words array<bigint>, found array<int>")
    keys = sets.select(F.explode(similarity.shared_word_keys(F.col("words"), F.col("found"), F.lit(len(titles)))).alias("k"))
    sizes = [r["count"] for r in keys.groupBy("k.key").count().collect()]
    assert sum(n * (n - 1) // 2 for n in sizes) < len(titles) ** 2 / 10


def test_frequent_labels_fill_up_with_equally_frequent_ones(spark):
    labels = spark.range(20_000).selectExpr("cast(id as string) as name")
    rows = approximate.approx_top_k(labels, "name", 10).collect()
    assert [r["rank"] for r in rows] == list(range(1, 11)) and len({r.name for r in rows}) == 10 and {r.trials for r in rows} == {1}
    common = labels.union(spark.range(50).selectExpr("'common' as name"))
    rows = approximate.approx_top_k(common, "name", 3).collect()
    assert len(rows) == 3 and tuple(rows[0]) == (1, "common", 50)
    assert len(approximate.approx_top_k(labels.limit(4), "name", 10).collect()) == 4
    assert approximate.approx_top_k(labels.limit(0), "name", 10).collect() == []


def test_spellings_of_one_sponsor(spark):
    groups = [
        ["Novartis S.A.", "Novartis SA", "NOVARTIS"], ["Acme L.L.C.", "Acme LLC", "The Acme"], ["Bağcı", "Bagci", "BAĞCI"],
        ["Univ. Hosp. of Łódź", "University Hospital of Lodz"], ["---"], ["***"],
    ]
    rows = spark.createDataFrame([(name,) for g in groups for name in g], "organization_full_name string")
    found = {}
    for r in organizations.resolve_organizations(rows).collect():
        found.setdefault(r.organization_key, set()).add(r.organization_full_name)
    assert sorted(map(sorted, found.values())) == sorted(sorted(set(g)) for g in groups)
