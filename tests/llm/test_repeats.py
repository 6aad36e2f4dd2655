"""Periodic runs, repeated passages and hard negatives against brute force; all rows are made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinstar.llm import hard_negatives, repeated_passages, word_runs


def test_transform_has_an_inverse():
    x = np.random.default_rng(1).integers(0, word_runs.PRIME, (3, 16)).astype(np.uint64)
    assert (word_runs.transform(word_runs.transform(x), inverse=True) == x).all()


def _runs(words):
    """Longest stretches of each period; of equal stretches the smallest period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((start, length, q) for (start, length), q in found.items())


def _periodic(rng):
    words = []
    while len(words) < rng.randrange(1, 120):
        period = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.randrange(1, 12))]
        words += (period * 8)[: rng.randrange(1, 7 * len(period) + 2)]
    return words


def test_runs_match_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        texts = [_periodic(rng) for _ in range(3)] + [[]]
        first = np.cumsum([0, *map(len, texts)])
        found = np.stack(word_runs.find_runs(np.array(sum(texts, [])), first), 1).tolist()
        assert found == [[t, *r] for t, words in enumerate(texts) for r in _runs(words)]


def test_runs_are_cut_to_one_period(spark):
    texts = ["x " + "a\tB " * 5 + "y", "no no no no no", "NO no NO no NO no", None, "", "spam " * 100_000, "é é é é"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in word_runs.collapse_runs(table, "doc_id").collect()]
    first = (0, [(1, 10, 2)], "x a B y")
    assert sorted(found) == sorted([
        first, first, (1, [], "no no no no no"), (2, [], "NO no NO no NO no"), (3, [], ""), (4, [], ""), (5, [(0, 100_000, 1)], "spam"), (6, [], texts[6]),
    ])


@pytest.mark.parametrize("length", [16, 50, 57])
def test_suffixes_are_ranked_like_their_strings(length):
    rng = np.random.default_rng(length)
    for size in (length, 90, 300):
        data = rng.integers(0, 2, max(size, length)).astype(np.uint8)
        data[len(data) // 2 :] = data[: len(data) - len(data) // 2]
        at = rng.permutation(len(data) - length + 1)
        strings = [data[i : i + length].tobytes() for i in at]
        assert repeated_passages.suffix_ranks(data, at, length).tolist() == [sum(x < y for x in strings) for y in strings]


def _without_repeats(rows, length=50):
    """For each row its removed stretches and the bytes left."""
    seen, result = {}, []
    for doc_id, text in rows:
        text = (text or "").encode()
        for i in range(len(text) - length + 1):
            seen.setdefault(text[i : i + length], set()).add(float("inf") if doc_id is None else doc_id)
    least = {s: min(ids) for s, ids in seen.items()}
    for doc_id, text in rows:
        own, text = float("inf") if doc_id is None else doc_id, (text or "").encode()
        gone = {i + k for i in range(len(text) - length + 1) if least[text[i : i + length]] < own for k in range(length)}
        edges = [i for i in range(len(text) + 1) if (i in gone) != (i - 1 in gone)]
        result.append((doc_id, len(text), list(zip(edges[::2], edges[1::2])), bytes(b for i, b in enumerate(text) if i not in gone)))
    return result


@pytest.mark.parametrize("common", [10_000, 3])
def test_repeats_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 5_000)
    rng = random.Random(common)
    words = ["river", "é", "stone", "a", "old", "mill", "harbour", "and", "日本", "1999"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [prose(n) for n in (9, 10, 12, 40, 300)]
    rows = [(i, prose(rng.randrange(20)) + rng.choice(passages)[rng.randrange(9) :] + prose(rng.randrange(30))) for i in range(120)]
    beat = lambda n: prose(3) * n  # the same bytes again and again
    rows += [(130 + i, prose(4) + t[i:] + prose(5)) for t in (beat(9), beat(20), "ab" * 60, prose(2) * 30) for i in range(5)]
    rows += [(200, rows[3][1]), (201, rows[3][1]), (5, passages[3]), (None, passages[4]), (None, passages[4]), (300, None), (301, ""), (302, "a" * 200), (303, "a" * 51)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    found = [(r.doc_id, r.n_bytes, [(s.start, s.start + s.length) for s in r.removed], bytes(r.kept)) for r in found]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(found, key=order) == sorted(_without_repeats(rows), key=order)


def test_table_sums_are_inner_products():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-300, 300, (7, 13)), rng.integers(-500, 300, (30, 13))
    assert (hard_negatives.scores(hard_negatives.subset_sums(a), hard_negatives.bit_planes(b)) == a @ b.T).all()


def _hard_negatives(rows, is_anchor):
    result = []
    whole = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v, _ in rows}
    label = {i: k for i, _, k in rows}
    for anchor in filter(is_anchor, whole):
        best = sorted((-int(whole[anchor] @ v), i) for i, v in whole.items() if i != anchor)
        for score, positive in [x for x in best if label[x[1]] == label[anchor]][:5]:
            near = [x for x in best if label[x[1]] != label[anchor] and 80 * -score <= 100 * -x[0] <= 100 * -score]
            result += [(anchor, positive, k, i, -score, -s) for k, (s, i) in enumerate(near[:5], 1)]
    return sorted(result)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES_AT_ONCE", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 10)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12))
    rows = [(i, (centres[i % 4] + rng.normal(size=12) * 0.3).round(1).tolist(), int(rng.integers(3))) for i in range(330)]
    odd = [(1000, None, 1), (1010, [], 1), (1020, [float("nan")] * 12, 1), (1030, [None] * 12, 1), (1040, [1.0] * 12, None), (None, [1.0] * 12, 1), rows[10], rows[20]]
    table = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id bigint, embedding array<float>, label int, rank int")
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    expected = _hard_negatives(rows, lambda i: i % 10 == 0)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
