"""Methods against brute force, round trips and held-out accuracy, on rows made up here or small tables."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinstar.llm import class_model, embedding_duplicates, jobs, language_spans, packing, piece_encoding, sharding, similarity_join, url_templates
from clinstar.llm.components import connected_components
from clinstar.llm.words import find_words, slices


def test_words_are_cut_at_ascii_space_only():
    texts = ["a b", None, "", " \x0b", "é\u00a0x  y", "end"]
    counts = [n for part in slices(pa.array(texts), max_bytes=3) for n in find_words(part).counts]
    assert counts == [len((t or "").encode().split()) for t in texts]


def test_search_connects_what_brute_force_connects():
    rng = random.Random(1)
    base = rng.sample(range(10_000), 40)
    sets = sorted(({*rng.sample(base, 40 - k % 6), *rng.sample(range(10_000), k % 5)} for k in range(120)), key=len)
    found = similarity_join.similar_sets([len(s) for s in sets], [list(s) for s in sets], Fraction(4, 5))

    def groups(links):
        parent = list(range(len(sets)))
        for a, b in links:
            a, b = parent[a], parent[b]
            parent = [min(a, b) if p in (a, b) else p for p in parent]
        return parent

    links = [(a, b) for a in range(len(sets)) for b in range(a) if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    assert groups(found) == groups(links) and set(found) <= set(links)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_placing_fills_sequences_without_gaps():
    rng = random.Random(2)
    lengths = [rng.randint(1, 64) for _ in range(3_000)]
    sequence, offset = packing.place(lengths, 64)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 64 and len(filled) <= 1.01 * sum(lengths) / 64 + 1
    assert sorted(offset[sequence == 0]) == [0, *np.cumsum([lengths[i] for i in np.lexsort((offset, sequence)) if sequence[i] == 0])[:-1]]


def test_streaming_search_finds_the_cheapest_cut():
    pieces = piece_encoding.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = ["▁internationalisation", "▁" + "abcde" * 40, "日本", "▁x", "▁the"]
    together = dict(piece_encoding.WordEncoder(pieces)(words))
    for word in words:
        ids = list(piece_encoding.stream_encode(word, pieces))
        cost = [0.0]
        for end in range(1, len(word) + 1):
            own = piece_encoding.BYTE_COST * len(word[end - 1].encode()) + cost[end - 1]
            known = [cost[b] + pieces.costs[word[b:end]][1] for b in range(end) if word[b:end] in pieces.costs]
            cost.append(min(known, default=own))
        price = {number: value for number, value in pieces.costs.values()}
        assert abs(sum(price.get(i, piece_encoding.BYTE_COST) for i in ids) - cost[-1]) < 1e-6
        assert b"".join(pieces.texts[i] for i in ids).decode() == word.replace("▁", " ")
        assert together[word] == np.array(ids, "<i4").tobytes()


def test_encoding_memory_does_not_grow_with_the_batch():
    pieces = piece_encoding.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(4)
    words = ["".join(rng.choices("aeinorst", k=7)) for _ in range(500)]

    def peaks(rows):
        texts = pa.record_batch([pa.array([" ".join(rng.choices(words, k=200)) for _ in range(rows)])], ["text"])
        encoded = pa.Table.from_batches(piece_encoding.encode_batches([texts], pieces)).combine_chunks().to_batches()[0]
        found = []
        for batch, work, model in ((texts, piece_encoding.encode_batches, pieces), (encoded, piece_encoding.decode_batches, pieces.texts)):
            made = work([batch.slice(0, 1), batch], model)
            next(made)  # what is set up once doesn't count
            tracemalloc.start()
            assert sum(part.num_rows for part in made) == rows
            found.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
        return found

    for few, many in zip(peaks(600), peaks(3_000), strict=True):
        assert many < 1.5 * few


def test_words_keep_their_ids_when_others_are_forgotten(monkeypatch):
    pieces = piece_encoding.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [f"the word{i % 7} x{i}\n  the▁end " for i in range(60)] + [None, ""]
    batch = pa.record_batch([pa.array(texts)], ["text"])
    expected = [row for part in piece_encoding.encode_batches([batch], pieces) for row in part.column("ids").to_pylist()]
    monkeypatch.setattr(piece_encoding, "REMEMBERED", 10)
    monkeypatch.setattr(piece_encoding, "TEXTS", 3)
    assert [row for part in piece_encoding.encode_batches([batch], pieces) for row in part.column("ids").to_pylist()] == expected
    assert expected[-2:] == [None, []]


def test_exchange_separates_words_of_two_languages():
    bigrams = np.kron(np.eye(2), np.full((6, 6), 20.0)) + 1
    of = class_model.exchange_classes(bigrams, 2)
    assert len(set(of[:6])) == len(set(of[6:])) == 1 and of[0] != of[6]


def test_exchange_ends_where_no_single_move_helps():
    rng = np.random.default_rng(8)
    for _ in range(20):
        bigrams = rng.integers(0, 4, (9, 9)).astype(float)
        of = class_model.exchange_classes(bigrams, 3)

        def fit(of):
            member = np.eye(3)[of]
            between = member.T @ bigrams @ member
            return sum((x * np.log(np.maximum(x, 1))).sum() * sign for x, sign in ((between, 1), (between.sum(0), -1), (between.sum(1), -1)))

        moves = [np.where(np.arange(9) == u, k, of) for u in range(9) for k in range(3)]
        assert max(map(fit, moves)) < fit(of) + 1e-6


def test_every_word_has_a_class_and_probabilities_add_up(spark, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT", 20)  # most words are looked up in the table of all words
    monkeypatch.setattr(class_model, "WORD_UNITS", 10)
    monkeypatch.setattr(class_model, "UNITS", class_model.ENDINGS + 11)
    monkeypatch.setattr(class_model, "END_UNIT", class_model.ENDINGS + 10)
    rng = random.Random(4)
    kinds = [[f"{kind}{i}" for i in range(60)] for kind in ("noun", "verb")]  # they take turns
    texts = [" ".join(rng.choice(kinds[i % 2]) for i in range(rng.randrange(40))) for _ in range(80)] + [None, "", "Noun1  NOUN1\tx"]
    rows = spark.createDataFrame([(i, i % 7 == 2, t) for i, t in enumerate(texts)], "doc_id bigint, held_out boolean, text string")
    model = class_model.train(rows.where("not held_out"), classes=4)

    words = {r.word: r for r in model.words.collect()}
    for before in range(4):
        seen = sum(r.n * 10 ** (model.transition[before, r["class"]] - model.share[r["class"]]) for r in words.values())
        assert abs(seen + 10 ** model.unseen[before] - 1) < 1e-9

    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 7 != 2 for w in t)
    assert len(words) == model.vocabulary == len(counts) and model.tokens == sum(counts.values())
    for r in class_model.score(rows, model).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (model.tokens + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own)) and abs(r.base_score - base) < 1e-6
        part = next(slices(pa.array([texts[r.doc_id]], pa.string())))
        codes = class_model._tokens(part, find_words(part))[0]
        before = class_model._classes_before(codes, model.unit_words, model.unit_class)
        logs = [
            model.transition[b, words[c]["class"]] + math.log10(words[c].n) - model.share[words[c]["class"]] if c in words else model.unseen[b]
            for c, b in zip(codes.tolist(), before, strict=True)
        ]
        assert abs(r.score - sum(logs)) < 1e-6


def test_no_word_fits_another_class_better(spark):
    rng = np.random.default_rng(6)
    drawn = [(rng.choice(5, rng.integers(1, 9), p=[0.6, 0.1, 0.1, 0.1, 0.1]) + i % 3) % 5 for i in range(90)]
    contexts = [sorted(Counter(d.tolist()).items()) for d in drawn]
    table = spark.createDataFrame([(c, 1) for c in contexts], "context array<struct<before: int, n: bigint>>, words bigint")
    start = rng.integers(1, 9, (5, 3)).astype(float)
    start = np.pad(start, ((0, 0), (0, 2)))
    settled = class_model._settle(table, start)

    def counted(of):
        total = np.zeros((5, 5))
        for context, k in zip(contexts, of, strict=True):
            for before, n in context:
                total[before, k] += n
        return total

    def choose(t):
        fit = np.log(t + 1e-3) - np.log(t.sum(0) + 5e-3)
        return [max((k for k in range(5) if t[:, k].sum()), key=lambda k: sum(n * fit[b, k] for b, n in c)) for c in contexts]

    assert (settled == counted(choose(settled))).all() and len(set(choose(settled))) == 3


def test_held_out_results(spark, sf_dir):
    languages = jobs.document_languages(spark, sf_dir).where("held_out").select("doc_id", "lang_pred")
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").join(languages, "doc_id")
    assert truth.where("lang = lang_pred").count() >= 0.95 * truth.count()
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = jobs.document_quality_scores(spark, sf_dir).where("held_out").join(labels, "doc_id")
    assert scored.where("predicted = quality").count() >= 0.95 * scored.count()
    judged = jobs.document_quality_rules(spark, sf_dir).drop("quality").where("not base_failed").join(labels, "doc_id")
    assert judged.where("kept = (quality = 1)").count() >= 0.95 * judged.count()
    model = jobs.document_probabilities(spark, sf_dir).where("held_out")
    assert model.where("score > base_score").count() >= 0.9 * model.count()


def test_shards_are_even_and_keep_groups(spark, sf_dir):
    rows = jobs.document_shards(spark, sf_dir).toPandas()
    sizes = rows.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert len(sizes) == 40 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["nunique"] == sizes["count"]).all() and (sizes["max"] + 1 == sizes["count"]).all()
    assert (rows.groupby(["text_crc32", "size"]).shard.nunique() == 1).all()


def test_groups_are_cut_only_where_no_shard_can_hold_them(spark):
    # Made up: a third of all rows is one group; the others are pairs, which leave no room to move alone.
    third = F.when(F.col("id") < 2_000, -1).otherwise(F.floor(F.col("id") / 2))
    for group, most in ((third, 14), (F.floor(F.col("id") / 2), 1)):
        rows = sharding.even_shards(spark.range(6_000).withColumn("g", group), ["g"], 40).toPandas()
        assert (rows.groupby("shard").slot.agg(["count", "nunique"]) == 150).all(axis=None)
        spread = rows.groupby("g").shard.nunique().sort_values()
        assert spread.iloc[-1] == most and spread.iloc[-2] == 1


def test_bad_templates_are_blocked_and_their_siblings_are_not(spark):
    # Made-up pages: /a/.../shop/<number> holds junk on one host, /a/.../news/<number> doesn't.
    deep = "/".join("abcdefgh")
    junk, prose = "<script>var x='***'</script><p>Buy### now*** $$$", "<p style='a'>Plain words &amp; more</p><!-- ### -->"
    rows = [(i, f"http://shop.org/{deep}/shop/{i}", junk if i % 10 else prose) for i in range(60)]
    rows += [(100 + i, f"http://shop.org/{deep}/news/{i}", prose) for i in range(60)]
    rows += [(200, f"http://shop.org/{deep}/shop/new", None), (201, "http://other.org/shop/1", junk), (202, None, None), (203, f"http://shop.org/{deep}/shop/1", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = url_templates.judge(pages, [("allow", "shop.org", f"/{deep}/shop/7")], url_templates.is_junk(F.col("html"))).collect()
    allowed = {7, *range(100, 160), 201, 202}
    assert {r.page_id: r.verdict for r in found} == {i: "allow" if i in allowed else "block" for i, _, _ in rows}


def test_near_copies_move_together(spark):
    rng = random.Random(9)
    texts = []
    for family in range(300):
        words = [f"w{rng.randrange(5_000)}" for _ in range(60)]
        for _ in range(1 + family % 5):
            words[rng.randrange(60)] = "changed"
            texts.append((family, " ".join(words)))
    rows = spark.createDataFrame([*texts, (-1, None), (-1, ""), texts[0]], "family int, text string")
    placed = sharding.even_shards(sharding.with_links(rows), ["text"], 10).toPandas()
    sizes = placed.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["max"] + 1 == sizes["nunique"]).all()

    def cut(shards):  # pairs of one family in different shards
        return sum((a != b) for _, own in shards.groupby(placed.family) for i, a in enumerate(own) for b in list(own)[:i])

    assert cut(placed.shard) < 0.1 * cut(placed.text.fillna("").map(hash) % 10)


def test_results_replace_columns_of_their_name_and_keep_others(spark):
    rows = spark.createDataFrame([(i, 5, "mine", 7) for i in range(9)], "row int, length int, slot string, offset int")
    packed = packing.pack(rows, 10).collect()
    assert sorted(r.row for r in packed) == list(range(9)) and sorted(r.offset for r in packed) == [0] * 5 + [5] * 4
    placed = sharding.even_shards(rows, ["row"], 3)
    assert placed.columns == ["row", "length", "offset", "shard", "slot"] and sorted(r.slot for r in placed.collect()) == [0, 0, 0, 1, 1, 1, 2, 2, 2]


def test_full_shards_exchange_groups():
    held, cut = sharding.balance({3: [1, 1], 2: [2, 1]}, [6, 6])
    assert not cut and sorted([{n: k for n, k in own.items() if k} for own in held], key=str) == [{2: 3}, {3: 2}]


def test_pairs_at_the_wanted_cosine_share_a_bucket(spark):
    # Made up: 20,000 pairs of random vectors, each pair at a cosine of 0.98.
    random = np.random.default_rng(3)
    x, other = random.standard_normal((2, 20_000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    other -= (other * x).sum(1, keepdims=True) * x
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    vectors = np.concatenate([x, 0.98 * x + np.sqrt(1 - 0.98**2) * other])
    table = pa.table({"id": np.arange(len(vectors)), "label": np.ones(len(vectors), np.int64), "vector": list(vectors)})
    found = embedding_duplicates._buckets(spark.createDataFrame(table), embedding_duplicates.table_count(0.98)).toArrow().sort_by("id")
    keys = found["keys"].combine_chunks().flatten().to_numpy().reshape(2, len(x), -1)
    assert (keys[0] == keys[1]).any(1).all()
    assert not (keys[0] == keys[1])[:, :40].any(1).all()  # 40 tables are too few


@pytest.mark.parametrize("block", [2_000, 20])
def test_links_between_vectors_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    monkeypatch.setattr(embedding_duplicates, "PLACES", 500)
    rng = np.random.default_rng(11)
    rows = []
    for size, spread in ((40, 0.12), (60, 0.08), (30, 0.1)):
        centre = rng.normal(size=32)
        rows += [(len(rows) + i, (centre + rng.normal(size=32) * spread).tolist(), i % 2) for i in range(size)]
    rows += [(500 + i, v, label) for i, (_, v, label) in enumerate(rows[:9])] + [(600, [1.0, 2.0], 0), (601, [2.0, 4.0], 0)]
    found = embedding_duplicates.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), 0.98)

    def near(a, b):
        x, y = np.array(a[1]), np.array(b[1])
        return a[0] != b[0] and a[2] == b[2] and len(x) == len(y) and x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.98

    links = {a[0]: {b[0] for b in rows if near(a, b)} for a in rows}
    least = {i: i for i in links}
    for _ in rows:
        least = {i: min([least[i], *(least[j] for j in links[i])]) for i in links}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {i: (len(links[i]), least[i]) for i in links}
    assert 3 < len(set(least.values())) < len(rows) - 20


def test_words_find_their_language_among_200():
    scores = np.zeros((6, 200), np.float32)
    scores[:3, 150] = scores[3:, 199] = 9
    assert language_spans._viterbi(scores, np.array([6]), 1.0).tolist() == [150] * 3 + [199] * 3
