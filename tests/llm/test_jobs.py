"""Every job on small tables with odd rows, on empty tables, and the pipeline end to end.

All texts, vectors and URLs are made up for these tests.
"""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from clinstar.llm import jobs

WORDS = "the old river runs past quiet fields and small towns before it meets a wide grey sea in autumn".split()
PROSE = " ".join(WORDS[i * 7 % 19] + " " + WORDS[i * 5 % 17] + "," * (i % 9 == 0) for i in range(80))
DOCUMENTS = [
    (1, PROSE, "en"), (2, PROSE, "en"), (2, PROSE, "en"), (3, PROSE + " again", "en"), (4, None, "en"), (5, "", None),
    (6, " \n\t", "en"), (7, "word", "en"), (8, "$$$ ### | " * 60, "en"), (9, "eins zwei drei vier fünf " * 3000, "de"),
    (10, "привет мир", "ru"), (None, PROSE, "en"), (12, "no space " + "x" * 70_000, None), (13, "\u2581 a\u0000b \U0001f600", "en"),
]
LABELS = [(1, 1), (2, 1), (2, 0), (3, 1), (7, 1), (8, 0), (9, 0), (12, 0), (None, 1), (4, None)]
VECTORS = [
    (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, [0.0, 0.0], 1), (6, None, 1),
    (7, [float("nan"), 1.0], 1), (8, [1.0, None], 1), (9, [0.0, 1.0], 1), (10, [], 1), (1, [1.0, 0.0], 1),
]
PAGES = [
    (1, "https://a.org/x/1?q"), (2, None), (3, "no host"), (4, "http://WWW.Example.com/en/5"), (5, "http://m.example.com/en/"),
    (6, "http://example.com"), (7, "x://b.net/es/9#f"), (7, "x://b.net/es/9#f"), (8, "http://notexample.com/en/"), (9, "://"),
]
JOBS = {
    jobs.embedding_duplicate_groups: VECTORS, jobs.packed_documents: None, jobs.encoded_documents: DOCUMENTS,
    jobs.document_shards: DOCUMENTS, jobs.document_quality_rules: DOCUMENTS, jobs.document_languages: DOCUMENTS,
    jobs.similar_document_groups: DOCUMENTS, jobs.document_probabilities: DOCUMENTS, jobs.document_quality_scores: DOCUMENTS,
    jobs.page_url_verdicts: PAGES, jobs.documents_without_repeats: DOCUMENTS,
}


def _write(spark, folder, keep):
    tables = {
        "documents": (DOCUMENTS, "doc_id bigint, text string, lang string"),
        "labels": (LABELS, "doc_id bigint, quality int"),
        "embeddings": (VECTORS, "vec_id bigint, embedding array<float>, label int"),
        "pages": ([(*row, "<p>text") for row in PAGES], "page_id bigint, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        extra = [(*row, "extra", 1) for row in rows] if keep else []  # columns named like those that jobs make
        spark.createDataFrame(extra, schema + ", held_out string, row int").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("odd"), True)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("empty"), False)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_odd_rows_and_empty_tables(spark, odd, empty, job):
    assert job(spark, empty).collect() == []
    rows = job(spark, odd).collect()
    if JOBS[job]:
        assert Counter(r[0] for r in rows) == Counter(r[0] for r in JOBS[job])


def test_embeddings(spark, odd):
    rows = {r.vec_id: tuple(r)[1:] for r in jobs.embedding_duplicate_groups(spark, odd).collect()}
    assert rows == {1: (1, 1, True), 2: (1, 1, False)} | {i: (0, i, True) for i in range(3, 11)}


def test_urls(spark, odd):
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.page_url_verdicts(spark, odd).collect()}
    assert rows == {
        1: ("a.org", "/x/1", None, "allow"), 2: ("", "", None, "allow"), 3: ("", "", None, "allow"),
        4: ("www.example.com", "/en/5", "www.example.com/en/", "allow"), 5: ("m.example.com", "/en/", "example.com/en/", "block"),
        6: ("example.com", "", None, "allow"), 7: ("b.net", "/es/9", "net/es/", "block"), 8: ("notexample.com", "/en/", "com/", "allow"),
        9: ("", "", None, "allow"),
    }


def test_encoding_restores_texts(spark, odd):
    restored = {r.doc_id: r.restored for r in jobs.encoded_documents(spark, odd).collect()}
    assert {i for i, same in restored.items() if not same} == {13}  # has the sign that stands for a space


def test_similar_documents_and_probabilities(spark, odd):
    groups = {r.doc_id: r.component_id for r in jobs.similar_document_groups(spark, odd).collect()}
    assert groups == {i: i for i in range(4, 14) if i != 11} | {1: 1, 2: 1, 3: 1, None: 1}
    for r in jobs.document_probabilities(spark, odd).collect():
        assert r.score < 0 and r.n_known <= r.n_tokens


def test_pipeline(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = corpus_pipeline.follow_quality_rules(spark, docs, odd)
    assert kept.columns == docs.columns and not {4, 5, 6, 8} & {r.doc_id for r in kept.collect()}
    once = corpus_pipeline.drop_near_duplicates(spark, docs, odd)
    assert Counter(r.doc_id for r in once.collect()) == Counter([1, *range(4, 11), 12, 13, None])
    packed = corpus_pipeline.run(spark, odd).collect()
    assert packed and all(r.offset + r.length <= 4096 for r in packed)
