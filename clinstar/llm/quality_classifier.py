"""A quality classifier: regularised quadratic discriminant analysis of text statistics.

Each text becomes a few statistics, log-transformed so that they are closer to normal.  Both classes
get a mean and a covariance, shrunk towards the pooled covariance and its diagonal.  A text's score
compares its log densities, each from the Mahalanobis distance by the class's Cholesky factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.llm.words import distinct_per_text, find_words, hash_runs, hash_words, slices
from clinstar.sources.shared import keep

STATISTICS = ("words", "word_length", "upper", "digits", "symbols", "marks", "commas", "distinct", "repeated", "lines")
SHRINK_TO_POOLED, SHRINK_TO_DIAGONAL = 0.1, 0.1
EVIDENCE = 20  # shares start from a typical value that counts like so many letters or words
TYPICAL = (0.03, 0.005, 0.01, 0.01, 0.2, 0.9, 0.01, 0.05)
_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>@^~=+_{}[]\\/", "!?", ".,;:", "\n")


def _statistics(column: pa.Array) -> np.ndarray:
    """The transformed statistics of each text, one row per text (null: empty)."""
    kind = np.zeros(256, np.int64)
    for number, letters in enumerate(_KINDS, 1):
        kind[list(letters.encode())] = number
    found = [np.empty((0, len(STATISTICS)))]
    for part in slices(column):
        n = len(part)
        words = find_words(part)
        hashes = hash_words(part, words)
        text = np.repeat(np.arange(n), np.diff(part.offsets))
        kinds = np.bincount(text * (len(_KINDS) + 1) + kind[part.data], minlength=n * (len(_KINDS) + 1)).reshape(n, -1)
        count = words.counts
        distinct = np.diff(distinct_per_text(hashes, words.first)[1])
        runs, first = hash_runs(hashes, words, 3)
        repeated = np.diff(first) - np.diff(distinct_per_text(runs, first)[1])
        size = np.bincount(np.repeat(np.arange(n), count), words.sizes, n)
        upper, digits, symbols, marks, commas, lines = kinds[:, 1:].T
        shares = ((upper, size), (digits, size), (symbols, count), (marks, count), (commas, count), (distinct, count), (repeated, count), (lines, count))
        smoothed = (np.log((k + EVIDENCE * t) / (of + EVIDENCE)) for (k, of), t in zip(shares, TYPICAL, strict=True))
        found.append(np.stack([np.log1p(count), np.log((size + 5 * EVIDENCE) / (count + EVIDENCE)), *smoothed], 1))
    return np.concatenate(found)


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, held_out and ``features``, the transformed statistics of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = pa.array(np.arange(batch.num_rows + 1) * len(STATISTICS), pa.int32())
            features = pa.ListArray.from_arrays(offsets, pa.array(_statistics(batch.column(2)).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), features], names=["doc_id", "held_out", "features"])

    texts = documents.select(F.col("doc_id").cast("bigint"), "held_out", F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id bigint, held_out boolean, features array<double>")


@dataclass
class Discriminant:
    """Class priors, means, inverse Cholesky factors and log determinants."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_roots: np.ndarray


def fit(labelled: DataFrame) -> Discriminant | None:
    """Fit to all rows of ``labelled`` (features, label 0 or 1) by sums that Spark makes.

    Returns None unless both labels occur.
    """
    d = len(STATISTICS)
    x = [F.col("features")[i] for i in range(d)]
    sums = [F.sum(a) for a in x] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(i + 1)]
    rows = {r[0]: np.array(r[1:], float) for r in labelled.groupBy("label").agg(F.count("*"), *sums).collect()}
    if set(rows) != {0, 1}:
        return None
    counts = np.array([rows[k][0] for k in (0, 1)])
    means = np.stack([rows[k][1 : d + 1] / rows[k][0] for k in (0, 1)])
    own = np.zeros((2, d, d))
    for k in (0, 1):
        own[k][np.tril_indices(d)] = rows[k][d + 1 :] / counts[k]
        own[k] = own[k] + np.tril(own[k], -1).T - np.outer(means[k], means[k])
    pooled = np.average(own, axis=0, weights=counts)
    # Fewer rows than dimensions say little about a covariance, so small classes lean on the pool more.
    lean = np.maximum(SHRINK_TO_POOLED, d / (counts + d))[:, None, None]
    spread = (1 - lean) * own + lean * pooled
    diagonal = np.stack([np.diag(np.diag(s)) for s in spread])
    spread = (1 - SHRINK_TO_DIAGONAL) * spread + SHRINK_TO_DIAGONAL * diagonal + 1e-3 * np.eye(d)
    roots = np.linalg.cholesky(spread)
    return Discriminant(counts / counts.sum(), means, np.linalg.inv(roots), np.log(np.diagonal(roots, axis1=1, axis2=2)).sum(1))


def _scores(x: np.ndarray, model: Discriminant | None) -> np.ndarray:
    """The probability of label 1 for each row of statistics; 0.5 without a model."""
    if model is None:
        return np.full(len(x), 0.5)
    distances = ((((x - mean) @ factor.T) ** 2).sum(1) for mean, factor in zip(model.means, model.factors, strict=True))
    bad, good = (np.log(p) - root - d / 2 for p, root, d in zip(model.priors, model.log_roots, distances, strict=True))
    return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def _labelled(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    usable = labels.where("quality in (0, 1) and doc_id is not null")
    return statistics.join(usable.groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label")), "doc_id")


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``documents`` (doc_id, held_out, text), learning from those not held out.

    Returns doc_id, held_out, score (probability of label 1) and predicted (1 from 0.5 on).  ``labels``
    has doc_id and ``quality``.  A doc_id labelled more than once counts once, as 1 if at least half of
    its labels are 1; null labels and ids don't count.  Repeated documents are scored row by row.  Every
    row gets a score, empty and null texts included; it is 0.5 unless both labels occur in training.
    """
    statistics = keep(text_statistics(documents))
    model = fit(_labelled(statistics.where("not held_out"), labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _scores(batch.column(2).flatten().to_numpy().reshape(-1, len(STATISTICS)), model)
            columns = [batch.column(0), batch.column(1), pa.array(score), pa.array((score >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "score", "predicted"])

    return statistics.mapInArrow(run, "doc_id bigint, held_out boolean, score double, predicted int")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` with a score of at least 0.5, learning from all labels."""
    model = fit(_labelled(text_statistics(documents.select("doc_id", "text", F.lit(False).alias("held_out"))), labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(_statistics(batch.column("text")), model) >= 0.5))

    return documents.mapInArrow(run, documents.schema)
