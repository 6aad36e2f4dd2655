"""Languages of whole texts, also where one text mixes several.

A word is a run of letters.  Its script narrows the languages that it can be in; each candidate scores
it by the letter trigrams seen in that language's training texts.  A Viterbi search over the words,
which pays ``SWITCH`` for each change of language, then labels spans.  Trigrams are counted in a fixed
number of buckets, so a model has the same size whatever it was trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.llm.words import Texts, slices

BUCKETS = 1 << 16
SWITCH = 12.0
EXCLUDED = -40.0  # log score of a word in a language that doesn't use its script
USED_SCRIPT = 0.01  # a language uses a script that holds this share of its letters

# First and last code point of the letters of each script; Latin is 0, other letters are the last one.
SCRIPTS = (
    ((0x0041, 0x024F), (0x1E00, 0x1EFF)),  # Latin
    ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),  # Greek
    ((0x0400, 0x052F),),  # Cyrillic
    ((0x0530, 0x058F),),  # Armenian
    ((0x0590, 0x05FF),),  # Hebrew
    ((0x0600, 0x077F), (0xFB50, 0xFEFF)),  # Arabic
    ((0x0900, 0x097F),),  # Devanagari
    ((0x0980, 0x0DFF),),  # other scripts of India
    ((0x0E00, 0x0E7F),),  # Thai
    ((0x10A0, 0x10FF),),  # Georgian
    ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),  # Hangul
    ((0x3040, 0x30FF),),  # Kana
    ((0x3400, 0x9FFF), (0x20000, 0x3FFFF)),  # Han
)


@dataclass
class _Letters:
    """Letter runs of some texts; run ``i`` starts at letter ``first[i]``."""

    buckets: np.ndarray  # trigram bucket of each letter
    scripts: np.ndarray  # script of each run
    first: np.ndarray
    text: np.ndarray  # text of each run
    at: np.ndarray  # place of each run in its text, in code points
    sizes: np.ndarray


def _letters(texts: Texts) -> _Letters:
    points = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.offsets]
    lower = np.zeros(0x110000, np.uint32)  # 0 for what isn't a letter
    for point in np.flatnonzero(np.bincount(points, minlength=1)):
        letter = chr(point)
        lower[point] = ord(letter.lower()[0]) if letter.isalpha() else 0
    low = np.concatenate([[0], lower[points], [0]]).astype(np.uint32)
    inside = low > 0
    new = inside[1:-1] & ~inside[:-2]
    cuts = begins[1:-1][begins[1:-1] < len(points)]
    new[cuts] = inside[1:-1][cuts]
    letter = np.flatnonzero(inside[1:-1])
    starts = np.flatnonzero(new)
    code = low[letter] * np.uint32(0x9E3779B1) + low[letter + 1] * np.uint32(0x85EBCA77) + low[letter + 2] * np.uint32(0xC2B2AE3D)
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    scripts = np.full(len(starts), len(SCRIPTS))
    for number, ranges in enumerate(SCRIPTS):
        for low_end, high_end in ranges:
            scripts[(points[starts] >= low_end) & (points[starts] <= high_end)] = number
    first = np.searchsorted(letter, starts)
    text = np.searchsorted(begins, starts, "right") - 1
    sizes = np.diff(np.append(first, len(letter)))
    return _Letters((code >> np.uint32(16)).astype(np.int64), scripts, first, text, starts - begins[text], sizes)


@dataclass
class LanguageModel:
    """``languages`` in order; log scores of trigram buckets, and which scripts each language uses."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


def train(documents: DataFrame) -> LanguageModel:
    """Learn from every ``text`` with a ``lang``; rows where either is null add nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = BUCKETS + len(SCRIPTS) + 1
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            language = names.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            total = np.zeros(len(names.dictionary) * wide, np.int64)
            for part in slices(batch.column(0)):
                found = _letters(part)
                own = language[part.first + found.text] * wide
                total += np.bincount(np.repeat(own, found.sizes) + found.buckets, minlength=len(total))
                total += np.bincount(own + BUCKETS + found.scripts, found.sizes, len(total)).astype(np.int64)
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(seen // wide)), pa.array(seen % wide), pa.array(total[seen])],
                names=["lang", "bucket", "n"],
            )

    labelled = documents.where("text is not null and lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = labelled.mapInArrow(run, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = counts["lang"].to_numpy()
    languages = sorted(set(names))
    table = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    table[counts["bucket"].to_numpy(), np.searchsorted(languages, names) if languages else []] = counts["n"].to_numpy()
    letters, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    scores = np.log(letters / letters.sum(0)).astype(np.float32)
    return LanguageModel(languages, scores, scripts > USED_SCRIPT * scripts.sum(0))


def _viterbi(scores: np.ndarray, counts: np.ndarray, switch: float) -> np.ndarray:
    """The best language of each word; all texts advance together, word by word."""
    order = np.argsort(-counts, kind="stable")
    begins = (np.cumsum(counts) - counts)[order]
    sorted_counts = counts[order]
    steps = int(sorted_counts[0]) if len(counts) else 0
    active = np.searchsorted(-sorted_counts, -np.arange(steps), "left")
    best = np.zeros((len(counts), scores.shape[1]), np.float32)
    from_best = np.zeros(len(scores), np.int16)
    switched = np.zeros(scores.shape, bool)
    for step in range(steps):
        rows = begins[: active[step]] + step
        own = best[: active[step]]
        top = own.argmax(1)
        other = own[np.arange(len(own)), top][:, None] - switch
        from_best[rows] = top
        switched[rows] = own < other
        np.maximum(own, other, out=own)
        own += scores[rows]
    labels = np.zeros(len(scores), np.int16)
    state = best.argmax(1)
    for step in range(steps - 1, -1, -1):
        rows = begins[: active[step]] + step
        own = state[: active[step]]
        labels[rows] = own
        state[: active[step]] = np.where(switched[rows, own], from_best[rows], own)
    return labels


def label(documents: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """Label each whole text: doc_id, held_out, lang_pred, score and spans.

    ``lang_pred`` is the language with most letters (ties: the first by name), ``score`` the share of
    letters in it, and ``spans`` the stretches in one language, in code points.  A null text, or one
    without letters, is ``und`` with score 0 and no spans; so is every text if nothing was learnt.
    """
    languages, table, uses = model.languages, model.scores, model.uses
    excluded = np.where(uses | ~uses.any(1, keepdims=True), 0, EXCLUDED).astype(np.float32)
    shared = documents.sparkSession.sparkContext.broadcast((table, excluded))
    span = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("length", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, excluded = shared.value
        names = pa.array([*languages, "und"], pa.string())
        for batch in batches:
            scores, text, at, sizes = [], [], [], []
            for part in slices(batch.column(2)):
                found = _letters(part)
                if languages and len(found.first):
                    scores.append(np.add.reduceat(table[found.buckets], found.first) + excluded[found.scripts])
                    text.append(found.text + part.first)
                    at.append(found.at)
                    sizes.append(found.sizes)
            rows = batch.num_rows
            if not scores:
                labels, text, at, sizes = np.empty(0, np.int64), *(np.empty(0, np.int64) for _ in range(3))
            else:
                text, at, sizes = np.concatenate(text), np.concatenate(at), np.concatenate(sizes)
                labels = _viterbi(np.concatenate(scores), np.bincount(text, minlength=rows), switch).astype(np.int64)
            wide = max(1, len(languages))
            letters = np.bincount(text * wide + labels, sizes, rows * wide).reshape(rows, wide)
            total = letters.sum(1)
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (labels[1:] != labels[:-1]))[: len(text)])
            last = np.append(new[1:], len(text))[: len(new)] - 1
            spans = pa.StructArray.from_arrays([names.take(pa.array(labels[new])), pa.array(at[new]), pa.array(at[last] + sizes[last] - at[new])], fields=list(span))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    names.take(pa.array(np.where(total > 0, letters.argmax(1), len(languages)))),
                    pa.array(letters.max(1) / np.maximum(total, 1)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(text[new], np.arange(rows + 1)), pa.int32()), spans),
                ],
                names=["doc_id", "held_out", "lang_pred", "score", "spans"],
            )

    schema = "doc_id bigint, held_out boolean, lang_pred string, score double, spans array<struct<lang:string,start:bigint,length:bigint>>"
    return documents.select(F.col("doc_id").cast("bigint"), "held_out", F.col("text").cast("string")).mapInArrow(run, schema)
