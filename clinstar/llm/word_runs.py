"""Periodic runs of words: stretches that repeat the same few words over and over.

A run with period q holds at least four periods.  For q between B and 2B, B a power of two, it therefore
holds two neighbouring blocks of B words that come again q words later.  So, scale by scale, every block
is searched in the window behind it: the sum of squared differences between the block and each place of
the window is a convolution, worked out exactly by number-theoretic transforms, and is zero where the
block occurs.  Each distance at which two neighbouring blocks recur is then a seed, and comparing the text
with itself at that distance gives the whole run.

Blocks with a word that doesn't come again soon enough can't be part of such a run and are left out first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.llm.words import find_words, hash_words, slices

LEAST_PERIODS, LEAST_WORDS = 4, 6
PRIME, ROOT = 2_013_265_921, 31  # 15 * 2**27 + 1 and a generator of its units
VALUES_AT_ONCE = 1 << 20
SLICE_BYTES = 2_000_000


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo PRIME."""
    powers = np.ones(count, np.uint64)
    done = 1
    while done < count:
        powers[done : 2 * done] = powers[: min(done, count - done)] * np.uint64(pow(base, done, PRIME)) % PRIME
        done *= 2
    return powers


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row of ``x``; rows have a power of two of values.

    Results come in bit-reversed order, which the inverse expects, so nothing is ever reordered.
    """
    rows, size = x.shape
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    p = np.uint64(PRIME)
    if not inverse:
        width = size
        while width > 1:
            parts = x.reshape(rows, size // width, 2, width // 2)
            a, b = parts[:, :, 0], parts[:, :, 1]
            x = np.stack([(a + b) % p, (a + p - b) % p * _powers(pow(root, size // width, PRIME), width // 2) % p], 2)
            width //= 2
        return x.reshape(rows, size)
    root, width = pow(root, -1, PRIME), 2
    while width <= size:
        parts = x.reshape(rows, size // width, 2, width // 2)
        a, b = parts[:, :, 0], parts[:, :, 1] * _powers(pow(root, size // width, PRIME), width // 2) % p
        x = np.stack([(a + b) % p, (a + p - b) % p], 2)
        width *= 2
    return x.reshape(rows, size) * np.uint64(pow(size, -1, PRIME)) % p


def recurrences(words: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks recur: block starts and distances from ``size`` up to ``2 * size``.

    ``words`` holds numbers below PRIME, at least ``3 * size`` of them behind each block's start.
    """
    starts, distances = [], []
    step = max(1, VALUES_AT_ONCE // (2 * size))
    for part in (blocks[i : i + step] for i in range(0, len(blocks), step)):
        block = words[part[:, None] + np.arange(size)]
        window = words[part[:, None] + np.arange(size, 3 * size)]
        turned = np.zeros_like(window)
        turned[:, -np.arange(size)] = block  # a convolution with the turned block compares it at every place
        product = transform(transform(turned) * transform(window) % PRIME, inverse=True)[:, :size]
        squares = np.cumsum(np.pad(window * window % PRIME, ((0, 0), (1, 0))), 1)
        squares = squares[:, size : 2 * size] - squares[:, :size] + (block * block % PRIME).sum(1, keepdims=True)
        row, distance = np.nonzero(squares % PRIME == 2 * product % PRIME)
        starts.append(part[row])
        distances.append(distance + size)
    return (np.concatenate(starts), np.concatenate(distances)) if starts else (blocks, blocks)


def _stretches(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches that keep ``period``, if they are long enough for a run."""
    same = np.flatnonzero(np.diff(np.concatenate([[False], words[:-period] == words[period:], [False]])))
    starts, ends = same[::2], same[1::2] + period
    long = ends - starts >= max(LEAST_WORDS, LEAST_PERIODS * period)
    return starts[long], ends[long]


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """All runs of some texts: text, start, length and smallest period, ordered by text, start and period.

    ``words`` are any 64-bit codes of words; text ``i`` has those from ``first[i]`` to ``first[i + 1]``.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((words, text))
    new = np.ones(len(words), bool)
    new[1:] = (np.diff(words[order]) != 0) | (np.diff(text[order]) != 0)
    codes = np.empty(len(words), np.int64)
    codes[order] = np.cumsum(new)  # words of different texts have different numbers
    wait = np.full(len(words), len(words))  # how many words later each one comes again
    again = np.flatnonzero(~new)
    wait[order[again - 1]] = order[again] - order[again - 1]

    longest = int(np.diff(first).max(initial=0))
    runs = {}
    # For each word the run around it that reaches furthest: its end and its period.
    reach, period_of = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    size = 1
    padded = None
    while LEAST_PERIODS * size <= longest:
        starts = np.arange(0, len(words), size)
        blocks = starts[np.maximum.reduceat(wait, starts) < 2 * size]
        if len(blocks):
            if padded is None or len(padded) < len(words) + 3 * size:
                padded = np.concatenate([codes, np.zeros(3 * size, np.int64)]).astype(np.uint64)
            start, distance = recurrences(padded, blocks, size)
            # Inside a known run, distances that are multiples of its period show the same run again.
            known = (start + size + distance <= reach[start]) & (distance % period_of[start] == 0)
            start, distance = start[~known], distance[~known]
            pair = start // size * (2 * size) + distance
            two = np.isin(pair + 2 * size, pair)  # the next block recurs at the same distance
            for t, q in np.unique(np.stack([text[start[two]], distance[two]], 1), axis=0):
                for a, b in zip(*_stretches(codes[first[t] : first[t + 1]], q), strict=True):
                    if (t, a, b) not in runs:
                        runs[t, a, b] = q  # sizes and distances rise, so the first period is the smallest
                        here = slice(first[t] + a, first[t] + b)
                        further = reach[here] < first[t] + b
                        period_of[here][further] = q
                        reach[here][further] = first[t] + b
        size *= 2
    found = np.array([(t, a, b - a, q) for (t, a, b), q in runs.items()], np.int64).reshape(-1, 4)
    return tuple(found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))].T)


def collapse_runs(documents: DataFrame, *keep: str) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    Returns the columns ``keep``, ``runs`` (start, length and period in words, ordered by start and
    period) and ``collapsed`` (the words left, joined by single spaces).  A run has at least four
    periods and six words and is as long as it can be.  A null or empty text has no runs and an empty
    ``collapsed``; repeated rows and repeated keys each give a row; texts of any length are taken whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), SLICE_BYTES):
                words = find_words(part)
                text, start, length, period = find_runs(hash_words(part, words, lower=False).view(np.int64), words.first)
                left = np.zeros(len(words.starts) + 1, np.int64)
                at = words.first[text] + start
                np.add.at(left, at + period, 1)
                np.add.at(left, at + length, -1)
                left = np.cumsum(left)[:-1] == 0
                data = part.data.tobytes()
                places = zip(part.offsets[:-1], part.offsets[1:], words.first[:-1], words.first[1:], strict=True)
                kept = [b" ".join(compress(data[a:b].split(), left[i:j])) for a, b, i, j in places]
                offsets = pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32())
                runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], ["start", "length", "period"])
                rows = batch.slice(part.first, len(part)).columns[1:]
                yield pa.RecordBatch.from_arrays(
                    [*rows, pa.ListArray.from_arrays(offsets, runs), pa.array(kept, pa.binary()).cast(pa.string())], names=[*keep, "runs", "collapsed"]
                )

    kinds = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep)
    schema = f"{kinds}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return documents.select(F.col("text"), *keep).mapInArrow(run, schema.removeprefix(", "))


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the text left.

    Of runs with equally many periods the first counts, then the one with the smaller period.
    """
    best = F.expr(
        "aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>), (best, run) ->"
        " if(best is null or run.length * best.period > best.length * run.period, run, best))"
    )
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return collapsed.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
