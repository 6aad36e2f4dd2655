"""Words of whole texts as NumPy arrays, for functions that run on Arrow batches.

A word is a longest run of bytes other than space and U+0009 to U+000D.  Words are found and
hashed over the joined bytes of many texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (9, 10, 11, 12, 13, 32)
SLICE_BYTES = 4_000_000  # texts handled together; one longer text is still handled whole


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Some texts of a batch: row numbers ``first`` to ``first + len(sizes)``, bytes joined."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``max_bytes``; null is empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        part = offsets[start : stop + 1]
        yield Texts(start, data[part[0] : part[-1]], part - part[0])
        start = stop


@dataclass
class Words:
    """Words of some texts in order; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    sizes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(texts: Texts) -> Words:
    inside = np.ones(len(texts.data) + 1, bool)
    space = np.zeros(256, bool)
    space[list(SPACES)] = True
    inside[:-1] = ~space[texts.data]
    inside[-1] = False
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = texts.offsets[1:-1]
    begins[cuts] = inside[cuts]  # a new text starts a new word
    ends = np.zeros(len(inside), bool)
    ends[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) - starts, np.searchsorted(starts, texts.offsets))


def hash_words(texts: Texts, words: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z lower-cased first if ``lower``."""
    if not len(words.starts):
        return np.empty(0, np.uint64)
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    codes = mix(codes + np.uint64(0x9E3779B97F4A7C15))
    weights = mix(np.arange(1, int(words.sizes.max()) + 1, dtype=np.uint64)) | np.uint64(1)
    firsts = np.cumsum(words.sizes) - words.sizes
    within = np.arange(int(words.sizes.sum())) - np.repeat(firsts, words.sizes)
    letters = texts.data[np.repeat(words.starts, words.sizes) + within]
    return mix(np.add.reduceat(codes[letters] * weights[within], firsts))


def hash_runs(hashes: np.ndarray, words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, text by text, and where each text's runs start.

    A text with fewer words has one run, its whole word sequence; a text without words has none.
    """
    counts = words.counts
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    within = np.arange(first[-1]) - np.repeat(first[:-1], runs)
    at = np.repeat(words.first[:-1], runs) + within
    take = np.repeat(np.minimum(counts, length), runs)
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    total = mix(take.astype(np.uint64))
    for k in range(length):
        total = np.where(take > k, mix(total * np.uint64(0x9E3779B97F4A7C15) + padded[at + k]), total)
    return total, first


def distinct_per_text(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and where each text's values start."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[keep], np.searchsorted(text[keep], np.arange(len(first)))


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed BIGINT."""
    return np.ascontiguousarray(values).view(np.int64)
