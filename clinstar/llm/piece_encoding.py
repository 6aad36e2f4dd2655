"""Encode texts with the pieces of a SentencePiece model by a streaming Viterbi search, and decode them.

The encoding of a text is its cheapest cut into pieces.  The search runs over the text once and keeps
only a window behind the current character, as long as the longest piece.  As soon as all paths that are
still open agree up to some boundary, the ids up to there are final and leave memory.

A piece costs the logarithm of its rank in the model, which follows how common it is.  Characters without
a piece become their UTF-8 bytes.  Spaces are written as U+2581, also before the first word, so decoding
returns the text itself; a U+2581 in the text comes back as a space.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
BYTE_COST = 20.0
REMEMBERED = 150_000  # a task keeps the ids of this many words twice: those met lately, and those met before them
TEXTS = 200  # texts handled together
SHORT, TOGETHER = 64, 10_000  # so many words of up to SHORT characters are searched side by side
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Pieces:
    """``costs`` has (id, cost) of each piece, ``bytes`` the ids of the 256 byte pieces."""

    costs: dict[str, tuple[int, float]]
    bytes: list[int]
    longest: int
    texts: list[bytes]


def read_pieces(model: str) -> Pieces:
    """Read a SentencePiece model file with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    reader = SentencePieceProcessor(model_file=model)
    costs, byte_ids, texts = {}, [0] * 256, []
    for number in range(reader.vocab_size()):
        piece = reader.id_to_piece(number)
        if reader.is_byte(number):
            byte_ids[int(piece[3:5], 16)] = number
            texts.append(bytes([int(piece[3:5], 16)]))
        elif reader.is_control(number) or reader.is_unknown(number):
            texts.append(b"")
        else:
            costs[piece] = (number, math.log(number + 1))
            texts.append(piece.replace(SPACE, " ").encode())
    return Pieces(costs, byte_ids, max(map(len, costs)), texts)


def stream_encode(characters: Iterable[str], pieces: Pieces) -> Iterator[int]:
    """Yield the ids of the cheapest cut of a character stream, each as soon as it is certain."""
    costs, longest = pieces.costs, pieces.longest
    check_at = 2 * longest  # paths through a long run of one character may never meet, so checks get rarer
    window = ""  # characters since the last final boundary
    best = [0.0]  # cheapest cost up to each boundary of the window
    last: list[tuple[int, list[int]]] = [(0, [])]  # where the last piece on that path starts, and its ids
    for character in characters:
        window += character
        end = len(window)
        cost, start, ids = math.inf, end - 1, []
        for begin in range(max(0, end - longest), end):
            found = costs.get(window[begin:end])
            if found and best[begin] + found[1] < cost:
                cost, start, ids = best[begin] + found[1], begin, [found[0]]
        if cost == math.inf:
            ids = [pieces.bytes[b] for b in character.encode()]
            cost = best[end - 1] + BYTE_COST * len(ids)
        best.append(cost)
        last.append((start, ids))
        if end >= check_at:
            # Later pieces start at one of the last boundaries; follow their paths back until they meet.
            open_paths = set(range(end - longest + 1, end + 1))
            while len(open_paths) > 1:
                latest = max(open_paths)
                open_paths.remove(latest)
                open_paths.add(last[latest][0])
            boundary = open_paths.pop()
            if boundary:
                yield from _path(last, boundary)
                window, best = window[boundary:], best[boundary:]
                last = [(0, []), *((start - boundary, ids) for start, ids in last[boundary + 1 :])]
            check_at = 2 * max(longest, len(window))
    yield from _path(last, len(window))


def _path(last: list[tuple[int, list[int]]], end: int) -> list[int]:
    steps = []
    while end:
        end, ids = last[end]
        steps.append(ids)
    return [number for ids in reversed(steps) for number in ids]


class WordEncoder:
    """Encodes many words at once: :func:`stream_encode` for all of them, one character at a time.

    Words may have spaces for U+2581.  Long words, and words that need byte pieces, go through
    :func:`stream_encode` itself.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.single = np.zeros(0x110000, bool)
        self.single[[ord(piece) for piece in pieces.costs if len(piece) == 1]] = True
        known: dict[int, tuple[int, float]] = {}
        for piece, found in pieces.costs.items():
            code = 0
            for character in piece:
                code = (code * int(_BASE) + ord(character)) % 2**64
                known.setdefault(code, (-1, math.inf))  # the start of a piece
            known[code] = found
        self.codes = np.array(sorted(known), np.uint64)
        self.ids = np.array([known[code][0] for code in self.codes.tolist()], np.int32)
        self.costs = np.array([known[code][1] for code in self.codes.tolist()])

    def __call__(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        words = sorted(words, key=len, reverse=True)
        for start in range(0, len(words), TOGETHER):
            part = words[start : start + TOGETHER]
            points = np.frombuffer("".join(part).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
            sizes = np.array([len(word) for word in part])
            fits = np.logical_and.reduceat(self.single[points], np.cumsum(sizes) - sizes) & (sizes <= SHORT)
            for row in np.flatnonzero(~fits):
                yield part[row], np.array(list(stream_encode(part[row].replace(" ", SPACE), self.pieces)), "<i4").tobytes()
            if fits.any():
                yield from zip([part[row] for row in np.flatnonzero(fits)], self._search(points[np.repeat(fits, sizes)], sizes[fits]), strict=True)

    def _search(self, points: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Ids of words given by their joined characters, the longest word first."""
        starts = np.cumsum(sizes) - sizes
        left = np.repeat(starts + sizes, sizes) - np.arange(len(points))
        longest = self.pieces.longest
        ids, costs = np.full((longest + 1, len(points)), -1, np.int32), np.full((longest + 1, len(points)), np.inf)
        at, code = np.arange(len(points)), np.zeros(len(points), np.uint64)
        for size in range(1, longest + 1):
            inside = left[at] >= size
            at, code = at[inside], code[inside] * _BASE + points[at[inside] + size - 1]
            place = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            begun = self.codes[place] == code
            at, code, place = at[begun], code[begun], place[begun]
            ids[size, at], costs[size, at] = self.ids[place], self.costs[place]
        best = np.full((int(sizes[0]) + 1, len(sizes)), np.inf)
        step = np.zeros(best.shape, np.int8)
        best[0] = 0
        for begin in range(int(sizes[0])):
            for size in range(1, min(longest, int(sizes[0]) - begin) + 1):
                words = int(np.searchsorted(-sizes, -begin - size, "right"))  # those long enough for such a piece
                cost = best[begin, :words] + costs[size, starts[:words] + begin]
                better = cost < best[begin + size, :words]
                best[begin + size, :words][better] = cost[better]
                step[begin + size, :words][better] = size
        final = np.full(len(points), -1, np.int32)
        rows, end = np.arange(len(sizes)), sizes.copy()
        while len(rows):
            size = step[end, rows]
            end = end - size
            final[starts[rows] + end] = ids[size, starts[rows] + end]
            rows, end = rows[end > 0], end[end > 0]
        used = final >= 0
        cuts = np.append(np.cumsum(used)[starts + sizes - 1], 0) * 4
        joined = final[used].astype("<i4").tobytes()
        return [joined[cuts[row - 1] : cuts[row]] for row in range(len(sizes))]


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time, so that what is made from them stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            yield batch.slice(start, TEXTS)


def encode_batches(batches: Iterable[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    """Add ``ids`` to rows with a ``text``; see :func:`encode`."""
    words = re.compile(" *[^ \n]+| +|\n")  # plain spaces, since most words take a third less memory without U+2581
    encoder, known, before = WordEncoder(pieces), {}, {}
    for batch in _slices(batches):
        if len(known) > REMEMBERED:
            known, before = {}, known
        texts = [words.findall(" " + text.replace(SPACE, " ")) if text else [] for text in batch.column("text").to_pylist()]
        new = set().union(*texts).difference(known)
        unseen = new.difference(before)
        known.update((word, before[word]) for word in new - unseen)
        known.update(encoder(list(unseen)))
        found = [b"".join(map(known.__getitem__, parts)) for parts in texts]
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<i4")), mask=batch.column("text").is_null())
        yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])


def encode(documents: DataFrame, model: str) -> DataFrame:
    """Add ``ids``, the encoding of each row's whole ``text``; null for a null text, [] for an empty one.

    No piece holds a space after another character, so all paths meet before each word.  Words are
    therefore encoded on their own, and the ids of repeated words are remembered.  An existing ``ids``
    column is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_pieces(model))
    if any(SPACE in piece.lstrip(SPACE) for piece in shared.value.costs):
        raise ValueError(f"{model} has pieces that cross words")
    documents = documents.drop("ids")
    schema = documents.withColumn("ids", F.lit(None).cast("array<int>")).schema
    return documents.mapInArrow(lambda batches: encode_batches(batches, shared.value), schema)


def decode_batches(batches: Iterable[pa.RecordBatch], texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Add ``decoded`` to rows with ``ids``; ``texts`` has the text of each piece."""
    for batch in _slices(batches):
        found = []
        for ids in batch.column("ids"):
            numbers = ids.values.to_numpy().tolist() if ids.is_valid else None
            found.append(None if numbers is None else b"".join(map(texts.__getitem__, numbers))[1:].decode("utf-8", "replace"))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=[*batch.schema.names, "decoded"])


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids`` (null for null); invalid bytes become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_pieces(model).texts)
    encoded = encoded.drop("decoded")
    schema = encoded.withColumn("decoded", F.lit(None).cast("string")).schema
    return encoded.mapInArrow(lambda batches: decode_batches(batches, shared.value), schema)
