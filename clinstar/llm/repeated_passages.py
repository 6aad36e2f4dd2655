"""Passages that repeat across documents, found by sorting suffixes in bounded blocks.

Two documents share a passage where a string of ``length`` bytes starts in both.  Equal strings sort next
to each other, so all suffixes that may be shared are sorted by their first ``length`` bytes.  The corpus is
never sorted as a whole: suffixes are dealt into buckets, and a task sorts one bucket at a time.

Which bucket: the smallest hash of 16 bytes within a string is the string's anchor.  Equal strings have
equal anchors and meet in one bucket, and neighbouring suffixes mostly share their anchor and travel as one
fragment of text.  Anchors that only one document has are left out first; most text goes no further.

Sorting a bucket: a difference cover of period 3 is a sample of positions of which any two suffixes reach a
pair by the same step of at most 2 bytes.  Only the sample is sorted by whole strings.  All other suffixes are
sorted by 8 bytes, and longer ties are resolved by the ranks of the sample positions that both reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.llm.words import Texts, Words, hash_words, mix, signed, slices

LENGTH = 50
ANCHOR = 16
PERIOD, COVER = 3, (0, 1)
PART_BYTES = 8_000_000
SLICE_BYTES = 2_000_000
BUCKET_BYTES = 2_000_000
#: Documents from which on an anchor counts as common; its strings are dealt out one by one.
COMMON = 10_000
NO_ID = np.iinfo(np.int64).max


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each position on.

    Anchors travel in large numbers, so they have 48 bits.  Two that agree by chance only share a bucket.
    """
    eights = _eights(np.concatenate([data, np.zeros(ANCHOR, np.uint8)]), len(data) + 8)
    return mix(eights[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ eights[8:]) >> np.uint64(16)


def _eights(data: np.ndarray, count: int) -> np.ndarray:
    """The eight bytes from each of the first ``count`` positions on as one number, in text order."""
    return np.ndarray((count,), ">u8", np.ascontiguousarray(data), 0, (1,)).astype(np.uint64)


@dataclass
class Fragments:
    """Neighbouring strings with one anchor: where the first starts, how many there are, and their text."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> Fragments:
        return Fragments(self.text[rows], self.start[rows], self.count[rows], self.anchor[rows])

    def singly(self) -> Fragments:
        within = np.arange(self.count.sum()) - np.repeat(np.cumsum(self.count) - self.count, self.count)
        at = np.repeat(np.arange(len(self.count)), self.count)
        return Fragments(self.text[at], self.start[at] + within, np.ones(len(at), np.int64), self.anchor[at])


def fragments(texts: Texts, length: int) -> Fragments:
    """All strings of ``length`` bytes of some texts, cut where the anchor changes."""
    size = len(texts.data)
    if size < length:
        return Fragments(*[np.empty(0, np.int64)] * 3, np.empty(0, np.uint64))
    least = _anchor_hashes(texts.data)
    width, reach = length - ANCHOR + 1, 1
    while reach < width:  # least[i] becomes the least of ``reach`` hashes from i on
        step = min(reach, width - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    least = least[: size - length + 1]
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[: len(least)]
    whole = np.arange(len(least)) + length <= texts.offsets[1:][text]
    new = whole.copy()
    new[1:] &= (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    count = np.add.reduceat(whole, start, dtype=np.int64) if len(start) else start
    return Fragments(text[start], start, count, least[start])


def _contents(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each fragment's bytes; overlapping fragments are far more text than ``data``, so some at a time."""
    before = np.cumsum(sizes) - sizes
    cuts = np.unique(np.searchsorted(before, np.arange(0, sizes.sum() + SLICE_BYTES, SLICE_BYTES)))
    texts, hashes = Texts(0, data, np.array([0, len(data)])), [np.empty(0, np.uint64)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        hashes.append(hash_words(texts, Words(starts[a:b], sizes[a:b], np.array([0, b - a])), lower=False))
    return np.concatenate(hashes)


def _chosen(texts: Texts, anchors: np.ndarray, common: np.ndarray, length: int) -> tuple[Fragments, np.ndarray]:
    """Fragments with one of the ``anchors`` (sorted), those of common anchors string by string, and their hashes."""
    parts = fragments(texts, length)
    at = np.minimum(np.searchsorted(anchors, parts.anchor), len(anchors) - 1)
    found = anchors[at] == parts.anchor if len(anchors) else np.zeros(len(at), bool)
    single = found & common[at] if len(anchors) else found
    one, many = parts[found & ~single], parts[single].singly()
    both = Fragments(*[np.concatenate([getattr(one, c), getattr(many, c)]) for c in ("text", "start", "count", "anchor")])
    return both, _contents(texts.data, both.start, both.count + length - 1)


def suffix_ranks(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The rank of the ``length`` bytes from each position ``at`` on: how many of them sort before it.

    Equal strings have equal ranks.  Every string lies within ``data``.
    """
    padded = np.concatenate([data, np.zeros(length + 16, np.uint8)])
    eights = _eights(padded, len(data) + length + 8)
    # Sample positions that the suffixes can reach, sorted by whole strings.
    reached = np.zeros(len(data) + PERIOD, bool)
    for step in range(PERIOD):
        reached[at + step] = True
    sample = np.flatnonzero(reached)
    sample = sample[np.isin(sample % PERIOD, COVER)]
    tail = np.uint64(8 * (-length % 8))
    keys = [eights[sample + k] >> (tail if k + 8 > length else np.uint64(0)) for k in range(0, length, 8)]
    order = np.lexsort(keys[::-1])
    alike = np.zeros(max(len(sample) - 1, 0), np.int64)  # bytes that neighbours in this order share
    going = np.ones(len(alike), bool)
    for k in range(0, length, 8):
        differs = eights[sample[order] + k]
        differs = differs[1:] ^ differs[:-1]
        alike += np.where(going, sum((differs < np.uint64(1 << 8 * b)).astype(np.int64) for b in range(8)), 0)
        going &= differs == 0
    place = np.zeros(len(reached), np.int64)
    rank = {}
    for step in range(PERIOD):  # after ``step`` bytes, this many are left to compare
        rank[step] = np.empty(len(sample), np.int64)
        rank[step][order] = np.concatenate([[0], np.cumsum(alike < length - step)])[: len(sample)]
    place[sample] = np.arange(len(sample))

    by_start = np.argsort(eights[at], kind="stable")
    first = eights[at][by_start]
    group = np.empty(len(at), np.int64)
    group[by_start] = np.cumsum(np.concatenate([[False], first[1:] != first[:-1]]))[: len(at)]
    groups = int(group.max(initial=0)) + 1
    sizes = np.bincount(group, minlength=groups)
    ranks = (np.cumsum(sizes) - sizes)[group]

    residue = at % PERIOD
    in_cover = np.isin(residue, COVER)
    kinds = [(in_cover, in_cover, 0)]
    for a in range(PERIOD):
        for b in range(PERIOD):
            if a not in COVER or b not in COVER:
                step = next(k for k in range(PERIOD) if (a + k) % PERIOD in COVER and (b + k) % PERIOD in COVER)
                kinds.append((residue == a, residue == b, step))
    for mine, others, step in kinds:
        mine, others = np.flatnonzero(mine), np.flatnonzero(others)
        key = lambda rows, step=step: group[rows] * (len(sample) + 1) + rank[step][place[at[rows] + step]]
        before = np.bincount(group[others], minlength=groups)
        before = np.cumsum(before) - before
        ranks[mine] += np.searchsorted(np.sort(key(others)), key(mine)) - before[group[mine]]
    return ranks


@dataclass
class Part:
    """Some documents of the corpus; a text that a smaller id has too is a copy and left empty."""

    number: int
    ids: np.ndarray
    copies: np.ndarray
    texts: pa.Array

    @classmethod
    def of(cls, documents: pa.Table, more: pa.Table) -> Part:
        """``more`` has the digest and the smallest id (``owner``) of texts that several documents have."""
        named = more.filter(pc.is_valid(more["digest"]))
        owners = dict(zip(named["digest"].to_pylist(), named["owner"].to_pylist(), strict=True))
        ids = documents["doc_id"].combine_chunks().fill_null(NO_ID).to_numpy()
        copies = np.array([owners.get(d, NO_ID) < i for d, i in zip(documents["digest"].to_pylist(), ids.tolist(), strict=True)], bool)
        texts = pc.if_else(pa.array(copies), "", documents["text"].combine_chunks()) if copies.any() else documents["text"].combine_chunks()
        return cls(documents["part"][0].as_py() if len(documents) else 0, ids, copies, texts)


def _runs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The rows of a table of bytes, joined from each start to the next."""
    offsets = np.append(starts, len(values)) * values.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _six_bytes(anchors: np.ndarray) -> np.ndarray:
    return anchors.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]


def _from_six_bytes(column: pa.ChunkedArray) -> np.ndarray:
    return np.pad(_joined(column, np.uint8).reshape(-1, 6), ((0, 0), (0, 2))).view("<u8").ravel()


def _anchors(length: int, blocks: int):
    """The anchors of a part of the corpus by block, and how many of its documents have each."""

    def run(documents: pa.Table, copies: pa.Table) -> pa.Table:
        part = Part.of(documents, copies)
        anchors = [np.empty(0, np.uint64)]
        for texts in slices(part.texts, SLICE_BYTES):
            parts = fragments(texts, length)
            order = np.lexsort((parts.text, parts.anchor))
            anchor, text = parts.anchor[order], parts.text[order]
            once = np.ones(len(anchor), bool)
            once[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            anchors.append(anchor[once])
        anchors, count = np.unique(np.concatenate(anchors), return_counts=True)
        block = (anchors % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        starts = np.flatnonzero(np.diff(block[order], prepend=-1))
        return pa.table({
            "block": block[order][starts], "part": np.full(len(starts), part.number), "anchors": _runs(_six_bytes(anchors[order]), starts),
            "documents": _runs(count[order].astype("<i4").view(np.uint8).reshape(-1, 4), starts),
        })

    return run


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each part those anchors of a block that several documents have, and which of them are common."""
    anchors, documents = _from_six_bytes(table["anchors"]), _joined(table["documents"], np.dtype("<i4"))
    part = np.repeat(table["part"].to_numpy(), pc.binary_length(table["documents"]).to_numpy() // 4)
    _, same = np.unique(anchors, return_inverse=True)
    total = np.bincount(same, documents)[same]
    rows = np.flatnonzero(total > 1)
    starts = np.flatnonzero(np.diff(part[rows], prepend=-1))
    common = (total[rows] >= COMMON).view(np.uint8)[:, None]
    return pa.table({"part": part[rows][starts], "anchors": _runs(_six_bytes(anchors[rows]), starts), "common": _runs(common, starts)})


FRAGMENT_SCHEMA = pa.schema([
    ("block", pa.int64()), ("part", pa.int64()), ("anchor", pa.int64()), ("common", pa.bool_()), ("doc_id", pa.int64()),
    ("again", pa.bool_()), ("text", pa.binary()),
])


def _shared_fragments(length: int, blocks: int):
    """The fragments of a part that other documents may share; equal ones come once, with their smallest id."""

    def run(documents: pa.Table, more: pa.Table) -> pa.Table:
        part, found = Part.of(documents, more), []
        shared = more.filter(pc.is_valid(more["anchors"]))
        anchors = _from_six_bytes(shared["anchors"])
        order = np.argsort(anchors)
        anchors, common = anchors[order], _joined(shared["common"], bool)[order]
        for texts in slices(part.texts, SLICE_BYTES) if len(anchors) else ():
            parts, content = _chosen(texts, anchors, common, length)
            own = part.ids[texts.first + parts.text]
            order = np.lexsort((own, content))
            new = np.ones(len(order), bool)
            new[1:] = content[order][1:] != content[order][:-1]
            again = np.maximum.reduceat(own[order], np.flatnonzero(new)) > own[order][new] if len(order) else new
            first = order[new]
            sizes = parts.count[first] + length - 1
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            letters = texts.data[np.repeat(parts.start[first] - offsets[:-1], sizes) + np.arange(offsets[-1])]
            text = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
            anchor = parts.anchor[first]
            single = common[np.searchsorted(anchors, anchor)]
            block = np.where(single, content[first], anchor) % np.uint64(blocks)
            found.append(pa.table([block.astype(np.int64), np.full(len(first), part.number), signed(anchor), single, own[first], again, text], FRAGMENT_SCHEMA))
        return pa.concat_tables(found) if found else FRAGMENT_SCHEMA.empty_table()

    return run


def _worth_sorting(text: np.ndarray, starts: np.ndarray, count: np.ndarray, bucket: np.ndarray, length: int) -> np.ndarray:
    """Of all strings of some fragments those that can have an equal one in another fragment.

    A string holds its fragment's anchor, and with it half of all other bytes on one side at least.  So only
    strings count whose fragment shares the anchor and that many bytes before or after it with another.
    Where a fragment has its anchor more than once, all strings of its bucket count.
    """
    side = (length - ANCHOR + 1) // 2
    hashes = _anchor_hashes(text)
    sizes = count + length - ANCHOR
    firsts = np.cumsum(sizes) - sizes
    at = np.repeat(starts - firsts, sizes) + np.arange(sizes.sum())
    anchors = np.flatnonzero(hashes[at] == np.repeat(np.minimum.reduceat(hashes[at], firsts), sizes))
    first = np.searchsorted(anchors, firsts)
    anchor = at[anchors[first]]
    repeated = np.diff(np.append(first, len(anchors))) > 1
    _, bucket, members = np.unique(bucket, return_inverse=True, return_counts=True)
    every = ((np.bincount(bucket, repeated) > 0) & (members > 1))[bucket]

    def shared(start: np.ndarray, inside: np.ndarray) -> np.ndarray:
        rows = np.flatnonzero(inside)
        _, same, many = np.unique(_contents(text, start[rows], np.full(len(rows), ANCHOR + side)), return_inverse=True, return_counts=True)
        found = np.zeros(len(start), bool)
        found[rows] = many[same] > 1
        return found

    before = shared(anchor - side, anchor - starts >= side)
    after = shared(anchor, starts + count + length - 1 - anchor >= ANCHOR + side)
    fragment = np.repeat(np.arange(len(starts)), count)
    position = np.repeat(starts - np.cumsum(count) + count, count) + np.arange(len(fragment))
    ahead = anchor[fragment] - position  # bytes of the string before the anchor
    return every[fragment] | (before[fragment] & (ahead >= side)) | (after[fragment] & (length - ANCHOR - ahead >= side))


def _sort_buckets(length: int):
    """For each fragment the smallest id that has all of it, and which of that document's strings a smaller id has."""

    def run(table: pa.Table) -> pa.Table:
        column = table["text"].combine_chunks()
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(column.buffers()[2], np.uint8)
        anchor, common, ids = (table[c].to_numpy() for c in ("anchor", "common", "doc_id"))
        content = signed(_contents(data, offsets[:-1], np.diff(offsets)))
        bucket = np.where(common, content, anchor)

        order = np.lexsort((ids, content, bucket))
        new = np.ones(len(order), bool)
        new[1:] = (content[order][1:] != content[order][:-1]) | (bucket[order][1:] != bucket[order][:-1])
        edges = np.flatnonzero(np.concatenate([[False], bucket[order][1:] != bucket[order][:-1]]))
        total = np.cumsum(np.diff(offsets)[order] * new)
        cuts = [0]
        for edge, size in zip(edges, total[edges - 1], strict=True):  # whole buckets, as many as fit
            if size - total[cuts[-1]] > BUCKET_BYTES:
                cuts.append(edge)
        found = []
        for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True):
            rows, number = order[a:b], np.cumsum(new[a:b]) - 1
            distinct = rows[new[a:b]]
            owner = ids[distinct]
            sizes = np.diff(offsets)[distinct]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            text = data[np.repeat(offsets[distinct] - starts[:-1], sizes) + np.arange(starts[-1])]
            count = sizes - length + 1
            fragment = np.repeat(np.arange(len(distinct)), count)
            within = np.arange(len(fragment)) - np.repeat(np.cumsum(count) - count, count)
            sorted_ = np.flatnonzero(_worth_sorting(text, starts[:-1], count, bucket[distinct], length))
            rank = suffix_ranks(text, starts[fragment[sorted_]] + within[sorted_], length)
            least = np.full(len(rank), NO_ID)
            np.minimum.at(least, rank, owner[fragment[sorted_]])
            covered = np.zeros(len(fragment), bool)
            covered[sorted_] = least[rank] < owner[fragment[sorted_]]

            begins = covered & ((within == 0) | ~np.concatenate([[False], covered[:-1]]))
            first = np.flatnonzero(begins)
            lengths = np.bincount((np.cumsum(begins) - 1)[covered], minlength=len(first))
            # A fragment that other documents have too has a row even if none of its strings is covered.
            again = np.bincount(number, minlength=len(distinct)) + np.bincount(number, table["again"].to_numpy()[rows], len(distinct)) > 1
            again[fragment[first]] = False
            of = np.concatenate([fragment[first], np.flatnonzero(again)])
            by = np.argsort(of, kind="stable")
            of, first, lengths = of[by], np.pad(within[first], (0, again.sum()))[by], np.pad(lengths, (0, again.sum()))[by]
            # Back to every part that sent the fragment.
            many = np.bincount(of, minlength=len(distinct))
            row = np.repeat(np.arange(len(rows)), many[number])
            at = (np.cumsum(many) - many)[number[row]] + np.arange(len(row)) - np.repeat(np.cumsum(many[number]) - many[number], many[number])
            back = table.select(["part", "anchor", "common"]).take(pa.array(rows[row]))
            for name, values in (("content", content[rows[row]]), ("owner", owner[of[at]]), ("first", first[at]), ("count", lengths[at])):
                back = back.append_column(name, pa.array(values, pa.int64()))
            found.append(back)
        return pa.concat_tables(found)

    return run


def _remove(length: int):
    """Each document of a part without the bytes that the found strings cover."""

    def run(documents: pa.Table, more: pa.Table) -> pa.Table:
        part, done = Part.of(documents, more), []
        found = more.filter(pc.is_valid(more["anchor"]))
        columns = {c: found[c].to_numpy() for c in ("anchor", "common", "content", "owner", "first", "count")}
        anchors, at = np.unique(columns["anchor"].view(np.uint64), return_index=True)
        common = columns["common"][at]
        order = np.argsort(columns["content"].view(np.uint64), kind="stable")
        contents = columns["content"].view(np.uint64)[order]
        owner, first, count = (columns[c][order] for c in ("owner", "first", "count"))
        for texts in slices(documents["text"].combine_chunks(), SLICE_BYTES):
            change = np.zeros(len(texts.data) + 1, np.int64)
            if len(anchors):
                parts, content = _chosen(texts, anchors, common, length)
                low, high = np.searchsorted(contents, content), np.searchsorted(contents, content, "right")
                known = np.flatnonzero(high > low)
                copy = known[part.ids[texts.first + parts.text[known]] > owner[low[known]]]
                own = np.setdiff1d(known, copy, assume_unique=True)
                many = (high - low)[own]
                row = np.repeat(low[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
                start = np.concatenate([parts.start[copy], np.repeat(parts.start[own], many) + first[row]])
                covered = np.concatenate([parts.count[copy], count[row]])
                start, covered = start[covered > 0], covered[covered > 0]
                np.add.at(change, start, 1)
                np.add.at(change, start + covered + length - 1, -1)
            copies = np.flatnonzero(part.copies[texts.first : texts.first + len(texts)] & (np.diff(texts.offsets) >= length))
            np.add.at(change, texts.offsets[copies], 1)
            np.add.at(change, texts.offsets[copies + 1], -1)
            gone = np.cumsum(change)[:-1] > 0
            edges = gone.copy()
            edges[1:] &= ~gone[:-1]
            inner = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            edges[inner] = gone[inner]
            starts = np.flatnonzero(edges)
            lengths = np.add.reduceat(gone, starts, dtype=np.int64) if len(starts) else starts
            text = np.searchsorted(texts.offsets, starts, "right") - 1
            kept_until = np.concatenate([[0], np.cumsum(~gone)])[texts.offsets]
            spans = pa.StructArray.from_arrays([pa.array(starts - texts.offsets[text], pa.int64()), pa.array(lengths, pa.int64())], ["start", "length"])
            kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(kept_until.astype(np.int32)), pa.py_buffer(texts.data[~gone])])
            done.append(pa.table({
                "doc_id": documents["doc_id"].combine_chunks().slice(texts.first, len(texts)), "n_bytes": np.diff(texts.offsets),
                "removed": pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), spans), "kept": kept,
            }))
        return pa.concat_tables(done) if done else REMOVED_SCHEMA.empty_table()

    return run


REMOVED_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), ("kept", pa.binary()),
])


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the passages that documents with a smaller doc_id have too.

    A byte goes if a string of ``length`` bytes covers it that also starts in a document with a smaller
    doc_id; strings are judged in the texts as given.  Returns a row for each row: doc_id, n_bytes,
    ``removed`` (start and length in bytes of each stretch taken out) and ``kept`` (the bytes left, which
    may end within a character).  A null text is empty.  A document without id comes after all others.
    Rows that share an id take nothing from each other.
    """
    if length < ANCHOR:
        raise ValueError(f"strings have at least {ANCHOR} bytes")
    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    texts = texts.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part"), "doc_id", F.md5("text").alias("digest"), "text")

    owner = F.coalesce("doc_id", F.lit(NO_ID))
    owners = texts.groupBy("digest").agg(F.min(owner).alias("owner"), F.max(owner).alias("last")).where("owner < last").drop("last")
    copies = texts.select("part", "digest").distinct().join(owners, "digest")
    copies = copies.select(*[F.col(c).alias(c) for c in copies.columns], F.lit(None).cast("bigint").alias("anchor"))

    anchors = "block bigint, part bigint, anchors binary, documents binary"
    anchors = texts.groupBy("part").cogroup(copies.groupBy("part")).applyInArrow(_anchors(length, parts), anchors)
    # A part names each of its anchors once: however common an anchor is, it comes as often as there are parts.
    shared = anchors.groupBy("block").applyInArrow(_shared_anchors, "part bigint, anchors binary, common binary")
    shared = shared.unionByName(copies, allowMissingColumns=True)
    fragment = "block bigint, part bigint, anchor bigint, common boolean, doc_id bigint, again boolean, text binary"
    cut = texts.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(_shared_fragments(length, parts), fragment)
    found = "part bigint, anchor bigint, common boolean, content bigint, owner bigint, first bigint, count bigint"
    repeats = cut.groupBy("block").applyInArrow(_sort_buckets(length), found)
    repeats = repeats.withColumn("digest", F.lit(None).cast("string")).unionByName(copies, allowMissingColumns=True)
    result = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, length: bigint>>, kept binary"
    return texts.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(_remove(length), result)
