"""Documents whose sets of word n-grams (shingles) are similar: a Jaccard self-join.

1. Every text becomes its set of shingle hashes.  Equal sets count once from here on.
2. Sets that agree in no band of min-hashes are left out.  The number of bands is chosen so that a
   pair at the threshold is missed with a probability below 1e-7.
3. Shingles are ordered from rare to common.  Two similar sets share one of their rarest shingles
   (the short inverted lists), so chains over those lists split the sets into neighbourhoods.
4. Inside a neighbourhood a T-occurrence search (DivideSkip) merges each set's short inverted lists,
   looks its long lists up by binary search, and keeps partners that reach the overlap.

Large neighbourhoods are cut into blocks and searched for every pair of blocks, so no task ever holds
more than two blocks.  Hashes have 64 bits, and sets are told apart by 128 bits.
"""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.llm.components import connected_components
from clinstar.llm.words import distinct_per_text, find_words, hash_runs, hash_words, mix, signed, slices
from clinstar.sources.shared import keep

ROWS_PER_BAND = 4
MISSED = 1e-7
BLOCK_SETS, BLOCK_SHINGLES = 2_000, 1_000_000


def band_count(similarity: float) -> int:
    """Bands needed to miss a pair at ``similarity`` with a probability below ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-(similarity**ROWS_PER_BAND)))


def _bands(shingles: np.ndarray, starts: np.ndarray, bands: int) -> np.ndarray:
    """Band values of each set: a hash of ``ROWS_PER_BAND`` min-hashes and the band's number."""
    out = np.empty((len(starts), bands), np.uint64)
    factors = mix(np.arange(1, 2 * bands * ROWS_PER_BAND + 1, dtype=np.uint64)).reshape(bands, ROWS_PER_BAND, 2)
    for band in range(bands):
        value = np.full(len(starts), band, np.uint64)
        for factor, shift in factors[band]:
            value = mix(value) + np.minimum.reduceat((shingles ^ shift) * (factor | np.uint64(1)), starts)
        out[:, band] = mix(value)
    return out


def _shingle_sets(df: DataFrame, words: int, bands: int = 0) -> DataFrame:
    """(doc_id, text) to doc_id, n_shingles, the set's 128-bit key (key, key2), and its bands or shingles."""
    last = "bands" if bands else "shingles"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                found = find_words(texts)
                runs, first = hash_runs(hash_words(texts, found), found, words)
                shingles, first = distinct_per_text(runs, first)
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)
                keys, lists = np.zeros((2, len(texts)), np.uint64), np.zeros((len(texts), bands), np.uint64)
                if len(full):
                    keys[0, full] = np.add.reduceat(mix(shingles), first[full])
                    keys[1, full] = np.add.reduceat(mix(~shingles), first[full])
                    lists[full] = _bands(shingles, first[full], bands)
                values, cuts = (lists.ravel(), np.arange(len(texts) + 1) * bands) if bands else (shingles, first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(signed(keys[0])),
                        pa.array(signed(keys[1])),
                        pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(signed(values))),
                    ],
                    names=["doc_id", "n_shingles", "key", "key2", last],
                )

    schema = f"doc_id bigint, n_shingles bigint, key bigint, key2 bigint, {last} array<bigint>"
    return df.mapInArrow(run, schema)


def _probe(lists: list, others: np.ndarray, sets: int) -> np.ndarray:
    """How many of the sorted ``lists`` hold each of ``others``, by binary search; numbers are below ``sets``."""
    if not lists:
        return np.zeros(len(others), np.int64)
    own = np.arange(len(lists)) * sets  # sets the lists apart, so that one search serves all
    joined = np.concatenate(lists) + np.repeat(own, [len(numbers) for numbers in lists])
    wanted = own[:, None] + others
    at = np.minimum(np.searchsorted(joined, wanted), len(joined) - 1)
    return (joined[at] == wanted).sum(0)


def similar_sets(sizes: list[int], lists: list[list[int]], similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect all similar sets, found by T-occurrence search.

    Sets come in ascending order of ``sizes``, the number of all their shingles; ``lists`` has those
    that may be shared.  Sets already connected aren't linked again, so there are fewer links than sets.
    """
    p, q = similarity.numerator, similarity.denominator
    index: dict[int, array] = defaultdict(lambda: array("q"))
    all_sizes, group = np.array(sizes, np.int64), np.arange(len(sizes))
    links = []
    for query, (size, own) in enumerate(zip(sizes, lists, strict=True)):
        least = -(-p * size // q)
        found = sorted((index[s] for s in own if s in index), key=len)
        if len(found) >= least:
            # Long lists are worth probing rather than merging; this many is DivideSkip's estimate.
            long = min(least - 1, int(least / (0.0085 * math.log(len(found[-1]) + 1) + 1)))
            short, probed = found[: len(found) - long], found[len(found) - long :]
            others, counts = np.unique(np.concatenate(short), return_counts=True)
            need = -(-p * (size + all_sizes[others]) // (p + q))
            order = np.argsort(-counts, kind="stable")
            order = order[counts[order] >= need[order] - long]
            # The most alike first: in a group of near copies it connects the set with all others.
            for part in (order[:1], order[1:]):
                part = part[group[others[part]] != group[query]]
                if len(part):
                    for other in others[part[counts[part] + _probe(probed, others[part], len(sizes)) >= need[part]]].tolist():
                        if group[other] != group[query]:
                            links.append((query, other))
                            group[group == group[other]] = group[query]
        for s in own:
            index[s].append(query)
    return links


def _links(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Links between similar sets of ``sets`` (doc_id, n_shingles, shingles from rare to common)."""
    n = F.col("n_shingles")
    least = F.ceil(n * similarity.numerator / F.lit(similarity.denominator))
    # Shingles that no other set has are the rarest and stand first; only their number is known here.
    short = F.slice("shingles", 1, F.greatest(F.lit(0), F.size("shingles") - least + 1).cast("int"))
    postings = sets.select("doc_id", F.explode(short).alias("shingle"))
    chains = postings.join(postings.groupBy("shingle").agg(F.min("doc_id").alias("first")), "shingle")
    near = connected_components(chains.select("doc_id", "first")).withColumnRenamed("node", "doc_id")
    members = sets.join(near, "doc_id")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum(F.size("shingles")) / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    members = (
        members.join(blocks, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .select("component", "low", "high", "doc_id", "n_shingles", "shingles")
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n_shingles", "doc_id"])
        ids = group["doc_id"].to_numpy()
        found = similar_sets(group["n_shingles"].tolist(), [x.tolist() for x in group["shingles"]], similarity)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"], dtype="int64")

    return members.groupBy("component", "low", "high").applyInPandas(search, "a bigint, b bigint")


def similar_documents(documents: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``.

    Words are lower-cased (A-Z).  Two documents are linked when their sets of ``words``-word shingles
    have a Jaccard similarity of at least ``similarity``; a component is named by its smallest doc_id.
    A text with fewer words has one shingle, all its words.  A null or wordless text has none and is
    linked with nothing.  Rows that repeat a doc_id stay separate rows.  A row without doc_id takes the
    component of documents with an equal set, or null.  Other columns are ignored.
    """
    exact = Fraction(str(similarity))
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows = keep(_shingle_sets(texts, words, band_count(similarity)))
    full = rows.where("n_shingles > 0")
    firsts = full.groupBy("key", "key2").agg(F.min("doc_id").alias("first"))

    bands = full.select("key", F.explode("bands").alias("band"))
    busy = bands.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    wanted = bands.join(busy, "band", "left_semi").select("key").distinct()
    wanted = keep(firsts.join(wanted, "key").where("first is not null").select(F.col("first").alias("doc_id"), "key"))
    sets = _shingle_sets(texts.join(wanted.select("doc_id").distinct(), "doc_id"), words)
    sets = keep(sets.join(wanted, ["doc_id", "key"]).select("doc_id", "key", "n_shingles", "shingles"))

    postings = sets.select("doc_id", "key", "n_shingles", F.explode("shingles").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = (
        postings.join(shared, "shingle")
        .groupBy("doc_id", "key", "n_shingles")
        .agg(F.sort_array(F.collect_set(F.struct("sets", "shingle")))["shingle"].alias("shingles"))
        .where(F.size("shingles") * exact.denominator >= F.col("n_shingles") * exact.numerator)
    )
    found = connected_components(_links(keep(ordered), exact))
    named = firsts.join(found, firsts["first"] == found["node"], "left")
    named = named.select("key", "key2", F.coalesce("component", "first").alias("component_id"))
    joined = full.select("doc_id", "n_shingles", "key", "key2").join(named, ["key", "key2"])
    empty = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return joined.select("doc_id", "n_shingles", "component_id").unionByName(empty)


def one_of_each(documents: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The row with the smallest doc_id of each group of similar documents, with all its columns.

    Of rows that repeat that doc_id, one stays.  Rows without doc_id can't be told apart and all stay.
    """
    found = similar_documents(documents, words, similarity)
    first = found.where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(documents.where("doc_id is null")).select(documents.columns)
