"""Hard negatives by exact inner products, added up from tables in the manner of the Four Russians.

Vectors become whole numbers.  For every eight dimensions an anchor has a table of the sums of all 256
subsets of its components.  A candidate is packed into bit planes: one byte holds one bit of eight of its
components, and names the subset that has this bit.  So a score is a sum of table entries, each shifted by
the bit's place, and exact.

Anchors and candidates meet in blocks.  A block returns a few candidates per anchor, and the best of these
are the best of all.  A first pass finds each anchor's positives, a second the negatives that score a
little less than each positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinstar.sources.shared import keep

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
LOWEST_PERCENT = 80
ANCHORS_AT_ONCE, CANDIDATES_AT_ONCE = 1_000, 20_000
PART = 500


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each anchor and eight dimensions the sums of all subsets of its components: (anchors, groups, 256)."""
    count, size = anchors.shape
    groups = np.pad(anchors, ((0, 0), (0, -size % 8))).reshape(count, -1, 8)
    sums = np.zeros((count, groups.shape[1], 1), np.int64)
    for bit in range(8):
        sums = np.concatenate([sums, sums + groups[:, :, bit, None]], 2)
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """The bits of whole numbers from the lowest to the sign: (bits, groups of eight dimensions, vectors)."""
    bits = int(max(vectors.max(initial=0), -vectors.min(initial=0) - 1)).bit_length() + 1
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % 8)))
    return np.stack([np.packbits(padded >> bit & 1, 1, "little").T for bit in range(bits)])


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all candidates."""
    total = np.zeros((len(sums), planes.shape[2]), np.int64)
    for place, plane in enumerate(planes):
        part = sum(np.take(sums[:, group], numbers, 1) for group, numbers in enumerate(plane))
        total += (part << place) if place < len(planes) - 1 else -(part << place)  # two's complement
    return total


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def _best(score: np.ndarray, ids: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's best allowed scores, ties by the smaller id; columns are ordered by id."""
    rows, columns = [], []
    for row in np.flatnonzero(allowed.any(1)):
        at = np.flatnonzero(allowed[row])
        if len(at) > most:
            edge = np.partition(score[row, at], -most)[-most]
            at = at[score[row, at] >= edge]
        at = at[np.lexsort((ids[at], -score[row, at]))][:most]
        rows.append(np.full(len(at), row))
        columns.append(at)
    return (np.concatenate(rows), np.concatenate(columns)) if rows else (np.empty(0, int), np.empty(0, int))


def _search(most: int, negatives: bool):
    """Compare a block of anchors with a block of candidates, some at a time."""

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(candidates):
            column = {c: anchors[c].to_numpy() for c in anchors.column_names if c != "vector"}
            ids, labels, vectors = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy(), _matrix(candidates["vector"])
            own_vectors = _matrix(anchors["vector"])
            # An anchor comes once for each of its positives; it is scored once.
            _, once, again = np.unique(column["vec_id"], return_index=True, return_inverse=True)
            for i in range(0, len(once), PART // 5):
                mine = np.flatnonzero((again >= i) & (again < i + PART // 5))
                sums = subset_sums(own_vectors[once[i : i + PART // 5]])
                for j in range(0, len(ids), 4 * PART):
                    part = slice(j, j + 4 * PART)
                    score = scores(sums, bit_planes(vectors[part]))[again[mine] - i]
                    same = column["label"][mine, None] == labels[part]
                    if negatives:
                        bound = column["positive_score"][mine, None]
                        allowed = ~same & (score <= bound) & (100 * score >= LOWEST_PERCENT * bound)
                    else:
                        allowed = same & (column["vec_id"][mine, None] != ids[part])
                    row, at = _best(score, ids[part], allowed, most)
                    found.append((mine[row], ids[part][at], score[row, at]))
        rows, others, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.empty(0, np.int64)] * 3
        kept = anchors.select(["vec_id"] + ["positive_id", "positive_score"] * negatives).take(pa.array(rows))
        return kept.append_column("other_id", pa.array(others, pa.int64())).append_column("score", pa.array(score, pa.int64()))

    return run


def _nearest(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int], most: int, negatives: bool) -> DataFrame:
    """Each anchor's best candidates with their rank, from all pairs of blocks."""
    own, other = (F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in blocks)
    every_own, every_other = (F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))) for n in blocks)
    left = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], own.alias("own"), every_other.alias("other"))
    right = candidates.withColumn("other", other).withColumn("own", every_own)
    pair = [F.size("vector").alias("size"), "own", "other"]
    of = ["vec_id"] + ["positive_id", "positive_score"] * negatives
    schema = ", ".join(f"{c} bigint" for c in [*of, "other_id", "score"])
    found = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(_search(most, negatives), schema)
    place = F.row_number().over(Window.partitionBy(*of).orderBy(F.col("score").desc(), "other_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def mine(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives the vectors of another label that score nearly as much.

    ``embeddings`` has vec_id, label and embedding; ``is_anchor`` chooses the anchors among them.  An
    anchor's positives are the 5 others of its label with the highest inner product.  The negatives of a
    positive are the 5 best that score at most as much and at least 80 % of it.  Ties go to the smaller
    vec_id.  Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Components count as whole 256ths, rounded down.  Vectors without id or label, and null or empty ones or ones with a
    null or non-finite component, take no part.  Rows that repeat an id, label and vector count once; of
    vectors that only share an id none is the other's positive.  Vectors of different sizes never meet.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size(vector) > 0)
    whole = F.transform(vector, lambda v: F.floor(v * SCALE))
    rows = embeddings.where(usable).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), whole.alias("vector"), is_anchor.alias("anchor")
    )
    rows = keep(rows.distinct())
    totals = rows.agg(F.count_if("anchor").alias("anchors"), F.count("*").alias("all")).first()
    blocks = (1 + totals["anchors"] // ANCHORS_AT_ONCE, 1 + totals["all"] // CANDIDATES_AT_ONCE)
    candidates = rows.drop("anchor")
    anchors = rows.where("anchor").drop("anchor")

    positives = keep(_nearest(anchors, candidates, blocks, POSITIVES, False))
    positives = positives.select("vec_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = _nearest(anchors.join(positives, "vec_id"), candidates, blocks, NEGATIVES, True)
    return found.select(
        F.col("vec_id").alias("anchor_id"),
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("other_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
