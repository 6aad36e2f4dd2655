"""Near-duplicate embeddings by Euclidean (p-stable) hashing and exact cosine checks.

Vectors of length 1 at a small angle are close to each other.  Each table projects them on random
directions, cuts every projection into cells of equal width, and buckets vectors that share all cells.
Vectors that share a bucket in any table are compared exactly.  There are as many tables as it takes to
miss a pair at the wanted cosine with a probability below ``MISSED``; closer pairs are missed less often.

Equal vectors count once until the end.  A bucket is compared in blocks by matrix products, which return
a few numbers per vector, never one row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.llm.components import connected_components
from clinstar.llm.words import mix, signed
from clinstar.sources.shared import keep

CELLS, WIDTH = 20, 2.0
MISSED = 1e-7
SEED = 20_240
BLOCK = 2_000
PLACES = 5_000  # vectors in buckets that a batch compares, on average


def table_count(similarity: float) -> int:
    """Tables needed to miss a pair at cosine ``similarity`` with a probability below ``MISSED``."""
    distance = math.sqrt(max(2 - 2 * similarity, 1e-12))
    cells = WIDTH / distance
    # The chance that two points at this distance share a cell in one random direction.
    cell = math.erf(cells / math.sqrt(2)) - math.sqrt(2 / math.pi) / cells * -math.expm1(-(cells**2) / 2)
    return math.ceil(math.log(MISSED) / math.log1p(-(cell**CELLS)))


def _buckets(vectors: DataFrame, tables: int) -> DataFrame:
    """The bucket of each vector of (id, label, vector) in every table: id and ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            values = batch.column(2).flatten().to_numpy().astype(float)
            starts = np.cumsum(sizes) - sizes
            labels = mix(batch.column(1).to_numpy().astype(np.int64).view(np.uint64))
            keys = np.empty((batch.num_rows, tables), np.uint64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                x = values[starts[rows][:, None] + np.arange(size)]
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                random = np.random.default_rng([SEED, int(size)])
                directions, shifts = random.standard_normal((size, tables * CELLS)), random.random(tables * CELLS)
                cells = np.floor(x @ directions / WIDTH + shifts).astype(np.int64).view(np.uint64).reshape(len(rows), tables, CELLS)
                key = mix(labels[rows][:, None] + np.arange(tables, dtype=np.uint64)) + np.uint64(size)
                for cell in range(CELLS):
                    key = mix(key) + cells[:, :, cell]
                keys[rows] = mix(key)
            offsets = pa.array(np.arange(batch.num_rows + 1) * tables, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(signed(keys.ravel())))], names=["id", "keys"])

    return vectors.mapInArrow(run, "id bigint, keys array<bigint>")


def _groups(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through ``near``, a matrix of links."""
    least, left = ids.copy(), np.ones(len(ids), bool)
    for start in np.argsort(ids, kind="stable"):
        if left[start]:
            front = np.zeros(len(ids), bool)
            front[start] = True
            while front.any():
                least[front] = ids[start]
                left &= ~front
                front = near[front].any(0) & left
    return least


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end with zeros."""
    column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy()
    rows = np.zeros((len(sizes), sizes.max(initial=0)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def _compare(similarity: float):
    """Compare the vectors of each bucket; each pair counts only in the first table that it shares."""

    def run(vectors: pa.Table, places: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("id")
        places = places.sort_by([("bucket", "ascending"), ("low", "ascending"), ("high", "ascending")])
        x = _matrix(vectors["vector"])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        keys = vectors["keys"].combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
        ids, copies = vectors["id"].to_numpy(), vectors["copies"].to_numpy()
        bucket, low, high, own = (places[c].to_numpy() for c in ("bucket", "low", "high", "own"))
        row = np.searchsorted(ids, places["id"].to_numpy())
        new = np.ones(len(row) + 1, bool)
        new[1:-1] = (np.diff(bucket) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
        edges = np.flatnonzero(new)
        found = [(ids[:0], copies[:0], ids[:0])]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            at, blocks = row[a:b], own[a:b]
            table = int(np.flatnonzero((keys[at] == bucket[a]).all(0))[0])
            near = np.empty((len(at), len(at)), bool)
            for start in range(0, len(at), 250):
                part = slice(start, start + 250)
                near[part] = x[at[part]] @ x[at].T >= similarity
                near[part] &= (low[a] == high[a]) | (blocks[part, None] != blocks)
                for earlier in range(table):
                    if not near[part].any():
                        break
                    near[part] &= keys[at[part], earlier, None] != keys[at, earlier]
            np.fill_diagonal(near, False)
            linked = np.flatnonzero(near.any(1))
            if len(linked):
                near = near[linked][:, linked]
                at = at[linked]
                found.append((ids[at], near @ copies[at], _groups(near, ids[at])))
        return pa.table(dict(zip(("id", "links", "least"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return run


def near_duplicates(embeddings: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``similarity``.

    Returns a row for each row of ``embeddings`` (vec_id, embedding, label): vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id reachable) and kept (it is that one).
    A null, empty or zero vector, one with a null or non-finite component, and one without label is
    linked with nothing.  Rows that repeat vec_id, label and vector are one vector.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda v: v != 0) & F.col("label").isNotNull(), F.lit(False))
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("bigint"),
        F.col("embedding").alias("vector"),
        usable.alias("usable"),
        F.xxhash64("label", "embedding").alias("k1"),
        F.xxhash64(F.lit(SEED), "label", "embedding").alias("k2"),
    )
    rows = keep(rows.withColumn("row", F.monotonically_increasing_id()))
    distinct = rows.where("usable").groupBy("k1", "k2").agg(
        F.min("row").alias("id"), F.min("vec_id").alias("first"), F.count_distinct("vec_id").alias("copies")
    )
    distinct = keep(distinct)
    members = rows.select(F.col("row").alias("id"), "label", "vector").join(distinct.select("id", "copies"), "id")
    keyed = keep(_buckets(members.select("id", "label", "vector"), table_count(similarity)))

    placed = keyed.select("id", F.explode("keys").alias("bucket"))
    busy = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("leader")).where("n > 1")
    busy = keep(busy.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    batches = 1 + (busy.agg(F.sum("n")).first()[0] or 0) // PLACES
    pairs = (
        placed.join(busy, "bucket")
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    )
    # Near vectors share many buckets, mostly with one smallest id: such buckets are compared in one batch,
    # to which each vector goes once.  Pairs of blocks of a large bucket are batches of their own.
    small = F.pmod(F.xxhash64("leader"), F.lit(batches))
    batch = F.when(F.col("blocks") == 1, small).otherwise(F.xxhash64("bucket", "low", "high"))
    pairs = keep(pairs.select(batch.alias("batch"), "id", "bucket", "own", "low", "high"))
    full = pairs.select("batch", "id").distinct().join(members.drop("label"), "id").join(keyed, "id")
    full = full.select(*[F.col(c).alias(c) for c in full.columns])  # new columns, since both sides come from one table
    found = full.groupBy("batch").cogroup(pairs.groupBy("batch")).applyInArrow(_compare(similarity), "id bigint, links bigint, least bigint")
    found = keep(found)

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = distinct.select("id", "first").join(connected_components(found.select("id", "least")).withColumnRenamed("node", "id"), "id", "left")
    components = components.withColumn("component", F.coalesce("component", "id"))
    least = components.groupBy("component").agg(F.min("first").alias("component_id"))
    named = components.join(least, "component").join(links, "id", "left").select("id", "component_id", F.coalesce("links", F.lit(0)).alias("links"))
    known = distinct.join(named, "id").select("k1", "k2", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    joined = rows.where("usable").select("vec_id", "k1", "k2").join(known, ["k1", "k2"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
