"""Connected components of a link table, by joins and grouping alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.sources.shared import keep


def _with_least(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) with ``m``, the least b of each a; the grouped side has one row per a."""
    return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("m")), "a")


def _distinct_links(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component`` (its smallest node).

    ``links`` has two BIGINT columns; direction, repeats, self-links and rows with a null don't
    matter.  Each round hangs every node's larger neighbours, then its smaller ones, on its least
    neighbour, until every link leads straight to the smallest node of its component.
    """
    a, b = links.columns[:2]
    links = keep(_distinct_links(links.select(F.col(a).alias("a"), F.col(b).alias("b"))))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select("b", F.least("a", "m").alias("m"))
        large = _distinct_links(large.toDF("a", "b"))
        small = _with_least(large)
        links = keep(_distinct_links(small.select("b", "m").union(small.select("a", "m")).toDF("a", "b")))
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b")).distinct()
