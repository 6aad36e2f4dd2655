"""Connected components over shared titles: families of repeated registrations.

Trials are linked when they share a short or an official title.  Instead of
linking every pair of trials that share a title (quadratic in a popular
title), each trial links to the first trial of its title: a star per
title, linear in the rows.  Components are then found with the alternating
large-star / small-star rounds of Kiveris et al. (SoCC 2014), which converge in
O(log^2 n) rounds whatever the chain length.  Every round is a few
aggregations and equi-joins; lineage is cut each round with ``checkpoint()``
in the cluster's checkpoint folder, so a lost executor recomputes one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.sources.shared import keep


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        edges.select(F.col("v").alias("a"), F.col("u").alias("b"))
    )


def _norm(df: DataFrame, x: str, y: str) -> DataFrame:
    return (
        df.where(F.col(x) != F.col(y))
        .select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    mins = d.groupBy("a").agg(F.min("b").alias("mb"))
    out = d.where(F.col("b") > F.col("a")).join(mins, "a").select(
        F.col("b").alias("x"), F.least(F.col("a"), F.col("mb")).alias("y")
    )
    return _norm(out, "x", "y")


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).where(F.col("b") < F.col("a"))
    mins = d.groupBy("a").agg(F.min("b").alias("mb"))
    to_min = d.join(mins, "a").select(F.col("b").alias("x"), F.col("mb").alias("y"))
    self_to_min = mins.select(F.col("a").alias("x"), F.col("mb").alias("y"))
    return _norm(to_min.unionByName(self_to_min), "x", "y")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with the component's smallest node as its id.

    ``nodes``: column ``node`` (bigint); ``edges``: columns ``u``, ``v``.
    """
    e = keep(_norm(edges, "u", "v"))
    while True:
        nxt = keep(_small_star(_large_star(e)))
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    # Converged: every component is a star pointing at its smallest node.
    labels = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def title_families(stg: DataFrame, id_col: str = "source_id", titles: Sequence[str] = ("brief_title", "full_title")) -> DataFrame:
    """(trial_id, family_id, family_size) for staged rows with an id, linked by equal non-NULL titles.

    Each row is a node of its own, so rows that share an id are in one family only if titles link them.
    A family is named by its smallest id.
    """
    named = stg.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("trial_id"), *[F.md5(t).alias(t) for t in titles])
    rows = keep(named.withColumn("node", F.monotonically_increasing_id()))
    member = rows.select("node", F.posexplode(F.array(*titles)).alias("kind", "title")).where("title is not null")
    centers = member.groupBy("kind", "title").agg(F.min("node").alias("center"))
    edges = member.join(centers, ["kind", "title"]).select(F.col("node").alias("u"), F.col("center").alias("v"))
    labelled = rows.select("node", "trial_id").join(connected_components(rows, edges), "node")
    families = labelled.groupBy("component").agg(F.min("trial_id").alias("family_id"), F.count("*").alias("family_size"))
    return labelled.join(families, "component").select("trial_id", "family_id", "family_size").orderBy("trial_id")


def duplicate_title_families_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from clinstar.plans.reports import staging

    return title_families(staging(spark, source_dir))
