"""Balanced shards by label propagation: linked documents move together, shard sizes stay even.

Documents with an equal group value, such as a hash of equal texts, form a group and move as one.  Groups
are linked where they share a link value, such as a hash that near copies are likely to have in common.  All
start in shards by hash.  Round by round, each link value finds the shard that holds most of its documents,
and each group asks for the shard that its links favour.  As many requests are granted as the shards have
room for, counting what leaves them.  This ends when a round cuts no fewer links.

What is left is the exact balance.  Groups are admitted from large to small.  One that finds no
room in its shard goes to another that holds it whole.  If there is none, two shards exchange groups to
make room.  Only a group that still fits nowhere is cut, into as few shards as have room for it.  Documents
without links then fill the shards to exactly even sizes.

Groups of equal size are alike, so the balance is planned from the number of groups of each size in each
shard.  There are fewer different sizes than the square root of twice the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinstar.llm.words import find_words, hash_runs, hash_words, mix, signed, slices
from clinstar.sources.shared import keep

LINKS, LINK_WORDS = 3, 5


def with_links(documents: DataFrame) -> DataFrame:
    """Add ``links`` to each row: the least hashes of its ``text``'s five-word runs under three orders.

    Two texts share each of them with a probability of their Jaccard similarity.  A text without words has none.
    """
    columns = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(columns.index("text"))):
                words = find_words(part)
                runs, first = hash_runs(hash_words(part, words), words, LINK_WORDS)
                full = np.diff(first) > 0
                starts = first[:-1][full]
                least = [np.minimum.reduceat(mix(runs + np.uint64(order)), starts) for order in range(LINKS)] if len(starts) else [runs]
                offsets = np.concatenate([[0], np.cumsum(full * LINKS)])
                links = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signed(np.stack(least, 1).ravel())))
                yield pa.RecordBatch.from_arrays([*batch.slice(part.first, len(part)).columns, links], names=[*columns, "links"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{kinds}, links array<bigint>")


def _granted(flows: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The share of requests that each shard can grant; ``flows`` has the rows that ask to go from one to another."""
    asking, share = flows.sum(0), np.ones(len(room))
    for _ in range(len(room)):  # what leaves a shard makes room there
        share = np.clip((room + flows @ share) / np.maximum(asking, 1), 0, 1)
    return share


def propagate(groups: DataFrame, links: DataFrame, shares: list[int]) -> DataFrame:
    """Move linked groups (_group, n, home) towards each other's shards until no fewer links are cut.

    ``links`` has _group and link.  ``shares`` is the number of rows that each shard can take.
    """
    least, rounds = None, 0
    granted = F.array(*[F.lit(1.0)] * len(shares))
    while True:
        votes = links.join(groups, "_group").groupBy("link", "home").agg(F.sum("n").alias("n"))
        # Where a link has documents in shards that were full, they gather in another one; ties go to any shard.
        order = F.struct(F.element_at(granted, F.col("home") + 1) > 0.5, "n", F.xxhash64("link", "home"), "home")
        favourites = votes.groupBy("link").agg(F.max(order).alias("best"), (F.sum("n") - F.max("n")).alias("cut"))
        favourites = keep(favourites.select("link", F.col("best.home").alias("shard"), F.col("best.n").alias("held"), "cut"))
        cut = favourites.agg(F.sum("cut")).first()[0] or 0
        if least is not None and cut >= least:
            return best
        if not cut:
            return groups
        least, best = cut, groups
        asked = links.join(favourites, "link").groupBy("_group", "shard").agg(F.sum("held").alias("held"))
        asked = asked.groupBy("_group").agg(F.max_by("shard", F.struct("held", "shard")).alias("shard"))
        asked = keep(groups.join(asked, "_group", "left").withColumn("shard", F.coalesce("shard", "home")))
        flows = np.zeros((len(shares), len(shares)))
        for home, shard, n in asked.groupBy("home", "shard").agg(F.sum("n")).collect():
            flows[home, shard] = n
        room = np.array(shares) - flows.sum(1)
        np.fill_diagonal(flows, 0)
        granted = F.array(*[F.lit(float(x)) for x in _granted(flows, room)])
        draw = F.pmod(F.xxhash64("_group", F.lit(rounds)), F.lit(1_000_000)) / 1_000_000
        moved = F.when(draw < F.element_at(granted, F.col("shard") + 1), F.col("shard")).otherwise(F.col("home"))
        groups = keep(asked.select("_group", "n", moved.alias("home")))
        rounds += 1


def _exchange(held: list[dict[int, int]], room: list[int], n: int) -> bool:
    """Exchange one group each between two shards so that one of them gets room for ``n`` rows, if any can."""
    sizes = [np.array(sorted(size for size, groups in own.items() if groups)) for own in held]
    for a in sorted(range(len(room)), key=lambda shard: -room[shard]):
        for b in range(len(room)):
            if a == b or room[a] + room[b] < n or not len(sizes[b]):
                continue
            # For each group of a, the largest of b that is smaller by what a lacks.
            at = np.searchsorted(sizes[b], sizes[a] - (n - room[a]), "right") - 1
            fits = np.flatnonzero((at >= 0) & (sizes[a] - sizes[b][at] <= room[b]))
            if len(fits):
                x, y = int(sizes[a][fits[0]]), int(sizes[b][at[fits[0]]])
                for shard, out, into in ((a, x, y), (b, y, x)):
                    held[shard][out] -= 1
                    held[shard][into] = held[shard].get(into, 0) + 1
                    room[shard] += out - into
                return True
    return False


def balance(homes: dict[int, list[int]], room: list[int]) -> tuple[list[dict[int, int]], list[tuple[int, list[tuple[int, int]]]]]:
    """Plan where groups go: ``homes`` has the groups of each size by the shard that they ask for.

    Returns how many whole groups of each size every shard holds, and each cut group's size and pieces
    (shard, rows).  ``room`` is the number of rows that each shard can take.
    """
    room, held, cut = list(room), [{} for _ in room], []
    for n in sorted(homes, reverse=True):
        left = 0
        for shard, asking in enumerate(homes[n]):
            held[shard][n] = min(asking, room[shard] // n)
            room[shard] -= held[shard][n] * n
            left += asking - held[shard][n]
        while left:
            fitting = [shard for shard, free in enumerate(room) if free >= n]
            if fitting:
                shard = min(fitting, key=room.__getitem__)
                groups = min(left, room[shard] // n)
                held[shard][n] += groups
                room[shard] -= groups * n
                left -= groups
            elif not _exchange(held, room, n):
                pieces, rest = [], n
                while rest:
                    fitting = [shard for shard, free in enumerate(room) if free >= rest]
                    shard = min(fitting, key=room.__getitem__) if fitting else int(np.argmax(room))
                    pieces.append((shard, min(rest, room[shard])))
                    rest -= pieces[-1][1]
                    room[shard] -= pieces[-1][1]
                cut.append((n, pieces))
                left -= 1
    return held, cut


def _moves(homes: dict[int, list[int]], held: list[dict[int, int]], cut: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple]:
    """(home, n, first, end, shard, cut): where the groups ``first`` to ``end`` of a home and size go."""
    cuts: dict[int, list[int]] = {}
    for number, (n, _) in enumerate(cut):
        cuts.setdefault(n, []).append(number)
    moves = []
    for n, asking in homes.items():
        stay = [min(groups, own.get(n, 0)) for groups, own in zip(asking, held, strict=True)]
        open_places = [[own.get(n, 0) - kept, shard, None] for shard, (own, kept) in enumerate(zip(held, stay, strict=True))]
        open_places += [[1, None, number] for number in cuts.get(n, [])]
        for home, groups in enumerate(asking):
            at = stay[home]
            if at:
                moves.append((home, n, 0, at, home, None))
            while at < groups:
                places, shard, number = open_places[-1]
                taken = min(places, groups - at)
                if taken:
                    moves.append((home, n, at, at + taken, shard, number))
                at += taken
                open_places[-1][0] -= taken
                if not open_places[-1][0]:
                    open_places.pop()
    return moves


def _numbered(rows: DataFrame, by: list[str], then: list) -> DataFrame:
    """Add ``at``, each row's place among those with equal ``by``: sort, then count by partition."""
    order = keep(rows.orderBy(*by, *then).withColumn("_at", F.monotonically_increasing_id()))
    partition = F.shiftright("_at", 33)
    sizes = order.groupBy(partition.alias("_part"), *by).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("_part", *by, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_base"))
    order = order.withColumn("_part", partition).join(bases, ["_part", *by])
    return order.withColumn("at", F.col("_at") + F.col("_base")).drop("_part", "_at", "_base")


def _gather(rows: DataFrame, links: DataFrame, shares: list[int]) -> DataFrame:
    """Add ``_shard`` and ``_linked`` to ``rows`` (_row, _group, _start): linked rows gather, others stay."""
    spark = rows.sparkSession
    # A group is handled as one part per starting shard, so that no task has all rows of a large one.
    parts = keep(rows.groupBy("_group", "_start").agg(F.count("*").alias("n")))
    most = F.max_by("_start", F.struct("n", F.xxhash64("_group", "_start")))
    groups = parts.groupBy("_group").agg(F.sum("n").alias("n"), most.alias("home"))
    partners = links.groupBy("link").agg(F.count("*").alias("n")).where("n > 1").select("link")
    links = keep(links.join(partners, "link"))
    linked = links.select("_group").distinct().withColumn("linked", F.lit(True))
    groups = keep(groups.join(linked, "_group", "left").where("n > 1 or linked").drop("linked"))
    groups = propagate(groups, links, shares)
    homes: dict[int, list[int]] = {}
    for home, n, count in groups.groupBy("home", "n").count().collect():
        homes.setdefault(n, [0] * len(shares))[home] = count
    held, cut = balance(homes, shares)
    moves = spark.createDataFrame(_moves(homes, held, cut), "home int, n bigint, first bigint, end bigint, shard int, cut int")
    placed = _numbered(groups, ["home", "n"], ["_group"]).join(F.broadcast(moves), ["home", "n"]).where("at >= first and at < end")
    placed = parts.select("_group", "_start").join(placed.select("_group", "shard", "cut"), "_group")
    rows = rows.join(placed, ["_group", "_start"], "left")
    linked = F.col("shard").isNotNull() | F.col("cut").isNotNull()
    rows = rows.select("_row", "_group", F.coalesce("shard", "_start").alias("_shard"), linked.alias("_linked"), "cut")
    if not cut:
        return rows.drop("cut")
    pieces = []
    for number, (_, own) in enumerate(cut):
        ends = np.cumsum([n for _, n in own]).tolist()
        pieces += [(number, end - n, end, shard) for (shard, n), end in zip(own, ends, strict=True)]
    pieces = spark.createDataFrame(pieces, "cut int, first bigint, end bigint, piece int")
    rows = keep(rows)
    dealt = _numbered(rows.where("cut is not null").select("_row", "_group", "cut"), ["cut"], ["_row"])
    dealt = dealt.join(F.broadcast(pieces), "cut").where("at >= first and at < end")
    dealt = dealt.select("_row", "_group", F.col("piece").alias("_shard"), F.lit(True).alias("_linked"))
    return rows.where("cut is null").drop("cut").unionByName(dealt)


def even_shards(documents: DataFrame, group: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (its place there, from 0) to every row.

    Shards differ by one row at most.  Rows with equal values in the ``group`` columns stay together where a
    shard can hold them; a null counts as a value.  Rows that share a value in the array column ``links``, if
    there is one, move towards each other.  Repeated rows are placed one by one.  Columns of ``documents``
    that are called ``shard`` or ``slot`` are replaced.
    """
    documents = documents.drop("shard", "slot")
    key = F.xxhash64(*group)
    rows = keep(documents.withColumns({"_row": F.monotonically_increasing_id(), "_group": key}))
    rows = rows.withColumn("_start", F.pmod(F.xxhash64("_row"), F.lit(shards)).cast("int"))
    total = rows.count()
    shares = [total // shards + (shard < total % shards) for shard in range(shards)]
    # Number the rows of each shard, linked ones first.
    links = F.col("links") if "links" in documents.columns else F.array().cast("array<bigint>")
    links = rows.select("_group", F.explode(links).alias("link")).distinct()
    order = _numbered(_gather(rows.select("_row", "_group", "_start"), links, shares), ["_shard"], [F.desc("_linked"), "_group", "_row"])
    order = order.select("_row", "_shard", F.col("at").alias("_slot"))

    # Rows beyond a shard's even share move, in order, to the free slots of the others.
    counts = dict(order.groupBy("_shard").count().collect())
    spare, free, number = [], [], {"spare": 0, "free": 0}
    for shard, share in enumerate(shares):
        held = counts.get(shard, 0)
        if held > share:
            spare.append((shard, share, number["spare"]))
            number["spare"] += held - share
        elif held < share:
            free.append((shard, held, number["free"], number["free"] + share - held))
            number["free"] += share - held
    slot, moved = F.col("_slot"), F.lit(None).cast("bigint")
    for shard, share, base in spare:
        moved = F.when((F.col("_shard") == shard) & (slot >= share), slot - share + base).otherwise(moved)
    order = order.withColumn("_moved", moved)
    shard, place = F.col("_shard"), slot
    for name, held, first, end in free:
        here = (F.col("_moved") >= first) & (F.col("_moved") < end)
        shard, place = F.when(here, name).otherwise(shard), F.when(here, F.col("_moved") - first + held).otherwise(place)
    final = order.select("_row", shard.cast("int").alias("shard"), place.cast("bigint").alias("slot"))
    return rows.select("_row", *documents.columns).join(final, "_row").drop("_row")
