"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) on a ring of cells.  A key hashes
to a cell and belongs to the next point clockwise.  A full shard takes no more:
the keys beyond its bound continue clockwise to the next point whose shard has
room.  With ``slack`` 0 the bounds add up to the number of rows, so row counts
differ by one at most; a larger slack moves fewer keys when shards are added.

The ring has a fixed number of cells, so filling it needs only the number of
keys per cell.  That small table is planned on the driver and broadcast back;
the rows themselves are ranked within their cell and never gathered.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict, deque
from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_BITS = 14


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise.  A shard's points do not
    depend on how many other shards there are."""
    points = []
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            points.append((int.from_bytes(digest, "big") >> (64 - RING_BITS), shard))
    return sorted(points)


def shard_bounds(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows each shard may take."""
    if slack > 0:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def fill_ring(
    counts: dict[int, int], shards: int, virtual_nodes: int, slack: float = 0.0
) -> list[tuple[int, int, int, int, int]]:
    """Ranks ``[low, high)`` of each cell's keys with their shard and first
    slot: (cell, low, high, shard, slot)."""
    points = ring_points(shards, virtual_nodes)
    cells = [cell for cell, _ in points]
    room = shard_bounds(sum(counts.values()), shards, slack)
    placed: list[tuple[int, int, int, int]] = []
    over: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for cell in sorted(counts):
        at = bisect_left(cells, cell) % len(points)
        shard = points[at][1]
        own = min(counts[cell], room[shard])
        room[shard] -= own
        if own:
            placed.append((shard, cell, 0, own))
        if own < counts[cell]:
            over[at].append((cell, own, counts[cell]))
    moving: deque[tuple[int, int, int]] = deque()
    for at in [*range(len(points)), *range(len(points))]:
        moving.extend(over.pop(at, ()))
        shard = points[at][1]
        while moving and room[shard]:
            cell, low, high = moving.popleft()
            end = min(high, low + room[shard])
            room[shard] -= end - low
            placed.append((shard, cell, low, end))
            if end < high:
                moving.appendleft((cell, end, high))
    slots: dict[int, int] = defaultdict(int)
    plan = []
    for shard, cell, low, high in sorted(placed):
        plan.append((cell, low, high, shard, slots[shard]))
        slots[shard] += high - low
    return plan


def assign_shards(
    docs: DataFrame, key: str = "doc_id", shards: int = 8, virtual_nodes: int = 128, slack: float = 0.0
) -> DataFrame:
    """``doc`` (the row's columns), ``shard`` and ``slot`` (0, 1, ... within the
    shard).  Null keys hash like any other value, and rows that repeat a key
    take slots next to each other."""
    place = F.xxhash64(F.col(key), F.lit("ring"))
    cell = F.shiftrightunsigned(place, 64 - RING_BITS).cast("int")
    counts = {r["cell"]: r["count"] for r in docs.groupBy(cell.alias("cell")).count().collect()}
    plan = docs.sparkSession.createDataFrame(
        fill_ring(counts, shards, virtual_nodes, slack), "cell int, low long, high long, shard int, first long"
    )
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("place", f"doc.{key}")) - 1
    ranked = docs.select(F.struct("*").alias("doc"), cell.alias("cell"), place.alias("place")).withColumn("rank", rank)
    # One row per cell of the fixed ring, and one more per cut.
    placed = ranked.join(F.broadcast(plan), "cell").where("rank >= low and rank < high")
    return placed.select("doc", "shard", (F.col("first") + F.col("rank") - F.col("low")).alias("slot"))
