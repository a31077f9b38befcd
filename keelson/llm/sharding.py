"""Assign rows to shards on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring, and a row belongs to the
first point clockwise from its key's hash.  A shard takes rows only up to its
capacity; rows beyond it continue clockwise to the next shard with room.  So
loads are balanced whatever the keys, equal keys stay together while their shard
has room, and adding a shard moves few rows.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.sources.locations import new_location

CELL_BITS = 14
NODES = 256
GROUP_ROWS = 500


@dataclass
class Part:
    """Rows ``first`` to ``last`` (excluded) of a ring cell go to ``shard``, where
    they take the slots from ``slot`` on."""

    cell: int
    first: int
    last: int
    shard: int
    slot: int


def ring(shards: int, nodes: int = NODES) -> list[int]:
    """The home shard of each of the ring's equal cells: the owner of the first
    virtual node at or after it."""
    cells = 1 << CELL_BITS
    owner: dict[int, tuple[bytes, int]] = {}
    for shard in range(shards):
        for node in range(nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=16).digest()
            cell = int.from_bytes(digest[:8], "big") >> (64 - CELL_BITS)
            owner[cell] = min(owner.get(cell, (digest, shard)), (digest, shard))
    homes, last = [0] * cells, owner[min(owner)][1]
    for cell in range(cells - 1, -1, -1):
        last = owner[cell][1] if cell in owner else last
        homes[cell] = last
    return homes


def place(counts: dict[int, int], shards: int, slack: float = 0.0, nodes: int = NODES) -> list[Part]:
    """Split each cell's rows between shards.

    With no slack the capacities add up to the number of rows, and shards differ
    by one row at most; with more, a shard may hold up to ``1 + slack`` times its
    share and fewer rows leave their home.  Small cells take their home first,
    so a key that holds much of the table fills up what the others leave free.
    """
    homes, total = ring(shards, nodes), sum(counts.values())
    if slack:
        room = [int(-(-total * (1 + slack) // shards))] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    used, parts, rest = [0] * shards, [], []

    def put(cell: int, first: int, n: int, shard: int) -> int:
        n = min(n, room[shard] - used[shard])
        if n > 0:
            parts.append(Part(cell, first, first + n, shard, used[shard]))
            used[shard] += n
        return max(n, 0)

    for cell in sorted(counts, key=lambda c: (counts[c], c)):
        taken = put(cell, 0, counts[cell], homes[cell])
        if taken < counts[cell]:
            rest.append((cell, taken))
    for cell, taken in rest:
        at = cell
        while taken < counts[cell]:
            at = (at + 1) % len(homes)
            taken += put(cell, taken, counts[cell] - taken, homes[at])
    return parts


def shard_rows(rows: DataFrame, key: Column, order: list[str], shards: int, slack: float = 0.0) -> DataFrame:
    """``rows`` with the columns ``shard`` and ``slot`` (gapless from 0) added.

    ``key`` decides a row's place on the ring; NULL is a key like any other.
    ``order`` names columns that tell rows apart; rows equal in all of them may
    swap places.  Only row counts of the ring's cells, whose number is fixed,
    reach the driver.  A cell with many rows is numbered in groups of bounded
    size, so one key may hold any share of the table.  ``rows`` is read more than
    once: pass narrow, stored rows.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("_cell", F.shiftrightunsigned(F.xxhash64(key), 64 - CELL_BITS).cast("int"))
    counts = {r["_cell"]: r["count"] for r in rows.groupBy("_cell").count().toLocalIterator()}
    parts: dict[int, list[tuple]] = {}
    for p in place(counts, shards, slack):
        parts.setdefault(p.cell, []).append((p.last, p.shard, p.slot - p.first))
    plan = spark.createDataFrame(
        [(c, -(-n // GROUP_ROWS), parts[c]) for c, n in counts.items()],
        "_cell int, _groups long, _parts array<struct<last:long,shard:int,shift:long>>",
    )
    group = F.pmod(F.xxhash64(*order, F.lit(1)), F.col("_groups"))
    grouped = rows.join(F.broadcast(plan), "_cell").withColumn("_group", group)
    before = Window.partitionBy("_cell").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = grouped.groupBy("_cell", "_group").agg(F.count("*").alias("_n")).select(
        "_cell", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")
    )
    number = F.row_number().over(Window.partitionBy("_cell", "_group").orderBy(*order)) - 1
    numbered = grouped.withColumn("_n", number).join(bases, ["_cell", "_group"])
    at = F.col("_base") + F.col("_n")
    part = F.filter("_parts", lambda p: p["last"] > F.col("_at"))[0]
    return (
        numbered.withColumn("_at", at)
        .withColumn("_part", part)
        .withColumns({"shard": F.col("_part.shard"), "slot": F.col("_at") + F.col("_part.shift")})
        .drop("_cell", "_groups", "_parts", "_group", "_n", "_base", "_at", "_part")
    )


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most.  Equal
    texts share a place on the ring, so copies stay together while there is room."""
    text = F.coalesce("text", F.lit(""))
    at = new_location(spark, "shard-keys")
    spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    ).write.parquet(at)
    placed = shard_rows(spark.read.parquet(at), F.col("text_hash"), ["doc_id", "text_hash"], 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
