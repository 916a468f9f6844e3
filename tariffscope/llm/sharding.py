"""Dealing documents to shards by a consistent-hash ring with bounded loads.

Every shard has many points on a ring of segments. A document's key falls in a
segment, and the next point clockwise names its shard. A full shard passes
further keys on to the next shard clockwise that has room. Each shard's room is
the number of documents over the number of shards, rounded up for the first
ones, so shard sizes differ by one row at most, while most keys stay where the
ring puts them when a shard is added.

Only the counts per segment reach the driver, one for each segment of the ring.
They decide which ranks of a segment go to which shard.

Defined results: NULL ids and ids that repeat are keys like any other; equal
rows are told apart only by their rank.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.config import cut_lineage

SEGMENTS = 4096
POINTS = 128


def ring_orders(shards: int, points: int = POINTS, segments: int = SEGMENTS) -> list[list[int]]:
    """For each segment all shards, in the order in which a key meets them clockwise."""
    place = lambda s, p: int.from_bytes(hashlib.sha256(f"{s}/{p}".encode()).digest()[:8], "little")
    at = sorted((place(s, p) % segments, place(s, p), s) for s in range(shards) for p in range(points))
    orders: list[list[int]] = [[] for _ in range(segments)]
    # Backwards, a point moves its shard to the front of what follows it.
    order: list[int] = []
    for _ in range(2):
        ahead = list(at)
        for segment in reversed(range(segments)):
            while ahead and ahead[-1][0] == segment:
                shard = ahead.pop()[2]
                order = [shard, *(s for s in order if s != shard)]
            orders[segment] = order
    return orders


def fill_shards(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(segment, first rank, last rank, shard, slot of the first rank) for every run of keys.

    In turn, each segment offers its unplaced keys to the next shard in its
    order, which takes as many as it has room for.
    """
    total, orders = sum(counts.values()), ring_orders(shards)
    size = [total // shards + (s < total % shards) for s in range(shards)]
    used, placed, runs = [0] * shards, dict.fromkeys(counts, 0), []
    for turn in range(shards):
        for segment in sorted(counts):
            shard = orders[segment][turn]
            take = min(counts[segment] - placed[segment], size[shard] - used[shard])
            if take > 0:
                runs.append((segment, placed[segment], placed[segment] + take - 1, shard, used[shard]))
                placed[segment] += take
                used[shard] += take
    return runs


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, size (UTF-8 bytes plus 1), text_crc32, shard and slot (gapless from 0)."""
    body = F.coalesce(F.col(text), F.lit(""))
    key = F.xxhash64(F.col(doc_id))
    rows = cut_lineage(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(body) + 1).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"),
            key.alias("key"),
            F.pmod(key, F.lit(SEGMENTS)).cast("int").alias("segment"),
        )
    )
    counts = {row["segment"]: row["count"] for row in rows.groupBy("segment").count().collect()}
    runs = docs.sparkSession.createDataFrame(
        fill_shards(counts, shards), "segment int, first long, last long, shard int, start long"
    )
    in_segment = Window.partitionBy("segment").orderBy("key", "doc_id", "text_crc32")
    ranked = rows.withColumn("rank", F.row_number().over(in_segment) - 1)
    return (
        ranked.join(runs, "segment")
        .where(F.col("rank").between(F.col("first"), F.col("last")))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("rank") - F.col("first")).alias("slot"))
    )
