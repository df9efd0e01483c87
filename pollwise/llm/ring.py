"""Shards of equal size from a consistent-hash ring with bounded loads.

Every shard stands at many places of a ring. A document belongs to the first shard clockwise from the
hash of its id. Shards have room for equal numbers of documents; what overflows a full shard goes on
clockwise to the next one with room. Few documents therefore leave their own shard, and counts differ
by one at most. All steps over documents are DataFrame expressions.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.llm.frames import saved

#: Places on the ring, and how many of them each shard holds.
PLACES, REPLICAS = 1 << 14, 100


def ring_shards(shards: int, places: int = PLACES, replicas: int = REPLICAS) -> list[int]:
    """The shard that stands first clockwise from each place of the ring."""
    held: dict[int, int] = {}
    for shard in range(shards):
        for replica in range(replicas):
            digest = hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=4).digest()
            held.setdefault(int.from_bytes(digest) * places >> 32, shard)
    ahead = held[min(held)]
    owners = [0] * places
    for place in reversed(range(places)):
        ahead = held.get(place, ahead)
        owners[place] = ahead
    return owners


def bounded_loads(counts: dict[int, int], shards: int, owners: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Deal the documents counted at each place to shards with equal room.

    Returns (place, low, high, shard, slot): documents number low to high - 1 of a place go to the shard,
    from the slot on. Documents at home are placed first. The work depends on the size of the ring only.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    slots, taken, runs = [0] * shards, dict.fromkeys(counts, 0), []

    def fill(place: int, shard: int) -> None:
        size = min(counts[place] - taken[place], room[shard])
        if size:
            runs.append((place, taken[place], taken[place] + size, shard, slots[shard]))
            taken[place] += size
            slots[shard] += size
            room[shard] -= size

    for place in sorted(counts):
        fill(place, owners[place])
    for place in sorted(counts):
        at = place
        while taken[place] < counts[place]:
            fill(place, owners[at])
            at = (at + 1) % len(owners)
    return runs


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards whose counts differ by one at most.

    Returns (doc_id, size, text_crc32, home, shard, slot), one row for each input row. ``size`` is the
    text's length in UTF-8 bytes plus 16, ``home`` the shard that the ring alone gives, and ``slot`` counts
    a shard's documents from 0. A null text counts as empty. Rows with equal ids share a place of the
    ring and are dealt like any others; rows without one have the place of their text. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spread = F.when(F.isnull(id_col), F.xxhash64(text)).otherwise(F.xxhash64(F.col(id_col)))
    place = F.shiftrightunsigned(spread, 64 - (PLACES - 1).bit_length()).cast("int")
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), place.alias("place"))
    rows = saved(rows)
    counts = dict(rows.groupBy("place").count().collect())  # a row for each place of the ring at most
    owners = ring_shards(shards)
    runs = [[owners[run[0]], *run] for run in bounded_loads(counts, shards, owners)]
    runs = [dict(zip(("home", "place", "low", "high", "shard", "start"), run, strict=True)) for run in runs]
    plan = F.from_json(F.lit(json.dumps(runs)), "array<struct<home: int, place: int, low: long, high: long, shard: int, start: long>>")
    plan = docs.sparkSession.range(1).select(F.inline(plan))
    numbered = rows.withColumn("number", F.row_number().over(Window.partitionBy("place").orderBy("doc_id", "text_crc32", "size")) - 1)
    dealt = numbered.join(F.broadcast(plan), "place").where("number >= low and number < high")
    return dealt.select("doc_id", "size", "text_crc32", "home", "shard", (F.col("start") + F.col("number") - F.col("low")).alias("slot"))
