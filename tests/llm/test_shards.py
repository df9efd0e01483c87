"""Shards of a consistent-hash ring with bounded loads."""

from __future__ import annotations

import zlib
from collections import defaultdict

from pollwise.llm.ring import PLACES, assign_shards, ring_shards


def test_counts_slots_and_movement(spark):
    docs = spark.range(20_003).selectExpr("id * 7 as doc_id", "repeat('é', cast(id % 50 as int)) as text")
    rows = assign_shards(docs, 40).collect()
    assert len(rows) == 20_003 and len({r.doc_id for r in rows}) == 20_003
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        text = "é" * (r.doc_id // 7 % 50)
        assert (r.size, r.text_crc32) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
    assert set(slots) == set(range(40))
    assert {len(x) for x in slots.values()} <= {500, 501}
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sum(r.home != r.shard for r in rows) < 0.1 * len(rows)


def test_a_new_shard_takes_places_only_into_itself():
    for before, after in zip(ring_shards(40), ring_shards(41), strict=True):
        assert after in (before, 40)
    assert len(ring_shards(3)) == PLACES


def test_odd_rows(spark, odd_docs):
    rows = assign_shards(odd_docs, 5).collect()
    assert len(rows) == odd_docs.count()
    counts = [sum(r.shard == s for r in rows) for s in range(5)]
    assert max(counts) - min(counts) <= 1
    assert [(r.size, r.text_crc32) for r in rows if r.doc_id == 0] == [(16, 0)]
    assert assign_shards(odd_docs.limit(0), 5).collect() == []
