"""Near-duplicate documents by min-max hashing.

Each document is the set of its word shingles. Every permutation gives two signature values, the
least and the greatest image of the set, so a signature of 512 values takes 256 hash evaluations
for each shingle. Bands of eight values bring candidates together; only sets that are similar
enough in full are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.llm.components import components
from pollwise.llm.frames import narrow, saved
from pollwise.llm.hashing import mix, shingle_hashes, word_hashes

#: Values in a band and number of bands: two sets that share 0.8 of their shingles miss each
#: other in all bands once in 130,000 times, sets that share half of them meet in one of five.
ROWS, BANDS = 8, 64
PERMUTATIONS = ROWS * BANDS // 2
#: Most sets, and most bytes of them, that a block of sets compared together holds on average.
BLOCK, BLOCK_BYTES = 256, 1 << 18


@cache
def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32)[:, None]
    return seeds[:PERMUTATIONS] | np.uint32(1), seeds[PERMUTATIONS:]


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingle hashes of a text in ascending order."""
    return np.unique(shingle_hashes(word_hashes(text), size))


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the set's min-max signature."""
    factor, shift = _multipliers()
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(PERMUTATIONS, 2**32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    for i in range(0, len(values), 256):
        images = values[i : i + 256] * factor + shift
        np.minimum(low, images.min(1), out=low)
        np.maximum(high, images.max(1), out=high)
    bands = np.concatenate([low, high]).reshape(BANDS, ROWS).astype(np.uint64)
    total = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        total = mix(total + column)
    return total.view(np.int64)


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, so that what is made from their texts stays small."""
    return (batch.slice(start, 256) for batch in batches for start in range(0, batch.num_rows, 256))


def _signatures(size: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            counts, digests, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), size)
                counts.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(band_hashes(shingles) if len(shingles) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return signed


def _shingles(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            found = [shingle_set(text.as_py(), size).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["node", "shingles"])

    return sets


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of one list share at least ``percent`` of the union with which of the other."""
    sizes = np.array([len(x) for x in left])[:, None], np.array([len(x) for x in right])[None, :]
    if len(left) == len(right) == 1:
        shared = np.array([[len(np.intersect1d(left[0], right[0], assume_unique=True))]])
    else:
        values, owners = np.concatenate(left), np.repeat(np.arange(len(left)), sizes[0].ravel())
        others, theirs = np.concatenate(right), np.repeat(np.arange(len(right)), sizes[1].ravel())
        common = np.intersect1d(values, others)
        shared = np.zeros((len(left), len(right)), np.float64)
        for i in range(0, len(common), 8192):  # a table of sets by shingles, some shingles at a time
            part = common[i : i + 8192]
            tables = []
            for found, owner, count in ((values, owners, len(left)), (others, theirs, len(right))):
                at = np.minimum(np.searchsorted(part, found), len(part) - 1)
                hit = part[at] == found
                table = np.zeros((count, len(part)), np.float32)
                table[owner[hit], at[hit]] = 1
                tables.append(table)
            shared += tables[0] @ tables[1].T
    return 100 * shared >= percent * (sizes[0] + sizes[1] - shared)


def _linked(percent: int):
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(side)] for side in ("left", "right")]
            keep = [bool(similar_pairs([left], [right], percent).any()) for left, right in zip(*sides, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirmed


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs (a, b) whose sets are similar."""
    sides = [sets.select(F.col("node").alias(key), F.col("shingles").alias(side)) for key, side in (("a", "left"), ("b", "right"))]
    joined = pairs.join(sides[0], "a").join(sides[1], "b")
    return joined.select("a", "b", "left", "right").mapInArrow(_linked(percent), "a long, b long")


def _merged(percent: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                sides = [(np.array(side["labels"].as_py(), np.int64), [np.frombuffer(x.as_buffer(), np.uint64) for x in side["sets"].values]) for side in (left, right)]
                (low, some), (high, others) = sides
                similar, most, least = similar_pairs(some, others, percent), np.iinfo(np.int64).max, low
                while True:  # pass the least label along the links until nothing changes
                    across = np.minimum(high, np.where(similar, least[:, None], most).min(0))
                    after = np.minimum(least, np.where(similar, across, most).min(1))
                    if np.array_equal(after, least):
                        break
                    least = after
                pairs = np.unique(np.stack([np.concatenate([least, across]), np.concatenate([low, high])]), axis=1)
                pairs = pairs[:, pairs[0] != pairs[1]]
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return linked


def open_blocks(members: DataFrame, labels: DataFrame, sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks of sets, and the pairs of blocks that hold every pair of sets still to be compared.

    Takes the (band, node) of each bucket, the (node, component) found by comparing each bucket with its
    first set, and the (node, bytes) of each set. Sets of one component share blocks. So do single sets
    that meet the same least set, as those of one template do. Returns (node, label, block) and (p, q).
    """
    named = members.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node"))
    buckets = named.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
    left = saved(named.join(buckets.where("n > 2 and low != high").select("band", "first"), "band").select("band", "node", "component", "label", "first"))
    nodes = left.groupBy("node", "label", F.isnull("component").alias("single")).agg(F.min("first").alias("first"))
    nodes = nodes.join(sizes, "node").withColumn("key", F.when(F.col("single"), F.col("first")).otherwise(F.col("label")))
    parts = nodes.groupBy("single", "key").agg(F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("bytes") / BLOCK_BYTES)).alias("parts"))
    block = F.struct("single", "key", F.expr("pmod(xxhash64(node), parts)").alias("part"))
    placed = saved(nodes.join(parts, ["single", "key"]).select("node", "label", block.alias("block")))
    held = saved(left.select("band", "node").join(narrow(placed), "node").select("band", "block").distinct())
    pairs = held.select("band", F.col("block").alias("p")).join(held.select("band", F.col("block").alias("q")), "band")
    return placed, pairs.where("p <= q and (p.single or q.single or p.key != q.key)").select("p", "q").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` of their union or more.

    Returns (doc_id, n_shingles, component_id, kept), one row for each input row. A component
    holds all documents that similar pairs connect; its id is its smallest document id, and that
    document is the one to keep. Null and blank texts have no shingles and stay alone. Rows that
    repeat an id share its component. Rows with a null id are left out of the groups: their
    component is null and they are kept. Columns other than the two named are ignored.

    Copies count once, by a digest of their set. In each bucket of a band every set is compared
    with the bucket's first. Buckets that this leaves apart are compared block against block, which
    tests each pair that shares a bucket without making a row for it.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = saved(rows.mapInArrow(_signatures(shingle), "doc_id long, n_shingles long, digest binary, bands array<long>"))
    known = signed.where("doc_id is not null and n_shingles > 0")
    banded = known.select("doc_id", "digest", F.explode("bands").alias("band"))
    shared = (
        banded.groupBy("band")
        .agg(F.min(F.xxhash64("digest")).alias("low"), F.max(F.xxhash64("digest")).alias("high"))
        .where("low != high")
        .select("band")
    )
    members = banded.join(narrow(saved(shared)), "band").groupBy("band", "digest").agg(F.min("doc_id").alias("node"))
    members = saved(members.select("band", "node"))

    nodes = narrow(saved(members.select("node").distinct()))
    sets = rows.join(nodes, F.col("doc_id") == F.col("node")).select("doc_id", "text").mapInArrow(_shingles(shingle), "node long, shingles binary")
    sets = saved(sets.dropDuplicates(["node"]))

    first = members.groupBy("band").agg(F.min("node").alias("a"))
    stars = members.join(first, "band").where("node != a").select("a", F.col("node").alias("b")).distinct()
    links = saved(_confirm(stars, sets, percent))
    labels = saved(components(links))

    placed, pairs = open_blocks(members, labels, sets.select("node", F.length("shingles").alias("bytes")))
    blocks = sets.join(narrow(placed), "node").groupBy("block").agg(F.collect_list(F.struct("label", "shingles")).alias("held"))
    blocks = saved(blocks.select("block", F.struct(F.col("held.label").alias("labels"), F.col("held.shingles").alias("sets")).alias("side")))
    sides = [blocks.select(F.col("block").alias(key), F.col("side").alias(side)) for key, side in (("p", "left"), ("q", "right"))]
    merged = saved(pairs).join(sides[0], "p").join(sides[1], "q").select("left", "right").mapInArrow(_merged(percent), "a long, b long")
    upper = components(saved(merged.distinct()))

    upper = upper.select(F.col("node").alias("component"), F.col("component").alias("top"))
    final = labels.join(upper, "component", "left").select("node", F.coalesce("top", "component").alias("component"))
    loose = upper.join(labels, "component", "left_anti").select(F.col("component").alias("node"), F.col("top").alias("component"))
    final = final.unionByName(loose)
    heads = known.groupBy("digest").agg(F.min("doc_id").alias("node")).join(final, "node", "left")
    heads = heads.select("digest", F.coalesce("component", "node").alias("component_id"))
    placed = known.join(heads, "digest").select("doc_id", "n_shingles", "component_id")
    rest = signed.where("doc_id is null or n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed.unionByName(rest).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
