"""Near duplicates against a comparison of all pairs of small made-up texts."""

from __future__ import annotations

import random
import re

from pollwise.llm.components import components
from pollwise.llm.minhash import band_hashes, near_duplicates, open_blocks, shingle_set


def _brute_force(rows: list[tuple], size: int, percent: int) -> dict:
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(size, len(words))
        sets[key] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()
    label = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {key: low if x == high else x for key, x in label.items()}
    return {key: (len(sets[key]), label[key], key == label[key]) for key in sets}


def test_equals_all_pairs(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(30):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 20, 120, 300]))]
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 1, 6])):  # a chain of edits
            words = list(words)
            for _ in range(rng.choice([0, 1, max(1, len(words) // 45)])):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
            texts.append("\n".join(words).upper() if rng.random() < 0.3 else " ".join(words))
    texts += [None, "", "  ", "Lone", "lone"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    for size in (4, 5):
        found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _brute_force(rows, size, 80)


def test_links_behind_the_first_of_every_bucket(spark):
    words = [f"w{i}" for i in range(300)]

    def edited(start: int, name: str) -> str:
        return " ".join([*words[:start], *(f"{name}n{i}" for i in range(25)), *words[start + 25 :]])

    texts = {i: edited(30 + 6 * i, f"d{i}") for i in range(40)} | {50: " ".join(words), 60: edited(0, "last")}
    buckets = {key: band_hashes(shingle_set(text, 5)) for key, text in texts.items()}
    firsts = [min(key for key in texts if buckets[key][i] == band) for i, band in enumerate(buckets[60])]
    shared = [first for first, a, b in zip(firsts, buckets[50], buckets[60], strict=True) if a == b]
    assert shared and max(shared) < 50 and 0 in firsts  # 50 is the only text similar to 60, and never the first
    rows = list(texts.items())
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _brute_force(rows, 5, 80)
    assert {r.component_id for r in found} == {0}


def test_a_full_bucket_makes_few_pairs(spark):
    members = spark.range(2000).selectExpr("id % 2 as band", "id as node")
    labels = spark.createDataFrame([(0, 0), (2, 0)], "node long, component long")
    placed, pairs = open_blocks(members, labels, members.selectExpr("node", "8 as bytes"))
    block = {row.node: row.block for row in placed.collect()}
    found = {(row.p, row.q) for row in pairs.collect()}
    assert len(found) < 50
    assert all((block[a], block[b]) in found or (block[b], block[a]) in found for a in range(2000) for b in range(a % 2, a, 2) if (a, b) != (2, 0))


def test_odd_rows(spark, odd_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.doc_id for r in found if r.n_shingles == 0} == {0, 1, 2}
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]
    assert near_duplicates(odd_docs.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 102), (102, 101)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100), (102, 100)}
