"""Benchmark passages against a plain scan of small made-up texts."""

from __future__ import annotations

import random
import re

from pollwise.llm.decontamination import benchmark_hits

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(text: str | None, items: list[tuple]) -> tuple:
    words, hit, found = _words(text), set(), set()
    for item, passage in items:
        of = _words(passage)
        width = min(10, len(of))
        for i in range(len(of) - width + 1 if of else 0):
            for j in range(len(words) - width + 1):
                if words[j : j + width] == of[i : i + width]:
                    hit.update(range(j, j + width))
                    found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit)


def test_equals_a_plain_scan(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(12)] + ["Été", "漢字"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 4, 10, 11, 25, 40])))) for i in range(25)]
    items += [(25, None), (26, "..."), (27, "same " * 15), (27, "other words under one id " * 3)]
    docs = [None, "", "same " * 40, "--"]
    for _ in range(40):
        parts = [" ".join(rng.choices([*vocabulary, "x", "y"], k=rng.randrange(30)))]
        for _ in range(rng.randrange(3)):
            of = (rng.choice(items)[1] or "").split()
            start = rng.randrange(len(of) + 1)
            parts += [", ".join(of[start : start + rng.choice([9, 10, 20])]).upper(), "z " * rng.randrange(4)]
        docs.append(" ".join(parts))
    rows = list(enumerate(docs))
    found = benchmark_hits(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == {key: _brute_force(text, items) for key, text in rows}


def test_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, "one two three"), (None, None)], "item_id long, text string")
    found = benchmark_hits(odd_docs, items).collect()
    assert len(found) == odd_docs.count()
    assert [r.doc_id for r in found if r.contaminated] == [5]
    assert not any(r.contaminated for r in benchmark_hits(odd_docs, items.limit(0)).collect())
    assert benchmark_hits(odd_docs.limit(0), items).collect() == []


def test_items_without_an_id_count(spark):
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(None, passage), ("b", "a short item")], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"so {passage} end"), (2, f"{passage} a short item"), (3, "other")], "doc_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"], r.contaminated) for r in benchmark_hits(docs, items).collect()}
    assert found == {1: (10, [], True), 2: (13, ["b"], True), 3: (0, [], False)}


def test_repeated_words_take_time_in_proportion(spark):
    items = spark.createDataFrame([(1, "same " * 400), (2, "same"), (3, "other")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "same " * 60_000), (2, "same thing")], "doc_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in benchmark_hits(docs, items).collect()}
    assert found == {1: (60_000, ["1", "2"]), 2: (1, ["2"])}
