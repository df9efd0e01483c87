"""Piecewise fingerprints of made-up texts."""

from __future__ import annotations

import random

from pollwise.llm import piecewise
from pollwise.llm.piecewise import edit_distance, fingerprint, fingerprint_documents, likeness


def _plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distance_equals_the_plain_table():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ("".join(rng.choices("abcd", k=rng.randrange(65))) for _ in range(2))
        assert edit_distance(a, b) == _plain_distance(a, b)


def test_edits_stay_near_and_strangers_far(monkeypatch):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 10))) for _ in range(2000)]
    for length in (60, 500, 5000, 60000):
        text, other = (" ".join(rng.choices(words, k=length)) for _ in range(2))
        whole = fingerprint(text)
        assert all(len(x) <= piecewise.LENGTH for x in whole.split(":"))
        assert likeness(whole, fingerprint(text[:-20] + "new end")) > 0.8
        assert likeness(whole, fingerprint("new start " + text)) > 0.8
        assert 0.3 < likeness(whole, fingerprint(text[: len(text) // 2] + other[len(text) // 2 :])) < 0.8
        assert likeness(whole, fingerprint(other)) < 0.3
        with monkeypatch.context() as patch:  # blocks make no difference
            patch.setattr(piecewise, "BLOCK", 1000)
            assert fingerprint(text) == whole


def test_odd_rows(spark, odd_docs):
    found = fingerprint_documents(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert len({r.fingerprint for r in found if r.doc_id in (0, 1)}) == 1
    assert len({r.fingerprint for r in found if r.doc_id == 3}) == 1
    assert likeness(fingerprint(""), fingerprint("some text")) == 0 and likeness(fingerprint(None), fingerprint("")) == 1
    assert fingerprint_documents(odd_docs.limit(0)).collect() == []
