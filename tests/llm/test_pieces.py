"""Sampled segmentations of made-up texts: lossless, reproducible and drawn in proportion to their weight."""

from __future__ import annotations

import itertools
import os
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from pollwise.llm.pieces import PieceSampler, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_round_trip_in_any_company(model):
    sampler = PieceSampler(model)
    texts = ["", " ", "a  b   c\n\n\td ", "Ünïcödé 漢字 𝔘🙂\0\x01", "x" * 1000, " " * 100, "\ud800 lone", "▁ mark", "the cat sat on the mat " * 50]
    keys = list(range(len(texts)))
    together = sampler.encode(texts, keys)
    assert [sampler.decode(ids) for ids in together] == texts
    for text, key, ids in zip(texts, keys, together, strict=True):
        assert np.array_equal(sampler.encode([text], [key])[0], ids)
    assert not np.array_equal(sampler.encode(texts[-1:], [99])[0], together[-1])


def test_draws_follow_the_weights(model):
    sampler, word = PieceSampler(model), " there"
    names = {text.decode(): i for i, text in enumerate(sampler.texts) if i > 258 and text}
    chances = {}
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        parts, start = [], 0
        for end in [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]:
            parts.append(word[start:end])
            start = end
        if all(part in names for part in parts):
            ids = tuple(names[part] for part in parts)
            chances[ids] = float(np.prod(sampler.weights[list(ids)]))
    total, n = sum(chances.values()), 20_000
    found = Counter(tuple(ids.tolist()) for ids in sampler.encode([word[1:]] * n, list(range(n))))
    assert set(found) <= set(chances)
    for ids, weight in chances.items():
        share = weight / total
        assert abs(found[ids] / n - share) < 5 * (share / n) ** 0.5 + 1e-4


@pytest.mark.parametrize(("word", "at"), [("there" * 12, 32), ("a" * 400, 399), ("http://www.example.com/there/are/longer/words", 31)])
def test_long_words_are_drawn_from_their_whole_lattice(model, word, at):
    """How often a piece ends at a place equals the sum over all segmentations, by sums from both ends."""
    sampler, text = PieceSampler(model), " " + word
    weights = {name.decode(): sampler.weights[i] for i, name in enumerate(sampler.texts) if i > 258 and name}

    def total(part):
        sums = [Fraction(0)] * len(part) + [Fraction(1)]
        for start in reversed(range(len(part))):
            ends = range(start + 1, min(len(part), start + len(sampler.tables)) + 1)
            sums[start] = sum(Fraction(weights[part[start:end]]).limit_denominator(10**6) * sums[end] for end in ends if part[start:end] in weights)
        return sums[0]

    share, n = float(total(text[:at]) * total(text[at:]) / total(text)), 4000
    drawn = sampler.encode([word] * n, list(range(n)))
    ends = sum(at in np.cumsum([len(sampler.texts[i].decode()) for i in ids]) for ids in drawn)
    assert abs(ends / n - share) < 5 * (share * (1 - share) / n) ** 0.5 + 1e-3


def test_odd_rows(spark, odd_docs, model):
    encoded = encode_pieces(odd_docs, model)
    rows = encoded.collect()
    assert len(rows) == odd_docs.count() and all(r.lossless for r in rows)
    assert [r.doc_id for r in rows if r.pieces is None] == [0]
    texts = {(r.doc_id, r.text) for r in decode_pieces(encoded, model).collect()}
    assert texts == {(r.doc_id, r.text) for r in odd_docs.collect()}
    assert encode_pieces(odd_docs.limit(0), model).collect() == []
