"""Held-out accuracy of the trained classifiers on made-up texts."""

from __future__ import annotations

import random

from pollwise.llm.language import codewords, fit_languages, identify_languages
from pollwise.llm.toxicity import fit_toxicity, score_toxicity


def _texts(rng: random.Random, syllables: str, count: int) -> list[str]:
    parts = syllables.split()
    return [" ".join("".join(rng.choices(parts, k=rng.randrange(1, 5))) for _ in range(rng.randrange(20, 200))) for _ in range(count)]


def test_languages(spark, odd_docs):
    rng = random.Random(1)
    rows = [(text, lang) for lang, parts in {"aa": "the in ou sh er", "bb": "ein sch ü ung der", "cc": "que é ais ou la"}.items() for text in _texts(rng, parts, 120)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 240"))
    found = {r.doc_id: r for r in identify_languages(docs.where("doc_id >= 240"), model).collect()}
    assert sum(r.lang_pred == rows[key][1] for key, r in found.items()) >= 0.98 * len(found)
    odd = identify_languages(odd_docs, model).collect()
    assert len(odd) == odd_docs.count()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {0, 1, 2, 3}
    nothing = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_codewords_differ():
    for languages in (2, 4, 7, 12, 40):
        codes = codewords(languages)
        assert len({tuple(row) for row in codes}) == languages
        assert len({tuple(column * column[0]) for column in codes.T}) == codes.shape[1]


def test_toxicity_of_unseen_misspellings(spark, odd_docs):
    rng = random.Random(2)
    rows = []
    for i, text in enumerate(_texts(rng, "an the re ti on ou sh er ma lo vi", 900)):
        words = text.split()
        if i % 3 == 0:  # invented insults, with an ending of their own in every text
            for _ in range(1 + len(words) // 30):
                words.insert(rng.randrange(len(words)), rng.choice(["grumblek", "zwackelf"]) + rng.choice("abcdefghij") + str(i))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.where("doc_id < 600"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    found = score_toxicity(docs.where("doc_id >= 600"), model).collect()
    assert sum((r.score >= 0.7) == (r.doc_id % 3 == 0) for r in found) >= 0.97 * len(found)
    odd = score_toxicity(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in odd if r.doc_id in (0, 1, 2, 3)} == {0.0}
    assert fit_toxicity(docs.limit(0), docs.limit(0)).score("any text") <= 0.7


def test_copies_of_a_text_count_once_in_the_sample(spark):
    rows = [("aa", f"alpha beta gamma {i}") for i in range(20)] + [("zz", f"zu zwei zorn {i}") for i in range(20)] + [("zz", "zu zorn")] * 5000
    model = fit_languages(spark.createDataFrame(rows, "lang string, text string"), sample=40)
    docs = spark.createDataFrame([(1, "alpha gamma"), (2, "zwei zorn")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()} == {1: "aa", 2: "zz"}
