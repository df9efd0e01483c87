"""Each stage of the corpus pipeline on small made-up documents, odd rows included."""

from __future__ import annotations

import pytest

import corpus_pipeline
from pollwise.llm import secret_scan

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, item_id string"
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards boil green tea near the old mill"


def _docs(spark, texts):
    rows = [(i, text, "en", "web", len(text or ""), None, None) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    items = spark.createDataFrame([("q1", PASSAGE), ("q2", None), (None, "")], "item_id string, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda stage: stage[0])
def test_odd_rows(spark, odd_docs, folder, stage):
    docs = _docs(spark, [(row.doc_id, row.text) for row in odd_docs.collect()])
    found = stage[1](spark, docs, folder)
    assert found.columns == list(corpus_pipeline.COLUMNS)
    assert None in {row.doc_id for row in found.collect()}
    assert stage[1](spark, docs.limit(0), folder).collect() == []


def test_language_drops_only_texts_without_letters(spark, folder):
    docs = _docs(spark, [(1, "plain words of a text"), (2, "12 + ½ ²"), (3, None), (4, "")])
    assert [row.doc_id for row in corpus_pipeline.known_language(spark, docs, folder).collect()] == [1]


def test_texts_stay_when_no_language_is_known(spark, folder):
    docs = _docs(spark, [(1, "plain words"), (2, "12 + 30"), (3, None), (4, "漢字")]).selectExpr("doc_id", "text", "string(null) as lang", "source", "n_chars")
    assert sorted((row.doc_id, row.lang) for row in corpus_pipeline.known_language(spark, docs, folder).collect()) == [(1, None), (4, None)]


def test_one_document_of_a_group_stays(spark, folder):
    words = [f"w{i}" for i in range(200)]
    near = " ".join([*words[:-1], "other"])
    texts = [(5, " ".join(words)), (3, near), (3, near), (9, "something else"), (9, "something else"), (9, "another text"), (7, None)]
    found = corpus_pipeline.without_near_duplicates(spark, _docs(spark, texts), folder).collect()
    assert sorted((row.doc_id, row.text or "") for row in found) == [(3, near), (7, ""), (9, "another text"), (9, "something else")]


def test_benchmark_passages_go(spark, folder):
    docs = _docs(spark, [(1, f"Before it. {PASSAGE.upper()} After it."), (2, "the quick brown fox sleeps"), (3, None)])
    assert sorted(row.doc_id for row in corpus_pipeline.without_benchmark(spark, docs, folder).collect()) == [2, 3]


def test_rows_with_shared_or_no_ids_are_judged_by_their_own_text(spark, folder):
    docs = _docs(spark, [(1, PASSAGE), (1, "a clean text"), (None, PASSAGE), (None, "clean too"), (2, "fine")])
    found = corpus_pipeline.without_benchmark(spark, docs, folder).collect()
    assert sorted(row.text for row in found) == ["a clean text", "clean too", "fine"]
    words = " ".join(f"w{i}" for i in range(100))
    docs = _docs(spark, [(1, words), (2, words), (2, "a clean text"), (None, words), (None, "clean too")])
    found = corpus_pipeline.without_near_duplicates(spark, docs, folder).collect()
    assert sorted(row.text for row in found) == ["a clean text", "clean too", words]


def test_secrets_are_masked(spark, folder):
    text = "set password = hunter2hunter2 and go"  # a made-up credential
    found = {row.doc_id: row for row in corpus_pipeline.without_secrets(spark, _docs(spark, [(1, text), (2, "clean"), (3, None)]), folder).collect()}
    assert found[1].text == "set <secret> and go" and found[1].n_chars == len(found[1].text)
    assert secret_scan.find_secrets(found[1].text) == []
    assert found[2].text == "clean" and found[3].text is None
