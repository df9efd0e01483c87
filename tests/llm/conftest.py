from __future__ import annotations

import pytest

ODD_TEXTS = [None, "", " \n\t ", "...", "one", "one two three", "Ünïcödé 漢字 🙂 text", "a" * 5000, "word " * 4000]


@pytest.fixture
def odd_docs(spark):
    """Documents with nulls, odd texts, repeated rows and columns whose names clash with results (made up)."""
    rows = [(i, text, "x", -1, True) for i, text in enumerate(ODD_TEXTS)] + [(3, "...", "x", -1, True)] * 2 + [(None, "no id here at all", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, place int, kept boolean")
