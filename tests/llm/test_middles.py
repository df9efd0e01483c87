"""Fill-in-the-middle texts against a plain version that handles whole texts."""

from __future__ import annotations

import hashlib
import re

import pytest

from pollwise.llm.middles import middle_digests, middle_pieces


def plain_version(doc_id, text, rate=100, spm=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return (doc_id, len(units), "plain", None, None, text), text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < spm else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc_id, len(units), form, len(prefix), len(middle), output), text


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def check(spark, rows, size=1 << 16, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(repr, map(tuple, middle_digests(middle_pieces(docs, piece_bytes=size, **options)).collect())))
    expected = [(*facts[:-1], sha(facts[-1]), sha(text)) for facts, text in (plain_version(*row, **options) for row in rows)]
    assert found == sorted(map(repr, expected))


LONG = "".join(f"Zeile {i} é漢🙂\r\n" for i in range(3000)) + "x" * 700


@pytest.mark.parametrize("size", [1 << 16, 50])
def test_outputs_and_restored_texts(spark, size):
    texts = ["a", "\n", "\n\n\n", "a\nb", "a\nb\n", "no marks < P>", "a <P> b\nc", "<M>", "", None, "ü\n" * 9, LONG, "y" * 70_000, "one\ntwo\nthree\nfour\nfive"]
    check(spark, [(i, texts[i % len(texts)]) for i in range(10 * len(texts))] + [(-5, "a\nb\nc")], size)


def test_rates(spark):
    check(spark, [(i, f"{i}\n" * 5) for i in range(200)], rate=40, spm=10)


def test_repeated_rows_and_missing_ids(spark):
    check(spark, [(1, "a\nb\n")] * 30 + [(1, "other\ntext")] + [(None, "a\nb\n")] * 3 + [(None, None), (None, "c"), (2, "a\nb\n")])


def test_pieces_join_to_the_output(spark, odd_docs):
    rows = middle_pieces(odd_docs).orderBy("doc_id", "hash1", "place").collect()
    for doc_id, text in {(r.doc_id, r.text) for r in odd_docs.collect()}:
        (_, _, form, _, _, output), _ = plain_version(doc_id, text)
        pieces = {r.place: bytes(r.piece) for r in rows if r.doc_id == doc_id}
        assert b"".join(pieces[i] for i in range(len(pieces))).decode() == output
    assert middle_digests(middle_pieces(odd_docs)).count() == odd_docs.count()
    assert middle_digests(middle_pieces(odd_docs.limit(0))).collect() == []
