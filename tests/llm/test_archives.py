"""Web archives of made-up pages: exact round trips through the index."""

from __future__ import annotations

from pollwise.llm import warc

PAGES = [
    (1, "http://a.example/x", "<p>é one</p>"),
    (2, "http://b.example/", "same"),
    (3, "https://B.example/", "same"),
    (4, None, None),
    (5, "no scheme", ""),
    (6, "http://a.example/line\r\nbreak", "\r\n\r\nWARC/1.1\r\n"),
    (7, "http://long.example/", "x" * 300_000),
    (None, "http://b.example/none", "same"),
] + [(100 + i, "http://hot.example/", f"page {i}") for i in range(2500)]


def _written(spark, folder: str):
    pages = spark.createDataFrame([(*row, "clash") for row in PAGES], "page_id long, url string, html string, file string")
    return pages, warc.write_archives(pages, folder)


def test_round_trip(spark, tmp_path):
    pages, index = _written(spark, str(tmp_path))
    rows = warc.read_records(warc.find_captures(pages, str(tmp_path), index), str(tmp_path)).collect()
    found = {r.page_id: r for r in rows}
    assert len(rows) == len(found) == len(PAGES)
    for key, _, html in PAGES:
        payload = (html or "").encode()
        assert (found[key].payload_bytes, found[key].payload_digest) == (len(payload), warc.digest_of(payload))
        assert found[key].payload is None or bytes(found[key].payload) == payload
    revisits = {r.page_id: r.refers_to for r in rows if r.record_type == "revisit"}
    assert revisits == {2: 3, 4: 5}


def test_lookup_of_one_url(spark, tmp_path):
    _, index = _written(spark, str(tmp_path))
    wanted = spark.createDataFrame([("http://hot.example/",), ("http://a.example/x",), ("http://gone.example/",), ("http://hot.example/",)], "url string")
    found = warc.find_captures(wanted, str(tmp_path), index).collect()
    assert sorted(r.page_id for r in found) == [1, *range(100, 2600)]


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    index = warc.write_archives(pages, str(tmp_path))
    assert warc.find_captures(pages, str(tmp_path), index).collect() == []
