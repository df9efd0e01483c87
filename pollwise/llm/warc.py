"""Web archives (WARC) with a two-level index for lookups by URL.

Pages are written as gzip members of WARC files. The index sorts the captures by URL key, the host's
labels reversed, and stores them in compressed blocks; a small directory at the end of each index file
has the first key of each block. A lookup searches the directories by bisection and then reads
only the blocks and records it needs, by byte range.

All files lie in one folder that every executor can reach, given as a path or URI that
``pyarrow.fs`` opens (local or mounted paths, hdfs://, s3://, gs://). Each task attempt writes files with
names of their own, and only those of attempts that succeeded are ever referred to.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pollwise.llm.frames import narrow, saved

#: Captures in a block of the index.
BLOCK = 1000
#: Bytes of an archive whose records one task reads together.
STRETCH = 4 << 20
CAPTURE = "key string, page_id long, file string, start long, size long"
RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def digest_of(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host labels, ``)``, then the rest; without a scheme the URL itself."""
    scheme, found, rest = (url or "").partition("://")
    if not found:
        return scheme
    host, tail = re.fullmatch(r"([^/?#]*)(.*)", rest, re.DOTALL).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + tail


@F.pandas_udf(StringType())
def _url_keys(urls: pd.Series) -> pd.Series:
    return urls.map(url_key)


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a whole response, or a revisit that has only the response's HTTP header."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest_of(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:  # line breaks would end the header
        headers.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        headers.append(("WARC-Refers-To", f"<urn:page:{refers_to}>"))
        headers.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD`` from one record; checks the digest of a response's payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or digest_of(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page, other = (re.fullmatch(r"<urn:page:(-?\d*)>", fields.get(name, "<urn:page:>"))[1] for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return {
        "page_id": int(page) if page else None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": int(other) if other else None,
        "payload": None if revisit else payload,
    }


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _opened(folder)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            captures = []
            for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                page_id, url = page_id.as_py(), url.as_py()
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                member = gzip.compress(_record(page_id, url, payload, refers_to.as_py(), date), 6, mtime=0)
                out.write(member)
                captures.append({"key": url_key(url), "page_id": page_id, "file": name, "start": at, "size": len(member)})
                at += len(member)
            yield pa.RecordBatch.from_pylist(captures, _arrow(CAPTURE))
        if out:
            out.close()

    return write


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))])


def _index_writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted captures to blocks of JSON lines, followed by the directory of the blocks."""
        store, root = _opened(folder)
        name, out, at, directory, block = f"{uuid.uuid4().hex}.cdx.gz", None, 0, [], []

        def flush() -> None:
            nonlocal out, at
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            member = gzip.compress("\n".join(map(json.dumps, block)).encode(), 6, mtime=0)
            out.write(member)
            directory.append([block[0]["key"], at, len(member)])
            at += len(member)
            block.clear()

        last = None
        for batch in batches:
            for capture in batch.to_pylist():
                block.append(capture)
                last = capture["key"]
                if len(block) == BLOCK:
                    flush()
        if block:
            flush()
        if out:
            tail = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
            out.write(tail)
            out.close()
            part = {"first": directory[0][0], "last": last, "file": name, "start": at, "size": len(tail)}
            yield pa.RecordBatch.from_pylist([part], _arrow("first string, last string, file string, start long, size long"))

    return write


def mark_revisits(pages: DataFrame, least: int = 0) -> DataFrame:
    """Find pages whose payload another page has too: (page_id, url, html, refers_to).

    Of pages with equal payloads of at least ``least`` bytes the one with the largest page_id is stored whole, the
    others refer to it. Null payloads count as empty. Rows that repeat both page_id and payload are all whole.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html")).withColumn("digest", F.sha1("html"))
    shared = rows.where(F.length("html") >= least).groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    rows = rows.join(narrow(saved(shared.where("n > 1").select("digest", "last"))), "digest", "left")
    return rows.select("page_id", "url", "html", F.when(F.col("page_id") != F.col("last"), F.col("last")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page (page_id, url, html) to archives in a folder, with their index.

    Equal payloads are stored once (see ``mark_revisits``). Returns the list of index files (first, last,
    file, start, size), a row for each, which ``find_captures`` needs: keep it as a table to use the
    archives later. An empty table of pages gives an empty list. Other columns are ignored.
    """
    store, root = _opened(folder)
    store.create_dir(root, recursive=True)
    captures = saved(mark_revisits(pages).mapInArrow(_writer(folder, date), CAPTURE))
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return saved(ordered.mapInArrow(_index_writer(folder), "first string, last string, file string, start long, size long"))


def _range(store: fs.FileSystem, path: str, start: int, size: int) -> bytes:
    with store.open_input_file(path) as file:
        return gzip.decompress(file.read_at(size, start))


def _block_finder(folder: str, parts: list):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks that may hold each wanted key, by bisection in the directories."""
        store, root = _opened(folder)
        lasts, directories = [part["last"] for part in parts], {}
        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                at = bisect_left(lasts, key)
                while at < len(parts) and parts[at]["first"] <= key:
                    part = parts[at]
                    if part["file"] not in directories:
                        directory = json.loads(_range(store, f"{root}/{part['file']}", part["start"], part["size"]))
                        directories = {part["file"]: (directory, [block[0] for block in directory])}
                    directory, firsts = directories[part["file"]]
                    blocks = directory[max(0, bisect_left(firsts, key) - 1) : bisect_right(firsts, key)]
                    found += [{"key": key, "file": part["file"], "start": start, "size": size} for _, start, size in blocks]
                    at += 1
            yield pa.RecordBatch.from_pylist(found, _arrow("key string, file string, start long, size long"))

    return find


def _block_reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _opened(folder)
        for batch in batches:
            for row in batch.to_pylist():
                block = map(json.loads, _range(store, f"{root}/{row['file']}", row["start"], row["size"]).decode().split("\n"))
                wanted = set(row["keys"])
                yield pa.RecordBatch.from_pylist([x for x in block if x["key"] in wanted], _arrow(CAPTURE))

    return read


def find_captures(urls: DataFrame, folder: str, index: DataFrame, url_col: str = "url") -> DataFrame:
    """Look URLs up in the index: one row (key, page_id, file, start, size) for each capture of any of them.

    URLs are compared by key, so http and https count as the same; a URL given twice is looked up once. The
    captures of a URL are read block by block in different tasks, however many there are.
    """
    parts = sorted((row.asDict() for row in index.collect()), key=lambda x: (x["first"], x["last"]))  # one for each index file
    wanted = urls.select(_url_keys(F.col(url_col)).alias("key")).distinct().repartitionByRange("key").sortWithinPartitions("key")
    blocks = wanted.mapInArrow(_block_finder(folder, parts), "key string, file string, start long, size long")
    blocks = blocks.groupBy("file", "start", "size").agg(F.collect_set("key").alias("keys"))
    return blocks.mapInArrow(_block_reader(folder), CAPTURE)


def _record_reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _opened(folder)
        name, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                found = []
                for row in batch.slice(start, 64).to_pylist():
                    if row["file"] != name:
                        name, file = row["file"], store.open_input_file(f"{root}/{row['file']}")
                    found.append(parse_record(gzip.decompress(file.read_at(row["size"], row["start"]))))
                yield pa.RecordBatch.from_pylist(found, _arrow(RECORD))

    return read


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records of captures by byte range: (page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload).

    Payloads are checked against their digests; revisits have a null payload.
    """
    # The number is stated, since adaptive execution would join tasks by the size of these small rows, not of the records.
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = captures.repartition(tasks, "file", F.floor(F.col("start") / STRETCH)).sortWithinPartitions("file", "start")
    return near.select("file", "start", "size").mapInArrow(_record_reader(folder), RECORD)
