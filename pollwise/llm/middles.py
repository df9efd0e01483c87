"""Fill-in-the-middle training texts: a passage moves to the end of its document.

Texts are cut into pieces of whole lines, keyed by document and place in the output. A shuffle with sorted
partitions (secondary sort) brings each document's pieces together in order, so outputs are hashed, and
sorted back into the original text, one piece at a time, however long a document is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKS = b"<P>", b"<S>", b"<M>"
#: Pieces end with the line that reaches this many bytes; longer lines are cut.
PIECE = 1 << 16
KEY = ["doc_id", "hash1", "hash2"]
FACTS = "n long, form string, prefix_chars long, middle_chars long"
PIECES = f"doc_id long, hash1 long, hash2 long, {FACTS}, copies long, place long, piece binary"
_BATCH = 4 << 20


def _line_ends(data: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    return np.append(ends, len(data)) if data and data[-1] != 10 else ends


def _cut(data: bytes, ends: np.ndarray, size: int) -> Iterator[bytes]:
    """Pieces of at least ``size`` bytes of whole lines, which end at ``ends``."""
    start = 0
    while start < len(data):
        end = start + size
        if end < len(data):
            after = int(ends[np.searchsorted(ends, end)])
            end = after if after <= end + size else end
        yield data[start:end]
        start = end


def _chars(data: bytes) -> int:
    return len(data.decode("utf-8", "surrogatepass"))


def _rearranged(doc_id: int | None, data: bytes, seed: int, rate: int, spm: int) -> tuple[tuple, list[tuple[bytes, np.ndarray]]]:
    """The facts of one document and the parts of its output with their line ends."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    h1, h2, h3, h4 = np.frombuffer(digest[:16], ">u4").tolist()
    ends = _line_ends(data)
    n = len(ends)
    if not data or any(mark in data for mark in MARKS) or h3 % 100 >= rate:
        return (n, "plain", None, None), [(data, ends)]
    bounds = np.append(0, ends)
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    a, b = int(bounds[first]), int(bounds[second])
    prefix, middle, suffix = (data[:a], ends[:first]), (data[a:b], ends[first:second] - a), (data[b:], ends[second:] - b)
    none = np.empty(0, np.int64)
    form, parts = "psm", [(PREFIX, none), prefix, (SUFFIX, none), suffix, (MIDDLE, none), middle]
    if h4 % 100 < spm:
        form, parts = "spm", [(SUFFIX, none), suffix, (PREFIX, none), prefix, (MIDDLE, none), middle]
    return (n, form, _chars(prefix[0]), _chars(middle[0])), parts


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of a few megabytes; the last value of a row is its largest."""

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"") + 100
        if size >= _BATCH:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _schema(*columns: tuple[str, pa.DataType]) -> pa.Schema:
    return pa.schema([(name, pa.int64()) for name in KEY] + list(columns))


_FACTS = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]


def middle_pieces(docs: DataFrame, rate: int = 100, spm: int = 50, seed: int = 7, piece_bytes: int = PIECE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Move a random run of lines of each text to its end, with marks: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle.

    Returns the outputs in pieces: (doc_id, hash1, hash2, n, form, prefix_chars, middle_chars, copies,
    place, piece); a document's pieces, joined by place, are its output in UTF-8. ``rate`` percent of the
    texts are changed, ``spm`` percent of those with the suffix first (form spm, else psm). Empty texts and
    texts that hold a mark stay as they are (form plain); a null text counts as empty. The cuts follow from
    ``seed`` and doc_id. ``hash1`` and ``hash2`` tell texts with the same or no id apart. Rows that repeat
    id and text share pieces, and ``copies`` counts them; equal pieces from different tasks add up.
    """
    schema = _schema(*_FACTS, ("copies", pa.int64()), ("place", pa.int64()), ("piece", pa.binary()))

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys = list(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
        copies: dict[tuple, int] = {}
        for key in keys:
            copies[key] = copies.get(key, 0) + 1
        for i, key in enumerate(keys):
            count = copies.pop(key, 0)
            if not count:
                continue
            facts, parts = _rearranged(key[0], (batch.column(3)[i].as_py() or "").encode("utf-8", "surrogatepass"), seed, rate, spm)
            pieces = (piece for data, ends in parts for piece in ((data,) if data in MARKS else _cut(data, ends, piece_bytes)))
            place = -1
            for place, piece in enumerate(pieces):
                yield *key, *facts, count, place, piece
            if place < 0:
                yield *key, *facts, count, 0, b""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((row for batch in batches for row in rows(batch)), schema)

    text = F.col(text_col)
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("hash1"), F.xxhash64(F.lit(1), text).alias("hash2"), text.alias("text"))
    return keyed.mapInArrow(cut, PIECES)


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, Iterator[tuple]]]:
    """Each document's first row, number of copies, and rows by place; equal rows of one place count once."""
    for _, rows in groupby(_values(batches), itemgetter(0, 1, 2)):
        places = groupby(rows, itemgetter(8))
        same = next(places)[1]
        first = next(same)
        copies = first[7] + sum(row[7] for row in same)
        yield first, copies, chain([first], (next(same) for _, same in places))


def middle_digests(pieces: DataFrame) -> DataFrame:
    """Check the outputs: hash each, and rebuild its text from output and form.

    Takes the result of ``middle_pieces`` and returns (doc_id, n, form, prefix_chars, middle_chars,
    output_sha256, restored_sha256), one row for each row of the documents.
    """
    facts = [*_FACTS, ("copies", pa.int64()), ("output_sha256", pa.string())]
    schema = _schema(*facts, ("part", pa.int64()), ("place", pa.int64()), ("piece", pa.binary()))
    done = _schema(*facts, ("restored_sha256", pa.string()))

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Pieces with their part of the original text, then the document's facts."""
        for first, copies, rows in _documents(batches):
            digest, part = hashlib.sha256(), 0
            for row in rows:
                place, piece = row[8:]
                digest.update(piece)
                if first[4] != "plain" and piece in MARKS:
                    part = (PREFIX, MIDDLE, SUFFIX).index(piece)
                else:
                    yield *first[:3], *[None] * 6, part, place, piece
            yield *first[:7], copies, digest.hexdigest(), 3, 0, None

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in groupby(_values(batches), itemgetter(0, 1, 2)):
            digest = hashlib.sha256()
            for row in rows:
                if row[-1] is not None:
                    digest.update(row[-1])
            yield *row[:9], digest.hexdigest()

    together = pieces.repartition(*KEY).sortWithinPartitions(*KEY, "place")
    sent = together.mapInArrow(lambda batches: _batches(outputs(batches), schema), f"doc_id long, hash1 long, hash2 long, {FACTS}, copies long, output_sha256 string, part long, place long, piece binary")
    # A document's rows are in one partition already: sorting them again needs no further shuffle.
    again = sent.sortWithinPartitions(*KEY, "part", "place")
    found = again.mapInArrow(lambda batches: _batches(restored(batches), done), f"doc_id long, hash1 long, hash2 long, {FACTS}, copies long, output_sha256 string, restored_sha256 string")
    each = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
