"""Secrets in texts: known forms, and strings too random to be words.

Known forms are matched by pattern. Other long strings are searched by the Shannon entropy of a
window that slides over them one character at a time, with a threshold for each character class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
KEYWORDS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(rb"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "entropy")
#: Characters in the sliding window, and the shortest string that is searched.
WINDOW = 20
#: Character classes, from narrow to wide, with the bits a character that count as random.
CLASSES = (
    (re.compile(rb"[0-9]+"), 9.0),  # plain numbers never count
    (re.compile(rb"(?:[0-9a-f]+|[0-9A-F]+)"), 3.0),
    (re.compile(rb"(?:[0-9a-z]+|[0-9A-Z]+)"), 3.5),
    (re.compile(rb"[A-Za-z0-9+/_=-]+"), 3.9),
)
#: Random-looking strings that are no secrets: UUIDs, and placeholders that say so.
ALLOWED = (rb"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", rb"(?i:.*(example|sample|placeholder|x{8}).*)")
#: Parts of paths, URLs and names in writing: a word in one case, or a number, between other characters than these.
WORDS = re.compile(rb"(?<![A-Za-z0-9+=])(?:[A-Z]?[a-z]{3,}|[A-Z]{3,}|[0-9]+)(?![A-Za-z0-9+=])")
_CANDIDATE = np.zeros(256, bool)
_CANDIDATE[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = True
_TERMS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_part(token: bytes) -> tuple[int, int] | None:
    """From the first to the last window of a string whose entropy reaches its class's threshold."""
    limit = next(bits for form, bits in CLASSES if form.fullmatch(token))
    counts, total, first, last = [0] * 256, 0.0, None, 0
    for i, char in enumerate(token):
        if i >= WINDOW:
            gone = token[i - WINDOW]
            total += _TERMS[counts[gone] - 1] - _TERMS[counts[gone]]
            counts[gone] -= 1
        total += _TERMS[counts[char] + 1] - _TERMS[counts[char]]
        counts[char] += 1
        if i >= WINDOW - 1 and log2(WINDOW) - total / WINDOW >= limit:
            first, last = i + 1 - WINDOW if first is None else first, i + 1
    return None if first is None else (first, last)


def _unlike_words(token: bytes) -> Iterator[tuple[int, bytes]]:
    """The stretches of a string between its words and numbers, with their starts, if they are long enough to search."""
    start = 0
    for word in WORDS.finditer(token):
        if word.start() - start >= WINDOW:
            yield start, token[start : word.start()]
        start = word.end()
    if len(token) - start >= WINDOW:
        yield start, token[start:]


def find_secrets(text: str | None, allowed: tuple[bytes, ...] = ALLOWED) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) of a text in characters, by start and then kind."""
    data, spans = (text or "").encode("utf-8", "surrogatepass"), []
    lower = data.lower()
    if any(word in lower for word in KEYWORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in data:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    bounds = np.flatnonzero(np.diff(_CANDIDATE[np.frombuffer(data, np.uint8)], prepend=False, append=False)).reshape(-1, 2)
    done = offset = 0
    for start, end in bounds[bounds[:, 1] - bounds[:, 0] >= WINDOW].tolist():
        token = data[start:end]
        offset += len(data[done:start].decode("utf-8", "surrogatepass"))
        done = start
        spans += [(offset + m.start(), offset + m.end(), "hex") for m in HEX.finditer(token)]
        mixed = any(48 <= c < 58 for c in token) and any(c > 64 for c in token)
        if mixed and not any(re.fullmatch(form, token) for form in allowed):
            for first, rest in _unlike_words(token):
                if part := random_part(rest):
                    part = part[0] + first + offset, part[1] + first + offset
                    if not any(s <= part[0] and part[1] <= e for s, e, _ in spans):
                        spans.append((*part, "entropy"))
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def _scanned(allowed: tuple[bytes, ...]):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": s, "end": e} for s, e, k in find_secrets(text.as_py(), allowed)] for text in batch.column(-1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], [*batch.schema.names[:-1], "spans"])

    return scan


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: tuple[bytes, ...] = ALLOWED) -> DataFrame:
    """Find secrets in every whole text.

    Returns (doc_id, spans), one row for each input row. Spans are (kind, start, end) in
    characters, the end exclusive. Assignments, access keys and hexadecimal strings are found by
    form; `entropy` spans are other random strings, unless an ``allowed`` pattern fits the whole
    string. Null and empty texts have no spans. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_scanned(allowed), "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def _masked(mask: str):
    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        def one(text: str | None) -> str | None:
            spans = find_secrets(text)
            if not spans:
                return text
            parts, at = [], 0
            for start, end, _ in spans:
                if start >= at:
                    parts += [text[at:start], mask]
                at = max(at, end)
            return "".join([*parts, text[at:]])

        return pa.array((one(text.as_py()) for text in texts), pa.string())

    return clean


def mask_secrets(text: Column, mask: str = "<secret>") -> Column:
    """The text with every secret replaced by ``mask``; overlapping secrets become one. Null stays null."""
    return _masked(mask)(text)
