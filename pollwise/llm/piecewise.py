"""Context-triggered piecewise hashes: fingerprints of texts that survive edits.

A hash rolls over the last eight bytes. Where it is small enough a piece ends, so the same passage is
cut at the same places in any text. Each piece gives one character of a signature. The block size, a
power of two, is the least with at most 64 pieces; signatures for the next two sizes are kept as well,
so texts of different length can still be compared at a size they share.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from pollwise.llm.hashing import BLOCK, mix

#: Bytes the rolling hash covers; a power of two.
WINDOW = 8
#: Most characters of a signature, and how many block sizes have one.
LENGTH, SIZES = 64, 3
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_FACTOR = 0x9E3779B97F4A7C15


@cache
def _codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))


def _rolled(data: bytes) -> np.ndarray:
    """A hash of the ``WINDOW`` bytes that end at each byte from the window's last on; never 0."""
    h, step = _codes()[np.frombuffer(data, np.uint8)], 1
    while step < WINDOW:  # windows of twice the width from two neighbours
        h = h[step:] + h[:-step] * np.uint64(pow(_FACTOR, step, 1 << 64))
        step *= 2
    return mix(h) | np.uint64(1)


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text: block size exponent and signatures, joined by colons.

    A null text counts as empty.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    size, total = 0, np.uint64(0)
    ends, sums = np.empty(0, np.uint64), np.empty(0, np.uint64)
    for start in range(0, len(data), BLOCK):
        before = data[max(0, start - WINDOW + 1) : start].rjust(WINDOW - 1, b"\0")
        hashes = _rolled(before + data[start : start + BLOCK])
        so_far = np.cumsum(hashes) + total
        total = so_far[-1]
        small = hashes <= np.uint64(2 ** (64 - size) - 1)
        ends, sums = np.concatenate([ends, hashes[small]]), np.concatenate([sums, so_far[small]])
        if len(ends) >= LENGTH:
            size = 65 - int(np.partition(ends, LENGTH - 1)[LENGTH - 1]).bit_length()
            small = ends <= np.uint64(2 ** (64 - size) - 1)
            ends, sums = ends[small], sums[small]
    parts = [str(size)]
    for more in range(SIZES):
        cuts = sums[ends <= np.uint64(2 ** max(0, 64 - size - more) - 1)]
        if len(data) and (not len(cuts) or cuts[-1] != total):
            cuts = np.append(cuts, total)
        pieces = mix(np.diff(cuts, prepend=np.uint64(0))) >> np.uint64(58)
        parts.append("".join(map(ALPHABET.__getitem__, pieces.tolist())))
    return ":".join(parts)


def edit_distance(a: str, b: str) -> int:
    """Least number of characters to insert, delete or replace, by one machine word for each column."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    more, less, distance = full, 0, len(a)
    for char in b:
        same = places.get(char, 0)
        flat = (((same & more) + more) ^ more) | same
        rise, fall = less | (full & ~(flat | more)), more & flat
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 | 1, fall << 1
        same |= less
        more, less = (fall | ~(same | rise)) & full, rise & same & full
    return distance


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1; 0 if they share no block size."""
    if a == b:
        return 1.0
    (first, *left), (second, *right) = a.split(":"), b.split(":")
    ahead = int(second) - int(first)
    if abs(ahead) >= SIZES:
        return 0.0
    x, y = left[max(0, ahead)], right[max(0, -ahead)]
    return 1 - edit_distance(x, y) / max(len(x), len(y), 1)


@F.pandas_udf(StringType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint)


@F.pandas_udf(DoubleType())
def _likenesses(left: pd.Series, right: pd.Series) -> pd.Series:
    known = left.notna() & right.notna()
    found = [likeness(a, b) if k else None for a, b, k in zip(left, right, known, strict=True)]
    return pd.Series(found, dtype="float64")


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of a text column; a null text counts as empty. Equal texts have equal ones."""
    return _fingerprints(F.coalesce(text, F.lit("")))


def likeness_of(left: Column, right: Column) -> Column:
    """How alike two columns of fingerprints are, from 0 to 1; null if either is null."""
    return _likenesses(left, right)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text: (doc_id, fingerprint), one row for each input row.

    Null and empty texts share the fingerprint of the empty text. Null and repeated ids are kept as
    they are; other columns are ignored.
    """
    return docs.select(F.col(id_col).alias("doc_id"), fingerprint_of(F.col(text_col)).alias("fingerprint"))
