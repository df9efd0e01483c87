"""Vectorised 64-bit hashes of words and word sequences of whole texts.

Texts are handled as UTF-8 bytes in blocks cut between words, so memory stays
bounded by the block, apart from eight bytes for each word.
"""

from __future__ import annotations

from functools import cache

import numpy as np

BLOCK = 1 << 18
#: Bytes of white space: space and 0x09 to 0x0D.
SPACES = b" \t\n\x0b\f\r"
_STEP = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def byte_values() -> np.ndarray:
    """A fixed random 64-bit value for each byte; capital A-Z share those of a-z, spaces are 0."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    values[65:91] = values[97:123]
    values[list(SPACES)] = 0
    return values


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64."""
    up, down = np.full((2, size + 1), _STEP, np.uint64)
    down[:] = pow(_STEP, -1, 1 << 64)
    up[0] = down[0] = 1
    np.cumprod(up, out=up)
    np.cumprod(down, out=down)
    return up, down


def _block_words(data: bytes) -> np.ndarray:
    codes = byte_values()[np.frombuffer(data, np.uint8)]
    inside = np.concatenate([[False], codes != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(BLOCK) if len(data) <= BLOCK else _powers(1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of a text, in order; A-Z count as a-z."""
    data = (text or "").encode("utf-8", "surrogatepass")
    parts, start = [], 0
    while start < len(data):
        end = start + BLOCK
        if end < len(data):
            cut = max(data.rfind(bytes([c]), start, end) for c in SPACES)
            while cut <= start and end < len(data):  # one word is longer than the block
                cut = end if data[end] in SPACES else start
                end += 1
            end = cut if cut > start else len(data)
        parts.append(_block_words(data[start:end]))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; fewer words make one run, no words none."""
    if not len(words):
        return words
    width = min(size, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(_STEP) + words[i : i + count]
    return mix(total)
