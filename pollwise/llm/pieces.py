"""Sampled segmentation of texts into SentencePiece pieces, and lossless decoding.

No piece crosses the end of a word, so the lattice of a text is a chain of word lattices. Forward
sums are computed once for each distinct word of a block of texts, for all words together; segmentations
are then drawn backward, also together. Every draw follows from the row's key and its place in the text,
so a row always gets the same pieces, on any machine and in any order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.llm.hashing import mix

#: A line break, spaces before another space, or a word with its space.
UNIT = re.compile(r"\n| +(?= )| ?[^ \n]+| ")
#: Characters that are segmented at once.
BLOCK = 3 << 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


class PieceSampler:
    """Encoder and decoder for one model; ``focus`` above 1 favours the likeliest segmentation more."""

    def __init__(self, model: bytes, focus: float = 1.0, seed: int = 0) -> None:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = pieces.get_piece_size()
        self.texts = [b""] * size
        self.bytes = np.zeros(256, np.int64)
        known = {}
        for i in range(size):
            name = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.bytes[int(name[3:5], 16)] = i
                self.texts[i] = bytes([int(name[3:5], 16)])
            elif not pieces.is_control(i) and not pieces.is_unknown(i):
                known[name.replace("▁", " ")] = i
                self.texts[i] = name.replace("▁", " ").encode()
        # The model ranks its pieces; the weight of a piece falls with its rank.
        self.weights = np.ones(size + 1)
        self.weights[sorted(known.values())] = (np.arange(len(known)) + 10.0) ** -focus
        self.tables = []  # for each length the sorted hashes of the pieces, their ids, and marks that rule out most others
        for length in range(1, max(map(len, known), default=0) + 1):
            names = [name for name in known if len(name) == length]
            codes = _codes("".join(names)).view(np.uint64).reshape(-1, length)
            hashes = np.zeros(len(names), np.uint64)
            for column in codes.T:
                hashes = hashes * _FACTOR + column + np.uint64(1)
            order = np.argsort(hashes)
            marks = np.zeros(1 << 16, bool)
            marks[hashes * _FACTOR >> np.uint64(48)] = True
            self.tables.append((hashes[order], np.array([known[name] for name in names], np.int32)[order], marks))
        self.seed = np.uint64(seed)

    def _edges(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in the words, by their last character: first and last character, piece, and place in the word.

        A character at which no piece ends gets an edge of its own, with minus its code as the piece.
        """
        codes, sizes = _codes("".join(words)), np.array(list(map(len, words)))
        offset = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        left = np.repeat(sizes, sizes) - offset
        at, hashes = np.arange(len(codes), dtype=np.int32), np.zeros(len(codes), np.uint64)
        firsts, lasts, pieces = [], [], []
        for length, (known, ids, marks) in enumerate(self.tables, 1):
            inside = left[at] >= length
            at = at[inside]
            hashes = hashes[inside] * _FACTOR + codes[at + length - 1].view(np.uint64) + np.uint64(1)
            likely = np.flatnonzero(marks[hashes * _FACTOR >> np.uint64(48)])
            place = np.minimum(np.searchsorted(known, hashes[likely]), max(len(known) - 1, 0))
            hit = known[place] == hashes[likely] if len(known) else likely != likely
            firsts.append(at[likely[hit]])
            lasts.append(firsts[-1] + np.int32(length - 1))
            pieces.append(ids[place[hit]])
        alone = np.ones(len(codes), bool)
        for last in lasts:
            alone[last] = False
        alone = np.flatnonzero(alone).astype(np.int32)
        first, last, piece = (np.concatenate([*x, y]) for x, y in ((firsts, alone), (lasts, alone), (pieces, -codes[alone].astype(np.int32))))
        order = np.argsort(last, kind="stable")
        return first[order], last[order], piece[order], offset

    @staticmethod
    def _depths(first: np.ndarray, last: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """How far each character is from the last place that no piece spans, where all segmentations meet."""
        size = len(offset)
        spans = np.bincount(first + 1, minlength=size + 1) - np.bincount(last + 1, minlength=size + 1)
        meets = np.cumsum(spans[:size]) == 0
        at = np.arange(size, dtype=np.int32)
        return at - np.maximum.accumulate(np.where(meets, at, np.int32(0)))

    def _lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each edge its upper bound for draws, the character before it (-1 at a word's start) and its piece.

        Draws for the edges that end at character i lie from i * 2**31 up to (i + 1) * 2**31.
        """
        first, last, piece, offset = self._edges(words)
        before = np.where(offset[first] == 0, np.int32(-1), first - np.int32(1))
        depth = self._depths(first, last, offset)
        carried = np.where(depth[first] == 0, np.int32(len(offset)), first - np.int32(1))
        weights = self.weights[np.maximum(piece, -1)]
        sums = np.ones(len(offset) + 1)  # forward sums; the last one is that of every start
        depth = depth[last].astype(np.int16 if len(offset) < 1 << 15 or depth.max() < 1 << 15 else np.int32)
        for step, edges in enumerate(np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]), 1):
            found, ends = weights[edges] * sums[carried[edges]], last[edges]
            starts = np.flatnonzero(np.diff(ends, prepend=-1))
            total = np.add.reduceat(found, starts)
            weights[edges] = found / np.repeat(total, np.diff(starts, append=len(ends)))
            sums[ends[starts]] = total
            if step % len(self.tables) == 0:  # later sums need only the last few; together they can be scaled
                for back in range(len(self.tables)):
                    sums[ends[starts] - back] /= total
        shares = np.cumsum((weights * 2.0**31).astype(np.int64))
        ends = np.flatnonzero(np.diff(last, append=len(offset)))
        shares -= np.repeat(np.concatenate([[0], shares[ends[:-1]]]), np.diff(ends, prepend=-1))
        bounds = shares + (last.astype(np.int64) << 31)
        bounds[ends] = (last[ends].astype(np.int64) + 1) << 31
        return bounds, before, piece

    def _spelled(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters without a piece as their UTF-8 bytes; also returns how many ids each piece became."""
        sizes = np.ones(len(pieces), np.int64)
        alone = np.flatnonzero(pieces <= 0)
        spelled = [self.bytes[list(chr(-code).encode("utf-8", "surrogatepass"))] for code in pieces[alone].tolist()]
        sizes[alone] = list(map(len, spelled))
        out = np.repeat(pieces, sizes)
        if spelled:
            out[np.repeat(pieces <= 0, sizes)] = np.concatenate(spelled)
        return out, sizes

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Piece ids of each text, drawn from all its segmentations in proportion to their weight."""
        places: dict[str, int] = {}
        units = [UNIT.findall(" " + text) for text in texts]
        numbers = np.array([places.setdefault(word, len(places)) for words in units for word in words], np.int64)
        if not len(numbers):
            return []
        bounds, before, pieces = self._lattice(list(places))
        order = np.argsort(numbers, kind="stable")  # equal words together, which keeps reads of the lattice local
        at = (np.cumsum(list(map(len, places))) - 1)[numbers[order]]
        counts = np.array(list(map(len, units)))
        starts = np.concatenate([[0], np.cumsum(counts)])
        place = np.arange(len(at)) - np.repeat(starts[:-1], counts)
        state = mix(np.array(keys, np.int64).view(np.uint64) + self.seed * np.uint64(0xD6E8FEB86659FD93))
        state = mix(np.repeat(state, counts) + place.astype(np.uint64))[order]
        lengths, steps, active = np.zeros(len(at), np.int64), [], order
        while len(active):
            state = state * np.uint64(6364136223846793005) + np.uint64(1442695040888963407)
            edge = np.searchsorted(bounds, (at.astype(np.int64) << 31) + (state >> np.uint64(33)).view(np.int64), side="right")
            steps.append((active, pieces[edge]))
            lengths[active] += 1
            at = before[edge]
            on = at >= 0
            at, state, active = at[on], state[on], active[on]
        last = np.cumsum(lengths)
        out = np.empty(last[-1], np.int32)
        for step, (words, found) in enumerate(steps):
            out[last[words] - 1 - step] = found
        out, sizes = self._spelled(out)
        cuts = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], last])[starts]]
        return [out[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The text whose segmentation the ids are."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


@cache
def _sampler(model: bytes, focus: float, seed: int) -> PieceSampler:
    return PieceSampler(model, focus, seed)


def _encoded(model: bytes, focus: float, seed: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model, focus, seed)
        for batch in batches:
            start = size = 0
            lengths = [len(text.as_py() or "") for text in batch.column(-1)]
            for end, length in enumerate(lengths, 1):
                size += length
                if size < BLOCK and end < len(lengths):
                    continue
                part, size = batch.slice(start, end - start), 0
                start = end
                texts, keys = part.column(-1).to_pylist(), part.column(0).to_pylist()
                found = sampler.encode([x or "" for x in texts], [x or 0 for x in keys])
                same = [t is None or sampler.decode(ids) == t for t, ids in zip(texts, found, strict=True)]
                found = [None if t is None else ids for t, ids in zip(texts, found, strict=True)]
                columns = [*part.columns[:-1], pa.array(found, pa.list_(pa.int32())), pa.array(same, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[:-1], "pieces", "lossless"])

    return encode


def encode_pieces(docs: DataFrame, model: bytes, focus: float = 1.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Segment every whole text into pieces of a SentencePiece model with byte fallback.

    Returns (doc_id, pieces, lossless), one row for each input row. A null text has null pieces, an
    empty one has the piece of the leading space alone. ``lossless`` tells that decoding gives back the
    text. Rows with equal id and text get equal pieces; null ids share one key. Other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_encoded(model, focus, seed), "doc_id long, pieces array<int>, lossless boolean")


def decode_pieces(pieces: DataFrame, model: bytes, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """Turn piece ids back into texts: (doc_id, text), with a null text for null pieces."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model, 1.0, 0)
        for batch in batches:
            texts = [sampler.decode(np.array(ids.as_py(), np.int64)) if ids.is_valid else None for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    rows = pieces.select(F.col(id_col).cast("long").alias("doc_id"), F.col(pieces_col).alias("pieces"))
    return rows.mapInArrow(decode, "doc_id long, text string")
