"""Toxicity scores from character n-grams.

Every n-gram of a word has an embedding. A passage is the average of its n-grams' embeddings, put into a
linear softmax, and both are trained together. A misspelt word shares most n-grams with the word it stands
for, so it need not have been seen. A text is as toxic as its most toxic passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.llm.frames import narrow, saved
from pollwise.llm.hashing import BLOCK, mix

#: Lengths of n-grams in bytes, the mark before and after a word included.
SIZES = (4, 5, 6)
BUCKETS, DIMENSIONS = 1 << 17, 8
#: Words in a passage, and the least number of n-grams it counts as having.
PASSAGE, LEAST = 32, 200
_FACTOR = np.uint32(0x9E3779B1)
_CODES = np.arange(256, dtype=np.uint32)
_CODES[65:91] += 32
_CODES[[c for c in range(128) if not chr(c).isalnum()]] = 0


def _grams(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams, the word each is in, and the byte at which each word starts.

    A stretch of other characters than letters and digits counts as one mark between words.
    """
    codes = _CODES[np.frombuffer(data, np.uint8)]
    codes = np.concatenate([[np.uint32(0)], codes, [np.uint32(0)]])
    kept = np.flatnonzero((codes != 0) | (np.roll(codes, 1) != 0) | (np.arange(len(codes)) == 0))
    codes = codes[kept]
    marks = codes == 0
    words = np.cumsum(marks) - 1
    starts = kept[np.flatnonzero(marks)[:-1] + 1] - 1
    found, owners, hashes = [], [], codes
    for size in range(2, max(SIZES) + 1):
        hashes = hashes[:-1] * _FACTOR + codes[size - 1 :]
        if size in SIZES:
            # No mark stands between the first and the last byte.
            inside = np.flatnonzero(words[: len(hashes)] == words[size - 2 : -1])
            value = hashes[inside] + np.uint32(size)
            value = (value ^ value >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
            found.append((value ^ value >> np.uint32(13)) % np.uint32(BUCKETS))
            owners.append(words[inside])
    buckets, owners = np.concatenate(found), np.concatenate(owners)
    # A word that a passage repeats counts once.
    sums = np.bincount(owners, buckets, len(starts)).astype(np.int64) * (1 << 24) + np.arange(len(starts)) // PASSAGE
    first = np.zeros(len(starts), bool)
    first[np.unique(sums, return_index=True)[1]] = True
    first = first[owners]
    return buckets[first], owners[first], starts


def _parts(data: bytes) -> Iterator[bytes]:
    """A text in parts of bounded size, cut after a space where there is one."""
    start = 0
    while start < len(data):
        end = start + BLOCK
        if end < len(data):
            end = data.rfind(b" ", start, end) + 1 or end
            end = end if end > start else start + BLOCK
        yield data[start:end]
        start = end


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of every n-gram bucket (its embedding times the softmax weights) and the bias.

    ``slope`` and ``shift`` turn the log-odds of a text's most toxic passage into those of the text.
    """

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def odds(self, text: str | None) -> float | None:
        """The log-odds that the most toxic passage of a whole text is toxic; None without words."""
        best = -np.inf
        for data in _parts((text or "").encode("utf-8", "surrogatepass")):
            grams, words, _ = _grams(data)
            if len(grams):
                passages = words // PASSAGE
                sizes = np.bincount(passages)
                sums = np.bincount(passages, self.weights[grams])
                # A short last passage counts as if the rest of it were neutral.
                best = max(best, float((sums / np.maximum(sizes, LEAST)).max()))
        return float(best + self.bias) if best > -np.inf else None

    def score(self, text: str | None) -> float:
        """The probability that a whole text is toxic; 0 without words."""
        odds = self.odds(text)
        return 0.0 if odds is None else float(1 / (1 + np.exp(-np.clip(self.slope * odds + self.shift, -50, 50))))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 6, steps: int = 1500, rate: float = 3.0, decay: float = 1e-4, seed: int = 0) -> ToxicityModel:
    """Train embeddings and softmax on passages; a label says if the passage's text is toxic.

    A toxic text has harmless passages too. After the first half of the epochs, passages of toxic texts
    that look harmless to the model count as harmless. Few passages are gone through more often, so that
    there are at least ``steps`` steps.
    """
    random = np.random.default_rng(seed)
    grams = [_grams(text)[0] for text in texts]
    kept = np.array([i for i, x in enumerate(grams) if len(x)], np.int64)
    if not len(kept) or len(set(labels[kept].tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0 if not len(kept) or labels[kept][0] else -5.0)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias, targets = 0.0, labels.astype(np.float32)
    batches = max(1, len(kept) // 128)
    epochs = max(epochs, -(-steps // batches))
    for epoch in range(epochs):
        if epoch == epochs // 2:
            weights = embeddings @ (softmax[:, 1] - softmax[:, 0])
            odds = np.array([weights[x].sum() / max(len(x), LEAST) if len(x) else 0 for x in grams]) + bias
            targets = np.where(odds > 0, targets, 0)
        for batch in np.array_split(random.permutation(kept), batches):
            sizes = np.array([len(grams[i]) for i in batch])
            flat, owner = np.concatenate([grams[i] for i in batch]), np.repeat(np.arange(len(batch)), sizes)
            direction = softmax[:, 1] - softmax[:, 0]
            weights = embeddings @ direction
            share = 1 / np.maximum(sizes, LEAST)
            odds = np.bincount(owner, weights[flat]) * share + bias
            error = 1 / (1 + np.exp(-odds)) - targets[batch]
            pull = np.bincount(flat, (error * share)[owner], BUCKETS).astype(np.float32)
            change = embeddings.T @ pull / len(batch)
            embeddings *= 1 - decay
            embeddings -= rate * pull[:, None] * direction
            softmax -= 0.1 * np.outer(change, [-1, 1]).astype(np.float32)
            bias -= 0.1 * float(error.mean())
    return ToxicityModel((embeddings @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), bias)


def calibrate(model: ToxicityModel, odds: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Fit slope and shift to the odds of whole labelled texts by logistic regression."""
    if len(set(labels.tolist())) < 2:
        return model
    # The prior keeps the slope finite where the labels can be told apart without error.
    inputs, fit, prior = np.stack([odds, np.ones(len(odds))], 1), np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        slope = inputs.T @ (chance - labels) + (fit - prior)
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(2)
        fit = fit - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return replace(model, slope=float(max(fit[0], 1e-3)), shift=float(fit[1]))


def _picked(rate: float):
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages chosen by a hash of the row's id and their place."""
        for batch in batches:
            ids, draws, found = [], [], []
            for key, text in zip(*batch.columns, strict=True):
                place = 0
                for data in _parts((text.as_py() or "").encode("utf-8", "surrogatepass")):
                    starts = np.append(_grams(data)[2][::PASSAGE], len(data))
                    draw = mix(np.arange(place, place + len(starts) - 1, dtype=np.uint64) + mix(np.array([key.as_py()], np.int64).view(np.uint64)))
                    draw = (draw >> np.uint64(11)).astype(np.float64) * 2.0**-53
                    place += len(starts)
                    for i in np.flatnonzero(draw < rate):
                        ids.append(key.as_py())
                        draws.append(draw[i])
                        found.append(data[starts[i] : starts[i + 1]])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(draws, pa.float64()), pa.array(found, pa.binary())], ["doc_id", "draw", "passage"])

    return pick


def _judged(model: ToxicityModel):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = pa.array([model.odds(text.as_py()) for text in batch.column(0)], pa.float64())
            yield pa.RecordBatch.from_arrays([odds, batch.column(1)], ["odds", "toxic"])

    return judge


def fit_toxicity(docs: DataFrame, labels: DataFrame, passages: int = 48_000, texts: int = 5_000) -> ToxicityModel:
    """Fit a model on about ``passages`` different passages of labelled texts, a quarter of them from toxic ones.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1); rows with a null in any of
    them are left out. A fifth of the texts is kept out of that; the scores of
    about ``texts`` whole ones of it then calibrate the model. Only the
    chosen passages, about 200 bytes each, and these scores reach the driver.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    known = narrow(saved(labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropna().dropDuplicates(["doc_id"])))
    sizes = rows.select("doc_id", F.octet_length("text").alias("bytes")).join(known, "doc_id").groupBy("toxic").agg(F.sum("bytes"), F.count("*")).collect()
    rates = {toxic: passages * (0.25 if toxic else 0.75) / max(size / (6 * PASSAGE), 1) for toxic, size, _ in sizes}
    if not rates:
        return train([], np.empty(0))
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    chosen = rows.where(~unseen).mapInArrow(_picked(max(rates.values())), "doc_id long, draw double, passage binary").join(known, "doc_id")
    rate = F.when(F.col("toxic") == 1, rates.get(1, 0.0)).otherwise(rates.get(0, 0.0))
    found = chosen.where(F.col("draw") < rate).select("passage", "toxic").distinct().toArrow()
    found = found.sort_by([("passage", "ascending"), ("toxic", "ascending")])
    model = train(found["passage"].to_pylist(), found["toxic"].to_numpy())

    share = min(1.0, 5 * texts / max(sum(n for _, _, n in sizes), 1))
    sample = rows.where(unseen & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)).join(known, "doc_id")
    judged = sample.select("text", "toxic").mapInArrow(_judged(model), "odds double, toxic int").dropna().toArrow()
    return calibrate(model, judged["odds"].to_numpy(), judged["toxic"].to_numpy())


def _scored(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(text.as_py()) for text in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: (doc_id, score), one row for each input row, from 0 to 1.

    Null texts and texts without words score 0. Repeated rows get equal scores; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_scored(model), "doc_id long, score double")
