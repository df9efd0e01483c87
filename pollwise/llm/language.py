"""Language identification with error-correcting output codes.

Every language has a codeword of bits, and one linear classifier over byte n-grams predicts each
bit. A text gets the language whose codeword its bits miss least, weighted by how reliable each
classifier is, and is flagged when two codewords are about as near.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets that byte pairs and triples are hashed to.
BUCKETS = 4096
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


def features(text: str) -> np.ndarray:
    """Square roots of the n-gram shares of a whole text, so that no length stands out."""
    data = text.encode("utf-8", "surrogatepass")
    counts = np.zeros(BUCKETS)
    for i in range(0, len(data), 1 << 20):
        codes = _FOLD[np.frombuffer(data, np.uint8, min((1 << 20) + 2, len(data) - i), i)]
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        for grams in (pairs, pairs[:-1] + codes[2:] * np.uint32(0xC2B2AE3D)):
            counts += np.bincount((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language; no two columns split the languages alike.

    Up to seven languages get every possible split, more get random ones.
    """
    if languages <= 7:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    bits = np.random.default_rng(0).choice([-1, 1], (languages, 16 * int(np.ceil(np.log2(languages)))))
    bits = np.unique(bits * bits[:1], axis=1)
    return bits[:, np.abs(bits.sum(0)) < languages]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, the bit classifiers and the weight of each bit."""

    languages: list[str]
    codes: np.ndarray
    classifiers: np.ndarray
    weights: np.ndarray

    def decode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest language of each row of features, its score and its lead on the next."""
        bits = rows @ self.classifiers[:-1] + self.classifiers[-1]
        losses = np.maximum(0, 1 - bits[:, None, :] * self.codes[None]) @ self.weights
        shares = np.exp(-8 * (losses - losses.min(1, keepdims=True)))
        shares /= shares.sum(1, keepdims=True)
        best = losses.argmin(1)
        ranked = np.sort(shares, axis=1)
        lead = ranked[:, -1] - ranked[:, -2] if shares.shape[1] > 1 else ranked[:, -1]
        return best, ranked[:, -1], lead


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(text.as_py()).astype(np.float16).tobytes() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "features"])


def _ridge(matrix: np.ndarray, targets: np.ndarray, penalty: float = 0.05, steps: int = 150) -> np.ndarray:
    """Least squares with a penalty on large weights, by conjugate gradients, which need no other matrix."""
    weights = np.zeros((matrix.shape[1], targets.shape[1]), np.float32)
    rest = matrix.T @ targets
    way, size = rest.copy(), (rest**2).sum(0)
    for _ in range(steps):
        if size.max(initial=0) < 1e-6:
            break
        bent = matrix.T @ (matrix @ way) + np.float32(penalty) * way
        step = size / np.maximum((way * bent).sum(0), 1e-12)
        weights += step * way
        rest -= step * bent
        after = (rest**2).sum(0)
        way, size = rest + after / np.maximum(size, 1e-12) * way, after
    return weights


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = 4000) -> LanguageModel:
    """Fit the bit classifiers on about ``sample`` texts, the same number for each language.

    Texts are chosen by a hash of the text, so the choice doesn't depend on order, and copies of a text
    in one language count once. Rows with a null
    text or language are left out. Only the sample's features, 8 KB a text, reach the driver.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna().withColumn("hash", F.xxhash64("text"))
    counts = {x["lang"]: x["count"] for x in rows.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.ones((0, 0)), np.ones((BUCKETS + 1, 0)), np.ones(0))
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, F.lit(sample / len(languages) / counts[name])).otherwise(share)
    chosen = rows.where(F.pmod("hash", F.lit(1_000_003)) < share * 1_000_003).dropDuplicates(["lang", "hash"]).select("lang", "text")
    found = chosen.mapInArrow(_vectors, "lang string, features binary").toArrow().sort_by([("lang", "ascending"), ("features", "ascending")])
    codes = codewords(len(languages))
    targets = codes[[languages.index(x) for x in found["lang"].to_pylist()]].astype(np.float32)
    matrix = np.ones((found.num_rows, BUCKETS + 1), np.float32)
    for row, vector in zip(matrix, found["features"], strict=True):
        row[:-1] = np.frombuffer(vector.as_buffer(), np.float16)
    del found
    classifiers = _ridge(matrix, targets)
    error = np.mean((matrix @ classifiers - targets) ** 2, axis=0)
    weights = 1 / (error + 0.01)
    return LanguageModel(languages, codes, classifiers.astype(np.float32), weights / max(weights.sum(), 1e-9))


def language_of(text: Column, model: LanguageModel, margin: float = 0.2) -> Column:
    """The language of a whole text as a struct (lang_pred, score, ambiguous); see ``identify_languages``."""

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores, unsure = np.full(len(texts), "und", object), np.zeros(len(texts)), np.ones(len(texts), bool)
        for start in range(0, len(texts), 256):
            known, rows = [], []
            for i, value in enumerate(texts[start : start + 256], start):
                part = value.as_py()
                if part and model.languages and any(map(str.isalpha, part)):
                    known.append(i)
                    rows.append(features(part))
            if known:
                best, scores[known], lead = model.decode(np.array(rows))
                names[known], unsure[known] = np.array(model.languages, object)[best], lead < margin
        columns = pa.array(names, pa.string()), pa.array(scores), pa.array(unsure)
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", margin: float = 0.2) -> DataFrame:
    """Predict the language of every whole text.

    Returns (doc_id, lang_pred, score, ambiguous), one row for each input row. Null texts, texts
    without a letter, and all texts if the model knows no language get `und`, score 0 and the flag.
    ``ambiguous`` marks texts whose two nearest codewords differ by less than ``margin`` in score.
    Repeated rows get equal results; other columns are ignored.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), language_of(F.col(text_col), model, margin).alias("found")).select("doc_id", "found.*")
