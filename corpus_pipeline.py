"""A pipeline that turns raw documents into token ids for training.

Each stage takes (spark, documents, folder of the other tables) and returns the documents it keeps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm import decontamination, language, minhash, pieces, queries, secret_scan
from pollwise.llm.frames import narrow, saved, shared_folder

#: Limits for one batch of texts: rows and bytes.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": 500, "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _keyed(docs: DataFrame) -> tuple[DataFrame, bool]:
    """Add ``key``, which tells texts apart, and whether any key may have several rows (``repeated``).

    It is the row's doc_id, or a hash of id and text where the id is missing or other texts have it too.
    """
    text = F.xxhash64("text")
    shared = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"), (F.min(text) != F.max(text)).alias("mixed"))
    shared = saved(shared.where("n > 1").select("doc_id", "mixed"))
    if shared.isEmpty() and docs.where("doc_id is null").isEmpty():
        return docs.withColumn("key", F.col("doc_id")).withColumn("repeated", F.lit(False)), False
    rows = docs.join(narrow(shared), "doc_id", "left")
    key = F.when(F.isnull("doc_id") | F.col("mixed"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    return rows.withColumn("key", key).withColumn("repeated", F.isnull("doc_id") | F.col("mixed").isNotNull()), True


def _judged(keyed: DataFrame) -> DataFrame:
    """The rows as an operator takes them, with the key as their id."""
    return keyed.select(F.col("key").alias("doc_id"), "text")


def _without(keyed: DataFrame, gone: DataFrame) -> DataFrame:
    """Remove the rows whose key is the id of a row of ``gone``."""
    return keyed.join(narrow(saved(gone.select(F.col("doc_id").alias("key")).distinct())), "key", "left_anti")


def _small_batches(spark: SparkSession) -> None:
    """Send texts to Python a few megabytes at a time, so that executors need little memory beside Spark's own."""
    for name, value in BATCHES.items():
        spark.conf.set(name, value)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter or text, which have no language.

    The others get the predicted language where ``lang`` is missing. If no document names a language,
    there is none to predict and ``lang`` stays null.
    """
    _small_batches(spark)
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = docs.withColumn("found", language.language_of(F.col("text"), model)).where("found.lang_pred != 'und'")
    return found.withColumn("lang", F.coalesce("lang", "found.lang_pred")).select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates.

    Rows that repeat both id and text become one. Rows without an id, or with one that other texts have too,
    are judged by their own text.
    """
    keyed, repeated = _keyed(docs)
    kept = _without(keyed, minhash.near_duplicates(_judged(keyed)).where("not kept"))
    if not repeated:
        return kept.select(*COLUMNS)
    once = kept.where("repeated").dropDuplicates(["key"])
    return kept.where("not repeated").select(*COLUMNS).unionByName(once.select(*COLUMNS))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, each row by its own text."""
    keyed, _ = _keyed(docs)
    hits = decontamination.benchmark_hits(_judged(keyed), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(keyed, hits.where("contaminated")).select(*COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret in the texts; all documents stay."""
    return docs.withColumn("text", secret_scan.mask_secrets(F.col("text"))).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into sampled SentencePiece ids that decode to the same text."""
    return pieces.encode_pieces(docs, queries.piece_model())


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder, each one's result saved for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    before = {name: spark.conf.get(name) for name in BATCHES}
    try:
        for number, (_, stage) in enumerate(STAGES):
            path = f"{root}/{number}"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
        return docs
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
