"""Corpus queries over a folder of Parquet tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm import clusters, decontamination, language, middles, minhash, pieces, ring, secret_scan, toxicity, url_rules, warc
from pollwise.llm.frames import shared_folder

#: Rules for page URLs: host, path, action.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: File of the SentencePiece model in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(parts: Column | str) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def _remainder(divisor: int) -> Column:
    """A fixed remainder for each document id, to hold some out from training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose four-word shingles overlap by 80 percent or more."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), shingle=4)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))

    known = F.filter("spans", lambda x: x["kind"] != "entropy")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, ("assign", "access", "hex")), _digest(listed(known)).alias("base_sha256"), F.array_join(listed(F.col("spans")), ",").alias("spans"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the rules for its URL."""
    rules = spark.range(1).select(F.inline(F.array(*(F.struct(*(F.lit(x).alias(n) for x, n in zip(rule, ("host", "path", "action"), strict=True))) for rule in URL_RULES))))
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def piece_model() -> bytes:
    """The SentencePiece model from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible sampled segmentation of every document, and whether it decodes to the same text."""
    return pieces.encode_pieces(_table(spark, folder, "documents"), piece_model())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a third of the ids is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder(3) == 1
    model = toxicity.fit_toxicity(docs.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in passages of the benchmark, and which items they are from."""
    hits = decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _digest("items").alias("items_sha256"), "contaminated")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 40 shards whose row counts differ by one at most."""
    rows = ring.assign_shards(_table(spark, folder, "documents"), 40)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "home")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, look all pages up again by URL and read their records."""
    pages = _table(spark, folder, "pages")
    store = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    index = warc.write_archives(pages, store)
    records = warc.read_records(warc.find_captures(pages, store, index), store)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter of the ids is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = _remainder(4) == 2
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def moved_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle text and check that its original can be rebuilt."""
    return middles.middle_digests(middles.middle_pieces(_table(spark, folder, "documents")))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings around eight centroids in ten rounds."""
    return clusters.cluster_vectors(_table(spark, folder, "embeddings"), k=8, rounds=10)
