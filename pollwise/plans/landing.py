"""Landing poll responses into the bronze layer.

Files are read with the declared polls schema.  Rows that cannot be keyed
(a NULL key column or a ``poll_seq`` below 1) go to a quarantine folder;
every other ``(run, poll_seq)`` is written once, exactly as landed.  The
bronze table is overwritten as a whole, so landing the same files again
leaves it unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise import RUN, schemas
from pollwise.functions import bodies
from pollwise.sources import lakehouse
from pollwise.sources.store import CompactedStore
from pollwise.sources.tables import read_polls

POLL_KEY = schemas.ROW_KEYS["polls"]


def usable(poll_seq: str = "poll_seq") -> Column:
    """A row that can be keyed: every key column set and ``poll_seq >= 1``."""
    keyed = F.lit(True)
    for c in POLL_KEY:
        keyed = keyed & F.col(c).isNotNull()
    return keyed & (F.col(poll_seq) >= 1)


def split_landed(polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, quarantined)``: distinct keyed rows, and the rows that cannot be keyed.

    Neighbouring polls of a run repeat each other's lines. They stay together, so that files and later shuffles are small.
    """
    ok = usable()
    near = [*RUN, "near"]
    dealt = polls.where(ok).withColumn("near", F.expr("poll_seq div 64")).repartition(*near)
    good = dealt.dropDuplicates([*near, "poll_seq"]).drop("near")
    bad = polls.where(~ok | ok.isNull())
    return good, bad


def land_polls(spark: SparkSession, path: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Land the poll files at ``path`` into ``telemetry_bronze.polls`` (files
    under ``root``) and return the bronze table."""
    good, bad = split_landed(read_polls(spark, path, fmt))
    bad.write.mode("overwrite").parquet(f"{root}/quarantine/polls")
    return lakehouse.publish(spark, good, lakehouse.BRONZE, "polls", root)


def compacted_polls(spark: SparkSession, root: str) -> CompactedStore:
    """The store that ``land_load`` fills."""
    return CompactedStore(spark, root, schemas.POLLS)


def load_end(hours: int = 6) -> Column:
    """When the load of a poll ends: loads cover ``hours`` of landing time each, from midnight UTC."""
    size = hours * 3_600_000_000
    return F.timestamp_micros((F.floor(F.unix_micros("ingested_at") / size) + 1) * size)


def land_load(spark: SparkSession, polls: DataFrame, root: str, load: str) -> CompactedStore:
    """Add one load of polls to the compacted store, without rows that can't be keyed and without copies.

    Copies of a poll are equal in every column, their landing time included, so they are always in one load.
    """
    store = compacted_polls(spark, root)
    store.add(split_landed(polls)[0], load)
    return store


RESPONSE = "value array<string>"


def land_responses(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Land text files with one raw log response on each line, and return the broken lines with their counts.

    A line is broken unless it is one whole JSON object. Readable ones are appended to ``<root>/responses``
    with their declared schema, broken ones to ``<root>/quarantine`` with their full text. Blank lines are skipped.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line")).where(F.btrim("line", F.lit(" \t")) != "")
    lines = lines.withColumn("whole", bodies.is_object("line"))
    lines.where("whole").select(F.from_json("line", RESPONSE).alias("r")).select("r.*").write.mode("append").parquet(f"{root}/responses")
    broken = lines.where("not whole").groupBy("line").agg(F.count(F.lit(1)).alias("n_lines"))
    broken.write.mode("append").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").groupBy("line").agg(F.sum("n_lines").alias("n_lines"))
