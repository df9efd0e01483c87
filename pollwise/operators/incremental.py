"""Incremental batch loads of new log lines against a stored emitted set.

The emitted set is a Parquet folder partitioned by ``load_id``.  A load
finds the first-seen lines of each run (as in the run events) that the set
does not hold yet, appends them as a new partition and returns exactly that
partition.  Running the load again on the same polls finds nothing new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise import RUN
from pollwise.operators.runs import RunPlan, anti_join_lines

STORE_SCHEMA = (
    "workspace_id STRING, item_id STRING, run_id STRING, line STRING, poll_seq BIGINT, pos INT, load_id STRING"
)
NEW_LINE_COLUMNS = [*RUN, "line", "poll_seq", "pos"]


def seed_store(emitted_lines: DataFrame, store: str) -> None:
    """Replace the emitted set at ``store`` with the landed emitted lines."""
    emitted_lines.select(
        *RUN,
        "line",
        F.lit(None).cast("bigint").alias("poll_seq"),
        F.lit(None).cast("int").alias("pos"),
        F.lit("initial").alias("load_id"),
    ).write.mode("overwrite").partitionBy("load_id").parquet(store)


def store_exists(spark: SparkSession, store: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def load_new_lines(
    spark: SparkSession, polls: DataFrame, emitted_lines: DataFrame, store: str
) -> DataFrame:
    """Append the not-yet-emitted first-seen lines to ``store`` and return them.

    A store that does not exist yet starts as ``emitted_lines``; later loads
    use the stored set alone.
    """
    if not store_exists(spark, store):
        seed_store(emitted_lines, store)
    emitted = read_store(spark, store).select(*RUN, "line")
    new = anti_join_lines(RunPlan(polls).first_seen, emitted).select(*NEW_LINE_COLUMNS)
    load_id = uuid.uuid4().hex
    new.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("load_id").parquet(store)
    return read_store(spark, store).where(F.col("load_id") == load_id).select(*NEW_LINE_COLUMNS)
