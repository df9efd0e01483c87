"""Session logs are many small folders; saving them must neither scatter a session nor leave the work to one task."""

from __future__ import annotations

import re

from pollwise import schemas
from pollwise.sources import lakehouse
from pollwise.streaming import jobs

SESSIONS, RECORDS = 12, 10


def _records(spark):
    """Made-up log records, ten for each of twelve sessions."""
    rows = spark.range(SESSIONS * RECORDS).selectExpr(
        "id AS record_id", f"concat('run-', id % {SESSIONS}) AS invocation_id", "timestamp_seconds(id) AS logged_at", "20 AS level_no", "'made up' AS message"
    )
    names = [part.split()[0] for part in schemas.LOG_RECORDS.split(", ")]
    return rows.select(*names), spark.createDataFrame([], schemas.TABLES["invocations"])


def _files(spark, root):
    return spark.read.parquet(f"{root}/logs").inputFiles()


def test_a_micro_batch_adds_one_file_to_each_session(spark, tmp_path):
    records, invocations = _records(spark)
    records.coalesce(1).write.parquet(f"{tmp_path}/landing")
    jobs.stream_session_logs(spark, f"{tmp_path}/landing", invocations, str(tmp_path), available_now=True).awaitTermination()
    assert len(_files(spark, tmp_path)) == SESSIONS
    assert lakehouse.read_session_logs(spark, str(tmp_path), schemas.TAGGED_LOGS).count() == SESSIONS * RECORDS
