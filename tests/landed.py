"""Where the tests find landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pollwise import schemas


def data_dir(name: str) -> str:
    """A folder of landed tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def made_up_polls(spark: SparkSession) -> DataFrame:
    """Made-up polls: 200 of each of three runs, an hour apart."""
    columns = {
        "workspace_id": "'w'", "item_id": "'i'", "run_id": "concat('run-', id % 3)", "poll_seq": "id div 3 + 1", "request_id": "cast(id AS string)",
        "polled_at": "timestamp_seconds(3600 * (id div 3))", "ingested_at": "timestamp_seconds(3600 * (id div 3))", "log_http": "200",
        "log_body": """concat('{"value":["line ', id div 30, '"]}')""", "status_http": "200", "status_body": """'{"status":"InProgress"}'""",
    }
    return spark.range(600).selectExpr(*(f"{value} AS {name}" for name, value in columns.items())).to(spark.createDataFrame([], schemas.POLLS).schema)
