"""Read landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollwise import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{folder}/{name}.parquet")


def read_polls(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load landed poll responses (Parquet or JSON Lines) with the polls schema."""
    return spark.read.schema(schemas.POLLS).format(fmt).load(path)
