"""Small DataFrame helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a narrow table (a few numbers a row) that may be sent to every executor.
NARROW_ROWS = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, which all executors share."""
    checkpoints = spark.sparkContext._jsc.sc().getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or (checkpoints.get() if checkpoints.isDefined() else None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder


def saved(df: DataFrame) -> DataFrame:
    """Write the rows to the cluster's checkpoint folder and read them from there.

    Later steps then neither repeat the work nor lose it with an executor.
    """
    context = df.sparkSession.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def narrow(df: DataFrame, most: int = NARROW_ROWS) -> DataFrame:
    """Mark a saved table of narrow rows for broadcast if it has at most ``most`` rows."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def narrow_bytes(df: DataFrame, most: int = 32 << 20) -> DataFrame:
    """Mark a saved table for broadcast if its values take at most ``most`` bytes, whatever their lengths."""
    sizes = F.lit(0).cast("long")
    for field in df.schema:
        sizes += F.coalesce(F.length(F.to_json(F.struct(field.name))), F.lit(0)) if field.dataType.typeName() in ("array", "string", "struct") else F.lit(8)
    return F.broadcast(df) if (df.agg(F.sum(sizes)).first()[0] or 0) <= most else df
