"""Lakehouse layers, shared storage folders and session-log saving.

Layers are catalog namespaces: ``telemetry_bronze`` (landed rows),
``telemetry_silver`` (derived events), ``telemetry_gold`` (per-run results)
and ``asset_master`` (inventories).  Creating them and overwriting a table
are idempotent, so a job can run again with no effect.

Job outputs live under a storage root inside the shared folder the cluster
names in ``spark.checkpoint.dir``; every executor and a restarted driver see
the same files there.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ["telemetry_bronze", "telemetry_silver", "telemetry_gold", "asset_master"]
BRONZE, SILVER, GOLD, ASSETS = LAYERS
BASE_FOLDERS = ["env", "logs"]


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).  Jobs that write need one; it is never guessed."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jdir.get() if jdir.isDefined() else None
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return d.rstrip("/")


def storage_root(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job``'s output over the input at ``source``.

    The same input always maps to the same folder, so a rerun overwrites
    its own output and two inputs never share one.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/pollwise/{job}/{tag}"


def create_layers(spark: SparkSession, location: str | None = None, layers: list[str] = LAYERS) -> None:
    """Create the layer namespaces if absent (optionally placed under ``location``)."""
    for name in layers:
        if location:
            spark.sql(
                "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:n) LOCATION :p",
                args={"n": name, "p": f"{location}/{name}.db"},
            )
        else:
            spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:n)", args={"n": name})


def write_layer(df: DataFrame, layer: str, table: str, path: str, partition_by: str | None = None) -> str:
    """Overwrite ``layer.table`` with ``df`` as Parquet files at ``path`` and
    return its name.  Overwriting with the same rows leaves the table unchanged."""
    name = f"{layer}.{table}"
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name, partitionBy=partition_by)
    return name


def publish(spark: SparkSession, df: DataFrame, layer: str, table: str, root: str, partition_by: str | None = None) -> DataFrame:
    """Create the layers if needed, overwrite ``layer.table`` (files under
    ``root``) with ``df`` and return the table as written."""
    create_layers(spark)
    name = write_layer(df, layer, table, f"{root}/{layer}/{table}", partition_by)
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else ""


def layer_table_counts(spark: SparkSession, root: str, layers: list[str] = LAYERS) -> DataFrame:
    """Per layer, the number of tables of the lakehouse stored under ``root``
    and their total row count.

    The session catalog can hold tables of several lakehouses in one layer;
    a table belongs to this one when its files lie under ``root``.  The
    listing is metadata (a handful of names); each count is a Spark job.
    """
    prefix = root.rstrip("/") + "/"
    rows = []
    for layer in layers:
        names = [f"{layer}.{t.name}" for t in spark.catalog.listTables(layer) if not t.isTemporary]
        mine = [n for n in names if prefix in table_location(spark, n) + "/"]
        rows.append((layer, len(mine), sum(spark.table(n).count() for n in mine)))
    return spark.createDataFrame(rows, "layer STRING, n_tables BIGINT, n_rows BIGINT")


def create_base_folders(spark: SparkSession, root: str, names: list[str] = BASE_FOLDERS) -> None:
    """Create ``<root>/<name>`` folders through the Hadoop file system of ``root``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
        path.getFileSystem(conf).mkdirs(path)


# Partition folder values: NULL and the empty string must stay apart and
# survive the round trip, so the folder value is an encoding and the real
# value is kept as a data column.
PARTITIONS = {"tenant_id": "tenant", "enterprise_id": "enterprise", "log_session_id": "session"}


def partition_value(c: str) -> F.Column:
    """``~`` + value, or ``!`` for NULL, so no two values share a folder."""
    return F.when(F.col(c).isNull(), F.lit("!")).otherwise(F.concat(F.lit("~"), F.col(c)))


def save_session_logs(tagged: DataFrame, root: str) -> str:
    """Save whole sessions under ``<root>/logs``, one folder per tenant,
    enterprise and session.

    Dynamic partition overwrite replaces exactly the sessions present in
    ``tagged`` and leaves all others alone, so saving the same sessions again
    changes nothing.  A session whose tenant or enterprise has changed keeps its
    old folder; each save is stamped, and readers take a session's latest one.
    Rows are clustered by session before the write so each task writes few
    files; adaptive execution splits a session too large for one task.
    """
    path = f"{root}/logs"
    parts = [partition_value(c).alias(p) for c, p in PARTITIONS.items()]
    stamp = F.lit(time.time_ns()).alias("saved_at")
    out = tagged.select("*", stamp, *parts).hint("rebalance", *PARTITIONS.values())
    # Sessions are many and small: creating their files takes the time, not their bytes, by which Spark would
    # gather them all in a few tasks.
    conf, coalesce = out.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.enabled"
    before = conf.get(coalesce)
    conf.set(coalesce, "false")
    try:
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITIONS.values())
            .parquet(path)
        )
    finally:
        conf.set(coalesce, before)
    return path


def read_session_logs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read each session's latest save back with the declared record schema."""
    full = schema + ", saved_at BIGINT, " + ", ".join(f"{p} STRING" for p in PARTITIONS.values())
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    saved = spark.read.schema(full).parquet(f"{root}/logs")
    latest = saved.groupBy("session").agg(F.max("saved_at").alias("saved_at"))
    return saved.join(latest, ["session", "saved_at"], "left_semi").select(*cols)
