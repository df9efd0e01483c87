"""Reports over inventory tables (``root, path, parent, name, is_dir, size, depth``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def files(inventory: DataFrame) -> DataFrame:
    """File rows only (directories and links have no size)."""
    return inventory.where(F.col("size").isNotNull() & ~F.col("is_dir"))


def inventory_dir_sizes(inventory: DataFrame) -> DataFrame:
    """Files and bytes under every directory (and each root, path ``''``), recursively.

    Each file contributes to each of its ancestors: its path is split into
    segments and every proper prefix is emitted, which is a bounded
    per-row explode (one row per depth), then summed with a partial aggregate.
    """
    f = files(inventory).select("root", F.split("path", "/").alias("seg"), "size")
    ancestors = f.select(
        "root",
        "size",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.size("seg") - 1),
                lambda n: F.array_join(F.slice("seg", 1, n), "/"),
            )
        ).alias("path"),
    )
    sums = ancestors.groupBy("root", "path").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size").alias("total_bytes")
    )
    dirs = inventory.where("is_dir").select("root", "path")
    roots = inventory.select("root").distinct().withColumn("path", F.lit(""))
    return (
        dirs.unionByName(roots)
        .join(sums, ["root", "path"], "left")
        .select(
            "root",
            "path",
            F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint").alias("n_files"),
            F.coalesce(F.col("total_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        )
    )


def largest_files(inventory: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest files per root, ties by path in binary order."""
    w = Window.partitionBy("root").orderBy(F.col("size").desc(), F.col("path").asc())
    return (
        files(inventory)
        .select("root", "path", "size")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("root", F.col("rank").cast("int"), "path", "size")
    )


def extension(name: F.Column | str) -> F.Column:
    """Lower-cased text after the last ``.`` when that dot is neither the
    first nor the last character of the name; otherwise ``''``."""
    n = F.col(name) if isinstance(name, str) else name
    ext = F.regexp_extract(n, r"^.+\.([^.]+)$", 1)
    return F.lower(ext)


def inventory_extension_summary(inventory: DataFrame) -> DataFrame:
    """Files and bytes per root and extension."""
    return (
        files(inventory)
        .groupBy("root", extension("name").alias("ext"))
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size").cast("bigint").alias("total_bytes"))
    )


TASK_LOG = r"^dag_id=([^/]+)/run_id=([^/]+)/task_id=([^/]+)/attempt=([0-9]+)\.log$"


def task_log_attempts(inventory: DataFrame, root: str = "logs") -> DataFrame:
    """Per scheduler task, how many task runs needed more than one attempt."""
    logs = files(inventory).where((F.col("root") == root) & F.col("path").rlike(TASK_LOG))
    attempt = F.regexp_extract("path", TASK_LOG, 4).cast("decimal(38,0)")
    parsed = logs.select(
        F.regexp_extract("path", TASK_LOG, 1).alias("dag_id"),
        F.regexp_extract("path", TASK_LOG, 2).alias("run_id"),
        F.regexp_extract("path", TASK_LOG, 3).alias("task_id"),
        attempt.alias("attempt"),
    ).where(F.col("attempt") >= 1)
    runs = parsed.groupBy("dag_id", "run_id", "task_id").agg(F.max("attempt").alias("top"))
    return runs.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("n_task_runs"),
        F.count_if(F.col("top") > 1).alias("n_retried"),
        F.max("top").cast("int").alias("max_attempt"),
    )


def inventory_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compare two listings with digests: every entry that was added, removed or changed.

    A file changed if its digest differs, a link if its target does, and a directory if anything beneath it was
    added, removed or changed. An entry that turned from a directory into something else, or back, also changed.
    """

    def side(listing: DataFrame, name: str) -> DataFrame:
        return listing.select("root", "path", F.struct("is_dir", "size", "digest").alias(name))

    both = side(earlier, "old").join(side(later, "new"), ["root", "path"], "full_outer")
    differs = ~(F.col("old.is_dir").eqNullSafe(F.col("new.is_dir")) & F.col("old.digest").eqNullSafe(F.col("new.digest")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "changed")
    entries = both.withColumn("change", change)
    # Each change marks the directories above it.
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    moved = entries.where("change is not null and path like '%/%'").select("root", F.explode(above).alias("path")).distinct()
    found = entries.join(moved.withColumn("beneath", F.lit(True)), ["root", "path"], "left")
    return found.withColumn("change", F.coalesce("change", F.when(F.col("beneath"), "changed"))).where("change is not null").select(
        "root", "path", F.coalesce("new.is_dir", "old.is_dir").alias("is_dir"), "change", F.col("old.size").alias("old_size"), F.col("new.size").alias("new_size")
    )
