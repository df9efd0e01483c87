"""Distributed listing of file trees into inventory tables.

A tree is walked one depth at a time.  Each pass is a ``mapInPandas`` over
the directories found by the previous pass, so executors list different
directories in parallel and no task ever walks a whole tree.  Every pass is
checkpointed to the shared checkpoint folder, which keeps the lineage flat
and lets a lost executor's work be recomputed from the last pass.

Like a recursive listing, entries whose name starts with ``.`` are skipped
together with everything beneath them, and symbolic links are listed but
never followed.  A root that is missing or unreadable adds no rows.  The
folders must be reachable from every executor (a shared mount).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INVENTORY_SCHEMA = (
    "root STRING, path STRING, parent STRING, name STRING, is_dir BOOLEAN, size BIGINT, depth INT"
)
# Entries carry their root's folder so the next pass can list them.
_PASS_SCHEMA = INVENTORY_SCHEMA + ", root_dir STRING"
_COLUMNS = [c.split(" ")[0] for c in _PASS_SCHEMA.split(", ")]


# Entries are handed back to Spark in chunks, so a directory with millions
# of entries streams through a task instead of being held in memory.
CHUNK_ROWS = 10_000


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=_COLUMNS)
    frame["size"] = frame["size"].astype("Int64")
    frame["depth"] = frame["depth"].astype("int32")
    return frame


def _entries(root: str, root_dir: str, path: str, depth: int) -> Iterator[tuple]:
    """The listed children of one directory; an unreadable one gives none."""
    folder = os.path.join(root_dir, path) if path else root_dir
    try:
        it = os.scandir(folder)
    except OSError:
        return
    with it:
        for e in it:
            if e.name.startswith("."):
                continue
            child = f"{path}/{e.name}" if path else e.name
            try:
                link = e.is_symlink()
                is_dir = (not link) and e.is_dir(follow_symlinks=False)
                size = None if (link or is_dir) else e.stat(follow_symlinks=False).st_size
            except OSError:
                continue
            yield (root, child, path, e.name, is_dir, size, depth + 1, root_dir)


def _list_children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for dirs in batches:
        out = []
        for root, root_dir, path, depth in zip(dirs["root"], dirs["root_dir"], dirs["path"], dirs["depth"]):
            for entry in _entries(root, root_dir, path, int(depth)):
                out.append(entry)
                if len(out) >= CHUNK_ROWS:
                    yield _frame(out)
                    out = []
        yield _frame(out)


def list_trees(roots: DataFrame, base: str) -> DataFrame:
    """Inventory of every tree ``<base>/<root>`` for the distinct ``root``
    values of ``roots``, tagged by root."""
    spark = roots.sparkSession
    level = (
        roots.select("root")
        .distinct()
        .select(
            "root",
            F.concat(F.lit(base.rstrip("/") + "/"), F.col("root")).alias("root_dir"),
            F.lit("").alias("path"),
            F.lit(0).alias("depth"),
        )
    )
    parallelism = spark.sparkContext.defaultParallelism
    passes = []
    while True:
        found = level.repartition(parallelism, "root", "path").mapInPandas(_list_children, _PASS_SCHEMA)
        found = found.checkpoint(eager=True)
        passes.append(found)
        level = found.where("is_dir").select("root", "root_dir", "path", "depth")
        if level.isEmpty():
            break
    result = passes[0]
    for p in passes[1:]:
        result = result.unionByName(p)
    return result.drop("root_dir")


def file_inventory(spark, base: str, root: str) -> DataFrame:
    """Inventory of the single tree ``<base>/<root>``."""
    return list_trees(spark.createDataFrame([(root,)], "root STRING"), base)


def inventory_roots(roots: DataFrame, base: str, store_root: str) -> DataFrame:
    """List every root of ``roots`` under ``base`` into one inventory and
    publish it as ``asset_master.inventory`` (files under ``store_root``).
    Missing roots add no rows; the listing order does not matter."""
    from pollwise.sources import lakehouse

    listed = list_trees(roots, base)
    return lakehouse.publish(roots.sparkSession, listed, lakehouse.ASSETS, "inventory", store_root)


def _digests(base: str):
    """Hash what each listed file holds; a link counts by its target within the root."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for root, path in zip(rows["root"], rows["path"], strict=True):
                full = os.path.join(base, root, path)
                try:
                    if os.path.islink(full):
                        found.append("-> " + os.path.relpath(os.path.join(os.path.dirname(full), os.readlink(full)), os.path.join(base, root)))
                    else:
                        with open(full, "rb") as file:
                            found.append(hashlib.file_digest(file, "sha256").hexdigest())
                except OSError:  # gone or unreadable since it was listed
                    found.append(None)
            yield rows.assign(digest=found)

    return digest


def with_digests(listing: DataFrame, base: str) -> DataFrame:
    """Add ``digest`` to a listing of trees under ``base``: what each file or link holds, NULL for directories.

    Files are read in small blocks by all executors.
    """
    entries = listing.where("not is_dir").repartition(listing.sparkSession.sparkContext.defaultParallelism, "root", "path")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in listing.schema) + ", digest string"
    return entries.mapInPandas(_digests(base.rstrip("/")), schema).unionByName(listing.where("is_dir"), allowMissingColumns=True)
