"""Ordered scans within a key that never gather all rows of one key in a task.

A window partitioned by a key alone sorts every row of that key in one task;
when one run holds a large share of all polls, that task becomes the job.
These scans split the order column into blocks of 2^12 consecutive values.
The scan runs inside each ``(key, block)``, and a second scan over one small
summary row per block carries the result from block to block.  Only the
summaries of a key meet in one task: 2^20 rows at most for 32-bit poll
numbers, usually a handful.

The order column must be a non-negative integer (poll numbers are).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 12


def _blocked(df: DataFrame, order: str) -> DataFrame:
    return df.withColumn("_blk", F.shiftright(F.col(order), BLOCK_BITS))


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out: str,
    inclusive: bool = True,
    total: str | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to this one in
    ``order`` (this row included unless ``inclusive`` is false), and, when
    ``total`` names a column, the key's whole sum there."""
    blk = _blocked(df, order)
    upto = 0 if inclusive else -1
    in_block = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, upto)
    by_key = Window.partitionBy(*keys)
    sums = blk.groupBy(*keys, "_blk").agg(F.sum(value).alias("_blk_sum"))
    carried = [
        *keys,
        "_blk",
        F.coalesce(
            F.sum("_blk_sum").over(by_key.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    ]
    if total:
        carried.append(F.sum("_blk_sum").over(by_key).alias(total))
    return (
        blk.withColumn("_in", F.coalesce(F.sum(value).over(in_block), F.lit(0)))
        .join(sums.select(*carried), [*keys, "_blk"])
        .withColumn(out, F.col("_before") + F.col("_in"))
        .drop("_blk", "_in", "_before")
    )


def later_min(df: DataFrame, keys: list[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the smallest ``value`` among the key's rows later in
    ``order`` (NULL for the last row)."""
    blk = _blocked(df, order)
    after = Window.partitionBy(*keys, "_blk").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    later_blocks = Window.partitionBy(*keys).orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    mins = blk.groupBy(*keys, "_blk").agg(F.min(value).alias("_blk_min"))
    carried = mins.select(*keys, "_blk", F.min("_blk_min").over(later_blocks).alias("_after"))
    return (
        blk.withColumn("_in", F.min(value).over(after))
        .join(carried, [*keys, "_blk"])
        .withColumn(out, F.least("_in", "_after"))
        .drop("_blk", "_in", "_after")
    )


def previous(df: DataFrame, keys: list[str], order: str, cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: its value on the key's row just
    before this one in ``order`` (NULL on the key's first row)."""
    blk = _blocked(df, order)
    in_block = Window.partitionBy(*keys, "_blk").orderBy(order)
    lagged = blk.withColumn("_first", F.lag(F.lit(1)).over(in_block).isNull())
    for c in cols:
        lagged = lagged.withColumn(prefix + c, F.lag(c).over(in_block))
    lasts = blk.groupBy(*keys, "_blk").agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    carried = lasts.select(*keys, "_blk", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_blk")).alias("_carry"))
    out = lagged.join(carried, [*keys, "_blk"])
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(prefix + c)))
    return out.drop("_blk", "_first", "_carry")
