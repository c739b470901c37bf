"""Order-dependent operators that stay distributed under skew.

A plain window partitioned by a key puts every row of that key into one
task.  These helpers split each key into bounded blocks, work inside the
blocks in parallel, and combine the blocks through a small table of
per-block totals, so no single task ever holds a whole hot key.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 16


def number_rows(
    df: DataFrame,
    partition_by: list[str],
    order_by: str,
    out_col: str = "seq",
    block_span: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Number rows from 0 within each partition by an integer order column.

    ``order_by`` must be unique within a partition (a line number, say).  The
    rows are cut into blocks of at most ``block_span`` consecutive order
    values; each block is numbered by its own window, and the running total
    of earlier blocks' sizes is added from a table with one row per block.
    """
    blk = "_seq_block"
    keyed = df.withColumn(blk, F.floor(F.col(order_by) / F.lit(block_span)))
    in_block = Window.partitionBy(*partition_by, blk).orderBy(order_by)
    numbered = keyed.withColumn("_seq_in_block", F.row_number().over(in_block) - 1)
    # Counted from the un-windowed rows: only the key columns are read for this side,
    # and the partial aggregate leaves one row per block before the shuffle.
    blocks = keyed.groupBy(*partition_by, blk).agg(F.count(F.lit(1)).alias("_seq_block_rows"))
    before = Window.partitionBy(*partition_by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *partition_by, blk, F.coalesce(F.sum("_seq_block_rows").over(before), F.lit(0)).alias("_seq_offset")
    )
    return (
        numbered.join(offsets, partition_by + [blk], "inner")
        .withColumn(out_col, (F.col("_seq_offset") + F.col("_seq_in_block")).cast("long"))
        .drop(blk, "_seq_in_block", "_seq_offset")
    )


def _block_splits(df: DataFrame, order_by: str, n_blocks: int) -> list[float]:
    """Approximate quantile boundaries of the order column (at most ``n_blocks`` values)."""
    probs = [i / n_blocks for i in range(1, n_blocks)]
    qs = df.select(F.col(order_by).cast("double").alias("_k")).approxQuantile("_k", probs, 1.0 / (4 * n_blocks))
    inner = sorted({q for q in qs if q is not None}) or [0.0]  # an empty table still needs two blocks
    return [float("-inf")] + inner + [float("inf")]


def exclusive_running_max(
    df: DataFrame,
    order_by: str,
    value: str,
    out_col: str,
    partition_by: list[str] | None = None,
    n_blocks: int | None = None,
    splits_source: DataFrame | None = None,
) -> DataFrame:
    """For each row, the largest ``value`` among rows with a smaller ``order_by``.

    Rows are assumed to be one per (partition, order value), as after an
    aggregation.  The order range is cut into about ``n_blocks`` blocks of
    similar size by approximate quantiles; within a block a window gives the
    running maximum, and a table of per-block maxima (at most
    ``n_blocks`` rows per partition) supplies the maximum of all earlier
    blocks.  The result is exact; only the block sizes are approximate.

    ``splits_source`` may supply a cheaper frame with the same ``order_by``
    column to take the block boundaries from (any boundaries give the exact
    result; they only need to balance the blocks roughly).
    """
    partition_by = list(partition_by or [])
    if n_blocks is None:
        n_blocks = max(2, min(4096, 2 * df.sparkSession.sparkContext.defaultParallelism))
    splits = _block_splits(splits_source if splits_source is not None else df, order_by, n_blocks)
    blk = "_rm_block"
    bucketed = Bucketizer(
        splits=splits, inputCol="_rm_key", outputCol=blk, handleInvalid="keep"
    ).transform(df.withColumn("_rm_key", F.col(order_by).cast("double")))
    in_block = Window.partitionBy(*partition_by, blk).orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_rm_local", F.max(value).over(in_block))
    block_max = bucketed.groupBy(*partition_by, blk).agg(F.max(value).alias("_rm_block_max"))
    earlier = Window.partitionBy(*partition_by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = block_max.select(*partition_by, blk, F.max("_rm_block_max").over(earlier).alias("_rm_prefix"))
    return (
        local.join(F.broadcast(block_prefix) if not partition_by else block_prefix, partition_by + [blk], "inner")
        .withColumn(out_col, F.greatest(F.col("_rm_local"), F.col("_rm_prefix")))
        .drop(blk, "_rm_key", "_rm_local", "_rm_prefix")
    )
