"""Gapless row numbering by a unique integer id, without a global sort.

The id range is split into fixed-width blocks. Ids are unique, so a block never has more rows than
its width, regardless of their distribution. A row's number is its position in its block plus the
row count of all preceding blocks, and that prefix sum is computed recursively in the same way.
Nothing is sampled or depends on partitioning, so the numbers are deterministic across task retries.

If the ids form a compact `IdSet`, its pages serve as the blocks and are broadcast, so the rows are
neither shuffled nor sorted.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.bounds import Bounds
from starmill.operators.id_sets import IdSet, add_id_ranks

# The block width is about 1/64 of the row count, clamped to between 2**14 and 2**22 ids.
MIN_BLOCK_BITS = 14
MAX_BLOCK_BITS = 22
BLOCKS_PER_BATCH_BITS = 6


def number_by_id(
    df: DataFrame,
    id_col: str,
    output_col: str,
    after: int = 0,
    bounds: Bounds | None = None,
    held: ExitStack | None = None,
) -> DataFrame:
    """Add `output_col` with consecutive numbers starting at `after + 1`, ordered by ascending `id_col`.

    The ids must be unique and non-null. Pass their `bounds` if already known to save a scan, and
    `held` (see `id_sets`) to save another.
    """
    ranked_df = _add_preceding_row_count(
        df, id_col, bounds or Bounds.of(df, id_col), held
    )
    return ranked_df.select(
        (F.col("_before") + (after + 1)).alias(output_col), *df.columns
    )


def _add_preceding_row_count(
    df: DataFrame, id_col: str, bounds: Bounds, held: ExitStack | None
) -> DataFrame:
    """Add `_before`, the number of rows with a smaller id."""
    # For a single block or an id-only DataFrame, sorting is cheaper than another scan.
    if bounds.count > 1 << MIN_BLOCK_BITS and len(df.columns) > 1:
        id_set = IdSet.of(df, id_col, held)
        if id_set.is_unique and id_set.is_compact:
            pages = _add_preceding_weight(
                id_set.pages.withColumnRenamed("_ids", "_weight"),
                "_page",
                id_set.page_numbers,
            )
            return add_id_ranks(df, id_col, pages)
    return _add_preceding_weight(df.withColumn("_weight", F.lit(1)), id_col, bounds)


def _add_preceding_weight(df: DataFrame, order_col: str, bounds: Bounds) -> DataFrame:
    """Add `_before`, the exclusive prefix sum of `_weight` ordered by `order_col`."""
    block_bits = _choose_block_bits(bounds.count)
    first_block = (bounds.low or 0) >> block_bits
    last_block = (bounds.high or 0) >> block_bits
    indexed_df = df.withColumn(
        "_block",
        F.shiftright(F.col(order_col).cast("bigint"), block_bits) - first_block,
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_in_block = F.sum("_weight").over(running_window) - F.col("_weight")
    if first_block == last_block:
        return indexed_df.withColumn("_before", offset_in_block)

    span = last_block - first_block
    block_totals = indexed_df.groupBy(F.col("_block").alias("_position")).agg(
        F.sum("_weight").alias("_weight")
    )
    offsets = _add_preceding_weight(
        block_totals, "_position", Bounds(min(bounds.count, span + 1), 0, span)
    ).select(F.col("_position").alias("_block"), F.col("_before").alias("_offset"))
    return (
        indexed_df.withColumn("_before", offset_in_block)
        .join(offsets, "_block")
        .withColumn("_before", F.col("_offset") + F.col("_before"))
    )


def _choose_block_bits(row_count: int) -> int:
    if row_count <= 1 << MIN_BLOCK_BITS:
        # The row count is within the minimum block size, so a block may span any range of ids.
        return 63
    return min(
        max(row_count.bit_length() - 1 - BLOCKS_PER_BATCH_BITS, MIN_BLOCK_BITS),
        MAX_BLOCK_BITS,
    )
