"""Exact running totals and ranks without sorting a whole group in one task.

A plain window function sends each group to a single task. These operators range-partition the rows into blocks of
bounded size, apply the window within each block, and add the totals of the preceding blocks as an offset.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    first,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from loanlens import settings
from loanlens.sources.workspace import materialize

BLOCK_COLUMN = "_block"

_MAX_BLOCKS = 32_768
_SAMPLES_PER_BLOCK = 20


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_columns: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``running_<column>`` and ``total_<column>`` for each value column, within each group of ``keys``.

    ``df`` must have one row per group and value of the numeric column ``order_by``. The result also includes
    :data:`BLOCK_COLUMN`; a later window partitioned by ``keys`` and that column is also bounded in size and needs
    no extra shuffle.
    """
    df = materialize(df, "ordered")
    sort_key = -col(order_by) if descending else col(order_by)
    blocks, n_blocks = split_into_range_blocks(df, sort_key)
    return _cumulative_sum_by_block(
        blocks, keys, [sort_key], value_columns, is_split=n_blocks > 1
    )


def split_into_range_blocks(df: DataFrame, sort_key: Column) -> tuple[DataFrame, int]:
    """Add a :data:`BLOCK_COLUMN` that increases with the numeric ``sort_key`` to a materialized DataFrame.

    Returns the DataFrame and the number of blocks.
    """
    boundaries = _sample_block_boundaries(df, sort_key)
    return _assign_blocks(df, sort_key, boundaries), boundaries.size + 1


def with_row_number(
    df: DataFrame, keys: Sequence[str], sort_order: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a zero-based row number within each group, given a total order over columns of any type."""
    df = materialize(df, "numbered")
    n_blocks = _block_count(df, df.count())
    if n_blocks > 1:
        # Range boundaries are sampled, so materialize the blocks before reading them twice.
        partitioned = df.repartitionByRange(n_blocks, *keys, *sort_order)
        blocks = materialize(
            partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()), "blocks"
        )
    else:
        blocks = df.withColumn(BLOCK_COLUMN, lit(0))
    totals = _cumulative_sum_by_block(
        blocks.withColumn("_row", lit(1)),
        keys,
        sort_order,
        ["_row"],
        is_split=n_blocks > 1,
    )
    return totals.select(*df.columns, (col("running__row") - 1).alias(output_column))


def with_descending_rank(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows with a greater numeric ``column``. Output is sorted by rank.

    Each boundary value gets its own block. Any value frequent enough to cause skew is sampled as a boundary, and
    since its rows share one rank they can be split into chunks of any size.
    """
    df = materialize(df, "ranked")
    sort_key = -col(column)
    boundaries = _sample_block_boundaries(df, sort_key)
    if not boundaries.size:
        return df.withColumn(
            output_column, F.rank().over(Window.orderBy(sort_key)).cast("long")
        )

    edges = np.column_stack([boundaries, np.nextafter(boundaries, np.inf)]).ravel()
    blocks = _assign_blocks(df, sort_key, np.unique(edges))
    preceding_window = Window.orderBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per block, so at most 2 * _MAX_BLOCKS rows.
    block_stats = blocks.groupBy(BLOCK_COLUMN).agg(
        count("*").alias("_n"), (F.min(column) == F.max(column)).alias("_tied")
    )
    offsets = block_stats.select(
        BLOCK_COLUMN,
        "_tied",
        coalesce(F.sum("_n").over(preceding_window), lit(0)).alias("_before"),
    )
    # Materialized rows have a deterministic order, so a retried task assigns the same chunks.
    chunk_id = floor(
        monotonically_increasing_id() / settings.ROWS_PER_BLOCK.read(df.sparkSession)
    )
    chunked = blocks.join(broadcast(offsets), BLOCK_COLUMN).withColumn(
        "_piece", when(col("_tied"), chunk_id).otherwise(0)
    )
    rank = col("_before") + F.rank().over(
        Window.partitionBy(BLOCK_COLUMN, "_piece").orderBy(sort_key)
    )
    return chunked.repartitionByRange(BLOCK_COLUMN, "_piece").select(
        *df.columns, rank.alias(output_column)
    )


def with_bucket_index(
    df: DataFrame,
    sorted_array: Column,
    max_length: int,
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the zero-based index of the last element <= ``value`` in the ascending ``sorted_array``, or 0 if none.

    Uses a binary search with one projection per step, so it stays within codegen and never copies the array.
    """
    df = df.withColumn(output_column, lit(0))
    for bit in reversed(range(max(max_length - 1, 0).bit_length())):
        candidate = col(output_column) + (1 << bit)
        df = df.withColumn(
            output_column,
            when(get(sorted_array, candidate) <= value, candidate).otherwise(
                col(output_column)
            ),
        )
    return df


def _block_count(df: DataFrame, n_rows: int) -> int:
    return min(
        math.ceil(n_rows / settings.ROWS_PER_BLOCK.read(df.sparkSession)), _MAX_BLOCKS
    )


def _sample_block_boundaries(df: DataFrame, sort_key: Column) -> np.ndarray:
    """Estimate boundaries that split a materialized DataFrame into even blocks, using a sample of bounded size."""
    n_rows = df.count()
    n_blocks = _block_count(df, n_rows)
    if n_blocks <= 1:
        return np.empty(0)
    fraction = min(1.0, n_blocks * _SAMPLES_PER_BLOCK / n_rows)
    sample = (
        df.select(sort_key.cast("double"))
        .sample(fraction, seed=0)
        .toArrow()
        .column(0)
        .to_numpy()
    )
    boundaries = np.sort(sample)[_SAMPLES_PER_BLOCK // 2 :: _SAMPLES_PER_BLOCK]
    max_boundary = np.nextafter(np.finfo(float).max, 0)
    return np.unique(np.clip(boundaries, -max_boundary, max_boundary) + 0.0)


def _assign_blocks(
    df: DataFrame, sort_key: Column, boundaries: np.ndarray
) -> DataFrame:
    if not boundaries.size:
        return df.withColumn(BLOCK_COLUMN, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries.tolist(), math.inf],
        inputCol="_position",
        outputCol=BLOCK_COLUMN,
    )
    blocks = bucketizer.transform(
        df.withColumn("_position", sort_key.cast("double") + 0.0)
    )
    return blocks.select(*df.columns, col(BLOCK_COLUMN).cast("int").alias(BLOCK_COLUMN))


def _cumulative_sum_by_block(
    blocks: DataFrame,
    keys: Sequence[str],
    sort_order: Sequence[Column],
    value_columns: Sequence[str],
    is_split: bool,
) -> DataFrame:
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN)
    if not is_split:
        running_window = block_window.orderBy(*sort_order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total_window = block_window.orderBy(*sort_order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return blocks.select(
            "*",
            *[
                F.sum(column).over(running_window).alias(f"running_{column}")
                for column in value_columns
            ],
            *[
                F.sum(column).over(total_window).alias(f"total_{column}")
                for column in value_columns
            ],
        )

    # Prepend an offset row to each block with the sum of the preceding blocks, to avoid joining the offsets back.
    group_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals = blocks.groupBy(*keys, BLOCK_COLUMN).agg(
        *[F.sum(column).alias(column) for column in value_columns]
    )
    offset_rows = block_totals.select(
        *keys,
        BLOCK_COLUMN,
        lit(True).alias("_opening"),
        *[
            F.sum(column).over(preceding_window).alias(column)
            for column in value_columns
        ],
        *[
            F.sum(column).over(total_window).alias(f"_total_{column}")
            for column in value_columns
        ],
    )
    running_window = block_window.orderBy(desc("_opening"), *sort_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = blocks.unionByName(offset_rows, allowMissingColumns=True).select(
        *blocks.columns,
        "_opening",
        *[
            F.sum(column).over(running_window).alias(f"running_{column}")
            for column in value_columns
        ],
        *[
            first(f"_total_{column}").over(running_window).alias(f"total_{column}")
            for column in value_columns
        ],
    )
    return totals.filter(col("_opening").isNull()).drop("_opening")
