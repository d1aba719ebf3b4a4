"""Joins that handle nullable and heavily skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from loanlens import settings
from loanlens.sources.workspace import materialize

# When a table is too large to broadcast, up to _MAX_HOT_KEYS of the most frequent keys are salted. Together they
# share _SALTS_PER_TASK salts for each shuffle partition.
_MAX_HOT_KEYS = 512
_SALTS_PER_TASK = 16
_HOT_KEY_SAMPLE_FRACTION = 0.01

# Number of 64-bit words in each row bitmap.
_WORDS_PER_BITMAP = 256


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Spark chooses the join strategy from runtime size statistics.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        [col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()],
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key (``left``, ``inner``, ``left_semi`` or ``left_anti``).

    ``lookup_df`` is scanned first to measure its size, so it should be materialized. A small table is broadcast to avoid
    shuffling ``df``. Otherwise both sides are shuffled, with hot keys salted to spread them across tasks. Hot keys come
    from ``key_counts`` if given (required for streaming input), or else from a sample of ``df``.

    Salts must be deterministic across task retries. Rows read directly from files (``from_files``) have a stable order
    and are salted individually. Row order can change after a shuffle, so other inputs are salted by input partition.
    """
    if measure_size_bytes(lookup_df) <= settings.BROADCAST_BYTES.read(df.sparkSession):
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    hot_keys_df = _find_hot_keys(
        sample_key_counts(df, keys) if key_counts is None else key_counts, keys
    )
    salt_source = monotonically_increasing_id() if from_files else spark_partition_id()
    return _salted_join(df, lookup_df, keys, how, hot_keys_df, salt_source)


def anti_join_parquet(
    scan_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a ``left_anti`` :func:`lookup_join` optimized for wide rows read directly from Parquet files.

    If the lookup table is too large to broadcast, only the join keys, file paths and row indexes are shuffled. Matches
    are joined back as bitmaps with one bit per row, which can be broadcast for up to a few hundred million rows.
    """
    if measure_size_bytes(lookup_df) <= settings.BROADCAST_BYTES.read(
        scan_df.sparkSession
    ):
        return null_safe_join(scan_df, broadcast(lookup_df), keys, "left_anti")
    indexed_df = scan_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    matched_df = lookup_join(
        indexed_df.select(*keys, "_file", "_row"),
        lookup_df,
        keys,
        "left_semi",
        from_files=True,
    )

    bitmap_index = expr(f"_row div {64 * _WORDS_PER_BITMAP}").alias("_stretch")
    word_index = expr(f"int(_row div 64 % {_WORDS_PER_BITMAP})").alias("_word")
    bit_mask = expr("shiftleft(1L, int(_row % 64))")
    words_df = matched_df.groupBy("_file", bitmap_index, word_index).agg(
        bit_or(bit_mask).alias("_bits")
    )
    sparse_bitmaps_df = words_df.groupBy("_file", "_stretch").agg(
        collect_list(struct("_word", "_bits")).alias("_words")
    )
    sparse_bitmaps_df = sparse_bitmaps_df.withColumn(
        "_words", map_from_entries("_words")
    )
    dense_bitmap = expr(
        f"transform(sequence(0, {_WORDS_PER_BITMAP - 1}), at -> coalesce(try_element_at(_words, at), 0L))"
    )
    bitmaps_df = materialize(
        sparse_bitmaps_df.select("_file", "_stretch", dense_bitmap.alias("_bitmap")),
        "matched-rows",
    )

    joined_df = lookup_join(
        indexed_df.select("*", bitmap_index),
        bitmaps_df,
        ["_file", "_stretch"],
        from_files=True,
    )
    is_unmatched = (
        coalesce(get("_bitmap", word_index).bitwiseAND(bit_mask), lit(0)) == 0
    )
    return joined_df.filter(is_unmatched).drop("_file", "_row", "_stretch", "_bitmap")


def sample_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per key in a sample of ``df``, which is enough to identify hot keys."""
    return (
        df.select(*keys)
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("n"))
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size in bytes of a DataFrame of scalars, strings and numeric arrays."""
    return (
        df.agg(F.sum(reduce(add, map(_field_bytes, df.schema.fields)))).first()[0] or 0
    )


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return coalesce(octet_length(field.name), lit(0)) + 16
    if isinstance(field.dataType, ArrayType):
        return coalesce(array_size(field.name), lit(0)) * 8 + 16
    return lit(16)


def _find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys, each with a number of ``_salts`` proportional to its row count.

    The counts affect only partitioning, not the join result. The output is materialized so that both sides of the join
    see the same hot keys and salt counts.
    """
    total_salts = _SALTS_PER_TASK * int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    top_keys_df = key_counts.orderBy(desc("n")).limit(_MAX_HOT_KEYS)
    share = col("n") / F.sum("n").over(Window.partitionBy())
    return materialize(
        top_keys_df.select(*keys, ceil(share * total_salts).alias("_salts")), "hot-keys"
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys_df: DataFrame,
    salt_source: Column,
) -> DataFrame:
    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(side_df, broadcast(hot_keys_df), keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    n_salts = coalesce("_salts", lit(1))
    salted_df = with_salt(df, salt_source % n_salts)
    salted_lookup_df = with_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return null_safe_join(salted_df, salted_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )
