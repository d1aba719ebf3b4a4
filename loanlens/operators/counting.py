"""Counts, shares and histograms. Values are grouped by exact equality, and nulls form their own group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, row_number

from loanlens.functions.constants import constant_array
from loanlens.functions.numbers import bin_start
from loanlens.functions.text import quote_identifier, tokenize
from loanlens.operators.joins import null_safe_join

BIN_WIDTH = 1000


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by ``keys`` and return the row count as ``n``."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def aggregate_non_null(
    df: DataFrame, keys: Sequence[str], parsed_col: str, *aggs: Column
) -> DataFrame:
    """Aggregate by ``keys`` and ``parsed_col``, dropping the groups where ``parsed_col`` is null.

    Null groups are detected by their count. Spark would push a filter on the column itself down to the scan and
    parse every row there.
    """
    aggregated_df = df.groupBy(*keys, parsed_col).agg(
        count(parsed_col).alias("_present"), *aggs
    )
    return aggregated_df.filter(col("_present") > 0).drop("_present")


def with_share(
    counts_df: DataFrame, within: Sequence[str] = (), name: str = "fraction"
) -> DataFrame:
    """Add each row's ``n`` as a fraction of the overall total, or of its group's total if ``within`` is given.

    The total is computed with a separate aggregation instead of a window, so no single task has to hold all the counts.
    """
    if not within:
        return counts_df.withColumn(
            name, col("n") / counts_df.select(F.sum("n")).scalar()
        )
    totals_df = counts_df.groupBy(*within).agg(F.sum("n").alias("_total"))
    return (
        null_safe_join(counts_df, totals_df, within)
        .withColumn(name, col("n") / col("_total"))
        .drop("_total")
    )


def explode_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Tokenize ``text_col`` and return one row per ``token``."""
    return df.select(explode(tokenize(text_col)).alias("token"))


def count_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Return each distinct ``token`` in ``text_col`` with its frequency ``n``."""
    return count_by(explode_tokens(df, text_col), "token")


def with_bin_end(
    counts_df: DataFrame, width: int = BIN_WIDTH, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the upper bound ``hi`` to counts keyed by the bin start ``lo``, returning ``keys``, ``lo``, ``hi`` and ``n``."""
    return counts_df.select(*keys, "lo", (col("lo") + width).alias("hi"), "n")


def histogram(
    df: DataFrame, amount: Column, width: int = BIN_WIDTH, keys: Sequence[str] = ()
) -> DataFrame:
    """Count amounts in the half-open bins ``[lo, hi)``. Null amounts and empty bins are omitted."""
    binned_df = df.select(*keys, amount.alias("_amount")).withColumn(
        "lo", bin_start(col("_amount"), width)
    )
    return with_bin_end(
        aggregate_non_null(binned_df, keys, "lo", count("*").alias("n")), width, keys
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and string ``value`` rows, so that one scan covers all columns."""
    quoted_names = [quote_identifier(name) for name in columns]
    strings_df = df.selectExpr(
        *keep, *[f"CAST({name} AS STRING) AS {name}" for name in quoted_names]
    )
    return strings_df.unpivot(list(keep), None, "column_name", "value")


def count_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` per ``keys``, ``column_name`` and string ``value``."""
    # Group by column position to avoid hashing and comparing a column name for every value.
    cast_exprs = ", ".join(
        f"CAST({quote_identifier(name)} AS STRING)" for name in columns
    )
    counts_df = count_by(
        df.selectExpr(*keys, f"posexplode(array({cast_exprs})) AS (_at, value)"),
        *keys,
        "_at",
        "value",
    )
    return counts_df.select(
        *keys,
        constant_array(columns, "string")[col("_at")].alias("column_name"),
        "value",
        "n",
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct ``column_name`` and ``value`` pairs."""
    return unpivot_columns(df, columns).distinct()


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``position``.

    Spark keeps only ``k`` rows per group in each task before the shuffle, so large groups are never shuffled in full.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)
