"""Class balancing by weighting or undersampling."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

from loanlens.functions.constants import constant_array
from loanlens.functions.loans import label
from loanlens.operators.curves import class_count_aggs
from loanlens.operators.ordering import with_bucket_index

DRAW_COLUMN = "draw"


class ClassCounts(NamedTuple):
    """The number of labelled rows in each class."""

    n_default: int
    n_good: int

    @classmethod
    def of(cls, labelled: DataFrame) -> "ClassCounts":
        return cls(*labelled.agg(*class_count_aggs()).first())

    @property
    def n_rows(self) -> int:
        return self.n_default + self.n_good

    def weight(self) -> Column:
        """Weight each class by the other class's share, so both have the same total weight."""
        good_share = self.n_good / self.n_rows if self.n_rows else 0.0
        return when(col("label") == 1, good_share).otherwise(1 - good_share)

    def require_both(self) -> None:
        if not (self.n_default and self.n_good):
            raise ValueError(
                f"training needs both classes, but the labelled rows hold {self.n_default} defaults "
                f"and {self.n_good} good loans"
            )


def filter_labelled(loans: DataFrame) -> DataFrame:
    """Return the loans with a known outcome, added as the ``label`` column."""
    return loans.withColumn("label", label()).filter(col("label").isNotNull())


def with_random_draw(parquet_df: DataFrame, seed: int) -> DataFrame:
    """Add ``draw``, a pseudorandom number in [0, 1) hashed from each Parquet row's loan id, file and row index.

    The value is independent of file splits, so it is stable across task retries and cluster sizes. Duplicate rows
    get independent draws. Files are identified by their index in sorted name order, so renaming them is safe as
    long as that order is preserved.
    """
    file_names = sorted({uri.rpartition("/")[2] for uri in parquet_df.inputFiles()})
    df = parquet_df.select(
        "*",
        col("_metadata.file_name").alias("_name"),
        col("_metadata.row_index").alias("_row"),
    )
    df = with_bucket_index(
        df, constant_array(file_names, "string"), len(file_names), col("_name"), "_file"
    )
    row_hash = xxhash64(lit(seed).cast("long"), "loan_id", "_file", "_row")
    return df.withColumn(
        DRAW_COLUMN, shiftrightunsigned(row_hash, 11) / 2.0**53
    ).drop("_name", "_row", "_file")


def undersample(labelled: DataFrame, counts: ClassCounts | None = None) -> DataFrame:
    """Keep all minority-class rows and, on average, as many majority-class rows, taking the lowest ``draw`` values."""
    counts = counts or ClassCounts.of(labelled)
    is_minority = col("label") == int(counts.n_default < counts.n_good)
    return labelled.filter(
        is_minority | (col(DRAW_COLUMN) * max(counts) < min(counts))
    ).drop(DRAW_COLUMN)
