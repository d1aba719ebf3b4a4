"""Data quality checks and profiling for numeric columns stored as strings.

Loan columns have low cardinality, so summaries group rows by their raw string first and parse only the distinct
values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from loanlens.functions.loans import label, tenure
from loanlens.functions.numbers import (
    number,
    precise_sum,
    safe_divide,
    raise_invalid_number,
    strict_number,
    missing_reason,
)
from loanlens.operators.counting import (
    count_values,
    aggregate_non_null,
    unpivot_columns,
)
from loanlens.operators.curves import Curve
from loanlens.operators.sampling import filter_labelled
from loanlens.schema import CATEGORIES, ID_COLUMNS, MEASURES, TENURE
from loanlens.sources.workspace import create_small_df


def cast_loan_columns(
    loans: DataFrame, measure_type: str = "double", strict: bool = False
) -> DataFrame:
    """Select the ids and measures cast to numbers, the categories, ``tenure`` and ``label``. Nulls are not imputed.

    Set ``measure_type`` to ``float`` to halve the size. With ``strict``, a missing measure fails the job.
    """
    parse_number = strict_number if strict else number
    return loans.select(
        *[col(name).try_cast("long").alias(name) for name in ID_COLUMNS],
        *[parse_number(name).cast(measure_type).alias(name) for name in MEASURES],
        *CATEGORIES,
        tenure().alias(TENURE),
        label().alias("label"),
    )


def find_invalid_numbers(
    loans: DataFrame, columns: Sequence[str] = MEASURES, strict: bool = False
) -> DataFrame:
    """Return one row per non-numeric value, with the reason. With ``strict``, the first one fails the job."""
    is_invalid = number("value").isNull()
    if strict:
        is_invalid = when(
            is_invalid, raise_invalid_number(col("column_name"), col("value"))
        ).otherwise(False)
    invalid_values = unpivot_columns(loans, columns, keep=["loan_id"]).filter(
        is_invalid
    )
    return invalid_values.select(
        "loan_id",
        "column_name",
        col("value").alias("raw_value"),
        missing_reason(col("value")).alias("reason"),
    )


def profile_columns(loans: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Return each column's null, invalid and numeric counts, exact distinct count, min, max and mean."""
    raw_counts = count_values(loans, columns)
    grouped = raw_counts.groupBy(
        "column_name",
        col("value").isNull().alias("is_null"),
        number("value").alias("number"),
    )
    parsed_counts = grouped.agg(F.sum("n").alias("n"))

    def count_where(condition):
        return F.sum(when(condition, col("n")).otherwise(0))

    is_number = col("number").isNotNull()
    profile = parsed_counts.groupBy("column_name").agg(
        count_where(col("is_null")).alias("n_null"),
        count_where(~col("is_null") & ~is_number).alias("n_invalid"),
        count_where(is_number).alias("n_numbers"),
        count("number").alias("n_distinct"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        safe_divide(
            precise_sum(col("number") * col("n")), count_where(is_number)
        ).alias("mean_value"),
    )
    return fill_missing_keys(
        profile,
        "column_name",
        columns,
        zero=["n_null", "n_invalid", "n_numbers", "n_distinct"],
    )


def column_auc(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the univariate AUC of each column over the labelled rows where it is numeric."""
    value_counts = count_values(
        filter_labelled(loans), columns, keys=["label"]
    ).withColumn("score", number("value"))
    n_default = F.sum(col("n") * col("label")).alias("n_default")
    n_good = F.sum(col("n") * (1 - col("label"))).alias("n_good")
    auc = Curve(
        aggregate_non_null(value_counts, ["column_name"], "score", n_default, n_good),
        ["column_name"],
    ).auc()
    return fill_missing_keys(auc, "column_name", columns, zero=["n_default", "n_good"])


def fill_missing_keys(
    summary: DataFrame, key: str, expected_keys: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Add a row for each expected key missing from ``summary``, with 0 in the ``zero`` columns and null elsewhere.

    ``summary`` must have at most one row per key.
    """
    keys_df = create_small_df(
        summary.sparkSession, [(value,) for value in expected_keys], f"{key} string"
    )
    return keys_df.join(broadcast(summary), key, "left").fillna(0, subset=list(zero))
