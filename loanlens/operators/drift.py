"""Data drift between new applications and the loan records that the model was trained on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    when,
)

from loanlens.functions.numbers import number, safe_divide
from loanlens.operators.counting import count_values, aggregate_non_null
from loanlens.operators.ordering import with_running_totals
from loanlens.operators.profiling import fill_missing_keys
from loanlens.schema import CATEGORIES, MEASURES

_COUNT_COLUMNS = ("n_records", "n_applications")

# Lower bound on a bin's share, which keeps the PSI finite when the bin is empty in one dataset.
_MIN_SHARE = 1e-4


def _count_values_by_source(
    records_df: DataFrame, applications_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``n_records`` and ``n_applications`` per ``column_name`` and string ``value``, scanning each table once."""
    combined_df = records_df.select(*columns, lit(True).alias("is_record")).unionByName(
        applications_df.select(*columns, lit(False).alias("is_record"))
    )
    return (
        count_values(combined_df, columns, keys=["is_record"])
        .groupBy("column_name", "value")
        .agg(
            F.sum(when(col("is_record"), col("n")).otherwise(0)).alias("n_records"),
            F.sum(when(col("is_record"), 0).otherwise(col("n"))).alias(
                "n_applications"
            ),
        )
    )


def compute_category_drift(
    records_df: DataFrame,
    applications_df: DataFrame,
    columns: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Compute the count and fraction of each category value in the records and in the applications."""
    return _count_values_by_source(records_df, applications_df, columns).withColumns(
        {
            "record_fraction": safe_divide(
                "n_records", records_df.select(count("*")).scalar()
            ),
            "application_fraction": safe_divide(
                "n_applications", applications_df.select(count("*")).scalar()
            ),
            "is_unseen": col("value").isNotNull() & (col("n_records") == 0),
        }
    )


def compute_numeric_drift(
    records_df: DataFrame,
    applications_df: DataFrame,
    columns: Sequence[str] = MEASURES,
    n_bins: int = 10,
) -> DataFrame:
    """Compute each column's count of numeric values in both datasets, and two exact drift metrics.

    ``ks`` is the Kolmogorov-Smirnov statistic, the maximum distance between the two empirical CDFs. ``psi`` is the
    population stability index over ``n_bins`` equal-frequency bins of the records, with equal values in the same bin.
    A value frequent enough to fill a bin gets its own, so a shift away from it is detected in either direction. Both
    metrics are null if either dataset has no numeric values. Lenders commonly investigate a ``psi`` above 0.1 and
    retrain above 0.25.
    """
    sum_aggs = [F.sum(count_col).alias(count_col) for count_col in _COUNT_COLUMNS]
    counts_df = _count_values_by_source(
        records_df, applications_df, columns
    ).withColumn("number", number("value"))
    totals_df = with_running_totals(
        aggregate_non_null(counts_df, ["column_name"], "number", *sum_aggs),
        ["column_name"],
        "number",
        _COUNT_COLUMNS,
    )

    n_below = col("running_n_records") - col("n_records")
    bin_index = least(
        call_function("div", n_below * n_bins, greatest("total_n_records", lit(1))),
        lit(n_bins - 1),
    )
    fills_bin = (col("n_records") * n_bins >= col("total_n_records")).alias(
        "fills_band"
    )
    cdf_diff = safe_divide("running_n_records", "total_n_records") - safe_divide(
        "running_n_applications", "total_n_applications"
    )
    keys = [
        "column_name",
        "total_n_records",
        "total_n_applications",
        bin_index.alias("band"),
        fills_bin,
    ]
    binned_df = totals_df.groupBy(*keys).agg(
        *sum_aggs, F.max(F.abs(cdf_diff)).alias("ks")
    )

    expected, actual = [
        greatest(safe_divide(count_col, f"total_{count_col}"), lit(_MIN_SHARE))
        for count_col in _COUNT_COLUMNS
    ]
    psi = F.sum(
        when(col("ks").isNotNull(), (actual - expected) * log(actual / expected))
    )
    drift_df = binned_df.groupBy("column_name").agg(
        *sum_aggs, F.max("ks").alias("ks"), psi.alias("psi")
    )
    return fill_missing_keys(drift_df, "column_name", columns, zero=_COUNT_COLUMNS)
