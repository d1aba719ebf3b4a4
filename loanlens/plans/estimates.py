"""Approximate queries with stated error bounds, for when an exact result does not justify a full-table shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from loanlens.functions.numbers import number
from loanlens.operators import sketches
from loanlens.operators.counting import explode_tokens
from loanlens.operators.curves import filter_valid_scores
from loanlens.operators.profiling import fill_missing_keys
from loanlens.schema import AMOUNT, MEASURES
from loanlens.sources.readers import backtest_scores, loan_records, spread

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loan amount percentiles per industry, with a rank error of about 0.02%."""
    quantiles = sketches.estimate_quantiles(
        loan_records(spark, data_dir), number(AMOUNT), ["industry"], PERCENTILES
    )
    return quantiles.withColumnRenamed("value", "amount")


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans and estimate distinct borrowers (about 1% error), per industry and overall."""
    return sketches.estimate_distinct_counts(
        loan_records(spark, data_dir), "user_id", "industry"
    ).select(
        when(col("is_total"), "all").otherwise("industry").alias("scope"),
        "industry",
        col("n").alias("n_loans"),
        col("n_distinct").alias("n_borrowers"),
    )


def approx_frequent_title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tokens that account for at least 0.1% of all title tokens, without counting the rare ones."""
    return sketches.find_heavy_hitters(
        explode_tokens(loan_records(spark, data_dir), "title"), "token"
    )


def approx_feature_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mode of each measure column.

    The returned value's count trails the true mode's by at most 0.05% of the column's valid numeric values.
    """
    modes = sketches.estimate_modes(spread(loan_records(spark, data_dir)), MEASURES)
    all_modes = fill_missing_keys(
        modes, "column_name", MEASURES, zero=["n_numbers", "n_estimate"]
    )
    return all_modes.withColumnRenamed("column_name", "feature")


def binned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to about 1,000 exact points for plotting."""
    return sketches.downsample_roc(
        filter_valid_scores(backtest_scores(spark, data_dir)), ["model_name"]
    )


def approx_auc_and_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC and a near-optimal threshold in a single scan, to within about 0.001."""
    return sketches.estimate_auc_and_threshold(
        filter_valid_scores(backtest_scores(spark, data_dir)), ["model_name"]
    )
