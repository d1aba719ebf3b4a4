"""A points-based scorecard. Each feature is binned, each bin has points, and a loan's total is its log odds.

Missing values are not imputed and categories are not rank-encoded. Categorical features get one bin per value, numeric
features are split just above each exact decile, and missing values get a separate bin. The regression is fitted on
each bin's weight of evidence (``woe``).
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    log,
)

from loanlens.functions.loans import tenure
from loanlens.functions.numbers import number
from loanlens.model.features import count_feature_values
from loanlens.model.logistic import (
    ClassMoments,
    Penalty,
    assemble_features,
    fit_logistic,
    repartition_if_needed,
    sigmoid,
)
from loanlens.operators.joins import lookup_join, sample_key_counts
from loanlens.operators.ordering import with_running_totals
from loanlens.operators.sampling import ClassCounts
from loanlens.schema import CATEGORIES, FEATURES, NUMERIC_FEATURES, TENURE
from loanlens.sources.workspace import materialize, create_small_df

INTERCEPT = "intercept"

_DECILES = 10
_COUNT_COLUMNS = ("n_default", "n_good")


def fit_scorecard(labelled_df: DataFrame, penalty: Penalty = Penalty()) -> DataFrame:
    """Return one row per ``feature`` and bin with its training counts, ``woe`` and ``points``, plus an intercept row.

    A bin is defined by a ``category`` or by an inclusive ``upper`` bound; both are null for the missing-value bin. The
    bin above the ninth decile has ``is_open`` set and also matches values above its bound.
    """
    bins_df = materialize(_compute_woe_bins(labelled_df), "bands")
    woe_df = repartition_if_needed(
        _lookup_bin_values(labelled_df, bins_df, "woe", ["label"]), labelled_df
    )
    vectors_df = assemble_features(woe_df).persist()
    try:
        model = fit_logistic(vectors_df, ClassMoments.of(vectors_df), penalty)
    finally:
        vectors_df.unpersist()
    spark = labelled_df.sparkSession
    coefficients_df = create_small_df(
        spark, zip(FEATURES, model.coefficients), "feature string, coefficient double"
    )
    scorecard_df = bins_df.join(broadcast(coefficients_df), "feature").withColumn(
        "points", col("coefficient") * col("woe")
    )
    intercept_df = create_small_df(
        spark, [(INTERCEPT, model.intercept)], "feature string, points double"
    )
    return scorecard_df.drop("coefficient").unionByName(
        intercept_df, allowMissingColumns=True
    )


def apply_scorecard(
    loans_df: DataFrame, scorecard_df: DataFrame, keep: list[str]
) -> DataFrame:
    """Score loans, returning the ``keep`` columns, ``points`` and ``probability``. Unmatched values get 0 points."""
    intercept = scorecard_df.filter(col("feature") == INTERCEPT).first().points
    points = expr(" + ".join(FEATURES)) + intercept
    scored_df = _lookup_bin_values(loans_df, scorecard_df, "points", keep).select(
        *keep, points.alias("points")
    )
    return scored_df.withColumn("probability", sigmoid(col("points")))


def _compute_woe_bins(labelled_df: DataFrame) -> DataFrame:
    class_aggs = [F.sum(col("n") * col("label")), F.sum(col("n") * (1 - col("label")))]
    value_counts = count_feature_values(labelled_df, keys=["label"]).groupBy(
        "feature", "number", "value"
    )
    value_counts = materialize(
        value_counts.agg(*class_aggs, F.sum("n")).toDF(
            "feature", "number", "value", *_COUNT_COLUMNS, "n"
        ),
        "values",
    )
    sum_aggs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    totals = ClassCounts(
        *[
            n or 0
            for n in value_counts.filter(col("feature") == TENURE)
            .agg(*sum_aggs)
            .first()
        ]
    )
    totals.require_both()

    cumulative_df = with_running_totals(
        value_counts.filter(col("number").isNotNull()), ["feature"], "number", ["n"]
    )
    decile = call_function(
        "div", (col("running_n") - col("n")) * _DECILES, col("total_n")
    ).alias("decile")
    numeric_bins_df = cumulative_df.groupBy("feature", decile).agg(
        F.max("number").alias("upper"), *sum_aggs
    )
    numeric_bins_df = numeric_bins_df.withColumn(
        "is_open", col("decile") == _DECILES - 1
    )
    discrete_bins_df = value_counts.filter(col("number").isNull()).withColumnRenamed(
        "value", "category"
    )
    woe = log((col("n_default") + 0.5) / totals.n_default) - log(
        (col("n_good") + 0.5) / totals.n_good
    )
    bins_df = numeric_bins_df.unionByName(discrete_bins_df, allowMissingColumns=True)
    return bins_df.select(
        "feature", "category", "upper", "is_open", *_COUNT_COLUMNS, woe.alias("woe")
    )


def _lookup_bin_values(
    loans_df: DataFrame, bins_df: DataFrame, value_col: str, keep: list[str]
) -> DataFrame:
    """Return the ``keep`` columns and each feature replaced by the ``value_col`` of its matching bin."""
    # Numeric features have at most 11 bins each, so collect them. Categories can be high-cardinality, so join them.
    numeric_bins = (
        bins_df.filter(col("feature").isin(*NUMERIC_FEATURES))
        .orderBy("upper")
        .collect()
    )
    numeric_cols = [
        (tenure() if name == TENURE else number(name)).alias(name)
        for name in NUMERIC_FEATURES
    ]
    df = loans_df.select(*keep, *CATEGORIES, *numeric_cols)
    for name in CATEGORIES:
        lookup_df = bins_df.filter(col("feature") == name).select(
            col("category").alias(name), value_col
        )
        df = lookup_join(
            df, lookup_df, [name], key_counts=sample_key_counts(loans_df, [name])
        )
        df = df.withColumn(name, coalesce(value_col, lit(0.0))).drop(value_col)

    def build_case_expr(name: str) -> str:
        def build_condition(row: Row) -> str:
            if row.upper is None:
                return f"{name} IS NULL"
            return f"{name} IS NOT NULL" if row.is_open else f"{name} <= {row.upper!r}D"

        when_clauses = [
            f"WHEN {build_condition(row)} THEN {row[value_col]!r}D"
            for row in numeric_bins
            if row.feature == name
        ]
        return f"CASE {' '.join(when_clauses)} ELSE 0D END AS {name}"

    return df.selectExpr(
        *keep,
        *[name if name in CATEGORIES else build_case_expr(name) for name in FEATURES],
    )
