"""Test that approximate queries match exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, rand, when

from loanlens.operators import sketches
from loanlens.plans import estimates, portfolio_sql
from loanlens.schema import MEASURES
from tests import brute_force
from tests.brute_force import parse_number, read_rows
from tests.support import run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def scores_by_model(data_dir):
    """Return the valid scores and outcomes for each model that has both classes."""
    pairs_by_model = defaultdict(list)
    for row in read_rows(data_dir, "backtest_scores"):
        if (
            row["score"] is not None
            and 0 <= row["score"] <= 1
            and row["is_default"] in (0, 1)
        ):
            pairs_by_model[row["model_name"]].append((row["score"], row["is_default"]))
    return {
        model: np.array(pairs).T
        for model, pairs in pairs_by_model.items()
        if len({outcome for _, outcome in pairs}) == 2
    }


def test_amount_quantiles(spark, data_dir):
    amounts = defaultdict(list)
    for row in read_rows(data_dir):
        if (amount := parse_number(row["total_loan"])) is not None:
            amounts[row["industry"]].append(amount)
    actual = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in actual} == {
        (industry, percentile)
        for industry in amounts
        for percentile in estimates.PERCENTILES
    }
    for row in actual:
        sorted_amounts = np.sort(amounts[row.industry])
        min_rank = np.searchsorted(sorted_amounts, row.amount, "left") + 1
        max_rank = np.searchsorted(sorted_amounts, row.amount, "right")
        tolerance = 0.001 * len(sorted_amounts) + 1
        target_rank = len(sorted_amounts) * row.percentile / 100
        assert (
            row.n == len(sorted_amounts)
            and min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    values_df = spark.range(1_000_000, numPartitions=40).select(
        (col("id") % 2).alias("half"), "id"
    )
    for row in sketches.estimate_quantiles(
        values_df, col("id").cast("double"), ["half"], estimates.PERCENTILES
    ).collect():
        assert row.n == 500_000 and row.value % 2 == row.half
        assert row.value == pytest.approx(row.percentile * 10_000, abs=500)


def test_distinct_borrowers(spark, data_dir):
    user_ids = defaultdict(list, {("all", None): []})
    for row in read_rows(data_dir):
        user_ids["all", None].append(row["user_id"])
        user_ids["industry", row["industry"]].append(row["user_id"])
    actual = estimates.approx_distinct_borrowers(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(list(user_ids))
    for row in actual:
        exact_count = len(set(user_ids[row[:2]]) - {None})
        assert row.n_loans == len(
            user_ids[row[:2]]
        ) and row.n_borrowers == pytest.approx(exact_count, rel=0.03)


def assert_heavy_hitters(actual, counts):
    total = sum(counts.values())
    assert {item for item, n in counts.items() if n >= 0.001 * total} <= set(actual)
    assert all(
        counts[item] >= 0.0005 * total and abs(n - counts[item]) <= 0.0005 * total
        for item, n in actual.items()
    )


def test_frequent_title_tokens(spark, data_dir):
    counts = {
        row["token"]: row["n"]
        for row in run_sql(portfolio_sql.TITLE_TOKEN_COUNTS, data_dir).to_pylist()
    }
    assert_heavy_hitters(
        dict(estimates.approx_frequent_title_tokens(spark, data_dir).collect()), counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value = (
        when(col("id") % 3 == 0, floor(1 / (rand(1) + 1e-9)))
        .otherwise(-col("id"))
        .cast("string")
    )
    items_df = spark.range(300_000, numPartitions=70).select(value.alias("item"))
    counts = Counter(items_df.toArrow().column(0).to_pylist())
    assert_heavy_hitters(
        dict(sketches.find_heavy_hitters(items_df, "item").collect()), counts
    )


def test_feature_modes(spark, data_dir):
    rows = read_rows(data_dir)
    actual = estimates.approx_feature_modes(spark, data_dir).collect()
    assert sorted(row.feature for row in actual) == sorted(MEASURES)
    for row in actual:
        counts = Counter(
            value
            for loan in rows
            if (value := parse_number(loan[row.feature])) is not None
        )
        assert row.n_numbers == sum(counts.values())
        if not counts:
            assert (row.mode_value, row.n_estimate) == (None, 0)
            continue
        tolerance = 0.001 * row.n_numbers
        assert (
            row.mode_value in counts
            and counts[row.mode_value] >= max(counts.values()) - tolerance
        )
        assert abs(row.n_estimate - counts[row.mode_value]) <= tolerance


def test_estimates_mode_when_all_values_are_distinct(spark):
    (row,) = sketches.estimate_modes(
        spark.range(100_000).select(col("id").alias("x")), ["x"]
    ).collect()
    assert (
        row.n_numbers == 100_000
        and 0 <= row.mode_value < 100_000
        and abs(row.n_estimate - 1) <= 100
    )


def assert_downsampled_roc(points, scores, outcomes):
    points = sorted(points, key=lambda row: row.point)
    assert [row.point for row in points] == list(range(len(points))) and 2 <= len(
        points
    ) <= 1025
    assert (
        points[0].threshold,
        points[0].tpr,
        points[0].fpr,
        points[-1].tpr,
        points[-1].fpr,
    ) == (None, 0, 0, 1, 1)
    thresholds = np.array([row.threshold for row in points[1:]])
    tpr, fpr = np.array([(row.tpr, row.fpr) for row in points]).T
    assert (np.diff(thresholds) < 0).all()
    assert np.allclose(
        [tpr[1:], fpr[1:]],
        brute_force.compute_roc_rates(scores, outcomes, thresholds),
        rtol=0,
        atol=1e-12,
    )
    assert np.trapezoid(tpr, fpr) == pytest.approx(
        brute_force.auc(scores, outcomes), abs=0.0012
    )


def assert_estimated_metrics(row, scores, outcomes):
    f1_at_threshold = brute_force.f1(scores, outcomes, row.threshold)
    assert row.n == len(scores)
    assert row.auc == pytest.approx(brute_force.auc(scores, outcomes), abs=0.001)
    assert f1_at_threshold >= brute_force.best_f1(
        scores, outcomes
    ) - 0.001 and row.f1 == pytest.approx(f1_at_threshold, abs=0.001)


def test_binned_roc_curve(spark, data_dir):
    model_scores = scores_by_model(data_dir)
    actual = estimates.binned_roc_curve(spark, data_dir).collect()
    assert {row.model_name for row in actual} == set(model_scores)
    for model, (scores, outcomes) in model_scores.items():
        assert_downsampled_roc(
            [row for row in actual if row.model_name == model], scores, outcomes
        )


def test_auc_and_threshold(spark, data_dir):
    model_scores = scores_by_model(data_dir)
    actual = estimates.approx_auc_and_threshold(spark, data_dir).collect()
    assert sorted(row.model_name for row in actual) == sorted(model_scores)
    for row in actual:
        assert_estimated_metrics(row, *model_scores[row.model_name])


def test_roc_estimates_with_rare_defaults_just_above_heavily_tied_score(
    spark, as_if_large
):
    is_default = col("id") % 500 == 0
    score = (
        when(is_default, 0.5 + rand(1) * 1e-9)
        .when(col("id") % 3 == 0, 0.5)
        .otherwise(rand(2))
    )
    scored_df = spark.range(200_000, numPartitions=9).select(
        lit("m").alias("model"),
        score.alias("score"),
        is_default.cast("int").alias("label"),
    )
    scored_pdf = scored_df.toPandas()
    scores = scored_pdf.score.to_numpy()
    outcomes = scored_pdf.label.to_numpy()
    assert not math.isclose(brute_force.auc(scores, outcomes), 0.5, abs_tol=0.1)
    assert_downsampled_roc(
        sketches.downsample_roc(scored_df, ["model"]).collect(), scores, outcomes
    )
    assert_estimated_metrics(
        sketches.estimate_auc_and_threshold(scored_df, ["model"]).first(),
        scores,
        outcomes,
    )
