"""Test isotonic calibration against the min-max formula and paired model comparison against hand-computed cases."""

import math

import numpy as np
import pytest

from loanlens.operators.comparison import compare_model_pairs
from loanlens.plans import backtests
from loanlens.sources.workspace import create_small_df
from tests.support import assert_same_rows, read_table

SCORED_SCHEMA = "loan_id long, model_name string, score double, is_default int"


def reference_isotonic_mapping(scores, outcomes):
    """Fit each distinct score as the max over starts of the min default rate over intervals containing it."""
    distinct_scores, score_indices = np.unique(scores, return_inverse=True)
    counts = np.bincount(score_indices)
    defaults = np.bincount(score_indices, outcomes)
    probabilities = np.zeros(len(distinct_scores))
    for start in range(len(distinct_scores)):
        rates = defaults[start:].cumsum() / counts[start:].cumsum()
        probabilities[start:] = np.maximum(
            probabilities[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    return distinct_scores, probabilities


def assert_calibrated(spark, data_dir):
    table = read_table(data_dir, "backtest_scores")
    model_names, scores, outcomes = [
        table[name].to_numpy() for name in ("model_name", "score", "is_default")
    ]
    valid_mask = (scores >= 0) & (scores <= 1)
    expected = np.full(len(table), None)
    for name in set(model_names):
        model_mask = valid_mask & (model_names == name)
        if (labeled_mask := model_mask & np.isin(outcomes, [0, 1])).any():
            expected[model_mask] = np.interp(
                scores[model_mask],
                *reference_isotonic_mapping(
                    scores[labeled_mask], outcomes[labeled_mask]
                ),
            )
    rows = zip(
        table["loan_id"].to_pylist(),
        model_names,
        np.where(valid_mask, scores, None),
        expected,
    )
    schema = "loan_id long, model_name string, score double, probability double"
    assert_same_rows(
        backtests.calibrated_default_probabilities(spark, data_dir),
        create_small_df(spark, rows, schema),
    )


def test_calibration_on_sample_tables(spark, sample_dir):
    assert_calibrated(spark, sample_dir)


def test_calibration_on_edge_case_tables_with_many_blocks(
    spark, odd_dir, as_if_large, configure
):
    configure({"spark.loanlens.rowsPerBlock": 5})
    assert_calibrated(spark, odd_dir)


def test_calibration_on_empty_tables(spark, empty_dir):
    assert_calibrated(spark, empty_dir)


def test_saved_mappings_calibrate_new_scores(spark, tmp_path):
    train_path, new_scores_path, mappings_path = [
        str(tmp_path / name) for name in ("known", "new", "mappings")
    ]
    labeled_scores = [(0.2, 0), (0.4, 1), (0.5, 0), (0.6, 0), (0.6, 1), (0.8, 1)]
    create_small_df(
        spark, [(1, "m", *pair) for pair in labeled_scores], SCORED_SCHEMA
    ).write.parquet(train_path)
    steps_df = backtests.fit_calibration(spark, train_path, mappings_path).select(
        "low", "high", "probability"
    )
    assert sorted(steps_df.collect()) == [(0.2, 0.2, 0), (0.4, 0.6, 0.5), (0.8, 0.8, 1)]

    new_scores = [
        ("m", -0.0),
        ("m", 0.25),
        ("m", 0.55),
        ("m", 0.7),
        ("m", 1.0),
        ("m", math.nan),
        ("m", 1.5),
        ("other", 0.5),
    ]
    create_small_df(
        spark,
        [(loan_id, *row, None) for loan_id, row in enumerate(new_scores)],
        SCORED_SCHEMA,
    ).write.parquet(new_scores_path)
    actual = [
        row.probability
        for row in sorted(
            backtests.calibrate_scores(spark, mappings_path, new_scores_path).collect()
        )
    ]
    assert actual == pytest.approx([0, 0.125, 0.5, 0.75, 1, None, None, None])


def test_paired_comparison_matches_hand_computed_results(spark):
    # Loans 0 and 1 defaulted. "twin" ranks loans in the same order as "perfect"; "rough" ties loans 1 and 2.
    models = {
        "perfect": [0.9, 0.8, 0.2, 0.1],
        "twin": [0.7, 0.6, 0.5, 0.4],
        "rough": [0.9, 0.5, 0.5, 0.1],
    }
    rows = [
        (loan_id, name, score, int(loan_id < 2))
        for name, scores in models.items()
        for loan_id, score in enumerate(scores)
    ]
    rows += [(loan_id, "flat", 0.5, 0) for loan_id in range(4)]
    rows += [(0, "rough", 0.0, 1), (2, "Once", 0.5, 0), (9, "far", 1, 1)]
    scored_df = create_small_df(
        spark, rows, SCORED_SCHEMA.replace("is_default", "label")
    )
    actual = {row[:2]: row[2:] for row in compare_model_pairs(scored_df).collect()}
    assert len(actual) == 10
    assert actual["perfect", "twin"] == (2, 2, 1, 1, 0, None)
    assert actual["flat", "perfect"] == (2, 2, 0.5, 1, 0, "perfect")
    assert actual["perfect", "rough"] == pytest.approx(
        (2, 2, 1, 0.875, math.sqrt(1 / 32), None)
    )
    assert actual["Once", "twin"] == (0, 1, None, None, None, None)
