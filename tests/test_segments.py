"""Tests that jointly fitted segment models each converge to their own optimum."""

import re

import numpy as np
import pyarrow as pa
import pytest

from loanlens import settings
from loanlens.model import segments
from loanlens.model.segments import (
    fit_segments,
    evaluate_segments,
    count_segment_classes,
)
from loanlens.schema import FEATURES
from loanlens.sources.workspace import materialize
from tests.brute_force import PenalisedObjective


def make_training_df(spark, segment_names, features, labels):
    columns = {
        "segment": pa.array(segment_names, pa.string()),
        "label": labels.astype("int32"),
    }
    return materialize(
        spark.createDataFrame(
            pa.table(columns | dict(zip(FEATURES, features.T, strict=True)))
        )
    )


def test_heterogeneous_segments_converge_across_multiple_fits(
    spark, as_if_large, configure
):
    configure({settings.SEGMENTS_PER_FIT.key: 3})
    rng = np.random.default_rng(0)
    sizes = {
        "large": 3000,
        None: 150,
        "": 150,
        "separable": 150,
        "constant": 150,
        "huge": 150,
        "far": 150,
        "few": 20,
    }
    segment_names = np.repeat(np.array(list(sizes), object), list(sizes.values()))
    features = rng.normal(size=(len(segment_names), len(FEATURES)))
    noise = rng.normal(size=len(segment_names)) * (segment_names != "separable")
    labels = features[:, 0] * np.where(segment_names == "", -2, 1) + noise > 0.3
    features[segment_names == "constant"] = 0.1
    scales = np.where(segment_names == "huge", 1e200, 1.0)[:, None]
    df = make_training_df(
        spark,
        segment_names,
        features * scales + 1e5 * (segment_names == "far")[:, None],
        labels,
    )

    metrics = evaluate_segments(
        df, materialize(fit_segments(df, count_segment_classes(df)))
    ).collect()
    assert {row.segment for row in metrics} == sizes.keys() - {"few"}
    for row in metrics:
        mask = segment_names == row.segment
        assert row.objective == pytest.approx(
            PenalisedObjective(features[mask], labels[mask] + 0.0).solve().minimum,
            abs=1e-6,
        )


def test_fits_one_model_per_segment_for_over_10k_segments(spark, configure):
    configure({settings.SEGMENTS_PER_FIT.key: 2600})
    n, rng = 10_050, np.random.default_rng(1)
    features = np.zeros((6 * n, len(FEATURES)))
    labels = np.tile([0, 0, 0, 1, 1, 1], n)
    features[:, 0] = (
        np.tile([0, 1, 3, 2, 4, 5], n) * np.repeat(rng.choice([-3, 1], n), 6)
        + rng.random(6 * n) / 2
    )
    df = make_training_df(
        spark, np.repeat(np.arange(n), 6).astype(str), features, labels
    )
    models = fit_segments(df, count_segment_classes(df), min_rows_per_class=3).collect()
    assert len(models) == n
    for row in models[::1000]:
        segment_slice = slice(6 * int(row.segment), 6 * int(row.segment) + 6)
        reference = PenalisedObjective(
            features[segment_slice], labels[segment_slice] + 0.0
        ).solve()
        assert reference.objective(
            row.intercept, np.array(row.coefficients)
        ) == pytest.approx(reference.minimum, abs=1e-6)


def test_standardisation_codegen_stays_below_jit_method_size_limit(
    spark, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = make_training_df(spark, ["one"], np.ones((1, len(FEATURES))), np.array([1]))
    columns = [
        "id AS number",
        "id AS n_default",
        "id AS n_good",
        "array(1D) AS means",
        "array(1D) AS deviations",
    ]
    stats_df = materialize(spark.range(1).selectExpr("'one' AS segment", *columns))
    segments._build_block_vectors(
        df.join(stats_df.hint("broadcast"), "segment"), per_fit=35
    ).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_returns_empty_result_when_all_segments_are_too_small(spark):
    df = make_training_df(
        spark, ["one", "one"], np.ones((2, len(FEATURES))), np.array([0, 1])
    )
    assert (
        evaluate_segments(df, fit_segments(df, count_segment_classes(df))).collect()
        == []
    )
