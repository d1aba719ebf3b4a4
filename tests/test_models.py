"""Tests that compare the fitted models with an independent reference solver."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, desc, lit, when

from loanlens.model.features import FeatureEncoder
from loanlens.model.logistic import ClassMoments, LinearModel, fit_logistic
from loanlens.model.reasons import compute_reason_codes
from loanlens.model.training import DefaultModel
from loanlens.plans import models, preparation
from loanlens.schema import CATEGORIES, FEATURE_SOURCES, FEATURES
from loanlens.sources.readers import loan_applications, loan_records, table_path
from loanlens.sources.workspace import create_small_df
from tests import brute_force, odd_tables
from tests.brute_force import (
    PenalisedObjective,
    filter_labelled,
    labels,
    read_rows,
    split_holdout,
)
from tests.support import assert_same_rows, read_table


@pytest.fixture(params=["realistic", "odd"])
def data_dir(request):
    """Provide the realistic data with default plans, or the edge-case data with the large-data plans."""
    if request.param == "realistic":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dir")


def assert_same_predictions(df, rows, expected_scores, tolerance=2e-3):
    actual = sorted((row.loan_id, row.label, row.probability) for row in df.collect())
    expected = sorted(
        zip([row["loan_id"] for row in rows], labels(rows), expected_scores)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert np.abs(np.array(actual)[:, 2] - np.array(expected)[:, 2]).max() < tolerance


def test_coefficients_minimise_the_objective(spark, data_dir):
    reference, _ = brute_force.fit(read_rows(data_dir))
    terms = {
        row.term: row
        for row in models.default_model_coefficients(spark, data_dir).collect()
    }
    assert list(terms) == [*FEATURES, "intercept"] and terms["intercept"].scaled is None
    coefficients = np.array([terms[name].coefficient for name in FEATURES])
    assert reference.objective(
        terms["intercept"].coefficient, coefficients
    ) == pytest.approx(reference.minimum, abs=1e-6)
    assert [terms[name].scaled for name in FEATURES] == pytest.approx(
        coefficients * reference.deviations
    )
    assert not coefficients[reference.deviations == 0].any()


def test_loss_decreases_from_ln_2_and_converges(spark, data_dir):
    reference, _ = brute_force.fit(read_rows(data_dir))
    iterations, history = zip(
        *models.default_model_loss_history(spark, data_dir).collect()
    )
    assert list(iterations) == list(range(len(history))) and len(history) <= 11
    assert history[0] == pytest.approx(math.log(2))
    assert list(history) == sorted(history, reverse=True)
    assert -1e-9 <= history[-1] - reference.minimum < 1e-3


def test_training_report_from_csv_without_excluded_columns(spark, sample_dir, tmp_path):
    source = str(tmp_path / "loans")
    output = str(tmp_path / "report")
    loans = loan_records(spark, sample_dir).select(*FEATURE_SOURCES, "is_default")
    loans.write.csv(
        source,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    report = models.train_and_report(spark, source, output)
    strong_reg, weak_reg = report.summary.orderBy(desc("strength")).collect()
    assert (strong_reg.objective, strong_reg.auc, strong_reg.best_f1) == pytest.approx(
        (math.log(2), 0.5, 2 / 3)
    )

    # CSV does not distinguish empty strings from nulls.
    reference, _ = brute_force.fit(
        [
            {name: value or None for name, value in row.items()}
            for row in read_rows(sample_dir)
        ]
    )
    scores = reference.predict(reference.features)
    assert (weak_reg.n_rows, weak_reg.n_default) == (
        len(scores),
        reference.labels.sum(),
    )
    assert weak_reg.objective == pytest.approx(reference.minimum, abs=1e-4)
    assert weak_reg.auc == pytest.approx(
        brute_force.auc(scores, reference.labels), abs=1e-3
    )
    assert weak_reg.best_f1 == pytest.approx(
        brute_force.best_f1(scores, reference.labels), abs=1e-3
    )

    model = DefaultModel.load(spark, f"{output}/model-0.01")
    assert model.threshold == weak_reg.best_threshold == report.models[0.01].threshold
    roc = spark.read.parquet(f"{output}/roc").where("strength = 0.01")
    point = roc.where(col("threshold") == model.threshold).first()
    assert 2 * point.tpr / (1 + point.tpr + point.fpr) == pytest.approx(
        weak_reg.best_f1
    )
    assert (
        spark.read.parquet(f"{output}/objective_history")
        .where("strength = 0.01")
        .count()
        > 1
    )


@pytest.mark.parametrize(
    "change, message",
    [
        ({"is_default": "0"}, "needs both classes"),
        ({"is_default": "yes"}, "needs both classes"),
        ({"recircle_u": "n/a"}, "no number at all in recircle_u"),
        ({"work_year": "long"}, "work_year"),
    ],
)
def test_invalid_training_data_raises_descriptive_error(
    spark, odd_dir, change, message
):
    loans = loan_records(spark, odd_dir).withColumns(
        {name: lit(value) for name, value in change.items()}
    )
    with pytest.raises(ValueError, match=message):
        DefaultModel.train(loans)


def test_missing_feature_column_is_named_in_error(spark, odd_dir):
    with pytest.raises(ValueError, match="no column f3"):
        FeatureEncoder.fit(loan_records(spark, odd_dir).drop("f3"))


def test_nulls_are_excluded_from_modes_and_top_values(spark, odd_dir):
    has_value = col("loan_id") == 21
    sparse_columns = {
        "f3": when(has_value, "8"),
        "class": when(has_value, "B"),
        "work_type": lit(None).cast("string"),
    }
    encoder = FeatureEncoder.fit(
        loan_records(spark, odd_dir).withColumns(sparse_columns)
    )
    assert (
        encoder.modes["f3"],
        encoder.short_lists["class"],
        encoder.short_lists["work_type"],
    ) == (8, ["B"], [])


def test_single_class_yields_no_correlations_and_zero_weights(spark, odd_dir):
    loans = loan_records(spark, odd_dir).withColumn("is_default", lit("1"))
    assert preparation.correlate_features(loans).count() == 0
    weighted_df, counts = preparation.add_class_weights(loans)
    assert counts.n_good == 0 and weighted_df.select("weight").distinct().collect() == [
        (0.0,)
    ]


def test_holdout_predictions_and_metrics(spark, data_dir):
    train, test = split_holdout(read_rows(data_dir))
    reference, encode = brute_force.fit(train)
    predictions, metrics = models.assess_on_holdout(
        spark, table_path(data_dir, "loan_records")
    )
    assert_same_predictions(predictions, test, reference.predict(encode(test)))

    pdf = predictions.toPandas()
    scores = reference.predict(reference.features)
    assert set(pdf.threshold) == {metrics.threshold}
    actual_f1 = brute_force.f1(scores, reference.labels, metrics.threshold)
    assert actual_f1 > brute_force.best_f1(scores, reference.labels) - 0.005
    assert (pdf.prediction == (pdf.probability >= pdf.threshold)).all()
    assert metrics.tp == ((pdf.label == 1) & (pdf.prediction == 1)).sum()
    assert metrics.accuracy == pytest.approx((pdf.label == pdf.prediction).mean())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    assert metrics.auc == pytest.approx(evaluator.evaluate(predictions))


def test_holdout_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    rows = read_rows(odd_dir)
    for row in split_holdout(rows)[1]:
        row["is_default"] = "1"
    schema = read_table(odd_dir, "loan_records").schema
    pq.write_table(
        pa.Table.from_pylist(rows, schema), tmp_path / "loan_records.parquet"
    )
    original, relabelled = [
        np.sort(models.default_model_holdout(spark, input_dir).toPandas().probability)
        for input_dir in (odd_dir, str(tmp_path))
    ]
    assert relabelled == pytest.approx(original, abs=1e-6)


def test_scores_applications_with_saved_model(spark, data_dir, tmp_path):
    model_path = str(tmp_path / "model")
    applications = read_rows(data_dir, "loan_applications")
    model = models.train_and_save(
        spark, table_path(data_dir, "loan_records"), model_path
    )
    source = table_path(data_dir, "loan_applications")
    scored_df = models.score_applications(
        spark, model_path, source, str(tmp_path / "out")
    )
    assert_same_rows(scored_df, model.score(loan_applications(spark, data_dir)))

    reference, encode = brute_force.fit(read_rows(data_dir))
    actual = dict(scored_df.select("loan_id", "probability").collect())
    expected = reference.predict(encode(applications))
    assert [actual[row["loan_id"]] for row in applications] == pytest.approx(
        expected, abs=2e-3
    )


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DefaultModel.load(spark, str(tmp_path))


def test_exposure_by_industry(spark, odd_dir):
    reference, encode = brute_force.fit(read_rows(odd_dir))
    applications = read_rows(odd_dir, "loan_applications")
    expected = defaultdict(list)
    for row, probability in zip(applications, reference.predict(encode(applications))):
        expected[row["industry"]].append(
            (probability, brute_force.parse_number(row["total_loan"]) or 0)
        )
    actual = models.application_exposure_by_industry(spark, odd_dir).collect()
    assert {row.industry for row in actual} == set(expected)
    for row in actual:
        probability, amount = np.array(expected[row.industry]).T
        assert (row.n, row.n_flagged) == (len(amount), (probability >= 0.5).sum())
        assert (row.principal, row.flagged_principal) == pytest.approx(
            (amount.sum(), amount[probability >= 0.5].sum())
        )
        assert row.mean_probability == pytest.approx(probability.mean(), abs=1e-3)


def test_reason_codes_are_top_effects_relative_to_mean_good_loan(spark, odd_dir):
    reference, encode = brute_force.fit(read_rows(odd_dir))
    applications = read_rows(odd_dir, "loan_applications")
    reasons_by_loan = defaultdict(list)
    for row in (
        models.application_risk_reasons(spark, odd_dir).orderBy("position").collect()
    ):
        reasons_by_loan[row.loan_id].append(row)
    features = encode(applications)
    effects = (
        features - reference.features[reference.labels == 0].mean(axis=0)
    ) * reference.coefficients
    assert len(reasons_by_loan) > 20
    for application, probability, loan_effects in zip(
        applications, reference.predict(features), effects
    ):
        reasons = reasons_by_loan[application["loan_id"]]
        assert bool(reasons) == (probability >= 0.5)
        assert [row.position for row in reasons] == [1, 2, 3][: len(reasons)]
        if reasons:
            actual = [row.effect for row in reasons]
            assert actual == pytest.approx(
                [loan_effects[FEATURES.index(row.feature)] for row in reasons], abs=5e-3
            )
            assert [*actual, 0, 0][:3] == pytest.approx(
                np.sort(loan_effects.clip(0))[:-4:-1], abs=5e-3
            )


def test_zero_coefficients_yield_no_reason_codes(spark):
    df = spark.range(3).selectExpr(
        "id AS loan_id", *[f"1D AS {name}" for name in FEATURES]
    )
    zeros = [0.0] * len(FEATURES)
    assert (
        compute_reason_codes(
            df, LinearModel(0.0, zeros, zeros, [math.log(2)]), zeros
        ).count()
        == 0
    )


def test_regularization_path(spark, data_dir):
    baseline, _ = brute_force.fit(read_rows(data_dir))
    path = models.regularization_path(spark, data_dir).collect()
    assert sorted(row.strength for row in path) == [0.003, 0.01, 0.03, 0.1, 0.3]
    for row in path:
        reference = PenalisedObjective(
            baseline.features, baseline.labels, row.strength
        ).solve()
        scaled = np.abs(reference.coefficients * reference.deviations)
        assert row.objective == pytest.approx(reference.minimum, abs=1e-6)
        assert row.auc == pytest.approx(
            brute_force.auc(reference.predict(baseline.features), baseline.labels),
            abs=1e-3,
        )
        assert (
            abs(row.n_nonzero - (scaled > 0).sum())
            <= ((scaled > 0) & (scaled < 0.01)).sum()
        )


def test_cross_validation_groups_folds_by_borrower(spark, data_dir):
    rows, expected = read_rows(data_dir), {}
    for fold in range(3):
        test = filter_labelled(
            [row for row in rows if (row["user_id"] or 0) % 3 == fold]
        )
        baseline, encode = brute_force.fit(
            [row for row in rows if (row["user_id"] or 0) % 3 != fold]
        )
        for strength in (0.3, 0.03, 0.003):
            scores = (
                PenalisedObjective(baseline.features, baseline.labels, strength)
                .solve()
                .predict(encode(test))
            )
            expected[strength, fold] = (
                len(test),
                brute_force.auc(scores, labels(test)),
            )
    best_strength = max(
        (0.3, 0.03, 0.003),
        key=lambda strength: sum(expected[strength, fold][1] for fold in range(3)),
    )
    actual = models.default_model_cross_validation(spark, data_dir).collect()
    assert len(actual) == 9
    for row in actual:
        assert (row.n_test, row.auc) == pytest.approx(
            expected[row.strength, row.fold], abs=2e-3
        )
        assert row.chosen == (row.strength == best_strength)


def test_class_balancing_strategies(spark, sample_dir):
    train, test = split_holdout(read_rows(sample_dir))
    actual = {
        row.strategy: row
        for row in models.imbalance_strategy_comparison(spark, sample_dir).collect()
    }
    y_test = labels(test)
    for strategy in ("weights", "none"):
        reference, encode = brute_force.fit(train, balanced=strategy == "weights")
        scores = reference.predict(encode(test))
        y_pred = scores >= 0.5
        expected = (
            brute_force.auc(scores, y_test),
            (y_pred == y_test).mean(),
            y_pred[y_test == 1].mean(),
        )
        assert actual[strategy][1:3] == (len(reference.labels), len(test))
        assert actual[strategy][3:] == pytest.approx(expected, abs=5e-3)
    n_default = reference.labels.sum()
    assert abs(actual["undersample"].n_train - 2 * n_default) <= 4 * math.sqrt(
        n_default
    )
    assert actual["undersample"].auc == pytest.approx(actual["weights"].auc, abs=0.02)


def test_trains_one_model_per_industry(spark, data_dir, tmp_path):
    rows = read_rows(data_dir)
    output = str(tmp_path / "coefficients")
    encode = brute_force.encoder(rows)
    segments = defaultdict(list)
    for row in filter_labelled(rows):
        segments[row["industry"]].append(row)
    summary = models.train_per_segment(
        spark, table_path(data_dir, "loan_records"), output
    ).collect()
    saved_terms = defaultdict(dict)
    for row in spark.read.parquet(output).collect():
        saved_terms[row.industry][row.term] = row.coefficient
    assert {row.industry for row in summary} == set(segments) and len(saved_terms) > 2
    for row in summary:
        y = labels(segments[row.industry])
        assert (row.n_rows, row.n_default) == (len(y), y.sum())
        if min(row.n_default, row.n_rows - row.n_default) < 30:
            assert (
                row.objective is None
                and row.auc is None
                and row.industry not in saved_terms
            )
            continue
        reference, terms = (
            PenalisedObjective(encode(segments[row.industry]), y).solve(),
            saved_terms[row.industry],
        )
        assert row.objective == pytest.approx(reference.minimum, abs=1e-6)
        assert row.auc == pytest.approx(
            brute_force.auc(reference.predict(reference.features), y), abs=2e-3
        )
        actual_objective = reference.objective(
            terms["intercept"], np.array([terms[name] for name in FEATURES])
        )
        assert actual_objective == pytest.approx(reference.minimum, abs=1e-6)


def fit_vectors(spark, features, y):
    data = zip(y.astype(int).tolist(), features.tolist())
    data = create_small_df(spark, data, "label int, features array<double>")
    vectors = data.withColumn("features", array_to_vector("features"))
    return fit_logistic(vectors, ClassMoments.of(vectors))


def test_fit_handles_separable_classes_and_duplicate_features(spark):
    values = np.random.default_rng(0).normal(size=(80, 3))
    features = np.column_stack([values, values[:, 0], np.full(80, 0.1)])
    y = (values[:, 0] > 0.3).astype(float)
    model = fit_vectors(spark, features, y)
    assert model.objective == pytest.approx(
        PenalisedObjective(features, y).solve().minimum, abs=1e-7
    )
    assert model.coefficients[-1] == 0


@pytest.mark.parametrize("n_rows", [80, 8000])
def test_fit_handles_value_that_overflows_when_squared(spark, n_rows):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(n_rows, 2))
    y = (features.sum(axis=1) + rng.normal(size=n_rows) > 0).astype(float)
    features[0, 1] = 1e200
    expected = PenalisedObjective(features / [1, 1e200], y).solve()
    model = fit_vectors(spark, features, y)
    assert model.objective == pytest.approx(expected.minimum, abs=1e-6)
    assert model.scaled == pytest.approx(
        expected.coefficients * expected.deviations, abs=1e-3
    )


def test_elastic_net_matches_reference_from_ridge_to_lasso(spark, sample_dir):
    train, test = split_holdout(read_rows(sample_dir))
    baseline, encode = brute_force.fit(train)
    results = models.default_model_penalty_mix(spark, sample_dir).collect()
    assert sorted(row[:2] for row in results) == [
        (s, a) for s in (0.01, 0.3) for a in (0, 0.2, 0.8, 1)
    ]
    for row in results:
        reference = PenalisedObjective(
            baseline.features, baseline.labels, row.strength, l1_share=row.l1_share
        ).solve()
        scaled = np.abs(reference.coefficients * reference.deviations)
        assert (row.objective, row.n_test) == pytest.approx(
            (reference.minimum, len(test)), abs=1e-6
        )
        assert row.auc == pytest.approx(
            brute_force.auc(reference.predict(encode(test)), labels(test)), abs=2e-3
        )
        assert (
            abs(row.n_nonzero - (scaled > 0).sum())
            <= ((scaled > 0) & (scaled < 0.01)).sum()
        )


def test_training_job_applies_l1_share(spark, odd_dir, tmp_path):
    ridge = models.train_and_save(
        spark,
        table_path(odd_dir, "loan_records"),
        str(tmp_path),
        strength=0.3,
        l1_share=0,
    )
    assert all(
        coef
        for coef, stddev in zip(ridge.linear.coefficients, ridge.linear.deviations)
        if stddev
    )


def test_one_hot_model_matches_reference_with_all_categories(spark, data_dir):
    train, test = split_holdout(read_rows(data_dir))
    encode = brute_force.encoder(train)
    labelled_rows = filter_labelled(train)
    train_features = encode(labelled_rows)
    category_indices = [FEATURES.index(name) for name in CATEGORIES]

    def one_hot_encode(features):
        indicators = [
            features[:, [index]] == np.unique(train_features[:, index])
            for index in category_indices
        ]
        return np.hstack([np.delete(features, category_indices, axis=1), *indicators])

    reference = PenalisedObjective(
        one_hot_encode(train_features), labels(labelled_rows)
    ).solve()
    expected = reference.predict(one_hot_encode(encode(test)))
    assert_same_predictions(
        models.default_model_one_hot(spark, data_dir), test, expected, 5e-3
    )


def test_boosted_trees_outperform_interest_rate_baseline_and_linear_model(
    spark, sample_dir
):
    train, test = split_holdout(read_rows(sample_dir))
    reference, encode = brute_force.fit(train)
    pdf = models.default_model_nonlinear(spark, sample_dir).toPandas()
    assert len(pdf) == len(test) and pdf.probability.between(0, 1).all()
    auc = brute_force.auc(pdf.probability.to_numpy(), pdf.label.to_numpy())
    assert (
        auc
        > brute_force.auc(encode(test)[:, FEATURES.index("interest")], labels(test))
        + 0.03
    )
    assert auc > brute_force.auc(reference.predict(encode(test)), labels(test))


def test_constant_features_yield_constant_model(spark, tmp_path):
    template = odd_tables.build_tables()["loan_records"]
    constant_row = dict.fromkeys(template.column_names[2:], "7")
    rows = [
        constant_row | {"is_default": str(int(index % 4 == 0))} for index in range(40)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, template.schema), tmp_path / "loan_records.parquet"
    )
    for row in models.default_model_training(spark, str(tmp_path)).collect():
        metrics = (row.objective, row.auc, row.best_f1, row.best_threshold)
        assert metrics == pytest.approx((math.log(2), 0.5, 2 / 3, 0.5))


def test_scorecard_bins_by_exact_deciles_and_scores_from_saved_points(
    spark, data_dir, tmp_path
):
    train, test = split_holdout(read_rows(data_dir))
    train, y_train = filter_labelled(train), labels(filter_labelled(train))

    def parse_feature(rows, name):
        return [brute_force.parse_raw_feature(row, name) for row in rows]

    expected, train_woe, test_woe = {}, [], []
    for name in FEATURES:
        values = (
            []
            if name in CATEGORIES
            else sorted(x for x in parse_feature(train, name) if x is not None)
        )
        edges = (
            [values[-(-k * len(values) // 10) - 1] for k in range(1, 10)]
            if values
            else []
        )
        train_bins, test_bins = [
            [
                (
                    x
                    if x is None or name in CATEGORIES
                    else sum(edge < x for edge in edges)
                )
                for x in parse_feature(rows, name)
            ]
            for rows in (train, test)
        ]
        samples_by_bin, woe = defaultdict(list), {}
        for bin_id, value, label in zip(
            train_bins, parse_feature(train, name), y_train
        ):
            samples_by_bin[bin_id].append((value, label))
        for bin_id, samples in samples_by_bin.items():
            n_default = sum(label for _, label in samples)
            n_good = len(samples) - n_default
            woe[bin_id] = math.log(
                (n_default + 0.5)
                / y_train.sum()
                / ((n_good + 0.5) / (1 - y_train).sum())
            )
            key = (
                (bin_id, None)
                if bin_id is None or name in CATEGORIES
                else (None, max(samples)[0])
            )
            expected[name, *key] = (n_default, n_good, woe[bin_id])
        train_woe.append([woe[bin_id] for bin_id in train_bins])
        test_woe.append([woe.get(bin_id, 0) for bin_id in test_bins])
    reference = PenalisedObjective(np.array(train_woe).T, y_train).solve()

    scorecard, evaluation = models.build_scorecard(
        spark, table_path(data_dir, "loan_records"), str(tmp_path / "card")
    )
    actual = {row[:3]: row for row in scorecard.collect()}
    assert actual.pop(("intercept", None, None)).points == pytest.approx(
        reference.intercept, abs=2e-3
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert (row.n_default, row.n_good, row.woe) == pytest.approx(expected[key])
        assert row.points == pytest.approx(
            reference.coefficients[FEATURES.index(row.feature)] * row.woe, abs=1e-2
        )
    scores = reference.predict(np.array(test_woe).T)
    assert_same_predictions(evaluation.predictions, test, scores, 5e-3)
    assert evaluation.metrics.auc == pytest.approx(
        brute_force.auc(scores, labels(test)), abs=2e-3
    )
