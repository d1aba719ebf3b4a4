"""Training, evaluation and scoring jobs for the loan default model."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from loanlens.functions.loans import is_held_out
from loanlens.functions.numbers import number
from loanlens.model import challengers, segments, selection
from loanlens.model.logistic import (
    DEFAULT_REG_PARAM,
    STRONG_REG_PARAM,
    L1_RATIO,
    QUICK_MAX_ITER,
    Penalty,
)
from loanlens.model.reasons import compute_reason_codes
from loanlens.model.scorecard import apply_scorecard, fit_scorecard
from loanlens.model.training import DefaultModel, cached_training_set
from loanlens.operators.curves import STANDARD_THRESHOLD, Curve, with_accuracy
from loanlens.operators.joins import null_safe_join
from loanlens.operators.lending import flagged_exposure
from loanlens.operators.sampling import filter_labelled, with_random_draw
from loanlens.parallel import parallel_map
from loanlens.schema import AMOUNT, FEATURES
from loanlens.sources import filesystem
from loanlens.sources.readers import (
    loan_applications,
    loan_records,
    read_loans,
    spread,
    table_path,
)
from loanlens.sources.workspace import materialize, scratch_path, create_small_df
from loanlens.sources.writers import publish_table

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = "strength double, n_rows long, n_default long, objective double, auc double, best_f1 double, best_threshold double"


class TrainingReport(NamedTuple):
    """Results of a training run per regularization strength. Each model includes its best threshold."""

    summary: DataFrame
    objective_history: DataFrame
    roc: DataFrame
    f1_by_threshold: DataFrame
    models: dict[float, DefaultModel]


def train_and_report(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    strengths: Sequence[float] = (STRONG_REG_PARAM, DEFAULT_REG_PARAM),
    max_iterations: int = QUICK_MAX_ITER,
    l1_share: float = L1_RATIO,
) -> TrainingReport:
    """Train a model at each regularization strength and report its loss, ROC curve, AUC, best F1 and threshold.

    All metrics are exact and computed on the training set. If ``output_path`` is given, the summary, objective history,
    ROC curves and models are written under it.
    """
    filesystem.require_absent(spark, *filter(None, [output_path]))
    with cached_training_set(spread(read_loans(spark, input_path))) as training:
        fits = selection.fit_strengths(
            training, strengths, l1_share, max_iterations=max_iterations
        )
        curve = Curve.of(
            selection.score_with_models(training.rows, fits, "strength"), ["strength"]
        ).stored()
    metric_dfs = [curve.auc(), curve.best_f1()]
    auc_rows, f1_rows = parallel_map(
        spark, lambda df: {row.strength: row for row in df.collect()}, metric_dfs
    )

    counts = training.moments.counts
    summary = []
    history = []
    models = {}
    for strength, fit in fits.items():
        auc = auc_rows[strength].auc
        best = f1_rows[strength]
        log.info(
            "strength %g: objective by iteration %s", strength, fit.objective_history
        )
        log.info(
            "strength %g: AUC %.4f, best F1 %.4f at %.4f",
            strength,
            auc,
            best.f1,
            best.threshold,
        )
        summary.append(
            (
                strength,
                counts.n_rows,
                counts.n_default,
                fit.objective,
                auc,
                best.f1,
                best.threshold,
            )
        )
        history += [
            (strength, iteration, value)
            for iteration, value in enumerate(fit.objective_history)
        ]
        models[strength] = DefaultModel(training.encoder, fit, best.threshold)

    report = TrainingReport(
        create_small_df(spark, summary, _SUMMARY_SCHEMA),
        create_small_df(
            spark, history, "strength double, iteration int, objective double"
        ),
        curve.roc(),
        curve.f1_by_threshold(),
        models,
    )
    if output_path:
        tables = ("summary", "objective_history", "roc")
        parallel_map(
            spark,
            lambda name: getattr(report, name).write.parquet(
                filesystem.join(output_path, name)
            ),
            tables,
        )
        for strength, model in models.items():
            model.save(spark, filesystem.join(output_path, f"model-{strength:g}"))
    return report


class HoldoutEvaluation(NamedTuple):
    """Holdout predictions and their metrics: class counts, ``auc``, confusion matrix counts and ``accuracy``."""

    predictions: DataFrame
    metrics: Row


def split_holdout(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split loans into training and holdout sets. Duplicates and re-exports of a loan stay in the same set."""
    return loans.filter(~is_held_out()), loans.filter(is_held_out())


def assess(
    predictions: DataFrame, threshold: float = STANDARD_THRESHOLD
) -> HoldoutEvaluation:
    """Materialize predictions with ``label`` and ``probability`` columns and compute their metrics."""
    predictions = materialize(predictions, "predictions")
    metrics_df = with_accuracy(
        Curve.of(predictions, score="probability").auc(confusion_at=threshold)
    )
    metrics = Row(**metrics_df.first().asDict(), threshold=threshold)
    log.info("held-out loans: %s", metrics.asDict())
    return HoldoutEvaluation(predictions, metrics)


def assess_on_holdout(
    spark: SparkSession,
    input_path: str,
    strength: float = DEFAULT_REG_PARAM,
    l1_share: float = L1_RATIO,
) -> HoldoutEvaluation:
    """Train and tune on 80% of the loans, then score and evaluate the 20% holdout set."""
    train, test = split_holdout(spread(read_loans(spark, input_path)))
    model = DefaultModel.train(train, Penalty(strength, l1_share))
    return assess(
        model.score(filter_labelled(test), ["loan_id", "label"]), model.threshold
    )


def evaluate_challenger(
    loans: DataFrame, fit_predict: Callable[[DataFrame, DataFrame], DataFrame]
) -> HoldoutEvaluation:
    """Evaluate a challenger model on the same holdout set as the main model."""
    return assess(fit_predict(*split_holdout(loans)))


def train_and_save(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    strength: float = DEFAULT_REG_PARAM,
    l1_share: float = L1_RATIO,
) -> DefaultModel:
    """Train to convergence, tune the threshold, and save the modes, category ranks, coefficients and threshold."""
    model = DefaultModel.train(
        spread(read_loans(spark, input_path)), Penalty(strength, l1_share)
    )
    model.save(spark, model_path)
    return model


def score_applications(
    spark: SparkSession, model_path: str, input_path: str, output_path: str
) -> DataFrame:
    """Score applications with a saved model and write probability, threshold and prediction as Parquet."""
    return publish_table(
        DefaultModel.load(spark, model_path).score(read_loans(spark, input_path)),
        output_path,
    )


def train_per_segment(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    column: str = "industry",
    strength: float = DEFAULT_REG_PARAM,
    l1_share: float = L1_RATIO,
) -> DataFrame:
    """Fit one model per value of ``column``, write the coefficients, and return each segment's size, loss and AUC.

    Modes and category ranks are computed over the full table. Segments with too few loans in either class are listed
    without a model.
    """
    filesystem.require_absent(spark, output_path)
    loans = spread(read_loans(spark, input_path))
    encoded = segments.encode_segment_rows(loans, column).persist()
    try:
        class_counts = segments.count_segment_classes(encoded)
        models = materialize(
            segments.fit_segments(encoded, class_counts, Penalty(strength, l1_share)),
            "segment-models",
        )
        metrics = segments.evaluate_segments(encoded, models)
    finally:
        encoded.unpersist()
    segments.explode_coefficients(models).withColumnRenamed(
        "segment", column
    ).write.parquet(output_path)
    summary = null_safe_join(class_counts, metrics, ["segment"], "left")
    n_rows = col("n_default") + col("n_good")
    return summary.select(
        col("segment").alias(column),
        n_rows.alias("n_rows"),
        "n_default",
        "objective",
        "auc",
    )


class Scorecard(NamedTuple):
    """A saved scorecard table and its holdout evaluation."""

    card: DataFrame
    assessment: HoldoutEvaluation


def build_scorecard(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    strength: float = DEFAULT_REG_PARAM,
) -> Scorecard:
    """Fit a points scorecard on 80% of the loans, save it, and evaluate the saved scorecard on the 20% holdout set."""
    filesystem.require_absent(spark, output_path)
    train, test = split_holdout(filter_labelled(spread(read_loans(spark, input_path))))
    scorecard = publish_table(fit_scorecard(train, Penalty(strength)), output_path)
    return Scorecard(
        scorecard, assess(apply_scorecard(test, scorecard, ["loan_id", "label"]))
    )


def default_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss, AUC, best F1 and threshold of a quick fit under strong and default regularization."""
    return train_and_report(
        spark, table_path(data_dir, "loan_records"), scratch_path(spark, "training")
    ).summary


def default_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan default model's predictions for the holdout set."""
    return assess_on_holdout(spark, table_path(data_dir, "loan_records")).predictions


def default_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the loan records, then reload it to score and flag the applications."""
    model_path = scratch_path(spark, "model")
    output_path = scratch_path(spark, "scores")
    train_and_save(spark, table_path(data_dir, "loan_records"), model_path)
    return score_applications(
        spark, model_path, table_path(data_dir, "loan_applications"), output_path
    )


def default_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged model's coefficients, in original feature units and per standard deviation."""
    linear = DefaultModel.train(
        spread(loan_records(spark, data_dir)), tune=False
    ).linear
    terms = [
        *zip(FEATURES, linear.coefficients, linear.scaled, strict=True),
        ("intercept", linear.intercept, None),
    ]
    return create_small_df(
        spark, terms, "term string, coefficient double, scaled double"
    )


def default_model_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial objective value and its value after each iteration, for up to ten iterations."""
    with cached_training_set(spread(loan_records(spark, data_dir))) as training:
        history = training.fit(max_iterations=QUICK_MAX_ITER).objective_history
    return create_small_df(spark, enumerate(history), "iteration int, objective double")


def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objective, feature count and training AUC at decreasing regularization strengths."""
    return selection.compute_regularisation_path(spread(loan_records(spark, data_dir)))


def default_model_penalty_mix(
    spark: SparkSession,
    data_dir: str,
    strengths: Sequence[float] = (STRONG_REG_PARAM, DEFAULT_REG_PARAM),
    l1_shares: Sequence[float] = (0.0, 0.2, L1_RATIO, 1.0),
) -> DataFrame:
    """Compare the objective, feature count and holdout AUC across L1 ratios, from ridge to lasso."""
    return selection.compare_penalties(
        *split_holdout(spread(loan_records(spark, data_dir))), strengths, l1_shares
    )


def default_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the regularization strength by three-fold cross-validation, with folds grouped by borrower."""
    return selection.cross_validate(spread(loan_records(spark, data_dir)))


def imbalance_strategy_comparison(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compare class weighting, undersampling and no balancing on the holdout set."""
    return selection.compare_balancing(
        *split_holdout(spread(with_random_draw(loan_records(spark, data_dir), seed)))
    )


def default_models_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model for each industry with enough loans and return its row count, objective and training AUC."""
    return train_per_segment(
        spark,
        table_path(data_dir, "loan_records"),
        scratch_path(spark, "industry-models"),
    )


def default_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard bins with their counts, weight of evidence and points."""
    output_path = scratch_path(spark, "scorecard")
    return build_scorecard(
        spark, table_path(data_dir, "loan_records"), output_path
    ).card.drop("is_open")


def default_model_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from the model with one-hot encoded categorical features."""
    return evaluate_challenger(
        spread(loan_records(spark, data_dir)), challengers.predict_with_indicators
    ).predictions


def default_model_nonlinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from gradient-boosted trees."""
    return evaluate_challenger(
        spread(loan_records(spark, data_dir)), challengers.predict_with_boosted_trees
    ).predictions


def application_exposure_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total requested amount per industry and the portion with a default probability above 0.5."""
    model = DefaultModel.train(spread(loan_records(spark, data_dir)), tune=False)
    passthrough_cols = {"segment": col("industry"), "amount": number(AMOUNT)}
    scored = model.score(
        loan_applications(spark, data_dir).withColumns(passthrough_cols),
        list(passthrough_cols),
    )
    return flagged_exposure(scored.withColumnRenamed("segment", "industry"), "industry")


def application_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three reason codes for each application with a default probability above 0.5.

    Feature contributions are measured against the mean of the non-default loans.
    """
    with cached_training_set(spread(loan_records(spark, data_dir))) as training:
        linear = training.fit()
    encoded = training.encoder.transform(
        loan_applications(spark, data_dir), ["loan_id"]
    )
    return compute_reason_codes(encoded, linear, baseline=training.moments.means[0])
