"""Backtest credit rating models using their scores for loans whose outcome is now known.

Only *valid* rows are used: those with a score from 0 to 1 and an outcome of 0 or 1. Each model is evaluated
independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from loanlens.operators.comparison import CRITICAL_Z, compare_model_pairs
from loanlens.operators.curves import (
    STANDARD_THRESHOLD,
    Curve,
    calibration_curve,
    threshold_prediction,
    is_valid_score_row,
    filter_valid_scores,
    with_accuracy,
)
from loanlens.operators.isotonic import fit_isotonic, with_calibrated_probability
from loanlens.operators.joins import lookup_join
from loanlens.sources import filesystem
from loanlens.sources.readers import backtest_scores, read_scores, table_path
from loanlens.sources.stored import VersionedFolder
from loanlens.sources.workspace import materialize, scratch_path
from loanlens.sources.writers import publish_table

MODEL_KEYS = ["model_name"]


def fit_calibration(
    spark: SparkSession, scores_path: str, mapping_path: str
) -> DataFrame:
    """Fit an isotonic mapping from score to default rate for each model, save the mappings, and return their steps.

    The mappings are committed atomically as the latest version at ``mapping_path``.
    """
    steps = fit_isotonic(
        filter_valid_scores(read_scores(spark, scores_path)), MODEL_KEYS
    )
    with VersionedFolder(spark, mapping_path).commit() as folder:
        steps.write.parquet(filesystem.join(folder, "steps"))
    return read_calibration(spark, mapping_path)


def read_calibration(spark: SparkSession, mapping_path: str) -> DataFrame:
    """Read the steps of the latest mappings saved by :func:`fit_calibration`."""
    version = VersionedFolder(spark, mapping_path).latest()
    if version is None:
        raise FileNotFoundError(f"no mappings are saved at {mapping_path}")
    return spark.read.parquet(filesystem.join(version.path, "steps"))


def calibrate_scores(
    spark: SparkSession,
    mapping_path: str,
    scores_path: str,
    output_path: str | None = None,
) -> DataFrame:
    """Add each scored loan's default probability from the saved mappings. Write Parquet if ``output_path`` is set.

    Scores outside 0 to 1 become null. The probability is null for those scores and for models without a mapping.
    """
    valid_score = when(col("score").between(0, 1), col("score")).alias("score")
    scores = read_scores(spark, scores_path).select("loan_id", *MODEL_KEYS, valid_score)
    calibrated = with_calibrated_probability(
        scores, read_calibration(spark, mapping_path), MODEL_KEYS
    )
    return publish_table(calibrated, output_path) if output_path else calibrated


def compare_models(
    spark: SparkSession, scores_path: str, critical_z: float = CRITICAL_Z
) -> DataFrame:
    """Test each pair of models for a statistically significant AUC difference on the loans that both scored."""
    return compare_model_pairs(
        filter_valid_scores(read_scores(spark, scores_path)), critical_z
    )


def _load_curve(
    spark: SparkSession, data_dir: str, keys: list[str] = MODEL_KEYS
) -> Curve:
    return Curve.of(filter_valid_scores(backtest_scores(spark, data_dir)), keys)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact ROC curve, with one point per distinct score."""
    return _load_curve(spark, data_dir).roc()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact ROC AUC, or null for a model that is missing a class."""
    scores = backtest_scores(spark, data_dir)
    # Keep invalid rows with a null label and a constant score, so a model with no valid rows is still listed.
    masked_scores = scores.select(
        *MODEL_KEYS,
        when(is_valid_score_row(), col("score")).otherwise(0.0).alias("score"),
        when(is_valid_score_row(), col("is_default")).alias("label"),
    )
    return Curve.of(masked_scores, MODEL_KEYS).auc()


def auc_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact AUC per industry."""
    return _load_curve(spark, data_dir, [*MODEL_KEYS, "industry"]).auc()


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's class-weighted precision, recall and F1 at every threshold."""
    return _load_curve(spark, data_dir).f1_by_threshold()


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes each model's class-weighted F1, and the number of rows it flags."""
    best_thresholds = _load_curve(spark, data_dir).best_f1()
    return best_thresholds.select(
        *MODEL_KEYS, "threshold", "f1", (col("tp") + col("fp")).alias("n_flagged")
    )


def tuned_threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each loan with a valid score at its model's best threshold. The prediction is null if there is none."""
    thresholds = materialize(
        _load_curve(spark, data_dir).best_f1().select(*MODEL_KEYS, "threshold"),
        "thresholds",
    )
    scored = (
        backtest_scores(spark, data_dir)
        .filter(col("score").between(0, 1))
        .select("loan_id", *MODEL_KEYS, "score")
    )
    prediction = threshold_prediction(col("score"), col("threshold"))
    return (
        lookup_join(scored, thresholds, MODEL_KEYS, from_files=True)
        .withColumn("prediction", prediction)
        .drop("threshold")
    )


def confusion_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix and accuracy at the standard and best-F1 thresholds."""
    curve = _load_curve(spark, data_dir)
    standard = curve.confusion_at(STANDARD_THRESHOLD).withColumns(
        {"cutoff": lit("standard"), "threshold": lit(STANDARD_THRESHOLD)}
    )
    tuned = curve.best_f1().drop("f1").withColumn("cutoff", lit("tuned"))
    return with_accuracy(
        standard.unionByName(tuned).select(
            *MODEL_KEYS, "cutoff", "threshold", "tp", "fp", "tn", "fn"
        )
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's mean score, observed default rate and log loss in ten score bands."""
    return calibration_curve(
        filter_valid_scores(backtest_scores(spark, data_dir)), MODEL_KEYS
    )


def score_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's cumulative gains: the share of defaults captured by score decile, riskiest first."""
    return _load_curve(spark, data_dir).gains(10).withColumnRenamed("part", "decile")


def calibrated_default_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scored loan with its calibrated default probability."""
    scores_path = table_path(data_dir, "backtest_scores")
    mapping_path = scratch_path(spark, "calibration")
    fit_calibration(spark, scores_path, mapping_path)
    return calibrate_scores(spark, mapping_path, scores_path)


def champion_challenger_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model pair's AUCs on the loans both scored, and the better model if the difference is significant."""
    return compare_models(spark, table_path(data_dir, "backtest_scores"))
