"""Preprocessing steps from the loan export to the training table, each exposed as a standalone job."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlens.model import features
from loanlens.model.features import FeatureEncoder, feature_array
from loanlens.model.logistic import ClassMoments, assemble_features
from loanlens.model.training import encode_labelled
from loanlens.operators.sampling import (
    ClassCounts,
    filter_labelled,
    undersample,
    with_random_draw,
)
from loanlens.schema import (
    CATEGORIES,
    FEATURE_SOURCES,
    FEATURES,
    NUMERIC_FEATURES,
    OUTCOME,
)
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


def add_class_weights(loans: DataFrame) -> tuple[DataFrame, ClassCounts]:
    """Return the labelled loans with a class-balancing ``weight`` column, along with the class counts."""
    labelled = filter_labelled(loans)
    counts = ClassCounts.of(labelled)
    log.info(
        "%d labelled rows, of which %d are defaults", counts.n_rows, counts.n_default
    )
    return labelled.withColumn("weight", counts.weight()), counts


def write_training_table(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write the label, class weight and feature array of every labelled loan as Parquet."""
    filesystem.require_absent(spark, output_path)
    loans = spread(read_loans(spark, input_path))
    # Count feature and outcome values in a single scan.
    value_counts = materialize(
        features.count_feature_values(loans, [*FEATURE_SOURCES, OUTCOME]),
        "value-counts",
    )
    is_outcome = col("feature") == OUTCOME
    label_counts = dict(
        value_counts.filter(is_outcome & col("number").isin(0, 1))
        .select("number", "n")
        .collect()
    )
    weight = (
        ClassCounts(label_counts.get(1, 0), label_counts.get(0, 0))
        .weight()
        .alias("weight")
    )
    encoded = encode_labelled(
        loans, FeatureEncoder.from_counts(value_counts.filter(~is_outcome)), ["loan_id"]
    )
    return publish_table(
        encoded.select("loan_id", "label", weight, feature_array().alias("features")),
        output_path,
    )


def correlate_features(loans: DataFrame) -> DataFrame:
    """Compute each feature's weighted mean, standard deviation and correlation with the default label.

    The result is empty unless both classes are present. A feature enters the model only once the L1 penalty falls below
    half of its absolute correlation.
    """
    rows = []
    if min(ClassCounts.of(filter_labelled(loans))) > 0:
        moments = ClassMoments.of(
            assemble_features(encode_labelled(loans, FeatureEncoder.fit(loans)))
        )
        correlations = [
            None if math.isnan(value) else value for value in moments.correlation()
        ]
        rows = zip(
            FEATURES, moments.mean(), moments.deviation(), correlations, strict=True
        )
    schema = "feature string, mean_value double, std_value double, correlation double"
    return create_small_df(loans.sparkSession, rows, schema)


def category_index_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency-ordered index that the model assigns to each value of the four categorical features."""
    value_counts = features.count_feature_values(
        loan_records(spark, data_dir), CATEGORIES
    )
    return features.rank_categories(value_counts).withColumnRenamed(
        "feature", "column_name"
    )


def feature_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each numeric feature and the number of missing values it will impute."""
    return features.compute_feature_modes(spread(loan_records(spark, data_dir)))


def mode_imputed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's numeric features, with missing values imputed by the mode."""
    loans = spread(loan_records(spark, data_dir))
    imputed = features.impute(loans, features.fit_modes(loans), keep=["loan_id"])
    return imputed.withColumnsRenamed(
        {name: f"{name}_imputed" for name in NUMERIC_FEATURES}
    )


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled loans, weighted so that the default and non-default classes have equal total weight."""
    weighted, _ = add_class_weights(loan_records(spark, data_dir))
    return weighted.select("loan_id", "label", "weight")


def balanced_undersample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return all minority-class loans and a reproducible random sample of about as many majority-class loans."""
    loans = with_random_draw(loan_records(spark, data_dir), seed)
    return undersample(filter_labelled(loans)).select("loan_id", "user_id", "label")


def training_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the model's training table."""
    return write_training_table(
        spark,
        table_path(data_dir, "loan_records"),
        scratch_path(spark, "training-table"),
    )


def application_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the applications using the modes and category ranks fitted on the loan records."""
    encoder = FeatureEncoder.fit(spread(loan_records(spark, data_dir)))
    encoded = encoder.transform(loan_applications(spark, data_dir), ["loan_id"])
    return encoded.select(
        "loan_id", feature_array().alias("features"), "n_filled", "n_unranked"
    )


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's class-weighted correlation with the default label."""
    return correlate_features(spread(loan_records(spark, data_dir)))
