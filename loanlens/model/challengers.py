"""Challenger models used to benchmark the main loan default model.

Each function fits on ``train`` only and returns ``loan_id``, ``label`` and ``probability`` for the labelled
rows of ``test``.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, pmod, when

from loanlens.functions.constants import constant_array
from loanlens.model.logistic import (
    ClassMoments,
    Penalty,
    assemble_features,
    fit_logistic,
    sigmoid,
)
from loanlens.model.training import TrainingSet, encode_labelled, cached_training_set
from loanlens.schema import CATEGORIES, NUMERIC_FEATURES


def predict_with_indicators(
    train: DataFrame, test: DataFrame, penalty: Penalty = Penalty()
) -> DataFrame:
    """Predict with logistic regression on one-hot encoded categories instead of frequency ranks."""
    with cached_training_set(train) as training_set:
        ranks = _screen_category_ranks(training_set, penalty)
        index_cols = {
            name: _one_hot_index(name, selected_ranks)
            for name, selected_ranks in ranks.items()
        }
        nominal_cols = [
            index_col.alias(
                name,
                metadata={
                    "ml_attr": {"type": "nominal", "num_vals": len(ranks[name]) + 1}
                },
            )
            for name, index_col in index_cols.items()
        ]
        encoded_df = training_set.rows.select("label", *NUMERIC_FEATURES, *nominal_cols)
        indicator_cols = [f"{name}_indicators" for name in ranks]
        stages = (
            [
                OneHotEncoder(
                    inputCols=list(ranks), outputCols=indicator_cols, dropLast=True
                )
            ]
            if ranks
            else []
        )
        stages.append(
            VectorAssembler(
                inputCols=[*NUMERIC_FEATURES, *indicator_cols], outputCol="features"
            )
        )
        features_df = (
            Pipeline(stages=stages)
            .fit(encoded_df)
            .transform(encoded_df)
            .select("label", "features")
        )
        model = fit_logistic(features_df, ClassMoments.of(features_df), penalty)

    log_odds = model.log_odds(NUMERIC_FEATURES)
    offset = len(NUMERIC_FEATURES)
    for name, selected_ranks in ranks.items():
        log_odds += get(
            constant_array(
                [*model.coefficients[offset : offset + len(selected_ranks)], 0.0],
                "double",
            ),
            index_cols[name],
        )
        offset += len(selected_ranks)
    encoded_df = encode_labelled(test, training_set.encoder, ["loan_id"])
    return encoded_df.select("loan_id", "label", sigmoid(log_odds).alias("probability"))


def _screen_category_ranks(
    training_set: TrainingSet, penalty: Penalty
) -> dict[str, list[float]]:
    """Return the category ranks whose indicator can have a non-zero coefficient.

    An indicator covering a fraction p of the sample weight has a gradient of at most sqrt(p / (1 - p)). If that is
    below the L1 penalty, its coefficient is exactly zero and it can be dropped safely. The penalty therefore bounds
    the model size (about 16,000 indicators per category by default) regardless of cardinality.
    """
    if penalty.l1 <= 0:
        raise ValueError(
            "indicators need an L1 penalty, which is what bounds their number"
        )
    counts = training_set.moments.counts
    row_weight = when(col("label") == 1, 0.5 / counts.n_default).otherwise(
        0.5 / counts.n_good
    )
    unpivoted_df = training_set.rows.unpivot(
        "label", list(CATEGORIES), "category", "rank"
    )
    shares_df = unpivoted_df.groupBy("category", "rank").agg(
        F.sum(row_weight).alias("share")
    )
    ranks: dict[str, list[float]] = {}
    for row in sorted(
        shares_df.filter(col("share") >= penalty.l1**2 / (1 + penalty.l1**2)).collect()
    ):
        ranks.setdefault(row.category, []).append(row.rank)
    return ranks


def _one_hot_index(name: str, ranks: list[float]) -> Column:
    """Return the index of a row's rank in ``ranks``, or ``len(ranks)`` if it is not present."""
    index = array_position(constant_array(ranks, "double"), col(name)) - 1
    return pmod(index, lit(len(ranks) + 1)).cast("int")


def predict_with_boosted_trees(
    train: DataFrame,
    test: DataFrame,
    trees: int = 30,
    depth: int = 3,
    step: float = 0.3,
    seed: int = 0,
) -> DataFrame:
    """Predict with class-weighted gradient-boosted trees, which capture non-linear effects and interactions."""
    estimator = GBTClassifier(
        weightCol="weight",
        maxIter=trees,
        maxDepth=depth,
        stepSize=step,
        minInstancesPerNode=30,
        seed=seed,
    )
    with cached_training_set(train) as training_set:
        model = estimator.fit(
            training_set.vectors.withColumn(
                "weight", training_set.moments.counts.weight()
            )
        )
    features_df = assemble_features(
        encode_labelled(test, training_set.encoder, ["loan_id"]), ["loan_id", "label"]
    )
    return model.transform(features_df).select(
        "loan_id", "label", vector_to_array("probability")[1].alias("probability")
    )
