"""Class-weighted logistic regression with an elastic-net penalty, fitted by Spark ML.

The fit minimises the weighted mean log loss plus ``strength * (l1_share * sum|b| + (1 - l1_share) / 2 * sum b^2)``,
where ``b`` are the coefficients scaled by the weighted standard deviations. The intercept is not penalised.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, spark_partition_id, unwrap_udt

from loanlens import settings
from loanlens.model.features import feature_array
from loanlens.operators.sampling import ClassCounts
from loanlens.schema import FEATURES

# Regularisation strengths. The strong setting keeps only features whose correlation with the label exceeds 0.48.
DEFAULT_REG_PARAM = 0.01
STRONG_REG_PARAM = 0.3
L1_RATIO = 0.8

# Iteration limits: one for a quick fit, and one high enough that a converging fit never reaches it.
QUICK_MAX_ITER = 10
CONVERGENCE_MAX_ITER = 500

# Gradient norm at which the fit stops. For strengths of 0.001 or more, the objective is within 1e-6 of its minimum.
TOLERANCE = 2e-5

# Values up to this magnitude can be squared and summed over any number of rows without overflow.
MAX_UNSCALED_VALUE = 1e100

# Below this row count, the overhead of scheduling a task in every iteration exceeds its compute time.
_MIN_ROWS_PER_TASK = 40_000


@dataclass(frozen=True)
class Penalty:
    """Elastic-net regularisation parameters, which set the weights of the L1 and L2 terms in the objective."""

    strength: float = DEFAULT_REG_PARAM
    l1_share: float = L1_RATIO

    def __post_init__(self):
        if self.strength < 0 or not 0 <= self.l1_share <= 1:
            raise ValueError(
                "the strength must not be negative, and the L1 share must be between 0 and 1"
            )

    @property
    def l1(self) -> float:
        return self.strength * self.l1_share

    @property
    def l2(self) -> float:
        return self.strength * (1 - self.l1_share)


@dataclass(frozen=True)
class ClassMoments:
    """Per-feature mean and variance for good loans (row 0) and defaults (row 1), computed in a single pass.

    Variances are those of the features divided by the scale factors in ``units``. A factor is 1 unless squaring the
    feature could overflow, in which case rescaling requires a second pass.
    """

    counts: ClassCounts
    means: np.ndarray
    variances: np.ndarray
    varies: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, vectors_df: DataFrame) -> "ClassMoments":
        """Compute the moments from ``label`` and ``features`` columns. Raises unless both classes are present."""
        summarizer = Summarizer.metrics("count", "mean", "variance", "min", "max")
        summaries = dict(
            vectors_df.groupBy("label")
            .agg(summarizer.summary(col("features")))
            .collect()
        )
        counts = ClassCounts(
            *[
                summaries[label]["count"] if label in summaries else 0
                for label in (1, 0)
            ]
        )
        counts.require_both()

        def stack_metric(metric: str) -> np.ndarray:
            return np.array([summaries[label][metric].toArray() for label in (0, 1)])

        max_abs = np.maximum(
            stack_metric("max").max(axis=0), -stack_metric("min").min(axis=0)
        )
        scale_factors = np.where(max_abs > MAX_UNSCALED_VALUE, max_abs, 1.0)
        if (scale_factors > 1).any():
            scaled_moments = cls.of(_rescale_features(vectors_df, scale_factors))
            return replace(
                scaled_moments,
                means=scaled_moments.means * scale_factors,
                units=scale_factors,
            )

        class_sizes = np.array([[counts.n_good], [counts.n_default]])
        variances = stack_metric("variance") * (class_sizes - 1) / class_sizes
        is_non_constant = stack_metric("max").max(axis=0) > stack_metric("min").min(
            axis=0
        )
        return cls(
            counts, stack_metric("mean"), variances, is_non_constant, scale_factors
        )

    def class_shares(self, balanced: bool = True) -> np.ndarray:
        """Return the fractions of the total weight assigned to good loans and to defaults."""
        if balanced:
            return np.array([0.5, 0.5])
        return (
            np.array([self.counts.n_good, self.counts.n_default]) / self.counts.n_rows
        )

    def mean(self, balanced: bool = True) -> np.ndarray:
        return self.class_shares(balanced) @ self.means

    def deviation(self, balanced: bool = True) -> np.ndarray:
        """Return the weighted population standard deviations, exactly 0 for constant features."""
        mean_diffs = self.means / self.units - self.mean(balanced) / self.units
        total_variance = self.class_shares(balanced) @ (self.variances + mean_diffs**2)
        return np.where(self.varies, np.sqrt(total_variance) * self.units, 0.0)

    def correlation(self) -> np.ndarray:
        """Return each feature's correlation with the label under balanced class weights, NaN for constant features."""
        stddevs = self.deviation()
        return np.clip(
            (self.means[1] - self.means[0])
            / 2
            / np.where(stddevs > 0, stddevs, np.nan),
            -1,
            1,
        )


@dataclass(frozen=True)
class LinearModel:
    """Coefficients on the original feature scale, with the objective value initially and after each iteration."""

    intercept: float
    coefficients: list[float]
    deviations: list[float]
    objective_history: list[float]

    @property
    def objective(self) -> float:
        return self.objective_history[-1]

    @property
    def scaled(self) -> list[float]:
        """The standardised coefficients, which are comparable across features."""
        return [
            coef * stddev
            for coef, stddev in zip(self.coefficients, self.deviations, strict=True)
        ]

    def log_odds(self, features: Sequence[str] = FEATURES) -> Column:
        """Return the log odds of default from the leading ``features``. Zero-coefficient columns are not read."""
        terms = [
            f"{coef!r}D * {name}"
            for name, coef in zip(features, self.coefficients)
            if coef
        ]
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        return sigmoid(self.log_odds())


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def assemble_features(df: DataFrame, keep: Sequence[str] = ("label",)) -> DataFrame:
    """Select the ``keep`` columns and assemble the feature columns into a Spark ML ``features`` vector."""
    return df.select(*keep, array_to_vector(feature_array()).alias("features"))


def unpack_features(vectors_df: DataFrame) -> DataFrame:
    """Expand the ``features`` vector into one column per feature. The inverse of :func:`assemble_features`."""
    passthrough_cols = [name for name in vectors_df.columns if name != "features"]
    arrays_df = vectors_df.withColumn("features", unwrap_udt("features")["values"])
    return arrays_df.selectExpr(
        *passthrough_cols,
        *[f"features[{index}] AS {name}" for index, name in enumerate(FEATURES)],
    )


def _rescale_features(vectors_df: DataFrame, scale_factors: np.ndarray) -> DataFrame:
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(1 / scale_factors),
        inputCol="features",
        outputCol="scaled",
    )
    return scaler.transform(vectors_df).select("label", col("scaled").alias("features"))


def coalesce_small_input(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce partitions, without a shuffle, if the input is too small to use all cores."""
    n_partitions = math.ceil(n_rows / _MIN_ROWS_PER_TASK)
    return (
        df.coalesce(n_partitions)
        if n_partitions < df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def count_task_waves(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks each core must run to scan a training set, given the rows-per-task limit."""
    return math.ceil(
        n_rows
        / settings.TRAINING_ROWS_PER_TASK.read(spark)
        / spark.sparkContext.defaultParallelism
    )


def repartition_if_needed(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition ``df`` into even, bounded partitions if ``source_df`` is large or has an oversized partition.

    Spark splits files by compressed size and never within a row group, so one partition can hold most of a table.
    Encoded rows take several times their on-disk size, both in the cache and in the solver.
    """
    spark = df.sparkSession
    partition_sizes_df = source_df.groupBy(spark_partition_id()).count()
    n_rows, max_partition_rows = (
        partition_sizes_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    n_waves = count_task_waves(spark, n_rows)
    if n_waves > 1 or max_partition_rows > settings.TRAINING_ROWS_PER_TASK.read(spark):
        return df.repartition(n_waves * spark.sparkContext.defaultParallelism)
    return df


def fit_logistic(
    vectors_df: DataFrame,
    moments: ClassMoments,
    penalty: Penalty = Penalty(),
    max_iterations: int = CONVERGENCE_MAX_ITER,
    balanced: bool = True,
) -> LinearModel:
    """Fit on all rows. If ``balanced``, each class gets half the total weight; otherwise rows are weighted equally."""
    counts = moments.counts
    class_shares = moments.class_shares(balanced)
    stddevs = moments.deviation(balanced)
    coefficients = np.zeros(len(stddevs))
    non_constant_idx = np.flatnonzero(stddevs)

    # If no feature's gradient at zero exceeds the L1 penalty, the intercept-only model is optimal, so skip the fit.
    gradients = (
        class_shares.prod()
        * np.diff(moments.means, axis=0)[0, non_constant_idx]
        / stddevs[non_constant_idx]
    )
    if np.all(np.abs(gradients) <= penalty.l1):
        entropy = -float(class_shares @ np.log(class_shares))
        return LinearModel(
            math.log(class_shares[1] / class_shares[0]),
            coefficients.tolist(),
            stddevs.tolist(),
            [entropy],
        )
    if (moments.units > 1).any():
        vectors_df = _rescale_features(vectors_df, moments.units)
    if non_constant_idx.size < len(stddevs):
        # Drop constant features, because rounding can give them a tiny non-zero variance inside the solver.
        slicer = VectorSlicer(
            inputCol="features", outputCol="usable", indices=non_constant_idx.tolist()
        )
        vectors_df = slicer.transform(vectors_df).select(
            "label", col("usable").alias("features")
        )

    # Spark ML scales by sample standard deviations. Adjust the penalty to match the objective in the module docstring.
    correction = (
        1
        - class_shares[0] ** 2 / counts.n_good
        - class_shares[1] ** 2 / counts.n_default
    )
    l1 = penalty.l1 * math.sqrt(correction)
    l2 = penalty.l2 * correction
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=l1 + l2,
        elasticNetParam=l1 / (l1 + l2) if l1 else 0.0,
        maxIter=max_iterations,
        tol=TOLERANCE,
        aggregationDepth=3,
    )
    weighted_df = vectors_df.withColumn(
        "weight", counts.weight() if balanced else lit(1.0)
    )
    model = estimator.fit(coalesce_small_input(weighted_df, counts.n_rows))
    coefficients[non_constant_idx] = (
        model.coefficients.toArray() / moments.units[non_constant_idx]
    )
    return LinearModel(
        model.intercept,
        coefficients.tolist(),
        stddevs.tolist(),
        model.summary.objectiveHistory,
    )
