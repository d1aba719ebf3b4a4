"""Exact binary classification metrics, computed for any number of models at once.

The input has a ``score``, a ``label`` of 0 or 1, and key columns that identify the model. A row is predicted positive
when its score is at least the threshold. *Class-weighted* metrics give defaults and good loans the same total
weight, as the loan default model does.
"""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    when,
)

from loanlens.functions.numbers import safe_divide
from loanlens.operators.ordering import BLOCK_COLUMN, with_running_totals
from loanlens.sources.workspace import materialize

STANDARD_THRESHOLD = 0.5

# F1 values within this tolerance are treated as tied. Ties are broken by the highest threshold.
F1_TIE_TOLERANCE = 1e-12

_PROBABILITY_EPSILON = 1e-15


def class_count_aggs() -> list[Column]:
    """Return the aggregate expressions for the class counts ``n_default`` and ``n_good``."""
    return [
        count_if(col("label") == 1).alias("n_default"),
        count_if(col("label") == 0).alias("n_good"),
    ]


def threshold_prediction(score: Column, threshold: Column | float) -> Column:
    """Return 1 if the score is at least the threshold, otherwise 0."""
    return (score >= threshold).cast("int")


def weighted_f1(tpr: Column, fpr: Column) -> Column:
    """Return the F1 score with both classes weighted equally."""
    return 2 * tpr / (1 + tpr + fpr)


def is_valid_score_row() -> Column:
    """Return a predicate for backtest rows with a score between 0 and 1 and a known outcome."""
    return col("score").between(0, 1) & col("is_default").isin(0, 1)


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Return the valid backtest rows, with ``is_default`` renamed to ``label``."""
    return scores_df.filter(is_valid_score_row()).withColumnRenamed(
        "is_default", "label"
    )


class Curve:
    """The operating points of each model, one per distinct score in descending order.

    Rows are aggregated by score before sorting, so ties add no cost. The sort is partitioned into blocks, so a large
    model is not processed by a single task. All metrics are derived from the same points.
    """

    def __init__(self, counts_df: DataFrame, keys: Sequence[str] = ()):
        """Build the points from ``n_default`` and ``n_good`` per key and distinct ``score``."""
        self.keys = list(keys)
        count_cols = ["n_default", "n_good", "n_scores"]
        totals_df = with_running_totals(
            counts_df.withColumn("n_scores", lit(1)),
            keys,
            "score",
            count_cols,
            descending=True,
        )
        self.points = totals_df.select(
            *keys,
            BLOCK_COLUMN,
            col("running_n_scores").alias("point"),
            col("score").alias("threshold"),
            "n_default",
            "n_good",
            col("running_n_default").alias("tp"),
            col("running_n_good").alias("fp"),
            col("total_n_default").alias("all_defaults"),
            col("total_n_good").alias("all_good"),
        )

    @classmethod
    def of(
        cls, scored_df: DataFrame, keys: Sequence[str] = (), score: str = "score"
    ) -> "Curve":
        """Build a curve from scored, labelled rows."""
        return cls(
            scored_df.groupBy(*keys, col(score).alias("score")).agg(
                *class_count_aggs()
            ),
            keys,
        )

    def stored(self) -> "Curve":
        """Return a copy with materialized points, for callers that compute several metrics from one curve."""
        curve = copy(self)
        curve.points = materialize(self.points, "curve")
        return curve

    def _rates(self) -> DataFrame:
        both_classes_df = self.points.filter(
            (col("all_defaults") > 0) & (col("all_good") > 0)
        )
        rates_df = both_classes_df.withColumns(
            {
                "tpr": safe_divide("tp", "all_defaults"),
                "fpr": safe_divide("fp", "all_good"),
            }
        )
        return rates_df.withColumn("f1", weighted_f1(col("tpr"), col("fpr")))

    def roc(self) -> DataFrame:
        """Return the ROC curve, with the origin as point 0. Models with only one class are omitted."""
        return prepend_origin(self._rates(), self.keys, ["tp", "fp", "tpr", "fpr"])

    def auc(self, confusion_at: float | None = None) -> DataFrame:
        """Return ``n_default``, ``n_good`` and the AUC: the fraction of concordant default-good pairs, ties counting half.

        If ``confusion_at`` is given, the confusion counts at that threshold are computed in the same pass.
        """
        confusion_aggs = {} if confusion_at is None else _confusion_aggs(confusion_at)
        # Use doubles because the number of pairs overflows a 64-bit integer at a few billion rows.
        concordant_pairs = col("n_good") * (col("tp") - col("n_default") / 2)
        totals_df = self.points.groupBy(*self.keys).agg(
            coalesce(F.sum("n_default"), lit(0)).alias("n_default"),
            coalesce(F.sum("n_good"), lit(0)).alias("n_good"),
            F.sum(concordant_pairs).alias("_won"),
            *confusion_aggs.values(),
        )
        auc = safe_divide("_won", col("n_default").cast("double") * col("n_good"))
        return totals_df.select(
            *self.keys, "n_default", "n_good", auc.alias("auc"), *confusion_aggs
        )

    def f1_by_threshold(self) -> DataFrame:
        """Return class-weighted precision, recall and F1 at every threshold."""
        return self._rates().select(
            *self.keys,
            "threshold",
            safe_divide("tpr", col("tpr") + col("fpr")).alias("weighted_precision"),
            col("tpr").alias("weighted_recall"),
            "f1",
        )

    def best_f1(self) -> DataFrame:
        """Return the threshold that maximizes class-weighted F1, with its ``f1`` and confusion counts."""
        candidates_df = self._rates()
        # Filtering within each block first leaves only a few rows per model for the second window.
        for partition_cols in ([*self.keys, BLOCK_COLUMN], self.keys):
            max_f1 = F.max("f1").over(Window.partitionBy(*partition_cols))
            candidates_df = candidates_df.withColumn("_highest", max_f1).filter(
                col("f1") >= col("_highest") - F1_TIE_TOLERANCE
            )
        tn = (col("all_good") - col("fp")).alias("tn")
        fn = (col("all_defaults") - col("tp")).alias("fn")
        best_df = candidates_df.groupBy(*self.keys).agg(
            F.max(struct("threshold", "f1", "tp", "fp", tn, fn)).alias("best")
        )
        return best_df.filter(col("best").isNotNull()).select(*self.keys, "best.*")

    def confusion_at(self, threshold: float) -> DataFrame:
        """Return the confusion counts at a fixed threshold."""
        return self.points.groupBy(*self.keys).agg(*_confusion_aggs(threshold).values())

    def gains(self, parts: int = 10) -> DataFrame:
        """Return a gains table of rows and defaults per score quantile (``part``), riskiest first. Ties share a quantile."""
        n_higher = col("tp") + col("fp") - col("n_default") - col("n_good")
        quantile = (
            call_function(
                "div", n_higher * parts, col("all_defaults") + col("all_good")
            )
            + 1
        )
        return self.points.groupBy(*self.keys, quantile.cast("int").alias("part")).agg(
            F.sum(col("n_default") + col("n_good")).alias("n"),
            F.sum("n_default").alias("n_default"),
            F.min("threshold").alias("min_score"),
            safe_divide(F.max("tp"), F.max("all_defaults")).alias("captured"),
        )


def _confusion_aggs(threshold: float) -> dict[str, Column]:
    is_positive = col("threshold") >= threshold
    cells = {
        "tp": ("n_default", is_positive),
        "fp": ("n_good", is_positive),
        "tn": ("n_good", ~is_positive),
        "fn": ("n_default", ~is_positive),
    }
    return {
        name: F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)
        for name, (count_col, condition) in cells.items()
    }


def prepend_origin(
    points_df: DataFrame, keys: Sequence[str], metric_cols: Sequence[str]
) -> DataFrame:
    """Insert point 0, with a null threshold and all metrics set to zero, before point 1 of each curve."""
    point = struct("point", "threshold", *metric_cols)
    origin = struct(
        lit(0).alias("point"),
        lit(None).alias("threshold"),
        *[lit(0).alias(name) for name in metric_cols],
    )
    return points_df.select(
        *keys,
        inline(when(col("point") == 1, array(origin, point)).otherwise(array(point))),
    )


def confusion_counts(
    predictions_df: DataFrame, keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``tn`` and ``fn`` from the ``label`` and ``prediction`` columns."""
    cells = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
    count_aggs = [
        count_if((col("label") == label) & (col("prediction") == prediction)).alias(
            name
        )
        for name, (label, prediction) in cells.items()
    ]
    return predictions_df.groupBy(*keys).agg(*count_aggs)


def with_accuracy(confusion_df: DataFrame) -> DataFrame:
    """Add an ``accuracy`` column to confusion counts."""
    n_correct = col("tp") + col("tn")
    return confusion_df.withColumn(
        "accuracy", safe_divide(n_correct, n_correct + col("fp") + col("fn"))
    )


def calibration_curve(
    scored_df: DataFrame, keys: Sequence[str], bands: int = 10
) -> DataFrame:
    """Compute the mean score, observed default rate and log loss in equal-width score bands."""
    band = least(floor(col("score") * bands), lit(bands - 1)).cast("int")
    likelihood = when(col("label") == 1, col("score")).otherwise(1 - col("score"))
    return scored_df.groupBy(*keys, band.alias("band")).agg(
        count("*").alias("n"),
        avg("score").alias("mean_score"),
        avg("label").alias("default_rate"),
        avg(-log(greatest(likelihood, lit(_PROBABILITY_EPSILON)))).alias("log_loss"),
    )
