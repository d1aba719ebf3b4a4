"""Adverse action reason codes for loans flagged by the default model, which lenders must give declined applicants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, sort_array, when

from loanlens.model.logistic import LinearModel
from loanlens.operators.curves import STANDARD_THRESHOLD
from loanlens.schema import FEATURES

# Sorting these structs in ascending order puts the largest effect first and breaks ties by feature name.
_REASONS_SCHEMA = "array<struct<negated_effect: double, feature: string>>"


def compute_reason_codes(
    features_df: DataFrame,
    model: LinearModel,
    baseline: Sequence[float],
    threshold: float = STANDARD_THRESHOLD,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` risk-increasing features for each flagged loan, given ``loan_id`` and feature columns.

    A feature's ``effect`` is its contribution to the log odds relative to its ``baseline`` value. Only positive
    effects are reported. Rows are processed independently, so no shuffle is needed.
    """
    effect_exprs = [
        f"struct({coefficient!r}D * ({float(baseline_value)!r}D - {name}), '{name}')"
        for name, coefficient, baseline_value in zip(
            FEATURES, model.coefficients, baseline, strict=True
        )
        if coefficient
    ]
    top_effects = F.slice(
        sort_array(
            array(*[F.expr(expr) for expr in effect_exprs]).cast(_REASONS_SCHEMA)
        ),
        1,
        k,
    )
    scored_df = features_df.withColumn("probability", model.probability())
    reasons = posexplode(when(col("probability") >= threshold, top_effects)).alias(
        "index", "reason"
    )
    return (
        scored_df.select("loan_id", "probability", reasons)
        .filter(col("reason.negated_effect") < 0)
        .select(
            "loan_id",
            "probability",
            (col("index") + 1).alias("position"),
            "reason.feature",
            (-col("reason.negated_effect")).alias("effect"),
        )
    )
