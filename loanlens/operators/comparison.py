"""Pairwise comparison of model AUCs using the paired test of DeLong et al. (1988).

For a given model, the *placement value* of a default is the fraction of good loans that score lower, and that of a
good loan is the fraction of defaults that score higher, with ties counting as half. The AUC is the mean placement
value, so the AUC difference between two models is a mean of per-loan differences and has a standard error. Placement
values are derived from exact curves, which avoids a cross join of loans.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from loanlens.functions.numbers import safe_divide
from loanlens.operators.curves import Curve, class_count_aggs
from loanlens.operators.joins import lookup_join
from loanlens.sources.workspace import materialize

# Critical z-value for a two-sided test at the 5% significance level.
CRITICAL_Z = 1.96

_PAIR_COLUMNS = ["model_a", "model_b"]
_CLASSES = ("default", "good")
_EXACT_INTEGER_TYPE = "decimal(38,0)"


def compare_model_pairs(
    scored_df: DataFrame, critical_z: float = CRITICAL_Z
) -> DataFrame:
    """Run the DeLong test for every pair of models on the loans that both have scored.

    The input needs ``loan_id``, ``model_name``, ``score`` and ``label``. Duplicates resolve to the maximum score per
    loan and model and the maximum label per loan. Each output row has ``n_default``, ``n_good``, both AUCs, the
    ``std_error`` of their difference, and the ``better`` model if the difference exceeds ``critical_z`` standard errors.
    AUCs require at least one loan of each class and the standard error at least two; otherwise they are null.
    """
    counts_df = materialize(
        _build_score_pairs(scored_df)
        .groupBy(*_PAIR_COLUMNS, "score_a", "score_b")
        .agg(*class_count_aggs()),
        "pairs",
    )
    placements_df = materialize(_compute_placement_values(counts_df), "placements")
    for side in "ab":
        renames = {name: f"{name}_{side}" for name in ("score", *_CLASSES)}
        side_df = (
            placements_df.filter(col("side") == side)
            .drop("side")
            .withColumnsRenamed(renames)
        )
        counts_df = lookup_join(
            counts_df,
            side_df,
            [*_PAIR_COLUMNS, f"score_{side}"],
            "inner",
            from_files=side == "a",
        )

    # Sum as exact integers so that models with identical rankings get a difference and standard error of exactly zero.
    sum_aggs = [
        F.sum(
            col("n_default").cast(_EXACT_INTEGER_TYPE) * col(f"default_{side}")
        ).alias(f"won_{side}")
        for side in "ab"
    ]
    for class_name in _CLASSES:
        n = col(f"n_{class_name}")
        diff = (col(f"{class_name}_a") - col(f"{class_name}_b")).cast(
            _EXACT_INTEGER_TYPE
        )
        sum_aggs += [
            F.sum(n).alias(f"n_{class_name}"),
            F.sum(n * diff * diff).alias(f"squares_{class_name}"),
        ]
    totals_df = (
        counts_df.groupBy(*_PAIR_COLUMNS)
        .agg(*sum_aggs)
        .withColumn("lead", col("won_a") - col("won_b"))
    )

    n_default = col("n_default").cast("double")
    n_good = col("n_good").cast("double")
    variance = (
        _placement_variance("default") / (2 * n_good) ** 2 / n_default
        + _placement_variance("good") / (2 * n_default) ** 2 / n_good
    )
    stats_df = totals_df.withColumn(
        "std_error", when(least(n_default, n_good) >= 2, sqrt(variance))
    )
    normalized = {
        name: safe_divide(col(name).cast("double"), 2 * n_default * n_good)
        for name in ("won_a", "won_b", "lead")
    }
    margin = critical_z * col("std_error")
    better_model = when(normalized["lead"] > margin, col("model_a")).when(
        -normalized["lead"] > margin, col("model_b")
    )
    auc_cols = [normalized[f"won_{side}"].alias(f"auc_{side}") for side in "ab"]
    return stats_df.select(
        *_PAIR_COLUMNS,
        "n_default",
        "n_good",
        *auc_cols,
        "std_error",
        better_model.alias("better"),
    )


def _build_score_pairs(scored_df: DataFrame) -> DataFrame:
    """Return one row per loan and model pair, deduplicating first so that each loan's array has one entry per model."""
    deduped_df = scored_df.groupBy("loan_id", "model_name").agg(
        F.max("score").alias("score"), F.max("label").alias("label")
    )
    model_scores = sort_array(collect_list(struct("model_name", "score"))).alias(
        "entries"
    )
    loans_df = deduped_df.groupBy("loan_id").agg(
        F.max("label").alias("label"), model_scores
    )
    exploded_df = loans_df.select(
        "label", "entries", posexplode("entries").alias("place", "a")
    )
    pairs_df = exploded_df.select(
        "label",
        "a",
        explode(F.slice("entries", col("place") + 2, size("entries"))).alias("b"),
    )
    return pairs_df.select("label", "a.*", "b.*").toDF(
        "label", "model_a", "score_a", "model_b", "score_b"
    )


def _compute_placement_values(counts_df: DataFrame) -> DataFrame:
    """Compute the ``default`` and ``good`` placement values per model pair, ``side`` and ``score``.

    Values are loan counts rather than fractions, and are doubled so that they remain integers when there are ties.
    """
    side_scores = array(
        *[
            struct(lit(side).alias("side"), col(f"score_{side}").alias("score"))
            for side in "ab"
        ]
    )
    grouped = counts_df.select("*", inline(side_scores)).groupBy(
        *_PAIR_COLUMNS, "side", "score"
    )
    curve = Curve(
        grouped.agg(
            *[
                F.sum(f"n_{class_name}").alias(f"n_{class_name}")
                for class_name in _CLASSES
            ]
        ),
        [*_PAIR_COLUMNS, "side"],
    )
    return curve.points.select(
        *_PAIR_COLUMNS,
        "side",
        col("threshold").alias("score"),
        (2 * (col("all_good") - col("fp")) + col("n_good")).alias("default"),
        (2 * col("tp") - col("n_default")).alias("good"),
    )


def _placement_variance(class_name: str) -> Column:
    """Return the sample variance of the placement value differences for one class.

    The differences sum to the same ``lead`` for both classes. The integer part of their mean is subtracted in exact
    arithmetic to avoid catastrophic cancellation in floating point.
    """
    n = col(f"n_{class_name}")
    diff_sum = col("lead")
    quotient = call_function("div", diff_sum, n)
    remainder = diff_sum % n
    shifted_sum_squares = (
        col(f"squares_{class_name}") - quotient * (diff_sum + remainder)
    ).cast("double")
    return (shifted_sum_squares - remainder.cast("double") ** 2 / n) / (n - 1)
