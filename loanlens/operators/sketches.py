"""Approximate aggregations using mergeable sketches of bounded size. Only sketches are shuffled, never the rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from loanlens.functions.constants import constant_array
from loanlens.functions.numbers import number, safe_divide
from loanlens.operators.counting import unpivot_columns
from loanlens.operators.curves import class_count_aggs, weighted_f1, prepend_origin
from loanlens.operators.joins import lookup_join
from loanlens.sources.workspace import materialize

# The KLL sketch is exact up to this many values; beyond that its rank error is about 0.02%.
_QUANTILE_SKETCH_SIZE = 16_384

# 2**14 HLL registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# With this many counters, a frequent-items sketch overestimates by at most 0.022% of the total count.
_MAX_ITEMS_TRACKED = 10_000

# Number of intermediate groups per key in the first aggregation stage.
_MERGE_GROUPS = 1024

# Quantiles used to approximate each class's scores, and binary search steps used to bin scores for a plotted curve.
_SCORES_PER_CLASS = 2_000
_CURVE_BISECTION_STEPS = 10

# A partial aggregate over rows, and a function that builds the aggregate to merge its results.
TwoStageAgg = tuple[Column, Callable[[str], Column]]


def _aggregate_two_stage(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, TwoStageAgg]
) -> DataFrame:
    """Aggregate in two stages, so that a single task does not receive a key's sketch from every input partition."""
    grouped = df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        *keys, "_group"
    )
    partial = grouped.agg(
        *[partial_agg.alias(name) for name, (partial_agg, _) in aggs.items()]
    )
    return partial.groupBy(*keys).agg(
        *[merge(name).alias(name) for name, (_, merge) in aggs.items()]
    )


def _count_agg(value: Column | str) -> TwoStageAgg:
    return count(value), F.sum


def _ranks(value: Column | str) -> TwoStageAgg:
    return kll_sketch_agg_double(
        value, _QUANTILE_SKETCH_SIZE
    ), lambda name: kll_merge_agg_double(name, _QUANTILE_SKETCH_SIZE)


def _sketch_quantiles(
    sketch_column: str, count_column: str, probabilities: Sequence[float]
) -> Column:
    """Return quantiles from a KLL sketch built by :func:`_ranks`, or null if the sketch is empty."""
    return when(
        col(count_column) > 0,
        kll_sketch_get_quantile_double(
            sketch_column, constant_array(probabilities, "double")
        ),
    )


def _merge_hll_sketches(name: str) -> Column:
    return hll_union_agg(name, True)


def _top_k_agg(column: str) -> TwoStageAgg:
    max_items = lit(_MAX_ITEMS_TRACKED)
    partial_agg = call_function("approx_top_k_accumulate", col(column), max_items)
    return partial_agg, lambda name: call_function(
        "approx_top_k_combine", col(name), max_items
    )


def _estimate_top_k(sketch_column: str, k: int) -> Column:
    return call_function("approx_top_k_estimate", col(sketch_column), lit(k))


def estimate_quantiles(
    df: DataFrame, value: Column, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact non-null count ``n`` and approximate quantile ``value`` per group and ``percentile``.

    Quantiles are always input values, never interpolated.
    """
    values = df.select(*keys, value.alias("value"))
    sketches = _aggregate_two_stage(
        values, keys, {"n": _count_agg("value"), "ranks": _ranks("value")}
    )
    quantiles = _sketch_quantiles(
        "ranks", "n", [percentile / 100 for percentile in percentiles]
    )
    by_percentile = map_from_arrays(constant_array(percentiles, "int"), quantiles)
    return sketches.select(
        *keys, "n", explode(by_percentile).alias("percentile", "value")
    ).select(*keys, "percentile", "n", "value")


def estimate_distinct_counts(df: DataFrame, column: str, key: str) -> DataFrame:
    """Return the exact row count ``n`` and approximate ``n_distinct`` per key, plus a total row marked ``is_total``."""
    hll_agg = hll_sketch_agg(column, _HLL_LG_CONFIG_K), _merge_hll_sketches
    per_key = _aggregate_two_stage(
        df, [key], {"n": _count_agg("*"), "registers": hll_agg}
    )
    total = per_key.agg(
        coalesce(F.sum("n"), lit(0)).alias("n"),
        _merge_hll_sketches("registers").alias("registers"),
    )
    combined = per_key.withColumn("is_total", lit(False)).unionByName(
        total.withColumn("is_total", lit(True)), allowMissingColumns=True
    )
    return combined.select(
        "is_total", key, "n", hll_sketch_estimate("registers").alias("n_distinct")
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.001
) -> DataFrame:
    """Return every value that makes up at least ``min_share`` of the column, with its count as ``n_estimate``.

    Counts are never underestimated, so there are no false negatives. Values just below the threshold may be included.
    """
    if not 0.0005 <= min_share <= 1:
        raise ValueError("the share must lie between 0.0005 and 1")
    # Group by a constant so that empty input yields no rows; a global aggregate would yield an unusable sketch.
    non_null = df.filter(col(column).isNotNull()).withColumn("_all", lit(0))
    sketch = _aggregate_two_stage(
        non_null, ["_all"], {"n": _count_agg("*"), "frequent": _top_k_agg(column)}
    )
    estimates = sketch.select(
        "n", inline(_estimate_top_k("frequent", int(2 / min_share)))
    )
    heavy_hitters = estimates.filter(col("count") / col("n") >= min_share)
    return heavy_hitters.select(
        col("item").alias(column), col("count").alias("n_estimate")
    )


def estimate_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_numbers``, the approximate ``mode_value`` and its count ``n_estimate`` per ``column_name``."""
    # The explode prevents pushdown of the null filter, so each value is parsed only once.
    parsed = unpivot_columns(df, columns).select(
        "column_name", explode(array(number("value"))).alias("number")
    )
    aggs = {
        "n": _count_agg("*"),
        "smallest": (F.min("number"), F.min),
        "frequent": _top_k_agg("number"),
    }
    sketches = _aggregate_two_stage(
        parsed.filter(col("number").isNotNull()), ["column_name"], aggs
    )
    # If no count exceeds the sketch's error bound, all values are about equally rare, so fall back to the minimum.
    return sketches.withColumn("top", get(_estimate_top_k("frequent", 1), 0)).select(
        "column_name",
        col("n").alias("n_numbers"),
        coalesce("top.item", "smallest").alias("mode_value"),
        coalesce("top.count", lit(1)).alias("n_estimate"),
    )


def estimate_auc_and_threshold(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each model's ``auc``, best ``threshold`` and class-weighted ``f1`` to about 0.001 in a single scan.

    Each class's scores are approximated by evenly spaced quantiles, to which the exact formulas are applied.
    The result also includes the row count ``n``.
    """
    class_sketches = _aggregate_two_stage(
        scored,
        [*keys, "label"],
        {"n": _count_agg("*"), "ranks": _ranks(col("score") + 0.0)},
    )
    probabilities = [
        (index + 0.5) / _SCORES_PER_CLASS for index in range(_SCORES_PER_CLASS)
    ]
    scores = posexplode(_sketch_quantiles("ranks", "n", probabilities)).alias(
        "index", "score"
    )
    quantiles = class_sketches.select(*keys, "label", "n", scores)
    # Take each class's row count from its first quantile only, so it is counted once.
    row_count = F.sum(when(col("index") == 0, col("n"))).alias("n")
    points = _roc_from_binned_counts(
        quantiles.groupBy(*keys, "score").agg(row_count, *class_count_aggs()), keys
    )

    concordant_pairs = col("n_good") * (col("tp") - col("n_default") / 2)
    best_f1 = F.max(
        struct(weighted_f1(col("tpr"), col("fpr")).alias("f1"), "score")
    ).alias("best")
    auc = (F.sum(concordant_pairs) / _SCORES_PER_CLASS**2).alias("auc")
    result = points.groupBy(*keys).agg(F.sum("n").alias("n"), auc, best_f1)
    return result.select(
        *keys, "n", "auc", col("best.score").alias("threshold"), "best.f1"
    )


def downsample_roc(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Downsample each model's ROC curve to about 1,000 exact points, with an AUC within 0.0012 of the full curve's.

    Scores are binned by the quantiles of the good loans' scores. A score that spans several quantiles gets its own
    bin, so no step between points merges distinct scores covering more than 0.24% of the good loans.
    """
    n_bins = 2**_CURVE_BISECTION_STEPS
    good_sketches = _aggregate_two_stage(
        scored.filter(col("label") == 0),
        keys,
        {"n": _count_agg("*"), "ranks": _ranks("score")},
    )
    boundaries = good_sketches.select(
        *keys,
        _sketch_quantiles(
            "ranks", "n", [index / n_bins for index in range(1, n_bins)]
        ).alias("cuts"),
    )
    joined = lookup_join(
        scored.select(*keys, "score", "label"),
        materialize(boundaries, "score-cuts"),
        keys,
        "inner",
    )

    # Binary search: after the last step, `cell` is the number of boundaries at or below the score.
    binned = joined.withColumn("cell", lit(0))
    for step in [2**bit for bit in reversed(range(_CURVE_BISECTION_STEPS))]:
        binned = binned.withColumn(
            "cell", expr(f"if(cuts[cell + {step - 1}] <= score, cell + {step}, cell)")
        )
    is_common_score = (
        get("cuts", col("cell") - 2).eqNullSafe(col("score")).alias("is_common_score")
    )
    counts = binned.groupBy(*keys, "cell", is_common_score).agg(
        F.min("score").alias("score"), *class_count_aggs()
    )
    return prepend_origin(
        _roc_from_binned_counts(counts, keys).withColumnRenamed("score", "threshold"),
        keys,
        ["tpr", "fpr"],
    )


def _roc_from_binned_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute TPR and FPR from at most a few thousand bins per model. Models missing a class are dropped."""
    window = Window.partitionBy(*keys).orderBy(desc("score"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    points = counts.select(
        "*",
        row_number().over(window).alias("point"),
        F.sum("n_default").over(running_window).alias("tp"),
        safe_divide(
            F.sum("n_default").over(running_window),
            F.sum("n_default").over(total_window),
        ).alias("tpr"),
        safe_divide(
            F.sum("n_good").over(running_window), F.sum("n_good").over(total_window)
        ).alias("fpr"),
    )
    return points.filter(col("tpr").isNotNull() & col("fpr").isNotNull())
