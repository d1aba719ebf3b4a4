"""Calibrate model scores to default probabilities using exact isotonic regression.

The fit is the non-decreasing step function with the least squared error. The pool adjacent violators algorithm (PAVA)
merges neighbouring scores into steps until their default rates are strictly increasing. The result does not depend on
the merge order, so blocks of scores are pooled in parallel and their few remaining steps are then pooled together.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from loanlens.operators.joins import lookup_join
from loanlens.operators.ordering import (
    BLOCK_COLUMN,
    split_into_range_blocks,
    with_bucket_index,
)
from loanlens.sources.workspace import materialize

# Number of adjacent blocks that one task merges in each round.
_FAN_IN = 32


def fit_isotonic(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit an isotonic step function for each group of ``keys``, from rows with a ``score`` and a ``label`` of 0 or 1.

    Each step has a ``low`` and ``high`` score, a row count ``n``, ``n_default``, and its default rate as ``probability``.
    """
    counts_df = scored_df.groupBy(*keys, "score").agg(
        count("*").alias("n"), F.sum("label").alias("n_default")
    )
    blocks_df, n_blocks = split_into_range_blocks(
        materialize(counts_df, "score-counts"), col("score")
    )
    steps = blocks_df.withColumns({"low": col("score"), "high": col("score")}).drop(
        "score"
    )
    steps = steps.groupBy(*keys, BLOCK_COLUMN).applyInArrow(
        _pool_adjacent_violators, steps.schema
    )
    while n_blocks > 1:
        n_blocks = -(-n_blocks // _FAN_IN)
        merged_blocks_df = steps.withColumn(
            BLOCK_COLUMN, (col(BLOCK_COLUMN) / _FAN_IN).cast("int")
        )
        steps = merged_blocks_df.groupBy(*keys, BLOCK_COLUMN).applyInArrow(
            _pool_adjacent_violators, merged_blocks_df.schema
        )
    return steps.select(
        *keys,
        "low",
        "high",
        "n",
        "n_default",
        (col("n_default") / col("n")).alias("probability")
    )


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    steps = steps.sort_by("low")
    cum_rows, cum_defaults = [
        np.append(0, steps[count_col].to_numpy().cumsum())
        for count_col in ("n", "n_default")
    ]
    boundaries = _find_monotonic_boundaries(cum_rows, cum_defaults)
    pooled = {
        "high": steps["high"].take(boundaries[1:] - 1),
        "n": np.diff(cum_rows[boundaries]),
    }
    pooled["n_default"] = np.diff(cum_defaults[boundaries])
    return pa.table(
        {
            name: pooled.get(name, steps[name].take(boundaries[:-1]))
            for name in steps.column_names
        }
    )


def _find_monotonic_boundaries(
    cum_rows: np.ndarray, cum_defaults: np.ndarray
) -> np.ndarray:
    """Given cumulative counts, return the step boundary indices left after pooling to strictly increasing rates."""
    boundaries = np.arange(len(cum_rows))
    prev_count = np.inf
    # Vectorized pooling is fast while there are many violators. A single stack-based pass then handles the rest.
    while 2 < len(boundaries) < 0.9 * prev_count:
        rates = np.diff(cum_defaults[boundaries]) / np.diff(cum_rows[boundaries])
        prev_count = len(boundaries)
        boundaries = boundaries[
            np.concatenate([[True], rates[1:] > rates[:-1], [True]])
        ]

    def default_rate(start: int, end: int) -> float:
        return (cum_defaults[end] - cum_defaults[start]) / (
            cum_rows[end] - cum_rows[start]
        )

    stack = []
    for boundary in boundaries:
        while len(stack) > 1 and default_rate(stack[-2], stack[-1]) >= default_rate(
            stack[-1], boundary
        ):
            stack.pop()
        stack.append(boundary)
    return np.array(stack)


def with_calibrated_probability(
    scores_df: DataFrame, steps: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the calibrated ``probability`` of each ``score``, using the materialized ``steps``.

    ``scores_df`` must be read directly from files. Probabilities are linearly interpolated between steps and clamped
    outside the fitted range. They are null for null scores and for groups without steps. Each row's step is found by
    binary search, so the rows are never sorted.
    """
    knots_df = steps.select(
        *keys,
        explode(array_distinct(array("low", "high"))).alias("score"),
        "probability"
    )
    sorted_knots_df = knots_df.groupBy(*keys).agg(
        sort_array(collect_list(struct("score", "probability"))).alias("line")
    )
    mappings_df = sorted_knots_df.select(
        *keys,
        col("line.score").alias("_scores"),
        col("line.probability").alias("_levels")
    )
    mappings_df = materialize(mappings_df, "mappings")
    max_knots = mappings_df.agg(F.max(size("_scores"))).first()[0] or 0

    joined_df = lookup_join(scores_df, mappings_df, keys, from_files=True)
    index = col("_at")
    joined_df = with_bucket_index(
        joined_df, col("_scores"), max_knots, col("score"), "_at"
    )
    (x0, x1), (y0, y1) = [
        (get(name, index), get(name, index + 1)) for name in ("_scores", "_levels")
    ]
    increment = when(col("score") > x0, (y1 - y0) * ((col("score") - x0) / (x1 - x0)))
    probability = when(col("score").isNotNull(), y0 + coalesce(increment, lit(0.0)))
    return joined_df.withColumn("probability", probability).drop(
        "_scores", "_levels", "_at"
    )
