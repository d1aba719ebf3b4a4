"""One default model per portfolio segment, for any number of segments.

Segments are fitted in batches, with one run of Spark ML's solver per batch. Each segment gets the same total weight and
its own block of a sparse feature vector, holding its standardised features and an intercept indicator. The joint
objective is then the mean of the per-segment objectives, so minimising it minimises each of them. Rows need not be
partitioned by segment: a segment with a third of the portfolio is spread across tasks, and a thousand small segments
need no more jobs than one.

Segment data stays in DataFrames throughout. Only the coefficients of running fits are held in driver memory.
"""

import math
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log1p,
    map_from_arrays,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from loanlens import settings
from loanlens.functions.constants import constant_array
from loanlens.model.features import FeatureEncoder
from loanlens.model.logistic import (
    MAX_UNSCALED_VALUE,
    TOLERANCE,
    CONVERGENCE_MAX_ITER,
    Penalty,
    repartition_if_needed,
    coalesce_small_input,
)
from loanlens.model.training import encode_labelled
from loanlens.operators.curves import Curve, class_count_aggs
from loanlens.operators.joins import null_safe_join, lookup_join
from loanlens.operators.ordering import with_row_number
from loanlens.parallel import parallel_map
from loanlens.schema import FEATURES
from loanlens.sources.workspace import materialize, scratch_path, create_small_df

MIN_ROWS_PER_CLASS = 30

_BLOCK_WIDTH = len(FEATURES) + 1

# The solver penalises every column. An indicator this large scales the intercept's penalty down about a billionfold.
_INDICATOR_VALUE = 2.0**30

# Features are also summarised after dividing by this factor, in case squaring the raw values would overflow.
_LARGE_SCALE_FACTOR = 2.0**600

# Cluster cores budgeted per fit when deciding how many fits to run concurrently.
_CORES_PER_FIT = 16

_MODEL_SCHEMA = (
    "segment string, intercept double, coefficients array<double>, penalty double"
)
_SOLUTION_SCHEMA = "number long, shift double, scaled array<double>"
_VECTOR_SCHEMA = (
    StructType()
    .add("label", "integer")
    .add("weight", "double")
    .add("features", VectorUDT())
)


def encode_segment_rows(loans_df: DataFrame, segment_col: str) -> DataFrame:
    """Encode the labelled loans using table-wide modes and category ranks, with ``segment_col`` as ``segment``."""
    segmented_df = loans_df.withColumn("segment", col(segment_col).cast("string"))
    return repartition_if_needed(
        encode_labelled(segmented_df, FeatureEncoder.fit(loans_df), ["segment"]),
        loans_df,
    )


def count_segment_classes(df: DataFrame) -> DataFrame:
    """Return a materialised table of ``n_default`` and ``n_good`` per ``segment``."""
    return materialize(df.groupBy("segment").agg(*class_count_aggs()), "segment-sizes")


def fit_segments(
    df: DataFrame,
    class_counts_df: DataFrame,
    penalty: Penalty = Penalty(),
    min_rows_per_class: int = MIN_ROWS_PER_CLASS,
) -> DataFrame:
    """Fit each segment with enough rows of both classes and return its ``intercept``, ``coefficients`` and ``penalty``.

    ``df`` must contain ``segment``, ``label`` and the features. Class weights and standard deviations are per segment.
    """
    spark = df.sparkSession
    eligible_df = class_counts_df.filter(
        least("n_default", "n_good") >= max(min_rows_per_class, 1)
    )
    n_segments, n_rows = eligible_df.agg(
        count("*"), F.sum(col("n_default") + col("n_good"))
    ).first()
    if not n_segments:
        return create_small_df(spark, [], _MODEL_SCHEMA)
    n_fits = math.ceil(n_segments / settings.SEGMENTS_PER_FIT.read(spark))
    per_fit = math.ceil(n_segments / n_fits)
    numbered_df = with_row_number(
        null_safe_join(eligible_df, _scales(df), ["segment"]),
        [],
        [col("segment")],
        "number",
    )
    scales_df = materialize(numbered_df, "segment-scales")

    vectors_path = scratch_path(spark, "segment-vectors")
    solutions_path = scratch_path(spark, "segment-solutions")
    blocks_df = _build_block_vectors(
        lookup_join(df, scales_df, ["segment"], "inner"), per_fit
    )
    # Rebalance so that each fit's partition has a few files instead of one small file per task.
    (blocks_df.hint("rebalance", "fit") if n_fits > 1 else blocks_df).write.partitionBy(
        "fit"
    ).parquet(vectors_path)

    def fit_batch(fit_id: int) -> None:
        batch_df = coalesce_small_input(
            spark.read.schema(_VECTOR_SCHEMA).parquet(f"{vectors_path}/fit={fit_id}"),
            n_rows // n_fits,
        )
        segment_ids = range(n_segments)[fit_id * per_fit : (fit_id + 1) * per_fit]
        _solve_segments(batch_df, segment_ids, penalty).coalesce(1).write.parquet(
            f"{solutions_path}/fit={fit_id}"
        )

    parallel_map(
        spark,
        fit_batch,
        range(n_fits),
        threads=max(2, spark.sparkContext.defaultParallelism // _CORES_PER_FIT),
    )
    return _unstandardise_solutions(
        scales_df.join(
            spark.read.schema(_SOLUTION_SCHEMA).parquet(solutions_path), "number"
        ),
        penalty,
    )


def _scales(df: DataFrame) -> DataFrame:
    """Compute the feature ``means`` and standard ``deviations`` per segment under balanced class weights."""
    metrics = "mean", "variance", "min", "max"
    raw_and_scaled_sql = ", ".join(
        [*FEATURES, *[f"{name} / {_LARGE_SCALE_FACTOR!r}D" for name in FEATURES]]
    )
    summary = Summarizer.metrics(*metrics).summary(
        array_to_vector(F.expr(f"array({raw_and_scaled_sql})"))
    )
    class_stats_df = df.groupBy("segment", "label").agg(
        count("*").alias("n"), summary.alias("summary")
    )
    stats_struct = struct(
        "n",
        *[vector_to_array(col("summary")[metric]).alias(metric) for metric in metrics],
    )
    segment_stats_df = class_stats_df.groupBy("segment").agg(
        collect_list(stats_struct).alias("classes")
    )
    class_a = get("classes", 0)
    class_b = get("classes", 1)

    def mean(i: Column) -> Column:
        return (class_a["mean"][i] + class_b["mean"][i]) / 2

    def stddev(i: Column) -> Column:
        within_variance = (
            sum(
                stats["variance"][i] * (stats["n"] - 1) / stats["n"]
                for stats in (class_a, class_b)
            )
            / 2
        )
        half_mean_diff = (class_a["mean"][i] - class_b["mean"][i]) / 2
        is_non_constant = greatest(class_a["max"][i], class_b["max"][i]) > least(
            class_a["min"][i], class_b["min"][i]
        )
        return when(
            is_non_constant, sqrt(within_variance + half_mean_diff * half_mean_diff)
        ).otherwise(0.0)

    def needs_rescaling(i: Column) -> Column:
        abs_bounds = [
            F.abs(stats[bound][i])
            for stats in (class_a, class_b)
            for bound in ("min", "max")
        ]
        return greatest(*abs_bounds) > MAX_UNSCALED_VALUE

    def map_features(stat_fn: Callable[[Column], Column]) -> Column:
        return transform(
            sequence(lit(0), lit(len(FEATURES) - 1)),
            lambda i: when(
                needs_rescaling(i), stat_fn(i + len(FEATURES)) * _LARGE_SCALE_FACTOR
            ).otherwise(stat_fn(i)),
        )

    return segment_stats_df.select(
        "segment",
        map_features(mean).alias("means"),
        map_features(stddev).alias("deviations"),
    )


def _build_block_vectors(df: DataFrame, per_fit: int) -> DataFrame:
    """Return ``fit``, ``label``, ``weight`` and ``features``, the last in Spark's sparse vector storage format."""
    value_exprs = [
        f"coalesce(try_divide({name} - means[{i}], deviations[{i}]), 0)"
        for i, name in enumerate(FEATURES)
    ]
    # Repeat each expression so that subexpression elimination generates a separate method for it. A single method
    # would be too large for the JVM to compile.
    value_exprs = [f"least({expr}, {expr})" for expr in value_exprs]
    offset = f"int(number % {per_fit}) * {_BLOCK_WIDTH}"
    return df.selectExpr(
        f"number div {per_fit} AS fit",
        "int(label) AS label",
        "0.5D / if(label = 1, n_default, n_good) AS weight",
        f"""struct(0Y AS type, {per_fit * _BLOCK_WIDTH} AS size, sequence({offset}, {offset} + {len(value_exprs)}) AS indices,
                   array({", ".join(value_exprs)}, {_INDICATOR_VALUE!r}D) AS values) AS features""",
    )


def _solve_segments(
    vectors_df: DataFrame, segment_ids: range, penalty: Penalty
) -> DataFrame:
    """Fit a batch, returning each segment's ``number``, log odds at its means (``shift``) and scaled coefficients."""
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        standardization=False,
        regParam=penalty.strength / len(segment_ids),
        elasticNetParam=penalty.l1_share,
        maxIter=CONVERGENCE_MAX_ITER,
        # The solver checks the root mean square of the segment gradients, so tighten the tolerance to bound the largest.
        tol=TOLERANCE / math.sqrt(len(segment_ids)),
        aggregationDepth=3,
    )
    model = estimator.fit(vectors_df)
    blocks = model.coefficients.toArray().reshape(-1, _BLOCK_WIDTH).tolist()
    rows = [
        (segment_id, model.intercept + block[-1] * _INDICATOR_VALUE, block[:-1])
        for segment_id, block in zip(segment_ids, blocks)
    ]
    return create_small_df(vectors_df.sparkSession, rows, _SOLUTION_SCHEMA)


def _unstandardise_solutions(solutions_df: DataFrame, penalty: Penalty) -> DataFrame:
    coefficients = zip_with(
        "scaled",
        "deviations",
        lambda b, stddev: coalesce(try_divide(b, stddev), lit(0.0)),
    )
    centring_terms = zip_with("coefficients", "means", lambda b, mean: b * mean)
    penalty_term = aggregate(
        "scaled",
        lit(0.0),
        lambda acc, b: acc + penalty.l1 * F.abs(b) + penalty.l2 / 2 * b * b,
    )
    intercept = aggregate(centring_terms, col("shift"), lambda acc, term: acc - term)
    return solutions_df.withColumn("coefficients", coefficients).select(
        "segment",
        intercept.alias("intercept"),
        "coefficients",
        penalty_term.alias("penalty"),
    )


def evaluate_segments(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute the ``objective`` and ``auc`` of each stored model on its segment's rows in a single pass."""
    terms = [f"coefficients[{index}] * {name}" for index, name in enumerate(FEATURES)]
    log_odds = F.expr(" + ".join(["intercept", *terms])).alias("score")
    curve = Curve.of(
        lookup_join(df, models_df, ["segment"], "inner").select(
            "segment", "label", log_odds
        ),
        ["segment"],
    )

    def mean_log_loss(count_col: str, neg_margin: Column) -> Column:
        return F.sum(
            col(count_col)
            * (greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin))))
        ) / F.sum(count_col)

    loss = (
        mean_log_loss("n_default", -col("threshold"))
        + mean_log_loss("n_good", col("threshold"))
    ) / 2
    losses_df = curve.points.groupBy("segment").agg(loss.alias("loss"))
    metrics_df = null_safe_join(
        null_safe_join(curve.auc(), losses_df, ["segment"]), models_df, ["segment"]
    )
    return metrics_df.select(
        "segment", (col("loss") + col("penalty")).alias("objective"), "auc"
    )


def explode_coefficients(models_df: DataFrame) -> DataFrame:
    """Return one row of ``segment``, ``term`` and ``coefficient`` for each feature and the intercept."""
    values = concat("coefficients", array("intercept"))
    coefficient_map = map_from_arrays(
        constant_array([*FEATURES, "intercept"], "string"), values
    )
    return models_df.select(
        "segment", explode(coefficient_map).alias("term", "coefficient")
    )
