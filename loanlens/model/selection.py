"""Model selection for the default model. Candidates share one prepared training set and are fitted concurrently."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    first,
    inline,
    lit,
    struct,
)

from loanlens.functions.loans import borrower_fold
from loanlens.functions.numbers import safe_divide
from loanlens.model.features import (
    FeatureEncoder,
    count_feature_values,
    parse_numeric_features,
)
from loanlens.model.logistic import L1_RATIO, LinearModel, Penalty, count_task_waves
from loanlens.model.training import (
    TrainingSet,
    cached_set,
    encode_labelled,
    cached_training_set,
)
from loanlens.operators.curves import STANDARD_THRESHOLD, Curve, with_accuracy
from loanlens.operators.sampling import DRAW_COLUMN, filter_labelled, undersample
from loanlens.parallel import parallel_map
from loanlens.schema import CATEGORIES
from loanlens.sources.workspace import materialize, create_small_df

PATH_STRENGTHS = (0.3, 0.1, 0.03, 0.01, 0.003)
CANDIDATE_STRENGTHS = (0.3, 0.03, 0.003)


def score_with_models(
    df: DataFrame, models: Mapping[float | str, LinearModel], key_col: str
) -> DataFrame:
    """Return ``label`` and ``score`` for every row and model in a single scan. ``key_col`` identifies the model."""
    scores = [
        struct(lit(name).alias(key_col), model.probability().alias("score"))
        for name, model in models.items()
    ]
    return df.select("label", inline(array(*scores)))


def fit_penalties(
    training_set: TrainingSet, penalties: Sequence[Penalty], **fit_kwargs
) -> list[LinearModel]:
    """Fit one model per penalty. Each fit caches a copy of the rows, so large sets run only two fits concurrently."""
    spark = training_set.vectors.sparkSession
    n_threads = (
        2 if count_task_waves(spark, training_set.moments.counts.n_rows) > 1 else 5
    )
    return parallel_map(
        spark,
        lambda penalty: training_set.fit(penalty, **fit_kwargs),
        penalties,
        n_threads,
    )


def fit_strengths(
    training_set: TrainingSet,
    strengths: Sequence[float],
    l1_ratio: float = L1_RATIO,
    **fit_kwargs
) -> dict[float, LinearModel]:
    """Fit one model per regularisation strength."""
    models = fit_penalties(
        training_set,
        [Penalty(strength, l1_ratio) for strength in strengths],
        **fit_kwargs
    )
    return dict(zip(map(float, strengths), models, strict=True))


def compute_regularisation_path(
    loans_df: DataFrame, strengths: Sequence[float] = PATH_STRENGTHS
) -> DataFrame:
    """Return the final objective, non-zero coefficient count and training AUC for each strength."""
    with cached_training_set(loans_df) as training_set:
        models = fit_strengths(training_set, strengths)
        auc_df = Curve.of(
            score_with_models(training_set.rows, models, "strength"), ["strength"]
        ).auc()
    summary_rows = [
        (strength, model.objective, sum(map(bool, model.coefficients)))
        for strength, model in models.items()
    ]
    summary_df = create_small_df(
        loans_df.sparkSession,
        summary_rows,
        "strength double, objective double, n_nonzero int",
    )
    return summary_df.join(auc_df.select("strength", "auc"), "strength")


def compare_penalties(
    train_df: DataFrame,
    test_df: DataFrame,
    strengths: Sequence[float],
    l1_ratios: Sequence[float],
) -> DataFrame:
    """Return the final objective, non-zero coefficient count and held-out AUC for each strength and L1 ratio."""
    spark = train_df.sparkSession
    penalties = [
        Penalty(float(strength), float(l1_ratio))
        for strength in strengths
        for l1_ratio in l1_ratios
    ]
    with cached_training_set(train_df) as training_set:
        models = dict(enumerate(fit_penalties(training_set, penalties)))
    auc_df = Curve.of(
        score_with_models(
            encode_labelled(test_df, training_set.encoder), models, "fit"
        ),
        ["fit"],
    ).auc()
    summary_rows = [
        (
            fit_id,
            penalties[fit_id].strength,
            penalties[fit_id].l1_share,
            model.objective,
            sum(map(bool, model.coefficients)),
        )
        for fit_id, model in models.items()
    ]
    summary_df = create_small_df(
        spark,
        summary_rows,
        "fit int, strength double, l1_share double, objective double, n_nonzero int",
    )
    n_test = coalesce(col("n_default") + col("n_good"), lit(0)).alias("n_test")
    return summary_df.join(auc_df, "fit", "left").select(
        *summary_df.columns[1:], n_test, "auc"
    )


def cross_validate(
    loans_df: DataFrame,
    strengths: Sequence[float] = CANDIDATE_STRENGTHS,
    n_folds: int = 3,
) -> DataFrame:
    """Return the held-out AUC per strength and fold, with ``chosen`` marking the strength with the best mean AUC.

    Folds are grouped by borrower. Modes, category ranks and class weights are refitted with each fold held out, using
    value counts computed for all folds in a single scan. Numeric strings are also parsed only once.
    """
    spark = loans_df.sparkSession
    loans_df = loans_df.withColumn("fold", borrower_fold(n_folds))
    counts_df = materialize(
        count_feature_values(loans_df, keys=["fold"]), "fold-counts"
    )
    parsed_df = materialize(
        parse_numeric_features(
            filter_labelled(loans_df), ["fold", "label", *CATEGORIES]
        ),
        "fold-rows",
    )

    def score_held_out_fold(fold: int) -> DataFrame:
        is_train = col("fold") != fold
        train_counts_df = (
            counts_df.filter(is_train)
            .groupBy("feature", "number", "value")
            .agg(F.sum("n").alias("n"))
        )
        encoder = FeatureEncoder.from_counts(train_counts_df)
        train_df = parsed_df.filter(is_train)
        with cached_set(
            encoder, encoder.transform_parsed(train_df, ["label"]), train_df
        ) as training_set:
            models = fit_strengths(training_set, strengths)
        test_df = encoder.transform_parsed(parsed_df.filter(~is_train), ["label"])
        return score_with_models(test_df, models, "strength").withColumn(
            "fold", lit(fold)
        )

    # Run large folds sequentially: each already uses all cores, and concurrent folds would evict each other's caches.
    n_threads = 1 if count_task_waves(spark, parsed_df.count()) > 1 else min(n_folds, 5)
    fold_score_dfs = parallel_map(spark, score_held_out_fold, range(n_folds), n_threads)
    scores_df = reduce(lambda left, right: left.unionByName(right), fold_score_dfs)
    grid = [
        (float(strength), fold) for strength in strengths for fold in range(n_folds)
    ]
    auc_df = Curve.of(scores_df, ["strength", "fold"]).auc()
    results_df = create_small_df(spark, grid, "strength double, fold int").join(
        auc_df, ["strength", "fold"], "left"
    )

    # These windows are cheap because the input has only one row per strength and fold.
    results_df = results_df.withColumn(
        "mean_auc", avg("auc").over(Window.partitionBy("strength"))
    )
    best_strength = first("strength").over(
        Window.orderBy(desc_nulls_last("mean_auc"), desc("strength"))
    )
    return results_df.select(
        "strength",
        "fold",
        coalesce(col("n_default") + col("n_good"), lit(0)).alias("n_test"),
        "auc",
        ((col("strength") == best_strength) & col("mean_auc").isNotNull()).alias(
            "chosen"
        ),
    )


def compare_balancing(
    train_df: DataFrame, test_df: DataFrame, penalty: Penalty = Penalty()
) -> DataFrame:
    """Compare held-out AUC, accuracy and recall for class weighting, undersampling and no balancing.

    ``train_df`` must contain the ``draw`` column, which determines the rows that undersampling keeps.
    """
    spark = train_df.sparkSession
    with cached_training_set(train_df, keep=[DRAW_COLUMN]) as training_set:

        def fit_strategy(strategy: str) -> tuple[int, LinearModel]:
            dataset = training_set
            if strategy == "undersample":
                dataset = TrainingSet(
                    training_set.encoder,
                    undersample(training_set.vectors, training_set.moments.counts),
                )
            return dataset.moments.counts.n_rows, dataset.fit(
                penalty, balanced=strategy == "weights"
            )

        strategies = ("weights", "none", "undersample")
        fits = dict(
            zip(strategies, parallel_map(spark, fit_strategy, strategies), strict=True)
        )

    models = {strategy: model for strategy, (_, model) in fits.items()}
    curve = Curve.of(
        score_with_models(
            encode_labelled(test_df, training_set.encoder), models, "strategy"
        ),
        ["strategy"],
    )
    metrics_df = with_accuracy(curve.auc(confusion_at=STANDARD_THRESHOLD))
    sizes_df = create_small_df(
        spark,
        [(strategy, n) for strategy, (n, _) in fits.items()],
        "strategy string, n_train long",
    )
    return sizes_df.join(metrics_df, "strategy", "left").select(
        "strategy",
        "n_train",
        coalesce(col("n_default") + col("n_good"), lit(0)).alias("n_test"),
        "auc",
        "accuracy",
        safe_divide("tp", "n_default").alias("recall"),
    )
