"""Tests that compare the generic operators with native Spark and check that their physical plans scale."""

import math
import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from loanlens import settings
from loanlens.model.features import count_feature_values, top_feature_values
from loanlens.operators import lending, sampling
from loanlens.operators.counting import count_by, with_share
from loanlens.operators.curves import Curve
from loanlens.operators.joins import null_safe_join, lookup_join
from loanlens.operators.ordering import (
    BLOCK_COLUMN,
    with_running_totals,
    with_descending_rank,
    with_row_number,
)
from loanlens.parallel import parallel_map
from loanlens.plans import portfolio, preparation
from loanlens.sources import workspace
from loanlens.sources.readers import loan_records, spread
from loanlens.sources.workspace import materialize, create_small_df
from tests.support import assert_same_rows, physical_plan


def largest_partition_share(df):
    sizes = [row.n for row in count_by(df, spark_partition_id()).collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share a key and value, with some null keys and infinite values."""
    is_hot = col("id") % 2 == 0
    value = (
        when(is_hot, 5.0)
        .when(col("id") % 97 == 0, math.inf)
        .when(col("id") % 89 == 0, -math.inf)
    )
    return spark.range(6000, numPartitions=12).select(
        "id",
        when(is_hot, 1).when(col("id") % 7 > 0, col("id") % 50).alias("key"),
        value.otherwise((col("id") % 1013 - 300) / 8).alias("value"),
    )


@pytest.mark.parametrize("rows_per_block", [40, 10**6])
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_native_window(
    skewed, configure, rows_per_block, descending
):
    configure({settings.ROWS_PER_BLOCK.key: rows_per_block})
    counts = count_by(skewed, "key", "value")
    window = Window.partitionBy("key")
    expected = counts.withColumns(
        {
            "running_n": F.sum("n").over(
                window.orderBy(desc("value") if descending else asc("value"))
            ),
            "total_n": F.sum("n").over(window),
        }
    )
    assert_same_rows(
        with_running_totals(counts, ["key"], "value", ["n"], descending).drop(
            BLOCK_COLUMN
        ),
        expected,
    )


def test_block_size_is_bounded_for_narrow_value_range(spark, configure):
    configure({settings.ROWS_PER_BLOCK.key: 500})
    dense_df = spark.range(20_000).select(
        (0.2 + col("id") * 1e-15).alias("value"), lit(1).alias("n")
    )
    assert (
        count_by(with_running_totals(dense_df, [], "value", ["n"]), BLOCK_COLUMN)
        .agg(F.max("n"))
        .first()[0]
        < 1500
    )


def test_rank_is_exact_and_distributes_ties_across_partitions(
    skewed, as_if_large, configure
):
    configure({settings.ROWS_PER_BLOCK.key: 200, "spark.sql.shuffle.partitions": 12})
    ranked_df = with_descending_rank(skewed, "value", "rank")
    assert_same_rows(
        ranked_df, skewed.withColumn("rank", rank().over(Window.orderBy(desc("value"))))
    )
    assert largest_partition_share(ranked_df) < 0.35


def test_rank_distributes_ties_from_single_input_partition(
    skewed, as_if_large, configure
):
    configure({settings.ROWS_PER_BLOCK.key: 200, "spark.sql.shuffle.partitions": 12})
    assert (
        largest_partition_share(
            with_descending_rank(skewed.coalesce(1), "value", "rank")
        )
        < 0.2
    )


def test_row_numbers_match_native_window_for_total_order(skewed, as_if_large):
    order_by = [desc("value"), asc("id")]
    expected = skewed.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy(*order_by)) - 1
    )
    assert_same_rows(with_row_number(skewed, ["key"], order_by, "place"), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_join_matches_null_safe_join(spark, skewed, as_if_large, how):
    lookup_df = create_small_df(
        spark,
        [(None, "null"), (1, "hot"), (3, "cold"), (999, "unused")],
        "key long, name string",
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how),
        null_safe_join(skewed, lookup_df, ["key"], how),
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_lookup_join_distributes_hot_key_from_single_file(
    spark, skewed, as_if_large, configure, how
):
    configure({"spark.sql.shuffle.partitions": 24})
    df = materialize(skewed.coalesce(1))
    lookup_df = create_small_df(spark, [(None,), (3,), (4,)], "key long")
    joined_df = lookup_join(df, lookup_df, ["key"], how, from_files=True)
    assert_same_rows(joined_df, null_safe_join(df, lookup_df, ["key"], how))
    assert largest_partition_share(joined_df) < 0.15


def test_lookup_join_broadcasts_below_size_threshold_and_distributes_hot_keys_above_it(
    spark, skewed, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": 24})
    lookup_df = materialize(
        spark.range(50).select(col("id").alias("key"), lit("x" * 100).alias("name"))
    )
    configure({settings.BROADCAST_BYTES.key: 10_000})
    assert "SortMergeJoin" not in physical_plan(lookup_join(skewed, lookup_df, ["key"]))
    configure({settings.BROADCAST_BYTES.key: 1_000})
    joined_df = lookup_join(skewed, lookup_df, ["key"])
    assert (
        "SortMergeJoin" in physical_plan(joined_df)
        and largest_partition_share(joined_df) < 0.3
    )


def test_curve_metrics_match_hand_computed_values(spark):
    curve = Curve.of(
        create_small_df(
            spark, [(0.9, 1), (0.8, 0), (0.7, 1), (0.1, 0)], "score double, label int"
        )
    )
    assert curve.auc().first() == (2, 2, 0.75)
    assert curve.best_f1().first() == (0.7, 0.8, 2, 1, 1, 0)
    assert [row[-2:] for row in sorted(curve.roc().collect())] == [
        (0, 0),
        (0.5, 0),
        (0.5, 0.5),
        (1, 0.5),
        (1, 1),
    ]


def test_best_f1_breaks_ties_by_highest_threshold(spark, as_if_large):
    rows = [(0.9, 1), (0.6, 0), (0.5, 0), (0.1, 1)]
    assert (
        Curve.of(create_small_df(spark, rows, "score double, label int"))
        .best_f1()
        .first()
        .threshold
        == 0.9
    )


def test_auc_handles_pair_counts_that_overflow_long(spark):
    rows = [(0.9, 3 * 10**12, 10**12), (0.1, 10**12, 3 * 10**12)]
    counts = create_small_df(spark, rows, "score double, n_default long, n_good long")
    assert Curve(counts).auc().first().auc == pytest.approx(0.75)


def test_undersample_returns_balanced_subset_of_input(spark, odd_dir):
    df = sampling.filter_labelled(loan_records(spark, odd_dir)).select(
        "loan_id", "user_id", "label"
    )
    labelled = Counter(df.collect())
    sample = Counter(preparation.balanced_undersample(spark, odd_dir).collect())
    defaults = Counter({row: n for row, n in labelled.items() if row.label == 1})
    assert defaults <= sample <= labelled
    assert abs(sample.total() - 2 * defaults.total()) <= 4 * math.sqrt(defaults.total())
    assert sample != Counter(
        preparation.balanced_undersample(spark, odd_dir, seed=1).collect()
    )


def test_undersample_is_split_independent_and_downsamples_duplicates_without_shuffle(
    spark, configure, tmp_path
):
    df = spark.range(300_000, numPartitions=2).select(
        when(col("id") % 2 == 0, col("id")).alias("loan_id"),
        (col("id") % 10 == 0).cast("int").alias("label"),
    )
    df.write.option("parquet.block.size", 20_000).parquet(str(tmp_path / "rows"))

    def draw_sample():
        return sampling.undersample(
            sampling.with_random_draw(spark.read.parquet(str(tmp_path / "rows")), 7)
        )

    sample = Counter(draw_sample().collect())
    configure({"spark.sql.files.maxPartitionBytes": 50_000})
    assert sample == Counter(
        draw_sample().collect()
    ) and "Exchange" not in physical_plan(draw_sample())
    assert sample[None, 0] == pytest.approx(150_000 / 9, rel=0.03)
    for index, file in enumerate(sorted((tmp_path / "rows").glob("part-*"))):
        file.rename(file.with_name(f"export {index}.parquet"))
    assert sample == Counter(draw_sample().collect())


def test_undersample_keeps_all_rows_when_classes_are_balanced(spark):
    df = spark.range(10).withColumn("label", (col("id") % 2).cast("int"))
    assert_same_rows(sampling.undersample(df.withColumn("draw", lit(0.999))), df)


@pytest.mark.parametrize(
    "report, columns", [(lending.interest_per_loan, 4), (lending.long_tenure, 3)]
)
def test_row_level_reports_prune_columns_and_do_not_shuffle(
    spark, sample_dir, configure, report, columns
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = physical_plan(report(loan_records(spark, sample_dir)))
    assert "Exchange" not in plan and "Python" not in plan
    assert re.search(r"ReadSchema: struct<(.*?)>", plan)[1].count(":") == columns


def test_with_share_reuses_exchange_and_avoids_global_window(spark, sample_dir):
    shares = with_share(count_by(loan_records(spark, sample_dir), "employer_type"))
    shares.collect()
    plan = physical_plan(shares)
    assert "Window" not in plan and "ReusedExchange" in plan


def test_missing_values_are_filtered_after_aggregation(spark, sample_dir):
    loans = loan_records(spark, sample_dir)
    top_values_plan = physical_plan(top_feature_values(count_feature_values(loans), 5))
    assert re.search(r"WindowGroupLimit .*Partial", top_values_plan)
    for plan in (top_values_plan, physical_plan(lending.amount_histogram(loans))):
        assert plan.rindex("Filter ") < plan.index("Aggregate")


def test_top_borrowers_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = physical_plan(portfolio.top_borrowers_by_industry(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_largest_defaulted_loans_avoids_global_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in physical_plan(
        portfolio.largest_defaulted_loans(spark, sample_dir)
    )


@pytest.mark.parametrize("query", [preparation.application_feature_vectors])
def test_feature_parsing_codegen_stays_within_jit_method_limit(
    spark, sample_dir, configure, query
):
    configure({"spark.sql.adaptive.enabled": "false"})
    execution = query(spark, sample_dir)._jdf.queryExecution()
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        spark._jvm.PythonSQLUtils.explainString(execution, "codegen"),
    )
    assert method_sizes and max(map(int, method_sizes)) <= 8000


def test_spread_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert spread(partitioned_df) is partitioned_df
    assert (
        spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == parallelism
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(workspace.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(file_uri).path).is_relative_to(urlparse(checkpoint_dir).path)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_scratch_removes_only_its_own_tables(spark):
    retained_df = materialize(spark.range(3))
    with workspace.temporary_scratch(spark):
        (temp_df,) = parallel_map(spark, materialize, [spark.range(3)])
        files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files) and retained_df.count() == 3
