"""Tests that every training job limits the number of rows per task when fitting a model."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from loanlens import settings
from loanlens.catalog import QUERIES
from loanlens.model.logistic import ClassMoments
from tests.support import TABLES, read_table

TRAINING_QUERIES = [
    "default_model_nonlinear",
    "default_scorecard",
    "stream_model_refresh",
    "application_exposure_by_industry",
    "application_risk_reasons",
    "default_model_coefficients",
    "default_model_loss_history",
    "default_model_training",
    "default_risk_scoring",
    "regularization_path",
    "stream_default_scoring",
]


@pytest.mark.parametrize("query", TRAINING_QUERIES)
def test_training_rows_per_task_stay_within_limit(
    spark, sample_dir, configure, monkeypatch, query
):
    def raise_with_max_partition_size(vectors_df):
        raise InterruptedError(
            vectors_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    configure({settings.TRAINING_ROWS_PER_TASK.key: 1_000})
    monkeypatch.setattr(ClassMoments, "of", raise_with_max_partition_size)
    with pytest.raises(InterruptedError) as exc_info:
        QUERIES[query](spark, sample_dir)
    assert exc_info.value.args[0] <= 1_000


@pytest.fixture(scope="module")
def one_row_group_dir(sample_dir, tmp_path_factory):
    """Write each table as a single Parquet row group, so only one of its input splits contains rows."""
    data_dir = tmp_path_factory.mktemp("one-row-group")
    for name in TABLES:
        table = read_table(sample_dir, name)
        pq.write_table(
            table, data_dir / f"{name}.parquet", row_group_size=table.num_rows
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        "default_model_nonlinear",
        "default_scorecard",
        "stream_model_refresh",
        "application_exposure_by_industry",
        "application_risk_reasons",
        "default_model_loss_history",
        "default_model_training",
        "default_risk_scoring",
        "regularization_path",
        "stream_default_scoring",
        "default_model_coefficients",
    ],
)
def test_row_limit_holds_with_skewed_input_splits(
    spark, one_row_group_dir, configure, monkeypatch, query
):
    def raise_with_max_partition_size(vectors_df):
        raise InterruptedError(
            vectors_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    # The mean row count across the four cores is within this limit, so only skew can exceed it.
    configure(
        {
            settings.TRAINING_ROWS_PER_TASK.key: 4_000,
            "spark.sql.files.maxPartitionBytes": 100_000,
        }
    )
    monkeypatch.setattr(ClassMoments, "of", raise_with_max_partition_size)
    with pytest.raises(InterruptedError) as exc_info:
        QUERIES[query](spark, one_row_group_dir)
    assert exc_info.value.args[0] <= 4_000
