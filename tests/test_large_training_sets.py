"""Tests for partition sizes, repeated computation and fit concurrency on large training sets."""

import threading
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from loanlens import settings
from loanlens.model import features, selection
from loanlens.model.logistic import LinearModel
from loanlens.model.training import TrainingSet, cached_training_set
from loanlens.sources.readers import loan_records
from tests.support import assert_same_rows


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_large_training_set_is_cached_in_bounded_partitions_and_fits_same_model(
    spark, sample_dir, configure
):
    loans = loan_records(spark, sample_dir)
    with cached_training_set(loans) as training:
        counts = training.moments.counts
        baseline = training.fit()
    configure({settings.TRAINING_ROWS_PER_TASK.key: 1_000})
    with cached_training_set(loans) as training:
        assert max_partition_rows(training.vectors) <= 1_000
        assert training.moments.counts == counts
        assert training.fit().scaled == pytest.approx(baseline.scaled, abs=1e-7)


def test_skewed_training_set_is_repartitioned_and_fits_same_model(
    spark, sample_dir, configure
):
    loans = loan_records(spark, sample_dir).coalesce(1)
    with cached_training_set(loans) as training:
        assert training.vectors.rdd.getNumPartitions() == 1
        counts = training.moments.counts
        baseline = training.fit()
    configure({settings.TRAINING_ROWS_PER_TASK.key: 4_000})
    with cached_training_set(loans) as training:
        assert max_partition_rows(training.vectors) <= 4_000
        assert training.moments.counts == counts
        assert training.fit().scaled == pytest.approx(baseline.scaled, abs=1e-7)


def test_cross_validation_parses_columns_once_and_matches_on_large_folds(
    spark, sample_dir, configure, monkeypatch
):
    loans = loan_records(spark, sample_dir)
    number_sql = features.number_sql
    parsed_columns = []
    monkeypatch.setattr(
        features,
        "number_sql",
        lambda name: parsed_columns.append(name) or number_sql(name),
    )
    baseline = selection.cross_validate(loans, [0.03]).toArrow()
    assert parsed_columns.count("total_loan") == 1
    configure({settings.TRAINING_ROWS_PER_TASK.key: 2_000})
    assert_same_rows(selection.cross_validate(loans, [0.03]), baseline)


def test_large_training_set_limits_concurrent_fits_to_two(
    spark, sample_dir, configure, monkeypatch
):
    configure({settings.TRAINING_ROWS_PER_TASK.key: 2_000})
    thread_ids = set()

    def fake_fit(*_):
        thread_ids.add(threading.get_ident())
        time.sleep(0.1)
        return LinearModel(0.0, [], [], [0.0])

    monkeypatch.setattr(TrainingSet, "fit", fake_fit)
    loans = loan_records(spark, sample_dir)
    assert (
        selection.compare_penalties(loans, loans, [0.3, 0.01], [0, 0.5, 1]).count() == 6
    )
    assert len(thread_ids) == 2
