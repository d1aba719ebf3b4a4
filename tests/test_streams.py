"""Tests for the streaming jobs across multiple micro-batches, including crash recovery."""

import itertools
import math
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanlens.model.training import DefaultModel
from loanlens.plans import maintenance
from loanlens.schema import LOAN_COLUMNS
from loanlens.sources.readers import read_feed, table_path
from loanlens.streaming import feed, lines, models, results_sql
from loanlens.streaming.runner import Pace
from tests import brute_force
from tests.brute_force import PenalisedObjective, filter_labelled, labels, read_rows
from tests.odd_tables import split_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_table,
    run_sql,
    total_shuffle_bytes,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
TABLES = ("loan_records", "loan_feed")


def run_with_crash_recovery(start_stream, table, base_dir: Path):
    """Stream a table as three files, simulating a crash between the second batch's write and its checkpoint commit."""
    input_dir = base_dir / "inbox"
    output_dir = base_dir / "output"
    input_dir.mkdir()
    first, second, third = split_table(table, 3)
    pq.write_table(first, input_dir / "0.parquet")
    pq.write_table(second, input_dir / "1.parquet")
    start_stream(str(input_dir), str(output_dir), ONE_FILE_PER_BATCH).finish()

    for commit_file in (output_dir / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    pq.write_table(third, input_dir / "2.parquet")
    return start_stream(str(input_dir), str(output_dir), ONE_FILE_PER_BATCH).finish()


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (
            lines.follow_token_counts,
            "industry_lines",
            results_sql.STREAM_INDUSTRY_RANKING,
        ),
        (feed.follow_current_loans, "loan_feed", results_sql.STREAM_CURRENT_LOANS),
        (
            feed.follow_amount_histogram,
            "loan_feed",
            results_sql.STREAM_AMOUNT_HISTOGRAM,
        ),
        (feed.follow_interest_ledger, "loan_feed", results_sql.STREAM_INTEREST_PAYABLE),
        (
            feed.follow_daily_default_rate,
            "loan_feed",
            results_sql.STREAM_DAILY_DEFAULT_RATE,
        ),
        (
            feed.follow_weekly_employer_share,
            "loan_feed",
            results_sql.STREAM_WEEKLY_EMPLOYER_SHARE,
        ),
        (
            models.follow_monthly_accuracy,
            "backtest_scores",
            results_sql.STREAM_MONTHLY_ACCURACY,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_output_is_exactly_once_after_restart(
    spark, odd_dir, tmp_path, job, table, sql
):
    result_df = run_with_crash_recovery(
        partial(job, spark), read_table(odd_dir, table), tmp_path
    )
    expected = run_sql(sql, odd_dir)
    assert_same_rows(result_df.select(expected.column_names), expected)
    if job is feed.follow_current_loans:
        assert set(LOAN_COLUMNS) <= set(result_df.columns)


def test_current_loans_recovers_from_crash_between_state_and_table_commits(
    spark, odd_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    for index, chunk in enumerate(split_table(read_table(odd_dir, "loan_feed"), 2)):
        pq.write_table(chunk, input_dir / f"{index}.parquet")
    feed.follow_current_loans(
        spark, str(input_dir), str(output_dir), ONE_FILE_PER_BATCH
    ).finish()

    (commit_marker,) = output_dir.glob("table/*1-changes-*/_COMMITTED")
    for commit_file in [commit_marker, *output_dir.glob("checkpoint/commits/*1*")]:
        commit_file.unlink()
    result_df = feed.follow_current_loans(
        spark, str(input_dir), str(output_dir), ONE_FILE_PER_BATCH
    ).finish()
    expected = run_sql(results_sql.STREAM_CURRENT_LOANS, odd_dir)
    assert_same_rows(result_df.select(expected.column_names), expected)


def test_duplicate_messages_are_not_shuffled_or_rewritten(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    messages = read_table(odd_dir, "loan_feed")
    duplicates = messages.filter(messages["loan_id"].is_valid()).take(
        np.zeros(30_000, int)
    )
    for index in range(2):
        pq.write_table(duplicates, input_dir / f"{index}.parquet")
    shuffle_bytes_before = total_shuffle_bytes(spark)
    (loan,) = (
        feed.follow_current_loans(
            spark, str(input_dir), str(output_dir), ONE_FILE_PER_BATCH
        )
        .finish()
        .collect()
    )
    assert (loan.message_id, loan.n_versions) == (
        duplicates["message_id"][0].as_py(),
        1,
    )
    assert total_shuffle_bytes(spark) - shuffle_bytes_before < 10_000
    assert (
        sum(
            pq.read_metadata(part_file).num_rows
            for part_file in output_dir.glob("table/*/rows/part-*")
        )
        == 1
    )


def test_token_counts_stream_reads_text_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for index, text in enumerate(["a b\n", "b\n\nb c\n"]):
        (tmp_path / "inbox" / f"{index}.txt").write_text(text)
        ranking_df = lines.follow_token_counts(
            spark, str(tmp_path / "inbox"), str(tmp_path / "output")
        ).finish()
    assert sorted(ranking_df.collect()) == [("a", 1, 2), ("b", 3, 1), ("c", 1, 2)]


def test_processing_time_trigger_keeps_query_active_and_session_conf_unchanged(
    spark, odd_dir, tmp_path
):
    conf_before = spark.conf.getAll
    stream = feed.follow_interest_ledger(
        spark, table_path(odd_dir, "loan_feed"), str(tmp_path), Pace("1 second")
    )
    try:
        stream.query.processAllAvailable()
        assert stream.query.isActive and spark.conf.getAll == conf_before
        assert (
            "rocksdbGetCount"
            in stream.query.recentProgress[0].stateOperators[0].customMetrics
        )
        assert_matches_sql(stream.read(), results_sql.STREAM_INTEREST_PAYABLE, odd_dir)
    finally:
        stream.query.stop()


def test_scores_each_message_once_and_reuses_saved_model(
    spark, odd_dir, as_if_large, tmp_path
):
    # The restart gets a nonexistent export path, so any attempt to retrain would fail.
    export_paths = itertools.chain(
        [table_path(odd_dir, "loan_records")],
        itertools.repeat(str(tmp_path / "gone.parquet")),
    )
    scores_df = run_with_crash_recovery(
        lambda *args: models.follow_default_scores(spark, next(export_paths), *args),
        read_table(odd_dir, "loan_feed"),
        tmp_path,
    )
    model = DefaultModel.load(spark, str(tmp_path / "output" / "model"))
    messages_df = read_feed(spark, table_path(odd_dir, "loan_feed")).distinct()
    assert model.threshold == 0.5
    assert_same_rows(
        scores_df, model.score(messages_df, ["message_id", "loan_id"]).drop("threshold")
    )

    reference, encode = brute_force.fit(read_rows(odd_dir))
    rows = read_rows(odd_dir, "loan_feed")
    actual = dict(scores_df.select("message_id", "probability").collect())
    assert [actual[row["message_id"]] for row in rows] == pytest.approx(
        reference.predict(encode(rows)), abs=2e-3
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_refreshed_model_approximates_full_retrain_on_merged_loans(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    export_path = table_path(data_dir, "loan_records")
    feed_path = table_path(data_dir, "loan_feed")
    start_stream = partial(models.follow_model_refresh, spark, export_path)
    summary = run_with_crash_recovery(
        start_stream, read_table(data_dir, "loan_feed"), tmp_path
    ).collect()
    model = models.RefreshedModel(spark, str(tmp_path / "output")).current()

    loans = filter_labelled(
        maintenance.merge_feed(spark, export_path, feed_path, str(tmp_path / "book"))
        .toArrow()
        .to_pylist()
    )
    retrained = PenalisedObjective(
        brute_force.encoder(read_rows(data_dir))(loans), labels(loans)
    ).solve()
    assert (summary[0].n_rows, summary[0].n_default) == (
        len(loans),
        labels(loans).sum(),
    )

    def compute_optimality_gap(column):
        *coefficients, intercept = [row[column] for row in summary]
        return (
            retrained.objective(intercept, np.array(coefficients)) - retrained.minimum
        )

    assert (
        compute_optimality_gap("coefficient")
        < compute_optimality_gap("trained_coefficient") / 5
    )
    scores = brute_force.sigmoid(
        model.linear.intercept + retrained.features @ model.linear.coefficients
    )
    actual_f1 = brute_force.f1(scores, retrained.labels, model.threshold)
    assert actual_f1 > brute_force.best_f1(scores, retrained.labels) - 0.02
    assert summary[0].f1 == pytest.approx(actual_f1, abs=0.02)


def test_refreshed_model_is_independent_of_batch_boundaries_with_fixed_anchor(
    spark, odd_dir, tmp_path
):
    start_stream = partial(
        models.follow_model_refresh,
        spark,
        *[table_path(odd_dir, name) for name in TABLES],
    )
    single_batch = (
        start_stream(str(tmp_path / "at-once"), max_drift=math.inf).finish().collect()
    )
    multi_batch = (
        start_stream(
            str(tmp_path / "in-batches"), ONE_FILE_PER_BATCH, max_drift=math.inf
        )
        .finish()
        .collect()
    )
    for left, right in zip(single_batch, multi_batch, strict=True):
        assert left.term == right.term and left[1:] == pytest.approx(
            right[1:], rel=1e-4, abs=1e-7
        )


def test_batch_boundaries_only_affect_timing_of_anchor_updates(
    spark, odd_dir, tmp_path
):
    start_stream = partial(
        models.follow_model_refresh,
        spark,
        *[table_path(odd_dir, name) for name in TABLES],
    )
    single_batch = models.stream_model_refresh(spark, odd_dir).collect()
    multi_batch = start_stream(str(tmp_path), ONE_FILE_PER_BATCH).finish().collect()
    for left, right in zip(single_batch, multi_batch, strict=True):
        assert (left.term, left.n_rows, left.n_default) == (
            right.term,
            right.n_rows,
            right.n_default,
        )
        assert (left.threshold, left.f1) == pytest.approx(
            (right.threshold, right.f1), abs=0.005
        )
        assert left.coefficient == pytest.approx(right.coefficient, rel=0.02, abs=0.005)


@pytest.mark.parametrize("first_effect", [0.0, 0.5])
def test_refreshed_model_adapts_to_concept_drift(
    spark, odd_dir, tmp_path, first_effect
):
    rng = np.random.default_rng(0)

    def make_loans(ids, coefficients, paired=False):
        """Generate loans whose default depends on f0 and f1. If paired, each feature vector appears once per class."""
        features = rng.normal(size=(len(ids), 2))
        outcomes = rng.random(len(ids)) < brute_force.sigmoid(features @ coefficients)
        if paired:
            features, outcomes = (
                np.repeat(features[::2], 2, axis=0),
                np.arange(len(ids)) % 2,
            )
        base_row = dict.fromkeys(LOAN_COLUMNS[2:], "1")
        return [
            base_row
            | dict(
                loan_id=loan_id,
                message_id=loan_id,
                f0=str(f0),
                f1=str(f1),
                is_default=str(int(y)),
            )
            for loan_id, (f0, f1), y in zip(ids, features, outcomes)
        ]

    records = make_loans(range(1000), [first_effect, 0], paired=not first_effect)
    messages = make_loans(range(1000, 1300), [first_effect, 0]) + make_loans(
        range(1300, 7000), [0, 2]
    )
    export_path = str(tmp_path / "export.parquet")
    pq.write_table(
        pa.Table.from_pylist(records, read_table(odd_dir, "loan_records").schema),
        export_path,
    )
    feed_table = pa.Table.from_pylist(messages, read_table(odd_dir, "loan_feed").schema)
    (tmp_path / "inbox").mkdir()
    for index, chunk in enumerate(
        [feed_table.slice(0, 300), feed_table.slice(300, 5000), feed_table.slice(5300)]
    ):
        pq.write_table(chunk, tmp_path / "inbox" / f"{index}.parquet")
        stream = models.follow_model_refresh(
            spark, export_path, str(tmp_path / "inbox"), str(tmp_path / "output")
        )
        summary = stream.finish().collect()

    assert any(row.trained_coefficient for row in summary[:-1]) == bool(first_effect)
    model = models.RefreshedModel(spark, str(tmp_path / "output")).current()
    loans = records + messages
    retrained = PenalisedObjective(
        brute_force.encoder(records)(loans), labels(loans)
    ).solve()
    assert model.linear.coefficients == pytest.approx(retrained.coefficients, abs=0.03)
    scores = brute_force.sigmoid(
        model.linear.intercept + retrained.features @ model.linear.coefficients
    )
    best_f1 = brute_force.best_f1(
        retrained.predict(retrained.features), retrained.labels
    )
    assert brute_force.f1(scores, retrained.labels, model.threshold) > best_f1 - 0.02
