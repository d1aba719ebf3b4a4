"""Tests for stored table maintenance with replayed, batched and interrupted feeds."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanlens import settings
from loanlens.operators.counting import count_by
from loanlens.plans import maintenance
from loanlens.schema import LOAN_COLUMNS
from loanlens.sources import filesystem
from loanlens.sources.keyed_files import build_key_filter
from loanlens.sources.readers import table_path
from loanlens.sources.stored import UpsertTable, VersionedFolder
from loanlens.sources.workspace import create_small_df
from tests.odd_tables import split_table
from tests.support import assert_same_rows, read_table, total_shuffle_bytes


@pytest.fixture
def export(odd_dir):
    return table_path(odd_dir, "loan_records")


@pytest.fixture
def feed(odd_dir):
    return table_path(odd_dir, "loan_feed")


@pytest.fixture
def feed_parts(odd_dir, tmp_path):
    """Split the feed into three batch files, with each loan's versions spread across them out of order."""
    paths = [str(tmp_path / f"feed-{index}.parquet") for index in range(3)]
    for batch, path in zip(split_table(read_table(odd_dir, "loan_feed"), 3), paths):
        pq.write_table(batch, path)
    return paths


def inject_failure_before_commit(monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(filesystem, "write_text", raise_interrupted)


def test_merge_is_independent_of_batching_and_idempotent(
    spark, export, feed, feed_parts, tmp_path
):
    full_df = maintenance.merge_feed(spark, export, feed, str(tmp_path / "whole"))
    assert full_df.columns[:43] == list(LOAN_COLUMNS)
    for batch_path in feed_parts:
        incremental_df = maintenance.merge_feed(
            spark, export, batch_path, str(tmp_path / "parts")
        )
    assert_same_rows(incremental_df.drop("action"), full_df.drop("action"))

    versions = sorted(Path(tmp_path / "whole").iterdir())
    assert_same_rows(
        maintenance.merge_feed(spark, export, feed, str(tmp_path / "whole")), full_df
    )
    assert sorted(Path(tmp_path / "whole").iterdir()) == versions


def test_feed_too_large_to_broadcast_does_not_shuffle_loan_records(
    spark, sample_dir, tmp_path, configure
):
    export = str(tmp_path / "export")
    feed = table_path(sample_dir, "loan_feed")
    records = spark.read.parquet(table_path(sample_dir, "loan_records"))
    copies = (
        records.union(records)
        .union(records)
        .selectExpr("* EXCEPT (title)", "sha2(uuid(), 512) AS title")
    )
    copies.coalesce(1).write.option("maxRecordsPerFile", 40_000).parquet(export)
    broadcast_df = maintenance.merge_feed(
        spark, export, feed, str(tmp_path / "broadcast")
    )

    configure(
        {
            settings.BROADCAST_BYTES.key: 20_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    bytes_before = total_shuffle_bytes(spark)
    merged_df = maintenance.merge_feed(spark, export, feed, str(tmp_path / "book"))
    assert total_shuffle_bytes(spark) - bytes_before < 128 * 3 * records.count()
    assert_same_rows(merged_df, broadcast_df)


def test_interrupted_merge_preserves_previous_version(
    spark, export, feed_parts, tmp_path, monkeypatch
):
    book_path = str(tmp_path / "book")
    previous = maintenance.merge_feed(spark, export, feed_parts[0], book_path).toArrow()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_commit(patch)
        maintenance.merge_feed(spark, export, feed_parts[1], book_path)
    assert_same_rows(maintenance.read_loan_book(spark, book_path), previous)
    assert (
        maintenance.merge_feed(spark, export, feed_parts[1], book_path).count()
        != previous.num_rows
    )


def test_incremental_counts_match_full_recount(
    spark, export, feed, feed_parts, tmp_path, monkeypatch
):
    counts_path = str(tmp_path / "counts")
    for batch_path in feed_parts:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_failure_before_commit(patch)
            maintenance.refresh_counts(spark, export, batch_path, counts_path)
        maintenance.refresh_counts(spark, export, batch_path, counts_path)
    expected = count_by(
        maintenance.merge_feed(spark, export, feed, str(tmp_path / "book")), "industry"
    )
    assert_same_rows(
        maintenance.read_counts(spark, counts_path).filter("n > 0"), expected
    )

    replay_df = maintenance.refresh_counts(spark, export, feed, counts_path)
    assert (
        replay_df.filter("n_removed > 0 OR n_added > 0 OR n_after != n_before").count()
        == 0
    )
    assert_same_rows(
        maintenance.read_counts(spark, counts_path).filter("n > 0"), expected
    )


def rows(spark, *pairs):
    return create_small_df(spark, pairs, "key string, value long")


def test_upsert_replaces_by_key_and_ignores_replayed_batch(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], rows(spark).schema)
    assert table.read().count() == 0
    table.upsert(rows(spark, ("a", 1), (None, 1)), 0)
    table.upsert(rows(spark, (None, None), ("b", 2)), 1)
    table.upsert(rows(spark, ("a", 99)), 1)
    assert_same_rows(table.read(), rows(spark, ("a", 1), (None, None), ("b", 2)))


def test_compaction_deletes_only_versions_from_current_run(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), ["key"]).upsert(rows(spark, ("old", 0)))
    (previous_run_path,) = tmp_path.iterdir()
    table = UpsertTable(spark, str(tmp_path), ["key"], compact_every=2)
    for i in range(1, 8):
        table.upsert(rows(spark, ("hot", i), (f"key{i % 2}", i)))
    assert_same_rows(
        table.read(), rows(spark, ("old", 0), ("hot", 7), ("key0", 6), ("key1", 7))
    )
    assert len(VersionedFolder(spark, str(tmp_path)).live()) == 2
    assert previous_run_path.exists() and len(list(tmp_path.iterdir())) == 5


def test_small_deltas_are_compacted_without_rewriting_base(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], compact_every=3)
    base_df = spark.range(50_000).selectExpr("sha1(string(id)) AS key", "id AS value")
    table.upsert(base_df)
    for i in range(1, 7):
        table.upsert(rows(spark, ("hot", i), (f"key{i % 2}", i)))
    assert_same_rows(
        table.read(), base_df.union(rows(spark, ("hot", 6), ("key0", 6), ("key1", 5)))
    )
    live_versions = [
        (version.number, version.kind) for version in table.versions.live()
    ]
    assert live_versions == [(0, "full"), (5, "folded"), (6, "changes")]
    assert sorted(
        row.version
        for row in maintenance.list_superseded(spark, str(tmp_path)).collect()
    ) == [3, 4]


def test_small_incremental_feed_writes_small_delta(spark, sample_dir, tmp_path):
    export = table_path(sample_dir, "loan_records")
    book_path = str(tmp_path / "book")
    messages = read_table(sample_dir, "loan_feed")
    for name, batch in (
        ("first", messages.slice(20)),
        ("second", messages.slice(0, 20)),
    ):
        pq.write_table(batch, tmp_path / f"{name}.parquet")
        merged_df = maintenance.merge_feed(
            spark, export, str(tmp_path / f"{name}.parquet"), book_path
        )
    base_size, delta_size = [
        filesystem.size(spark, version.path)
        for version in VersionedFolder(spark, book_path).live()
    ]
    assert delta_size < base_size / 20
    full_df = maintenance.merge_feed(
        spark, export, table_path(sample_dir, "loan_feed"), str(tmp_path / "at-once")
    )
    assert_same_rows(merged_df.drop("action"), full_df.drop("action"))


def test_key_lookup_skips_unmatched_id_ranges(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["loan_id"])
    table.upsert(
        spark.range(600_000, numPartitions=1).selectExpr(
            "id * 7919 % 600000 AS loan_id"
        )
    )
    key_filter = build_key_filter(
        create_small_df(spark, [(5,), (9,), (599_000,)], "loan_id long")
    )
    matched_df = table.read(lambda df: df.filter(key_filter))
    assert sorted(row.loan_id for row in matched_df.collect()) == [5, 9, 599_000]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 3000


@pytest.mark.parametrize("n_ids", [0, 250, 3000, 70_000])
def test_key_filter_has_no_false_negatives(spark, n_ids):
    edge_case_ids = create_small_df(
        spark, [(-(2**63),), (2**63 - 1,), (None,)] * bool(n_ids), "loan_id long"
    )
    ids = spark.range(n_ids).selectExpr("id * id * 3 AS loan_id").union(edge_case_ids)
    key_filter = build_key_filter(ids)
    assert ids.filter(key_filter).count() == ids.dropna().count()
    adjacent_ids = spark.range(n_ids).selectExpr("id * id * 3 + 1 AS loan_id")
    assert adjacent_ids.filter(key_filter).isEmpty() == (n_ids <= 250)


def session_rows_read(spark):
    """Return the input record count by stage ID for up to 150 of the session's stages."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(150)
    )
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(stages.size()))
    }


@pytest.mark.parametrize("job", [maintenance.merge_feed, maintenance.refresh_counts])
def test_sparse_updates_scan_small_fraction_of_large_table(spark, tmp_path, job):
    n_loans = 1_500_000
    export = str(tmp_path / "export.parquet")
    store_path = str(tmp_path / "store")
    filler_exprs = [
        "1L AS user_id",
        *[f"string(NULL) AS {name}" for name in LOAN_COLUMNS[2:]],
    ]
    spark.range(n_loans, numPartitions=4).selectExpr(
        "id AS loan_id", *filler_exprs
    ).write.parquet(export)
    for batch_id in range(3):
        feed = str(tmp_path / f"feed-{batch_id}.parquet")
        id_expr = f"pmod(xxhash64(id, {batch_id}), {n_loans}) AS loan_id"
        spark.range(100, numPartitions=1).selectExpr(
            "id AS message_id", id_expr, "'new' AS industry"
        ).write.parquet(feed)
        last_stage_id = max(session_rows_read(spark))
        result = job(spark, export, feed, store_path)
    assert (
        0
        < sum(
            n
            for stage_id, n in session_rows_read(spark).items()
            if stage_id > last_stage_id
        )
        < n_loans / 12
    )
    updated_df = result.filter("industry = 'new'")
    assert (
        updated_df.count()
        if job is maintenance.merge_feed
        else updated_df.first().n_after
    ) == 300
