"""Incremental updates of stored results from the feed of new and corrected loans.

Both jobs track the stored version of each loan, so they are idempotent: replaying a feed, or applying one that
contains only older versions, changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from loanlens.operators.corrections import (
    VERSION_COLUMNS,
    with_null_version_columns,
    get_latest_versions,
    filter_newer_versions,
    filter_by_loan_ids,
    compute_signed_deltas,
)
from loanlens.operators.counting import count_by
from loanlens.operators.joins import lookup_join, anti_join_parquet
from loanlens.schema import LOAN_COLUMNS
from loanlens.sources import filesystem
from loanlens.sources.keyed_files import build_key_filter
from loanlens.sources.readers import is_parquet, read_feed, read_loans, table_path
from loanlens.sources.stored import UpsertTable, VersionedFolder
from loanlens.sources.workspace import (
    materialize,
    scratch_path,
    create_small_df,
    temporary_scratch,
)

_BOOK_COLUMNS = (*LOAN_COLUMNS, "action", *VERSION_COLUMNS)


def read_loan_book(spark: SparkSession, book_path: str) -> DataFrame:
    """Read the merged table: the loan columns, each row's merge ``action``, and its feed message's version columns."""
    return UpsertTable(spark, book_path, ["loan_id"]).read()


def merge_feed(
    spark: SparkSession, export_path: str, feed_path: str, book_path: str
) -> DataFrame:
    """Upsert a feed into the loan book at ``book_path``, initialized from the export, and return the book.

    The latest version of a loan replaces all its existing rows or is inserted; other rows are unchanged. The first
    merge writes the full table, and later merges write only the changed loans. Writes are committed atomically, so an
    interrupted merge leaves the previous version readable.
    """
    book = UpsertTable(spark, book_path, ["loan_id"])
    with temporary_scratch(spark):
        incoming = materialize(
            get_latest_versions(read_feed(spark, feed_path), LOAN_COLUMNS), "incoming"
        )
        if book.versions.latest() is None:
            export = read_loans(spark, export_path).withColumn(
                "user_id", col("user_id").try_cast("long")
            )
            baseline = with_null_version_columns(export, LOAN_COLUMNS).withColumn(
                "action", lit("kept")
            )
            if is_parquet(spark, export_path):
                unchanged = anti_join_parquet(
                    baseline, incoming.select("loan_id"), ["loan_id"]
                )
            else:
                unchanged = lookup_join(
                    baseline,
                    incoming.select("loan_id"),
                    ["loan_id"],
                    "left_anti",
                    from_files=True,
                )
            book.upsert(
                unchanged.select(*_BOOK_COLUMNS).union(
                    _build_upserts(incoming, filter_by_loan_ids(baseline, incoming))
                )
            )
        else:
            key_filter = build_key_filter(incoming)
            existing = book.read(
                lambda df: filter_by_loan_ids(df.filter(key_filter), incoming)
            )
            upserts = materialize(_build_upserts(incoming, existing), "accepted")
            if not upserts.isEmpty():
                book.upsert(upserts)
    return book.read()


def _build_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    action = when(col("was_held"), "updated").otherwise("inserted")
    return (
        filter_newer_versions(incoming, existing)
        .withColumn("action", action)
        .select(*_BOOK_COLUMNS)
    )


def list_superseded(spark: SparkSession, store_path: str) -> DataFrame:
    """List the superseded versions of a stored table, which are no longer read and can be deleted."""
    superseded = VersionedFolder(spark, store_path).superseded()
    rows = [
        (version.number, version.path, filesystem.size(spark, version.path))
        for version in superseded
    ]
    return create_small_df(spark, rows, "version long, path string, n_bytes long")


def refresh_counts(
    spark: SparkSession,
    export_path: str,
    feed_path: str,
    store_path: str,
    column: str = "industry",
) -> DataFrame:
    """Incrementally update the stored loan counts per ``column`` from a feed, and return the changes.

    The first call aggregates the export. Later calls only subtract the rows that the feed replaces and add their latest
    versions. The second call also indexes the export's IDs and ``column``, so subsequent calls do not read the export.
    The counts and the loan versions they reflect are committed atomically.
    """
    latest_version = VersionedFolder(spark, store_path).latest()
    index_path = filesystem.join(store_path, "export") if latest_version else None
    export = _read_export_column(spark, export_path, column, index_path)
    state_table = UpsertTable(spark, store_path, ["loan_id"], export.schema)
    previous_counts = (
        read_counts(spark, store_path) if latest_version else count_by(export, column)
    )

    incoming = materialize(
        get_latest_versions(read_feed(spark, feed_path), [column]), "incoming"
    )
    upserts, deltas = compute_signed_deltas(incoming, state_table, export)
    signed_counts = previous_counts.select(
        column, "n", lit(0).alias("sign")
    ).unionByName(deltas.select(column, lit(1).alias("n"), "sign"))
    signs = {"n_before": 0, "n_removed": -1, "n_added": 1}
    count_changes = signed_counts.groupBy(column).agg(
        *[
            F.sum(when(col("sign") == sign, col("n")).otherwise(0)).alias(name)
            for name, sign in signs.items()
        ]
    )
    count_changes = count_changes.withColumn(
        "n_after", col("n_before") - col("n_removed") + col("n_added")
    )
    if latest_version and upserts.isEmpty():
        return count_changes
    with state_table.upserting(upserts) as version_dir:
        counts_path = filesystem.join(version_dir, "counts")
        count_changes.write.parquet(counts_path)
    return spark.read.schema(count_changes.schema).parquet(counts_path)


def _read_export_column(
    spark: SparkSession, export_path: str, column: str, index_path: str | None
) -> DataFrame:
    """Read the export's IDs and ``column``, via a key-lookup index built once at ``index_path`` if it is given."""
    if index_path is None:
        return with_null_version_columns(read_loans(spark, export_path), [column])
    index = UpsertTable(spark, index_path, ["loan_id"])
    if index.versions.latest() is None:
        index.upsert(_read_export_column(spark, export_path, column, None))
    return index.read()


def read_counts(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the counts maintained by :func:`refresh_counts`: the grouping column and ``n``."""
    version = VersionedFolder(spark, store_path).latest()
    if version is None:
        raise FileNotFoundError(f"no counts are stored at {store_path}")
    count_changes = spark.read.parquet(filesystem.join(version.path, "counts"))
    return count_changes.select(count_changes.columns[0], col("n_after").alias("n"))


def loan_book_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the loan records and return each row with its merge action."""
    export_path = table_path(data_dir, "loan_records")
    feed_path = table_path(data_dir, "loan_feed")
    book = merge_feed(spark, export_path, feed_path, scratch_path(spark, "loan-book"))
    return book.select(
        "loan_id",
        "user_id",
        "total_loan",
        "monthly_payment",
        "industry",
        "is_default",
        "action",
        "message_id",
    )


def industry_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each industry's loan count before and after the feed, with the number of rows removed and added."""
    export_path = table_path(data_dir, "loan_records")
    feed_path = table_path(data_dir, "loan_feed")
    return refresh_counts(
        spark, export_path, feed_path, scratch_path(spark, "industry-counts")
    )
