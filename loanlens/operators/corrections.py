"""Operators for applying a change feed of new and corrected loans.

A loan's *latest version* is the message with the greatest ``recorded_at`` (nulls sort lowest), with ties broken by
the greatest ``message_id``. The result is unaffected by out-of-order or duplicate delivery.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from loanlens.operators.joins import lookup_join
from loanlens.sources.keyed_files import build_key_filter
from loanlens.sources.stored import UpsertTable
from loanlens.sources.workspace import materialize

VERSION_COLUMNS = ("recorded_at", "message_id")


def version_order() -> Column:
    """Return a sort key that orders a loan's versions from oldest to newest."""
    return struct(*VERSION_COLUMNS)


def get_latest_versions(
    messages_df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the version columns and ``columns`` of the latest version per ``loan_id``, followed by ``extra_aggs``.

    Partial aggregation reduces a loan with many messages to one row per task before the shuffle.
    Messages with a null ``loan_id`` are ignored.
    """
    version = struct(*VERSION_COLUMNS, *[name for name in columns if name != "loan_id"])
    grouped = messages_df.filter(col("loan_id").isNotNull()).groupBy("loan_id")
    latest_df = grouped.agg(
        max_by(version, version_order()).alias("_current"), *extra_aggs
    )
    return latest_df.select("loan_id", "_current.*", *latest_df.columns[2:])


def filter_by_loan_ids(df: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``loan_id`` appears in ``loans_df``.

    ``df`` must be read directly from files, and ``loans_df`` must be materialized with one row per loan.
    """
    non_null_df = df.filter(col("loan_id").isNotNull())
    return lookup_join(
        non_null_df,
        loans_df.select("loan_id"),
        ["loan_id"],
        "left_semi",
        from_files=True,
    )


def filter_newer_versions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming latest versions that insert or update a loan, with ``was_held`` set for existing loans.

    ``existing_df`` may have multiple rows per loan. Rows from the export have null version columns, so any
    message supersedes them.
    """
    latest_existing_df = existing_df.groupBy("loan_id").agg(
        F.max(version_order()).alias("_held")
    )
    joined_df = incoming_df.join(latest_existing_df, "loan_id", "left")
    newer_df = joined_df.filter(
        col("_held").isNull() | (version_order() > col("_held"))
    )
    return newer_df.withColumn("was_held", col("_held").isNotNull()).drop("_held")


def with_null_version_columns(
    export_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Conform export rows to the versioned schema by casting ``loan_id`` and adding null version columns."""
    return export_df.select(
        col("loan_id").try_cast("long").alias("loan_id"),
        lit(None).cast("timestamp_ntz").alias("recorded_at"),
        lit(None).cast("long").alias("message_id"),
        *[name for name in columns if name != "loan_id"],
    )


def compute_signed_deltas(
    incoming_df: DataFrame, ledger: UpsertTable, export_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Compute the deltas needed to incrementally update a sum over the loan book from a materialized ``incoming_df``.

    ``ledger`` holds the latest versions from earlier feeds, and ``export_df`` is the optional initial snapshot of the
    book. Both have the same columns as ``incoming_df`` and are only queried for its loan IDs. Returns the versions to
    upsert and the deltas: added rows with ``sign`` 1 and retracted rows with ``sign`` -1.
    """
    upserts_df = incoming_df
    first_seen_df = incoming_df
    retraction_dfs = []
    has_ledger = ledger.versions.latest() is not None
    key_filter = (
        build_key_filter(incoming_df) if has_ledger or export_df is not None else None
    )
    if has_ledger:
        existing_df = materialize(
            ledger.read(
                lambda df: filter_by_loan_ids(df.filter(key_filter), incoming_df)
            ),
            "applied",
        )
        accepted_df = materialize(
            filter_newer_versions(incoming_df, existing_df), "accepted"
        )
        upserts_df = accepted_df.drop("was_held")
        first_seen_df = accepted_df.filter(~col("was_held"))
        retraction_dfs.append(
            filter_by_loan_ids(existing_df, accepted_df.filter(col("was_held")))
        )
    if export_df is not None:
        retraction_dfs.append(
            filter_by_loan_ids(export_df.filter(key_filter), first_seen_df)
        )
    deltas_df = upserts_df.withColumn("sign", lit(1))
    for retraction_df in retraction_dfs:
        deltas_df = deltas_df.unionByName(retraction_df.withColumn("sign", lit(-1)))
    return upserts_df, deltas_df
