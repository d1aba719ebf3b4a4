"""Streaming jobs over the loan feed, whose messages can be late, out of order or duplicated.

Lateness is determined from each message's event and arrival timestamps rather than a watermark. A watermark would make
results depend on arrival order, and would let a much later redelivery be counted twice.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval, window

from loanlens.functions.loans import label
from loanlens.functions.numbers import bin_start, number, safe_divide
from loanlens.operators.corrections import (
    get_latest_versions,
    filter_by_loan_ids,
    compute_signed_deltas,
)
from loanlens.operators.counting import BIN_WIDTH, count_by, with_bin_end, with_share
from loanlens.operators.lending import interest_per_loan
from loanlens.schema import AMOUNT, FEED_SCHEMA, LOAN_COLUMNS
from loanlens.sources import filesystem
from loanlens.sources.keyed_files import build_key_filter
from loanlens.sources.readers import table_path
from loanlens.sources.stored import UpsertTable
from loanlens.sources.workspace import (
    materialize,
    scratch_path,
    create_small_df,
    temporary_scratch,
)
from loanlens.streaming.runner import (
    Pace,
    StoredStream,
    append_to_table,
    upsert_to_table,
    start,
    read_parquet_stream,
)
from loanlens.streaming.state import MessageRegistry, deduplicate_messages

ALLOWED_DELAY_HOURS = 72

_BIN_SCHEMA = "lo long, n long"


def _is_late(hours: int) -> Column:
    return col("received_at") > col("recorded_at") + make_dt_interval(hours=lit(hours))


def follow_current_loans(
    spark: SparkSession, feed_path: str, output_path: str, pace: Pace = Pace()
) -> StoredStream:
    """Maintain a table with the full latest version and the version count of every loan.

    Each batch is aggregated map-side, so a burst of redeliveries or corrections for one loan shuffles only one row per
    task. Only loans with a new message are looked up in the table and rewritten.
    """
    stream = (
        read_parquet_stream(spark, feed_path, FEED_SCHEMA, pace)
        .filter(col("loan_id").isNotNull())
        .drop("received_at")
    )
    n_messages = count("*").alias("n_versions")
    schema = get_latest_versions(stream, LOAN_COLUMNS, n_messages).schema
    loans = UpsertTable(
        spark, filesystem.join(output_path, "table"), ["loan_id"], schema
    )
    registry = MessageRegistry(spark, filesystem.join(output_path, "messages"))

    def merge_with_existing(incoming: DataFrame) -> DataFrame:
        incoming = materialize(incoming, "incoming")
        key_filter = build_key_filter(incoming)
        existing = loans.read(
            lambda df: filter_by_loan_ids(df.filter(key_filter), incoming)
        )
        return get_latest_versions(
            incoming.unionByName(existing),
            LOAN_COLUMNS,
            F.sum("n_versions").alias("n_versions"),
        )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        if loans.versions.has(batch_id):
            return
        with temporary_scratch(spark):
            new_message_counts = (
                registry.admit(messages, batch_id).groupBy("loan_id").agg(n_messages)
            )
            incoming = get_latest_versions(messages, LOAN_COLUMNS).join(
                new_message_counts, "loan_id"
            )
            loans.upsert(
                (
                    incoming
                    if loans.versions.latest() is None
                    else merge_with_existing(incoming)
                ),
                batch_id,
            )

    return StoredStream(
        start(spark, stream.writeStream.foreachBatch(process_batch), output_path, pace),
        loans.read,
    )


def follow_amount_histogram(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    pace: Pace = Pace(),
    width: int = BIN_WIDTH,
) -> StoredStream:
    """Maintain a histogram of current loan amounts, moving a loan between bins when its amount is corrected.

    A state table holds each loan's current version and bin. Each batch looks up its loans there, and commits their new
    versions atomically with the updated bin counts.
    """
    state_table = UpsertTable(spark, filesystem.join(output_path, "table"), ["loan_id"])

    def read_bins() -> DataFrame:
        version = state_table.versions.latest()
        if version is None:
            return create_small_df(spark, [], _BIN_SCHEMA)
        return spark.read.schema(_BIN_SCHEMA).parquet(
            filesystem.join(version.path, "bins")
        )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        if state_table.versions.has(batch_id):
            return
        with temporary_scratch(spark):
            binned = messages.withColumn("lo", bin_start(number(AMOUNT), width))
            upserts, deltas = compute_signed_deltas(
                materialize(get_latest_versions(binned, ["lo"]), "incoming"),
                state_table,
            )
            bins = (
                read_bins()
                .union(deltas.select("lo", "sign"))
                .groupBy("lo")
                .agg(F.sum("n").alias("n"))
            )
            with state_table.upserting(upserts, batch_id) as folder:
                bins.filter(col("lo").isNotNull() & (col("n") > 0)).write.parquet(
                    filesystem.join(folder, "bins")
                )

    writer = read_parquet_stream(
        spark, feed_path, FEED_SCHEMA, pace
    ).writeStream.foreachBatch(process_batch)
    return StoredStream(
        start(spark, writer, output_path, pace),
        lambda: with_bin_end(read_bins(), width),
    )


def follow_interest_ledger(
    spark: SparkSession, feed_path: str, output_path: str, pace: Pace = Pace()
) -> StoredStream:
    """Append the interest payable for each message to a ledger exactly once."""
    messages = read_parquet_stream(spark, feed_path, FEED_SCHEMA, pace)
    entries = interest_per_loan(messages, keep=["message_id", "loan_id", "user_id"])
    return append_to_table(deduplicate_messages(entries), output_path, pace)


def follow_daily_default_rate(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    pace: Pace = Pace(),
    delay_hours: int = ALLOWED_DELAY_HOURS,
) -> StoredStream:
    """Maintain the default rate of each day's messages, counting late arrivals separately."""
    messages = read_parquet_stream(spark, feed_path, FEED_SCHEMA, pace).filter(
        col("recorded_at").isNotNull()
    )
    outcomes = messages.select(
        "message_id",
        col("recorded_at").cast("date").alias("day"),
        _is_late(delay_hours).alias("is_late"),
        label().alias("label"),
    )
    is_on_time = ~col("is_late")
    daily_counts = (
        deduplicate_messages(outcomes)
        .groupBy("day")
        .agg(
            count_if(is_on_time).alias("n"),
            count_if("is_late").alias("n_late"),
            count_if(is_on_time & col("label").isNotNull()).alias("n_labelled"),
            count_if(is_on_time & (col("label") == 1)).alias("n_default"),
        )
    )
    rates = daily_counts.withColumn(
        "default_rate", safe_divide("n_default", "n_labelled")
    )
    return upsert_to_table(rates, ["day"], output_path, pace)


def follow_weekly_employer_share(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    pace: Pace = Pace(),
    delay_hours: int = ALLOWED_DELAY_HOURS,
) -> StoredStream:
    """Maintain employer type shares over seven-day sliding windows starting each midnight, excluding late messages."""
    messages = read_parquet_stream(spark, feed_path, FEED_SCHEMA, pace).filter(
        ~_is_late(delay_hours)
    )
    deduplicated = deduplicate_messages(
        messages.select("message_id", "recorded_at", "employer_type")
    )
    counts = count_by(
        deduplicated, window("recorded_at", "7 days", "1 day"), "employer_type"
    )
    window_counts = counts.select(
        col("window.start").cast("date").alias("window_start"), "employer_type", "n"
    )
    stream = upsert_to_table(
        window_counts, ["window_start", "employer_type"], output_path, pace
    )
    return stream.shown_as(lambda df: with_share(df, within=["window_start"]))


def _run_on_full_feed(
    job: Callable[..., StoredStream], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(
        spark, table_path(data_dir, "loan_feed"), scratch_path(spark, job.__name__)
    ).finish()


def stream_current_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return the current version of every loan."""
    loans = _run_on_full_feed(follow_current_loans, spark, data_dir)
    return loans.select(
        "loan_id",
        "message_id",
        "user_id",
        "total_loan",
        "industry",
        "is_default",
        "n_versions",
    )


def stream_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return the histogram of current loan amounts."""
    return _run_on_full_feed(follow_amount_histogram, spark, data_dir)


def stream_interest_payable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return the interest ledger."""
    return _run_on_full_feed(follow_interest_ledger, spark, data_dir)


def stream_daily_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return the daily default rates."""
    return _run_on_full_feed(follow_daily_default_rate, spark, data_dir)


def stream_weekly_employer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return the employer type shares for every seven-day window."""
    return _run_on_full_feed(follow_weekly_employer_share, spark, data_dir)
