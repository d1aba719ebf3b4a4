"""Streaming jobs over raw lines: loan CSV files and the single-column industry export."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit

from loanlens.operators.counting import count_tokens
from loanlens.operators.csv_lines import RoutedLines, route_lines
from loanlens.sources.readers import table_path
from loanlens.sources.workspace import scratch_path
from loanlens.streaming.runner import (
    Pace,
    StoredStream,
    append_to_table,
    upsert_to_table,
    read_line_stream,
)


def follow_csv_files(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = Pace()
) -> StoredStream:
    """Append incoming loan CSV lines to a records table and a quarantine, in one commit per batch.

    Wrap the result in :class:`RoutedLines` to access the records, the quarantined lines or the per-file counts.
    """
    return append_to_table(
        route_lines(read_line_stream(spark, input_path, pace)),
        output_path,
        pace,
        ["destination"],
    )


def follow_token_counts(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = Pace()
) -> StoredStream:
    """Maintain running token counts over incoming lines.

    Ranks are computed at read time, because one new line changes only a few counts but can shift every rank.
    """
    counts = count_tokens(read_line_stream(spark, input_path, pace), "line")
    stream = upsert_to_table(counts, ["token"], output_path, pace)
    return stream.shown_as(_with_count_rank)


def _with_count_rank(counts: DataFrame) -> DataFrame:
    """Rank over distinct counts, so reads materialize nothing. N tokens have at most sqrt(2N) distinct counts."""
    higher_counts_window = Window.orderBy(desc("n")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (coalesce(F.sum("count").over(higher_counts_window), lit(0)) + 1).alias(
        "count_rank"
    )
    return counts.join(counts.groupBy("n").count().select("n", rank), "n").select(
        "token", "n", "count_rank"
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all CSV lines into the table and return per-file counts of records, headers and rejected lines."""
    stream = follow_csv_files(
        spark, table_path(data_dir, "loan_csv_lines"), scratch_path(spark, "csv-stream")
    )
    return RoutedLines(stream.finish()).tally()


def stream_industry_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full industry export and return the ranked token counts."""
    stream = follow_token_counts(
        spark,
        table_path(data_dir, "industry_lines"),
        scratch_path(spark, "token-stream"),
    )
    return stream.finish()
