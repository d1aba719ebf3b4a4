"""Input readers. Each accepts a file, directory or glob, and detects Parquet or text from the file names."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from loanlens.schema import FEED_SCHEMA, SCORE_SCHEMA
from loanlens.sources import filesystem
from loanlens.sources.header_csv import read_header_csv
from loanlens.sources.positional_csv import read_positional_csv

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``data_dir``."""
    return filesystem.join(data_dir, f"{name}.parquet")


def is_parquet(spark: SparkSession, path: str) -> bool:
    if path.rstrip("/").endswith(".parquet"):
        return True
    return (filesystem.first_data_file(spark, path) or "").endswith(".parquet")


def read_loans(spark: SparkSession, path: str) -> DataFrame:
    """Read loan records from Parquet, or from CSV with a header and every field as a string.

    CSV parsing follows :mod:`loanlens.sources.header_csv`. Malformed lines are dropped with a warning; the
    ``load-csv`` job quarantines them instead.
    """
    if is_parquet(spark, path):
        return spark.read.parquet(path)
    records, rejected = read_header_csv(spark, path)
    if n_rejected := rejected.count():
        log.warning(
            "left out %d damaged lines of %s; load-csv writes them to a quarantine",
            n_rejected,
            path,
        )
    return records.drop("file_name")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a freshly read input across all cores if it has too few partitions to keep them busy.

    This is worthwhile before expensive per-row work, when the input is small or has few row groups.
    Large inputs already have enough partitions and are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 0 < df.rdd.getNumPartitions() * 2 <= cores else df


def read_headerless_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV records by position, cast to ``schema`` or as string columns ``_c0``, ``_c1`` and so on.

    Parsing follows :mod:`loanlens.sources.positional_csv`. A malformed line raises a ``ValueError``; the
    ``load-headerless-csv`` job quarantines such lines instead.
    """
    records, rejected = read_positional_csv(
        spark, path, None if schema is None else schema.names
    )
    if bad_row := rejected.first():
        raise ValueError(
            f"a line of {bad_row.file_name} is no record ({bad_row.reason}): {bad_row.line[:200]}"
        )
    if schema is None:
        return records.drop("file_name")
    return records.select(
        *[
            records[index].cast(field.dataType)
            for index, field in enumerate(schema.fields, 1)
        ]
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Project Spark's text source to ``line_id``, ``file_name`` and ``line``."""
    return text_df.select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from text files, or from a Parquet table that already has ``line_id`` and ``line``."""
    return (
        spark.read.parquet(path)
        if is_parquet(spark, path)
        else number_lines(spark.read.text(path))
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed messages, each a full snapshot of one loan."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read rating model scores for closed loans, with each loan's outcome."""
    return spark.read.schema(SCORE_SCHEMA).parquet(path)


def loan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan export from ``data_dir``."""
    return read_loans(spark, table_path(data_dir, "loan_records"))


def loan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan applications awaiting scoring from ``data_dir``."""
    return read_loans(spark, table_path(data_dir, "loan_applications"))


def backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating models' backtest scores from ``data_dir``."""
    return read_scores(spark, table_path(data_dir, "backtest_scores"))
