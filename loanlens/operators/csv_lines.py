"""Parse raw CSV lines from loan files into records, tracking header lines and quarantining malformed ones."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    transform,
    when,
)

from loanlens.functions.csv_lines import field_text, classify_line, split_fields
from loanlens.schema import LOAN_COLUMNS

RECORDS = "records"
HEADERS = "headers"
QUARANTINE = "quarantine"


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``fields`` and ``verdict`` to each line. Lines are parsed independently, so files can be split at any line."""
    # The single-element explode stops Spark from inlining the split into every downstream filter on the verdict.
    split_df = lines_df.withColumn("fields", explode(array(split_fields(col("line")))))
    return split_df.withColumn("verdict", classify_line(col("line"), col("fields")))


def audit_lines(lines_df: DataFrame) -> DataFrame:
    """Return the line count and first line ID for each file and verdict."""
    grouped = classify_lines(lines_df).groupBy("file_name", "verdict")
    return grouped.agg(count("*").alias("n"), F.min("line_id").alias("first_line_id"))


def route_lines(
    lines_df: DataFrame, columns: Sequence[str] = LOAN_COLUMNS
) -> DataFrame:
    """Assign each line a ``destination``, with parsed columns for records and the raw text and reason for malformed lines."""
    unknown_columns = [name for name in columns if name not in LOAN_COLUMNS]
    if unknown_columns:
        raise ValueError(f"loan files have no column {', '.join(unknown_columns)}")
    is_record = col("verdict") == "record"
    is_header = col("verdict") == "header"
    is_malformed = ~is_record & ~is_header
    field_exprs = ", ".join(f"fields[{LOAN_COLUMNS.index(name)}]" for name in columns)
    selected_fields = (
        col("fields")
        if tuple(columns) == LOAN_COLUMNS
        else expr(f"array({field_exprs})")
    )
    return (
        classify_lines(lines_df)
        .withColumn("record", when(is_record, transform(selected_fields, field_text)))
        .select(
            "line_id",
            "file_name",
            *[expr(f"record[{index}] AS {name}") for index, name in enumerate(columns)],
            when(is_malformed, col("line")).alias("line"),
            when(is_malformed, col("verdict")).alias("reason"),
            when(is_record, RECORDS)
            .when(is_header, HEADERS)
            .otherwise(QUARANTINE)
            .alias("destination"),
        )
    )


def extract_field(lines_df: DataFrame, position: int, name: str) -> DataFrame:
    """Add the field at ``position`` as the column ``name``, or null if the field is empty or the line is malformed."""
    split_df = lines_df.withColumn(
        "fields", split_fields(col("line"), first=position + 1)
    )
    return split_df.withColumn(name, field_text(get("fields", position))).drop("fields")


class RoutedLines(NamedTuple):
    """The materialized output of :func:`route_lines`, with views of its records and quarantined lines."""

    lines: DataFrame

    @property
    def records(self) -> DataFrame:
        return self.lines.filter(col("destination") == RECORDS).drop(
            "line", "reason", "destination"
        )

    @property
    def quarantine(self) -> DataFrame:
        return self.lines.filter(col("destination") == QUARANTINE).select(
            "line_id", "file_name", "line", "reason"
        )

    def tally(self) -> DataFrame:
        """Count the record, header and rejected lines in each file."""
        aliases = {RECORDS: "n_records", HEADERS: "n_headers", QUARANTINE: "n_rejected"}
        count_aggs = [
            count_if(col("destination") == destination).alias(name)
            for destination, name in aliases.items()
        ]
        return self.lines.groupBy("file_name").agg(*count_aggs)
