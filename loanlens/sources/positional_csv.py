"""Parallel reader for headerless CSV files, resolving columns by position.

Parsing follows :mod:`loanlens.sources.csv_records`. A quoted field may contain anything, including lines that look like
records, so every well-formed file gives the same result as a sequential read.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc, lit

from loanlens.functions.csv_lines import field_count, strip_trailing_cr
from loanlens.sources.csv_records import (
    CsvReadResult,
    select_fields,
    read_file_lines,
    parse_records,
)


def read_positional_csv(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> CsvReadResult:
    """Read a CSV file, directory or glob, mapping fields to the columns ``names`` by position.

    Fields are untrimmed strings, and null when empty, quoted or not. No record is treated as a header. Without ``names``,
    columns are named ``_c0``, ``_c1`` and so on; their number is the most common field count, which takes an extra scan.
    """
    lines = read_file_lines(spark, path)
    if names is None:
        width_counts = (
            lines.groupBy(field_count(strip_trailing_cr(col("text"))).alias("width"))
            .count()
            .dropna()
        )
        most_common = width_counts.orderBy(desc("count"), desc("width")).first()
        names = [
            f"_c{position}"
            for position in range(most_common.width if most_common else 0)
        ]
    if not names or len({"file_name", *map(str.lower, names)}) <= len(names):
        raise ValueError(
            f"name the columns of {path}, each differently and none of them file_name"
        )
    lines_with_layout = lines.withColumns(
        {"layout": lit(0), "n_fields": lit(len(names))}
    )
    records, rejected = parse_records(lines_with_layout, whole_lines_win=False)
    return CsvReadResult(
        select_fields(records, {name: position for position, name in enumerate(names)}),
        rejected,
    )
