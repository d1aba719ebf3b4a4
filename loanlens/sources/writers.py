"""Writers for the report formats. By default, all of them fail if the output path already exists."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    desc,
    format_string,
    lit,
    monotonically_increasing_id,
)

from loanlens.sources import filesystem

# Standard CSV: embedded quotes are doubled, backslashes are literal, and whitespace is not trimmed.
_CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads fields equal to nullValue as null. A sentinel that never occurs in the data keeps "" distinct from null.
_UNUSED_NULL_MARKER = "\ufdd0null\ufdd0"

# Published reports are read back with one task per file, so the file size is capped.
_CSV_ROWS_PER_FILE = 2_000_000


def write_csv(frame: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write headerless CSV, preserving sort order across files.

    With ``overwrite``, the new files are written to a staging path and then renamed into place. The previous
    output is not deleted: it is moved to ``<path>.replaced-<id>``.
    """
    spark = frame.sparkSession
    writer = frame.write.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE)
    if overwrite and filesystem.exists(spark, path):
        base_path = path.rstrip("/")
        attempt_id = uuid4().hex
        writer.csv(f"{base_path}.incoming-{attempt_id}")
        filesystem.rename(spark, base_path, f"{base_path}.replaced-{attempt_id}")
        filesystem.rename(spark, f"{base_path}.incoming-{attempt_id}", base_path)
    else:
        filesystem.require_absent(spark, path)
        writer.csv(path)


def publish_csv(frame: DataFrame, path: str) -> DataFrame:
    """Write a report as headerless CSV and read it back, so downstream use does not recompute it."""
    write_csv(frame, path)
    reader = frame.sparkSession.read.options(
        **_CSV_DIALECT, nullValue=_UNUSED_NULL_MARKER
    )
    return reader.csv(path, schema=frame.schema, multiLine=True, mode="FAILFAST")


def publish_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame over the written files."""
    spark = frame.sparkSession
    filesystem.require_absent(spark, path)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def write_lines(frame: DataFrame, line: Column | str, path: str) -> None:
    """Write one text line per row, preserving sort order across files."""
    filesystem.require_absent(frame.sparkSession, path)
    frame.select(line).write.text(path)


def write_one_file(frame: DataFrame, line: Column | str, path: str) -> None:
    """Write a sorted DataFrame as a single text file in the directory ``path``.

    Range partitions are sorted and formatted in parallel. If the file system supports concatenation, it merges the part
    files. Otherwise a single task writes the formatted lines in their original order. No data passes through the driver.
    """
    spark = frame.sparkSession
    filesystem.require_absent(spark, path)
    if not filesystem.can_splice(spark, path):
        numbered_lines = (
            frame.select(line)
            .toDF("line")
            .withColumn("number", monotonically_increasing_id())
        )
        sorted_lines = (
            numbered_lines.repartition(1).sortWithinPartitions("number").select("line")
        )
        sorted_lines.write.option("maxRecordsPerFile", 0).text(path)
        return
    staging_folder = filesystem.ManagedFolder(
        spark, filesystem.parent(spark, path), "_ranges"
    )
    try:
        parts_folder = filesystem.join(staging_folder.path, "parts")
        merged_file = filesystem.join(parts_folder, "_draft")
        filesystem.concat_files(
            spark, _write_range_partitions(frame, line, parts_folder), merged_file
        )
        filesystem.rename(spark, merged_file, filesystem.join(path, "part-00000.txt"))
    finally:
        staging_folder.remove()


def _write_range_partitions(
    frame: DataFrame, line: Column | str, folder: str
) -> list[str]:
    """Write the lines as text and return the part file paths in partition order."""
    frame.select(line).write.text(folder)
    parts = [
        name
        for name in filesystem.list_children(frame.sparkSession, folder)
        if name.startswith("part-")
    ]
    return [
        filesystem.join(folder, name)
        for name in sorted(parts, key=lambda name: int(name.split("-")[1]))
    ]


def order_by_count_desc(counts: DataFrame, key: str) -> DataFrame:
    """Sort counts by ``n`` descending, breaking ties by key."""
    return counts.orderBy(desc("n"), asc(key))


def format_count_line(key: Column) -> Column:
    """Format a count as ``key<TAB>n``, with an empty string for a null key."""
    return format_string("%s\t%d", coalesce(key, lit("")), "n")


def format_histogram_line() -> Column:
    """Format a histogram bin as ``((lo,hi),n)``."""
    return format_string("((%d,%d),%d)", "lo", "hi", "n")
