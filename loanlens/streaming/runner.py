"""Shared streaming utilities: file sources, trigger configuration, and append and upsert sinks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from loanlens.schema import LINE_SCHEMA
from loanlens.sources import filesystem
from loanlens.sources.readers import is_parquet
from loanlens.sources.stored import UpsertTable

# Messages can be redelivered at any time, so state never expires and must be stored on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an ``interval`` (e.g. ``"1 minute"``), a stream processes the available files and stops."""

    interval: str | None = None
    files_per_batch: int = 1000


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob matching only that file, as the file source requires a directory or glob."""
    if not filesystem.is_file(spark, path):
        return path
    parent_dir, _, file_name = path.rpartition("/")
    return f"{parent_dir}/{{{file_name}}}" if parent_dir else f"{{{file_name}}}"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, trigger: Pace
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", trigger.files_per_batch
    )
    return reader.parquet(_as_stream_path(spark, path))


def read_line_stream(spark: SparkSession, path: str, trigger: Pace) -> DataFrame:
    """Stream lines from ``path``, read as Parquet if its name or files indicate that format and as text otherwise."""
    if is_parquet(spark, path):
        return read_parquet_stream(spark, path, LINE_SCHEMA, trigger)
    text_df = spark.readStream.option(
        "maxFilesPerTrigger", trigger.files_per_batch
    ).text(_as_stream_path(spark, path))
    return text_df.select(
        lit(None).cast("long").alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("line"),
    )


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for any unset state store options, so that a query can copy them when it starts."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    spark: SparkSession, writer: DataStreamWriter, output_path: str, trigger: Pace
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed under ``output_path``."""
    writer = writer.option(
        "checkpointLocation", filesystem.join(output_path, "checkpoint")
    )
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    with _apply_state_defaults(spark):
        return writer.start()


@dataclass(frozen=True)
class StoredStream:
    """A streaming query and its persisted result, which can be read at any time."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.read()

    def shown_as(self, transform: Callable[[DataFrame], DataFrame]) -> "StoredStream":
        """Return the same stream with ``transform`` applied whenever its result is read."""
        return StoredStream(self.query, lambda: transform(self.read()))


def append_to_table(
    df: DataFrame, output_path: str, trigger: Pace, partition_by: Sequence[str] = ()
) -> StoredStream:
    """Append every row exactly once to the Parquet table ``<output_path>/table``.

    Spark logs the files committed by each batch, and readers of that directory see only committed files.
    """
    spark = df.sparkSession
    table_path = filesystem.join(output_path, "table")
    writer = df.writeStream.format("parquet").option("path", table_path)
    query = start(
        spark,
        writer.partitionBy(*partition_by) if partition_by else writer,
        output_path,
        trigger,
    )
    return StoredStream(query, lambda: spark.read.schema(df.schema).parquet(table_path))


def upsert_to_table(
    aggregated_df: DataFrame, keys: Sequence[str], output_path: str, trigger: Pace
) -> StoredStream:
    """Upsert a streaming aggregate into ``<output_path>/table``; each batch writes only the keys it changed."""
    spark = aggregated_df.sparkSession
    table = UpsertTable(
        spark, filesystem.join(output_path, "table"), keys, aggregated_df.schema
    )
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StoredStream(start(spark, writer, output_path, trigger), table.read)
