"""Deduplication of messages redelivered by the loan feed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from loanlens.sources.keyed_files import build_key_filter
from loanlens.sources.stored import UpsertTable
from loanlens.sources.workspace import materialize

_REGISTRY_SCHEMA = (
    StructType()
    .add("message_id", "long")
    .add("loan_id", "long")
    .add("batch_id", "long")
)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate on ``message_id`` with no watermark. Intended for narrow rows; select columns first."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["message_id"].to_numpy(), return_index=True)[1]
            )

    # Deduplicate locally first: Spark's streaming deduplication shuffles every duplicate, so a burst of redeliveries would skew one task.
    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        ["message_id"]
    )


class MessageRegistry:
    """A persisted table of every ``message_id`` seen, with its ``loan_id`` and the batch in which it first appeared.

    Intended for jobs with wide rows: only IDs are shuffled, and they are deduplicated within each task first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, ["message_id"], _REGISTRY_SCHEMA)

    def admit(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Register a batch and return the distinct IDs not seen in earlier batches. Idempotent on replay."""
        if not self._table.versions.has(batch_id):
            new_ids = self._unknown(messages.select("message_id", "loan_id").distinct())
            self._table.upsert(
                new_ids.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
            )
        return self._table.read(lambda df: df.filter(col("batch_id") == batch_id)).drop(
            "batch_id"
        )

    def _unknown(self, ids: DataFrame) -> DataFrame:
        if self._table.versions.latest() is None:
            return ids
        ids = materialize(ids, "deliveries")
        key_filter = build_key_filter(ids, "message_id")
        return ids.join(
            self._table.read(lambda df: df.filter(key_filter)),
            "message_id",
            "left_anti",
        )
