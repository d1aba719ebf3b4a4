"""Helpers for running NumPy code in Spark tasks, with size-bounded batches and models loaded once per worker."""

import os
import pickle
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from loanlens.llm.arrays import lengths_to_offsets
from loanlens.llm.expressions import text_or_empty

Value = TypeVar("Value")

# Approximate bytes of text per call to a batch function. A longer text is passed as a batch of one.
BATCH_BYTES = 1 << 19

# Per-row overhead added to the text size, so that a batch of empty texts is bounded too.
_ROW_BYTES = 256


class CachedBroadcast(Generic[Value]):
    """A broadcast value that each Python worker deserializes once and reuses across tasks, with any caches it fills."""

    def __init__(self, spark: SparkSession, value: Value):
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self) -> Value:
        cache = self._box.value
        if "unpacked" not in cache:
            cache["unpacked"] = pickle.loads(cache["packed"])
        return cache["unpacked"]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to at most ``max_size``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    batch_fn: Callable[[list[str]], pa.Array],
    return_type: str,
    text_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``batch_fn`` to batches of untruncated texts in an Arrow UDF, returning a column with one result per text."""

    @arrow_udf(return_type)
    def apply_in_batches(encoded_texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(encoded_texts).to_numpy() + _ROW_BYTES
        results = pa.concat_arrays(
            [
                batch_fn(
                    [
                        value.decode("utf-8", "replace")
                        for value in encoded_texts[rows].to_pylist()
                    ]
                )
                for rows in slice_by_size(sizes, batch_bytes)
            ]
        )
        # Arrow's allocator would otherwise retain the freed buffers for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return results

    return apply_in_batches(text_or_empty(text_col).cast("binary"))


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. A bare file name is resolved against the ``TOKENIZER_DIR`` environment variable, if set."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_bytes()
