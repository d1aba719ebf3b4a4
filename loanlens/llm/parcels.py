"""Batch large numbers of small integer records into a few rows for shuffling.

With one Spark row per word of a corpus, row overhead exceeds the payload. A *message* is a single row holding all
records from one ``sender`` to one ``address``, stored as varint-encoded columns. Its ``kind`` identifies the record type.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanlens.llm.arrays import to_binary_array, lengths_to_offsets, find_run_starts

MESSAGE_SCHEMA = "address long, sender long, kind long, columns array<binary>"

# Maximum number of addresses processed by one task.
_ADDRESSES_PER_TASK = 2

# Values are encoded and decoded in blocks of this size so that they stay in the CPU cache.
_BLOCK_SIZE = 1 << 15


def encode_varint_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of ``values`` as varints, with seven data bits and a continuation bit per byte."""
    blocks = [
        _encode_varints(values[start : start + _BLOCK_SIZE])
        for start in range(0, len(values) + 1, _BLOCK_SIZE)
    ]
    data, sizes = map(np.concatenate, zip(*blocks))
    return to_binary_array(
        data, offsets if len(data) == len(sizes) else lengths_to_offsets(sizes)[offsets]
    )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    remaining = values.astype(np.int64, copy=False).view(np.uint64)
    sizes = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= np.uint64(1 << bits)
    if sizes.max(initial=1) == 1:
        return remaining.astype(np.uint8), sizes
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(
            np.uint8
        ) * np.uint8(128)
        pending_idx = np.flatnonzero(has_more)
        positions = positions.take(pending_idx) + 1
        remaining = remaining.take(pending_idx) >> np.uint64(7)
    return data, sizes


def decode_varint_segments(
    segments: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_varint_segments` back into values and offsets."""
    data = np.frombuffer(b"".join(segments.to_numpy(zero_copy_only=False)), np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data.take(ends).astype(np.int64)
    for start in range(0, len(ends), _BLOCK_SIZE):
        positions = ends[start : start + _BLOCK_SIZE] - 1
        value_idx = np.arange(start, start + len(positions))
        while len(
            pending_idx := np.flatnonzero((prev_bytes := data.take(positions)) > 127)
        ):
            value_idx = value_idx.take(pending_idx)
            positions = positions.take(pending_idx) - 1
            values[value_idx] = (
                values.take(value_idx) << 7 | prev_bytes.take(pending_idx) & 127
            )
    return values, np.searchsorted(
        ends, lengths_to_offsets(pc.binary_length(segments).to_numpy())
    )


def encode_messages(
    kind: int, sender: int, addresses: np.ndarray | int, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Encode one message for each run of consecutive records with the same address."""
    addresses = np.broadcast_to(np.asarray(addresses, np.int64), len(columns[0]))
    starts = find_run_starts(addresses)
    n_messages = len(starts)
    offsets = np.append(starts, len(addresses))
    by_column = pa.concat_arrays(
        [encode_varint_segments(column, offsets) for column in columns]
    )
    by_message = by_column.take(
        np.arange(n_messages * len(columns)).reshape(len(columns), n_messages).T.ravel()
    )
    payloads = pa.ListArray.from_arrays(
        pa.array(np.arange(n_messages + 1) * len(columns), pa.int32()), by_message
    )
    fields = {
        "address": addresses[starts],
        "sender": np.full(n_messages, sender),
        "kind": np.full(n_messages, kind),
        "columns": payloads,
    }
    return pa.record_batch(fields)


def decode_messages(messages: pa.Table, kind: int, n_columns: int) -> list[np.ndarray]:
    """Return the sender and decoded columns of all records of the given kind, ordered by sender and then send order."""
    selected = messages.filter(pc.equal(messages["kind"], kind)).sort_by("sender")
    columns, offsets = zip(
        *[
            decode_varint_segments(pc.list_element(selected["columns"], index))
            for index in range(n_columns)
        ]
    )
    return [np.repeat(selected["sender"].to_numpy(), np.diff(offsets[0])), *columns]


def argsort_by_address(addresses: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by address for sending.

    Replies that preserve the order of their requests are decoded in this same order.
    """
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


def delta_encode(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Delta-encode values that ascend within each run of ``groups``, so their varints take fewer bytes."""
    deltas = np.diff(values, prepend=0)
    starts = find_run_starts(groups)
    deltas[starts] = values[starts]
    return deltas


def delta_decode(deltas: np.ndarray, groups: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(deltas)
    starts = find_run_starts(groups)
    return prefix_sums[1:] - np.repeat(
        prefix_sums[starts], np.diff(starts, append=len(deltas))
    )


def partition_by_address(messages: DataFrame, n_addresses: int) -> DataFrame:
    """Repartition messages by assigning the addresses below ``n_addresses`` to partitions round-robin.

    Addresses are few and evenly loaded, so hash partitioning would cause skew, giving some tasks several times the work
    of others.
    """
    shuffle_partitions = int(
        messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = ceil(
        n_addresses / min(ceil(n_addresses / shuffle_partitions), _ADDRESSES_PER_TASK)
    )
    return messages.withColumn(
        "address", messages["address"].cast("int")
    ).repartitionById(n_tasks, "address")
