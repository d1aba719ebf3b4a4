"""NumPy utilities for ragged arrays and lazily populated lookup tables."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

CODE_POINT_BITS = 21

# Fibonacci hashing multiplier (2**64 divided by the golden ratio). It is odd and spreads small keys over the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CACHE_BLOCK_ROWS = 1 << 13


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1`` of all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.append(len(columns[0]) > 0, changes))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, in ascending hash order, and the inverse indices."""
    # Sorting values is several times faster than argsort, so pack the indices into the low bits of the hashes.
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= index_mask
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order.take(permutation)
        sorted_hashes = sorted_hashes.take(permutation)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order.compress(is_first), inverse


def sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum integer ``values`` by group. Results are exact below 2**53."""
    return np.bincount(groups, values, n_groups).astype(np.int64)


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a non-negative 63-bit hash per row of 64-bit integer columns. An all-zero row hashes to zero."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for start in range(0, len(hashes), _CACHE_BLOCK_ROWS):
        state = hashes[start : start + _CACHE_BLOCK_ROWS]
        for column in columns:
            state ^= column[start : start + _CACHE_BLOCK_ROWS].view(np.uint64)
            state *= HASH_MULTIPLIER
            state ^= state >> np.uint64(32)
        state *= HASH_MULTIPLIER
        state >>= np.uint64(1)
    return hashes.view(np.int64)


def hash_to_bucket(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Map hashes from :func:`hash_rows` to bucket indices in ``[0, n_buckets)`` without division."""
    return (hashes >> 32) * n_buckets >> 31


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), width)
    )


class CharacterLookup:
    """Vectorizes a function from characters to positive integers, calling it once per distinct character."""

    def __init__(self, function: Callable[[str], int]):
        self._function = function
        self._table = None

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        if self._table is None:
            self._table = np.zeros(1 << CODE_POINT_BITS, np.uint32)
        values = self._table.take(code_points)
        if values.all():
            return values
        for code_point in np.unique(code_points[values == 0]).tolist():
            self._table[code_point] = self._function(chr(code_point))
        return self._table.take(code_points)


class VectorizedCache:
    """Vectorizes and memoizes a function of non-negative 64-bit keys, calling it once per distinct key.

    Results are cached in an open-addressing hash table with vectorized linear probing.
    """

    def __init__(self, function: Callable[[int], int]):
        self._function = function
        self.clear()

    def clear(self) -> None:
        self.size = 0
        self._allocate(10)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        _, values, missing = self._find(keys)
        if len(missing):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            new_values = np.fromiter(
                map(self._function, new_keys.tolist()), np.int64, len(new_keys)
            )
            values[missing] = new_values[inverse]
            self._make_room(len(new_keys))
            self._insert(np.column_stack([new_keys, new_values]))
        return values

    def _allocate(self, bits: int) -> None:
        # Store each key next to its value so that a probe touches only one cache line.
        self._entries = np.full((1 << bits, 2), -1, np.int64)
        self._shift = np.uint64(64 - bits)

    def _make_room(self, n_new_keys: int) -> None:
        self.size += n_new_keys
        if 3 * self.size > len(self._entries):
            occupied = self._entries[self._entries[:, 0] >= 0]
            self._allocate((3 * self.size).bit_length())
            self._insert(occupied)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's matching or first free slot, the values in those slots, and the indices of missing keys."""
        slots = (keys.view(np.uint64) * HASH_MULTIPLIER >> self._shift).view(np.int64)
        entries = self._entries.take(slots, axis=0)
        mismatched = np.flatnonzero(entries[:, 0] != keys)
        pending = mismatched[entries[mismatched, 0] >= 0]
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) & (
                len(self._entries) - 1
            )
            entries[pending] = probed = self._entries.take(next_slots, axis=0)
            pending = pending[(probed[:, 0] != keys[pending]) & (probed[:, 0] >= 0)]
        return slots, entries[:, 1], mismatched[entries[mismatched, 0] < 0]

    def _insert(self, entries: np.ndarray) -> None:
        while len(entries):
            slots, first_indices = np.unique(
                self._find(entries[:, 0])[0], return_index=True
            )
            self._entries[slots] = entries[first_indices]
            entries = np.delete(entries, first_indices, axis=0)
