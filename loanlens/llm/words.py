"""Integer encoding of words: a 64-bit hash key for every word, and a compact code for frequent words."""

from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from xxhash import xxh64_intdigest

from loanlens.llm.arrays import distinct
from loanlens.llm.tasks import slice_by_size

# Matches the seed of Spark's xxhash64, so Python tasks and Spark expressions hash a word to the same key.
HASH_SEED = 42

# Maximum number of words that are collected, assigned compact codes and broadcast.
MAX_VOCAB_SIZE = 1 << 20

_MAX_SLICE_BYTES = 4 << 20
_OOV_FLAG = np.int64(-(1 << 63))


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts.

    ``spellings`` holds the distinct words, ``numbers`` the dictionary index of each occurrence, and ``lengths`` the
    word count of each text.
    """

    spellings: pa.Array
    numbers: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes] | pa.Array) -> "Words":
        """Lowercase ASCII letters and split on ASCII whitespace. The input need not be valid UTF-8."""
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(pa.array(texts, pa.binary()).view(pa.string()))
        )
        encoded = tokens.values.view(pa.binary()).dictionary_encode()
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        offsets = tokens.offsets.to_numpy()
        lengths = np.diff(offsets - np.searchsorted(np.flatnonzero(~is_word), offsets))
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], lengths)

    def keys(self, seed: int = HASH_SEED) -> np.ndarray:
        """Return the XXH64 hash of each distinct word."""
        words = self.spellings.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh64_intdigest, words, repeat(seed)), np.uint64, len(words)
        ).view(np.int64)


def iter_text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices with a few megabytes of binary ``text`` each. An oversized text gets its own slice."""
    for row_slice in slice_by_size(
        pc.binary_length(batch["text"]).to_numpy(), _MAX_SLICE_BYTES
    ):
        yield batch[row_slice]


class Vocabulary:
    """Maps the most frequent keys in a table of counts to compact codes.

    An in-vocabulary key is encoded as its 1-based frequency rank. An out-of-vocabulary key is encoded as itself with
    the sign bit set. The vocabulary therefore only affects shuffle size: omitted words are not dropped or merged.
    """

    def __init__(self, counts: DataFrame, max_listed: int = MAX_VOCAB_SIZE):
        """Build the vocabulary from ``counts``, a materialized table of ``key`` and a positive count ``n``."""
        bit_length = length(F.bin("n"))
        bucket_sizes = sorted(
            counts.groupBy(bit_length).count().collect(), reverse=True
        )
        n_included = np.searchsorted(
            np.cumsum([size for _, size in bucket_sizes]), max_listed, "right"
        )
        self.is_complete = n_included == len(bucket_sizes)
        frequent_df = (
            counts
            if self.is_complete
            else counts.filter(bit_length > bucket_sizes[n_included][0])
        )
        vocab_table = frequent_df.select("key", "n").toArrow().sort_by("key")
        self._keys = vocab_table["key"].to_numpy()
        counts = vocab_table["n"].to_numpy()
        self._places = np.argsort(-counts, kind="stable").astype(np.int32)
        self._ranks = np.argsort(self._places).astype(np.int32) + 1
        self._counts = np.append(0, counts[self._places])

    def __len__(self) -> int:
        return len(self._keys)

    def codes(self, keys: np.ndarray) -> np.ndarray:
        if not len(self):
            return keys | _OOV_FLAG
        # Look up keys in sorted order to scan the vocabulary once and avoid a cache miss at every binary search step.
        unique_indices, inverse = distinct(keys)
        keys = keys.take(unique_indices)
        positions = np.searchsorted(self._keys, keys).clip(max=len(self) - 1)
        return np.where(
            self._keys[positions] == keys, self._ranks[positions], keys | _OOV_FLAG
        ).take(inverse)

    def keys(self, vocab_codes: np.ndarray) -> np.ndarray:
        return self._keys[self._places[vocab_codes - 1]]

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """Return the count of each code, or 0 for out-of-vocabulary codes."""
        return self._counts[codes.clip(min=0)]
