"""SentencePiece encoding and decoding for unigram and BPE models, using batched Viterbi search.

Texts are split into words wherever no piece can span two adjacent characters. Words are deduplicated, and those of the
same length are processed as a batch: at each position, the hashes of all substrings ending there are looked up in the
sorted piece keys, and a vectorised maximum selects each word's backpointer.

In a unigram model, the weight of a lattice edge is the score of its piece. In a BPE model, the scores are merge ranks
and cannot be meaningfully summed. Instead, an edge is valid only if running BPE on the previous piece concatenated with
the edge's piece reproduces those two pieces. Exactly one path is valid, and it is the BPE encoding.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from loanlens.llm.arrays import (
    CODE_POINT_BITS,
    HASH_MULTIPLIER,
    CharacterLookup,
    VectorizedCache,
    to_binary_array,
    to_code_points,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from loanlens.llm.tasks import (
    BATCH_BYTES,
    CachedBroadcast,
    slice_by_size,
    map_texts,
    read_vocabulary,
)

PIECE_BPE = "piece_bpe_32k.model"

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _TRAINER, _PIECE_TYPE, _MODEL_TYPE = 1, 2, 3, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)

_SPACE_MARK = "▁"
_TOP_BITS = 19
_BATCH_BYTES = 1 << 21

# To bound memory, the character-pair and piece-pair caches are cleared between batches once they exceed this size.
_MAX_PAIRS = 1_300_000


class PieceCodec:
    """Encoder and decoder for one model file. Both share a broadcast, so workers reuse their caches across calls."""

    def __init__(self, spark: SparkSession, model_path: str = PIECE_BPE):
        self._model = CachedBroadcast(spark, PieceModel(read_vocabulary(model_path)))

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add an ``ids`` column with the piece ids of each full text, matching ``sentencepiece`` without BOS or EOS.

        Null and empty texts produce an empty array. Out-of-vocabulary characters use byte fallback if the model
        supports it, and the unknown piece otherwise. Duplicate rows are preserved, an existing ``ids`` column is
        overwritten, and empty input returns an empty DataFrame.
        """
        model = self._model
        ids = map_texts(
            lambda texts: to_list_array(*model.value.encode(texts)),
            "array<int>",
            text_col,
            _BATCH_BYTES,
        )
        return docs.withColumn("ids", ids)

    def decode(self, encoded_df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add a ``decoded`` column with the text decoded from each array of ids.

        A null array decodes to an empty string. Control pieces, null ids and out-of-vocabulary ids are skipped.
        If the model does not normalise, encoding round-trips, except that U+2581 decodes to a space. Duplicate rows
        are preserved, an existing ``decoded`` column is overwritten, and empty input returns an empty DataFrame.
        """
        model = self._model

        @arrow_udf("string")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy() + 1
            return pa.concat_arrays(
                [
                    model.value.decode(id_lists[rows])
                    for rows in slice_by_size(sizes, BATCH_BYTES)
                ]
            )

        return encoded_df.withColumn(
            "decoded", decode_batch(col(ids_col).cast("array<int>"))
        )


class PieceModel:
    """Lookup tables for a SentencePiece model. The library is only used to load the model and normalise text."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        fields = list(_iter_proto_fields(model_proto))
        types = [
            dict(_iter_proto_fields(value)).get(_PIECE_TYPE, _NORMAL)
            for field, value in fields
            if field == _PIECES
        ]
        self._type = dict(_iter_proto_fields(dict(fields).get(_TRAINER, b""))).get(
            _MODEL_TYPE, _UNIGRAM
        )
        self._pieces = [
            processor.id_to_piece(piece_id) for piece_id in range(len(types))
        ]
        normal_ids = [
            piece_id
            for piece_id, piece_type in enumerate(types)
            if piece_type == _NORMAL
        ]
        self._score_of = {
            self._pieces[piece_id]: processor.get_score(piece_id)
            for piece_id in normal_ids
        }
        has_all_chars = all(
            char in self._score_of for piece in self._score_of for char in piece
        )
        if (
            self._type not in (_UNIGRAM, _BPE)
            or {_USER_DEFINED, _UNUSED} & set(types)
            or not has_all_chars
        ):
            raise ValueError(
                "only complete unigram and BPE models without user-defined pieces are supported"
            )

        self._scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(types))]
        )
        self._lengths = np.array([len(piece) for piece in self._pieces])
        self._longest = int(self._lengths[normal_ids].max())
        keys = np.array(
            [_hash_piece(self._pieces[piece_id]) for piece_id in normal_ids], np.uint64
        )
        self._keys = np.sort(keys)
        self._ids = np.array(normal_ids)[keys.argsort()]
        self._first_slots = np.full(1 << _TOP_BITS, -1, np.int32)
        buckets, first_slots = np.unique(_top_bits(self._keys), return_index=True)
        self._first_slots[buckets] = first_slots

        char_bigrams = {
            ord(a) << CODE_POINT_BITS | ord(b)
            for piece in self._score_of
            for a, b in pairwise(piece)
        }
        self._may_join = VectorizedCache(lambda bigram: bigram in char_bigrams)
        self._is_known = CharacterLookup(lambda char: 1 + (char in self._score_of))
        self._may_follow = VectorizedCache(self._survives_merging)

        self._byte_ids = {
            int(piece[1:-1], 16): i
            for i, piece in enumerate(self._pieces)
            if types[i] == _BYTE
        }
        surfaces = [
            processor.decode([i]).encode() if piece_type == _UNKNOWN else b""
            for i, piece_type in enumerate(types)
        ]
        for piece_id in normal_ids:
            surfaces[piece_id] = (
                self._pieces[piece_id].replace(_SPACE_MARK, " ").encode()
            )
        for byte, piece_id in self._byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array([*surfaces, b""], pa.binary())
        self._added_prefix = (
            b" " if processor.normalize("a").startswith(_SPACE_MARK) else b""
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids of all texts as a flat array, along with the offsets that delimit each text."""
        for cache in (self._may_join, self._may_follow):
            if cache.size > _MAX_PAIRS:
                cache.clear()
        normalised = [self._library.normalize(text) for text in texts]
        code_points = to_code_points("".join(normalised))
        if not len(code_points):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        in_vocab = self._is_known(code_points) == 2
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self._may_join(
                code_points[:-1].astype(np.int64) << CODE_POINT_BITS | code_points[1:]
            )
            == 0
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        word_ids = (
            to_binary_array(code_points, boundaries)
            .dictionary_encode()
            .indices.to_numpy()
        )
        unique_idx = np.empty(word_ids.max() + 1, np.int64)
        unique_idx[word_ids] = np.arange(len(word_ids))
        ids, starts, counts = self._encode_words(
            code_points,
            boundaries[unique_idx],
            np.diff(boundaries)[unique_idx],
            in_vocab,
        )
        counts = counts[word_ids]
        if not self._byte_ids:
            # Without byte fallback, consecutive unknown characters collapse into a single unknown piece.
            is_repeated_unknown = np.append(False, ~in_vocab[:-1] & ~in_vocab[1:])
            is_repeated_unknown[text_offsets[text_offsets < len(code_points)]] = False
            counts[is_repeated_unknown[boundaries[:-1]]] = 0
        return (
            ids[concat_ranges(starts[word_ids], counts)],
            lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._pieces)), ids, len(self._pieces))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), surfaces), b""
        ).to_pylist()
        texts = [
            raw.removeprefix(self._added_prefix).decode("utf-8", "replace")
            for raw in joined
        ]
        return pa.array(texts, pa.string())

    def _encode_words(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        in_vocab: np.ndarray,
    ) -> tuple:
        """Return a flat array of piece ids, in arbitrary word order, with each word's start offset and id count."""
        lengths = np.where(in_vocab[starts], lengths, 0)
        order = np.argsort(lengths, kind="stable")
        ids, counts = [], []
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if length := lengths[group[0]]:
                group_ids, group_counts = self._viterbi(
                    code_points[starts[group] + np.arange(length)[:, None]]
                )
            else:
                fallbacks = [
                    self._fall_back(chr(code_point))
                    for code_point in code_points[starts[group]].tolist()
                ]
                group_ids = np.concatenate(fallbacks)
                group_counts = [len(fallback) for fallback in fallbacks]
            ids.append(group_ids)
            counts.append(group_counts)
        counts = np.concatenate(counts)
        inverse_order = np.argsort(order)
        return (
            np.concatenate(ids).astype(np.int32),
            lengths_to_offsets(counts)[inverse_order],
            counts[inverse_order],
        )

    def _fall_back(self, char: str) -> list[int]:
        return (
            [self._byte_ids[byte] for byte in char.encode()]
            if self._byte_ids
            else [self._library.unk_id()]
        )

    def _viterbi(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the best path for each word (a column of code points). Return the flat ids and the count per word."""
        length, n_words = words.shape
        # Row k holds the hashes of the substrings of length k + 1 that end at the current position.
        hashes = np.zeros((min(length, self._longest), n_words), np.uint64)
        best_scores = np.zeros((length + 1, n_words))
        last_piece = np.full((length + 1, n_words), -1)
        for end in range(1, length + 1):
            window = min(end, self._longest)
            symbols = words[end - 1] + np.uint64(1)
            hashes[1:window] = (hashes[: window - 1] + symbols) * HASH_MULTIPLIER
            hashes[0] = symbols * HASH_MULTIPLIER
            match_idx, piece_ids = self._probe(hashes[:window].ravel())
            rows, columns = np.divmod(match_idx, n_words)
            prev_idx = (end - 1 - rows) * n_words + columns
            path_scores = best_scores.take(prev_idx) + self._edge_scores(
                last_piece.take(prev_idx), piece_ids
            )
            best_scores[end] = -np.inf
            np.maximum.at(best_scores[end], columns, path_scores)
            best_edges = np.flatnonzero(path_scores == best_scores[end].take(columns))
            last_piece[end, columns.take(best_edges)] = piece_ids.take(best_edges)

        on_path = np.zeros((n_words, length + 1), bool)
        columns = np.arange(n_words)
        ends = np.full(n_words, length)
        while len(columns):
            on_path[columns, ends] = True
            ends = ends - self._lengths[last_piece[ends, columns]]
            columns, ends = columns[ends > 0], ends[ends > 0]
        return last_piece.T[on_path], on_path.sum(axis=1)

    def _probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes that match a piece, along with the matching piece ids.

        A bucket index on the top bits provides the first slot to check in the sorted keys.
        """
        slots = self._first_slots.take(_top_bits(hashes))
        candidate_idx = np.flatnonzero(slots >= 0)
        slots = slots.take(candidate_idx)
        query_keys = hashes.take(candidate_idx)
        search_idx = np.flatnonzero(self._keys.take(slots) < query_keys)
        slots[search_idx] = np.searchsorted(self._keys, query_keys[search_idx]).clip(
            max=len(self._keys) - 1
        )
        match_idx = np.flatnonzero(self._keys.take(slots) == query_keys)
        return candidate_idx.take(match_idx), self._ids.take(slots.take(match_idx))

    def _edge_scores(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        if self._type == _UNIGRAM:
            return self._scores[piece_ids]
        return np.where(
            self._may_follow((prev_ids + 1) * len(self._pieces) + piece_ids), 0, -np.inf
        )

    def _survives_merging(self, pair_key: int) -> bool:
        """Return whether re-encoding two adjacent pieces, or a word's first piece, with BPE leaves them unchanged."""
        prev_id_plus_one, piece_id = divmod(pair_key, len(self._pieces))
        expected = (
            [self._pieces[prev_id_plus_one - 1], self._pieces[piece_id]]
            if prev_id_plus_one
            else [self._pieces[piece_id]]
        )
        parts = list("".join(expected))
        while True:
            scores = [
                self._score_of.get(left + right, -np.inf)
                for left, right in pairwise(parts)
            ]
            if (best_score := max(scores, default=-np.inf)) == -np.inf:
                return parts == expected
            merge_idx = scores.index(best_score)
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]


def _hash_piece(piece: str) -> int:
    value = 0
    for char in piece:
        value = (value + ord(char) + 1) * int(HASH_MULTIPLIER) % (1 << 64)
    return value


def _top_bits(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _TOP_BITS)).view(np.int64)


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a serialised protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            position += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while position < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field, message[position - size : position]
