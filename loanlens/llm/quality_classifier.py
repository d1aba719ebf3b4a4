"""Document quality classification with k-nearest neighbours in a latent semantic analysis (LSA) space.

The features are words, word shapes (``Aa.``, ``A!``, ``a*``) and shape bigrams, hashed into a fixed number of columns.
The IDF weights and the truncated SVD are fitted on a bounded sample of labelled texts. The sample's latent vectors are
broadcast, and documents are scored in blocks by an exact, brute-force search over them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from loanlens.llm.arrays import (
    HASH_MULTIPLIER,
    CharacterLookup,
    to_code_points,
    to_list_array,
    lists_to_matrix,
    lengths_to_offsets,
)
from loanlens.llm.tasks import CachedBroadcast, map_texts

THRESHOLD = 0.3

# Words and shapes use separate feature ranges, so that the many rare words do not collide with the few shapes.
_FEATURES_PER_FAMILY = 512
_NUM_FEATURES = 2 * _FEATURES_PER_FAMILY

# A neighbour's weight is its cosine similarity to this power. The positive class rate is a prior with a tiny weight.
_SHARPNESS = 8
_PRIOR_WEIGHT = 1e-6

_BLOCK_ROWS = 128
_SPACE = ord(" ")
_REPEAT_MARKER = np.uint64(1)
_POSITION_WEIGHTS = np.array(
    [pow(int(HASH_MULTIPLIER), k + 1, 1 << 64) for k in range(64)], np.uint64
)


def _character_shape(character: str) -> int:
    if character.isspace() or character == "\0":
        return _SPACE
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord("9" if character.isdigit() else character)


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN model: the combined IDF and SVD ``projection``, and the training set's unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 6000,
        dimensions: int = 48,
        neighbours: int = 15,
    ) -> "QualityClassifier":
        """Fit on the ``text`` of documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

        At most ``max_examples`` documents are sampled by a hash of the id, which bounds the data collected and
        broadcast. Other label values are ignored, and multiple labels for one document are averaged.
        """
        doc_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
        )
        sample_key = xxhash64("doc_id").alias("draw")
        sampled_labels = (
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(sample_key, "doc_id")
            .limit(max_examples)
        )
        shape_lookup = CharacterLookup(_character_shape)

        def vectorize(texts: list[str]) -> pa.Array:
            term_vectors = _build_term_vectors(texts, shape_lookup).astype(np.float32)
            return to_list_array(
                term_vectors.ravel(), np.arange(len(texts) + 1) * _NUM_FEATURES
            )

        examples = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = examples.select(
            sample_key,
            xxhash64("text").alias("tie"),
            "label",
            map_texts(vectorize, "array<float>").alias("terms"),
        )
        sample = examples.orderBy("draw", "tie").limit(max_examples).toArrow()
        term_vectors = lists_to_matrix(sample["terms"], _NUM_FEATURES).astype(float)

        idf = (
            np.log(
                (1 + len(term_vectors)) / (1 + np.count_nonzero(term_vectors, axis=0))
            )
            + 1
        )
        tfidf = _normalize_rows(term_vectors * idf)
        eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        projection = (
            idf[:, None]
            * eigenvectors[:, -dimensions:]
            * (eigenvalues[-dimensions:] > 1e-9)
        )
        return cls(
            projection,
            _normalize_rows(term_vectors @ projection),
            sample["label"].to_numpy(),
            neighbours,
        )

    def score(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score`` (weighted fraction of positive neighbours) and ``predicted`` (1 if at least ``threshold``).

        A text with no similar example, such as a null or empty one, scores the positive class rate, or 0.5 if there are
        no examples. All examples tied with the k-th neighbour are included. Long texts are not truncated, and duplicate
        rows are each scored. Existing columns with these two names are replaced, and empty input gives empty output.
        """
        broadcast_model = CachedBroadcast(
            docs.sparkSession, (self, CharacterLookup(_character_shape))
        )

        def score_batch(texts: list[str]) -> pa.Array:
            classifier, shape_lookup = broadcast_model.value
            latent = _normalize_rows(
                _build_term_vectors(texts, shape_lookup) @ classifier.projection
            )
            blocks = [
                latent[start : start + _BLOCK_ROWS]
                for start in range(0, len(latent), _BLOCK_ROWS)
            ]
            return pa.array(
                np.concatenate([classifier.vote(block) for block in blocks])
            )

        score = map_texts(score_batch, "double", text_col)
        return docs.withColumns(
            {"score": score, "predicted": (score >= threshold).cast("int")}
        )

    def vote(self, latent: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted k-NN score of each unit vector in ``latent``."""
        if not len(self.labels):
            return np.full(len(latent), 0.5)
        similarities = latent @ self.vectors.T
        kth = max(0, len(self.labels) - self.neighbours)
        cutoffs = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - 1e-12, 1e-12
        )
        rows, neighbour_indices = np.nonzero(similarities >= cutoffs[:, None])
        weights = similarities[rows, neighbour_indices] ** _SHARPNESS
        positive_weight = (
            np.bincount(rows, weights * self.labels[neighbour_indices], len(latent))
            + _PRIOR_WEIGHT * self.labels.mean()
        )
        return (
            positive_weight / (np.bincount(rows, weights, len(latent)) + _PRIOR_WEIGHT)
        ).clip(0, 1)


def filter_by_quality_score(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, with their columns unchanged."""
    scored = classifier.score(docs.select(struct("*").alias("row"), "text"), threshold)
    return scored.filter(col("predicted") == 1).select("row.*")


def _build_term_vectors(texts: list[str], shape_lookup: CharacterLookup) -> np.ndarray:
    """Return the square roots of each text's hashed term counts. A word equal to the previous one gets a special shape."""
    code_points = to_code_points(" " + " ".join(texts))
    char_shapes = shape_lookup(code_points)
    in_word = char_shapes != _SPACE
    is_word_start = in_word & ~np.roll(in_word, 1)
    text_indices = (
        np.searchsorted(
            lengths_to_offsets([len(text) + 1 for text in texts]),
            np.flatnonzero(is_word_start),
            "right",
        )
        - 1
    )
    word_hashes = _hash_words(code_points, in_word, is_word_start)
    shape_hashes = _hash_words(
        char_shapes, in_word & (char_shapes != np.roll(char_shapes, 1)), is_word_start
    )

    bigram_ends = np.flatnonzero(text_indices[1:] == text_indices[:-1]) + 1
    shape_hashes[
        bigram_ends[word_hashes[bigram_ends] == word_hashes[bigram_ends - 1]]
    ] = _REPEAT_MARKER
    bigram_hashes = (
        shape_hashes[bigram_ends - 1] * HASH_MULTIPLIER + shape_hashes[bigram_ends]
    )
    flat_indices = [
        rows * _NUM_FEATURES + family * _FEATURES_PER_FAMILY + _feature_index(hashes)
        for rows, family, hashes in (
            (text_indices, 0, word_hashes),
            (text_indices, 1, shape_hashes),
            (text_indices[bigram_ends], 1, bigram_hashes),
        )
    ]
    return np.sqrt(
        np.bincount(
            np.concatenate(flat_indices), minlength=len(texts) * _NUM_FEATURES
        ).reshape(-1, _NUM_FEATURES)
    )


def _feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes * HASH_MULTIPLIER >> np.uint64(40)).view(
        np.int64
    ) % _FEATURES_PER_FAMILY


def _hash_words(
    values: np.ndarray, mask: np.ndarray, is_word_start: np.ndarray
) -> np.ndarray:
    """Return one polynomial hash per word, computed over the values selected by ``mask``."""
    starts = np.flatnonzero(is_word_start[mask])
    values = values[mask]
    positions = np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )
    return np.add.reduceat(
        values * _POSITION_WEIGHTS.take(positions & len(_POSITION_WEIGHTS) - 1), starts
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
