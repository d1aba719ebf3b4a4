"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are bit-sliced, with one bit per language in each
cell, so a few cell lookups yield a bitmask of all languages that contain an n-gram. Hits are counted per text and
language and corrected for each filter's false positive rate, and the highest-scoring language is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from loanlens.functions.constants import constant_array
from loanlens.llm.arrays import (
    HASH_MULTIPLIER,
    CharacterLookup,
    to_code_points,
    to_list_array,
    lengths_to_offsets,
)
from loanlens.llm.tasks import CachedBroadcast, map_texts
from loanlens.sources.workspace import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.25

_NGRAM_ORDERS = (2, 3, 4)
_FILTER_INDEX_BITS = 20
_NUM_HASHES = 2

# Minimum frequency of an n-gram in a language, relative to the language where it is most frequent. This excludes
# English boilerplate (license lines, menus and quotations), which appears in documents of every language.
_MIN_RELATIVE_SHARE = 0.25

_SPACE = ord(" ")
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _normalize_letter(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else _SPACE


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted Bloom filters for ``languages``. ``cells[k]`` stores the bits for languages 8k to 8k + 7."""

    languages: list[str]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, the corrected fraction of the full text's n-grams found in that language.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if no languages were fitted.
        Ties go to the language that sorts first. Duplicate rows are preserved, existing ``lang_pred`` and ``score``
        columns are overwritten, and empty input produces empty output.
        """
        broadcast = CachedBroadcast(
            docs.sparkSession, (self, CharacterLookup(_normalize_letter))
        )

        def predict(texts: list[str]) -> pa.Array:
            filters, letter_lookup = broadcast.value
            return filters._decide(texts, letter_lookup)

        prediction = map_texts(
            predict, "struct<lang_pred string, score double>", text_col
        )
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def _decide(self, texts: list[str], letter_lookup: CharacterLookup) -> pa.Array:
        n = len(texts)
        hits = np.zeros((n, 8 * len(self.cells)))
        n_ngrams = np.zeros(n)
        for text_indices, hashes in _ngrams(texts, letter_lookup):
            n_ngrams += np.bincount(text_indices, minlength=n)
            positions = _bloom_positions(hashes)
            for index, plane in enumerate(self.cells):
                masks = np.bitwise_and.reduce(
                    [plane.take(cell_indices) for cell_indices in positions]
                )
                mask_counts = np.bincount(
                    text_indices << 8 | masks, minlength=n << 8
                ).reshape(n, 256)
                hits[:, 8 * index : 8 * index + 8] += mask_counts @ _BYTE_TO_BITS
        fp_rates = self.false_positive_rates
        hit_rates = (
            hits[:, : len(fp_rates)] / np.maximum(n_ngrams, 1)[:, None] - fp_rates
        ) / (1 - fp_rates)
        hit_rates = np.column_stack(
            [hit_rates, np.where(n_ngrams > 0, -np.inf, np.inf)]
        )
        best = hit_rates.argmax(axis=1)
        scores = np.where(
            best < len(fp_rates), hit_rates[np.arange(n), best].clip(0, 1), 0.0
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_filters(
    labeled_df: DataFrame,
    documents_per_language: int = 4000,
    ngrams_per_language: int = 200_000,
    max_languages: int = 2048,
) -> LanguageFilters:
    """Fit one Bloom filter per language from ``text`` and ``lang``, ignoring rows where ``lang`` is null or ``und``.

    Each language is fitted on at most ``documents_per_language`` full texts. The sample is the distinct texts with the
    smallest hashes, so duplicates do not affect it. Each filter holds at most ``ngrams_per_language`` n-grams. The
    filters are broadcast at 128 KiB per language, so more than ``max_languages`` languages raises ``ValueError``, as
    that suggests the wrong column was used.
    """
    labeled_df = labeled_df.select("text", col("lang").cast("string")).filter(
        col("lang") != UNDETERMINED
    )
    thresholds = dict(
        _sample_hash_thresholds(labeled_df, documents_per_language)
        .limit(max_languages + 1)
        .collect()
    )
    if len(thresholds) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    languages = sorted(thresholds)
    cells = np.zeros((-(-len(languages) // 8), 1 << _FILTER_INDEX_BITS), np.uint8)
    if not languages:
        return LanguageFilters([], cells, np.zeros(0))

    lang_index = array_position(lit(languages), col("lang")).cast("int") - 1
    sample_df = labeled_df.filter(
        xxhash64("text")
        <= constant_array(map(thresholds.get, languages), "long")[lang_index]
    )
    distinct_df = sample_df.select(lang_index.alias("language"), "text").distinct()
    typical_ngrams = _select_typical_ngrams(distinct_df, ngrams_per_language).toArrow()
    lang_indices = typical_ngrams["language"].to_numpy()
    hashes = typical_ngrams["ngram"].to_numpy().view(np.uint64)
    fp_rates = np.zeros(len(languages))
    for language in range(len(languages)):
        plane = cells[language // 8]
        bit = np.uint8(1 << language % 8)
        for positions in _bloom_positions(hashes[lang_indices == language]):
            plane[positions] |= bit
        fp_rates[language] = (np.count_nonzero(plane & bit) / len(plane)) ** _NUM_HASHES
    return LanguageFilters(languages, cells, fp_rates)


def _sample_hash_thresholds(labeled_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the maximum of the ``sample_size`` smallest distinct text hashes for each ``lang``."""
    hashes = labeled_df.select("lang", xxhash64("text").alias("hash")).distinct()
    n_partitions = int(labeled_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Take the bottom k per hash bucket and then per language, so no single task sorts an entire language.
    for partition_keys in (["lang", pmod("hash", lit(n_partitions))], ["lang"]):
        rank = row_number().over(Window.partitionBy(*partition_keys).orderBy("hash"))
        hashes = hashes.withColumn("place", rank).filter(col("place") <= sample_size)
    return hashes.groupBy("lang").agg(F.max("hash"))


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that match a fitted language with a score of at least ``min_score``.

    If no languages were fitted, nothing can be classified and all rows are returned.
    """
    if not filters.languages:
        return docs
    scored_df = filters.identify(docs.select(struct("*").alias("row"), "text"))
    return scored_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _ngrams(
    texts: list[str], letter_lookup: CharacterLookup
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of within-word n-grams for each order. Word boundaries count as spaces."""
    code_points = letter_lookup(
        to_code_points(" " + " ".join(texts) + " " * max(_NGRAM_ORDERS))
    )
    lengths = [len(text) + 1 for text in texts]
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    is_letter = code_points != _SPACE
    n = len(text_indices)
    hashes = code_points[:n] * HASH_MULTIPLIER
    is_within_word = np.ones(n, bool)
    for order in range(2, max(_NGRAM_ORDERS) + 1):
        hashes = (hashes + code_points[order - 1 : order - 1 + n]) * HASH_MULTIPLIER
        if order > 2:
            is_within_word &= is_letter[order - 2 : order - 2 + n]
        if order in _NGRAM_ORDERS:
            starts = np.flatnonzero(
                is_within_word if order > 2 else is_letter[:n] | is_letter[1 : n + 1]
            )
            yield text_indices.take(starts), hashes.take(starts)


def _bloom_positions(hashes: np.ndarray) -> list[np.ndarray]:
    signed = hashes.view(np.int64)
    return [
        signed >> 64 - _FILTER_INDEX_BITS * (k + 1) & (1 << _FILTER_INDEX_BITS) - 1
        for k in range(_NUM_HASHES)
    ]


def _select_typical_ngrams(sample_df: DataFrame, ngrams_per_language: int) -> DataFrame:
    """Return ``language`` and ``ngram`` for the frequent n-grams that are typical of each language.

    An n-gram must account for at least ``1 / ngrams_per_language`` of its language's total count, which caps the
    result at ``ngrams_per_language`` n-grams per language.
    """
    letter_lookup = CharacterLookup(_normalize_letter)

    def extract_distinct_ngrams(texts: list[str]) -> pa.Array:
        per_text = [
            np.unique(
                np.concatenate([hashes for _, hashes in _ngrams([text], letter_lookup)])
            )
            for text in texts
        ]
        return to_list_array(
            np.concatenate(per_text).view(np.int64),
            lengths_to_offsets([len(hashes) for hashes in per_text]),
        )

    ngrams = sample_df.select(
        "language",
        explode(map_texts(extract_distinct_ngrams, "array<long>")).alias("ngram"),
    )
    counts = materialize(ngrams.groupBy("language", "ngram").count(), "ngram-counts")
    # Safe to broadcast: one row per language, bounded by max_languages.
    totals = F.broadcast(counts.groupBy("language").agg(F.sum("count").alias("total")))
    frequency = col("count") / col("total")
    frequent_df = counts.join(totals, "language").filter(
        frequency * ngrams_per_language >= 1
    )
    relative_df = frequent_df.withColumn(
        "relative", frequency / F.max(frequency).over(Window.partitionBy("ngram"))
    )
    return relative_df.filter(col("relative") >= _MIN_RELATIVE_SHARE).select(
        "language", "ngram"
    )
