"""Mine phrases per language, counting n-grams with prefix-free parsing (Boucher et al., 2019).

1. Count words per language, and encode texts as streams of word codes with a break code between segments.
2. Split the stream with content-defined chunking. A sliding window, one word shorter than the longest phrase,
   *triggers* on one in ``chunk_words`` of its hashes. A chunk runs from one trigger to the end of the next, so adjacent
   chunks overlap by one window. Triggers depend only on content, so a passage is split the same way wherever it occurs.
3. Deduplicate the chunks into a dictionary of distinct chunks and their frequencies.
4. Count n-grams once per distinct chunk, weighted by its frequency. An n-gram that starts in a chunk's trailing window
   belongs to the next chunk, so every occurrence is counted exactly once.

Words and n-grams are identified by 63-bit hashes. Scores and ranks are then computed by joining the frequent n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from loanlens.llm.arrays import (
    hash_to_bucket,
    distinct,
    to_list_array,
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    sum_by_group,
)
from loanlens.llm.expressions import text_or_empty
from loanlens.llm.language import UNDETERMINED
from loanlens.llm.parcels import (
    MESSAGE_SCHEMA,
    partition_by_address,
    decode_messages,
    encode_varint_segments,
    encode_messages,
    decode_varint_segments,
)
from loanlens.llm.tasks import CachedBroadcast
from loanlens.llm.words import (
    HASH_SEED,
    MAX_VOCAB_SIZE,
    Vocabulary,
    Words,
    iter_text_slices,
)
from loanlens.sources.workspace import materialize

# The score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000

# Phrases never span these delimiters.
_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_DELIMITERS_TO_PERIODS = bytes.maketrans(_DELIMITERS, b"." * len(_DELIMITERS))

# Separator code between segments. A window of these hashes to zero, so it always triggers a chunk boundary.
_BREAK_CODE = 0

_CHUNK_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class MiningSettings:
    """Phrase mining settings. A phrase has 2 to ``max_words`` words and at least ``min_count`` occurrences in a language.

    A phrase is dropped if a longer phrase containing it accounts for at least ``absorbed_percent`` of its occurrences.
    The other settings only affect performance: the mean chunk length (``chunk_words``), the number of words whose
    n-grams a task aggregates at a time (``shard_words``), and the maximum broadcast vocabulary size (``max_listed``).
    """

    min_count: int = 30
    max_words: int = 4
    absorbed_percent: int = 80
    chunk_words: int = 32
    shard_words: int = 1 << 21
    max_listed: int = MAX_VOCAB_SIZE

    def __post_init__(self):
        if (
            self.max_words < 2
            or min(self.min_count, self.chunk_words, self.shard_words) < 1
        ):
            raise ValueError(
                "max_words must be at least 2, and min_count, chunk_words and shard_words positive"
            )


def mine_phrases(
    docs: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine ``text`` per ``lang``, returning ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are lowercased (A-Z only), split into segments at ``.,;:!?`` and line breaks, and split into words at spaces
    and tabs. ``a`` is the phrase count within segments, including overlaps, and ``n`` is the language's word count.
    Splitting a phrase gives two parts that occur ``l`` and ``r`` times; ``score`` is the Dice coefficient, in integer
    millionths, at the lowest-scoring split. Ties go to the first split.

    A null ``lang`` becomes ``und``. Null and empty texts contribute nothing, long texts are not truncated, and duplicate
    rows are all counted. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        coalesce(col("lang").cast("string"), lit(UNDETERMINED)).cast("binary"),
        text_or_empty().cast("binary"),
    ).toDF("lang", "text")
    partial_counts = texts.mapInArrow(_count_words, "lang binary, word binary, n long")
    word_counts = materialize(
        partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "words"
    )
    lang_totals = materialize(
        word_counts.groupBy(col("lang").cast("string").alias("lang")).agg(
            F.sum("n").alias("n")
        ),
        "sizes",
    )
    frequent_words = word_counts.filter(col("n") >= settings.min_count).withColumn(
        "key", xxhash64("lang", "word")
    )
    vocab_bc = CachedBroadcast(
        docs.sparkSession, Vocabulary(frequent_words, settings.max_listed)
    )

    @arrow_udf("long")
    def lookup_code(key: pa.Array) -> pa.Array:
        return pa.array(vocab_bc.value.codes(key.to_numpy()))

    n_shards = max(
        1, ceil((lang_totals.agg(F.sum("n")).first()[0] or 0) / settings.shard_words)
    )
    ngrams = _count_frequent_ngrams(
        build_chunk_dictionary(texts, vocab_bc, settings), n_shards, settings
    )
    unigrams = frequent_words.select(
        array(lookup_code("key")).alias("codes"),
        col("n").alias("a"),
        col("lang").cast("string"),
        "word",
    )
    counts = materialize(
        unigrams.unionByName(ngrams, allowMissingColumns=True), "ngram-counts"
    )
    scored = _score_candidates(_drop_subsumed_ngrams(counts, settings), counts)
    return scored.join(lang_totals, "lang").select(
        "lang", "phrase", "a", "l", "r", "n", "score"
    )


def top_phrases(phrases: DataFrame, limit: int = 2000) -> DataFrame:
    """Return the top phrases per language with a 1-based ``rank``, by descending score and count, then byte order."""
    order = desc("score"), desc("a"), "phrase"
    n_partitions = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Two-stage top-k: rank within hash buckets first, so no single task sorts an entire language.
    for partition_cols in (
        ["lang", pmod(xxhash64("phrase"), lit(n_partitions))],
        ["lang"],
    ):
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        phrases = phrases.withColumn("rank", rank).filter(col("rank") <= limit)
    return phrases.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def build_chunk_dictionary(
    texts: DataFrame, vocab_bc: CachedBroadcast[Vocabulary], settings: MiningSettings
) -> DataFrame:
    """Parse binary ``lang`` and ``text`` columns into each distinct ``chunk`` (varint codes) and its ``frequency``."""
    window_size = settings.max_words - 1

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, words, is_word in _tokenize_by_language(batches):
            codes = vocab_bc.value.codes(words.keys(xxh64_intdigest(lang, HASH_SEED)))
            # A word known to be below min_count cannot be part of a phrase, so treat it as a delimiter.
            codes[~is_word | (vocab_bc.value.is_complete & (codes < 0))] = _BREAK_CODE
            stream = np.insert(
                codes.take(words.numbers),
                np.repeat(lengths_to_offsets(words.lengths), window_size),
                _BREAK_CODE,
            )
            hashes = hash_rows(
                *np.lib.stride_tricks.sliding_window_view(stream, window_size).T
            )
            triggers = np.flatnonzero(hash_to_bucket(hashes, settings.chunk_words) == 0)
            lengths = np.diff(triggers) + window_size
            yield pa.record_batch(
                {
                    "chunk": encode_varint_segments(
                        stream[concat_ranges(triggers[:-1], lengths)],
                        lengths_to_offsets(lengths),
                    )
                }
            )

    return (
        texts.mapInArrow(split_into_chunks, "chunk binary")
        .groupBy("chunk")
        .agg(count("*").alias("frequency"))
    )


def _tokenize_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bytes, Words, np.ndarray]]:
    """Yield the language, tokens and word mask for each size-bounded, single-language text slice.

    Delimiters become period tokens, and the mask marks which distinct tokens are actual words.
    """
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_text_slices(batch.filter(pc.equal(batch["lang"], lang))):
                normalized = [
                    text.translate(_DELIMITERS_TO_PERIODS).replace(b".", b" . ")
                    for text in texts["text"].to_pylist()
                ]
                words = Words.of(normalized)
                yield lang.as_py(), words, pc.not_equal(words.spellings, b".").to_numpy(
                    zero_copy_only=False
                )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, is_word in _tokenize_by_language(batches):
        n = np.bincount(words.numbers, minlength=len(is_word))
        counts = pa.record_batch(
            {"lang": pa.repeat(lang, len(n)), "word": words.spellings, "n": n}
        )
        yield counts.filter(is_word & (n > 0))


def _count_frequent_ngrams(
    dictionary: DataFrame, n_shards: int, settings: MiningSettings
) -> DataFrame:
    """Return the ``codes`` and count ``a`` of each n-gram that occurs at least ``min_count`` times.

    Counts are pre-aggregated map-side and partitioned by a hash of the whole n-gram, so frequent words cause no skew.
    """
    lengths = range(2, settings.max_words + 1)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in _coalesce_batches(batches):
            codes, offsets = decode_varint_segments(chunks["chunk"])
            n_starts = np.diff(offsets) - (settings.max_words - 1)
            weights = np.repeat(chunks["frequency"].to_numpy(), np.diff(offsets))
            starts = concat_ranges(offsets[:-1], n_starts)
            starts = starts[codes[starts] != _BREAK_CODE]
            for length in lengths:
                starts = starts[codes[starts + length - 1] != _BREAK_CODE]
                ngram = [codes[position:].take(starts) for position in range(length)]
                keys = hash_rows(*ngram)
                unique_idx, group_ids = distinct(keys)
                totals = sum_by_group(group_ids, weights.take(starts), len(unique_idx))
                shards = hash_to_bucket(keys.take(unique_idx), n_shards)
                yield encode_messages(
                    length,
                    0,
                    shards,
                    [*[column.take(unique_idx) for column in ngram], totals],
                )

    def merge_counts(messages: pa.Table) -> pa.Table:
        results = []
        for length in lengths:
            _, *ngram, counts = decode_messages(messages, length, length + 1)
            unique_idx, group_ids = distinct(hash_rows(*reversed(ngram)))
            totals = sum_by_group(group_ids, counts, len(unique_idx))
            frequent_idx = unique_idx[totals >= settings.min_count]
            codes = np.column_stack([column[frequent_idx] for column in ngram]).ravel()
            code_lists = to_list_array(codes, np.arange(len(frequent_idx) + 1) * length)
            results.append(
                pa.table(
                    {"codes": code_lists, "a": totals[totals >= settings.min_count]}
                )
            )
        return pa.concat_tables(results)

    shards = partition_by_address(
        dictionary.mapInArrow(emit_partial_counts, MESSAGE_SCHEMA), n_shards
    ).groupBy("address")
    return shards.applyInArrow(merge_counts, "codes array<long>, a long")


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine small batches so that more duplicate n-grams are aggregated before the shuffle."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _CHUNK_BATCH_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _drop_subsumed_ngrams(counts: DataFrame, settings: MiningSettings) -> DataFrame:
    """Return the multi-word n-grams that are not subsumed by a longer n-gram.

    Checking one-word extensions is enough: any longer n-gram contains such an extension and cannot be more frequent.
    """
    size = F.size("codes")
    prefix_and_suffix = explode(
        array(F.slice("codes", 1, size - 1), F.slice("codes", 2, size - 1))
    ).alias("codes")
    max_extension_counts = (
        counts.filter(size > 2)
        .select(prefix_and_suffix, "a")
        .groupBy("codes")
        .agg(F.max("a").alias("longer"))
    )
    candidates = (
        counts.filter(size > 1)
        .select("codes", "a")
        .join(max_extension_counts, "codes", "left")
    )
    is_subsumed = (
        _to_decimal("longer") * 100 >= _to_decimal("a") * settings.absorbed_percent
    )
    return candidates.filter(col("longer").isNull() | ~is_subsumed).drop("longer")


def _score_candidates(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Decode each candidate to text and find its lowest-scoring split.

    Every part of a candidate is at least as frequent as the candidate itself, so it is always present in ``counts``.
    """
    size = F.size("codes")

    def make_span(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    def get_split_spans(split: Column) -> Column:
        return array(
            make_span(lit(0), split),
            make_span(split - 1, split),
            make_span(split, size),
        )

    spans = array_distinct(
        flatten(transform(sequence(lit(1), size - 1), get_split_spans))
    )
    exploded = candidates.select("*", inline(spans))
    exploded = exploded.withColumn(
        "part", F.slice("codes", col("start") + 1, col("end") - col("start"))
    )
    # Frequent words skew the join key. The join has its own shuffles, so Spark can split the skewed partitions.
    joined = exploded.join(
        counts.withColumnsRenamed({"codes": "part", "a": "f"}), "part"
    )
    parts = joined.groupBy("codes", "a").agg(
        F.max("lang").alias("lang"),
        sort_array(collect_list(struct("start", "end", "f", "word"))).alias("parts"),
    )
    left_counts = F.filter("parts", lambda part: part["start"] == 0)["f"]
    right_counts = F.filter("parts", lambda part: part["end"] == size)["f"]

    def score_split(left_count: Column, index: Column) -> Column:
        score = call_function(
            "div",
            _to_decimal("a") * (2 * MAX_SCORE),
            left_count.cast("decimal(20,0)") + right_counts[index],
        )
        return struct(
            score.alias("score"),
            index.alias("place"),
            left_count.alias("l"),
            right_counts[index].alias("r"),
        )

    phrase = array_join(col("parts.word").cast("array<string>"), " ").alias("phrase")
    min_splits = parts.select(
        "lang", phrase, "a", array_min(transform(left_counts, score_split)).alias("cut")
    )
    return min_splits.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _to_decimal(col_name: str) -> Column:
    """Cast a count column to decimal so that multiplication does not overflow."""
    return col(col_name).cast("decimal(20,0)")
