"""Score documents with a hierarchical Pitman-Yor n-gram model trained on the corpus itself.

Restaurants (contexts), dishes (predicted words), customers, tables and seating have their usual meanings from the
Chinese restaurant process. The model holds every training n-gram, so it is never collected on a single node:

1. Count words to find the corpus size and the hot (skewed) contexts.
2. Partition n-grams into *shards* by the last word of their context, which co-locates a restaurant with all its
   ancestors except the root. Hot contexts are salted by the predicted word, and hot bigrams by the preceding word.
3. Each shard samples its seating (:mod:`loanlens.llm.seating`), then the shards *exchange* shared counts: the tables
   they contribute to the root, which is partitioned by word, and the totals of salted contexts. Between exchanges a
   shard treats other shards' counts as fixed, as in approximate distributed Gibbs sampling (Newman et al., 2009).
4. After the last exchange, each shard averages its n-grams' predictive probabilities over further sweeps and emits
   partial log-probability sums, which are aggregated per document.

N-grams are shuffled once as encoded messages (:mod:`loanlens.llm.parcels`), and every round reuses that shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from loanlens.llm.arrays import (
    hash_to_bucket,
    distinct,
    hash_rows,
    lengths_to_offsets,
    find_run_starts,
    sum_by_group,
)
from loanlens.llm.expressions import text_or_empty
from loanlens.llm.parcels import (
    MESSAGE_SCHEMA,
    delta_encode,
    argsort_by_address,
    partition_by_address,
    delta_decode,
    decode_messages,
    encode_messages,
)
from loanlens.llm.seating import (
    DISCOUNTS,
    INITIAL_GRID_INDICES,
    STRENGTHS,
    FixedParent,
    Restaurants,
    log_stirling_numbers,
)
from loanlens.llm.tasks import CachedBroadcast
from loanlens.llm.words import MAX_VOCAB_SIZE, Vocabulary, Words, iter_text_slices
from loanlens.sources.workspace import materialize

# Message kinds: from a text slice to the shards, between shards, and from the shards back to the slice.
_NGRAMS, _ROSTER, _REPEATS, _WORDS, _SHARED, _SEATING, _POOLED, _SUMS = range(8)

_SUMS_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, base_score double, score double"

# Key of the end-of-text token, which also pads the context of a text's first words.
_END_TOKEN = 0

# An n-gram that occurs at least this often in a text slice is deduplicated and sent once with its count.
_MIN_REPEATS = 4

# A bigram that occurs at least this often in a text slice is counted as a potential hot key.
_MIN_PAIRS = 32

# Fixed-point units for log probabilities. Summing integers makes the result independent of aggregation order.
_BASE_UNIT, _SCORE_UNIT = -(2.0**-30), -(2.0**-23)


@dataclass(frozen=True)
class SamplerSettings:
    """Settings for the n-gram ``order`` and the Gibbs sampler.

    Each of the ``exchanges`` follows ``sweeps`` Gibbs sweeps, which also sample the discounts and strengths. After the
    last, probabilities are averaged over ``samples`` sweeps. A task holds about ``shard_tokens`` tokens at a time, and
    at most ``max_listed`` words are broadcast. The same settings and texts give the same scores on any cluster.
    """

    order: int = 3
    exchanges: int = 1
    sweeps: int = 4
    samples: int = 3
    seed: int = 0
    shard_tokens: int = 1 << 20
    max_listed: int = MAX_VOCAB_SIZE

    def __post_init__(self):
        if (
            self.order < 2
            or min(self.exchanges, self.sweeps, self.samples, self.shard_tokens) < 1
        ):
            raise ValueError(
                "the order must be at least 2, and exchanges, sweeps, samples and shard_tokens positive"
            )

    @property
    def hot_tokens(self) -> int:
        """Token count at which a context is salted across shards: a quarter of the shard size."""
        return ceil(self.shard_tokens / 4)


def score_documents(
    docs: DataFrame, is_training: Column, settings: SamplerSettings = SamplerSettings()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score every ``doc_id`` and ``text`` row.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Each output row has
    ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (the
    model's log10 probability of the text), per-token ``perplexity``, and ``base_score`` (the log10 probability under
    a unigram model with add-0.5 smoothing). All unseen words share a single out-of-vocabulary slot.

    A null or empty text consists of the end token only, and long texts are not truncated. A null ``is_training`` is
    treated as false and a null ``doc_id`` stays null. Duplicate rows are all trained on and returned. Without training
    rows every token has probability 1. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(is_training, lit(False)),
        text_or_empty().cast("binary"),
    ).toDF("doc_id", "is_training", "text")
    corpus = _compute_corpus_stats(texts.drop("doc_id"), settings)
    corpus_bc = CachedBroadcast(docs.sparkSession, corpus)

    def emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch):
                yield from _emit_ngram_messages(text_slice, corpus_bc.value)

    def init_shard(ngrams: pa.Table) -> pa.Table:
        return _Shard(ngrams, None, corpus_bc.value, 0).burn_in()

    def run_exchange(requests: DataFrame, round_number: int) -> DataFrame:
        by_owner = partition_by_address(requests, corpus.n_owners).groupBy("address")
        replies = by_owner.applyInArrow(
            lambda delivery: _aggregate_shared_counts(
                delivery, corpus_bc.value, round_number
            ),
            MESSAGE_SCHEMA,
        )
        replies = partition_by_address(replies, corpus.n_shards)

        def resume_shard(ngrams: pa.Table, updates: pa.Table) -> pa.Table:
            shard = _Shard(ngrams, updates, corpus_bc.value, round_number)
            return (
                shard.score() if round_number == settings.exchanges else shard.burn_in()
            )

        updates = replies.withColumn("pooled", _pool_shard_stats(replies)).groupBy(
            "address"
        )
        return shards.cogroup(updates).applyInArrow(resume_shard, MESSAGE_SCHEMA)

    # Sort first so that row IDs are deterministic across task retries.
    indexed_texts = texts.sortWithinPartitions(*texts.columns).withColumn(
        "row", monotonically_increasing_id()
    )
    shards = partition_by_address(
        indexed_texts.mapInArrow(emit_ngrams, MESSAGE_SCHEMA), corpus.n_shards
    ).groupBy("address")
    messages = shards.applyInArrow(init_shard, MESSAGE_SCHEMA)
    for round_number in range(1, settings.exchanges + 1):
        messages = run_exchange(messages, round_number)
    scores = messages.groupBy("address").applyInArrow(
        _sum_document_scores, _SUMS_SCHEMA
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return scores.withColumns(
        {
            "train_tokens": lit(corpus.train_tokens).cast("long"),
            "perplexity": perplexity,
        }
    )


def _compute_corpus_stats(texts: DataFrame, settings: SamplerSettings) -> "_Corpus":
    partial_counts = texts.mapInArrow(
        _count_words, "key long, is_pair boolean, n long, n_training long"
    )
    aggregated = partial_counts.groupBy("key", "is_pair").agg(
        F.sum("n").alias("n"), F.sum("n_training").alias("n_training")
    )
    counts = materialize(aggregated, "word-counts")
    words = counts.filter(~col("is_pair"))
    sizes = words.agg(
        F.sum("n"), F.sum("n_training"), count_if(col("n_training") > 0)
    ).first()
    hot_pairs = counts.filter(col("is_pair") & (col("n") >= settings.hot_tokens))
    vocabularies = [Vocabulary(df, settings.max_listed) for df in (words, hot_pairs)]
    return _Corpus(
        settings, *[size or 0 for size in sizes], *vocabularies, log_stirling_numbers()
    )


@dataclass(frozen=True)
class _Corpus:
    """Corpus-level statistics broadcast to every task. Their size is bounded by ``max_listed``."""

    sampling: SamplerSettings
    n_tokens: int
    train_tokens: int
    n_words: int
    words: Vocabulary
    hot_pairs: Vocabulary
    log_stirling: np.ndarray

    @property
    def n_shards(self) -> int:
        return max(1, ceil(self.n_tokens / self.sampling.shard_tokens))

    def spread(self, last_word: np.ndarray) -> np.ndarray:
        """Return the salt factor (number of shards) for the contexts ending in each word."""
        counts = self.words.counts(
            np.arange(
                min(len(self.words), self.n_tokens // self.sampling.hot_tokens) + 1
            )
        )
        factor_by_code = np.minimum(
            np.append(counts, 0) // self.sampling.hot_tokens + 1, self.n_shards
        )
        return factor_by_code.take(last_word, mode="clip")

    def pair_spread(self, word: np.ndarray, last_word: np.ndarray) -> np.ndarray:
        """Return the salt factor (number of shards) for the n-grams ending in each bigram."""
        salt_factors = np.ones(len(word), np.int64)
        if len(self.hot_pairs) and self.sampling.order > 2:
            hot_idx = np.flatnonzero((self.spread(last_word) > 1) & (word > 0))
            pair_codes = self.hot_pairs.codes(
                hash_rows(
                    self.words.keys(word[hot_idx]), self.words.keys(last_word[hot_idx])
                )
            )
            salt_factors[hot_idx] += (
                self.hot_pairs.counts(pair_codes) // self.sampling.hot_tokens
            )
        return salt_factors

    def shards_of(
        self, word: np.ndarray, last_word: np.ndarray, *earlier_words: np.ndarray
    ) -> np.ndarray:
        shards = hash_to_bucket(hash_rows(last_word), self.n_shards)
        salt_factors = self.spread(last_word)
        hot_idx = np.flatnonzero(salt_factors > 1)
        salt = hash_to_bucket(hash_rows(word[hot_idx]), salt_factors[hot_idx])
        if earlier_words:
            salt += hash_to_bucket(
                hash_rows(earlier_words[0][hot_idx]),
                self.pair_spread(word[hot_idx], last_word[hot_idx]),
            )
        shards[hot_idx] = (shards[hot_idx] + salt) % self.n_shards
        return shards

    @property
    def n_owners(self) -> int:
        """Number of addresses that aggregate shared counts. There are far fewer shared counts than tokens."""
        return ceil(self.n_shards / 2)

    def owners_of(self, keys: np.ndarray) -> np.ndarray:
        return hash_to_bucket(hash_rows(keys), self.n_owners)


def _tokenize(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token keys, and the key index and row index of every token."""
    words = Words.of(texts["text"])
    token_ids = np.insert(words.numbers, np.cumsum(words.lengths), len(words.spellings))
    return (
        np.append(words.keys(), _END_TOKEN),
        token_ids,
        np.repeat(np.arange(len(texts)), words.lengths + 1),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_slices(batch):
            keys, token_ids, rows = _tokenize(texts)
            training_mask = texts["is_training"].to_numpy(zero_copy_only=False)[rows]
            n, n_training = [
                np.bincount(ids, minlength=len(keys))
                for ids in (token_ids, token_ids[training_mask])
            ]
            word_counts = {
                "key": keys,
                "is_pair": np.zeros(len(n), bool),
                "n": n,
                "n_training": n_training,
            }
            yield pa.record_batch(word_counts).filter(n > 0)

            pairs, n = np.unique(
                token_ids.astype(np.int64) << 32 | np.roll(token_ids, 1),
                return_counts=True,
            )
            pairs = pairs[n >= _MIN_PAIRS]
            n = n[n >= _MIN_PAIRS]
            pair_keys = hash_rows(keys[pairs >> 32], keys[pairs & 0xFFFFFFFF])
            yield pa.record_batch(
                {
                    "key": pair_keys,
                    "is_pair": np.ones(len(n), bool),
                    "n": n,
                    "n_training": 0 * n,
                }
            )


def _emit_ngram_messages(
    texts: pa.RecordBatch, corpus: _Corpus
) -> Iterator[pa.RecordBatch]:
    """Send each n-gram of a text slice to its shard, predicted word first, with its row index and customer count.

    A frequently repeated n-gram is sent once as a virtual row, indexed after the real rows. The document metadata and
    the mapping from real to virtual rows go to a single shard, which forwards them along with its partial sums.
    """
    sender = texts["row"][0].as_py()
    keys, token_ids, rows = _tokenize(texts)
    codes = corpus.words.codes(keys)
    ngram = [codes.take(token_ids)]
    starts = find_run_starts(rows)
    for _ in range(corpus.sampling.order - 1):
        ngram.append(np.roll(ngram[-1], 1))
        ngram[-1][starts] = codes[-1]

    is_training = texts["is_training"].to_numpy(zero_copy_only=False)
    hashes = hash_rows(*ngram)
    is_repeat = _flag_likely_repeats(hashes)
    repeat_idx = np.flatnonzero(is_repeat)
    unique_idx, group_ids = distinct(hashes.take(repeat_idx))
    repeat_rows = rows.take(repeat_idx)
    virtual_rows = len(texts) + group_ids
    customers = sum_by_group(virtual_rows, is_training[repeat_rows], len(texts))
    customers[: len(texts)] = is_training
    emit_idx = np.append(np.flatnonzero(~is_repeat), repeat_idx[unique_idx])
    emit_rows = np.append(rows[~is_repeat], len(texts) + np.arange(len(unique_idx)))

    shards = corpus.shards_of(*ngram).take(emit_idx)
    order = argsort_by_address(shards)
    shards, emit_idx, emit_rows = (
        shards.take(order),
        emit_idx.take(order),
        emit_rows.take(order),
    )
    columns = [
        *[column.take(emit_idx) for column in ngram],
        delta_encode(emit_rows, shards),
        customers.take(emit_rows),
    ]
    yield encode_messages(_NGRAMS, sender, shards, columns)

    metadata_shard = shards[hash_rows(np.array([sender]))[0] % len(shards)]
    has_id = texts["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    doc_metadata = [
        texts["doc_id"].fill_null(0).to_numpy(),
        has_id,
        is_training,
        np.bincount(rows),
    ]
    yield encode_messages(_ROSTER, sender, metadata_shard, doc_metadata)
    yield encode_messages(
        _REPEATS,
        sender,
        metadata_shard,
        [np.diff(repeat_rows, prepend=0), virtual_rows],
    )


def _flag_likely_repeats(hashes: np.ndarray) -> np.ndarray:
    """Flag hashes that occur at least ``_MIN_REPEATS`` times. Prefix collisions cause a few false positives."""
    prefixes = (hashes >> 32).astype(np.int32)
    sorted_prefixes = np.sort(prefixes)
    bitmap = np.zeros(1 << 20, bool)
    shifted = sorted_prefixes[_MIN_REPEATS - 1 :]
    bitmap[shifted[shifted == sorted_prefixes[: len(shifted)]] >> 11] = True
    return bitmap.take(prefixes >> 11)


def _index_by_last_word(
    hashes: np.ndarray, last_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Index distinct hashes, clustered by last word so a dish, its restaurant and its parents are close in memory."""
    return distinct(hash_rows(last_word) & (255 << 55) | hashes >> 8)


class _Shard:
    """The restaurants of one shard, longest contexts first, with state restored from the latest ``updates``.

    Dishes are indexed by hash, so their order is the same in every round regardless of how the texts were sliced.
    """

    def __init__(
        self,
        ngrams: pa.Table,
        updates: pa.Table | None,
        corpus: _Corpus,
        round_number: int,
    ):
        self._ngrams = ngrams
        self._corpus = corpus
        self._address = ngrams["address"][0].as_py()
        self._random = np.random.default_rng(
            [corpus.sampling.seed, round_number, _NGRAMS, self._address]
        )
        self._senders, *ngram, row_deltas, customers = decode_messages(
            ngrams, _NGRAMS, corpus.sampling.order + 2
        )
        self._rows = delta_decode(row_deltas, self._senders).astype(np.int32)
        self._build(
            ngram,
            customers,
            None if updates is None else decode_messages(updates, _SEATING, 1)[1],
        )
        if updates is None:
            self._guess_the_rest()
        else:
            self._learn_the_rest(updates)

    def _build(
        self, ngram: list[np.ndarray], customers: np.ndarray, seating: np.ndarray | None
    ) -> None:
        """Build one level per context length. Without a saved ``seating``, each dish starts with one table."""
        self._levels, self._is_whole, self._shared, shared_keys, salt_factors = (
            [],
            [],
            [],
            [],
            [],
        )
        unique_idx, self._dishes = _index_by_last_word(hash_rows(*ngram), ngram[1])
        tokens = customers = sum_by_group(self._dishes, customers, len(unique_idx))
        while len(ngram) > 1:
            ngram = [column.take(unique_idx) for column in ngram]
            tables = np.minimum(customers, 1)
            if seating is not None:
                tables[customers > 1], seating = np.split(
                    seating, [np.count_nonzero(customers > 1)]
                )
            context_hashes = hash_rows(*ngram[1:])
            context_idx, restaurant_ids = _index_by_last_word(context_hashes, ngram[1])
            parent_hashes = hash_rows(*ngram[:-1])
            unique_idx, parent_dishes = (
                _index_by_last_word(parent_hashes, ngram[1])
                if len(ngram) > 2
                else distinct(parent_hashes)
            )
            level = Restaurants(
                restaurant_ids,
                parent_dishes,
                customers,
                tables,
                self._corpus.log_stirling,
            )
            self._levels.append(level)

            dish_factors = (
                self._corpus.pair_spread(*ngram)
                if len(ngram) == 2
                else np.ones(0, np.int64)
            )
            context_factors = self._corpus.spread(ngram[1][context_idx])
            salted_dishes = np.flatnonzero(dish_factors > 1)
            salted_contexts = np.flatnonzero(context_factors > 1)
            self._is_whole.append(context_factors == 1)
            self._shared += [
                (level.dish_totals, salted_dishes),
                (level.totals, salted_contexts),
            ]
            shared_keys += [
                ~hash_rows(ngram[0][salted_dishes], ngram[1][salted_dishes]),
                context_hashes[context_idx[salted_contexts]],
            ]
            salt_factors += [
                dish_factors[salted_dishes],
                context_factors[salted_contexts],
            ]
            tokens, customers = [
                sum_by_group(parent_dishes, counts, len(unique_idx))
                for counts in (tokens, tables)
            ]
            ngram.pop()
        for level, parent in pairwise(self._levels):
            level.parent = parent
        self._words, self._word_tokens, self._elsewhere = (
            ngram[0][unique_idx],
            tokens,
            0,
        )
        self._shared_keys, self._spreads = np.concatenate(shared_keys), np.concatenate(
            salt_factors
        )

    def _shared_counts(self) -> np.ndarray:
        """Return the local customer and table counts of each dish and restaurant that is split across shards."""
        return (
            np.hstack([totals[:, indices] for totals, indices in self._shared])
            - self._elsewhere
        )

    def _add_seated_elsewhere(self, remote_counts: np.ndarray) -> None:
        parts = np.hsplit(
            remote_counts,
            lengths_to_offsets([len(indices) for _, indices in self._shared])[1:-1],
        )
        for (totals, indices), part in zip(self._shared, parts, strict=True):
            totals[:, indices] += part
        self._elsewhere = remote_counts

    def _guess_the_rest(self) -> None:
        """Before the first exchange, estimate the root from word frequencies and remote counts from local ones."""
        frequencies = (
            np.maximum(self._corpus.words.counts(self._words), 1)
            / self._corpus.n_tokens
        )
        self._levels[-1].parent = FixedParent(frequencies)
        self._add_seated_elsewhere(
            (self._spreads - 1) * (self._shared_counts() - 1).clip(min=0)
        )

    def _learn_the_rest(self, updates: pa.Table) -> None:
        def decode_replies(kind: int, keys: np.ndarray, n_columns: int) -> np.ndarray:
            columns = np.empty((n_columns, len(keys)), np.int64)
            columns[:, argsort_by_address(self._corpus.owners_of(keys))] = (
                decode_messages(updates, kind, n_columns)[1:]
            )
            return columns

        total_customers, total_tables, total_weight, *weighted_params = updates[
            "pooled"
        ][0].as_py()
        for level, level_params in zip(
            self._levels, np.reshape(weighted_params, (-1, 2)), strict=True
        ):
            level.choice = np.rint(level_params / total_weight).astype(int)
        self._add_seated_elsewhere(
            decode_replies(_SHARED, self._shared_keys, 2) - self._shared_counts()
        )
        self._train_counts, customers, tables = decode_replies(_WORDS, self._words, 3)
        discount = DISCOUNTS[INITIAL_GRID_INDICES[0]]
        strength = STRENGTHS[INITIAL_GRID_INDICES[1]]
        backoff_mass = (strength + discount * total_tables) / (self._corpus.n_words + 1)
        self._levels[-1].parent = FixedParent(
            (customers - discount * tables + backoff_mass)
            / (strength + total_customers)
        )

    def burn_in(self) -> pa.Table:
        """Run the Gibbs sweeps and emit the exchange requests. The seating state is echoed back with the replies."""
        for _ in range(self._corpus.sampling.sweeps):
            for level, is_unsalted in zip(self._levels, self._is_whole, strict=True):
                level.reseat(self._random)
                level.draw_parameters(is_unsalted, self._random)

        def encode_request(
            kind: int, keys: np.ndarray, *columns: np.ndarray
        ) -> pa.RecordBatch:
            owners = self._corpus.owners_of(keys)
            order = argsort_by_address(owners)
            return encode_messages(
                kind,
                self._address,
                owners[order],
                [column[order] for column in (keys, *columns)],
            )

        bigram_level = self._levels[-1]
        root_customers = sum_by_group(
            bigram_level.parent_dishes, bigram_level.tables, len(self._words)
        )
        seating = np.concatenate(
            [level.tables[level.customers > 1] for level in self._levels]
        )
        weight = 1 + bigram_level.totals[0][self._is_whole[-1]].sum()
        weighted_stats = weight * np.concatenate(
            [[0, 0, 1], *[level.choice for level in self._levels]]
        )
        state_owner = self._address % self._corpus.n_owners
        return pa.Table.from_batches(
            [
                encode_request(_WORDS, self._words, self._word_tokens, root_customers),
                encode_request(_SHARED, self._shared_keys, *self._shared_counts()),
                encode_messages(_SEATING, self._address, state_owner, [seating]),
                encode_messages(
                    _POOLED,
                    self._address,
                    state_owner,
                    [np.arange(len(weighted_stats)), weighted_stats],
                ),
            ]
        )

    def score(self) -> pa.Table:
        """Average the probabilities over ``samples`` sweeps and emit this shard's partial sums for each document."""
        corpus, mean_probs = self._corpus, 0
        for _ in range(corpus.sampling.samples):
            for level in self._levels:
                level.reseat(self._random)
            mean_probs += self._levels[0].all_probabilities() / corpus.sampling.samples

        word_idx = self._dishes
        starts = find_run_starts(self._senders, self._rows)
        for level in self._levels:
            word_idx = level.parent_dishes.take(word_idx)
        base_probs = (self._train_counts + 0.5) / (
            corpus.train_tokens + 0.5 * (corpus.n_words + 1)
        )
        terms = [
            (self._train_counts == 0, word_idx),
            (np.rint(np.log10(base_probs) / _BASE_UNIT), word_idx),
            (np.rint(np.log10(mean_probs) / _SCORE_UNIT), self._dishes),
        ]
        sums = [
            np.add.reduceat(term.astype(np.int64).take(indices), starts)
            for term, indices in terms
        ]
        slice_ids = self._senders[starts]
        score_batch = encode_messages(
            _SUMS,
            self._address,
            slice_ids,
            [delta_encode(self._rows[starts], slice_ids), *sums],
        )
        return pa.Table.from_batches(
            [
                score_batch,
                *_return_to_senders(
                    self._ngrams, [_ROSTER, _REPEATS], score_batch.schema
                ),
            ]
        )


def _return_to_senders(
    delivery: pa.Table, kinds: list[int], schema: pa.Schema
) -> list[pa.RecordBatch]:
    """Return the messages of the given kinds with sender and address swapped."""
    matching = delivery.filter(pc.is_in(delivery["kind"], pa.array(kinds)))
    return pa.table(
        [
            matching["sender"],
            matching["address"],
            matching["kind"],
            matching["columns"],
        ],
        schema=schema,
    ).to_batches()


def _aggregate_shared_counts(
    requests: pa.Table, corpus: _Corpus, round_number: int
) -> pa.Table:
    """Aggregate the shared counts owned by one address, and sample the root restaurant's seating for its words."""
    address = requests["address"][0].as_py()

    def sum_by_key(kind: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        shards, keys, *columns = decode_messages(requests, kind, 3)
        unique_idx, group_ids = distinct(hash_rows(keys))
        return (
            shards,
            group_ids,
            [sum_by_group(group_ids, column, len(unique_idx)) for column in columns],
        )

    shards, group_ids, totals = sum_by_key(_SHARED)
    replies = [
        encode_messages(
            _SHARED, address, shards, [total[group_ids] for total in totals]
        )
    ]
    shards, group_ids, (tokens, customers) = sum_by_key(_WORDS)
    if len(shards):
        # These words are a random subset of the root's, so treat them as a restaurant with its own base distribution.
        zero_ids = np.zeros(len(tokens), int)
        root = Restaurants(
            zero_ids, zero_ids, customers, np.minimum(customers, 1), corpus.log_stirling
        )
        root.parent = FixedParent(np.array([1 / (np.count_nonzero(customers) + 1)]))
        rng = np.random.default_rng(
            [corpus.sampling.seed, round_number, _WORDS, address]
        )
        for _ in range(corpus.sampling.sweeps):
            root.reseat(rng)
        replies.append(
            encode_messages(
                _WORDS,
                address,
                shards,
                [tokens[group_ids], customers[group_ids], root.tables[group_ids]],
            )
        )
        replies.append(
            encode_messages(
                _POOLED, address, rng.choice(shards), [np.arange(2), root.totals[:, 0]]
            )
        )
    return pa.Table.from_batches(
        [
            *replies,
            *_return_to_senders(requests, [_SEATING, _POOLED], replies[0].schema),
        ]
    )


def _pool_shard_stats(replies: DataFrame) -> Column:
    """Return an array of global sums: root customers, root tables, shard weights and weighted hyperparameters.

    The hyperparameters are the discount and strength grid indices of each level.
    """

    def decode_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Skip other message kinds here, because a filter in the query plan would prevent shuffle reuse.
        for batch in batches:
            yield pa.record_batch(
                decode_messages(pa.table(batch), _POOLED, 2)[1:], ["slot", "value"]
            )

    sums = (
        replies.mapInArrow(decode_stats, "slot long, value long")
        .groupBy("slot")
        .agg(F.sum("value").alias("value"))
    )
    return sums.agg(sort_array(collect_list(struct("slot", "value")))["value"]).scalar()


def _sum_document_scores(delivery: pa.Table) -> pa.Table:
    """Aggregate the shards' partial sums into document scores for one text slice."""
    _, doc_ids, has_id, is_training, n_tokens = decode_messages(delivery, _ROSTER, 4)
    _, repeat_deltas, virtual_rows = decode_messages(delivery, _REPEATS, 2)
    shards, row_deltas, *partial_sums = decode_messages(delivery, _SUMS, 4)
    rows = delta_decode(row_deltas, shards)
    repeat_rows = np.cumsum(repeat_deltas)
    n_docs = len(doc_ids)
    row_sums = [sum_by_group(rows, column, rows.max() + 1) for column in partial_sums]
    n_unknown, base_score, score = [
        sums[:n_docs] + sum_by_group(repeat_rows, sums[virtual_rows], n_docs)
        for sums in row_sums
    ]
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=has_id == 0),
            "is_training": is_training == 1,
            "n_tokens": n_tokens,
            "n_known": n_tokens - n_unknown,
            "base_score": base_score * _BASE_UNIT + 0.0,
            "score": score * _SCORE_UNIT + 0.0,
        }
    )
