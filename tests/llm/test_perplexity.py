"""Tests for the Pitman-Yor model against exact enumeration, a reference Gibbs sampler and unigram counts."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from loanlens.llm import queries
from loanlens.llm.arrays import distinct, lengths_to_offsets
from loanlens.llm.parcels import (
    decode_messages,
    encode_varint_segments,
    encode_messages,
    decode_varint_segments,
)
from loanlens.llm.perplexity import SamplerSettings, score_documents
from loanlens.llm.seating import (
    DISCOUNTS,
    STRENGTHS,
    FixedParent,
    Restaurants,
    log_stirling_numbers,
)
from tests.llm.corpus import make_edge_case_documents, make_documents
from tests.support import physical_plan

END_TOKEN = b""


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def reference_base_scores(rows):
    """Yield the expected token counts and unigram base score for each ``(doc_id, text, is_training)`` row."""
    counts = Counter(
        token
        for _, text, is_training in rows
        if is_training
        for token in reference_tokenize(text)
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text, _ in rows:
        token_counts = [counts[token] for token in reference_tokenize(text)]
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), sum(math.log10((n + 0.5) / total) for n in token_counts)


def assert_base_matches(scored_rows, input_rows):
    actual = sorted(
        (
            (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
            for row in scored_rows
        ),
        key=str,
    )
    expected = sorted(reference_base_scores(input_rows), key=str)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-9, abs=1e-9
    )


class ReferencePitmanYorModel:
    """Chinese restaurant franchise trigram model that stores every table and updates one customer at a time."""

    def __init__(self, n_words, discount, strength):
        self.n_words = n_words
        self.discount = discount
        self.strength = strength
        self.tables = defaultdict(list)
        self.n_customers = Counter()
        self.n_tables = Counter()
        self.draw = random.Random(0)

    def weights(self, context, word):
        parent_prob = (
            self.probability(context[1:], word) if context else 1 / self.n_words
        )
        new_table_weight = (
            self.strength + self.discount * self.n_tables[context]
        ) * parent_prob
        return [
            *(size - self.discount for size in self.tables[context, word]),
            new_table_weight,
        ]

    def probability(self, context, word):
        return sum(self.weights(context, word)) / (
            self.strength + self.n_customers[context]
        )

    def move(self, context, word, delta):
        sizes = self.tables[context, word]
        weights = self.weights(context, word) if delta > 0 else sizes
        (table,) = self.draw.choices(range(len(weights)), weights)
        n_tables_before = len(sizes)
        sizes[:] = filter(
            None, [size + delta * (i == table) for i, size in enumerate([*sizes, 0])]
        )
        self.n_customers[context] += delta
        if len(sizes) != n_tables_before:
            self.n_tables[context] += delta
            if context:
                self.move(context[1:], word, delta)


def extract_trigrams(text):
    padded = [END_TOKEN, END_TOKEN, *reference_tokenize(text)]
    return [
        ((first, second), word)
        for first, second, word in zip(padded, padded[1:], padded[2:])
    ]


def generate_pitman_yor_texts(n_texts, n_words=40):
    """Yield synthetic texts from a Pitman-Yor model (discount 0.6, strength 2) updated after each sampled word."""
    words = [b"w%d" % i for i in range(n_words)]
    model = ReferencePitmanYorModel(n_words, 0.6, 2)
    for _ in range(n_texts):
        tokens = [END_TOKEN, END_TOKEN]
        for _ in range(30):
            context = tuple(tokens[-2:])
            tokens += model.draw.choices(
                words, [model.probability(context, word) for word in words]
            )
            model.move(context, tokens[-1], 1)
        yield b" ".join(tokens).decode()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300), max_size=8),
        max_size=8,
    )
)
def test_varint_encoding_and_distinct_round_trip(segments):
    values = np.array(sum(segments, []), np.int64)
    offsets = lengths_to_offsets([len(segment) for segment in segments])
    assert [
        part.tolist()
        for part in decode_varint_segments(encode_varint_segments(values, offsets))
    ] == [values.tolist(), offsets.tolist()]
    unique_indices, inverse = distinct(values)
    assert (
        values[unique_indices].tolist() == sorted(set(values.tolist()))
        and (values[unique_indices][inverse] == values).all()
    )


def test_decoded_messages_are_ordered_by_sender_then_position():
    payload = np.arange(100_000) ** 3
    batches = [
        encode_messages(1, 9, 4, [payload]),
        encode_messages(2, 3, 4, [np.array([7])]),
        encode_messages(1, 5, 4, [np.array([-1, 2])]),
    ]
    senders, values = decode_messages(pa.Table.from_batches(batches), 1, 1)
    assert values.tolist() == [-1, 2, *payload] and senders.tolist() == [5, 5] + [
        9
    ] * len(payload)


def test_resampled_table_counts_match_exact_distribution():
    def enumerate_seatings(sizes, n_remaining):
        if not n_remaining:
            yield len(sizes), 1
            return
        for table, size in enumerate([*sizes, 0]):
            weight = size - 0.75 if size else (1 + 0.75 * len(sizes)) * 0.3
            next_sizes = [*sizes[:table], size + 1, *sizes[table + 1 :]]
            yield from (
                (n_tables, weight * rest_weight)
                for n_tables, rest_weight in enumerate_seatings(
                    next_sizes, n_remaining - 1
                )
            )

    expected = np.bincount(*zip(*enumerate_seatings([], 6)))
    n = 200_000
    restaurants = Restaurants(
        np.arange(n),
        np.zeros(n, int),
        np.full(n, 6),
        np.ones(n, int),
        log_stirling_numbers(),
    )
    restaurants.parent = FixedParent(np.array([0.3]))
    restaurants.reseat(np.random.default_rng(0))
    assert np.bincount(restaurants.tables) / n == pytest.approx(
        expected / expected.sum(), abs=0.004
    )


def test_recovers_discount_and_strength_from_simulated_counts():
    model = ReferencePitmanYorModel(10**6, 0.5, 4)
    for context in range(300):
        for _ in range(60):
            words = range(model.n_tables[(context,)] + 1)
            weights = [model.tables[(context,), word][0] - 0.5 for word in words[:-1]]
            model.move(
                (context,),
                model.draw.choices(words, [*weights, 4 + 0.5 * len(weights)])[0],
                1,
            )
            model.tables.update({((), word): [] for word in words})
    context_ids, customer_counts = np.array(
        [(key[0][0], sum(sizes)) for key, sizes in model.tables.items() if key[0]]
    ).T
    restaurants = Restaurants(
        context_ids,
        context_ids,
        customer_counts,
        np.ones_like(context_ids),
        log_stirling_numbers(),
    )
    restaurants.draw_parameters(np.ones(300, bool), np.random.default_rng(0))
    assert (DISCOUNTS[restaurants.choice[0]], STRENGTHS[restaurants.choice[1]]) == (
        0.5,
        4,
    )


@pytest.mark.parametrize(
    "sampling",
    [
        SamplerSettings(sweeps=30),
        SamplerSettings(exchanges=2, sweeps=15, shard_tokens=600),
    ],
)
def test_held_out_perplexity_matches_reference_sampler(spark, sampling):
    texts = list(generate_pitman_yor_texts(150))
    training = [
        ngram
        for doc_id, text in enumerate(texts)
        if doc_id % 5
        for ngram in extract_trigrams(text)
    ]
    held_out = [ngram for text in texts[::5] for ngram in extract_trigrams(text)]
    reference = ReferencePitmanYorModel(len({word for _, word in training}) + 1, 0.6, 2)
    mean_probs = 0
    for sweep in range(8):
        for ngram in training:
            for delta in (-1, 1) if sweep else (1,):
                reference.move(*ngram, delta)
        mean_probs += (
            (sweep >= 4)
            * np.array([reference.probability(*ngram) for ngram in held_out])
            / 4
        )

    actual = score_documents(
        make_documents(spark, texts), col("doc_id") % 5 > 0, sampling
    ).collect()
    assert sum(row.score for row in actual if not row.is_training) == pytest.approx(
        np.log10(mean_probs).sum(), rel=0.02
    )
    assert_base_matches(
        actual, [(doc_id, text, doc_id % 5) for doc_id, text in enumerate(texts)]
    )


def test_text_probabilities_sum_to_one(spark):
    # Enumerate short texts over two known words plus "x", which covers all unseen words. Longer texts have negligible probability.
    training = ["", "a", "b", "a b", "b a", "a a"] * 200
    all_texts = [
        " ".join("abx"[i] for i in indices)
        for n in range(8)
        for indices in np.ndindex(*[3] * n)
    ]
    scores = score_documents(
        make_documents(spark, training + all_texts), col("doc_id") < len(training)
    )
    assert sum(
        10**row.score for row in scores.filter("NOT is_training").collect()
    ) == pytest.approx(1, abs=2e-4)


def test_edge_case_scores_are_independent_of_partitioning(spark):
    docs = make_edge_case_documents(spark)
    is_training = col("doc_id") % 3 > 0
    sampling = SamplerSettings(order=4, shard_tokens=4000, max_listed=100)
    actual, repartitioned = [
        score_documents(df, is_training, sampling).collect()
        for df in (docs, docs.repartition(5))
    ]
    assert sorted(actual, key=str) == sorted(repartitioned, key=str)
    assert_base_matches(actual, docs.select("doc_id", "text", is_training).collect())
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in actual)


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_documents(make_documents(spark, []), lit(True)).collect() == []
    (row,) = score_documents(
        make_documents(spark, ["two words"]), lit(False), SamplerSettings(order=2)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (
        3,
        0,
        0,
        0,
        0,
    )


def test_report_outperforms_unigram_baseline_and_reuses_ngram_shuffle(
    spark, sample_dir, sample_documents
):
    report = queries.language_model_scores(spark, sample_dir)
    actual = report.collect()
    rows = [
        (row["doc_id"], row["text"], zlib.crc32(b"%d" % row["doc_id"]) % 5 != 1)
        for row in sample_documents
    ]
    assert_base_matches(actual, rows)
    assert {row.doc_id for row in actual if not row.held_out} == {
        doc_id for doc_id, _, is_training in rows if is_training
    }
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.9
    assert physical_plan(report).count("ReusedExchange") >= 2
