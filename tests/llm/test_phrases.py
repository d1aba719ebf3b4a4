"""Tests for phrase mining against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from loanlens.llm import queries
from loanlens.llm.phrases import (
    MiningSettings,
    _score_candidates,
    build_chunk_dictionary,
    mine_phrases,
    top_phrases,
)
from loanlens.llm.tasks import CachedBroadcast
from loanlens.llm.words import Vocabulary
from loanlens.sources.workspace import create_small_df
from tests.llm.corpus import make_edge_case_documents, make_documents, generate_text


def reference_phrases(rows, min_count=30, max_words=4, limit=2000):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for n in range(1, max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*[words[i:] for i in range(n)])
                )
    for lang, counts in sorted(counts_by_lang.items()):
        candidates = {
            phrase: count
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            longer[start : start + n]
            for longer in candidates
            for n in range(2, len(longer))
            for start in range(len(longer) - n + 1)
            if 100 * counts[longer] >= 80 * counts[longer[start : start + n]]
        }
        n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        scored = []
        for phrase in candidates.keys() - subsumed:
            splits = [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, _, left_count, right_count = min(
                (2_000_000 * counts[phrase] // (split[1] + split[2]), *split)
                for split in splits
            )
            scored.append(
                (-score, -counts[phrase], b" ".join(phrase), left_count, right_count)
            )
        for rank, (score, count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[:limit], 1
        ):
            yield lang, rank, phrase.decode(), -count, left_count, right_count, n_words, -score


def test_report_matches_brute_force(spark, sample_dir, sample_documents):
    expected = list(
        reference_phrases((row["lang"], row["text"]) for row in sample_documents)
    )
    assert (
        len(expected) > 100
        and sorted(queries.phrase_collocations(spark, sample_dir).collect()) == expected
    )


@pytest.mark.parametrize(
    "mining",
    [
        MiningSettings(2, chunk_words=1, shard_words=5000, max_listed=3),
        MiningSettings(3, 5, chunk_words=6),
        MiningSettings(1, 2),
    ],
    ids=["short chunks and few codes", "five words", "pairs"],
)
def test_counts_each_occurrence_once_for_any_chunking(spark, as_if_large, mining):
    rng = random.Random(1)
    # Use synthetic texts with a small vocabulary to produce ties in counts and scores.
    fragments = [
        "a ",
        "A ",
        "b\t",
        "c ",
        "é ",
        "É ",
        "￿ ",
        "🦜 ",
        "x.y ",
        "\x0b",
        "\r\n",
        "q\xa0r ",
        "?!",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(80)
    ] + ["la " * 300] * 3
    docs = make_edge_case_documents(spark)
    for lang, lang_texts in (
        ("en", texts),
        (None, texts[:20]),
        ("und", texts[10:40]),
        ("", texts[-9:]),
    ):
        docs = docs.unionByName(
            make_documents(spark, lang_texts, lang=lang), allowMissingColumns=True
        )
    expected = reference_phrases(
        docs.select("lang", "text").collect(), mining.min_count, mining.max_words, 60
    )
    assert sorted(
        top_phrases(mine_phrases(docs.coalesce(3), mining), 60).collect()
    ) == list(expected)


def test_chunk_dictionary_deduplicates_passage_at_any_offset(spark):
    passage = generate_text("passage", 3000)
    docs = make_documents(
        spark, [f"{generate_text(i, i + 1)} {passage}" for i in range(20)]
    )
    vocab_broadcast = CachedBroadcast(
        spark,
        Vocabulary(create_small_df(spark, [(1, 1)], "key long, n long"), max_listed=0),
    )
    dictionary = build_chunk_dictionary(
        docs.selectExpr("binary(lang) AS lang", "binary(text) AS text"),
        vocab_broadcast,
        MiningSettings(),
    )
    frequencies = Counter(row.frequency for row in dictionary.collect())
    assert frequencies[20] > 60 and frequencies.total() - frequencies[20] < 40


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 3 * 10**18 + 1
    left_count = 9 * 10**18
    right_count = 8 * 10**18 + 7
    rows = [
        ([1], left_count, "en", b"one"),
        ([2], right_count, "en", b"two"),
        ([1, 2], phrase_count, None, None),
    ]
    counts = create_small_df(
        spark, rows, "codes array<long>, a long, lang string, word binary"
    )
    (row,) = _score_candidates(
        counts.filter("word IS NULL").select("codes", "a"), counts
    ).collect()
    assert row == (
        "en",
        "one two",
        phrase_count,
        left_count,
        right_count,
        2_000_000 * phrase_count // (left_count + right_count),
    )


@pytest.mark.parametrize("texts", [[], [None, "", "..."]])
def test_returns_no_phrases_for_input_without_words(spark, texts):
    assert top_phrases(mine_phrases(make_documents(spark, texts))).collect() == []
