"""Tests for language identification, the quality classifier and the quality rules."""

import re
import time
import zlib
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from loanlens.llm import queries
from loanlens.llm.arrays import HASH_MULTIPLIER
from loanlens.llm.language import (
    LanguageFilters,
    filter_known_languages,
    fit_language_filters,
)
from loanlens.llm.quality_classifier import QualityClassifier, filter_by_quality_score
from loanlens.llm.quality_rules import apply_quality_rules
from loanlens.sources.workspace import create_small_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    generate_text,
)
from tests.support import physical_plan, read_table

LABEL_SCHEMA = "doc_id long, quality int"


def hash_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_language_accuracy_on_held_out_documents(spark, sample_dir, sample_documents):
    true_langs = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert len(rows) == len(true_langs)
    assert all(
        row.held_out == (hash_fold(row.doc_id, 4) == 2) and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_identifies_more_than_eight_languages_and_drops_unknown_language(spark):
    alphabets = [
        [chr(0x4E00 + 10 * language + letter) for letter in range(6)]
        for language in range(11)
    ]
    rows = [
        (0, generate_text(seed, 80, alphabets[seed % 10]), f"l{seed % 10}", None, None)
        for seed in range(60)
    ]
    filters = fit_language_filters(create_small_df(spark, rows, DOCUMENT_SCHEMA))
    docs = make_documents(
        spark, [generate_text(99, 30, alphabet) for alphabet in alphabets]
    )
    predictions = sorted(filters.identify(docs).collect())
    assert [row.lang_pred for row in predictions[:10]] == [
        f"l{language}" for language in range(10)
    ]
    assert sorted(
        row.doc_id for row in filter_known_languages(docs, filters).collect()
    ) == list(range(10))


def test_saturated_filter_is_corrected_for_false_positives(spark):
    fitted = fit_language_filters(
        make_documents(
            spark, [generate_text(seed, 5) for seed in range(20)], lang="real"
        )
    )
    noise = (np.random.default_rng(0).random(fitted.cells.shape) < 0.95).astype(
        np.uint8
    ) << 1
    filters = LanguageFilters(
        ["real", "full"], fitted.cells | noise, np.array([0.0, 0.95**2])
    )
    mixed_text = (
        generate_text(50, 300)
        + " "
        + generate_text(51, 300, [*"bcdfgj", "qw", "xyz", "éü"])
    )
    assert (
        filters.identify(make_documents(spark, [mixed_text])).first().lang_pred
        == "real"
    )


def reference_ngrams(text):
    words = "".join(char.lower()[0] if char.isalpha() else " " for char in text).split()
    return [
        f" {word} "[i : i + n]
        for word in words
        for n in (2, 3, 4)
        for i in range(len(word) + 3 - n)
    ]


def test_language_filters_match_exact_ngram_sets(spark, sample_documents):
    rows = [
        (row["doc_id"], row["text"], row["lang"], None, None)
        for row in sample_documents[:160]
    ]
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows[:120]:
        counts[lang].update(set(reference_ngrams(text)))
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}

    def contains_ngram(lang, ngram):
        frequencies = {other: counts[other][ngram] / totals[other] for other in counts}
        return (
            frequencies[lang] > 0 and frequencies[lang] >= max(frequencies.values()) / 4
        )

    filters = fit_language_filters(create_small_df(spark, rows[:120], DOCUMENT_SCHEMA))
    for row in (
        filters.identify(create_small_df(spark, rows[120:], DOCUMENT_SCHEMA))
        .where("lang_pred != 'und'")
        .collect()
    ):
        hit_rates = {
            lang: np.mean(
                [contains_ngram(lang, ngram) for ngram in reference_ngrams(row.text)]
            )
            for lang in counts
        }
        assert [row.score, hit_rates[row.lang_pred]] == pytest.approx(
            [max(hit_rates.values())] * 2, abs=0.005
        )


def test_duplicate_documents_do_not_change_fitted_filters(spark):
    docs = make_documents(
        spark, [generate_text(seed, 10) for seed in range(60)] + ["short page"]
    ).select("text", "lang")
    duplicates = spark.range(1_000_000).selectExpr(
        "'short page' AS text", "'en' AS lang"
    )
    baseline, with_duplicates = [
        fit_language_filters(df, documents_per_language=40)
        for df in (docs, docs.union(duplicates))
    ]
    assert (
        baseline.cells == with_duplicates.cells
    ).all() and 0 < baseline.cells.sum() < fit_language_filters(docs).cells.sum()


def test_language_identification_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    filters = fit_language_filters(docs)
    for row in filters.identify(docs).collect():
        has_letter = any(char.isalpha() for char in row.text or "")
        assert (row.lang_pred, row.score) == (
            ("en", 1.0) if has_letter else ("und", 0.0)
        )
    assert filter_known_languages(docs, filters).select(
        "score"
    ).distinct().collect() == [("extra",)]
    untrained = fit_language_filters(docs.where("lang IS NULL"))
    assert untrained.identify(docs).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0.0)]
    assert filter_known_languages(docs, untrained).count() == docs.count()


def test_quality_recall_and_specificity_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table(sample_dir, "labels").to_pylist()
    }
    rows = queries.quality_scores(spark, sample_dir).collect()
    for row in rows:
        assert row.held_out == (hash_fold(row.doc_id, 5) == 0) and row.predicted == (
            row.score >= 0.3
        )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion[1, 1] >= 0.98 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 0] >= 0.8 * (confusion[0, 0] + confusion[0, 1]) > 0


def test_vote_matches_exact_nearest_neighbours():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(230, 4))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    classifier = QualityClassifier(
        np.zeros(0), points[:200], rng.integers(0, 2, 200).astype(float), neighbours=5
    )
    for point, score in zip(points[200:], classifier.vote(points[200:])):
        nearest = np.argsort(-points[:200] @ point)[:5]
        weights = (points[nearest] @ point) ** 8
        assert score == pytest.approx(
            weights @ classifier.labels[nearest] / weights.sum(), abs=1e-4
        )


def reference_terms(text):
    """Return the square roots of the hashed word, word-shape and shape-bigram counts, computed word by word."""
    multiplier = int(HASH_MULTIPLIER)

    def hash_chars(chars):
        return sum(
            ord(char) * pow(multiplier, i % 64 + 1, 2**64)
            for i, char in enumerate(chars)
        )

    def hash_shape(word):
        char_classes = [
            "aA"[char.isupper()] if char.isalpha() else "9" if char.isdigit() else char
            for char in word
        ]
        return hash_chars(char_class for char_class, _ in groupby(char_classes))

    words = (text or "").replace("\0", " ").split()
    shapes = [
        1 if word == previous else hash_shape(word)
        for previous, word in pairwise([None, *words])
    ]
    shape_bigrams = [first * multiplier + second for first, second in pairwise(shapes)]
    counts = np.zeros((2, 512))
    for feature_group, terms in enumerate(
        [map(hash_chars, words), shapes + shape_bigrams]
    ):
        for term in terms:
            counts[feature_group, (term * multiplier % 2**64 >> 40) % 512] += 1
    return np.sqrt(counts.ravel())


def test_quality_scores_match_reference(spark, sample_documents):
    def l2_normalize(rows):
        return np.array([row / (np.linalg.norm(row) or 1) for row in rows])

    texts = [*[row["text"] for row in sample_documents[:160]], *EDGE_CASE_TEXTS]
    labels = np.arange(120) % 3 % 2
    terms = np.array([reference_terms(text) for text in texts])
    tfidf = terms * (np.log(121 / (1 + (terms[:120] > 0).sum(axis=0))) + 1)
    latent = l2_normalize(
        tfidf @ np.linalg.svd(l2_normalize(tfidf[:120]), full_matrices=False)[2][:48].T
    )
    expected = []
    for cosines in latent @ latent[:120].T:
        weights = np.where(
            cosines >= max(sorted(cosines)[-15] - 1e-12, 1e-12), cosines**8, 0
        )
        expected.append(
            (weights @ labels + 1e-6 * labels.mean()) / (weights.sum() + 1e-6)
        )

    docs = make_documents(spark, texts)
    classifier = QualityClassifier.fit(
        docs, create_small_df(spark, enumerate(labels.tolist()), LABEL_SCHEMA)
    )
    assert [
        row.score for row in classifier.score(docs).sort("doc_id").collect()
    ] == pytest.approx(expected, abs=1e-4)


def test_quality_classifier_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    labels = [
        (3, 1),
        (4, 1),
        (4, 1),
        (10, 0),
        (0, 1),
        (5, None),
        (None, 0),
        (77, 0),
        (6, 2),
    ]
    classifier = QualityClassifier.fit(
        docs, create_small_df(spark, labels, LABEL_SCHEMA)
    )
    scores = {row.doc_id: row.score for row in classifier.score(docs).collect()}
    assert (
        scores[0]
        == scores[1]
        == scores[None]
        == pytest.approx(classifier.labels.mean())
    )
    assert scores[10] < 0.3 < scores[4] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert filter_by_quality_score(docs, classifier).select(
        "score"
    ).distinct().collect() == [("extra",)]

    assert (
        len(
            QualityClassifier.fit(
                docs, create_small_df(spark, labels, LABEL_SCHEMA), max_examples=2
            ).labels
        )
        == 2
    )
    untrained = QualityClassifier.fit(docs, create_small_df(spark, [], LABEL_SCHEMA))
    assert untrained.score(docs).select("score", "predicted").distinct().collect() == [
        (0.5, 1)
    ]


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def extract_metrics(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def test_rule_metrics_match_reference_without_python_udfs(
    spark, sample_dir, sample_documents
):
    verdicts = queries.quality_rule_verdicts(spark, sample_dir)
    rows = verdicts.collect()
    assert {row.doc_id: extract_metrics(row) for row in rows} == {
        row["doc_id"]: reference_metrics(row["text"]) for row in sample_documents
    }
    assert np.mean([row.kept for row in rows if not row.base_failed]) > 0.97
    assert not any(row.kept for row in rows if row.base_failed)
    assert not any(
        node in physical_plan(verdicts) for node in ("Python", "Arrow", "Pandas")
    )


def test_rule_metrics_match_reference_on_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    rows = apply_quality_rules(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (extract_metrics(row), row.clean_text, row.key) == (
            reference_metrics(row.text),
            row.text or "",
            "extra",
        )


def test_boilerplate_is_counted_per_host_and_over_distinct_documents(spark):
    footer = generate_text(0, 30)
    pages = [
        f"{generate_text(seed)}\n\n{footer.upper() if seed % 2 else footer}  {seed}"
        for seed in range(1, 5)
    ]
    docs = make_documents(spark, [*pages, f"only a stub\n{footer} 9"], source=None)
    docs = docs.union(
        make_documents(
            spark, [pages[0], *[generate_text(9)] * 20], range(10, 31), source="other"
        )
    )
    rows = {row.doc_id: row for row in apply_quality_rules(docs).collect()}
    assert [rows[doc_id].clean_text for doc_id in range(4)] == [
        generate_text(seed) + "\n" for seed in range(1, 5)
    ]
    assert [doc_id for doc_id, row in rows.items() if not row.kept] == [4] and not rows[
        4
    ].base_failed
    assert sorted(doc_id for doc_id, row in rows.items() if row.n_removed_lines) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_long_lines_have_lower_boilerplate_threshold_on_large_hosts(spark):
    passage = generate_text(2000, 55)
    rare_passage = generate_text(2001, 55)
    short_line = "thank you very much"
    texts = [
        f"{generate_text(0)}\n{passage}",
        f"{generate_text(1)}\n{passage}",
        f"a stub\n{passage}",
    ]
    texts += [f"{generate_text(seed)}\n{short_line}" for seed in range(3, 6)] + [
        f"{generate_text(seed)}\n{rare_passage}" for seed in (6, 7)
    ]
    rows = apply_quality_rules(
        make_documents(
            spark, [*texts, *[generate_text(seed, 12) for seed in range(8, 1000)]]
        )
    ).collect()
    changed = {
        row.doc_id: (row.clean_text, row.kept) for row in rows if row.n_removed_lines
    }
    assert changed == {
        0: (generate_text(0), True),
        1: (generate_text(1), True),
        2: ("a stub", False),
    }


def test_verdicts_match_reference_line_counts(spark, sample_dir, sample_documents):
    def normalize_lines(text):
        return [
            tuple(re.sub("[0-9]+", "0", line.lower()).encode().split())
            for line in text.split("\n")
        ]

    pages = {(row["source"], row["text"]) for row in sample_documents}
    host_sizes = Counter(host for host, _ in pages)
    counts = Counter(
        (host, line)
        for host, text in pages
        for line in set(normalize_lines(text))
        if line
    )
    expected = {}
    for row in sample_documents:
        host, (n_words, *_, failed) = row["source"], reference_metrics(row["text"])
        thresholds = {True: 2, False: max(2, 0.005 * host_sizes[host])}
        removed = [
            line
            for line in normalize_lines(row["text"])
            if counts[host, line] > thresholds[len(line) > 9]
        ]
        n_remaining = n_words - sum(map(len, removed))
        expected[row["doc_id"]] = (
            len(removed),
            not failed and n_remaining >= max(10, 0.2 * n_words),
        )
    rows = queries.quality_rule_verdicts(spark, sample_dir).collect()
    assert {row.doc_id: (row.n_removed_lines, row.kept) for row in rows} == expected


def test_quality_rules_process_200k_lines_within_time_limit(spark):
    lines = [
        str(i).translate(str.maketrans("0123456789", "abcdefghij"))
        for i in range(200_000)
    ]
    docs = make_documents(
        spark,
        ["\n".join(doc_lines) for doc_lines in (lines, lines[::4], lines[-4::-4])],
    )
    start_time = time.monotonic()
    row = min(apply_quality_rules(docs).collect())
    assert time.monotonic() - start_time < 120
    assert row.clean_text.split("\n") == [line for i, line in enumerate(lines) if i % 4]
