"""Test graph-based embedding deduplication against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import permutations
from unittest.mock import Mock

import numpy as np
import pytest

from loanlens.llm import embedding_dedup, queries
from loanlens.llm.embedding_dedup import GraphSettings, find_embedding_duplicates
from loanlens.llm.vector_graph import DEGREE, build_graph, range_search, normalize_rows
from loanlens.sources.workspace import materialize, create_small_df
from tests.llm.corpus import reference_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def sample_vectors_at_cosine(rng, vectors, cosines):
    """For each unit vector, sample a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    noise = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return vectors * cosines[:, None] + noise * np.sqrt(1 - cosines**2)[:, None]


def make_vectors_with_duplicates(n_random, n_pairs, cluster_size):
    """Generate random vectors, pairs on either side of cosine 0.9, a near-duplicate cluster, and exact duplicates."""
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.normal(size=(n_random, 64)))
    neighbours = sample_vectors_at_cosine(
        rng, vectors[:n_pairs], rng.uniform(0.89, 0.93, n_pairs)
    )
    cluster = sample_vectors_at_cosine(
        rng,
        np.tile(vectors[-1], (cluster_size, 1)),
        rng.uniform(0.94, 0.999, cluster_size),
    )
    return rng.permutation(
        np.vstack(
            [vectors, neighbours, cluster, neighbours[:5], neighbours[:5], cluster[:5]]
        )
    )


def search(spark, vectors, **settings):
    df = create_small_df(spark, enumerate(vectors.tolist()), SCHEMA).repartition(3)
    rows = sorted(
        find_embedding_duplicates(df, settings=GraphSettings(**settings)).collect()
    )
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    np.fill_diagonal(is_similar, False)
    return rows, is_similar


def test_recall_with_many_shards_and_cluster_larger_than_tile_size(spark):
    rows, is_similar = search(
        spark,
        make_vectors_with_duplicates(2000, 400, 900),
        shard_size=300,
        tile_size=400,
    )
    actual = np.array([row.n_links for row in rows])
    expected = is_similar.sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()
    assert (actual[expected > 0] / expected[expected > 0]).mean() >= 0.95 and rows[
        0
    ].audited_recall >= 0.95

    components = reference_connected_components(
        range(len(rows)), np.argwhere(np.triu(is_similar)).tolist()
    )
    assert all(components[row.component_id] == components[row.vec_id] for row in rows)
    assert np.mean([row.component_id == components[row.vec_id] for row in rows]) > 0.99
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_audit_widens_low_recall_search_then_falls_back_to_exact_comparison(spark):
    vectors = make_vectors_with_duplicates(500, 300, 5)
    rows, is_similar = search(spark, vectors, shard_size=20, overlap=1)
    assert sum(row.n_links for row in rows) >= 0.95 * is_similar.sum()
    rows, _ = search(
        spark, vectors, shard_size=20, tile_size=500, overlap=1, attempts=1
    )
    assert [row.n_links for row in rows] == is_similar.sum(axis=1).tolist() and rows[
        0
    ].audited_recall == 1


def test_probes_detect_zero_recall_in_one_scan_when_input_has_no_duplicates(
    spark, monkeypatch
):
    scan_spy = Mock(wraps=embedding_dedup._exact_link_counts)
    monkeypatch.setattr(embedding_dedup, "_exact_link_counts", scan_spy)
    vectors = normalize_rows(np.random.default_rng(1).normal(size=(300, 64)))
    rows, is_similar = search(spark, vectors, audit_queries=40)
    assert not is_similar.any() and all(
        row.kept and row.n_links == 0 and row.audited_recall >= 0.95 for row in rows
    )
    assert scan_spy.call_count == 1

    empty_df = create_small_df(spark, [], "node long, n_others long, parent long")
    monkeypatch.setattr(embedding_dedup, "_search", lambda *_: empty_df)
    assert (
        search(spark, vectors, audit_queries=40, attempts=1)[0][0].audited_recall == 0
        and scan_spy.call_count == 2
    )


def test_report_matches_brute_force_for_mixed_dimensions(spark, tmp_path):
    vectors = [
        *make_vectors_with_duplicates(150, 40, 20).astype(np.float32),
        *np.float32([[1, 2, 3], [1, 2, 3], [1, 2, 4]]),
        [2],
        [3],
        [-1],
    ]
    rows = [
        (vec_id, [float(value) for value in vector])
        for vec_id, vector in enumerate(vectors)
    ]
    create_small_df(spark, rows, SCHEMA.replace("double", "float")).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    unit_vectors = [np.array(vector) / np.linalg.norm(vector) for _, vector in rows]
    edges = [
        (a, b)
        for (a, x), (b, y) in permutations(enumerate(unit_vectors), 2)
        if len(x) == len(y) and x @ y >= 0.9
    ]
    components = reference_connected_components(range(len(rows)), edges)
    n_links = Counter(a for a, _ in edges)
    actual = sorted(
        row[:4] for row in queries.embedding_duplicates(spark, str(tmp_path)).collect()
    )
    assert actual == [
        (vec_id, n_links[vec_id], component_id, component_id == vec_id)
        for vec_id, component_id in components.items()
    ]


def test_graph_build_and_search_reuse_one_shuffle(spark, monkeypatch):
    captured_dfs = {}

    def capture_and_materialize(df, purpose):
        captured_dfs[purpose] = df
        return materialize(df, purpose)

    monkeypatch.setattr(embedding_dedup, "materialize", capture_and_materialize)
    search(spark, make_vectors_with_duplicates(100, 10, 5), shard_size=50)
    captured_dfs["found"].collect()
    final_plan = (
        captured_dfs["found"]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


def test_range_search_hits_are_not_limited_by_beam_or_degree():
    vectors = normalize_rows(make_vectors_with_duplicates(500, 50, 300))
    graph = build_graph(vectors, beam=16)
    hits = range_search(vectors, vectors, graph, 0.9, beam=16, are_own=True)
    is_similar = vectors @ vectors.T >= 0.9
    assert graph.shape == (len(vectors), DEGREE)
    assert not (hits & ~is_similar).any() and hits.sum() >= 0.99 * is_similar.sum()


def test_handles_invalid_vectors_isolated_vectors_and_duplicate_rows(spark):
    nan, inf = float("nan"), float("inf")
    isolated = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [inf, 1.0],
    ]
    isolated += [[1.0, 0.0, 0.0], [0.0, 1.0]]
    duplicates = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-320, -0.0]),
    ]
    df = create_small_df(
        spark, [*enumerate(isolated), *duplicates, (None, [1.0, 0.0])], SCHEMA
    )
    rows = find_embedding_duplicates(
        df.selectExpr("*", "1 AS node", "2 AS digest", "3 AS kept")
    ).collect()
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(len(isolated)), None]]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicates]
    assert sorted((row[:4] for row in rows), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(create_small_df(spark, [], SCHEMA)).count() == 0


def test_unrelated_vectors_are_all_kept(spark, sample_dir):
    rows = queries.embedding_duplicates(spark, sample_dir).collect()
    assert len(rows) == 500 and all(row.kept and row.n_links == 0 for row in rows)
