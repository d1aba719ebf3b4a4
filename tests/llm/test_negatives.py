"""Tests for hard-negative mining against a brute-force reference that uses Python integers."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from loanlens.llm import queries
from loanlens.llm.negatives import (
    SearchSettings,
    _Vectors,
    top_k_in_windows,
    compute_vector_features,
    mine_hard_negatives,
    fit_reference_directions,
)
from loanlens.sources.workspace import create_small_df
from tests.support import read_table

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_triples(rows, every=100):
    def is_valid_vector(vector):
        return vector is not None and all(
            value is not None and math.isfinite(value) for value in vector
        )

    quantized = [
        (vec_id, [math.floor(256 * value) for value in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, label) and is_valid_vector(vector)
    ]
    for anchor, anchor_vector, anchor_label in quantized:
        if anchor % every == 0:
            scored = [
                (-sum(map(int.__mul__, anchor_vector, vector)), vec_id, label)
                for vec_id, vector, label in quantized
            ]
            ranked = [
                (-cost, vec_id, label)
                for cost, vec_id, label in sorted(scored)
                if abs(cost) < 2**63
            ]
            ranked = [row for row in ranked if row[1] != anchor]
            for pos_score, positive, _ in [
                row for row in ranked if row[2] == anchor_label
            ][:5]:
                negatives = [
                    row
                    for row in ranked
                    if row[2] != anchor_label
                    and 80 * pos_score <= 100 * row[0] <= 100 * pos_score
                ]
                for rank, (neg_score, negative, _) in enumerate(negatives[:5], 1):
                    yield anchor, positive, rank, negative, pos_score, neg_score


def stored(points, labels):
    vectors = pa.array(points.tolist())
    features = pa.table(
        compute_vector_features(vectors, fit_reference_directions(vectors, 16), 256)
    )
    ids = pa.array(np.arange(len(points)))
    return (
        features.append_column("id", ids)
        .append_column("anchor", ids)
        .append_column("label", pa.array(labels))
    )


def test_report_matches_brute_force(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in read_table(sample_dir, "embeddings").to_pylist()
    ]
    expected = sorted(reference_triples(rows))
    assert (
        len(expected) > 50
        and sorted(queries.hard_negative_triples(spark, sample_dir).collect())
        == expected
    )


@pytest.mark.parametrize(
    "search",
    [SearchSettings(), SearchSettings(directions=2, block_size=100, tile_size=300)],
)
def test_handles_ties_duplicates_and_edge_cases_for_any_tiling(
    spark, as_if_large, search
):
    rng = np.random.default_rng(0)
    coarse_vectors = (rng.integers(-3, 4, (500, 3)) / 128).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [1.0],
        [0.01] * 9,
        [1.0, None],
        [math.nan] * 3,
        [math.inf],
        [1e12, -3e11],
        [1e30] * 3,
    ]
    vectors = [
        *coarse_vectors,
        *[[0.5, 0.25, -0.5]] * 300,
        *rng.normal(size=(100, 3)).tolist(),
        *edge_cases * 3,
    ]
    rows = [(i - 30, vector, int(rng.integers(4))) for i, vector in enumerate(vectors)]
    rows += [
        *rows[:9],
        (None, [1.0] * 3, 1),
        (3000, [1.0] * 3, None),
        (3003, [1.0] * 3, 77),
        (3004, [-1.0] * 3, 77),
    ]
    extra_columns = [
        f"'extra' AS {name}"
        for name in ("id", "anchor", "score", "tile", "vector", "rank")
    ]
    embeddings = create_small_df(spark, rows, SCHEMA).selectExpr("*", *extra_columns)
    actual = mine_hard_negatives(embeddings, col("vec_id") % 3 == 0, search)
    assert sorted(actual.collect()) == sorted(reference_triples(rows, every=3))


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)], [(0, [0.0], 0), (1, None, 0)]])
def test_returns_empty_result_without_anchors_or_positives(spark, rows):
    assert queries.hard_negatives(create_small_df(spark, rows, SCHEMA)).collect() == []


@pytest.mark.parametrize("width", [1, 2, 64])
def test_score_bounds_contain_every_score(width):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(200, width)) * 10.0 ** rng.integers(-3, 4, (200, 1))
    vectors = _Vectors(
        stored(np.vstack([points, 3 * points, -points]), np.zeros(600, int))
    )
    lower, upper = vectors.score_bounds(vectors)
    scores = vectors.components @ vectors.components.T
    assert (lower <= scores).all() and (scores <= upper).all()


def test_prunes_most_pairs_of_clustered_vectors():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 32))[rng.integers(12, size=6000)] + 0.05 * rng.normal(
        size=(6000, 32)
    )
    tile = stored(points, np.zeros(6000, int))
    block = (
        tile.slice(0, 50)
        .append_column("floors", [[[-(2**63)]] * 50])
        .append_column("ceilings", [[[2**62]] * 50])
    )
    top_k, n_scored = top_k_in_windows(block, tile, 5, same_label=True)
    scores = np.floor(256 * points[:50]) @ np.floor(256 * points).T - 1e18 * np.eye(
        50, 6000
    )
    assert (
        top_k["id"].to_pylist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert n_scored < 0.2 * scores.size
