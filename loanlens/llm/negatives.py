"""Exact hard negative mining for contrastive training, with angular triangle inequality pruning.

Each vector is stored with its norm and its angles to a few reference directions. Angles on a sphere obey the triangle
inequality, so the stored angles of two vectors bound the angle between them, hence their cosine and, given the norms,
their inner product. A search finds the top-k rows within a score *window*, whose lower bound rises as better rows are
found. Only pairs whose score bounds overlap a window are scored.

Anchors are partitioned into blocks and candidate rows into tiles, both of bounded size. Each (block, tile) pair is
searched in a task that returns only its top-k rows per window. Only the sample used to fit the reference directions is
collected to the driver.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from loanlens.llm.arrays import (
    to_list_array,
    lists_to_matrix,
    concat_ranges,
    find_run_starts,
)
from loanlens.llm.tasks import CachedBroadcast
from loanlens.llm.vector_graph import fit_centroids
from loanlens.sources.workspace import materialize

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# Squaring a larger component could overflow float64.
_MAX_COMPONENT = 1e150

# Covers all rounding error in a cosine bound: angles are stored, added and converted to cosines in float32.
_COSINE_TOLERANCE = 1e-5

# Anchor and candidate batch sizes for computing bounds and scores within a task.
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 128, 512

# For integer vectors with norms below this, float32 represents every partial sum of a score exactly.
_MAX_FLOAT32_NORM = 1 << 12

_MATCH_SCHEMA = "anchor long, slot int, id long, score long"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for hard negative mining.

    Each anchor gets the top ``positives`` rows with the same label, and each positive gets the top ``negatives`` rows
    with a different label. A negative must score between ``min_percent`` and 100 percent of its positive's score.
    Components are quantized by multiplying by ``scale`` and flooring. The remaining settings only affect performance:
    the number of reference directions, the maximum sample size for fitting them, and the anchors and rows per task.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    scale: int = 256
    directions: int = 16
    direction_sample: int = 4096
    block_size: int = 8192
    tile_size: int = 32_768

    def __post_init__(self):
        sizes = (
            self.positives,
            self.negatives,
            self.directions,
            self.block_size,
            self.tile_size,
        )
        if min(sizes) < 1 or not 0 <= self.min_percent <= 100:
            raise ValueError(
                "counts and sizes must be positive, and min_percent between 0 and 100"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: SearchSettings = SearchSettings()
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from rows with ``vec_id``, ``embedding`` and ``label``.

    A row's score is the integer inner product of its quantized vector with the anchor's. Rows are ranked by descending
    score, with ties broken by the smaller ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based),
    ``negative_id``, ``positive_score`` and ``negative_score``. Fewer rows are returned if too few candidates qualify,
    and none for empty input.

    A row is dropped if its id, integer label or vector is null, or if a component is null, non-finite or above 1e150 in
    magnitude. A null ``is_anchor`` is treated as false. Shorter vectors are zero-padded, and pairs whose score overflows
    int64 are skipped. Duplicate rows are treated separately, but never match their own id. Other columns are ignored.
    """
    index_df = _build_index(embeddings, is_anchor, config)
    n_rows, n_anchors = index_df.agg(count("*"), count("anchor")).first()
    n_blocks = max(1, ceil(n_anchors / config.block_size))
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    n_tiles = max(ceil(n_rows / config.tile_size), ceil(parallelism / n_blocks))
    anchors = index_df.filter(col("anchor").isNotNull())

    def find_top_k(queries: DataFrame, limit: int, same_label: bool) -> DataFrame:
        def search_tile(block: pa.Table, tile: pa.Table) -> pa.Table:
            return (
                top_k_in_windows(block, tile, limit, same_label)[0]
                if len(block) and len(tile)
                else pa.table({})
            )

        blocks = _group_by_block_pair(
            queries, "block", xxhash64("anchor"), n_blocks, "tile", n_tiles
        )
        tiles = _group_by_block_pair(
            index_df.drop("anchor"),
            "tile",
            xxhash64("place"),
            n_tiles,
            "block",
            n_blocks,
        )
        matches = blocks.cogroup(tiles).applyInArrow(search_tile, _MATCH_SCHEMA)
        rank = row_number().over(
            Window.partitionBy("anchor", "slot").orderBy(desc("score"), "id")
        )
        return matches.withColumn("rank", rank).filter(col("rank") <= limit)

    full_range = {"floors": array(lit(_LOWEST)), "ceilings": array(lit(_HIGHEST))}
    positives = find_top_k(
        anchors.withColumns(full_range), config.positives, same_label=True
    ).groupBy("anchor")
    ranked_positives = sort_array(collect_list(struct("rank", "id", "score"))).alias(
        "positives"
    )
    paired_df = materialize(
        anchors.join(positives.agg(ranked_positives), "anchor"), "positives"
    )

    def min_negative_score(score: Column) -> Column:
        return F.ceil(score.cast("decimal(20,0)") * config.min_percent / 100).cast(
            "long"
        )

    windows = {
        "floors": transform("positives.score", min_negative_score),
        "ceilings": col("positives.score"),
    }
    negatives = find_top_k(
        paired_df.withColumns(windows).drop("positives"),
        config.negatives,
        same_label=False,
    )
    positive = col("positives")[col("slot")]
    return negatives.join(
        paired_df.select("anchor", col("id").alias("anchor_id"), "positives"), "anchor"
    ).select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        col("score").alias("negative_score"),
    )


def _build_index(
    embeddings: DataFrame, is_anchor: Column, config: SearchSettings
) -> DataFrame:
    """Materialize the valid rows with their quantized ``vector``, ``norm``, ``angles`` and a unique row id, ``place``.

    ``anchor`` equals ``place`` for anchors and is null for other rows.
    """
    input_df = embeddings.select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        col("embedding").cast("array<double>"),
        is_anchor,
    ).toDF("id", "label", "vector", "is_anchor")
    is_valid_vector = forall(
        "vector", lambda value: coalesce(F.abs(value) <= _MAX_COMPONENT, lit(False))
    )
    valid_df = input_df.filter(
        col("id").isNotNull() & col("label").isNotNull() & is_valid_vector
    )
    sample = (
        valid_df.orderBy(xxhash64("id"))
        .select("vector")
        .limit(config.direction_sample)
        .toArrow()["vector"]
    )
    directions = CachedBroadcast(
        embeddings.sparkSession,
        fit_reference_directions(sample.combine_chunks(), config.directions),
    )

    @arrow_udf("struct<vector array<double>, norm double, angles array<float>>")
    def compute_features(vectors: pa.Array) -> pa.Array:
        return compute_vector_features(
            vectors, directions.value, config.scale
        ).to_struct_array()

    features_df = valid_df.withColumns(
        {"vector": compute_features("vector"), "place": monotonically_increasing_id()}
    )
    anchor = when(col("is_anchor"), col("place")).alias("anchor")
    return materialize(
        features_df.select("id", "label", "vector.*", "place", anchor), "angles"
    )


def _group_by_block_pair(
    df: DataFrame,
    bucket_col: str,
    row_hash: Column,
    n_buckets: int,
    replica_col: str,
    n_replicas: int,
) -> GroupedData:
    """Hash rows into buckets, replicate them for each bucket of the other side, and group by (block, tile).

    Groups are compute-heavy for their size, so the partition count is explicit to stop Spark from coalescing them.
    """
    bucketed = df.withColumn(bucket_col, pmod(row_hash, lit(n_buckets)).cast("int"))
    replicated = bucketed.withColumn(
        replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return replicated.repartition(
        max(shuffle_partitions, n_buckets, n_replicas), "block", "tile"
    ).groupBy("block", "tile")


def fit_reference_directions(sample: pa.Array, n_directions: int) -> np.ndarray:
    """Return the sample's cluster centroids as unit vectors, which give tight angle bounds for the most pairs."""
    dim = int(np.median(pc.list_value_length(sample))) if len(sample) else 0
    points = _pad_vectors(sample, dim)
    norms = np.linalg.norm(points, axis=1)
    is_nonzero = norms > 1 / _MAX_COMPONENT
    if not is_nonzero.any():
        return np.ones((1, 1))
    centroids = fit_centroids(
        points[is_nonzero] / norms[is_nonzero, None],
        min(n_directions, is_nonzero.sum()),
    ).astype(float)
    centroids[~(np.linalg.norm(centroids, axis=1) > 0)] = 1
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)


def compute_vector_features(
    vectors: pa.Array, directions: np.ndarray, scale: int
) -> pa.RecordBatch:
    """Return each quantized ``vector``, its ``norm``, and its ``angles`` to the unit vectors in ``directions``."""
    offsets = vectors.offsets.to_numpy()
    values = np.floor(vectors.flatten().to_numpy() * scale)
    quantized = to_list_array(values, offsets - offsets[0])
    norms = np.sqrt(
        np.bincount(
            np.repeat(np.arange(len(vectors)), np.diff(offsets)),
            values**2,
            len(vectors),
        )
    )
    cosines = (
        _pad_vectors(quantized, directions.shape[1])
        @ directions.T
        / np.maximum(norms, 1)[:, None]
    )
    angles = np.arccos(cosines.clip(-1, 1)).astype(np.float32).ravel()
    angle_lists = to_list_array(angles, np.arange(len(vectors) + 1) * len(directions))
    return pa.record_batch({"vector": quantized, "norm": norms, "angles": angle_lists})


def _pad_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return the vectors as a matrix, truncating or zero-padding each to ``dim`` components."""
    offsets = vectors.offsets.to_numpy()
    lengths = np.minimum(np.diff(offsets), dim)
    matrix = np.zeros((len(vectors), dim))
    values = vectors.flatten().to_numpy()
    matrix[np.arange(dim) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1] - offsets[0], lengths)
    ]
    return matrix


class _Vectors:
    """A batch of indexed rows as NumPy arrays."""

    def __init__(self, batch: pa.Table):
        self.ids, self.labels, self.norms = [
            batch[name].to_numpy() for name in ("id", "label", "norm")
        ]
        self.angles = np.ascontiguousarray(
            lists_to_matrix(batch["angles"], len(batch["angles"][0])).T
        )
        vectors = batch["vector"].combine_chunks()
        dtype = np.float32 if self.norms.max() < _MAX_FLOAT32_NORM else np.float64
        self.components = _pad_vectors(
            vectors, pc.max(pc.list_value_length(vectors)).as_py()
        ).astype(dtype)

    def score_bounds(self, other: "_Vectors") -> tuple[np.ndarray, np.ndarray]:
        """Return integer-valued lower and upper bounds on the score of every pair."""
        min_angle = np.zeros((len(self.ids), len(other.ids)), np.float32)
        min_supplement = min_angle.copy()
        for left_angles, right_angles in zip(self.angles, other.angles, strict=True):
            np.maximum(
                min_angle, np.abs(left_angles[:, None] - right_angles), out=min_angle
            )
            np.maximum(
                min_supplement,
                np.abs((np.pi - left_angles)[:, None] - right_angles),
                out=min_supplement,
            )
        norm_products = np.outer(self.norms, other.norms)
        min_cosine = -np.cos(min_supplement) - _COSINE_TOLERANCE
        max_cosine = np.cos(min_angle) + _COSINE_TOLERANCE
        return np.floor(min_cosine * norm_products), np.ceil(max_cosine * norm_products)

    def scores(
        self, other: "_Vectors", left_idx: np.ndarray, right_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each given pair's exact score and whether it fits in int64. Pairs must be sorted by ``left_idx``."""
        dim = min(self.components.shape[1], other.components.shape[1])
        left = self.components[:, :dim]
        right = other.components[:, :dim]
        products = np.empty(len(left_idx))
        offsets = np.searchsorted(left_idx, np.arange(len(left) + 1)).tolist()
        for vector, (start, stop) in zip(left, pairwise(offsets), strict=True):
            if start < stop:
                products[start:stop] = (
                    right.take(right_idx[start:stop], axis=0) @ vector
                )
        # Partial sums are exact in float64 while the product of the norms is small. Otherwise, use Python integers.
        fits_int64 = self.norms[left_idx] * other.norms[right_idx] < 2.0**52
        scores = np.where(fits_int64, products, 0).astype(np.int64)
        for pair in np.flatnonzero(~fits_int64):
            exact_score = sum(
                int(x) * int(y)
                for x, y in zip(
                    left[left_idx[pair]], right[right_idx[pair]], strict=True
                )
            )
            if _LOWEST <= exact_score <= _HIGHEST:
                scores[pair], fits_int64[pair] = exact_score, True
        return scores, fits_int64


def top_k_in_windows(
    block: pa.Table, tile: pa.Table, limit: int, same_label: bool
) -> tuple[pa.Table, int]:
    """Return the tile's top ``limit`` rows for each score window of each anchor, and the number of pairs scored."""
    if same_label:
        # After sorting by label, most anchor and candidate batches share no label and can skip computing bounds.
        block, tile = block.sort_by("label"), tile.sort_by("label")
    candidate_batches = [
        _Vectors(tile.slice(start, _ROWS_AT_ONCE))
        for start in range(0, len(tile), _ROWS_AT_ONCE)
    ]
    matches, n_scored = [], 0
    for start in range(0, len(block), _ANCHORS_AT_ONCE):
        anchor_batch = block.slice(start, _ANCHORS_AT_ONCE)
        anchors = _Vectors(anchor_batch)
        windows = _ScoreWindows(anchor_batch, limit)
        for candidates in candidate_batches:
            eligible = (
                (anchors.labels[:, None] == candidates.labels) == same_label
            ) & (anchors.ids[:, None] != candidates.ids)
            if not eligible.any():
                continue
            anchor_idx, candidate_idx = np.nonzero(
                eligible & windows.overlap(*anchors.score_bounds(candidates))
            )
            scores, fits_int64 = anchors.scores(candidates, anchor_idx, candidate_idx)
            windows.offer(
                anchor_idx[fits_int64],
                candidates.ids[candidate_idx[fits_int64]],
                scores[fits_int64],
            )
            n_scored += len(anchor_idx)
        matches.append(windows.best(anchor_batch["anchor"].to_numpy()))
    return pa.concat_tables(matches), n_scored


class _ScoreWindows:
    """Running top-k rows for each score window of a batch of anchors.

    Once a window is full, its lower bound is raised to the score of its worst row.
    """

    def __init__(self, anchors: pa.Table, limit: int):
        window_counts = pc.list_value_length(anchors["floors"]).to_numpy()
        is_used = np.arange(window_counts.max()) < window_counts[:, None]
        self._floors = np.full(is_used.shape, _HIGHEST)
        self._ceilings = np.full(is_used.shape, _LOWEST)
        self._floors[is_used] = pc.list_flatten(anchors["floors"]).to_numpy()
        self._ceilings[is_used] = pc.list_flatten(anchors["ceilings"]).to_numpy()
        self._limit = limit
        self._n_slots = is_used.shape[1]
        self._kept = np.empty((3, 0), np.int64)

    def overlap(self, lower_bounds: np.ndarray, upper_bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose score bounds overlap any window of their anchor."""
        overlaps = np.zeros(lower_bounds.shape, bool)
        for floors, ceilings in zip(self._floors.T, self._ceilings.T, strict=True):
            floors = np.where(floors <= ceilings, floors, np.inf)
            overlaps |= (upper_bounds >= floors[:, None]) & (
                lower_bounds <= ceilings.astype(float)[:, None]
            )
        return overlaps

    def offer(
        self, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        eligible_idx = np.flatnonzero(scores >= self._floors.min(axis=1)[anchor_idx])
        anchor_idx = anchor_idx[eligible_idx]
        ids = ids[eligible_idx]
        scores = scores[eligible_idx]
        in_window = (self._floors[anchor_idx] <= scores[:, None]) & (
            scores[:, None] <= self._ceilings[anchor_idx]
        )
        pairs, slots = np.nonzero(in_window)
        merged = np.hstack(
            [
                self._kept,
                [anchor_idx[pairs] * self._n_slots + slots, ids[pairs], scores[pairs]],
            ]
        )
        merged = merged[:, np.lexsort([merged[1], ~merged[2], merged[0]])]
        starts = find_run_starts(merged[0])
        ranks = concat_ranges(
            np.zeros_like(starts), np.diff(starts, append=merged.shape[1])
        )
        self._kept = merged[:, ranks < self._limit]
        full_windows, _, kth_scores = merged[:, ranks == self._limit - 1]
        self._floors.flat[full_windows] = kth_scores

    def best(self, anchor_keys: np.ndarray) -> pa.Table:
        window_idx, ids, scores = self._kept
        anchor_idx, slots = np.divmod(window_idx, self._n_slots)
        return pa.table(
            {
                "anchor": anchor_keys[anchor_idx],
                "slot": slots.astype(np.int32),
                "id": ids,
                "score": scores,
            }
        )
