"""Near-duplicate embedding detection using range search over a robust-pruned graph.

1. Exact duplicates are collapsed, and each distinct vector is assigned to the shards of its nearest centroids.
2. A graph is built per shard. Each edge is routed to every shard containing both endpoints, which merges a vector's
   adjacency lists into one flat graph. This step shuffles only edges; the vectors are shuffled into shards once.
3. Within each shard, every vector searches the graph from the medoid, and matches are verified in double precision.
4. Recall is audited with a single brute-force scan, using a sample of the vectors plus synthetic *probes* placed just
   above the similarity threshold, so recall is measurable even when true links are rare. If recall is too low, the
   search is retried with more overlap and a wider beam.

Oversized shards are split into tiles, and each pair of tiles is searched in its own task. Tasks return link counts and
contracted edges, never the full list of matching pairs.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from loanlens.llm.arrays import to_list_array, lists_to_matrix
from loanlens.llm.components import assign_component_ids, to_star_edges
from loanlens.llm.tasks import CachedBroadcast
from loanlens.llm.vector_graph import (
    DEGREE,
    edges_to_adjacency,
    build_graph,
    fit_centroids,
    nearest_centroids,
    range_search,
    normalize_rows,
)
from loanlens.parallel import parallel_map
from loanlens.sources.workspace import materialize, create_small_df

log = logging.getLogger(__name__)

MIN_COSINE = 0.9

# Probe similarities fall in this lowest fraction of the range [min_cosine, 1], where links are hardest to find.
_PROBE_BAND = 0.25

_MATCH_SCHEMA = "node long, n_others long, parent long"
_EDGE_SCHEMA = (
    "shard int, tile long, n_tiles long, sources array<long>, targets array<long>"
)


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph construction and the recall audit. Every vector is indexed and queried regardless of them.

    At most ``max_shards`` centroids are fitted on at most ``centroid_sample`` vectors. The audit compares
    ``audit_queries`` sampled vectors and ``probes`` synthetic vectors against all others. These limits bound the data
    that is collected or broadcast. If recall is still below ``min_recall`` after ``attempts`` tries, the search falls
    back to exact comparison of the tiles, which is quadratic in the table size.
    """

    shard_size: int = 800
    tile_size: int = 1600
    overlap: int = 3
    beam: int = 16
    centroid_sample: int = 65_536
    max_shards: int = 16_384
    audit_queries: int = 2000
    min_recall: float = 0.95
    attempts: int = 4
    probes: int = 400


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return one row per vector with ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall``.

    ``n_links`` is the number of other rows found with a cosine similarity of at least ``min_cosine``. ``component_id``
    is the smallest ``vec_id`` in the connected component, and ``kept`` flags that vector. Duplicate rows link to each
    other. A row has no links if its id is null, or if its ``embedding`` is null, all zeros, or contains a null or
    non-finite value. Only vectors of the same dimension are compared. ``audited_recall`` is the run's minimum recall
    across dimensions, and is null only if no dimension has two distinct vectors. Other columns are ignored, and empty
    input produces empty output.
    """
    is_valid = coalesce(
        col("vec_id").isNotNull() & _is_valid_vector(col("embedding")), lit(False)
    )
    valid_df = embeddings.filter(is_valid)
    hash_halves = xxhash64("embedding").alias("high"), xxhash64(
        lit(1), "embedding"
    ).alias("low")
    digest = struct(*hash_halves).alias("digest")

    distinct_df = valid_df.groupBy("embedding").agg(
        F.min("vec_id").alias("id"), count("*").alias("copies")
    )
    vectors = materialize(
        distinct_df.select("*", digest, monotonically_increasing_id().alias("node")),
        "vectors",
    )
    matches, recall = _search_by_dimension(vectors, min_cosine, settings)

    links = matches.filter(col("parent").isNotNull()).select("node", "parent")
    components = assign_component_ids(links, vectors.select("node", "id"))
    groups = vectors.join(_count_neighbors(matches), "node", "left").join(
        components, "node"
    )
    n_links = (coalesce("n_others", lit(0)) + col("copies") - 1).alias("n_links")
    groups = materialize(
        groups.select("digest", n_links, "component_id"), "vector-groups"
    )
    clustered_df = (
        valid_df.select("vec_id", digest).join(groups, "digest").drop("digest")
    )
    invalid_df = embeddings.filter(~is_valid).select(
        "vec_id", lit(0).cast("long"), "vec_id"
    )
    is_kept = col("vec_id").eqNullSafe(col("component_id"))
    return clustered_df.union(invalid_df).withColumns(
        {"kept": is_kept, "audited_recall": lit(recall).cast("double")}
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _count_neighbors(matches: DataFrame) -> DataFrame:
    return matches.groupBy("node").agg(F.sum("n_others").alias("n_others"))


def _search_by_dimension(
    vectors: DataFrame, min_cosine: float, settings: GraphSettings
) -> tuple[DataFrame, float | None]:
    spark = vectors.sparkSession
    dim = size("embedding")
    # Safe to collect: one row per distinct dimension, so the row count is bounded by the largest dimension.
    dim_counts = (
        vectors.groupBy(dim.alias("width"))
        .agg(count("*").alias("n"))
        .filter(col("n") > 1)
        .collect()
    )
    if not dim_counts:
        return create_small_df(spark, [], _MATCH_SCHEMA), None
    results = parallel_map(
        spark,
        lambda row: _search_with_recall_audit(
            vectors.filter(dim == row.width), *row, min_cosine, settings
        ),
        dim_counts,
    )
    match_dfs, recalls = zip(*results)
    return reduce(DataFrame.union, match_dfs), min(recalls)


def _search_with_recall_audit(
    vectors: DataFrame, dim: int, n: int, min_cosine: float, settings: GraphSettings
) -> tuple[DataFrame, float]:
    """Return the matches and the mean recall of the probes or of the sampled vectors, whichever is lower."""
    n_shards = min(
        ceil(n * settings.overlap / settings.shard_size), settings.max_shards
    )
    n_sampled = min(
        max(40 * n_shards, settings.audit_queries), settings.centroid_sample
    )
    sample = (
        vectors.select("node", "embedding", "digest")
        .orderBy("digest")
        .limit(n_sampled)
        .toArrow()
    )
    points = normalize_rows(lists_to_matrix(sample["embedding"], dim))
    centroids = fit_centroids(points, n_shards)

    probes = _generate_recall_probes(points[-max(settings.probes, 1) :], min_cosine)
    audit_slice = slice(settings.audit_queries)
    nodes = np.append(sample["node"].to_numpy()[audit_slice], probes["node"])
    queries = np.vstack(
        [points[audit_slice], normalize_rows(lists_to_matrix(probes["embedding"], dim))]
    )
    expected = materialize(
        _exact_link_counts(vectors, nodes, queries, min_cosine), "audit"
    )
    salted_df = vectors.select(
        "node", "copies", "embedding", col("digest.low").alias("draw")
    )
    index_df = salted_df.unionByName(
        vectors.sparkSession.createDataFrame(probes).coalesce(1)
    )

    def run_attempt(
        centroids: np.ndarray, settings: GraphSettings, beam: int | None
    ) -> tuple[DataFrame, float]:
        sharded_df, n_tiles = _assign_shards(index_df, centroids, settings)
        matches = materialize(
            _search(sharded_df, n_tiles, dim, min_cosine, beam), "found"
        )
        node_recall = least(coalesce("n_others", lit(0)) / col("n_expected"), lit(1.0))
        recalls = (
            expected.join(_count_neighbors(matches), "node", "left")
            .groupBy(col("node") < 0)
            .agg(avg(node_recall))
        )
        return matches, min((recall for _, recall in recalls.collect()), default=1.0)

    for _ in range(settings.attempts):
        matches, recall = run_attempt(centroids, settings, settings.beam)
        log.info(
            "recall %.3f with an overlap of %d and a beam of %d",
            recall,
            settings.overlap,
            settings.beam,
        )
        if recall >= settings.min_recall:
            return matches, recall
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    log.warning(
        "the graph misses the recall of %.2f, so %d vectors are compared exactly",
        settings.min_recall,
        n,
    )
    return run_attempt(centroids[:1], settings, beam=None)


def _generate_recall_probes(sources: np.ndarray, min_cosine: float) -> pa.Table:
    """Generate a neighbor for each unit vector in a random direction, with a similarity just above ``min_cosine``.

    Probes are indexed and queried like any other vector. They have negative node ids and zero ``copies``, so they do
    not contribute to link counts.
    """
    rng, (n, dim) = np.random.default_rng(sources.shape), sources.shape
    cosines = min_cosine + (1 - min_cosine) * _PROBE_BAND * rng.random((n, 1))
    noise = rng.normal(size=sources.shape)
    orthogonal = noise - (noise * sources).sum(axis=1, keepdims=True) * sources
    points = (
        cosines * sources + np.sqrt(1 - cosines**2) * normalize_rows(orthogonal)
        if dim > 1
        else sources
    )
    embedding = to_list_array(points.astype(np.float32).ravel(), np.arange(n + 1) * dim)
    salt = rng.integers(-(2**63), 2**63, n)
    return pa.table(
        {
            "node": -1 - np.arange(n),
            "copies": np.zeros(n, np.int64),
            "embedding": embedding,
            "draw": salt,
        }
    )


def _exact_link_counts(
    vectors: DataFrame, nodes: np.ndarray, queries: np.ndarray, min_cosine: float
) -> DataFrame:
    """Compute the true link count ``n_expected`` by brute force for each audited ``node`` that has links."""
    broadcast = CachedBroadcast(vectors.sparkSession, (nodes, queries))

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_nodes, points = broadcast.value
        counts = np.zeros(len(query_nodes), np.int64)
        for batch in batches:
            for start in range(0, len(batch), 1024):
                block = batch.slice(start, 1024)
                is_match = (
                    points
                    @ normalize_rows(
                        lists_to_matrix(block["embedding"], points.shape[1])
                    ).T
                    >= min_cosine
                )
                counts += (
                    is_match & (query_nodes[:, None] != block["node"].to_numpy())
                ) @ block["copies"].to_numpy()
        yield pa.record_batch(
            [query_nodes[counts > 0], counts[counts > 0]], ["node", "n"]
        )

    partial_counts = vectors.select("node", "copies", "embedding").mapInArrow(
        count_links, "node long, n long"
    )
    return partial_counts.groupBy("node").agg(F.sum("n").alias("n_expected"))


def _assign_shards(
    vectors: DataFrame, centroids: np.ndarray, settings: GraphSettings
) -> tuple[DataFrame, np.ndarray]:
    """Return one row per vector and assigned ``shard`` with its ``tile``, plus the number of tiles in each shard."""
    spark = vectors.sparkSession
    dim = centroids.shape[1]
    broadcast = CachedBroadcast(spark, centroids)

    @arrow_udf("array<int>")
    def find_nearest_shards(embedding: pa.Array) -> pa.Array:
        nearest = nearest_centroids(
            normalize_rows(lists_to_matrix(embedding, dim)),
            broadcast.value,
            settings.overlap,
        )
        return to_list_array(
            nearest.ravel().astype(np.int32),
            np.arange(len(nearest) + 1) * nearest.shape[1],
        )

    assigned_df = materialize(
        vectors.withColumn("shards", find_nearest_shards("embedding")), "assigned"
    )
    sharded_df = assigned_df.withColumn("shard", explode("shards"))
    # Safe to collect: one row per shard, bounded by max_shards.
    shard_sizes = dict(sharded_df.groupBy("shard").count().collect())
    n_tiles = [
        ceil(shard_sizes.get(shard, 1) / settings.tile_size)
        for shard in range(len(centroids))
    ]
    tiles_df = F.broadcast(
        create_small_df(spark, enumerate(n_tiles), "shard int, n_tiles long")
    )
    return sharded_df.join(tiles_df, "shard").withColumn(
        "tile", pmod("draw", col("n_tiles"))
    ), np.array(n_tiles)


def _build_tile_edges(
    tile: pa.Table, n_tiles: np.ndarray, dim: int, beam: int
) -> pa.Table:
    """Build the graph for one tile and route each edge to every tile that contains both endpoints."""
    graph = build_graph(normalize_rows(lists_to_matrix(tile["embedding"], dim)), beam)
    sources, slots = np.nonzero(graph >= 0)
    targets = graph[sources, slots]

    shards = lists_to_matrix(tile["shards"], len(tile["shards"][0]))
    max_tiles = n_tiles.max()
    tile_keys = shards * max_tiles + tile["draw"].to_numpy()[:, None] % n_tiles[shards]
    edges, slots = np.nonzero(
        (tile_keys[sources, :, None] == tile_keys[targets, None, :]).any(axis=2)
    )
    routing_keys = tile_keys[sources[edges], slots]
    order = np.argsort(routing_keys, kind="stable")
    routing_keys, starts = np.unique(routing_keys[order], return_index=True)

    shard, tile_id = np.divmod(routing_keys, max_tiles)
    nodes = tile["node"].to_numpy()
    offsets = np.append(starts, len(edges))
    endpoints = [
        to_list_array(nodes[indices[edges[order]]], offsets)
        for indices in (sources, targets)
    ]
    columns = [shard.astype(np.int32), tile_id, n_tiles[shard], *endpoints]
    return pa.table(columns, ["shard", "tile", "n_tiles", "sources", "targets"])


def _search(
    sharded_df: DataFrame,
    n_tiles: np.ndarray,
    dim: int,
    min_cosine: float,
    beam: int | None,
) -> DataFrame:
    """Search each tile pair, returning ``node`` rows with a partial ``n_others`` count or a same-component ``parent``.

    If ``beam`` is None, no graph is built and the tiles are compared by brute force.
    """

    def find_hits(
        tile: _Tile, queries: _Tile, is_self_search: bool = False
    ) -> np.ndarray:
        if beam is None:
            return queries.points @ tile.points.T >= min_cosine
        return range_search(
            queries.points,
            tile.points,
            tile.graph,
            min_cosine,
            beam,
            are_own=is_self_search,
        )

    def build_edges(pair: pa.Table) -> pa.Table:
        # Skip cross-tile pairs here, since a filter in the query plan would prevent Spark from reusing the shuffle.
        is_same_tile = pair["low"][0] == pair["high"][0]
        return (
            _build_tile_edges(pair.sort_by("draw"), n_tiles, dim, beam)
            if is_same_tile and beam
            else pa.table({})
        )

    def search_pair(pair: pa.Table, edges: pa.Table) -> pa.Table:
        if not len(pair):
            return pa.table({})
        pair = pair.sort_by("draw")
        left, right = [
            _Tile(pair, edges, pair[side][0], dim) for side in ("low", "high")
        ]
        if pair["low"][0] == pair["high"][0]:
            hits = find_hits(left, left, is_self_search=True)
            hits = np.triu(hits | hits.T, 1)
        elif len(left.nodes) and len(right.nodes):
            hits = find_hits(right, left) | find_hits(left, right).T
        else:
            hits = np.zeros((len(left.nodes), len(right.nodes)), bool)

        # To avoid double counting, count two vectors that share several shards only in the lowest-numbered one.
        earlier_shards = np.unique(left.shards[left.shards < pair["shard"][0].as_py()])
        hits &= left.is_in(earlier_shards) @ right.is_in(earlier_shards).T == 0
        rows, columns = np.nonzero(
            hits & (left.nodes >= 0)[:, None] & (right.nodes >= 0)
        )
        children, parents = to_star_edges(left.nodes[rows], right.nodes[columns])
        nodes = np.append(left.nodes, right.nodes)
        counts = np.append(hits @ right.copies, left.copies @ hits)
        nodes = nodes[counts > 0]
        counts = counts[counts > 0]
        return pa.table(
            {
                "node": np.append(nodes, children),
                "n_others": np.append(counts, np.zeros_like(children)),
                "parent": pa.concat_arrays(
                    [pa.nulls(len(nodes), pa.int64()), pa.array(parents)]
                ),
            }
        )

    pairs = _group_by_tile_pair(sharded_df)
    edges = _group_by_tile_pair(pairs.applyInArrow(build_edges, _EDGE_SCHEMA))
    return pairs.cogroup(edges).applyInArrow(search_pair, _MATCH_SCHEMA)


def _group_by_tile_pair(df: DataFrame) -> GroupedData:
    """Pair each ``tile`` with every tile in its ``shard`` and group the rows by ``shard``, ``low`` and ``high``.

    Each pair is small in bytes but expensive to process, so an explicit repartition stops Spark from coalescing the
    partitions.
    """
    paired_df = df.withColumn("other", explode(sequence(lit(0), col("n_tiles") - 1)))
    paired_df = paired_df.withColumns(
        {"low": least("tile", "other"), "high": greatest("tile", "other")}
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["shard", "low", "high"]
    return (
        paired_df.drop("other", "n_tiles")
        .repartition(n_partitions, *keys)
        .groupBy(*keys)
    )


class _Tile:
    """The vectors of one tile in a pair, with the subgraph of the flat graph that they induce."""

    def __init__(self, pair: pa.Table, edges: pa.Table, tile_id: pa.Scalar, dim: int):
        rows, edges = [
            table.filter(pc.equal(table["tile"], tile_id)) for table in (pair, edges)
        ]
        self.nodes = rows["node"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.points = normalize_rows(lists_to_matrix(rows["embedding"], dim))
        self.shards = lists_to_matrix(rows["shards"], len(pair["shards"][0]))
        endpoints = [pc.list_flatten(edges[side]) for side in ("sources", "targets")]
        sources, targets = [
            pc.index_in(ids, pa.array(self.nodes)).to_numpy().astype(np.int64)
            for ids in endpoints
        ]
        sources, targets = np.divmod(
            np.unique(sources * len(rows) + targets), len(rows)
        )
        self.graph = edges_to_adjacency(
            sources, targets, len(rows), DEGREE * self.shards.shape[1]
        )

    def is_in(self, shards: np.ndarray) -> np.ndarray:
        return (self.shards[:, :, None] == shards).any(axis=1).astype(np.float32)
