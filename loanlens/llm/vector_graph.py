"""A robust-pruned proximity graph over a bounded set of unit vectors (Subramanya et al., 2019).

A graph is an adjacency list stored as a matrix, with one row per vector, padded with -1. Queries run as one batch.
Range search follows Manohar et al. (2025): run a greedy search, then expand every hit until no new hits are found.
"""

import numpy as np

DEGREE = 20

# A candidate is pruned if it is this many times closer to a selected neighbour than to the source vector.
_ALPHA = 1.2

_NUM_CANDIDATES = 48
_BATCH_ROWS = 256
_SENTINEL_SCORE = np.float32(-4)

# Tolerance for the float32 graph traversal. Hits are then verified against the exact threshold in float64.
_MARGIN = 1e-4


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in float64, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centroids(
    sample: np.ndarray, n_centroids: int, n_iterations: int = 6
) -> np.ndarray:
    """Fit spherical k-means centroids, initialized from the first rows of the sample."""
    centroids = sample[:n_centroids].astype(np.float32)
    for _ in range(n_iterations):
        sums = 1e-3 * centroids
        np.add.at(sums, nearest_centroids(sample, centroids, 1)[:, 0], sample)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest centroids, in ascending index order."""
    k = min(k, len(centroids))
    blocks = np.array_split(vectors.astype(np.float32), 1 + len(vectors) // _BATCH_ROWS)
    return np.sort(
        np.vstack(
            [np.argpartition(-block @ centroids.T, k - 1)[:, :k] for block in blocks]
        )
    )


def build_graph(vectors: np.ndarray, beam: int) -> np.ndarray:
    """Build the graph from random edges with two passes of greedy search, pruning and reverse edge insertion."""
    vectors, n = vectors.astype(np.float32), len(vectors)
    order = np.random.default_rng(0).permutation(n)
    offsets = np.random.default_rng(1).permutation(n - 1)[:DEGREE] + 1
    graph = order[(np.argsort(order)[:, None] + offsets) % n]
    for _ in range(2 if n > DEGREE + 1 else 0):
        candidates, _ = _greedy_search(vectors, vectors, graph, beam)
        graph = _robust_prune(vectors, np.hstack([graph, candidates]))
        graph = _robust_prune(
            vectors, np.hstack([graph, _reverse_edges(graph, _NUM_CANDIDATES)])
        )
    return graph


def edges_to_adjacency(
    sources: np.ndarray, targets: np.ndarray, n: int, max_degree: int
) -> np.ndarray:
    """Convert an edge list to a padded adjacency list, keeping the first ``max_degree`` edges of each source."""
    order = np.argsort(sources, kind="stable")
    sources, targets = sources[order], targets[order]
    slots = np.arange(len(sources)) - np.searchsorted(sources, sources)
    graph = np.full((n, min(max_degree, slots.max(initial=0) + 1)), -1)
    graph[sources[slots < max_degree], slots[slots < max_degree]] = targets[
        slots < max_degree
    ]
    return graph


def range_search(
    queries: np.ndarray,
    vectors: np.ndarray,
    graph: np.ndarray,
    threshold: float,
    beam: int,
    are_own: bool = False,
) -> np.ndarray:
    """Return a boolean mask per query of the vectors found with cosine similarity of at least ``threshold``.

    The number of hits is unbounded. Set ``are_own`` when the queries are the indexed vectors themselves, so that each
    search also expands the query's own node.
    """
    queries_f32 = queries.astype(np.float32)
    vectors_f32 = vectors.astype(np.float32)
    beam_ids, cosines = _greedy_search(queries_f32, vectors_f32, graph, beam)
    hits = np.zeros((len(queries), len(vectors)), bool)
    rows, slots = np.nonzero(cosines >= threshold - _MARGIN)
    hits[rows, beam_ids[rows, slots]] = True
    if are_own:
        np.fill_diagonal(hits, True)

    adjacency = np.zeros((len(vectors), len(vectors)), np.float32)
    sources, slots = np.nonzero(graph >= 0)
    adjacency[sources, graph[sources, slots]] = adjacency[
        graph[sources, slots], sources
    ] = 1
    seen, frontier = hits.copy(), hits.copy()
    while len(active := np.flatnonzero(frontier.any(axis=1))):
        expanded = np.flatnonzero(frontier.any(axis=0))
        reached = (
            frontier[np.ix_(active, expanded)].astype(np.float32) @ adjacency[expanded]
            > 0
        ) & ~seen[active]
        seen[active] |= reached
        rows, columns = np.nonzero(reached)
        in_range = (
            _pairwise_cosine_similarity(queries_f32, vectors_f32, active[rows], columns)
            >= threshold - _MARGIN
        )
        frontier = np.zeros_like(hits)
        frontier[active[rows[in_range]], columns[in_range]] = True
        hits |= frontier

    rows, columns = np.nonzero(hits)
    hits[rows, columns] = (
        _pairwise_cosine_similarity(queries, vectors, rows, columns) >= threshold
    )
    return hits


def _pairwise_cosine_similarity(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    cosines = np.empty(len(rows), queries.dtype)
    for start in range(0, len(rows), 4096):
        batch = slice(start, start + 4096)
        cosines[batch] = np.einsum(
            "ij,ij->i",
            queries.take(rows[batch], axis=0),
            vectors.take(columns[batch], axis=0),
        )
    return cosines


def _greedy_search(
    queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, beam: int
) -> tuple:
    """Run a beam search from the medoid until each query's ``beam`` nearest candidates have all been expanded."""
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    beam_ids = np.full((len(queries), beam), -1)
    cosines = np.full(beam_ids.shape, _SENTINEL_SCORE)
    beam_ids[:, 0], cosines[:, 0] = medoid, queries @ vectors[medoid]
    unexpanded = beam_ids >= 0
    # The graph's -1 padding indexes the extra last column, which is marked as already seen.
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, [medoid, -1]] = True
    while len(active := np.flatnonzero(unexpanded.any(axis=1))):
        best = np.where(unexpanded[active], cosines[active], _SENTINEL_SCORE).argmax(
            axis=1
        )
        unexpanded[active, best] = False
        neighbours = graph[beam_ids[active, best]]
        is_new = ~seen[active[:, None], neighbours]
        seen[active[:, None], neighbours] = True
        rows, slots = np.nonzero(is_new)
        neighbour_cosines = np.full(neighbours.shape, _SENTINEL_SCORE)
        neighbour_cosines[rows, slots] = _pairwise_cosine_similarity(
            queries, vectors, active[rows], neighbours[rows, slots]
        )
        top_k = np.argpartition(
            -np.hstack([cosines[active], neighbour_cosines]), beam - 1
        )[:, :beam]
        for current, new in (
            (beam_ids, np.where(is_new, neighbours, -1)),
            (cosines, neighbour_cosines),
            (unexpanded, is_new),
        ):
            current[active] = np.take_along_axis(
                np.hstack([current[active], new]), top_k, axis=1
            )
    return beam_ids, cosines


def _reverse_edges(graph: np.ndarray, max_degree: int) -> np.ndarray:
    """Return each vector's incoming edges, starting with the sources that rank it highest."""
    slots, sources = np.nonzero(graph.T >= 0)
    return edges_to_adjacency(graph[sources, slots], sources, len(graph), max_degree)


def _robust_prune(vectors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Select each vector's neighbours nearest first, skipping candidates occluded by an already selected neighbour."""
    graph = np.full((len(vectors), DEGREE), -1)
    for start in range(0, len(vectors), _BATCH_ROWS):
        node_ids = np.arange(start, min(start + _BATCH_ROWS, len(vectors)))
        rows = np.arange(len(node_ids))
        ids = np.sort(candidates[node_ids])
        candidate_vectors = vectors[ids]
        distances = np.maximum(
            1 - np.einsum("ijk,ik->ij", candidate_vectors, vectors[node_ids]), 0
        )
        distances[
            (ids < 0) | (ids == node_ids[:, None]) | (np.diff(ids, prepend=-1) == 0)
        ] = np.inf
        pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(
            0, 2, 1
        )
        for slot in range(DEGREE):
            nearest = distances.argmin(axis=1)
            graph[node_ids, slot] = np.where(
                distances[rows, nearest] < np.inf, ids[rows, nearest], -1
            )
            distances[_ALPHA**2 * pairwise_distances[rows, nearest] < distances] = (
                np.inf
            )
            distances[rows, nearest] = np.inf
    return graph
