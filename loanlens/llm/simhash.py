"""Near-duplicate document detection by the Hamming distance between SimHash fingerprints.

Texts are read once. All later stages work on distinct fingerprints, so exact duplicates cost one row. The search is
exact: see :mod:`loanlens.llm.pigeonhole`. Skewed buckets are split into tiles that are probed separately, and each task
contracts its verified edges before emitting them, so a group of near-duplicates is never materialized as all its pairs.
"""

from collections.abc import Callable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from loanlens.llm.components import (
    EDGE_SCHEMA,
    assign_component_ids,
    contract_edge_batches,
)
from loanlens.llm.pigeonhole import (
    BITS,
    BLOCK_BITS,
    BitPartitioning,
    ProbeGenerator,
    unpack_bits,
    group_correlated_bits,
    choose_partition_count,
)
from loanlens.llm.tasks import CachedBroadcast, map_texts
from loanlens.operators.joins import lookup_join
from loanlens.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42

# Approximate number of fingerprints per tile. Each tile of a bucket is one row of the index.
_TILE_SIZE = 128

_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of a text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle, and a text without words has the fingerprint 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, start, None) for start in range(width)])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and empty texts have the fingerprint 0 and are matched like any
    other. Duplicate rows are all returned. Rows with a null ``doc_id`` are matched too, but ``component_id`` is null
    only if the component has no other id. Long texts are not truncated, other columns are ignored, and empty input
    gives empty output.
    """

    def fingerprint_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    doc_fingerprints = materialize(
        docs.select("doc_id", map_texts(fingerprint_batch, "long").alias("node")),
        "fingerprints",
    )
    nodes = materialize(
        doc_fingerprints.groupBy("node").agg(F.min("doc_id").alias("id")),
        "distinct-fingerprints",
    )
    components = materialize(
        assign_component_ids(
            find_hamming_edges(nodes.select("node"), max_distance), nodes
        ),
        "groups",
    )
    return doc_fingerprints.join(components, "node").select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each near-duplicate group.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are kept unchanged.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        col("doc_id").isNotNull()
    )
    id_stats = groups.groupBy("doc_id").agg(
        bool_or(col("doc_id") == col("component_id")).alias("stays"),
        count("*").alias("n_rows"),
    )
    duplicate_ids = materialize(
        id_stats.filter(~col("stays") | (col("n_rows") > 1)).drop("n_rows"),
        "duplicates",
    )
    unique_docs = lookup_join(
        docs, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicate_ids.filter("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    ranked_docs = lookup_join(docs, repeated_ids, ["doc_id"], "left_semi").select(
        struct("*").alias("row"),
        row_number().over(Window.partitionBy("doc_id").orderBy("text")).alias("number"),
    )
    return unique_docs.union(ranked_docs.filter(col("number") == 1).select("row.*"))


def find_hamming_edges(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node``.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    """

    def verify_candidates(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        candidates = batch["candidates"].flatten().to_numpy()
        queries = np.repeat(
            batch["node"].to_numpy(),
            pc.list_value_length(batch["candidates"]).to_numpy(),
        )
        is_match = (
            np.bitwise_count((queries ^ candidates).view(np.uint64)) <= max_distance
        ) & (candidates < queries)
        return queries[is_match], candidates[is_match]

    candidate_tiles = join_candidate_tiles(nodes, max_distance)
    return candidate_tiles.mapInArrow(
        lambda batches: contract_edge_batches(map(verify_candidates, batches)),
        EDGE_SCHEMA,
    )


def join_candidate_tiles(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Join each ``node`` to every tile of ``candidates`` that it must be compared with.

    This is a salted join: probes of a skewed bucket are replicated to each of its tiles, and the tile is part of the
    join key. The bucket's comparisons are therefore distributed over as many tasks as it has tiles.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("the distance must be between 0 and 15 bits")
    partitioning = _fit_bit_partitioning(nodes, max_distance)
    probe_generator = CachedBroadcast(
        nodes.sparkSession,
        ProbeGenerator(partitioning, _compute_block_histograms(nodes, partitioning)),
    )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, keys, queries in probe_generator.value.probes(
                batch["node"].to_numpy()
            ):
                yield pa.record_batch(
                    [np.full(len(keys), part, np.int32), keys, queries],
                    ["part", "key", "node"],
                )

    tiles, skewed_buckets = _build_tiled_index(nodes, partitioning)
    probes = nodes.mapInArrow(generate_probes, "part int, key long, node long").join(
        skewed_buckets, ["part", "key"], "left"
    )
    exploded_tile = explode(sequence(lit(0), coalesce("n_tiles", lit(1)) - 1)).alias(
        "tile"
    )
    # The comparisons are CPU-heavy for their data size, so repartition explicitly to stop AQE from coalescing.
    join_keys = ["part", "key", "tile"]
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_probes = probes.select("part", "key", "node", exploded_tile).repartition(
        n_partitions, *join_keys
    )
    candidate_tiles = salted_probes.join(
        tiles.repartition(n_partitions, *join_keys), join_keys
    )
    # An edge can be found from either endpoint, so each fingerprint only needs to be compared with smaller ones.
    return candidate_tiles.filter(col("smallest") < col("node")).select(
        "node", "candidates"
    )


def _build_tiled_index(
    nodes: DataFrame, partitioning: BitPartitioning
) -> tuple[DataFrame, DataFrame]:
    """Return the inverted index, and ``n_tiles`` for the buckets that have more than one tile.

    The index stores the fingerprints of each ``part`` and ``key`` as a bounded list of ``candidates`` per ``tile``.
    """
    bucket_keys = array(
        *[col("node").bitwiseAND(lit(mask).cast("long")) for mask in partitioning.masks]
    )
    entries = nodes.select("node", posexplode(bucket_keys).alias("part", "key"))
    tile_counts = entries.groupBy("part", "key").agg(
        ceil(count("*") / _TILE_SIZE).alias("n_tiles")
    )
    skewed_buckets = materialize(
        tile_counts.filter(col("n_tiles") > 1), "crowded-buckets"
    )
    tile = pmod(xxhash64("node"), coalesce("n_tiles", lit(1))).alias("tile")
    entries_by_tile = entries.join(skewed_buckets, ["part", "key"], "left").groupBy(
        "part", "key", tile
    )
    tiles = entries_by_tile.agg(
        collect_list("node").alias("candidates"), F.min("node").alias("smallest")
    )
    return materialize(tiles, "tiles"), skewed_buckets


def _fit_bit_partitioning(nodes: DataFrame, max_distance: int) -> BitPartitioning:
    def count_bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
        bits = unpack_bits(fingerprints).astype(float)
        return np.append(bits.T @ bits, len(bits)).astype(np.int64)

    totals = _sum_count_vectors(nodes, count_bit_cooccurrences, BITS * BITS + 1)
    n = int(totals[-1])
    return BitPartitioning(
        group_correlated_bits(
            totals[:-1].reshape(BITS, BITS), n, choose_partition_count(n, max_distance)
        ),
        max_distance,
    )


def _compute_block_histograms(
    nodes: DataFrame, partitioning: BitPartitioning
) -> np.ndarray:
    def count_block_values(fingerprints: np.ndarray) -> np.ndarray:
        blocks = partitioning.block_values(fingerprints)
        return np.concatenate(
            [np.bincount(values, minlength=1 << BLOCK_BITS) for values in blocks]
        )

    return _sum_count_vectors(
        nodes, count_block_values, len(partitioning.blocks) << BLOCK_BITS
    ).reshape(-1, 1 << BLOCK_BITS)


def _sum_count_vectors(
    nodes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], n_cells: int
) -> np.ndarray:
    """Sum a vector of ``n_cells`` counts over all fingerprints. Only the totals are collected to the driver."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["node"].to_numpy()) for batch in batches),
            np.zeros(n_cells, np.int64),
        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch([cells, counts[cells]], ["cell", "n"])

    cell_totals = (
        nodes.mapInArrow(aggregate_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(n_cells, np.int64)
    totals[cell_totals["cell"].to_numpy()] = cell_totals["n"].to_numpy()
    return totals
