"""Tests for SimHash fingerprints, pigeonhole search and connected components against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
import xxhash

from loanlens.llm import components, pigeonhole, queries, simhash
from loanlens.sources.workspace import materialize, create_small_df
from tests.llm.corpus import (
    make_edge_case_documents,
    make_documents,
    generate_text,
    reference_connected_components,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    pairs = combinations(fingerprints.items(), 2)
    return reference_connected_components(
        fingerprints,
        [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance],
    )


def make_clustered_fingerprints(seed):
    """Generate clusters, one much larger than the rest, by random bit flips from centres whose top 16 bits copy the low 16."""
    rng, fingerprints = random.Random(seed), set()
    for size in (600, 40, 40, *[3] * 60):
        centre = rng.getrandbits(48)
        cluster = [centre | (centre & 0xFFFF) << 48]
        for _ in range(size):
            cluster.append(
                rng.choice(cluster[:30])
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
        fingerprints.update(cluster)
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


def test_report_matches_brute_force(spark, sample_dir, sample_documents):
    expected = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in sample_documents
    }
    groups = reference_groups(expected)
    rows = queries.simhash_groups(spark, sample_dir).collect()
    assert sorted(rows) == [
        (doc_id, f"{expected[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(expected)
    ]
    assert len(set(groups.values())) < len(rows)


def test_assigns_group_to_every_edge_case_document(spark):
    docs = make_edge_case_documents(spark)
    expected = {
        row.doc_id: reference_fingerprint(row.text)
        for row in docs.collect()
        if row.doc_id is not None
    }
    groups = reference_groups(expected) | {None: 0}
    rows = simhash.find_near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count() and groups[2] == 0
    for row in rows:
        assert (row.fingerprint % 2**64, row.component_id) == (
            expected.get(row.doc_id, 0),
            groups[row.doc_id],
        )


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_text(1, 2000)
    docs = make_documents(
        spark,
        [
            text,
            text.upper(),
            text + " end",
            generate_text(2),
            generate_text(2),
            generate_text(3),
        ],
        [7, 3, 9, 5, 5, None],
    )
    deduped = simhash.drop_near_duplicates(docs.selectExpr("*", "'extra' AS number"))
    assert deduped.columns == [*docs.columns, "number"]
    assert sorted(str(row.doc_id) for row in deduped.collect()) == ["3", "5", "None"]


@pytest.mark.parametrize("distance, parts", [(3, 2), (3, 3), (3, 4), (5, 3), (0, 2)])
def test_probes_cover_every_pair_within_hamming_distance(distance, parts):
    values = make_clustered_fingerprints(parts)
    bits = pigeonhole.unpack_bits(values).astype(float)
    partitioning = pigeonhole.BitPartitioning(
        pigeonhole.group_correlated_bits(bits.T @ bits, len(values), parts), distance
    )
    histograms = np.array(
        [
            np.bincount(block, minlength=1 << 16)
            for block in partitioning.block_values(values)
        ]
    )
    probe_generator = pigeonhole.ProbeGenerator(partitioning, histograms)
    assert sorted(sum(partitioning.partitions, [])) == list(range(64))
    assert (
        probe_generator.thresholds(values).sum(axis=0) == distance - parts + 1
    ).all()

    probes = {
        (part, *probe)
        for part, keys, query_values in probe_generator.probes(values)
        for probe in zip(keys, query_values)
    }
    within_distance = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= distance
    )
    for left, right in values[np.argwhere(within_distance)]:
        assert any(
            (part, right & mask, left) in probes
            for part, mask in enumerate(partitioning.masks)
        )


def test_correlated_bits_share_partition_with_lower_threshold():
    rng = np.random.default_rng(0)
    every_fourth_bit = 0x1111111111111111
    values = (
        rng.integers(-(2**63), 2**63, 20_000) & ~every_fourth_bit
        | rng.integers(0, 2, 20_000) * every_fourth_bit
    )
    bits = pigeonhole.unpack_bits(values).astype(float)
    partitioning = pigeonhole.BitPartitioning(
        pigeonhole.group_correlated_bits(bits.T @ bits, len(values), 4), 3
    )
    histograms = np.array(
        [
            np.bincount(block, minlength=1 << 16)
            for block in partitioning.block_values(values)
        ]
    )
    thresholds = pigeonhole.ProbeGenerator(partitioning, histograms).thresholds(values)
    assert partitioning.masks[0] == every_fourth_bit
    assert (thresholds[0] == -1).all() and (thresholds.max(axis=0) == 1).all()


def test_skewed_bucket_preserves_connectivity(spark, as_if_large):
    values = make_clustered_fingerprints(0).tolist()
    nodes = create_small_df(
        spark, [(value,) for value in values], "node long"
    ).repartition(3)
    edges = simhash.find_hamming_edges(nodes).collect()
    assert reference_connected_components(values, edges) == reference_groups(
        {value: value % 2**64 for value in values}
    )
    assert len(edges) < 4 * len(values)


def test_skewed_candidates_are_balanced_across_tasks(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": 32})
    flip_masks = np.bitwise_or.reduce(
        1 << np.random.default_rng(0).integers(0, 63, (62_000, 4)), axis=1
    )
    cluster = np.unique(flip_masks ^ 0x5DEECE66D1234567)[:50_000]
    nodes = materialize(spark.createDataFrame(pa.table({"node": cluster})))
    candidate_counts = simhash.join_candidate_tiles(nodes).select(
        spark_partition_id().alias("task"), F.size("candidates").alias("n")
    )
    task_loads = [
        load for _, load in candidate_counts.groupBy("task").sum("n").collect()
    ]
    assert (
        len(cluster) == 50_000
        and sum(task_loads) > 10**8
        and max(task_loads) < 2.5 * sum(task_loads) / 32
    )


def test_connected_components_of_long_chain_and_star(spark, as_if_large):
    chain = random.Random(0).sample(range(-200, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1000, 1200)],
        (5000, 5000),
        (1001, 2000),
    ]
    actual = components.connected_components(
        create_small_df(spark, edges, components.EDGE_SCHEMA).repartition(4)
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_bounded_memory_contraction_preserves_connectivity(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 50)
    edges = np.random.default_rng(0).integers(0, 900, (40, 2, 15))
    batches = list(components.contract_edge_batches(map(tuple, edges)))
    star_edges = [
        (row["node"], row["parent"]) for batch in batches for row in batch.to_pylist()
    ]
    assert len(batches) > 1
    assert reference_connected_components(
        range(900), star_edges
    ) == reference_connected_components(range(900), zip(*np.hstack(edges).tolist()))
