"""Tests that packing places every token exactly once, without gaps, in a near-minimal number of sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, concat_ws, lit, sha2, unhex
from tokenizers import Tokenizer

from loanlens.llm import packing, queries
from loanlens.llm.configurations import plan_sequences, solve_fractional
from loanlens.llm.tokens import WORD_BPE
from loanlens.sources.workspace import create_small_df
from tests.llm.corpus import make_edge_case_documents
from tests.support import physical_plan, total_shuffle_bytes


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary(WORD_BPE))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("scale", [1, 40, 10**9])
def test_plan_places_every_piece_and_is_near_optimal(scale):
    lengths = np.random.default_rng(0).lognormal(4, 0.9, 3000).astype(int) % 256 + 1
    histogram = {length: n * scale for length, n in Counter(lengths.tolist()).items()}
    plan = plan_sequences(histogram, 256)
    placed = Counter()
    for configuration, n_sequences in plan.items():
        assert sum(configuration) <= 256
        for length in configuration:
            placed[length] += n_sequences
    assert placed == histogram
    assert plan.total() <= 1.004 * scale * lengths.sum() / 256 + 1


def test_linear_program_outperforms_best_fit_decreasing():
    # Best-fit decreasing pairs the 40s and needs 1,167 sequences; 40 + 30 + 30 fills exactly 1,000.
    demand = np.zeros(101, np.int64)
    demand[[40, 30]] = 1000, 2000
    assert sum(solve_fractional(demand).values()) == pytest.approx(1000)
    assert plan_sequences({40: 1000, 30: 2000}, 100) == {(40, 30, 30): 1000}


def test_report_matches_reference_pieces_and_is_near_optimal(
    spark, sample_dir, sample_documents, ids_of
):
    expected = []
    for row in sample_documents:
        ids = ids_of(row["text"])
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_ids = ids[start : start + 2048]
            expected.append(
                (
                    row["doc_id"],
                    piece,
                    start,
                    len(piece_ids),
                    zlib.crc32(piece_ids.tobytes()),
                )
            )
    rows = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_gapless_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048 + 1
    )


def test_sequences_preserve_token_ids_of_edge_case_documents(spark, ids_of):
    docs = make_edge_case_documents(spark)
    packed = packing.pack_pieces(
        packing.split_documents(docs, capacity=64), capacity=64
    )
    rows = packed.collect()
    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    assert count_gapless_sequences(rows, 64) == len(sequences)
    expected = {row.doc_id: ids_of(row.text) for row in docs.collect()}
    assert sum(row.length for row in rows) == sum(
        len(ids_of(row.text)) for row in docs.collect()
    )
    for row in rows:
        actual_ids = np.frombuffer(sequences[row.sequence_id], "<u4")[
            row.offset : row.offset + row.length
        ]
        assert (
            actual_ids.tolist()
            == expected[row.doc_id][row.start : row.start + 64].tolist()
        )


def test_handles_skewed_lengths_and_column_name_collisions(spark, as_if_large):
    rows = [
        (i % 5000, 0, 7 if i % 3 else 1 + i % 30, "a", "b", "c") for i in range(9000)
    ]
    pieces = create_small_df(
        spark,
        rows,
        "doc_id long, piece int, length long, block string, row string, offset string",
    )
    packed = packing.pack_pieces(pieces, capacity=30).collect()
    assert sorted(row[:5] for row in packed) == sorted(row[:5] for row in rows)
    count_gapless_sequences(packed, 30)


@pytest.mark.parametrize("n_tasks, shuffle_partitions", [(1, 4), (7, 50), (70, 4)])
def test_token_ids_are_not_shuffled_or_sorted(
    spark, as_if_large, configure, n_tasks, shuffle_partitions
):
    configure({"spark.sql.shuffle.partitions": shuffle_partitions})
    # Use hash digests as token IDs because shuffle compression cannot shrink them.
    ids = concat(
        *[unhex(sha2(concat_ws("-", "id", lit(part)), 512)) for part in range(32)]
    )
    pieces = spark.range(6000, numPartitions=n_tasks).select(
        col("id").alias("doc_id"),
        lit(0).alias("piece"),
        (col("id") % 30 + 1).alias("length"),
        ids.alias("ids"),
    )
    shuffle_bytes_before = total_shuffle_bytes(spark)
    packed_df = packing.pack_pieces(pieces, capacity=30)
    rows = packed_df.collect()
    assert "Sort" not in physical_plan(packed_df)
    assert (
        total_shuffle_bytes(spark) - shuffle_bytes_before
        < sum(len(row.ids) for row in rows) / 20
    )
    assert sorted(row[:4] for row in rows) == sorted(pieces.collect())
    assert (
        count_gapless_sequences(rows, 30)
        <= 1.005 * sum(row.length for row in rows) / 30
    )


def test_packing_leaves_session_state_unchanged(spark):
    def get_session_state():
        return spark.catalog.listTables(), spark.conf.get(
            "spark.sql.maxConcurrentOutputFileWriters"
        )

    state_before = get_session_state()
    packed = packing.pack_pieces(
        create_small_df(
            spark, [(None, 0, 3)] * 2, "doc_id long, piece int, length int"
        ),
        6,
    )
    assert get_session_state() == state_before
    assert count_gapless_sequences(packed.collect(), 6) == 1


@pytest.mark.parametrize("length", [None, 0, 31])
def test_invalid_length_raises_value_error(spark, length):
    with pytest.raises(ValueError, match="between 1 and 30"):
        packing.pack_pieces(
            create_small_df(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            capacity=30,
        )
