"""Test the compiled tokenizer and Viterbi search against the reference libraries."""

import struct
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanlens.llm import pieces, queries, tokens, transducer
from loanlens.llm.arrays import to_list_array
from loanlens.sources.workspace import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_documents, generate_text
from tests.support import physical_plan

FRAGMENTS = [
    *"'srvlemtdA1 \n!.é汉İΣ▁\0",
    "e\u0301",
    "ing",
    "the",
    "    ",
    "<|endoftext|>",
    "<|",
    "a" * 70,
    "ab" * 70,
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def word_bpe(vocabulary):
    definition = Path(vocabulary(tokens.WORD_BPE)).read_bytes()
    reference = Tokenizer.from_buffer(definition)
    return (
        transducer.TokenTransducer(definition),
        lambda text: reference.encode(text or "", add_special_tokens=False).ids,
    )


@pytest.fixture(scope="module")
def piece_bpe(vocabulary):
    definition = Path(vocabulary(pieces.PIECE_BPE)).read_bytes()
    return pieces.PieceModel(definition), SentencePieceProcessor(model_proto=definition)


def split_ids_by_text(ids, offsets):
    return to_list_array(ids, offsets).to_pylist()


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_transducer_matches_reference_tokenizer(word_bpe, texts):
    tokenizer, reference_encode = word_bpe
    assert split_ids_by_text(*tokenizer.encode(texts)) == [
        reference_encode(text) for text in texts
    ]
    assert tokenizer.count(texts).tolist() == [
        len(reference_encode(text)) for text in texts
    ]


def test_encodes_words_spanning_thousands_of_chunks(word_bpe):
    tokenizer, reference_encode = word_bpe
    texts = [
        "x" + "!" * 200_000,
        "abc" * 40_000,
        generate_text(0, 20_000).replace(" ", ""),
        "汉字" * 9000,
    ]
    assert split_ids_by_text(*tokenizer.encode(texts)) == [
        reference_encode(text) for text in texts
    ]


def test_transition_cache_eviction_does_not_change_tokens(word_bpe, monkeypatch):
    tokenizer, reference_encode = word_bpe
    monkeypatch.setattr(transducer, "_MAX_TRANSITIONS", 10)
    for seed in range(3):
        assert split_ids_by_text(*tokenizer.encode([generate_text(seed)])) == [
            reference_encode(generate_text(seed))
        ]


def test_rejects_unsupported_tokenizer_type(spark, vocabulary):
    with pytest.raises(ValueError, match="word ends"):
        tokens.count_tokens(
            make_edge_case_documents(spark), vocabulary("byte_bpe_50k.json")
        )


def test_token_counts_on_sample_documents(
    spark, sample_dir, sample_documents, word_bpe
):
    counts = {
        row["doc_id"]: (len(row["text"].encode()), len(word_bpe[1](row["text"])))
        for row in sample_documents
    }
    expected = [
        (doc_id, n_bytes, n_tokens, n_tokens > 2048)
        for doc_id, (n_bytes, n_tokens) in sorted(counts.items())
    ]
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == expected


def test_token_counts_on_edge_case_documents_use_single_udf_call(spark, word_bpe):
    counts_df = tokens.count_tokens(make_edge_case_documents(spark), limit=2)
    assert physical_plan(counts_df).count("on_texts(") == 1
    for row in counts_df.collect():
        n_tokens = len(word_bpe[1](row.text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len((row.text or "").encode()),
            n_tokens,
            n_tokens > 2,
        )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, word_bpe):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert tokens.count_tokens(invalid_utf8_df).select("n_tokens").first()[0] == len(
        word_bpe[1]("a\ufffdb")
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_viterbi_matches_sentencepiece_and_round_trips(piece_bpe, texts):
    model, reference = piece_bpe
    ids = to_list_array(*model.encode(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_unigram_model_selects_highest_scoring_path():
    def encode_proto_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    # Serialize a minimal SentencePiece model protobuf by hand.
    rng = np.random.default_rng(0)
    vocab_pieces = [*"▁abc", "ab", "bc", "ca", "abc", "▁a", "▁ab", "cab", "aa", "bca"]
    entries = [
        ("<unk>", 0.0, 2),
        *[(piece, -rng.uniform(1, 6), 1) for piece in vocab_pieces],
    ]
    definition = b"".join(
        encode_proto_field(
            1,
            encode_proto_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for piece, score, piece_type in entries
    )
    texts = ["".join(rng.choice(list("abc abc?"), 12)) for _ in range(200)] + [
        "??",
        "?",
    ]
    reference = SentencePieceProcessor(model_proto=definition)
    model = pieces.PieceModel(definition)
    for ids, text in zip(split_ids_by_text(*model.encode(texts)), texts):
        # Paths with the same pieces in a different order have equal scores, so either is valid.
        expected = reference.encode(text)
        assert sorted(ids) == sorted(expected) and reference.decode(
            ids
        ) == reference.decode(expected)


def test_sample_documents_round_trip(spark, sample_dir, sample_documents, piece_bpe):
    expected = {
        row["doc_id"]: piece_bpe[1].encode(row["text"]) for row in sample_documents
    }
    rows = queries.sentencepiece_round_trip(spark, sample_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == expected
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in rows)


def test_edge_case_documents_round_trip(spark, piece_bpe):
    codec = pieces.PieceCodec(spark)
    rows = codec.decode(codec.encode(make_edge_case_documents(spark))).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        assert (row.ids, row.decoded) == (
            piece_bpe[1].encode(row.text or ""),
            row.text or "",
        )


def test_decode_skips_null_control_and_out_of_range_ids(spark, piece_bpe):
    word_ids = piece_bpe[1].encode("hello")
    ids_df = create_small_df(
        spark,
        [(None,), ([],), ([1, *word_ids, None, -5, 99_999, 2],)],
        "ids array<long>",
    )
    assert [
        row.decoded for row in pieces.PieceCodec(spark).decode(ids_df).collect()
    ] == ["", "", "hello"]
