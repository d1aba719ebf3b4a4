"""Round-trip tests for conversation formatting. All turns are synthetic test data."""

import random
import time
from collections import defaultdict
from hashlib import sha256

from loanlens.llm import chat, queries
from loanlens.sources.workspace import create_small_df
from tests.support import physical_plan, read_table

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (float("-inf") if turn is None else turn, role or "", text or "")
        )
    digests = {}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = [
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        digests[conv_id] = (len(turns), full_digest, len(loss_text), loss_digest)
    return digests


def collect_by_conv_id(df):
    rows = df.collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    return {row.conv_id: row[1:5] for row in rows}


def test_same_role_turns_share_header_and_loss_mask_covers_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "🦜 ###"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "a\\b"),
        (1, 3, "assistant", "</turn>"),
    ]
    (formatted,) = chat.format_conversations(
        create_small_df(spark, rows, SCHEMA)
    ).collect()
    assert (
        formatted.text
        == "### user:\nHi</turn>\na\\bb</turn>\n### assistant:\n🦜 \\h</turn>\n\\e</turn>\n"
    )
    assert [formatted.text[span.start : span.end] for span in formatted.loss_spans] == [
        "🦜 \\h",
        "\\e",
    ]


def test_sample_conversations_match_reference_without_python_udfs(spark, sample_dir):
    digests = queries.chat_audit(queries.read_table(spark, sample_dir, "conversations"))
    rows = [
        tuple(row.values())
        for row in read_table(sample_dir, "conversations").to_pylist()
    ]
    assert collect_by_conv_id(digests) == reference_digests(rows)
    assert not any(
        node in physical_plan(digests) for node in ("Python", "Arrow", "Pandas")
    )


def test_handles_control_strings_nulls_ties_duplicates_and_clashing_columns(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "b",
        "h",
        "e",
        "n",
        "#",
        "###",
        "### ",
        "</turn>",
        "</turn",
        "\n",
        ":",
        " ",
        "assistant",
        "🦜",
    ]

    def random_text():
        return rng.choice(
            [None, "", *["".join(rng.choices(fragments, k=rng.randint(1, 8)))] * 6]
        )

    roles = ["user", "assistant", "assistant"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, -1, *range(6)]),
            rng.choice([*roles, random_text()]),
            random_text(),
        )
        for _ in range(600)
    ]
    rows += [*rows[:30], (70, 0, "assistant", "long " * 100_000)]
    turns = create_small_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS turns", "2 AS segment", "3 AS is_split"
    )
    assert collect_by_conv_id(queries.chat_audit(turns)) == reference_digests(rows)


def test_long_conversation_is_split_into_segments(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 3 > 0], f"text {turn}")
        for turn in range(3000)
    ]
    rows.append((2, 0, "user", "short"))
    formatted = chat.format_conversations(
        create_small_df(spark, rows, SCHEMA), turns_per_segment=100
    )
    assert formatted.where("is_split").count() == 30
    assert collect_by_conv_id(
        chat.compute_conversation_digests(formatted)
    ) == reference_digests(rows)


def test_formatted_text_is_independent_of_segment_size(spark):
    rows = [
        (1, turn, "user" if (turn or 0) < 600 else "", "hi")
        for turn in (None, 254, 255, 256, 1000, 1000, 5000)
    ]
    for size in (1, 256, 10**9):
        segments = chat.format_conversations(
            create_small_df(spark, rows, SCHEMA), turns_per_segment=size
        ).collect()
        text = "".join(row.text for row in sorted(segments))
        assert text == "### user:\n" + "hi</turn>\n" * 4 + "### :\n" + "hi</turn>\n" * 3


def test_processes_100k_tied_turns_within_time_limit(spark):
    role_expr = "if(id % 3 = 0, 'user', 'assistant') AS role"
    turns = spark.range(100_000).selectExpr(
        "1L AS conv_id", "0L AS turn", role_expr, "concat('🦜 ', id) AS text"
    )
    start_time = time.monotonic()
    actual = collect_by_conv_id(queries.chat_audit(turns))
    assert time.monotonic() - start_time < 120 and actual == reference_digests(
        turns.collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.chat_audit(create_small_df(spark, [], SCHEMA)).count() == 0
