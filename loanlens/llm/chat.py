r"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role share a header, and every turn ends with an end-of-turn marker::

    ### user:
    Hello</turn>
    Are you there?</turn>
    ### assistant:
    Yes</turn>

In texts and roles, ``\`` is escaped as ``\b``, ``###`` as ``\h`` and ``</turn>`` as ``\e``; a line break in a role
is escaped as ``\n``. This prevents text from injecting a turn and guarantees a lossless round trip.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    greatest,
    lag,
    lead,
    length,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from loanlens.llm.expressions import let, text_or_empty
from loanlens.operators.joins import null_safe_join

TURNS_PER_SEGMENT = 256

_PAGE_CHARS = 512

_HEADER_START, _HEADER_END, _TURN_END = "### ", ":\n", "</turn>\n"

# Escape backslashes first, so that every backslash in the output starts one of these escape sequences.
_TEXT_ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "\\n"))


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows into one ``text`` per ``conv_id`` and ``segment``.

    ``loss_spans`` holds the ``start`` and exclusive ``end``, in code points, of each ``trained_role`` turn's text.
    Each segment covers ``turns_per_segment`` turn numbers, so very long conversations are distributed across tasks.
    Their segments all have ``is_split`` set and concatenate to the full conversation, regardless of segment size.

    A null text or role is treated as empty. Null turn numbers sort first; ties are broken by role and text and stay in
    one segment. Duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    segment = coalesce(
        floor(greatest(col("turn"), lit(0)) / turns_per_segment), lit(0)
    ).alias("segment")
    role = text_or_empty("role").alias("role")
    turn = struct("turn", role, text_or_empty("text").alias("text"))
    segments = turns.groupBy("conv_id", segment).agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    # Each segment only needs the previous segment's last role, so shuffle just one role per segment.
    last_roles = turns.groupBy("conv_id", segment).agg(
        F.max(struct("turn", role))["role"].alias("role")
    )
    window = Window.partitionBy("conv_id").orderBy("segment")
    adjacent = last_roles.select(
        "conv_id", "segment", lag("role").over(window), lead("role").over(window)
    )
    boundaries = adjacent.toDF("conv_id", "segment", "before", "after").dropna(
        "all", subset=["before", "after"]
    )
    segments = null_safe_join(segments, boundaries, ["conv_id", "segment"], "left")
    rendered = _render_blocks(
        _merge_consecutive_turns(col("turns"), col("before")), trained_role
    )
    return segments.select(
        "conv_id",
        "segment",
        coalesce("before", "after").isNotNull().alias("is_split"),
        rendered.alias("rendered"),
    ).select("conv_id", "segment", "is_split", "rendered.text", "rendered.loss_spans")


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn."""

    def parse_block(block: Column) -> Column:
        def extract_turns(parts: Column) -> Column:
            role = _unescape(
                parts[0].substr(lit(1), length(parts[0]) - 1), _ROLE_ESCAPES
            )
            bodies = let(
                F.split(parts[1], _TURN_END),
                lambda chunks: F.slice(chunks, 1, F.size(chunks) - 1),
            )
            return transform(
                bodies,
                lambda body: struct(role.alias("role"), _unescape(body).alias("text")),
            )

        return let(F.split(block, "\n", 2), extract_turns)

    return flatten(
        transform(
            F.filter(F.split(text, _HEADER_START), lambda block: block != ""),
            parse_block,
        )
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated in order."""

    def extract_from_pages(pages: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first_page = floor(span["start"] / _PAGE_CHARS)
            last_page = floor(span["end"] / _PAGE_CHARS)
            page_text = array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return _unescape(
                page_text.substr(
                    span["start"] % _PAGE_CHARS + 1, span["end"] - span["start"]
                )
            )

        return array_join(transform(loss_spans, extract_span), "")

    # Spark locates a code point by scanning from the start of the string, so split it into fixed-size pages first.
    pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return let(pages, extract_from_pages)


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute one row of counts and checksums per formatted conversation, for auditing against the source.

    ``turns_sha256`` hashes role, line feed, text and line feed for each of the ``n_turns`` turns. ``loss_chars`` and
    ``loss_sha256`` describe the text covered by the loss mask. The hash cannot be combined from partial results, so
    this is the only step that collects all segments of a split conversation in one task.
    """
    segment = struct("segment", "text", "loss_spans")
    unsplit = formatted.filter(~col("is_split")).select(
        "conv_id", array(segment).alias("parts")
    )
    split = (
        formatted.filter("is_split")
        .groupBy("conv_id")
        .agg(sort_array(collect_list(segment)).alias("parts"))
    )

    text = array_join("parts.text", "")
    loss_text = array_join(
        transform(
            "parts", lambda part: extract_loss_text(part["text"], part["loss_spans"])
        ),
        "",
    )
    parsed = unsplit.union(split).select(
        "conv_id",
        parse_turns(text).alias("turns"),
        loss_text.alias("loss"),
        length(text).alias("n_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        col("n_chars").cast("long").alias("formatted_chars"),
    )


def _escape(text: Column, escapes: tuple = _TEXT_ESCAPES) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), escapes, text
    )


def _unescape(text: Column, escapes: tuple = _TEXT_ESCAPES) -> Column:
    return _escape(text, tuple((escaped, raw) for raw, escaped in reversed(escapes)))


def _merge_consecutive_turns(turns: Column, prev_role: Column) -> Column:
    """Group sorted turns into ``role`` and ``texts`` blocks. ``goes_on`` flags a first block matching ``prev_role``."""

    def build_blocks(starts: Column) -> Column:
        def build_block(start: Column, block_index: Column) -> Column:
            role = turns[start]["role"]
            end = coalesce(get(starts, block_index + 1), F.size(turns))
            texts = F.slice(turns, start + 1, end - start)["text"]
            continues = (start == 0) & role.eqNullSafe(prev_role)
            return struct(
                role.alias("role"), texts.alias("texts"), continues.alias("goes_on")
            )

        return transform(starts, build_block)

    indices = sequence(lit(0), F.size(turns) - 1)
    return let(
        F.filter(
            indices, lambda i: ~turns[i]["role"].eqNullSafe(get(turns, i - 1)["role"])
        ),
        build_blocks,
    )


def _render_blocks(blocks: Column, trained_role: str) -> Column:
    """Render blocks into a struct of ``text`` and ``loss_spans``."""

    def to_fragment(text: Column, is_trained: Column) -> Column:
        return struct(text.alias("text"), is_trained.alias("is_trained"))

    def render_block(block: Column) -> Column:
        header = concat(
            lit(_HEADER_START), _escape(block["role"], _ROLE_ESCAPES), lit(_HEADER_END)
        )
        is_trained = block["role"] == trained_role
        bodies = transform(
            block["texts"],
            lambda t: to_fragment(concat(_escape(t), lit(_TURN_END)), is_trained),
        )
        return array_prepend(
            bodies,
            to_fragment(when(block["goes_on"], "").otherwise(header), lit(False)),
        )

    def to_loss_span(fragment: Column, end: Column) -> Column:
        start = end - length(fragment["text"])
        return when(
            fragment["is_trained"],
            struct(start.alias("start"), (end - len(_TURN_END)).alias("end")),
        )

    def concat_fragments(fragments: Column) -> Column:
        ends = _prefix_sums(
            transform(fragments, lambda fragment: length(fragment["text"])),
            F.size(fragments),
        )
        spans = array_compact(zip_with(fragments, ends, to_loss_span))
        return struct(
            array_join(fragments["text"], "").alias("text"), spans.alias("loss_spans")
        )

    return let(flatten(transform(blocks, render_block)), concat_fragments)


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending to an array instead would copy it once per element."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            sums,
            lambda partial_sum, i: partial_sum
            + coalesce(get(sums, i - stride), lit(0)),
        )

    return aggregate(sequence(lit(0), length(F.bin(size)) - 1), values, scan_step)
