"""Rule-based filtering of repetitive documents and per-host boilerplate, using only native Spark expressions.

Lines are normalised, hashed and counted over the distinct documents of their host. Lines above the frequency thresholds
are removed, and a document with too little remaining text is rejected. The filter decision shuffles only hashes and
line numbers; the texts are shuffled only if the caller uses them downstream.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loanlens.llm.expressions import (
    WORD_PATTERN,
    let,
    text_or_empty,
    total,
    split_words,
)
from loanlens.sources.workspace import materialize

_WINDOW_WORDS = 5
_SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`apply_quality_rules`.

    A line is boilerplate if it appears in more than ``max_line_documents`` distinct documents of a host, regardless of
    the host's size. A line of at most ``max_short_words`` words can recur by chance on a large host, so it must also
    appear in more than ``max_line_share`` of the host's documents.
    """

    min_words: int = 10
    max_repeated_percent: int = 20
    max_line_documents: int = 2
    max_line_share: float = 0.005
    min_share_left: float = 0.2
    max_short_words: int = 9


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Add text metrics, ``clean_text`` (the text without boilerplate) and the ``kept`` flag.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and duplicate
    an earlier line) and ``n_repeat_words`` (words inside five-word windows that occur twice or more). ``base_failed``
    flags texts that are too short or too repetitive, including null and empty ones. Any other document is kept
    unless removing its ``n_removed_lines`` leaves fewer than ``min_words`` or ``min_share_left`` of its words.

    Exact copies and duplicate rows count as one document, and rows with a null host are grouped as one host. The cost
    is O(n log n) in the text length. Existing columns with the output names are replaced, and empty input gives empty
    output.
    """
    doc_key = xxhash64(col(host_col), text_or_empty())
    # Temporarily rename the input columns by position to avoid collisions with internal column names.
    input_aliases = {name: f"column_{index}" for index, name in enumerate(docs.columns)}
    with_metrics = docs.select(
        "*", doc_key, _compute_text_metrics(text_or_empty())
    ).toDF(*input_aliases.values(), "key", "measures")
    joined = with_metrics.join(
        _find_boilerplate(docs, rules, host_col, doc_key), "key", "left"
    )

    n_words = col("measures.n_words")
    n_repeated = col("measures.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeated_percent * n_words
    )
    n_remaining = n_words - coalesce("removed_words", lit(0))
    too_few_remaining = (n_remaining < rules.min_words) | (
        n_remaining < rules.min_share_left * n_words
    )
    text = text_or_empty(input_aliases["text"])
    remaining_lines = let(split(text, "\n"), _drop_removed_lines)
    added_columns = {
        **{
            name: col("measures")[name]
            for name in with_metrics.schema["measures"].dataType.names
        },
        "base_failed": base_failed,
        "kept": ~base_failed & ~too_few_remaining,
        "n_removed_lines": coalesce(array_size("removed"), lit(0)).cast("long"),
        "clean_text": when(col("removed").isNull(), text).otherwise(
            array_join(remaining_lines, "\n")
        ),
    }
    columns = {
        name: col(alias) for name, alias in input_aliases.items()
    } | added_columns
    return joined.select(*[column.alias(name) for name, column in columns.items()])


def _drop_removed_lines(lines: Column) -> Column:
    return transform(
        array_except(sequence(lit(0), size(lines) - 1), "removed"), lambda i: lines[i]
    )


def _compute_text_metrics(text: Column) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOLS)),
            "n_dup_lines": let(
                lines_with_words,
                lambda lines: size(lines) - size(array_distinct(lines)),
            ),
            "n_repeat_words": let(_hash_windows(words), _count_repeated_window_words),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    return let(split_words(text), build_metrics)


def _hash_windows(words: Column) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    return transform(
        first_words,
        lambda word, i: xxhash64(
            word, *[words[i + k] for k in range(1, _WINDOW_WORDS)]
        ),
    )


def _count_repeated_window_words(hashes: Column) -> Column:
    """Count the words covered by repeated windows. Sorting makes duplicates adjacent, so the cost is O(n log n)."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(_WINDOW_WORDS)
        return total(
            transform(starts, lambda start, i: least(get(starts, i + 1) - start, width))
        )

    windows = transform(
        hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
    )
    all_distinct = size(array_distinct(hashes)) == size(hashes)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(windows), find_repeated_starts), count_covered_words)
    )


def _summarize_lines(text: Column, host_key: Column) -> Column:
    """Return the ``number``, ``n_words`` and host-specific hash ``line`` of every line that contains a word.

    Lines that differ only in case, whitespace or digits have the same hash.
    """

    def summarize_line(line: Column, line_number: Column) -> Column:
        return let(
            split_words(regexp_replace(lower(line), "[0-9]+", "0")),
            lambda words: struct(
                line_number.alias("number"),
                size(words).alias("n_words"),
                xxhash64(host_key, words).alias("line"),
            ),
        )

    return F.filter(
        transform(split(text, "\n"), summarize_line), lambda line: line["n_words"] > 0
    )


def _find_boilerplate(
    docs: DataFrame, rules: QualityRules, host_col: str, doc_key: Column
) -> DataFrame:
    """Return the ``removed`` line numbers and ``removed_words`` count for each document ``key`` with boilerplate."""
    host_key = xxhash64(col(host_col))
    summaries = docs.select(
        doc_key, host_key, _summarize_lines(text_or_empty(), host_key)
    ).toDF("key", "host", "lines")
    distinct_docs = materialize(summaries.distinct(), "lines")

    host_sizes = materialize(
        distinct_docs.groupBy("host").agg(count("*").alias("host_documents")), "hosts"
    )
    # Spark deduplicates numeric arrays by hashing, but struct arrays by pairwise comparison.
    long_line_hashes = F.filter(
        "lines", lambda line: line["n_words"] > rules.max_short_words
    )["line"]
    hashes_by_length = posexplode(
        array(
            array_except("lines.line", long_line_hashes),
            array_distinct(long_line_hashes),
        )
    )
    hashes = distinct_docs.select("host", hashes_by_length.alias("is_long", "hashes"))
    line_counts = hashes.select(
        "host", col("is_long").cast("boolean"), explode("hashes").alias("line")
    )
    line_counts = line_counts.groupBy("host", "line", "is_long").count()
    frequent_lines = line_counts.filter(col("count") > rules.max_line_documents).join(
        host_sizes, "host"
    )
    exceeds_max_share = col("count") > rules.max_line_share * col("host_documents")
    frequent_lines = frequent_lines.filter(col("is_long") | exceeds_max_share).select(
        "line"
    )

    # Also grouping by host gives the next join its own shuffle, where Spark can split partitions skewed by duplicates.
    removed_by_doc = (
        distinct_docs.select("host", "key", inline("lines"))
        .join(frequent_lines, "line")
        .groupBy("host", "key")
    )
    return removed_by_doc.agg(
        collect_list("number").alias("removed"), F.sum("n_words").alias("removed_words")
    ).drop("host")
