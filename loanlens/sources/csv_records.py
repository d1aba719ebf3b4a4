"""Parse CSV records from files that may be split at any line boundary, using only native Spark expressions.

Lines end in LF or CRLF; a lone CR and a backslash are literal characters. A valid *record* has the field count expected
for its file, and each field either contains no double quotes or is fully quoted with inner quotes doubled. A record may
span multiple lines if every line break is inside quotes. If candidate records overlap, the earlier takes precedence.
All remaining lines are rejected individually.

Most lines are *complete*: valid single-line records. They are split into fields once, in the task that reads them, and
are never shuffled. An initial scan only counts fields and extracts the other lines as *fragments*. A multiline record
starts at an *odd-quote* line (one with an odd number of quotes) and ends at the next one. An odd-quote line is a
*terminator* (the ``dead_end`` column) if the lines from it to the next odd-quote line do not form a valid record. No
record is open after a terminator, and subsequent odd-quote lines alternately open and close records. Terminators are
detected with running totals within each input split, and one summary row per split propagates the totals across the
file. However corrupt a file is, no window partition or group holds more than one split or one record.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    replace,
    size,
    sort_array,
    struct,
    when,
)

from loanlens import settings
from loanlens.functions.csv_lines import (
    field_count,
    field_text,
    split_fields,
    malformed_reason,
    strip_trailing_cr,
)
from loanlens.operators.joins import lookup_join
from loanlens.sources.workspace import materialize

# Columns that are constant within a file.
_FILE_KEYS = ["file_name", "layout", "n_fields"]
_SPLIT_KEYS = [*_FILE_KEYS, "split_start"]


class CsvReadResult(NamedTuple):
    """Parsed ``records`` and ``rejected`` lines. Both have ``file_name``; rejected rows add ``line`` and ``reason``."""

    records: DataFrame
    rejected: DataFrame


class _ResolvedRecords(NamedTuple):
    """Materialized ``rows`` with ``text`` and an ``is_record`` flag, plus counts of rejected and odd-quote rows."""

    rows: DataFrame
    n_rejected: int
    n_odd: int


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the lines under ``path`` as ``file_name``, ``split_start``, ``place`` and ``text``.

    ``place`` is the line's position and increases within a split. Positions are not comparable across scans, because
    Spark may split the files differently each time.
    """
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("text"),
    )


def parse_records(lines: DataFrame, whole_lines_win: bool) -> CsvReadResult:
    """Parse lines into records of raw ``fields`` and rejected lines.

    ``lines`` is the output of :func:`read_file_lines` with each file's ``layout`` and ``n_fields`` added.

    If ``whole_lines_win`` is true, a multiline record cannot span a complete line, so an unterminated quote never
    consumes the records after it. Otherwise, a quoted field may contain anything. Multiline records are returned
    after single-line records.
    """
    line = strip_trailing_cr(col("text"))
    is_record = col("is_record")
    resolved, n_rejected, n_odd = _resolve_fragments(lines, ~_is_whole())
    if n_odd and not whole_lines_win:
        # A complete line can only be inside a quoted field if its file still has an unmatched odd-quote line.
        # Reparse those files, treating every line as a fragment.
        ambiguous_files = materialize(
            resolved.filter(~is_record & _has_odd_quote_count())
            .select("file_name")
            .distinct(),
            "unsure-files",
        )
        reparsed = _resolve_fragments(
            lookup_join(
                lines, ambiguous_files, ["file_name"], "left_semi", from_files=True
            ),
            lit(True),
        )
        lines, resolved = [
            lookup_join(
                df, ambiguous_files, ["file_name"], "left_anti", from_files=True
            )
            for df in (lines, resolved)
        ]
        resolved = resolved.union(reparsed.rows)

    candidates = lines.select(*_FILE_KEYS, "text").union(
        resolved.filter(is_record).select(*_FILE_KEYS, "text")
    )
    # Exploding a single-element array stops Spark from inlining the split expression into the filter and every column.
    parsed = candidates.select(
        *_FILE_KEYS, explode(array(split_fields(line))).alias("fields")
    )
    rejected = resolved.filter(~is_record) if n_rejected else resolved.limit(0)
    reason = malformed_reason(line, split_fields(line), col("n_fields"))
    return CsvReadResult(
        parsed.filter(size("fields") == col("n_fields")).drop("n_fields"),
        rejected.select("file_name", line.alias("line"), reason.alias("reason")),
    )


def select_fields(
    records: DataFrame, positions: Mapping[str, Column | int]
) -> DataFrame:
    """Select ``file_name`` and one text column per entry in ``positions``, which maps column names to field indices."""
    # The nullif is a no-op, since file names are never empty. Spark only generates a separate method for this
    # projection if it transforms every column, and a single method for all the steps on a wide record is too large
    # for the JVM to compile.
    file_name = nullif("file_name", lit("")).alias("file_name")
    return records.select(
        file_name,
        *[
            field_text(get("fields", index)).alias(name)
            for name, index in positions.items()
        ],
    )


def _is_whole() -> Column:
    return field_count(strip_trailing_cr(col("text"))).eqNullSafe(col("n_fields"))


def _has_odd_quote_count() -> Column:
    return (octet_length("text") - octet_length(replace("text", lit('"')))) % 2 == 1


def _ordered_window(partition_by: list[str], *order_by: Column | str) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy(*order_by)


def _preceding_window(partition_by: list[str], *order_by: Column | str) -> WindowSpec:
    return _ordered_window(partition_by, *order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _sum_preceding(
    column: Column | str, partition_by: list[str], order_by: str
) -> Column:
    return coalesce(
        F.sum(column).over(_preceding_window(partition_by, order_by)), lit(0)
    )


def _next_non_null(name: str, partition_by: list[str], order_by: str) -> Column:
    return expr(f"lead({name}) IGNORE NULLS").over(
        _ordered_window(partition_by, order_by)
    )


def _materialize_with_counts(
    df: DataFrame, label: str, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and count the rows matching each named condition in the same pass."""
    observation = Observation()
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    materialized = materialize(df.observe(observation, *counts), label)
    return materialized, observation.get


def _resolve_fragments(lines: DataFrame, is_fragment: Column) -> _ResolvedRecords:
    """Reassemble fragments into multiline records, keeping each unmatched fragment as its own row."""
    has_text = col("text").isNotNull()
    is_odd = col("is_odd")
    markers, counts = _materialize_with_counts(
        _build_line_markers(lines, is_fragment),
        "fragments",
        marks=lit(True),
        fragments=has_text,
        odd=is_odd,
    )
    fragments = markers.filter(has_text).select(*_SPLIT_KEYS, "place", "text", "is_odd")
    if not counts["odd"]:
        return _ResolvedRecords(
            fragments.select(*_FILE_KEYS, "text", _is_whole().alias("is_record")),
            counts["fragments"],
            0,
        )

    # Repartition by row count: markers without text compress so well that size-based partitioning would overload tasks.
    spark = lines.sparkSession
    n_partitions = math.ceil(counts["marks"] / settings.ROWS_PER_BLOCK.read(spark))
    running_totals = _with_running_totals(
        markers.drop("text").repartition(
            max(n_partitions, spark.sparkContext.defaultParallelism), *_SPLIT_KEYS
        )
    )
    # Shuffle before grouping: a map-side collect_list would not shrink the data, only buffer a split's fragments again.
    record_keys = [*_FILE_KEYS, "first_line"]
    keyed_fragments = _with_first_line(
        fragments, _find_record_terminators(running_totals)
    ).repartition(*record_keys)
    sorted_lines = sort_array(collect_list(struct("split_start", "place", "text")))
    assembled = keyed_fragments.groupBy(*record_keys).agg(
        array_join(sorted_lines["text"], "\n").alias("text"),
        (count("*") > 1).alias("is_joined"),
    )
    classified = assembled.select(
        *_FILE_KEYS, "text", (col("is_joined") | _is_whole()).alias("is_record")
    )
    resolved, counts = _materialize_with_counts(
        classified,
        "settled-fragments",
        rejected=~col("is_record"),
        odd=_has_odd_quote_count(),
    )
    return _ResolvedRecords(resolved, counts["rejected"], counts["odd"])


def _build_line_markers(lines: DataFrame, is_fragment: Column) -> DataFrame:
    """Return a marker row for each fragment and for the first and last complete line of each split.

    Every marker has a ``place``; only fragments keep their ``text``. ``n_opening`` is a fragment's field count if it
    opens a record, and ``n_added`` is the number of fields it adds if it continues one. Both are computed by padding
    the line with the missing opening or closing quote, and are null if the line is invalid in that role.
    """
    # Map-side aggregation reduces a split's complete lines to a single row.
    fragment = when(is_fragment, struct("place", "text")).alias("fragment")
    bounds = lines.groupBy(*_SPLIT_KEYS, fragment).agg(
        array(F.min("place"), F.max("place")).alias("ends")
    )
    markers = bounds.select(
        *_SPLIT_KEYS, explode(array_distinct("ends")).alias("place"), "fragment.text"
    )

    text = col("text")
    is_odd = col("is_odd")
    opening_quote = lit('" ')
    closing_quote = lit(' "')
    closed_text = concat(text, closing_quote)
    continuation_text = concat(
        opening_quote, when(is_odd, strip_trailing_cr(text)).otherwise(closed_text)
    )
    counts = {
        "n_opening": when(is_odd, field_count(closed_text)),
        "n_added": field_count(continuation_text) - 1,
    }
    return markers.withColumn("is_odd", _has_odd_quote_count()).withColumns(counts)


def _with_running_totals(markers: DataFrame) -> DataFrame:
    """Add inclusive running totals per split: ``n_odd`` for odd-quote lines and ``tally`` for added fields.

    A line that cannot continue a record adds ``n_fields``, which overflows any open record. For an odd-quote line,
    ``closes_at`` is its own running total, and ``due_at`` is the total at which a record it opens would be complete.
    """
    window = _ordered_window(_SPLIT_KEYS, "place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_invalid = (
        col("place") - F.min("place").over(window) + 1 - count("n_added").over(window)
    )
    field_total = F.sum(coalesce("n_added", lit(0))).over(window) + n_invalid * col(
        "n_fields"
    )
    return markers.withColumns(
        {"n_odd": count_if("is_odd").over(window), "tally": field_total}
    ).select(
        *_SPLIT_KEYS,
        "place",
        "n_odd",
        "tally",
        when(col("is_odd"), col("tally")).alias("closes_at"),
        (col("tally") + col("n_fields") - col("n_opening")).alias("due_at"),
    )


def _find_record_terminators(running_totals: DataFrame) -> DataFrame:
    """Return each terminator's ``place`` and ``dead_end``, its 1-based index among the split's odd-quote lines.

    Each split also gets a seed row with a null ``place``. It holds the index of the last terminator before the split
    (0 or less) and the last odd-quote line before the split (``last_odd``).
    """
    is_odd = col("closes_at").isNotNull()
    next_close = col("next_close")
    is_mismatch = ~col("due_at").eqNullSafe(next_close)
    flagged = running_totals.withColumn(
        "next_close", _next_non_null("closes_at", _SPLIT_KEYS, "place")
    )
    flagged = flagged.withColumn(
        "dead_end", when(is_odd & next_close.isNotNull() & is_mismatch, col("n_odd"))
    )
    local_terminators = flagged.filter(col("dead_end").isNotNull()).select(
        *_SPLIT_KEYS, "place", "dead_end"
    )

    # Aggregating a struct forces a sort-based aggregate, which streams over the sorted rows without a hash table.
    splits = flagged.groupBy(*_SPLIT_KEYS).agg(
        *[F.max(name).alias(name) for name in ("n_odd", "tally", "dead_end")],
        F.min("closes_at").alias("closes_at"),
        F.max(when(is_odd, struct("place", "due_at"))).alias("last"),
    )
    return local_terminators.unionByName(
        _resolve_split_boundaries(splits.select("*", "last.*")),
        allowMissingColumns=True,
    )


def _resolve_split_boundaries(splits: DataFrame) -> DataFrame:
    """Return the rows of :func:`_find_record_terminators` that depend on other splits.

    These are each split's seed row and last odd-quote line. ``splits`` has one row per split with its totals, the
    ``closes_at`` of its first odd-quote line, and the ``due_at`` and ``place`` of its last.
    """
    field_offset, odd_offset = [
        _sum_preceding(name, _FILE_KEYS, "split_start") for name in ("tally", "n_odd")
    ]
    file_totals = {name: field_offset + col(name) for name in ("closes_at", "due_at")}
    splits = splits.withColumns({**file_totals, "odd_before": odd_offset})

    has_odd = col("n_odd") > 0
    is_closed = col("due_at") == _next_non_null("closes_at", _FILE_KEYS, "split_start")
    splits = splits.withColumn(
        "dead_end", when(is_closed, col("dead_end")).when(has_odd, col("n_odd"))
    )

    preceding = _preceding_window(_FILE_KEYS, "split_start")
    prev_terminator = coalesce(
        F.max(col("odd_before") + col("dead_end")).over(preceding), lit(0)
    ) - col("odd_before")
    last_odd = F.max(when(has_odd, struct("split_start", "place"))).over(preceding)
    splits = splits.withColumns({"carried": prev_terminator, "last_odd": last_odd})
    seed_row = struct(lit(None).alias("place"), col("carried").alias("dead_end"))
    return splits.select(
        *_SPLIT_KEYS, "last_odd", inline(array(seed_row, struct("place", "dead_end")))
    )


def _with_first_line(fragments: DataFrame, terminators: DataFrame) -> DataFrame:
    """Add ``first_line`` to each fragment: the start of the open record, or its own position if no record is open."""
    combined = fragments.unionByName(terminators, allowMissingColumns=True)
    # Nulls sort first, so each split starts with its seed row and each terminator row follows its matching fragment.
    preceding = _preceding_window(_SPLIT_KEYS, "place", "dead_end")
    current_line = struct("split_start", "place")
    is_open = (
        count_if("is_odd").over(preceding) - F.max("dead_end").over(preceding)
    ) % 2 == 1
    last_odd = F.max(when(col("is_odd"), current_line).otherwise(col("last_odd"))).over(
        preceding
    )
    keyed = combined.withColumn(
        "first_line", when(is_open, last_odd).otherwise(current_line)
    )
    return keyed.filter(col("text").isNotNull()).select(
        *_SPLIT_KEYS, "place", "text", "first_line"
    )
