"""Strict parsing of individual CSV lines.

A line is *well formed* if each comma-separated field either has no double quotes or is fully quoted with inner
quotes doubled. Spark's CSV reader parses other lines leniently; these expressions flag them as malformed instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    ltrim,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from loanlens.schema import AMOUNT, LOAN_COLUMNS

AMOUNT_POSITION = LOAN_COLUMNS.index(AMOUNT)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = f'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = f'"?((?<="){_QUOTED_TEXT}|[^",]*+)"?,'


def split_fields(line: Column, first: int | None = None) -> Column:
    """Split a line into fields and strip their outer quotes. Return null if the line is malformed.

    If ``first`` is set, only that many leading fields are guaranteed to be split. Unescape with :func:`field_text`.
    """
    unquoted_fields = split(line, ",", -1 if first is None else first + 1)
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN), 1
    )
    return when(~line.contains('"'), unquoted_fields).when(
        line.rlike(_VALID_LINE_PATTERN), quoted_fields
    )


def field_count(line: Column) -> Column:
    """Count the fields in a line, or return null if it is malformed. Much cheaper than splitting the line."""
    n_commas = octet_length(line) - octet_length(replace(line, lit(",")))
    commas_outside_quotes = regexp_replace(line, '(?:"[^"]*+"|[^",]++)++', "")
    n_delimiters = when(
        line.rlike(_VALID_LINE_PATTERN), octet_length(commas_outside_quotes)
    )
    return when(~line.contains('"'), n_commas).otherwise(n_delimiters) + 1


def strip_trailing_cr(text: Column) -> Column:
    """Strip the trailing CR left over from splitting CRLF-terminated lines on LF."""
    raw = text.cast("binary")
    return when(
        text.endswith("\r"), raw.substr(lit(1), length(raw) - 1).cast("string")
    ).otherwise(text)


def field_text(field: Column) -> Column:
    """Unescape the doubled quotes in a split field. Return null if the field is empty."""
    return nullif(replace(field, lit('""'), lit('"')), lit(""))


def malformed_reason(line: Column, fields: Column, n_fields: Column | int) -> Column:
    """Return the first validation error for a line, or null if it has ``n_fields`` well-formed fields."""
    return (
        when(ltrim(line) == "", "blank")
        .when(fields.isNull(), "bad_quotes")
        .when(size(fields) < n_fields, "too_few_fields")
        .when(size(fields) > n_fields, "too_many_fields")
    )


def classify_line(line: Column, fields: Column) -> Column:
    """Classify a loan file line as ``record``, ``header`` or its first validation error."""
    header = when(get(fields, AMOUNT_POSITION) == AMOUNT, "header")
    return coalesce(
        header, malformed_reason(line, fields, len(LOAN_COLUMNS)), lit("record")
    )


def to_csv_field(text: Column) -> Column:
    """Format a value as a CSV field, quoting as needed. Null becomes ``""`` so single-column rows are never blank."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return (
        when(text.isNull() | (text == ""), '""')
        .when(text.rlike('[",\r\n]'), quoted)
        .otherwise(text)
    )
