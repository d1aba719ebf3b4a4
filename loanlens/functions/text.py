"""Tokens and quoting."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, replace

# A token is a run of anything but space, tab, line feed, carriage return and form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokenize(text: Column | str) -> Column:
    """The tokens of a whole text, in order. None is empty; case and punctuation are kept."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def escape_line_breaks(text: Column | str) -> Column:
    """The text with line breaks and backslashes written as ``\\n``, ``\\r`` and ``\\\\``, so that no two texts meet."""
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = replace(text, lit(plain), lit(escaped))
    return text


def quote_identifier(column: str) -> str:
    """A column name as a quoted identifier."""
    return "`" + column.replace("`", "``") + "`"
