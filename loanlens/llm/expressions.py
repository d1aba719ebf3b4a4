"""Column expressions shared by the native operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    transform,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even if it is used in a higher-order function."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty(text_col: str = "text") -> Column:
    return coalesce(col(text_col).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def total(numbers: Column) -> Column:
    """Return the sum of an array as a long, or 0 if the array is empty."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def fold(n_folds: int) -> Column:
    """Assign a fold for held-out evaluation: the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
