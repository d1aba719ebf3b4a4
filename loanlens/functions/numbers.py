"""Numeric parsing and binning.

A valid *number* is a finite ASCII decimal string with an optional sign, exponent and surrounding whitespace. Anything
else, such as ``n/a``, ``NaN``, ``12,000.00`` or full-width digits, is treated as *missing*.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    floor,
    format_string,
    lit,
    nanvl,
    raise_error,
    rint,
    try_divide,
    when,
)

from loanlens.functions.text import quote_identifier

WHITE_SPACE = " \t\n\r\f\v"

# Spark's cast also accepts "NaN", "1f" and hexadecimal. This allowlist restricts it to decimal strings.
_NUMBER_CHARACTERS = "0.123456789+-eE" + WHITE_SPACE

# Above this magnitude, a double lacks the precision to reliably distinguish adjacent bins.
MAX_BINNED_AMOUNT = 1e15


def number_sql(value: str) -> str:
    """Build Spark SQL that parses the expression ``value`` as a number."""
    text = f"CAST({value} AS STRING)"
    parsed = f"try_cast(if(btrim({text}, '{_NUMBER_CHARACTERS}') = '', {text}, NULL) AS DOUBLE)"
    # Modulo infinity preserves finite values and maps infinities to NaN; adding zero normalizes -0 to 0.
    finite = f"nanvl({parsed} % double('Infinity') + 0D, NULL)"
    # Repeating the expression triggers subexpression elimination, so Spark evaluates it once in a separate method.
    # Inlining twenty of these would make the generated method too large to JIT-compile, and it would run interpreted.
    return f"least({finite}, {finite})"


def number(column: str) -> Column:
    """Parse a column as a double, returning null for missing values. Invalid input never fails the job."""
    return expr(number_sql(quote_identifier(column)))


def strict_number(column: str) -> Column:
    """Parse a column as a double, failing the job with the column name and raw value if the number is missing."""
    return coalesce(
        number(column), raise_invalid_number(lit(column), col(quote_identifier(column)))
    )


def raise_invalid_number(column_name: Column, value: Column) -> Column:
    """Build an expression that fails the job, reporting that ``value`` is not a number."""
    return raise_error(
        format_string("column %s holds '%s', which is not a number", column_name, value)
    )


def missing_reason(text: Column) -> Column:
    """Classify an unparseable value as ``absent``, ``blank`` or ``not_a_number``."""
    is_blank = btrim(text, lit(WHITE_SPACE)) == ""
    return (
        when(text.isNull(), "absent").when(is_blank, "blank").otherwise("not_a_number")
    )


def bin_start(amount: Column, width: int) -> Column:
    """Return the lower bound of the half-open bin containing ``amount``, or null if it is missing or out of range."""
    if not isinstance(width, int) or width <= 0:
        raise ValueError(f"the bin width must be a positive integer, not {width!r}")
    return when(F.abs(amount) < MAX_BINNED_AMOUNT, floor(amount / width) * width)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def precise_sum(amount: Column | str) -> Column:
    """Sum doubles without losing cents when very large amounts are present, regardless of row order.

    Integer parts sum exactly up to 2**53, and the fractional remainders are summed separately.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    integer_part = rint(amount)
    return F.sum(integer_part) + F.sum(nanvl(amount - integer_part, lit(0.0)))
