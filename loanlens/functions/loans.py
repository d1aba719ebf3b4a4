"""Column expressions that parse and derive values from the string columns of a loan record."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    make_date,
    pmod,
    regexp_extract,
    regexp_substr,
    try_element_at,
    when,
)

from loanlens.functions.numbers import number
from loanlens.functions.text import quote_identifier
from loanlens.schema import OUTCOME

# Tenure above this many years counts as long; the export encodes "ten or more" as ten.
LONG_TENURE_YEARS = 5
OPEN_ENDED_TENURE = 10

# The first run of ASCII digits in an employment length is the number of years.
_DIGITS = "[0-9]+"

# Accepted issue date formats are 2023-01-01, 2023/01/01 and 2023-01, for years 1900 to 2999. The day is ignored.
_ISSUE_DATE_PATTERN = r"\A(?=.{4}(?:-..(?:-..)?|/../..)\z)((?:19|2[0-9])[0-9]{2}).(0[1-9]|1[0-2])(?:.[0-9]{2})?\z"


def tenure_sql(value: str) -> str:
    """Build Spark SQL that extracts the years of employment from the expression ``value``."""
    return f"try_cast(regexp_substr({value}, '{_DIGITS}') AS INT)"


def tenure(column: str = "work_year") -> Column:
    """Parse years of employment: ``< 1 year`` is 1, ``10+ years`` is 10. Null if no digits or on 32-bit overflow."""
    return expr(tenure_sql(quote_identifier(column)))


def tenure_text(column: str = "work_year") -> Column:
    """Extract the employment length digits as a string, appending ``+`` to the open-ended value of ten."""
    digits = regexp_substr(column, lit(_DIGITS))
    return when(
        tenure(column) == OPEN_ENDED_TENURE, concat(digits, lit("+"))
    ).otherwise(digits)


def label(column: str = OUTCOME) -> Column:
    """Return 1 for a default, 0 for a non-default and null (unlabelled) for any other outcome."""
    return try_element_at(expr("map(0D, 0, 1D, 1)"), number(column))


def issue_month(column: str = "issue_date") -> Column:
    """Return the first day of the loan's issue month, or null if the date format is not recognized."""
    year, month = [
        regexp_extract(column, _ISSUE_DATE_PATTERN, group).try_cast("int")
        for group in (1, 2)
    ]
    return make_date(year, month, lit(1))


def interest_payable() -> Column:
    """Return total instalments minus the principal, or null if the term, instalment or principal is missing."""
    return number("year_of_loan") * number("monthly_payment") * 12 - number(
        "total_loan"
    )


def is_held_out(modulus: int = 5) -> Column:
    """Flag test set loans, whose ID is divisible by ``modulus``. Loans without an ID go to the training set."""
    return coalesce(col("loan_id").try_cast("long") % modulus == 0, lit(False))


def borrower_fold(n_folds: int) -> Column:
    """Assign a cross-validation fold, grouped by borrower. Loans with an unknown borrower go to fold 0."""
    return coalesce(pmod(col("user_id").try_cast("long"), lit(n_folds)), lit(0)).cast(
        "int"
    )
