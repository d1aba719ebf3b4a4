"""DuckDB SQL parsing expressions, used by the ``*_sql`` modules to define the expected query results.

They are written from the specification, independently of the Spark expressions, so the two cross-check each other.
"""

from collections.abc import Iterable

_SPACE = r"[ \t\n\r\f\v]*"
_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_FIELD = '"(?:[^"]|"")*"|[^",]*'


def number(column: str) -> str:
    value = f"""TRY_CAST(regexp_extract("{column}", '^{_SPACE}({_DECIMAL}){_SPACE}$', 1) AS DOUBLE)"""
    return f"(CASE WHEN isfinite({value}) THEN {value} + 0.0 END)"


def tokens(column: str) -> str:
    return rf"unnest(regexp_extract_all({column}, '[^ \t\n\r\f]+'))"


def bin_start(amount: str) -> str:
    return f"(CASE WHEN abs({amount}) < 1e15 THEN CAST(floor({amount} / 1000) AS BIGINT) * 1000 END)"


def precise_sum(amount: str) -> str:
    return f"(sum(trunc({amount})) + sum({amount} - trunc({amount})))"


def unpivot(table: str, columns: Iterable[str], keep: str = "") -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``value`` rows."""
    extra_columns = f", {keep}" if keep else ""
    selects = [
        f"""SELECT '{name}' AS column_name, "{name}" AS value{extra_columns} FROM {table}"""
        for name in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


TENURE = "TRY_CAST(regexp_extract(work_year, '[0-9]+') AS INTEGER)"
LABEL = f"(CASE {number('is_default')} WHEN 0 THEN 0 WHEN 1 THEN 1 END)"
ISSUE_MONTH = """(CASE WHEN regexp_full_match(
        issue_date, '(19|2[0-9])[0-9][0-9](-(0[1-9]|1[0-2])(-[0-9][0-9])?|/(0[1-9]|1[0-2])/[0-9][0-9])')
    THEN make_date(CAST(issue_date[1:4] AS INTEGER), CAST(issue_date[6:7] AS INTEGER), 1) END)"""
TOTAL_MONEY = f"({number('year_of_loan')} * {number('monthly_payment')} * 12 - {number('total_loan')})"

# Raw CSV lines with their unquoted fields and classification.
CLASSIFIED_LINES = f"""(
    SELECT *, CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
                   WHEN fields IS NULL THEN 'bad_quotes'
                   WHEN fields[3] = 'total_loan' THEN 'header'
                   WHEN len(fields) < 43 THEN 'too_few_fields'
                   WHEN len(fields) > 43 THEN 'too_many_fields'
                   ELSE 'record' END AS verdict
    FROM (
        SELECT *, CASE WHEN regexp_full_match(line, '(?:{_FIELD})(?:,(?:{_FIELD}))*') THEN list_transform(
                      regexp_extract_all(line || ',', '({_FIELD}),', 1),
                      lambda f: CASE WHEN f LIKE '"%' THEN replace(regexp_extract(f, '(?s)^"(.*)"$', 1), '""', '"')
                                     ELSE f END
                  ) END AS fields
        FROM loan_csv_lines))"""

# The deduplicated feed, and the latest version of each loan in it.
DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM loan_feed)"
LATEST_VERSIONS = f"""(
    SELECT *, count(*) OVER (PARTITION BY loan_id) AS n_versions
    FROM {DISTINCT_MESSAGES}
    WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY recorded_at DESC NULLS LAST, message_id DESC) = 1)"""

VALID_SCORES = "(SELECT * FROM backtest_scores WHERE score BETWEEN 0 AND 1 AND is_default IN (0, 1))"
