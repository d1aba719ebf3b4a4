"""DuckDB reference queries for the ingestion and export jobs."""

from loanlens.functions.duckdb_sql import (
    CLASSIFIED_LINES,
    LABEL,
    TENURE,
    bin_start,
    number,
    unpivot,
)
from loanlens.schema import LOAN_COLUMNS, MEASURES

_NAMED_FIELDS = ", ".join(
    f"""nullif(fields[{index}], '') AS "{name}" """
    for index, name in enumerate(LOAN_COLUMNS, 1)
)
_TEXT_OR_NULL = ", ".join(
    f"""nullif("{name}", '') AS "{name}" """ for name in LOAN_COLUMNS[2:]
)
_NUMERIC_COLUMNS = ", ".join(f'{number(name)} AS "{name}"' for name in MEASURES)

LOAN_CSV_INGEST = f"SELECT line_id, file_name, {_NAMED_FIELDS} FROM {CLASSIFIED_LINES} WHERE verdict = 'record'"

LOAN_CSV_LINE_AUDIT = f"""
SELECT file_name, verdict, count(*) AS n, min(line_id) AS first_line_id
FROM {CLASSIFIED_LINES} GROUP BY file_name, verdict"""

INDUSTRY_COLUMN_EXPORT = f"""
SELECT line_id, nullif(fields[11], '') AS industry FROM {CLASSIFIED_LINES} WHERE verdict = 'record'"""

LOAN_AMOUNT_HISTOGRAM = f"""
SELECT lo, lo + 1000 AS hi, count(*) AS n, '((' || lo || ',' || (lo + 1000) || '),' || count(*) || ')' AS line
FROM (SELECT {bin_start(number("amount"))} AS lo FROM (SELECT fields[3] AS amount FROM {CLASSIFIED_LINES}))
WHERE lo IS NOT NULL GROUP BY lo"""

LOAN_CSV_ROUND_TRIP = f"SELECT loan_id, user_id, {_TEXT_OR_NULL} FROM loan_records"

TYPED_LOAN_TABLE = f"""
SELECT loan_id, user_id, {_NUMERIC_COLUMNS}, work_type, class, employer_type, industry, {TENURE} AS tenure, {LABEL} AS label
FROM loan_records"""

STRICT_NUMBER_VIOLATIONS = rf"""
SELECT loan_id, column_name, value AS raw_value,
       CASE WHEN value IS NULL THEN 'absent'
            WHEN regexp_full_match(value, '[ \t\n\r\f\v]*') THEN 'blank'
            ELSE 'not_a_number' END AS reason
FROM {unpivot("loan_records", MEASURES, "loan_id")} WHERE {number("value")} IS NULL"""
