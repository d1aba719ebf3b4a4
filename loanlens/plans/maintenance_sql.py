"""DuckDB reference queries for the feed merge jobs."""

from loanlens.functions.duckdb_sql import LATEST_VERSIONS

_OUTPUT_COLUMNS = "loan_id, user_id, total_loan, monthly_payment, industry, is_default"

LOAN_BOOK_MERGE = f"""
WITH versions AS {LATEST_VERSIONS}
SELECT {_OUTPUT_COLUMNS}, 'kept' AS action, CAST(NULL AS BIGINT) AS message_id
FROM loan_records r WHERE NOT EXISTS (SELECT 1 FROM versions v WHERE v.loan_id = r.loan_id)
UNION ALL
SELECT {_OUTPUT_COLUMNS}, CASE WHEN loan_id IN (SELECT loan_id FROM loan_records) THEN 'updated' ELSE 'inserted' END, message_id
FROM versions"""

INDUSTRY_COUNTS_REFRESH = f"""
WITH versions AS {LATEST_VERSIONS}
SELECT industry, count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_replaced) AS n_removed,
       count(*) FILTER (is_new) AS n_added, n_before - n_removed + n_added AS n_after
FROM (SELECT industry, false AS is_new, loan_id IN (SELECT loan_id FROM versions) AS is_replaced FROM loan_records
      UNION ALL SELECT industry, true, false FROM versions)
GROUP BY industry"""
