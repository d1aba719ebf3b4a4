"""DuckDB reference queries for the loan reports."""

from loanlens.functions.duckdb_sql import (
    TENURE,
    TOTAL_MONEY,
    bin_start,
    number,
    precise_sum,
    tokens,
)

INDUSTRY_LOAN_COUNTS = (
    "SELECT industry, count(*) AS n FROM loan_records GROUP BY industry"
)

INDUSTRY_TOKEN_RANKING = f"""
SELECT token, count(*) AS n FROM (SELECT {tokens("line")} AS token FROM industry_lines) GROUP BY token"""

EMPLOYER_TYPE_SHARE = """
SELECT employer_type, count(*) / (SELECT count(*) FROM loan_records) AS fraction
FROM loan_records GROUP BY employer_type"""

LOAN_INTEREST_PAYABLE = (
    f"SELECT user_id, {TOTAL_MONEY} AS total_money FROM loan_records"
)

BORROWER_INTEREST_TOTALS = f"""
SELECT user_id, count(*) AS n_loans, count(total_money) AS n_priced, {precise_sum("total_money")} AS total_money
FROM ({LOAN_INTEREST_PAYABLE}) GROUP BY user_id"""

LONG_TENURE_BORROWERS = f"""
SELECT user_id, censor_status,
       regexp_extract(work_year, '[0-9]+') || CASE WHEN {TENURE} = 10 THEN '+' ELSE '' END AS work_year
FROM loan_records WHERE {TENURE} > 5"""

LONG_TENURE_STATUS_SHARE = f"""
SELECT censor_status, count(*) AS n, count(*) / sum(count(*)) OVER () AS fraction
FROM loan_records WHERE {TENURE} > 5 GROUP BY censor_status"""

LOANS_RANKED_BY_INTEREST = f"""
SELECT *, rank() OVER (ORDER BY total_money DESC) AS money_rank
FROM (SELECT loan_id, user_id, {TOTAL_MONEY} AS total_money FROM loan_records)
WHERE total_money IS NOT NULL"""

LOAN_REPORT_BATCH = f"""
WITH loans AS (
    SELECT industry, employer_type, {bin_start(number("total_loan"))} AS lo, {TOTAL_MONEY} AS money, {TENURE} AS tenure
    FROM loan_records)
SELECT 'industry_counts' AS report, (SELECT count(*) FROM (SELECT DISTINCT industry FROM loans)) AS n_written,
       count(*) AS n_used FROM loans
UNION ALL SELECT 'employer_share', (SELECT count(*) FROM (SELECT DISTINCT employer_type FROM loans)), count(*)
          FROM loans
UNION ALL SELECT 'amount_histogram', count(DISTINCT lo), count(lo) FROM loans
UNION ALL SELECT 'interest_payable', count(*), count(money) FROM loans
UNION ALL SELECT 'long_tenure', count(*), count(*) FROM loans WHERE tenure > 5"""
