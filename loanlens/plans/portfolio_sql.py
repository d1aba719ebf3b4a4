"""DuckDB reference queries for the portfolio analysis jobs."""

from loanlens.functions.duckdb_sql import (
    ISSUE_MONTH,
    LABEL,
    TENURE,
    TOTAL_MONEY,
    bin_start,
    number,
    precise_sum,
    unpivot,
    tokens,
)
from loanlens.schema import (
    CATEGORIES,
    CODED_COLUMNS,
    EXCLUDED_MEASURES,
    LOAN_COLUMNS,
    MEASURES,
)

_AMOUNT = number("total_loan")


def _column_names_sql(names) -> str:
    return f"(SELECT unnest({list(names)}) AS column_name)"


SQL_OVER_LOAN_VIEWS = f"""
SELECT {TENURE} AS tenure, count(*) AS n, count({TOTAL_MONEY}) AS n_priced, avg({TOTAL_MONEY}) AS mean_money
FROM loan_records WHERE work_year IS NOT NULL GROUP BY 1"""

TITLE_TOKEN_COUNTS = f"""
SELECT token, count(*) AS n FROM (SELECT {tokens("title")} AS token FROM loan_records) GROUP BY token"""

DISTINCT_CATEGORY_VALUES = (
    f"SELECT DISTINCT column_name, value FROM {unpivot('loan_records', CODED_COLUMNS)}"
)

WORK_YEAR_SPELLINGS = f"""
SELECT work_year, count(*) AS n, {TENURE} AS tenure, coalesce({TENURE} > 5, false) AS is_long
FROM loan_records GROUP BY work_year"""

LOAN_COLUMN_PROFILE = f"""
SELECT column_name, count(present) - count(value) AS n_null, count(value) - count(x) AS n_invalid,
       count(x) AS n_numbers, count(DISTINCT x) AS n_distinct, min(x) AS min_value, max(x) AS max_value,
       {precise_sum("x")} / count(x) AS mean_value
FROM {_column_names_sql(MEASURES)}
LEFT JOIN (SELECT *, 1 AS present, {number("value")} AS x FROM {unpivot("loan_records", MEASURES)}) USING (column_name)
GROUP BY column_name"""

# Rank-sum (Mann-Whitney U) formulation of the AUC, with ties assigned their average rank.
SINGLE_COLUMN_AUC = f"""
WITH numbers AS (
    SELECT column_name, {number("value")} AS x, {LABEL} AS label
    FROM {unpivot("loan_records", (*MEASURES, *EXCLUDED_MEASURES), "is_default")}),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY x)
              + (count(*) OVER (PARTITION BY column_name, x) - 1) / 2 AS mean_rank
    FROM numbers WHERE x IS NOT NULL AND label IS NOT NULL),
sums AS (
    SELECT column_name, count(*) FILTER (label = 1) AS n_default, count(*) FILTER (label = 0) AS n_good,
           sum(mean_rank) FILTER (label = 1) AS rank_sum
    FROM {_column_names_sql((*MEASURES, *EXCLUDED_MEASURES))} LEFT JOIN ranked USING (column_name) GROUP BY column_name)
SELECT column_name, n_default, n_good,
       (rank_sum - n_default * (n_default + 1) / 2) / nullif(n_default * n_good, 0) AS auc
FROM sums"""

LARGEST_DEFAULTED_LOANS = f"""
SELECT CAST(row_number() OVER (ORDER BY amount DESC, loan_id NULLS LAST, user_id NULLS LAST) AS INTEGER) AS position,
       loan_id, user_id, amount AS total_loan
FROM (SELECT loan_id, user_id, {_AMOUNT} AS amount FROM loan_records WHERE {LABEL} = 1)
WHERE amount IS NOT NULL QUALIFY position <= 20"""

DEFAULT_RATE_BY_SEGMENT = f"""
WITH loans AS (SELECT *, CAST({TENURE} AS VARCHAR) AS tenure, 'all' AS "all", {LABEL} AS label FROM loan_records)
SELECT column_name AS dimension, value, count(*) AS n, count(label) AS n_labelled,
       count(*) FILTER (label = 1) AS n_default, avg(label) AS default_rate
FROM {unpivot("loans", (*CATEGORIES, "tenure", "all"), "label")} GROUP BY column_name, value"""

AMOUNT_HISTOGRAM_BY_INDUSTRY = f"""
SELECT industry, lo, lo + 1000 AS hi, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY industry) AS fraction,
       sum(count(*)) OVER (PARTITION BY industry ORDER BY lo) / sum(count(*)) OVER (PARTITION BY industry)
           AS running_fraction
FROM (SELECT industry, {bin_start(_AMOUNT)} AS lo FROM loan_records) WHERE lo IS NOT NULL GROUP BY industry, lo"""

EMPLOYER_SHARE_BY_INDUSTRY = """
SELECT industry, employer_type, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY industry) AS fraction,
       sum(count(*)) OVER (PARTITION BY employer_type) / sum(count(*)) OVER () AS overall_fraction
FROM loan_records GROUP BY industry, employer_type"""

INTEREST_BY_CLASS_AND_TERM = f"""
SELECT class, term, count(*) AS n, {precise_sum("amount")} AS principal, {precise_sum("money")} AS total_money,
       count(*) FILTER (money < 0) AS n_negative
FROM (SELECT class, {number("year_of_loan")} AS term, {_AMOUNT} AS amount, {TOTAL_MONEY} AS money FROM loan_records)
WHERE money IS NOT NULL GROUP BY class, term"""

TOP_BORROWERS_BY_INDUSTRY = f"""
SELECT industry,
       CAST(row_number() OVER (PARTITION BY industry ORDER BY principal DESC, user_id) AS INTEGER) AS position,
       user_id, n_loans, principal
FROM (
    SELECT industry, user_id, count(*) AS n_loans, round({precise_sum(_AMOUNT)}, 2) AS principal
    FROM loan_records WHERE user_id IS NOT NULL AND {_AMOUNT} IS NOT NULL GROUP BY industry, user_id)
QUALIFY position <= 10"""

APPLICATION_CATEGORY_DRIFT = f"""
SELECT column_name, value, count(*) FILTER (is_record) AS n_records, count(*) FILTER (NOT is_record) AS n_applications,
       n_records / nullif((SELECT count(*) FROM loan_records), 0) AS record_fraction,
       n_applications / nullif((SELECT count(*) FROM loan_applications), 0) AS application_fraction,
       value IS NOT NULL AND n_records = 0 AS is_unseen
FROM (SELECT *, true AS is_record FROM {unpivot("loan_records", CATEGORIES)}
      UNION ALL SELECT *, false FROM {unpivot("loan_applications", CATEGORIES)})
GROUP BY column_name, value"""

DEFAULT_RATE_BY_VINTAGE = f"""
SELECT {ISSUE_MONTH} AS vintage,
       count(*) AS n, count({LABEL}) AS n_labelled, count(*) FILTER ({LABEL} = 1) AS n_default,
       n_default / nullif(n_labelled, 0) AS default_rate
FROM loan_records GROUP BY 1"""

APPLICATION_MEASURE_DRIFT = f"""
WITH numbers AS (
    SELECT column_name, {number("value")} AS x, count(*) FILTER (is_record) AS r, count(*) FILTER (NOT is_record) AS a
    FROM (SELECT *, true AS is_record FROM {unpivot("loan_records", MEASURES)}
          UNION ALL SELECT *, false FROM {unpivot("loan_applications", MEASURES)})
    WHERE x IS NOT NULL GROUP BY 1, 2),
running AS (
    SELECT *, sum(r) OVER so_far AS r_so_far, sum(a) OVER so_far AS a_so_far,
           nullif(sum(r) OVER whole, 0) AS all_r, nullif(sum(a) OVER whole, 0) AS all_a
    FROM numbers WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY x)),
bands AS (
    SELECT column_name, sum(r) AS band_r, sum(a) AS band_a, max(abs(r_so_far / all_r - a_so_far / all_a)) AS gap,
           greatest(sum(r) / max(all_r), 0.0001) AS before, greatest(sum(a) / max(all_a), 0.0001) AS after
    FROM running GROUP BY column_name, least((r_so_far - r) * 10 // all_r, 9), r * 10 >= all_r)
SELECT column_name, CAST(coalesce(sum(band_r), 0) AS BIGINT) AS n_records,
       CAST(coalesce(sum(band_a), 0) AS BIGINT) AS n_applications, max(gap) AS ks,
       sum((after - before) * ln(after / before)) FILTER (gap IS NOT NULL) AS psi
FROM {_column_names_sql(MEASURES)} LEFT JOIN bands USING (column_name) GROUP BY column_name"""

_CONTENT_COLUMNS = [f'"{name}"' for name in LOAN_COLUMNS if name != "loan_id"]

REPEATED_APPLICATIONS = f"""
SELECT loan_id, min(loan_id) OVER copies AS first_loan_id, count(*) OVER copies AS n_copies
FROM loan_applications WINDOW copies AS (PARTITION BY {", ".join(_CONTENT_COLUMNS[:-1])})
QUALIFY loan_id <> first_loan_id"""

_CONFLICT_QUERIES = [
    f"""SELECT '{name[1:-1]}' AS column_name, count(*) AS n_repeated, count(*) FILTER (n_values > 1) AS n_conflicting
FROM (SELECT count(DISTINCT [{name}]) AS n_values FROM repeated GROUP BY loan_id)"""
    for name in _CONTENT_COLUMNS
]

REEXPORTED_LOAN_CONFLICTS = f"""
WITH repeated AS (SELECT * FROM loan_records WHERE loan_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY loan_id) > 1)
{" UNION ALL ".join(_CONFLICT_QUERIES)}"""

APPLICATION_BORROWER_HISTORY = f"""
WITH earlier AS (
    SELECT user_id, {ISSUE_MONTH} AS issued, {number("year_of_loan")} AS years, {LABEL} AS label,
           {number("monthly_payment")} AS payment
    FROM loan_records),
applied AS (SELECT loan_id, user_id, {ISSUE_MONTH} AS month FROM loan_applications),
pairs AS (
    SELECT *, date_diff('month', issued, month) <= 12 * years AS is_running
    FROM (SELECT DISTINCT user_id, month FROM applied WHERE user_id IS NOT NULL AND month IS NOT NULL)
    LEFT JOIN earlier USING (user_id)),
history AS (
    SELECT user_id, month, count(*) FILTER (issued < month) AS n_loans,
           count(*) FILTER (issued < month AND label = 1) AS n_default,
           count(*) FILTER (issued < month AND is_running) AS n_running,
           coalesce({precise_sum("CASE WHEN issued < month AND is_running THEN payment END")}, 0) AS running_payment
    FROM pairs GROUP BY user_id, month)
SELECT loan_id, user_id, n_loans, n_default, n_running, running_payment
FROM applied LEFT JOIN history USING (user_id, month)"""
