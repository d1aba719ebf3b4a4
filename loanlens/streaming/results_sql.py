"""DuckDB SQL for the expected result of each stream after all input has been processed."""

from loanlens.functions.duckdb_sql import (
    CLASSIFIED_LINES,
    LATEST_VERSIONS,
    DISTINCT_MESSAGES,
    LABEL,
    TOTAL_MONEY,
    VALID_SCORES,
    bin_start,
    number,
    tokens,
)

_IS_LATE = "(received_at > recorded_at + INTERVAL 72 HOURS)"

STREAM_CSV_INGEST = f"""
SELECT file_name, count(*) FILTER (verdict = 'record') AS n_records, count(*) FILTER (verdict = 'header') AS n_headers,
       count(*) - n_records - n_headers AS n_rejected
FROM {CLASSIFIED_LINES} GROUP BY file_name"""

STREAM_INDUSTRY_RANKING = f"""
SELECT token, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS count_rank
FROM (SELECT {tokens("line")} AS token FROM industry_lines) GROUP BY token"""

STREAM_CURRENT_LOANS = f"""
SELECT loan_id, message_id, user_id, total_loan, industry, is_default, n_versions FROM {LATEST_VERSIONS}"""

STREAM_AMOUNT_HISTOGRAM = f"""
SELECT lo, lo + 1000 AS hi, count(*) AS n
FROM (SELECT {bin_start(number("total_loan"))} AS lo FROM {LATEST_VERSIONS}) WHERE lo IS NOT NULL GROUP BY lo"""

STREAM_INTEREST_PAYABLE = f"SELECT message_id, loan_id, user_id, {TOTAL_MONEY} AS total_money FROM {DISTINCT_MESSAGES}"

STREAM_DAILY_DEFAULT_RATE = f"""
SELECT day, count(*) FILTER (NOT is_late) AS n, count(*) FILTER (is_late) AS n_late,
       count(label) FILTER (NOT is_late) AS n_labelled, count(*) FILTER (NOT is_late AND label = 1) AS n_default,
       avg(label) FILTER (NOT is_late) AS default_rate
FROM (SELECT CAST(recorded_at AS DATE) AS day, {_IS_LATE} AS is_late, {LABEL} AS label FROM {DISTINCT_MESSAGES})
WHERE day IS NOT NULL GROUP BY day"""

STREAM_WEEKLY_EMPLOYER_SHARE = f"""
SELECT window_start, employer_type, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS fraction
FROM (SELECT CAST(recorded_at AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, employer_type
      FROM {DISTINCT_MESSAGES} WHERE NOT {_IS_LATE})
GROUP BY window_start, employer_type"""

STREAM_MONTHLY_ACCURACY = f"""
SELECT model_name, CAST(date_trunc('month', scored_at) AS DATE) AS month,
       count(*) FILTER (score >= 0.5 AND is_default = 1) AS tp, count(*) FILTER (score >= 0.5 AND is_default = 0) AS fp,
       count(*) FILTER (score < 0.5 AND is_default = 0) AS tn, count(*) FILTER (score < 0.5 AND is_default = 1) AS fn,
       (tp + tn) / count(*) AS accuracy
FROM {VALID_SCORES} GROUP BY 1, 2"""
