"""DuckDB reference queries for the backtest jobs."""

from loanlens.functions.duckdb_sql import VALID_SCORES

_ROC_POINTS = f"""(
    SELECT *, tp / all_defaults AS tpr, fp / all_good AS fpr, 2 * tpr / (1 + tpr + fpr) AS f1
    FROM (
        SELECT model_name, score AS threshold, row_number() OVER downwards AS point,
               CAST(sum(sum(is_default)) OVER downwards AS BIGINT) AS tp,
               CAST(sum(sum(1 - is_default)) OVER downwards AS BIGINT) AS fp,
               sum(sum(is_default)) OVER model AS all_defaults, sum(sum(1 - is_default)) OVER model AS all_good
        FROM {VALID_SCORES} GROUP BY model_name, score
        WINDOW model AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY score DESC))
    WHERE all_defaults > 0 AND all_good > 0)"""


def _auc_sql(keys: str) -> str:
    """Build a query that computes AUC with the rank-sum formula, assigning tied scores their mean rank."""
    return f"""
    SELECT {keys}, count(*) FILTER (is_default = 1) AS n_default, count(*) FILTER (is_default = 0) AS n_good,
           (sum(mean_rank) FILTER (is_default = 1) - n_default * (n_default + 1) / 2)
               / nullif(n_default * n_good, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mean_rank
        FROM {VALID_SCORES})
    GROUP BY {keys}"""


ROC_CURVE = f"""
SELECT model_name, point, threshold, tp, fp, tpr, fpr FROM {_ROC_POINTS}
UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0, 0, 0 FROM {_ROC_POINTS}"""

ROC_AUC = f"""
SELECT model_name, coalesce(n_default, 0) AS n_default, coalesce(n_good, 0) AS n_good, auc
FROM (SELECT DISTINCT model_name FROM backtest_scores) LEFT JOIN ({_auc_sql("model_name")}) USING (model_name)"""

AUC_BY_INDUSTRY = _auc_sql("model_name, industry")

F1_BY_THRESHOLD = f"""
SELECT model_name, threshold, tpr / (tpr + fpr) AS weighted_precision, tpr AS weighted_recall, f1 FROM {_ROC_POINTS}"""

BEST_F1_THRESHOLD = f"""
SELECT model_name, threshold, f1, tp + fp AS n_flagged
FROM (SELECT * FROM {_ROC_POINTS} QUALIFY f1 >= max(f1) OVER (PARTITION BY model_name) - 1e-12)
QUALIFY threshold = max(threshold) OVER (PARTITION BY model_name)"""

TUNED_THRESHOLD_PREDICTIONS = f"""
SELECT loan_id, model_name, score, CAST(score >= threshold AS INTEGER) AS prediction
FROM backtest_scores LEFT JOIN ({BEST_F1_THRESHOLD}) USING (model_name) WHERE score BETWEEN 0 AND 1"""

CONFUSION_ACCURACY = f"""
SELECT model_name, cutoff, threshold,
       count(*) FILTER (score >= threshold AND is_default = 1) AS tp,
       count(*) FILTER (score >= threshold AND is_default = 0) AS fp,
       count(*) FILTER (score < threshold AND is_default = 0) AS tn,
       count(*) FILTER (score < threshold AND is_default = 1) AS fn,
       (tp + tn) / count(*) AS accuracy
FROM {VALID_SCORES} JOIN (
    SELECT model_name, 'tuned' AS cutoff, threshold FROM ({BEST_F1_THRESHOLD})
    UNION ALL SELECT DISTINCT model_name, 'standard', 0.5 FROM backtest_scores) USING (model_name)
GROUP BY model_name, cutoff, threshold"""

SCORE_CALIBRATION = f"""
SELECT model_name, CAST(least(floor(score * 10), 9) AS INTEGER) AS band, count(*) AS n, avg(score) AS mean_score,
       avg(is_default) AS default_rate,
       avg(-ln(greatest(CASE WHEN is_default = 1 THEN score ELSE 1 - score END, 1e-15))) AS log_loss
FROM {VALID_SCORES} GROUP BY 1, 2"""

SCORE_DECILE_GAINS = f"""
SELECT model_name, decile, count(*) AS n, count(*) FILTER (is_default = 1) AS n_default, min(score) AS min_score,
       sum(sum(is_default)) OVER (PARTITION BY model_name ORDER BY decile)
           / nullif(sum(sum(is_default)) OVER (PARTITION BY model_name), 0) AS captured
FROM (
    SELECT *, CAST(1 + 10 * (rank() OVER (PARTITION BY model_name ORDER BY score DESC) - 1)
                       // count(*) OVER (PARTITION BY model_name) AS INTEGER) AS decile
    FROM {VALID_SCORES})
GROUP BY model_name, decile"""


def _placement_sql(score_column: str) -> str:
    """Build the SQL expression for a loan's DeLong placement value, computed from a difference of two mean ranks.

    The placement value is the fraction of the opposite class that the loan is correctly ranked against.
    """

    def mean_rank_sql(keys: str) -> str:
        n_ties = f"count(*) OVER (PARTITION BY {keys}, {score_column})"
        return f"(rank() OVER (PARTITION BY {keys} ORDER BY {score_column}) + {n_ties} / 2)"

    rank_diff = f"({mean_rank_sql('model_a, model_b')} - {mean_rank_sql('model_a, model_b, outcome')})"
    return f"CASE WHEN outcome = 1 THEN {rank_diff} / nullif(n_good, 0) ELSE 1 - {rank_diff} / nullif(n_default, 0) END"


CHAMPION_CHALLENGER_TEST = f"""
WITH greatest_scores AS (
    SELECT loan_id, model_name, max(score) AS score, max(max(is_default)) OVER (PARTITION BY loan_id) AS outcome
    FROM {VALID_SCORES} GROUP BY loan_id, model_name),
shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.outcome, a.score AS score_a, b.score AS score_b,
           count(*) FILTER (a.outcome = 1) OVER pair AS n_default, count(*) FILTER (a.outcome = 0) OVER pair AS n_good
    FROM greatest_scores a JOIN greatest_scores b ON a.loan_id = b.loan_id AND a.model_name < b.model_name
    WINDOW pair AS (PARTITION BY a.model_name, b.model_name)),
placed AS (SELECT *, {_placement_sql("score_a")} AS a, {_placement_sql("score_b")} AS b FROM shared)
SELECT model_a, model_b, n_default, n_good, avg(a) FILTER (outcome = 1) AS auc_a, avg(b) FILTER (outcome = 1) AS auc_b,
       sqrt(var_samp(a - b) FILTER (outcome = 1) / n_default + var_samp(a - b) FILTER (outcome = 0) / n_good)
           AS std_error,
       CASE WHEN auc_a - auc_b > 1.96 * std_error THEN model_a WHEN auc_b - auc_a > 1.96 * std_error THEN model_b END
           AS better
FROM placed GROUP BY model_a, model_b, n_default, n_good"""
