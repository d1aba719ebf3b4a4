"""DuckDB reference queries for the feature preparation steps."""

from loanlens.functions.duckdb_sql import LABEL, TENURE, number, unpivot
from loanlens.schema import CATEGORIES, FEATURES, MEASURES, NUMERIC_FEATURES


def _typed_table_sql(table: str) -> str:
    numeric_casts = ", ".join(f'{number(name)} AS "{name}"' for name in MEASURES)
    return f"(SELECT * REPLACE ({numeric_casts}), CAST({TENURE} AS DOUBLE) AS tenure FROM {table})"


CATEGORY_INDEX_DICTIONARY = f"""
SELECT column_name, value, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS category_index
FROM {unpivot("loan_records", CATEGORIES)} WHERE value IS NOT NULL GROUP BY column_name, value"""

FEATURE_MODES = f"""
WITH typed AS MATERIALIZED {_typed_table_sql("loan_records")},
counts AS (SELECT column_name AS feature, value, count(*) AS n FROM {unpivot("typed", NUMERIC_FEATURES)} GROUP BY ALL)
SELECT feature, first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS mode_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS n_mode, coalesce(max(n) FILTER (value IS NULL), 0) AS n_missing
FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature) LEFT JOIN counts USING (feature) GROUP BY feature"""

_ENCODER_CTES = f"WITH modes AS MATERIALIZED ({FEATURE_MODES}), ranks AS MATERIALIZED ({CATEGORY_INDEX_DICTIONARY})"
_N_FILLED = (
    "CAST("
    + " + ".join(f'CAST(t."{name}" IS NULL AS INTEGER)' for name in NUMERIC_FEATURES)
    + " AS INTEGER)"
)
_N_UNRANKED = " + ".join(
    f"CAST(r_{name}.value IS NULL AS INTEGER)" for name in CATEGORIES
)
_RANK_JOINS = " ".join(
    f"LEFT JOIN ranks r_{name} ON r_{name}.column_name = '{name}' AND r_{name}.value = t.{name}"
    for name in CATEGORIES
)


def _feature_sql(name: str) -> str:
    if name in CATEGORIES:
        n_categories = f"(SELECT count(*) FROM ranks WHERE column_name = '{name}')"
        return f"CAST(coalesce(r_{name}.category_index, {n_categories}) AS DOUBLE)"
    return f"""coalesce(t."{name}", (SELECT mode_value FROM modes WHERE feature = '{name}'))"""


_IMPUTED = ", ".join(
    f"{_feature_sql(name)} AS {name}_imputed" for name in NUMERIC_FEATURES
)
_FEATURE_LIST = "[" + ", ".join(map(_feature_sql, FEATURES)) + "]"
_WEIGHT = "CASE WHEN label = 1 THEN avg(1 - label) OVER () ELSE 1 - avg(1 - label) OVER () END"

MODE_IMPUTED_LOANS = f"{_ENCODER_CTES} SELECT loan_id, {_IMPUTED}, {_N_FILLED} AS n_filled FROM {_typed_table_sql('loan_records')} t"

CLASS_BALANCE_WEIGHTS = f"""
SELECT loan_id, label, {_WEIGHT} AS weight
FROM (SELECT loan_id, {LABEL} AS label FROM loan_records) WHERE label IS NOT NULL"""

TRAINING_FEATURE_VECTORS = f"""{_ENCODER_CTES}
SELECT loan_id, label, {_WEIGHT} AS weight, {_FEATURE_LIST} AS features
FROM (SELECT *, {LABEL} AS label FROM {_typed_table_sql("loan_records")}) t {_RANK_JOINS} WHERE label IS NOT NULL"""

APPLICATION_FEATURE_VECTORS = f"""{_ENCODER_CTES}
SELECT loan_id, {_FEATURE_LIST} AS features, {_N_FILLED} AS n_filled, {_N_UNRANKED} AS n_unranked
FROM {_typed_table_sql("loan_applications")} t {_RANK_JOINS}"""

FEATURE_LABEL_CORRELATION = f"""
WITH cells AS (
    SELECT label, weight, unnest({list(FEATURES)}) AS feature, unnest(features) AS x
    FROM ({TRAINING_FEATURE_VECTORS}) WHERE weight > 0),
means AS (
    SELECT feature, sum(weight * x) / sum(weight) AS mean_value, min(x) < max(x) AS varies FROM cells GROUP BY feature)
SELECT feature, mean_value,
       CASE WHEN varies THEN sqrt(sum(weight * (x - mean_value) ** 2) / sum(weight)) ELSE 0 END AS std_value,
       CASE WHEN varies THEN sum(weight * (x - mean_value) * (label - 0.5)) / sum(weight) / (0.5 * std_value) END
           AS correlation
FROM cells JOIN means USING (feature) GROUP BY feature, mean_value, varies"""
