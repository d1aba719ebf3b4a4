"""Convert raw string columns into the 26 features of the loan default model.

Missing measures and tenure are imputed with the feature's *mode* (the smallest value on ties). Categories are
encoded as their 0-based *rank* by descending frequency (ties in code point order); null and unseen values are
encoded as the number of ranked values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, struct, when

from loanlens import settings
from loanlens.functions.constants import index_in_values
from loanlens.functions.loans import tenure, tenure_sql
from loanlens.functions.numbers import number, number_sql
from loanlens.operators.counting import count_values, top_k_per_group
from loanlens.operators.joins import lookup_join, sample_key_counts
from loanlens.operators.ordering import with_row_number
from loanlens.operators.profiling import fill_missing_keys
from loanlens.schema import (
    CATEGORIES,
    FEATURE_SOURCES,
    FEATURES,
    MEASURES,
    NUMERIC_FEATURES,
    TENURE,
)
from loanlens.sources.workspace import materialize

NUMERIC_SOURCES = (*MEASURES, "work_year")


def count_feature_values(
    loans: DataFrame,
    source_cols: Sequence[str] = FEATURE_SOURCES,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count rows per ``feature`` and ``number`` or category ``value``; both are null for missing values.

    All features are counted in one scan. Rows are aggregated by raw string first, so only distinct strings are parsed.
    """
    missing_cols = sorted(set(source_cols) - set(loans.columns))
    if missing_cols:
        raise ValueError(f"the input has no column {', '.join(missing_cols)}")
    source_name = col("column_name")
    is_category = source_name.isin(*CATEGORIES)
    is_tenure = source_name == "work_year"
    grouped = count_values(loans, source_cols, keys).groupBy(
        *keys,
        when(is_tenure, TENURE).otherwise(source_name).alias("feature"),
        when(is_tenure, tenure("value").cast("double"))
        .when(~is_category, number("value"))
        .alias("number"),
        when(is_category, col("value")).alias("value"),
    )
    return grouped.agg(F.sum("n").alias("n"))


def compute_feature_modes(loans: DataFrame) -> DataFrame:
    """Return the mode, the mode's frequency and the missing value count of each numeric feature."""
    is_number = col("number").isNotNull()
    summary_df = (
        count_feature_values(loans, NUMERIC_SOURCES)
        .groupBy("feature")
        .agg(
            F.min(when(is_number, struct(-col("n"), "number")))
            .getField("number")
            .alias("mode_value"),
            F.max(when(is_number, col("n"))).alias("n_mode"),
            F.sum(when(~is_number, col("n"))).alias("n_missing"),
        )
    )
    return fill_missing_keys(
        summary_df, "feature", NUMERIC_FEATURES, zero=["n_mode", "n_missing"]
    )


def rank_categories(counts: DataFrame) -> DataFrame:
    """Add the frequency rank ``category_index`` to counts of ``feature`` and ``value``. Scales to any cardinality."""
    non_null_df = counts.filter(col("value").isNotNull()).select(
        "feature", "value", "n"
    )
    ranked_df = with_row_number(
        non_null_df, ["feature"], [desc("n"), asc("value")], "category_index"
    )
    return ranked_df.withColumn("category_index", col("category_index").cast("int"))


def top_feature_values(counts: DataFrame, k: int) -> DataFrame:
    """Return each numeric feature's mode and each category's ``k`` most frequent values, ranked by ``position``."""
    # Sort missing values last and drop them afterwards. Filtering first would make Spark parse every input row.
    is_missing = col("number").isNull() & col("value").isNull()
    top_df = top_k_per_group(
        counts, ["feature"], [is_missing, desc("n"), asc("number"), asc("value")], k
    )
    return top_df.filter(
        ~is_missing & (col("value").isNotNull() | (col("position") == 1))
    )


def fit_modes(loans: DataFrame) -> dict[str, float]:
    """Return the mode of every numeric feature. Raises ``ValueError`` naming any column with no numeric values."""
    return _require_modes(
        {row.feature: row.mode_value for row in compute_feature_modes(loans).collect()}
    )


def _require_modes(modes: dict[str, float | None]) -> dict[str, float]:
    empty_cols = [
        name if name != TENURE else "tenure (work_year)"
        for name in NUMERIC_FEATURES
        if modes.get(name) is None
    ]
    if empty_cols:
        raise ValueError(
            f"no number at all in {', '.join(empty_cols)}, so there is no mode to fill gaps with"
        )
    return {name: modes[name] for name in NUMERIC_FEATURES}


def parse_numeric_features(loans: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns and the parsed numeric features, with nulls for missing values."""
    parse_exprs = {name: number_sql(name) for name in MEASURES} | {
        TENURE: f"double({tenure_sql('work_year')})"
    }
    return loans.selectExpr(
        *keep, *[f"{expr} AS {name}" for name, expr in parse_exprs.items()]
    )


def impute(
    loans: DataFrame, modes: dict[str, float], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, the mode-imputed numeric features, and the imputed value count ``n_filled``."""
    return _fill_nulls(parse_numeric_features(loans, keep), modes, keep)


def _fill_nulls(
    parsed_df: DataFrame, modes: dict[str, float], keep: Sequence[str]
) -> DataFrame:
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in NUMERIC_FEATURES)
    imputed_exprs = [
        f"coalesce({name}, {modes[name]!r}D) AS {name}" for name in NUMERIC_FEATURES
    ]
    return parsed_df.selectExpr(*keep, *imputed_exprs, f"{null_count_expr} AS n_filled")


def feature_array() -> Column:
    """Combine the feature columns into one array column."""
    return F.expr(f"array({', '.join(FEATURES)})")


@dataclass(frozen=True)
class FeatureEncoder:
    """Modes and category ranks fitted on one DataFrame that can be applied to any other.

    Low-cardinality categories store their values in ``short_lists``, in rank order, and are encoded without a join.
    The others use the distributed lookup table ``dictionary``, which free-text columns can make arbitrarily large.
    """

    modes: dict[str, float]
    n_ranked: dict[str, int]
    short_lists: dict[str, list[str]]
    dictionary: DataFrame | None = None

    @classmethod
    def fit(cls, loans: DataFrame) -> "FeatureEncoder":
        """Fit the encoder on all rows, including unlabelled ones."""
        return cls.from_counts(
            count_feature_values(loans), count_feature_values(loans, CATEGORIES)
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, category_counts: DataFrame | None = None
    ) -> "FeatureEncoder":
        """Fit from :func:`count_feature_values`. ``category_counts`` is a cheaper source for the category rows."""
        limit = settings.MAX_INLINE_CATEGORIES.read(counts.sparkSession)
        top_rows = sorted(
            top_feature_values(counts, limit + 1).collect(),
            key=lambda row: row.position,
        )

        modes = _require_modes({row.feature: row.number for row in top_rows})
        top_values = {
            name: [row.value for row in top_rows if row.feature == name]
            for name in CATEGORIES
        }
        inline_categories = {
            name: values for name, values in top_values.items() if len(values) <= limit
        }
        n_ranked = {name: len(values) for name, values in inline_categories.items()}
        high_cardinality = [
            name for name in CATEGORIES if name not in inline_categories
        ]
        if not high_cardinality:
            return cls(modes, n_ranked, inline_categories)
        source_df = counts if category_counts is None else category_counts
        dictionary = materialize(
            rank_categories(source_df.filter(col("feature").isin(high_cardinality))),
            "dictionary",
        )
        n_ranked |= dict(dictionary.groupBy("feature").count().collect())
        return cls(modes, n_ranked, inline_categories, dictionary)

    def transform(self, loans: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns, one double column per feature, and the counters ``n_filled`` and ``n_unranked``.

        All other input columns are dropped. To keep a feature's raw string, copy it to another column first.
        """
        return self.transform_parsed(
            parse_numeric_features(loans, [*keep, *CATEGORIES]), keep
        )

    def transform_parsed(
        self, parsed_df: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`transform`, for output of :func:`parse_numeric_features` that includes the category columns."""
        df = _fill_nulls(parsed_df, self.modes, [*keep, *CATEGORIES]).withColumns(
            self._short_ranks
        )
        for name in CATEGORIES:
            if name not in self.short_lists:
                df = self._join_rank(df, name, parsed_df)
        rank_exprs = {
            name: f"double(coalesce(_rank_{name}, {self.n_ranked[name]})) AS {name}"
            for name in CATEGORIES
        }
        unranked_count_expr = " + ".join(
            f"int(_rank_{name} IS NULL)" for name in CATEGORIES
        )
        feature_exprs = [rank_exprs.get(name, name) for name in FEATURES]
        return df.selectExpr(
            *keep, *feature_exprs, "n_filled", f"{unranked_count_expr} AS n_unranked"
        )

    @cached_property
    def _short_ranks(self) -> dict[str, Column]:
        categories = self.short_lists.items()
        return {
            f"_rank_{name}": index_in_values(values, col(name).cast("string"))
            for name, values in categories
        }

    def _join_rank(self, df: DataFrame, name: str, loans: DataFrame) -> DataFrame:
        lookup_df = self.dictionary.filter(col("feature") == name).withColumnRenamed(
            "value", name
        )
        if loans.isStreaming:
            # Estimate the stream's key skew from the training counts, and treat null as a hot key too.
            null_key_df = lookup_df.select(
                lit(None).cast("string").alias(name), F.max("n").alias("n")
            )
            key_counts = lookup_df.select(name, "n").unionByName(null_key_df)
        else:
            key_counts = sample_key_counts(loans, [name])
        ranks_df = lookup_df.select(name, col("category_index").alias(f"_rank_{name}"))
        return lookup_join(df, ranks_df, [name], key_counts=key_counts)
