"""Loan portfolio analytics. Duplicate rows and ids are counted, not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
)

from loanlens.functions.loans import (
    LONG_TENURE_YEARS,
    interest_payable,
    issue_month,
    label,
    tenure,
    tenure_text,
)
from loanlens.functions.numbers import number, precise_sum, safe_divide
from loanlens.operators.counting import (
    BIN_WIDTH,
    count_by,
    count_values,
    histogram,
    top_k_per_group,
    with_share,
)
from loanlens.operators.joins import null_safe_join
from loanlens.operators.ordering import with_running_totals
from loanlens.schema import AMOUNT, CATEGORIES, OUTCOME, TENURE


def amount_histogram(
    loans: DataFrame, width: int = BIN_WIDTH, keys: Sequence[str] = ()
) -> DataFrame:
    """Count the loans in each principal bin."""
    return histogram(loans, number(AMOUNT), width, keys)


def amount_distribution(
    loans: DataFrame, key: str, width: int = BIN_WIDTH
) -> DataFrame:
    """Return the principal histogram for each group, with each bin's fraction and cumulative fraction."""
    bins = with_running_totals(
        amount_histogram(loans, width, [key]), [key], "lo", ["n"]
    )
    return bins.select(
        key,
        "lo",
        "hi",
        "n",
        safe_divide("n", "total_n").alias("fraction"),
        safe_divide("running_n", "total_n").alias("running_fraction"),
    )


def interest_per_loan(
    loans: DataFrame, keep: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return the total interest payable for each row as ``total_money``. Negative amounts are kept."""
    return loans.select(*keep, interest_payable().alias("total_money"))


def interest_per_borrower(loans: DataFrame) -> DataFrame:
    """Return the loan count, count of loans with non-null interest, and total interest per ``user_id``."""
    return (
        interest_per_loan(loans)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_loans"),
            count("total_money").alias("n_priced"),
            precise_sum("total_money").alias("total_money"),
        )
    )


def interest_per_class_and_term(loans: DataFrame) -> DataFrame:
    """Sum principal and interest per grade and term, and count loans whose instalments total less than the principal."""
    loan_interest = loans.select(
        "class",
        number("year_of_loan").alias("term"),
        number(AMOUNT).alias("amount"),
        interest_payable().alias("money"),
    )
    has_interest = col("money").isNotNull()
    totals = loan_interest.groupBy("class", "term").agg(
        count("money").alias("n"),
        precise_sum(when(has_interest, col("amount"))).alias("principal"),
        precise_sum("money").alias("total_money"),
        count_if(col("money") < 0).alias("n_negative"),
    )
    return totals.filter(col("n") > 0)


def long_tenure(loans: DataFrame, above: int = LONG_TENURE_YEARS) -> DataFrame:
    """Return the id, review status and employment length for borrowers employed more than ``above`` years."""
    return loans.filter(tenure() > above).select(
        "user_id", "censor_status", tenure_text().alias("work_year")
    )


def long_tenure_status_distribution(
    loans: DataFrame, above: int = LONG_TENURE_YEARS
) -> DataFrame:
    """Return the distribution of review statuses across the records of long-tenure borrowers."""
    return with_share(count_by(long_tenure(loans, above), "censor_status"))


def count_tenure_variants(
    loans: DataFrame, above: int = LONG_TENURE_YEARS
) -> DataFrame:
    """Return each distinct raw employment length with its row count and parsed value."""
    variants = count_by(loans, "work_year").withColumn(TENURE, tenure())
    return variants.withColumn("is_long", coalesce(col(TENURE) > above, lit(False)))


def largest_defaults(loans: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` largest defaulted loans, ranked in ``position``. Each task emits only its local top ``k``."""
    defaults = loans.filter(label() == 1).select(
        "loan_id", "user_id", number(AMOUNT).alias(AMOUNT)
    )
    sort_order = [desc(AMOUNT), asc_nulls_last("loan_id"), asc_nulls_last("user_id")]
    top_k = defaults.filter(col(AMOUNT).isNotNull()).orderBy(*sort_order).limit(k)
    return top_k_per_group(top_k, [], sort_order, k).select(
        "position", *defaults.columns
    )


def top_borrowers(loans: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` borrowers by total principal in each group, breaking ties by ascending id."""
    amounts = loans.filter(col("user_id").isNotNull()).select(
        key, "user_id", number(AMOUNT).alias("amount")
    )
    borrowers = amounts.groupBy(key, "user_id").agg(
        count("amount").alias("n_loans"),
        F.round(precise_sum("amount"), 2).alias("principal"),
    )
    top_k = top_k_per_group(
        borrowers.filter(col("n_loans") > 0),
        [key],
        [desc("principal"), asc("user_id")],
        k,
    )
    return top_k.select(key, "position", "user_id", "n_loans", "principal")


def category_share_by_group(loans: DataFrame, group_key: str, column: str) -> DataFrame:
    """Return the share of each ``column`` value within each group and across the whole portfolio."""
    counts = count_by(loans, group_key, column)
    overall = with_share(
        counts.groupBy(column).agg(F.sum("n").alias("n")), name="overall_fraction"
    ).drop("n")
    return null_safe_join(with_share(counts, within=[group_key]), overall, [column])


def default_rates(loans: DataFrame) -> DataFrame:
    """Compute the default rate overall, per category value and per tenure in a single scan."""
    enriched = loans.withColumns(
        {"label": label(), TENURE: tenure(), "all": lit("all")}
    )
    counts = count_values(enriched, [*CATEGORIES, TENURE, "all"], keys=["label"])
    return _with_default_rate(
        counts.withColumnRenamed("column_name", "dimension"), ["dimension", "value"]
    )


def vintage_default_rates(loans: DataFrame) -> DataFrame:
    """Compute the default rate per issue month (``vintage``). Unparseable dates are grouped under a null vintage."""
    counts = count_by(loans, "issue_date", OUTCOME).withColumns(
        {"vintage": issue_month(), "label": label()}
    )
    return _with_default_rate(counts, ["vintage"])


def _with_default_rate(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = counts.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum(when(col("label").isNotNull(), col("n")).otherwise(0)).alias(
            "n_labelled"
        ),
        F.sum(when(col("label") == 1, col("n")).otherwise(0)).alias("n_default"),
    )
    return totals.withColumn("default_rate", safe_divide("n_default", "n_labelled"))


def flagged_exposure(scored: DataFrame, key: str) -> DataFrame:
    """Return the total requested ``amount``, mean ``probability``, and flagged count and principal per group."""
    is_flagged = col("prediction") == 1
    return scored.groupBy(key).agg(
        count("*").alias("n"),
        coalesce(precise_sum("amount"), lit(0.0)).alias("principal"),
        avg("probability").alias("mean_probability"),
        count_if(is_flagged).alias("n_flagged"),
        coalesce(precise_sum(when(is_flagged, col("amount"))), lit(0.0)).alias(
            "flagged_principal"
        ),
    )
