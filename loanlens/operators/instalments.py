"""Monthly amortization schedules and point-in-time borrower history for loan applications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    make_date,
    rint,
    sequence,
    when,
    year,
)

from loanlens.functions.loans import issue_month, label
from loanlens.functions.numbers import MAX_BINNED_AMOUNT, number, precise_sum
from loanlens.operators.joins import lookup_join
from loanlens.sources.workspace import materialize

_MAX_TERM_MONTHS = 480

# Upper bound on the number of months between any two valid issue months.
_MAX_CALENDAR_MONTHS = 12 * 1100


def _issue_month_index() -> Column:
    return year(issue_month()) * 12 + F.month(issue_month()) - 1


def parse_loan_terms(loans_df: DataFrame) -> DataFrame:
    """Parse each loan's ``principal``, ``payment``, monthly ``rate``, ``n_months`` and ``issued`` month, and add ``is_usable``."""
    terms_df = loans_df.select(
        number("total_loan").alias("principal"),
        number("monthly_payment").alias("payment"),
        number("interest").alias("interest"),
        (number("year_of_loan") * 12).alias("n_months"),
        _issue_month_index().alias("issued"),
    )
    n_months = col("n_months")
    is_usable = col("interest").between(0, 100) & col("issued").isNotNull()
    is_usable &= n_months.between(1, _MAX_TERM_MONTHS) & (n_months == rint(n_months))
    for amount in (col("principal"), col("payment")):
        is_usable &= (amount > 0) & (amount < MAX_BINNED_AMOUNT)
    return terms_df.withColumns(
        {"rate": col("interest") / 1200, "is_usable": coalesce(is_usable, lit(False))}
    )


def build_monthly_schedule(terms_df: DataFrame) -> DataFrame:
    """Aggregate the instalment count, interest and principal due per ``month``. Unusable loans count under a null month.

    An instalment's principal is the payment minus interest, capped at the balance; the final instalment repays the
    remaining balance. Balances use the closed-form annuity formula, so no per-loan iteration is needed.
    """
    principal = col("principal")
    payment = col("payment")
    rate = col("rate")
    n_paid = col("paid")
    n_instalments = when(col("is_usable"), col("n_months").cast("int")).otherwise(1)
    instalments_df = terms_df.withColumn(
        "paid", explode(sequence(lit(0), n_instalments - 1))
    )

    annuity_factor = when(rate > 0, expm1(n_paid * log1p(rate)) / rate).otherwise(
        n_paid
    )
    balance = greatest(
        principal - (payment - principal * rate) * annuity_factor, lit(0.0)
    )
    principal_due = when(n_paid == n_instalments - 1, balance).otherwise(
        least(payment - balance * rate, balance)
    )
    due_month_index = when(col("is_usable"), col("issued") + n_paid + 1).alias("due")
    monthly_df = instalments_df.groupBy(due_month_index).agg(
        count("*").alias("n_due"),
        precise_sum(balance * rate).alias("interest_due"),
        precise_sum(principal_due).alias("principal_due"),
    )
    month = make_date(
        call_function("div", col("due"), lit(12)).cast("int"),
        col("due") % 12 + 1,
        lit(1),
    )
    return monthly_df.select(
        month.alias("month"), "n_due", "interest_due", "principal_due"
    )


def compute_borrower_history(
    records_df: DataFrame, applications_df: DataFrame
) -> DataFrame:
    """For each application, summarize the borrower's loans from earlier months: total, defaulted and still active.

    All four metrics are null if the application has no borrower or month. Both sides are reduced to monthly grain
    before the join to limit skew, so even a broker account with a tenth of the book only costs as much as its months.
    """
    term_months = floor(
        least(greatest(number("year_of_loan") * 12, lit(0)), lit(_MAX_CALENDAR_MONTHS))
    )
    user_id = col("user_id").try_cast("long").alias("user_id")
    monthly_loans_df = records_df.groupBy(
        user_id, _issue_month_index().alias("issued"), term_months.alias("term")
    ).agg(
        count("*").alias("n"),
        count_if(label() == 1).alias("n_default"),
        precise_sum(number("monthly_payment")).alias("payment"),
    )
    application_keys_df = applications_df.select(
        "loan_id", user_id, _issue_month_index().alias("month")
    )
    join_keys = ["user_id", "month"]
    prior_loans_df = (
        application_keys_df.select(*join_keys)
        .distinct()
        .join(monthly_loans_df, "user_id")
        .filter(col("issued") < col("month"))
    )
    is_active = col("month") - col("issued") <= col("term")
    history_df = prior_loans_df.groupBy(*join_keys).agg(
        F.sum("n").alias("n_loans"),
        F.sum("n_default").alias("n_default"),
        F.sum(when(is_active, col("n"))).alias("n_running"),
        precise_sum(when(is_active, col("payment"))).alias("running_payment"),
    )
    joined_df = lookup_join(
        application_keys_df,
        materialize(history_df, "history"),
        join_keys,
        from_files=True,
    )
    has_join_keys = col("user_id").isNotNull() & col("month").isNotNull()
    metric_cols = [
        when(has_join_keys, coalesce(name, lit(0))).alias(name)
        for name in history_df.columns[2:]
    ]
    return joined_df.select("loan_id", "user_id", *metric_cols)
