"""Loan portfolio analysis: column profiling, exposure and default rates."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import drift, instalments, lending, repeats
from loanlens.operators.counting import count_tokens, distinct_values
from loanlens.operators.profiling import column_auc, profile_columns
from loanlens.schema import CODED_COLUMNS, EXCLUDED_MEASURES, MEASURES
from loanlens.sources.readers import loan_applications, loan_records, spread
from loanlens.sources.views import query_views

# An analyst query built from three chained views, each selecting from the previous one.
INTEREST_BY_TENURE_VIEWS = {
    "employed_loans": "SELECT * FROM loans WHERE work_year IS NOT NULL",
    "priced_loans": """
        SELECT loan_tenure(work_year) AS tenure,
               loan_number(year_of_loan) * loan_number(monthly_payment) * 12 - loan_number(total_loan) AS total_money
        FROM employed_loans""",
    "interest_by_tenure": """
        SELECT tenure, count(*) AS n, count(total_money) AS n_priced, avg(total_money) AS mean_money
        FROM priced_loans
        GROUP BY tenure""",
}


def sql_over_loan_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean interest payable by tenure using chained SQL views."""
    return query_views(loan_records(spark, data_dir), "loans", INTEREST_BY_TENURE_VIEWS)


def title_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token in the loan titles."""
    return count_tokens(loan_records(spark, data_dir), "title")


def distinct_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each categorical string column."""
    return distinct_values(loan_records(spark, data_dir), CODED_COLUMNS)


def work_year_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw employment length value with its count and parsed tenure."""
    return lending.count_tenure_variants(loan_records(spark, data_dir))


def loan_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure column: null, invalid and distinct counts, range and mean."""
    return profile_columns(spread(loan_records(spark, data_dir)))


def single_column_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's univariate AUC for default. A very high value suggests target leakage."""
    return column_auc(
        spread(loan_records(spark, data_dir)), (*MEASURES, *EXCLUDED_MEASURES)
    )


def largest_defaulted_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest defaulted loans."""
    return lending.largest_defaults(loan_records(spark, data_dir))


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate overall and by work type, grade, employer type, industry and tenure."""
    return lending.default_rates(loan_records(spark, data_dir))


def default_rate_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by issue month, to track portfolio quality over time."""
    return lending.vintage_default_rates(loan_records(spark, data_dir))


def amount_histogram_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a loan amount histogram per industry, with each bin's share and cumulative share."""
    return lending.amount_distribution(loan_records(spark, data_dir), "industry")


def employer_share_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employer type's share of loans per industry, alongside its overall share."""
    return lending.category_share_by_group(
        loan_records(spark, data_dir), "industry", "employer_type"
    )


def interest_by_class_and_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum principal and interest payable by grade and term."""
    return lending.interest_per_class_and_term(loan_records(spark, data_dir))


def top_borrowers_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten borrowers by total principal in each industry."""
    return lending.top_borrowers(loan_records(spark, data_dir), "industry")


def application_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category shares between applications and loan records, flagging values unseen in training."""
    return drift.compute_category_drift(
        loan_records(spark, data_dir), loan_applications(spark, data_dir)
    )


def application_measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's drift from loan records to applications, as KS distance and population stability index."""
    return drift.compute_numeric_drift(
        spread(loan_records(spark, data_dir)), loan_applications(spark, data_dir)
    )


def repeated_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications that duplicate one with a lower ID, so that no request is approved twice."""
    return repeats.find_duplicate_loans(loan_applications(spark, data_dir))


def reexported_loan_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the loans that were exported more than once with conflicting values."""
    return repeats.count_export_conflicts(loan_records(spark, data_dir))


def application_borrower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the borrower's prior loans, defaults and active instalments for each application."""
    return instalments.compute_borrower_history(
        loan_records(spark, data_dir), loan_applications(spark, data_dir)
    )
