"""Standard loan reports. Each reads an input path and writes to an output directory that must not already exist."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, lit

from loanlens.functions.loans import LONG_TENURE_YEARS
from loanlens.functions.text import escape_line_breaks
from loanlens.operators import lending
from loanlens.operators.counting import count_by, count_tokens, with_share
from loanlens.operators.instalments import parse_loan_terms, build_monthly_schedule
from loanlens.operators.ordering import with_descending_rank
from loanlens.parallel import parallel_map
from loanlens.sources import filesystem
from loanlens.sources.readers import is_parquet, read_lines, read_loans, table_path
from loanlens.sources.workspace import materialize, scratch_path, create_small_df
from loanlens.sources.writers import (
    format_count_line,
    format_histogram_line,
    order_by_count_desc,
    publish_csv,
    publish_table,
    write_csv,
    write_lines,
    write_one_file,
)

log = logging.getLogger(__name__)


def _ranked_industries(loans: DataFrame) -> DataFrame:
    return order_by_count_desc(count_by(loans, "industry"), "industry")


def _write_industry_file(ranked: DataFrame, path: str) -> None:
    write_one_file(ranked, format_count_line(escape_line_breaks("industry")), path)


def _ranked_employer_types(loans: DataFrame) -> DataFrame:
    return order_by_count_desc(
        with_share(count_by(loans, "employer_type")), "employer_type"
    )


def write_industry_counts(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write loan counts per industry to a single file of ``industry<TAB>n`` lines, in descending order."""
    filesystem.require_absent(spark, output_path)
    # The text output cannot distinguish null from an empty string, so materialize the counts to return them
    # without rescanning the input.
    counts = materialize(
        count_by(read_loans(spark, input_path), "industry"), "industry-counts"
    )
    ranked = order_by_count_desc(counts, "industry")
    _write_industry_file(ranked, output_path)
    return ranked


def write_token_ranking(
    spark: SparkSession, input_path: str, output_path: str, single_file: bool = True
) -> DataFrame:
    """Write the token counts of text files to a single file of ``token<TAB>n`` lines, in descending order.

    Counting and sorting run in parallel and leave no intermediate files. If ``single_file`` is false, the sorted
    partitions are not concatenated, and the output is globally ordered across multiple files.
    """
    counts = count_tokens(read_lines(spark, input_path), "line")
    write = write_one_file if single_file else write_lines
    write(
        order_by_count_desc(counts, "token"),
        format_count_line(col("token")),
        output_path,
    )
    return counts


def write_employer_shares(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write each employer type's share of all records as headerless CSV, in descending order."""
    return publish_csv(
        _ranked_employer_types(read_loans(spark, input_path)).drop("n"), output_path
    )


def write_interest_payable(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write the borrower and total interest payable for each loan record as headerless CSV."""
    interest = lending.interest_per_loan(read_loans(spark, input_path))
    write_csv(interest, output_path)
    return interest


def write_borrower_interest(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write each borrower's total interest across all their loans as headerless CSV."""
    return publish_csv(
        lending.interest_per_borrower(read_loans(spark, input_path)), output_path
    )


def write_long_tenure(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    above: int = LONG_TENURE_YEARS,
) -> DataFrame:
    """Write the borrowers employed for more than ``above`` years as headerless CSV."""
    borrowers = lending.long_tenure(read_loans(spark, input_path), above)
    write_csv(borrowers, output_path)
    return borrowers


def write_long_tenure_statuses(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    above: int = LONG_TENURE_YEARS,
) -> DataFrame:
    """Write the review status distribution of long-tenure borrowers as headerless CSV, by descending count."""
    statuses = lending.long_tenure_status_distribution(
        read_loans(spark, input_path), above
    )
    return publish_csv(order_by_count_desc(statuses, "censor_status"), output_path)


def write_interest_ranking(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Rank loans with non-null interest payable and write them as Parquet, globally ordered by rank."""
    filesystem.require_absent(spark, output_path)
    interest = lending.interest_per_loan(
        read_loans(spark, input_path), keep=["loan_id", "user_id"]
    )
    # Exploding a single-element array blocks pushdown of the null filter, so each amount is parsed only once.
    exploded = interest.withColumn("total_money", explode(array("total_money")))
    non_null_interest = exploded.filter(col("total_money").isNotNull())
    return publish_table(
        with_descending_rank(non_null_interest, "total_money", "money_rank"),
        output_path,
    )


def write_repayment_schedule(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write the instalments, interest and principal due each month, and log the number of excluded rows.

    Rows without a valid amount, payment, rate, term or issue date are excluded. Defaults and early repayments are
    ignored.
    """
    filesystem.require_absent(spark, output_path)
    schedule = materialize(
        build_monthly_schedule(parse_loan_terms(read_loans(spark, input_path))),
        "schedule",
    )
    excluded = schedule.filter(col("month").isNull()).first()
    log.info("left %d rows out of the schedule", excluded.n_due if excluded else 0)
    return publish_table(
        schedule.filter(col("month").isNotNull()).orderBy("month"), output_path
    )


@dataclass(frozen=True)
class Report:
    """A batch report definition.

    ``rows`` builds the DataFrame in output order, ``write`` saves it, and ``rows_used`` is a SQL aggregate over that
    DataFrame that counts the contributing input rows.
    """

    name: str
    rows: Callable[[DataFrame], DataFrame]
    write: Callable[[DataFrame, str], None]
    rows_used: str


BATCH_REPORTS = (
    Report("industry_counts", _ranked_industries, _write_industry_file, "sum(n)"),
    Report(
        "employer_share",
        _ranked_employer_types,
        lambda df, path: write_csv(df.drop("n"), path),
        "sum(n)",
    ),
    Report(
        "amount_histogram",
        lambda loans: lending.amount_histogram(loans).orderBy("lo"),
        lambda df, path: write_lines(df, format_histogram_line(), path),
        "sum(n)",
    ),
    Report(
        "interest_payable", lending.interest_per_loan, write_csv, "count(total_money)"
    ),
    Report("long_tenure", lending.long_tenure, write_csv, "count(*)"),
)

_BATCH_COLUMNS = (
    "user_id",
    "total_loan",
    "year_of_loan",
    "monthly_payment",
    "employer_type",
    "industry",
    "work_year",
    "censor_status",
)
_COMPLETION_MARKER = "_FINISHED.json"


def write_report_batch(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write the five standard reports to separate directories and return their written and used row counts.

    A report is complete once its directory contains the completion marker, which is written last. A rerun skips
    completed reports and rebuilds the rest, moving any partial output from an interrupted run to ``_unfinished``.
    """
    markers = {
        report.name: _read_completion_marker(spark, input_path, output_path, report)
        for report in BATCH_REPORTS
    }
    pending = [report for report in BATCH_REPORTS if markers[report.name] is None]
    if pending:
        loans = read_loans(spark, input_path).select(*_BATCH_COLUMNS)
        if len(pending) > 1 and not is_parquet(spark, input_path):
            loans = materialize(loans, "parsed-csv")
        new_markers = parallel_map(
            spark,
            lambda report: _write_report(loans, input_path, output_path, report),
            pending,
        )
        markers |= {
            report.name: marker
            for report, marker in zip(pending, new_markers, strict=True)
        }
    row_counts = [
        (name, marker["n_written"], marker["n_used"])
        for name, marker in markers.items()
    ]
    return create_small_df(
        spark, row_counts, "report string, n_written long, n_used long"
    )


def _read_completion_marker(
    spark: SparkSession, input_path: str, output_path: str, report: Report
) -> dict | None:
    path = filesystem.join(output_path, report.name, _COMPLETION_MARKER)
    if not filesystem.exists(spark, path):
        return None
    marker = json.loads(filesystem.read_text(spark, path))
    if marker["input"] != input_path:
        raise FileExistsError(
            f"{output_path} holds reports on another input, {marker['input']}"
        )
    log.info("keeping the finished report %s", report.name)
    return marker


def _write_report(
    loans: DataFrame, input_path: str, output_path: str, report: Report
) -> dict:
    spark = loans.sparkSession
    report_dir = filesystem.join(output_path, report.name)
    if filesystem.exists(spark, report_dir):
        filesystem.rename(
            spark,
            report_dir,
            filesystem.join(output_path, "_unfinished", f"{report.name}-{uuid4().hex}"),
        )
    # Observe metrics in the write stage, where Spark counts each partition once even if its task is retried.
    metrics = Observation()
    n_used = coalesce(expr(report.rows_used), lit(0))
    report.write(
        report.rows(loans).observe(
            metrics, count("*").alias("n_written"), n_used.alias("n_used")
        ),
        report_dir,
    )
    marker = {"input": input_path, **metrics.get}
    filesystem.write_text(
        spark, filesystem.join(report_dir, _COMPLETION_MARKER), json.dumps(marker)
    )
    return marker


def _run_on_loan_records(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(
        spark, table_path(data_dir, "loan_records"), scratch_path(spark, job.__name__)
    )


def industry_loan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of loan records per industry, in descending order."""
    return _run_on_loan_records(write_industry_counts, spark, data_dir)


def industry_token_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts for the single-column industry export."""
    return write_token_ranking(
        spark,
        table_path(data_dir, "industry_lines"),
        scratch_path(spark, "token-ranking"),
    )


def employer_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employer type's share of all loan records."""
    return _run_on_loan_records(write_employer_shares, spark, data_dir)


def loan_interest_payable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total interest payable for each loan record."""
    return _run_on_loan_records(write_interest_payable, spark, data_dir)


def borrower_interest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's total interest across all their loans."""
    return _run_on_loan_records(write_borrower_interest, spark, data_dir)


def long_tenure_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of borrowers employed for more than five years."""
    return _run_on_loan_records(write_long_tenure, spark, data_dir)


def long_tenure_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review status distribution of borrowers employed for more than five years."""
    return _run_on_loan_records(write_long_tenure_statuses, spark, data_dir)


def loans_ranked_by_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loans by interest payable, excluding nulls. Ties share a rank."""
    return _run_on_loan_records(write_interest_ranking, spark, data_dir)


def loan_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows written and used by each of the five standard reports."""
    return _run_on_loan_records(write_report_batch, spark, data_dir)


def monthly_repayment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instalments, interest and principal due per calendar month across the loan portfolio."""
    return _run_on_loan_records(write_repayment_schedule, spark, data_dir)
