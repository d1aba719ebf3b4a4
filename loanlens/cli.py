"""Command-line interface: ``python -m loanlens <job> <paths> [options]``.

Arguments are derived from the job function's signature: required parameters are positional, the rest are options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loanlens import catalog
from loanlens.plans import backtests, ingest, maintenance, models, preparation, reports
from loanlens.session import build_session
from loanlens.streaming import feed, lines
from loanlens.streaming import models as model_streams
from loanlens.streaming.runner import Pace, StoredStream

JOBS: dict[str, Callable] = {
    "industry-counts": reports.write_industry_counts,
    "token-ranking": reports.write_token_ranking,
    "amount-histogram": ingest.write_amount_histogram,
    "employer-shares": reports.write_employer_shares,
    "interest-payable": reports.write_interest_payable,
    "borrower-interest": reports.write_borrower_interest,
    "interest-ranking": reports.write_interest_ranking,
    "long-tenure": reports.write_long_tenure,
    "long-tenure-statuses": reports.write_long_tenure_statuses,
    "repayment-schedule": reports.write_repayment_schedule,
    "report-batch": reports.write_report_batch,
    "audit-csv": ingest.audit_csv,
    "compare-layouts": ingest.compare_layouts,
    "load-csv": ingest.load_csv,
    "load-headerless-csv": ingest.load_headerless_csv,
    "ingest-csv": ingest.ingest_csv,
    "export-column": ingest.export_column,
    "export-loans": ingest.export_loans,
    "check-numbers": ingest.check_numbers,
    "typed-loans": ingest.write_typed_loans,
    "training-table": preparation.write_training_table,
    "train-and-report": models.train_and_report,
    "assess": models.assess_on_holdout,
    "train": models.train_and_save,
    "score": models.score_applications,
    "train-per-segment": models.train_per_segment,
    "scorecard": models.build_scorecard,
    "fit-calibration": backtests.fit_calibration,
    "calibrate": backtests.calibrate_scores,
    "compare-models": backtests.compare_models,
    "merge-feed": maintenance.merge_feed,
    "list-superseded": maintenance.list_superseded,
    "refresh-counts": maintenance.refresh_counts,
    "follow-csv-files": lines.follow_csv_files,
    "follow-token-counts": lines.follow_token_counts,
    "follow-current-loans": feed.follow_current_loans,
    "follow-amount-histogram": feed.follow_amount_histogram,
    "follow-interest-ledger": feed.follow_interest_ledger,
    "follow-daily-default-rate": feed.follow_daily_default_rate,
    "follow-weekly-employer-share": feed.follow_weekly_employer_share,
    "follow-default-scores": model_streams.follow_default_scores,
    "follow-monthly-accuracy": model_streams.follow_monthly_accuracy,
    "follow-model-refresh": model_streams.follow_model_refresh,
    "query": catalog.run_query,
}

# Jobs run mainly to inspect their result, which is printed even without --show.
_ALWAYS_PREVIEW_JOBS = {
    "audit-csv",
    "check-numbers",
    "report-batch",
    "train-and-report",
    "train-per-segment",
    "refresh-counts",
    "list-superseded",
    "compare-layouts",
    "compare-models",
    "query",
}
_PREVIEW_ROWS = 20


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    option = "--" + parameter.name.replace("_", "-")
    if default is inspect.Parameter.empty:
        parser.add_argument(parameter.name)
    elif isinstance(default, Pace):
        parser.add_argument(
            "--interval",
            help='keep running with a batch every so often, such as "1 minute"',
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=default.files_per_batch
        )
    elif isinstance(default, bool):
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            option,
            nargs="+",
            type=type(default[0]),
            default=default,
            help=f"default: {default}",
        )
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(
            option, type=arg_type, default=default, help=f"default: {default}"
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanlens",
        description="Reports, default models and streams over loan data.",
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        if job is catalog.run_query:
            command.formatter_class = argparse.RawDescriptionHelpFormatter
            command.epilog = "queries:\n" + catalog.format_query_descriptions()
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(command, parameter)
        num_rows = _PREVIEW_ROWS if name in _ALWAYS_PREVIEW_JOBS else 0
        command.add_argument(
            "--show",
            type=int,
            default=num_rows,
            metavar="ROWS",
            help="rows of the result to print",
        )
        command.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job, await termination if it is a streaming query, and preview the result."""
    arguments = {name: value for name, value in vars(options).items() if name != "conf"}
    job = JOBS[arguments.pop("job")]
    num_rows = arguments.pop("show")
    if "interval" in arguments:
        arguments["pace"] = Pace(
            arguments.pop("interval"), arguments.pop("files_per_batch")
        )
    result = job(spark, **arguments)
    if isinstance(result, StoredStream):
        result.query.awaitTermination()
        result = result.read() if num_rows else None
    if num_rows:
        for output in result if isinstance(result, tuple) else [result]:
            if isinstance(output, DataFrame):
                output.show(num_rows, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loanlens").setLevel(logging.INFO)
    spark = build_session(f"loanlens {options.job}", settings=dict(options.conf or ()))
    try:
        run(spark, options)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"loanlens: {error}") from error
    except AnalysisException as error:
        # The first line names the missing path or column; the rest is the query plan.
        raise SystemExit(f"loanlens: {str(error).splitlines()[0]}") from error
