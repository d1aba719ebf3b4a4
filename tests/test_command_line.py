"""Test the CLI and the predefined queries exposed by its ``query`` job."""

import pytest

from loanlens import catalog, cli
from loanlens.plans import backtests_sql
from tests.support import assert_matches_sql


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args(args))


@pytest.mark.parametrize("job", [None, *cli.JOBS])
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"] if job else ["--help"])
    help_text = capsys.readouterr().out
    assert exc_info.value.code == 0 and "usage: loanlens" in help_text
    if job == "query":
        assert all(name in help_text for name in catalog.QUERIES)


def test_query_prints_and_writes_results(spark, odd_dir, tmp_path, capsys):
    output_path = str(tmp_path / "calibration")
    run(spark, "query", "score_calibration", odd_dir, "--output-path", output_path)
    assert "log_loss" in capsys.readouterr().out
    assert_matches_sql(
        spark.read.parquet(output_path), backtests_sql.SCORE_CALIBRATION, odd_dir
    )
    with pytest.raises(FileExistsError):
        run(spark, "query", "score_calibration", odd_dir, "--output-path", output_path)


def test_rejects_unknown_query(spark, odd_dir):
    with pytest.raises(ValueError, match="no query named loan_records"):
        run(spark, "query", "loan_records", odd_dir)


def test_missing_input_exits_with_single_line_error(spark, tmp_path):
    with pytest.raises(
        SystemExit, match=r"\Aloanlens: \[PATH_NOT_FOUND\].*nothing\.csv.*\Z"
    ):
        cli.main(
            ["employer-shares", str(tmp_path / "nothing.csv"), str(tmp_path / "out")]
        )


def test_conf_option_parses_key_value_pairs():
    parse = cli.build_parser().parse_args
    assert parse(["audit-csv", "in", "--conf", "a=b=c", "--conf", "d="]).conf == [
        ("a", "b=c"),
        ("d", ""),
    ]
    with pytest.raises(SystemExit):
        parse(["audit-csv", "in", "--conf", "a"])
