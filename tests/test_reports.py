"""End-to-end tests for the report jobs: output formats, ordering, overwrite protection and restarts."""

import csv
import io
import shutil

import pytest
from pyspark.sql.functions import desc

from loanlens import cli
from loanlens.plans import reports
from loanlens.sources.readers import table_path
from loanlens.sources.writers import order_by_count_desc, write_one_file
from tests.support import (
    assert_same_rows,
    list_part_files,
    physical_plan,
    read_output_lines,
    read_output_text,
)

# The first record spans two lines, so it is read after the others.
LOANS_CSV = '''user_id,total_loan,year_of_loan,monthly_payment,employer_type,industry,work_year,censor_status,title
1,3000,3,100.5,private,real estate,10+ years,0,"two
lines, with ""quotes"""
1,500,1,10,private,real estate,07 years, 1,back\\
user_id,total_loan,year_of_loan,monthly_payment,employer_type,industry,work_year,censor_status,title
2,3000,3,,"co-op, unlisted",金融业,5 years,0,
,n/a,3,10,,,11 years,0,
'''

FILE_JOBS = [
    reports.write_industry_counts,
    reports.write_token_ranking,
    reports.write_employer_shares,
    reports.write_interest_payable,
    reports.write_borrower_interest,
    reports.write_long_tenure,
    reports.write_long_tenure_statuses,
    reports.write_interest_ranking,
]


@pytest.fixture
def loans_csv(tmp_path):
    (tmp_path / "loans.csv").write_text(LOANS_CSV, encoding="utf-8")
    return str(tmp_path / "loans.csv")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_industry_counts_writes_single_sorted_file(spark, loans_csv, out):
    reports.write_industry_counts(spark, loans_csv, out)
    assert len(list_part_files(out)) == 1
    assert read_output_lines(out) == ["real estate\t2", "\t1", "金融业\t1"]


def test_industry_counts_escapes_newlines(spark, odd_dir, out):
    counts_df = reports.write_industry_counts(
        spark, table_path(odd_dir, "loan_records"), out
    )
    assert len(read_output_lines(out)) == counts_df.count()


def test_token_ranking_reads_text_files_and_leaves_no_temp_files(spark, tmp_path, out):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text('b a\n\n""\n', encoding="utf-8")
    (tmp_path / "in" / "b.txt").write_text(" 农、林\ta a\r\n", encoding="utf-8")
    reports.write_token_ranking(spark, str(tmp_path / "in"), out)
    assert len(list_part_files(out)) == 1
    assert read_output_lines(out) == ["a\t3", '""\t1', "b\t1", "农、林\t1"]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in", "out"]


def test_token_ranking_is_sorted_across_part_files(spark, odd_dir, as_if_large, out):
    reports.write_token_ranking(
        spark, table_path(odd_dir, "industry_lines"), out, single_file=False
    )
    counts = [int(line.rsplit("\t", 1)[1]) for line in read_output_lines(out)]
    assert len(list_part_files(out)) > 1 and counts == sorted(counts, reverse=True)


def test_employer_shares_are_unrounded_and_sorted_descending(spark, loans_csv, out):
    reports.write_employer_shares(spark, loans_csv, out)
    assert read_output_lines(out) == ["private,0.5", ",0.25", '"co-op, unlisted",0.25']


def test_interest_per_record_and_per_borrower(spark, loans_csv, out):
    reports.write_interest_payable(spark, loans_csv, f"{out}/records")
    reports.write_borrower_interest(spark, loans_csv, f"{out}/borrowers")
    assert read_output_lines(f"{out}/records") == ["1,-380.0", "2,", ",", "1,618.0"]
    assert sorted(read_output_lines(f"{out}/borrowers")) == [
        ",1,0,",
        "1,2,2,238.0",
        "2,1,0,",
    ]


def test_long_tenure_rows_and_status_shares(spark, loans_csv, out):
    reports.write_long_tenure(spark, loans_csv, f"{out}/rows")
    reports.write_long_tenure_statuses(spark, loans_csv, f"{out}/statuses")
    assert read_output_lines(f"{out}/rows") == ["1, 1,07", ",0,11", "1,0,10+"]
    assert read_output_lines(f"{out}/statuses") == [f"0,2,{2 / 3}", f" 1,1,{1 / 3}"]


def test_interest_ranking_is_sorted_across_part_files(spark, odd_dir, as_if_large, out):
    reports.write_interest_ranking(spark, table_path(odd_dir, "loan_records"), out)
    ranks_by_file = [
        spark.read.parquet(str(path)).toArrow()["money_rank"].to_pylist()
        for path in list_part_files(out)
    ]
    ranks = [rank for file_ranks in ranks_by_file for rank in file_ranks]
    assert len(ranks_by_file) > 1 and ranks == sorted(ranks)


@pytest.mark.parametrize("job", FILE_JOBS)
def test_existing_output_raises_and_is_not_overwritten(spark, loans_csv, tmp_path, job):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "mine.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        job(spark, loans_csv, str(tmp_path / "out"))
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["mine.txt"]


def test_batch_output_matches_standalone_jobs(spark, loans_csv, out):
    summary = reports.write_report_batch(spark, loans_csv, f"{out}/batch").collect()
    assert summary == [
        ("industry_counts", 3, 4),
        ("employer_share", 3, 4),
        ("amount_histogram", 2, 3),
        ("interest_payable", 4, 2),
        ("long_tenure", 3, 3),
    ]
    standalone_jobs = {
        "industry_counts": reports.write_industry_counts,
        "employer_share": reports.write_employer_shares,
        "interest_payable": reports.write_interest_payable,
        "long_tenure": reports.write_long_tenure,
    }
    for name, job in standalone_jobs.items():
        job(spark, loans_csv, f"{out}/{name}")
        assert read_output_text(f"{out}/batch/{name}") == read_output_text(
            f"{out}/{name}"
        )
    assert read_output_lines(f"{out}/batch/amount_histogram") == [
        "((0,1000),1)",
        "((3000,4000),2)",
    ]


def test_restarted_batch_reruns_only_incomplete_reports(spark, odd_dir, tmp_path):
    source = table_path(odd_dir, "loan_records")
    full_dir = tmp_path / "whole"
    partial_dir = tmp_path / "stopped"
    expected_df = reports.write_report_batch(spark, source, str(full_dir))

    # Simulate an interrupted run: one report complete, one truncated, and the rest not started.
    shutil.copytree(full_dir / "industry_counts", partial_dir / "industry_counts")
    (partial_dir / "long_tenure").mkdir()
    (partial_dir / "long_tenure" / "part-00000.csv").write_text("1,0,1")
    (partial_dir / "long_tenure" / "_SUCCESS").touch()
    completed_files = list_part_files(partial_dir / "industry_counts")

    assert_same_rows(
        reports.write_report_batch(spark, source, str(partial_dir)), expected_df
    )
    assert list_part_files(partial_dir / "industry_counts") == completed_files
    for report in reports.BATCH_REPORTS:
        assert read_output_text(partial_dir / report.name) == read_output_text(
            full_dir / report.name
        )
    rows = list(
        csv.reader(
            io.StringIO(read_output_text(partial_dir / "long_tenure"), newline="")
        )
    )
    assert len(rows) == expected_df.filter("report = 'long_tenure'").first().n_written


def test_batch_rejects_existing_output_from_different_input(
    spark, odd_dir, loans_csv, out
):
    reports.write_report_batch(spark, loans_csv, out)
    with pytest.raises(FileExistsError, match="another input"):
        reports.write_report_batch(spark, table_path(odd_dir, "loan_records"), out)


def test_cli_forwards_paths_and_options(spark, loans_csv, out, capsys):
    cli.run(
        spark,
        cli.build_parser().parse_args(
            ["long-tenure", loans_csv, out, "--above", "10", "--show", "5"]
        ),
    )
    assert read_output_lines(out) == [",0,11"]
    assert "censor_status" in capsys.readouterr().out


def test_single_file_output_uses_range_partitioned_sort(spark, as_if_large, out):
    df = order_by_count_desc(
        spark.range(5000).selectExpr("string(id) AS token", "id * 7919 % 1000 AS n"),
        "token",
    )
    write_one_file(df, "token", out)
    assert "rangepartitioning" in physical_plan(
        df
    ) and "SinglePartition" not in physical_plan(df)
    assert len(list_part_files(out)) == 1 and read_output_lines(out) == [
        row.token for row in df.collect()
    ]


@pytest.mark.parametrize("n_rows", [0, 500])
@pytest.mark.parametrize("can_splice", [True, False])
def test_executor_merges_part_files_when_filesystem_cannot_concatenate(
    spark, as_if_large, out, monkeypatch, can_splice, n_rows
):
    if not can_splice:
        monkeypatch.setattr("loanlens.sources.filesystem.can_splice", lambda *_: False)
    write_one_file(
        spark.range(n_rows).orderBy(desc("id")).selectExpr("string(id) AS token"),
        "token",
        out,
    )
    (part_file,) = list_part_files(out)
    assert read_output_lines(out) == [str(number) for number in reversed(range(n_rows))]
    # The _SUCCESS marker exists only when a task wrote the file and Spark committed it.
    assert part_file.with_name("_SUCCESS").exists() != can_splice


def test_industry_counts_distinguishes_newline_from_literal_backslash_n(
    spark, tmp_path, out
):
    (tmp_path / "loans.csv").write_text('industry,total_loan\n"a\nb",1\na\\nb,2\n')
    reports.write_industry_counts(spark, str(tmp_path / "loans.csv"), out)
    assert read_output_lines(out) == ["a\\nb\t1", "a\\\\nb\t1"]
