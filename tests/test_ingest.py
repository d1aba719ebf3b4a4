"""Test file loading and export. The malformed lines are synthetic."""

import csv
import io

import pytest
from loanlens.schema import LOAN_COLUMNS
from loanlens.sources.readers import read_headerless_csv, read_loans
from loanlens.sources.views import query_views
from loanlens.sources.workspace import create_small_df
from tests.support import read_table

HEADER = ",".join(LOAN_COLUMNS)


def make_record_line(amount, industry="farming"):
    return ",".join(
        {"total_loan": amount, "industry": industry}.get(name, "1")
        for name in LOAN_COLUMNS
    )


@pytest.fixture
def files(tmp_path):
    (tmp_path / "in").mkdir()
    first_lines = [
        "﻿" + HEADER,
        make_record_line("500"),
        make_record_line('"2500.5"', '"a, ""b"""'),
        HEADER,
        "",
        make_record_line("n/a", ""),
    ]
    second_lines = [
        HEADER,
        make_record_line("-1"),
        '1,"9,000",700',
        make_record_line("900") + ',"',
        make_record_line("999") + ",extra",
    ]
    (tmp_path / "in" / "first.csv").write_text(
        "\n".join(first_lines) + "\n", encoding="utf-8"
    )
    (tmp_path / "in" / "second.csv").write_bytes("\r\n".join(second_lines).encode())
    return str(tmp_path / "in")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_headerless_csv_is_read_by_position(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('1,"x ""y"", z",3\n')
    df = read_headerless_csv(spark, str(tmp_path / "rows.csv"))
    assert df.columns == ["_c0", "_c1", "_c2"] and df.collect() == [
        ("1", 'x "y", z', "3")
    ]


def test_header_csv_reads_all_fields_as_strings(spark, tmp_path):
    (tmp_path / "loans.csv").write_text(
        '﻿loan_id,total_loan\r\n007," 1.50 "\r\nloan_id,total_loan\r\n8,\r\n', "utf-8"
    )
    loans_df = read_loans(spark, str(tmp_path / "loans.csv"))
    assert loans_df.columns == ["loan_id", "total_loan"] and loans_df.collect() == [
        ("007", " 1.50 "),
        ("8", None),
    ]


def test_views_can_be_chained_and_remain_registered(spark):
    df = create_small_df(
        spark,
        [("6 years", "2.5"), ("n/a", "1"), ("9", "x")],
        "work_year string, amount string",
    )
    views = {
        "typed_rows": "SELECT loan_tenure(work_year) AS years, loan_number(amount) AS amount FROM my_rows",
        "long_rows": "SELECT * FROM typed_rows WHERE years > 5",
    }
    assert query_views(df, "my_rows", views).collect() == [(6, 2.5), (9, None)]
    assert spark.sql("SELECT count(*) FROM typed_rows").first()[0] == 3
