"""Test that the CSV readers avoid redundant work and preserve edge-case rows. All input lines are synthetic."""

import re
from collections import Counter

import pytest
from loanlens.schema import LOAN_COLUMNS, LOAN_SCHEMA
from loanlens.sources.header_csv import read_header_csv
from loanlens.sources.positional_csv import read_positional_csv
from loanlens.sources.readers import read_headerless_csv
from tests.support import max_generated_method_size, physical_plan, rows_read_by_stage

COLUMN_NAMES = ["loan_id", "title", "total_loan"]

# The JVM interprets methods larger than this instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def write_csv_file(tmp_path, text):
    (tmp_path / "loans.csv").write_bytes(text.encode())
    return str(tmp_path / "loans.csv")


def test_multiline_records_are_assembled_in_few_scans(spark, tmp_path):
    path = write_csv_file(tmp_path, '1,"two\nlines",5\n' * 500)
    n_lines = 1000
    rows_read = rows_read_by_stage(
        spark, lambda: read_positional_csv(spark, path, COLUMN_NAMES)
    )
    assert len(rows_read) <= 7 and sum(rows_read) <= 3 * n_lines


@pytest.mark.parametrize("split_bytes", [5, 64, 1 << 27])
def test_null_duplicate_and_overlapping_rows_are_independent_of_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    long_title = "a\n\n" + "b" * 40 + "\r\n" + "c\n" * 10
    # Deliberately malformed: the lone quote could close one record or open the next, and the last line is unterminated.
    ambiguous_lines = '1,2,"\n' + '"\n' + '",5,6\n' + '7,"x\n' + '",8\n' + '9,"cut'
    text = (
        ",,\n" * 2 + ',"\n",\n' * 2 + f'3,"{long_title}",4\n' + "\n" + ambiguous_lines
    )
    records_df, rejected_df = read_positional_csv(
        spark, write_csv_file(tmp_path, text), COLUMN_NAMES
    )
    assert Counter(row[1:] for row in records_df.collect()) == {
        (None, None, None): 2,
        (None, "\n", None): 2,
        ("3", long_title, "4"): 1,
        ("1", "2", "\n"): 1,
        ("7", "x\n", "8"): 1,
    }
    assert sorted(row[1:] for row in rejected_df.collect()) == [
        ("", "blank"),
        ('",5,6', "bad_quotes"),
        ('9,"cut', "bad_quotes"),
    ]


def test_generated_code_for_full_loan_schema_fits_jit_limit(spark, tmp_path):
    path = write_csv_file(tmp_path, ",".join(LOAN_COLUMNS) + "\n")
    by_header = read_header_csv(spark, path)
    by_position = read_positional_csv(spark, path, LOAN_COLUMNS)
    for records_df in (
        by_header.records,
        by_position.records,
        read_headerless_csv(spark, path, LOAN_SCHEMA),
    ):
        assert max_generated_method_size(records_df) <= MAX_JIT_METHOD_BYTES


def test_unquotes_only_selected_fields_once_each(spark, tmp_path):
    lines = [",".join(COLUMN_NAMES), ",,", '"","",""', *['1,"""", '] * 2, '2,"""""",3']
    records_df = read_header_csv(
        spark, write_csv_file(tmp_path, "\n".join(lines))
    ).records
    expected = {(None, None, None): 2, ("1", '"', " "): 2, ("2", '""', "3"): 1}
    assert Counter(row[1:] for row in records_df.collect()) == expected
    assert all(row.file_name.endswith("/loans.csv") for row in records_df.collect())
    positions = re.findall(
        r"fields#\d+\[(\d)\]", physical_plan(records_df.select("title"))
    )
    assert positions.count("1") == 1 and "0" not in positions


@pytest.mark.parametrize(
    "damaged, reason", [("2,5", "too_few_fields"), ('2,"cut', "bad_quotes")]
)
def test_malformed_line_among_multiline_records_raises_error(
    spark, tmp_path, damaged, reason
):
    path = write_csv_file(tmp_path, '1,"two\nlines",5\n1,car,5\n' * 3 + damaged)
    with pytest.raises(ValueError, match=reason):
        read_headerless_csv(spark, path)
