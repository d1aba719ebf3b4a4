"""Test merging CSV files with different headers by column name and reading headerless files by position in parallel."""

import csv
import gzip
import io
import random
from collections import Counter

import pytest
from loanlens.plans import reports
from loanlens.sources.header_csv import read_header_csv
from loanlens.sources.positional_csv import read_positional_csv
from loanlens.sources.readers import read_loans
from tests.support import physical_plan

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": 700,
    "spark.sql.files.openCostInBytes": 0,
}


def write_csv_folder(tmp_path, files):
    folder = tmp_path / "exports"
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(folder)


@pytest.mark.parametrize("n_wide", [20, 40])
def test_added_column_preserves_all_rows_regardless_of_file_size(
    spark, tmp_path, n_wide
):
    files = {
        "old.csv": "loan_id,total_loan\n" + "1,5\n" * 30,
        "new.csv": "loan_id,total_loan,x\n" + "2,6,7\n" * n_wide,
    }
    loans_df = read_loans(spark, write_csv_folder(tmp_path, files))
    assert loans_df.columns == ["loan_id", "total_loan", "x"]
    assert Counter(map(tuple, loans_df.collect())) == {
        ("1", "5", None): 30,
        ("2", "6", "7"): n_wide,
    }


def test_report_resolves_reordered_columns_by_name(spark, tmp_path):
    files = {
        "a.csv": "industry,employer_type\nfarming,state\n",
        "b.csv": "employer_type,industry\nprivate,farming\n",
    }
    counts_df = reports.write_industry_counts(
        spark, write_csv_folder(tmp_path, files), str(tmp_path / "counts")
    )
    assert counts_df.collect() == [("farming", 2)]


@pytest.mark.parametrize(
    "first_line, complaint",
    [
        ("title,title", "bad.csv would give two columns named 'title'"),
        ("title,file_name", "bad.csv would give two columns named 'file_name'"),
        ("Title,total_loan", "'Title' of .*bad.csv is spelled 'title' in .*good.csv"),
        ('title,"total', "bad.csv is blank or has stray quotes"),
        ("", "bad.csv is blank or has stray quotes"),
        ("car,5000", "bad.csv.* names no column that other files have"),
    ],
)
def test_invalid_header_raises_error_with_file_name(
    spark, tmp_path, first_line, complaint
):
    with pytest.raises(ValueError, match=complaint):
        read_loans(
            spark,
            write_csv_folder(
                tmp_path,
                {"good.csv": "title,total_loan\n", "bad.csv": f"{first_line}\na,1\n"},
            ),
        )


def test_records_are_split_once_without_shuffle_or_python_udf(
    spark, tmp_path, monkeypatch
):
    for method in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(spark.range(0)), method, None)
    files = {
        "a.csv": 'title,total_loan\n"a\nb",1\nc,2\n',
        "b.csv": "total_loan,title\n3,d\n",
    }
    records_df = read_header_csv(spark, write_csv_folder(tmp_path, files)).records
    plan = physical_plan(records_df)
    assert plan.count("split(") == 1 and plan.count("FileScan text") == 1
    assert (
        "hashpartitioning" not in plan
        and "Python" not in plan
        and records_df.count() == 3
    )


@pytest.mark.parametrize(
    "n_fields, awkward",
    [(3, ["\n", "\r\n"]), (3, ["\n1,2,3\n", '\n"",,\r\n']), (1, ["\n"])],
)
def test_well_formed_headerless_csv_round_trips_across_partitions(
    spark, configure, tmp_path, n_fields, awkward
):
    configure(SMALL_SPLITS)
    rng = random.Random(n_fields)
    buffer = io.StringIO()
    fragments = ["5", " ", '"', "\r", "\\", "total_loan", "é", *awkward]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(3))) for _ in range(n_fields)]
        for _ in range(900)
    ]
    for row in rows:
        quoting = (
            csv.QUOTE_ALL
            if rng.random() < 0.3 or "\r" in "".join(row)
            else csv.QUOTE_MINIMAL
        )
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerow(row)
    path = write_csv_folder(
        tmp_path, {"rows.csv": buffer.getvalue().removesuffix("\n").removesuffix("\r")}
    )
    (tmp_path / "exports" / "other.csv").write_text("," * (n_fields - 1) + "x\r\n")
    records_df, rejected_df = read_positional_csv(spark, path, "abc"[:n_fields])
    expected = Counter(
        tuple(value or None for value in row)
        for row in [*rows, [""] * (n_fields - 1) + ["x"]]
    )
    assert Counter(row[1:] for row in records_df.collect()) == expected
    assert rejected_df.isEmpty() and records_df.rdd.getNumPartitions() > 5
