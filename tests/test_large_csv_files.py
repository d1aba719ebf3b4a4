"""Tests that the header CSV reader is independent of input splits and isolates malformed lines."""

import csv
import random
import re

import pytest
from loanlens.sources.header_csv import read_header_csv
from loanlens.sources.readers import loan_records, read_loans
from tests.support import assert_same_rows, read_table

HEADER = "loan_id,title,total_loan"
FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def reference_parse_csv(text):
    """Parse a three-column CSV sequentially and return its sorted records and rejected lines."""

    def parse_fields(lines):
        match = re.fullmatch(
            f"({FIELD_PATTERN}),({FIELD_PATTERN}),({FIELD_PATTERN})",
            "\n".join(lines).removesuffix("\r"),
        )
        return match and tuple(
            (f[1:-1].replace('""', '"') if f.startswith('"') else f) or None
            for f in match.groups()
        )

    lines = text.split("\n")[:-1]
    records = []
    rejected = []
    start = 0
    while start < len(lines):
        end = start + 1
        if not parse_fields(lines[start:end]):
            while (
                end < len(lines)
                and "".join(lines[start:end]).count('"') % 2
                and not parse_fields([lines[end]])
            ):
                end += 1
        if record := parse_fields(lines[start:end]):
            records += [record] * (record[2] != "total_loan")
            start = end
        else:
            rejected.append(lines[start].removesuffix("\r"))
            start += 1
    return sorted(records, key=str), sorted(rejected)


def read(spark, tmp_path, text):
    (tmp_path / "loans.csv").write_bytes(text.encode())
    records, rejected = read_header_csv(spark, str(tmp_path / "loans.csv"))
    return sorted((row[1:] for row in records.collect()), key=str), sorted(
        row.line for row in rejected.collect()
    )


@pytest.mark.parametrize("split_bytes", [23, 400, 1 << 27])
def test_malformed_input_matches_reference_parser(
    spark, configure, tmp_path, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    rng = random.Random(split_bytes)
    # Include malformed lines, one of which can both close a multiline record and open the next.
    variants = [
        "1,a,2",
        '1,"a ""b"", c\\",2',
        '1,"open',
        'shut",2',
        "plain",
        "",
        'x""y',
        '1,str"ay,2',
        HEADER,
    ]
    variants += ['",5,"', '1,2,"', '"']
    lines = [
        HEADER,
        *rng.choices(
            variants,
            [2, 1, 5, 5, 3, 1, 1, 1, 1, 4, 2, 2],
            k=250 if split_bytes < 100 else 3000,
        ),
    ]
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    records, rejected = reference_parse_csv(text)
    assert read(spark, tmp_path, text) == (records, rejected)
    assert sum("\n" in str(record[1]) for record in records) > 5


@pytest.mark.parametrize("split_bytes", [1000, 1 << 27])
@pytest.mark.parametrize(
    "first, second, title",
    [("\r\n", "\n", "a"), ("\n", "\r\n", "a"), ("\n", "\n", "a\rb")],
)
def test_handles_mixed_line_endings(
    spark, configure, tmp_path, split_bytes, first, second, title
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    text = (
        "\ufeff"
        + HEADER
        + first
        + f"1,{title},2{first}" * 300
        + f"1,{title},2{second}" * 300
    )
    assert read(spark, tmp_path, text) == ([("1", title, "2")] * 600, [])


def test_single_file_is_read_in_parallel_and_preserves_multiline_titles(
    spark, configure, sample_dir, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": 300_000})
    table = read_table(sample_dir, "loan_records")
    with open(tmp_path / "loans.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [table.column_names, *zip(*table.to_pydict().values())]
        )
    loans = read_loans(spark, str(tmp_path / "loans.csv"))
    assert (
        loans.rdd.getNumPartitions() > 10
        and loans.filter(loans.title.contains("\n")).count() > 50
    )
    string_exprs = [
        f"nullif(string({name}), '') AS {name}" for name in table.column_names
    ]
    assert_same_rows(loans, loan_records(spark, sample_dir).selectExpr(*string_exprs))


def test_missing_header_raises(spark, tmp_path):
    (tmp_path / "loans.csv").write_text("")
    with pytest.raises(ValueError, match="no header line"):
        read_loans(spark, str(tmp_path / "loans.csv"))
