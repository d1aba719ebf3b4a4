"""Test text-parsing expressions on hand-picked values, and against Python references on generated input."""

import csv
import math
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, transform

from loanlens.functions.csv_lines import to_csv_field, field_text, split_fields
from loanlens.functions.loans import interest_payable, label, tenure, tenure_text
from loanlens.functions.numbers import bin_start, number, precise_sum, strict_number
from loanlens.functions.text import tokenize
from loanlens.sources.workspace import create_small_df
from tests.brute_force import parse_number

property_test_settings = settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    derandomize=True,
    database=None,
)


def evaluate(spark, expression, texts):
    return [
        row[0]
        for row in create_small_df(spark, [(text,) for text in texts], "x string")
        .select(expression)
        .collect()
    ]


def test_number_parses_only_finite_decimals(spark):
    valid = {"3": 3, " +3. ": 3, "\v-.5\n": -0.5, "1e3": 1000, "007": 7, "1.5E-1": 0.15}
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1,000",
        "１",
        "1f",
        "0x1p3",
        "1 2",
        "\x001",
        "1\u00a0",
    ]
    assert evaluate(spark, number("x"), [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)


@property_test_settings
@given(
    st.lists(st.text("0123456789+-.eE \tdfx", max_size=6), min_size=200, max_size=300)
)
def test_number_matches_reference_parser(spark, texts):
    assert evaluate(spark, number("x"), texts) == [parse_number(text) for text in texts]


def test_number_normalizes_negative_zero(spark):
    assert math.copysign(1, evaluate(spark, number("x"), ["-0.0"])[0]) == 1


def test_number_and_label_accept_numeric_columns(spark):
    assert spark.sql("SELECT 2.5D AS x, 1 AS is_default").select(
        number("x"), label()
    ).first() == (2.5, 1)


@pytest.mark.parametrize("text", ["abc", "", None, "NaN"])
def test_strict_number_error_includes_column_and_value(spark, text):
    with pytest.raises(
        SparkRuntimeException,
        match=f"column x holds '{'null' if text is None else text}'",
    ):
        evaluate(spark, strict_number("x"), ["1", text])


def test_bins_are_half_open_and_floor_negatives(spark):
    texts = ["-0.5", "0", "999.99", "1000", "3000", "NaN", "1e15", None]
    assert evaluate(spark, bin_start(number("x"), 1000), texts) == [
        -1000,
        0,
        0,
        1000,
        3000,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("width", [0, -5, 0.1])
def test_bin_width_must_be_positive_integer(spark, width):
    with pytest.raises(ValueError, match="width"):
        bin_start(lit(1), width)


def test_tenure_extracts_first_digit_sequence(spark):
    texts = [
        "< 1 year",
        "5.5 years",
        "07 years",
        "10 years",
        "010",
        "25+ years",
        "１０年",
        "n/a",
        "2147483648",
        None,
    ]
    assert evaluate(spark, tenure("x"), texts) == [
        1,
        5,
        7,
        10,
        10,
        25,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, tenure_text("x"), texts[:6]) == [
        "1",
        "5",
        "07",
        "10+",
        "010+",
        "25",
    ]


def test_label_accepts_only_zero_and_one(spark):
    assert (
        evaluate(spark, label("x"), ["0", "1", "1.0", " 0", "2", "-1", "yes", None])
        == [0, 1, 1, 0] + [None] * 4
    )


def test_interest_payable_preserves_negatives_and_nulls(spark):
    rows = [("3", "100.5", "3000"), ("1", "10", "500"), ("3", None, "3000")]
    loans_df = create_small_df(
        spark, rows, "year_of_loan string, monthly_payment string, total_loan string"
    )
    assert [row[0] for row in loans_df.select(interest_payable()).collect()] == [
        618.0,
        -380.0,
        None,
    ]


def test_precise_sum_preserves_cents_with_large_amounts(spark):
    amounts_df = create_small_df(
        spark, [(1e15,), (0.01,), (-1e15,), (None,)], "x double"
    ).coalesce(1)
    assert amounts_df.agg(precise_sum("x")).first()[0] == 0.01
    assert (
        create_small_df(spark, [(math.inf,), (1.0,)], "x double")
        .agg(precise_sum("x"))
        .first()[0]
        == math.inf
    )


def test_tokenize_splits_only_on_five_whitespace_characters(spark):
    texts = [" a\tb\fa\r\n", "", "x\vy\u00a0z\u3000w", "农、林", None]
    assert evaluate(spark, tokenize("x"), texts) == [
        ["a", "b", "a"],
        [],
        ["x\vy\u00a0z\u3000w"],
        ["农、林"],
        None,
    ]


def parse_fields(spark, lines):
    lines_df = create_small_df(spark, [(line,) for line in lines], "line string")
    fields_df = lines_df.select(split_fields(col("line")).alias("f"))
    return [row[0] for row in fields_df.select(transform("f", field_text)).collect()]


def test_quoted_fields_preserve_commas_and_quotes(spark):
    assert parse_fields(spark, ['1,"x ""y"", z",3', 'a\\,"b\\",', '""""']) == [
        ["1", 'x "y", z', "3"],
        ["a\\", "b\\", None],
        ['"'],
    ]


@property_test_settings
@given(st.lists(st.text('a," \\', max_size=8), min_size=200, max_size=300))
def test_split_fields_matches_strict_csv_reader(spark, lines):
    field_pattern = '(?:"(?:[^"]|"")*"|[^",]*)'
    expected = [
        (
            [value or None for value in next(csv.reader([line])) or [""]]
            if re.fullmatch(f"{field_pattern}(?:,{field_pattern})*", line)
            else None
        )
        for line in lines
    ]
    assert parse_fields(spark, lines) == expected


def test_to_csv_field_never_produces_blank_line(spark):
    fields = evaluate(spark, to_csv_field(col("x")), [None, "", " a ", 'a"b', "a,b"])
    assert fields == ['""', '""', " a ", '"a""b"', '"a,b"']
