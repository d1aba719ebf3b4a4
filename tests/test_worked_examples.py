"""Tests against hand-computed results, for metrics whose reference SQL could share a bug with the implementation."""

from datetime import date
from math import log

import pytest

from loanlens.operators.curves import Curve, calibration_curve
from loanlens.operators.drift import compute_numeric_drift
from loanlens.operators.instalments import compute_borrower_history
from loanlens.operators.profiling import profile_columns
from loanlens.operators.repeats import count_export_conflicts, find_duplicate_loans
from loanlens.plans import backtests, portfolio, preparation, reports
from loanlens.schema import LOAN_COLUMNS, MEASURES, SCORE_SCHEMA
from loanlens.sources.workspace import create_small_df

MIN_BAND_SHARE = 1e-4


def stability_index(*band_shares):
    return sum(
        (max(new, MIN_BAND_SHARE) - max(old, MIN_BAND_SHARE))
        * log(max(new, MIN_BAND_SHARE) / max(old, MIN_BAND_SHARE))
        for old, new in band_shares
    )


def write_loan_tables(spark, data_dir, rows, table="loan_records"):
    """Write the rows as a Parquet loan table, with unspecified columns set to null, and return the data directory."""
    schema = ", ".join(
        f"`{name}` {'long' if name.endswith('_id') else 'string'}"
        for name in LOAN_COLUMNS
    )
    loans_df = create_small_df(
        spark, [[row.get(name) for name in LOAN_COLUMNS] for row in rows], schema
    )
    loans_df.write.parquet(str(data_dir / f"{table}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "records, applications, ks, psi",
    [
        ([1] * 20, [0] * 20, 1, stability_index((1, 0), (0, 1))),
        ([1] * 20, [2] * 20, 1, stability_index((1, 0), (0, 1))),
        ([1] + [2] * 19, [1] * 20, 0.95, stability_index((0.05, 1), (0.95, 0))),
        ([2] + [1] * 19, [2] * 20, 0.95, stability_index((0.05, 1), (0.95, 0))),
        (
            [1] * 10 + [2] * 10,
            [1] * 5 + [2] * 15,
            0.25,
            stability_index((0.5, 0.25), (0.5, 0.75)),
        ),
        (range(100), range(100), 0, 0),
        (range(100), range(-100, 0), 1, stability_index((0.1, 1), *[(0.1, 0)] * 9)),
        (range(100), range(100, 200), 1, stability_index((0.1, 1), *[(0.1, 0)] * 9)),
    ],
)
def test_numeric_drift_is_detected_in_both_directions(
    spark, records, applications, ks, psi
):
    dfs = [
        create_small_df(spark, [(str(value),) for value in sample], "x string")
        for sample in (records, applications)
    ]
    result = compute_numeric_drift(*dfs, ["x"]).first()
    assert (result.ks, result.psi) == pytest.approx((ks, psi))


def test_duplicate_loans_reference_lowest_loan_id_in_group(spark):
    rows = [
        (3, "a", None),
        (1, "a", None),
        (7, "a", None),
        (2, None, "a"),
        (4, "a", ""),
        (None, "a", None),
    ]
    result_df = find_duplicate_loans(
        create_small_df(spark, rows, "loan_id long, x string, y string")
    )
    assert sorted(result_df.collect()) == [(3, 1, 3), (7, 1, 3)]


def test_export_conflicts_count_loans_and_treat_null_as_distinct_value(spark):
    rows = [
        (1, "a", "b"),
        (1, "a", None),
        (1, "a", "c"),
        (2, "a", "b"),
        (2, "a", "b"),
        (3, "z", "z"),
        (None, "a", "b"),
    ]
    result_df = count_export_conflicts(
        create_small_df(
            spark, [*rows, (None, "q", "q")], "loan_id long, x string, y string"
        )
    )
    assert sorted(result_df.collect()) == [("x", 2, 0), ("y", 2, 1)]


def test_default_rate_by_vintage_parses_all_three_date_formats(spark, tmp_path):
    pairs = [
        ("2020-01-15", "1"),
        ("2020/01/01", "0"),
        ("2020-01", "yes"),
        ("2020-13-01", "1"),
        ("2021-02-01", None),
    ]
    data_dir = write_loan_tables(
        spark,
        tmp_path,
        [{"issue_date": day, "is_default": label} for day, label in pairs],
    )
    result = {
        row.vintage: row[1:]
        for row in portfolio.default_rate_by_vintage(spark, data_dir).collect()
    }
    assert result == {
        date(2020, 1, 1): (3, 2, 1, 0.5),
        None: (1, 1, 1, 1.0),
        date(2021, 2, 1): (1, 0, 0, None),
    }


def test_single_column_auc_counts_ties_as_half(spark, tmp_path):
    pairs = [("9", "1"), ("5", "1"), ("5.0", "0"), ("1", "0"), ("n/a", "1")]
    data_dir = write_loan_tables(
        spark,
        tmp_path,
        [{"interest": value, "is_default": label} for value, label in pairs],
    )
    assert (
        portfolio.single_column_auc(spark, data_dir)
        .filter("column_name = 'interest'")
        .first()
        .auc
        == 3.5 / 4
    )


def test_gains_keep_tied_scores_in_same_bucket(spark):
    rows = [(0.9, 1), (0.8, 1), (0.8, 0), (0.1, 1)]
    gains_df = Curve.of(create_small_df(spark, rows, "score double, label int")).gains(
        parts=2
    )
    assert sorted(gains_df.collect()) == [(1, 3, 2, 0.8, 2 / 3), (2, 1, 1, 0.1, 1.0)]


def test_calibration_assigns_score_of_one_to_last_band(spark):
    scores_df = create_small_df(
        spark, [(0.25, 0), (0.25, 1), (0.5, 0), (1.0, 1)], "score double, label int"
    )
    low, high = sorted(calibration_curve(scores_df, [], bands=2).collect())
    assert low == pytest.approx((0, 2, 0.25, 0.5, -log(0.75 * 0.25) / 2))
    assert high == pytest.approx((1, 2, 0.75, 0.5, log(2) / 2))


def test_auc_is_computed_per_industry(spark, tmp_path):
    scores = [
        ("a", 0.9, 1),
        ("a", 0.8, 0),
        ("a", 1.5, 0),
        ("b", 0.1, 1),
        ("b", 0.2, 0),
        ("b", 0.05, 0),
        (None, 0.5, 1),
    ]
    rows = [(1, "model", None, *score) for score in scores]
    create_small_df(spark, rows, SCORE_SCHEMA).write.parquet(
        str(tmp_path / "backtest_scores.parquet")
    )
    result = {
        row.industry: row.auc
        for row in backtests.auc_by_industry(spark, str(tmp_path)).collect()
    }
    assert result == {"a": 1.0, "b": 0.5, None: None}


def test_repayment_schedule_handles_early_payoff_balloon_and_negative_amortisation(
    spark, tmp_path, caplog
):
    terms = [
        ("100", "60", "12", "2023-11"),
        ("100", "10", "0", "2023/11/30"),
        ("1000", "5", "12", "2023-12-01"),
    ]
    terms += [
        ("100", "10", "5", "2023/11"),
        ("0", "10", "5", "2023-11"),
        ("100", "10", "101", "2023-11"),
    ]
    columns = ("total_loan", "monthly_payment", "interest", "issue_date")
    data_dir = write_loan_tables(
        spark, tmp_path, [dict(zip(columns, row), year_of_loan="0.25") for row in terms]
    )
    with caplog.at_level("INFO", "loanlens"):
        schedule = sorted(reports.monthly_repayment_schedule(spark, data_dir).collect())
    assert [row[:2] for row in schedule] == [
        (date(2023, 12, 1), 2),
        (date(2024, 1, 1), 3),
        (date(2024, 2, 1), 3),
        (date(2024, 3, 1), 1),
    ]
    assert [row.interest_due for row in schedule] == pytest.approx(
        [1, 0.41 + 10, 10.05, 10.1005]
    )
    assert [row.principal_due for row in schedule] == pytest.approx(
        [59 + 10, 41 + 10 - 5, 80 - 5.05, 1010.05]
    )
    assert "left 3 rows out" in caplog.text


def test_borrower_history_counts_only_strictly_earlier_months(spark):
    schema = "loan_id long, user_id long, issue_date string, year_of_loan string, monthly_payment string"
    records = [
        (1, "2020-01", "1", "10", "1"),
        (1, "2020-01", "0.5", "20", "0"),
        (1, "2021-01", "n/a", "40", "1"),
    ]
    records = create_small_df(
        spark, [(0, *row) for row in records], schema + ", is_default string"
    )
    applications = [
        (1, 1, "2021-01-31"),
        (2, 1, "2021-02"),
        (3, 2, "2021-02"),
        (4, None, "2021-02"),
        (5, 1, "soon"),
    ]
    result_df = compute_borrower_history(
        records,
        create_small_df(spark, [(*row, None, None) for row in applications], schema),
    )
    null_history = (None, None, None, None)
    assert [row[2:] for row in result_df.orderBy("loan_id").collect()] == [
        (2, 1, 1, 10.0),
        (3, 2, 0, 0.0),
        (0, 0, 0, 0.0),
        null_history,
        null_history,
    ]


def test_profile_separates_nulls_from_unparseable_values_and_compares_numerically(
    spark,
):
    values = [
        (text,) for text in ("3", "03", " 3.0 ", "-1e1", "n/a", "", "Infinity", None)
    ]
    profile_df = profile_columns(create_small_df(spark, values, "x string"), ["x"])
    assert profile_df.collect() == [("x", 1, 3, 4, 2, -10, 3, -0.25)]


def fields(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def test_segment_default_rate_counts_all_rows_but_divides_by_labelled_rows(
    spark, tmp_path
):
    rows = fields(
        "class work_year is_default",
        ("A", "07 years", "1.0"),
        ("A", "7 years", "0"),
        ("A", "< 1 year", "yes"),
        ("a", "n/a", " 1"),
        (None, "7", "2"),
    )
    result = portfolio.default_rate_by_segment(
        spark, write_loan_tables(spark, tmp_path, rows)
    ).collect()
    assert {row[:2]: row[2:] for row in result} == {
        ("all", "all"): (5, 3, 2, 2 / 3),
        ("class", "A"): (3, 2, 1, 0.5),
        ("class", "a"): (1, 1, 1, 1),
        ("class", None): (1, 0, 0, None),
        ("tenure", "7"): (3, 2, 1, 0.5),
        ("tenure", "1"): (1, 0, 0, None),
        ("tenure", None): (1, 1, 1, 1),
        **{
            (name, None): (5, 3, 2, 2 / 3)
            for name in ("work_type", "employer_type", "industry")
        },
    }


def test_industry_histogram_cumulative_share_starts_from_negative_bins(spark, tmp_path):
    amounts = [
        ("x", amount) for amount in ("-0.5", "0", "999.99", "1e4", "1e15", "12,000")
    ]
    rows = fields("industry total_loan", *amounts, (None, " 1000 "), ("y", "NaN"))
    result_df = portfolio.amount_histogram_by_industry(
        spark, write_loan_tables(spark, tmp_path, rows)
    )
    assert result_df.sort("industry", "lo").collect() == [
        (None, 1000, 2000, 1, 1, 1),
        ("x", -1000, 0, 1, 0.25, 0.25),
        ("x", 0, 1000, 2, 0.5, 0.75),
        ("x", 10_000, 11_000, 1, 0.25, 1),
    ]


def test_employer_share_by_industry_includes_portfolio_wide_share(spark, tmp_path):
    rows = fields(
        "industry employer_type",
        ("x", "firm"),
        ("x", "firm"),
        ("x", ""),
        ("x", None),
        (None, "firm"),
    )
    result_df = portfolio.employer_share_by_industry(
        spark, write_loan_tables(spark, tmp_path, rows)
    )
    assert result_df.sort("industry", "employer_type").collect() == [
        (None, "firm", 1, 1, 0.6),
        ("x", None, 1, 0.25, 0.2),
        ("x", "", 1, 0.25, 0.2),
        ("x", "firm", 2, 0.5, 0.6),
    ]


def test_interest_by_term_groups_by_numeric_value_and_keeps_negative_interest(
    spark, tmp_path
):
    rows = fields(
        "class year_of_loan monthly_payment total_loan",
        ("A", "3", "100", "3000"),
        ("A", "3.0", "25", "1000"),
        ("A", "3", "n/a", "500"),
        (None, "5", "10", "600"),
    )
    result_df = portfolio.interest_by_class_and_term(
        spark, write_loan_tables(spark, tmp_path, rows)
    )
    assert result_df.sort("class").collect() == [
        (None, 5, 1, 600, 0, 0),
        ("A", 3, 2, 4000, 600 - 100, 1),
    ]


def test_category_drift_flags_only_non_null_values_absent_from_records_as_unseen(
    spark, tmp_path
):
    write_loan_tables(spark, tmp_path, [{"class": grade} for grade in "AAAB"])
    data_dir = write_loan_tables(
        spark,
        tmp_path,
        [{"class": grade} for grade in ["A", "A ", None, None]],
        "loan_applications",
    )
    result_df = (
        portfolio.application_category_drift(spark, data_dir)
        .filter("column_name = 'class'")
        .drop("column_name")
    )
    assert result_df.sort("value").collect() == [
        (None, 0, 2, 0, 0.5, False),
        ("A", 3, 1, 0.75, 0.25, False),
        ("A ", 0, 1, 0, 0.25, True),
        ("B", 1, 0, 0.25, 0, False),
    ]


def test_mode_imputation_groups_by_numeric_value_and_breaks_ties_by_smallest(
    spark, tmp_path
):
    rows = fields(
        "loan_id interest work_year",
        (1, "5", "10+ years"),
        (2, "5", "2 years"),
        (3, "9", None),
        (4, "9.0", "n/a"),
        (5, "+9", "2"),
        (6, "NaN", "10"),
    )
    data_dir = write_loan_tables(
        spark, tmp_path, [dict.fromkeys(MEASURES, "1") | row for row in rows]
    )
    result_df = preparation.mode_imputed_loans(spark, data_dir).sort("loan_id")
    assert result_df.select(
        "interest_imputed", "tenure_imputed", "n_filled"
    ).collect() == [
        (5, 10, 0),
        (5, 2, 0),
        (9, 2, 1),
        (9, 2, 1),
        (9, 2, 0),
        (9, 10, 1),
    ]
