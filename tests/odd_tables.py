"""Small loan tables built to hurt. Every value, the damaged lines too, is made up for the tests."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loanlens.schema import (
    FEED_SCHEMA,
    LINE_SCHEMA,
    LOAN_COLUMNS,
    LOAN_SCHEMA,
    SCORE_SCHEMA,
)

EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "\t",
    "n/a",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "12,000.00",
    "１２",
    "0x10",
    "1f",
    "2d",
    "1_0",
    "--1",
    "1e",
    ".",
    "+",
    "1 2",
    "\x001",
    "3\u00a0",
    " 3 ",
    "\v3\f",
    "3\n",
    "+3",
    "03",
    "3.",
    ".5",
    "-0",
    "-0.0",
    "3E0",
    "30e-1",
]
EDGE_CASE_AMOUNTS = ["-0.5", "-1000", "-1000.01", "999.99", "1000", "0", "2.5e4"]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "金融业 ",
    "金融业\u3000",
    "café",
    "cafe\u0301",
    "Ａ",
    "\U0001f3e6",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "tab\there",
    "it's",
    "`",
    "#note",
    "null",
    "\\N",
    "nul\x00l",
]
WORK_YEARS = [
    None,
    "",
    "n/a",
    "< 1 year",
    "1 year",
    "5 years",
    "5.5 years",
    "6 years",
    "07 years",
    "010 years",
    "10+ years",
    "10 years",
    "25+ years",
    "3-7 years",
    "-8",
    "6年",
    "１０年",
    "2147483647",
    "2147483648",
    "0000000000009",
]
OUTCOMES = {
    0: ["0"] * 12 + ["0.0", " 0", "-0", None, "2"],
    1: ["1"] * 12 + ["1.0", " 1", "1e0", "yes", "-1"],
}
TITLE_WORDS = ["car", "Car", "合并", "a\u3000b", "x\vy"]
INDUSTRIES = ["金融业"] * 5 + ["real estate"] * 3 + ["farming"] * 2 + [None] * 2

START_TIME = datetime(2024, 3, 5)


def make_loan(rng: random.Random, loan_id: int | None) -> dict:
    """One record whose chance of default rises with the interest rate and falls with the credit score."""
    row = {name: str(rng.randrange(4)) for name in LOAN_COLUMNS}
    interest = rng.uniform(5, 25)
    score = rng.randrange(620, 850, 5)
    amount = rng.randrange(1000, 40000, 500)
    risk = 1 / (1 + math.exp(1 - (interest - 15) / 5 + (score - 735) / 120))
    row.update(
        loan_id=loan_id,
        user_id=rng.choice([7, None, -4, rng.randrange(300), rng.randrange(300), 7]),
        total_loan=(
            rng.choice(EDGE_CASE_AMOUNTS) if rng.random() < 0.05 else str(amount)
        ),
        year_of_loan=rng.choice(["3", "5", "3.0"]),
        interest=f"{interest:.2f}",
        monthly_payment=f"{amount / rng.uniform(25, 45):.2f}",
        scoring_low=str(score),
        f1="0.1",
        work_type=rng.choice("wwwxxy"),
        employer_type=rng.choice(["private"] * 4 + ["school", "state"]),
        industry=rng.choice(INDUSTRIES),
        work_year=rng.choice(WORK_YEARS),
        issue_date=rng.choice(
            [
                "2021-03-01",
                "2021-04-01",
                "2022/11/01",
                "2022-12",
                "2021-13-01",
                "soon",
                None,
            ]
        ),
        title=" ".join(
            rng.choice([*TITLE_WORDS, f"w{rng.randrange(500)}"]) for _ in range(3)
        ),
        is_default=rng.choice(OUTCOMES[int(rng.random() < risk)]),
    )
    row["class"] = rng.choice("AABBBCD")
    for name in (
        "total_loan",
        "year_of_loan",
        "interest",
        "monthly_payment",
        "use",
        "f0",
        "early_return",
    ):
        if rng.random() < 0.06:
            row[name] = rng.choice(EDGE_CASE_NUMBERS)
    for name in ("employer_type", "industry", "censor_status", "sub_class", "title"):
        if rng.random() < 0.1:
            row[name] = rng.choice(EDGE_CASE_STRINGS)
    return row


def records(rng: random.Random) -> list[dict]:
    rows = [
        make_loan(
            rng, rng.choice([index, index, index, index, index, 11, None, -index])
        )
        for index in range(1000)
    ]
    rows[0]["title"] = 'a very long, "quoted" title ' * 2000
    rows[1].update(total_loan="1e15", is_default=None)
    rows[2].update(total_loan="-999999999999999", is_default=None)
    copied = make_loan(rng, 21) | {
        "total_loan": "9000",
        "year_of_loan": "3",
        "monthly_payment": "300",
        "is_default": "0",
    }
    rows += [copied] * 500 + [dict.fromkeys(LOAN_COLUMNS)] * 3
    rng.shuffle(rows)
    return rows


def format_csv_line(row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    text = io.StringIO()
    csv.writer(text, quoting=quoting).writerow([row[name] for name in LOAN_COLUMNS])
    return text.getvalue().removesuffix("\r\n")


def make_csv_lines(rng: random.Random) -> list[dict]:
    header = ",".join(LOAN_COLUMNS)
    good = format_csv_line(make_loan(rng, 1) | dict.fromkeys(LOAN_COLUMNS[6:], "x"))
    lines = [
        format_csv_line(
            make_loan(rng, index), rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        for index in range(200)
    ]
    lines += [
        header,
        "\ufeff" + header,
        '\ufeff"loan_id",b,total_loan',
        '"a","b","total_loan"',
        "a,b, total_loan",
        "",
        "   ",
        "\t",
        ",",
        "," * 42,
        "," * 43,
        '""' + "," * 42,
        good + ",",
        good[:-2],
        good.replace(",", ";"),
        good + '"',
        '"' + good,
        '1,"9,000,012,345",2500',
        '1,2,"3500"',
        '1,2,"3""5"',
        '1,2,4500,"open',
        '1,2,5500,a"b',
        '1,2,6500,"a" ',
        "1,2",
        '1,2,7500,"' + '""x,' * 30000 + '"',
        "1,2,8500" + ',"a"' * 30000,
        "1,2,1e15",
        "1,2,-1",
        '1,"a\\",9500',
    ]
    lines += [good] * 110
    rng.shuffle(lines)
    names = ["a.csv", "a.csv", "A.csv", "b.csv"]
    return [
        {"line_id": 10 + index, "file_name": rng.choice(names), "line": line}
        for index, line in enumerate(lines)
    ]


def make_feed(rng: random.Random) -> list[dict]:
    allowed = timedelta(hours=72)
    delays = [
        timedelta(0),
        allowed,
        allowed + timedelta(microseconds=1),
        timedelta(days=20),
        -timedelta(hours=1),
    ]
    messages = []
    for message_id in range(-5, 400):
        made = START_TIME + timedelta(
            hours=rng.randrange(0, 240, 2), microseconds=rng.choice([0, 0, -1])
        )
        scattered = [
            rng.randrange(-60, 60),
            rng.randrange(5000, 5100),
            rng.choice([2**62, -(2**63)]),
        ]
        loan_id = rng.choice([11, 11, 21, None, *scattered])
        times = {
            "recorded_at": None if rng.random() < 0.1 else made,
            "received_at": made + rng.choice(delays),
        }
        messages.append({"message_id": message_id, **times, **make_loan(rng, loan_id)})
    messages += rng.choices(messages, k=40) + [messages[30]] * 220
    rng.shuffle(messages)
    return messages


def scores(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(1500):
        outcome = int(rng.random() < 0.25)
        fine = min(1.0, max(0.0, rng.gauss(0.4 + 0.2 * outcome, 0.2)))
        model, score, outcome = rng.choice(
            [
                ("fine", fine, outcome),
                ("fine", fine, outcome),
                ("Fine", round(fine, 1), outcome),
                ("one_big_tie", rng.choice([0.5, fine]), outcome),
                ("narrow", 0.2 + fine * 1e-12, outcome),
                ("reversed", 1 - fine, outcome),
                ("constant", 0.5, outcome),
                ("no_defaults", fine, 0),
                ("only_defaults", fine, 1),
                ("unusable", rng.choice([2.0, fine]), None),
            ]
        )
        if rng.random() < 0.08:
            score = rng.choice([None, math.nan, math.inf, -0.1, 1.01, 0.0, -0.0, 1.0])
        moment = rng.choice(
            [
                None,
                datetime(2023, 1, 31, 23, 59, 59),
                datetime(2023, 2, 1),
                datetime(2023, 3, 12, 2, 30),
            ]
        )
        rows.append(
            {
                "loan_id": index % 900,
                "model_name": model,
                "scored_at": moment,
                "industry": rng.choice([None, "", "a", "a "]),
                "score": score,
                "is_default": (
                    rng.choice([None, -1]) if rng.random() < 0.04 else outcome
                ),
            }
        )
    return rows + rows[:30]


def build_tables() -> dict[str, pa.Table]:
    rng = random.Random(20240305)
    loans = to_arrow_schema(LOAN_SCHEMA)
    words = (
        [text or "" for text in EDGE_CASE_STRINGS]
        + ["金融业"] * 20
        + ["real estate", " a\ta\fa ", "x\vy", "\ufeffindustry"]
    )
    unseen = {"class": "Z", "industry": "new"}
    applications = [
        make_loan(rng, index) | (unseen if index % 3 == 0 else {})
        for index in range(150)
    ]
    # A third of the applications are one request handed in again and again; two differ only in where their null is.
    applications += [applications[5] | {"loan_id": 200 + index} for index in range(75)]
    applications += [
        applications[8] | {"loan_id": 300},
        applications[8] | {"loan_id": -1},
    ]
    applications += [applications[9] | {"loan_id": 301, "f4": None, "f5": "1"}]
    applications += [applications[9] | {"loan_id": 302, "f4": "1", "f5": None}]
    return {
        "loan_records": pa.Table.from_pylist(records(rng), loans),
        "loan_applications": pa.Table.from_pylist(applications, loans).drop_columns(
            "is_default"
        ),
        "loan_csv_lines": pa.Table.from_pylist(
            make_csv_lines(rng), to_arrow_schema(LINE_SCHEMA)
        ),
        "industry_lines": pa.table(
            {
                "line_id": range(400),
                "line": [
                    rng.choice([*words, *[f"rare{index}"] * 2]) for index in range(400)
                ],
            }
        ),
        "loan_feed": pa.Table.from_pylist(make_feed(rng), to_arrow_schema(FEED_SCHEMA)),
        "backtest_scores": pa.Table.from_pylist(
            scores(rng), to_arrow_schema(SCORE_SCHEMA)
        ),
    }


def split_table(table: pa.Table, count: int) -> list[pa.Table]:
    size = math.ceil(table.num_rows / count)
    return [table.slice(index * size, size) for index in range(count)]


def write(folder: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table as a folder of three files, so that it is read in several partitions."""
    for name, table in tables.items():
        (folder / f"{name}.parquet").mkdir()
        for index, piece in enumerate(split_table(table, 3)):
            pq.write_table(piece, folder / f"{name}.parquet" / f"part-{index}.parquet")
    return str(folder)
