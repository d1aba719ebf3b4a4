"""Helpers for comparing DataFrames with DuckDB results and inspecting output files, query plans and metrics."""

import math
import re
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "loan_records",
    "loan_applications",
    "loan_csv_lines",
    "industry_lines",
    "loan_feed",
    "backtest_scores",
)

_TASK_METRICS = {
    "input_bytes": lambda metrics: metrics.inputMetrics().bytesRead(),
    "shuffled_rows": lambda metrics: metrics.shuffleReadMetrics().recordsRead(),
}


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (0, 0) if value is None else (1, value)


def _rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by non-float columns first, so that rounding errors cannot reorder them."""
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in column_order]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(df: DataFrame, expected: pa.Table | DataFrame) -> None:
    actual = df.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_rows(actual), _rows(expected), strict=True):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"{actual_row!r} != {expected_row!r}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df, run_sql(sql, data_dir))


def list_part_files(output_dir) -> list[Path]:
    return sorted(Path(output_dir).glob("part-*"))


def read_output_text(output_dir) -> str:
    """Return the contents of all part files, concatenated in file name order."""
    return "".join(path.read_bytes().decode() for path in list_part_files(output_dir))


def read_output_lines(output_dir) -> list[str]:
    return read_output_text(output_dir).split("\n")[:-1]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_generated_method_size(df: DataFrame) -> int:
    """Return the bytecode size of the largest method that whole-stage codegen generates for ``df``."""
    code = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "codegen"
    )
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


def total_shuffle_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written so far by a local session."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def _run_and_get_stage_ids(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    return sorted(
        {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
    )


def max_task_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    """Run ``action`` and return the per-task maximum of ``input_bytes`` (including cache reads) or ``shuffled_rows``."""
    store = spark.sparkContext._jsc.sc().statusStore()
    max_value = 0
    for stage_id in _run_and_get_stage_ids(spark, action):
        tasks = store.taskList(stage_id, 0, 10_000)
        for index in range(tasks.size()):
            task_metrics = tasks.apply(index).taskMetrics()
            if task_metrics.isDefined():
                max_value = max(max_value, _TASK_METRICS[metric](task_metrics.get()))
    return max_value


def rows_read_by_stage(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run ``action`` and return the number of rows each stage reads from files, excluding skipped stages."""
    store = spark.sparkContext._jsc.sc().statusStore()
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in _run_and_get_stage_ids(spark, action)
    ]
    return [stage.inputRecords() for stage in stages if stage.numCompleteTasks()]
