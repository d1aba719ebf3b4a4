"""Registry of built-in queries: every public function in the job modules that takes ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import (
    backtests,
    estimates,
    ingest,
    maintenance,
    models,
    portfolio,
    preparation,
    reports,
)
from loanlens.sources import filesystem
from loanlens.sources.writers import publish_table
from loanlens.streaming import feed, lines
from loanlens.streaming import models as model_streams

_MODULES = (
    reports,
    ingest,
    portfolio,
    preparation,
    models,
    backtests,
    estimates,
    maintenance,
    lines,
    feed,
    model_streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def format_query_descriptions() -> str:
    """Format each query's name and docstring summary as help text."""
    return "\n".join(
        f"  {name}\n      {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a built-in query on a directory of Parquet tables, optionally writing the result as Parquet."""
    if name not in QUERIES:
        raise ValueError(f"there is no query named {name}")
    if output_path is None:
        return QUERIES[name](spark, data_dir)
    filesystem.require_absent(spark, output_path)
    return publish_table(QUERIES[name](spark, data_dir), output_path)
