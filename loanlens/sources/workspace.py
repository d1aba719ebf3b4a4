"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate tables live there rather than on executors, so losing an executor loses none of them. Each
application works in a folder of its own, which goes away when the application exits.
"""

import re
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlens.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Local mode falls back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_scratch_folder(spark: SparkSession) -> str:
    if temp_folder := _temporary_folder.get():
        return temp_folder
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = filesystem.ManagedFolder(spark, get_shared_folder(spark), "loanlens")
        folder.remove_on_exit()
        _application_folders[app_id] = folder.path
    return _application_folders[app_id]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's scratch directory."""
    return filesystem.join(_get_scratch_folder(spark), f"{purpose}-{uuid4().hex}")


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit, so long-running applications do not accumulate them.

    DataFrames created inside the block must not be used after it.
    """
    folder = filesystem.ManagedFolder(spark, _get_scratch_folder(spark), "temporary")
    token = _temporary_folder.set(folder.path)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        folder.remove()


def materialize(frame: DataFrame, purpose: str = "table") -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, which truncates its lineage and gives it a known size."""
    spark = frame.sparkSession
    path = scratch_path(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model coefficients, without starting a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
