"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def parent(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"the output path {path} already exists")


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of a file at or under ``pattern`` that Spark would read, stopping at the first one found."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    for match in fs.globStatus(hadoop_path) or ():
        listing = fs.listFiles(match.getPath(), True)
        while listing.hasNext():
            file_path = listing.next().getPath()
            if not file_path.getName().startswith(
                ("_", ".")
            ) and not file_path.getParent().getName().startswith("_"):
                return file_path.getName()
    return None


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    require_absent(spark, target)
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def first_line(spark: SparkSession, uri: str) -> tuple[str, str] | None:
    """Return the path and first line (up to the first LF) of an ``inputFiles`` URI, or None if the file is empty.

    The path matches the file name reported in the scan's rows. The line is read as Spark reads it: decompressed and
    without a byte order mark.
    """

    def new_hadoop_object(class_name: str, *args):
        return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")(*args)

    hadoop_path = new_hadoop_object(
        "fs.Path",
        new_hadoop_object(
            "fs.Path", getattr(spark._jvm, "java.net.URI")(uri)
        ).toString(),
    )
    first_split = new_hadoop_object(
        "mapred.FileSplit",
        new_hadoop_object(
            "mapreduce.lib.input.FileSplit", hadoop_path, 0, 1 << 20, None
        ),
    )
    with closing(
        new_hadoop_object(
            "mapred.LineRecordReader",
            spark._jsc.hadoopConfiguration(),
            first_split,
            b"\n",
        )
    ) as reader:
        text = reader.createValue()
        return (
            (hadoop_path.toUri().toString(), text.toString())
            if reader.next(reader.createKey(), text)
            else None
        )


def can_splice(spark: SparkSession, path: str) -> bool:
    """Return whether the path's file system supports native concatenation, as HDFS does without copying data."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concat_files(spark: SparkSession, sources: Sequence[str], target: str) -> None:
    """Natively concatenate ``sources`` into a new file in the same directory. The source files may be deleted."""
    fs, target_path = _resolve_path(spark, target)
    fs.create(target_path, False).close()
    non_empty_paths = [
        _resolve_path(spark, source)[1] for source in sources if size(spark, source)
    ]
    if non_empty_paths:
        paths = spark.sparkContext._gateway.new_array(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), len(non_empty_paths)
        )
        for index, path in enumerate(non_empty_paths):
            paths[index] = path
        fs.concat(target_path, paths)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    folder, name = path.rsplit("/", 1)
    temp_path = join(folder, f"_{name}.{uuid4().hex}.draft")
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


class ManagedFolder:
    """A uniquely named directory created by the current run. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = join(parent, f"{prefix}-{uuid4().hex}")
        self._files, self._location = _resolve_path(spark, self.path)
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._location)
