"""SparkSession factory for the CLI and tests. The rest of the library uses the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Capturing the Python call site of every column takes several JVM calls, which adds up on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Generated code is cached per class loader. With a single loader per application, sessions cloned for streams and
    # cached tables reuse compiled code, and executors avoid a driver round trip for every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # Multi-step jobs generate more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    name: str = "loanlens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
