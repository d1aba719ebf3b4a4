"""Size thresholds for choosing between simple and distributed execution plans. They do not affect exact results.

Each is a regular Spark config, for example ``--conf spark.loanlens.rowsPerBlock=1000000``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark config with a default value."""

    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Target number of rows per window partition when computing ranks or running totals.
ROWS_PER_BLOCK = IntSetting("spark.loanlens.rowsPerBlock", 250_000)

# Maximum measured size, in bytes, for broadcasting a lookup table.
BROADCAST_BYTES = IntSetting("spark.loanlens.broadcastBytes", 32 * 1024 * 1024)

# Maximum cardinality for inlining a column's category indices in the query plan instead of joining them.
MAX_INLINE_CATEGORIES = IntSetting("spark.loanlens.inlineCategories", 256)

# Maximum number of CSV files to open individually to read their headers. Above this, the executors scan for them.
MAX_DIRECT_HEADER_READS = IntSetting("spark.loanlens.openedHeaders", 10_000)

# Target number of training rows for each task to cache and iterate over.
TRAINING_ROWS_PER_TASK = IntSetting("spark.loanlens.trainingRowsPerTask", 500_000)

# Number of segment models fitted together in one solver run.
SEGMENTS_PER_FIT = IntSetting("spark.loanlens.segmentsPerFit", 1024)
