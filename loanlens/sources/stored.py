"""Versioned tables stored as plain Parquet directories.

Nothing is modified in place. Each write goes to a new numbered directory and becomes visible only once its commit
marker exists, so an interrupted job leaves the previous state readable and a retry can detect work that is already
committed. Only one writer per path is supported at a time.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from loanlens.operators.joins import null_safe_join
from loanlens.sources import filesystem
from loanlens.sources.keyed_files import write_keyed
from loanlens.sources.workspace import materialize, create_small_df, temporary_scratch

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"(\d+)-(full|folded|changes)-[0-9a-f]{32}")
_VERSION_COLUMN = "_version"
_REWRITE_THRESHOLD = 0.25


class Version(NamedTuple):
    """A committed version directory.

    Its ``kind`` is ``full`` for a complete snapshot, ``changes`` for a delta against the previous version, and
    ``folded`` for a compacted delta of all changes since the last full snapshot.
    """

    number: int
    kind: str
    path: str


class VersionedFolder:
    """A directory of numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._made: list[tuple[int, filesystem.ManagedFolder]] = []

    def _newest_first(self) -> Iterator[Version]:
        for name in reversed(filesystem.list_children(self.spark, self.path)):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            folder = filesystem.join(self.path, name)
            if match and filesystem.exists(
                self.spark, filesystem.join(folder, _COMMIT_MARKER)
            ):
                yield Version(int(match[1]), match[2], folder)

    def latest(self) -> Version | None:
        return next(self._newest_first(), None)

    def live(self) -> list[Version]:
        """Return the versions that make up the current state, oldest first: a full snapshot and its deltas."""
        versions = []
        for version in self._newest_first():
            if version.kind == "full":
                return [version, *reversed(versions)]
            if not versions or versions[-1].kind != "folded":
                versions.append(version)
        return versions[::-1]

    def superseded(self) -> list[Version]:
        """Return the committed versions that the current state no longer needs, which their owner may delete."""
        live_versions = self.live()
        return [
            version for version in self._newest_first() if version not in live_versions
        ]

    def has(self, version_number: int) -> bool:
        """Return whether ``version_number`` or a later version is committed."""
        latest = self.latest()
        return latest is not None and latest.number >= version_number

    @contextmanager
    def commit(
        self, version_number: int | None = None, kind: str = "full"
    ) -> Iterator[str]:
        """Yield an empty directory and commit it as ``version_number`` (by default the next) if the block succeeds."""
        if version_number is None:
            latest = self.latest()
            version_number = latest.number + 1 if latest else 0
        folder = filesystem.ManagedFolder(
            self.spark, self.path, f"{version_number:012d}-{kind}"
        )
        yield folder.path
        filesystem.write_text(
            self.spark, filesystem.join(folder.path, _COMMIT_MARKER), ""
        )
        self._made.append((version_number, folder))

    def release(self, keep: Sequence[Version]) -> None:
        """Delete the versions written by this instance, except ``keep``. Versions from earlier runs are untouched."""
        retained_numbers = {version.number for version in keep}
        for number, folder in self._made:
            if number not in retained_numbers:
                folder.remove()
        self._made = [
            (number, folder)
            for number, folder in self._made
            if number in retained_numbers
        ]


class UpsertTable:
    """A merge-on-read table with one row per key, whose write cost is proportional to the number of changed rows.

    A read merges the last full snapshot with the latest change for each key. Every ``compact_every`` writes, the deltas
    are compacted into one version. The snapshot is rewritten only once the deltas reach a quarter of its size. All
    versions are written with :mod:`loanlens.sources.keyed_files` to support key lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        compact_every: int = 16,
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows. ``prefilter`` can drop unwanted keys before the versions are merged."""
        live_versions = self.versions.live()
        if not live_versions:
            if self.schema is None:
                raise FileNotFoundError(f"nothing is stored at {self.versions.path}")
            return create_small_df(self.spark, [], self.schema)
        base = self._stored_rows(live_versions[:1])
        changes = self._stored_rows(live_versions[1:]) if live_versions[1:] else None
        if prefilter is not None:
            base = prefilter(base)
            changes = None if changes is None else prefilter(changes)
        return (base if changes is None else self._applied(base, changes)).drop(
            _VERSION_COLUMN
        )

    @contextmanager
    def upserting(
        self, df: DataFrame, version_number: int | None = None
    ) -> Iterator[str]:
        """Write ``df`` and yield the new version's directory, for extra files that must commit atomically with it.

        The first write may contain duplicate keys. Later writes must have one row per key, which replaces all existing
        rows with that key.
        """
        live_versions = self.versions.live()
        if version_number is None:
            version_number = live_versions[-1].number + 1 if live_versions else 0
        df = df.withColumn(_VERSION_COLUMN, lit(version_number).cast("long"))
        kind = "changes" if live_versions else "full"
        should_compact = len(live_versions) >= max(self.compact_every, 2)
        with temporary_scratch(self.spark) if should_compact else nullcontext():
            if should_compact:
                df, kind = self._compacted(live_versions, materialize(df, "changes"))
            with self.versions.commit(version_number, kind) as folder:
                write_keyed(df, self.keys, filesystem.join(folder, "rows"))
                yield folder
        if should_compact:
            # Retain the versions just compacted for in-flight readers, and delete the generation before them.
            self.versions.release(keep=[*live_versions, self.versions.latest()])

    def upsert(self, df: DataFrame, version_number: int | None = None) -> None:
        """Upsert the rows of ``df``. The write is skipped if ``version_number`` is already committed."""
        if version_number is not None and self.versions.has(version_number):
            # A replayed micro-batch must still be computed, or its state stores would miss a version.
            df.write.format("noop").mode("append").save()
            return
        with self.upserting(df, version_number):
            pass

    def _compacted(
        self, live_versions: Sequence[Version], df: DataFrame
    ) -> tuple[DataFrame, str]:
        base_bytes, *change_bytes = [
            filesystem.size(self.spark, version.path) for version in live_versions
        ]
        changes = df.unionByName(self._stored_rows(live_versions[1:]))
        if sum(change_bytes) >= _REWRITE_THRESHOLD * base_bytes:
            return self._applied(self._stored_rows(live_versions[:1]), changes), "full"
        return self._newest_per_key(changes), "folded"

    def _applied(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = null_safe_join(
            base, changes.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(self._newest_per_key(changes))

    def _stored_rows(self, versions: Sequence[Version]) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(
                StructType(list(self.schema.fields)).add(_VERSION_COLUMN, "long")
            )
        return reader.parquet(
            *[filesystem.join(version.path, "rows") for version in versions]
        )

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.keys]
        latest = df.groupBy(*self.keys).agg(
            max_by(struct(*value_columns), _VERSION_COLUMN).alias("_newest")
        )
        return latest.select(*self.keys, "_newest.*").select(df.columns)
