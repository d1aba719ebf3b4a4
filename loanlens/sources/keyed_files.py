"""Parquet files optimized for key lookups without a full scan.

Each file is sorted by key and written in small pages, so the Parquet page index narrows any id down to one page per
file. Lookups filter on the ids with a predicate that can be pushed down to that index.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright

ROWS_PER_PAGE = 1024

# Limits on the ranges in a key filter, and on the ids or id ranges collected to the driver to build it.
_MAX_RANGES = 256
_MAX_COLLECTED_IDS = 65_536


def write_keyed(df: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write Parquet sorted within partitions for fast lookups on the first key. No shuffle is needed."""
    df.sortWithinPartitions(*keys).write.option(
        "parquet.page.row.count.limit", ROWS_PER_PAGE
    ).parquet(path)


def build_key_filter(keys_df: DataFrame, key: str = "loan_id") -> Column:
    """Build a filter matching every integer ``key`` in the materialized ``keys_df``, with minimal false positives.

    The filter is exact for up to 256 ids or runs of consecutive ids. Beyond that, the closest ones are merged into
    shared ranges. If those ranges would prune little, a single min/max range is used instead.
    """
    starts, ends = _collect_id_ranges(keys_df.select(key).dropna(), key)
    if not len(starts):
        return lit(False)
    gaps = starts[1:].view(np.uint64) - ends[:-1].view(np.uint64)
    splits = np.sort(
        np.argsort(gaps)[::-1][: min(_MAX_RANGES - 1, np.count_nonzero(gaps > 1))]
    )
    if len(gaps) >= _MAX_RANGES and gaps[splits].sum() < gaps.sum() // 4:
        splits = splits[:0]
    ranges = list(
        zip(
            starts[np.append(0, splits + 1)].tolist(),
            ends[np.append(splits, -1)].tolist(),
            strict=True,
        )
    )
    return expr(
        f"{key} >= {starts[0]}L AND {key} <= {ends[-1]}L{_build_range_predicate(ranges, key)}"
    )


def _collect_id_ranges(ids: DataFrame, key: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive starts and ends of ascending ranges covering all ids. Small inputs get one range per id."""
    collected_ids = (
        ids.limit(_MAX_COLLECTED_IDS + 1).toArrow()[key].to_numpy().astype(np.int64)
    )
    if len(collected_ids) <= _MAX_COLLECTED_IDS:
        return np.unique(collected_ids), np.unique(collected_ids)
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    bucket = shiftright(key, ((max_id - min_id) // _MAX_COLLECTED_IDS).bit_length())
    buckets = (
        ids.groupBy(bucket)
        .agg(F.min(key).alias("first"), F.max(key).alias("last"))
        .toArrow()
        .sort_by("first")
    )
    return buckets["first"].to_numpy().astype(np.int64), buckets[
        "last"
    ].to_numpy().astype(np.int64)


def _build_range_predicate(ranges: list[tuple[int, int]], key: str) -> str:
    """Build a SQL suffix that tests range membership by binary search. The caller checks the outer bounds."""
    if len(ranges) == 1:
        return ""
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    below = f"{key} <= {lower[-1][1]}L"
    above = f"{key} >= {upper[0][0]}L"
    return f" AND ({below}{_build_range_predicate(lower, key)} OR {above}{_build_range_predicate(upper, key)})"
