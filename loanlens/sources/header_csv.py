"""Parallel reader for CSV files with headers, resolving each file's columns from its own header.

Export schemas drift over time: columns are reordered, added and removed. The first line of each file defines its
*layout*, and the result has the union of the columns of all layouts. Parsing follows :mod:`loanlens.sources.csv_records`;
a multiline record never spans a line that is a complete record on its own.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    min_by,
    nullif,
    transform,
)

from loanlens import settings
from loanlens.functions.constants import constant_array
from loanlens.functions.csv_lines import field_text, split_fields, strip_trailing_cr
from loanlens.operators.joins import lookup_join
from loanlens.parallel import parallel_map
from loanlens.schema import AMOUNT
from loanlens.sources import filesystem
from loanlens.sources.csv_records import (
    CsvReadResult,
    select_fields,
    read_file_lines,
    parse_records,
)
from loanlens.sources.workspace import materialize, create_small_df

_MISSING_POSITION = -1


class Layout(NamedTuple):
    """A distinct header: its column ``names``, the number of files that use it, and the first such file by name."""

    names: list[str]
    n_files: int
    first_file: str

    def position(self, name: str) -> int:
        return self.names.index(name) if name in self.names else _MISSING_POSITION

    @property
    def marker(self) -> str:
        """The column used to distinguish repeated header rows from data rows."""
        return AMOUNT if AMOUNT in self.names else self.names[-1]


def read_header_csv(spark: SparkSession, path: str) -> CsvReadResult:
    """Read a CSV file, directory or glob. Fields are untrimmed strings, and null when empty or missing from their file.

    Columns of the widest layout come first, followed by any others; file sizes never affect the schema. Any record whose
    ``total_loan`` field equals that column name is dropped as a header, wherever it appears. Files without that column
    use their last column instead. Empty files are skipped. Headers that cannot be resolved by name raise a
    ``ValueError`` that names an offending file.
    """
    lines = read_file_lines(spark, path)
    headers = read_file_headers(lines)
    layouts = _collect_layouts(headers, path)
    lines = _with_layout(lines, headers, layouts)
    n_fields = _lookup_by_layout([len(layout.names) for layout in layouts], "int")
    records, rejected = parse_records(
        lines.withColumn("n_fields", n_fields), whole_lines_win=True
    )

    marker = field_text(
        get(
            "fields",
            _lookup_by_layout(
                [layout.position(layout.marker) for layout in layouts], "int"
            ),
        )
    )
    is_header = marker.eqNullSafe(
        _lookup_by_layout([layout.marker for layout in layouts], "string")
    )
    positions = {
        name: _lookup_by_layout([layout.position(name) for layout in layouts], "int")
        for name in merge_layout_columns(layouts)
    }
    return CsvReadResult(select_fields(records.filter(~is_header), positions), rejected)


def read_layouts(spark: SparkSession, path: str) -> list[Layout]:
    """Return the layouts of a file, directory or glob, most common first."""
    return _collect_layouts(read_file_headers(read_file_lines(spark, path)), path)


def merge_layout_columns(layouts: Sequence[Layout]) -> list[str]:
    widest_first = sorted(
        layouts, key=lambda layout: (-len(layout.names), layout.names)
    )
    return list(dict.fromkeys(name for layout in widest_first for name in layout.names))


def read_file_headers(lines: DataFrame) -> DataFrame:
    """Return each ``file_name`` with its header's column ``names``, or null. Blank names become ``_c<position>``.

    Up to a configured number of files are opened directly to avoid a full scan. Above that, the executors scan them.
    """
    spark = lines.sparkSession
    files = lines.inputFiles()
    if len(files) <= settings.MAX_DIRECT_HEADER_READS.read(spark):
        first_lines = parallel_map(
            spark, lambda uri: filesystem.first_line(spark, uri), files, threads=16
        )
        headers = create_small_df(
            spark, filter(None, first_lines), "file_name string, text string"
        )
    else:
        first_splits = lines.filter(col("split_start") == 0).groupBy("file_name")
        headers = materialize(
            first_splits.agg(min_by("text", "place").alias("text")), "headers"
        )
    fields = split_fields(nullif(strip_trailing_cr(col("text")), lit("")))
    names = transform(
        fields,
        lambda name, position: coalesce(field_text(name), concat(lit("_c"), position)),
    )
    return headers.select("file_name", names.alias("names"))


def _collect_layouts(headers: DataFrame, path: str) -> list[Layout]:
    # The output schema depends on every layout. The collect is bounded: at most one row per file that Spark has listed.
    layouts = [
        Layout(*row)
        for row in headers.groupBy("names")
        .agg(count("*"), F.min("file_name"))
        .collect()
    ]
    if not layouts:
        raise ValueError(f"{path} has no header line")
    layouts.sort(key=lambda layout: (-layout.n_files, layout.first_file))

    spellings = {}
    for layout in layouts:
        if layout.names is None:
            raise ValueError(
                f"the header line of {layout.first_file} is blank or has stray quotes"
            )
        for position, name in enumerate(layout.names):
            if name in layout.names[:position] or name.lower() == "file_name":
                raise ValueError(
                    f"the header of {layout.first_file} would give two columns named {name!r}"
                )
            # Spark resolves column names case-insensitively.
            spelling, source_file = spellings.setdefault(
                name.lower(), (name, layout.first_file)
            )
            if spelling != name:
                raise ValueError(
                    f"the column {spelling!r} of {source_file} is spelled {name!r} in {layout.first_file}"
                )

    name_counts = Counter(name for layout in layouts for name in layout.names)
    disjoint_files = [
        layout.first_file
        for layout in layouts
        if all(name_counts[name] == 1 for name in layout.names)
    ]
    if disjoint_files and len(layouts) > 1:
        raise ValueError(
            f"the first line of {' and of '.join(disjoint_files[:3])} names no column that other files have"
        )
    return layouts


def _with_layout(
    lines: DataFrame, headers: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Add each file's ``layout`` index to its lines. The lookup table omits files with the most common layout."""
    if len(layouts) == 1:
        return lines.withColumn("layout", lit(0))
    other_layouts = [
        (index, layout.names) for index, layout in enumerate(layouts) if index
    ]
    layout_indexes = create_small_df(
        lines.sparkSession, other_layouts, "layout int, names array<string>"
    )
    file_layouts = materialize(
        headers.join(layout_indexes, "names").drop("names"), "layouts"
    )
    return lookup_join(lines, file_layouts, ["file_name"], from_files=True).fillna(
        {"layout": 0}
    )


def _lookup_by_layout(values: Sequence, data_type: str) -> Column:
    """Return the element of ``values`` at each row's layout index."""
    return (
        lit(values[0])
        if len(set(values)) == 1
        else constant_array(values, data_type)[col("layout")]
    )
