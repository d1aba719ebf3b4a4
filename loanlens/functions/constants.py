"""Array and map constants, passed to Spark as a single JSON literal to avoid one ``lit`` call per element."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, try_element_at


def constant_array(values: Iterable[str | float], element_type: str) -> Column:
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def index_in_values(values: Iterable[str], text: Column) -> Column:
    """Return the zero-based index of ``text`` in a short list of distinct ``values``, or null if not found."""
    index_by_value = {value: index for index, value in enumerate(values)}
    return try_element_at(
        from_json(lit(json.dumps(index_by_value)), "map<string, int>"), text
    )
