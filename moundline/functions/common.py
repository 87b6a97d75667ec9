"""General-purpose column expressions: null-safe predicates, ratios, lookups and formatting."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    map_from_arrays,
    try_divide,
    try_element_at,
    when,
)


def holds(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def constant_array(values: Iterable, element_type: str | None = None) -> Column:
    """Build a single array literal of strings, integers or floats. ``lit`` would create one expression per element."""
    values = list(values)
    if element_type is None:
        element_type = (
            {str: "string", int: "bigint"}.get(type(values[0]), "double")
            if values
            else "double"
        )
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def translate(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing. Integers become bigints."""
    if not mapping:
        return lit(None)
    return try_element_at(
        map_from_arrays(constant_array(mapping), constant_array(mapping.values())), key
    )


def share_where(condition: Column, among: Column | None = None) -> Column:
    """Aggregate the fraction of rows, optionally filtered by ``among``, that meet ``condition``; null if no rows."""
    flag = condition.cast("int")
    return avg(flag if among is None else when(among, flag))


def group_total(count_col: str, *group_cols: str) -> Column:
    """Sum ``count_col`` over a window partitioned by ``group_cols``. Intended for pre-aggregated rows."""
    return F.sum(count_col).over(Window.partitionBy(*group_cols))


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Return a pre-aggregated row's count as a fraction of its group total."""
    return col(count_col) / group_total(count_col, *group_cols)


def percent_text(ratio: Column, decimals: int = 1) -> Column:
    """Format a ratio as a percentage such as ``31.2%``, using half-even rounding."""
    return concat(
        bround(ratio * 100, decimals).cast(f"decimal(38, {decimals})").cast("string"),
        lit("%"),
    )


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts as decimals so that rounding ties are exact; null if ``denominator`` is 0."""
    return try_divide(
        numerator.cast("decimal(18, 0)"), denominator.cast("decimal(18, 0)")
    )
