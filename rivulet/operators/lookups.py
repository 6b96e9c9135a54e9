"""Key and value lookups on a keyed table.

Written as plain comparisons with literals of the column's own type, so Catalyst pushes them
into the Parquet scan (``PushedFilters``) and row groups outside the range are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_key(table: DataFrame, column: str, value) -> DataFrame:
    return table.filter(F.col(column) == F.lit(value))


def by_value(table: DataFrame, column: str, value: str) -> DataFrame:
    """Exact, case-sensitive match; null never matches."""
    return table.filter(F.col(column) == F.lit(value))


def between(table: DataFrame, column: str, low, high) -> DataFrame:
    """Inclusive range; empty when ``low > high``."""
    return table.filter(F.col(column).between(F.lit(low), F.lit(high)))


def in_list(table: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose key is listed; a key listed twice still gives one row per table row."""
    wanted = sorted(set(values))
    return table.filter(F.col(column).isin(wanted))
