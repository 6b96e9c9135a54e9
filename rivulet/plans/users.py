"""Lookups and export on the keyed user table ``user_profiles`` (key ``user_id``).

The lookups compare the key with literals of its own type (``BIGINT``), so the Parquet scan
receives them as pushed filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import lookups
from rivulet.session import job_folder
from rivulet.sources.keyed import export_parquet
from rivulet.tables import read_table

USERS = "user_profiles"
KEY = "user_id"
# Two fixed example user ids that the default lookup list always includes.
EXAMPLE_KEYS = (3884632855, 3562535987)


def users(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, USERS)


def key_bounds(table: DataFrame) -> tuple[int, int]:
    """Smallest and largest key; read from Parquet footers when statistics allow."""
    low, high = table.agg(F.min(KEY), F.max(KEY)).first()
    return low, high


def lookup_key(spark: SparkSession, tables: str, k: int | None = None) -> DataFrame:
    """The user with key ``k`` (default: the smallest key)."""
    table = users(spark, tables)
    if k is None:
        k = key_bounds(table)[0]
    return lookups.by_key(table, KEY, k)


def lookup_gender(spark: SparkSession, tables: str, g: str = "female") -> DataFrame:
    """Users whose gender equals ``g`` exactly."""
    return lookups.by_value(users(spark, tables), "gender", g)


def lookup_between(
    spark: SparkSession, tables: str, a: int = 5_000_000_000, b: int = 6_000_000_000
) -> DataFrame:
    """Users with ``a <= user_id <= b``."""
    return lookups.between(users(spark, tables), KEY, a, b)


def lookup_in(spark: SparkSession, tables: str, keys: Iterable[int] | None = None) -> DataFrame:
    """Users whose key is listed (default: the two example keys plus the smallest and the
    largest key in the table)."""
    table = users(spark, tables)
    if keys is None:
        keys = [*EXAMPLE_KEYS, *key_bounds(table)]
    return lookups.in_list(table, KEY, keys)


def export(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Export the user table to Parquet at ``path``, replacing an earlier export there; read
    it back."""
    path = path or f"{job_folder(spark, 'user_export')}/users"
    export_parquet(users(spark, tables), path)
    return spark.read.parquet(path)
