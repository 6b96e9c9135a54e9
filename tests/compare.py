"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, (int,)):
        return ("num", float(value))
    if isinstance(value, (float, Decimal)):
        number = float(value)
        if math.isnan(number):
            return ("nan",)
        return ("num", round(number, 9))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    return ("v", value)


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in records)


def spark_rows(df) -> Counter:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    selected = ", ".join(f'"{c}"' for c in columns)
    return rows_of(con.execute(f"SELECT {selected} FROM ({sql})").fetchall())


def assert_same(df, con, sql: str) -> None:
    """Row count and values of ``df`` equal the SQL result, ignoring order."""
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}"
    )
