"""Rendering rows as outgoing message values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_value(*columns: str) -> Column:
    """The row as one JSON object; null fields are omitted, strings are JSON-escaped."""
    return F.to_json(F.struct(*columns))


def struct_text_value(*columns: str) -> Column:
    """The row as bracketed text ``{a, null, 5.0}``: a display format, not parseable back."""
    return F.struct(*columns).cast("string")


def null_key() -> Column:
    return F.lit(None).cast("string")
