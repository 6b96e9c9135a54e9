"""Streaming deduplication with state bounded by a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.operators.windows import flatten_window, window_of


def dedup_key_time(
    df: DataFrame, keys: list[str], time_column: str, delay: str | None = None
) -> DataFrame:
    """One row per distinct ``keys`` and time; a key's state is dropped once the watermark
    (greatest time seen minus ``delay``) passes its time. Without ``delay`` the stream must
    already carry a watermark on ``time_column``."""
    if delay:
        df = df.withWatermark(time_column, delay)
    return df.dropDuplicates([*keys, time_column])


def dedup_per_window(
    df: DataFrame,
    keys: list[str],
    time_column: str,
    duration: str,
    delay: str | None = None,
    slide: str | None = None,
) -> DataFrame:
    """One row per ``keys`` and window. With a sliding window a row may survive in each of its
    windows. The time itself is dropped, because a stream may carry only one event-time column
    into the dedup: the window, which inherits the watermark. Without ``delay`` the stream must
    already carry a watermark on ``time_column``.
    """
    marked = df.withWatermark(time_column, delay) if delay else df
    windowed = marked.withColumn("window", window_of(time_column, duration, slide)).drop(
        time_column
    )
    return flatten_window(windowed.dropDuplicates([*keys, "window"]))


def drop_exact_repeats(df: DataFrame, time_column: str, delay: str) -> DataFrame:
    """Remove rows equal in every column, keeping one; the time column bounds the state."""
    return df.withWatermark(time_column, delay).dropDuplicates(df.columns)
