"""Event-time windows: tagging rows, counting per window and per-window distinct counts.

Windows are half-open ``[start, end)`` intervals aligned to the epoch. For streams the
watermark is set on the timestamp before the window is derived, so the window column inherits
it and Spark can close windows and evict their state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_of(time_column: str, duration: str, slide: str | None = None) -> Column:
    if slide:
        return F.window(time_column, duration, slide)
    return F.window(time_column, duration)


def flatten_window(df: DataFrame, window_column: str = "window") -> DataFrame:
    """Replace a window struct by ``window_start`` and ``window_end`` columns."""
    others = [c for c in df.columns if c != window_column]
    return df.select(
        *others,
        F.col(f"{window_column}.start").alias("window_start"),
        F.col(f"{window_column}.end").alias("window_end"),
    )


def assign_windows(
    df: DataFrame, time_column: str, duration: str, slide: str | None = None
) -> DataFrame:
    """Tag each row with its window; a sliding window gives one row per window holding it."""
    return flatten_window(df.withColumn("window", window_of(time_column, duration, slide)))


def window_counts(
    df: DataFrame,
    time_column: str,
    duration: str,
    slide: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Rows per window: ``window_start, window_end, count``. Empty windows give no row.

    ``watermark`` bounds the state of a stream; in append mode a window is emitted once the
    watermark passes its end.
    """
    if watermark:
        df = df.withWatermark(time_column, watermark)
    counted = df.groupBy(window_of(time_column, duration, slide).alias("window")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return flatten_window(counted).select("window_start", "window_end", "count")


def sessions(df: DataFrame, time_column: str, key: str, gap_minutes: int) -> DataFrame:
    """Sessions of each key: rows at most ``gap_minutes`` after the key's previous row belong
    together. Returns the key, the session's first and last time, and its rows (``count``)."""
    session = F.session_window(time_column, f"{gap_minutes} minutes")
    return (
        df.groupBy(key, session)
        .agg(
            F.min(time_column).alias("first_time"),
            F.max(time_column).alias("last_time"),
            F.count(F.lit(1)).alias("count"),
        )
        .drop("session_window")
    )


def distinct_per_window(
    df: DataFrame, time_column: str, duration: str, value_column: str
) -> DataFrame:
    """Per window: distinct non-null ``value_column`` values (``users``) and rows (``records``)."""
    counted = df.groupBy(window_of(time_column, duration).alias("window")).agg(
        F.countDistinct(value_column).alias("users"), F.count(F.lit(1)).alias("records")
    )
    return flatten_window(counted).select("window_start", "window_end", "users", "records")
