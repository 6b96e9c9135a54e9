"""Counting streams: Spark's rate source, and a table of numbered events read as one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.dates import utc_instant


def rate_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """``timestamp, value`` counting up from 0."""
    return spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()


def counter_from_events(events: DataFrame) -> DataFrame:
    """Numbered events as a counter: ``value`` is the event id, ``timestamp`` its time read as
    UTC (the earliest, if an id repeats), each id once."""
    return events.groupBy(F.col("event_id").alias("value")).agg(
        F.min(utc_instant("ts")).alias("timestamp")
    ).select("timestamp", "value")
