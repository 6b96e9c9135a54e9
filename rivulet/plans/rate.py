"""Counting streams: keep even values and label multiples of ten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.transforms import even_jubilee
from rivulet.sources.rate import counter_from_events
from rivulet.tables import read_table


def even_jubilee_events(spark: SparkSession, tables: str) -> DataFrame:
    """Numbered events as a counter: even ids kept, multiples of ten labelled ``jubilee``.

    The same transform runs on Spark's rate source (``sources.rate.rate_stream``).
    """
    counter = counter_from_events(read_table(spark, tables, "events"))
    return even_jubilee(counter)
