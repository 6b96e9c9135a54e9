"""Looking into what a stopped stream's checkpoint holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def aggregation_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The groups that a streaming aggregation would go on with: ``key`` and ``value``, as structs.

    Only reads, so the query can still be restarted. The query must have one aggregation.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    found = operators.filter("operatorName = 'stateStoreSave'").select("operatorId").distinct().collect()
    if len(found) != 1:
        raise ValueError(f"{checkpoint} has the state of {len(found)} aggregations, not of one")
    return spark.read.format("statestore").option("operatorId", found[0][0]).load(checkpoint).select("key", "value")


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows that a stopped windowed count hasn't written out yet, and their counts so far."""
    held = aggregation_state(spark, checkpoint)
    window, count = (f"{part}.{held.schema[part].dataType[0].name}" for part in ("key", "value"))
    return held.select(
        F.col(f"{window}.start").alias("window_start"),
        F.col(f"{window}.end").alias("window_end"),
        F.col(count).alias("count"),
    )
