"""Keyed stores. A live store is reached through its Spark connector format (for example a
wide-column store's connector); the connector decides which filters it can push down. Offline,
keyed tables are Parquet exports or are rebuilt from their mutation logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_store(spark: SparkSession, fmt: str, **options: str) -> DataFrame:
    return spark.read.format(fmt).options(**options).load()


def write_store(df: DataFrame, fmt: str, mode: str = "append", **options: str) -> None:
    """Append to a keyed store; for a store keyed on write, append acts as an upsert."""
    df.write.format(fmt).options(**options).mode(mode).save()


def export_parquet(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Replace the export at ``path``; rerunning never duplicates rows."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)
