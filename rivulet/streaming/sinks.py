"""Stream sinks: console, named live tables, Parquet folders and per-batch writers.

Folder sinks keep a checkpoint per query. Per-batch writers overwrite the folder of their batch
id, so a micro-batch replayed after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.streaming.runner import AVAILABLE_NOW, apply_trigger, await_end


@dataclass
class StreamRun:
    """Where a finished stream left its output, and the query that made it."""

    output: str
    checkpoint: str
    query: StreamingQuery


def console_sink(
    df: DataFrame,
    trigger: str | float | None = None,
    output_mode: str = "append",
    truncate: bool = False,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Print each micro-batch; for watching a stream, not for keeping its rows."""
    writer = df.writeStream.format("console").outputMode(output_mode).option("truncate", truncate)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def memory_sink(
    df: DataFrame,
    name: str,
    trigger: str | float | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Named live table held on the driver; only for results small enough for the driver."""
    writer = df.writeStream.format("memory").queryName(name).outputMode(output_mode)
    return apply_trigger(writer, trigger).start()


def parquet_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | float | None = AVAILABLE_NOW,
    partition_by: list[str] | None = None,
    query_name: str | None = None,
    max_records_per_file: int | None = None,
) -> StreamingQuery:
    """Append-only Parquet folder with a commit log; readers of the folder see committed files.

    A task starts a new file after ``max_records_per_file`` records, if given."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start()


def kafka_sink(
    messages: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str,
    trigger: str | float | None = None,
) -> StreamingQuery:
    """Publish ``key``/``value`` text or bytes columns to a topic (needs the Kafka package).
    Offline, jobs write the same two columns to a Parquet folder standing in for the topic."""
    writer = (
        messages.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return apply_trigger(writer, trigger).start()


def foreach_batch_sink(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | float | None = AVAILABLE_NOW,
    output_mode: str = "append",
    query_name: str | None = None,
) -> StreamingQuery:
    """Hand each micro-batch, as a batch DataFrame, and its id to ``handler``."""
    writer = (
        df.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start()


def run_to_parquet(
    df: DataFrame,
    folder: str,
    partition_by: list[str] | None = None,
    trigger: str | float | None = AVAILABLE_NOW,
    max_records_per_file: int | None = None,
) -> StreamRun:
    """Drain an append-mode stream into ``folder/output`` and wait for it to finish."""
    output, checkpoint = f"{folder}/output", f"{folder}/checkpoint"
    query = parquet_sink(
        df, output, checkpoint, trigger, partition_by, max_records_per_file=max_records_per_file
    )
    await_end(query)
    return StreamRun(output, checkpoint, query)


def write_batch(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Replace the output of ``batch_id`` under ``folder``; a replay rewrites, never appends."""
    batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def run_collecting_batches(
    df: DataFrame,
    folder: str,
    output_mode: str,
    trigger: str | float | None = AVAILABLE_NOW,
) -> StreamRun:
    """Run an update- or complete-mode stream, keeping every batch's emitted rows by batch id."""
    output, checkpoint = f"{folder}/output", f"{folder}/checkpoint"

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    query = foreach_batch_sink(df, keep, checkpoint, trigger=trigger, output_mode=output_mode)
    await_end(query)
    return StreamRun(output, checkpoint, query)


def last_emitted(spark: SparkSession, output: str, key: list[str]) -> DataFrame:
    """For an update-mode run: per key, the row of the latest batch that emitted it."""
    emitted = spark.read.parquet(output)
    values = [c for c in emitted.columns if c not in key and c != "batch_id"]
    latest = emitted.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{v}").alias(v) for v in values])


def latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """For a complete-mode run: the full result table of its last batch."""
    emitted = spark.read.parquet(output)
    last = emitted.agg(F.max("batch_id")).first()[0]
    return emitted.filter(F.col("batch_id") == last).drop("batch_id")
