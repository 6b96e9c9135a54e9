"""Helpers for multi-batch stream tests: one Parquet file per micro-batch, in order."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def write_batches(batches: list[list[tuple[str, float]]], key: str = "k", time: str = "t") -> str:
    """Write each batch of ``(key, seconds)`` rows as its own file with rising modification
    times, so a file stream with ``maxFilesPerTrigger=1`` reads one batch per trigger."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = pa.schema([(key, pa.string()), (time, pa.timestamp("us", tz="UTC"))])
    for number, rows in enumerate(batches):
        table = pa.table(
            {key: [r[0] for r in rows], time: [at(r[1]) for r in rows]}, schema=schema
        )
        path = os.path.join(folder, f"batch-{number:03d}.parquet")
        pq.write_table(table, path)
        stamp = 1_700_000_000 + number * 10
        os.utime(path, (stamp, stamp))
    return folder


def stream_batches(spark, folder: str, key: str = "k", time: str = "t"):
    return (
        spark.readStream.schema(f"{key} string, {time} timestamp")
        .option("maxFilesPerTrigger", "1")
        .parquet(folder)
    )


def seconds(ts: dt.datetime) -> float:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - BASE).total_seconds()
