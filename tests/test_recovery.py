"""Restarts and replays: no row lost, none repeated."""

from __future__ import annotations

import os
import tempfile

from rivulet import schemas
from rivulet.streaming import sinks


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_csv(path: str, rows: list[tuple]) -> None:
    # Made-up invoice lines for the test.
    header = ",".join(schemas.INVOICE_COLUMNS)
    with open(path, "w", encoding="utf-8") as out:
        out.write(header + "\n")
        for row in rows:
            out.write(",".join(row) + "\n")


def line(n: int) -> tuple:
    return (str(500000 + n), "10001", f"ITEM NUMBER {n}", "1", "2024-03-01 10:00:00", "1.00", "20001", "France")


def test_replayed_batch_replaces_its_output(spark):
    out = folder()
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    sinks.write_batch(batch, out, 7)
    sinks.write_batch(batch, out, 7)
    assert spark.read.parquet(out).count() == 2
