"""Keyed tables merged one micro-batch at a time equal the table built from the whole log."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from rivulet import schemas
from rivulet.operators import keyed
from rivulet.plans import animals, orders, users
from tests.streams import at


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_files(batches, schema) -> str:
    out = folder()
    for number, rows in enumerate(batches):
        path = os.path.join(out, f"batch-{number:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        stamp = 1_700_000_000 + number * 10
        os.utime(path, (stamp, stamp))
    return out


MUTATION = pa.schema(
    [("seq", pa.int64()), ("id", pa.int32()), ("op", pa.string()), ("name", pa.string()),
     ("size", pa.string()), ("written", pa.list_(pa.string()))]
)


def mutation(seq, id_, op, name=None, size=None, written=()):
    return {"seq": seq, "id": id_, "op": op, "name": name, "size": size, "written": list(written)}


def test_mutation_batches_merge_into_the_table(spark):
    batches = [
        [mutation(1, 3, "upsert", "Deer", "Big", ["name", "size"]), mutation(2, 5, "upsert", "Snake", None, ["name"])],
        [mutation(3, 3, "upsert", "Doe", None, ["name"]), mutation(4, 5, "delete")],
        [mutation(6, 7, "upsert", "Owl", "Tiny", ["name", "size"]), mutation(5, 5, "upsert", None, "Long", ["size"])],
        [mutation(7, 7, "delete"), mutation(8, 3, "upsert", None, None, ["size"]), mutation(2, 5, "upsert", "Snake", None, ["name"])],
    ]
    source = write_files(batches, MUTATION)
    stream = (
        spark.readStream.schema(schemas.ANIMAL_MUTATION).option("maxFilesPerTrigger", "1").parquet(source)
    )
    merged = animals.merge_mutations(spark, stream, folder())
    whole = keyed.table_state(spark.read.schema(schemas.ANIMAL_MUTATION).parquet(source))
    got = sorted(tuple(r) for r in merged.collect())
    assert got == sorted(tuple(r) for r in whole.collect())
    assert got == [(3, "Doe", None), (5, None, "Long")]


FEED = pa.schema(
    [("order_id", pa.string()), ("order_status", pa.string()),
     ("order_purchase_timestamp", pa.string()), ("order_receive_time", pa.timestamp("us", tz="UTC"))]
)


def event(order, status, seconds):
    return {"order_id": order, "order_status": status, "order_purchase_timestamp": None,
            "order_receive_time": at(seconds)}


def test_latest_status_ignores_late_older_events(spark):
    batches = [
        [event("o1", "created", 10), event("o2", "created", 20)],
        [event("o1", "shipped", 300), event("o2", "approved", 30)],
        [event("o1", "approved", 100), event("o2", None, 30), event("o3", "created", 5)],
        [event("o2", "approved", 30)],
    ]
    source = write_files(batches, FEED)
    stream = spark.readStream.schema(schemas.ORDER_FEED).option("maxFilesPerTrigger", "1").parquet(source)
    table = orders.merge_latest_status(spark, stream, folder())
    got = sorted((r["order_id"], r["order_status"]) for r in table.collect())
    assert got == [("o1", "shipped"), ("o2", "approved"), ("o3", "created")]


def test_exports_replace_on_rerun(spark, tables):
    path = os.path.join(folder(), "users")
    first = users.export(spark, tables, path).count()
    assert users.export(spark, tables, path).count() == first
    path = os.path.join(folder(), "animals")
    first = animals.keyed_export(spark, tables, path).count()
    assert animals.keyed_export(spark, tables, path).count() == first
