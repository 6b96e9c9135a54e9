"""Output modes, watermarks, late rows, dedup and join release over several micro-batches.

Times are seconds after 2024-01-01 00:00 UTC; windows are named by their start.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from rivulet.operators import dedup, joins, windows
from rivulet.streaming import sinks
from tests.streams import seconds, stream_batches, write_batches

BATCHES = [[("a", 10), ("a", 20), ("b", 130)], [("c", 600)], [("d", 30)], [("e", 40), ("f", 900)]]


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def counts_by_start(rows):
    return {seconds(r["window_start"]): r["count"] for r in rows}


def test_append_emits_each_closed_window_once(spark):
    stream = stream_batches(spark, write_batches(BATCHES))
    counts = windows.window_counts(stream, "t", "2 minutes", watermark="1 minute")
    run = sinks.run_to_parquet(counts, folder())
    rows = spark.read.parquet(run.output).collect()
    assert counts_by_start(rows) == {0: 3, 120: 1, 600: 1}
    assert len(rows) == 3


def test_update_emits_changed_windows_per_batch(spark):
    stream = stream_batches(spark, write_batches(BATCHES))
    counts = windows.window_counts(stream, "t", "2 minutes", watermark="1 minute")
    run = sinks.run_collecting_batches(counts, folder(), "update")
    emitted = spark.read.parquet(run.output).orderBy("batch_id", "window_start").collect()
    sequence = [(r["batch_id"], seconds(r["window_start"]), r["count"]) for r in emitted]
    assert sequence == [(0, 0, 2), (0, 120, 1), (1, 600, 1), (2, 0, 3), (3, 840, 1)]
    final = sinks.last_emitted(spark, run.output, ["window_start"]).collect()
    assert counts_by_start(final) == {0: 3, 120: 1, 600: 1, 840: 1}


def test_complete_keeps_late_rows(spark):
    stream = stream_batches(spark, write_batches(BATCHES))
    counts = windows.window_counts(stream, "t", "2 minutes", watermark="1 minute")
    run = sinks.run_collecting_batches(counts, folder(), "complete")
    final = sinks.latest_snapshot(spark, run.output).collect()
    assert counts_by_start(final) == {0: 4, 120: 1, 600: 1, 840: 1}


def test_dedup_on_key_and_time_drops_late_rows(spark):
    stream = stream_batches(spark, write_batches(BATCHES))
    unique = dedup.dedup_key_time(stream, ["k"], "t", "1 minute")
    run = sinks.run_to_parquet(unique, folder())
    keys = sorted(r["k"] for r in spark.read.parquet(run.output).collect())
    assert keys == ["a", "a", "b", "c", "f"]


def test_dedup_per_tumbling_window(spark):
    stream = stream_batches(spark, write_batches(BATCHES))
    unique = dedup.dedup_per_window(stream, ["k"], "t", "2 minutes", "1 minute")
    run = sinks.run_to_parquet(unique, folder())
    keys = sorted(r["k"] for r in spark.read.parquet(run.output).collect())
    assert keys == ["a", "b", "c", "d", "f"]
    last = run.query.recentProgress[-1]
    assert last["stateOperators"][0]["numRowsTotal"] == 1


def test_dedup_per_sliding_window_keeps_both_windows(spark):
    stream = stream_batches(spark, write_batches(BATCHES))
    unique = dedup.dedup_per_window(stream, ["k"], "t", "1 minute", "2 minutes", "30 seconds")
    run = sinks.run_to_parquet(unique, folder())
    got = {}
    for r in spark.read.parquet(run.output).collect():
        got.setdefault(r["k"], []).append(seconds(r["window_start"]))
    assert sorted(got["a"]) == [-30, 0]
    assert sorted(got["b"]) == [90, 120]
    assert sorted(got["c"]) == [570, 600]
    assert sorted(got["f"]) == [870, 900]


def test_sliding_count_last_update(spark):
    stream = stream_batches(spark, write_batches(BATCHES))
    counts = windows.window_counts(stream, "t", "1 minute", "30 seconds", watermark="2 minutes")
    run = sinks.run_collecting_batches(counts, folder(), "update")
    final = counts_by_start(sinks.last_emitted(spark, run.output, ["window_start"]).collect())
    assert final[-30] == 2 and final[0] == 3
    for start in (30, 90, 120, 570, 600, 870, 900):
        assert final[start] == 1


def test_left_join_releases_unmatched_after_watermark(spark):
    left = stream_batches(spark, write_batches([[("a", 10), ("b", 20)], [("y", 900)]]))
    right = stream_batches(
        spark, write_batches([[("a", 30)], [("z", 900)]], key="rk", time="rt"), "rk", "rt"
    )
    right = right.withColumn("matched", F.col("rk")).withColumnRenamed("rk", "k")
    joined = joins.windowed_join(left, right, "k", "t", "rt", "2 minutes", "1 minute", "left")
    run = sinks.run_to_parquet(joined, folder())
    rows = {r["k"]: r["matched"] for r in spark.read.parquet(run.output).collect()}
    assert rows == {"a": "a", "b": None}


def test_salted_inner_join_equals_plain_join(spark, tables):
    from rivulet.plans import orders

    from collections import Counter

    def rows(df):
        return Counter(tuple(r) for r in df.collect())

    assert rows(orders.stream_inner_join(spark, tables, salt_buckets=4)) == rows(
        orders.stream_inner_join(spark, tables)
    )
    assert rows(orders.stream_static_join(spark, tables, salt_buckets=4)) == rows(
        orders.stream_static_join(spark, tables)
    )


def test_hot_key_spreads_over_salt_buckets(spark):
    from rivulet.operators.joins import SALT, salt_sides

    hot = spark.range(3000).selectExpr("'k' AS key", "id")
    other = spark.createDataFrame([("k", "v")], "key string, v string")
    spread, copies = salt_sides(hot, other, 8)
    assert spread.select(SALT).distinct().count() == 8
    assert spread.join(copies, ["key", SALT]).count() == 3000


def test_window_state_stays_bounded_over_days(spark, tables):
    from rivulet.functions.records import unique_stream_records
    from rivulet.plans import tips
    from rivulet.sources.logs import stream_archive_folder, with_receive_day

    archive = f"{folder()}/archive"
    with_receive_day(tips.records(spark, tables)).write.partitionBy("day").parquet(archive)
    days = spark.read.parquet(archive).select("day").distinct().count()
    stream = stream_archive_folder(spark, archive, max_files_per_trigger=1).withWatermark(
        "timestamp", "1 minute"
    )
    counts = windows.window_counts(unique_stream_records(stream), "timestamp", "2 minutes")
    run = sinks.run_to_parquet(counts, folder())
    emitted = spark.read.parquet(run.output).count()
    progress = run.query.recentProgress
    assert len(progress) >= days
    peak = max(op["numRowsTotal"] for p in progress for op in p["stateOperators"])
    assert emitted > 1000 and peak < emitted / 10


def test_join_state_is_evicted_behind_the_watermark(spark, tables):
    from rivulet.plans import orders

    feed = orders.feed_stream(spark, tables).select("order_id", "order_receive_time")
    items = orders.item_stream(spark, tables, watermark="10 minutes").select(
        "order_id", "order_item_id", "product_id", "receive_time"
    )
    joined = joins.windowed_join(
        feed.withWatermark("order_receive_time", "10 minutes"),
        items,
        "order_id",
        "order_receive_time",
        "receive_time",
        "10 minutes",
        how="left",
    )
    run = sinks.run_to_parquet(joined, folder())
    state = [
        {op["operatorName"]: op["numRowsTotal"] for op in p["stateOperators"]}
        for p in run.query.recentProgress
    ]
    assert state[-1]["symmetricHashJoin"] < state[0]["symmetricHashJoin"] / 10
    assert state[-1]["dedupe"] < state[0]["dedupe"] / 10


def test_progress_summary_reports_rows_and_late_drops(spark):
    from rivulet.streaming.runner import progress_summary

    stream = stream_batches(spark, write_batches(BATCHES))
    counts = windows.window_counts(stream, "t", "2 minutes", watermark="1 minute")
    run = sinks.run_to_parquet(counts, folder())
    summary = progress_summary(run.query)
    assert summary["input_rows"] == 7
    assert summary["batches"] >= 4
    assert summary["rows_dropped_by_watermark"] >= 1
    assert summary["peak_state_rows"] >= 2
