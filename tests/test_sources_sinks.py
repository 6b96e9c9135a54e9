"""Sources, sinks and the stream runner."""

from __future__ import annotations

import json
import tempfile
import time

import pytest
from rivulet.sources import logs
from rivulet.sources.rate import rate_stream
from rivulet.streaming import runner, sinks


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_kafka_options_follow_offset_conventions():
    options = logs.kafka_options(
        "broker:9092", "tips", starting={1: 10, 0: 5}, ending={0: 10}, max_offsets_per_trigger=5
    )
    assert options["subscribe"] == "tips"
    assert json.loads(options["startingOffsets"]) == {"tips": {"0": 5, "1": 10}}
    assert json.loads(options["endingOffsets"]) == {"tips": {"0": 10}}
    assert options["maxOffsetsPerTrigger"] == "5"
    assert logs.kafka_options("b", "t")["startingOffsets"] == "earliest"


def test_rate_stream_schema(spark):
    stream = rate_stream(spark)
    assert stream.isStreaming and stream.columns == ["timestamp", "value"]


def test_memory_and_console_sinks_run(spark):
    stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", "4").load()
    )
    memory = sinks.memory_sink(stream, "rate_rows", trigger=0.1)
    console = sinks.console_sink(stream.selectExpr("value"), trigger=0.1, checkpoint=folder())
    deadline = time.time() + 60
    while time.time() < deadline and spark.table("rate_rows").count() < 8:
        time.sleep(0.2)
    assert spark.table("rate_rows").count() >= 8
    stopped = runner.stop_all(spark)
    assert str(memory.id) in stopped and str(console.id) in stopped
    assert not spark.streams.active
    frozen = spark.table("rate_rows").count()
    time.sleep(0.5)
    assert spark.table("rate_rows").count() == frozen


def test_wait_loop_surfaces_stream_errors(spark):
    stream = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", "2").load()

    def fail(batch, batch_id):
        raise ValueError("made-up failure for the test")

    query = sinks.foreach_batch_sink(stream, fail, f"{folder()}/checkpoint", trigger=0.1)
    with pytest.raises(runner.StreamFailed):
        runner.wait_loop(query, poll_seconds=0.2)


def test_trigger_choices(spark):
    stream = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", "1").load()
    for trigger in (runner.AVAILABLE_NOW, runner.ONCE, 0.5, None):
        assert runner.apply_trigger(stream.writeStream.format("noop"), trigger) is not None


def test_compaction_keeps_committed_rows_only(spark):
    from rivulet.plans import tips

    base = folder()
    rows = spark.range(200).selectExpr("id", "CAST(id % 7 AS STRING) AS s")
    rows.write.parquet(f"{base}/source")
    source = spark.readStream.schema("id long, s string").parquet(f"{base}/source")
    run = sinks.run_to_parquet(source.repartition(40), f"{base}/sink")
    # A file a live sink has written but not yet committed must not be compacted.
    spark.range(5).selectExpr("id", "'late' AS s").coalesce(1).write.parquet(f"{base}/uncommitted")
    import glob
    import shutil

    stray = glob.glob(f"{base}/uncommitted/*.parquet")[0]
    shutil.copy(stray, f"{run.output}/part-stray.parquet")
    compacted = tips.compact(spark, run.output, f"{base}/compacted")
    assert sorted(r["id"] for r in compacted.collect()) == list(range(200))
    assert len(glob.glob(f"{base}/compacted/*.parquet")) == 1
    assert spark.read.parquet(run.output).count() == 200


def test_live_growth_and_run_control(spark, small_tables):
    from rivulet.plans import tips

    samples = tips.live_growth(spark, small_tables, poll_seconds=0.2).collect()
    counts = [r["rows"] for r in samples]
    assert counts == sorted(counts) and counts[-1] > 0
    stopped = [r["rows"] for r in samples if r["phase"] == "stopped"]
    assert len(set(stopped)) == 1 and stopped[0] == counts[-1]
    reports = tips.run_control(spark, small_tables).collect()
    assert {r["query"] for r in reports} == {"parse_tips", "count_windows"}
    assert not any(r["active"] for r in reports)
    assert not spark.streams.active


def users_between(spark, tables):
    from rivulet.plans import users

    return users.lookup_between(spark, tables).count()


def test_parquet_sink_splits_the_output_of_a_task_into_small_files(spark):
    import glob

    base = folder()
    spark.range(23).coalesce(1).write.parquet(f"{base}/source")
    source = spark.readStream.schema("id long").parquet(f"{base}/source")
    run = sinks.run_to_parquet(source, f"{base}/sink", max_records_per_file=5)
    sizes = [spark.read.parquet(file).count() for file in glob.glob(f"{run.output}/*.parquet")]
    assert sorted(sizes) == [3, 5, 5, 5, 5]
    assert sorted(r["id"] for r in spark.read.parquet(run.output).collect()) == list(range(23))


def test_compaction_reads_small_files_in_parallel(spark):
    from rivulet.plans import tips

    base = folder()
    spark.range(400).repartition(80).write.parquet(f"{base}/small")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("compaction", "")
    compacted = tips.compact(spark, f"{base}/small", f"{base}/compacted")
    assert len(compacted.inputFiles()) == 1
    assert compacted.count() == 400
    stages = {s for job in tracker.getJobIdsForGroup("compaction") for s in tracker.getJobInfo(job).stageIds}
    wide = [s for s in stages if (info := tracker.getStageInfo(s)) and info.numCompletedTasks > 1]
    assert len(wide) == 2  # one to count the files' sizes and rows, one to read the rows


def test_save_modes_parse_the_topic_once(spark, small_tables, monkeypatch):
    from pyspark.sql import functions as F

    from rivulet.plans import tips

    parsed = tips.parsed_tips(spark, small_tables)
    seen = spark.sparkContext.accumulator(0)

    def count(value):
        seen.add(1)
        return value

    counted = parsed.withColumn("offset", F.udf(count, "long").asNondeterministic()("offset"))
    monkeypatch.setattr(tips, "parsed_tips", lambda *_: counted)
    written = {r["mode"]: r["count"] for r in tips.write_modes(spark, small_tables).groupBy("mode").count().collect()}
    rows = parsed.count()
    assert written == {"append": 2 * rows, "overwrite": rows, "error": rows}
    assert seen.value == rows
