"""Jobs over the tips topic: reading and parsing records, windows, dedup, scoring, routing,
encoding outgoing messages and Parquet sinks.

The topic is read from its archive (``tip_log``): records with the Kafka source's columns, in
which a record may be stored twice. Rows equal in topic, partition and offset are one record.

Streaming jobs take ``folder``, where they keep checkpoint and output: a job started again with the
same folder goes on where it stopped. Without one, each call starts anew in a folder of its own.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from rivulet import schemas
from rivulet.functions.dates import utc_date
from rivulet.functions.encode import json_value, null_key, struct_text_value
from rivulet.functions.records import (
    parse_tips,
    unique_records,
    unique_stream_offsets,
    unique_stream_records,
)
from rivulet.operators import dedup, logs, transforms, windows
from rivulet.operators.quality import check_tip_records
from rivulet.session import job_folder
from rivulet.sources.logs import (
    decoded,
    read_archive,
    stream_archive,
    stream_archive_folder,
    with_receive_day,
)
from rivulet.sources.replay import stream_throttled
from rivulet.streaming import sinks
from rivulet.streaming.runner import await_end, stop_all, wait_loop
from rivulet.streaming.state import open_windows
from rivulet.streaming.tables import register_live_table
from rivulet.tables import table_path

TOPIC_TABLE = "tip_log"
ARRIVAL = (
    "topic string, partition int, offset long, timestamp timestamp, "
    "window_start timestamp, window_end timestamp"
)
TIP_FIELDS = [f.name for f in schemas.TIP]
SINK_COLUMNS = ["partition", "offset", "user_id", "text", "date", "compliment_count"]
UTC = timezone.utc


RECORD_KEY = ["topic", "partition", "offset"]


def records(spark: SparkSession, tables: str, columns: list[str] | None = None) -> DataFrame:
    """Each record of the topic once, as a bounded table of the record key plus ``columns``
    (default: every column)."""
    raw = read_archive(spark, tables, TOPIC_TABLE)
    if columns is not None:
        raw = raw.select(*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY])
    return unique_records(raw)


def record_stream(
    spark: SparkSession, tables: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The topic as a stream, each record once (copies dropped exactly, late records kept)."""
    return unique_stream_offsets(stream_archive(spark, tables, TOPIC_TABLE, max_files_per_trigger))


def parsed_tips(
    spark: SparkSession,
    tables: str,
    extra: list[str] | None = None,
    fields: list[str] | None = None,
) -> DataFrame:
    """Each record once, parsed: ``partition, offset``, the record columns in ``extra``, then
    the tip ``fields`` (default: all five). Copies are identical rows, so the value is parsed
    and the needed fields selected before the copies are removed: the shuffle then carries only
    those fields (Catalyst prunes the JSON schema to them), not the raw message bytes."""
    raw = read_archive(spark, tables, TOPIC_TABLE)
    parsed = parse_tips(raw, [*RECORD_KEY, *(extra or [])])
    kept = parsed.select(*RECORD_KEY, *(extra or []), *(fields or TIP_FIELDS))
    return unique_records(kept).drop("topic")


# ---------------------------------------------------------------- bounded reads of the topic


def batch_read(spark: SparkSession, tables: str) -> DataFrame:
    """The whole topic once as a table: partition, offset, timestamp, key and value as text."""
    return decoded(records(spark, tables, ["timestamp", "key", "value"]))


def offset_range(spark: SparkSession, tables: str, end: int | dict[int, int] = 10) -> DataFrame:
    """Per partition, records from the earliest offset up to the exclusive ``end``."""
    raw = read_archive(spark, tables, TOPIC_TABLE).drop("timestampType")
    return decoded(unique_records(logs.before_offsets(raw, end)))


def preview(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The first ``n`` records by partition and offset."""
    return decoded(logs.first_records(read_archive(spark, tables, TOPIC_TABLE), n))


def retention(
    spark: SparkSession,
    tables: str,
    retention_ms: int = 1_000_000_000,
    as_of: datetime = datetime(2024, 3, 15, tzinfo=UTC),
) -> DataFrame:
    """Records a topic with ``retention_ms`` would still hold at ``as_of``."""
    raw = read_archive(spark, tables, TOPIC_TABLE).select(*RECORD_KEY, "timestamp")
    kept = unique_records(logs.retained(raw, as_of, retention_ms))
    return kept.select("partition", "offset", "timestamp")


def late(spark: SparkSession, tables: str, delay_minutes: float = 10) -> DataFrame:
    """Records older than their partition's progress by more than the delay, kept aside."""
    raw = read_archive(spark, tables, TOPIC_TABLE)
    found = logs.late_records(raw, int(delay_minutes * 60_000_000))
    return found.dropDuplicates(["partition", "offset"])


# ------------------------------------------------------------------------- window tagging


def window_assign(spark: SparkSession, tables: str) -> DataFrame:
    """Every record with its 2-minute tumbling window of receive time."""
    rows = records(spark, tables, ["timestamp"]).select("partition", "offset", "timestamp")
    return windows.assign_windows(rows, "timestamp", "2 minutes")


def sliding_assign(spark: SparkSession, tables: str) -> DataFrame:
    """Every record with both of its 1-minute windows sliding every 30 seconds."""
    rows = records(spark, tables, ["timestamp"]).select("partition", "offset", "timestamp")
    return windows.assign_windows(rows, "timestamp", "1 minute", "30 seconds")


def distinct_users_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct users and records in each 2-minute window of receive time."""
    tips = parsed_tips(spark, tables, ["timestamp"], ["user_id"])
    return windows.distinct_per_window(tips, "timestamp", "2 minutes", "user_id")


# --------------------------------------------------------------- windowed stream counts


def _count_stream(spark, tables, duration, slide=None, watermark=None):
    """Records per window of the topic stream. With a watermark, copies are removed under it;
    without one (complete mode keeps every row), copies are removed exactly by offset."""
    raw = stream_archive(spark, tables, TOPIC_TABLE)
    if watermark:
        unique = unique_stream_records(raw.withWatermark("timestamp", watermark))
    else:
        unique = unique_stream_offsets(raw.select(*RECORD_KEY, "timestamp"))
    return windows.window_counts(unique, "timestamp", duration, slide)


def window_count_complete(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Records per 2-minute window; every batch emits all windows (complete mode)."""
    counts = _count_stream(spark, tables, "2 minutes")
    folder = folder or job_folder(spark, "tip_window_count")
    run = sinks.run_collecting_batches(counts, folder, "complete")
    return sinks.latest_snapshot(spark, run.output)


def window_count_update(
    spark: SparkSession, tables: str, delay: str = "1 minute", folder: str | None = None
) -> DataFrame:
    """Records per 2-minute window in update mode; the last count emitted per window."""
    counts = _count_stream(spark, tables, "2 minutes", watermark=delay)
    folder = folder or job_folder(spark, "tip_window_update")
    run = sinks.run_collecting_batches(counts, folder, "update")
    return sinks.last_emitted(spark, run.output, ["window_start"])


def window_count_append(
    spark: SparkSession, tables: str, delay: str = "1 minute", folder: str | None = None
) -> DataFrame:
    """Records per 2-minute window, each emitted once after the watermark passes its end."""
    counts = _count_stream(spark, tables, "2 minutes", watermark=delay)
    run = sinks.run_to_parquet(counts, folder or job_folder(spark, "tip_window_append"))
    return spark.read.parquet(run.output)


def open_window_counts(
    spark: SparkSession,
    tables: str,
    stop: datetime = datetime(2024, 3, 8, tzinfo=UTC),
    delay: str = "1 day",
    folder: str | None = None,
) -> DataFrame:
    """Count records stamped before ``stop`` per 2-minute window, stop, and return the windows still open.

    Windows that the watermark has passed are in ``<folder>/output``. The others and their counts
    so far are read from the checkpoint, which a later run with the same folder can go on from.
    """
    raw = stream_archive(spark, tables, TOPIC_TABLE).filter(F.col("timestamp") < F.lit(stop))
    unique = unique_stream_records(raw.withWatermark("timestamp", delay))
    counts = windows.window_counts(unique, "timestamp", "2 minutes")
    run = sinks.run_to_parquet(counts, folder or job_folder(spark, "tip_open_windows"))
    return open_windows(spark, run.checkpoint)


def count_arrivals(
    spark: SparkSession,
    archive: str,
    folder: str,
    duration: str = "2 minutes",
    delay: str = "1 minute",
) -> tuple[DataFrame, DataFrame]:
    """Count the records that an archive folder has gained since the last run with this ``folder``,
    and keep aside those that come too late.

    A run's watermark is the greatest timestamp of all earlier runs less ``delay``. A record whose
    window ended by then is dropped; any other is counted in its window. Returns the dropped
    records and the counts per window, over all runs. A replayed batch replaces its own output.
    """
    raw = stream_archive_folder(spark, archive).select(*RECORD_KEY, "timestamp")
    seen = f"{folder}/seen"

    def part(batch: DataFrame, batch_id: int) -> None:
        tagged = windows.assign_windows(batch, "timestamp", duration)
        sinks.write_batch(tagged, seen, batch_id)
        rows = spark.read.schema(f"{ARRIVAL}, batch_id long").parquet(seen)
        limit = F.max(F.when(F.col("batch_id") < batch_id, F.col("timestamp")))
        newest, watermark = rows.agg(F.max("timestamp"), limit - F.expr(f"interval {delay}")).first()
        rows = rows.filter(F.col("batch_id") == batch_id).drop("batch_id")
        late = F.lit(False) if watermark is None else F.col("window_end") <= F.lit(watermark)
        day = utc_date(F.lit(newest)).alias("arrival_day")
        sinks.write_batch(rows.filter(late).select("*", day), f"{folder}/dropped", batch_id)
        counts = rows.filter(~late).groupBy("window_start", "window_end").count()
        sinks.write_batch(counts, f"{folder}/counts", batch_id)

    await_end(sinks.foreach_batch_sink(unique_stream_offsets(raw), part, f"{folder}/checkpoint"))
    dropped = spark.read.parquet(f"{folder}/dropped").select(
        "partition", "offset", "timestamp", "arrival_day", "window_start", "window_end"
    )
    counts = spark.read.parquet(f"{folder}/counts").groupBy("window_start", "window_end")
    return dropped, counts.agg(F.sum("count").alias("count"))


def sliding_count(
    spark: SparkSession, tables: str, delay: str = "2 minutes", folder: str | None = None
) -> DataFrame:
    """Records per 1-minute window sliding by 30 seconds, update mode; last count per window."""
    counts = _count_stream(spark, tables, "1 minute", "30 seconds", watermark=delay)
    folder = folder or job_folder(spark, "tip_sliding_count")
    run = sinks.run_collecting_batches(counts, folder, "update")
    return sinks.last_emitted(spark, run.output, ["window_start"])


# ------------------------------------------------------------------- activity reports


def _field_stream(spark: SparkSession, tables: str, field: str) -> DataFrame:
    """Receive time and one parsed field of each record that has it, streamed; only these columns
    pass through the removal of copies."""
    raw = stream_archive(spark, tables, TOPIC_TABLE)
    parsed = parse_tips(raw, [*RECORD_KEY, "timestamp"]).select(*RECORD_KEY, "timestamp", field)
    return unique_stream_offsets(parsed.filter(F.col(field).isNotNull()))


def user_sessions(
    spark: SparkSession, tables: str, gap_minutes: int = 30, folder: str | None = None
) -> DataFrame:
    """Each user's tips in sessions parted by more than ``gap_minutes`` without a tip.

    Every batch emits all sessions (complete mode), so those still open are reported too, and a
    late tip joins or links the sessions around it.
    """
    found = windows.sessions(
        _field_stream(spark, tables, "user_id"), "timestamp", "user_id", gap_minutes
    )
    folder = folder or job_folder(spark, "tip_user_sessions")
    run = sinks.run_collecting_batches(found, folder, "complete")
    return sinks.latest_snapshot(spark, run.output).select(
        "user_id",
        F.col("first_time").alias("first_tip"),
        F.col("last_time").alias("last_tip"),
        F.col("count").alias("tips"),
    )


def trending_businesses(
    spark: SparkSession, tables: str, k: int = 10, folder: str | None = None
) -> DataFrame:
    """The ``k`` businesses with the most tips on each UTC day, ties by business id.

    The stream keeps a count per day and business and emits the changed ones; the ranking reads the
    last count of each. Late tips count for their own day.
    """
    counts = (
        _field_stream(spark, tables, "business_id")
        .groupBy(utc_date("timestamp").alias("day"), "business_id")
        .agg(F.count(F.lit(1)).alias("tips"))
    )
    folder = folder or job_folder(spark, "tip_trending")
    run = sinks.run_collecting_batches(counts, folder, "update")
    latest = sinks.last_emitted(spark, run.output, ["day", "business_id"])
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("tips"), "business_id"))
    ranked = latest.withColumn("rank", place).filter(F.col("rank") <= k)
    return ranked.select("day", "rank", "business_id", "tips")


# -------------------------------------------------------------------------- stream dedup


def _user_stream(spark, tables, delay):
    """User and receive time of each record, copies removed under a ``delay`` watermark."""
    raw = stream_archive(spark, tables, TOPIC_TABLE).withWatermark("timestamp", delay)
    unique = unique_stream_records(raw)
    return parse_tips(unique, ["partition", "offset", "timestamp"]).select(
        "user_id", "timestamp", "partition", "offset"
    )


def dedup_user_time(
    spark: SparkSession, tables: str, delay: str = "1 day", folder: str | None = None
) -> DataFrame:
    """One record per user and receive time; state kept for ``delay``."""
    unique = dedup.dedup_key_time(_user_stream(spark, tables, delay), ["user_id"], "timestamp")
    run = sinks.run_to_parquet(unique, folder or job_folder(spark, "tip_dedup_user_time"))
    return spark.read.parquet(run.output).select("user_id", "timestamp", "partition", "offset")


def _dedup_windows(spark, tables, name, duration, delay, slide=None, folder=None):
    users = _user_stream(spark, tables, delay)
    unique = dedup.dedup_per_window(users, ["user_id"], "timestamp", duration, slide=slide)
    run = sinks.run_to_parquet(unique, folder or job_folder(spark, name))
    return spark.read.parquet(run.output).select(
        "user_id", "window_start", "window_end", "partition", "offset"
    )


def dedup_tumbling(
    spark: SparkSession, tables: str, delay: str = "1 minute", folder: str | None = None
) -> DataFrame:
    """One record per user per 2-minute window; window state evicted behind the watermark."""
    return _dedup_windows(
        spark, tables, "tip_dedup_tumbling", "2 minutes", delay, folder=folder
    )


def dedup_sliding(
    spark: SparkSession, tables: str, delay: str = "2 minutes", folder: str | None = None
) -> DataFrame:
    """One record per user per sliding 1-minute window; a record may survive in both."""
    return _dedup_windows(
        spark, tables, "tip_dedup_sliding", "1 minute", delay, "30 seconds", folder
    )


# ------------------------------------------------------------------- parsing and sinks


def parse_records(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The topic read as a stream into typed tip columns plus partition and offset."""
    parsed = parse_tips(record_stream(spark, tables))
    run = sinks.run_to_parquet(parsed, folder or job_folder(spark, "tip_parse_records"))
    return spark.read.parquet(run.output).select("partition", "offset", *TIP_FIELDS)


def parse_to_sink(
    stream: DataFrame, folder: str, max_records_per_file: int | None = None
) -> sinks.StreamRun:
    """Stream parsed tips (without ``business_id``) into an append-only Parquet folder with a
    checkpoint; rerunning with the same ``folder`` resumes after the last committed batch."""
    parsed = parse_tips(stream).select(*SINK_COLUMNS)
    return sinks.run_to_parquet(parsed, folder, max_records_per_file=max_records_per_file)


def restartable_parse(spark: SparkSession, archive: str, folder: str) -> sinks.StreamRun:
    """Parse every record of an archive folder into ``folder/output``, resuming from the
    checkpoint in ``folder`` if an earlier run left one: records committed before are not read
    again, and files added since are."""
    stream = unique_stream_offsets(stream_archive_folder(spark, archive))
    return sinks.run_to_parquet(parse_tips(stream), folder)


def delivery_batches(spark: SparkSession, archive: str, folder: str, limit: int = 5) -> DataFrame:
    """Replay an archived topic at most ``limit`` records per micro-batch and record which batch
    delivered each record: ``partition, offset, batch_id``.

    Each batch overwrites its own folder, so a replayed batch keeps its id and adds nothing. A
    call with the same ``folder`` goes on after the last finished batch.
    """

    def tag(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.select("partition", "offset"), f"{folder}/output", batch_id)

    stream = stream_throttled(spark, archive, limit)
    query = sinks.foreach_batch_sink(stream, tag, f"{folder}/checkpoint", trigger=None)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    delivered = spark.read.schema("partition int, offset long, batch_id long").parquet(f"{folder}/output")
    return delivered.select("partition", "offset", "batch_id")


def throttled(spark: SparkSession, tables: str, limit: int = 5, folder: str | None = None) -> DataFrame:
    """The topic from its first offsets, at most ``limit`` records per micro-batch, each with its batch."""
    folder = folder or job_folder(spark, "tip_throttled")
    return delivery_batches(spark, table_path(tables, TOPIC_TABLE), folder, limit)


def parquet_stream_sink(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The parsed tips as an append-only Parquet folder, read back through its commit log."""
    folder = folder or job_folder(spark, "tip_parquet_sink")
    run = parse_to_sink(record_stream(spark, tables), folder)
    return spark.read.parquet(run.output)


def archive_daily(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Archive the topic stream as Parquet in daily folders of receive date (``day``)."""
    stream = with_receive_day(record_stream(spark, tables))
    folder = folder or job_folder(spark, "tip_archive")
    run = sinks.run_to_parquet(stream, folder, partition_by=["day"])
    schema = T.StructType([*schemas.LOG_RECORD.fields, T.StructField("day", T.StringType())])
    archive = spark.read.schema(schema).parquet(run.output)
    return archive.select("partition", "offset", "key", "value", "timestamp", "day")


def stream_from_offset(
    spark: SparkSession, tables: str, start: int | dict[int, int] = 10, folder: str | None = None
) -> DataFrame:
    """Stream the topic from an inclusive start offset in each partition. The offset filter
    comes before copies are removed, so skipped records never reach the dedup state."""
    raw = stream_archive(spark, tables, TOPIC_TABLE)
    stream = unique_stream_offsets(logs.from_offsets(raw, start))
    run = sinks.run_to_parquet(decoded(stream), folder or job_folder(spark, "tip_from_offset"))
    return spark.read.parquet(run.output)


def stream_latest(
    spark: SparkSession,
    tables: str,
    started: datetime = datetime(2024, 3, 8, tzinfo=UTC),
    folder: str | None = None,
) -> DataFrame:
    """Stream only records after each partition's position when the job started at ``started``.

    The start positions are fixed once, like a consumer's ``latest`` offsets: one small row per
    log partition, turned into a literal per-partition offset map.
    """
    positions = logs.positions_at(read_archive(spark, tables, TOPIC_TABLE), started)
    start = {row["partition"]: row["start_offset"] for row in positions.collect()}
    raw = stream_archive(spark, tables, TOPIC_TABLE)
    stream = unique_stream_offsets(logs.from_offsets(raw, start))
    run = sinks.run_to_parquet(decoded(stream), folder or job_folder(spark, "tip_latest"))
    return spark.read.parquet(run.output)


# ------------------------------------------------------------- live table and SQL on it


def live_tips(spark: SparkSession, tables: str, name: str = "tips_live") -> sinks.StreamRun:
    """Stream parsed tips into a Parquet sink and name it ``name`` for SQL."""
    run = parse_to_sink(record_stream(spark, tables), job_folder(spark, name))
    register_live_table(spark, name, run.output)
    return run


def distinct_compliments(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct compliment counts in the live table of parsed tips, by SQL."""
    live_tips(spark, tables, "tips_live_table")
    return spark.sql("SELECT DISTINCT compliment_count FROM tips_live_table")


def single_compliment_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of parsed tips with exactly one compliment, from the live table."""
    live_tips(spark, tables, "tips_live_ones")
    return spark.table("tips_live_ones").filter("compliment_count = 1").agg(
        F.count(F.lit(1)).alias("n")
    )


# ------------------------------------------------------------------ reports over tips


def age_report(
    spark: SparkSession, tables: str, as_of: date = date(2024, 3, 15)
) -> DataFrame:
    """Each tip's age in days and calendar years as of ``as_of``."""
    tips = parsed_tips(spark, tables, fields=["user_id", "text", "date"])
    aged = transforms.age_report(tips, as_of)
    return aged.select("partition", "offset", "user_id", "text", "date", "diff_days", "diff_years")


def quarantine_run(
    spark: SparkSession,
    tables: str,
    max_files_per_trigger: int | None = None,
    folder: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Validate the topic stream: returns ``(valid parsed tips, rejected records)``.

    Each micro-batch writes its rejected records, with the first reason, to a quarantine
    folder, and its valid records, parsed, to the output folder; a replayed batch replaces
    both. The batch is persisted for its two writes, so ``max_files_per_trigger`` bounds the
    first batch of a large backlog.
    """
    folder = folder or job_folder(spark, "tip_quarantine")

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = check_tip_records(batch).persist()
        try:
            bad = checked.filter(F.col("reason").isNotNull()).select(
                "partition", "offset", F.col("value").cast("string").alias("value"), "reason"
            )
            sinks.write_batch(bad, f"{folder}/quarantine", batch_id)
            good = parse_tips(checked.filter(F.col("reason").isNull()))
            sinks.write_batch(good, f"{folder}/valid", batch_id)
        finally:
            checked.unpersist()

    stream = record_stream(spark, tables, max_files_per_trigger)
    await_end(sinks.foreach_batch_sink(stream, route, f"{folder}/checkpoint"))
    valid = spark.read.parquet(f"{folder}/valid").drop("batch_id")
    rejected = spark.read.parquet(f"{folder}/quarantine").drop("batch_id")
    return valid, rejected


def quarantine(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Records that cannot be used, with the first reason they fail."""
    return quarantine_run(spark, tables, folder=folder)[1]


def valid_records(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Records that pass validation, parsed: the output that continues downstream."""
    return quarantine_run(spark, tables, folder=folder)[0].select("partition", "offset", *TIP_FIELDS)


def scored_tips(stream: DataFrame) -> DataFrame:
    return transforms.with_score(parse_tips(stream))


def score_bands(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """A repeatable 0-100 score and its band; each micro-batch is split into the three bands."""
    folder = folder or job_folder(spark, "tip_score_bands")
    columns = ["partition", "offset", "user_id", "text", "compliment_count", "score"]

    def split(batch: DataFrame, batch_id: int) -> None:
        banded = transforms.score_bands(batch.select(*columns))
        banded.write.mode("overwrite").partitionBy("score_category").parquet(
            f"{folder}/bands/batch_id={batch_id}"
        )

    stream = scored_tips(record_stream(spark, tables))
    await_end(sinks.foreach_batch_sink(stream, split, f"{folder}/checkpoint"))
    banded = transforms.score_bands(stream.select(*columns)).schema  # an empty topic leaves no files
    return spark.read.schema(banded).parquet(f"{folder}/bands").select(*columns, "score_category")


def recency_routing(
    spark: SparkSession,
    tables: str,
    as_of: date | None = date(2024, 3, 15),
    recent_days: int = 2000,
    max_files_per_trigger: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Route each micro-batch of scored tips to a recent or an old dataset and report both
    counts; a replayed batch replaces its own output. Ages are counted to ``as_of``, or with
    ``None`` to the UTC date on which the batch runs."""
    folder = folder or job_folder(spark, "tip_recency")
    columns = ["partition", "offset", "text", "score", "date", "recency"]

    def route(batch: DataFrame, batch_id: int) -> None:
        day = as_of or datetime.now(UTC).date()
        routed = transforms.recency(batch, day, recent_days).select(*columns)
        target = f"{folder}/tips/batch_id={batch_id}"
        labelled = routed.filter(F.col("recency").isNotNull())
        labelled.write.mode("overwrite").partitionBy("recency").parquet(target)
        written = spark.read.schema(routed.schema).parquet(target)
        counts = written.agg(
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.count_if(F.col("recency") == "recent").alias("recent"),
            F.count_if(F.col("recency") == "old").alias("old"),
        )
        counts.write.mode("overwrite").parquet(f"{folder}/counts/batch={batch_id}")

    stream = scored_tips(record_stream(spark, tables, max_files_per_trigger))
    await_end(sinks.foreach_batch_sink(stream, route, f"{folder}/checkpoint"))
    schema = stream.withColumn("recency", F.lit("")).select(*columns).schema
    return spark.read.schema(schema).parquet(f"{folder}/tips").select(*columns)


# ------------------------------------------------------------------- outgoing messages


def _outgoing(spark, tables, name, render, folder=None) -> DataFrame:
    tips = scored_tips(record_stream(spark, tables)).withColumnRenamed("score", "random_number")
    fields = ["user_id", "text", "date", "compliment_count", "offset", "random_number"]
    messages = tips.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        null_key().alias("key"),
        render(*fields).alias("value"),
    )
    run = sinks.run_to_parquet(messages, folder or job_folder(spark, name))
    return spark.read.parquet(run.output)


def json_encode(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """One outgoing JSON message per tip, null key; written to the outgoing-topic stand-in."""
    return _outgoing(spark, tables, "tip_json_out", json_value, folder)


def struct_text_encode(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """One outgoing message per tip whose value is the row as bracketed text, null key."""
    return _outgoing(spark, tables, "tip_text_out", struct_text_value, folder)


# ------------------------------------------------------------------- batch Parquet writes


def write_modes(spark: SparkSession, tables: str) -> DataFrame:
    """Write the parsed tips twice under each save mode and read each folder back.

    ``append`` keeps both copies, ``overwrite`` the last, and ``error`` refuses the second
    write and leaves the folder as the first write made it. So that folder, written first, is
    where the other writes take the tips from: the topic is parsed and freed of copies once.
    """
    folder = job_folder(spark, "tip_write_modes")
    tips = parsed_tips(spark, tables)
    results = []
    for mode in ("error", "append", "overwrite"):
        path = f"{folder}/{mode}"
        tips.write.mode(mode).parquet(path)
        if mode == "error":
            tips = spark.read.schema(tips.schema).parquet(path)
        try:
            tips.write.mode(mode).parquet(path)
        except AnalysisException:
            if mode != "error":
                raise
        results.append(spark.read.parquet(path).withColumn("mode", F.lit(mode)))
    out = results[0]
    for other in results[1:]:
        out = out.unionByName(other)
    return out.select("partition", "offset", *TIP_FIELDS, "mode")


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    target_file_bytes: int = 128 << 20,
    view: str | None = None,
) -> DataFrame:
    """Compact the committed files of a Parquet sink folder into ``target``.

    Reading the folder honours its commit log, so only committed files count. The output has at
    most ceil(input bytes / ``target_file_bytes``) files; the input is left intact, and the row
    count of the new folder is checked against the input before readers switch: the ``view``
    name, if given, is pointed at the compacted folder only after the check passes. Small files
    take longer to open than to read, so all cores read them, however few files come out.
    """
    rows = spark.read.parquet(source)
    file = F.col("_metadata")
    per_file = rows.groupBy(file["file_path"]).agg(
        F.first(file["file_size"]).alias("bytes"), F.count(F.lit(1)).alias("rows")
    )
    total, expected = per_file.agg(F.sum("bytes"), F.coalesce(F.sum("rows"), F.lit(0))).first()
    files = max(1, -(-(total or 0) // target_file_bytes))
    rows.repartition(files).write.mode("error").parquet(target)
    compacted = spark.read.parquet(target)
    written = compacted.count()
    if expected != written:
        raise RuntimeError(f"compaction of {source} wrote {written} rows, expected {expected}")
    if view:
        register_live_table(spark, view, target)
    return compacted


# ------------------------------------------------------------------ running stream jobs


def live_growth(
    spark: SparkSession,
    tables: str,
    poll_seconds: float = 0.5,
    trigger_seconds: float = 0.2,
    batches: int = 5,
) -> DataFrame:
    """Watch a named live table grow while its stream runs, then stay fixed after it stops.

    The topic is first archived in daily folders; that archive is then streamed into a live
    table in about ``batches`` micro-batches (a file limit per trigger), and the table's row
    count is read by SQL between micro-batches. Returns the samples: ``sample``, ``phase``
    (``running`` or ``stopped``), ``rows``.
    """
    folder = job_folder(spark, "tip_live_growth")
    archive = f"{folder}/archive"
    with_receive_day(records(spark, tables)).write.partitionBy("day").parquet(archive)
    files = len(spark.read.parquet(archive).inputFiles())
    per_trigger = max(1, -(-files // batches))
    stream = unique_stream_offsets(stream_archive_folder(spark, archive, per_trigger))
    live = parse_tips(stream).select(*SINK_COLUMNS)
    sink = f"{folder}/live"
    query = sinks.parquet_sink(live, sink, f"{folder}/checkpoint", trigger=trigger_seconds)
    samples = []

    def sample(phase: str) -> None:
        try:
            rows = spark.sql(f"SELECT count(*) FROM parquet.`{sink}`").first()[0]
        except AnalysisException:
            rows = 0
        samples.append((len(samples), phase, rows))

    while query.isActive:
        sample("running")
        status = query.status
        drained = not status["isDataAvailable"] and not status["isTriggerActive"]
        if query.lastProgress is not None and drained:
            break
        query.awaitTermination(poll_seconds)
    query.stop()
    await_end(query)
    sample("stopped")
    sample("stopped")
    return spark.createDataFrame(samples, "sample int, phase string, rows long")


def run_control(spark: SparkSession, tables: str, poll_seconds: float = 1.0) -> DataFrame:
    """Run stream jobs the ways a job runner does and report their progress.

    One query parses the topic with an ``available_now`` trigger and is awaited in slices
    (:func:`streaming.runner.wait_loop`); a second counts records per window under a
    processing-time trigger until :func:`streaming.runner.stop_all` stops every active query.
    Returns one row per progress report: query, batch id, input rows, state rows, and whether
    the query was still active when last seen.
    """
    folder = job_folder(spark, "tip_run_control")
    parse = sinks.parquet_sink(
        parse_tips(record_stream(spark, tables)),
        f"{folder}/parsed",
        f"{folder}/parsed_checkpoint",
        query_name="parse_tips",
    )
    counts = _count_stream(spark, tables, "2 minutes", watermark="1 minute")
    count_query = (
        counts.writeStream.outputMode("update")
        .format("noop")
        .queryName("count_windows")
        .option("checkpointLocation", f"{folder}/count_checkpoint")
        .trigger(processingTime="1 second")
        .start()
    )
    wait_loop(parse, poll_seconds)
    count_query.processAllAvailable()
    stop_all(spark)
    rows = []
    for query in (parse, count_query):
        for report in query.recentProgress:
            state = sum(op.get("numRowsTotal", 0) for op in report.get("stateOperators", []))
            rows.append(
                (query.name, report["batchId"], report["numInputRows"], state, query.isActive)
            )
    return spark.createDataFrame(
        rows, "query string, batch_id long, input_rows long, state_rows long, active boolean"
    )
