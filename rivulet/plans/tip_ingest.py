"""Daily ingestion of the tips topic into three datasets: recent tips, old tips and rejected records.

A run takes in what the archive has gained since the last one. Each micro-batch writes its part of all
datasets into a folder of its own, and then one entry in a ledger. Readers see the parts that the
ledger names, so the three datasets of a batch appear together or not at all, and a replayed batch
replaces its own part. Days that are over are compacted, again by writing first and naming later.

Layout under the job's folder: ``data/run=<name>/arrival_day=<day>/dataset=<name>``, ``ledger``,
``progress`` (how far each log partition had come with each batch) and ``checkpoint``.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.functions.dates import calendar_date
from rivulet.functions.records import parse_tips, unique_stream_offsets
from rivulet.operators.logs import with_arrival_day
from rivulet.operators.quality import check_tip_records
from rivulet.sources.logs import stream_archive_folder
from rivulet.streaming import sinks
from rivulet.streaming.runner import await_end

DATASETS = ("recent", "old", "rejected")
LEDGER = "run string, batch_id long, compacted boolean, arrival_day date, recent long, old long, rejected long"
ROWS = (
    "partition int, offset long, timestamp timestamp, user_id string, business_id string, text string, "
    "date string, compliment_count int, reason string, value string, run string, arrival_day date, dataset string"
)


def age_dataset(recent_days: int) -> Column:
    """The dataset of a checked and parsed record, by the tip's age on the day of arrival."""
    age = F.datediff("arrival_day", calendar_date("date"))
    usable = F.col("reason").isNull() & age.isNotNull()
    return F.when(~usable, "rejected").when(age <= recent_days, "recent").otherwise("old")


def ingest(
    spark: SparkSession, archive: str, folder: str, recent_days: int = 2000, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Ingest the records that an archive folder has gained since the last run with this ``folder``.

    Returns this run's row counts: one row per micro-batch and day of arrival. A record arrives on the
    UTC date that its log partition had reached with it, so a late record counts for the day on which
    it came in. A tip is recent if it is at most ``recent_days`` old on that day. Records that can't be
    used, or whose tip has no date, are rejected and keep their ``value``.
    """
    progress, done = f"{folder}/progress", []
    try:
        read_ledger(spark, folder)
    except AnalysisException:  # the first run: readers find empty datasets from now on
        spark.createDataFrame([], ROWS).write.mode("append").partitionBy("run", "arrival_day", "dataset").parquet(f"{folder}/data")
        spark.createDataFrame([], LEDGER).write.mode("overwrite").parquet(f"{folder}/ledger/entry=start")

    def part(batch: DataFrame, batch_id: int) -> None:
        kept = ["partition", "offset", "timestamp", "reason", "value"]
        tips = parse_tips(check_tip_records(batch), kept).persist()  # read for the partitions' progress, then for the rows
        try:
            sinks.write_batch(tips.groupBy("partition").agg(F.max("timestamp").alias("newest")), progress, batch_id)
            earlier = spark.read.schema("partition int, newest timestamp, batch_id long").parquet(progress)
            earlier = earlier.filter(F.col("batch_id") < batch_id).groupBy("partition").agg(F.max("newest").alias("newest"))
            rows = with_arrival_day(tips, earlier).withColumn("dataset", age_dataset(recent_days))
            raw = F.when(F.col("dataset") == "rejected", F.col("value").cast("string"))
            _write(rows.withColumn("value", raw), folder, f"batch-{batch_id}", batch_id, compacted=False)
            done.append(batch_id)
        finally:
            tips.unpersist()

    stream = unique_stream_offsets(stream_archive_folder(spark, archive))
    await_end(sinks.foreach_batch_sink(stream, part, f"{folder}/checkpoint"))
    compact_finished_days(spark, folder, rows_per_file)
    return read_ledger(spark, folder).filter(~F.col("compacted") & F.col("batch_id").isin(done))


def _write(rows: DataFrame, folder: str, run: str, batch_id: int, compacted: bool) -> None:
    """Write the rows of a run, then name it in the ledger with its counts."""
    target = f"{folder}/data/run={run}"
    rows.write.mode("overwrite").partitionBy("arrival_day", "dataset").parquet(target)
    written = rows.sparkSession.read.schema("arrival_day date, dataset string").parquet(target)
    counts = written.groupBy("arrival_day").agg(*[F.count_if(F.col("dataset") == name).alias(name) for name in DATASETS])
    entry = counts.select(
        F.lit(run).alias("run"), F.lit(batch_id).cast("long").alias("batch_id"), F.lit(compacted).alias("compacted"), "arrival_day", *DATASETS
    )
    entry.coalesce(1).write.mode("overwrite").parquet(f"{folder}/ledger/entry={run}")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every finished run with its row counts per day of arrival."""
    return spark.read.schema(LEDGER).parquet(f"{folder}/ledger")


def current_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The runs that hold each day's rows: its last compaction, if any, and the batches after that."""
    through = F.max(F.when(F.col("compacted"), F.col("batch_id"))).over(Window.partitionBy("arrival_day"))
    entries = read_ledger(spark, folder).withColumn("through", F.coalesce(through, F.lit(-1)))
    return entries.filter(F.col("compacted") & (F.col("batch_id") == F.col("through")) | ~F.col("compacted") & (F.col("batch_id") > F.col("through")))


def read_tips(spark: SparkSession, folder: str) -> DataFrame:
    """All datasets together, each record once; ``dataset`` and ``arrival_day`` are folders, so filters
    on them read only those."""
    rows = spark.read.schema(ROWS).parquet(f"{folder}/data")
    return rows.join(current_runs(spark, folder).select("run", "arrival_day"), ["run", "arrival_day"], "left_semi").drop("run")


def compact_finished_days(spark: SparkSession, folder: str, rows_per_file: int) -> None:
    """Rewrite the days before the newest one that have parts of their own batches, as files of about
    ``rows_per_file`` rows. The parts they replace stay where they are; readers no longer see them."""
    parts: dict[date, list[Row]] = {}
    for entry in current_runs(spark, folder).collect():  # a row per day, and per batch of the last days
        parts.setdefault(entry["arrival_day"], []).append(entry)
    finished = {day: runs for day, runs in parts.items() if day < max(parts) and not all(run["compacted"] for run in runs)}
    if not finished:
        return
    last = max(run["batch_id"] for runs in parts.values() for run in runs)
    stored = spark.read.schema(ROWS).parquet(f"{folder}/data")
    held = F.lit(False)
    slices = []
    for day, runs in finished.items():
        held |= (F.col("arrival_day") == F.lit(day)) & F.col("run").isin([run["run"] for run in runs])
        rows = max(sum(run[name] for run in runs) for name in DATASETS)
        slices += [F.lit(day), F.lit(max(1, -(-rows // rows_per_file)))]
    files = F.element_at(F.create_map(*slices), F.col("arrival_day"))
    rows = stored.filter(held).drop("run").withColumn("file", F.pmod(F.xxhash64("partition", "offset"), files))
    _write(rows.repartition("arrival_day", "dataset", "file").drop("file"), folder, f"compacted-{last}", last, compacted=True)
