"""Records that arrive after their window has closed are kept aside, all others counted."""

from __future__ import annotations

from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.operators.logs import with_arrival_day
from rivulet.plans import tips

# Made-up records: offset and receive time, in the order in which they arrive.
FIRST = [(0, "2024-03-01 10:00:00"), (1, "2024-03-01 09:00:00"), (2, "2024-03-01 10:09:30")]
SECOND = [(3, "2024-03-01 10:05:59"), (4, "2024-03-01 10:08:00"), (5, "2024-03-02 00:00:00"), (2, "2024-03-01 10:09:30")]


def topic(spark, rows):
    frame = spark.createDataFrame(rows, "offset long, time string")
    given = {"offset": F.col("offset"), "timestamp": F.col("time").cast("timestamp"), "topic": F.lit("tips"), "partition": F.lit(0)}
    return frame.select(
        *[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.LOG_RECORD]
    )


def test_late_records_are_dropped_or_counted_never_both(spark, tmp_path):
    archive, folder = str(tmp_path / "archive"), str(tmp_path / "job")
    topic(spark, FIRST).write.mode("append").parquet(archive)
    dropped, _ = tips.count_arrivals(spark, archive, folder)
    assert dropped.count() == 0
    topic(spark, SECOND).write.mode("append").parquet(archive)
    dropped, counts = tips.count_arrivals(spark, archive, folder)
    # the first run ended at 10:09:30, so windows up to 10:08:30 are closed
    assert [(r["offset"], str(r["arrival_day"])) for r in dropped.collect()] == [(3, "2024-03-02")]
    assert {r["window_start"].strftime("%d %H:%M"): r["count"] for r in counts.collect()} == {
        "01 09:00": 1, "01 10:00": 1, "01 10:08": 2, "02 00:00": 1,
    }


def test_arrival_day_never_goes_back(spark):
    rows = [(0, "2024-03-01 10:00:00"), (1, "2024-03-03 10:00:00"), (2, "2024-03-02 10:00:00")]
    found = with_arrival_day(topic(spark, rows), block_size=2).orderBy("offset").collect()
    assert [str(r["arrival_day"]) for r in found] == ["2024-03-01", "2024-03-03", "2024-03-03"]
