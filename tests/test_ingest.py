"""Daily ingestion: whole batches or nothing, each record once, finished days compacted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.plans import tip_ingest
from rivulet.streaming.runner import StreamFailed
from tests.test_arrivals import topic

# Made-up tips: offset, receive time and tip date; the last of the first day is late.
FIRST = [(0, "2024-03-01 10:00:00", "2024-02-01"), (1, "2024-03-01 11:00:00", "2001-01-01"), (2, "2024-02-28 11:00:00", "2018-09-08")]
SECOND = [(3, "2024-03-02 10:00:00", "soon"), (4, "2024-03-01 12:00:00", "2018-09-10"), (1, "2024-03-01 11:00:00", "2001-01-01")]
THIRD = [(5, "2024-03-03 10:00:00", None), (6, "2024-03-03 10:00:01", "2030-01-01")]


def arrive(spark, rows, archive):
    dates = {offset: day for offset, _, day in rows}
    body = F.element_at(F.create_map(*[F.lit(part) for o, d in dates.items() for part in (o, f'{{"user_id":"u","date":"{d}"}}')]), F.col("offset").cast("int"))
    records = topic(spark, [row[:2] for row in rows]).withColumn("value", F.when(F.col("offset") != 5, body).cast("binary"))
    records.write.mode("append").parquet(archive)


def datasets(spark, folder):
    return {r["offset"]: (str(r["arrival_day"]), r["dataset"]) for r in tip_ingest.read_tips(spark, folder).collect()}


def test_a_stop_between_two_writes_changes_nothing(spark, tmp_path, monkeypatch):
    archive, folder = str(tmp_path / "archive"), str(tmp_path / "job")
    arrive(spark, FIRST, archive)
    report = tip_ingest.ingest(spark, archive, folder).collect()
    assert [(r["recent"], r["old"], r["rejected"]) for r in report] == [(1, 2, 0)]
    first = {0: ("2024-03-01", "recent"), 1: ("2024-03-01", "old"), 2: ("2024-03-01", "old")}
    assert datasets(spark, folder) == first

    arrive(spark, SECOND, archive)
    with monkeypatch.context() as stop:
        write = tip_ingest._write

        def written_but_not_named(rows, *rest, **options):
            write(rows, f"{tmp_path}/elsewhere", *rest, **options)
            rows.write.mode("overwrite").partitionBy("arrival_day", "dataset").parquet(f"{folder}/data/run={rest[1]}")
            raise RuntimeError("stopped")

        stop.setattr(tip_ingest, "_write", written_but_not_named)
        with pytest.raises(StreamFailed):
            tip_ingest.ingest(spark, archive, folder)
    assert datasets(spark, folder) == first

    report = tip_ingest.ingest(spark, archive, folder).collect()
    assert [(r["recent"], r["old"], r["rejected"]) for r in report] == [(1, 0, 1)]
    second = first | {3: ("2024-03-02", "rejected"), 4: ("2024-03-02", "recent")}
    assert datasets(spark, folder) == second
    arrive(spark, THIRD, archive)
    tip_ingest.ingest(spark, archive, folder)
    assert datasets(spark, folder) == second | {5: ("2024-03-03", "rejected"), 6: ("2024-03-03", "recent")}
    rows = tip_ingest.read_tips(spark, folder)
    assert rows.count() == 7
    runs = tip_ingest.current_runs(spark, folder).orderBy("arrival_day").collect()
    assert [r["compacted"] for r in runs] == [True, True, False]
    assert rows.filter("dataset = 'rejected' and value is null").count() == 1  # the record that had no value
    assert tip_ingest.ingest(spark, archive, folder).count() == 0
    assert tip_ingest.read_tips(spark, folder).count() == 7


def test_an_empty_archive(spark, tmp_path):
    topic(spark, [(0, "2024-03-01 10:00:00")]).limit(0).write.parquet(str(tmp_path / "archive"))
    assert tip_ingest.ingest(spark, str(tmp_path / "archive"), str(tmp_path / "job")).count() == 0
    assert tip_ingest.read_tips(spark, str(tmp_path / "job")).count() == 0
