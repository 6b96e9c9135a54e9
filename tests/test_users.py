"""Users in sliding windows and open windows, against counting every record in every window."""

from __future__ import annotations
from datetime import timedelta

from rivulet.plans import tips
from rivulet.streaming.state import open_windows


def test_open_and_written_windows_make_up_all_records(spark, small_tables, tmp_path):
    folder = str(tmp_path / "job")
    held = tips.open_window_counts(spark, small_tables, folder=folder)
    written = spark.read.parquet(f"{folder}/output")
    assert held.join(written, "window_start").count() == 0 < written.count()
    taken = tips.records(spark, small_tables, ["timestamp"]).filter("timestamp < timestamp'2024-03-08 00:00:00Z'").count()
    assert held.unionByName(written).agg({"count": "sum"}).first()[0] == taken
    before = sorted(map(tuple, held.collect()))
    tips.open_window_counts(spark, small_tables, folder=folder)  # the stopped count can go on
    assert sorted(map(tuple, open_windows(spark, f"{folder}/checkpoint").collect())) == before
