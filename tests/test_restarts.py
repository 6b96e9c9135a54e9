"""Stream jobs started again with the same folder go on where they stopped."""

from __future__ import annotations

from collections import Counter

import pytest

from rivulet.plans import orders, tips
from rivulet.tables import read_table, table_path


@pytest.mark.parametrize(
    "job, table",
    [
        (tips.archive_daily, "tip_log"),
        (tips.parquet_stream_sink, "tip_log"),
        (tips.stream_from_offset, "tip_log"),
        (tips.json_encode, "tip_log"),
        (orders.items_parse, "order_item_log"),
    ],
)
def test_restarted_job_reads_only_what_came_since(spark, small_tables, tmp_path, job, table):
    growing, folder = str(tmp_path / "tables"), str(tmp_path / "job")
    whole = read_table(spark, small_tables, table)
    for part in ("offset % 2 = 0", "offset % 2 = 1 or offset < 20"):  # the second repeats some records
        whole.filter(part).write.mode("append").parquet(table_path(growing, table))
        found = job(spark, growing, folder=folder)
    got = Counter(map(str, found.collect()))
    assert got == Counter(map(str, job(spark, small_tables).collect()))
    assert max(got.values()) == 1


def test_refreshed_items_need_no_second_refresh(spark, small_tables, tmp_path):
    tables = str(tmp_path / "tables")
    first = orders.refresh_items(spark, small_tables, str(tmp_path / "first"))
    first.write.parquet(table_path(tables, "order_items"))
    read_table(spark, small_tables, "order_item_log").write.parquet(table_path(tables, "order_item_log"))
    again = orders.refresh_items(spark, tables, str(tmp_path / "second"))
    assert again.count() == spark.read.parquet(table_path(tables, "order_items")).count()
