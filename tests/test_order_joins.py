"""Joins of the order stream: bucketed catalog tables, and an order that has a third of all rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from rivulet.operators.joins import stream_static_join
from rivulet.plans import orders
from rivulet.sources.catalog import replace_bucketed
from rivulet.tables import read_table, table_path


def test_a_stream_joins_a_bucketed_table_without_shuffling_it(spark, small_tables, tmp_path):
    items = read_table(spark, small_tables, "order_items")
    table = replace_bucketed(items, "test_order_items", "order_id")
    again = replace_bucketed(table.filter("order_item_id = 1"), "test_order_items", "order_id")  # read while it is replaced
    assert again.count() == spark.table("test_order_items").count() == items.filter("order_item_id = 1").count()
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = stream_static_join(read_table(spark, small_tables, "order_feed"), again, "order_id")
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert plan.count("Exchange hashpartitioning") == 1  # of the events
        run = orders.stream_static_join(spark, small_tables, folder=str(tmp_path), items_table="test_order_items")
        assert run.count() == joined.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_left_join_with_a_hot_order_split(spark, small_tables, tmp_path):
    tables = str(tmp_path)
    feed = read_table(spark, small_tables, "order_feed")
    items = read_table(spark, small_tables, "order_item_log")
    # a third of the events get one order id, which is also that of a third of the item records
    hot = F.when(F.pmod(F.xxhash64("order_receive_time"), F.lit(3)) == 0, "hot").otherwise(F.col("order_id"))
    body = F.when(F.col("offset") % 3 == 0, F.lit('{"order_id":"hot","order_item_id":"1"}').cast("binary")).otherwise(F.col("value"))
    feed.withColumn("order_id", hot).write.parquet(table_path(tables, "order_feed"))
    items.withColumn("value", body).write.parquet(table_path(tables, "order_item_log"))
    whole, split = (Counter(map(tuple, orders.stream_left_join(spark, tables, salt_buckets=n).collect())) for n in (1, 4))
    assert whole == split
    assert any(row[0] == "hot" and row[1] is None for row in whole) and any(row[0] == "hot" and row[1] for row in whole)
