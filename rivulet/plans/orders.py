"""Jobs over orders: the order status feed (a stream of events), the order-items topic (its
archive, ``order_item_log``) and the static order-items table.

Order time is ``order_receive_time``; item time is the record timestamp (``receive_time``).

Streaming jobs take ``folder``, where they keep checkpoint and output: a job started again with the
same folder goes on where it stopped. Without one, each call starts anew in a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.functions.dates import date_time
from rivulet.functions.records import (
    parse_order_items,
    unique_records,
    unique_stream_offsets,
    unique_stream_records,
    with_parsed,
)
from rivulet.operators import dedup, joins
from rivulet.session import job_folder
from rivulet.sources.catalog import replace_bucketed
from rivulet.sources.logs import stream_archive
from rivulet.streaming import sinks
from rivulet.streaming.runner import await_end
from rivulet.streaming.tables import merge_changes, read_keyed
from rivulet.tables import read_table, stream_table

FEED_TABLE = "order_feed"
ITEM_LOG_TABLE = "order_item_log"
ITEMS_TABLE = "order_items"
PART_KEY = ["order_id", "order_item_id"]
JOIN_COLUMNS = ["order_id", "order_item_id", "product_id", "window_start", "window_end"]


def feed_stream(spark: SparkSession, tables: str) -> DataFrame:
    return stream_table(spark, tables, FEED_TABLE, schemas.ORDER_FEED)


def item_stream(spark: SparkSession, tables: str, watermark: str | None = None) -> DataFrame:
    """Order-item records as a stream, each once, parsed to text fields.

    With ``watermark`` the stream's watermark is set on the receive time before the copies
    are removed, and that watermark is the one later operators use.
    """
    raw = stream_archive(spark, tables, ITEM_LOG_TABLE)
    if watermark:
        unique = unique_stream_records(raw.withWatermark("timestamp", watermark))
    else:
        unique = unique_stream_offsets(raw)
    return parse_order_items(unique)


def items_parse(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Order-item records as text columns plus receive time, partition and offset."""
    folder = folder or job_folder(spark, "order_items_parse")
    run = sinks.run_to_parquet(item_stream(spark, tables), folder)
    return spark.read.parquet(run.output)


def stream_static_join(
    spark: SparkSession,
    tables: str,
    salt_buckets: int = 1,
    folder: str | None = None,
    items_table: str | None = None,
) -> DataFrame:
    """Each order event joined to the rows of the static order-items table with its order id.

    ``items_table`` names a catalog table, such as :func:`refresh_items` keeps; it is bucketed by order id,
    so a micro-batch shuffles its events but not the table. Without a name, the rows of
    ``order_items`` are used as they are. ``salt_buckets`` spreads a hot order id over that many tasks.
    """
    items = spark.table(items_table) if items_table else read_table(spark, tables, ITEMS_TABLE)
    joined = joins.stream_static_join(
        feed_stream(spark, tables),
        items.select("order_id", "order_item_id", "product_id"),
        "order_id",
        salt_buckets=salt_buckets,
    )
    selected = joined.select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "order_receive_time",
        "order_item_id",
        "product_id",
    )
    run = sinks.run_to_parquet(selected, folder or job_folder(spark, "order_static_join"))
    return spark.read.parquet(run.output)


def static_items_join(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Load the order-items table into the catalog, and join the stream of order events to it."""
    name = "order_items_static"
    replace_bucketed(read_table(spark, tables, ITEMS_TABLE), name, "order_id")
    return stream_static_join(spark, tables, folder=folder, items_table=name)


def _windowed(spark, tables, how, duration, delay, salt_buckets=1, folder=None):
    orders = feed_stream(spark, tables).select("order_id", "order_receive_time")
    items = item_stream(spark, tables, watermark=delay).select(
        "order_id", "order_item_id", "product_id", "receive_time"
    )
    joined = joins.windowed_join(
        orders.withWatermark("order_receive_time", delay),
        items,
        key="order_id",
        left_time="order_receive_time",
        right_time="receive_time",
        duration=duration,
        how=how,
        salt_buckets=salt_buckets,
    )
    folder = folder or job_folder(spark, f"order_{how}_join")
    run = sinks.run_to_parquet(joined.select(*JOIN_COLUMNS), folder)
    return spark.read.parquet(run.output)


def stream_inner_join(
    spark: SparkSession,
    tables: str,
    duration: str = "10 minutes",
    delay: str = "10 minutes",
    salt_buckets: int = 1,
    folder: str | None = None,
) -> DataFrame:
    """Order events joined to item records of the same order in the same window.
    ``salt_buckets`` splits a hot order's join state over that many partitions."""
    return _windowed(spark, tables, "inner", duration, delay, salt_buckets, folder)


def stream_left_join(
    spark: SparkSession,
    tables: str,
    duration: str = "10 minutes",
    delay: str = "10 minutes",
    salt_buckets: int = 1,
    folder: str | None = None,
) -> DataFrame:
    """As the inner join, plus each unmatched order event with null item columns, released
    once the watermark passes its window."""
    return _windowed(spark, tables, "left", duration, delay, salt_buckets, folder)


def feed_dedup(
    spark: SparkSession, tables: str, delay: str = "1 hour", folder: str | None = None
) -> DataFrame:
    """The order stream without exact repeats; state kept for ``delay`` of receive time."""
    unique = dedup.drop_exact_repeats(feed_stream(spark, tables), "order_receive_time", delay)
    run = sinks.run_to_parquet(unique, folder or job_folder(spark, "order_feed_dedup"))
    return spark.read.parquet(run.output)


def merge_latest_status(spark: SparkSession, feed: DataFrame, folder: str) -> DataFrame:
    """Keep the keyed table of each order's latest status under ``folder``, merged per
    micro-batch, and return it once the stream has drained.

    A streaming aggregation keeps, per order, the event with the greatest receive time (ties:
    greatest status, null lowest), so a late event with an older time never replaces a newer
    one; in update mode each batch emits the orders it changed, and those rows replace their
    keys in the table.
    """
    table = f"{folder}/table"
    latest = (
        feed.groupBy("order_id")
        .agg(F.max(F.struct("order_receive_time", "order_status")).alias("_last"))
        .select("order_id", "_last.order_status", "_last.order_receive_time")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_changes(batch, table, ["order_id"], batch_id)

    await_end(sinks.foreach_batch_sink(latest, merge, f"{folder}/checkpoint", output_mode="update"))
    return read_keyed(spark, table, ["order_id"])


def latest_status(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """A keyed table of each order's latest status, merged per micro-batch."""
    return merge_latest_status(
        spark, feed_stream(spark, tables), folder or job_folder(spark, "order_status_latest")
    )


def item_orphans(spark: SparkSession, tables: str, duration: str = "1 hour") -> DataFrame:
    """Item records whose order id never appears in the order feed, per window of receive
    time: ``window_start, window_end, orphans``. Records with no order id are not counted.

    The feed's order ids are reduced to distinct keys before the anti-join, so the join
    shuffles one row per order rather than every status event.
    """
    raw = read_table(spark, tables, ITEM_LOG_TABLE).withColumnRenamed("timestamp", "receive_time")
    keyed = ["topic", "partition", "offset", "receive_time"]
    parsed = with_parsed(raw, schemas.ORDER_ITEM, keyed).select(*keyed, "order_id")
    items = unique_records(parsed).filter(F.col("order_id").isNotNull())
    known = read_table(spark, tables, FEED_TABLE).select("order_id").distinct()
    orphans = items.join(known, on="order_id", how="left_anti")
    counted = orphans.groupBy(F.window("receive_time", duration).alias("window")).agg(
        F.count(F.lit(1)).alias("orphans")
    )
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "orphans",
    )


def _amount(text: str) -> Column:
    """Decimal text as a number; null if it is anything but digits with an optional fraction."""
    return F.when(F.col(text).rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col(text).cast("double"))


def merge_summaries(
    spark: SparkSession, feed: DataFrame, items: DataFrame, folder: str
) -> DataFrame:
    """Keep a keyed table of orders under ``folder``: latest status, number of items and their
    total value, merged per micro-batch of both streams; return it once they have drained.

    A streaming aggregation keeps the newest version of each order's status and of each item, so
    neither the order of arrival nor repeated rows matter. Each batch merges the changed ones into
    a table of parts, then sums up the parts of the orders that they belong to. Items may come long
    before or after their order, so nothing expires.
    """
    statuses = feed.select(
        "order_id",
        F.lit(None).cast("string").alias("order_item_id"),
        F.struct(
            F.col("order_receive_time").alias("time"),
            F.lit(0).alias("partition"),
            F.lit(0).cast("long").alias("offset"),
            F.col("order_status").alias("status"),
            F.lit(0.0).alias("value"),
        ).alias("part"),
    )
    price, freight = (F.coalesce(_amount(c), F.lit(0.0)) for c in ("price", "freight_value"))
    values = items.filter("order_id is not null and order_item_id is not null").select(
        "order_id",
        "order_item_id",
        F.struct(
            F.col("receive_time").alias("time"),
            "partition",
            "offset",
            F.lit(None).cast("string").alias("status"),
            (price + freight).alias("value"),
        ).alias("part"),
    )
    newest = statuses.unionByName(values).groupBy(*PART_KEY).agg(F.max("part").alias("part"))
    parts, summaries = f"{folder}/parts", f"{folder}/orders"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_changes(batch, parts, PART_KEY, batch_id)
        changed = spark.read.parquet(f"{parts}/changes-{batch_id}")
        touched = changed.select(F.col("order_id").alias("touched")).distinct()
        current = read_keyed(spark, parts, PART_KEY).join(
            touched, F.col("order_id").eqNullSafe(F.col("touched")), "left_semi"
        )
        status = F.when(F.col("order_item_id").isNull(), F.col("part"))
        rows = current.groupBy("order_id").agg(
            F.max(status).alias("last"),
            F.count("order_item_id").alias("items"),
            F.sum("part.value").alias("total"),
        )
        rows = rows.filter("last is not null").select(
            "order_id",
            F.col("last.status").alias("order_status"),
            F.col("last.time").alias("order_receive_time"),
            "items",
            "total",
        )
        merge_changes(rows, summaries, ["order_id"], batch_id)

    await_end(sinks.foreach_batch_sink(newest, merge, f"{folder}/checkpoint", output_mode="update"))
    return read_keyed(spark, summaries, ["order_id"])


def summaries(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """One row per order of the feed: latest status, number of items and total value."""
    items = parse_order_items(stream_archive(spark, tables, ITEM_LOG_TABLE))
    return merge_summaries(
        spark, feed_stream(spark, tables), items, folder or job_folder(spark, "order_summaries")
    )


def refresh_items(
    spark: SparkSession, tables: str, folder: str | None = None, name: str = "order_items_current"
) -> DataFrame:
    """Add the items that only the item records have to the static order-items table, so that
    joins with it miss none.

    Rows of the table stay as they are, exact repeats once. Of several records of a missing item
    the newest counts. Records without an order id or a whole item number are written to
    ``<folder>/unusable``. The result replaces the catalog table ``name``, which
    :func:`stream_static_join` can join to.
    """
    folder = folder or job_folder(spark, "order_items_refresh")
    known = read_table(spark, tables, ITEMS_TABLE).distinct()
    item = F.col("order_item_id")
    number = F.when(item.rlike(r"^[0-9]+\z"), item.try_cast("int"))
    records = parse_order_items(read_table(spark, tables, ITEM_LOG_TABLE))
    records = records.withColumn("number", number)
    usable = F.col("order_id").isNotNull() & F.col("number").isNotNull()
    unusable = records.filter(~usable).drop("number").distinct()
    unusable.write.mode("overwrite").parquet(f"{folder}/unusable")

    values = F.struct(
        "receive_time",
        "partition",
        "offset",
        "product_id",
        "seller_id",
        date_time("shipping_limit_date").alias("shipping_limit_date"),
        _amount("price").alias("price"),
        _amount("freight_value").alias("freight_value"),
    )
    newest = (
        records.filter(usable)
        .groupBy("order_id", F.col("number").alias("order_item_id"))
        .agg(F.max(values).alias("item"))
    )
    missing = newest.join(known, ["order_id", "order_item_id"], "left_anti").select(
        "order_id", "order_item_id", *[f"item.{c}" for c in known.columns if c not in PART_KEY]
    )
    return replace_bucketed(known.unionByName(missing), name, "order_id")
