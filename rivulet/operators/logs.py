"""Operators over message-log records: offset ranges, start positions, retention, lateness
and previews. Offsets follow the source options: a start offset is inclusive and an end
offset exclusive, per partition."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.functions.dates import utc_date


def _per_partition(offsets: int | Mapping[int, int]) -> tuple[Column, int, int]:
    """An expression giving each row's partition its offset bound, plus the smallest and
    largest bounds (plain literals that Parquet can use to skip row groups)."""
    if isinstance(offsets, int):
        return F.lit(offsets).cast("long"), offsets, offsets
    if not offsets:  # a topic without records has no partitions: no row meets a null bound
        return F.lit(None).cast("long"), 0, 0
    pairs = []
    for partition, bound in sorted(offsets.items()):
        pairs += [F.lit(int(partition)), F.lit(int(bound)).cast("long")]
    return F.element_at(F.create_map(*pairs), F.col("partition")), min(offsets.values()), max(
        offsets.values()
    )


def before_offsets(records: DataFrame, end: int | Mapping[int, int]) -> DataFrame:
    """Records with ``offset < end`` of their partition; a partition absent from a mapping is
    not read."""
    bound, _, highest = _per_partition(end)
    return records.filter((F.col("offset") < highest) & (F.col("offset") < bound))


def from_offsets(records: DataFrame, start: int | Mapping[int, int], default: int = 0) -> DataFrame:
    """Records with ``offset >= start`` of their partition; unlisted partitions use
    ``default``."""
    bound, lowest, _ = _per_partition(start)
    lowest = min(lowest, default)
    return records.filter(
        (F.col("offset") >= lowest) & (F.col("offset") >= F.coalesce(bound, F.lit(default)))
    )


def positions_at(records: DataFrame, moment: datetime) -> DataFrame:
    """Per partition, the lowest offset stamped ``moment`` or later: where a reader that joined at
    ``moment`` would start. A partition without such a record is all backlog, and its position is
    its end. One row per log partition, so the result is as small as the partition count."""
    since = F.when(F.col("timestamp") >= F.lit(moment), F.col("offset"))
    return records.groupBy("partition").agg(
        F.coalesce(F.min(since), F.max("offset") + 1).alias("start_offset")
    )


def retained(records: DataFrame, as_of: datetime, retention_ms: int) -> DataFrame:
    """Records a topic with this retention would still hold at ``as_of``; ``-1`` keeps all.

    The cutoff is a timestamp literal, so the Parquet scan skips row groups older than it.
    """
    if retention_ms == -1:
        return records
    cutoff = as_of - timedelta(milliseconds=retention_ms)
    return records.filter(F.col("timestamp") >= F.lit(cutoff))


def _with_progress(records: DataFrame, block_size: int) -> DataFrame:
    """Add ``ahead``: the greatest timestamp of the lower offsets of the record's partition.

    A running maximum over a whole log partition would put that partition in one task, so the
    offsets are cut into blocks of ``block_size``: the maximum of every earlier block comes from
    a small per-block table, and only one block at a time is ordered within a task.
    """
    rows = records.withColumn("_block", F.floor(F.col("offset") / block_size))
    blocks = rows.groupBy("partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier_blocks = Window.partitionBy("partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        "partition", "_block", F.max("_block_max").over(earlier_blocks).alias("_before_block")
    )
    earlier_rows = Window.partitionBy("partition", "_block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = rows.withColumn("_in_block", F.max("timestamp").over(earlier_rows))
    joined = ranked.join(blocks, on=["partition", "_block"], how="left")
    return joined.withColumn("ahead", F.greatest("_in_block", "_before_block")).drop(
        "_block", "_in_block", "_before_block"
    )


def late_records(records: DataFrame, delay_us: int, block_size: int = 1 << 16) -> DataFrame:
    """Records stamped earlier than the greatest timestamp of the lower offsets of their
    partition by more than ``delay_us``; ``behind_us`` is by how much."""
    rows = _with_progress(records.select("partition", "offset", "timestamp"), block_size)
    behind = F.unix_micros("ahead") - F.unix_micros("timestamp")
    return rows.withColumn("behind_us", behind).filter(F.col("behind_us") > delay_us).drop("ahead")


def with_arrival_day(
    records: DataFrame, earlier: DataFrame | None = None, block_size: int = 1 << 16
) -> DataFrame:
    """Add ``arrival_day``: the UTC date that the record's partition had reached with it. A record
    stamped late arrives on the day of the records before it.

    If the lower offsets came in before, ``earlier`` has the greatest timestamp among them
    (``newest``) for each ``partition``."""
    rows = _with_progress(records, block_size).withColumn("_earlier", F.lit(None).cast("timestamp"))
    if earlier is not None:
        known = earlier.select("partition", F.col("newest").alias("_earlier"))
        rows = rows.drop("_earlier").join(known, "partition", "left")
    reached = F.greatest("timestamp", "ahead", "_earlier")
    return rows.withColumn("arrival_day", utc_date(reached)).drop("ahead", "_earlier")


def first_records(records: DataFrame, n: int) -> DataFrame:
    """The ``n`` records with the smallest ``(partition, offset)``, each once.

    The last of them is found from the keys alone: Spark takes the top keys per task and merges
    them. Only then are whole records read, with that key as a filter on the scan. An archive may
    hold copies of a record; if copies crowd the top keys the search widens.
    """
    order = [F.col("partition"), F.col("offset")]
    want = n
    while True:
        top = records.select(*order).orderBy(*order).limit(want)
        keys = F.sort_array(F.collect_set(F.struct(*order)))
        rows, found = top.agg(F.count(F.lit(1)), keys).first()
        if len(found) >= n or rows < want:
            break
        want += n - len(found)
    if not found:
        return records.limit(0)
    partition, offset = found[-1]
    wanted = (order[0] < partition) | ((order[0] == partition) & (order[1] <= offset))
    return records.filter(wanted).dropDuplicates(["partition", "offset"]).orderBy(*order)
