"""Stream-to-table and stream-to-stream equi-joins.

A stream-stream join matches rows of the same key in the same tumbling window of their own
event times; close times on either side of a window boundary do not match. Both sides carry
a watermark, so Spark evicts join state and can release unmatched outer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.windows import flatten_window, window_of

SALT = "_salt"


def salt_sides(
    spread: DataFrame, replicated: DataFrame, buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Prepare an inner join for a hot key: each row of ``spread`` gets a salt from a hash of
    the whole row, and every row of ``replicated`` is copied once per salt value. Joining on the
    key plus the salt gives each pair exactly once, while the rows of one key are spread over
    ``buckets`` tasks. Only for inner joins: an outer side cannot be split this way."""
    salted = spread.withColumn(SALT, F.pmod(F.xxhash64(*spread.columns), F.lit(buckets)))
    copies = replicated.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted, copies.withColumn(SALT, F.col(SALT).cast("long"))


def stream_static_join(
    stream: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    salt_buckets: int = 1,
) -> DataFrame:
    """Join a stream to a bounded table by column name, so each key column appears once.

    No broadcast hint: the planner broadcasts the table only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides on the key.
    With ``salt_buckets > 1`` (inner joins only) a hot key is spread over that many tasks; the
    table side is copied once per bucket.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if salt_buckets > 1 and how == "inner":
        stream, table = salt_sides(stream, table, salt_buckets)
        return stream.join(table, on=[*keys, SALT], how=how).drop(SALT)
    return stream.join(table, on=keys, how=how)


def windowed_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    duration: str,
    delay: str | None = None,
    how: str = "inner",
    salt_buckets: int = 1,
) -> DataFrame:
    """Join ``left`` to ``right`` on ``key`` and the same ``duration`` window of each side's
    time. With ``delay`` both sides are watermarked here; otherwise each side must already
    carry a watermark on its time. Output: the key, the other columns of both sides except
    their times, then ``window_start, window_end``.

    Join state for one key lives in one state partition. With ``salt_buckets > 1`` the right side is
    spread by a row hash and the left side copied once per bucket, so a hot key's state is split
    over that many partitions. For a left join, the left rows without a match are then found by a
    second join, in which they are spread, with one row for each key and window of the right side.
    """
    if delay:
        left = left.withWatermark(left_time, delay)
        right = right.withWatermark(right_time, delay)
    lw = left.withColumn("window", window_of(left_time, duration)).drop(left_time)
    rw = right.withColumn("window", window_of(right_time, duration)).drop(right_time)
    if salt_buckets > 1 and how in ("inner", "left"):
        pairs, copies = salt_sides(rw, lw, salt_buckets)
        joined = copies.join(pairs, on=[key, "window", SALT], how="inner").drop(SALT)
        if how == "left":
            present = rw.select(key, "window").dropDuplicates([key, "window"]).withColumn("_present", F.lit(True))
            rows, present = salt_sides(lw, present, salt_buckets)
            alone = rows.join(present, on=[key, "window", SALT], how="left").filter("_present is null")
            alone = alone.drop("_present", SALT)
            joined = joined.unionByName(alone, allowMissingColumns=True)
    else:
        joined = lw.join(rw, on=[key, "window"], how=how)
    return flatten_window(joined)
