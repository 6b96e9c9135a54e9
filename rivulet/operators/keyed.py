"""Keyed tables rebuilt from mutation logs, as a store with last-write-wins semantics would.

Every merge is a single ``groupBy(key)`` of declarative aggregates (``max``, ``max_by``), which
Spark evaluates partially in each task before the shuffle. A hot key therefore sends at most one
partial row per task to its reducer, however many writes it receives. Copies of one write
(equal ``seq``) are identical rows and cannot change a maximum, so they need no separate pass.

Log layout: ``seq`` orders writes, ``op`` is ``upsert`` or ``delete``, ``written`` lists the
value columns an upsert sets (omitted is not null: an explicit null clears a cell).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

VALUE_COLUMNS = ("name", "size")


def _upserts(log: DataFrame, key: str) -> DataFrame:
    return log.filter(F.col(key).isNotNull() & (F.col("op") == "upsert"))


def whole_row_upsert(
    log: DataFrame, key: str = "id", values: tuple[str, ...] = VALUE_COLUMNS
) -> DataFrame:
    """Each upsert replaces the whole row; the greatest ``seq`` per key wins, nulls included.
    Deletes and ``written`` are ignored."""
    latest = _upserts(log, key).groupBy(key).agg(
        F.max_by(F.struct(*values), F.col("seq")).alias("_row")
    )
    return latest.select(key, *[F.col(f"_row.{v}").alias(v) for v in values])


def _writes(column: str, condition: Column) -> Column:
    """``seq`` of the rows that set ``column`` under ``condition``, else null."""
    return F.when(condition & F.array_contains(F.col("written"), column), F.col("seq"))


def partial_upsert(
    log: DataFrame, key: str = "id", values: tuple[str, ...] = VALUE_COLUMNS
) -> DataFrame:
    """Each upsert sets only the columns in ``written``; a column nobody wrote is null.
    Deletes are ignored. One row per key with at least one upsert."""
    upserts = _upserts(log, key)
    is_upsert = F.lit(True)
    merged = upserts.groupBy(key).agg(
        *[F.max_by(F.col(v), _writes(v, is_upsert)).alias(v) for v in values]
    )
    return merged


def state_buffer(
    log: DataFrame, key: str = "id", values: tuple[str, ...] = VALUE_COLUMNS
) -> DataFrame:
    """Per key, everything needed to merge later writes: last delete, last upsert, and per value
    column the last value written and its ``seq``.

    Buffers combine associatively (take the value of the greater ``seq``), so a streaming
    aggregation can keep them as state and merge each micro-batch into them.
    """
    rows = log.filter(F.col(key).isNotNull())
    upsert = F.col("op") == "upsert"
    aggregates = [
        F.max(F.when(F.col("op") == "delete", F.col("seq"))).alias("last_delete"),
        F.max(F.when(upsert, F.col("seq"))).alias("last_upsert"),
    ]
    for v in values:
        aggregates.append(F.max_by(F.col(v), _writes(v, upsert)).alias(v))
        aggregates.append(F.max(_writes(v, upsert)).alias(f"{v}_seq"))
    return rows.groupBy(key).agg(*aggregates)


def finish_rows(
    buffer: DataFrame, key: str = "id", values: tuple[str, ...] = VALUE_COLUMNS
) -> DataFrame:
    """Table rows from buffers, keeping ``last_delete`` and ``last_upsert`` so a caller can tell
    live keys (see :func:`is_live`) from deleted ones. A column keeps its value only if it was
    written after the key's last delete."""
    floor = F.coalesce(F.col("last_delete"), F.lit(-1).cast("long"))
    return buffer.select(
        key,
        *[F.when(F.col(f"{v}_seq") > floor, F.col(v)).alias(v) for v in values],
        "last_delete",
        "last_upsert",
    )


def is_live() -> Column:
    """A key lives if an upsert follows its last delete."""
    floor = F.coalesce(F.col("last_delete"), F.lit(-1).cast("long"))
    return F.col("last_upsert").isNotNull() & (F.col("last_upsert") > floor)


def finish_state(
    buffer: DataFrame, key: str = "id", values: tuple[str, ...] = VALUE_COLUMNS
) -> DataFrame:
    """Turn buffers into table rows. A delete removes the row and everything written before
    it: a key lives if an upsert follows its last delete."""
    return finish_rows(buffer, key, values).filter(is_live()).select(key, *values)


def table_state(
    log: DataFrame, key: str = "id", values: tuple[str, ...] = VALUE_COLUMNS
) -> DataFrame:
    """The keyed table after partial upserts, explicit nulls and whole-row deletes."""
    return finish_state(state_buffer(log, key, values), key, values)


def row_history(
    log: DataFrame,
    key: str = "id",
    values: tuple[str, ...] = VALUE_COLUMNS,
    block_bits: int = 16,
) -> DataFrame:
    """Every version of each row: key, ``from_seq``, ``to_seq`` (null while it stands), values.

    A version begins at a write that creates the row or changes a value and ends at the next write
    that changes or deletes the row. A key's writes are handled in blocks of ``2**block_bits``
    sequence numbers, each starting from what the blocks before it left, so a hot key spreads over
    many tasks.
    """
    upsert = F.col("op") == "upsert"
    marks = {
        "_delete": F.when(F.col("op") == "delete", F.col("seq")),
        "_upsert": F.when(upsert, F.col("seq")),
        **{
            f"_{v}": F.when(_writes(v, upsert).isNotNull(), F.struct("seq", F.col(v).alias("value")))
            for v in values
        },
    }
    writes = (
        log.filter(F.col(key).isNotNull())
        .select(key, "seq", F.shiftright("seq", block_bits).alias("_block"), *_named(marks))
        .dropDuplicates([key, "seq"])
    )
    blocks = Window.partitionBy(key).orderBy("_block")
    earlier = blocks.rowsBetween(Window.unboundedPreceding, -1)
    later = blocks.rowsBetween(1, Window.unboundedFollowing)
    left = writes.groupBy(key, "_block").agg(*[F.max(m).alias(m) for m in marks])
    left = left.select(key, "_block", *[F.max(m).over(earlier).alias(f"{m}_left") for m in marks])

    in_block = Window.partitionBy(key, "_block").orderBy("seq")

    def row_after(last: int) -> Column:
        """The row once the writes up to ``last`` places from the current one are applied."""
        seen = in_block.rowsBetween(Window.unboundedPreceding, last)
        top = {m: F.coalesce(F.max(m).over(seen), F.col(f"{m}_left")) for m in marks}
        floor = F.coalesce(top["_delete"], F.lit(-1).cast("long"))
        live = F.coalesce(top["_upsert"] > floor, F.lit(False))
        shown = [F.when(live & (top[f"_{v}"]["seq"] > floor), top[f"_{v}"]["value"]).alias(v) for v in values]
        return F.struct(live.alias("live"), *shown)

    changes = (
        writes.join(left, [key, "_block"])
        .select(key, "_block", "seq", row_after(-1).alias("_before"), row_after(0).alias("_row"))
        .filter(~F.col("_before").eqNullSafe(F.col("_row")))
    )
    following = changes.groupBy(key, "_block").agg(F.min("seq").alias("_first"))
    following = following.select(key, "_block", F.min("_first").over(later).alias("_following"))
    ended = F.coalesce(F.lead("seq").over(in_block), F.col("_following"))
    return (
        changes.join(following, [key, "_block"])
        .withColumn("to_seq", ended)
        .filter("_row.live")
        .select(key, F.col("seq").alias("from_seq"), "to_seq", *[F.col(f"_row.{v}").alias(v) for v in values])
    )


def _named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def cell_pivot(cells: DataFrame, families: tuple[str, ...] = VALUE_COLUMNS) -> DataFrame:
    """Wide rows from cell puts and deletes.

    Writes are ordered by ``(ts_ms, seq)``. A delete with a null family masks every cell of its
    row not newer than itself; with a family, only that cell. A cell shows its newest put unless
    a delete at or after it masks it (then every older put is masked too). One row per
    ``row_key`` with at least one visible value that isn't null; empty text is a value.
    """
    order = F.struct(F.col("ts_ms"), F.col("seq"))
    put = F.col("op") == "put"
    delete = F.col("op") == "delete"
    aggregates = [F.max(F.when(delete & F.col("family").isNull(), order)).alias("_row_delete")]
    for fam in families:
        here = F.col("family") == fam
        aggregates += [
            F.max_by(F.col("value"), F.when(put & here, order)).alias(fam),
            F.max(F.when(put & here, order)).alias(f"_{fam}_put"),
            F.max(F.when(delete & here, order)).alias(f"_{fam}_delete"),
        ]
    merged = cells.groupBy("row_key").agg(*aggregates)

    def unmasked(put_at: Column, mask: Column) -> Column:
        return mask.isNull() | (put_at > mask)

    def visible(fam: str) -> Column:
        put_at = F.col(f"_{fam}_put")
        return (
            put_at.isNotNull()
            & unmasked(put_at, F.col("_row_delete"))
            & unmasked(put_at, F.col(f"_{fam}_delete"))
        )

    shown = merged.select(
        "row_key", *[F.when(visible(fam), F.col(fam)).alias(fam) for fam in families]
    )
    return shown.filter(F.coalesce(*families).isNotNull())


def replace_rows(table: DataFrame, writes: DataFrame, key: str, order: str) -> DataFrame:
    """The table after whole rows are written to it one after the other, by ``order``: each replaces
    the row with its key, or adds one. Writing the same rows again changes nothing."""
    values = [name for name in table.columns if name != key]
    last = writes.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(F.struct(*values), order).alias("_row"))
    last = last.select(key, *[F.col(f"_row.{name}").alias(name) for name in values])
    return table.join(last, key, "left_anti").unionByName(last)
