"""Message-log records: decoding, JSON parsing and removal of archived copies."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StringType, StructType

from rivulet import schemas

RECORD_KEY = ["topic", "partition", "offset"]


def decode_text(column: str | Column) -> Column:
    """Bytes to UTF-8 text; null stays null and empty stays empty."""
    col = F.col(column) if isinstance(column, str) else column
    return col.cast("string")


def is_json_object(text: Column) -> Column:
    """True if the text is exactly one JSON object; null or false otherwise.

    The JSON reader ignores what follows a value, so the text is read as the only element of a
    list and as the only field of an object: nothing but a single object fits both.
    """
    strict = {"allowSingleQuotes": "false"}
    fields = "map<string,string>"
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{fields}>", strict)
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v {fields}", strict)
    return (F.size(listed) == 1) & listed[0].isNotNull() & held["v"].isNotNull()


def _only_text(text: Column, names: list[str]) -> Column:
    """A JSON object in which the named fields hold text or null: numbers are put in quotes, and
    fields with other values renamed, so that a reader doesn't find them.

    The JSON reader would reformat numbers and turn other values into text. Few records need a
    change, so a cheap search comes first. The replacing patterns step over whole strings and
    start where the last match ended, so text that looks like a field is left alone.
    """
    if not names:
        return text
    field = rf'"(?:{"|".join(re.escape(name) for name in names)})"\s*:\s*'
    number, other = field + "-?[0-9]", field + r"[tf\[{]"

    def up_to(found: str) -> str:
        return rf'\G((?:(?!{found})(?:[^"]|"(?:[^"\\]|\\.)*+"))*+'

    quoted = F.regexp_replace(text, rf"{up_to(number)}{field})(-?[0-9][0-9.eE+-]*)", '$1"$2"')
    text = F.when(text.rlike(number), quoted).otherwise(text)
    renamed = F.regexp_replace(text, rf'{up_to(other)})"({field[1:]})', '$1"-$2')
    return F.when(text.rlike(other), renamed).otherwise(text)


def parse_json(value: str | Column, schema: StructType) -> Column:
    """Parse message bytes as JSON by a declared schema.

    A missing, null or mistyped field is null and the row stays; a value that is not one JSON
    object gives a struct of nulls. A number given for a text field is kept as it was written.
    """
    col = F.col(value) if isinstance(value, str) else value
    text = decode_text(col)
    names = [f.name for f in schema if isinstance(f.dataType, StringType)]
    text = F.when(is_json_object(text), _only_text(text, names))
    return F.from_json(text, schema, {"allowSingleQuotes": "false"})


def with_parsed(records: DataFrame, schema: StructType, prefix: list[str]) -> DataFrame:
    """``prefix`` columns followed by the fields of ``value`` parsed by ``schema``."""
    parsed = records.select(*prefix, parse_json("value", schema).alias("_body"))
    return parsed.select(*prefix, *[F.col(f"_body.{f.name}").alias(f.name) for f in schema])


def parse_tips(records: DataFrame, prefix: list[str] | None = None) -> DataFrame:
    """Tip records to ``partition, offset, user_id, business_id, text, date, compliment_count``."""
    return with_parsed(records, schemas.TIP, prefix or ["partition", "offset"])


def parse_order_items(records: DataFrame) -> DataFrame:
    """Order-item records to their text fields plus ``receive_time``, partition and offset."""
    parsed = with_parsed(
        records.withColumnRenamed("timestamp", "receive_time"),
        schemas.ORDER_ITEM,
        ["partition", "offset", "receive_time"],
    )
    names = [f.name for f in schemas.ORDER_ITEM]
    return parsed.select("partition", "offset", *names, "receive_time")


def unique_records(records: DataFrame) -> DataFrame:
    """One row per record of a batch read of an archived log.

    An archive may hold a record twice, and rows equal in topic, partition and offset are
    copies, identical in every column. Removing exact duplicates of the selected columns
    therefore removes the copies, and Spark does it with a hash aggregate, partially in each
    task before the shuffle. A distinct cannot drop columns after it, so select the columns a
    job needs first, keeping the record key.
    """
    missing = [k for k in RECORD_KEY if k not in records.columns]
    if missing:
        raise ValueError(f"record key columns missing: {missing}")
    return records.distinct()


def unique_stream_records(
    records: DataFrame, time_column: str = "timestamp", watermark: str | None = None
) -> DataFrame:
    """Streaming form of :func:`unique_records` with state bounded by a watermark.

    Copies are identical rows, so the event time is part of the dedup key and Spark evicts a
    key once the watermark passes it. ``watermark`` adds the delay here; leave it ``None`` when
    the caller has already set the stream's watermark.
    """
    if watermark:
        records = records.withWatermark(time_column, watermark)
    keys = [k for k in RECORD_KEY if k in records.columns] + [time_column]
    return records.dropDuplicates(keys)


def _seen_offsets(bits: int):
    """State function for :func:`unique_stream_offsets`: pass each offset of a block once."""
    size = 1 << bits

    def first_sightings(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.exists:
            packed = np.frombuffer(zlib.decompress(state.get[0]), dtype=np.uint8)
            seen = np.unpackbits(packed, count=size).astype(bool)
        else:
            seen = np.zeros(size, dtype=bool)
        for batch in batches:
            slot = batch["offset"].to_numpy() & (size - 1)
            fresh = ~seen[slot] & ~pd.Series(slot).duplicated().to_numpy()
            seen[slot] = True
            if fresh.any():
                yield batch.loc[fresh].drop(columns="_block")
        state.update((zlib.compress(np.packbits(seen).tobytes()),))

    return first_sightings


def unique_stream_offsets(records: DataFrame, block_bits: int = 16) -> DataFrame:
    """Streaming form of :func:`unique_records`: exact, with no watermark and bounded state.

    Records are grouped by topic, partition and a block of ``2**block_bits`` offsets; the state
    of a block is a compressed bitmap of the offsets already passed, so a copy is dropped
    however late it arrives, a late record is never dropped, and the state is a small row per
    block instead of a key per record. A hot log partition spreads over many blocks.
    """
    blocked = records.withColumn("_block", F.shiftright(F.col("offset"), block_bits))
    return blocked.groupBy("topic", "partition", "_block").applyInPandasWithState(
        _seen_offsets(block_bits),
        outputStructType=records.schema,
        stateStructType="seen binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
