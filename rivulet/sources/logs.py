"""Message-log sources.

A live topic is read with Spark's Kafka source when its package is on the classpath. Offline, an
archive of the topic's records (Parquet with the Kafka source's columns) stands in for it: the
same operators run on either, because both give the same columns.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rivulet import schemas
from rivulet.functions.dates import utc_day
from rivulet.functions.records import decode_text
from rivulet.tables import read_table, stream_table


def offsets_option(topic: str, offsets: Mapping[int, int]) -> str:
    """Per-partition offsets as the Kafka source's JSON option value."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}})


def kafka_options(
    servers: str,
    topic: str,
    starting: str | Mapping[int, int] = "earliest",
    ending: str | Mapping[int, int] | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source. Starting offsets are inclusive, ending exclusive."""
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    options["startingOffsets"] = (
        starting if isinstance(starting, str) else offsets_option(topic, starting)
    )
    if ending is not None:
        options["endingOffsets"] = (
            ending if isinstance(ending, str) else offsets_option(topic, ending)
        )
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_topic(spark: SparkSession, **options) -> DataFrame:
    """Bounded read of a live topic (needs the Kafka source package)."""
    return spark.read.format("kafka").options(**kafka_options(**options)).load()


def stream_topic(spark: SparkSession, **options) -> DataFrame:
    """Streaming read of a live topic (needs the Kafka source package)."""
    return spark.readStream.format("kafka").options(**kafka_options(**options)).load()


def read_archive(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Bounded read of an archived topic. May hold copies of a record; see ``unique_records``."""
    return read_table(spark, folder, name)


def stream_archive(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of an archived topic, file by file."""
    return stream_table(spark, folder, name, schemas.LOG_RECORD, max_files_per_trigger)


def stream_archive_folder(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of every Parquet file of an archive folder (subfolders included), as
    files arrive; the files taken are recorded in the query's checkpoint."""
    reader = spark.readStream.schema(schemas.LOG_RECORD).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def decoded(records: DataFrame) -> DataFrame:
    """``partition, offset, timestamp`` with ``key`` and ``value`` as UTF-8 text."""
    return records.select(
        "partition",
        "offset",
        "timestamp",
        decode_text("key").alias("key"),
        decode_text("value").alias("value"),
    )


def with_receive_day(records: DataFrame) -> DataFrame:
    """Add ``day``: the UTC date of the record timestamp as ``yyyyMMdd`` text."""
    return records.withColumn("day", utc_day("timestamp"))
