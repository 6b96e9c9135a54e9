"""Exact removal of repeated texts through an extendible-hash index kept in shared files.

Every text has a 64-bit key. A directory of key prefixes starts with one bucket and doubles
until no bucket holds more keys than its capacity, so the number of buckets follows the data.
The index has one entry for each distinct text; texts that differ but share a key are chained
in that key's bucket. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import saved


def normalised(text: Column) -> Column:
    """Each run of ASCII white space becomes one space; null becomes an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def grow_directory(keys: DataFrame, capacity: int, bits: int) -> DataFrame:
    """Map each used slot (the first ``bits`` bits of a key) to its bucket.

    A bucket at depth d owns the keys that share d leading bits. It splits while it holds more
    than ``capacity`` keys, down to ``bits``; a bucket that is still too full there only has a
    longer file. The result has at most ``2 ** bits`` rows: slot, depth, bucket. Bucket numbers
    are unique over all depths.
    """
    prefix = F.expr("shiftright(slot, {} - depth)".format(bits))
    slots = keys.select(_slot("key", bits).alias("slot")).groupBy("slot").count()
    levels = slots.select("slot", "count", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    held = F.sum("count").over(Window.partitionBy("depth", prefix))
    splits = levels.select("slot", "depth", (held > capacity).cast("int").alias("overfull"))
    depth = F.least(F.sum("overfull"), F.lit(bits)).cast("int")
    return (
        splits.groupBy("slot")
        .agg(depth.alias("depth"))
        .withColumn("bucket", F.expr(f"shiftleft(1, depth) + shiftright(slot, {bits} - depth)"))
    )


def _slot(key: str, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits).cast("int")


def build_index(
    keyed: DataFrame, texts: DataFrame, directory: DataFrame, directory_bits: int = 12, range_bits: int = 4
) -> DataFrame:
    """Write one entry per distinct text, in a folder for each bucket, and read the index back.

    ``keyed`` has ``id``, ``row``, ``key`` and ``text_sha256`` of each document and ``texts`` has ``key``
    and ``body``. Grouping by key and body compares the texts byte by byte; copies meet inside their
    tasks first, so a text that fills a third of the rows sends one row per task. A task then owns
    some of the ``2 ** range_bits`` key ranges of a bucket, and chains the texts there that share a key.
    """
    order = F.struct(F.col("id").isNull(), F.col("id"), F.col("row"))
    first = keyed.groupBy("key", "text_sha256").agg(F.min_by(F.struct("id", "row"), order).alias("first"))
    entries = (
        texts.groupBy("key", "body")
        .agg(F.count("*").alias("group_size"))
        .select("key", F.sha2("body", 256).alias("text_sha256"), "group_size")
        .join(first, ["key", "text_sha256"])
        .select("key", "text_sha256", "group_size", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"))
    )
    key_range = F.expr(f"shiftrightunsigned(key, {64 - range_bits} - depth) & {(1 << range_bits) - 1}")
    owned = _in_buckets(entries, directory, directory_bits).withColumn("range", key_range)
    chain = F.row_number().over(Window.partitionBy("bucket", "range", "key").orderBy("keep_row"))
    chained = owned.repartition("bucket", "range").withColumn("chain", chain)
    return saved(chained.drop("range", "depth"), "text-index", by=["bucket"])


def _in_buckets(keys: DataFrame, directory: DataFrame, bits: int) -> DataFrame:
    """Look up the bucket of each key. The directory has at most ``2 ** bits`` rows."""
    return keys.withColumn("slot", _slot("key", bits)).join(F.broadcast(directory), "slot").drop("slot")


def exact_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 1 << 15,
    key_bits: int = 64,
    directory_bits: int = 12,
) -> DataFrame:
    """Find documents whose texts are equal after :func:`normalised`.

    Returns one row per document: the id column, ``keep_id`` (the smallest id of its group),
    ``group_size``, ``kept``, ``text_sha256`` and ``chain`` (its text's place among the texts
    that share its key, from 1). Null and empty texts are equal to each other. Null ids come
    last: such a row stays only in a group without any id. Just one row of each group is kept, also
    where several have its smallest id. Other columns of ``docs`` are ignored, whatever their
    names. An empty table gives an empty result. ``key_bits`` shortens the keys, which lengthens
    the chains.
    """
    body = docs.select(F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("body"))
    key = F.shiftrightunsigned(F.xxhash64("body"), 64 - key_bits)
    if key_bits < 64:
        key = F.shiftleft(key, 64 - key_bits)
    texts = body.select("id", key.alias("key"), "body")
    hashed = texts.select("id", "key", F.sha2("body", 256).alias("text_sha256"))
    keyed = saved(hashed.withColumn("row", F.monotonically_increasing_id()), "text-keys")
    directory = saved(grow_directory(keyed.select("key").distinct(), capacity, directory_bits), "directory")
    index = build_index(keyed, texts, directory, directory_bits)
    looked_up = _in_buckets(keyed, directory, directory_bits).join(index, ["bucket", "key", "text_sha256"])
    return looked_up.select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        "text_sha256",
        "chain",
    )
