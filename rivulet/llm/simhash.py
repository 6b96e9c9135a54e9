"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.storage import saved

SHINGLE_SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, repeats included, A-Z in lower case.

    A bit is set if more than half of the shingles' XXH64 hashes have it. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:count].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SHINGLE_SEED) for a, b in spans), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _BLOCK):
        octets = hashes[at : at + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``id`` and ``print`` (the fingerprint as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(
                (fingerprint(text.as_py(), shingle_words) for text in batch.column("body")), np.uint64, len(batch)
            )
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("body"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, print long")


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_distance`` bits.

    Each fingerprint is sent to every value within half the distance of it. Two fingerprints
    are close exactly when they meet at such a value, and all that meet there are close to each
    other, so linking neighbours in sorted order connects them without listing all pairs. At
    most as many fingerprints meet at one value as it has variants (65 for distance 2).
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: fingerprints meet halfway")
    flips = [
        sum(1 << bit for bit in bits) for k in range(max_distance // 2 + 1) for bits in combinations(range(64), k)
    ]
    masks = F.array(*[F.lit(flip - (1 << 64) if flip >> 63 else flip).cast("long") for flip in flips])
    sent = prints.select("print", F.explode(masks).alias("mask")).select(
        "print", F.col("print").bitwiseXOR(F.col("mask")).alias("variant")
    )
    before = F.lag("print").over(Window.partitionBy("variant").orderBy("print"))
    met = sent.select(before.alias("a"), F.col("print").alias("b")).filter("a is not null").distinct()
    return met.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Group documents that a chain of close fingerprints connects.

    Returns one row per document: the id column, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of its group. Texts without words share fingerprint 0
    and link like any other. Null ids are grouped but never name a group unless it has no
    other; rows that repeat an id are kept. Other columns are ignored.
    """
    prints = saved(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("first_id"))
    roots = connected_components(close_fingerprints(distinct.select("print"), max_distance))
    grouped = saved(
        distinct.join(roots, distinct["print"] == roots["node"], "left").select(
            "print", "first_id", F.coalesce("root", "print").alias("root")
        ),
        "fingerprint-groups",
    )
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
