"""Drawing documents that resemble a target: importance weights of hashed n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.storage import saved
from rivulet.llm.words import pieces

#: Everything in lower-case text but a-z, 0-9 and characters beyond ASCII.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _scanner(words: int) -> regex.Pattern:
    """Matches ``words`` words from every word border on, so that scans overlap."""
    return regex.compile(r"(?<![^ ])[^ ]++" + r"(?: [^ ]++)" * (words - 1))


def hashed_ngrams(texts: DataFrame, text_column: str, longest: int, buckets: int, kept: list[Column]) -> DataFrame:
    """The ``kept`` columns of every row, its number of words ``n_words``, and the hash buckets of all
    runs of one to ``longest`` words, as packed 32-bit numbers in ``features``."""
    source = texts.select(*kept, F.col(text_column).alias("body"))
    names = source.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanners = [_scanner(words) for words in range(1, longest + 1)]
        for whole in batches:
            for batch in pieces(whole, "body"):
                lower = pc.ascii_lower(pc.fill_null(batch.column("body"), ""))
                counts, features = [], []
                for text in pc.replace_substring_regex(lower, _SEPARATORS, " ").to_pylist():
                    found = [
                        np.array([crc32(span[0].encode()) % buckets for span in scan.finditer(text, overlapped=True)], np.int32)
                        for scan in scanners
                    ]
                    counts.append(len(found[0]))
                    features.append(np.concatenate(found).tobytes())
                columns = [*(batch.column(name) for name in names), pa.array(counts, pa.int64()), pa.array(features, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [*names, "n_words", "features"])

    schema = ", ".join(f"{name} {source.schema[name].dataType.simpleString()}" for name in names)
    return source.mapInArrow(run, f"{schema + ', ' if schema else ''}n_words long, features binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket; each task counts its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                counts += np.bincount(np.frombuffer(packed.as_buffer(), np.int32), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in hashed.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which a bucket's log probability is higher in the target than in the raw texts."""
    all_raw, all_target = (float(int(counts.sum()) + len(counts)) for counts in (raw, target))
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * all_raw / ((s + 1.0) * all_target))) for s, t in zip(raw.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    longest: int = 2,
    buckets: int = 10_000,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_text_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` per cent of the documents, without replacement, as if from the target texts.

    A document's ``weight`` is the mean gain (:func:`bucket_gains`) of its n-grams, rounded down. Noise
    from a hash of ``seed`` and the id is added for the ``score``; taking the highest scores then
    draws each document with odds in proportion to the exponential of its weight, and repeats exactly.
    Returns every document's id, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1, null if not
    drawn). Ties go to the smaller id.

    Documents with fewer than ``min_words`` words or a null id are not drawn and don't count towards the
    share; null and empty texts have weight 0, and a null id has no score. Repeated rows are drawn one by
    one. With no target text, all gains follow from the raw counts. Other columns are ignored.
    """
    hashed = saved(hashed_ngrams(docs, text_column, longest, buckets, [F.col(id_column).alias("id")]), "ngrams")
    wanted = hashed_ngrams(target, target_text_column, longest, buckets, [])
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(packed.as_buffer(), np.int32) for packed in batch.column("features")]
            weights = [int(gains.value[row].sum()) // len(row) if len(row) else 0 for row in rows]
            columns = [batch.column("id"), batch.column("n_words"), pa.array(map(len, rows), pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    id_type = hashed.schema["id"].dataType.simpleString()
    weighed = hashed.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((chance.cast("double") + 0.5) / F.lit(4294967296.0))))
    scored = saved(weighed.withColumn("score", F.col("weight") + noise), "scores")
    return _ranked(scored, min_words, percent).select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, min_words: int, percent: int) -> DataFrame:
    """Number the highest scores.

    Scores are whole thousandths, so there are some ten thousands of different ones however many
    documents there are, and the noise keeps any one from holding a large share. Documents are
    numbered within their score, after those of all higher scores.
    """
    fit = (F.col("n_words") >= min_words) & F.col("id").isNotNull()
    sizes = scored.filter(fit).groupBy("score").count()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = sizes.select(
        "score",
        F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("above"),
        F.expr(f"({percent} * sum(count) OVER ()) div 100").alias("drawn"),
    )
    above = saved(above.filter("above < drawn"), "drawn-scores")
    marked = scored.join(above, "score", "left")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    drawn = marked.filter(fit & F.col("above").isNotNull()).withColumn("rank", place)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    others = marked.filter(~(fit & F.col("above").isNotNull())).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(others)
