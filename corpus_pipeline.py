"""A corpus from raw documents to a training mix: five stages, each applied to what the last kept.

A stage takes a stored table of documents. Missing and repeated ids, null and empty texts and repeated
rows are fine: of rows with equal texts one stays, and an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.decontamination import contaminated
from rivulet.llm.exact_dedup import exact_groups
from rivulet.llm.mixing import mix_sources
from rivulet.llm.quality import fit, score_quality
from rivulet.llm.simhash import near_duplicates
from rivulet.llm.storage import saved
from rivulet.tables import read_table


ROW = "_row"


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with a key for each stored row, which sorts like the document id, null last.

    Ids may be missing or repeated, so stages keep or drop rows by this key. It comes from the row's
    place in its file, so it is the same whenever the table is read.
    """
    doc_id = F.coalesce(F.lpad(F.hex(F.col("doc_id").cast("long")), 16, "0"), F.lit("null"))
    place = F.concat_ws(":", doc_id, F.hex(F.xxhash64("_metadata.file_path")), "_metadata.row_index")
    return docs.select("*", place.alias(ROW))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents (see :func:`_by_row`) except the dropped rows."""
    return docs.join(saved(dropped.select(ROW), "dropped"), ROW, "left_anti").drop(ROW)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    raw = read_table(spark, sf_dir, "documents").select(F.col("doc_id").alias("id"), F.col("text").alias("body"))
    labels = read_table(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    docs = _by_row(docs)
    return _without(docs, score_quality(docs, fit(raw, labels), ROW).filter("score < 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group with equal texts."""
    docs = _by_row(docs)
    return _without(docs, exact_groups(docs, ROW).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group with close fingerprints."""
    docs = _by_row(docs)
    return _without(docs, near_duplicates(docs, ROW).filter(F.col(ROW) != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    docs = _by_row(docs)
    return _without(docs, contaminated(docs, read_table(spark, sf_dir, "benchmark"), ROW).select(ROW).distinct())


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix; ``taken`` says how many words of each to train on."""
    docs = _by_row(docs)
    shares = saved(mix_sources(docs, ROW, place_by=["doc_id", "text"]).filter("taken > 0").select(ROW, "taken"), "mix")
    return docs.join(shares, ROW).drop(ROW)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is saved before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
