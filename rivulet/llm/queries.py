"""Corpus jobs over a folder of tables: one function ``(spark, tables_folder)`` for each."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (
    credentials,
    decontamination,
    exact_dedup,
    language_model,
    mixing,
    page_text,
    quality,
    resampling,
    simhash,
    toxicity,
    warc,
)
from rivulet.llm.labelled import held_out
from rivulet.tables import read_table

#: What :func:`exact_copies` returns, in DuckDB's SQL.
EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY body ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(body) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents)
WINDOW same AS (PARTITION BY body)
"""


def exact_copies(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    groups = exact_dedup.exact_groups(read_table(spark, tables_folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def close_copies(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word shingles differ in 2 bits or fewer."""
    return simhash.near_duplicates(read_table(spark, tables_folder, "documents"))


def benchmark_leaks(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Benchmark items found in documents, with the passage that holds each."""
    return decontamination.contaminated(
        read_table(spark, tables_folder, "documents"), read_table(spark, tables_folder, "benchmark")
    )


def source_mix(spark: SparkSession, tables_folder: str) -> DataFrame:
    """How many words of each document go into a mix with weighted sources."""
    return mixing.mix_sources(read_table(spark, tables_folder, "documents"))


def secret_spans(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Secrets in documents: counts and places of the known patterns, and all findings."""
    found = credentials.scan_secrets(read_table(spark, tables_folder, "documents"))

    def listed(kinds: tuple[str, ...]) -> Column:
        own = F.filter("findings", lambda span: span["kind"].isin(*kinds))
        return F.array_join(F.transform(own, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        number("assign"),
        number("access"),
        number("hex"),
        F.sha2(listed(credentials.KINDS[:3]), 256).alias("base_sha256"),
        listed(credentials.KINDS).alias("spans"),
    )


def text_probabilities(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Each document's log probability; a seventh of them is kept out of training."""
    unseen = held_out("doc_id", 7, 2)
    scored = language_model.score_texts(read_table(spark, tables_folder, "documents"), ~unseen)
    return scored.withColumn("held_out", unseen)


def _labelled(spark: SparkSession, tables_folder: str, label: str, folds: int, fold: int) -> tuple[DataFrame, DataFrame]:
    docs = read_table(spark, tables_folder, "documents").select(F.col("doc_id").alias("id"), F.col("text").alias("body"))
    labels = read_table(spark, tables_folder, "labels").filter(~held_out("doc_id", folds, fold))
    return docs, labels.select(F.col("doc_id").alias("id"), F.col(label).alias("label"))


def toxicity_scores(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Toxicity of each document; the labels of a quarter of them are not learned from."""
    model = toxicity.fit(*_labelled(spark, tables_folder, "toxic", 4, 2), threshold=0.3)
    scored = toxicity.score_toxicity(read_table(spark, tables_folder, "documents"), model)
    return scored.withColumn("held_out", held_out("doc_id", 4, 2)).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def quality_scores(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Quality of each document; the labels of a third of them are not learned from."""
    model = quality.fit(*_labelled(spark, tables_folder, "quality", 3, 1))
    scored = quality.score_quality(read_table(spark, tables_folder, "documents"), model)
    return scored.withColumn("held_out", held_out("doc_id", 3, 1)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def archived_pages(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Write all pages to WARC archives and list what the archives hold."""
    pages = read_table(spark, tables_folder, "pages")
    captured = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = warc.read_archives(warc.write_archives(pages, warc.archive_folder(pages), captured))
    return records.select(
        F.col("page").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("kind").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def article_texts(spark: SparkSession, tables_folder: str) -> DataFrame:
    """The main text of every web page, and its number of code points."""
    texts = page_text.main_text(read_table(spark, tables_folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_like_sample(spark: SparkSession, tables_folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like those of the benchmark."""
    docs, target = (read_table(spark, tables_folder, name) for name in ("documents", "benchmark"))
    return resampling.importance_sample(docs, target, longest=1)
