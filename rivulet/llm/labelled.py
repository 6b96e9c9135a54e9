"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Texts and labels of at most ``limit`` labelled documents, chosen by a hash of the id.

    ``docs`` has ``id`` and ``body``; ``labels`` has ``id`` and ``label`` (0 or 1). Null labels
    and ids are left out; an id that has both labels counts with the higher one. Returns
    ``body`` and ``label``, in a fixed order.
    """
    known = labels.filter("label in (0, 1) and id is not null").groupBy("id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(limit)
    return docs.join(F.broadcast(chosen), "id").select("id", "body", F.col("label").cast("int"))


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """True for the rows whose CRC-32 of the id's text falls in ``fold`` of ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold
