"""Mixing sources to target weights in blocks of equal size, shared out by highest quotients."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import saved
from rivulet.llm.words import WORD_PATTERN


def highest_quotients(weights: list[float], seats: int) -> list[int]:
    """Sainte-Laguë apportionment: each seat goes to the highest weight / (2 * seats held + 1).

    Ties go to the earlier party. Parties without weight get nothing. Rounding at the common
    quota gives nearly all seats at once; the quotients settle the few that remain.
    """
    shares = np.asarray(weights, float)
    if seats <= 0 or not shares.sum() > 0:
        return [0] * len(weights)
    held = np.floor(shares * (seats / shares.sum()) + 0.5).astype(np.int64)
    missing = int(seats - held.sum())
    if missing > 0:
        queue = [(-w / (2 * h + 1), i) for i, (w, h) in enumerate(zip(shares, held, strict=True)) if w > 0]
    else:
        queue = [(w / (2 * h - 1), -i) for i, (w, h) in enumerate(zip(shares, held, strict=True)) if h > 0]
    heapq.heapify(queue)
    for _ in range(abs(missing)):
        i = abs(heapq.heappop(queue)[1])
        held[i] += 1 if missing > 0 else -1
        if missing > 0:
            heapq.heappush(queue, (-shares[i] / (2 * held[i] + 1), i))
        elif held[i] > 0:
            heapq.heappush(queue, (shares[i] / (2 * held[i] - 1), -i))
    return held.tolist()


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null last, weigh
    ``weights`` in turn, and share ``share`` of all words. No target exceeds ``max_repeats``
    times its source; the excess goes to the others by weight. Sources are settled from the
    one that fills up first, which needs one sorted pass over a row per source.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("limit", F.lit(float(max_repeats)) * F.col("source_size"))
    )
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(later))
    open_level = F.max(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    # the first source that does not fill up sets the level; those after it would give lower ones
    return sources.withColumn(
        "target", F.least("limit", F.coalesce(open_level * F.col("weight"), F.col("limit")))
    ).select("source", "source_size", "target")


def _apportioned(parties: DataFrame, group: list[str], weight: str, seats: str, order: str) -> DataFrame:
    """Add ``blocks``: the group's ``seats`` shared out by ``weight``."""

    def share_out(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order)
        return rows.assign(blocks=highest_quotients(rows[weight].tolist(), int(rows[seats].iloc[0])))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parties.schema) + ", blocks long"
    return parties.groupBy(*group).applyInPandas(share_out, schema)


def _bundled(shards: DataFrame) -> DataFrame:
    """Add ``bundle_blocks``: the source's blocks shared out to bundles of its shards.

    A source has as many bundles as a bundle has shards, so no task holds a row for every shard.
    """
    bundles = shards.groupBy("name", "bundle").agg(
        F.sum("shard_size").alias("bundle_size"), F.first("source_blocks").alias("source_blocks")
    )
    bundles = _apportioned(bundles, ["name"], "bundle_size", "source_blocks", "bundle").select(
        F.col("name").alias("bundle_source"), F.col("bundle").alias("bundle_no"), F.col("blocks").alias("bundle_blocks")
    )
    same = F.col("name").eqNullSafe(F.col("bundle_source")) & (F.col("bundle") == F.col("bundle_no"))
    return shards.join(bundles, same).drop("bundle_source", "bundle_no")


def _taken_before(position: Column) -> Column:
    """Words taken of a shard's first ``position`` words.

    Every block is taken ``passes`` times, and ``extra`` of the ``blocks_held`` blocks once more.
    Those are spread evenly from a seeded start; as the documents lie in seeded order, they
    are a random choice, and their number before any block is known without listing them.
    """

    def chosen(blocks: Column) -> Column:
        return F.floor((blocks * F.col("extra") + F.col("start")) / F.col("blocks_held"))

    block = F.floor(position / F.col("block_words"))
    inside = position - block * F.col("block_words")
    return (
        F.col("passes") * position
        + chosen(block) * F.col("block_words")
        + (chosen(block + 1) - chosen(block)) * inside
    )


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 64,
    shard_words: int = 1 << 20,
    seed: int = 7,
    place_by: list[str] | None = None,
) -> DataFrame:
    """Choose how many words of every document go into the mix.

    Blocks of ``block_words`` words are shared out to the sources, then to bundles of each source's
    shards, then to the shards, by :func:`highest_quotients`. A shard lays its documents end to end
    in seeded order and takes its quota of blocks. A source has as many shards as it needs to keep
    each near ``shard_words``, so a large source is spread over many tasks. The order comes from a hash
    of the columns ``place_by`` (default: id and text, so rows without an id are spread too).

    Returns the id column, ``size`` (words), ``source_size``, ``target`` (of the source) and
    ``taken`` (words taken, repeats counted; at most ``max_repeats`` times the size). Null texts
    have no words; null is a source of its own. Equal ids with equal sizes are interchangeable.
    """
    sizes = saved(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).cast("string").alias("source"),
            F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD_PATTERN)).cast("long").alias("size"),
            F.xxhash64(*(place_by or [id_column, text_column]), F.lit(seed)).alias("place"),
        ),
        "document-sizes",
    )
    targets = source_targets(sizes, weights, share, max_repeats)
    all_blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = targets.withColumn("seats", all_blocks).withColumn("everything", F.lit(1))
    sources = _apportioned(sources, ["everything"], "target", "seats", "source")
    sources = saved(
        sources.select(F.col("source").alias("name"), "source_size", "target", F.col("blocks").alias("source_blocks")),
        "source-targets",
    )

    shard = F.pmod("place", F.ceil((F.col("source_size") + 1) / shard_words))
    placed = sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "id", "name", "size", "source_size", "target", "source_blocks", "place", shard.alias("shard")
    )
    bundle = F.pmod("shard", F.ceil(F.sqrt(F.ceil((F.first("source_size") + 1) / shard_words))))
    shards = saved(
        placed.groupBy("name", "shard").agg(
            F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks"), bundle.alias("bundle")
        ),
        "shards",
    )
    held = F.greatest(F.ceil(F.col("shard_size") / block_words), F.lit(1)).cast("long")
    quotas = (
        _apportioned(_bundled(shards), ["name", "bundle"], "shard_size", "bundle_blocks", "shard")
        .withColumn("blocks_held", held)
        .withColumn("blocks", F.least("blocks", held * max_repeats))
        .select(
            F.col("name").alias("shard_source"),
            F.col("shard").alias("shard_no"),
            "blocks_held",
            F.floor(F.col("blocks") / F.col("blocks_held")).alias("passes"),
            (F.col("blocks") % F.col("blocks_held")).alias("extra"),
            F.pmod(F.xxhash64("name", "shard", F.lit(seed)), "blocks_held").alias("start"),
            F.lit(block_words).cast("long").alias("block_words"),
        )
    )
    in_shard = Window.partitionBy("name", "shard").orderBy("place", "id", "size")
    end = F.sum("size").over(in_shard.rowsBetween(Window.unboundedPreceding, 0))
    laid = placed.withColumn("end", end).join(
        saved(quotas, "shard-quotas"),
        F.col("name").eqNullSafe(F.col("shard_source")) & (F.col("shard") == F.col("shard_no")),
    )
    taken = _taken_before(F.col("end")) - _taken_before(F.col("end") - F.col("size"))
    return laid.select(
        F.col("id").alias(id_column), "size", "source_size", "target", taken.cast("long").alias("taken")
    )
