"""Hard negatives for contrastive training: texts close to an anchor that mean something else."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.bit_codes import Codes, Query, code_bits
from rivulet.llm.storage import saved

_LARGEST = 1 << 23  # of a whole component, so that sums of products fit 64 bits
_CODED = "id long, label long, whole binary, bits binary, along double, rest double"
_FOUND = "anchor long, band long, other long, score long"
_ROWS = 8192


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 3,
    scale: int = 256,
    least_percent: int = 50,
    most_percent: int = 95,
    anchor_bytes: int = 16 << 20,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels
    whose score is between ``least_percent`` and ``most_percent`` of the positive's.

    A score is the inner product of components rounded down to whole multiples of ``1/scale``; ties go
    to the smaller id. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; an anchor or positive without such rows isn't there.

    Every anchor is compared with every row, by one-bit codes at first: only rows whose limits (see
    :class:`Query`) leave them a place among the results are scored. Anchors are broadcast in parts of
    about ``anchor_bytes``, each part in a pass over the coded rows; a task keeps only the best few
    rows of each anchor.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part. Of rows
    that repeat an id, the one with the smallest label and vector counts. Shorter vectors
    are filled up with zeros, and components above 2**23 steps count as that. Other columns are ignored.
    """
    broken = F.exists(vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.filter(~broken & F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    row = F.struct(F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = usable.groupBy(F.col(id_column).cast("long").alias("id"), is_anchor.alias("is_anchor")).agg(F.min(row).alias("row"))
    rows = saved(rows.select("id", "is_anchor", "row.*"), "vectors")
    size, anchors = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count_if("is_anchor")).first()
    coded = saved(rows.mapInArrow(_encoder(max(1, size), scale), f"{_CODED}, is_anchor boolean"), "vector-codes")
    parts = max(1, -(-anchors * code_bits(size) * 8 // anchor_bytes))
    wanted = coded.filter("is_anchor").select("id", "label", "whole")
    near = _search(coded, wanted.withColumn("bands", F.array(F.lit(None).cast("long"))), parts, _Positives(positives))
    near = saved(_best(near, positives).select("anchor", F.col("other").alias("positive"), "score"), "positives")
    bands = near.groupBy("anchor").agg(F.array_sort(F.collect_set("score")).alias("bands"))
    wanted = wanted.join(bands, F.col("id") == F.col("anchor")).drop("anchor")
    other = _best(_search(coded, wanted, parts, _Negatives(negatives, least_percent, most_percent)), negatives)
    other = other.select("anchor", F.col("band").alias("score"), "rank", F.col("other").alias("negative"), F.col("score").alias("close"))
    return near.join(other, ["anchor", "score"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("negative").alias("negative_id"),
        F.col("score").alias("positive_score"),
        F.col("close").alias("negative_score"),
    )


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _encoder(size: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for at in range(0, len(whole_batch), 1024):
                batch = whole_batch.slice(at, 1024)
                lists = batch.column("vector")
                lengths = np.diff(lists.offsets.to_numpy())
                whole = np.zeros((len(batch), size), np.int32)
                filled = np.arange(size)[None] < lengths[:, None]
                steps = np.floor(lists.flatten().to_numpy(zero_copy_only=False) * scale)
                whole[filled] = np.clip(steps, -_LARGEST, _LARGEST)
                codes = Codes.of(whole.astype(np.float64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        batch.column("label"),
                        pa.array([row.tobytes() for row in whole], pa.binary()),
                        pa.array([row.tobytes() for row in codes.bits], pa.binary()),
                        pa.array(codes.along),
                        pa.array(codes.rest),
                        batch.column("is_anchor"),
                    ],
                    ["id", "label", "whole", "bits", "along", "rest", "is_anchor"],
                )

    return run


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Equally long binary values as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


class _Block:
    """Coded rows in order of their labels."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        batch = batch.sort_by("label")
        self.ids = batch.column("id").to_numpy()
        self.labels = batch.column("label").to_numpy()
        self.whole = _matrix(batch.column("whole"), np.int32)
        self.codes = Codes(_matrix(batch.column("bits"), np.uint64), *(batch.column(c).to_numpy() for c in ("along", "rest")))

    def labelled(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))


class _Anchor:
    def __init__(self, row: dict) -> None:
        self.id, self.label, self.bands = row["id"], row["label"], row["bands"]
        self.whole = np.frombuffer(row["whole"], np.int32).astype(np.int64)
        self.query = Query.of(self.whole.astype(np.float64))


Best = tuple[np.ndarray, np.ndarray]  # ids and scores, the highest first
_NONE: Best = (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _merged(best: Best, ids: np.ndarray, scores: np.ndarray, count: int) -> Best:
    ids, scores = np.concatenate([best[0], ids]), np.concatenate([best[1], scores])
    if len(ids) > count:
        chosen = scores >= np.partition(scores, -count)[-count]
        ids, scores = ids[chosen], scores[chosen]
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]


class _Positives:
    """The nearest rows of an anchor's own label."""

    def __init__(self, count: int) -> None:
        self.count = count

    def take(self, anchor: _Anchor, block: _Block, best: dict[int | None, Best]) -> None:
        own = block.labelled(anchor.label)
        others = np.flatnonzero(block.ids[own] != anchor.id) + own.start
        held = best.get(None, _NONE)
        low, high = anchor.query.limits(Codes(*(part[others] for part in block.codes)))
        least = held[1][-1] if len(held[1]) == self.count else -np.inf
        if len(low) >= self.count:
            least = max(least, np.partition(low, -self.count)[-self.count])
        others = others[high >= least]
        best[None] = _merged(held, block.ids[others], block.whole[others] @ anchor.whole, self.count)


class _Negatives:
    """For each band below a positive's score, the nearest rows of other labels within it."""

    def __init__(self, count: int, least_percent: int, most_percent: int) -> None:
        self.count, self.least, self.most = count, least_percent, most_percent

    def take(self, anchor: _Anchor, block: _Block, best: dict[int | None, Best]) -> None:
        own = block.labelled(anchor.label)
        low, high = anchor.query.limits(block.codes)
        limits = {band: (-(-band * self.least // 100), band * self.most // 100) for band in anchor.bands}
        limits = {band: (least, most) for band, (least, most) in limits.items() if least <= most}
        if not limits:
            return
        possible = np.zeros(len(low), bool)
        for band, (least, most) in limits.items():
            held = best.get(band, _NONE)
            possible |= (low <= most) & (high >= (held[1][-1] if len(held[1]) == self.count else least))
        possible[own] = False
        others = np.flatnonzero(possible)
        scores = block.whole[others] @ anchor.whole
        for band, (least, most) in limits.items():
            fit = (scores >= least) & (scores <= most)
            best[band] = _merged(best.get(band, _NONE), block.ids[others[fit]], scores[fit], self.count)


def _search(coded: DataFrame, anchors: DataFrame, parts: int, rule: _Positives | _Negatives) -> DataFrame:
    """The best rows of each anchor and band in each task's share of the coded rows."""
    context = coded.sparkSession.sparkContext
    anchors = saved(anchors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))), "anchors")

    def searcher(part: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        known = context.broadcast(anchors.filter(F.col("part") == part).drop("part").toArrow().to_pylist())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mine = [(_Anchor(row), {}) for row in known.value]
            for whole in batches:
                for at in range(0, len(whole), _ROWS):
                    block = _Block(whole.slice(at, _ROWS))
                    for anchor, best in mine:
                        rule.take(anchor, block, best)
            for anchor, best in mine:
                for band, (ids, scores) in best.items():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([anchor.id] * len(ids), pa.int64()), pa.array([band] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                        ["anchor", "band", "other", "score"],
                    )

        return run

    rows = coded.drop("is_anchor")
    found = [saved(rows.mapInArrow(searcher(part), _FOUND), "near") for part in range(parts)]
    return reduce(DataFrame.unionAll, found)
