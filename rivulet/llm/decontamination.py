"""Finding benchmark items in training documents, as copies or edited copies.

Rare word n-grams that a document shares with a benchmark item select passages, and a Smith-Waterman
alignment of each passage with every item that it shares one with decides. An n-gram that many items
have selects an item only together with one of the item's rare words, so a stock phrase doesn't pair
all documents with all items.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import saved
from rivulet.llm.words import ngram_hashes, split_words, word_hashes

MATCH, MISMATCH, GAP = 2, -1, -1

#: Each filter of benchmark hashes has 2 ** FILTER_BITS bits (8 MiB), whatever the benchmark's size.
FILTER_BITS = 26


def align(passage: np.ndarray, item: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two word sequences by Smith-Waterman.

    Returns its score as a share of the item's score against itself, and the words
    ``start:end`` of the passage that it covers.
    """
    steps = np.arange(len(passage) + 1)
    scores, starts = np.zeros(len(passage) + 1, np.int64), steps.copy()
    best, best_start, best_end = 0, 0, 0
    for word in item:
        diagonal = np.concatenate([[0], scores[:-1] + np.where(passage == word, MATCH, MISMATCH)])
        above = scores + GAP
        new = np.maximum(np.maximum(diagonal, above), 0)
        origin = np.where(diagonal >= above, np.concatenate([[0], starts[:-1]]), starts)
        origin = np.where(new == 0, steps, origin)
        # words that only the passage has: the best earlier cell of the row, less a gap for each
        level = new - GAP * steps
        reach = np.maximum.accumulate(level)
        scores = reach + GAP * steps
        starts = origin[np.maximum.accumulate(np.where(level == reach, steps, 0))]
        top = int(scores.argmax())
        if scores[top] > best:
            best, best_start, best_end = int(scores[top]), int(starts[top]), top
    return best / (MATCH * max(1, len(item))), best_start, best_end


class _Grams(NamedTuple):
    """The words and n-grams of a batch. ``owner`` is the text of each word; ``whole`` is true for the
    n-grams that lie in one text."""

    words: pa.Array
    owner: np.ndarray
    word_hashes: np.ndarray
    hashes: np.ndarray
    whole: np.ndarray


def _grams(texts: pa.Array, length: int) -> _Grams:
    words = split_words(texts, strip=string.punctuation)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    each = word_hashes(words.values)
    hashes = ngram_hashes(each, length)
    whole = owner[: len(hashes)] == owner[len(owner) - len(hashes) :]
    return _Grams(words.values, owner, each, hashes, whole)


def _lists(values: np.ndarray, owner: np.ndarray, rows: int) -> pa.Array:
    """The values of each row as a list; ``owner`` ascends."""
    ends = np.cumsum(np.bincount(owner, minlength=rows))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values.view(np.int64)))


def benchmark_terms(items: DataFrame, length: int) -> DataFrame:
    """``item``, ``seeds`` and ``words`` (hashes of its n-grams and words) of every item's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = _grams(batch.column("item_text"), length)
            seeds = _lists(grams.hashes[grams.whole], grams.owner[: len(grams.hashes)][grams.whole], len(batch))
            words = _lists(grams.word_hashes, grams.owner, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("item"), seeds, words], ["item", "seeds", "words"])

    kind = items.schema["item"].dataType.simpleString()
    return items.mapInArrow(run, f"item {kind}, seeds array<long>, words array<long>")


def rare_words(terms: DataFrame, min_score: float) -> DataFrame:
    """``item`` and ``word`` for the words of each item that the fewest items have.

    They are so many that a passage without any of them can't reach ``min_score`` (see
    :func:`may_align`).
    """
    uses = terms.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("uses"))
    own = terms.withColumn("text", F.monotonically_increasing_id()).select(
        "item",
        "text",
        F.floor(F.size("words") * (1 - min_score) + 1e-9).alias("others"),
        F.explode("words").alias("word"),
    )
    place = F.row_number().over(Window.partitionBy("text").orderBy("uses", "word"))
    ranked = own.join(uses, "word").withColumn("place", place)
    return ranked.filter("place <= others + 1").select("item", "word").distinct()


def pair_keys(seeds: DataFrame, common: DataFrame, rare: DataFrame) -> DataFrame:
    """``item``, ``key`` and ``paired``. A passage that has one of an item's keys is aligned with it.

    A key is a seed of few items or, for the ``common`` seeds, a seed and a rare word of the item.
    """
    alone = seeds.join(common, "seed", "left_anti").select("item", F.col("seed").alias("key"), F.lit(False).alias("paired"))
    both = F.col("seed").bitwiseXOR(F.col("word"))
    paired = seeds.join(common, "seed").join(rare, "item").select("item", both.alias("key"), F.lit(True).alias("paired"))
    return alone.unionByName(paired).distinct()


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bit for each value of the first FILTER_BITS bits of the only column, in 64-bit words."""
    slot = hashes.select(F.shiftrightunsigned(hashes.columns[0], 64 - FILTER_BITS).alias("slot"))
    bits = slot.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")
    )
    found = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    rows = bits.toPandas()
    found[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return found.view(np.uint64)


def may_hold(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in a filter; true for all that are."""
    slots = hashes >> np.uint64(64 - FILTER_BITS)
    return (known[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


class Filters(NamedTuple):
    """Filters of all seeds, of the common ones, and of the keys made of a seed and a word."""

    seeds: np.ndarray
    common: np.ndarray
    paired: np.ndarray

    def keys(self, seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
        """All keys that a passage with these seeds and words may share with items."""
        seeds, words = np.unique(seeds), np.unique(words)
        found, common = [seeds], seeds[may_hold(self.common, seeds)]
        step = max(1, (1 << 20) // max(1, len(words)))
        for k in range(0, len(common), step):
            both = (common[k : k + step, None] ^ words).ravel()
            found.append(both[may_hold(self.paired, both)])
        return np.unique(np.concatenate(found))


def seeded_passages(docs: DataFrame, filters: Filters, length: int, margin: int) -> DataFrame:
    """Passages of documents around n-grams that may be the benchmark's.

    Returns ``id``, ``start`` (in words), ``passage`` (words) and ``keys`` (see :func:`pair_keys`).
    N-grams within ``margin`` words of each other share a passage, which reaches ``margin`` words
    beyond them. A long row of them is cut every ``8 * margin`` words; the pieces overlap by
    twice the margin, so every copy of an item lies whole in one of them.
    """
    known = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = _grams(batch.column("body"), length)
            at = np.flatnonzero(may_hold(known.value.seeds, grams.hashes) & grams.whole)
            rows = grams.owner[at]
            first = np.searchsorted(grams.owner, rows, "left")
            last = np.searchsorted(grams.owner, rows, "right")
            piece = (at - first) // (8 * margin)
            cuts = np.flatnonzero((np.diff(at) > margin) | (np.diff(rows) != 0) | (np.diff(piece) != 0)) + 1
            found: dict[str, list] = {"row": [], "start": [], "passage": [], "keys": []}
            for own in np.split(np.arange(len(at)), cuts) if len(at) else []:
                low = max(first[own[0]], at[own[0]] - margin)
                high = min(last[own[0]], at[own[-1]] + length + margin)
                found["row"].append(rows[own[0]])
                found["start"].append(low - first[own[0]])
                found["passage"].append(grams.words[low:high].to_pylist())
                keys = known.value.keys(grams.hashes[at[own]], grams.word_hashes[low:high])
                found["keys"].append(keys.view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(found["row"], pa.int64())),
                    pa.array(found["start"], pa.int64()),
                    pa.array(found["passage"], pa.list_(pa.string())),
                    pa.array(found["keys"], pa.list_(pa.int64())),
                ],
                ["id", "start", "passage", "keys"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, start long, passage array<string>, keys array<long>")


def may_align(passage: np.ndarray, item: np.ndarray, min_score: float) -> bool:
    """Whether the passage has enough of the item's words for a score of ``min_score``.

    Only matches add to a score, so that share of the item's words must occur in the passage.
    """
    return np.isin(item, passage).sum() >= min_score * len(item)


def _aligned(pairs: DataFrame, min_score: float) -> DataFrame:
    """The best alignment of each pair of passage and item that reaches ``min_score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = split_words(batch.column("item_text"), strip=string.punctuation)
            item_words = np.split(word_hashes(items.values), items.ends[:-1])
            passages = batch.column("passage")
            sizes = np.diff(passages.offsets.to_numpy())
            passage_words = np.split(word_hashes(passages.flatten()), np.cumsum(sizes)[:-1])
            both = enumerate(zip(passage_words, item_words, strict=True))
            results = [(row, *align(p, i)) for row, (p, i) in both if may_align(p, i, min_score)]
            results = [result for result in results if result[1] >= min_score]
            row, score, start, end = zip(*results, strict=True) if results else ((), (), (), ())
            batch = batch.take(pa.array(row, pa.int64()))
            offset = batch.column("start").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("item"),
                    pa.array(score, pa.float64()),
                    pa.array(offset + np.array(start, np.int64)),
                    pa.array(offset + np.array(end, np.int64)),
                ],
                ["id", "item", "score", "start_word", "end_word"],
            )

    kinds = {name: pairs.schema[name].dataType.simpleString() for name in ("id", "item")}
    schema = f"id {kinds['id']}, item {kinds['item']}, score double, start_word long, end_word long"
    return pairs.select("id", "item", "start", "passage", "item_text").mapInArrow(run, schema)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    seed_words: int = 4,
    min_score: float = 0.5,
    common_items: int = 8,
) -> DataFrame:
    """Documents that contain a benchmark item, or an edited copy of it.

    Returns one row per document and item: the id column, the item column, ``score`` (1 for a
    whole copy; at least ``min_score``), ``start_word`` and ``end_word`` (the words of the
    document that the best alignment covers). Words are compared in lower case (A-Z) without
    ASCII punctuation at their ends. Null and empty texts match nothing, nor do items of fewer
    than ``seed_words`` words. Rows that repeat an id or item count as one. Other columns are
    ignored. The benchmark may have any size: documents are first matched with filters of
    fixed size, and only passages that pass them are shuffled.

    Every passage is aligned with each item that it shares ``seed_words`` words in a row with, unless
    it has too few of the item's words to reach ``min_score``. ``common_items`` changes only the
    work: seeds of more items than that are looked up together with a rare word.
    """
    items = saved(
        benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("item_text")), "items"
    )
    terms = saved(benchmark_terms(items, seed_words), "item-terms")
    seeds = terms.select("item", F.explode("seeds").alias("seed")).distinct()
    common = saved(seeds.groupBy("seed").count().filter(F.col("count") > common_items).select("seed"), "common-seeds")
    keys = saved(pair_keys(seeds, common, rare_words(terms, min_score)), "item-keys")
    filters = Filters(*map(hash_filter, (seeds.select("seed"), common, keys.filter("paired").select("key"))))
    longest = terms.agg(F.max(F.size("words"))).first()[0] or 1
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("body"))
    passages = saved(
        seeded_passages(source, filters, seed_words, max(longest, seed_words)).withColumn(
            "passage_id", F.monotonically_increasing_id()
        ),
        "passages",
    )
    used = passages.select("passage_id", F.explode("keys").alias("key"))
    matched = used.join(keys, "key").select("passage_id", "item").distinct()
    pairs = matched.join(passages, "passage_id").join(items, "item")
    best = F.max_by(F.struct("score", "start_word", "end_word"), F.struct("score", -F.col("start_word")))
    return (
        _aligned(pairs, min_score)
        .groupBy("id", "item")
        .agg(best.alias("best"))
        .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.*")
    )
