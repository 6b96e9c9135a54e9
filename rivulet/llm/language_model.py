"""Document probabilities under a bigram model smoothed by deleted interpolation.

The probability of a token mixes three estimates: how often it follows the token before it,
how often it occurs at all, and a uniform share that unseen tokens have too. How much each
counts depends on how often the context was seen, and is learned by expectation-maximisation
with every training token held out of its own counts.

Every bigram has its own count, however rare its tokens are. The most frequent tokens form a
vocabulary of fixed size; its counts and those of very frequent bigrams are sent to all tasks. All
other occurrences meet in tasks that own a range of bigrams or rare tokens, where counting them
gives their exact counts. Where two rare tokens meet, one task counts the first of them and another
the second and the bigram; both counts return to the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import saved
from rivulet.llm.words import coded_words, mixed, split_words, word_hashes

#: Stands for the end of a text. No word is empty, so no word has this hash.
END = word_hashes(pa.array([""]))[0]

VOCABULARY = (1 << 16) - 1
BUCKETS = 64  # of context frequency, by powers of two
_BINS = 64  # of each estimate's logarithm, a quarter of a decade each


class Tokens(NamedTuple):
    """Tokens of a batch of texts end to end, each text closed by END.

    ``codes`` are the tokens' places in ``distinct``, which has their hashes.
    """

    distinct: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def pieces(self, most: int = 1 << 19) -> Iterator[tuple[slice, Tokens]]:
        """Runs of whole texts with about ``most`` tokens, and the texts they are."""
        ends = np.cumsum(self.counts)
        cuts = np.flatnonzero(np.diff((ends - 1) // most)) + 1
        for first, last in zip([0, *cuts], [*cuts, len(ends)], strict=True):
            if last > first:
                codes = self.codes[ends[first] - self.counts[first] : ends[last - 1]]
                yield slice(first, last), Tokens(self.distinct, codes, self.counts[first:last])


def read_tokens(texts: pa.Array) -> Tokens:
    words = split_words(texts)
    distinct, codes = coded_words(words.values)
    return Tokens(np.append(distinct, END), np.insert(codes, words.ends, len(distinct)), words.counts + 1)


def is_rare(codes: np.ndarray) -> np.ndarray:
    """Whether codes are hashes of tokens outside the vocabulary."""
    return codes > np.uint64(0xFFFF)


def _buckets(contexts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(contexts, 1)).astype(np.int64)


def _joined(before: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Bigrams of the vocabulary in one number."""
    return (before << np.uint64(16) | line).astype(np.uint32)


def _times(keys: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
    """For each key how often it occurs, among the ``counted`` places if given."""
    _, place = np.unique(keys, return_inverse=True)
    return np.bincount(place, weights=counted).astype(np.int64)[place] if len(keys) else np.zeros(0, np.int64)


def _pairs(before: np.ndarray, line: np.ndarray) -> np.ndarray:
    """A hash for each pair of codes."""
    return mixed(mixed(before) + line)


class Model(NamedTuple):
    tokens: int
    distinct: int
    words: np.ndarray  # hashes of the vocabulary, sorted
    numbers: np.ndarray  # the vocabulary's numbers, from 1
    counts: np.ndarray  # how often each number occurs; 0 stands for no token
    bigrams: np.ndarray  # frequent bigrams (context's number, then token's number), sorted
    bigram_counts: np.ndarray
    weights: np.ndarray  # for each bucket: of the bigram, unigram and uniform estimate

    def codes_of(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """A code for every token and for the one before it; a text begins after an END.

        Tokens of the vocabulary, which always has END, have their number as code, others their hash.
        """
        known = np.append(tokens.distinct, END)
        at = np.minimum(np.searchsorted(self.words, known), len(self.words) - 1)
        codes = np.where(self.words[at] == known, self.numbers[at].astype(np.uint64), known)
        line = codes[tokens.codes]
        before = np.concatenate([line[:1], line[:-1]])
        before[np.cumsum(tokens.counts) - tokens.counts] = codes[-1]
        return before, line

    def count_of(self, codes: np.ndarray) -> np.ndarray:
        """Counts of the vocabulary's tokens; 0 for others."""
        return self.counts[np.where(is_rare(codes), 0, codes).astype(np.int64)]

    def known_bigrams(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each bigram is among the frequent ones, and its count (else 0)."""
        if not len(self.bigrams):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.bigrams, keys), len(self.bigrams) - 1)
        found = self.bigrams[at] == keys
        return found, np.where(found, self.bigram_counts[at], 0)

    def log_probability(self, contexts: np.ndarray, after: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """``contexts``: how often the token before occurs; ``after``: how often the token follows
        it; ``counts``: how often the token occurs. After an unseen token only the other two
        estimates count."""
        weights = self.weights[_buckets(contexts)]
        chance = (
            weights[:, 0] * after / np.maximum(contexts, 1)
            + weights[:, 1] * counts / max(1, self.tokens)
            + weights[:, 2] / (self.distinct + 1)
        )
        return np.log10(chance / np.where(contexts == 0, 1 - weights[:, 0], 1))

    def held_out(self, contexts: np.ndarray, after: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Bucket and binned estimates, in one number, of a training token left out of its own counts."""
        bigram = (after - 1) / np.maximum(contexts - 1, 1)
        unigram = (counts - 1) / max(self.tokens - 1, 1)
        log = [np.clip(-4 * np.log10(np.maximum(p, 1e-300)), 0, _BINS - 1).astype(np.int64) for p in (bigram, unigram)]
        return (_buckets(contexts) * _BINS + log[0]) * _BINS + log[1]

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Unigram log10 probability with one added to every count."""
        return np.log10((counts + 1) / (self.tokens + self.distinct + 1))


def learn_weights(buckets: np.ndarray, estimates: np.ndarray, counts: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Mixture weights of each bucket by expectation-maximisation over held-out tokens.

    ``counts`` tokens of a bucket have the same three ``estimates``. One more token of each kind
    keeps every weight above zero.
    """
    weights = np.full((BUCKETS, estimates.shape[1]), 1 / estimates.shape[1])
    for _ in range(rounds):
        parts = weights[buckets] * estimates
        parts *= (counts / parts.sum(axis=1))[:, None]
        total = np.ones_like(weights)
        np.add.at(total, buckets, parts)
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)


def _parts(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the keys of each part that has any, in their order."""
    part = (mixed(keys.astype(np.uint64)) >> np.uint64(33)).astype(np.int64) % parts
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    for own in np.split(order, cuts) if len(order) else []:
        yield int(part[own[0]]), own


#: A rare token with its neighbours: the code before it, and the number after it (0 if that is rare too).
_AROUND = np.dtype([("word", np.uint64), ("before", np.uint64), ("after", np.uint16)])
#: Counts of a rare token beside another: its place in the piece, how often it follows the token
#: before it, and how often it occurs.
_BESIDE = np.dtype([("at", np.int32), ("after", np.int64), ("count", np.int64)])


def _around(before: np.ndarray, line: np.ndarray, at: np.ndarray) -> bytes:
    """The rare tokens at some places with their neighbours; an END follows the last word of a text."""
    around, after = np.empty(len(at), _AROUND), line[at + 1]
    around["word"], around["before"] = line[at], before[at]
    around["after"] = np.where(is_rare(after), 0, after)
    return around.tobytes()


def count_tokens(training: DataFrame) -> DataFrame:
    """``word`` (hash) and ``count`` of every token of the texts in ``body``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = read_tokens(batch.column("body"))
            counts = np.bincount(tokens.codes, minlength=len(tokens.distinct))
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens.distinct.view(np.int64)).filter(pa.array(counts > 0)), pa.array(counts[counts > 0])],
                ["word", "count"],
            )

    counted = training.select("body").mapInArrow(run, "word long, count long")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def fit(training: DataFrame, vocabulary: int = VOCABULARY, frequent: int = 1 << 18, part_tokens: int = 1_500_000) -> Model:
    """Count all tokens and bigrams of the texts in ``body`` and learn the mixture weights.

    The model holds at most ``vocabulary`` tokens, and those of their bigrams that make up at least
    one in ``frequent`` of all. The weights are learned from all bigrams.
    """
    words = saved(count_tokens(training), "token-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    end = F.col("word") == int(END.view(np.int64))
    top = words.orderBy(end.desc(), F.desc("count"), "word").limit(vocabulary).toPandas()
    hashes, counts = top["word"].to_numpy(np.int64).view(np.uint64), top["count"].to_numpy(np.int64)
    if not len(top):
        hashes, counts = np.array([END]), np.zeros(1, np.int64)
    order = np.argsort(hashes)
    none = np.zeros(0, np.int64)
    start = Model(
        tokens,
        distinct,
        hashes[order],
        order + 1,
        np.append(0, counts),
        none.astype(np.uint32),
        none,
        np.ones((BUCKETS, 3)) / 3,
    )
    known = training.sparkSession.sparkContext.broadcast(start)
    parts, least = ceil((tokens + 1) / part_tokens), tokens / frequent

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, line = known.value.codes_of(read_tokens(batch.column("body")))
            rare = is_rare(line)
            common = ~rare & ~is_rare(before)
            keys, counts = np.unique(_joined(before[common], line[common]), return_counts=True)
            rows = [
                {"part": part, "bigrams": keys[own].tobytes(), "counts": counts[own].astype(np.uint32).tobytes()}
                for part, own in _parts(keys, parts)
            ]
            at = np.flatnonzero(rare)
            for part, own in _parts(line[at], parts):
                rows.append({"part": part, "around": _around(before, line, at[own])})
            rows = [{"bigrams": b"", "counts": b"", "around": b""} | row for row in rows]
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema([("part", pa.int32())] + [(name, pa.binary()) for name in ("bigrams", "counts", "around")])
            )

    def total(group: pa.Table) -> pa.Table:
        """Frequent bigrams (kind 0), held-out tokens by their estimates (1), and pairs of rare
        tokens (2) by the first token, whose count is elsewhere."""
        model = known.value
        keys = np.frombuffer(b"".join(group["bigrams"].to_pylist()), np.uint32)
        keys, counts = _summed(keys, np.frombuffer(b"".join(group["counts"].to_pylist()), np.uint32))
        sent = counts >= least
        before, after = model.counts[keys >> np.uint32(16)], model.counts[keys & np.uint32(0xFFFF)]
        held = [(model.held_out(before, counts, after), counts)]
        around = np.frombuffer(b"".join(group["around"].to_pylist()), _AROUND)
        word, before, after = around["word"], around["before"], around["after"]
        seen = _times(word)
        bigrams, first, follows = np.unique(_pairs(before, word), return_index=True, return_counts=True)
        apart = is_rare(before[first])
        own, times = first[~apart], follows[~apart]
        held.append((model.held_out(model.count_of(before[own]), times, seen[own]), times))
        to_known = np.flatnonzero(after)
        _, own, times = np.unique(
            _pairs(word[to_known], after[to_known].astype(np.uint64)), return_index=True, return_counts=True
        )
        own = to_known[own]
        held.append((model.held_out(seen[own], times, model.counts[after[own]]), times))
        bins, tokens_of = _summed(*map(np.concatenate, zip(*held, strict=True)))
        return pa.table(
            {
                "kind": np.repeat(np.arange(3, dtype=np.int32), [sent.sum(), len(bins), apart.sum()]),
                "key": np.concatenate([keys[sent].astype(np.int64), bins, before[first[apart]].view(np.int64)]),
                "count": np.concatenate([counts[sent], tokens_of, follows[apart]]),
                "seen": np.concatenate([np.zeros(sent.sum() + len(bins), np.int64), seen[first[apart]]]),
            }
        )

    def hold_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts, after, seen = (batch.column(name).to_numpy() for name in ("contexts", "count", "seen"))
            bins, tokens_of = _summed(known.value.held_out(contexts, after, seen), after)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ones(len(bins), np.int32)), pa.array(bins), pa.array(tokens_of)], ["kind", "key", "count"]
            )

    counted = training.select("body").mapInArrow(count, "part int, bigrams binary, counts binary, around binary")
    counted = counted.groupBy("part").applyInArrow(total, "kind int, key long, count long, seen long")
    counted = saved(counted, "bigram-counts")
    contexts = words.select(F.col("word").alias("key"), F.col("count").alias("contexts"))
    apart = counted.filter("kind = 2").join(contexts, "key").select("contexts", "count", "seen")
    rows = counted.filter("kind < 2").select("kind", "key", "count")
    rows = rows.union(apart.mapInArrow(hold_out, "kind int, key long, count long"))
    rows = rows.groupBy("kind", "key").agg(F.sum("count").alias("count")).toPandas().sort_values(["kind", "key"])
    bigrams, bins = rows[rows["kind"] == 0], rows[rows["kind"] == 1]
    key = bins["key"].to_numpy(np.int64)
    level = np.stack([key // _BINS % _BINS, key % _BINS], axis=1)
    estimates = np.where(level == _BINS - 1, 0, 10 ** (-(level + 0.5) / 4))
    estimates = np.column_stack([estimates, np.full(len(key), 1 / (distinct + 1))])
    return start._replace(
        bigrams=bigrams["key"].to_numpy(np.int64).astype(np.uint32),
        bigram_counts=bigrams["count"].to_numpy(np.int64),
        weights=learn_weights(key // _BINS**2, estimates, bins["count"].to_numpy(float)),
    )


#: Columns of what a part found for the texts of a piece.
_SETTLED = ["piece", "kind", "ids", "texts", "line", "places"]


def _token_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, Tokens]]:
    """Number, ids, training flags and tokens of a bounded number of tokens at a time.

    A task that runs again gives its pieces the same numbers.
    """
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        training = batch.column("training").to_numpy(zero_copy_only=False)
        for rows, tokens in read_tokens(batch.column("body")).pieces():
            yield number, batch.column("id")[rows], training[rows], tokens
            number += 1


def score_texts(
    docs: DataFrame,
    in_training: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    vocabulary: int = VOCABULARY,
    frequent: int = 1 << 18,
    part_tokens: int = 1_500_000,
) -> DataFrame:
    """Score every document, learning from those for which ``in_training`` holds.

    Returns the id column, ``n_tokens`` (words and one end), ``n_known`` (those that the training
    texts have), ``train_tokens``, ``base_score`` (sum of add-one unigram log10 probabilities) and
    ``score`` (log10 probability under the model). Words are white-space separated, A-Z in lower
    case. Null and empty texts are one end. Rows that repeat an id are scored one by one. Without training texts all tokens are unknown. Other columns are ignored.
    """
    source = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("body"),
        F.coalesce(in_training, F.lit(False)).alias("training"),
    )
    model = fit(source.filter("training"), vocabulary, frequent, part_tokens)
    known = docs.sparkSession.sparkContext.broadcast(model)
    parts = ceil((model.tokens + 1) / part_tokens)
    kind = source.schema["id"].dataType.simpleString()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum up what the model settles, and send the other tokens to the part that owns them."""
        for piece, ids, training, tokens in _token_pieces(batches):
            model = known.value
            before, line = model.codes_of(tokens)
            rare = is_rare(line)
            common = ~rare & ~is_rare(before)
            keys = np.where(common, _joined(before, line), np.uint32(0))
            found, after = model.known_bigrams(keys)
            ready = common & found
            counts = model.count_of(line)
            owner = np.repeat(np.arange(len(ids)), tokens.counts)
            score = model.log_probability(model.count_of(before[ready]), after[ready], counts[ready])
            sums = [
                tokens.counts,
                np.bincount(owner[counts > 0], minlength=len(ids)),
                np.bincount(owner[~rare], weights=model.base(counts[~rare]), minlength=len(ids)),
                np.bincount(owner[ready], weights=score, minlength=len(ids)),
            ]
            first = int(tokens.distinct[tokens.codes[0]] % np.uint64(parts))
            rows = [(first, 0, np.arange(len(ids)), np.ones(len(ids)), np.stack(sums, 1).astype(float).tobytes(), b"")]
            for kind, chosen in ((1, common & ~found), (2, rare)):
                at = np.flatnonzero(chosen)
                for part, own in _parts(keys[at] if kind == 1 else line[at], parts):
                    own = at[own]
                    texts, lengths = np.unique(owner[own], return_counts=True)
                    sent = keys[own].tobytes() if kind == 1 else _around(before, line, own)
                    places = b"" if kind == 1 else own.astype(np.int32).tobytes()
                    rows.append((part, kind, texts, lengths, sent, places))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(rows), piece)),
                    pa.array([r[0] for r in rows], pa.int32()),
                    pa.array([r[1] for r in rows], pa.int32()),
                    pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * len(rows), pa.int32()), ids),
                    pa.array([np.asarray(r[2], np.int32).tobytes() for r in rows], pa.binary()),
                    pa.array([np.asarray(r[3], np.int32).tobytes() for r in rows], pa.binary()),
                    pa.array([training[r[2]].tobytes() for r in rows], pa.binary()),
                    pa.array([r[4] for r in rows], pa.binary()),
                    pa.array([r[5] for r in rows], pa.binary()),
                ],
                ["piece", "part", "kind", "ids", "texts", "lengths", "training", "line", "places"],
            )

    def settle(group: pa.Table) -> pa.Table:
        """Count the tokens that met here, and sum them up for each text of each piece."""
        model, settled = known.value, [group.filter(pc.equal(group["kind"], 0)).select(_SETTLED)]
        for kind in (1, 2):
            own = group.filter(pc.equal(group["kind"], kind))
            if not len(own):
                continue
            lengths, training, line, places = (
                np.frombuffer(b"".join(own[name].to_pylist()), form)
                for name, form in (
                    ("lengths", np.int32),
                    ("training", bool),
                    ("line", np.uint32 if kind == 1 else _AROUND),
                    ("places", np.int32),
                )
            )
            counted = np.repeat(training, lengths)
            if kind == 1:
                contexts, follows = model.counts[line >> np.uint32(16)], model.counts[line & np.uint32(0xFFFF)]
                columns = [model.log_probability(contexts, _times(line, counted), follows)]
            else:
                word, before, next_one = line["word"], line["before"], line["after"]
                met, after = _times(word, counted), _times(_pairs(before, word), counted)
                score = model.log_probability(model.count_of(before), after, met)
                score[is_rare(before)] = 0  # the text adds these, once it has both counts
                follows = _times(_pairs(word, next_one.astype(np.uint64)), counted)
                score += np.where(next_one == 0, 0, model.log_probability(met, follows, model.counts[next_one]))
                columns = [met > 0, model.base(met), score]
                beside = np.empty(len(places), _BESIDE)
                beside["at"], beside["after"], beside["count"] = places, after, met
                ends = np.cumsum([len(row) // 4 for row in own["places"].to_pylist()])
                apart = is_rare(before) | (next_one == 0)
                sent = [b[a].tobytes() for b, a in zip(np.split(beside, ends[:-1]), np.split(apart, ends[:-1]), strict=True)]
                own = own.set_column(own.schema.get_field_index("places"), "places", pa.array(sent, pa.binary()))
            text = np.repeat(np.arange(len(lengths)), lengths)
            sums = np.stack([np.bincount(text, weights=column) for column in columns], 1)
            texts_of = np.array([len(texts) // 4 for texts in own["texts"].to_pylist()])
            lines = [part.tobytes() for part in np.split(sums, np.cumsum(texts_of)[:-1])]
            place = own.schema.get_field_index("line")
            settled.append(own.set_column(place, "line", pa.array(lines, pa.binary())).select(_SETTLED))
        return pa.concat_tables(settled)

    def total(piece: pa.Table) -> pa.Table:
        """Add up what the parts found for the texts of one piece."""
        whole = piece.filter(pc.equal(piece["kind"], 0))
        sums = np.frombuffer(whole["line"][0].as_py(), float).reshape(-1, 4).copy()
        for kind, texts, line in zip(*(piece[name].to_pylist() for name in ("kind", "texts", "line")), strict=True):
            if kind:  # rare tokens add to all sums but the number of tokens, others to the score
                rows = np.frombuffer(texts, np.int32)
                sums[rows, 3 if kind == 1 else 1 :] += np.frombuffer(line, float).reshape(len(rows), -1)
        beside = np.sort(np.frombuffer(b"".join(piece["places"].to_pylist()), _BESIDE), order="at")
        own = np.flatnonzero(np.diff(beside["at"]) == 1) + 1  # rare tokens right after another
        score = known.value.log_probability(beside["count"][own - 1], beside["after"][own], beside["count"][own])
        text = np.searchsorted(np.cumsum(sums[:, 0]), beside["at"][own], "right")
        sums[:, 3] += np.bincount(text, weights=score, minlength=len(sums))
        ids = pa.concat_arrays([chunk.flatten() for chunk in whole["ids"].chunks])
        return pa.table([ids, *(pa.array(column) for column in sums.T)], names=["id", "t", "k", "b", "s"])

    sent = source.mapInArrow(
        send,
        f"piece long, part int, kind int, ids array<{kind}>, texts binary, lengths binary, training binary, "
        "line binary, places binary",
    )
    settled = sent.groupBy("part").applyInArrow(
        settle, f"piece long, kind int, ids array<{kind}>, texts binary, line binary, places binary"
    )
    scored = settled.groupBy("piece").applyInArrow(total, f"id {kind}, t double, k double, b double, s double")
    return scored.select(
        F.col("id").alias(id_column),
        F.col("t").cast("long").alias("n_tokens"),
        F.col("k").cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("b").alias("base_score"),
        F.col("s").alias("score"),
    )
