"""Toxicity scores from a small convolutional network over hashed word embeddings."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.labelled import labelled_sample
from rivulet.llm.words import split_words, word_hashes

BUCKET_BITS = 20
WIDTHS = (1, 2, 3)
STEM = 6  # letters of a word that count, so that its other forms count too
FILTERS = 4  # of each width
DIMENSIONS = 8
PARTS = 4  # of the training sample
_PADS = max(WIDTHS)
_ROWS = 256

#: Frequent function words that tell the languages apart; a text is in that with most of them.
FUNCTION_WORDS = {
    "en": "the of and to is that was for with this are",
    "de": "der die und das ist von den zu nicht mit dem ein",
    "fr": "le les et des est une dans que pour pas du au",
    "es": "el los y las que una por con del se lo no",
}


class Tokens(NamedTuple):
    """Texts end to end as bucket numbers. Each has a 0 before it and enough after it that no window
    reaches the next text. ``starts`` are the places where windows start, and ``first`` the index in
    them of each text's first."""

    buckets: np.ndarray
    starts: np.ndarray
    first: np.ndarray


def laid_out(buckets: np.ndarray, counts: np.ndarray) -> Tokens:
    sizes = counts + _PADS
    begins = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(buckets)) - (np.cumsum(counts) - counts)[row] + begins[row] + 1
    line = np.zeros(sizes.sum(), np.int64)
    line[place] = buckets
    return Tokens(line, np.sort(np.concatenate([begins, place])), np.cumsum(counts + 1) - counts - 1)


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket (from 1) of every word's stem, and the number of words of each text."""
    words = split_words(texts, strip=string.punctuation)
    stems = pc.utf8_slice_codeunits(words.values, 0, STEM)
    return (word_hashes(stems) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) + 1, words.counts


def _languages(buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Number of the language whose function words each text has most; the first if it has none."""
    row = np.repeat(np.arange(len(counts)), counts)
    hits = [
        np.bincount(row[np.isin(buckets, word_buckets(pa.array([words]))[0])], minlength=len(counts))
        for words in FUNCTION_WORDS.values()
    ]
    return np.argmax(hits, axis=0)


class Network:
    """Embeddings, filters of several widths, their maxima over the text, and a logistic output.

    Only buckets that occur in several training texts have an embedding; others count as blank.
    """

    def __init__(self, tokens: Tokens, labels: np.ndarray, seed: int = 0) -> None:
        owner = np.repeat(np.arange(len(labels)), np.diff(tokens.first, append=len(tokens.starts)))
        pairs = np.unique(np.stack([tokens.buckets[tokens.starts], owner]), axis=1)
        pairs = pairs[:, pairs[0] > 0]
        size = (1 << BUCKET_BITS) + 1
        seen = np.bincount(pairs[0], minlength=size)
        toxic = np.bincount(pairs[0], weights=labels[pairs[1]], minlength=size)
        known = np.flatnonzero(seen >= 3)
        self.row_of = np.zeros(size, np.int32)
        self.row_of[known] = np.arange(1, len(known) + 1)
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.05, (len(known) + 1, DIMENSIONS)).astype(np.float32)
        # the first dimension starts as the word's significance for the label
        share = (labels.sum() + 1) / (len(labels) + 2)
        usual = seen[known] * share
        self.embedding[1:, 0] = np.clip((toxic[known] - usual) / np.sqrt(usual * (1 - share) + 1), -8, 8) / 4
        self.embedding[0] = 0
        self.filters = [rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
        for weights in self.filters:
            weights[:, 0, :] += 1 / len(weights)
        self.output = np.full(len(WIDTHS) * FILTERS, 2 / (len(WIDTHS) * FILTERS))
        self.bias = -2.0

    def pooled(self, tokens: Tokens, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Largest value of each filter in each text, and where in the text it begins."""
        rows = self.row_of[tokens.buckets]
        values, found = [], []
        owner = np.repeat(np.arange(len(tokens.first)), np.diff(tokens.first, append=len(tokens.starts)))
        for weights in self.filters:
            met = sum((self.embedding @ part)[rows[tokens.starts + k]] for k, part in enumerate(weights))
            most = np.maximum.reduceat(met, tokens.first, axis=0)
            values.append(most)
            for f in range(FILTERS if places else 0):
                at = np.flatnonzero(met[:, f] == most[owner, f])
                found.append(tokens.starts[at[np.unique(owner[at], return_index=True)[1]]])
        return np.concatenate(values, axis=1), np.array(found).T if places else None

    def score(self, tokens: Tokens) -> np.ndarray:
        if not len(tokens.first):
            return np.zeros(0)
        return 1 / (1 + np.exp(-(self.pooled(tokens)[0] @ self.output + self.bias)))

    def train(self, parts: list[Tokens], labels: list[np.ndarray], turns: int = 3, rate: float = 0.05) -> Network:
        """Gradient descent with per-parameter step sizes; each step sees one part of the sample."""
        parameters = [self.embedding, self.output, *self.filters]
        squares = [np.full_like(p, 1e-4) for p in parameters]
        for tokens, label in turns * list(zip(parts, labels, strict=True)):
            rows = self.row_of[tokens.buckets]
            values, places = self.pooled(tokens, places=True)
            error = (1 / (1 + np.exp(-(values @ self.output + self.bias))) - label) / len(label)
            slopes = [np.zeros_like(self.embedding), values.T @ error + 1e-4 * self.output]
            for n, weights in enumerate(self.filters):
                slope = np.zeros_like(weights)
                for f in range(FILTERS):
                    back = error * self.output[n * FILTERS + f]
                    for k in range(len(weights)):
                        touched = rows[places[:, n * FILTERS + f] + k]
                        slope[k, :, f] = self.embedding[touched].T @ back
                        np.add.at(slopes[0], touched, back[:, None] * weights[k, :, f])
                slopes.append(slope)
            slopes[0][0] = 0
            self.bias -= rate * 4 * error.sum()
            for parameter, square, slope in zip(parameters, squares, slopes, strict=True):
                square += slope**2
                parameter -= rate * slope / np.sqrt(square)
        return self


class Model(NamedTuple):
    network: Network
    cuts: np.ndarray
    threshold: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores moved so that each language's own cut comes to lie at the threshold."""
        buckets, counts = word_buckets(texts)
        raw, cut = self.network.score(laid_out(buckets, counts)), self.cuts[_languages(buckets, counts)]
        above = self.threshold + (1 - self.threshold) * (raw - cut) / (1 - cut)
        return np.clip(np.where(raw < cut, self.threshold * raw / cut, above), 0, 1)


def best_cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score that parts the labels with the highest F1, halfway to the next lower score."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    k = int(np.argmax(f1))
    below = scores[order[k + 1]] if k + 1 < len(order) else 0.0
    return float(np.clip((scores[order[k]] + below) / 2, 0.01, 0.99))


def fit_texts(texts: pa.Array, labels: np.ndarray, threshold: float, folds: int = 3, least_toxic: int = 20) -> Model:
    """Train on all texts, and set the cuts by scores from networks that hadn't seen the text.

    A language with fewer than ``least_toxic`` toxic texts uses the cut of all texts.
    """
    buckets, counts = word_buckets(texts)
    texts_of = np.split(buckets, np.cumsum(counts)[:-1]) if len(counts) else []

    def part(chosen: np.ndarray) -> Tokens:
        return laid_out(np.concatenate([texts_of[i] for i in chosen] or [buckets[:0]]), counts[chosen])

    def trained(chosen: np.ndarray) -> Network:
        parts = [own for own in (chosen[k::PARTS] for k in range(PARTS)) if len(own)]
        return Network(part(chosen), labels[chosen]).train([part(own) for own in parts], [labels[own] for own in parts])

    everything = np.arange(len(labels))
    if not 0 < labels.sum() < len(labels):
        return Model(Network(part(everything), labels), np.full(len(FUNCTION_WORDS), 0.5), threshold)
    unseen = np.zeros(len(labels))
    for fold in range(folds):
        own = everything[everything % folds == fold]
        unseen[own] = trained(everything[everything % folds != fold]).score(part(own))
    language, usual = _languages(buckets, counts), best_cut(unseen, labels)
    cuts = np.array(
        [
            best_cut(unseen[language == n], labels[language == n]) if labels[language == n].sum() >= least_toxic else usual
            for n in range(len(FUNCTION_WORDS))
        ]
    )
    return Model(trained(everything), cuts, threshold)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 4096, threshold: float = 0.3) -> Model:
    """Learn from at most ``max_labelled`` labelled documents (``id``, ``body``; ``id``, ``label``)."""
    rows = labelled_sample(docs, labels, max_labelled).toPandas().sort_values(["id", "body"])
    return fit_texts(pa.array(rows["body"], pa.string()), rows["label"].to_numpy(np.float64), threshold)


def score_toxicity(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1, higher: likelier toxic) of every document.

    A text counts as toxic from the model's threshold on. Whole texts are read; null and empty
    ones score what a text without known words does. Rows that repeat an id are scored one by
    one. Other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _ROWS):
                batch = whole.slice(at, _ROWS)
                scores = known.value.score(batch.column("body"))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("body"))
    scored = source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, score double")
    return scored.withColumnRenamed("id", id_column)
