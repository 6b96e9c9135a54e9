"""Text quality by a vote of the nearest labelled documents in a latent-semantic space."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.labelled import labelled_sample

SHAPES = 509  # shape buckets; as many for pairs of neighbouring shapes
WORDS = 2039  # buckets of words, without case and signs at their ends
TERMS = 2 * SHAPES + 1 + WORDS
_ROWS = 512
_WEIGHED = pa.schema({"id": pa.string(), "terms": pa.binary(), "weights": pa.binary(), "label": pa.int32()})
_MODEL = ["projection", "vectors", "labels"]

#: What each byte of UTF-8 text counts as: small letter, capital, digit, or the sign itself.
_CLASSES = np.frombuffer(
    bytes(
        ord("a") if 97 <= c <= 122 or c >= 128 else ord("A") if 65 <= c <= 90 else ord("0") if 48 <= c <= 57 else c
        for c in range(256)
    ),
    np.uint8,
)


def written_shapes(texts: pa.Array) -> pa.Array:
    """How the texts are written: runs of small letters, capitals, digits or one sign become one.

    White space still separates the same number of words.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    classes = _CLASSES[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]] if data else _CLASSES[:0]
    offsets = offsets - offsets[0]
    kept = np.ones(len(classes), bool)
    kept[1:] = classes[1:] != classes[:-1]
    kept[offsets[:-1][offsets[:-1] < len(classes)]] = True
    ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(classes[kept]))


def term_weights(texts: pa.Array) -> np.ndarray:
    """A row of TERMS weights per text: shares of words, word shapes, shape pairs and repeated words."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    owner = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    owner = owner[filled.to_numpy(zero_copy_only=False)]
    coded = words.filter(filled).dictionary_encode()
    word = coded.indices.to_numpy()
    plain = pc.ascii_trim(pc.ascii_lower(coded.dictionary), characters=string.punctuation)
    word_of = np.array([crc32(w.encode()) % WORDS for w in plain.to_pylist()], np.int64)
    shapes = pc.ascii_split_whitespace(written_shapes(texts)).flatten()
    shapes = shapes.filter(pc.greater(pc.binary_length(shapes), 0)).dictionary_encode()
    shape_of = np.array([crc32(s.encode()) % SHAPES for s in shapes.dictionary.to_pylist()], np.int64)
    shape = shape_of[shapes.indices.to_numpy()]
    together = owner[1:] == owner[:-1]
    pair = SHAPES + (shape[:-1] * 31 + shape[1:]) % SHAPES
    repeat = together & (word[1:] == word[:-1])
    term = np.concatenate([shape, pair[together], np.full(repeat.sum(), 2 * SHAPES), 2 * SHAPES + 1 + word_of[word]])
    row = np.concatenate([owner, owner[1:][together], owner[1:][repeat], owner])
    counts = np.bincount(row * TERMS + term, minlength=len(texts) * TERMS).reshape(len(texts), TERMS)
    return np.sqrt(counts / np.maximum(1, np.bincount(owner, minlength=len(texts)))[:, None]).astype(np.float32)


class Neighbours(NamedTuple):
    """Labelled documents as unit vectors, and how to bring others into their space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: int
    sharpness: float

    @classmethod
    def fit(cls, weights: np.ndarray, labels: np.ndarray, dimensions: int, votes: int, sharpness: float) -> Neighbours:
        seen = (weights > 0).sum(axis=0)
        rarity = np.log((1 + len(weights)) / (1 + seen)).astype(np.float32) + 1
        together = np.zeros((weights.shape[1],) * 2, np.float32)
        for at in range(0, len(weights), _ROWS):
            scaled = _unit(weights[at : at + _ROWS] * rarity)
            together += scaled.T @ scaled
        projection = rarity[:, None] * _main_axes(together, dimensions)
        return cls(projection, _unit(weights @ projection), labels.astype(np.float32), votes, sharpness)

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by cosine similarity.

        A weak vote for the overall share decides where there is no similar document.
        """
        usual = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(weights), usual)
        near = _unit(weights @ self.projection) @ self.vectors.T
        if len(self.labels) > self.votes:
            chosen = np.argpartition(-near, self.votes, axis=1)[:, : self.votes]
        else:
            chosen = np.tile(np.arange(len(self.labels)), (len(weights), 1))
        similarity = np.clip(np.take_along_axis(near, chosen, axis=1), 0, 1).astype(np.float64) ** self.sharpness
        return ((similarity * self.labels[chosen]).sum(axis=1) + 1e-3 * usual) / (similarity.sum(axis=1) + 1e-3)


def _main_axes(together: np.ndarray, count: int, rounds: int = 300) -> np.ndarray:
    """Eigenvectors of the ``count`` largest eigenvalues of a symmetric matrix, as columns.

    Twice as many vectors are multiplied by the matrix and straightened until the wanted ones stay
    as they are. A full decomposition would need ten times the memory of the matrix.
    """
    start = np.random.default_rng(0).standard_normal((len(together), min(2 * count, len(together))), np.float32)
    axes = np.linalg.qr(start)[0]
    for _ in range(rounds):
        moved = together @ axes
        values, turn = np.linalg.eigh(axes.T @ moved)
        values, turn = values[::-1][:count], turn[:, ::-1][:, :count]
        found = axes @ turn
        if np.linalg.norm(moved @ turn - found * values, axis=0).max() <= 1e-6 * values[0]:
            break
        axes = np.linalg.qr(moved)[0]
    return found


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 8192,
    dimensions: int = 64,
    votes: int = 15,
    sharpness: float = 8.0,
) -> Neighbours:
    """Learn from at most ``max_labelled`` labelled documents (``id``, ``body``; ``id``, ``label``).

    Tasks weigh the terms, and one of them fits the model from those weights: at most 12 KB a document,
    so ``max_labelled`` bounds its memory. Only the model reaches the driver, about 3 MB with these
    defaults.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _ROWS):
                batch = whole.slice(at, _ROWS)
                rows = [(np.flatnonzero(row), row) for row in term_weights(batch.column("body"))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").cast(pa.string()),
                        pa.array([terms.astype(np.uint16).tobytes() for terms, _ in rows], pa.binary()),
                        pa.array([row[terms].tobytes() for terms, row in rows], pa.binary()),
                        batch.column("label"),
                    ],
                    ["id", "terms", "weights", "label"],
                )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema=_WEIGHED)
        rows = rows.sort_by([(name, "ascending") for name in ("id", "terms", "weights")])
        weights = np.zeros((len(rows), TERMS), np.float32)
        for own, terms, values in zip(weights, rows["terms"], rows["weights"], strict=True):
            own[np.frombuffer(terms.as_buffer(), np.uint16)] = np.frombuffer(values.as_buffer(), np.float32)
        model = Neighbours.fit(weights, rows["label"].to_numpy(), dimensions, votes, sharpness)
        parts = [part.astype(np.float32).tobytes() for part in (model.projection, model.vectors, model.labels)]
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary()) for part in parts], _MODEL)

    weighed = labelled_sample(docs, labels, max_labelled).mapInArrow(weigh, "id string, terms binary, weights binary, label int")
    learned = weighed.repartition(1).mapInArrow(learn, ", ".join(f"{part} binary" for part in _MODEL)).first()
    parts = [np.frombuffer(part, np.float32) for part in learned or (bytes(4 * TERMS * dimensions), b"", b"")]
    return Neighbours(parts[0].reshape(TERMS, -1), parts[1].reshape(len(parts[2]), -1 if len(parts[2]) else 0), parts[2], votes, sharpness)


def score_quality(docs: DataFrame, model: Neighbours, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1, higher: better) of every document.

    Every document is compared with all of the model's vectors, in blocks. Null and empty texts
    get the share of good documents among the labelled ones. Rows that repeat an id are
    scored one by one. Other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _ROWS):
                batch = whole.slice(at, _ROWS)
                scores = known.value.score(term_weights(batch.column("body")))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("body"))
    scored = source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, score double")
    return scored.withColumnRenamed("id", id_column)
