"""Quality and toxicity scores on held-out documents, and on odd ones."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest

from rivulet.llm import quality, toxicity
from rivulet.llm.queries import quality_scores, toxicity_scores
from rivulet.tables import read_table

SCHEMA = "doc_id long, text string, id string, score string, body string"


def held_out_results(spark, tables, scores, label):
    labels = {r.doc_id: r[label] for r in read_table(spark, tables, "labels").collect()}
    rows = scores(spark, tables).collect()
    assert len(rows) == read_table(spark, tables, "documents").count()
    assert all(0 <= r.score <= 1 for r in rows)
    kept = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    return np.array([r.predicted for r in kept]), np.array([labels[r.doc_id] for r in kept])


def test_quality_of_held_out_documents(spark, tables):
    predicted, label = held_out_results(spark, tables, quality_scores, "quality")
    assert (predicted == label).mean() > 0.95
    assert (predicted[label == 0] == 0).mean() > 0.9


def test_toxicity_of_held_out_documents(spark, tables):
    predicted, label = held_out_results(spark, tables, toxicity_scores, "toxic")
    assert (predicted == label).mean() > 0.9
    assert label[predicted == 1].mean() > 0.8


@pytest.mark.parametrize("operator,score", [(quality, quality.score_quality), (toxicity, toxicity.score_toxicity)])
def test_odd_documents_and_labels(spark, operator, score):
    texts = [None, "", " ", "word " * 200_000, "a", "a", "\u0000 é"]
    docs = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA)
    source = docs.selectExpr("doc_id as id", "text as body")
    labels = [(0, 1), (3, 0), (4, None), (5, 1), (5, 0), (None, 1), (99, 1)]
    for known in (labels, labels[:1], []):
        model = operator.fit(source, spark.createDataFrame(known, "id long, label int"))
        found = {r.doc_id: r.score for r in score(docs, model).collect()}
        assert set(found) == set(range(len(texts))) and all(0 <= s <= 1 for s in found.values())
        assert found[0] == found[1] == found[2] and found[4] == found[5]
        assert score(docs.limit(0), model).count() == 0


def test_quality_tells_texts_apart_by_their_words_alone():
    rng = np.random.default_rng(6)
    labels = np.arange(400) % 2
    # made-up sentences of the same form; good and bad ones share half of their words
    texts = []
    for label in labels:
        lists = np.where(rng.random(40) < 0.5, 0, label)
        words = [f"{'xy'[own]}{chr(97 + a)}{chr(97 + b)}" for own, (a, b) in zip(lists, rng.integers(0, 10, (40, 2)))]
        texts.append(" ".join(words).capitalize() + ".")
    weights = quality.term_weights(pa.array(texts))
    model = quality.Neighbours.fit(weights[:300], labels[:300], dimensions=64, votes=15, sharpness=8)
    assert ((model.score(weights[300:]) >= 0.5) == labels[300:]).mean() > 0.9


def test_neighbour_votes_match_plain_cosines():
    texts = pa.array(["Aa bb. cc", "XX!! YY!!", "a | b | c", "d e f g", "Q1 | r"])
    weights, labels = quality.term_weights(texts), np.array([1, 0, 0, 1, 0])
    model = quality.Neighbours.fit(weights, labels, dimensions=5, votes=2, sharpness=2)
    space = weights @ model.projection
    for own, score in zip(space, model.score(weights), strict=True):
        cosines = [max(0, own @ v / np.linalg.norm(own) / np.linalg.norm(v)) for v in space]
        near = sorted(range(5), key=lambda i: -cosines[i])[:2]
        vote = sum(cosines[i] ** 2 * labels[i] for i in near) + 1e-3 * labels.mean()
        assert score == pytest.approx(vote / (sum(cosines[i] ** 2 for i in near) + 1e-3), abs=1e-4)


def test_main_axes_match_a_full_decomposition():
    rows = np.random.default_rng(3).standard_normal((300, 90)).astype(np.float32) / np.arange(1, 91, dtype=np.float32)
    axes = quality._main_axes(rows.T @ rows, 12)
    expected = np.linalg.eigh(rows.T @ rows)[1][:, ::-1][:, :12]
    assert np.allclose(axes @ axes.T, expected @ expected.T, atol=1e-4)
    assert quality._main_axes(np.zeros((5, 5), np.float32), 12).shape == (5, 5)


def test_fitting_a_few_documents_takes_little_memory():
    code = """
import resource
import numpy as np
from rivulet.llm import quality
weights = np.random.default_rng(1).random((200, quality.TERMS), np.float32) ** 9
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
quality.Neighbours.fit(weights, np.arange(200) % 2, 64, 15, 8.0)
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    assert int(done.stdout) < 200  # MB
