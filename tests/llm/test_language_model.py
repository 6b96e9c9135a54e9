"""The language model against exact counts, a probability sum, and held-out text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rivulet.llm.language_model import fit, read_tokens, score_texts

SCHEMA = "doc_id long, text string, id string, count string"


def made_up_docs(rng, count):
    """Sentences in which some words follow others; made up for the test."""
    docs = []
    for _ in range(count):
        words = ["w0"]
        for _ in range(rng.randrange(5, 60)):
            last = int(words[-1][1:])
            words.append(f"w{(last * 7 + 1) % 50}" if rng.random() < 0.6 else f"w{int(rng.paretovariate(0.7)) % 3000}")
        docs.append(" ".join(words))
    return docs + [None, "", " \n", "Ä b\x1fc B", "new " * 300]


def test_base_scores_match_plain_counts_on_both_paths(spark):
    rows = [(i, t, "", "") for i, t in enumerate(made_up_docs(random.Random(1), 200))]
    docs = spark.createDataFrame(rows, SCHEMA)
    tokens = {
        i: re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for i, t, *_ in rows
    }
    counts = Counter(w for i, line in tokens.items() if i % 4 for w in line)
    total, distinct = sum(counts.values()), len(counts)
    results = []
    for limits in ({}, {"frequent": 1, "vocabulary": 20, "part_tokens": 500}, {"frequent": 1, "part_tokens": 500}):
        found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 4 != 0, **limits).collect()}
        assert len(found) == len(rows)
        for i, line in tokens.items():
            base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in line)
            assert found[i].base_score == pytest.approx(base)
            known = sum(counts[w] > 0 for w in line)
            assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(line), known, total)
        results.append(found)
    for i in tokens:  # sending bigrams to tasks or counting them there is the same
        assert results[0][i].score == pytest.approx(results[2][i].score)
        assert results[0][i].score == pytest.approx(results[1][i].score)  # so is the vocabulary's size


def test_probabilities_of_all_next_tokens_sum_to_one(spark):
    texts = made_up_docs(random.Random(2), 150)
    docs = spark.createDataFrame([(t,) for t in texts], "body string")
    model = fit(docs, vocabulary=30)
    assert model.words.size == 30 and abs(model.weights.sum(axis=1) - 1).max() < 1e-9
    read = read_tokens(pa.array(texts))
    counts, size = np.bincount(read.codes), len(read.distinct)
    before = np.concatenate([[size - 1], read.codes[:-1]])  # the last distinct token is the end of a text
    after = np.bincount(before * size + read.codes, minlength=size * size).reshape(size, size)
    for context in range(size):
        contexts = np.full(size + 1, counts[context])
        chances = 10 ** model.log_probability(contexts, np.append(after[context], 0), np.append(counts, 0))
        assert chances.sum() == pytest.approx(1)
    none = np.zeros(size + 1, np.int64)
    assert (10 ** model.log_probability(none, none, np.append(counts, 0))).sum() == pytest.approx(1)


def test_model_beats_unigrams_on_held_out_text(spark):
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(made_up_docs(random.Random(3), 600)[:600])], SCHEMA)
    unseen = score_texts(docs, F.col("doc_id") % 5 != 0).filter("doc_id % 5 = 0")
    score, base = unseen.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.8 * base


def test_without_rows_or_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "", ""), (2, None, "", "")], SCHEMA)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    found = {r.doc_id: (r.n_tokens, r.n_known, r.base_score) for r in score_texts(docs, F.lit(False)).collect()}
    assert found == {1: (3, 0, 0.0), 2: (1, 0, 0.0)}
