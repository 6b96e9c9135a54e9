"""Hard negatives against a search of all pairs, and the limits of one-bit codes."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.bit_codes import Codes, Query, rotated
from rivulet.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, row string, anchor string, score string"


@pytest.mark.parametrize("size", [1, 3, 64, 100, 768])
def test_limits_hold_every_inner_product(size):
    rng = np.random.default_rng(size)
    rows = np.rint(rng.normal(size=(200, size)) * rng.choice([0, 1, 50, 1e6], (200, 1)))
    assert np.allclose(np.linalg.norm(rotated(rows), axis=1), np.linalg.norm(rows, axis=1))
    codes = Codes.of(rows)
    for query in (*rows[:20], 3 * rows[30], -rows[40]):
        low, high = Query.of(query).limits(codes)
        assert (low <= rows @ query).all() and (rows @ query <= high).all()
    if size >= 64:  # and they say something about a vector's own product
        low, _ = Query.of(rows[np.argmax((rows**2).sum(axis=1))]).limits(codes)
        assert low.max() > 0


def all_pairs(rows, positives=5, negatives=3):
    rows = [r for r in rows if None not in r[:3] and None not in r[1] and all(map(math.isfinite, r[1]))]
    whole = {r[0]: [math.floor(256 * x) for x in r[1]] for r in rows}
    label = {r[0]: r[2] for r in rows}
    for anchor in (i for i in whole if i % 5 == 0):
        score = {i: sum(x * y for x, y in zip(whole[anchor], v)) for i, v in whole.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for near in [i for i in order if label[i] == label[anchor]][:positives]:
            fit = [i for i in order if label[i] != label[anchor] and 50 * score[near] <= 100 * score[i] <= 95 * score[near]]
            for rank, other in enumerate(fit[:negatives], 1):
                yield anchor, near, rank, other, score[near], score[other]


def test_same_as_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = []
    for i in range(400):
        vector = centres[rng.integers(4)] + rng.normal(size=6) * 0.7
        rows.append((i, vector.round(1).tolist(), int(rng.integers(5)), "", "", "", ""))  # rounding makes ties
    rows += [(1000 + i, rows[0][1], i % 3, None, None, None, None) for i in range(60)]  # copies
    rows += [
        (2000, None, 1, "", "", "", ""),
        (2005, rows[1][1], None, "", "", "", ""),
        (None, rows[1][1], 1, "", "", "", ""),
        (2010, [math.nan] * 6, 1, "", "", "", ""),
        (2015, [None] + [0.5] * 5, 1, "", "", "", ""),
        (2020, [math.inf] * 6, 1, "", "", "", ""),
        (2025, [0.0] * 6, 1, "", "", "", ""),
        (2030, [1.0], 1, "", "", "", ""),
        (2035, [], 1, "", "", "", ""),
    ]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    want = sorted(all_pairs(rows))
    for options in ({}, {"anchor_bytes": 20_000}):  # the anchors in one part, then in several
        found = hard_negatives(table.unionAll(table.limit(50)), F.col("vec_id") % 5 == 0, **options)
        assert sorted(map(tuple, found.collect())) == want


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("vec_id") % 5 == 0).count() == 0
