"""Benchmark leaks: alignment against the textbook recurrence, and planted copies."""

import random

import numpy as np
import pytest

from rivulet.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    benchmark_terms,
    contaminated,
    may_align,
    pair_keys,
    rare_words,
)

DOCS = "doc_id long, text string, item string, score string, seed string"
ITEMS = "item_id long, text string, id string"


def plain_score(passage, item):
    table = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            met = table[i - 1, j - 1] + (MATCH if a == b else MISMATCH)
            table[i, j] = max(0, met, table[i - 1, j] + GAP, table[i, j - 1] + GAP)
    return table.max()


def test_alignment_matches_textbook_recurrence():
    rng = np.random.default_rng(3)
    for _ in range(300):
        passage, item = rng.integers(0, 5, rng.integers(0, 30)), rng.integers(0, 5, rng.integers(1, 12))
        score, start, end = align(passage, item)
        assert round(score * MATCH * len(item)) == plain_score(passage, item)
        assert plain_score(passage[start:end], item) == plain_score(passage, item)


def words(rng, count):
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


def test_finds_copies_and_edited_copies_only(spark):
    rng = random.Random(1)
    items = [words(rng, 40) for _ in range(6)]
    edited = [w if k % 8 else "changed" for k, w in enumerate(items[1])]
    inserted = [x for k, w in enumerate(items[2]) for x in ([w, "more"] if k % 9 == 0 else [w])]
    half = items[3][:15]
    docs = [
        words(rng, 300) + items[0] + words(rng, 20),
        words(rng, 50) + edited + words(rng, 20),
        inserted,
        words(rng, 50) + half + words(rng, 50),
        words(rng, 500),
        words(rng, 5) + items[4] * 60 + items[5],
    ]
    rows = [(i, " ".join(d), "", "", "") for i, d in enumerate(docs)]
    rows += [(6, None, None, None, None), (7, "", "", "", ""), (8, "“" + ", ".join(items[0]).upper(), "", "", "")]
    rows += [(100 + i, " ".join(items[0]), "", "", "") for i in range(300)]  # a passage that many share
    tests = [(i, " ".join(t), "") for i, t in enumerate(items)] + [(9, None, ""), (10, "", ""), (11, "short one", "")]
    found = contaminated(spark.createDataFrame(rows, DOCS), spark.createDataFrame(tests, ITEMS)).collect()
    want = {(0, 0), (1, 1), (2, 2), (5, 4), (5, 5), (8, 0)} | {(100 + i, 0) for i in range(300)}
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    spans = {r.doc_id: (r.start_word, r.end_word) for r in found}
    assert spans[0] == (300, 340)


def test_finds_an_edited_copy_that_many_documents_share(spark):
    rng = random.Random(4)
    item = words(rng, 42)
    edited = " ".join(w if k % 7 else "changed" for k, w in enumerate(item))
    rows = [(0, " ".join(item), "", "", "")] + [(i, edited, "", "", "") for i in range(1, 31)]
    found = contaminated(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(1, " ".join(item), "")], ITEMS))
    assert sorted(r.doc_id for r in found.collect()) == list(range(31))


@pytest.mark.parametrize("common_items", [0, 2, 1000])
def test_search_matches_aligning_all_pairs(spark, common_items):
    rng = random.Random(8)
    phrase = "which of the following is true".split()
    items = [phrase + words(rng, rng.randrange(0, 14)) for _ in range(40)] + [["the"] * 6, ["a", "b"]]
    docs = [words(rng, 3) + phrase + words(rng, 12) for _ in range(20)]
    for item in items:
        own = [w if rng.random() < 0.85 else "changed" for w in item]
        docs.append(words(rng, 9) + own + words(rng, 9))
    found = contaminated(
        spark.createDataFrame([(i, " ".join(d), "", "", "") for i, d in enumerate(docs)], DOCS),
        spark.createDataFrame([(i, " ".join(t), "") for i, t in enumerate(items)], ITEMS),
        common_items=common_items,
    )
    code = {w: n for n, w in enumerate({w for text in docs + items for w in text})}

    def seeds(text):
        return {tuple(text[k : k + 4]) for k in range(len(text) - 3)}

    want = {
        (i, j)
        for i, doc in enumerate(docs)
        for j, item in enumerate(items)
        if seeds(doc) & seeds(item)
        and plain_score(np.array([code[w] for w in doc]), np.array([code[w] for w in item])) >= MATCH * len(item) / 2
    }
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_a_common_phrase_does_not_pair_all_documents_with_all_items(spark):
    rng = random.Random(9)
    phrase = "which of the following is true"
    texts = [f"{phrase} {' '.join(words(rng, 20))}" for _ in range(600)]
    terms = benchmark_terms(spark.createDataFrame(enumerate(texts), "item long, item_text string"), 4)
    seeds = terms.selectExpr("item", "explode(seeds) as seed").distinct()
    common = seeds.groupBy("seed").count().filter("count > 8").select("seed")
    keys = pair_keys(seeds, common, rare_words(terms, 0.5))
    assert keys.groupBy("key").count().agg({"count": "max"}).first()[0] < 20


def test_pairs_left_unaligned_could_not_reach_the_score():
    rng = np.random.default_rng(5)
    for _ in range(300):
        passage, item = rng.integers(0, 12, rng.integers(0, 12)), rng.integers(0, 12, rng.integers(1, 12))
        assert may_align(passage, item, 0.5) or align(passage, item)[0] < 0.5


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e", "", "", "")], DOCS), spark.createDataFrame([], ITEMS)
    assert contaminated(docs, items).count() == 0
    assert contaminated(docs.limit(0), items).count() == 0
