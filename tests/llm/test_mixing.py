"""Source mixing: quotas against one-by-one seats, targets against repeated resharing."""

import random

from rivulet.llm.mixing import highest_quotients, mix_sources

SCHEMA = "doc_id long, text string, source string, size string, name string, shard string"


def test_quotas_match_seats_given_one_by_one():
    rng = random.Random(2)
    for _ in range(300):
        weights = [rng.choice([0, 1, 2, 3, 10, 500.5]) * rng.random() for _ in range(rng.randrange(1, 9))]
        seats = rng.randrange(0, 60)
        held = [0] * len(weights)
        for _ in range(seats if sum(weights) else 0):
            best = max(range(len(weights)), key=lambda i: weights[i] / (2 * held[i] + 1))
            held[best] += 1
        assert highest_quotients(weights, seats) == held


def reshared(sizes, weights=(5, 2, 1)):
    """Targets by repeated resharing of what is above three times a source's size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / free for s in names}
        above = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = []
    for source, docs in [("a", 30), ("b", 900), (None, 40), ("Ω", 5), ("B", 300), ("empty", 2)]:
        for _ in range(docs):
            words = 0 if source == "empty" else rng.choice([0, 3, 50, 700])
            rows.append((len(rows), " \n".join(["x"] * words), source, "", "", ""))
    rows.append((len(rows), None, "a", None, None, None))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = mix_sources(docs, shard_words=20_000).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(rows)))
    source_of = {r[0]: r[2] for r in rows}
    sizes, taken = {}, {}
    for r in found:
        source = source_of[r.doc_id]
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
        assert 0 <= r.taken <= 3 * r.size
    want = reshared(sizes)
    assert any(abs(want[s] - 3 * sizes[s]) < 1e-6 for s in want if sizes[s])  # a source that fills up
    for r in found:
        assert abs(r.target - want[source_of[r.doc_id]]) < 1e-6 * max(1, r.target)
        assert r.source_size == sizes[source_of[r.doc_id]]
    for source in sizes:
        shards = sizes[source] // 20_000 + 1
        assert abs(taken[source] - want[source]) <= 4 * 64 * shards  # a block a shard in each pass
    again = mix_sources(docs.repartition(3), shard_words=20_000).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in found}


def test_mix_of_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
