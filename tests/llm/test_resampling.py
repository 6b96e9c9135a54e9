"""Importance resampling against counting and sorting in one place."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from rivulet.llm.resampling import importance_sample

SCHEMA = "doc_id long, text string, score string, rank string, id string, features string"


def buckets(text: str | None, longest: int, count: int) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [crc32(run.encode()) % count for run in runs]


def drawn_in_one_place(rows, target, longest, count, percent, min_words):
    raw = Counter(b for row in rows for b in buckets(row[1], longest, count))
    wanted = Counter(b for text in target for b in buckets(text, longest, count))
    raw_all, wanted_all = raw.total() + count, wanted.total() + count
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * raw_all / ((raw[b] + 1) * wanted_all))) for b in range(count)]
    scored = []
    for doc_id, text, *_ in rows:
        own = buckets(text, longest, count)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        chance = (int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log(chance)))
        scored.append([doc_id, len(own), weight, score, None])
    fit = [s for s, row in zip(scored, rows) if s[0] is not None and len(buckets(row[1], 1, count)) >= min_words]
    for rank, row in enumerate(sorted(fit, key=lambda s: (-s[3], s[0]))[: percent * len(fit) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, scored), key=str)


def test_same_as_in_one_place(spark):
    rng = random.Random(6)
    rare, common = ["Éa", "naïve", "x1", "ZZ", "日本"], ["the", "a", "Of", "it's", "e-mail"]
    rows = []
    for i in range(700):
        words = [rng.choice(rng.choice([rare, common])) for _ in range(rng.choice([0, 1, 4, 5, 30]))]
        rows.append((i, rng.choice([" ", "\n", "--", "\t!"]).join(words), "", "", "", ""))
    rows += [(700, None, *"abcd"), (701, " .,\x00 ", *"abcd"), (None, "a b c d e f", *"abcd"), (702, "Wort " * 60_000, *"abcd")]
    rows += rows[:3]
    target = [" ".join(rng.choices(rare, k=40)) for _ in range(5)] + [None, ""]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, count in ((1, 10_000), (3, 50)):
        found = importance_sample(docs, wanted, longest=longest, buckets=count, percent=30, min_words=5)
        assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted(map(tuple, found.collect()), key=str) == drawn_in_one_place(rows, target, longest, count, 30, 5)


def test_no_documents_or_no_target(spark):
    docs, none = spark.createDataFrame([(1, "a b", *"abcd")], SCHEMA), spark.createDataFrame([], SCHEMA)
    assert importance_sample(none, docs).count() == 0
    assert importance_sample(docs, none, min_words=1, percent=100).first()["rank"] == 1
