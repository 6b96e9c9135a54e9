"""Exact and near copies against plain, exhaustive versions on small made-up texts."""

import hashlib
import random
import re

import duckdb
import pytest
import xxhash
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.exact_dedup import build_index, exact_groups, grow_directory
from rivulet.llm.queries import EXACT_COPIES_SQL, exact_copies
from rivulet.llm.simhash import fingerprint, near_duplicates
from tests.compare import assert_same

SCHEMA = "doc_id long, text string, keep_id string, size string"


def made_up_texts():
    """Copies, white-space variants, nulls, empty and long texts, ties; made up for the test."""
    long_text = "word " * 30_000
    texts = ["a b", "a  b", "a\tb", "a b ", None, "", " ", "é\x1fx", long_text, long_text + "x", "A b"]
    return [(i, t, "clash", "clash") for i, t in enumerate(texts * 2)]


def wanted_groups(rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    return {
        i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }


@pytest.mark.parametrize("key_bits", [64, 1])
def test_exact_groups_match_plain_grouping_even_when_all_keys_collide(spark, key_bits):
    rows = made_up_texts()
    found = exact_groups(spark.createDataFrame(rows, SCHEMA), key_bits=key_bits, capacity=2).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == wanted_groups(rows)
    assert len(found) == len(rows)
    assert (max(r.chain for r in found) > 1) == (key_bits == 1)


def test_exact_copies_match_sql(spark, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
    assert_same(exact_copies(spark, tables), con, EXACT_COPIES_SQL)


def test_exact_groups_of_null_ids_and_of_no_rows(spark):
    rows = [(None, "x", "", ""), (3, "x", "", ""), (None, "y", "", "")]
    found = {(r.doc_id, r.keep_id, r.kept) for r in exact_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(None, 3, False), (3, 3, True), (None, None, True)}
    assert exact_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_stays_of_rows_that_repeat_an_id(spark):
    rows = [(3, "x", "", ""), (3, "x ", "", ""), (3, "x", "", ""), (5, "x", "", ""), (None, "y", "", ""), (None, "y", "", "")]
    found = exact_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((r.text_sha256, r.group_size, r.keep_id) for r in found if r.kept) == sorted(
        (hashlib.sha256(text).hexdigest(), size, keep) for text, size, keep in [(b"x", 3, 3), (b"x ", 1, 3), (b"y", 2, None)]
    )
    assert len(found) == len(rows)


def test_index_is_stored_by_bucket(spark):
    texts = spark.range(500).selectExpr("xxhash64(id) as key", "cast(id as string) as body")
    keyed = texts.selectExpr("key", "sha2(body, 256) as text_sha256", "cast(body as long) as id", "cast(body as long) as row")
    directory = grow_directory(keyed.select("key"), capacity=100, bits=6)
    index = build_index(keyed, texts, directory, directory_bits=6)
    stored = index.groupBy(F.regexp_extract(F.input_file_name(), "bucket=([0-9]+)", 1).cast("int").alias("folder"))
    found = stored.agg(F.min("bucket").alias("low"), F.max("bucket").alias("high"), F.count("*").alias("texts")).collect()
    assert sum(r.texts for r in found) == 500 and len(found) >= 5
    assert all(r.folder == r.low == r.high and r.texts <= 100 for r in found)


def test_directory_splits_only_overfull_buckets(spark):
    # all but one of the keys start with the same bits
    keys = spark.range(1000).selectExpr("id * 4 as key").unionAll(spark.sql("select -1L as key"))
    rows = grow_directory(keys, capacity=100, bits=4).collect()
    assert {(r.slot, r.depth) for r in rows} == {(0, 4), (15, 1)}
    assert len({r.bucket for r in rows}) == 2


def plain_fingerprint(text, size):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_plain_version():
    for text in [None, "", " \n", "One", "One two", "Ünï Ä b c", "a b c d e f a b c", "x\x1fy z  w\x0bq R"]:
        assert fingerprint(text) == plain_fingerprint(text, 3)


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(900)}" for _ in range(400)] for _ in range(12)]
    texts = [None, "", "  "]
    for words in base:
        for edits in (0, 0, 1, 1, 2, 3, 6):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    ids = rng.sample(range(10_000), len(texts))
    found = near_duplicates(spark.createDataFrame([(i, t, "", "") for i, t in zip(ids, texts)], SCHEMA)).collect()
    prints = {i: plain_fingerprint(t, 3) for i, t in zip(ids, texts)}
    root = {i: i for i in ids}
    for _ in ids:  # enough turns for the longest chain
        root = {i: min(root[j] for j in ids if (prints[i] ^ prints[j]).bit_count() <= 2) for i in ids}
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {
        i: (prints[i], root[i]) for i in ids
    }
    assert len(set(root.values())) < len(ids) - 20


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i + 1, i) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 60)]
    found = connected_components(spark.createDataFrame(path + star + [(7, 7), (500, 500)], "a long, b long"))
    want = {i: 100 for i in range(101, 161)} | {i: 1 for i in range(2, 60)}
    assert {r.node: r.root for r in found.collect()} == want
