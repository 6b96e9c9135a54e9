"""Boundary values of the row-level operators."""

from __future__ import annotations

import datetime as dt

from rivulet import schemas
from rivulet.functions.records import parse_json
from rivulet.operators import logs, quality


def test_json_parsing_keeps_rows(spark):
    # Made-up message bodies, including deliberately broken ones.
    values = ['{"user_id": "u1", "compliment_count": 2, "extra": 1}', '{"user_id": 7, "compliment_count": "2"}', "junk", "[1,2]", "", None, '{"user_id": "tr']
    df = spark.createDataFrame([(v.encode() if v is not None else None,) for v in values], "value binary")
    got = [tuple(r) for r in df.select(parse_json("value", schemas.TIP).alias("j")).select("j.user_id", "j.compliment_count").collect()]
    assert got == [("u1", 2), ("7", None), (None, None), (None, None), (None, None), (None, None), (None, None)]


def test_tip_reject_reasons(spark):
    # Made-up message bodies, including deliberately broken ones.
    values = [None, "", "null", "[1]", '{"text": "x"}', '{"user_id": 5}', '{"user_id": null}', '{"user_id": "ok"}', '{"user_id": "t']
    df = spark.createDataFrame([(v.encode() if v is not None else None,) for v in values], "value binary")
    got = [r["reason"] for r in quality.check_tip_records(df).collect()]
    assert got == ["empty", "empty", "malformed", "malformed", "no_user", "no_user", "no_user", None, "malformed"]


def test_invoice_reject_reasons(spark):
    rows = [
        ("12", "1.50", "2024-03-01 10:00:00"),
        ("-3", "0", "3/1/2024 9:05"),
        (" 6", "1.50", "2024-03-01 10:00:00"),
        ("1.0", "x", "soon"),
        ("2", "1,50", "2024-03-01 10:00:00"),
        ("2", None, None),
        ("2", "1.5", "2024-02-30 10:00:00"),
        (None, "1", "2024-03-01 10:00:00"),
    ]
    df = spark.createDataFrame(rows, "Quantity string, UnitPrice string, InvoiceDate string")
    got = [r["reason"] for r in quality.check_invoices(df).collect()]
    assert got == [None, None, "quantity", "quantity", "price", "price", "date", "quantity"]


def test_offset_bounds(spark):
    df = spark.createDataFrame([(p, o) for p in (0, 1) for o in range(15)], "partition int, offset long")
    below = sorted(tuple(r) for r in logs.before_offsets(df, 10).collect())
    assert below == [(p, o) for p in (0, 1) for o in range(10)]
    above = sorted(tuple(r) for r in logs.from_offsets(df, {0: 10, 1: 12}).collect())
    assert above == [(0, o) for o in range(10, 15)] + [(1, o) for o in range(12, 15)]
    mapped = sorted(tuple(r) for r in logs.before_offsets(df, {0: 3}).collect())
    assert mapped == [(0, 0), (0, 1), (0, 2)]


def test_preview_skips_copies(spark):
    rows = [(0, o) for o in range(5)] * 3 + [(1, 0)]
    df = spark.createDataFrame(rows, "partition int, offset long")
    got = [tuple(r) for r in logs.first_records(df, 6).collect()]
    assert got == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 4), (1, 0)]
    assert logs.first_records(df, 20).count() == 6


def test_late_records_across_blocks(spark):
    stamps = [0, 100, 50, 700, 120, 800, 10]
    df = spark.createDataFrame(
        [(0, o, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)) for o, s in enumerate(stamps)],
        "partition int, offset long, timestamp timestamp",
    )
    got = sorted((r["offset"], r["behind_us"]) for r in logs.late_records(df, 60_000_000, block_size=2).collect())
    assert got == [(4, 580_000_000), (6, 790_000_000)]


def test_text_fields_keep_numbers_as_written_and_nothing_else(spark):
    long = "x\\u00e9" * 50_000
    cases = [
        ('{"user_id": 1.50, "text": 1e3, "compliment_count": 2}', "1.50", "1e3", 2),
        ('{"user_id":true,"text":[1, "a"],"compliment_count":"2"}', None, None, None),
        ('{"text": {"a": 1}, "user_id": -0}', "-0", None, None),
        ('{"text": "say \\"user_id\\": 5 and \\"text\\": true", "user_id": 10.0}', "10.0", 'say "user_id": 5 and "text": true', None),
        ('{"text": "user_id", "user_id" : null}', None, "user_id", None),
        ('{"text": "%s", "user_id": 7.0}' % long, "7.0", "x\u00e9" * 50_000, None),
    ]
    df = spark.createDataFrame([(n, c[0]) for n, c in enumerate(cases)], "n int, value string")
    parsed = df.select("n", parse_json("value", schemas.TIP).alias("j")).orderBy("n")
    got = [tuple(r) for r in parsed.select("j.user_id", "j.text", "j.compliment_count").collect()]
    assert got == [c[1:] for c in cases]
