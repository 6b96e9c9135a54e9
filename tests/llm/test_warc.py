"""WARC archives: exact round trips, whatever the ranges. Pages are made up for the test."""

import gzip
import io
import random
import tempfile

from rivulet.llm.warc import payload_digest, read_archives, read_record, records_starting_in, write_archives, write_record

DATE = "2024-01-01T00:00:00Z"


def test_every_record_belongs_to_exactly_one_range():
    rng = random.Random(1)
    payloads = [rng.randbytes(rng.choice([0, 10, 3000])) + b"\x1f\x8b\x08" * 5 for _ in range(60)]
    payloads.append(gzip.compress(b"not a record") + b"\r\n\r\n")
    archive = b"".join(write_record(i, "http://x/\r\ny", p, None, DATE) for i, p in enumerate(payloads))
    for size in (7, 100, 4096, len(archive)):
        found = [
            read_record(record)
            for start in range(0, len(archive), size)
            for record in records_starting_in(io.BytesIO(archive), start, min(start + size, len(archive)))
        ]
        assert [(r.page, r.payload) for r in found] == [(str(i), p) for i, p in enumerate(payloads)]


def test_pages_come_back_and_repeats_become_revisits(spark):
    html = [None, "", "<p>é\x00</p>", "<p>é\x00</p>", "long " * 300_000, "same", "same", "same"]
    rows = [(i, f"http://x/{i}" if i % 2 else None, text, "clash", "clash") for i, text in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, id string, payload string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    archives = write_archives(pages.repartition(3), f"{folder}/all", DATE)
    found = {int(r.page): r for r in read_archives(archives, range_bytes=500).collect()}
    assert len(found) == len(html)
    first = {}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        keeper = first.setdefault(payload, i)
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), payload_digest(payload))
        assert found[i].kind == ("response" if keeper == i else "revisit")
        assert found[i].refers_to == (None if keeper == i else str(keeper))
        assert bytes(found[i].payload) == (payload if keeper == i else b"")
    larger = write_archives(pages, f"{folder}/larger", DATE, min_revisit_bytes=5)
    kinds = {int(r.page): r.kind for r in read_archives(larger).collect()}
    assert [i for i, kind in kinds.items() if kind == "revisit"] == [3]
    assert read_archives(write_archives(pages.limit(0), f"{folder}/none", DATE)).count() == 0


def test_pages_without_an_id_come_back_without_one(spark):
    rows = [(None, "a"), (4, "a"), (None, "a"), (None, "b"), (None, "b"), (None, None)]
    pages = spark.createDataFrame([(i, None, t) for i, t in rows], "page_id long, url string, html string")
    archives = write_archives(pages, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/all", DATE)
    found = read_archives(archives, range_bytes=200, max_tasks=2).collect()
    told = sorted((r.page or "", r.kind, r.refers_to or "", bytes(r.payload)) for r in found)
    assert told == sorted(
        [("4", "response", "", b"a"), ("", "response", "", b"")] + 2 * [("", "revisit", "4", b""), ("", "response", "", b"b")]
    )
