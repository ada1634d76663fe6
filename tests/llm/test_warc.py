"""Archives are read back as written, and the merged index is in order."""

from __future__ import annotations

import base64
import datetime
import hashlib
import random

import pytest

from tillwright.llm import warc
from tillwright.sources.sinks import new_folder

SCHEMA = "page_id long, url string, html string, captured_at timestamp, payload string"


def captures(spark, rows, **options):
    pages = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)
    path = new_folder(spark, "archives")
    warc.write_archives(pages.repartition(3), path, records_per_file=7)
    return warc.merge_index(warc.index_runs(spark, path), **options).orderBy("key_range", "position").collect()


@pytest.mark.parametrize("range_lines", [100_000, 9])
def test_round_trip(spark, monkeypatch, range_lines):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    at = datetime.datetime(2024, 1, 1)
    r = random.Random(1)
    urls = ["http://a.example.com/x?q=1", "https://www.example.com:8080/", "http://b.example.org/ü ü", None, "not a url"]
    html = ["<p>é</p>", "", None, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "line\n" * 30_000, "z"]
    rows = [(i, r.choice(urls), html[i % 6] if i % 2 else f"own {i}", at + datetime.timedelta(days=r.randrange(9)))
            for i in range(50)] + [(60, "http://a.example.com/", "only", None)]
    found = captures(spark, rows, range_lines=range_lines)
    assert len({x.key_range for x in found}) == 1 if range_lines > 100 else len({x.key_range for x in found}) > 1
    last = {h or "": i for i, _, h, _ in rows}
    by_id = {x.page_id: x for x in found}
    assert len(by_id) == len(found) == len(rows)
    for page_id, _, text, _ in rows:
        x, payload = by_id[page_id], (text or "").encode()
        assert x.payload_bytes == len(payload)
        assert x.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = last[text or ""]
        assert (x.record_type, x.refers_to) == (("response", None) if first == page_id else ("revisit", first))
    keys = [(x.url_key, x.captured_at) for x in found]
    assert keys == sorted(keys)


def test_no_pages_and_missing_id(spark):
    assert captures(spark, []) == []
    row, = captures(spark, [(None, None, None, None)])
    assert (row.page_id, row.payload_bytes, row.record_type, row.refers_to) == (None, 0, "response", None)


def test_capture_times_are_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        pages = spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string").selectExpr(
            "*", "timestamp_seconds(1704067200) as captured_at")
        path = new_folder(spark, "archives")
        warc.write_archives(pages, path)
        assert [x.captured_at for x in warc.merge_index(warc.index_runs(spark, path)).collect()] == ["20240101000000"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_merge_of_any_number_of_runs():
    r = random.Random(2)
    for k in range(12):
        runs = [sorted(str(r.randrange(50)) for _ in range(r.randrange(8))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_url_keys():
    assert warc.url_key("https://www.Example.com/A?b=C") == "com,example)/a?b=c"
    assert warc.url_key("http://a.b.org:81") == "org,b,a:81)/"
