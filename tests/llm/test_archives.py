"""Archives: an exact round trip, and the order of the merged index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import heapq
import random
import uuid

import pytest
from pyspark.sql import functions as F

from lotledger.llm import archives


def test_round_trip(spark, tmp_path):
    # Made-up pages, some of which look like WARC records themselves.
    nasty = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(5, "http://www.B.example/x y", "é" * 9), (2, "http://a.b.example:80/p?q#f", nasty), (3, None, None), (4, "http://b.example/x", "é" * 9), (9, "x", ""), (7, "//c", "z" * 70_000), (8, "http://a.b.example/p?q", "\n")]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, id int").repartition(3)
    path = f"{tmp_path}/{uuid.uuid4().hex}"
    archives.write_archives(table, path, "page_id", "url", "html", F.timestamp_seconds("page_id"), records_per_file=2)
    rows = archives.merged_index(archives.read_archives(spark, path)).collect()

    payloads = {i: (html or "").encode() for i, _, html in pages}
    assert sorted(int(r["record_id"]) for r in rows) == sorted(payloads)
    for r in rows:
        i = int(r["record_id"])
        last = max(k for k, p in payloads.items() if p == payloads[i])
        assert (r["record_type"], r["refers_to"]) == (("response", None) if last == i else ("revisit", str(last)))
        assert r["payload_bytes"] == len(payloads[i])
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payloads[i]).digest()).decode()
    order = [(r["url_key"], r["captured_at"], r["record_id"]) for r in rows]
    assert order == sorted(order)

    stored = {}
    for file in tmp_path.glob("*/*.gz"):
        for _, headers, block in archives.read_records(file.read_bytes()):
            if headers["warc-type"] == "response":
                stored[int(headers["warc-record-id"].strip("<>").rpartition(":")[2])] = block.partition(b"\r\n\r\n")[2]
    assert stored == {i: p for i, p in payloads.items() if i not in (4, 3)}


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16])
def test_merging_runs(count):
    rng = random.Random(count)
    runs = [sorted(rng.choices(range(50), k=rng.randint(0, 30))) for _ in range(count)]
    assert list(archives.merge_runs(runs)) == list(heapq.merge(*runs))


def test_damaged_archives_are_errors():
    good = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [(o, b) for o, _, b in archives.read_records(gzip.compress(good + good))] == [(0, b"abc"), (len(good), b"abc")]
    for bad in (good[:-6], b"x" + good):
        with pytest.raises(ValueError):
            list(archives.read_records(gzip.compress(bad)))


def test_url_keys():
    assert archives.url_key("https://www.News.example.org/A?b#c") == "org,example,news)/a?b"
    assert archives.url_key("http://u@h.example:8080") == "example,h)/"
    assert archives.url_key("about:blank") == "about:blank"


def test_no_pages(spark, tmp_path):
    path = f"{tmp_path}/{uuid.uuid4().hex}"
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path, "page_id", "url", "html", F.lit(None).cast("timestamp"))
    assert archives.merged_index(archives.read_archives(spark, path)).count() == 0
