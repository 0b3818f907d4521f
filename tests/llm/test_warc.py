"""Archived pages read back whole and found by their URLs."""

import base64
import glob
import gzip
import hashlib
import random

import pytest

from rowsmith.llm import warc

SCHEMA = "page_id long, url string, html string, payload string, key string"


def _expected(rows, least=0):
    groups = {}
    for page, url, html, *_ in rows:
        groups.setdefault(html or "", []).append(page)
    out = []
    for page, url, html, *_ in rows:
        data = (html or "").encode()
        largest = max((p for p in groups[html or ""] if p is not None), default=None)
        refers = largest if largest is not None and page != largest and len(data) >= least else None
        out.append((page, url, "response" if refers is None else "revisit", len(data),
                    base64.b32encode(hashlib.sha1(data).digest()).decode(), refers, None if refers is not None else html or ""))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    # Made-up pages: shared and empty payloads, odd URLs, one URL with many captures, repeated rows, a page without id.
    rnd = random.Random(4)
    urls = ["http://www.Example.com/a?b=1#c", "https://user@example.com:8080/", "not-a-url", "", None, "http://é.org/ü",
            "http://example.com", "ftp://a.b/"]
    htmls = [None, "", "same", "<p>é</p>\r\n\r\nWARC/1.1\r\n", "x" * 200_000]
    rows = [(n, rnd.choice(urls), rnd.choice(htmls) if n % 3 else f"page {n}", "clash", "clash") for n in range(1500)]
    rows += [(n, "http://hot.example.com/", f"hot {n}", "", "") for n in range(2000, 5000)]
    return rows + [rows[0], rows[1], (None, "http://a.b/", "same", "", ""), (None, None, "alone", "", "")]


@pytest.mark.parametrize("least", [0, 5])
def test_pages_come_back(spark, scratch, rows, least):
    warc.write(spark.createDataFrame(rows, SCHEMA), f"{scratch}/w", least_bytes=least)
    got = warc.read(spark, f"{scratch}/w").collect()
    assert sorted(((r.page_id, r.url, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to, r.payload)
                   for r in got), key=str) == _expected(rows, least)
    # Any gzip reader can read the archives from end to end.
    text = b"".join(gzip.open(path).read() for path in glob.glob(f"{scratch}/w/*.warc.gz"))
    assert text.count(b"WARC-Record-ID: ") == len(rows)


def test_lookup_finds_all_captures_of_a_url(spark, scratch, rows):
    warc.write(spark.createDataFrame(rows, SCHEMA), f"{scratch}/w")
    for url in ("http://hot.example.com/", "http://é.org/ü", "http://nowhere.example.com/"):
        got = sorted(r.page_id for r in warc.lookup(spark, f"{scratch}/w", [url]).collect())
        assert got == sorted(r[0] for r in rows if r[1] == url)


def test_no_pages(spark, scratch):
    warc.write(spark.createDataFrame([], SCHEMA), f"{scratch}/w")
    assert warc.read(spark, f"{scratch}/w").collect() == warc.lookup(spark, f"{scratch}/w", ["http://a.b/"]).collect() == []
