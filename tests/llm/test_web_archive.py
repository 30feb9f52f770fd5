"""Web archives: round trips of small pages made up for the tests, and lookups in their index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from footpath.llm import web_archive
from footpath.llm.web_archive import find_captures, read_captures, url_key, write_archives

SCHEMA = "page_id long, url string, html string, file string"


def _digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


PAGES = [
    (1, "http://www.Example.com/a?b=1#top", "<p>same</p>", "clash"),
    (2, "https://www.example.com/a?b=1", "<p>same</p>", None),
    (3, "http://example.com", "x\r\n\r\ny Content-Length: 5\r\n\r\n", None),
    (4, None, None, None),
    (5, "http://example.com/\r\nInjected: 1", "", None),
    (6, "http://[::1]:8080/é 中", "<p>é 中 \U0001f600</p>" * 20000, None),
    (7, "no url at all", "<p>same</p>", None),
    (7, "no url at all", "<p>same</p>", None),
    (None, "http://example.com/null", "<p>same</p>", None),
    (None, "http://example.com/null", "<p>alone</p>", None),
]


def _read(spark, pages, folder, **options):
    write_archives(pages, folder, **options)
    return read_captures(find_captures(pages, folder), folder).collect()


def test_every_page_is_read_back(spark, scratch_dir):
    got = _read(spark, spark.createDataFrame(PAGES, SCHEMA), f"{scratch_dir}/a")
    original = {"<p>same</p>": 7, "": 5}
    expected = []
    for page_id, _, html, _ in PAGES:
        first = original.get(html or "", page_id)
        revisit = first != page_id
        size = len((html or "").encode())
        expected.append((str(page_id) if page_id else None, "revisit" if revisit else "response", size, _digest(html), str(first) if revisit else None, None if revisit else (html or "").encode()))
    found = [(r.capture_id, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_short_payloads_are_always_stored(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://a.example/", "short"), (2, "http://b.example/", "short"), (3, "http://a.example/", "l" * 99), (4, None, "l" * 99)], "page_id long, url string, html string")
    got = {r.capture_id: (r.record_type, r.refers_to, len(r.payload or b"")) for r in _read(spark, pages, f"{scratch_dir}/a", smallest_revisit=50)}
    assert got == {"1": ("response", None, 5), "2": ("response", None, 5), "3": ("revisit", "4", 0), "4": ("response", None, 99)}


def test_archives_are_plain_gzip_members(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://a.example/x", "hello")], "page_id long, url string, html string")
    write_archives(pages, f"{scratch_dir}/a")
    (name,) = os.listdir(f"{scratch_dir}/a/archives")
    with gzip.open(f"{scratch_dir}/a/archives/{name}") as file:
        record = file.read().decode()
    head, http, payload = record.split("\r\n\r\n", 2)
    assert head.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and "WARC-Target-URI: http://a.example/x" in head
    assert f"Content-Length: {len(http) + 4 + 5}" in head and payload == "hello\r\n\r\n"


def test_lookup_across_many_blocks(spark, scratch_dir, monkeypatch):
    """Long keys that differ only at their end, and one URL captured more often than a block holds."""
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 3)
    monkeypatch.setattr(web_archive, "DIRECTORY_KEY_BYTES", 24)
    urls = [f"http://site.example/a-long-common-path/{k % 17:03}" for k in range(60)] + ["http://hot.example/"] * 25 + ["http://h.example/", "http://hot.example/!"]
    pages = spark.createDataFrame([(k, u, f"page {k}") for k, u in enumerate(urls)], "page_id long, url string, html string")
    write_archives(pages, f"{scratch_dir}/a")
    for url in sorted(set(urls)) + ["http://absent.example/", "http://zzz.example/", None]:
        asked = spark.createDataFrame([(url,), (url,)], "url string")
        found = sorted(int(r.capture_id) for r in find_captures(asked, f"{scratch_dir}/a").collect())
        assert found == [k for k, u in enumerate(urls) if u == url]


def test_empty_table(spark, scratch_dir):
    assert _read(spark, spark.createDataFrame([], SCHEMA), f"{scratch_dir}/a") == []


@pytest.mark.parametrize(
    "url, key",
    [
        ("HTTP://user@Www.Example.COM:81/Path?Q=1#x", "com,example,www:81)/Path?Q=1"),
        ("https://example.com", "com,example)/"),
        ("https://example.com?q", "com,example)/?q"),
        ("mailto:a@b.example", "mailto:a@b.example"),
        (None, ""),
    ],
)
def test_url_keys(spark, url, key):
    assert spark.createDataFrame([(url,)], "url string").select(url_key(F.col("url"))).first()[0] == key
