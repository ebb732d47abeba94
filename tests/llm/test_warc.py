"""Archives give back every payload, whole and in chunks."""

import hashlib
import io
import os
import tempfile

import pytest

from sparkbooks.llm import warc
from sparkbooks.sources.tables import read_table


def test_round_trip_in_chunks(spark):
    long, short = "é<p>\r\n\r\nWARC/1.1\r\n" * 90_000, "x" * 999
    rows = [(1, "http://a/ b\n", long, 0), (2, None, long, 0), (3, "u", short, 0), (4, "u", short, 0), (5, "u", None, 0), (6, "u", "", None), (None, "u", long, 1), (7, "u", "y" * 1000, 0), (7, "u", "y" * 1000, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    chunks = warc.read_archives(warc.write_archives(pages, tempfile.mkdtemp() + "/run"), 100_000).collect()
    last = sorted((r.record_id or "", r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in chunks if r["last"])
    digest = lambda t: (len(t.encode()), hashlib.sha1(t.encode()).hexdigest())
    assert last == [
        ("urn:page:", "revisit", "urn:page:2", *digest(long)), ("urn:page:1", "revisit", "urn:page:2", *digest(long)), ("urn:page:2", "response", None, *digest(long)),
        ("urn:page:3", "response", None, *digest(short)), ("urn:page:4", "response", None, *digest(short)), ("urn:page:5", "response", None, *digest("")),
        ("urn:page:6", "response", None, *digest("")), ("urn:page:7", "response", None, *digest("y" * 1000)), ("urn:page:7", "response", None, *digest("y" * 1000)),
    ]
    parts = sorted((r for r in chunks if r.record_id == "urn:page:2"), key=lambda r: r.chunk_no)
    assert len(parts) > 10 and b"".join(bytes(r.data) for r in parts).decode() == long
    assert all(len(r.data) <= 100_000 for r in parts)


def test_damaged_archives_are_errors():
    out = io.BytesIO()
    warc.write_record(out, 1, "u", memoryview(b"payload"), hashlib.sha1(b"other").hexdigest(), None, "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(out.getvalue())))


def test_stored_pages(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pages = {r.page_id: (r.html or "").encode() for r in read_table(spark, root, "pages").collect()}
    got = warc.page_records(spark, root).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in got} == {i: (len(p), hashlib.sha1(p).hexdigest()) for i, p in pages.items()}
    for r in got:
        same = max(i for i, p in pages.items() if p == pages[r.page_id]) if len(pages[r.page_id]) >= 1000 else r.page_id
        assert (r.record_type, r.refers_to) == (("response", None) if same == r.page_id else ("revisit", same))


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, tempfile.mkdtemp() + "/run")).count() == 0
