from __future__ import annotations

from base64 import b32encode
from gzip import compress
from hashlib import sha1

from shoplens.llm import jobs
from shoplens.llm.warc import archived_captures, assemble_captures, read_archives, write_archives
from tests.llm.plain import ordered, read


def test_captures_equal_the_pages(spark, corpus_dir):
    pages = [(p["page_id"], (p["html"] or "").encode()) for p in read(corpus_dir, "pages")]
    first: dict[bytes, int] = {}
    for page_id, html in pages:
        first[html] = min(page_id, first.get(html, page_id))
    expected = [(i, len(html), b32encode(sha1(html).digest()).decode(),
                 "response" if first[html] == i else "revisit",
                 None if first[html] == i else first[html]) for i, html in pages]
    assert ordered(jobs.archived_pages(spark, corpus_dir).collect()) == ordered(expected)


def test_payloads_survive_the_round_trip(spark, corpus_dir, tmp_path):
    pages = spark.read.parquet(f"{corpus_dir}/pages.parquet")
    write_archives(pages, str(tmp_path / "archives"), date="2025-01-01T00:00:00Z")
    captures = assemble_captures(read_archives(spark, str(tmp_path / "archives"))).collect()
    html = {(p["html"] or "").encode() for p in read(corpus_dir, "pages")}
    assert {bytes(c.response.payload) for c in captures if c.response.type == "response"} == html
    assert all(c.request and c.metadata for c in captures)
    assert all(c.response.digest_matches for c in captures if c.response.type == "response")


def test_archived_captures_hold_the_page_content(spark, corpus_dir, tmp_path):
    pages = spark.read.parquet(f"{corpus_dir}/pages.parquet")
    captures = archived_captures(pages, str(tmp_path / "archives"), date="2025-01-01T00:00:00Z")
    found = captures.where("response.type = 'response'").select("response.payload").collect()
    assert ({bytes(row.payload or b"") for row in found}
            == {(p["html"] or "").encode() for p in read(corpus_dir, "pages")})


def _record(kind: str, name: str, *concurrent: str) -> bytes:
    links = "".join(f"WARC-Concurrent-To: {other}\r\n" for other in concurrent)
    block = {"response": "HTTP/1.1 200 OK\r\n\r\n" + name, "metadata": f"from: {name}\r\n"}.get(kind, "")
    return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n{links}"
            f"Content-Type: {'application/warc-fields' if kind == 'metadata' else 'x'}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n").encode()


def test_captures_are_joined_within_and_across_archives(spark, tmp_path):
    """Made-up archives: parts before and after their response, named by either side, in another
    file, twice, and without any response."""
    files = {
        "one": [_record("request", "a1", "a"), _record("response", "a"), _record("metadata", "a3", "a"),
                _record("metadata", "a2", "a"), _record("response", "b", "b1"), _record("response", "c")],
        "two": [_record("request", "b1"), _record("metadata", "b2", "b"), _record("metadata", "x", "gone"),
                _record("response", "d", "d1"), _record("request", "d1")]}
    for name, records in files.items():
        (tmp_path / f"{name}.gz").write_bytes(compress(b"".join(records)))
    rows = assemble_captures(read_archives(spark, str(tmp_path))).collect()
    assert {r.capture_id: (bytes(r.response.payload), r.request and r.request.record_id,
                           r.metadata and r.metadata.fields) for r in rows} == {
        "a": (b"a", "a1", '{"from":"a2"}'), "b": (b"b", "b1", '{"from":"b2"}'),
        "c": (b"c", None, None), "d": (b"d", "d1", None)}


def test_empty_table(spark, empty_dir):
    assert jobs.archived_pages(spark, empty_dir).count() == 0
