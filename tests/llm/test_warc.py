import base64
import gzip
import hashlib
import zlib
from collections import Counter
from pathlib import Path

import pytest

from tests.llm.support import (
    assert_matches_sql_definition,
    collect_records,
    table,
    value_counts,
    with_conflicting_columns,
)
from tillwise.llm import warc
from tillwise.llm.queries import archived_pages

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic payload that mimics a WARC record boundary.
NESTED_WARC_PAYLOAD = "é😀\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def read_gzip_members(folder: Path) -> list[bytes]:
    members = []
    for path in folder.glob("[!.]*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return members


def build_external_record(
    record_type: str, url: str, payload: str, extra_headers: str = ""
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n\r\n{payload}"
    return (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:{url}>\r\n{extra_headers}"
        f"WARC-Target-URI:\r\n {url}\r\nContent-Type: application/http\r\n"
        f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    ).encode()


def test_deduplicates_payloads_and_resolves_revisits(spark, tmp_path):
    large_html = "x" * (17 << 20)
    pages = [
        *((n, f"http://a.test/{n}", "popular") for n in range(600)),
        *[(700, "http://a.test/a b\r\nWARC-Type: x", NESTED_WARC_PAYLOAD)] * 2,
        (None, None, NESTED_WARC_PAYLOAD),
        (-1, "", None),
        (-2, "http://a.test/", ""),
        (None, "http://a.test/huge", large_html),
    ]
    input_df = with_conflicting_columns(table(spark, pages, PAGES_SCHEMA), "payload")
    folder = tmp_path / "out"
    warc.write_archives(warc.pages_to_captures(input_df), str(folder))

    members = read_gzip_members(folder)
    # The only record larger than 16 MiB is followed by an empty gzip member.
    members.remove(b"")
    assert len(members) == len(pages)
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )
    assert (
        sum(b"WARC-Refers-To-Target-URI: http://a.test/599\r\n" in m for m in members)
        == 599
    )

    records_df = warc.read_archives(spark, str(folder))
    assert value_counts(
        records_df.filter("record_type = 'response'"), "page_id", "url", "payload"
    ) == {
        (599, "http://a.test/599", b"popular"): 1,
        (
            700,
            "http://a.test/a%20b%0D%0AWARC-Type:%20x",
            NESTED_WARC_PAYLOAD.encode(),
        ): 1,
        (-1, None, b""): 1,
        (None, "http://a.test/huge", large_html.encode()): 1,
    }
    resolved = collect_records(warc.resolve_revisits(records_df))
    assert len(value_counts(resolved, "record_id")) == len(pages)
    assert value_counts(
        resolved, "page_id", "payload_digest", "payload_bytes"
    ) == Counter(
        (page_id, digest(html or ""), len((html or "").encode()))
        for page_id, _, html in pages
    )
    revisit_counts = Counter(
        row["original"]["page_id"] for row in resolved if row["original"]
    )
    assert revisit_counts == {599: 599, 700: 2, -1: 1}


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        [(n, None, html) for n, html in enumerate(["", "ab", "abc"] * 2)],
        PAGES_SCHEMA,
    )
    warc.write_archives(
        warc.pages_to_captures(pages_df), str(tmp_path / "out"), min_payload_bytes=3
    )
    records_df = warc.read_archives(spark, str(tmp_path / "out"))
    assert value_counts(records_df, "payload") == {
        (b"",): 2,
        (b"ab",): 2,
        (b"abc",): 1,
        (None,): 1,
    }


def test_external_archives_are_deduplicated_unless_corrupt(spark, tmp_path):
    source = tmp_path / "crawl"
    target = str(tmp_path / "out")
    source.mkdir()
    responses = [build_external_record("response", url, "same") for url in ("a", "b")]
    revisits = [
        build_external_record(
            "revisit", url, "", f"WARC-Payload-Digest: sha1:{digest(html)}\r\n"
        )
        for url, html in (("c", "same"), ("d", "elsewhere"))
    ]
    (source / "one.warc").write_bytes(
        responses[0] + build_external_record("request", "a", "")
    )
    (source / "two.warc.gz").write_bytes(
        gzip.compress(b"".join([responses[1], *revisits]))
    )
    warc.deduplicate_archives(spark, str(source), target)
    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, target, content=False)
    )
    assert sorted(value_counts(resolved_df, "url", "record_type", "payload_bytes")) == [
        ("a", "revisit", 4),
        ("b", "response", 4),
        ("c", "revisit", 4),
        ("d", "revisit", None),
    ]

    # Add a deliberately truncated archive.
    (source / "three.warc").write_bytes(responses[0] + responses[1][:-9])
    corrupt_df = warc.read_archives(spark, str(source)).filter(
        "archive LIKE '%three.warc'"
    )
    assert [row["error"] is None for row in collect_records(corrupt_df)] == [
        True,
        False,
    ]
    with pytest.raises(Exception, match="three.warc"):
        warc.deduplicate_archives(spark, str(source), str(tmp_path / "other"))


def test_empty_input_returns_no_records(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_records(archived_pages(spark, str(tmp_path))) == []


def test_query_matches_sql_definition(spark, sample):
    assert_matches_sql_definition(spark, archived_pages, sample)
