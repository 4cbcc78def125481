"""WARC tests. All pages, URLs and cookies are synthetic; some records are deliberately corrupt."""

import base64
import gzip
import hashlib
import json
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwise.llm import warc, warc_format
from panelwise.llm.markup import parse_page

HTML = """<!DOCTYPE html><html lang=fr><head><meta charset="latin-1">
<title>Caf&eacute; 1 < 2</title>
<script>let a = "</p>";</script><style>p {}</style></head><body><!-- <p>hidden</p> -->
<P title="a > b">Un  <b>th</b>é &amp;lt;<br>deux<A HREF='/x?a=1&amp;b'>lien</a><img src=i.png>"""
TEXT = "Café 1 < 2\nUn thé &lt;\ndeuxlien"


def sha1(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def response(body: bytes, *http_headers: str, **warc_headers: str) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 Very OK", *http_headers, "", ""]).encode() + body
    headers = {
        "Type": "response",
        "Record-ID": "<urn:uuid:00000000-0000-0000-0000-000000000001>",
        "Date": "2025-02-03T04:05:06Z",
        "Target-URI": "http://example.org/é",
    }
    lines = [
        f"WARC-{name}: {value}" for name, value in (headers | warc_headers).items()
    ]
    header_text = "\r\n".join(
        ["WARC/1.0", *lines, f"content-length: {len(block)}", "", ""]
    )
    return header_text.encode() + block + b"\r\n\r\n"


def extract_record_text(raw: bytes) -> str:
    return warc_format.parse_record(warc.derive_records(raw)[1].record).body.decode()


def test_parse_page_extracts_visible_text_and_metadata():
    page = parse_page(HTML)
    assert (page.text, page.title, page.language) == (TEXT, "Café 1 < 2", "fr")
    assert page.metas == [{"charset": "latin-1"}]
    assert [link["url"] for link in page.links] == ["/x?a=1&b", "i.png"]


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<!--", "<script>", "<", "<a b= ", "&", "<p>x"]
)
def test_parses_unclosed_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_page(piece * 100_000)
    assert time.process_time() - start_time < 5


def test_derived_records_preserve_source_ids_headers_and_digests():
    body = HTML.encode("latin-1")
    cookies = ["Set-Cookie: a=1", "Set-Cookie: b=2;", " folded"]
    raw = response(
        body, "Content-Type: text/html", *cookies, **{"Payload-Digest": sha1(body)}
    )
    source = warc_format.parse_record(raw)
    rows = warc.derive_records(raw)
    metadata, conversion = (warc_format.parse_record(row.record) for row in rows)
    for row, record, record_type in zip(
        rows, (metadata, conversion), ("metadata", "conversion")
    ):
        assert record.get("WARC-Type") == row.record_type == record_type
        assert record.get("WARC-Record-ID") == row.record_id
        assert (
            record.get("WARC-Refers-To")
            == row.refers_to
            == source.get("WARC-Record-ID")
        )
        assert record.get("WARC-Block-Digest") == row.block_digest == sha1(record.body)
        assert record.get("WARC-Target-URI") == "http://example.org/é"
        assert record.get("WARC-Date") == source.get("WARC-Date")
        assert (row.source_digest, row.digest_matches, row.problem) == (
            sha1(body),
            True,
            None,
        )
    assert conversion.body.decode() == TEXT
    assert conversion.get("WARC-Metadata-ID") == rows[0].record_id != rows[1].record_id
    envelope = json.loads(metadata.body)["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(source.headers)
    assert http_metadata["Headers"]["Set-Cookie"] == ["a=1", "b=2; folded"]
    assert http_metadata["Response-Message"]["Reason"] == "Very OK"
    assert warc.derive_records(raw) == rows


def test_decodes_chunked_gzipped_and_non_utf8_payloads():
    compressed = gzip.compress("<p>süß".encode())
    chunks = b"".join(
        b"%x;ext\r\n%s\r\n" % (len(p), p) for p in (compressed[:9], compressed[9:], b"")
    )
    headers = ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]
    assert (
        extract_record_text(response(chunks, *headers))
        == extract_record_text(response(compressed, *headers))
        == "süß"
    )
    assert warc.derive_records(response(chunks, *headers))[0].source_digest == sha1(
        compressed
    )
    assert extract_record_text(response("süß".encode("utf-16"))) == "süß"
    assert (
        extract_record_text(
            response(b"<b>\xfc", "Content-Type: text/plain; charset=cp1252")
        )
        == "<b>ü"
    )
    assert (
        extract_record_text(
            response(b"a\xff", "Content-Type: text/html; charset=made-up")
        )
        == "a�"
    )
    assert extract_record_text(response(b"")) == ""


def test_reports_unconvertible_records():
    def get_outcomes(raw: bytes) -> list[tuple]:
        return [(row.record_type, row.problem) for row in warc.derive_records(raw)]

    assert get_outcomes(response(b"", Type="request")) == []
    assert get_outcomes(response(b"\x89PNG", "Content-Type: image/png")) == [
        ("metadata", None)
    ]
    assert get_outcomes(response(b"", "Content-Encoding: br")) == [
        ("metadata", "unreadable br payload")
    ]
    assert get_outcomes(response(b"x").replace(b"HTTP/", b"DNS//")) == [
        ("metadata", "no HTTP header")
    ]
    assert get_outcomes(response(b"long enough")[:-9]) == [
        (None, "the block is cut off")
    ]
    assert get_outcomes(response(b"", Date="")) == [
        (None, "no WARC-Record-ID or WARC-Date")
    ]
    assert (
        warc.derive_records(response(b"x", **{"Payload-Digest": sha1(b"y")}))[
            0
        ].digest_matches
        is False
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 600), st.binary(max_size=6), st.booleans())
def test_corrupt_archives_do_not_raise(offset, garbage, use_gzip):
    raw = (
        response(HTML.encode(), "Content-Type: text/html", "Transfer-Encoding: chunked")
        * 2
    )
    raw = gzip.compress(raw) if use_gzip else raw
    for record in warc_format.split_archive(
        raw[:offset] + garbage + raw[offset + len(garbage) :]
    ):
        for row in warc.derive_records(record):
            assert row.problem or warc_format.parse_record(row.record)


def test_archive_read_write_round_trip(spark, tmp_path):
    bodies = [b"a\r\n\r\nWARC/1.0\r\n\r\n", "<p>ü".encode() * 300_000, b""]
    records = [
        response(body, **{"Record-ID": f"<urn:n:{n}>"}) for n, body in enumerate(bodies)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(
        response(b"", Type="warcinfo") + records[0]
    )
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1:]))
    )
    source_df = warc.read_archives(spark, str(tmp_path / "in"))
    assert [row.record for row in sorted(source_df.collect())[1:]] == records

    derived_df = warc.build_derivatives(source_df)
    warc.write_archives(derived_df, str(tmp_path / "out"))
    written = warc.read_archives(
        spark, str(tmp_path / "out" / "record_type=conversion")
    ).collect()
    expected = [warc.derive_records(record)[1].record for record in records]
    assert sorted(row.record for row in written) == sorted(expected)


def test_build_derivatives_handles_nulls_duplicates_column_collisions_and_empty_input(
    spark,
):
    rows = [(1, "mine", None), (2, "mine", response(b"x")), (2, "mine", response(b"x"))]
    records = spark.createDataFrame(
        rows, "page int, problem string, record binary"
    ).coalesce(1)
    derived = (
        warc.build_derivatives(records)
        .select("page", "record_type", "problem")
        .collect()
    )
    expected_pair = [(2, "metadata", None), (2, "conversion", None)]
    assert derived == [(1, None, "no WARC header"), *expected_pair, *expected_pair]
    assert warc.build_derivatives(records.limit(0)).collect() == []
