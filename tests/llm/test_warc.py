"""Tests for WARC processing. All records, including the malformed ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json

import pytest

from branchledger.llm.html_text import parse_page
from branchledger.llm.warc import build_derivatives, read_archives, write_derivatives
from branchledger.llm.warc_records import parse_record
from tests.llm.texts import to_multiset

SAMPLE_HTML = (
    '<!DOCTYPE html><title>Caf&eacute;</title><meta name="robots" content="all">'
    '<script src=app.js>var t="</p>";</script><!-- <p>no</p> --><h1>Grüße</h1>'
    "<p>one <B>t</B>wo &amp;\n 1 < 2<br><a title='a>b' href=\"/x?a=1&amp;b=2\">link</a>"
)
EXPECTED_TEXT = "Grüße\none two & 1 < 2\nlink"


def sha1_digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_response(
    body, headers="Content-Type: text/html", kind="response", digest=None, name="a"
):
    block = (
        f"HTTP/1.1 200 OK\r\nX-Tag: 1\r\nX-Tag: 2\r\n{headers}\r\n\r\n".encode() + body
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\n"
        "WARC-Date: 2020-01-02T03:04:05Z\r\nwarc-target-uri:\r\n http://example.org/\r\n"
        f"WARC-Block-Digest: {sha1_digest(block)}\r\nWARC-Payload-Digest: {digest or sha1_digest(body)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def build_derivatives_from_records(spark, records):
    rows = [(index, "mine", record) for index, record in enumerate(records)]
    df = spark.createDataFrame(
        rows, "row long, outcome string, record binary"
    ).coalesce(2)
    return build_derivatives(df)


def test_derivatives_reference_source_record_and_preserve_headers(spark):
    first, second = (
        build_derivatives_from_records(
            spark, [make_warc_response(SAMPLE_HTML.encode())] * 2
        )
        .drop("row")
        .collect()
    )
    assert first == second
    assert (first.outcome, first.http_status, first.digests_match) == (
        "converted",
        200,
        True,
    )

    metadata, conversion = map(
        parse_record, (first.metadata_record, first.conversion_record)
    )
    assert conversion.body.decode() == EXPECTED_TEXT
    assert (
        metadata.by_name()["warc-concurrent-to"]
        == conversion.by_name()["warc-record-id"]
    )
    for kind, record in (("metadata", metadata), ("conversion", conversion)):
        expected = {
            "warc-type": kind,
            "warc-refers-to": "<urn:test:a>",
            "warc-target-uri": "http://example.org/",
            "warc-date": "2020-01-02T03:04:05Z",
            "warc-block-digest": sha1_digest(record.body),
            "warc-source-payload-digest": sha1_digest(SAMPLE_HTML.encode()),
        }
        assert expected.items() <= record.by_name().items()

    envelope = json.loads(metadata.body)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(
        parse_record(make_warc_response(SAMPLE_HTML.encode())).fields
    )
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {
        "X-Tag": ["1", "2"],
        "Content-Type": "text/html",
    }
    assert http_metadata["HTML-Metadata"]["Head"]["Title"] == "Café"
    assert [link["url"] for link in http_metadata["HTML-Metadata"]["Links"]] == [
        "app.js",
        "/x?a=1&b=2",
    ]


def test_decodes_http_encodings_and_charsets(spark):
    compressed = gzip.compress(SAMPLE_HTML.encode())
    chunked = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:20], compressed[20:], b"")
    )
    records = [
        make_warc_response(
            chunked,
            "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
            digest=sha1_digest(compressed),
        ),
        make_warc_response(
            SAMPLE_HTML.encode("latin-1"), "Content-Type: TEXT/HTML; charset=ISO-8859-1"
        ),
        make_warc_response(f"<meta charset='cp850'>{SAMPLE_HTML}".encode("cp850")),
        make_warc_response(
            SAMPLE_HTML.encode("utf-16"), "Content-Type: text/html; charset=utf-8"
        ),
        make_warc_response(
            SAMPLE_HTML.encode(), "Content-Type: text/html; charset=no-such-thing"
        ),
        make_warc_response(EXPECTED_TEXT.encode(), "Content-Type: text/plain"),
    ]
    for row in build_derivatives_from_records(spark, records).collect():
        assert (
            parse_record(row.conversion_record).body.decode() == EXPECTED_TEXT
            and row.digests_match
        )


def test_edge_case_records_are_retained_with_an_outcome(spark):
    cases = [
        (None, "malformed", None),
        (b"", "malformed", None),
        (b"WARC/1.0\r\nWARC-Type: response", "malformed", None),
        (make_warc_response(SAMPLE_HTML.encode())[:-30], "malformed", None),
        (make_warc_response(b"", kind="request"), "not_a_response", None),
        (
            make_warc_response(b"\x89PNG", "Content-Type: image/png"),
            "metadata_only",
            True,
        ),
        (
            make_warc_response(b"not zipped", "Content-Encoding: gzip"),
            "metadata_only",
            True,
        ),
        (make_warc_response(b""), "converted", True),
        (make_warc_response(b"<p>\xff\x00" * 200_000), "converted", True),
        (
            make_warc_response(b"changed", digest=sha1_digest(b"original")),
            "converted",
            False,
        ),
    ]
    result_df = build_derivatives_from_records(
        spark, [case[0] for case in cases]
    ).select("row", "outcome", "digests_match")
    assert [row[1:] for row in sorted(result_df.collect())] == [
        case[1:] for case in cases
    ]
    assert build_derivatives_from_records(spark, []).collect() == []


@pytest.mark.parametrize(
    "markup", ["<a ", '<a b="', "<!--", "<script>", "<", "<a b='c' "]
)
def test_parses_unclosed_markup_in_linear_time(markup):
    assert parse_page("text" + markup * 200_000).text.startswith("text")


def test_reads_archives_and_round_trips_derivatives(spark, tmp_path):
    warc_like_body = b"a line\r\n\r\nWARC/1.0\r\nthat only looks like a record"
    records = [
        make_warc_response(warc_like_body, "Content-Type: text/plain"),
        make_warc_response(SAMPLE_HTML.encode(), name="b"),
    ]
    crawl_dir = tmp_path / "crawl"
    crawl_dir.mkdir()
    (crawl_dir / "plain.warc").write_bytes(b"".join(records))
    (crawl_dir / "zipped.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (crawl_dir / "cut.warc.gz").write_bytes(b"".join(map(gzip.compress, records))[:-99])
    archives_df = read_archives(spark, str(crawl_dir))
    assert to_multiset(row.record for row in archives_df.collect()) == to_multiset(
        [*records * 2, records[0], None]
    )

    derivatives_df = build_derivatives(archives_df)
    write_derivatives(derivatives_df, str(tmp_path / "out"))
    for kind, column in (("wat", "metadata_record"), ("wet", "conversion_record")):
        written_df = read_archives(
            spark, str(tmp_path / "out" / f"kind={kind}")
        ).select("record")
        assert to_multiset(written_df.collect()) == to_multiset(
            derivatives_df.select(column).dropna().collect()
        )
