"""Tests for WARC processing. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest

from meterflow.llm import warc_records
from meterflow.llm.warc_derivatives import derive_records
from meterflow.llm.warc_records import (
    Message,
    decode_body,
    parse_record,
    read_warc,
    write_warc,
)
from tests.llm.corpus import with_clashing_columns
from tests.made_up import make_df

PAGE = "<title>T &amp; U</title><p>Grüße <a href='/next?a=1&amp;b=2'>next</a><script>x</script><p>End".encode()


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def http(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def record(
    name: str, block: bytes, kind: str = "response", digest: str | None = None
) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Date: 2020-02-02T00:00:00Z\r\n"
        f"WARC-Target-URI: http://a.test/{name}\r\nWARC-Block-Digest: {digest or sha1(block)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def make_records_df(spark, raw_records):
    return with_clashing_columns(
        make_df(spark, "record binary", [(raw_record,) for raw_record in raw_records])
    )


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    block = http(
        PAGE, "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b,\r\n c"
    )
    rows = derive_records(make_records_df(spark, [record("page", block)] * 2)).collect()
    assert rows[:2] == rows[2:] and [row.record_type for row in rows[:2]] == [
        "metadata",
        "conversion",
    ]

    metadata, conversion = parsed = [parse_record(row.record) for row in rows[:2]]
    for row, derived, sibling in zip(rows, parsed, parsed[::-1]):
        assert row.record.endswith(derived.body + b"\r\n\r\n") and row.source_verified
        assert derived.named["warc-refers-to"] == row.refers_to == "<urn:page>"
        assert (
            derived.named["warc-concurrent-to"]
            == sibling.named["warc-record-id"]
            != row.record_id
        )
        assert (
            derived.named["warc-block-digest"] == row.block_digest == sha1(derived.body)
        )
        assert (derived.named["warc-source-block-digest"], row.source_digest) == (
            sha1(block),
            sha1(PAGE),
        )
        assert (derived.named["warc-date"], row.target_uri) == (
            "2020-02-02T00:00:00Z",
            "http://a.test/page",
        )

    assert conversion.body.decode() == "Grüße next\nEnd"
    envelope = json.loads(metadata.body)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == list(
        map(list, parse_record(record("page", block)).fields)
    )
    assert envelope["HTTP-Response-Metadata"]["Headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert envelope["HTML-Metadata"] == {"Title": "T & U", "Links": ["/next?a=1&b=2"]}


def test_handles_edge_case_and_corrupt_records(spark):
    large_body = b"word " * 500_000
    raw_records = [
        None,
        b"",
        record("cut", b"0123456789")[:-8],
        record("request", b"GET /", kind="request"),
        record(
            "image",
            http(b"\xff\xd8", "Content-Type: image/jpeg"),
            digest=sha1(b"other"),
        ),
        record(
            "zipped",
            http(
                b"\x1f\x8bnot gzip", "Content-Type: text/html", "Content-Encoding: gzip"
            ),
        ),
        record("empty", http(b"", "Content-Type: text/html"), digest="crc:1"),
        record("long", http(large_body, "Content-Type: text/plain")),
    ]
    rows = derive_records(make_records_df(spark, raw_records)).collect()
    assert [
        (row.refers_to, row.record_type, row.source_verified, bool(row.problem))
        for row in rows
    ] == [
        *[(None, None, None, True)] * 3,
        ("<urn:image>", "metadata", False, False),
        ("<urn:zipped>", "metadata", True, True),
        ("<urn:empty>", "metadata", None, False),
        ("<urn:empty>", "conversion", None, False),
        ("<urn:long>", "metadata", True, False),
        ("<urn:long>", "conversion", True, False),
    ]
    assert [
        parse_record(row.record).body for row in rows if row.record_type == "conversion"
    ] == [b"", large_body]
    assert derive_records(make_records_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "body, header",
    [
        (b"Gr\xfc\xdfe", "Content-Type: text/html; charset=ISO-8859-1"),
        ("Grüße".encode("utf-8-sig"), "Content-Type: text/html; charset=unheard-of"),
        (
            b"3\r\nGr\xc3\r\n4;x=y\r\n\xbc\xc3\x9fe\r\n0\r\n\r\n",
            "Transfer-Encoding: chunked",
        ),
        ("Grüße".encode(), "Transfer-Encoding: chunked"),
        (gzip.compress("Grüße".encode(), mtime=0), "Content-Encoding: gzip"),
        (zlib.compress("Grüße".encode(), wbits=-15), "Content-Encoding: deflate"),
    ],
)
def test_decodes_http_encodings_and_charsets(body, header):
    assert decode_body(Message.parse(http(body, header))) == "Grüße"


def test_rejects_decompression_bomb(monkeypatch):
    monkeypatch.setattr(warc_records, "MAX_INFLATED_BYTES", 1000)
    with pytest.raises(ValueError, match="expands beyond"):
        decode_body(
            Message.parse(http(gzip.compress(bytes(10**6)), "Content-Encoding: gzip"))
        )


def test_archives_round_trip_and_error_names_corrupt_file(spark, tmp_path):
    raw_records = [
        record("binary", bytes(range(256))),
        record("nested", record("inner", b"")),
        record("empty", b""),
    ]
    write_warc(make_records_df(spark, [*raw_records, None]), str(tmp_path / "out"))
    (tmp_path / "out" / "plain.warc").write_bytes(b"".join(raw_records))
    (tmp_path / "out" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, raw_records))
    )
    assert sorted(
        row.record for row in read_warc(spark, str(tmp_path / "out")).collect()
    ) == sorted(raw_records * 3)

    (tmp_path / "cut.warc").write_bytes(raw_records[0][:-20])
    with pytest.raises(Exception, match="cut.warc is damaged"):
        read_warc(spark, str(tmp_path / "cut.warc")).collect()


def test_decompresses_all_members_of_gzip_payload():
    body = gzip.compress(b"first, ") + gzip.compress(b"second") + b"\r\n"
    assert (
        decode_body(Message.parse(http(body, "Content-Encoding: gzip")))
        == "first, second"
    )
    assert decode_body(Message.parse(http(b"", "Content-Encoding: gzip"))) == ""


def test_rejects_truncated_compressed_payload():
    with pytest.raises(ValueError, match="cut off"):
        decode_body(
            Message.parse(http(gzip.compress(PAGE)[:-20], "Content-Encoding: gzip"))
        )


@pytest.mark.parametrize(
    "encoding, declared",
    [("utf-16", "utf-8"), ("utf-8-sig", "iso-8859-1"), ("cp1252", "ISO-8859-1")],
)
def test_charset_detection_matches_browser_behavior(encoding, declared):
    response = Message.parse(
        http(
            "“Grüße” 5 €".encode(encoding),
            f"Content-Type: text/plain; charset={declared}",
        )
    )
    assert decode_body(response) == "“Grüße” 5 €"
