"""Derive metadata (WAT) and plain-text (WET) records from WARC response records."""

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame

from meterflow.llm.batches import map_partitions
from meterflow.llm.html_lines import parse_page
from meterflow.llm.warc_records import (
    Message,
    decode_body,
    digest_matches,
    compute_digest,
    format_record,
    parse_record,
)

_DERIVED_SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, source_digest string, "
    "source_verified boolean, block_digest string, record binary, problem string"
)


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a 'metadata' record for each response in the ``record`` column, plus a 'conversion' record for text.

    Both reference the response in ``WARC-Refers-To`` and each other in ``WARC-Concurrent-To``, and preserve its
    URI, date and payload digest. The metadata is JSON with all WARC and HTTP headers in their original order, the
    digests, and the page title and links. The conversion is the visible text, one line per block. Each output row
    has the full ``record``, its main headers as columns, and ``source_verified``, which indicates whether the
    response's block matches its declared digest.

    Record ids are derived from the response id, so task retries and duplicate rows produce identical bytes. There
    is no shuffle, and payloads are never truncated.

    Other record types are skipped. A null, empty or corrupt record produces one row with only ``problem`` set. An
    undecodable payload produces its metadata record with ``problem`` set. An empty page produces an empty
    conversion. Extra columns are ignored, and empty input gives empty output.
    """

    def process_partition(rows):
        for (raw,) in rows:
            try:
                source = parse_record(raw or b"")
            except ValueError as error:
                yield *[None] * 8, str(error)
            else:
                yield from _iter_derived_records(source)

    return map_partitions(records.select("record"), process_partition, _DERIVED_SCHEMA)


def _iter_derived_records(source: Message) -> Iterator[tuple]:
    source_headers = source.named
    if source_headers.get("warc-type") != "response":
        return
    source_id, uri, date = (
        source_headers.get(name)
        for name in ("warc-record-id", "warc-target-uri", "warc-date")
    )
    if not source_id:
        yield *[None] * 8, "the response has no WARC-Record-ID"
        return

    # Non-HTTP responses, such as DNS, have a payload but no headers.
    response = (
        Message.parse(source.body)
        if source.body.startswith(b"HTTP/")
        else Message("", [], source.body)
    )
    payload_digest = source_headers.get("warc-payload-digest") or compute_digest(
        response.body
    )
    verified = digest_matches(source_headers.get("warc-block-digest"), source.body)
    try:
        (text, html_metadata), error_message = (
            _extract_text_and_metadata(response),
            None,
        )
    except ValueError as error:
        text, html_metadata, error_message = None, None, str(error)

    envelope = {
        "WARC-Header-Metadata": source.fields,
        "Block-Digest-Verified": verified,
        "HTTP-Response-Metadata": {
            "Status-Line": response.first_line,
            "Headers": response.fields,
        },
        "Payload-Metadata": {"Length": len(response.body), "Digest": payload_digest},
        "HTML-Metadata": html_metadata,
    }
    blocks = {
        "metadata": ("application/json", json.dumps({"Envelope": envelope}).encode())
    }
    if text is not None:
        blocks["conversion"] = (
            "text/plain; charset=utf-8",
            text.encode(errors="replace"),
        )

    ids = {
        record_type: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{record_type}')}>"
        for record_type in blocks
    }
    for record_type, (content_type, block) in blocks.items():
        block_digest = compute_digest(block)
        headers = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", ids[record_type]),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", source_id),
            *[
                ("WARC-Concurrent-To", other_id)
                for other_id in ids.values()
                if other_id != ids[record_type]
            ],
            ("WARC-Source-Block-Digest", source_headers.get("warc-block-digest")),
            ("WARC-Source-Payload-Digest", payload_digest),
            ("WARC-Block-Digest", block_digest),
            ("Content-Type", content_type),
        ]
        record = format_record(headers, block)
        yield record_type, ids[
            record_type
        ], source_id, uri, payload_digest, verified, block_digest, record, error_message


def _extract_text_and_metadata(response: Message) -> tuple[str | None, dict | None]:
    """Return a response's plain text and HTML metadata (title and links), each None if not applicable."""
    media_type = (
        response.named.get("content-type", "").partition(";")[0].strip().lower()
    )
    if media_type in ("text/html", "application/xhtml+xml"):
        page = parse_page(decode_body(response))
        return "\n".join(page.lines), {"Title": page.title, "Links": page.links}
    return (decode_body(response) if media_type == "text/plain" else None), None
