"""Read and write web archive records (WARC, ISO 28500) and the HTTP responses they contain."""

import base64
import codecs
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring

from meterflow.llm.batches import map_partitions

RECORD_END = b"\r\n\r\n"
# Payloads that decompress beyond this size are reported as corrupt to avoid exhausting executor memory.
MAX_INFLATED_BYTES = 256 * 2**20

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_HEAD = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHARSET_SNIFF_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
# Pages that declare these charsets often use characters from a superset, so decode with that, as browsers do.
_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "euc_kr": "cp949",
}
_GZIP_MAGIC = b"\x1f\x8b"


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, raw: bytes) -> "Message":
        header_bytes, *body = _BLANK_LINE.split(raw, maxsplit=1)
        first_line, *lines = _FOLD.sub(" ", _decode_header(header_bytes)).split("\n")
        header_parts = (line.partition(":") for line in lines)
        headers = [
            (name.strip(), value.strip())
            for name, colon, value in header_parts
            if colon
        ]
        return cls(first_line.strip(), headers, b"".join(body))

    @property
    def named(self) -> dict[str, str]:
        """The first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(raw: bytes) -> Message:
    """Parse a WARC record, with its content block as the body. Raise ``ValueError`` if it is corrupt."""
    record = Message.parse(raw)
    length = _parse_content_length(record)
    if length > len(record.body):
        raise ValueError("the block is shorter than its Content-Length")
    return Message(record.first_line, record.fields, record.body[:length])


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in headers if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_END
    )


def compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Check content against a base32 or hex digest. Return None for a missing digest or unknown algorithm."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_body(response: Message) -> str:
    """Dechunk, decompress and decode the response body to text. Raise ``ValueError`` if it is corrupt."""
    headers, body = response.named, response.body
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = b"".join(_iter_http_chunks(body))
    body = _decompress(body, headers.get("content-encoding", "").lower())
    try:
        text = body.decode(
            _detect_charset(body, headers.get("content-type", "")), "replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    return text.removeprefix("\ufeff")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per ``record``, with its source ``file`` and ``record_no``.

    Each file, which Spark limits to 2 GB, is read by a single task and decompressed record by record. A corrupt
    file fails the job with an error naming the file, because records after the corruption cannot be located.
    """

    def split_files(files):
        for file_path, content in files:
            try:
                yield from (
                    (file_path, record_no, record)
                    for record_no, record in enumerate(_split_records(content))
                )
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"{file_path} is damaged: {error}") from error

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_partitions(
        files, split_files, "file string, record_no bigint, record binary"
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write the non-null values of ``record`` to a new directory, as one gzipped WARC file per task."""
    # The text writer appends the line separator to every value and otherwise leaves the bytes unchanged.
    unterminated = substring(
        "record", lit(1), F.length("record") - len(RECORD_END)
    ).cast("string")
    output_df = records.filter(col("record").isNotNull()).select(unterminated)
    output_df.write.text(path, compression="gzip", lineSep=RECORD_END.decode())


def _split_records(content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    header_lines = []
    while line := stream.readline():
        if line.strip():
            header_lines.append(line)
        elif header_lines:
            header_bytes = b"".join([*header_lines, line])
            header_lines = []
            length = _parse_content_length(Message.parse(header_bytes))
            if len(block := stream.read(length)) < length:
                raise ValueError("it ends within a record")
            yield header_bytes + block + RECORD_END
    if header_lines:
        raise ValueError("it ends within a record")


def _parse_content_length(record: Message) -> int:
    if not record.first_line.startswith("WARC/"):
        raise ValueError("not a WARC record")
    length = record.named.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("the record has no Content-Length")
    return int(length)


def _decode_header(header_bytes: bytes) -> str:
    try:
        return header_bytes.decode()
    except UnicodeDecodeError:
        return header_bytes.decode("latin-1")


def _iter_http_chunks(body: bytes) -> Iterator[bytes]:
    """Yield each chunk's data. An unchunked body is passed through, as some crawlers dechunk but keep the header."""
    offset = 0
    while offset < len(body) and (chunk_header := _CHUNK_HEAD.match(body, offset)):
        offset = chunk_header.end() + int(chunk_header[1], 16)
        if offset == chunk_header.end():
            return
        yield body[chunk_header.end() : offset]
    yield body[offset:]


def _detect_charset(body: bytes, content_type: str) -> str:
    """Detect the charset from the byte-order mark, HTTP header or in-page declaration, in that order."""
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return charset
    declared = _CHARSET.search(
        content_type.encode() + b" " + body[:_CHARSET_SNIFF_BYTES]
    )
    charset = codecs.lookup(declared[1].decode()).name if declared else "utf-8"
    return _SUPERSETS.get(charset, charset)


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity") or not body:
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported Content-Encoding {encoding}")
    wbits = (
        zlib.MAX_WBITS | 32
        if body.startswith((_GZIP_MAGIC, b"\x78"))
        else -zlib.MAX_WBITS
    )
    decompressed = bytearray()
    while True:
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed += decompressor.decompress(
                body, MAX_INFLATED_BYTES + 1 - len(decompressed)
            )
        except zlib.error as error:
            raise ValueError("the payload cannot be decompressed") from error
        if len(decompressed) > MAX_INFLATED_BYTES:
            raise ValueError(f"the payload expands beyond {MAX_INFLATED_BYTES} bytes")
        if not decompressor.eof:
            raise ValueError("the compressed payload is cut off")
        if not (body := decompressor.unused_data).startswith(_GZIP_MAGIC):
            return bytes(decompressed)
