"""Parse and serialise WARC records (ISO 28500) and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
# Payloads that decompress beyond this limit are rejected so they cannot exhaust a task's memory.
MAX_INFLATED_BYTES = 256 << 20

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII
)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class Message(NamedTuple):
    """A WARC record or HTTP message, made up of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        separator = _BLANK_LINE_PATTERN.search(data)
        if not separator:
            raise ValueError("the header has no end")
        header = data[: separator.start()].decode(errors="replace")
        first_line, *lines = _HEADER_FOLD_PATTERN.sub(" ", header).split("\n")
        pairs = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in pairs if colon
        ]
        return cls(first_line.strip(), fields, data[separator.end() :])

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}

    def as_json(self) -> dict[str, str | list[str]]:
        """Return all header fields, preserving case. Repeated fields map to a list of values."""
        grouped: dict[str, list[str]] = {}
        for name, value in self.fields:
            grouped.setdefault(name, []).append(value)
        return {
            name: values[0] if len(values) == 1 else values
            for name, values in grouped.items()
        }


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, with its content block as the body. Raise `ValueError` if malformed."""
    if not data.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    record = Message.parse(data)
    length = _parse_content_length(record)
    if length is None or length > len(record.body):
        raise ValueError("the block is shorter than its Content-Length, or has none")
    return record._replace(body=record.body[:length])


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty fields and adding `Content-Length`."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield an archive's records in order. Non-blank lines between them are yielded separately."""
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            parts = [line]
            while parts[-1].strip():
                parts.append(stream.readline())
            remaining = (
                _parse_content_length(Message.parse(b"".join(parts) + RECORD_END)) or 0
            )
            while remaining and (part := stream.read(min(remaining, 1 << 20))):
                parts.append(part)
                remaining -= len(part)
            yield b"".join(parts if remaining else [*parts, RECORD_END])
        elif line.strip():
            yield line


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared_digest: str | None, data: bytes) -> bool | None:
    """Verify a Base32 or hex digest against `data`. Return None if it is missing or unsupported."""
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def decode_chunked_body(response: Message) -> bytes:
    """Return the HTTP body with chunked transfer encoding removed.

    Some crawlers decode the body but keep the header, so an unchunked body is returned as is.
    """
    body, chunks, offset = response.body, [], 0
    if "chunked" in response.by_name().get("transfer-encoding", "").lower():
        while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
            offset = size_match.end() + int(size_match[1], 16)
            chunks.append(body[size_match.end() : offset])
            if not chunks[-1]:
                break
    return b"".join(chunks) if chunks else body


def decode_payload(payload: bytes, content_type: str, content_encoding: str) -> str:
    """Decode the payload to text. Charset precedence is BOM, HTTP header, in-page declaration."""
    if content_encoding.lower() not in ("", "identity"):
        payload = _inflate(payload, content_encoding.lower())
    charset_match = _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        payload[:1024].decode("latin-1")
    )
    bom_charsets = (
        name for bom, name in _BYTE_ORDER_MARKS.items() if payload.startswith(bom)
    )
    try:
        charset = codecs.lookup(
            next(bom_charsets, charset_match[1] if charset_match else "utf-8")
        ).name
        # Browsers treat ASCII and ISO-8859-1 as Windows-1252, and pages rely on it.
        return payload.decode(
            "cp1252" if charset in ("ascii", "iso8859-1") else charset, "replace"
        )
    except (LookupError, UnicodeError):
        return payload.decode(errors="replace")


def _inflate(payload: bytes, encoding: str) -> bytes:
    # Try auto-detecting a gzip or zlib header first, then fall back to raw deflate.
    for wbits in (47, -15) if encoding in ("gzip", "x-gzip", "deflate") else ():
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(payload, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
    raise ValueError(f"the payload cannot be inflated from {encoding}")


def _parse_content_length(record: Message) -> int | None:
    length = record.by_name().get("content-length", "")
    return int(length) if re.fullmatch(r"[0-9]{1,18}", length) else None
