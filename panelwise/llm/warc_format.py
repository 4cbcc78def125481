"""Parsing, serialization and digest utilities for WARC records (ISO 28500) and HTTP responses."""

import base64
import codecs
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

RECORD_END = b"\r\n\r\n"
# Maximum decompressed payload size. Larger payloads are reported as unreadable.
MAX_INFLATED_BYTES = 256 << 20

_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]{1,15})[^\n]*+\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_META_CHARSET = re.compile(rb"<meta[^>]+" + _CHARSET.pattern, re.IGNORECASE)


@dataclass(frozen=True)
class Message:
    """A WARC or HTTP message: start line, headers (order and case preserved) and body."""

    first_line: str
    headers: Sequence[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, raw: bytes, protocol: str) -> Self:
        separator = _BLANK_LINE.search(raw)
        if not (separator and raw.startswith(f"{protocol}/".encode())):
            raise ValueError(f"no {protocol} header")
        try:
            header_text = raw[: separator.start()].decode()
        except UnicodeDecodeError:
            header_text = raw[: separator.start()].decode("latin-1")
        first_line, *lines = _HEADER_FOLD.sub(" ", header_text).split("\n")
        fields = (line.partition(":") for line in lines)
        headers = [(name.strip(), value.strip()) for name, _, value in fields]
        return cls(first_line.strip(), headers, raw[separator.end() :])

    @cached_property
    def _first_values(self) -> dict[str, str]:
        return {name.lower(): value for name, value in reversed(self.headers)}

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the first value of a header, using a case-insensitive lookup."""
        return self._first_values.get(name.lower(), default)


def parse_record(raw: bytes) -> Message:
    """Parse a WARC record, with its block as `body`. Raise `ValueError` if malformed or truncated."""
    record = Message.parse(raw, "WARC")
    length = _content_length(record)
    if len(record.body) < length:
        raise ValueError("the block is cut off")
    return Message(record.first_line, record.headers, record.body[:length])


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, omitting headers set to None and adding `Content-Length`."""
    non_null_headers = {
        name: value for name, value in headers.items() if value is not None
    }
    lines = [
        f"{name}: {value}".replace("\r", " ")
        for name, value in non_null_headers.items()
    ]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + b"\r\n\r\n" + block + RECORD_END


def split_archive(content: bytes) -> Iterator[bytes]:
    """Yield records from a plain or gzipped file. On corruption, yield one bad record and stop."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    header_lines = []
    try:
        for line in stream:
            if line.strip():
                header_lines.append(line)
            elif header_lines:
                raw_header = b"".join([*header_lines, line])
                length = _content_length(Message.parse(raw_header, "WARC"))
                block = stream.read(length)
                yield raw_header + block + (RECORD_END if len(block) == length else b"")
                header_lines = []
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        header_lines.append(b"")
    if header_lines:
        yield b"".join(header_lines)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared_digest: str | None, data: bytes) -> bool | None:
    """Verify a Base32 or hex digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    value = value.rstrip("=")
    return value == actual.hex() or value == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def dechunk_payload(response: Message) -> bytes:
    """Decode chunked transfer encoding, tolerating bodies that the crawler already dechunked."""
    body = response.body
    if "chunked" not in response.get("Transfer-Encoding", "").lower():
        return body
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if size_match else body


def decode_payload(response: Message, payload: bytes) -> str:
    """Decompress and decode a payload using its BOM, header or meta charset (default UTF-8)."""
    content = _inflate(payload, response.get("Content-Encoding", "").lower())
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    charset_match = _CHARSET.search(response.get("Content-Type", "").encode())
    charset_match = charset_match or _META_CHARSET.search(content, 0, 1024)
    if not charset_match or content.startswith(codecs.BOM_UTF8):
        return content.decode("utf-8-sig", "replace")
    try:
        return content.decode(charset_match[1].decode(), "replace")
    except (LookupError, UnicodeError):
        return content.decode("utf-8", "replace")


def _content_length(record: Message) -> int:
    declared_length = record.get("Content-Length", "")
    if not (declared_length.isdecimal() and int(declared_length) < 1 << 31):
        raise ValueError("no usable Content-Length")
    return int(declared_length)


def _inflate(payload: bytes, content_encoding: str) -> bytes:
    if content_encoding in ("", "identity"):
        return payload
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        # Try a gzip or zlib header first, then fall back to raw deflate.
        for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
            decompressor = zlib.decompressobj(window_bits)
            try:
                content = decompressor.decompress(payload, MAX_INFLATED_BYTES)
            except zlib.error:
                continue
            if decompressor.eof:
                return content
    raise ValueError(f"unreadable {content_encoding} payload")
