"""Parse the headers and decode the bodies of HTTP messages stored in web archives."""

import re
import zlib
from typing import NamedTuple

# Larger bodies are left compressed, so that a decompression bomb cannot exhaust a task's memory.
MOST_DECODED_BYTES = 256 << 20

_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n|\r?\Z")
# zlib wbits values to try for each encoding. Servers send "deflate" with or without a wrapper.
_WRAPPED = zlib.MAX_WBITS + 32
_BARE = -zlib.MAX_WBITS
_WBITS_BY_ENCODING = {
    "gzip": (_WRAPPED,),
    "x-gzip": (_WRAPPED,),
    "deflate": (_WRAPPED, _BARE),
}


class HttpHead(NamedTuple):
    """Parsed response headers. ``codings`` lists the body's encodings in the order applied."""

    status: int | None = None
    content_type: str | None = None
    codings: tuple[str, ...] = ()


def parse_header_fields(head: bytes) -> tuple[str, dict[str, str]]:
    """Return the start line and the header fields, keyed by lowercase name."""
    unfolded = re.sub(r"\r?\n[ \t]", " ", head.decode(errors="replace"))
    start_line, *lines = unfolded.split("\n")
    fields = (line.partition(":") for line in lines)
    return start_line, {name.lower(): value.strip() for name, _, value in fields}


def parse_http_head(head: bytes) -> HttpHead:
    start_line, fields = parse_header_fields(head)
    status_match = _STATUS_LINE.match(start_line)
    raw_encodings = (
        f"{fields.get('content-encoding', '')},{fields.get('transfer-encoding', '')}"
    )
    encodings = (
        name
        for name in raw_encodings.lower().replace(",", " ").split()
        if name != "identity"
    )
    return HttpHead(
        int(status_match[1]) if status_match else None,
        fields.get("content-type"),
        tuple(encodings),
    )


def decode_body(
    body: bytes, encodings: tuple[str, ...]
) -> tuple[bytes, tuple[str, ...]]:
    """Return the decoded body and any encodings that could not be removed.

    Decoding stops at an unknown encoding, corrupt data or oversized output. Crawlers often dechunk
    the body but keep the header, so a body without valid chunk framing is treated as dechunked.
    """
    while encodings:
        decoded = (
            _decode_chunked(body)
            if encodings[-1] == "chunked"
            else _decompress(body, encodings[-1])
        )
        if decoded is None:
            break
        body, encodings = decoded, encodings[:-1]
    return body, encodings


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, keeping the partial data if it is truncated mid-chunk."""
    chunks, position = [], 0
    while position < len(body):
        if not (size_line := _CHUNK_SIZE.match(body, position)):
            return body
        if not (size := int(size_line[1], 16)):
            break
        if not (
            terminator := _CHUNK_END.match(body, min(size_line.end() + size, len(body)))
        ):
            return body
        chunks.append(body[size_line.end() : terminator.start()])
        position = terminator.end()
    return b"".join(chunks)


def _decompress(body: bytes, encoding: str) -> bytes | None:
    for wbits in _WBITS_BY_ENCODING.get(encoding, ()):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(body, MOST_DECODED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof and not decompressor.unused_data.strip(b"\0\r\n"):
            return decompressed
    return None
