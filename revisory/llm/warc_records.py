"""Read and write individual WARC records (ISO 28500), uncompressed or as gzip members."""

import base64
import hashlib
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from revisory.llm.http_message import parse_header_fields

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with a single extra field, "sl": the member's compressed and uncompressed lengths.
_SKIPPABLE_MEMBER = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_UINT32_PAIR_FORMAT = "<II"
_SKIPPABLE_HEAD_BYTES = len(_SKIPPABLE_MEMBER) + struct.calcsize(_UINT32_PAIR_FORMAT)
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD_END = re.compile(rb"\n\r?\n")
_HEADER_READ_BYTES = 512
_CHUNK_BYTES = 1 << 16
_CONTROL_CHAR_ESCAPES = {code: quote(chr(code)) for code in (*range(32), 127)}


class WarcRecord(NamedTuple):
    """A record's offset, its headers keyed by lowercase name, and lazy readers for its block.

    ``read_head`` consumes the block up to its first blank line, and ``read_block`` reads the rest.
    """

    offset: int
    headers: dict[str, str]
    read_head: Callable[[], bytes]
    read_block: Callable[[], bytes]


def encode_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding control characters."""
    lines = (
        f"{name}: {str(value).translate(_CONTROL_CHAR_ESCAPES)}\r\n"
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    )
    record = f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + _BLANK_LINE
    if not compress:
        return record
    compressed = zlib.compress(record, level=3, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack(_UINT32_PAIR_FORMAT, zlib.crc32(record), len(record))
    size = _SKIPPABLE_HEAD_BYTES + len(compressed) + len(trailer)
    return (
        _SKIPPABLE_MEMBER
        + struct.pack(_UINT32_PAIR_FORMAT, size, len(record))
        + compressed
        + trailer
    )


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_records(
    file: BinaryIO, start: int = 0, end: int | None = None
) -> Iterator[WarcRecord]:
    """Yield the records that start in a byte range. Adjacent ranges yield each record exactly once.

    A block that has not been read when the iterator advances is skipped: by seeking in an
    uncompressed file or a gzip member that declares its length, and otherwise by decompressing it
    in small chunks.

    Reading starts at the first apparent record header, and the preceding range validates that
    boundary by ending exactly there. Raises ValueError if it does not, or if the file is truncated
    or corrupt.
    """
    file.seek(0)
    stream_cls = _GzipStream if file.read(2) == _GZIP_MAGIC else _PlainStream
    size = file.seek(0, 2)
    end = size if end is None else min(end, size)
    first_offset = _find_record_offset(file, stream_cls, start, end) if start else 0
    if first_offset >= end:
        return
    stop_offset = _find_record_offset(file, stream_cls, end, size)
    stream = stream_cls(file, first_offset)
    while (record_head := stream.next_head()) and record_head[0] < stop_offset:
        headers = _parse_headers(record_head[1])
        stream.unread_block = int(headers["content-length"])
        yield WarcRecord(record_head[0], headers, stream.read_head, stream.read_block)
        stream.skip_block()
    if (record_head[0] if record_head else size) != stop_offset:
        raise ValueError(
            "a payload holds records of its own, so the file must be read unsplit"
        )


def _find_record_offset(
    file: BinaryIO, stream_cls: type["_PlainStream"], start: int, end: int
) -> int:
    """Return the offset of the first valid record header in the range, or ``end`` if none."""
    for chunk_start in range(start, end, _CHUNK_BYTES):
        origin = file.seek(max(chunk_start - len(_BLANK_LINE), 0))
        for match in stream_cls.OPENING.finditer(
            file.read(_CHUNK_BYTES + _HEADER_READ_BYTES), chunk_start - origin
        ):
            if (offset := origin + match.start()) >= end:
                break
            try:
                if (
                    record_head := stream_cls(file, offset).next_head()
                ) and record_head[0] == offset:
                    _parse_headers(record_head[1])
                    return offset
            except ValueError:
                continue
    return end


def _parse_headers(head: bytes) -> dict[str, str]:
    version, headers = parse_header_fields(head)
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("not the header of a WARC record")
    return headers


class _PlainStream:
    OPENING = re.compile(rb"WARC/(?<=\r\n\r\nWARC/)")

    def __init__(self, file: BinaryIO, start: int):
        self._file = file
        self._size = file.seek(0, 2)
        self._buffer = b""
        self.unread_block = 0
        file.seek(start)

    def next_head(self) -> tuple[int, bytes] | None:
        while not (head := self._buffer.lstrip(b"\r\n")):
            self._buffer = self._more(_HEADER_READ_BYTES)
            if not self._buffer:
                return None
        offset = self._offset(len(head))
        while _BLANK_LINE not in head:
            if not b"WARC/".startswith(head[:5]):
                raise ValueError("not the header of a WARC record")
            head += self._need(max(len(head), _HEADER_READ_BYTES))
        head, _, self._buffer = head.partition(_BLANK_LINE)
        return offset, head

    def read_head(self) -> bytes:
        while not (
            delimiter := _HTTP_HEAD_END.search(self._buffer, 0, self.unread_block)
        ):
            if (remaining := self.unread_block - len(self._buffer)) <= 0:
                return self.read_block()
            self._buffer += self._need(
                min(remaining, max(len(self._buffer), _HEADER_READ_BYTES))
            )
        head, self._buffer = (
            self._buffer[: delimiter.start()],
            self._buffer[delimiter.end() :],
        )
        self.unread_block -= delimiter.end()
        return head

    def read_block(self) -> bytes:
        return b"".join(self._block_pieces())

    def skip_block(self) -> None:
        if self.unread_block > len(self._buffer) and self._seek_past(
            self.unread_block - len(self._buffer)
        ):
            self._buffer, self.unread_block = b"", 0
        for _ in self._block_pieces():
            pass

    def _block_pieces(self) -> Iterator[bytes]:
        while self.unread_block:
            data = self._buffer or self._need(min(self.unread_block, _CHUNK_BYTES))
            chunk, self._buffer = data[: self.unread_block], data[self.unread_block :]
            self.unread_block -= len(chunk)
            yield chunk

    def _need(self, max_bytes: int) -> bytes:
        if not (data := self._more(max_bytes)):
            raise ValueError("the file ends inside a record")
        return data

    def _seek(self, position: int) -> None:
        if position > self._size:
            raise ValueError("the file ends inside a record")
        self._file.seek(position)

    def _more(self, max_bytes: int) -> bytes:
        return self._file.read(max_bytes)

    def _offset(self, buffered_bytes: int) -> int:
        return self._file.tell() - buffered_bytes

    def _seek_past(self, size: int) -> bool:
        self._seek(self._file.tell() + size)
        return True


class _GzipStream(_PlainStream):
    """Decompresses on demand. A record's offset is the offset of its gzip member."""

    OPENING = re.compile(_GZIP_MAGIC + b"\x08")

    def __init__(self, file: BinaryIO, start: int):
        super().__init__(file, start)
        self._inflater, self._packed = None, b""
        self._start = self._end = self._left = 0

    def _more(self, max_bytes: int) -> bytes:
        while self._inflater or self._open_member():
            self._packed = self._packed or self._file.read(max_bytes)
            if not self._packed:
                raise ValueError("the file ends inside a gzip member")
            try:
                data = self._inflater.decompress(self._packed, max_bytes)
            except zlib.error as error:
                raise ValueError(f"damaged gzip member: {error}") from error
            self._packed, self._left = self._inflater.unconsumed_tail, self._left - len(
                data
            )
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            if data:
                return data
        return b""

    def _open_member(self) -> bool:
        self._start, self._left = self._file.tell(), -1
        self._packed = self._file.read(_SKIPPABLE_HEAD_BYTES)
        has_extra = len(self._packed) == _SKIPPABLE_HEAD_BYTES and self._packed[3] & 4
        if has_extra and self._packed[12:16] == _SKIPPABLE_MEMBER[12:]:
            size, self._left = struct.unpack(_UINT32_PAIR_FORMAT, self._packed[16:])
            self._end = self._start + size
        self._inflater = (
            zlib.decompressobj(zlib.MAX_WBITS + 16) if self._packed else None
        )
        return bool(self._packed)

    def _offset(self, buffered_bytes: int) -> int:
        return self._start

    def _seek_past(self, size: int) -> bool:
        """Skip the member if it ends with this record and its declared end is a member boundary."""
        if not self._inflater or self._left != size + len(_BLANK_LINE):
            return False
        position = self._file.tell()
        if position <= self._end <= self._size:
            self._file.seek(self._end)
            if self._file.read(2) in (_GZIP_MAGIC, b""):
                self._inflater, position = None, self._end
        self._file.seek(position)
        return self._inflater is None
