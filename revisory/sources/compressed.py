"""Read folders in which any file may be compressed, regardless of its extension."""

import bz2
import gzip
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column

from revisory.sources.files import apply_file_udf
from revisory.sources.folder import CHUNK_BYTES, Folder, iter_chunks

_PREPARED_TEXT_TYPE = pa.struct(
    {"compression": pa.string(), "size_bytes": pa.int64(), "error": pa.string()}
)


class DecompressingFolder(Folder):
    """A view of ``folder`` that opens a file's decompressed copy when one exists."""

    def __init__(self, folder: Folder, cache_folder: Folder):
        super().__init__(folder.uri)
        self._copies = cache_folder

    def open(self, path: str) -> pa.NativeFile:
        return (
            super().open(path)
            if self._copies.size(path) is None
            else self._copies.open(path)
        )

    def unpack(self, path: str) -> dict:
        with super().open(path) as file:
            magic = file.read(3)
            file.seek(0)
            if magic.startswith(b"\x1f\x8b"):
                compression, chunks = "GZIP", iter_chunks(
                    gzip.GzipFile(fileobj=file, mode="rb")
                )
            elif magic == b"BZh":
                compression, chunks = "BZIP2", _iter_bzip2_chunks(file)
            else:
                return {"compression": "NONE", "size_bytes": file.size()}
            try:
                self._copies.write_once(path, chunks)
            except (EOFError, gzip.BadGzipFile, zlib.error):
                return {"compression": compression, "error": "BAD_COMPRESSION"}
        return {"compression": compression, "size_bytes": self._copies.size(path)}


def prepare_text(folder: Folder, path: Column | str) -> Column:
    """Return a struct of the file's ``compression`` and uncompressed ``size_bytes`` or ``error``.

    Only a :class:`DecompressingFolder` detects compression. It decompresses each file once, so
    that multiple tasks can then read the copy in blocks.
    """

    def prepare_file(file_path: str) -> dict:
        if (size := folder.size(file_path)) is None:
            return {"error": "MISSING_FILE"}
        if isinstance(folder, DecompressingFolder):
            return folder.unpack(file_path)
        return {"compression": "NONE", "size_bytes": size}

    return apply_file_udf(prepare_file, _PREPARED_TEXT_TYPE, path)


def _iter_bzip2_chunks(file: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks. Unlike ``bz2.open``, raise on a corrupt second member."""
    data = file.read(CHUNK_BYTES)
    while data:
        decompressor = bz2.BZ2Decompressor()
        while not decompressor.eof:
            if decompressor.needs_input and not (
                data := data or file.read(CHUNK_BYTES)
            ):
                raise EOFError("The file ends inside a member")
            try:
                chunk, data = decompressor.decompress(data, CHUNK_BYTES), b""
            except OSError as error:
                raise EOFError("A member cannot be read to its end") from error
            yield chunk
        data = decompressor.unused_data or file.read(CHUNK_BYTES)
