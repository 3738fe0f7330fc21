"""A folder of write-once files on any file system that PyArrow supports."""

import fcntl
import hashlib
import io
import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 1 << 20
_TEMP_FILE_PREFIX = ".draft-"


class FileEntry(NamedTuple):
    """A file with its size and modification time in microseconds, or a folder with neither."""

    path: str
    size_bytes: int | None = None
    written_at: int | None = None

    @property
    def is_file(self) -> bool:
        return self.size_bytes is not None


def iter_chunks(file: BinaryIO) -> Iterator[bytes]:
    while chunk := file.read(CHUNK_BYTES):
        yield chunk


class _SeekableFile(io.BufferedReader):
    def seek(self, offset: int, whence: int = 0) -> int:
        """Seek, raising OSError for a negative position, as readers such as ``zipfile`` expect."""
        try:
            return super().seek(offset, whence)
        except pa.ArrowInvalid as error:
            raise OSError(str(error)) from error


def open_uri(uri: str) -> BinaryIO:
    parent, _, name = uri.rpartition("/")
    return _SeekableFile(Folder(parent).open(name))


class Folder:
    """A folder handle that is cheap to serialize to tasks. All paths are relative to ``uri``."""

    def __init__(self, uri: str):
        self.uri = uri
        self._connection = None

    def __getstate__(self) -> dict:
        return vars(self) | {"_connection": None}

    @property
    def is_mounted(self) -> bool:
        """Whether this is a POSIX file system rather than HDFS or an object store."""
        return urlsplit(self.uri).scheme in ("", "file")

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        if path.startswith("/") or ".." in path.split("/"):
            raise ValueError(f"{path!r} does not lie inside {self.uri}")
        if self._connection is None:
            if self.is_mounted:
                local_root = os.path.abspath(
                    self.uri.removeprefix("file:").removeprefix("//")
                )
                self._connection = fs.LocalFileSystem(), local_root
            else:
                self._connection = fs.FileSystem.from_uri(self.uri)
        filesystem, root = self._connection
        return filesystem, posixpath.join(root, path)

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        filesystem, target = self._locate(path)
        info = filesystem.get_file_info(target)
        return info.size if info.is_file else None

    def open(self, path: str) -> pa.NativeFile:
        filesystem, target = self._locate(path)
        return filesystem.open_input_file(target)

    def read(self, path: str) -> bytes | None:
        if self.size(path) is None:
            return None
        with self.open(path) as file:
            return file.read()

    def sha256(self, path: str) -> str | None:
        if self.size(path) is None:
            return None
        digest = hashlib.sha256()
        with self.open(path) as file:
            for chunk in iter_chunks(file):
                digest.update(chunk)
        return digest.hexdigest()

    def entries(self, path: str = "", recursive: bool = False) -> list[FileEntry]:
        """List the files and folders under ``path``. The list is empty if it does not exist."""
        filesystem, target = self._locate(path)
        root = self._locate("")[1]
        selector = fs.FileSelector(
            target.rstrip("/"), allow_not_found=True, recursive=recursive
        )
        listing = (
            (info.path.removeprefix(root), info)
            for info in filesystem.get_file_info(selector)
        )
        return [
            (
                FileEntry(relative_path, info.size, info.mtime_ns // 1000)
                if info.is_file
                else FileEntry(relative_path)
            )
            for relative_path, info in listing
        ]

    def children(self, path: str) -> Iterator[FileEntry]:
        """Yield the entries directly under ``path``. A mounted folder is listed lazily."""
        if not self.is_mounted:
            yield from self.entries(path)
            return
        with os.scandir(self._locate(path)[1]) as dir_entries:
            for entry in dir_entries:
                relative_path = posixpath.join(path, entry.name)
                if entry.is_dir():
                    yield FileEntry(relative_path)
                elif not entry.name.startswith(_TEMP_FILE_PREFIX):
                    yield FileEntry(
                        relative_path,
                        entry.stat().st_size,
                        entry.stat().st_mtime_ns // 1000,
                    )

    def create(self, path: str) -> None:
        filesystem, target = self._locate(path)
        filesystem.create_dir(target)

    def move(self, path: str, new_path: str) -> None:
        """Rename a file, overwriting any existing file at ``new_path``."""
        filesystem, source = self._locate(path)
        filesystem.move(source, self._locate(new_path)[1])

    def write(self, path: str, content: bytes) -> None:
        """Create or replace a small file without exposing a partial write."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"{_TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
        )
        self.write_once(temp_path, [content])
        self.move(temp_path, path)

    def write_once(self, path: str, chunks: Iterable[bytes]) -> bool:
        """Create the file if it does not exist, and return whether this call created it.

        Data goes to a hidden temporary file first, so a failed task leaves no partial file at the
        target path. In a mounted folder, exactly one concurrent writer succeeds. Other stores
        cannot guarantee that through PyArrow, so jobs must hold a lock there: see ``sole_writer``.
        """
        if self.size(path) is not None:
            return False
        filesystem, target = self._locate(path)
        parent = posixpath.dirname(target)
        temp_path = posixpath.join(parent, f"{_TEMP_FILE_PREFIX}{uuid.uuid4().hex}")
        filesystem.create_dir(parent)
        try:
            with filesystem.open_output_stream(temp_path, compression=None) as file:
                for chunk in chunks:
                    file.write(chunk)
            if self.is_mounted:
                return _publish_if_absent(temp_path, target)
            if self.size(path) is not None:
                return False
            filesystem.move(temp_path, target)
            return True
        finally:
            if filesystem.get_file_info(temp_path).is_file:
                filesystem.delete_file(temp_path)


def _publish_if_absent(temp_path: str, target: str) -> bool:
    """Atomically publish ``temp_path`` as ``target``, returning False if it already exists.

    Use a hard link where supported, and otherwise rename under an exclusive directory lock.
    """
    try:
        os.link(temp_path, target)
        return True
    except FileExistsError:
        return False
    except OSError:
        parent_fd = os.open(posixpath.dirname(target), os.O_RDONLY)
    try:
        fcntl.flock(parent_fd, fcntl.LOCK_EX)
        if os.path.lexists(target):
            return False
        os.rename(temp_path, target)
        return True
    finally:
        os.close(parent_fd)
