"""Readers for ZIP archives, given either as bytes or as the URI of a file of any size."""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.sources.csv_blocks import count_records, iter_line_blocks, parse_records
from revisory.sources.files import list_files, open_folder, apply_file_udf
from revisory.sources.folder import Folder, iter_chunks, open_uri

# Errors the standard library raises for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_FINGERPRINT_TYPE = pa.struct({"sha256": pa.string(), "size_bytes": pa.int64()})
_INSPECTION_TYPE = pa.struct(
    {
        "error": pa.string(),
        "member": pa.string(),
        "sha256": pa.string(),
        "size_bytes": pa.int64(),
        "header": pa.list_(pa.string()),
        "record_count": pa.int64(),
    }
)


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """List all files under ``<path>/<table_id>/``, of any name or size, as path-based downloads.

    A file's modification time is used as its fetch time, and therefore as its release time. If
    the actual times and URLs are known, supply a downloads table with those and the paths instead.
    """
    inbox = open_folder(spark, path)
    uri = F.concat(F.lit(f"{inbox.uri}/"), "path")
    return list_files(spark, inbox, depth=1).select(
        F.xxhash64(uri).alias("download_id"),
        F.split_part("path", F.lit("/"), F.lit(-2)).alias("table_id"),
        uri.alias("source_url"),
        F.lit(None).cast("string").alias("source_last_modified"),
        F.col("written_at").alias("fetched_at"),
        uri.alias("path"),
    )


def fingerprint_file(uri: Column | str) -> Column:
    """Return a struct of the file's ``sha256`` and ``size_bytes``, or null if it is missing.

    ``sha256`` is null for an empty file.
    """

    def compute_fingerprint(file_uri: str) -> dict | None:
        try:
            with open_uri(file_uri) as file:
                digest = hashlib.file_digest(file, "sha256").hexdigest()
                size = file.tell()
        except FileNotFoundError:
            return None
        return {"sha256": digest if size else None, "size_bytes": size}

    return apply_file_udf(compute_fingerprint, _FINGERPRINT_TYPE, uri)


def spool_archive(
    spool: Folder, landing: Folder, content: Column, sha256: str, marker: str
) -> Column:
    """Write the bytes to ``spool`` from the task that reads them, and return their URI.

    Writes nothing and returns null if the ``marker`` file already exists in ``landing``.
    """

    def write_archive(data: bytes, digest: str, marker_path: str) -> str | None:
        if landing.size(marker_path) is not None:
            return None
        spool.write_once(spool_path := f"{digest[:2]}/{digest}.zip", [data])
        return f"{spool.uri}/{spool_path}"

    return apply_file_udf(write_archive, pa.string(), content, sha256, marker)


def inspect_archive(archive: Column | str, parse: bool = True) -> Column:
    """Return a struct describing the archive's single data CSV, or holding an ``error`` code.

    With ``parse``, the struct includes ``header`` and ``record_count`` unless the CSV is
    malformed. The CSV is hashed and its records are counted in a single pass.
    """
    return apply_file_udf(
        lambda source: _inspect(source, parse), _INSPECTION_TYPE, archive
    )


def extract_data_csv(
    folder: Folder, path: Column | str, archive: Column | str
) -> Column:
    """Extract an inspected archive's data CSV to ``path``, unless the path is null or exists."""

    def extract(target_path: str, source: bytes | str) -> bool:
        return folder.write_once(target_path, _iter_data_chunks(source))

    return apply_file_udf(extract, pa.bool_(), path, archive)


def store_release(folder: Folder, uri: Column, *columns: Column | str) -> Column:
    """Write an inspected archive, its data CSV and then its manifest, without overwriting.

    ``columns`` are the archive's path and SHA-256, the CSV's path and SHA-256, and the manifest's
    path and bytes. The stored archive and CSV are checksummed even if another writer created
    them. On a mismatch, the remaining files are skipped and the result is false.
    """

    def write_release(
        source,
        archive_path,
        archive_hash,
        data_path,
        data_hash,
        manifest_path,
        manifest,
    ):
        for path, expected_hash, chunks in (
            (archive_path, archive_hash, _iter_archive_chunks(source)),
            (data_path, data_hash, _iter_data_chunks(source)),
        ):
            folder.write_once(path, _verify_checksum(chunks, expected_hash, source))
            if folder.sha256(path) != expected_hash:
                return False
        folder.write_once(manifest_path, [manifest])
        return True

    return apply_file_udf(write_release, pa.bool_(), uri, *columns)


def _open(source: bytes | str) -> BinaryIO:
    return io.BytesIO(source) if isinstance(source, bytes) else open_uri(source)


def _find_data_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    members = ((info, info.filename.lower()) for info in archive.infolist())
    return [
        info
        for info, name in members
        if name.endswith(".csv") and "metadata" not in name
    ]


def _iter_archive_chunks(source: bytes | str) -> Iterator[bytes]:
    with _open(source) as file:
        yield from iter_chunks(file)


def _iter_data_chunks(source: bytes | str) -> Iterator[bytes]:
    with _open(source) as file, zipfile.ZipFile(file) as archive:
        yield from iter_chunks(archive.open(_find_data_members(archive)[0]))


def _hash_chunks(chunks: Iterable[bytes], digest) -> Iterator[bytes]:
    for chunk in chunks:
        digest.update(chunk)
        yield chunk


def _verify_checksum(
    chunks: Iterable[bytes], expected_hash: str, source: str
) -> Iterator[bytes]:
    """Yield the chunks, then raise on a checksum mismatch to abort the write.

    This keeps a file that was still being written from landing at a content-addressed path.
    """
    yield from _hash_chunks(chunks, digest := hashlib.sha256())
    if digest.hexdigest() != expected_hash:
        raise OSError(f"{source} has changed while it was being landed")


def _inspect(source: bytes | str, parse: bool) -> dict:
    with _open(source) as file:
        if not file.read(1):
            return {"error": "EMPTY_DOWNLOAD"}
        try:
            archive = zipfile.ZipFile(file)
            match _find_data_members(archive):
                case []:
                    return {"error": "NO_DATA_CSV"}
                case [member]:
                    return _describe_member(archive, member, parse)
                case _:
                    return {"error": "SEVERAL_DATA_CSVS"}
        except _CORRUPT_ARCHIVE_ERRORS:
            return {"error": "BAD_ZIP"}


def _describe_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, parse: bool
) -> dict:
    digest, block_sizes = hashlib.sha256(), []

    def track_hash_and_size(blocks: Iterable[bytes]) -> Iterator[bytes]:
        for block in _hash_chunks(blocks, digest):
            block_sizes.append(len(block))
            yield block if parse else b""

    count, parse_error = count_records(
        track_hash_and_size(iter_line_blocks(archive.open(member)))
    )
    if not block_sizes:
        return {"error": "EMPTY_CSV"}
    metadata = {
        "member": member.filename,
        "sha256": digest.hexdigest(),
        "size_bytes": sum(block_sizes),
    }
    if parse_error or not parse:
        return metadata
    with io.TextIOWrapper(archive.open(member), "utf-8-sig", newline="") as text:
        return metadata | {
            "header": next(parse_records(text), []),
            "record_count": max(count - 1, 0),
        }
