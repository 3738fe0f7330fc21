"""Batch naming conventions and the directory layout of the landing folder."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PREFIX = "releases"

ARCHIVE_FILE = "source.zip"
DATA_FILE = "data.csv"
MANIFEST_FILE = "manifest.json"
MARKER_FILE = "_READY.csv"
# Listed in write order. The marker is written last to signal that the other files are complete.
BATCH_FILES = (ARCHIVE_FILE, DATA_FILE, MANIFEST_FILE, MARKER_FILE)

BATCH_HASH_DIGITS = 16
BATCH_ID_PATTERN = r"\A[0-9]{8}-[0-9a-f]{16}\z"
SHA256_PATTERN = r"\A[0-9a-f]{64}\z"


def product_id(table_id: Column) -> Column:
    """Strip the dashes and the two-digit view suffix from a table id."""
    return F.substring(F.replace(table_id, F.lit("-")), 1, 8)


def batch_id(table_id: Column, archive_sha256: Column) -> Column:
    """Build a content-addressed batch id: the same table and archive always give the same id."""
    short_hash = F.substring(archive_sha256, 1, BATCH_HASH_DIGITS)
    return F.concat(product_id(table_id), F.lit("-"), short_hash)


def batch_path(file_name: str, prefix: str = DEFAULT_PREFIX) -> Column:
    """Build a batch file's relative path from the ``table_id`` and ``batch_id`` columns."""
    return F.concat(
        F.lit(f"{prefix.strip('/')}/"),
        "table_id",
        F.lit("/batch_id="),
        "batch_id",
        F.lit(f"/{file_name}"),
    )


def parse_batch_path(path: Column, prefix: str = DEFAULT_PREFIX) -> dict[str, Column]:
    """Parse a path built by :func:`batch_path`. All parts are empty if the path does not match."""
    pattern = rf"\A{re.escape(prefix.strip('/'))}/([^/]+)/batch_id=([^/]+)/([^/]+)\z"
    names = ("table_id", "batch_id", "file_name")
    return {
        name: F.regexp_extract(path, pattern, group)
        for group, name in enumerate(names, 1)
    }
