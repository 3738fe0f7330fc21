"""A ``warc`` Spark data source for reading web archives and writing deduplicated pages.

The reader partitions its input by file, or optionally by byte range. It parses each record's WARC
headers, then its HTTP headers, and evaluates pushed-down predicates after each step, so payloads of
filtered-out records are never decoded. Any file system that PyArrow can open is supported.
"""

import io
import operator
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from revisory.llm.corpus import text_or_empty
from revisory.llm.http_message import HttpHead, decode_body, parse_http_head
from revisory.llm.warc_records import (
    WarcRecord,
    encode_record,
    payload_digest,
    read_records,
)
from revisory.operators.skew import find_hot_keys, salted_join
from revisory.session import materialize, qualify_path, get_parallelism
from revisory.sources.folder import Folder

# Maps each column to its WARC header and type. The last three headers are specific to this library.
_HEADER_COLUMNS = {
    "record_type": ("warc-type", pa.string()),
    "record_id": ("warc-record-id", pa.string()),
    "date": ("warc-date", pa.string()),
    "target_uri": ("warc-target-uri", pa.string()),
    "content_type": ("content-type", pa.string()),
    "content_length": ("content-length", pa.int64()),
    "payload_digest": ("warc-payload-digest", pa.string()),
    "refers_to": ("warc-refers-to", pa.string()),
    "page_id": ("page-id", pa.int64()),
    "refers_to_page_id": ("refers-to-page-id", pa.int64()),
    "payload_length": ("payload-length", pa.int64()),
}
_HTTP_COLUMNS = {"http_status": pa.int64(), "http_content_type": pa.string()}
_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        *((column, dtype) for column, (_, dtype) in _HEADER_COLUMNS.items()),
        ("headers", pa.map_(pa.string(), pa.string())),
        *_HTTP_COLUMNS.items(),
        ("payload", pa.binary()),
        ("payload_coding", pa.string()),
    ]
)
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
# File prefix for task attempts, and the folder of per-job manifests listing the committed files.
_PART, _COMMITTED = "attempt-", "_committed"
_COMMIT_MANIFEST_PATTERN = re.compile(f"(|.*/){_COMMITTED}/[^.][^/]*")


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    payloads: bool = True,
    decode: bool = True,
    partition_bytes: int = 128 << 20,
    split_files: bool = False,
) -> DataFrame:
    """Read records from a WARC file, or from all ``.warc`` and ``.warc.gz`` files under a folder.

    Filters on ``file``, ``offset`` and the header columns are pushed down to the reader. If
    ``payloads`` is false, ``payload`` is null and only headers are decoded. Missing headers are
    null, and a folder with no archives returns no rows. A truncated or corrupt file fails the job
    with an error naming the file.

    For HTTP messages, the payload is the message body. ``decode`` removes chunked, gzip and deflate
    encodings, and ``payload_coding`` lists any encodings that remain.

    ``split_files`` splits files larger than ``partition_bytes`` across tasks. It returns the same
    rows, but fails if a split boundary falls inside an archive nested in a payload.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    reader = spark.read.format(WarcSource.name()).options(
        payloads=payloads,
        decode=decode,
        partitionBytes=partition_bytes,
        splitFiles=split_files,
        tasks=get_parallelism(spark),
    )
    # Spark only replans a Python data source for queries with a filter. Without this no-op filter,
    # an unfiltered query would reuse the previous query's plan and its pushed-down predicates.
    return reader.load(qualify_path(spark, path)).filter(F.col("offset") >= 0)


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 256 << 20,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Atomically append one record per row to the folder. If the job fails, readers see none.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the minimum
    id is written as a ``response`` and the others as ``revisit`` records that refer to it. Rows
    tied for the minimum id are all responses, and null ids are ordered last. Null HTML is written
    as an empty payload and a null URL as ``about:blank``. Other columns are ignored, and empty
    input writes no archive.

    The lookup table holds only duplicated payloads, so pages are not shuffled as long as it is
    small enough for Spark to broadcast. Hot keys (heavily duplicated payloads) are salted.
    """
    hashed_pages = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).cast("string").alias("url"),
        text_or_empty(html_column).cast("binary").alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    duplicates = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    )
    duplicates = materialize(duplicates.filter("copies > 1"))
    hot_keys = find_hot_keys(
        hashed_pages, ["content"], duplicates.agg(F.max("copies")).first()[0] or 0
    )
    records = salted_join(
        hashed_pages, duplicates, ["content"], "left", hot_keys
    ).select(
        "page_id",
        "url",
        "payload",
        F.nullif("first_id", "page_id").alias("refers_to_page_id"),
    )
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    writer = records.write.format(WarcSource.name()).mode("append")
    writer.options(compress=compress, fileBytes=file_bytes).save(
        qualify_path(spark, path)
    )


class WarcSource(ds.DataSource):
    """Reads arbitrary WARC files and writes rows of page_id, url, payload and refers_to_page_id."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            self.options.get("payloads", "true") == "true",
            int(self.options.get("partitionBytes", 128 << 20)),
            int(self.options.get("tasks", 1)),
            decode=self.options.get("decode", "true") == "true",
            split_files=self.options.get("splitFiles", "false") == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only ever added to a folder")
        return WarcWriter(
            Folder(self.options["path"]),
            self.options.get("compress", "true") == "true",
            int(self.options.get("fileBytes", 256 << 20)),
        )


class _FileSplit(NamedTuple):
    size: int
    uri: str
    start: int


class WarcReader(ds.DataSourceReader):
    def __init__(
        self,
        path: str,
        payloads: bool,
        partition_bytes: int,
        tasks: int,
        *,
        decode: bool = True,
        split_files: bool = False,
    ):
        self._path = path.rstrip("/")
        self._payloads = payloads
        self._decode = decode
        self._partition_bytes = partition_bytes
        self._tasks = tasks
        self._split_files = split_files
        self._on_record: list[ds.Filter] = []
        self._on_message: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        pushed = [pred for pred in filters if _is_header_predicate(pred)]
        self._on_record = [
            pred for pred in pushed if _get_predicate_column(pred) not in _HTTP_COLUMNS
        ]
        self._on_message = [
            pred for pred in pushed if _get_predicate_column(pred) in _HTTP_COLUMNS
        ]
        return [pred for pred in filters if not _is_header_predicate(pred)]

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack file splits into partitions, largest first. Large splits get their own task."""
        splits = sorted(self._ranges(), reverse=True)
        target_bytes = min(
            self._partition_bytes, sum(split.size for split in splits) / self._tasks
        )
        groups, remaining_bytes = [], -1
        for split in splits:
            if split.size > remaining_bytes:
                groups.append([])
                remaining_bytes = target_bytes
            groups[-1].append(split)
            remaining_bytes -= split.size
        return [ds.InputPartition(group) for group in groups or [[]]]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += 1_024 + len(row["payload"] or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    def _ranges(self) -> Iterator[_FileSplit]:
        file_filters = [
            pred for pred in self._on_record if _get_predicate_column(pred) == "file"
        ]
        for uri, size in _list_archives(self._path):
            if size and all(
                _evaluate_predicate(pred, {"file": uri}) for pred in file_filters
            ):
                split_bytes = self._partition_bytes if self._split_files else size
                for start in range(0, size, split_bytes):
                    yield _FileSplit(min(split_bytes, size - start), uri, start)

    def _rows(self, split: _FileSplit) -> Iterator[dict]:
        folder, _, name = split.uri.rpartition("/")
        try:
            with io.BufferedReader(Folder(folder).open(name), 1 << 20) as file:
                for record in read_records(file, split.start, split.start + split.size):
                    if row := self._row(split.uri, record):
                        yield row
        except ValueError as error:
            raise ValueError(f"Cannot read {split.uri}: {error}") from error

    def _row(self, uri: str, record: WarcRecord) -> dict | None:
        """Parse a record into a row, or stop reading and return None once a predicate fails."""
        row = {
            "file": uri,
            "offset": record.offset,
            **_parse_header_columns(record.headers),
        }
        if not all(_evaluate_predicate(pred, row) for pred in self._on_record):
            return None
        is_http = (row["content_type"] or "").lower().startswith("application/http")
        head = parse_http_head(record.read_head()) if is_http else HttpHead()
        row |= {"http_status": head.status, "http_content_type": head.content_type}
        if not all(_evaluate_predicate(pred, row) for pred in self._on_message):
            return None
        payload = record.read_block() if self._payloads else None
        codings = head.codings if payload else ()
        if self._decode:
            payload, codings = decode_body(payload, codings)
        coding = ", ".join(codings) or None
        return row | {
            "headers": record.headers,
            "payload": payload,
            "payload_coding": coding,
        }


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    files: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, folder: Folder, compress: bool, file_bytes: int):
        self._folder = folder
        self._compress = compress
        self._file_bytes = file_bytes
        self._job = uuid.uuid4()
        self._date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        pages = (page.as_py() for batch in iterator for page in batch.to_struct_array())
        records = (self._record(**page) for page in pages)
        attempt_prefix = (
            f"{_PART}{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        )
        files = []
        for first_record in records:
            files.append(
                f"{attempt_prefix}-{len(files):05d}.warc" + ".gz" * self._compress
            )
            self._folder.write_once(
                files[-1], self._one_file(chain([first_record], records))
            )
        return _WarcCommitMessage(files)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        manifest_lines = (
            f"{name}\n".encode() for message in messages for name in message.files
        )
        self._folder.write_once(f"{_COMMITTED}/{self._job}", manifest_lines)

    def _one_file(self, records: Iterator[bytes]) -> Iterator[bytes]:
        size = 0
        for record in records:
            yield record
            if (size := size + len(record)) >= self._file_bytes:
                return

    def _record(
        self,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        refers_to_page_id: int | None,
    ) -> bytes:
        digest = payload_digest(payload)
        is_revisit = refers_to_page_id is not None

        def response_id(response_page_id: int | None) -> str:
            """Derive a deterministic record id, so revisits in other tasks can refer to it."""
            return f"<{uuid.uuid5(self._job, f'{response_page_id} {digest}').urn}>"

        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": (
                f"<{uuid.uuid4().urn}>" if is_revisit else response_id(page_id)
            ),
            "WARC-Date": self._date,
            "WARC-Target-URI": url or "about:blank",
            "WARC-Payload-Digest": digest,
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": response_id(refers_to_page_id) if is_revisit else None,
            "Page-ID": page_id,
            "Refers-To-Page-ID": refers_to_page_id,
            "Payload-Length": len(payload),
            "Content-Type": "application/http; msgtype=response",
        }
        block = _HTTP_HEAD_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
        return encode_record(headers, block, self._compress)


def _list_archives(path: str) -> list[tuple[str, int]]:
    """List the URI and size of each archive, excluding files from uncommitted task attempts."""
    parent, _, name = path.rpartition("/")
    if (size := Folder(parent).size(name)) is not None:
        return [(path, size)]
    folder = Folder(path)
    entries = folder.entries(recursive=True)
    if not entries and name not in (entry.path for entry in Folder(parent).entries()):
        raise FileNotFoundError(path)
    manifests = filter(
        None, (_COMMIT_MANIFEST_PATTERN.fullmatch(entry.path) for entry in entries)
    )
    committed = {
        m[1] + file for m in manifests for file in folder.read(m[0]).decode().split()
    }
    return [
        (f"{path}/{entry.path}", entry.size_bytes)
        for entry in entries
        if entry.is_file
        and entry.path.lower().endswith((".warc", ".warc.gz"))
        and (
            entry.path in committed
            or not entry.path.rpartition("/")[2].startswith(_PART)
        )
    ]


def _parse_header_columns(headers: dict[str, str]) -> dict[str, str | int | None]:
    row = {}
    for column, (header, dtype) in _HEADER_COLUMNS.items():
        value = headers.get(header)
        if value is not None and pa.types.is_int64(dtype):
            value = int(value) if value.removeprefix("-").isdecimal() else None
        row[column] = value
    return row


def _get_predicate_column(predicate: ds.Filter) -> str:
    return (
        _get_predicate_column(predicate.child)
        if isinstance(predicate, ds.Not)
        else predicate.attribute[0]
    )


def _is_header_predicate(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _is_header_predicate(predicate.child)
    if isinstance(predicate, ds.In) and None in predicate.value:
        return False
    supported = type(predicate) in (*_COMPARISONS, ds.IsNull, ds.IsNotNull)
    return supported and _get_predicate_column(predicate) in (
        "file",
        "offset",
        *_HEADER_COLUMNS,
        *_HTTP_COLUMNS,
    )


def _evaluate_predicate(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic: a comparison with null returns None."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[_get_predicate_column(predicate)]
    if isinstance(predicate, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(predicate, ds.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
