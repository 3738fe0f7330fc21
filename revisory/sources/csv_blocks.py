"""Parse a CSV file block by block within a task.

``quoted`` is 1 for a block that starts inside a quoted field, and 0 otherwise.
"""

import codecs
import csv
import io
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import chain, islice
from statistics import mode
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyarrow import csv as arrow_csv

from revisory.sources.folder import Folder

MALFORMED = (csv.Error, UnicodeDecodeError)

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_VALID_QUOTING_PATTERN = rf"\A(?:{_FIELD_PATTERN}(?:,|\r?\n))*{_FIELD_PATTERN}\z"
_STREAMED_BLOCK_BYTES = 4 << 20
_MAX_QUOTE_LOOKAHEAD_LINES = 100


def parse_records(lines: Iterable[str]) -> Iterator[list[str]]:
    """Parse comma-separated, optionally quoted fields (``""`` escapes), skipping blank lines."""
    csv.field_size_limit(2**31 - 1)
    return filter(None, csv.reader(lines, strict=True))


def iter_line_blocks(
    stream: BinaryIO, size: int = _STREAMED_BLOCK_BYTES
) -> Iterator[bytes]:
    """Yield the stream in blocks of whole lines, with bounded lookahead to close open quotes."""
    while data := stream.read(size) + stream.readline():
        parts, quote_count = [data], data.count(b'"')
        while (
            quote_count % 2
            and len(parts) <= _MAX_QUOTE_LOOKAHEAD_LINES
            and (line := stream.readline())
        ):
            parts.append(line)
            quote_count += line.count(b'"')
        yield b"".join(parts)


def count_records(blocks: Iterable[bytes]) -> tuple[int, str | None]:
    """Return a file's record count, including the header, and its error code, if any.

    BAD_UTF8 takes precedence over UNCLOSED_QUOTE. All blocks are consumed, even after an error.
    """
    count, quoted, error_code = 0, 0, None
    for index, data in enumerate(blocks):
        if not _is_utf8(data):
            error_code = "BAD_UTF8"
        elif error_code:
            continue
        elif stats := _count_record_starts(
            data if index else data.removeprefix(codecs.BOM_UTF8), quoted
        ):
            count = count + stats["started"]
            quoted = stats["ends_quoted"]
        else:
            error_code = "UNCLOSED_QUOTE"
    return count, error_code or ("UNCLOSED_QUOTE" if quoted else None)


class CsvBlock:
    """The lines of a file that begin in the byte range ``[start, start + size)``."""

    def __init__(self, folder: Folder, path: str, start: int, size: int):
        self._folder, self._path = folder, path
        with self._open(max(start - 1, 0)) as file:
            first_line_offset = start - 1 + len(file.readline()) if start else 0
            data = file.read(max(start + size - first_line_offset, 0))
            if data and not data.endswith(b"\n"):
                data += file.readline()
        self._end = first_line_offset + len(data)
        self._data = data if start else data.removeprefix(codecs.BOM_UTF8)

    def tally(self, quoted: int) -> dict | None:
        """Return the block's count of record starts and final quote state, or None if malformed."""
        return _count_record_starts(self._data, quoted)

    def read(
        self, schema: pa.Schema, quoted: int, first_number: int, started: int | None
    ) -> pa.Table:
        """Read the ``started`` records that begin in the block, or all records if it is None."""
        num_columns = len(schema) - 3
        if not quoted and (parsed := _parse_with_arrow(self._data, num_columns)):
            field_counts, columns = parsed
        else:
            try:
                with closing(self._later_lines()) as remaining_lines:
                    records = parse_records(
                        chain(
                            _lines(self._data, quoted),
                            remaining_lines if started else (),
                        )
                    )
                    rows = list(islice(islice(records, quoted, None), started))
            except MALFORMED:
                return pa.Table.from_pylist([{"path": self._path}], schema)
            field_counts = [len(row) for row in rows]
            columns = _rows_to_columns(rows, num_columns)
        record_numbers = np.arange(first_number, first_number + len(field_counts))
        paths = pa.repeat(self._path, len(field_counts))
        return pa.table([paths, record_numbers, field_counts, *columns], schema=schema)

    def _open(self, offset: int) -> io.BufferedReader:
        file = io.BufferedReader(self._folder.open(self._path), 1 << 16)
        file.seek(offset)
        return file

    def _later_lines(self) -> Iterator[str]:
        """Yield the lines after the block, to complete a record that crosses the boundary."""
        with io.TextIOWrapper(self._open(self._end), "utf-8", newline="") as file:
            yield from file


def _count_record_starts(data: bytes, quoted: int) -> dict | None:
    if quoted and b'"' not in data and data.isascii():
        return {"started": 0, "ends_quoted": 1}
    if not quoted and (parsed := _parse_with_arrow(data, 1)):
        return {"started": len(parsed[0]), "ends_quoted": 0}
    # The parser consumes this blank sentinel line only if it has not hit an earlier error.
    sentinel = iter(["\n"])
    completed_count = ends_quoted = 0
    try:
        for _ in parse_records(chain(_lines(data, quoted), sentinel)):
            completed_count += 1
    except MALFORMED:
        if next(sentinel, None):
            return None
        ends_quoted = 1
    return {
        "started": completed_count - quoted + ends_quoted,
        "ends_quoted": ends_quoted,
    }


def _parse_with_arrow(data: bytes, num_columns: int) -> tuple[np.ndarray, list] | None:
    """Return the field count of each record and the first ``num_columns`` columns.

    Return None unless the data consists of complete, correctly quoted records. Arrow is ten times
    as fast as the csv module but lenient, so quoting is validated first. Arrow skips ragged rows
    (those with an atypical field count), and only those fall back to the csv module.
    """
    if data.startswith(codecs.BOM_UTF8) or not _is_utf8(data):
        return None
    if not compute.match_substring_regex(
        pa.scalar(data), _VALID_QUOTING_PATTERN
    ).as_py():
        return None
    expected_fields = mode(
        [len(row) for row in islice(parse_records(_lines(data, 0)), 9)] or [1]
    )
    column_names = [str(index) for index in range(max(expected_fields, num_columns))]
    ragged_rows = {}

    def collect_ragged_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows[row.number - 1] = next(
            parse_records(io.StringIO(row.text, newline=""))
        )
        return "skip"

    try:
        table = arrow_csv.read_csv(
            pa.BufferReader(data),
            arrow_csv.ReadOptions(
                column_names=column_names[:expected_fields],
                use_threads=False,
                block_size=len(data) + 1,
            ),
            arrow_csv.ParseOptions(
                newlines_in_values=True, invalid_row_handler=collect_ragged_row
            ),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(column_names[:num_columns], pa.string()),
                include_columns=column_names[:num_columns],
                include_missing_columns=True,
                check_utf8=False,
            ),
        )
    except pa.ArrowInvalid:
        return None
    field_counts = np.full(table.num_rows + len(ragged_rows), expected_fields)
    if ragged_rows:
        field_counts[list(ragged_rows)] = [len(row) for row in ragged_rows.values()]
        ragged_table = pa.table(
            _rows_to_columns(list(ragged_rows.values()), num_columns),
            schema=table.schema,
        )
        file_order = np.argsort(
            np.argsort(field_counts != expected_fields, kind="stable")
        )
        table = pa.concat_tables([table, ragged_table]).take(file_order)
    return field_counts, table.columns


def _rows_to_columns(rows: list[list[str]], num_columns: int) -> list[list[str | None]]:
    return [
        [row[i] if i < len(row) else None for row in rows] for i in range(num_columns)
    ]


def _lines(data: bytes, quoted: int) -> Iterator[str]:
    return chain('"' * quoted, io.TextIOWrapper(io.BytesIO(data), "utf-8", newline=""))


def _is_utf8(data: bytes) -> bool:
    try:
        return data.isascii() or bool(data.decode())
    except UnicodeDecodeError:
        return False
