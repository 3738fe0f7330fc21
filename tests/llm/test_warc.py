"""All pages and archives in this module, including the corrupt ones, are synthetic test data."""

import base64
import gzip
import hashlib
import io
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from revisory.llm import http_message, queries
from revisory.llm.warc import WarcReader, read_warc, write_warc
from revisory.llm.warc_records import encode_record, read_records
from revisory.settings import HOT_KEY_ROWS
from tests.llm.rows import (
    get_query_plan,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_table_rows, to_sorted_tuples

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
WARC_ENCODERS = {
    "plain": lambda records: b"".join(
        encode_record(*record, False) for record in records
    ),
    "skippable": lambda records: b"".join(
        encode_record(*record, True) for record in records
    ),
    "members": lambda records: b"".join(
        gzip.compress(encode_record(*record, False)) for record in records
    ),
    "one member": lambda records: gzip.compress(WARC_ENCODERS["plain"](records)),
}


def make_response(
    http_headers: str, body: bytes, status: int = 200
) -> tuple[dict, bytes]:
    warc_headers = {
        "WARC-Type": "response",
        "Content-Type": "application/http; msgtype=response",
    }
    return (
        warc_headers,
        f"HTTP/1.1 {status} Reason\r\n{http_headers}\r\n\r\n".encode() + body,
    )


def encode_chunked(body: bytes) -> bytes:
    chunks = [body[start : start + 100] for start in range(0, len(body), 100)]
    return b"".join(
        b"%X;note\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def read_without_spark(path: Path, *filters: ds.Filter) -> list[dict]:
    reader = WarcReader(str(path), True, 1 << 20, 2)
    assert list(reader.pushFilters(list(filters))) == []
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("packing", WARC_ENCODERS)
@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(
                [b"\r\n", b"WARC/1.1\r\n\r\n", b"\x1f\x8b", generate_text(1).encode()]
            ),
            st.sampled_from([0, 1, 2, 240, 900]),
            st.booleans(),
        )
    )
)
def test_arbitrary_blocks_can_be_read_or_skipped(packing, block_specs):
    records = [
        ({"Number": n}, chunk * repeats)
        for n, (chunk, repeats, _) in enumerate(block_specs)
    ]
    actual = [
        (
            headers["number"],
            read_block() if block_specs[int(headers["number"])][2] else None,
        )
        for _, headers, _, read_block in read_records(
            io.BytesIO(WARC_ENCODERS[packing](records))
        )
    ]
    assert actual == [
        (str(n), chunk * repeats if should_read else None)
        for n, (chunk, repeats, should_read) in enumerate(block_specs)
    ]


@pytest.mark.parametrize("packing", WARC_ENCODERS)
def test_truncated_file_raises_even_if_record_is_filtered_out(tmp_path, packing):
    content = WARC_ENCODERS[packing](
        [({"WARC-Type": "resource"}, generate_text(1, 2_000).encode())]
    )
    (tmp_path / "cut.warc").write_bytes(content[:-200])
    with pytest.raises(ValueError, match="cut.warc: the file ends inside"):
        read_without_spark(tmp_path, ds.EqualTo(("record_type",), "response"))


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "resource"}, generate_text(1, 5_000).encode(), True)
    )
    corrupt_record[4_000:5_000] = bytes(1_000)
    valid_record = encode_record({"WARC-Type": "metadata"}, b"intact", True)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)

    (row,) = read_without_spark(
        tmp_path, ds.Not(ds.In(("record_type",), ("resource", "request")))
    )

    assert (row["offset"], row["payload"]) == (len(corrupt_record), b"intact")
    with pytest.raises(ValueError, match="a.warc.gz"):
        read_without_spark(tmp_path)


@pytest.mark.parametrize("packing", WARC_ENCODERS)
@pytest.mark.parametrize("step", [1, 7, 100, 3_000])
def test_adjacent_byte_ranges_yield_each_record_exactly_once(packing, step):
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        b"\x1f\x8b\x08" * 9,
        generate_text(1, 200).encode(),
    ] * 2
    content = WARC_ENCODERS[packing]([({}, block) for block in blocks])
    file = io.BytesIO(content)
    starts = range(0, len(content), step)

    actual = [
        (r.offset, r.read_block())
        for start in starts
        for r in read_records(file, start, start + step)
    ]

    assert actual == list(
        zip((record.offset for record in read_records(file)), blocks, strict=True)
    )


def test_split_inside_nested_archive_raises():
    file = io.BytesIO(
        WARC_ENCODERS["plain"](
            [({}, WARC_ENCODERS["plain"]([({}, b"inner")] * 20))] * 2
        )
    )
    assert len(list(read_records(file))) == 2
    with pytest.raises(ValueError, match="unsplit"):
        list(read_records(file, 0, 100))


def test_decodes_http_bodies_or_reports_remaining_encoding(tmp_path, monkeypatch):
    monkeypatch.setattr(http_message, "MOST_DECODED_BYTES", 10_000)
    page = generate_text(1).encode()
    gzipped = gzip.compress(page)
    gzip_bomb = gzip.compress(bytes(20_000))
    cases = [
        ("Transfer-Encoding: chunked", encode_chunked(page), page, None),
        ("Transfer-Encoding: chunked", page, page, None),
        ("Transfer-Encoding: chunked", encode_chunked(page)[:59], page[:50], None),
        (
            "Content-Encoding: GZIP\r\nTransfer-Encoding: chunked",
            encode_chunked(gzipped),
            page,
            None,
        ),
        ("Content-Encoding: deflate", zlib.compress(page), page, None),
        (
            "Content-Encoding: deflate",
            zlib.compress(page, wbits=-zlib.MAX_WBITS),
            page,
            None,
        ),
        ("Content-Encoding: identity", page, page, None),
        ("Content-Encoding: gzip", b"", b"", None),
        ("Content-Encoding: br, gzip", gzipped, page, "br"),
        ("Content-Encoding: gzip", gzipped[:-20], gzipped[:-20], "gzip"),
        ("Content-Encoding: gzip", gzip_bomb, gzip_bomb, "gzip"),
    ]
    (tmp_path / "a.warc").write_bytes(
        WARC_ENCODERS["members"]([make_response(*case[:2]) for case in cases])
    )

    actual = [
        (row["payload"], row["payload_coding"]) for row in read_without_spark(tmp_path)
    ]

    assert actual == [case[2:] for case in cases]


def test_body_filtered_out_by_http_status_is_not_decompressed(tmp_path):
    corrupt_404_record = bytearray(
        encode_record(
            *make_response("A: b", generate_text(1, 5_000).encode(), 404), True
        )
    )
    corrupt_404_record[4_000:5_000] = bytes(1_000)
    bare_lf_record = encode_record(
        make_response("", b"")[0], b"HTTP/1.0 200 OK\nA: b\n\nintact", True
    )
    (tmp_path / "a.warc.gz").write_bytes(corrupt_404_record + bare_lf_record)

    (row,) = read_without_spark(tmp_path, ds.EqualTo(("http_status",), 200))

    assert row["payload"] == b"intact"


def test_splits_file_across_partitions_and_pushes_down_http_filters(
    spark, tmp_path, capsys
):
    response_specs = [
        ("text/html; charset=utf-8", 200),
        ("image/png", 200),
        ("text/html", 404),
    ] * 10
    bodies = [
        gzip.compress(generate_text(i).encode()) for i in range(len(response_specs))
    ]
    records = [
        make_response(
            f"Content-Type: {content_type}\r\nContent-Encoding: gzip", body, status
        )
        for (content_type, status), body in zip(response_specs, bodies)
    ]
    (tmp_path / "a.warc.gz").write_bytes(WARC_ENCODERS["members"](records))

    records_df = read_warc(
        spark, str(tmp_path), decode=False, partition_bytes=4_000, split_files=True
    )
    records_df = records_df.filter(
        "http_status = 200 AND http_content_type LIKE 'text/html%'"
    )

    assert " Filter " not in get_query_plan(records_df, capsys)
    rows = to_sorted_tuples(
        records_df.select("offset", "payload", "payload_coding", F.spark_partition_id())
    )
    assert [row[1:3] for row in rows] == [(body, "gzip") for body in bodies[::3]]
    assert len({row[3] for row in rows}) > 2


def test_partition_planning_isolates_large_files_and_prunes_filtered_files(tmp_path):
    for name, size in {"a": 900, "b": 300, "c": 200, "d": 100}.items():
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    (tmp_path / "notes.txt").write_bytes(b"no archive")
    (tmp_path / "attempt-000000-lost.warc").write_bytes(
        b"of a task that never committed"
    )
    reader = WarcReader(str(tmp_path), True, 500, 1)
    reader.pushFilters([ds.Not(ds.StringEndsWith(("file",), "d.warc"))])

    partition_files = [
        [Path(split.uri).stem for split in partition.value]
        for partition in reader.partitions()
    ]

    assert partition_files == [["a"], ["b", "c"]]
    with pytest.raises(FileNotFoundError):
        read_without_spark(tmp_path / "mistyped")


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, configure, capsys, compress):
    configure(HOT_KEY_ROWS, 2)
    long_text = generate_text(1, 100_000)
    delimiter_text = "é\r\n\r\nWARC/1.1\r\n\U0001f600"
    rows = [
        (1, "http://a.example/\r\nX: y", delimiter_text),
        (2, None, None),
        (3, "u", ""),
        (4, "u", long_text),
    ]
    rows += [(7, "u", "same"), (7, "u", "same"), (9, "v", "same"), (None, "w", "same")]
    pages_df = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, rows), "payload", "content", "first_id"
    )

    write_warc(pages_df, str(tmp_path), compress=compress, file_bytes=1_000)

    records_df = read_warc(spark, str(tmp_path))
    revisits_df = records_df.filter("record_type = 'revisit' AND target_uri <> 'u'")
    assert " Filter " not in get_query_plan(revisits_df, capsys)
    assert to_sorted_tuples(revisits_df, "page_id", "payload_length") == [
        (9, 4),
        (None, 4),
    ]
    actual = records_df.toArrow()
    assert to_sorted_tuples(
        actual, "page_id", "record_type", "refers_to_page_id", "payload"
    ) == [
        (1, "response", None, delimiter_text.encode()),
        (2, "response", None, b""),
        (3, "revisit", 2, b""),
        (4, "response", None, long_text.encode()),
        *[(7, "response", None, b"same")] * 2,
        (9, "revisit", 7, b""),
        (None, "revisit", 7, b""),
    ]
    by_id = {row["page_id"]: row for row in actual.to_pylist()}
    assert by_id[1]["target_uri"] == "http://a.example/%0D%0AX: y"
    assert by_id[9]["refers_to"] == by_id[7]["record_id"]


def test_can_skip_deduplicating_small_payloads_and_read_without_payloads(
    spark, tmp_path
):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_warc(table(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert read_without_spark(tmp_path) == []
    write_warc(
        table(spark, PAGE_SCHEMA, rows), str(tmp_path / "nested"), min_revisit_bytes=3
    )
    records_df = read_warc(spark, str(tmp_path), payloads=False).filter(
        F.isnull("refers_to")
    )
    assert to_sorted_tuples(records_df, "page_id", "payload") == [
        (1, None),
        (2, None),
        (3, None),
    ]


def test_archived_pages_match_reference_on_stored_pages(spark, stored_dir):
    expected, first_id_by_html = [], {}
    for page_id, html in to_sorted_tuples(
        read_table_rows(stored_dir, "pages"), "page_id", "html"
    ):
        payload = html.encode()
        first_id = first_id_by_html.setdefault(html, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert to_sorted_tuples(queries.archived_pages(spark, stored_dir)) == expected
