"""Tests for landing archives by path and loading compressed files. All corruption is synthetic."""

import bz2
import gzip
import json
import zipfile
import zlib

import pytest

from revisory import tables
from revisory.plans import weekly
from revisory.plans.landing import acquire, manifests
from revisory.plans.load import ingest
from revisory.sources.archives import read_inbox
from revisory.sources.data_folder import create_scratch_warehouse
from revisory.sources.files import open_folder
from revisory.sources.folder import Folder
from tests import builders as make
from tests import sequential
from tests.builders import (
    CATALOG,
    PEOPLE,
    make_download,
    make_dataframe,
    make_population_record,
    make_release_archive,
)
from tests.support import read_table_rows, to_sorted_tuples


@pytest.fixture
def warehouse(spark, tmp_path):
    return create_scratch_warehouse(
        spark, make.write_data_dir(tmp_path / "data"), tables.DATASET_CATALOG
    )


def test_acquisition_logs_every_inbox_file_and_raises_on_failures(
    spark, warehouse, tmp_path, configure
):
    configure("spark.sql.sources.binaryFile.maxLength", 10)
    contents = {
        "a.zip": make_release_archive(make_population_record(1, 2019, 1)),
        "B.ZIP": make_release_archive(make_population_record(2, 2019, 2)),
    }
    contents |= {"empty.zip": b"", "_no suffix": b"PK", "bare.zip": make.zip_bytes({})}
    inbox = open_folder(spark, tmp_path / "inbox")
    for name, content in contents.items():
        inbox.write_once(f"{PEOPLE}/{name}", [content])
    inbox.write_once("stray.zip", [contents["a.zip"]])
    args = read_inbox(spark, inbox.uri), tmp_path / "landing", warehouse.root

    with pytest.raises(acquire.UnknownTables, match="17-10-0148$"):
        weekly.run_acquisition(*args, [PEOPLE, "17-10-0148"])
    assert not (tmp_path / "landing").exists()
    with pytest.raises(
        weekly.DownloadsFailedError, match="1 BAD_ZIP, 1 EMPTY_DOWNLOAD"
    ):
        weekly.run_acquisition(*args)

    errors = ["BAD_ZIP", "EMPTY_DOWNLOAD", "NO_DATA_CSV", "UNKNOWN_TABLE", None, None]
    assert to_sorted_tuples(warehouse.read(tables.DOWNLOAD_LOG), "error") == [
        (error,) for error in errors
    ]
    assert len(list(tmp_path.rglob("_READY.csv"))) == 2


def test_acquire_by_path_preserves_source_timestamp_and_url(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "0", "w", zipfile.ZIP_DEFLATED) as archive:
        with archive.open("data.csv", "w", force_zip64=True) as member:
            member.write(
                make.csv_bytes(
                    [
                        make.HEADER,
                        *[make_population_record(1, 2019, 1, "A\nB")] * 90_000,
                    ]
                )
            )
    archives_df = make_dataframe(
        spark, tables.SOURCE_ARCHIVES, [make_download(0, b""), make_download(1, b"")]
    )
    by_path_df = archives_df.drop("content").selectExpr(
        "*", f"concat('{tmp_path}/', download_id) AS path"
    )
    landing = open_folder(spark, tmp_path / "landing")

    report_df = acquire.acquire(
        by_path_df, make_dataframe(spark, tables.DATASET_CATALOG, CATALOG), landing
    )

    assert to_sorted_tuples(report_df, "outcome", "error") == [
        ("CREATED", None),
        ("FAILED", "MISSING_FILE"),
    ]
    manifest = json.loads(next(tmp_path.rglob("manifest.json")).read_text())
    assert manifest["source_last_modified_utc"] == "2026-02-04T16:27:11+00:00"
    assert manifest["source_url"] == "https://tables.example/full.zip"
    assert manifest["source_record_count"] == 90_000


def test_concurrent_write_with_different_content_reports_conflict(spark, tmp_path):
    class ConcurrentWriteFolder(Folder):
        def write_once(self, path, chunks):
            if path.endswith("data.csv"):
                super().write_once(path, [b"a rival's bytes"])
            return super().write_once(path, chunks)

    archives_df = make_dataframe(
        spark,
        tables.SOURCE_ARCHIVES,
        [make_download(1, make_release_archive(make_population_record(1, 2019, 1)))],
    )
    catalog_df = make_dataframe(spark, tables.DATASET_CATALOG, CATALOG)

    report_df = acquire.acquire(
        archives_df, catalog_df, ConcurrentWriteFolder(str(tmp_path))
    )

    assert to_sorted_tuples(report_df, "outcome", "error") == [
        ("FAILED", "OBJECT_CONFLICT")
    ]
    assert {path.name for path in tmp_path.rglob("*.*")} == {"source.zip", "data.csv"}


def test_manifest_with_duplicate_keys_uses_last_value(spark):
    sequential.land_downloads(
        [make_download(1, make_release_archive(make_population_record(1, 2019, 1)))],
        CATALOG,
        files := {},
    )
    path = next(path for path in files if path.endswith("manifest.json"))
    content = (
        b'{"note": 1, "note": 2, "source_record_count": 0,' + files[path].lstrip()[1:]
    )
    objects_df = make_dataframe(
        spark, tables.LANDING_OBJECTS, [{"path": path, "content": content}]
    )
    assert to_sorted_tuples(manifests.validate_manifests(objects_df), "valid") == [
        (True,)
    ]


def test_loads_compressed_files_and_reports_corrupt_files(spark, warehouse, tmp_path):
    csv_data = make.csv_bytes(
        [
            make.HEADER,
            make_population_record(1, 2019, 1, "A\r\nB"),
            make_population_record(2, 2019, 2),
        ]
    )
    corrupt_member = bytearray(bz2.compress(csv_data[99:]))
    corrupt_member[12] ^= 1
    cases = {
        csv_data: ("NONE", None, 2),
        gzip.compress(csv_data[:99]) + gzip.compress(csv_data[99:]): ("GZIP", None, 2),
        bz2.compress(csv_data[:99]) + bz2.compress(csv_data[99:]): ("BZIP2", None, 2),
        gzip.compress(b""): ("GZIP", None, 0),
        gzip.compress(csv_data)[:-3]: ("GZIP", "BAD_COMPRESSION", 0),
        bz2.compress(csv_data[:99]) + corrupt_member: ("BZIP2", "BAD_COMPRESSION", 0),
        gzip.compress(csv_data + b'"open'): ("GZIP", "UNCLOSED_QUOTE", 0),
        csv_data + b'"open\n\xff': ("NONE", "BAD_UTF8", 0),
        None: (None, "MISSING_FILE", 0),
    }
    landing = open_folder(spark, tmp_path / "landing")
    for index, content in enumerate(cases):
        row = make.make_control_row(index, 2, "2026-01-01")
        marker = make.csv_bytes(
            [tables.MARKER_COLUMNS, [row[c] for c in tables.MARKER_COLUMNS]]
        )
        landing.write_once(
            row["source_file"], [gzip.compress(marker) if index % 2 else marker]
        )
        if content:
            landing.write_once(row["data_path"], [content])
    landing.write_once("releases/x/batch_id=y/_READY.csv", [b"BZh9"])

    for _ in range(2):
        ingest.ingest_markers(warehouse, landing, decompress=True)
        ingest.load_raw(warehouse, landing, decompress=True)

    columns = ("batch_id", "compression", "error", "record_count")
    expected = {
        (make.batch_id(index), *outcome) for index, outcome in enumerate(cases.values())
    }
    assert (
        set(to_sorted_tuples(warehouse.read(tables.DATA_FILES), *columns)) == expected
    )
    rows = to_sorted_tuples(
        warehouse.read(tables.SOURCE_ROWS), "source_row_number", "c02"
    )
    assert rows == [(1, "A\r\nB")] * 3 + [(2, "Ash, North")] * 3
    assert to_sorted_tuples(warehouse.read(tables.MARKER_FILES), "rejection")[0] == (
        "BAD_COMPRESSION",
    )


def test_load_compressed_files_matches_decompressed_reference(spark, stored_dir):
    def decompress(content: bytes) -> bytes:
        decompressed = b""
        if content.startswith(b"BZh"):
            while content:
                decompressed += (decompressor := bz2.BZ2Decompressor()).decompress(
                    content
                )
                content = decompressor.unused_data if decompressor.eof else b"cut"
            return decompressed
        return gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content

    files = {}
    for row in read_table_rows(stored_dir, "transfer_objects"):
        try:
            files[row["path"]] = decompress(row["content"])
        except (EOFError, OSError, zlib.error):
            continue
    expected = {}
    for row in sequential.loaded_rows(files, stored_dir):
        row_count, cell_count = expected.get(row["batch_id"], (0, 0))
        non_null_count = sum(
            row[column] is not None for column in tables.RAW_CELL_COLUMNS
        )
        expected[row["batch_id"]] = row_count + 1, cell_count + non_null_count

    report_df = ingest.load_compressed_files(spark, stored_dir)

    loaded = to_sorted_tuples(
        report_df.filter("loaded_rows > 0"), "batch_id", "loaded_rows", "filled_cells"
    )
    assert {
        batch_id: (row_count, cell_count) for batch_id, row_count, cell_count in loaded
    } == expected
    assert report_df.filter("error IS NOT NULL AND filled_cells > 0").isEmpty()
