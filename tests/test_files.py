"""Test write-once files, file listing, CSV scans and extracts. Malformed inputs are synthetic."""

import hashlib
import io
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from revisory.session import materialize, require_mount, get_checkpoint_dir
from revisory.settings import CSV_BLOCK_BYTES, EXTRACT_FILE_ROWS
from revisory.sources import csv_blocks, files
from revisory.sources.csv_blocks import CsvBlock, count_records, iter_line_blocks
from revisory.sources.csv_files import scan_csv
from revisory.sources.extracts import Extract
from revisory.sources.folder import Folder
from tests.builders import csv_bytes
from tests.sequential import parse_csv_records
from tests.support import as_dicts, to_sorted_tuples


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return files.open_folder(spark, tmp_path / "a folder")


def test_exactly_one_concurrent_writer_succeeds(folder):
    with ThreadPoolExecutor(16) as pool:
        results = list(
            pool.map(lambda n: folder.write_once("x/y", [b"%d" % n] * 500), range(16))
        )
    assert sum(results) == 1
    assert folder.read("x/y") == b"%d" % results.index(True) * 500
    assert [entry.path for entry in folder.entries("x")] == ["x/y"]


def test_interrupted_write_leaves_no_partial_file(folder):
    def failing_chunks():
        yield b"half"
        raise ConnectionError

    with pytest.raises(ConnectionError):
        folder.write_once("file", failing_chunks())
    assert folder.entries() == []


def test_write_once_works_without_hard_links(folder, monkeypatch):
    def raise_permission_error(*_):
        raise PermissionError

    monkeypatch.setattr("os.link", raise_permission_error)
    assert folder.write_once("file.gz", [b"first"]) and not folder.write_once(
        "file.gz", [b"next"]
    )
    assert folder.read("file.gz") == b"first" and len(folder.entries()) == 1
    with ThreadPoolExecutor(3) as pool:
        results = pool.map(
            lambda n: folder.write_once(f"race {n // 3}", [b"%d" % n]), range(1_500)
        )
    successful_writers = [n for n, created in enumerate(results) if created]
    assert [
        int(folder.read(f"race {race}")) for race in range(500)
    ] == successful_writers


def test_writer_lock_is_exclusive_on_store_without_atomic_create(
    spark, folder, monkeypatch
):
    folder.create("")
    monkeypatch.setattr(Folder, "is_mounted", False)
    with files.sole_writer(spark, folder), pytest.raises(
        FileExistsError, match="_WRITER.lock"
    ):
        files.sole_writer(spark, folder).__enter__()
    with files.sole_writer(spark, folder):
        assert folder.write_once("file", [b"first"]) and not folder.write_once(
            "file", [b"next"]
        )


@pytest.mark.parametrize("path", ["../outside", "a/../../outside", "/etc/outside"])
def test_rejects_path_traversal(folder, path):
    with pytest.raises(ValueError, match="does not lie inside"):
        folder.write_once(path, [b""])


def test_listing_is_recursive_and_includes_hidden_and_empty_files(spark, folder):
    assert files.list_files(spark, folder).isEmpty()
    contents = {"top": b"1", "a/_hidden": b"", "a/b/.dot": b"22", "a/b/c=1/d/e": b"333"}
    files_df = spark.createDataFrame(contents.items(), "path string, content binary")
    assert [files.write_files(files_df, folder) for _ in range(2)] == [4, 0]
    listing = to_sorted_tuples(files.list_files(spark, folder), "path", "size_bytes")
    assert listing == sorted((path, len(content)) for path, content in contents.items())


def test_file_claim_is_idempotent_across_task_retries(spark, folder):
    def fail_first_attempt(claimed: bool) -> bool:
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return claimed

    claim_col = files.claim_file(folder, F.lit("marker"), F.lit(b"ready"))
    assert (
        spark.range(1)
        .select(files.apply_file_udf(fail_first_attempt, pa.bool_(), claim_col))
        .collect()[0][0]
    )
    assert not spark.range(1).select(claim_col).collect()[0][0]


@pytest.mark.parametrize("block_bytes", [1, 7, 64, 10**6])
def test_block_csv_scan_matches_sequential_parse(spark, folder, configure, block_bytes):
    rng = Random(block_bytes)
    tokens = [
        '"',
        '"',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "NULL",
        " ",
        "\\",
        "\0",
        "é",
        "\ufeff",
    ]

    def random_text(length: int) -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(length)))

    contents = [b"", b"\xef\xbb\xbf", b"h\n1\n\xff\n"]
    contents += [b'h\n5" pipe\n"a\nb"\n', b'h\n"' + b"x\n" * 99]
    contents += [random_text(20).encode() for _ in range(150)]
    for field_counts in [[1], [2], [4], range(5)] * 15:
        records = (
            [random_text(6) for _ in range(rng.choice(field_counts))] for _ in range(12)
        )
        contents.append(rng.choice((b"", b"\xef\xbb\xbf")) + csv_bytes(records, "\r\n"))
    expected = []
    for index, content in enumerate(contents):
        folder.write_once(path := f"{index:03d}.csv", [content])
        if (records := parse_csv_records(content)) is None:
            expected.append((path, *[None] * 5))
        for record_number, fields in enumerate((records or [])[1:], 1):
            padded = (
                None if field in ("", "NULL") else field
                for field in [*fields, "", ""][:3]
            )
            expected.append((path, record_number, len(fields), *padded))

    configure(CSV_BLOCK_BYTES, block_bytes)
    listing_df = materialize(files.list_files(spark, folder))
    assert to_sorted_tuples(scan_csv(listing_df, folder, ["a", "b", "c"])) == expected


@settings(max_examples=2_000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [b'"', b'""', b",", b"\n", b"\r", b"a", b"\xff", b"\xef\xbb\xbf"]
        )
    )
)
def test_arrow_block_parser_matches_csv_module(tokens):
    content = b"".join(tokens)
    fake_folder = SimpleNamespace(open=lambda path: io.BytesIO(content))
    column_types = {
        "path": pa.string(),
        "number": pa.int64(),
        "width": pa.int64(),
        "first": pa.string(),
    }

    table = CsvBlock(fake_folder, "file", 0, len(content)).read(
        pa.schema(column_types), 0, 0, None
    )

    records = parse_csv_records(content)
    expected = [(n, len(fields), fields[0]) for n, fields in enumerate(records or [])]
    assert to_sorted_tuples(table, "number", "width", "first") == (
        [(None, None, None)] if records is None else expected
    )
    count, error = count_records(iter_line_blocks(io.BytesIO(content), 3))
    assert bool(error) if records is None else (count, error) == (len(records), None)


@given(
    st.lists(st.lists(st.sampled_from(["a", "b,", 'c"\n']), max_size=4), max_size=30)
)
@settings(deadline=None, database=None)
def test_ragged_records_preserve_order(records):
    field_counts, (first_column, second_column) = csv_blocks._parse_with_arrow(
        b"h\n" + csv_bytes(records), 2
    )
    actual = list(
        zip(field_counts.tolist(), first_column.to_pylist(), second_column.to_pylist())
    )
    assert actual[1:] == [
        (len(fields), *[*fields, None][:2]) for fields in records if fields
    ]


def test_extract_file_names_sort_in_row_order_beyond_1000_files(
    spark, folder, configure
):
    configure(EXTRACT_FILE_ROWS, 1)
    df = spark.range(1_003, numPartitions=1)
    Extract.write(df, folder, "many", columns=["id"], order=["id"], key=["id"])
    paths = sorted(
        entry.path for entry in folder.entries("many") if entry.path.endswith(".csv")
    )
    assert [int(folder.read(path).split()[1]) for path in paths] == list(range(1_003))


def test_extract_round_trip_preserves_order_and_special_characters(
    spark, folder, configure
):
    configure(EXTRACT_FILE_ROWS, 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [
        None,
        "",
        " ",
        "007",
        "NULL",
        'a "b", c ',
        '"',
        "\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "x\r",
    ]
    texts += ["#hash", "\ufeffmark", "\xa0é\u0301\U0001d504", "tab\t", '""', "\n"]
    df = spark.createDataFrame(pa.table({"n": range(len(texts)), "text": texts}))
    options = {"columns": ["n", "text"], "order": [F.desc("n")]}

    extract = Extract.write(df.repartition(3), folder, "texts", key=["n"], **options)

    assert to_sorted_tuples(extract.read_in_order(), "position", "text") == list(
        enumerate(texts[::-1], 1)
    )
    manifest = sorted(as_dicts(extract.register()), key=lambda row: row["file"])
    parsed_texts = []
    for row in manifest:
        content = folder.read(f"texts/{row['file']}")
        header, *records = parse_csv_records(content)
        assert (header, len(records), row["key"]) == (
            ["n", "text"],
            row["row_count"],
            "n",
        )
        assert hashlib.sha256(content).hexdigest() == row["sha256"]
        parsed_texts += (text for _, text in records)
    assert parsed_texts == [text or "" for text in texts[::-1]]
    extract.check_key()
    with pytest.raises(AnalysisException, match="already exists"):
        Extract.write(df, folder, "texts", key=["n"], **options)
    with pytest.raises(ValueError, match="repeats a key"):
        Extract.write(df.union(df), folder, "twice", key=["n"], **options).check_key()


def test_materialize_writes_to_configured_checkpoint_dir(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", tmp_path)
    assert materialize(spark.range(3)).count() == 3
    assert list(Path(tmp_path).rglob("*.parquet"))


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_require_mount_accepts_folder_accessible_to_all_tasks(spark, folder):
    require_mount(spark, folder.uri)
