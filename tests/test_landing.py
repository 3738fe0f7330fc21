"""Landing against the one-at-a-time version, on the stored tables and on messy ones."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import zip_longest

import pytest
from pyspark import TaskContext

from revisory.plans.landing import acquire, audits, downloads, manifests
from revisory.sources.data_folder import read_table, create_scratch_landing
from revisory.sources.files import open_folder
from revisory.sources.folder import Folder
from revisory.tables import DATASET_CATALOG, SOURCE_ARCHIVES
from tests import sequential
from tests.builders import (
    CATALOG,
    PEOPLE,
    WORK,
    at,
    make_download,
    make_dataframe,
    make_population_record,
    make_release_archive,
    sha256,
)
from tests.support import as_dicts, assert_same_rows, read_table_rows, to_sorted_tuples


def read_all_files(folder: Folder) -> dict[str, bytes]:
    entries = folder.entries(recursive=True)
    return {entry.path: folder.read(entry.path) for entry in entries if entry.is_file}


def run_reference_landing(data_dir: str) -> tuple[dict, dict]:
    """Run the reference implementation and return each download's outcome and all landing files."""
    files = sequential.read_landing_files(data_dir)
    return (
        sequential.land_downloads(
            read_table_rows(data_dir, "source_archives"), CATALOG, files
        ),
        files,
    )


def get_manifest_errors(files: dict) -> dict[tuple[str, str], str | None]:
    matches = (
        re.fullmatch("(releases/([^/]+)/batch_id=([^/]+)/)[^/]+", path)
        for path in files
    )
    return {
        (table_id, batch_id): sequential.get_manifest_error(
            files.get(folder + "manifest.json"), batch_id
        )
        for folder, table_id, batch_id in (match.groups() for match in matches if match)
    }


def get_valid_manifests(files: dict) -> dict[tuple[str, str], dict]:
    return {
        batch_key: json.loads(
            files["releases/{}/batch_id={}/manifest.json".format(*batch_key)]
        )
        for batch_key, error in get_manifest_errors(files).items()
        if not error
    }


def test_extraction_writes_only_valid_members_within_output_dir(
    spark, data_dir, tmp_path
):
    rows = read_table_rows(data_dir, "source_archives")
    extracted = {row["download_id"]: sequential.unpack(row["content"]) for row in rows}
    output = open_folder(spark, tmp_path / "deep" / "output")

    report_df = downloads.extract_archives(
        read_table(spark, data_dir, SOURCE_ARCHIVES), output
    )

    assert to_sorted_tuples(report_df) == [
        (download_id, member, data and sha256(data), data and len(data), error)
        for download_id, (error, member, data) in sorted(extracted.items())
    ]
    data_by_hash = {sha256(data): data for _, _, data in extracted.values() if data}
    expected_files = {
        f"deep/output/{digest[:2]}/{digest}.csv": data
        for digest, data in data_by_hash.items()
    }
    assert read_all_files(open_folder(spark, tmp_path)) == expected_files
    assert to_sorted_tuples(
        downloads.archive_extract(spark, data_dir)
    ) == to_sorted_tuples(report_df)


def test_csv_contract_check_matches_reference(spark, data_dir):
    expected = [
        {"download_id": row["download_id"]} | sequential.validate_csv(data)
        for row in read_table_rows(data_dir, "source_archives")
        if (data := sequential.unpack(row["content"])[2])
    ]
    assert_same_rows(downloads.csv_contract_check(spark, data_dir), expected)


def test_manifest_build_matches_reference(spark, data_dir):
    sequential.land_downloads(
        read_table_rows(data_dir, "source_archives"), CATALOG, files := {}
    )
    expected = []
    for row in get_valid_manifests(files).values():
        for prefix, artifact_key in (
            ("archive", "source_archive"),
            ("data", "data_csv"),
        ):
            artifact = row.pop(artifact_key)
            row |= {
                f"{prefix}_{name}": artifact[name]
                for name in ("path", "sha256", "size_bytes")
            }
        for name in ("source_last_modified_utc", "ingested_at_utc"):
            row[name] = row[name] and datetime.fromisoformat(row[name])
        expected.append(row | {"source_columns": "|".join(row["source_columns"])})
    assert_same_rows(manifests.manifest_build(spark, data_dir), expected)


def test_manifest_validation_matches_reference(spark, data_dir):
    errors = get_manifest_errors(sequential.read_landing_files(data_dir))
    expected = [
        (*batch_key, error is None, error)
        for batch_key, error in sorted(errors.items())
    ]
    assert to_sorted_tuples(manifests.manifest_validate(spark, data_dir)) == expected


def test_acquire_outcomes_match_reference(spark, data_dir):
    report = as_dicts(acquire.acquire_releases(spark, data_dir))
    assert {
        r["download_id"]: r["error"] or r["outcome"] for r in report
    } == run_reference_landing(data_dir)[0]
    assert all((row["outcome"] == "FAILED") == bool(row["error"]) for row in report)


def test_acquire_writes_expected_files_and_is_idempotent(spark, messy_dir):
    inputs = [
        read_table(spark, messy_dir, table)
        for table in (SOURCE_ARCHIVES, DATASET_CATALOG)
    ]
    landing = create_scratch_landing(spark, messy_dir)
    before = read_all_files(landing)
    expected = run_reference_landing(messy_dir)[1]

    acquire.acquire(*inputs, landing)

    actual = read_all_files(landing)
    assert actual.keys() == expected.keys()
    for path, content in actual.items():
        if path.endswith("manifest.json") and path not in before:
            manifest = json.loads(content)
            assert manifest == json.loads(expected[path])
            assert json.dumps(manifest) == json.dumps(manifest, sort_keys=True)
        else:
            assert content == expected[path]
    write_times = {
        entry.path: entry.written_at for entry in landing.entries(recursive=True)
    }
    for path in actual.keys() - before.keys():
        assert write_times[path] <= write_times[path.rpartition("/")[0] + "/_READY.csv"]

    assert acquire.acquire(*inputs, landing).filter("outcome = 'CREATED'").isEmpty()
    assert write_times == {
        entry.path: entry.written_at for entry in landing.entries(recursive=True)
    }


def test_writes_ready_markers_for_new_batches(spark, data_dir):
    before = sequential.read_landing_files(data_dir)
    after = run_reference_landing(data_dir)[1]
    folders = (path.removesuffix("_READY.csv") for path in after.keys() - before.keys())
    expected = [
        sequential.build_marker(json.loads(after[folder + "manifest.json"]), folder)
        for folder in folders
        if folder.endswith("/")
    ]
    assert_same_rows(acquire.ready_marker_write(spark, data_dir), expected)


def test_restart_matches_uninterrupted_run(spark, data_dir):
    before = sequential.read_landing_files(data_dir)
    after = run_reference_landing(data_dir)[1]
    expected = []
    for path, content in sorted(after.items()):
        folder, _, name = path.rpartition("/")
        if (
            "batch_id=" in folder
            and f"{folder}/_READY.csv" in after
            and not name.endswith(".tmp")
        ):
            is_payload = name in ("source.zip", "data.csv")
            hash_and_size = (
                (sha256(content), len(content)) if is_payload else (None, None)
            )
            expected.append(
                (path, "EXISTING" if path in before else "WRITTEN", *hash_and_size)
            )
    assert (
        to_sorted_tuples(acquire.acquire_restart_after_stop(spark, data_dir))
        == expected
    )


def test_concurrent_writers_keep_first_manifest(spark, tmp_path):
    landing = open_folder(spark, tmp_path)
    catalog_df = make_dataframe(spark, DATASET_CATALOG, CATALOG)
    content = make_release_archive(make_population_record(1, 2023, 5))
    concurrent_downloads = (
        make_download(1, content, fetched_at=at(f"2026-02-09T{hour}:00"))
        for hour in (14, 13)
    )
    first, second = (
        acquire.land_files(
            make_dataframe(spark, SOURCE_ARCHIVES, [row]), catalog_df, landing
        )
        for row in concurrent_downloads
    )
    assert not sequential.build_control_rows(read_all_files(landing))

    outcomes = [
        acquire.write_ready_markers(run, landing).first().outcome
        for run in (second, first)
    ]

    assert outcomes == ["CREATED", "SKIPPED"]
    (marker,) = sequential.build_control_rows(read_all_files(landing))
    assert marker["ingested_at_utc"] == "2026-02-09T14:00:00+00:00"


def test_task_retry_after_write_does_not_change_outcomes(spark, messy_dir):
    class FlakyFolder(Folder):
        def write_once(self, path, chunks):
            written = super().write_once(path, chunks)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")
            return written

    inputs = [
        read_table(spark, messy_dir, table)
        for table in (SOURCE_ARCHIVES, DATASET_CATALOG)
    ]
    landing = create_scratch_landing(spark, messy_dir)

    report = as_dicts(acquire.acquire(*inputs, FlakyFolder(landing.uri)))

    expected_outcomes, expected_files = run_reference_landing(messy_dir)
    assert {
        row["download_id"]: row["error"] or row["outcome"] for row in report
    } == expected_outcomes
    assert read_all_files(landing).keys() == expected_files.keys()


def test_acquire_supports_table_filter_and_custom_prefix(spark, tmp_path):
    content = make_release_archive(make_population_record(1, 2023, 5))
    rows = [make_download(1, content), make_download(2, content, table_id=WORK)]
    archives_df = make_dataframe(spark, SOURCE_ARCHIVES, rows)
    landing = open_folder(spark, tmp_path)
    catalog_df = make_dataframe(spark, DATASET_CATALOG, CATALOG)

    report_df = acquire.acquire(
        archives_df, catalog_df, landing, table_ids=[PEOPLE], prefix="/raw/v2/"
    )

    assert to_sorted_tuples(report_df, "download_id", "outcome") == [(1, "CREATED")]
    assert [
        path.startswith(f"raw/v2/{PEOPLE}/") for path in read_all_files(landing)
    ] == [True] * 4


def test_integrity_audit(spark, data_dir):
    files = sequential.read_landing_files(data_dir)
    expected = []
    for batch_key, manifest in sorted(get_valid_manifests(files).items()):
        for name in ("data_csv", "source_archive"):
            path, *recorded = (
                manifest[name][field] for field in ("path", "sha256", "size_bytes")
            )
            actual = (
                [sha256(files[path]), len(files[path])]
                if path in files
                else [None, None]
            )
            status = (
                "INTACT"
                if actual == recorded
                else "CONFLICT" if path in files else "ABSENT"
            )
            expected.append((*batch_key, name, path, *recorded, *actual, status))
    assert to_sorted_tuples(audits.landing_integrity_audit(spark, data_dir)) == expected


def test_header_drift(spark, data_dir):
    headers_by_table, expected = defaultdict(dict), []
    for (table_id, batch_id), row in sorted(
        get_valid_manifests(sequential.read_landing_files(data_dir)).items()
    ):
        headers_by_table[table_id][batch_id] = tuple(row["source_columns"])
    for table_id, headers in headers_by_table.items():
        ((most_common_header, _),) = Counter(headers.values()).most_common(1)
        for batch_id, header in headers.items():
            pairs = enumerate(zip_longest(most_common_header, header), 1)
            if first_mismatch := next(
                ((n, a, b) for n, (a, b) in pairs if a != b), None
            ):
                expected.append((table_id, batch_id, len(header), *first_mismatch))
    assert (
        expected and to_sorted_tuples(audits.header_drift(spark, data_dir)) == expected
    )


@pytest.mark.parametrize(
    "audit, query",
    [
        (audits.take_inventory, audits.landing_inventory),
        (audits.audit_integrity, audits.landing_integrity_audit),
    ],
)
def test_folder_audit_matches_table_audit(spark, messy_dir, audit, query):
    folder_audit_df = audit(
        audits.index_folder(spark, create_scratch_landing(spark, messy_dir))
    )
    assert_same_rows(
        folder_audit_df.drop("last_written_at"),
        query(spark, messy_dir).drop("last_written_at"),
    )
