"""Plain-Python reference implementations of the Spark jobs, one download or batch at a time."""

import csv
import io
import json
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from email.utils import parsedate_to_datetime

from revisory.tables import BATCH_CONTROL, BATCH_LEDGER, MARKER_COLUMNS
from tests.builders import at, make_raw_rows, sha256, to_arrow
from tests.support import run_reference_sql, read_table_rows

type Files = dict[str, bytes]

SCAN_TIME = at("2100-01-01")


def read_landing_files(data_dir: str) -> Files:
    return {
        row["path"]: row["content"]
        for row in read_table_rows(data_dir, "landing_objects")
    }


def parse_csv_records(content: bytes) -> list[list[str]] | None:
    try:
        buffer = io.StringIO(content.decode("utf-8-sig"), newline="")
        return [record for record in csv.reader(buffer, strict=True) if record]
    except (csv.Error, UnicodeDecodeError):
        return None


def unpack(content: bytes) -> tuple[str | None, str | None, bytes | None]:
    """Extract the data CSV from a ZIP archive and return ``(error, member, data)``."""
    if not content:
        return "EMPTY_DOWNLOAD", None, None
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        csv_names = [
            n
            for n in archive.namelist()
            if re.fullmatch(r"(?is)(?!.*metadata).*\.csv", n)
        ]
        if len(csv_names) != 1:
            return "SEVERAL_DATA_CSVS" if csv_names else "NO_DATA_CSV", None, None
        data = archive.read(csv_names[0])
    except (zipfile.BadZipFile, zlib.error, EOFError):
        return "BAD_ZIP", None, None
    return (None, csv_names[0], data) if data else ("EMPTY_CSV", None, None)


def validate_csv(data: bytes) -> dict:
    records = parse_csv_records(data)
    if records is None:
        return dict.fromkeys(["column_count", "missing_columns", "record_count"]) | {
            "error": "MALFORMED_CSV"
        }
    header, *data_rows = records or [[]]
    missing = sorted({"REF_DATE", "GEO", "DGUID", "VALUE"} - set(header))
    return {
        "column_count": len(header),
        "missing_columns": ",".join(missing),
        "record_count": len(data_rows),
        "error": "MISSING_COLUMNS" if missing else None if data_rows else "NO_RECORDS",
    }


def parse_utc_timestamp(parser, text: str | None) -> datetime | None:
    try:
        ts = parser(text)
    except (TypeError, ValueError):
        return None
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def get_batch_location(download: dict) -> tuple[str, str]:
    batch_id = f"{download['table_id'].replace('-', '')[:8]}-{sha256(download['content'])[:16]}"
    return batch_id, f"releases/{download['table_id']}/batch_id={batch_id}/"


def build_manifest(download: dict, subject: str) -> dict:
    batch_id, batch_dir = get_batch_location(download)
    data = unpack(download["content"])[2]
    header, *records = parse_csv_records(data)
    modified_at = parse_utc_timestamp(
        parsedate_to_datetime, download["source_last_modified"]
    )
    artifacts = {
        "source_archive": ("source.zip", "application/zip", download["content"]),
        "data_csv": ("data.csv", "text/csv", data),
    }
    return {
        **{
            name: download[name]
            for name in ("table_id", "source_url", "source_last_modified")
        },
        "batch_id": batch_id,
        "product_id": batch_id[:8],
        "subject": subject,
        "schema_version": "1.0",
        "status": "READY",
        "source_last_modified_utc": modified_at and modified_at.isoformat(),
        "ingested_at_utc": download["fetched_at"].isoformat(),
        "source_record_count": len(records),
        "source_columns": header,
    } | {
        role: {
            "role": role,
            "path": batch_dir + name,
            "media_type": media_type,
            "sha256": sha256(content),
            "size_bytes": len(content),
        }
        for role, (name, media_type, content) in artifacts.items()
    }


def get_manifest_error(content: bytes | None, batch_id: str) -> str | None:
    if content is None:
        return "MISSING"
    try:
        manifest = json.loads(content.decode())
    except ValueError:
        return "MALFORMED"
    if not isinstance(manifest, dict):
        return "MALFORMED"

    def has_string_fields(fields: dict, *names: str) -> bool:
        return all(isinstance(fields.get(name), str) for name in names)

    def is_positive_int(value: object) -> bool:
        return type(value) is int and value > 0

    def is_valid_artifact(artifact: object) -> bool:
        return (
            isinstance(artifact, dict)
            and has_string_fields(artifact, "role", "path", "media_type", "sha256")
            and artifact["role"] in ("source_archive", "data_csv")
            and re.fullmatch("[0-9a-f]{64}", artifact["sha256"]) is not None
            and is_positive_int(artifact.get("size_bytes"))
        )

    columns = manifest.get("source_columns")
    if not (
        has_string_fields(
            manifest, "batch_id", "table_id", "product_id", "subject", "source_url"
        )
        and parse_utc_timestamp(datetime.fromisoformat, manifest.get("ingested_at_utc"))
        and is_positive_int(manifest.get("source_record_count"))
        and isinstance(columns, list)
        and all(isinstance(name, str) for name in columns)
        and is_valid_artifact(manifest.get("source_archive"))
        and is_valid_artifact(manifest.get("data_csv"))
        and manifest.get("status", "READY") == "READY"
    ):
        return "INVALID_FIELD"
    hash_matches = batch_id.endswith(manifest["source_archive"]["sha256"][:16])
    return None if hash_matches and manifest["batch_id"] == batch_id else "MISMATCH"


def build_marker(manifest: dict, batch_dir: str) -> dict:
    ts_fields = ("source_last_modified_utc", "ingested_at_utc")
    timestamps = {
        name: parse_utc_timestamp(datetime.fromisoformat, manifest.get(name))
        for name in ts_fields
    }
    fields = manifest | {
        **{name: ts and ts.isoformat() for name, ts in timestamps.items()},
        "source_archive_sha256": manifest["source_archive"]["sha256"],
        "data_csv_sha256": manifest["data_csv"]["sha256"],
        "source_record_count": str(manifest["source_record_count"]),
        "data_path": manifest["data_csv"]["path"],
        "manifest_path": batch_dir + "manifest.json",
    }
    return {name: fields[name] for name in MARKER_COLUMNS}


def _land_download(download: dict, subjects: dict, files: Files) -> str:
    content = download["content"]
    if download["table_id"] not in subjects:
        return "UNKNOWN_TABLE"
    if not content:
        return "EMPTY_DOWNLOAD"
    batch_id, batch_dir = get_batch_location(download)
    existing_manifest = files.get(batch_dir + "manifest.json")
    manifest_valid = not get_manifest_error(existing_manifest, batch_id)
    manifest_valid = manifest_valid and json.loads(existing_manifest)["source_archive"][
        "sha256"
    ] == sha256(content)
    if batch_dir + "_READY.csv" in files:
        return "SKIPPED" if manifest_valid else "BAD_MANIFEST"
    error, _, data = unpack(content)
    if error := error or validate_csv(data)["error"]:
        return error
    artifacts = {batch_dir + "source.zip": content, batch_dir + "data.csv": data}
    if any(
        files.get(path, expected) != expected for path, expected in artifacts.items()
    ):
        return "OBJECT_CONFLICT"
    if existing_manifest is not None and not manifest_valid:
        return "BAD_MANIFEST"
    new_manifest = json.dumps(
        build_manifest(download, subjects[download["table_id"]])
    ).encode()
    marker = build_marker(
        json.loads(files.setdefault(batch_dir + "manifest.json", new_manifest)),
        batch_dir,
    )
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([marker.keys(), marker.values()])
    files |= artifacts | {batch_dir + "_READY.csv": buffer.getvalue().encode()}
    return "CREATED"


def land_downloads(
    downloads: Iterable[dict], catalog: Iterable[dict], files: Files
) -> dict[int, str]:
    """Land the downloads into ``files`` and return the outcome or error code by download ID."""
    subjects = {row["table_id"]: row["subject"] for row in catalog}
    sorted_downloads = sorted(
        downloads, key=lambda row: (row["fetched_at"], row["download_id"])
    )
    return {
        row["download_id"]: _land_download(row, subjects, files)
        for row in sorted_downloads
    }


def _normalize_nulls(record: Sequence[str]) -> list[str | None]:
    return [None if value in ("", "NULL") else value for value in record]


def build_control_rows(files: Files) -> list[dict]:
    rows = []
    for path, content in files.items():
        if not path.endswith("/_READY.csv"):
            continue
        records = [
            _normalize_nulls(record)
            for record in (parse_csv_records(content) or [])[1:]
        ]
        if all(
            len(values) == 11 and None not in values[:4] + values[5:]
            for values in records
        ):
            rows += (
                dict(zip(BATCH_CONTROL.columns, [*values, path, row_number, SCAN_TIME]))
                for row_number, values in enumerate(records, 1)
            )
    return rows


def loaded_rows(files: Files, data_dir: str) -> list[dict]:
    table_overrides = {
        "batch_control": to_arrow(BATCH_CONTROL, build_control_rows(files))
    }
    check_results = run_reference_sql(
        "control_metadata_gate", data_dir, **table_overrides
    ).to_pylist()
    valid_batch_ids = {row["batch_id"] for row in check_results if row["passed"]}
    rows = []
    for batch in run_reference_sql(
        "latest_deliveries", data_dir, **table_overrides
    ).to_pylist():
        if batch["batch_id"] in valid_batch_ids:
            records = parse_csv_records(files.get(batch["data_path"], b"")) or []
            rows += make_raw_rows(batch, map(_normalize_nulls, records[1:]))
    return rows


def apply_releases(
    history: Iterable[dict], releases: Iterable[dict], key_columns: Sequence[str]
) -> list:
    """Merge the rows of ``releases`` into an SCD Type 2 history, in the order given."""
    versions_by_key = defaultdict(list)
    for row in history:
        versions_by_key[tuple(row[name] for name in key_columns)].append(dict(row))
    for row in releases:
        versions = versions_by_key[tuple(row[name] for name in key_columns)]
        release_ts = row["source_release_ts"]
        for version in versions:
            if version["is_current"] and version["record_hash"] != row["record_hash"]:
                version.update(is_current=False, valid_to_ts=release_ts)
        if not any(version["is_current"] for version in versions):
            versions.append(
                row
                | {"valid_from_ts": release_ts, "valid_to_ts": None, "is_current": True}
            )
    return [row for versions in versions_by_key.values() for row in versions]


def compute_weekly_decisions(data_dir: str) -> list[dict]:
    """Return the batch decisions from all weekly runs, in the order the releases are applied."""
    ledger = {row["batch_id"]: row for row in read_table_rows(data_dir, "batch_ledger")}
    rows_by_week: dict[date, list] = defaultdict(list)
    for row in read_table_rows(data_dir, "batch_control"):
        ledger_row = ledger.get(row["batch_id"], {})
        loaded_at = row["source_loaded_at"]
        if ledger_row.get("status") != "QUARANTINED" or loaded_at > (
            ledger_row["processed_at"] or loaded_at
        ):
            rows_by_week[loaded_at.date() - timedelta(loaded_at.weekday())].append(row)

    published = [row for row in ledger.values() if row["status"] == "PUBLISHED"]
    decisions = []
    for week_start in sorted(rows_by_week):
        watermarks = {}
        for row in sorted(published, key=lambda row: row["source_release_ts"]):
            watermarks[row["table_id"]] = row["source_release_ts"]
        run_results = run_reference_sql(
            "process_new_batches",
            data_dir,
            batch_control=to_arrow(BATCH_CONTROL, rows_by_week[week_start]),
            batch_ledger=to_arrow(BATCH_LEDGER, published),
        ).sort_by([("source_release_ts", "ascending"), ("batch_id", "ascending")])
        for row in run_results.to_pylist():
            decisions.append(
                row | {"run_week": week_start, "mark": watermarks.get(row["table_id"])}
            )
            if row["status"] == "PUBLISHED":
                published.append(row)
    return decisions
