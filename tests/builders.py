"""Small rows for tests. All places, figures and addresses here are made up for the tests."""

import csv
import hashlib
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from revisory import tables
from revisory.datasets import HISTORIES, LABOUR, POPULATION
from revisory.tables import RAW_CELL_COLUMNS, Table

PEOPLE = POPULATION.table_id
WORK = LABOUR.table_id
CATALOG = [
    {"table_id": PEOPLE, "title": "People", "subject": "population"},
    {"table_id": WORK, "title": "Work", "subject": "labour_market"},
]
INPUT_TABLES = (
    tables.DATASET_CATALOG,
    tables.SOURCE_ARCHIVES,
    tables.LANDING_OBJECTS,
    tables.BATCH_CONTROL,
    tables.SOURCE_ROWS,
    tables.BATCH_LEDGER,
    tables.QUALITY_LOG,
    tables.OUTCOME_LOG,
    tables.INCREMENTAL_BATCH_CONTROL,
    tables.INCREMENTAL_SOURCE_ROWS,
    *HISTORIES,
)
HEADER = ["REF_DATE", "GEO", "DGUID", *(f"Label {n}" for n in range(8)), "VALUE"]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,3)": pa.decimal128(18, 3),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def make_dguid(number: int) -> str:
    return f"2021S0503{number:07d}"


def to_arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[kind] for name, kind in table.types.items()})
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows))


def write_data_dir(path: Path, **rows: Iterable[dict]) -> str:
    """A data folder with the given rows, the usual catalog and otherwise empty tables."""
    path.mkdir(exist_ok=True)
    rows.setdefault("dataset_catalog", CATALOG)
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow(table, rows.get(table.name, [])), path / f"{table.name}.parquet"
        )
    return str(path)


def batch_id(label: object, table_id: str = PEOPLE) -> str:
    return f"{table_id.replace('-', '')[:8]}-{sha256(str(label))[:16]}"


def make_control_row(
    label: object, count: object, released: str | None, **changes: object
) -> dict:
    """A sound control row, unless ``changes`` spoil it."""
    table_id = changes.get("table_id", PEOPLE)
    batch = changes.get("batch_id", batch_id(label, table_id))
    folder = f"releases/{table_id}/batch_id={batch}"
    return {
        "table_id": table_id,
        "batch_id": batch,
        "subject": "population",
        "source_url": "https://tables.example/full.zip",
        "source_last_modified_utc": released,
        "ingested_at_utc": "2026-01-05T14:00:00+00:00",
        "source_archive_sha256": sha256(str(label)),
        "data_csv_sha256": sha256(f"data of {label}"),
        "source_record_count": str(count),
        "data_path": f"{folder}/data.csv",
        "manifest_path": f"{folder}/manifest.json",
        "source_file": f"{folder}/_READY.csv",
        "source_row_number": 1,
        "source_loaded_at": at("2026-01-05T15:00"),
    } | changes


def make_population_record(
    place: int, year: object, value: object, name: str | None = "Ash, North"
) -> list:
    """The cells of a population total."""
    cells = [
        year,
        name,
        make_dguid(place),
        "Total - gender",
        "All ages",
        "Persons",
        *"xxxxx",
        value,
    ]
    return [None if cell is None else str(cell) for cell in cells]


def make_labour_record(
    place: int, year: object, metric: str, value: object, name: str = "Ash, North"
) -> list:
    """The cells of a headline labour figure."""
    labels = [metric, "Total - Gender", "15 years and over", "Percent"]
    cells = [year, name, make_dguid(place), *labels, *"xxxxx", value]
    return [None if cell is None else str(cell) for cell in cells]


def make_raw_rows(control: Mapping, records: Iterable[Sequence]) -> list[dict]:
    return [
        {
            "table_id": control["table_id"],
            "batch_id": control["batch_id"],
            **dict.fromkeys(RAW_CELL_COLUMNS),
            **dict(zip(RAW_CELL_COLUMNS, cells)),
            "source_file": control["data_path"],
            "source_row_number": number,
            "source_loaded_at": control["source_loaded_at"],
        }
        for number, cells in enumerate(records, 1)
    ]


def make_ledger_row(
    control: Mapping, status: str, released: str, processed: str | None
) -> dict:
    return dict(control) | {
        "source_release_ts": at(released),
        "ingested_at": at(released),
        "expected_record_count": 99,
        "status": status,
        "status_reason": (
            "SOURCE_RECORD_COUNT_MISMATCH" if status == "QUARANTINED" else None
        ),
        "first_seen_at": at("2025-06-01T00:00:00.900"),
        "processed_at": processed and at(processed),
        "run_id": processed and "earlier run",
    }


def version(
    place: int,
    year: int,
    value: object,
    metric: str | None = None,
    start: str = "2024-01-01",
    end: str | None = None,
    **changes: object,
) -> dict:
    """A row of the population history, or with a ``metric`` of the labour history."""
    measure = {"metric_name": metric, "metric_value": Decimal(str(value))}
    return {
        "cma_dguid": make_dguid(place),
        "cma_name": f"Place {place}, North",
        "province_name": "North",
        "ref_year": year,
        **(measure if metric else {"population": value}),
        "unit": "Percent" if metric else "Persons",
        "record_hash": sha256(f"{place} {year} {metric} {value}"),
        "source_release_ts": at(start),
        "batch_id": batch_id(start),
        "valid_from_ts": at(start),
        "valid_to_ts": end and at(end),
        "is_current": end is None,
    } | changes


def csv_bytes(records: Iterable[Sequence], line_end: str = "\n") -> bytes:
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=line_end).writerows(records)
    return text.getvalue().encode()


def zip_bytes(members: Mapping[str, bytes]) -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, data in members.items():
            archive.writestr(zipfile.ZipInfo(name), data)
    return content.getvalue()


def make_release_archive(*records: Sequence) -> bytes:
    """A sound archive of the given data records."""
    return zip_bytes(
        {"table.csv": csv_bytes([HEADER, *records]), "table_MetaData.csv": b"notes"}
    )


def make_download(number: int, content: bytes, **changes: object) -> dict:
    return {
        "download_id": number,
        "table_id": PEOPLE,
        "source_url": "https://tables.example/full.zip",
        "source_last_modified": "Wed, 04 Feb 2026 16:27:11 GMT",
        "fetched_at": at("2026-02-09T14:00"),
        "content": content,
    } | changes
