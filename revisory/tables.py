"""The stored tables. Schemas are fixed here and never inferred from files."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and layout. It is upserted by ``key`` if set, and appended to otherwise.

    ``bookkeeping`` columns are internal to the jobs, and read as null in rows imported from
    another system. Files are partitioned by the ``partition`` column and sorted by
    ``clustered_by`` within each partition.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    partition: str | None = None
    clustered_by: tuple[str, ...] = ()

    @property
    def is_history(self) -> bool:
        return self.partition == "is_current"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def stored_types(self) -> dict[str, str]:
        return {**self.types, **self.bookkeeping}

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.stored_types.items())

    @property
    def casts(self) -> list[str]:
        """Select expressions that cast columns to their stored types, in schema order."""
        return [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self.stored_types.items()
        ]


def _columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, dtype)


# The fields of a ready marker, in file order.
MARKER_COLUMNS = (
    "table_id",
    "batch_id",
    "subject",
    "source_url",
    "source_last_modified_utc",
    "ingested_at_utc",
    "source_archive_sha256",
    "data_csv_sha256",
    "source_record_count",
    "data_path",
    "manifest_path",
)

RAW_CELL_COLUMNS = tuple(f"c{position:02d}" for position in range(1, 18))

# Maps the source label of each headline labour metric to its panel column.
METRIC_COLUMNS = {
    "Population": "working_age_population_thousands",
    "Labour force": "labour_force_thousands",
    "Employment": "employment_thousands",
    "Unemployment": "unemployment_thousands",
    "Unemployment rate": "unemployment_rate_pct",
    "Participation rate": "participation_rate_pct",
    "Employment rate": "employment_rate_pct",
}

_LINEAGE_COLUMNS = {
    "source_file": "string",
    "source_row_number": "bigint",
    "source_loaded_at": "timestamp",
}


def _figure_columns(
    measure_types: Mapping[str, str], content_column: str
) -> dict[str, str]:
    return {
        **_columns_of_type("string", "cma_dguid", "cma_name", "province_name"),
        "ref_year": "int",
        **measure_types,
        **_columns_of_type("string", "unit", content_column),
    }


def figures_table(name: str, measure_types: Mapping[str, str]) -> Table:
    """Define a table of yearly figures per area, conformed from raw rows but not yet validated."""
    return Table(
        name, {"batch_id": "string", **_figure_columns(measure_types, "record_text")}
    )


def history_table(
    name: str, measure_types: Mapping[str, str], business_key: tuple[str, ...]
) -> Table:
    """Define an SCD Type 2 table of yearly figures per area, with one row per version.

    Closed versions are written once and partitioned separately from current ones, which each merge
    rewrites. ``changed_in`` is the table version produced by the merge that last changed the row.
    """
    return Table(
        name,
        {
            **_figure_columns(measure_types, "record_hash"),
            "source_release_ts": "timestamp",
            "batch_id": "string",
            **_columns_of_type("timestamp", "valid_from_ts", "valid_to_ts"),
            "is_current": "boolean",
        },
        key=(*business_key, "batch_id", "record_hash", "valid_from_ts"),
        bookkeeping={"changed_in": "int"},
        partition="is_current",
    )


DATASET_CATALOG = Table(
    "dataset_catalog",
    _columns_of_type("string", "table_id", "title", "subject"),
    key=("table_id",),
)

SOURCE_ARCHIVES = Table(
    "source_archives",
    {
        "download_id": "bigint",
        **_columns_of_type("string", "table_id", "source_url", "source_last_modified"),
        "fetched_at": "timestamp",
        "content": "binary",
    },
)

LANDING_OBJECTS = Table(
    "landing_objects",
    {"path": "string", "content": "binary", "written_at": "timestamp"},
)

# Landing files delivered by a file transfer that compresses some of them.
TRANSFER_OBJECTS = replace(LANDING_OBJECTS, name="transfer_objects")

DOWNLOAD_LOG = Table(
    "download_log",
    {
        "download_id": "bigint",
        **_columns_of_type(
            "string",
            "table_id",
            "batch_id",
            "outcome",
            "error",
            "manifest_path",
            "ready_path",
        ),
        "landed_at": "timestamp",
    },
)

BATCH_CONTROL = Table(
    "batch_control", {**_columns_of_type("string", *MARKER_COLUMNS), **_LINEAGE_COLUMNS}
)

MARKER_FILES = Table(
    "marker_files",
    {
        "source_file": "string",
        "size_bytes": "bigint",
        "written_at": "timestamp",
        "record_count": "bigint",
        "rejection": "string",
        "source_loaded_at": "timestamp",
    },
    key=("source_file",),
)

SOURCE_ROWS = Table(
    "source_rows",
    {
        **_columns_of_type("string", "table_id", "batch_id", *RAW_CELL_COLUMNS),
        **_LINEAGE_COLUMNS,
    },
    partition="table_id",
    clustered_by=("batch_id", "source_row_number"),
)

# Corrections that arrive after a run: additional deliveries and the raw rows of their new batches.
INCREMENTAL_BATCH_CONTROL = replace(BATCH_CONTROL, name="later_deliveries")
INCREMENTAL_SOURCE_ROWS = replace(SOURCE_ROWS, name="later_rows")

# One row per attempt to load a data file. At most one attempt per batch has records.
DATA_FILES = Table(
    "data_files",
    {
        **_columns_of_type(
            "string",
            "source_file",
            "table_id",
            "batch_id",
            "run_id",
            "compression",
            "error",
        ),
        "record_count": "bigint",
    },
)

LOAD_COUNTS = Table(
    "load_counts",
    {
        "batch_id": "string",
        **_columns_of_type(
            "bigint",
            "actual_record_count",
            "distinct_source_rows",
            "valid_record_count",
        ),
        **_columns_of_type("bigint", "distinct_business_keys", "incomplete_records"),
    },
    key=("batch_id",),
)

BATCH_LEDGER = Table(
    "batch_ledger",
    {
        **_columns_of_type("string", "batch_id", "table_id", "subject", "source_url"),
        **_columns_of_type("timestamp", "source_release_ts", "ingested_at"),
        **_columns_of_type("string", "source_archive_sha256", "data_csv_sha256"),
        **_columns_of_type(
            "bigint",
            "expected_record_count",
            "actual_record_count",
            "valid_record_count",
        ),
        **_columns_of_type(
            "string", "data_path", "manifest_path", "status", "status_reason"
        ),
        **_columns_of_type("timestamp", "first_seen_at", "processed_at"),
        "run_id": "string",
    },
    key=("batch_id",),
    # The ledger keeps a batch's first-seen metadata. These describe the last delivery evaluated.
    bookkeeping={
        "judged_table_id": "string",
        **_columns_of_type("timestamp", "judged_release_ts", "judged_loaded_at"),
    },
)

BATCH_DECISION_LOG = Table(
    "verdict_log",
    {
        **_columns_of_type("string", "run_id", *MARKER_COLUMNS),
        **_LINEAGE_COLUMNS,
        **_columns_of_type(
            "timestamp",
            "ingested_at",
            "source_release_ts",
            "latest_published_release_ts",
        ),
        **_columns_of_type(
            "bigint",
            "expected_record_count",
            "actual_record_count",
            "distinct_source_rows",
        ),
        **_columns_of_type("bigint", "valid_record_count", "distinct_business_keys"),
        **_columns_of_type("string", "status", "status_reason"),
        "judged_at": "timestamp",
    },
)

QUALITY_LOG = Table(
    "quality_log",
    {
        **_columns_of_type("string", "run_id", "batch_id", "check_name", "severity"),
        "passed": "boolean",
        **_columns_of_type("string", "actual_value", "expected_value"),
        "checked_at": "timestamp",
    },
)

OUTCOME_LOG = Table(
    "outcome_log",
    {
        **_columns_of_type("string", "run_id", "batch_id"),
        **_columns_of_type("bigint", "source_records", "valid_records"),
        **_columns_of_type("bigint", "published_records", "filtered_records"),
        "recorded_at": "timestamp",
    },
)

QUARANTINE_LOG = Table(
    "quarantine_log",
    {
        **_columns_of_type(
            "string", "run_id", "batch_id", "table_id", "reason", "control_payload"
        ),
        **_columns_of_type(
            "timestamp", "source_release_ts", "latest_published_release_ts"
        ),
        **_columns_of_type(
            "bigint", "expected", "actual", "valid_records", "distinct_business_keys"
        ),
        "quarantined_at": "timestamp",
    },
)

RUN_LOG = Table(
    "run_log",
    {
        "run_id": "string",
        **_columns_of_type("timestamp", "started_at", "finished_at"),
        "status": "string",
        **_columns_of_type("bigint", "batches_published", "batches_quarantined"),
        "error_message": "string",
    },
)

_AREA_YEAR_COLUMNS = {
    **_columns_of_type("string", "cma_dguid", "cma_code", "cma_name", "province_name"),
    "ref_year": "int",
    "population": "bigint",
}

AREA_YEAR_PANEL = Table(
    "area_year_panel",
    {
        **_AREA_YEAR_COLUMNS,
        "population_yoy_pct": "decimal(30,2)",
        **_columns_of_type("decimal(18,3)", *METRIC_COLUMNS.values()),
        **_columns_of_type(
            "timestamp", "population_source_release_ts", "labour_source_release_ts"
        ),
    },
    key=("cma_dguid", "ref_year"),
)

REGIONAL_OUTLOOK = Table(
    "regional_outlook",
    {
        **_AREA_YEAR_COLUMNS,
        "population_change_since_baseline": "bigint",
        **_columns_of_type(
            "decimal(30,2)",
            "population_change_since_baseline_pct",
            "population_yoy_pct",
        ),
        "unemployment_rate_pct": "decimal(18,3)",
        "unemployment_rate_change_since_baseline_pp": "decimal(18,1)",
        "participation_rate_pct": "decimal(18,3)",
        "participation_rate_change_since_baseline_pp": "decimal(18,1)",
        "employment_rate_pct": "decimal(18,3)",
        "employment_rate_change_since_baseline_pp": "decimal(18,1)",
        "median_population_change_pct": "decimal(31,3)",
        "median_unemployment_rate_pct": "decimal(19,4)",
        "regional_quadrant": "string",
    },
    key=("cma_dguid",),
)

_LOAD_TIMESTAMP_COLUMNS = _columns_of_type(
    "timestamp", "first_loaded_at", "last_loaded_at"
)

DELIVERY_MESSAGES = Table(
    "delivery_messages",
    {
        **_columns_of_type("string", "batch_id", "message_hash"),
        "deliveries": "bigint",
        **_LOAD_TIMESTAMP_COLUMNS,
    },
    key=("batch_id", "message_hash"),
)

DELIVERY_REGISTER = Table(
    "delivery_register",
    {
        "batch_id": "string",
        **_columns_of_type("bigint", "deliveries", "distinct_messages"),
        **_LOAD_TIMESTAMP_COLUMNS,
    },
    key=("batch_id",),
)

LOAD_PROGRESS = Table(
    "load_progress",
    {
        "batch_id": "string",
        **_columns_of_type("bigint", "expected_record_count", "loaded_rows"),
        "last_loaded_at": "timestamp",
        "state": "string",
    },
    key=("batch_id",),
)

PROVISIONAL_POPULATION = Table(
    "provisional_population",
    {
        "cma_dguid": "string",
        "ref_year": "int",
        "population": "bigint",
        **_columns_of_type("string", "record_hash", "batch_id"),
        "source_release_ts": "timestamp",
    },
    key=("cma_dguid", "ref_year"),
    bookkeeping={"source_row_number": "bigint"},
)
