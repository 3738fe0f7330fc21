"""Build ledger and audit table rows from a run's quality gate results."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisory.datasets import DATASETS
from revisory.operators.placement import split_by_bloom_filter
from revisory.plans.load.gates import (
    BAD_METADATA,
    COUNT_MISMATCH,
    OUT_OF_ORDER,
    dataset_attribute,
)
from revisory.tables import BATCH_CONTROL, BATCH_LEDGER, QUALITY_LOG, QUARANTINE_LOG

# Ledger columns set from the gate result. An existing batch keeps its other column values.
_LEDGER_RESULT_COLUMNS = (
    "batch_id",
    "status",
    "status_reason",
    "actual_record_count",
    "valid_record_count",
    "processed_at",
    "run_id",
)

_GRAIN_REASONS = tuple(dataset.grain_reason for dataset in DATASETS)
# Quarantine payload key -> (gate result column, rejection reasons it applies to).
_EVIDENCE_FIELDS = {
    "source_release_ts": ("source_release_ts", (OUT_OF_ORDER,)),
    "latest_published_release_ts": ("latest_published_release_ts", (OUT_OF_ORDER,)),
    "expected": ("expected_record_count", (COUNT_MISMATCH,)),
    "actual": ("actual_record_count", (COUNT_MISMATCH,)),
    "valid_records": ("valid_record_count", _GRAIN_REASONS),
    "distinct_business_keys": ("distinct_business_keys", _GRAIN_REASONS),
}
_PAYLOAD_FORMAT = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def build_ledger_rows(gate_results: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build the ledger row to upsert for each evaluated batch."""
    preserved_columns = [
        name for name in BATCH_LEDGER.columns if name not in _LEDGER_RESULT_COLUMNS
    ]
    candidate_rows, _ = split_by_bloom_filter(ledger, gate_results, ["batch_id"])
    existing_rows = candidate_rows.selectExpr(
        "batch_id", f"struct({', '.join(preserved_columns)}) AS known"
    )
    return (
        gate_results.selectExpr(
            "*", "judged_at AS first_seen_at", "judged_at AS processed_at"
        )
        .join(existing_rows, "batch_id", "left")
        .selectExpr(
            *_LEDGER_RESULT_COLUMNS,
            *(
                f"IF(known IS NULL, {name}, known.{name}) AS {name}"
                for name in preserved_columns
            ),
            "table_id AS judged_table_id",
            "source_release_ts AS judged_release_ts",
            "source_loaded_at AS judged_loaded_at",
        )
    )


def build_check_rows(gate_results: DataFrame) -> DataFrame:
    """Build one quality log row for each check that ran on a batch.

    Duplicate source row numbers are logged but never block publishing.
    """

    def build_check(name: Column, actual: str, expected: str) -> Column:
        return F.struct(
            name.alias("check_name"),
            F.expr(f"string({actual}) AS actual_value"),
            F.expr(f"string({expected}) AS expected_value"),
        )

    checks = F.array(
        build_check(
            F.lit("SOURCE_RECORD_COUNT"), "actual_record_count", "expected_record_count"
        ),
        build_check(
            F.lit("SOURCE_FILE_UNIQUENESS"),
            "distinct_source_rows",
            "actual_record_count",
        ),
        build_check(
            dataset_attribute("key_check"),
            "valid_record_count - distinct_business_keys",
            "0",
        ),
    )
    return (
        gate_results.select("run_id", "batch_id", "judged_at", F.inline(checks))
        .filter("actual_value IS NOT NULL")
        .selectExpr(
            "*",
            "'ERROR' AS severity",
            "actual_value = expected_value AS passed",
            "judged_at AS checked_at",
        )
        .selectExpr(*QUALITY_LOG.columns)
    )


def build_quarantine_rows(gate_results: DataFrame) -> DataFrame:
    """Build one row per quarantined batch, with failure details as JSON and as typed columns."""
    reason = F.col("status_reason")
    evidence_columns = {
        key: F.when(reason.isin(*reasons), F.col(column))
        for key, (column, reasons) in _EVIDENCE_FIELDS.items()
    }
    control_json = F.to_json(F.struct(*BATCH_CONTROL.columns), _PAYLOAD_FORMAT)
    evidence_json = F.to_json(F.struct(*evidence_columns), _PAYLOAD_FORMAT)
    return (
        gate_results.filter("status = 'QUARANTINED'")
        .withColumns(
            {**evidence_columns, "reason": reason, "quarantined_at": F.col("judged_at")}
        )
        .withColumn(
            "control_payload",
            F.when(reason == BAD_METADATA, control_json).otherwise(evidence_json),
        )
        .selectExpr(*QUARANTINE_LOG.columns)
    )


def count_versions(*histories: DataFrame) -> DataFrame:
    """Count the versions per batch across the given history tables."""
    versions = reduce(
        DataFrame.union, (history.select("batch_id") for history in histories)
    )
    return versions.groupBy("batch_id").agg(F.count("*").alias("stored_versions"))


def build_outcome_rows(gate_results: DataFrame, version_counts: DataFrame) -> DataFrame:
    """Return the source, valid, published and filtered record counts per published batch."""
    return (
        gate_results.filter("status = 'PUBLISHED'")
        .join(version_counts, "batch_id", "left")
        .selectExpr(
            "run_id",
            "batch_id",
            "actual_record_count AS source_records",
            "valid_record_count AS valid_records",
            "coalesce(stored_versions, 0) AS published_records",
            "actual_record_count - valid_record_count AS filtered_records",
            "judged_at AS recorded_at",
        )
    )
