"""Queries that run the load, or one of its steps, and return the stored results."""

from contextlib import suppress
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.datasets import DATASETS, HISTORIES, LABOUR, POPULATION, Dataset
from revisory.plans.load.conform import union_facts
from revisory.plans.load.ingest import process_landing
from revisory.plans.load.run import (
    LoadRun,
    process_batches,
    process_redeliveries,
    rebuild_histories,
    runs,
)
from revisory.sources.data_folder import (
    ScratchWarehouse,
    read_table,
    create_scratch_landing,
    create_scratch_warehouse,
)
from revisory.sources.warehouse import Vetoed, Warehouse, veto
from revisory.tables import (
    BATCH_CONTROL,
    BATCH_LEDGER,
    DATASET_CATALOG,
    INCREMENTAL_BATCH_CONTROL,
    INCREMENTAL_SOURCE_ROWS,
    RUN_LOG,
    SOURCE_ROWS,
)

GATE_INPUTS = (DATASET_CATALOG, BATCH_CONTROL, SOURCE_ROWS, BATCH_LEDGER)
VERDICT_COLUMNS = (
    "batch_id",
    "table_id",
    "source_release_ts",
    "status",
    "status_reason",
    "expected_record_count",
    "actual_record_count",
    "valid_record_count",
)


def process_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load and return the publish or quarantine decision for each pending batch."""
    warehouse = create_scratch_warehouse(spark, data_dir, *GATE_INPUTS, *HISTORIES)
    return process_batches(warehouse).verdicts.select(*VERDICT_COLUMNS)


def process_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load from the landing folder's markers and CSV files."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, DATASET_CATALOG, BATCH_LEDGER, *HISTORIES
    )
    report = process_landing(warehouse, create_scratch_landing(spark, data_dir))
    return report.verdicts.select(*VERDICT_COLUMNS)


def process_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load that fails after writing all its rows, then restart and replay it.

    Returns one row per attempt, with its run log entry and the row counts visible afterwards.
    """
    root = create_scratch_warehouse(spark, data_dir, *GATE_INPUTS, *HISTORIES).root
    tables_to_count = {
        "ledger_rows": BATCH_LEDGER,
        "population_versions": POPULATION.history,
        "labour_versions": LABOUR.history,
    }
    attempts = []
    for attempt, audit in enumerate((veto, None, None), 1):
        warehouse = Warehouse(spark, root, audit)
        with suppress(Vetoed):
            process_batches(warehouse)
        latest_run = (
            runs(warehouse.read(RUN_LOG)).orderBy(F.desc("started_at")).limit(1)
        )
        row_counts = (
            warehouse.read(table).agg(F.count("*")).scalar().alias(name)
            for name, table in tables_to_count.items()
        )
        attempts.append(
            latest_run.select(
                F.lit(attempt).alias("attempt"),
                "status",
                "batches_published",
                "batches_quarantined",
                *row_counts,
            )
        )
    return reduce(DataFrame.union, attempts)


def process_second_run(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2026, 3, 9, tzinfo=UTC)
) -> DataFrame:
    """Run the load, then again on the corrections that arrived before ``cut``, then on the rest."""
    warehouse = create_scratch_warehouse(spark, data_dir, *GATE_INPUTS, *HISTORIES)
    process_batches(warehouse)
    warehouse.append(SOURCE_ROWS, read_table(spark, data_dir, INCREMENTAL_SOURCE_ROWS))
    corrections = read_table(spark, data_dir, INCREMENTAL_BATCH_CONTROL)
    is_early = F.col("source_loaded_at") < cut
    second_run, third_run = (
        _apply_corrections(warehouse, corrections.filter(cond))
        for cond in (is_early, ~is_early)
    )
    return second_run.selectExpr("2 AS run_number", "*").union(
        third_run.selectExpr("3", "*")
    )


def _apply_corrections(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Process redeliveries and return each batch decision with the ledger state before the run."""
    ledger = warehouse.read(BATCH_LEDGER)
    report = process_redeliveries(warehouse, deliveries)
    known_batches = ledger.selectExpr(
        "batch_id", "true AS known", "source_release_ts AS first_release_ts"
    )
    watermarks = (
        ledger.filter("status = 'PUBLISHED'")
        .groupBy("table_id")
        .agg(F.max("source_release_ts").alias("mark_ts"))
    )
    unpivot_expr = (
        "stack(2, batch_id, change_type = 'ADDED', false, closed_by, false, true)"
    )
    change_flags = reduce(
        DataFrame.union,
        (
            changed_versions.selectExpr(unpivot_expr)
            for changed_versions in report.merged.values()
        ),
        report.verdicts.selectExpr("batch_id", "false AS adds", "false AS closes"),
    )
    version_counts = change_flags.groupBy("batch_id").agg(
        F.count_if("adds").alias("versions_added"),
        F.count_if("closes").alias("versions_closed"),
    )
    return (
        report.verdicts.join(version_counts, "batch_id")
        .join(known_batches, "batch_id", "left")
        .join(watermarks, "table_id", "left")
        .selectExpr(
            *(
                "batch_id",
                "table_id",
                "known IS NOT NULL AS retried",
                "source_release_ts",
            ),
            "IF(known, first_release_ts, source_release_ts) AS ledger_release_ts",
            *(
                "mark_ts",
                "status",
                "status_reason",
                "versions_added",
                "versions_closed",
            ),
        )
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality gates to pending batches and return the run log entry."""
    warehouse = create_scratch_warehouse(spark, data_dir, *GATE_INPUTS, histories=())
    process_batches(warehouse)
    return runs(warehouse.read(RUN_LOG))


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the result of every quality check evaluated for each pending batch."""
    with create_scratch_warehouse(spark, data_dir, *GATE_INPUTS).changes() as txn:
        return LoadRun(txn).record_checks()


def quarantine_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each rejected batch with its rejection reason and supporting details."""
    with create_scratch_warehouse(spark, data_dir, *GATE_INPUTS).changes() as txn:
        return LoadRun(txn).quarantine()


def record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the counts of valid rows, filtered rows and new versions for each published batch."""
    with create_scratch_warehouse(
        spark, data_dir, *GATE_INPUTS, *HISTORIES
    ).changes() as txn:
        return LoadRun(txn, DATASETS).merge_and_record_outcomes()


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each pending batch's final status and counts, and return the full ledger."""
    warehouse = create_scratch_warehouse(spark, data_dir, *GATE_INPUTS)
    with warehouse.changes() as txn:
        LoadRun(txn).settle_ledger()
    return warehouse.read(BATCH_LEDGER)


def _read_merged_history(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    with warehouse.changes() as txn:
        LoadRun(txn, [dataset]).merge_histories()
    return warehouse.read(dataset.history)


def population_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the releases that pass the quality gates and return the full population history."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, *GATE_INPUTS, POPULATION.history
    )
    return _read_merged_history(warehouse, POPULATION)


def labour_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the releases that pass the quality gates and return the full labour history."""
    warehouse = create_scratch_warehouse(spark, data_dir, *GATE_INPUTS, LABOUR.history)
    return _read_merged_history(warehouse, LABOUR)


def history_rebuild_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the population history as a new table, with late-arriving releases in release order."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, DATASET_CATALOG, BATCH_CONTROL, SOURCE_ROWS
    )
    target = ScratchWarehouse(spark, [POPULATION.history])
    rebuild_histories(warehouse, target)
    return target.read(POPULATION.history)


def history_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed with the full row of each version added or closed in either history.

    To sync a downstream replica, upsert these rows by business key, batch, hash and start time.
    """
    with create_scratch_warehouse(
        spark, data_dir, *GATE_INPUTS, *HISTORIES
    ).changes() as txn:
        changes_by_dataset = LoadRun(txn, DATASETS).merge_histories()
    columns = dict.fromkeys(name for history in HISTORIES for name in history.columns)
    return union_facts(changes_by_dataset).selectExpr("change_type", "fact", *columns)
