"""Run a load: validate pending batches, merge those that pass into history and write audit logs."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from revisory.datasets import DATASETS, Dataset
from revisory.functions.layout import DEFAULT_PREFIX
from revisory.operators.ordering import max_row_per_key
from revisory.operators.placement import split_by_bloom_filter
from revisory.operators.skew import find_hot_keys
from revisory.operators.versions import build_versions, merge_versions
from revisory.plans.load import audit_trail, gates
from revisory.plans.load.control import find_pending, join_batches
from revisory.plans.load.raw_table import digest, read_raw_for_batches, read_raw_summary
from revisory.session import run_concurrently, materialize
from revisory.sources.warehouse import Changes, Run, Warehouse
from revisory.tables import (
    BATCH_CONTROL,
    BATCH_LEDGER,
    DATASET_CATALOG,
    OUTCOME_LOG,
    QUALITY_LOG,
    QUARANTINE_LOG,
    RUN_LOG,
    SOURCE_ROWS,
    BATCH_DECISION_LOG,
)

log = logging.getLogger(__name__)


class LoadRun:
    """Validates pending batches on construction, with methods to stage each resulting write.

    ``datasets`` selects the histories to merge; the quality gates always cover all datasets.
    ``deliveries`` holds the control rows to process, by default the full control table.
    ``redelivered`` enables the rules described in :func:`process_redeliveries`.
    """

    def __init__(
        self,
        txn: Changes,
        datasets: Sequence[Dataset] = (),
        deliveries: DataFrame | None = None,
        prefix: str = DEFAULT_PREFIX,
        redelivered: bool = False,
    ):
        self.changes = txn
        snapshot = txn.before
        self._ledger = snapshot.read(BATCH_LEDGER)
        control = snapshot.read(BATCH_CONTROL) if deliveries is None else deliveries
        ledger = _reset_ledger_timestamps(self._ledger) if redelivered else self._ledger
        preload_results = gates.apply_preload_gates(
            find_pending(control, ledger),
            ledger,
            snapshot.read(DATASET_CATALOG),
            prefix,
        )
        if not (raw_summary := read_raw_summary(snapshot, datasets)):
            preload_results = materialize(preload_results)
            passed_batches = preload_results.filter("status_reason IS NULL").select(
                "batch_id"
            )
            raw_summary = digest(
                read_raw_for_batches(passed_batches, snapshot), datasets
            )
        self._figures = raw_summary.figures
        self.merged: dict[Dataset, DataFrame] = {}

        decisions = gates.apply_count_gates(
            preload_results, raw_summary.counts
        ).withColumns({"run_id": F.lit(txn.run_id), "judged_at": F.lit(txn.started_at)})
        self.verdicts = txn.append(
            BATCH_DECISION_LOG, decisions.selectExpr(*BATCH_DECISION_LOG.columns)
        )

    @cached_property
    def totals(self) -> Row:
        return self.verdicts.selectExpr(
            "count_if(status = 'PUBLISHED') AS published",
            "count_if(status = 'QUARANTINED') AS quarantined",
        ).first()

    def released(self, figures: DataFrame) -> DataFrame:
        """Filter ``figures`` to published batches and add each batch's release timestamp."""
        published = self.verdicts.filter("status = 'PUBLISHED'")
        return join_batches(figures, published, self.totals.published)

    def merge(self, dataset: Dataset, figures: DataFrame) -> DataFrame:
        """Stage the merge of published ``figures`` and return the versions added and closed.

        Keys are unique within a published batch, so the batch count bounds key skew. Current
        rows for areas that appear in no release are copied without a shuffle.
        """
        snapshot = self.changes.before
        table = dataset.history
        releases = self.released(figures.drop("source_row_number"))
        hot_keys = find_hot_keys(releases, dataset.key, at_most=self.totals.published)
        next_version = F.lit(snapshot.version(table) + 1)
        releases = releases.withColumn("changed_in", next_version)
        unaffected = None
        if snapshot.version(table):
            areas = materialize(releases.select("cma_dguid").distinct())
            affected, unaffected = split_by_bloom_filter(
                snapshot.read(table).filter("is_current"), areas, areas.columns
            )
            rows = merge_versions(affected, releases, dataset.key, hot_keys)
        else:
            versions = build_versions(releases, dataset.key, hot_keys)
            rows = versions.selectExpr(
                "'ADDED' AS change_type", "closed_by", *table.stored_types
            )
        is_changed = F.col("change_type").isNotNull()
        output_rows = rows.withColumn(
            "changed_in",
            F.when(is_changed, next_version).otherwise(F.col("changed_in")),
        )
        return self.changes.append(table, output_rows, unaffected).filter(is_changed)

    def merge_histories(self) -> dict[Dataset, DataFrame]:
        merge_tasks = (partial(self.merge, *item) for item in self._figures.items())
        self.merged = dict(
            zip(self._figures, run_concurrently(self.changes.spark, *merge_tasks))
        )
        return self.merged

    def merge_and_record_outcomes(self) -> DataFrame:
        """Merge the histories, then record outcomes, which depend on each batch's version count."""
        merged = self.merge_histories()
        added = (df.filter("change_type = 'ADDED'") for df in merged.values())
        # Only an imported history (see Warehouse.adopt) can already hold versions of a pending batch.
        snapshot = self.changes.before
        imported = (
            snapshot.read(ds.history, skip=snapshot.runs(ds.history)) for ds in merged
        )
        counts = audit_trail.count_versions(*added, *imported)
        return self.changes.append(
            OUTCOME_LOG, audit_trail.build_outcome_rows(self.verdicts, counts)
        )

    def settle_ledger(self) -> DataFrame:
        rows = audit_trail.build_ledger_rows(self.verdicts, self._ledger)
        return self.changes.upsert(BATCH_LEDGER, rows)

    def record_checks(self) -> DataFrame:
        return self.changes.append(
            QUALITY_LOG, audit_trail.build_check_rows(self.verdicts)
        )

    def quarantine(self) -> DataFrame:
        return self.changes.append(
            QUARANTINE_LOG, audit_trail.build_quarantine_rows(self.verdicts)
        )


@dataclass(frozen=True)
class RunReport:
    """Result of a load run. ``merged`` maps each dataset to the versions added and closed."""

    run_id: str
    published: int
    quarantined: int
    verdicts: DataFrame
    merged: Mapping[Dataset, DataFrame]


def process_batches(
    warehouse: Warehouse,
    deliveries: DataFrame | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> RunReport:
    """Run the load, committing all changes atomically with the final run status.

    On failure, the error is logged and re-raised, and the batches remain pending.
    """
    return _execute_load(warehouse, deliveries=deliveries, prefix=prefix)


def process_redeliveries(
    warehouse: Warehouse, deliveries: DataFrame, prefix: str = DEFAULT_PREFIX
) -> RunReport:
    """Append corrected deliveries to the control table and run the load on them.

    Every unpublished batch among them is validated, regardless of when it was last processed.
    The watermark uses only the ledger's ``source_release_ts``, which for a retried batch keeps
    its original value.
    """
    appended = warehouse.append(BATCH_CONTROL, deliveries)
    return _execute_load(
        warehouse, deliveries=appended, prefix=prefix, redelivered=True
    )


def rebuild_histories(
    source: Warehouse, target: Warehouse, prefix: str = DEFAULT_PREFIX
) -> None:
    """Rebuild the histories in an empty ``target`` from the raw rows retained in ``source``.

    The target starts without a ledger, so no release counts as late and all apply in release order.
    """
    snapshot = source.snapshot()
    input_tables = (DATASET_CATALOG, BATCH_CONTROL, SOURCE_ROWS)
    target.adopt({table: snapshot.folders(table) for table in input_tables})
    process_batches(target, prefix=prefix)


def _execute_load(warehouse: Warehouse, **options) -> RunReport:
    run_info = Run()
    build_log_entry = partial(_build_run_log_entry, warehouse.spark, run_info)
    datasets = [dataset for dataset in DATASETS if warehouse.keeps(dataset.history)]
    warehouse.append(RUN_LOG, build_log_entry("RUNNING"))
    try:
        with warehouse.changes(run_info) as txn:
            run = LoadRun(txn, datasets, **options)
            published, quarantined = run.totals
            steps = []
            if published and datasets:
                steps.append(run.merge_and_record_outcomes)
            if quarantined:
                steps.append(run.quarantine)
            if published or quarantined:
                steps += [run.settle_ledger, run.record_checks]
            run_concurrently(warehouse.spark, *steps)
            status = "COMPLETED_WITH_QUARANTINE" if quarantined else "SUCCEEDED"
            txn.append(RUN_LOG, build_log_entry(status, published, quarantined))
    except Exception as error:
        warehouse.append(
            RUN_LOG, build_log_entry("FAILED", error=f"{type(error).__name__}: {error}")
        )
        raise
    log.info(
        "Run %s: %d published, %d quarantined", run_info.run_id, published, quarantined
    )
    return RunReport(run_info.run_id, published, quarantined, run.verdicts, run.merged)


def _reset_ledger_timestamps(ledger: DataFrame) -> DataFrame:
    """Reset the ``judged_*`` columns to each batch's first delivery and the minimum load timestamp."""
    return ledger.withColumns(
        {
            "judged_table_id": F.col("table_id"),
            "judged_release_ts": F.col("source_release_ts"),
            "judged_loaded_at": F.expr("TIMESTAMP '0001-01-01 00:00:00Z'"),
        }
    )


def _build_run_log_entry(
    spark: SparkSession,
    run: Run,
    status: str,
    published: int = 0,
    quarantined: int = 0,
    error: str | None = None,
) -> DataFrame:
    finished_at = (
        None if status == "RUNNING" else max(datetime.now(UTC), run.started_at)
    )
    values = (
        run.run_id,
        run.started_at,
        finished_at,
        status,
        published,
        quarantined,
        error,
    )
    return (
        spark.range(1, numPartitions=1)
        .select(*map(F.lit, values))
        .toDF(*RUN_LOG.columns)
    )


def runs(run_log: DataFrame) -> DataFrame:
    """Return each run's final log entry, or its RUNNING entry if it has not finished."""
    order_columns = [
        "finished_at",
        *(c for c in RUN_LOG.columns[1:] if c != "finished_at"),
    ]
    return max_row_per_key(run_log, ["run_id"], order_columns).selectExpr(
        *RUN_LOG.columns
    )
