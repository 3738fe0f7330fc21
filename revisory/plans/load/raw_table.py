"""Minimize scans of the raw table, which retains every release ever loaded."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisory.datasets import DATASETS, Dataset
from revisory.plans.load.conform import conform_unhashed, union_facts
from revisory.plans.load.gates import compute_load_counts
from revisory.session import run_concurrently, materialize
from revisory.settings import BROADCAST_BATCHES
from revisory.sources.warehouse import Snapshot, Warehouse
from revisory.tables import DATA_FILES, LOAD_COUNTS, SOURCE_ROWS


@dataclass(frozen=True)
class RawSummary:
    """Load inputs derived from raw rows: counts for the quality gates and figures for the merge."""

    counts: DataFrame
    figures: Mapping[Dataset, DataFrame]


def _materialize_figures(_: Dataset, figures: DataFrame) -> DataFrame:
    return materialize(figures, compression="zstd")


def digest(
    raw: DataFrame,
    datasets: Sequence[Dataset],
    persist_fn: Callable[[Dataset, DataFrame], DataFrame] = _materialize_figures,
) -> RawSummary:
    """Count rows for all datasets, and store the figures of ``datasets`` using ``persist_fn``."""
    figures = {
        ds: conform_unhashed(raw, ds).drop("source_row_number") for ds in DATASETS
    }
    write_tasks = (
        partial(persist_fn, dataset, figures[dataset]) for dataset in datasets
    )
    persisted = dict(zip(datasets, run_concurrently(raw.sparkSession, *write_tasks)))
    return RawSummary(
        compute_load_counts(raw, union_facts(figures | persisted)), persisted
    )


def read_raw_summary(
    snapshot: Snapshot, datasets: Sequence[Dataset]
) -> RawSummary | None:
    """Return the summary stored by :func:`write_raw_summary`, or None if it is missing or stale."""
    tables = [LOAD_COUNTS, *(dataset.figures for dataset in datasets)]
    if not all(snapshot.is_fresh(table, [SOURCE_ROWS]) for table in tables):
        return None
    counts, *figures = map(snapshot.read, tables)
    return RawSummary(counts, dict(zip(datasets, figures)))


def write_raw_summary(warehouse: Warehouse, datasets: Sequence[Dataset]) -> None:
    """Summarize the full raw table once for reuse across runs, such as when processing a backlog."""
    with warehouse.changes() as txn:
        if read_raw_summary(txn.before, datasets):
            return
        summary = digest(
            txn.before.read(SOURCE_ROWS),
            datasets,
            lambda dataset, figures: txn.replace(
                dataset.figures, figures, [SOURCE_ROWS]
            ),
        )
        txn.replace(LOAD_COUNTS, summary.counts, [SOURCE_ROWS])


def read_raw_for_batches(batches: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return a superset of the raw rows for ``batches``, pruned without shuffling the raw table.

    Load runs that contain none of the batches are skipped. The remaining rows are filtered by
    batch if the batch list is small enough to broadcast. Otherwise, rows from other batches
    remain until a downstream join drops them after aggregation.
    """
    batch_count = batches.count()
    if not batch_count:
        return snapshot.read(SOURCE_ROWS).limit(0)
    runs_to_skip = set()
    if len(snapshot.folders(SOURCE_ROWS)) > 1:
        batch_files = snapshot.read(DATA_FILES).join(batches, "batch_id", "left_semi")
        runs_to_skip = snapshot.runs(DATA_FILES) - set(
            batch_files.agg(F.collect_set("run_id")).first()[0]
        )
    raw = snapshot.read(SOURCE_ROWS, skip=runs_to_skip)
    if batch_count > BROADCAST_BATCHES.of(snapshot.spark):
        return raw
    return raw.join(F.broadcast(batches), "batch_id", "left_semi")
