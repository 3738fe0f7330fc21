"""A warehouse as SQL users see it."""

from pyspark.sql import DataFrame

from revisory import tables
from revisory.datasets import DATASETS, HISTORIES
from revisory.operators.versions import current_rows
from revisory.plans.load.control import find_pending
from revisory.plans.load.run import runs
from revisory.plans.marts import reports
from revisory.plans.marts.panel import build_area_dimension
from revisory.plans.monitoring import health
from revisory.sources.warehouse import Warehouse

_STORED_TABLES = (
    tables.DATASET_CATALOG,
    tables.DOWNLOAD_LOG,
    tables.MARKER_FILES,
    tables.BATCH_CONTROL,
    tables.DATA_FILES,
    tables.SOURCE_ROWS,
    *HISTORIES,
    tables.BATCH_LEDGER,
    tables.BATCH_DECISION_LOG,
    tables.QUALITY_LOG,
    tables.OUTCOME_LOG,
    tables.QUARANTINE_LOG,
    tables.AREA_YEAR_PANEL,
    tables.REGIONAL_OUTLOOK,
    tables.DELIVERY_REGISTER,
    tables.LOAD_PROGRESS,
    tables.PROVISIONAL_POPULATION,
)


def publish_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the tables, marts, reports and monitoring views in the session. Runs no job.

    All views show the same moment, whatever is published later. Call again to move them on.
    """
    state = warehouse.snapshot()
    stored = {table: state.read(table) for table in _STORED_TABLES}
    current = {f"{d.name}_current": current_rows(stored[d.history]) for d in DATASETS}
    ledger = stored[tables.BATCH_LEDGER]
    outcomes = stored[tables.OUTCOME_LOG]
    panel = stored[tables.AREA_YEAR_PANEL]
    outlook = stored[tables.REGIONAL_OUTLOOK]
    pending = find_pending(stored[tables.BATCH_CONTROL], ledger)
    views = {
        **{
            table.name: rows.selectExpr(*table.columns)
            for table, rows in stored.items()
        },
        **current,
        "area_dimension": build_area_dimension(*current.values()),
        "panel_coverage": reports.measure_coverage(panel),
        "largest_areas": reports.rank_by_population(panel),
        "indexed_trend": reports.build_population_index(panel),
        "province_rollup": reports.roll_up_provinces(panel),
        "outlook_kpis": reports.compute_headline_metrics(outlook),
        "fastest_growing": reports.rank_fastest_growing(outlook),
        "largest_declines": reports.rank_largest_declines(outlook),
        "runs": runs(state.read(tables.RUN_LOG)),
        "pending_batches": pending,
        "batch_health": health.health_view(ledger),
        "quality_summary": health.quality_view(stored[tables.QUALITY_LOG]),
        "reconciliation": health.reconciliation_view(outcomes),
        "dataset_freshness": health.measure_freshness(ledger, pending),
        "acceptance_report": health.summarize_acceptance(
            ledger, stored[tables.QUALITY_LOG], outcomes
        ),
        "quarantine_backlog": health.summarize_quarantine(ledger, pending),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    reports.publish_scorecards(views["outlook_kpis"])
    return views
