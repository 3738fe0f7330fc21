"""Refresh the stored marts from the history tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.datasets import DATASETS, HISTORIES
from revisory.functions.numbers import decimals_to_doubles
from revisory.operators.versions import current_rows
from revisory.plans.load.processing import GATE_INPUTS
from revisory.plans.load.run import LoadRun
from revisory.plans.marts.outlook import (
    GROWTH_COLUMN,
    UNEMPLOYMENT_COLUMN,
    build_outlook,
)
from revisory.plans.marts.panel import build_panel
from revisory.session import run_concurrently, materialize
from revisory.sources.data_folder import create_scratch_warehouse
from revisory.sources.warehouse import Changes, Snapshot, Warehouse
from revisory.tables import AREA_YEAR_PANEL, REGIONAL_OUTLOOK

# Outlook columns compared in the impact report, keyed by their output column prefix.
_COMPARISON_COLUMNS = {
    "ref_year": "ref_year",
    "growth_pct": GROWTH_COLUMN,
    "unemployment_rate_pct": UNEMPLOYMENT_COLUMN,
    "quadrant": "regional_quadrant",
}


def build_panel_from_snapshot(
    state: Snapshot, areas: DataFrame | None = None
) -> DataFrame:
    return build_panel(
        *(current_rows(state.read(table)) for table in HISTORIES), areas=areas
    )


def find_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return panel rows in ``after`` that are new (INSERT) or differ from ``before`` (UPDATE)."""
    key_columns = list(AREA_YEAR_PANEL.key)
    value_struct = F.struct(
        *(name for name in AREA_YEAR_PANEL.columns if name not in key_columns)
    )
    return (
        after.join(
            before.select(*key_columns, value_struct.alias("stored")),
            key_columns,
            "left",
        )
        .filter(~value_struct.eqNullSafe(F.col("stored")))
        .selectExpr(
            "IF(stored IS NULL, 'INSERT', 'UPDATE') change_type",
            *AREA_YEAR_PANEL.columns,
        )
    )


def refresh_panel(warehouse: Warehouse) -> DataFrame:
    """Upsert new and changed rows into the stored panel and return them.

    A panel row depends only on its own area, so only areas whose history was written since the
    last refresh are recomputed, regardless of how many load runs happened in between.
    """
    with warehouse.changes() as transaction:
        return _stage_panel(transaction)


def _stage_panel(transaction: Changes) -> DataFrame:
    snapshot = transaction.before
    stored_panel = snapshot.read(AREA_YEAR_PANEL)
    if snapshot.is_fresh(AREA_YEAR_PANEL, HISTORIES):
        return find_changed_rows(stored_panel, stored_panel).limit(0)
    areas = None
    if source_versions := snapshot.built_from(AREA_YEAR_PANEL):
        population, labour = (
            snapshot.read(table).filter(
                F.col("changed_in") > source_versions[table.name]
            )
            for table in HISTORIES
        )
        changed_areas = population.select("cma_dguid").union(labour.select("cma_dguid"))
        areas = materialize(changed_areas.distinct())
        stored_panel = stored_panel.join(areas, "cma_dguid", "left_semi")
    return transaction.upsert(
        AREA_YEAR_PANEL,
        find_changed_rows(stored_panel, build_panel_from_snapshot(snapshot, areas)),
        HISTORIES,
    )


def refresh_outlook(warehouse: Warehouse) -> None:
    """Fully rebuild the stored outlook if it is stale, since every row depends on global medians."""
    with warehouse.changes() as transaction:
        if not transaction.before.is_fresh(REGIONAL_OUTLOOK, [AREA_YEAR_PANEL]):
            outlook = build_outlook(transaction.before.read(AREA_YEAR_PANEL))
            transaction.replace(REGIONAL_OUTLOOK, outlook, sources=[AREA_YEAR_PANEL])


def compare_outlooks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label areas ENTERED, DROPPED, MOVED (new quadrant) or STAYED, with before and after values."""

    def select_with_suffix(outlook: DataFrame, suffix: str) -> DataFrame:
        aliased_columns = (
            f"{column} AS {prefix}_{suffix}"
            for prefix, column in _COMPARISON_COLUMNS.items()
        )
        return outlook.selectExpr("cma_dguid", *aliased_columns)

    movement_expr = """
        CASE WHEN quadrant_before IS NULL THEN 'ENTERED'
             WHEN quadrant_after IS NULL THEN 'DROPPED'
             WHEN quadrant_before <> quadrant_after THEN 'MOVED'
             ELSE 'STAYED' END AS movement"""
    output_columns = (
        f"{prefix}_{suffix}"
        for prefix in _COMPARISON_COLUMNS
        for suffix in ("before", "after")
    )
    joined = select_with_suffix(before, "before").join(
        select_with_suffix(after, "after"), "cma_dguid", "full"
    )
    return joined.selectExpr("cma_dguid", movement_expr, *output_columns)


def panel_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel, merge the pending releases, and return only the changed panel rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, *GATE_INPUTS, *HISTORIES)
    # The initial refresh is isolated from the merge, which commits only after both finish.
    with warehouse.changes() as transaction:
        run_concurrently(
            spark,
            lambda: _stage_panel(transaction),
            lambda: LoadRun(transaction, DATASETS).merge_histories(),
        )
    return decimals_to_doubles(refresh_panel(warehouse))


def outlook_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's outlook before and after merging the pending releases."""
    warehouse = create_scratch_warehouse(spark, data_dir, *GATE_INPUTS, *HISTORIES)
    snapshot = warehouse.snapshot()

    def merge_and_build_outlook() -> DataFrame:
        with warehouse.changes() as transaction:
            LoadRun(transaction, DATASETS).merge_histories()
        return build_outlook(build_panel_from_snapshot(warehouse.snapshot()))

    outlooks = run_concurrently(
        spark,
        lambda: build_outlook(build_panel_from_snapshot(snapshot)),
        merge_and_build_outlook,
    )
    return decimals_to_doubles(compare_outlooks(*outlooks))
