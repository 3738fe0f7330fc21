"""Tests for mart metrics against hand-calculated values, views, and mart refreshes after a load."""

import pyarrow as pa
import pytest

from revisory import tables
from revisory.datasets import HISTORIES
from revisory.plans import weekly
from revisory.plans.load.processing import GATE_INPUTS
from revisory.plans.load.run import process_batches
from revisory.plans.marts import outlook, panel, refresh, reports
from revisory.plans.monitoring import health
from revisory.sources.data_folder import read_table, create_scratch_warehouse
from revisory.streaming.loading import split_by_week
from tests import sequential
from tests.builders import CATALOG, make_dguid, at, to_arrow, version, write_data_dir
from tests.support import (
    as_dicts,
    assert_same_rows,
    run_reference_sql,
    read_table_rows,
    to_sorted_tuples,
)

UNEMPLOYMENT_RATE = "Unemployment rate"


@pytest.fixture(scope="module")
def by_hand(tmp_path_factory) -> str:
    populations = {
        1: {2016: 640, 2019: 800, 2023: 801},
        2: {2019: 1000, 2023: 1200},
        3: {2019: 0, 2023: 50},
        4: {2023: 9000},
        5: {2019: 70},
    }
    rates = {
        1: ("6.15", "6.1"),
        2: ("5", "7"),
        3: ("1", "2"),
        4: ("9", "99"),
        5: ("4", "4"),
    }
    return write_data_dir(
        tmp_path_factory.mktemp("by_hand"),
        population_history=[
            version(2, 2023, 1100, start="2023-01-01", end="2024-01-01"),
            *(
                version(area, year, n)
                for area, series in populations.items()
                for year, n in series.items()
            ),
        ],
        labour_history=[
            version(area, year, rate, UNEMPLOYMENT_RATE, start="2023-01-01")
            for area, area_rates in rates.items()
            for year, rate in zip((2019, 2023), area_rates)
        ],
    )


def test_regional_outlook_matches_hand_calculated_values(spark, by_hand):
    columns = (
        "cma_dguid",
        outlook.GROWTH_COLUMN,
        "unemployment_rate_change_since_baseline_pp",
    )
    result_df = outlook.regional_outlook(spark, by_hand)
    assert to_sorted_tuples(result_df, *columns, "regional_quadrant") == [
        (make_dguid(1), 0.13, -0.1, "LOWER_GROWTH_LOWER_UNEMPLOYMENT"),
        (make_dguid(2), 20.0, 2.0, "HIGHER_GROWTH_HIGHER_UNEMPLOYMENT"),
        (make_dguid(3), None, 1.0, "LOWER_GROWTH_HIGHER_UNEMPLOYMENT"),
    ]
    medians = to_sorted_tuples(
        result_df, "median_population_change_pct", "median_unemployment_rate_pct"
    )
    assert set(medians) == {(10.065, 6.1)}
    assert spark.table("regional_outlook").count() == 3


def test_outlook_kpis_and_scorecard_views(spark, by_hand):
    assert to_sorted_tuples(reports.outlook_kpis(spark, by_hand)) == [
        (2023, 3, 2051, 10.07, 6.1, 1.0)
    ]
    scorecard_values = [
        spark.table(f"scorecard_{name}").first()[name] for name in reports.SCORECARDS
    ]
    assert scorecard_values == [2023, 3, 2051, 10.07, 6.1]


def test_yoy_growth_uses_previous_available_year_even_if_not_in_panel(spark, by_hand):
    panel.area_year_panel(spark, by_hand)
    first_area_df = spark.sql(
        "SELECT ref_year, double(population_yoy_pct) FROM area_year_panel WHERE cma_code = '001'"
    )
    assert to_sorted_tuples(first_area_df) == [(2019, 25.0), (2023, 0.13)]


def test_panel_as_of_returns_point_in_time_values(spark, by_hand):
    as_of_df = panel.panel_as_of(spark, by_hand, at("2023-12-31"))
    assert to_sorted_tuples(as_of_df, "cma_dguid", "population") == [
        (make_dguid(2), 1100)
    ]


@pytest.mark.parametrize(
    "query, time",
    [
        (health.batch_health, "first_seen_at"),
        (health.quality_summary, "last_checked_at"),
        (health.reconciliation, "recorded_at"),
    ],
)
def test_monitoring_views_are_sorted_newest_first(spark, messy_dir, query, time):
    rows = as_dicts(query(spark, messy_dir))
    assert rows == sorted(
        rows, key=lambda row: (-row[time].timestamp(), row["batch_id"])
    )
    assert as_dicts(spark.sql(f"SELECT * FROM {query.__name__}")) == rows


def merged(data_dir: str, **inputs: pa.Table) -> dict[str, pa.Table]:
    return {
        table.name: run_reference_sql(f"{table.name}_merge", data_dir, **inputs)
        for table in HISTORIES
    }


def test_incremental_refresh_returns_only_changed_rows(spark, data_dir):
    before, after = (
        {(row["cma_dguid"], row["ref_year"]): row for row in as_dicts(rows)}
        for rows in (
            run_reference_sql("area_year_panel", data_dir, **overrides)
            for overrides in ({}, merged(data_dir))
        )
    )
    expected = [
        row | {"change_type": "UPDATE" if key in before else "INSERT"}
        for key, row in after.items()
        if before.get(key) != row
    ]
    assert_same_rows(refresh.panel_incremental_refresh(spark, data_dir), expected)


def test_refresh_applies_multiple_pending_runs_and_is_idempotent(spark, messy_dir):
    warehouse = create_scratch_warehouse(spark, messy_dir, *GATE_INPUTS, *HISTORIES)
    refresh.refresh_panel(warehouse)
    for deliveries_df in split_by_week(
        read_table(spark, messy_dir, tables.BATCH_CONTROL)
    ).values():
        process_batches(warehouse, deliveries_df)

    assert not refresh.refresh_panel(warehouse).isEmpty()

    snapshot = warehouse.snapshot()
    assert_same_rows(
        snapshot.read(tables.AREA_YEAR_PANEL),
        refresh.build_panel_from_snapshot(snapshot),
    )
    assert refresh.refresh_panel(warehouse).isEmpty()
    assert warehouse.snapshot().record == snapshot.record


def test_release_impact(spark, data_dir):
    before, after = (
        {
            row["cma_dguid"]: row
            for row in as_dicts(
                run_reference_sql("regional_outlook", data_dir, **overrides)
            )
        }
        for overrides in ({}, merged(data_dir))
    )
    expected = []
    for dguid in sorted(before | after):
        old, new = before.get(dguid, {}), after.get(dguid, {})
        same_quadrant = old.get("regional_quadrant") == new.get("regional_quadrant")
        movement = (
            "ENTERED"
            if not old
            else "DROPPED" if not new else "STAYED" if same_quadrant else "MOVED"
        )
        columns = (
            "ref_year",
            outlook.GROWTH_COLUMN,
            outlook.UNEMPLOYMENT_COLUMN,
            "regional_quadrant",
        )
        expected.append(
            (dguid, movement, *(row.get(c) for c in columns for row in (old, new)))
        )
    assert to_sorted_tuples(refresh.outlook_release_impact(spark, data_dir)) == expected


def test_weekly_job_end_to_end(spark, data_dir):
    files = sequential.read_landing_files(data_dir)
    sequential.land_downloads(
        read_table_rows(data_dir, "source_archives"), CATALOG, files
    )
    histories = merged(
        data_dir,
        batch_control=to_arrow(
            tables.BATCH_CONTROL, sequential.build_control_rows(files)
        ),
        source_rows=to_arrow(
            tables.SOURCE_ROWS, sequential.loaded_rows(files, data_dir)
        ),
    )
    expected = run_reference_sql("regional_outlook", data_dir, **histories)
    assert_same_rows(weekly.archives_to_outlook(spark, data_dir), expected)
