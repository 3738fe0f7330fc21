"""Test reports against hand-calculated results. All areas and values are synthetic."""

import pytest

from revisory.plans.load import gates
from revisory.plans.marts import exports, reports
from revisory.plans.monitoring import health
from revisory.plans.studies import revisions, trends
from tests import builders as make
from tests.builders import (
    PEOPLE,
    WORK,
    make_dguid,
    at,
    batch_id,
    make_control_row,
    make_ledger_row,
    version,
    make_labour_record,
)
from tests.support import as_dicts, to_sorted_tuples

# Area ID -> (province, population in 2019 and 2023, employment rate in 2019 and 2023).
AREA_METRICS = {
    1: ("North", (1_000, 1_100), ("60", "58")),
    2: ("North", (2_000, 1_900), ("50", "55")),
    3: ("South", (400, 500), ("70", "61.5")),
}


@pytest.fixture(scope="module")
def three_places(tmp_path_factory) -> str:
    population, labour = [], []
    for area_id, (province, population_counts, rates) in AREA_METRICS.items():
        names = {"cma_name": "CBA"[area_id - 1], "province_name": province}
        for year, count, rate in zip((2019, 2023), population_counts, rates):
            population.append(version(area_id, year, count, **names))
            metrics = {
                "Employment rate": rate,
                "Labour force": 100 * area_id,
                "Unemployment": 6,
            }
            labour += (
                version(area_id, year, v, metric, **names)
                for metric, v in metrics.items()
            )
    data_dir = tmp_path_factory.mktemp("three_places")
    return make.write_data_dir(
        data_dir, population_history=population, labour_history=labour
    )


def to_ordered_tuples(result, *columns: str) -> list[tuple]:
    return [tuple(row[name] for name in columns) for row in as_dicts(result)]


@pytest.mark.parametrize(
    "query, measure, expected",
    [
        (reports.largest_areas, "population", [("B", 1_900), ("C", 1_100), ("A", 500)]),
        (
            reports.fastest_growing,
            reports.GROWTH_COLUMN,
            [("A", 25), ("C", 10), ("B", -5)],
        ),
        (
            reports.largest_declines,
            reports.EMPLOYMENT_CHANGE_COLUMN,
            [("A", -8.5), ("C", -2), ("B", 5)],
        ),
    ],
)
def test_rankings(spark, three_places, query, measure, expected):
    actual = to_sorted_tuples(
        query(spark, three_places), "position", "cma_name", measure
    )
    assert actual == [(position, *row) for position, row in enumerate(expected, 1)]


def test_indexed_trend_is_sorted_by_year_then_name(spark, three_places):
    trend_df = reports.indexed_trend(spark, three_places)
    assert to_ordered_tuples(
        trend_df, "ref_year", "cma_name", "population_index_baseline_eq_100"
    ) == [
        *((2019, name, 100) for name in "ABC"),
        *((2023, name, index) for name, index in zip("ABC", (125, 95, 110))),
    ]


def test_trends_export_is_sorted_by_name_then_year(spark, three_places):
    columns = ("position", "cma_name", "ref_year", "is_latest_year")
    columns += ("population_change_vs_baseline_pct",)
    assert to_sorted_tuples(exports.trends_export(spark, three_places), *columns)[
        :4
    ] == [
        (1, "A", 2019, False, 0),
        (2, "A", 2023, True, 25),
        (3, "B", 2019, False, 0),
        (4, "B", 2023, True, -5),
    ]


def test_provincial_rates_are_weighted_by_labour_force(spark, three_places):
    latest_df = reports.province_rollup(spark, three_places).filter("ref_year = 2023")
    assert to_sorted_tuples(
        latest_df, "province_name", "population", "unemployment_rate_pct"
    ) == [
        ("North", 3_000, 4),
        ("South", 500, 2),
        (None, 3_500, 3),
    ]


def test_mismatched_extracts_fail_reconciliation(spark):
    schema = ", ".join(
        ["cma_dguid string", *(f"{name} int" for name in exports.RECONCILED_COLUMNS)]
    )
    outlook_rows = [
        (name, 1, None, 3) for name in ("same", "first", "second", "third", "old")
    ]
    trend_rows = [("same", 1, None, 3), ("first", 9, None, 3), ("second", 1, 2, 3)]
    trend_rows += [
        ("third", 1, None, 9),
        ("old", 1, None, 3),
        ("new", None, None, None),
    ]
    is_latest_expr = "cma_dguid <> 'old' AS is_latest_year"
    trends_df = spark.createDataFrame(trend_rows, schema).selectExpr(
        "*", is_latest_expr
    )

    result_df = exports.reconcile_extracts(
        spark.createDataFrame(outlook_rows, schema), trends_df
    )

    assert to_sorted_tuples(
        result_df, "cma_dguid", "in_outlook", "in_trends", "reconciles"
    ) == [
        ("first", True, True, False),
        ("new", False, True, False),
        ("old", True, False, False),
        ("same", True, True, True),
        ("second", True, True, False),
        ("third", True, True, False),
    ]


def test_revision_log_skips_renames_and_flags_reverts(spark, tmp_path):
    dates = [f"2024-0{month}-01" for month in range(1, 5)] + [None]
    history = [
        version(1, 2020, count, None, dates[n], dates[n + 1], record_hash=str(n))
        for n, count in enumerate((200, 200, 250, 200))
    ]
    log_df = revisions.revision_log(
        spark, make.write_data_dir(tmp_path, population_history=history)
    )
    assert to_sorted_tuples(
        log_df, "version_number", "revised_at", "revision_pct", "is_revert"
    ) == [
        (3, at("2024-03-01"), 25, False),
        (4, at("2024-04-01"), -20, True),
    ]


def test_preview_distinguishes_new_reformatted_and_revised_values(spark, tmp_path):
    metric = "Employment rate"
    values = {2019: "60.0", 2020: "60.00", 2021: "61.5", 2022: "60.0"}
    unchanged_hash = make.sha256(
        f"Ash, North|{make_dguid(1)}|2019|{metric}|60.0|Percent"
    )
    history = [version(1, year, 60, metric) for year in (2018, 2020, 2021)]
    history.append(version(1, 2019, 60, metric, record_hash=unchanged_hash))
    control = make_control_row("preview", 4, None, table_id=WORK)
    rows = make.make_raw_rows(
        control,
        (make_labour_record(1, year, metric, value) for year, value in values.items()),
    )
    data_dir = make.write_data_dir(tmp_path, source_rows=rows, labour_history=history)

    (preview,) = as_dicts(revisions.release_change_preview(spark, data_dir))

    change_types = ("new", "unchanged", "respelled", "revised")
    assert [preview[f"{change_type}_rows"] for change_type in change_types] == [
        1,
        1,
        1,
        1,
    ]


def test_recovery_is_measured_from_earliest_trough(spark, tmp_path):
    rates = {1: (60, 55, 61, 55, 60), 2: (60, 58, 60, 50, 59), 3: (60, 60, 62, 61, 60)}
    observations = [
        (area_id, 2019 + n, rate)
        for area_id, series in rates.items()
        for n, rate in enumerate(series)
    ]
    data_dir = make.write_data_dir(
        tmp_path,
        population_history=[
            version(area_id, year, 100) for area_id, year, _ in observations
        ],
        labour_history=[
            version(*observation, "Employment rate") for observation in observations
        ],
    )
    assert to_sorted_tuples(trends.employment_recovery(spark, data_dir)) == [
        (make_dguid(1), 60, 2020, 55, "RECOVERED", 2021, 2),
        (make_dguid(2), 60, 2022, 50, "NOT_RECOVERED", None, 3),
        (make_dguid(3), 60, 2020, 60, "NO_DECLINE", None, 0),
    ]


@pytest.fixture(scope="module")
def waiting(tmp_path_factory) -> str:
    watermark = "2025-06-01T00:00:10"
    published, redelivered, quarantined = (
        make_control_row(label, 1, watermark) for label in ("done", "mended", "stuck")
    )
    return make.write_data_dir(
        tmp_path_factory.mktemp("waiting"),
        batch_control=[
            redelivered,
            make_control_row("late", 1, "2025-06-01"),
            make_control_row("junk", "?", watermark),
        ],
        batch_ledger=[
            make_ledger_row(published, "PUBLISHED", watermark, "2025-07-11"),
            make_ledger_row(redelivered, "QUARANTINED", "2025-09-01", "2025-06-01"),
            make_ledger_row(quarantined, "QUARANTINED", watermark, "2025-07-01"),
        ],
    )


def test_release_order_gate_compares_only_against_published_releases(spark, waiting):
    actual = to_sorted_tuples(
        gates.release_order_gate(spark, waiting), "passed", "batch_id", "seconds_behind"
    )
    assert actual == [(False, batch_id("late"), 10), (True, batch_id("mended"), None)]


def test_quarantine_backlog_distinguishes_redelivered_from_pending_batches(
    spark, waiting
):
    assert to_sorted_tuples(health.quarantine_backlog(spark, waiting)) == [
        (PEOPLE, "SOURCE_RECORD_COUNT_MISMATCH", 2, 1, at("2025-07-01"))
    ]
