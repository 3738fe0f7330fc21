"""Test sketches against exact counts, and models against dense linear algebra or holdout data."""

import statistics
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revisory.datasets import LABOUR, POPULATION
from revisory.plans.monitoring import profiles
from revisory.plans.studies import areas, forecasts, regressions, trends
from revisory.sources.data_folder import read_table
from tests.builders import make_dataframe, version
from tests.support import (
    as_dicts,
    assert_same_rows,
    run_reference_sql,
    read_table_rows,
    to_sorted_tuples,
)


def query_non_null_rows(query_name: str, data_dir: str, *columns: str) -> list[tuple]:
    return [
        row
        for row in to_sorted_tuples(run_reference_sql(query_name, data_dir), *columns)
        if None not in row
    ]


def test_cardinalities_are_within_five_percent(spark, data_dir):
    values_by_column = defaultdict(list)
    for row in read_table_rows(data_dir, "source_rows"):
        for name in profiles.RAW_CELL_COLUMNS:
            values_by_column[row["table_id"], name].append(row[name])
    actual = to_sorted_tuples(profiles.approx_column_cardinality(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(values_by_column)
    for table, name, row_count, null_count, estimate in actual:
        values = values_by_column[table, name]
        distinct_count = len(set(values) - {None})
        assert (row_count, null_count, estimate == 0) == (
            len(values),
            values.count(None),
            distinct_count == 0,
        )
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_empty_string_counts_as_distinct_value(spark):
    raw_df = spark.sql("SELECT 't' AS table_id, '' AS c01")
    assert to_sorted_tuples(profiles.estimate_cardinalities(raw_df, ["c01"])) == [
        ("t", "c01", 1, 0, 1)
    ]


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(spark, data_dir):
    counts = {
        row[:3]: row[3]
        for row in to_sorted_tuples(run_reference_sql("value_counts", data_dir))
    }
    totals = defaultdict(int)
    for (table, name, _), count in counts.items():
        totals[table] += count * (name == "c01")
    actual = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(profiles.approx_frequent_values(spark, data_dir))
    }

    assert actual.keys() >= {
        key for key, count in counts.items() if count >= totals[key[0]] / 100
    }
    for key, (estimate, row_count) in actual.items():
        assert row_count == totals[key[0]]
        assert abs(estimate - counts[key]) <= row_count / 200 <= counts[key]


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "labour_history"):
        if row["is_current"]:
            groups[row["metric_name"], row["ref_year"]].append(
                float(row["metric_value"])
            )
    actual = to_sorted_tuples(profiles.approx_metric_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for metric, year, count, *quantiles in actual:
        values = np.array(groups[metric, year])
        for fraction, value in zip((0.1, 0.5, 0.9), quantiles):
            assert value in values
            assert (values < value).sum() <= (fraction + 0.01) * count
            assert (values <= value).sum() >= (fraction - 0.01) * count


def test_median_polish(spark, data_dir):
    columns = ("cma_dguid", "ref_year", "unemployment_rate_pct")
    observations = query_non_null_rows("area_year_panel", data_dir, *columns)
    year_effects = defaultdict(float)

    def median_by_key(pairs) -> dict:
        groups = defaultdict(list)
        for key, value in pairs:
            groups[key].append(value)
        return {key: statistics.median(values) for key, values in groups.items()}

    for _ in range(10):
        area_levels = median_by_key(
            (area, rate - year_effects[year]) for area, year, rate in observations
        )
        year_effects = median_by_key(
            (year, rate - area_levels[area]) for area, year, rate in observations
        )

    output_columns = (*columns, "area_level_pct", "expected_rate_pct")
    fitted = (
        (area, year, rate, area_levels[area], area_levels[area] + year_effects[year])
        for area, year, rate in observations
    )
    actual_df = trends.unemployment_median_polish(spark, data_dir)
    assert_same_rows(actual_df, [dict(zip(output_columns, row)) for row in fitted])


def test_two_way_fixed_effects_match_dummy_variable_regression(spark, data_dir):
    columns = ("cma_dguid", "ref_year", "population_yoy_pct", "employment_rate_pct")
    observations = query_non_null_rows("area_year_panel", data_dir, *columns)
    area_ids, years, x, y = map(np.array, zip(*observations))
    dummies = [labels[:, None] == np.unique(labels) for labels in (area_ids, years)]
    design_matrix = np.column_stack([x, *dummies])
    coefficients = np.linalg.lstsq(design_matrix, y)[0]
    rmse = np.sqrt(np.mean((y - design_matrix @ coefficients) ** 2))

    (actual,) = to_sorted_tuples(regressions.growth_employment_effects(spark, data_dir))

    counts = len(y), len(set(area_ids)), len(set(years))
    assert actual == pytest.approx((*counts, coefficients[0], rmse), rel=1e-9)


@pytest.mark.parametrize(
    "cells, expected",
    [
        (
            "(1, 2019, .1, 1), (1, 2020, .4, 0), (2, 2019, .7, 0), (2, 2020, 1, 1)",
            (4, 2, 2, 0.5),
        ),
        ("(1, 2019, 3, 5), (2, 2020, 4, 9), (2, 2021, 7, 2)", (3, 2, 3, 0.0)),
        ("(1, 2019, NULL, 5)", (0, 0, 0, None)),
    ],
    ids=["growth is area plus year", "no year in common", "no rows"],
)
def test_slope_is_null_when_growth_is_collinear_with_fixed_effects(
    spark, cells, expected
):
    panel_df = spark.sql(
        f"SELECT * FROM VALUES {cells} AS t (cma_dguid, ref_year, x, y)"
    )
    fit = regressions.fit_two_way_effects(panel_df, "y", "x").first()
    assert fit.slope is None and (*fit[:3], fit.rmse) == pytest.approx(
        expected, abs=1e-12
    )


def test_clusters_are_compact_and_numbered_by_growth(spark, data_dir):
    rows = query_non_null_rows(
        "regional_outlook", data_dir, "cma_dguid", *areas.CLUSTER_FEATURES
    )
    features = np.array([row[1:] for row in rows])
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    actual = to_sorted_tuples(areas.area_clusters(spark, data_dir))

    area_ids, labels, sizes, distances = map(np.array, zip(*actual))
    assert list(area_ids) == [row[0] for row in rows] and set(labels) == {1, 2, 3, 4}
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 5)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (sizes == np.bincount(labels)[labels]).all()
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels - 1]
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.98


@pytest.mark.parametrize("growth", [[5] * 3, [5, 5, 1], [0] * 200 + [1, 2, 3, 10**6]])
def test_few_distinct_points_produce_no_empty_clusters(spark, growth):
    features = dict.fromkeys(areas.CLUSTER_FEATURES, [Decimal("6.1")] * len(growth))
    table = pa.table(
        {"cma_dguid": range(len(growth)), **features, areas.GROWTH_COLUMN: growth}
    )
    labels = [
        row[1]
        for row in to_sorted_tuples(areas.cluster_areas(spark.createDataFrame(table)))
    ]
    assert len(set(labels)) == min(4, len(set(growth)))
    assert [label for _, label in sorted(zip(growth, labels))] == sorted(labels)


def test_clustering_converges_on_large_input_with_outlier(spark):
    features = np.random.default_rng(0).normal(size=(101_000, 4)).round(3)
    features[0] = 1e9
    table = pa.table(
        {
            "cma_dguid": range(len(features)),
            **dict(zip(areas.CLUSTER_FEATURES, features.T)),
        }
    )

    actual = (
        areas.cluster_areas(spark.createDataFrame(table)).toArrow().sort_by("cma_dguid")
    )

    labels = actual["cluster_id"].to_numpy() - 1
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.mean(np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1) == labels)
        >= 0.98
    )


def test_forecast_learns_fast_growth_and_is_robust_to_outliers(spark):
    rows = [
        version(
            area_id, 2015 + n, round(10_000 * 1.3**n) * (1_000 if area_id == n else 1)
        )
        for area_id in range(30)
        for n in range(9)
    ]
    forecast = to_sorted_tuples(
        forecasts.forecast_population(make_dataframe(spark, POPULATION.history, rows))
    )
    assert [row[-1] / row[2] for row in forecast] == pytest.approx([1.3] * 30, rel=0.02)


def test_forecast_beats_naive_baseline_without_target_leakage(spark, stored_dir):
    forecast_df = forecasts.population_forecast(spark, stored_dir)
    _, years, previous, actual, predicted = map(
        np.array, zip(*to_sorted_tuples(forecast_df))
    )
    assert len(actual) >= 100
    assert np.mean(abs(predicted / actual - 1)) < 0.7 * np.mean(
        abs(previous / actual - 1)
    )

    history_df = read_table(spark, stored_dir, POPULATION.history).filter("is_current")
    perturbed_population = F.expr(
        f"IF(ref_year = {years[0]}, population + population DIV 50, population)"
    )
    rerun_df = forecasts.forecast_population(
        history_df.withColumn("population", perturbed_population).repartition(3)
    )
    assert [row[-1] for row in to_sorted_tuples(rerun_df)] == list(predicted)


def test_forecast_falls_back_to_previous_value_without_training_data(spark):
    rows = [
        version(1, 2022, 80),
        version(1, 2022, 90),
        version(1, 2023, 99),
        version(2, 2023, 5),
    ]
    forecast_df = forecasts.forecast_population(
        make_dataframe(spark, POPULATION.history, rows)
    )
    assert [row[1:] for row in to_sorted_tuples(forecast_df)] == [(2023, 90, 99, 90.0)]


def test_revision_labels(spark, data_dir):
    history = read_table_rows(data_dir, "labour_history")
    latest_ts = max(row["valid_from_ts"] for row in history)
    expected = []
    for row in history:
        start = row["valid_from_ts"]
        end = row["valid_to_ts"]
        replaced = end is not None and (end - start).total_seconds() <= 400 * 86_400
        label = replaced if (latest_ts - start).days >= 400 else None
        expected.append((row["batch_id"], row["record_hash"], label))

    actual = as_dicts(forecasts.revision_risk(spark, data_dir))

    assert to_sorted_tuples(actual, "batch_id", "record_hash", "replaced") == sorted(
        expected
    )
    assert all(0 <= row["probability"] <= 1 for row in actual)


def test_revision_risk_beats_base_rate_on_holdout_areas(spark, stored_dir):
    labelled_df = forecasts.label_replacements(
        read_table(spark, stored_dir, LABOUR.history)
    )
    is_holdout = F.xxhash64("cma_dguid") > 0
    scored_df = forecasts.score_revision_risk(
        labelled_df.filter(~is_holdout), labelled_df.filter(is_holdout)
    )
    labelled_scores = to_sorted_tuples(
        scored_df.filter("replaced IS NOT NULL"), "replaced", "probability"
    )
    outcome, probability = np.array(labelled_scores, dtype=float).T
    assert (
        len(outcome) > 1_000 and np.mean((probability - outcome) ** 2) < outcome.var()
    )
