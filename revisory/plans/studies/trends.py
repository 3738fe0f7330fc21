"""Labour-market trends by area over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisory.functions.numbers import decimals_to_doubles, lookup
from revisory.operators.medians import exact_medians
from revisory.plans.marts.outlook import (
    BASELINE_YEAR,
    UNEMPLOYMENT_COLUMN,
    quadrant,
    with_baseline,
)
from revisory.plans.marts.panel import read_panel
from revisory.session import materialize


def count_transitions(panel_df: DataFrame) -> DataFrame:
    """Count areas by year-over-year quadrant transition, using each year's medians as cutoffs."""
    measures = ["population_yoy_pct", UNEMPLOYMENT_COLUMN]
    measures_df = materialize(
        panel_df.select("cma_dguid", "ref_year", "population", *measures)
    )
    medians = exact_medians(measures_df, measures, by="ref_year")
    quadrant_label = quadrant(
        *map(F.col, measures),
        *(lookup(medians[name], F.col("ref_year")) for name in measures),
    )
    area_window = Window.partitionBy("cma_dguid").orderBy("ref_year")
    return (
        measures_df.withColumn("to_quadrant", quadrant_label)
        .withColumns(
            {
                "from_quadrant": F.lag("to_quadrant").over(area_window),
                "from_year": F.lag("ref_year").over(area_window),
            }
        )
        .filter("from_year = ref_year - 1")
        .groupBy("ref_year", "from_quadrant", "to_quadrant")
        .agg(F.count("*").alias("cma_count"), F.sum("population").alias("population"))
    )


def measure_recovery(
    panel_df: DataFrame, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Return each area's lowest employment rate after the baseline year, and its recovery year."""
    trough = F.min(F.struct("rate", "ref_year")).over(Window.partitionBy("cma_dguid"))
    recovered_sql = "trough.rate < base AND ref_year > trough.ref_year AND rate >= base"
    status_sql = """CASE WHEN trough.rate >= base THEN 'NO_DECLINE'
                     WHEN recovery_year IS NULL THEN 'NOT_RECOVERED' ELSE 'RECOVERED' END"""
    return (
        with_baseline(panel_df, baseline_year)
        .selectExpr(
            "cma_dguid",
            "ref_year",
            "employment_rate_pct rate",
            "baseline.employment_rate_pct base",
        )
        .dropna()
        .filter(F.col("ref_year") > baseline_year)
        .withColumn("trough", trough)
        .groupBy("cma_dguid", "base", "trough")
        .agg(
            F.expr(f"min(ref_year) FILTER (WHERE {recovered_sql}) AS recovery_year"),
            F.expr("int(count_if(rate < base)) AS years_below"),
        )
        .selectExpr(
            "cma_dguid",
            "base AS baseline_rate_pct",
            "trough.ref_year AS trough_year",
            "trough.rate AS trough_rate_pct",
            f"{status_sql} AS status",
            "recovery_year",
            "years_below",
        )
    )


def median_polish(panel_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Decompose unemployment into an area level plus a year effect with Tukey's median polish.

    Each area's years are collected into one row, so the area median needs no shuffle and each
    iteration is a single scan that yields one value per year. Rates are scaled by 1000 so that
    averaging the two middle values stays exact in floating point.
    """
    observation = F.expr(
        f"struct(ref_year, double({UNEMPLOYMENT_COLUMN} * 1000) AS rate)"
    )
    areas_df = materialize(
        panel_df.filter(F.col(UNEMPLOYMENT_COLUMN).isNotNull())
        .groupBy("cma_dguid")
        .agg(F.collect_list(observation).alias("cells"))
    )

    def fit_area_levels(year_effects: dict[int, float]) -> DataFrame:
        residuals = F.transform(
            "cells",
            lambda c: c["rate"]
            - (lookup(year_effects, c["ref_year"]) if year_effects else 0),
        )
        median_sql = (
            "(rest[int((size(rest) - 1) / 2)] + rest[int(size(rest) / 2)]) / 2 AS level"
        )
        return (
            areas_df.withColumn("rest", F.sort_array(residuals))
            .selectExpr("cma_dguid", "cells", median_sql)
            .selectExpr("cma_dguid", "level", "inline(cells)")
        )

    if iterations < 1:
        raise ValueError("A median polish takes at least one sweep")
    year_effects = {}
    for _ in range(iterations):
        levels_df = fit_area_levels(year_effects)
        residuals_df = levels_df.selectExpr("ref_year", "rate - level AS rest")
        year_effects = exact_medians(residuals_df, ["rest"], by="ref_year")["rest"]
    return levels_df.withColumn(
        "effect", lookup(year_effects, F.col("ref_year"))
    ).selectExpr(
        "cma_dguid",
        "ref_year",
        f"rate / 1000 AS {UNEMPLOYMENT_COLUMN}",
        "level / 1000 AS area_level_pct",
        "(level + effect) / 1000 AS expected_rate_pct",
    )


def quadrant_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions of areas between growth and unemployment quadrants."""
    return count_transitions(read_panel(spark, data_dir))


def employment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each area's employment rate fell after 2019, and when it recovered."""
    return decimals_to_doubles(measure_recovery(read_panel(spark, data_dir)))


def unemployment_median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose unemployment into area levels and common year effects to expose local shocks."""
    return median_polish(read_panel(spark, data_dir))
