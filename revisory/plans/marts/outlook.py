"""Build the regional outlook: population and labour market changes since a baseline year."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisory.functions.numbers import (
    decimals_to_doubles,
    percent_change,
    percentage_point_change,
)
from revisory.operators.medians import exact_medians
from revisory.plans.marts.panel import read_panel
from revisory.session import materialize, publish_view
from revisory.tables import REGIONAL_OUTLOOK

# The last year before the pandemic.
BASELINE_YEAR = 2019

RATES = ("unemployment_rate", "participation_rate", "employment_rate")
GROWTH_COLUMN = "population_change_since_baseline_pct"
UNEMPLOYMENT_COLUMN = "unemployment_rate_pct"


def with_baseline(panel: DataFrame, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Add a ``baseline`` struct of the area's baseline-year population and rates, or null if absent.

    Uses a window over each area to reuse the panel's partitioning, which a self-join would not.
    """
    measures = F.struct("population", *(f"{rate}_pct" for rate in RATES))
    baseline_measures = F.when(F.col("ref_year") == baseline_year, measures)
    return panel.withColumn(
        "baseline", F.max(baseline_measures).over(Window.partitionBy("cma_dguid"))
    )


def rate_changes(suffix: str) -> dict[str, Column]:
    """Return each rate's percentage-point change from the baseline, keyed by ``<rate>_<suffix>``."""
    return {
        f"{rate}_{suffix}": percentage_point_change(
            F.col(f"{rate}_pct"), F.col(f"baseline.{rate}_pct")
        )
        for rate in RATES
    }


def quadrant(
    growth: Column,
    unemployment: Column,
    median_growth: Column,
    median_unemployment: Column,
) -> Column:
    """Classify growth and unemployment into a quadrant relative to their medians.

    Ties count as higher growth or lower unemployment. If either measure is null, the label is
    ``LOWER_GROWTH_HIGHER_UNEMPLOYMENT``.
    """
    label = F.concat(
        F.when(growth >= median_growth, "HIGHER_GROWTH_").otherwise("LOWER_GROWTH_"),
        F.when(unemployment <= median_unemployment, "LOWER").otherwise("HIGHER"),
        F.lit("_UNEMPLOYMENT"),
    )
    has_both_measures = growth.isNotNull() & unemployment.isNotNull()
    return F.when(has_both_measures, label).otherwise(
        "LOWER_GROWTH_HIGHER_UNEMPLOYMENT"
    )


def build_outlook(panel: DataFrame, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Return one row per area present in both the panel's latest year and the baseline year.

    The panel is evaluated once and reduced to the latest row per area. The latest year and the
    medians are computed on that much smaller table, then applied to it as literals.
    """
    population = F.col("population")
    baseline_population = F.col("baseline.population")
    latest_rows = (
        with_baseline(panel, baseline_year)
        .withColumn(
            "last_year", F.max("ref_year").over(Window.partitionBy("cma_dguid"))
        )
        .filter("ref_year = last_year")
        .withColumns(
            {
                "cma_name": F.rtrim("cma_name"),
                "population_change_since_baseline": population - baseline_population,
                GROWTH_COLUMN: percent_change(population, baseline_population),
                **rate_changes("change_since_baseline_pp"),
            }
        )
    )
    output_columns = [
        name for name in latest_rows.columns if name in REGIONAL_OUTLOOK.types
    ]
    areas = materialize(
        latest_rows.selectExpr(*output_columns, "baseline IS NOT NULL AS has_baseline")
    )

    # Areas without a baseline count towards the latest year, but are excluded from the medians.
    median_inputs = areas.selectExpr(
        "ref_year",
        GROWTH_COLUMN,
        f"IF(has_baseline, {UNEMPLOYMENT_COLUMN}, NULL) AS {UNEMPLOYMENT_COLUMN}",
    )
    medians = exact_medians(
        median_inputs, [GROWTH_COLUMN, UNEMPLOYMENT_COLUMN], by="ref_year"
    )
    latest_year = max(medians[GROWTH_COLUMN], default=None)
    median_growth, median_unemployment = (
        F.lit(medians[name].get(latest_year)) for name in medians
    )
    return (
        areas.filter(F.col("has_baseline") & (F.col("ref_year") == latest_year))
        .withColumns(
            {
                "median_population_change_pct": median_growth,
                "median_unemployment_rate_pct": median_unemployment,
                "regional_quadrant": quadrant(
                    F.col(GROWTH_COLUMN),
                    F.col(UNEMPLOYMENT_COLUMN),
                    median_growth,
                    median_unemployment,
                ),
            }
        )
        .selectExpr(*REGIONAL_OUTLOOK.casts)
    )


def read_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the outlook from ``data_dir``, keeping its measures as exact decimals."""
    return build_outlook(read_panel(spark, data_dir))


def regional_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``regional_outlook`` view, which classifies areas by growth and unemployment.

    Compares each area's latest year with 2019, and assigns a quadrant relative to the medians.
    """
    return decimals_to_doubles(
        publish_view(read_outlook(spark, data_dir), REGIONAL_OUTLOOK.name)
    )
