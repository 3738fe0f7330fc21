"""Build the current facts, the area dimension and the area-by-year panel."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisory.functions.numbers import decimals_to_doubles, percent_change
from revisory.operators.versions import current_rows, rows_as_of
from revisory.session import built_once, publish_view
from revisory.sources.data_folder import read_histories
from revisory.tables import AREA_YEAR_PANEL, METRIC_COLUMNS

_AREA_CODE_EXPR = "right(cma_dguid, 3) AS cma_code"
_NAME_COLUMNS = ("cma_name", "province_name")


def build_area_dimension(population: DataFrame, labour: DataFrame) -> DataFrame:
    """Return one row per area in either fact table, resolving conflicting names with ``max``."""
    area_names = population.select("cma_dguid", *_NAME_COLUMNS).union(
        labour.select("cma_dguid", *_NAME_COLUMNS)
    )
    return (
        area_names.groupBy("cma_dguid")
        .agg(*(F.max(name).alias(name) for name in _NAME_COLUMNS))
        .selectExpr("cma_dguid", _AREA_CODE_EXPR, *_NAME_COLUMNS)
    )


def pivot_area_years(population: DataFrame, labour: DataFrame) -> DataFrame:
    """Pivot both fact tables to one row per area and year, resolving conflicts with ``max``.

    Unioning the facts lets one aggregation do both the pivot and the full outer join. A source is
    present if and only if its release timestamp is not null. The pivot also groups by the name
    columns, because ``max`` on strings would force a sort-based aggregation of the whole input;
    a second aggregation resolves the names.
    """
    group_columns = ("cma_dguid", "ref_year", *_NAME_COLUMNS)
    unioned = population.selectExpr(
        *group_columns,
        "population",
        "source_release_ts AS population_source_release_ts",
    ).unionByName(
        labour.selectExpr(
            *group_columns,
            "metric_name",
            "metric_value",
            "source_release_ts AS labour_source_release_ts",
        ),
        allowMissingColumns=True,
    )
    pivoted = unioned.groupBy(*group_columns).agg(*_max_value_aggregates())
    key_columns = group_columns[:2]
    max_exprs = (
        F.expr(f"max({name}) AS {name}")
        for name in pivoted.columns
        if name not in key_columns
    )
    return pivoted.groupBy(*key_columns).agg(*max_exprs)


@built_once
def _max_value_aggregates() -> list[Column]:
    non_metric_columns = (
        "population",
        "population_source_release_ts",
        "labour_source_release_ts",
    )
    metric_exprs = {
        name: F.when(F.col("metric_name") == metric, F.col("metric_value"))
        for metric, name in METRIC_COLUMNS.items()
    }
    return [
        F.max(metric_exprs.get(name, name)).alias(name)
        for name in (*non_metric_columns, *metric_exprs)
    ]


@built_once
def _area_window_columns() -> dict[str, Column]:
    area_window = Window.partitionBy("cma_dguid").orderBy("ref_year")
    all_years = area_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    earlier_years = area_window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{name: F.max(name).over(all_years) for name in _NAME_COLUMNS},
        "previous": F.last("population", ignorenulls=True).over(earlier_years),
    }


def build_panel(
    population: DataFrame, labour: DataFrame, areas: DataFrame | None = None
) -> DataFrame:
    """Build the panel of area-years present in both fact tables, limited to ``areas`` if given.

    Growth is measured against the area's most recent earlier population, even if that year is
    not adjacent or not in the panel. Window functions run after the aggregation, when each area
    has one row per year.
    """
    facts = (population, labour)
    if areas is not None:
        facts = (df.join(areas, "cma_dguid", "left_semi") for df in facts)
    return (
        pivot_area_years(*facts)
        .withColumns(_area_window_columns())
        .filter(
            "population_source_release_ts IS NOT NULL AND labour_source_release_ts IS NOT NULL"
        )
        .withColumn(
            "population_yoy_pct", percent_change(F.col("population"), F.col("previous"))
        )
        .selectExpr(
            *(
                _AREA_CODE_EXPR if name == "cma_code" else name
                for name in AREA_YEAR_PANEL.types
            )
        )
    )


def read_current_facts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    population, labour = read_histories(spark, data_dir)
    return current_rows(population), current_rows(labour)


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel from a data directory, keeping its measures as exact decimals."""
    return build_panel(*read_current_facts(spark, data_dir))


def current_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every fact record, with its source release.

    Also publishes the ``population_current`` and ``labour_current`` views.
    """
    population, labour = (
        publish_view(df, f"{fact_name}_current").withColumn("fact", F.lit(fact_name))
        for fact_name, df in zip(
            ("population", "labour"), read_current_facts(spark, data_dir)
        )
    )
    return population.unionByName(labour, allowMissingColumns=True).selectExpr(
        "fact",
        "cma_dguid",
        *_NAME_COLUMNS,
        "ref_year",
        "population",
        "metric_name",
        "metric_value",
        "unit",
        "source_release_ts",
        "batch_id",
    )


def area_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's code, name and province, and publish the ``area_dimension`` view."""
    return publish_view(
        build_area_dimension(*read_current_facts(spark, data_dir)), "area_dimension"
    )


def area_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return ``area_year_panel``: population, yearly growth and seven labour metrics."""
    return decimals_to_doubles(
        publish_view(read_panel(spark, data_dir), AREA_YEAR_PANEL.name)
    )


def panel_as_of(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2024, 6, 30, tzinfo=UTC),
) -> DataFrame:
    """Return the point-in-time panel as of ``instant``, for reproducing past analyses."""
    facts = (
        rows_as_of(history, instant) for history in read_histories(spark, data_dir)
    )
    return decimals_to_doubles(build_panel(*facts))
