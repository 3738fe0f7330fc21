"""Export the dashboard's two CSV extracts and publish them as a versioned snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.functions.numbers import (
    decimals_to_doubles,
    percent_change,
    rebased_index,
)
from revisory.plans.marts.outlook import (
    BASELINE_YEAR,
    RATES,
    build_outlook,
    rate_changes,
    read_outlook,
    with_baseline,
)
from revisory.plans.marts.panel import read_panel
from revisory.plans.marts.reports import POPULATION_INDEX_COLUMN, growth_sort_order
from revisory.session import run_concurrently, materialize, scratch_path
from revisory.sources.extracts import Extract
from revisory.sources.folder import Folder

TRENDS_COLUMNS = (
    "cma_dguid",
    "cma_code",
    "cma_name",
    "province_name",
    "ref_year",
    "is_latest_year",
    "population",
    "population_yoy_pct",
    POPULATION_INDEX_COLUMN,
    "population_change_vs_baseline_pct",
    *(
        f"{rate}_{suffix}"
        for rate in RATES
        for suffix in ("pct", "change_vs_baseline_pp")
    ),
)
RECONCILED_COLUMNS = ("population", "unemployment_rate_pct", "employment_rate_pct")


def get_latest_year(panel: DataFrame) -> int | None:
    return panel.agg(F.max("ref_year")).first()[0]


def export_outlook(outlook: DataFrame, folder: Folder) -> Extract:
    return Extract.write(
        outlook,
        folder,
        "regional_outlook",
        columns=outlook.columns,
        order=growth_sort_order(),
        key=["cma_dguid"],
    )


def export_trends(
    panel: DataFrame,
    folder: Folder,
    latest_year: int | None,
    baseline_year: int = BASELINE_YEAR,
) -> Extract:
    """Export all years, including pre-baseline years, for areas with data in the baseline year."""
    population = F.col("population")
    baseline_population = F.col("baseline.population")
    trends = (
        with_baseline(panel, baseline_year)
        .filter("baseline IS NOT NULL")
        .withColumns(
            {
                "untrimmed_name": F.col("cma_name"),
                "cma_name": F.rtrim("cma_name"),
                "is_latest_year": F.col("ref_year") == latest_year,
                POPULATION_INDEX_COLUMN: rebased_index(population, baseline_population),
                "population_change_vs_baseline_pct": percent_change(
                    population, baseline_population
                ),
                **rate_changes("change_vs_baseline_pp"),
            }
        )
    )
    return Extract.write(
        trends,
        folder,
        "area_year_trends",
        columns=TRENDS_COLUMNS,
        order=["untrimmed_name", "ref_year", "cma_dguid"],
        key=["cma_dguid", "ref_year"],
    )


def reconcile_extracts(outlook: DataFrame, trends: DataFrame) -> DataFrame:
    """Compare the outlook with the latest year of the trends for each area."""

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        prefixed_columns = (f"{name} AS {prefix}_{name}" for name in RECONCILED_COLUMNS)
        return df.selectExpr("cma_dguid", f"true AS in_{prefix}", *prefixed_columns)

    values_match = " AND ".join(
        f"outlook_{name} <=> trends_{name}" for name in RECONCILED_COLUMNS
    )
    return (
        select_with_prefix(outlook, "outlook")
        .join(
            select_with_prefix(trends.filter("is_latest_year"), "trends"),
            "cma_dguid",
            "full",
        )
        .fillna(False, ["in_outlook", "in_trends"])
        .selectExpr(
            "cma_dguid",
            "in_outlook",
            "in_trends",
            *(
                f"{prefix}_{name}"
                for name in RECONCILED_COLUMNS
                for prefix in ("outlook", "trends")
            ),
            f"in_outlook AND in_trends AND {values_match} AS reconciles",
        )
    )


def publish_snapshot(
    panel: DataFrame, root: Folder, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Write both extracts of a materialized panel to ``<root>/<latest year>/`` and reconcile them.

    Raises if the snapshot already exists or an extract contains duplicate keys.
    """
    latest_year = get_latest_year(panel)
    folder = Folder(f"{root.uri}/{'empty' if latest_year is None else latest_year}")

    def validate_and_read(extract: Extract) -> DataFrame:
        extract.check_key()
        return extract.read()

    return reconcile_extracts(
        *run_concurrently(
            panel.sparkSession,
            lambda: validate_and_read(
                export_outlook(build_outlook(panel, baseline_year), folder)
            ),
            lambda: validate_and_read(
                export_trends(panel, folder, latest_year, baseline_year)
            ),
        )
    )


def _create_snapshot_folder(spark: SparkSession) -> Folder:
    return Folder(scratch_path(spark, "snapshots"))


def outlook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the regional outlook as CSV, sorted by descending growth, and read it back."""
    extract = export_outlook(
        read_outlook(spark, data_dir), _create_snapshot_folder(spark)
    )
    return decimals_to_doubles(extract.read_in_order())


def trends_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each area's annual time series relative to 2019 as CSV, and read it back."""
    panel = materialize(read_panel(spark, data_dir))
    extract = export_trends(
        panel, _create_snapshot_folder(spark), get_latest_year(panel)
    )
    return decimals_to_doubles(extract.read_in_order())


def extract_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both extracts as one snapshot, and verify that their latest-year figures match."""
    panel = materialize(read_panel(spark, data_dir))
    return decimals_to_doubles(publish_snapshot(panel, _create_snapshot_folder(spark)))
