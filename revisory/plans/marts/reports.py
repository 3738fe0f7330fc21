"""KPIs, rankings and time series for the dashboard."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisory.functions.numbers import decimals_to_doubles, percentage, rebased_index
from revisory.operators.ordering import top_n, with_position
from revisory.plans.marts.outlook import (
    BASELINE_YEAR,
    GROWTH_COLUMN,
    RATES,
    UNEMPLOYMENT_COLUMN,
    read_outlook,
    with_baseline,
)
from revisory.plans.marts.panel import read_panel

EMPLOYMENT_CHANGE_COLUMN = "employment_rate_change_since_baseline_pp"
POPULATION_INDEX_COLUMN = "population_index_baseline_eq_100"

# Maps each scorecard name to its headline metric column.
SCORECARDS = {
    "latest_data_year": "latest_year",
    "cmas_covered": "cma_count",
    "population_covered": "covered_population",
    "median_population_growth_pct": "median_population_change_since_baseline_pct",
    "median_unemployment_rate_pct": "median_unemployment_rate_pct",
}


def growth_sort_order() -> list[Column]:
    return [F.desc_nulls_last(GROWTH_COLUMN), F.asc("cma_dguid")]


def has_variance(measure: str, paired_column: str) -> Column:
    """Return an aggregate testing whether ``measure`` varies where ``paired_column`` is not null."""
    paired_values = F.when(F.col(paired_column).isNotNull(), F.col(measure))
    return F.min(paired_values) < F.max(paired_values)


def correlation(x: str, y: str) -> Column:
    """Return Pearson's r as an aggregate; null for a constant column, where ``corr`` would raise."""
    denominator = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(
        has_variance(x, y) & has_variance(y, x),
        F.try_divide(F.regr_sxy(y, x), denominator),
    )


def measure_coverage(panel: DataFrame) -> DataFrame:
    return panel.selectExpr(
        "count(*) AS mart_rows",
        "count(DISTINCT cma_dguid) AS cma_count",
        "min(ref_year) AS min_year",
        "max(ref_year) AS max_year",
    ).selectExpr(
        "*", "mart_rows <=> cma_count * (max_year - min_year + 1) AS is_complete"
    )


def compute_headline_metrics(outlook: DataFrame) -> DataFrame:
    return outlook.agg(
        F.max("ref_year").alias("latest_year"),
        F.count("*").alias("cma_count"),
        F.sum("population").alias("covered_population"),
        F.round(F.max("median_population_change_pct"), 2).alias(
            f"median_{GROWTH_COLUMN}"
        ),
        F.round(F.max("median_unemployment_rate_pct"), 1).alias(
            f"median_{UNEMPLOYMENT_COLUMN}"
        ),
        F.round(correlation(GROWTH_COLUMN, UNEMPLOYMENT_COLUMN), 3).alias(
            "growth_unemployment_correlation"
        ),
    )


def publish_scorecards(metrics: DataFrame) -> None:
    """Register each scorecard metric as a single-value temp view named ``scorecard_<name>``."""
    for name, column in SCORECARDS.items():
        metrics.select(F.col(column).alias(name)).createOrReplaceTempView(
            f"scorecard_{name}"
        )


def rank_by_population(df: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` rows by population for the latest year.

    Sorting by year first finds the latest year in the same pass. Earlier years reach the top
    ``n`` only if the latest year has fewer than ``n`` rows, and are filtered out afterwards.
    """
    top_rows = top_n(
        df, [F.desc("ref_year"), F.desc("population"), F.asc("cma_dguid")], n
    )
    latest_year = F.first("ref_year").over(Window.orderBy("position"))
    return (
        top_rows.withColumn("latest", latest_year)
        .filter("ref_year = latest")
        .drop("latest")
    )


def build_population_index(
    panel: DataFrame, n: int = 6, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Build a population index for the ``n`` largest areas, starting at the baseline year."""
    year_struct = F.struct("ref_year", "population")
    series = (
        with_baseline(panel, baseline_year)
        .groupBy("cma_dguid", "cma_name", F.col("baseline.population").alias("base"))
        .agg(
            F.max(year_struct).alias("last"), F.collect_list(year_struct).alias("years")
        )
    )
    population_index = rebased_index(F.col("population"), F.col("base"))
    return (
        rank_by_population(series.select("*", "last.*"), n)
        .selectExpr("cma_dguid", "rtrim(cma_name) AS cma_name", "base", "inline(years)")
        .filter(F.col("base").isNotNull() & (F.col("ref_year") >= baseline_year))
        .select(
            "ref_year",
            "cma_dguid",
            "cma_name",
            population_index.alias(POPULATION_INDEX_COLUMN),
        )
        .orderBy("ref_year", "cma_name", "cma_dguid")
    )


def rank_fastest_growing(outlook: DataFrame, n: int = 10) -> DataFrame:
    output_columns = (
        "cma_dguid",
        "cma_name",
        GROWTH_COLUMN,
        UNEMPLOYMENT_COLUMN,
        EMPLOYMENT_CHANGE_COLUMN,
        "regional_quadrant",
    )
    return top_n(outlook.select(*output_columns), growth_sort_order(), n)


def rank_largest_declines(outlook: DataFrame, n: int = 10) -> DataFrame:
    report_df = outlook.select(
        "cma_dguid",
        "cma_name",
        GROWTH_COLUMN,
        UNEMPLOYMENT_COLUMN,
        "participation_rate_change_since_baseline_pp",
        EMPLOYMENT_CHANGE_COLUMN,
        "regional_quadrant",
    )
    return top_n(
        report_df, [F.asc_nulls_last(EMPLOYMENT_CHANGE_COLUMN), F.asc("cma_dguid")], n
    )


def build_scatter_points(outlook: DataFrame) -> DataFrame:
    area_columns = ("cma_dguid", "cma_name", "province_name", "population")
    report_df = outlook.select(
        *area_columns,
        GROWTH_COLUMN,
        UNEMPLOYMENT_COLUMN,
        EMPLOYMENT_CHANGE_COLUMN,
        "regional_quadrant",
    )
    return with_position(report_df, growth_sort_order())


def roll_up_provinces(panel: DataFrame) -> DataFrame:
    """Compute yearly totals by province and overall. Labour sums skip areas missing either count."""
    has_both_counts = (
        "labour_force_thousands IS NOT NULL AND unemployment_thousands IS NOT NULL"
    )
    count_columns = ("labour_force_thousands", "unemployment_thousands")
    unemployment_rate = percentage(
        F.col("unemployment_thousands"), F.col("labour_force_thousands"), 1
    )
    return (
        panel.withColumn("province_name", F.rtrim("province_name"))
        .groupingSets(
            [["ref_year", "province_name"], ["ref_year"]], "ref_year", "province_name"
        )
        .agg(
            F.expr("IF(grouping(province_name) = 1, 'ALL', 'PROVINCE') AS level"),
            F.count("*").alias("cma_count"),
            F.sum("population").alias("population"),
            *(
                F.expr(f"sum({name}) FILTER (WHERE {has_both_counts}) AS {name}")
                for name in count_columns
            ),
        )
        .select(
            "level",
            "province_name",
            "ref_year",
            "cma_count",
            "population",
            *count_columns,
        )
        .withColumn(UNEMPLOYMENT_COLUMN, unemployment_rate)
    )


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's acceptance metrics, including whether every area has every year."""
    return measure_coverage(read_panel(spark, data_dir))


def outlook_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: coverage, medians and the growth-unemployment correlation.

    The first five metrics are also published as ``scorecard_*`` views.
    """
    metrics = decimals_to_doubles(
        compute_headline_metrics(read_outlook(spark, data_dir))
    )
    publish_scorecards(metrics)
    return metrics


def largest_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most populous areas in the latest year, with their growth and labour rates."""
    area_columns = ("cma_dguid", "cma_name", "province_name", "ref_year", "population")
    rate_columns = (f"{rate}_pct" for rate in RATES)
    report_df = read_panel(spark, data_dir).select(
        *area_columns, "population_yoy_pct", *rate_columns
    )
    return decimals_to_doubles(rank_by_population(report_df))


def fastest_growing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten areas with the highest population growth since 2019."""
    return decimals_to_doubles(rank_fastest_growing(read_outlook(spark, data_dir)))


def largest_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten areas whose employment rate has fallen most, or risen least, since 2019."""
    return decimals_to_doubles(rank_largest_declines(read_outlook(spark, data_dir)))


def growth_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one growth vs. unemployment scatter point per area, ranked by descending growth."""
    return decimals_to_doubles(build_scatter_points(read_outlook(spark, data_dir)))


def indexed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population index (2019 = 100) for the six largest areas."""
    return decimals_to_doubles(build_population_index(read_panel(spark, data_dir)))


def province_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up population, labour counts and weighted unemployment rates by province and overall."""
    return decimals_to_doubles(roll_up_provinces(read_panel(spark, data_dir)))
