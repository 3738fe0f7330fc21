"""Consistency audits of published data: SCD Type 2 rules, accounting identities and gaps."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.datasets import BUSINESS_KEY, DATASETS
from revisory.functions.numbers import decimals_to_doubles
from revisory.operators.ordering import with_sequence_columns
from revisory.operators.versions import version_order
from revisory.plans.load.conform import union_facts
from revisory.plans.marts.panel import pivot_area_years, read_current_facts, read_panel
from revisory.session import materialize
from revisory.sources.data_folder import read_table
from revisory.tables import METRIC_COLUMNS

# Maximum combined rounding error of three values published to one decimal place.
IDENTITY_TOLERANCE = Decimal("0.15")

_AUDIT_AGGREGATES = {
    "versions": "count(*)",
    "current_rows": "count_if(is_current)",
    "gap_count": "count_if(valid_to_ts < next_valid_from_ts)",
    "overlap_count": "count_if(next_valid_from_ts IS NOT NULL"
    " AND (valid_to_ts IS NULL OR valid_to_ts > next_valid_from_ts))",
    "bad_rows": "count_if(valid_to_ts < valid_from_ts OR is_current <> (valid_to_ts IS NULL))",
}


def audit_versions(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys without exactly one current row, or with gaps, overlaps or invalid intervals."""
    validity_intervals = history.select(
        *key, "batch_id", "record_hash", "valid_from_ts", "valid_to_ts", "is_current"
    )
    return (
        with_sequence_columns(
            validity_intervals, key, version_order(), following=["valid_from_ts"]
        )
        .groupBy(*key)
        .agg(
            *(
                F.expr(f"{count_expr} AS {name}")
                for name, count_expr in _AUDIT_AGGREGATES.items()
            )
        )
        .filter("current_rows <> 1 OR gap_count + overlap_count + bad_rows > 0")
    )


def check_identities(
    panel: DataFrame, tolerance: Decimal = IDENTITY_TOLERANCE
) -> DataFrame:
    """Return area-years whose labour force or employment rate violates its accounting identity."""
    # Scale both sides by 100 to avoid division in the comparison.
    rules_expr = """
        stack(2,
              'LABOUR_FORCE', labour_force_thousands,
              CAST(100 * (employment_thousands + unemployment_thousands) AS decimal(38,6)),
              'EMPLOYMENT_RATE', employment_rate_pct,
              CAST(participation_rate_pct * (100 - unemployment_rate_pct) AS decimal(38,6))
        ) AS (rule_name, reported, hundredfold)"""
    implied_expr = "coalesce(try_cast(hundredfold AS decimal(30,6)) * 0.01, double(hundredfold) / 100)"
    return (
        panel.selectExpr("cma_dguid", "ref_year", rules_expr)
        .filter(F.expr("abs(100 * reported - hundredfold)") > F.lit(100 * tolerance))
        .selectExpr(
            "cma_dguid",
            "ref_year",
            "rule_name",
            "reported",
            f"{implied_expr} AS implied",
        )
    )


def find_gaps(population: DataFrame, labour: DataFrame) -> DataFrame:
    """Return area-years in the panel's year range that lack population or any labour metric."""
    metric_count_expr = " + ".join(
        f"int({name} IS NOT NULL)" for name in METRIC_COLUMNS.values()
    )
    coverage = materialize(
        pivot_area_years(population, labour).selectExpr(
            "cma_dguid",
            "ref_year",
            "population IS NOT NULL AND labour_source_release_ts IS NOT NULL AS in_panel",
            "population IS NOT NULL AS has_population",
            f"{metric_count_expr} AS labour_metrics",
        )
    )
    year_range = (
        coverage.filter("in_panel").selectExpr("min(ref_year)", "max(ref_year)").first()
    )
    years = F.sequence(*(F.lit(year).cast("int") for year in year_range))
    return (
        coverage.select("cma_dguid")
        .distinct()
        .withColumn("ref_year", F.explode(years))
        .join(coverage, ["cma_dguid", "ref_year"], "left")
        .fillna({"in_panel": False, "has_population": False, "labour_metrics": 0})
        .filter(f"NOT has_population OR labour_metrics < {len(METRIC_COLUMNS)}")
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys in either history table that violate the SCD Type 2 rules."""
    violations = {
        dataset: audit_versions(
            read_table(spark, data_dir, dataset.history), dataset.key
        )
        for dataset in DATASETS
    }
    return union_facts(violations).select("fact", *BUSINESS_KEY, *_AUDIT_AGGREGATES)


def labour_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area-years whose published labour metrics are inconsistent with each other."""
    return decimals_to_doubles(check_identities(read_panel(spark, data_dir)))


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing or incomplete area-years in the panel, showing which source lacks data."""
    return find_gaps(*read_current_facts(spark, data_dir))
