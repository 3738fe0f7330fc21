"""Profile raw source columns to help define a dataset's grain rules and detect drift."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.datasets import AREA_CELL, LABOUR
from revisory.operators.ordering import top_n_per_group
from revisory.sources.data_folder import read_table
from revisory.tables import RAW_CELL_COLUMNS, SOURCE_ROWS

# 2^15 registers give a standard error of about 0.6%.
_HLL_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def _top_values(
    df: DataFrame, group_columns: list[str], value: str, limit: int
) -> DataFrame:
    counts = df.groupBy(*group_columns, value).agg(F.count("*").alias("row_count"))
    top_rows = top_n_per_group(
        counts, group_columns, [F.desc("row_count"), F.asc(value)], limit
    )
    return top_rows.select(*group_columns, "position", value, "row_count")


def profile_values(
    raw: DataFrame, columns: Sequence[str] = RAW_CELL_COLUMNS, limit: int = 100
) -> DataFrame:
    """Return the exact ``limit`` most frequent values per table and column, treating null as ''."""
    unpivoted = raw.unpivot("table_id", list(columns), "column_name", "value").fillna(
        "", ["value"]
    )
    return _top_values(unpivoted, ["table_id", "column_name"], "value", limit)


def profile_id_types(raw: DataFrame, limit: int = 100) -> DataFrame:
    """Count rows per geography type, which is encoded in characters 5 to 9 of the area id."""
    id_types = raw.selectExpr(
        "table_id", f"coalesce(substring({AREA_CELL}, 5, 5), '') AS id_type"
    )
    return _top_values(id_types, ["table_id"], "id_type", limit)


def estimate_cardinalities(
    raw: DataFrame, columns: Sequence[str] = RAW_CELL_COLUMNS
) -> DataFrame:
    """Estimate distinct counts per table and column in one scan, shuffling only HLL sketches."""

    def build_summary_expr(name: str) -> str:
        estimate_expr = f"hll_sketch_estimate(hll_sketch_agg({name}, {_HLL_BITS}))"
        return f"struct(count({name}) AS filled, {estimate_expr} AS estimate) AS {name}"

    # Hash the values first, because the HLL sketch ignores empty strings.
    hash_exprs = (
        f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}" for name in columns
    )
    return (
        raw.selectExpr("table_id", *hash_exprs)
        .groupBy("table_id")
        .agg(
            F.count("*").alias("row_count"),
            *(F.expr(build_summary_expr(name)) for name in columns),
        )
        .unpivot(["table_id", "row_count"], list(columns), "column_name", "cells")
        .selectExpr(
            "table_id",
            "column_name",
            "row_count",
            "row_count - cells.filled AS null_count",
            "cells.estimate AS distinct_estimate",
        )
    )


def estimate_frequent_values(
    raw: DataFrame, columns: Sequence[str] = RAW_CELL_COLUMNS, min_support: float = 0.01
) -> DataFrame:
    """Return all values in at least ``min_support`` of a table's rows, and none below half that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. Here
    that is less than a quarter of ``min_support``, so the threshold is three quarters of it.
    """
    num_counters = ceil(20 / min_support)
    threshold = 0.75 * min_support
    sketches = (
        F.expr(
            f"approx_top_k(coalesce({name}, ''), {ceil(2 / min_support)}, {num_counters}) AS {name}"
        )
        for name in columns
    )
    return (
        raw.groupBy("table_id")
        .agg(F.count("*").alias("table_rows"), *sketches)
        .unpivot(["table_id", "table_rows"], list(columns), "column_name", "top")
        .selectExpr(
            "table_id",
            "column_name",
            "inline(top) (value, count_estimate)",
            "table_rows",
        )
        .filter(F.col("count_estimate") >= threshold * F.col("table_rows"))
    )


def estimate_quantiles(
    labour: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Estimate percentiles across areas for each metric and year, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        labour.groupBy("metric_name", "ref_year")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(
                F.col("metric_value").cast("double"), fractions, _QUANTILE_ACCURACY
            ).alias("values"),
        )
        .withColumns(
            {f"p{p}": F.col("values")[index] for index, p in enumerate(percentiles)}
        )
        .drop("values")
    )


def value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent values of each raw column."""
    return profile_values(read_table(spark, data_dir, SOURCE_ROWS))


def id_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by geography type to show how much of a source covers metro areas."""
    return profile_id_types(read_table(spark, data_dir, SOURCE_ROWS))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate raw column cardinality to cheaply distinguish categories from identifiers."""
    return estimate_cardinalities(read_table(spark, data_dir, SOURCE_ROWS))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 1% of a raw column, such as hot area ids."""
    return estimate_frequent_values(read_table(spark, data_dir, SOURCE_ROWS))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 benchmarks across areas for each current labour metric and year."""
    return estimate_quantiles(
        read_table(spark, data_dir, LABOUR.history).filter("is_current")
    )
