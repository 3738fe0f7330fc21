"""Least-squares regressions of labour-market measures on population growth."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.functions.numbers import decimals_to_doubles, lookup
from revisory.plans.marts.outlook import (
    GROWTH_COLUMN,
    UNEMPLOYMENT_COLUMN,
    read_outlook,
)
from revisory.plans.marts.panel import read_panel
from revisory.plans.marts.reports import has_variance
from revisory.session import materialize

# Variation below this fraction of growth's sum of squares is treated as floating-point noise.
_EPSILON = 1e-20


def fit_trend_line(outlook_df: DataFrame) -> DataFrame:
    """Regress unemployment on growth and add each area's prediction, null if growth is constant."""
    areas = decimals_to_doubles(
        outlook_df.select("cma_dguid", GROWTH_COLUMN, UNEMPLOYMENT_COLUMN).dropna()
    )
    coefs = areas.agg(
        F.when(
            has_variance(GROWTH_COLUMN, UNEMPLOYMENT_COLUMN),
            F.regr_slope(UNEMPLOYMENT_COLUMN, GROWTH_COLUMN),
        ),
        F.when(
            has_variance(GROWTH_COLUMN, UNEMPLOYMENT_COLUMN),
            F.regr_intercept(UNEMPLOYMENT_COLUMN, GROWTH_COLUMN),
        ),
    ).first()
    slope, intercept = (F.lit(value).cast("double") for value in coefs)
    predicted = intercept + slope * F.col(GROWTH_COLUMN)
    return areas.withColumns(
        {"slope": slope, "intercept": intercept, "predicted_rate_pct": predicted}
    )


def fit_two_way_effects(panel_df: DataFrame, y: str, x: str) -> DataFrame:
    """Fit ``y = area effect + year effect + slope * x`` and return a one-row summary.

    There are too many areas to estimate a coefficient for each. By the Frisch-Waugh-Lovell
    theorem, the slope equals that of y on x after partialling the fixed effects out of both.
    Demeaning by area removes the area effects. The year effects are then solved from one equation
    per year, which also works for unbalanced panels. The fit is exact and needs no iteration.
    """
    observations_df = panel_df.selectExpr(
        "cma_dguid", "ref_year", f"double({x}) x", f"double({y}) y"
    ).dropna()
    areas = materialize(
        observations_df.groupBy("cma_dguid")
        .agg(F.collect_list(F.struct("ref_year", "x", "y")).alias("cells"))
        .select("cells.ref_year", "cells.x", "cells.y")
    )
    year_effects = _fit_year_effects(areas)

    def subtract_year_effect(name: str) -> Column:
        return F.zip_with(
            name,
            "ref_year",
            lambda value, year: value - lookup(year_effects[name], year),
        )

    adjusted_df = areas.withColumns(
        {"raw": F.col("x"), **{n: subtract_year_effect(n) for n in "xy"}}
    )
    demeaned_df = _demean_by_area(adjusted_df).selectExpr(
        "inline(arrays_zip(ref_year, raw, x, y))", "ref_year[0] AS first_listed"
    )
    raw_sxx, sxx, sxy = demeaned_df.selectExpr(
        "sum(raw * raw)", "sum(x * x)", "sum(x * y)"
    ).first()
    slope = sxy / sxx if sxx and sxx > _EPSILON * raw_sxx else None
    residual = F.col("y") - (slope or 0.0) * F.col("x")
    return demeaned_df.agg(
        F.count("*").alias("observations"),
        F.expr("count_if(ref_year = first_listed) AS cma_count"),
        F.lit(len(year_effects["x"])).cast("bigint").alias("year_count"),
        F.lit(slope).cast("double").alias("slope"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
    )


def _demean_by_area(areas: DataFrame) -> DataFrame:
    """Subtract each area's mean from its ``x`` and ``y`` arrays."""

    def demean(name: str) -> Column:
        def subtract_mean(total: Column) -> Column:
            return F.transform(name, lambda value: value - total / F.size(name))

        return F.aggregate(
            name, F.lit(0.0), lambda acc, value: acc + value, subtract_mean
        )

    return areas.withColumns({name: demean(name) for name in "xy"})


def _fit_year_effects(areas: DataFrame) -> dict[str, dict[int, float]]:
    """Return the year fixed effects of ``x`` and ``y``, each regressed on area and year only."""
    years = sorted(
        year for (year,) in areas.select(F.explode("ref_year")).distinct().collect()
    )
    if not years:
        return {"x": {}, "y": {}}
    overlap_sql = ", ".join(
        f"sum(int(array_contains(seen, {year})) / size(seen))" for year in years
    )
    year_stats = sorted(
        _demean_by_area(areas)
        .selectExpr("ref_year AS seen", "inline(arrays_zip(ref_year, x, y))")
        .groupBy("ref_year")
        .agg(
            F.count("*"),
            F.expr(f"array({overlap_sql})"),
            F.expr("array(sum(x), sum(y))"),
        )
        .collect()
    )
    _, counts, overlaps, totals = zip(*year_stats)
    # Fixed effects are only identified up to a constant, so the system is singular. Any solution
    # works, but eigenvectors whose eigenvalues are numerically zero must be excluded.
    eigvals, eigvecs = np.linalg.eigh(np.diag(counts) - np.array(overlaps))
    nonzero = eigvals > 1e-12 * max(counts)
    solution = (
        (eigvecs[:, nonzero] / eigvals[nonzero])
        @ eigvecs[:, nonzero].T
        @ np.array(totals)
    )
    return {
        name: dict(zip(years, column.tolist()))
        for name, column in zip("xy", solution.T)
    }


def growth_unemployment_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress unemployment on population growth and return each area's predicted rate."""
    return fit_trend_line(read_outlook(spark, data_dir))


def growth_employment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the employment rate on annual population growth with area and year fixed effects."""
    panel_df = read_panel(spark, data_dir)
    return fit_two_way_effects(
        panel_df, y="employment_rate_pct", x="population_yoy_pct"
    )
