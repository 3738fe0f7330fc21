"""Small predictive models: next year's population, and the risk that a value gets revised."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisory.datasets import LABOUR, POPULATION
from revisory.functions.times import to_utc_ntz
from revisory.session import materialize
from revisory.sources.data_folder import read_table
from revisory.tables import METRIC_COLUMNS

_FEATURES = ("1D", "steady_growth", "recent_growth", "no_past")
_RIDGE_PENALTY = 1e-2
_IRLS_ITERATIONS = 6
# The loss is quadratic for log-growth residuals up to this threshold, and linear beyond it.
_HUBER_DELTA = 2e-3

REVISION_HORIZON_DAYS = 400
_MAX_AGE_YEARS = 10
# Number of versions at which a group's revision rate has the same weight as its parent's.
_PRIOR_WEIGHT = 50


def forecast_population(population: DataFrame) -> DataFrame:
    """Forecast the latest year's population for areas with data for it and the previous year.

    Regresses each area's log growth on its long-run and recent growth. Features use only earlier
    years, and the latest year is held out of training. Outliers are not filtered out. Instead,
    the regression is robust and both features are medians, which limits the influence of a
    single boundary change or data entry error.
    """
    area_window = Window.partitionBy("cma_dguid").orderBy("ref_year")
    prior_years_window = area_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_population = F.when(
        F.lag("ref_year").over(area_window) == F.col("ref_year") - 1,
        F.lag("actual_population").over(area_window),
    )
    log_growth = F.expr("IF(usable, ln(actual_population / previous_population), NULL)")
    growth_lags = [
        F.coalesce(F.try_element_at("earlier", F.lit(-n)), "steady_growth")
        for n in (1, 2)
    ]
    features_df = materialize(
        population.groupBy("cma_dguid", "ref_year")
        .agg(F.max("population").alias("actual_population"))
        .withColumn("previous_population", previous_population)
        .withColumn(
            "usable", F.expr("actual_population > 0 AND previous_population > 0")
        )
        .withColumn("growth", log_growth)
        .withColumn("earlier", F.collect_list("growth").over(prior_years_window))
        .withColumn("steady_growth", _median(F.concat("earlier", F.lit([0.0, 0.0]))))
        .withColumn("recent_growth", _median(F.array(*growth_lags, "steady_growth")))
        .withColumn("no_past", (F.size("earlier") < 2).cast("double"))
        .drop("earlier")
    )
    latest_year = features_df.agg(F.max("ref_year")).first()[0]
    training_df = features_df.filter(
        (F.col("ref_year") < latest_year) & F.col("growth").isNotNull()
    )
    predicted = F.col("previous_population") * F.exp(_fit_growth_model(training_df))
    return features_df.filter(
        (F.col("ref_year") == latest_year) & F.col("usable")
    ).select(
        "cma_dguid",
        "ref_year",
        "previous_population",
        "actual_population",
        predicted.alias("predicted_population"),
    )


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        sorted_values[F.shiftright(size - 1, 1)] + sorted_values[F.shiftright(size, 1)]
    ) / 2


def _fit_growth_model(training_df: DataFrame) -> Column:
    """Fit a Huber regression by iteratively reweighted least squares, one aggregation per step.

    Products are summed as decimals so that the fit does not depend on row order. With no
    training rows, all coefficients are zero and the model predicts no change.
    """
    prediction_sql = "0D"
    for _ in range(_IRLS_ITERATIONS):
        sample_weight = F.expr(
            f"1 / greatest(abs(growth - ({prediction_sql})), {_HUBER_DELTA}D)"
        )
        sums_df = training_df.withColumn("trust", sample_weight).selectExpr(
            *(
                f"double(coalesce(sum(CAST(trust * {left} * {right} AS decimal(18,10))), 0))"
                for left in _FEATURES
                for right in (*_FEATURES, "growth")
            )
        )
        system = np.array(sums_df.first()).reshape(len(_FEATURES), -1)
        coefs = np.linalg.solve(
            system[:, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)), system[:, -1]
        )
        prediction_sql = " + ".join(
            f"{name} * {coef!r}D" for name, coef in zip(_FEATURES, coefs.tolist())
        )
    return F.expr(prediction_sql)


def label_replacements(
    history_df: DataFrame, horizon_days: int = REVISION_HORIZON_DAYS
) -> DataFrame:
    """Add a ``replaced`` label indicating whether each version ended within the horizon.

    The label is null if the history does not yet cover the version's full horizon.
    """
    horizon_micros = horizon_days * 86_400_000_000
    start_micros = F.unix_micros("valid_from_ts")
    max_start_micros = history_df.agg(F.max(start_micros)).first()[0]
    is_replaced = F.coalesce(
        F.unix_micros("valid_to_ts") - start_micros <= horizon_micros, F.lit(False)
    )
    return history_df.withColumn(
        "replaced",
        F.when(start_micros + horizon_micros <= max_start_micros, is_replaced),
    )


def score_revision_risk(training_df: DataFrame, versions: DataFrame) -> DataFrame:
    """Add a replacement ``probability`` to ``versions``, estimated from labelled ``training_df``.

    The features are the metric and the age of the reference year at publication, since recent
    values are provisional. Each per-age rate is shrunk towards the overall rate, and each
    (age, metric) rate towards the rate for that age.
    """
    age = F.year(to_utc_ntz(F.col("valid_from_ts"))) - F.col("ref_year")
    metric = F.col("metric_name")
    features = {
        "age": F.least(F.greatest(age, F.lit(0)), F.lit(_MAX_AGE_YEARS)),
        "metric": F.when(metric.isin(*METRIC_COLUMNS), metric).otherwise("other"),
    }
    # Safe to collect: at most 11 ages x 8 metrics, regardless of the size of the history.
    group_counts = (
        training_df.filter("replaced IS NOT NULL")
        .withColumns(features)
        .groupBy(*features)
        .agg(F.count_if("replaced").alias("hits"), F.count("*").alias("trials"))
        .collect()
    )

    def smooth_rate(
        rows: list, prior: float, prior_weight: float = _PRIOR_WEIGHT
    ) -> float:
        hits = sum(row.hits for row in rows)
        trials = sum(row.trials for row in rows)
        return (hits + prior_weight * prior) / (trials + prior_weight)

    overall_rate = smooth_rate(group_counts, 0.0, 0) if group_counts else 0.5
    rates = []
    for age_years in range(_MAX_AGE_YEARS + 1):
        age_counts = [row for row in group_counts if row.age == age_years]
        for metric_name in (*METRIC_COLUMNS, "other"):
            metric_counts = [row for row in age_counts if row.metric == metric_name]
            rate = smooth_rate(metric_counts, smooth_rate(age_counts, overall_rate))
            rates.append({"age": age_years, "metric": metric_name, "probability": rate})
    rates_df = versions.sparkSession.createDataFrame(pa.Table.from_pylist(rates))
    return (
        versions.withColumns(features)
        .join(F.broadcast(rates_df), list(features))
        .drop(*features)
    )


def population_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's population one year ahead, backtested on the latest published year."""
    history_df = read_table(spark, data_dir, POPULATION.history)
    return forecast_population(history_df.filter("is_current"))


def revision_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each labour value's probability of being replaced within 400 days of publication."""
    versions_df = label_replacements(read_table(spark, data_dir, LABOUR.history))
    return score_revision_risk(versions_df, versions_df).select(
        "batch_id", "record_hash", *LABOUR.key, "replaced", "probability"
    )
