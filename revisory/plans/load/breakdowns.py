"""Population by gender and age group, built from rows excluded from the headline grain."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.datasets import POPULATION, Label
from revisory.functions.numbers import decimals_to_doubles, percentage
from revisory.operators.ordering import max_row_per_key
from revisory.operators.placement import BUCKET_COLUMN, repartition_by_key
from revisory.plans.load.conform import conform, conform_unhashed
from revisory.plans.load.processing import GATE_INPUTS
from revisory.plans.load.run import LoadRun
from revisory.session import materialize
from revisory.sources.data_folder import read_table, create_scratch_warehouse
from revisory.tables import SOURCE_ROWS

# Source labels of the three broad age groups, keyed by output column.
AGE_GROUPS = {
    "young": "0 to 14 years",
    "working_age": "15 to 64 years",
    "seniors": "65 years and older",
}

POPULATION_BREAKDOWN = replace(
    POPULATION,
    name="population_breakdown",
    labels=(Label("GENDER", "c04"), Label("AGE", "c05")),
    dimensions={"gender": "c04", "age_group": "c05"},
)

POPULATION_BY_AGE = replace(
    POPULATION,
    name="population_by_age",
    labels=(POPULATION.labels[0], Label("AGE", "c05", tuple(AGE_GROUPS.values()))),
    dimensions={"age_group": "c05"},
)


def merge_breakdown(run: LoadRun) -> DataFrame:
    """Stage the run's changes to the population history by gender and age group.

    The gates only guarantee uniqueness at the headline grain, so rows are deduplicated here,
    keeping the last row per key and batch. That requires a sort, and one input split can hold
    tens of millions of rows, so the rows are first repartitioned to bound the task size.
    """
    key_columns = [*POPULATION_BREAKDOWN.key, "batch_id"]
    order_columns = ["source_row_number", "record_hash", "population"]
    other_columns = ["cma_name", "province_name", "unit", "record_text"]
    partitioned_df = repartition_by_key(
        conform_unhashed(run.changes.before.read(SOURCE_ROWS), POPULATION_BREAKDOWN),
        key_columns,
    )
    hashed_df = partitioned_df.withColumn("record_hash", F.sha2("record_text", 256))
    deduplicated_df = max_row_per_key(
        hashed_df, [BUCKET_COLUMN, *key_columns], [*order_columns, *other_columns]
    )
    facts = materialize(
        deduplicated_df.select(POPULATION_BREAKDOWN.figures.columns), compression="zstd"
    )
    return run.merge(POPULATION_BREAKDOWN, facts)


def summarize_age_groups(releases: DataFrame) -> DataFrame:
    """Return the latest population of each broad age group and the dependency ratio.

    Results are per area and year. The ratio is dependants per 100 people of working age.
    """
    release_struct = F.struct("source_release_ts", "batch_id", "population")
    latest_populations = (
        F.max(F.when(F.col("age_group") == label, release_struct))["population"].alias(
            name
        )
        for name, label in AGE_GROUPS.items()
    )
    ratio = percentage(F.col("young") + F.col("seniors"), F.col("working_age"), 1)
    return (
        releases.groupBy("cma_dguid", "ref_year")
        .agg(*latest_populations)
        .withColumn("dependency_ratio", ratio)
    )


def population_breakdown_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the population history by gender and age group, versioned like the headline facts."""
    warehouse = create_scratch_warehouse(spark, data_dir, *GATE_INPUTS)
    with warehouse.changes() as changes:
        merge_breakdown(LoadRun(changes))
    return warehouse.read(POPULATION_BREAKDOWN.history).drop(
        "cma_name", "province_name", "unit", "source_release_ts"
    )


def age_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's age structure and dependency ratio from releases that pass the gates."""
    run = LoadRun(create_scratch_warehouse(spark, data_dir, *GATE_INPUTS).begin())
    facts = conform(read_table(spark, data_dir, SOURCE_ROWS), POPULATION_BY_AGE)
    return decimals_to_doubles(summarize_age_groups(run.released(facts)))
