"""Conform raw positional string columns into named, typed and hashed fact rows."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.datasets import (
    AREA_CELL,
    BUSINESS_KEY,
    DATASETS,
    LABOUR,
    METRO_AREA_PREFIX,
    NAME_CELL,
    POPULATION,
    YEAR_CELL,
    Dataset,
)
from revisory.functions.numbers import parse_decimal
from revisory.functions.rules import first_failed_rule
from revisory.operators.versions import with_record_hash
from revisory.session import built_once, materialize
from revisory.sources.data_folder import read_table
from revisory.tables import SOURCE_ROWS

_BROADCAST_BYTES = 32 * 1024 * 1024


@built_once
def _label_rules(dataset: Dataset) -> dict[str, Column]:
    """Return the predicates a raw row must satisfy to match the dataset's grain."""
    rules = {
        "TABLE": F.col("table_id") == dataset.table_id,
        "AREA": F.col(AREA_CELL).startswith(METRO_AREA_PREFIX),
    }
    for label in dataset.labels:
        column = F.col(label.cell)
        rules[label.rule] = (
            column.isin(*label.accepted) if label.accepted else column.isNotNull()
        )
    return rules


@built_once
def _parse_numeric_columns(dataset: Dataset) -> dict[str, Column]:
    """Parse the year and measure columns, yielding null if non-numeric or out of range."""
    measure = dataset.measure
    value = parse_decimal(F.col(measure.cell), 18, measure.scale).cast(measure.type)
    return {
        "YEAR": parse_decimal(F.col(YEAR_CELL), 4).cast("int").alias("ref_year"),
        "VALUE": value.alias(measure.column),
    }


def conform(raw: DataFrame, dataset: Dataset, *extra_columns: str) -> DataFrame:
    """Return the dataset's fact rows from ``raw``, with any ``extra_columns``. Keeps duplicates.

    ``record_hash`` is computed on the raw text, so a formatting-only change creates a new version.
    """
    return with_record_hash(conform_unhashed(raw, dataset, *extra_columns))


def conform_unhashed(
    raw: DataFrame, dataset: Dataset, *extra_columns: str
) -> DataFrame:
    """Like :func:`conform`, but return the unhashed ``record_text``, which compresses far better."""
    measure_column = dataset.measure.column
    # The label predicates are pushed down to the Parquet scan. The numeric columns go through a
    # generator, which blocks predicate pushdown, so they are not parsed again for the null check.
    return (
        raw.filter(reduce(and_, _label_rules(dataset).values()))
        .select(
            "*", F.inline(F.array(F.struct(*_parse_numeric_columns(dataset).values())))
        )
        .filter(f"ref_year IS NOT NULL AND {measure_column} IS NOT NULL")
        .selectExpr(
            "batch_id",
            "source_row_number",
            f"{AREA_CELL} AS cma_dguid",
            f"{NAME_CELL} AS cma_name",
            f"substring_index({NAME_CELL}, ', ', -1) AS province_name",
            "ref_year",
            *(
                f"{source_column} AS {name}"
                for name, source_column in dataset.dimensions.items()
            ),
            measure_column,
            f"{dataset.unit_cell} AS unit",
            f"concat_ws('|', {', '.join(dataset.hashed_cells)}) AS record_text",
            *extra_columns,
        )
    )


def union_facts(facts_by_dataset: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Union the datasets with each dataset's name in ``fact``. Missing columns are null."""
    tagged_dfs = (
        df.selectExpr(f"'{dataset.name}' AS fact", "*")
        for dataset, df in facts_by_dataset.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)


def conform_all(raw: DataFrame) -> DataFrame:
    return union_facts({dataset: conform(raw, dataset) for dataset in DATASETS})


def count_filter_reasons(raw: DataFrame) -> DataFrame:
    """Count each batch's rows by the first grain rule they fail, or as VALID if none fails."""
    reason = F.lit("TABLE")
    for dataset in DATASETS:
        numeric_rules = {
            rule: column.isNotNull()
            for rule, column in _parse_numeric_columns(dataset).items()
        }
        rules = _label_rules(dataset) | numeric_rules
        dataset_reason = F.coalesce(first_failed_rule(rules), F.lit("VALID"))
        reason = F.when(rules["TABLE"], dataset_reason).otherwise(reason)
    return raw.groupBy("table_id", "batch_id", reason.alias("reason")).agg(
        F.count("*").alias("row_count")
    )


def find_duplicate_keys(facts: DataFrame) -> DataFrame:
    """Find business keys duplicated within a batch and count their distinct hashes and values.

    Duplicates are usually rare. If their keys are small enough to broadcast, a semi join drops
    all other rows before the hashing and distinct counts.
    """
    key_columns = ["batch_id", *BUSINESS_KEY]
    duplicate_keys = materialize(
        facts.groupBy(*key_columns).count().filter("count > 1").select(*key_columns)
    )
    size_bytes = duplicate_keys.agg(
        F.sum(F.octet_length(F.to_json(F.struct(*key_columns))))
    ).first()[0]
    if (size_bytes or 0) <= _BROADCAST_BYTES:
        join_condition = [
            facts[name].eqNullSafe(duplicate_keys[name]) for name in key_columns
        ]
        facts = facts.join(F.broadcast(duplicate_keys), join_condition, "left_semi")
    return (
        facts.groupBy(*key_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("record_hash").alias("distinct_hashes"),
            F.count_distinct(F.coalesce("metric_value", "population")).alias(
                "distinct_values"
            ),
            F.min("source_row_number").alias("first_row_number"),
            F.max("source_row_number").alias("last_row_number"),
        )
        .filter("row_count > 1")
    )


def population_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metro area population totals as conformed fact rows."""
    return conform(read_table(spark, data_dir, SOURCE_ROWS), POPULATION)


def labour_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven headline labour measures for metro areas as conformed fact rows."""
    return conform(read_table(spark, data_dir, SOURCE_ROWS), LABOUR)


def filtered_row_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every loaded row as either valid or filtered out, grouped by reason."""
    return count_filter_reasons(read_table(spark, data_dir, SOURCE_ROWS))


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys that fail a batch's uniqueness check and whether their values conflict."""
    return find_duplicate_keys(conform_all(read_table(spark, data_dir, SOURCE_ROWS)))
