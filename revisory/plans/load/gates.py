"""The four data quality gates a batch must pass: metadata, release order, row count and grain.

A batch's result depends only on that batch and the ledger state before the run, so all pending
batches are evaluated together with joins and aggregations instead of a per-batch loop.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.datasets import BUSINESS_KEY, DATASETS
from revisory.functions.bit_sets import count_distinct_in_word, bitmap_word_index
from revisory.functions.layout import DEFAULT_PREFIX
from revisory.functions.times import seconds_between
from revisory.plans.load.conform import conform_all
from revisory.plans.load.control import validate_metadata, read_pending
from revisory.session import built_once
from revisory.sources.data_folder import read_table
from revisory.tables import BATCH_LEDGER, DATASET_CATALOG, LOAD_COUNTS, SOURCE_ROWS

BAD_METADATA = "INVALID_CONTROL_METADATA"
OUT_OF_ORDER = "OUT_OF_ORDER_SOURCE_RELEASE"
COUNT_MISMATCH = "SOURCE_RECORD_COUNT_MISMATCH"

_COUNT_COLUMNS = LOAD_COUNTS.columns[1:]


def dataset_attribute(attribute: str) -> Column:
    """Look up a dataset's string attribute by ``table_id``, defaulting to the last dataset's."""
    case_expr = F.lit(getattr(DATASETS[-1], attribute))
    for dataset in DATASETS[:-1]:
        matches_dataset = F.col("table_id") == dataset.table_id
        case_expr = F.when(matches_dataset, getattr(dataset, attribute)).otherwise(
            case_expr
        )
    return case_expr


def get_high_water_marks(ledger: DataFrame) -> DataFrame:
    """Return the latest published release timestamp per table.

    Prefers the ``judged_*`` columns, which describe the delivery that was actually published.
    """
    return (
        ledger.filter("status = 'PUBLISHED'")
        .groupBy(F.expr("coalesce(judged_table_id, table_id) AS table_id"))
        .agg(
            F.max(F.coalesce("judged_release_ts", "source_release_ts")).alias(
                "latest_published_release_ts"
            )
        )
    )


def apply_preload_gates(
    pending_df: DataFrame,
    ledger: DataFrame,
    catalog: DataFrame,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Apply the metadata and release order gates, which need no data rows.

    ``status_reason`` is null if both pass.
    """
    high_water_marks = get_high_water_marks(ledger).join(
        F.broadcast(catalog), "table_id", "left_semi"
    )
    reason = F.expr(
        f"""
        CASE WHEN failed_rules <> '' THEN '{BAD_METADATA}'
             WHEN source_release_ts < latest_published_release_ts THEN '{OUT_OF_ORDER}' END"""
    )
    return (
        validate_metadata(pending_df, catalog, prefix)
        .join(F.broadcast(high_water_marks), "table_id", "left")
        .withColumn("status_reason", reason)
    )


def compute_load_counts(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute per-batch counts of the raw rows and of the ``facts`` conformed from them.

    A distinct count of row numbers and keys would shuffle every row. Instead, the row numbers
    and each series' years are aggregated into bitmaps before the shuffle. Counts remain exact.
    """
    raw_counts = raw.groupBy(
        "batch_id", "source_file", bitmap_word_index("source_row_number")
    ).agg(
        F.expr("count(*) AS actual_record_count"),
        count_distinct_in_word("source_row_number").alias("distinct_source_rows"),
    )
    series_columns = (name for name in BUSINESS_KEY if name != "ref_year")
    fact_counts = facts.groupBy(
        "batch_id", *series_columns, bitmap_word_index("ref_year")
    ).agg(
        F.expr("count(*) AS valid_record_count"),
        count_distinct_in_word("ref_year").alias("distinct_business_keys"),
        F.expr("count_if(cma_name IS NULL OR unit IS NULL) AS incomplete_records"),
    )
    return (
        raw_counts.unionByName(fact_counts, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS)
        )
    )


@built_once
def _verdict_columns() -> dict[str, Column]:
    passed_preload = F.col("status_reason").isNull()
    passed_row_count = passed_preload & F.expr(
        "actual_record_count = expected_record_count"
    )
    failed_grain = F.expr(
        "valid_record_count = 0 OR distinct_business_keys < valid_record_count"
        " OR incomplete_records > 0"
    )
    reason = (
        F.when(~passed_preload, F.col("status_reason"))
        .when(~passed_row_count, COUNT_MISMATCH)
        .when(failed_grain, dataset_attribute("grain_reason"))
    )
    return {
        "actual_record_count": F.when(passed_preload, F.col("actual_record_count")),
        "distinct_source_rows": F.when(passed_preload, F.col("distinct_source_rows")),
        "valid_record_count": F.when(passed_row_count, F.col("valid_record_count")),
        "distinct_business_keys": F.when(
            passed_row_count, F.col("distinct_business_keys")
        ),
        "status_reason": reason,
        "status": F.when(reason.isNull(), "PUBLISHED").otherwise("QUARANTINED"),
    }


def apply_count_gates(preload_results: DataFrame, counts: DataFrame) -> DataFrame:
    """Apply the row count and grain gates and set each batch's final ``status``.

    A count is null if the batch was rejected before the gate that uses it.
    """
    joined_df = preload_results.join(counts, "batch_id", "left").fillna(
        0, _COUNT_COLUMNS
    )
    return joined_df.withColumns(_verdict_columns())


def batch_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch metrics for the row count, row uniqueness and business key checks."""
    raw = read_table(spark, data_dir, SOURCE_ROWS)
    return compute_load_counts(raw, conform_all(raw))


def release_order_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pending releases are out of order and by how much, without reading data rows.

    Returns one row per pending batch with valid metadata. A release whose timestamp equals the
    high-water mark passes.
    """
    preload_results = apply_preload_gates(
        read_pending(spark, data_dir),
        read_table(spark, data_dir, BATCH_LEDGER),
        read_table(spark, data_dir, DATASET_CATALOG),
    )
    is_in_order = F.col("status_reason").isNull()
    seconds_behind = seconds_between(
        F.col("source_release_ts"), F.col("latest_published_release_ts")
    )
    return preload_results.filter("failed_rules = ''").select(
        "batch_id",
        "table_id",
        "source_release_ts",
        "latest_published_release_ts",
        is_in_order.alias("passed"),
        F.when(~is_in_order, seconds_behind).alias("seconds_behind"),
    )
