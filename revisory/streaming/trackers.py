"""Tables maintained incrementally from the control and raw streams while loads are in progress.

Each is an aggregate whose result does not depend on arrival order. Its state holds one row per
output row, and tasks pre-aggregate their rows before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revisory.datasets import POPULATION
from revisory.functions.layout import DEFAULT_PREFIX
from revisory.operators.ordering import max_row_per_key
from revisory.operators.placement import split_by_bloom_filter
from revisory.plans.load.conform import conform
from revisory.plans.load.control import (
    DELIVERY_ORDER,
    validate_metadata,
    parse_record_count,
    join_batches,
    latest_deliveries,
)
from revisory.session import materialize
from revisory.sources.warehouse import Warehouse
from revisory.streaming.increments import start_foreach_batch, stream_table
from revisory.tables import (
    BATCH_CONTROL,
    BATCH_LEDGER,
    DATASET_CATALOG,
    DELIVERY_MESSAGES,
    DELIVERY_REGISTER,
    LOAD_PROGRESS,
    MARKER_COLUMNS,
    PROVISIONAL_POPULATION,
    SOURCE_ROWS,
)

# Raw columns required by track_population.
POPULATION_COLUMNS = ("table_id", "batch_id", "source_row_number", *POPULATION.cells)

# A batch's progress combines totals from the raw stream (loaded) and control stream (declared).
_LOADED_STRUCT_EXPR = "struct(loaded_rows, last_loaded_at) AS loaded"
_DECLARED_STRUCT_EXPR = "struct(announced, expected_record_count) AS declared"


def track_deliveries(
    control_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``delivery_register``: the number of deliveries and distinct messages per batch.

    Streaming aggregations do not support distinct counts, so the stream counts per message hash.
    Those counts are then rolled up for the batches affected by each micro-batch.
    """
    message_hash = F.sha2(F.to_json(F.struct(*MARKER_COLUMNS)), 256).alias(
        "message_hash"
    )
    message_counts_df = control_df.groupBy("batch_id", message_hash).agg(
        F.count("*").alias("deliveries"),
        F.min("source_loaded_at").alias("first_loaded_at"),
        F.max("source_loaded_at").alias("last_loaded_at"),
    )

    def upsert(micro_batch_df: DataFrame) -> None:
        with warehouse.changes() as txn:
            updates_df = txn.upsert(DELIVERY_MESSAGES, micro_batch_df)
            register_df = build_register_rows(
                txn.before.read(DELIVERY_MESSAGES), updates_df
            )
            txn.upsert(DELIVERY_REGISTER, register_df)

    return start_foreach_batch(
        message_counts_df, upsert, warehouse, DELIVERY_REGISTER.name, trigger_interval
    )


def build_register_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Recompute register rows, aggregating only the batches with messages in ``updates_df``."""
    return (
        existing_df.join(
            updates_df.select("batch_id").distinct(), "batch_id", "left_semi"
        )
        .join(updates_df, list(DELIVERY_MESSAGES.key), "left_anti")
        .unionByName(updates_df)
        .groupBy("batch_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("distinct_messages"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )


def track_loads(
    raw_df: DataFrame,
    control_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``load_progress``: each batch's loaded row count against its expected count.

    The streams are aggregated separately, so either may arrive first. This also keeps raw rows out
    of the sort needed to pick the latest delivery: their tasks hold only one entry per batch.
    """
    loaded_df = raw_df.groupBy("batch_id").agg(
        F.count("source_loaded_at").alias("loaded_rows"),
        F.max("source_loaded_at").alias("last_loaded_at"),
    )
    expected_count = parse_record_count(
        F.max(F.struct(*DELIVERY_ORDER))["source_record_count"]
    )
    declared_df = control_df.groupBy("batch_id").agg(
        F.lit(True).alias("announced"), expected_count.alias("expected_record_count")
    )
    totals_df = loaded_df.selectExpr("batch_id", _LOADED_STRUCT_EXPR).unionByName(
        declared_df.selectExpr("batch_id", _DECLARED_STRUCT_EXPR),
        allowMissingColumns=True,
    )

    def upsert(micro_batch_df: DataFrame) -> None:
        updates_df = materialize(micro_batch_df, warehouse.spark)
        with warehouse.changes() as txn:
            existing_df = txn.before.read(LOAD_PROGRESS)
            txn.upsert(LOAD_PROGRESS, build_progress_rows(existing_df, updates_df))

    return start_foreach_batch(
        totals_df, upsert, warehouse, "load_totals", trigger_interval
    )


def build_progress_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Recompute progress for the batches in ``updates_df``, keeping totals that have no update."""
    candidates_df, _ = split_by_bloom_filter(existing_df, updates_df, ["batch_id"])
    previous_df = candidates_df.withColumn(
        "announced", F.expr("state <> 'UNANNOUNCED'")
    )
    combined_df = updates_df.selectExpr("*", "true AS is_new").unionByName(
        previous_df.selectExpr(
            "batch_id", _LOADED_STRUCT_EXPR, _DECLARED_STRUCT_EXPR, "false AS is_new"
        )
    )
    latest_exprs = (
        F.expr(f"max_by({column}, IF({column} IS NULL, NULL, is_new)) AS {column}")
        for column in ("loaded", "declared")
    )
    state_expr = F.expr("""
        CASE WHEN announced IS NOT TRUE THEN 'UNANNOUNCED'
             WHEN (expected_record_count > 0) IS NOT TRUE THEN 'BAD_COUNT'
             WHEN loaded_rows < expected_record_count THEN 'INCOMPLETE'
             WHEN loaded_rows > expected_record_count THEN 'OVERFULL'
             ELSE 'COMPLETE' END""")
    return (
        combined_df.groupBy("batch_id")
        .agg(F.bool_or("is_new").alias("has_news"), *latest_exprs)
        .filter("has_news")
        .select("batch_id", "loaded.*", "declared.*")
        .fillna(0, ["loaded_rows"])
        .withColumn("state", state_expr)
        .drop("announced")
    )


def get_unpublished_loads(warehouse: Warehouse) -> DataFrame:
    """Return load progress for the batches that the current ledger does not list as published."""
    published_df = warehouse.read(BATCH_LEDGER).filter("status = 'PUBLISHED'")
    return warehouse.read(LOAD_PROGRESS).join(published_df, "batch_id", "left_anti")


def track_population(
    raw_df: DataFrame,
    warehouse: Warehouse,
    prefix: str = DEFAULT_PREFIX,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep ``provisional_population``: the newest figure seen, before its batch is complete.

    Only the metadata gate applies, on the control table as it stands when the rows come. The
    stored table is the state here, and a row replaces the stored one only if it ranks higher.
    """
    key_columns = list(POPULATION.key)
    order_columns = [
        "source_release_ts",
        "batch_id",
        "source_row_number",
        "record_hash",
        "population",
    ]

    def upsert(micro_batch_df: DataFrame) -> None:
        incoming_df = materialize(micro_batch_df, warehouse.spark)
        with warehouse.changes() as txn:
            snapshot = txn.before
            batches_df = latest_deliveries(snapshot.read(BATCH_CONTROL))
            validation_df = validate_metadata(
                batches_df, snapshot.read(DATASET_CATALOG), prefix
            )
            valid_batches_df = materialize(
                validation_df.filter("failed_rules = ''").select(
                    "batch_id", "source_release_ts"
                )
            )
            candidates_df = join_batches(
                incoming_df, valid_batches_df, valid_batches_df.count()
            )
            existing_df = snapshot.read(PROVISIONAL_POPULATION).select(
                *key_columns, F.struct(*order_columns).alias("held")
            )
            updates_df = (
                max_row_per_key(candidates_df, key_columns, order_columns)
                .join(existing_df, key_columns, "left")
                .filter(
                    F.col("held").isNull() | (F.struct(*order_columns) > F.col("held"))
                )
            )
            txn.upsert(PROVISIONAL_POPULATION, updates_df.drop("held"))

    population_df = conform(raw_df, POPULATION).select(*key_columns, *order_columns[1:])
    return start_foreach_batch(
        population_df, upsert, warehouse, PROVISIONAL_POPULATION.name, trigger_interval
    )


def run_all_trackers(warehouse: Warehouse, prefix: str = DEFAULT_PREFIX) -> None:
    """Catch up on the control and raw tables, sequentially since the warehouse is single-writer."""
    control_df, raw_df = (
        stream_table(warehouse, table) for table in (BATCH_CONTROL, SOURCE_ROWS)
    )
    track_deliveries(control_df, warehouse).awaitTermination()
    track_loads(raw_df, control_df, warehouse).awaitTermination()
    track_population(raw_df, warehouse, prefix).awaitTermination()
