"""Queries that backfill the streaming jobs from stored tables.

Every stored row is fed in unchanged, in the order in which it once arrived. The stream is
stopped after each instalment and restarted from its stored position, as a scheduler would do.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revisory.datasets import DATASETS, POPULATION, Dataset
from revisory.functions.times import seconds_between, utc_week
from revisory.operators.ordering import max_row_per_key
from revisory.plans.load.gates import OUT_OF_ORDER
from revisory.plans.load.processing import VERDICT_COLUMNS
from revisory.session import run_concurrently, scratch_path
from revisory.sources.data_folder import read_table, create_scratch_warehouse
from revisory.sources.files import write_files
from revisory.sources.folder import Folder
from revisory.sources.warehouse import Changes, Vetoed, Warehouse, veto
from revisory.streaming import trackers
from revisory.streaming.increments import read_parquet_stream
from revisory.streaming.loading import split_by_week, process_deliveries, watch_landing
from revisory.tables import (
    BATCH_CONTROL,
    BATCH_LEDGER,
    DATASET_CATALOG,
    DELIVERY_REGISTER,
    LANDING_OBJECTS,
    PROVISIONAL_POPULATION,
    QUARANTINE_LOG,
    SOURCE_ROWS,
    BATCH_DECISION_LOG,
    Table,
)


class Feed:
    """An append-only Parquet folder used as a streaming source for a table's rows."""

    def __init__(self, spark: SparkSession, table: Table):
        self.spark, self.table = spark, table
        self.path = scratch_path(spark, f"{table.name}-feed")

    def append(self, rows: DataFrame) -> DataFrame:
        """Append the rows and return the whole feed as a stream."""
        rows.write.mode("append").parquet(self.path)
        return read_parquet_stream(self.spark, self.path, self.table)


def instalments(rows: DataFrame, arrival: str, count: int) -> list[DataFrame]:
    """Split rows by the ``arrival`` timestamp column into ``count`` roughly equal chunks."""
    arrival_micros = F.unix_micros(arrival)
    quantiles = [i / count for i in range(1, count)]
    split_points = rows.agg(
        F.percentile_approx(arrival_micros, quantiles, 100)
    ).first()[0] or [0] * len(quantiles)
    bounds = pairwise([-(2**63), *split_points, 2**63 - 1])
    return [
        rows.filter((arrival_micros > lower) & (arrival_micros <= upper))
        for lower, upper in bounds
    ]


def _await_audit_rejection(query: StreamingQuery) -> bool:
    """Await termination and return whether an audit rejected a commit. Re-raise other failures."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if Vetoed.__name__ not in str(error):
            raise
        return True
    return False


def stream_marker_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a landing folder as its files arrive and return the final control table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    landing = Folder(scratch_path(spark, "landing"))
    for files_df in instalments(
        read_table(spark, data_dir, LANDING_OBJECTS), "written_at", 2
    ):
        write_files(files_df, landing)
        watch_landing(warehouse, landing).awaitTermination()
    return warehouse.read(BATCH_CONTROL)


def stream_control_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-batch delivery counts. The second micro-batch fails once and is replayed."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    feed = Feed(spark, BATCH_CONTROL)
    control_df = read_table(spark, data_dir, BATCH_CONTROL)
    first_df, second_df, third_df = instalments(control_df, "source_loaded_at", 3)
    trackers.track_deliveries(feed.append(first_df), warehouse).awaitTermination()
    failing_warehouse = Warehouse(spark, warehouse.root, veto)
    _await_audit_rejection(
        trackers.track_deliveries(feed.append(second_df), failing_warehouse)
    )
    trackers.track_deliveries(feed.append(third_df), warehouse).awaitTermination()
    return warehouse.read(DELIVERY_REGISTER)


def stream_load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streaming raw loads with their expected record counts to see which are complete."""
    warehouse = create_scratch_warehouse(spark, data_dir, BATCH_LEDGER)
    raw_feed = Feed(spark, SOURCE_ROWS)
    control_feed = Feed(spark, BATCH_CONTROL)
    raw_df = read_table(spark, data_dir, SOURCE_ROWS).select(
        "batch_id", "source_loaded_at"
    )
    control_df = read_table(spark, data_dir, BATCH_CONTROL)
    split_tasks = (
        partial(instalments, df, "source_loaded_at", 2) for df in (raw_df, control_df)
    )
    for raw_chunk_df, control_chunk_df in zip(*run_concurrently(spark, *split_tasks)):
        streams = run_concurrently(
            spark,
            partial(raw_feed.append, raw_chunk_df),
            partial(control_feed.append, control_chunk_df),
        )
        trackers.track_loads(*streams, warehouse).awaitTermination()
    return trackers.get_unpublished_loads(warehouse)


def stream_population_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert provisional population figures as raw rows stream in."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, BATCH_CONTROL, DATASET_CATALOG
    )
    feed = Feed(spark, SOURCE_ROWS)
    for chunk_df in instalments(
        read_table(spark, data_dir, SOURCE_ROWS), "source_loaded_at", 2
    ):
        raw_df = feed.append(chunk_df.select(*trackers.POPULATION_COLUMNS))
        trackers.track_population(raw_df, warehouse).awaitTermination()
    return warehouse.read(PROVISIONAL_POPULATION)


def _load_weekly(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset], drill: bool = False
) -> Warehouse:
    """Run one load per week of deliveries. With ``drill``, fail the first run to write history."""
    history_tables = [dataset.history for dataset in datasets]
    warehouse = create_scratch_warehouse(
        spark,
        data_dir,
        DATASET_CATALOG,
        SOURCE_ROWS,
        BATCH_LEDGER,
        *history_tables,
        histories=history_tables,
    )

    def inject_failure(txn: Changes) -> None:
        if drill and txn.staged.keys() & history_tables:
            veto(txn)

    warehouse.audit = inject_failure
    feed = Feed(spark, BATCH_CONTROL)
    for deliveries_df in split_by_week(
        read_table(spark, data_dir, BATCH_CONTROL)
    ).values():
        control_df = feed.append(deliveries_df)
        while _await_audit_rejection(process_deliveries(control_df, warehouse)):
            drill = False
    return warehouse


def _read_weekly_verdicts(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(BATCH_DECISION_LOG).withColumn(
        "run_week", utc_week(F.col("source_loaded_at"))
    )


def stream_process_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches week by week as they arrive and return the latest decision for each."""
    decisions_df = _read_weekly_verdicts(_load_weekly(spark, data_dir, DATASETS))
    attempts = F.count("*").cast("int").alias("attempts")
    latest_df = max_row_per_key(
        decisions_df, ["batch_id"], ["run_week", *VERDICT_COLUMNS[1:]], attempts
    )
    return latest_df.select(*VERDICT_COLUMNS, "run_week", "attempts")


def stream_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge into the population history week by week, recovering from an injected run failure."""
    return _load_weekly(spark, data_dir, [POPULATION], drill=True).read(
        POPULATION.history
    )


def stream_late_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the releases that were quarantined because a newer one was already published."""
    warehouse = _load_weekly(spark, data_dir, datasets=())
    run_weeks_df = _read_weekly_verdicts(warehouse).select(
        "run_id", "batch_id", "run_week"
    )
    release_ts = F.col("source_release_ts")
    latest_published_ts = F.col("latest_published_release_ts")
    seconds_behind = seconds_between(release_ts, latest_published_ts).alias(
        "seconds_behind"
    )
    return (
        warehouse.read(QUARANTINE_LOG)
        .filter(F.col("reason") == OUT_OF_ORDER)
        .join(run_weeks_df, ["run_id", "batch_id"])
        .select(
            "run_week",
            "batch_id",
            "table_id",
            release_ts,
            latest_published_ts,
            seconds_behind,
        )
    )
