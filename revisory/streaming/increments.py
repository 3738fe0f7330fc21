"""Helpers for reading file streams and running a handler on each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revisory.sources.warehouse import Warehouse
from revisory.tables import Table


def read_parquet_stream(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Stream the rows of Parquet files as they are added to the folder at ``path``."""
    return spark.readStream.schema(table.schema).parquet(path)


def stream_table(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read an append-only table as a file stream, to catch up on it between loads.

    Uncommitted folders left by failed runs are skipped. Those of an in-progress run would be
    skipped too, so the stream requires exclusive access to the warehouse.
    """
    if table.key:
        raise ValueError(f"{table.name} is rewritten, so its rows do not form a feed")
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    table_path = f"{warehouse.root}/{table.name}"
    warehouse.folder.create(table.name)
    all_runs_df = spark.readStream.schema(f"{table.schema}, run string").parquet(
        table_path
    )
    df = all_runs_df.filter(F.col("run").isin(*snapshot.runs(table))).drop("run")
    for folder in snapshot.folders(table):
        parent, _, name = folder.rpartition("/")
        if parent != table_path:
            # Use a glob pattern, since a path registered by ``adopt`` may be a single file.
            df = df.unionByName(
                read_parquet_stream(spark, f"{parent}/{{{name}}}", table)
            )
    return df


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame], None],
    warehouse: Warehouse,
    checkpoint_name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` on each micro-batch.

    The query processes the available data and stops, unless given a ``trigger_interval`` such as
    ``"5 minutes"``. Its checkpoint is stored in the warehouse under ``checkpoint_name`` and
    advances only when the handler returns. A failed micro-batch is replayed, so the handler must
    be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda micro_batch_df, _: handler(micro_batch_df)
        )
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/{checkpoint_name}")
        .trigger(**trigger)
        .start()
    )
