"""Streaming jobs that load batches as their ready markers arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revisory.datasets import DATASETS
from revisory.functions.layout import DEFAULT_PREFIX
from revisory.functions.times import utc_week
from revisory.plans.load.control import find_pending
from revisory.plans.load.ingest import ingest_markers, load_raw
from revisory.plans.load.raw_table import write_raw_summary
from revisory.plans.load.run import process_batches
from revisory.session import materialize
from revisory.sources.folder import Folder
from revisory.sources.folder_stream import stream_folder_listing
from revisory.sources.warehouse import Warehouse
from revisory.streaming.increments import start_foreach_batch
from revisory.tables import BATCH_CONTROL, BATCH_LEDGER, SOURCE_ROWS


def watch_landing(
    warehouse: Warehouse,
    landing: Folder,
    process_pending: bool = False,
    prefix: str = DEFAULT_PREFIX,
    trigger_interval: str | None = None,
    decompress: bool = False,
) -> StreamingQuery:
    """Append each new ready marker to the control table, exactly once.

    A batch is not visible until its marker arrives. With ``process_pending``, also start a load
    run whenever batches are pending.
    """

    def ingest_micro_batch(listing_df: DataFrame) -> None:
        ingest_markers(warehouse, landing, listing_df, decompress)
        snapshot = warehouse.snapshot()
        if (
            process_pending
            and find_pending(
                snapshot.read(BATCH_CONTROL), snapshot.read(BATCH_LEDGER)
            ).head()
        ):
            load_raw(warehouse, landing, prefix, decompress)
            process_batches(warehouse, prefix=prefix)

    return start_foreach_batch(
        stream_folder_listing(warehouse.spark, landing),
        ingest_micro_batch,
        warehouse,
        "markers",
        trigger_interval,
    )


def split_by_week(deliveries_df: DataFrame) -> dict[date, DataFrame]:
    """Split deliveries by UTC week in chronological order, omitting empty weeks."""
    week_col = utc_week(F.col("source_loaded_at"))
    week_starts = sorted(deliveries_df.agg(F.collect_set(week_col)).first()[0])
    return {
        week_start: deliveries_df.filter(week_col == week_start)
        for week_start in week_starts
    }


def process_deliveries(
    control_df: DataFrame,
    warehouse: Warehouse,
    prefix: str = DEFAULT_PREFIX,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a load run whenever deliveries arrive on the ``control_df`` stream.

    A backlog is processed in one run per week of deliveries, so an outage does not change which
    releases count as late. The ledger records the last delivery evaluated, so a micro-batch
    replayed after a failure skips the batches that were already processed.
    """

    def process_micro_batch(micro_batch_df: DataFrame) -> None:
        for deliveries_df in split_by_week(
            materialize(micro_batch_df, warehouse.spark)
        ).values():
            # A raw table written in a single commit has no separate loads for a run to skip.
            if warehouse.snapshot().version(SOURCE_ROWS) == 1:
                write_raw_summary(
                    warehouse, [d for d in DATASETS if warehouse.keeps(d.history)]
                )
            process_batches(warehouse, deliveries_df, prefix)

    return start_foreach_batch(
        control_df, process_micro_batch, warehouse, "load", trigger_interval
    )
