"""The weekly job, from downloaded archives to the refreshed marts."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.datasets import HISTORIES
from revisory.functions.layout import DEFAULT_PREFIX
from revisory.functions.numbers import decimals_to_doubles
from revisory.plans.landing.acquire import acquire
from revisory.plans.load.ingest import process_landing
from revisory.plans.load.run import RunReport
from revisory.plans.marts.refresh import refresh_outlook, refresh_panel
from revisory.session import publish_view
from revisory.sources.data_folder import (
    read_table,
    create_scratch_landing,
    create_scratch_warehouse,
)
from revisory.sources.files import open_folder
from revisory.sources.folder import Folder
from revisory.sources.warehouse import Warehouse
from revisory.tables import (
    AREA_YEAR_PANEL,
    BATCH_LEDGER,
    DATASET_CATALOG,
    DOWNLOAD_LOG,
    REGIONAL_OUTLOOK,
    SOURCE_ARCHIVES,
)


class DownloadsFailedError(RuntimeError):
    """Raised when some downloads fail to land. The rest land, and all ``outcomes`` are logged."""

    def __init__(self, outcomes: DataFrame, failures: dict[str, int]):
        super().__init__(
            "Downloads failed: " + ", ".join(f"{n} {e}" for e, n in failures.items())
        )
        self.outcomes = outcomes


@dataclass(frozen=True)
class WeeklyReport:
    """The outcome of each download and the report of the subsequent load run."""

    downloads: DataFrame
    load: RunReport


def count_failures(outcomes_df: DataFrame) -> dict[str, int]:
    """Count failed downloads by error code."""
    return dict(
        sorted(outcomes_df.dropna(subset="error").groupBy("error").count().collect())
    )


def land_downloads(
    downloads: DataFrame,
    landing: Folder,
    warehouse: Warehouse,
    table_ids: Collection[str] | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Land the downloads and log each outcome, since failures are not recorded anywhere else."""
    outcomes_df = acquire(
        downloads, warehouse.read(DATASET_CATALOG), landing, table_ids, prefix
    )
    with warehouse.changes() as changes:
        log_df = outcomes_df.withColumn("landed_at", F.lit(changes.started_at))
        return changes.append(DOWNLOAD_LOG, log_df)


def run_acquisition(
    downloads: DataFrame,
    landing_root: str,
    warehouse_root: str,
    table_ids: Collection[str] | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Run the scheduled landing job: land downloads, log outcomes, then raise if any failed.

    Raises ``UnknownTables`` before any write, or ``DownloadsFailedError`` after all writes.
    """
    spark = downloads.sparkSession
    landing = open_folder(spark, landing_root)
    warehouse = Warehouse(spark, warehouse_root)
    outcomes_df = land_downloads(downloads, landing, warehouse, table_ids, prefix)
    if failures := count_failures(outcomes_df):
        raise DownloadsFailedError(outcomes_df, failures)
    return outcomes_df


def run_weekly(
    downloads: DataFrame,
    landing_root: str,
    warehouse_root: str,
    table_ids: Collection[str] | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> WeeklyReport:
    """Land the downloads, load all ready batches, and publish the panel and the outlook.

    Stages share no in-memory state: each discovers its work from the landing zone and the
    warehouse. The job is therefore safe to rerun after an interruption at any point, and a run
    with no new input changes no data. Failed downloads are reported and do not block other work.
    """
    spark = downloads.sparkSession
    landing = open_folder(spark, landing_root)
    warehouse = Warehouse(spark, warehouse_root)
    outcomes_df = land_downloads(downloads, landing, warehouse, table_ids, prefix)
    report = process_landing(warehouse, landing, prefix)
    refresh_panel(warehouse)
    refresh_outlook(warehouse)
    for mart in (AREA_YEAR_PANEL, REGIONAL_OUTLOOK):
        publish_view(warehouse.read(mart), mart.name)
    return WeeklyReport(outcomes_df, report)


def archives_to_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job end to end and return the refreshed regional outlook."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, DATASET_CATALOG, BATCH_LEDGER, *HISTORIES
    )
    downloads = read_table(spark, data_dir, SOURCE_ARCHIVES)
    run_weekly(downloads, create_scratch_landing(spark, data_dir).uri, warehouse.root)
    return decimals_to_doubles(warehouse.read(REGIONAL_OUTLOOK))
