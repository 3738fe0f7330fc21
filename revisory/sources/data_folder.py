"""Run jobs against a data folder, which contains one ``<table>.parquet`` per table.

A data folder is read-only. A job that modifies state works on a copy in the shared folder,
so every such query is a dry run of the real job.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from revisory.datasets import HISTORIES, LABOUR, POPULATION
from revisory.session import scratch_path
from revisory.sources.files import write_files
from revisory.sources.folder import Folder
from revisory.sources.warehouse import Warehouse
from revisory.tables import LANDING_OBJECTS, Table


def table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_histories(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the population and labour history tables."""
    return (
        read_table(spark, data_dir, POPULATION.history),
        read_table(spark, data_dir, LABOUR.history),
    )


class ScratchWarehouse(Warehouse):
    """A dry-run warehouse whose loads merge only the ``histories`` that the caller will read."""

    def __init__(self, spark: SparkSession, histories: Collection[Table] = HISTORIES):
        super().__init__(spark, scratch_path(spark, "warehouse"))
        self._histories = histories

    def keeps(self, history: Table) -> bool:
        return history in self._histories


def create_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    *tables: Table,
    histories: Collection[Table] = HISTORIES,
) -> Warehouse:
    """Create a temporary warehouse seeded with the given tables. All other tables are empty."""
    warehouse = ScratchWarehouse(spark, histories)
    warehouse.adopt({table: [table_path(data_dir, table)] for table in tables})
    return warehouse


def create_scratch_landing(
    spark: SparkSession, data_dir: str, files_table: Table = LANDING_OBJECTS
) -> Folder:
    """Create a temporary landing folder from the paths and contents in ``files_table``."""
    landing = Folder(scratch_path(spark, "landing"))
    write_files(read_table(spark, data_dir, files_table), landing)
    return landing
