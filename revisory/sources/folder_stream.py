"""A streaming source that lists a folder, including files that Spark's file source ignores."""

import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from revisory.sources.files import (
    ENTRY_SCHEMA,
    iter_entry_batches,
    iter_shallow_entries,
    list_top_entries,
)
from revisory.sources.folder import Folder


class _FolderStreamReader(DataSourceStreamReader):
    def __init__(self, folder: Folder):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"scanned_at": 0}

    def latestOffset(self) -> dict:
        return {"scanned_at": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(entry) for entry in list_top_entries(self.folder) or [None]
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        entry = partition.value
        return iter_entry_batches(
            iter_shallow_entries(self.folder, entry) if entry else ()
        )


class _FolderDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "revisory_folder_scan"

    def schema(self) -> StructType:
        return from_arrow_schema(ENTRY_SCHEMA)

    def streamReader(self, schema: StructType) -> _FolderStreamReader:
        return _FolderStreamReader(Folder(self.options["uri"]))


def stream_folder_listing(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return a stream in which each micro-batch is a full ``list_shallow_entries`` snapshot.

    Modification times cannot identify new files, since a file may arrive long after it was
    written. The consumer joins the listing against its own table of previously seen files.
    """
    spark.dataSource.register(_FolderDataSource)
    return (
        spark.readStream.format(_FolderDataSource.name())
        .option("uri", folder.uri)
        .load()
    )
