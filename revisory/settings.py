"""Tuning settings read from the Spark session. They affect execution strategy, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are treated as skewed and split across tasks in joins and windows.
HOT_KEY_ROWS = Setting("spark.revisory.hotKeyRows", 100_000)

# Target number of rows each task sorts or aggregates when records are compared by key.
TASK_ROWS = Setting("spark.revisory.taskRows", 500_000)

# Maximum number of batch ids (25 characters each) that a load run may broadcast.
BROADCAST_BATCHES = Setting("spark.revisory.broadcastBatches", 1_000_000)

# CSV files larger than this are split into blocks of this size and read in parallel.
CSV_BLOCK_BYTES = Setting("spark.revisory.csvBlockBytes", 32 * 1024 * 1024)

# Maximum number of records per file in a CSV extract.
EXTRACT_FILE_ROWS = Setting("spark.revisory.extractFileRows", 1_000_000)
