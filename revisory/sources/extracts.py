"""Sorted CSV extracts for dashboards, each with an index of its files."""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revisory.operators.ordering import Order, with_position_from_slices
from revisory.settings import EXTRACT_FILE_ROWS
from revisory.sources.folder import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PART_FILE_PATTERN = re.compile(r"/part-(?P<task>\d+)-[^/]*c(?P<file>\d+)\.csv$")
_FILE_INDEX_SCHEMA = (
    "extract string, file string, row_count bigint, key string, sha256 string"
)


@dataclass(frozen=True)
class Extract:
    """The CSV files in ``<folder>/<name>/``, which form one sorted table in file name order."""

    spark: SparkSession
    folder: Folder
    name: str
    schema: StructType
    key: Sequence[str]

    @classmethod
    def write(
        cls,
        df: DataFrame,
        folder: Folder,
        name: str,
        *,
        columns: Sequence[str],
        order: Order,
        key: Sequence[str],
    ) -> "Extract":
        """Sort ``df`` and write its range partitions in parallel, then write the file index."""
        spark = df.sparkSession
        sorted_df = df.orderBy(*order).select(*columns)
        extract = cls(spark, folder, name, sorted_df.schema, key)
        sorted_df.write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=EXTRACT_FILE_ROWS.of(spark)
        ).csv(extract.path)
        extract._order_names()
        file_stats = sorted(extract._measure().collect())
        lines = (json.dumps(row.asDict()).encode() + b"\n" for row in file_stats)
        folder.write_once(extract._register_file, lines)
        return extract

    @property
    def path(self) -> str:
        return f"{self.folder.uri}/{self.name}"

    @property
    def _register_file(self) -> str:
        return f"register/{self.name}.jsonl"

    def register(self) -> DataFrame:
        """Read the file index: each file's name, row count, key and SHA-256 at write time."""
        return self.spark.read.schema(_FILE_INDEX_SCHEMA).json(
            f"{self.folder.uri}/{self._register_file}"
        )

    def read(self) -> DataFrame:
        # Read only unquoted empty fields as null. By default, quoted empty strings are null too.
        null_sentinel = uuid.uuid4().hex
        reader = self.spark.read.schema(self.schema).options(**_CSV_OPTIONS)
        return reader.csv(
            self.path, multiLine=True, mode="FAILFAST", nullValue=null_sentinel
        )

    def read_in_order(self) -> DataFrame:
        """Read the records with their ``position`` in the extract."""
        file_stats = map(json.loads, self.folder.read(self._register_file).splitlines())
        # Each file has a bounded number of records and is read sequentially by a single task.
        file_window = Window.partitionBy("_slice").orderBy("_place")
        numbered_df = (
            self.read()
            .withColumn("_slice", F.col("_metadata.file_name"))
            .withColumn("_place", F.monotonically_increasing_id())
            .withColumn("_place", F.row_number().over(file_window))
        )
        row_counts = {stats["file"]: stats["row_count"] for stats in file_stats}
        return with_position_from_slices(numbered_df, row_counts, "position")

    def check_key(self) -> None:
        """Raise ValueError if the written files contain a duplicate key."""
        duplicate = self.read().groupBy(*self.key).count().filter("count > 1").first()
        if duplicate:
            raise ValueError(f"Extract {self.name} repeats a key: {duplicate.asDict()}")

    def _order_names(self) -> None:
        """Re-pad the part file names if counters overflow Spark's padding and break name order."""
        paths = sorted(entry.path for entry in self.folder.entries(self.name))
        part_matches = [
            match for path in paths if (match := _PART_FILE_PATTERN.search(path))
        ]
        counters = [(int(part["task"]), int(part["file"])) for part in part_matches]
        if counters != sorted(counters):
            for part, (task_id, file_number) in zip(part_matches, counters):
                self.folder.move(
                    part.string,
                    f"{self.name}/part-{task_id:010d}-{file_number:010d}.csv",
                )

    def _measure(self) -> DataFrame:
        file_name = F.col("_metadata.file_name").alias("file")
        binary_files_df = self.spark.read.format("binaryFile").load(self.path)
        return (
            binary_files_df.select(file_name, F.sha2("content", 256).alias("sha256"))
            .join(self.read().groupBy(file_name).count(), "file", "left")
            .select(
                F.lit(self.name).alias("extract"),
                "file",
                F.coalesce("count", F.lit(0)).alias("row_count"),
                F.lit(",".join(self.key)).alias("key"),
                "sha256",
            )
        )
