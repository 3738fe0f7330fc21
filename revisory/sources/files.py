"""List, read and write individual files on executors, with one DataFrame row per file.

Spark's file sources are unsuitable for a landing folder. They skip names that start with an
underscore (such as ready markers), omit empty files, need the full list of paths in one
process, and give no control over output file names.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from revisory.session import qualify_path, repartition_for_parallelism
from revisory.sources.folder import FileEntry, Folder

ROWS_PER_BATCH = 10_000
FILES_PER_BATCH = 500

_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(FILES_PER_BATCH),
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "written_at": pa.timestamp("us", "UTC"),
    }
)


def open_folder(spark: SparkSession, path: str) -> Folder:
    return Folder(qualify_path(spark, path))


@contextmanager
def sole_writer(spark: SparkSession, folder: Folder) -> Iterator[None]:
    """Hold an exclusive write lock on a folder whose store lacks atomic create-if-absent.

    The lock is a file that the Hadoop client creates only if it does not exist. A killed job
    leaves a stale lock, which an operator must remove.
    """
    if folder.is_mounted:
        yield
        return
    lock_path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.uri}/_WRITER.lock")
    filesystem = lock_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not filesystem.createNewFile(lock_path):
        raise FileExistsError(
            f"Another job is writing here. If it has died, remove {lock_path}"
        )
    try:
        yield
    finally:
        filesystem.delete(lock_path, False)


@contextmanager
def few_files_at_once(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size for queries in which each row represents a file.

    By default a Python worker holds the contents of 10,000 files at once and retains that memory.
    """
    previous_conf = {key: spark.conf.get(key, None) for key in _SMALL_ARROW_BATCH_CONF}
    for key, value in _SMALL_ARROW_BATCH_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            elif value != _SMALL_ARROW_BATCH_CONF[key]:
                spark.conf.set(key, value)


def apply_file_udf(
    action: Callable, return_type: pa.DataType, *args: Column | str
) -> Column:
    """Apply ``action`` to each row as a UDF, returning null where the first argument is null."""

    def apply(*columns: pa.Array) -> pa.Array:
        rows = ([scalar.as_py() for scalar in row] for row in zip(*columns))
        return pa.array(
            [None if row[0] is None else action(*row) for row in rows], return_type
        )

    # Non-deterministic, so that the optimizer neither repeats the call nor moves it past a filter.
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(*args)


def file_size(folder: Folder, path: Column | str) -> Column:
    """Return the size in bytes. Null for a missing file, as in the next two functions."""
    return apply_file_udf(folder.size, pa.int64(), path)


def file_content(folder: Folder, path: Column | str) -> Column:
    return apply_file_udf(folder.read, pa.binary(), path)


def file_sha256(folder: Folder, path: Column | str) -> Column:
    return apply_file_udf(folder.sha256, pa.string(), path)


def write_file(folder: Folder, path: Column | str, content: Column | str) -> Column:
    """Write the file if it does not exist, returning true where this evaluation created it."""
    return apply_file_udf(
        lambda file_path, data: folder.write_once(file_path, [data]),
        pa.bool_(),
        path,
        content,
    )


def claim_file(folder: Folder, path: Column | str, content: Column | str) -> Column:
    """Write like :func:`write_file`, returning true for the concurrent writer that succeeded.

    A retried task may find the file its failed attempt wrote, so identical bytes count as success.
    """

    def claim(file_path: str, data: bytes) -> bool:
        is_retry = TaskContext.get().attemptNumber() > 0
        return folder.write_once(file_path, [data]) or (
            is_retry and folder.read(file_path) == data
        )

    return apply_file_udf(claim, pa.bool_(), path, content)


def write_files(files_df: DataFrame, folder: Folder) -> int:
    """Write ``(path, content)`` rows as files, skipping existing ones. Return the number written.

    The contents are shuffled only if there are too few input files to use the whole cluster.
    """
    if (
        len(files_df.inputFiles())
        < files_df.sparkSession.sparkContext.defaultParallelism
    ):
        files_df = repartition_for_parallelism(files_df, "path")
    results_df = files_df.select(write_file(folder, "path", "content").alias("new"))
    with few_files_at_once(files_df.sparkSession):
        return results_df.agg(F.count_if("new")).first()[0]


def iter_entry_batches(entries: Iterable[FileEntry]) -> Iterator[pa.RecordBatch]:
    for batch in batched(entries, ROWS_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*batch)], schema=ENTRY_SCHEMA
        )


def list_top_entries(folder: Folder, depth: int = 2) -> list[FileEntry]:
    """List the entries ``depth`` levels down, which seed a distributed listing and must be few.

    At depth 2, a landing folder has at most one folder per dataset.
    """
    entries = [FileEntry("")]
    for _ in range(depth):
        entries = [
            entry
            for parent in entries
            for entry in ([parent] if parent.is_file else folder.entries(parent.path))
        ]
    return entries


def iter_shallow_entries(folder: Folder, entry: FileEntry) -> Iterator[FileEntry]:
    """Yield the files at or under ``entry``, leaving partitions like ``batch_id=7`` unexpanded."""
    if entry.is_file or "=" in entry.path.rpartition("/")[2]:
        yield entry
    else:
        for child in folder.children(entry.path):
            yield from iter_shallow_entries(folder, child)


def _expand_folders(
    entries_df: DataFrame, list_entries: Callable[[str], Iterable[FileEntry]]
) -> DataFrame:
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid())
            folder_paths = batch.filter(batch["size_bytes"].is_null())[
                "path"
            ].to_pylist()
            children = (entry for path in folder_paths for entry in list_entries(path))
            yield from (
                child_batch.cast(batch.schema)
                for child_batch in iter_entry_batches(children)
            )

    return entries_df.mapInArrow(expand, from_arrow_schema(ENTRY_SCHEMA))


def list_shallow_entries(
    spark: SparkSession, folder: Folder, depth: int = 2
) -> DataFrame:
    """List the batch folders at any depth, without their contents, and the files outside them."""
    top_entries = pa.Table.from_batches(
        iter_entry_batches(list_top_entries(folder, depth)), ENTRY_SCHEMA
    )
    entries_df = spark.createDataFrame(top_entries)
    return _expand_folders(
        entries_df, lambda path: iter_shallow_entries(folder, FileEntry(path))
    )


def list_files_below(entries_df: DataFrame, folder: Folder) -> DataFrame:
    """List all files in or under ``entries_df``, distributing its folders across the cluster."""
    expanded_df = _expand_folders(
        repartition_for_parallelism(entries_df, "path"),
        lambda path: folder.entries(path, True),
    )
    return expanded_df.filter("size_bytes IS NOT NULL")


def list_files(spark: SparkSession, folder: Folder, depth: int = 2) -> DataFrame:
    """List every file as ``(path, size_bytes, written_at)``, using executors below ``depth``."""
    return list_files_below(list_shallow_entries(spark, folder, depth), folder)
