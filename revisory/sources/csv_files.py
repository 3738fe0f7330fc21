"""Strict CSV scan of the files listed in a DataFrame, with exact record numbers.

A load must reject an entire file if it has invalid UTF-8 or malformed quoting, and must number
the records of valid files. Spark's CSV reader does neither, and it reads each file in a single
task when fields may contain line breaks. This module splits large files into blocks instead.
A block alone does not show whether it starts inside a quoted field, so a first pass counts its
records for both quote states, a window over those counts resolves the actual state, and a
second pass reads the records.
"""

import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from revisory.session import materialize, repartition_for_parallelism
from revisory.settings import CSV_BLOCK_BYTES
from revisory.sources.csv_blocks import CsvBlock, count_records, iter_line_blocks
from revisory.sources.files import FILES_PER_BATCH, ROWS_PER_BATCH, apply_file_udf
from revisory.sources.folder import Folder

_RECORD_METADATA_FIELDS = {
    "path": pa.string(),
    "number": pa.int64(),
    "field_count": pa.int64(),
}
_BLOCKS_PER_TASK = 4
_BLOCK_STATS_TYPE = pa.struct({"started": pa.int64(), "ends_quoted": pa.int32()})


def scan_csv(files_df: DataFrame, folder: Folder, columns: Sequence[str]) -> DataFrame:
    """Read data records as strings from the ``(path, size_bytes)`` files in ``files_df``.

    Each record has its ``path``, its 1-based ``number`` excluding the header, its ``field_count``
    and its leading fields, named by ``columns``. Missing, empty and ``NULL`` fields become
    null. A malformed file produces a single row with only the path set. Records are never
    shuffled.
    """
    block_bytes = CSV_BLOCK_BYTES.of(files_df.sparkSession)
    schema = pa.schema(_RECORD_METADATA_FIELDS | dict.fromkeys(columns, pa.string()))

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_tables = [schema.empty_table()]
        row_count = 0
        for block_spec in (row for batch in batches for row in batch.to_pylist()):
            block = CsvBlock(
                folder, block_spec.pop("path"), block_spec.pop("start"), block_bytes
            )
            buffered_tables.append(block.read(schema, **block_spec))
            row_count += buffered_tables[-1].num_rows
            if row_count >= ROWS_PER_BATCH or len(buffered_tables) > FILES_PER_BATCH:
                yield from pa.concat_tables(
                    buffered_tables
                ).combine_chunks().to_batches(ROWS_PER_BATCH)
                buffered_tables = buffered_tables[:1]
                row_count = 0
        yield from pa.concat_tables(buffered_tables).combine_chunks().to_batches()

    total_bytes, max_file_bytes = files_df.agg(
        F.sum("size_bytes"), F.max("size_bytes")
    ).first()
    min_partitions = (total_bytes or 0) // (_BLOCKS_PER_TASK * CSV_BLOCK_BYTES.default)

    def scan_blocks(blocks_df: DataFrame) -> DataFrame:
        repartitioned_df = repartition_for_parallelism(
            blocks_df, "path", "start", at_least=min_partitions
        )
        return repartitioned_df.mapInArrow(read_blocks, from_arrow_schema(schema))

    large_files_df = files_df.filter(F.col("size_bytes") > block_bytes)
    small_files_df = files_df.filter(F.col("size_bytes") <= block_bytes).selectExpr(
        "path",
        "0L AS start",
        "0 AS quoted",
        "0L AS first_number",
        "bigint(NULL) AS started",
    )
    if (max_file_bytes or 0) <= block_bytes:
        records_df = scan_blocks(small_files_df)
    else:
        plan_df = materialize(
            _plan_blocks(large_files_df, folder, block_bytes, min_partitions)
        )
        records_df = scan_blocks(
            small_files_df.union(plan_df.filter("sound").select(small_files_df.columns))
        ).unionByName(
            plan_df.filter("NOT sound AND start = 0").select("path"),
            allowMissingColumns=True,
        )
    field_exprs = (
        f"IF({name} IN ('', 'NULL'), NULL, {name}) AS {name}" for name in columns
    )
    return records_df.filter("number IS DISTINCT FROM 0").selectExpr(
        *_RECORD_METADATA_FIELDS, *field_exprs
    )


def detect_csv_error(folder: Folder, path: Column | str) -> Column:
    """Return the file's rejection reason (BAD_UTF8 or UNCLOSED_QUOTE), or null if it is valid."""

    def detect_error(file_path: str) -> str | None:
        with io.BufferedReader(folder.open(file_path)) as file:
            return count_records(iter_line_blocks(file))[1]

    return apply_file_udf(detect_error, pa.string(), path)


def _plan_blocks(
    files_df: DataFrame, folder: Folder, block_bytes: int, min_partitions: int
) -> DataFrame:
    """Return one row per block with its initial quote state and the records that start in it."""

    def count_for_both_states(path: str, start: int) -> list[dict | None]:
        block = CsvBlock(folder, path, start, block_bytes)
        return [block.tally(quoted) for quoted in (0, 1)]

    blocks_df = files_df.selectExpr(
        "path", f"explode(sequence(0L, size_bytes - 1, {block_bytes})) start"
    )
    blocks_df = repartition_for_parallelism(
        blocks_df, "path", "start", at_least=min_partitions
    ).withColumn(
        "tally",
        apply_file_udf(
            count_for_both_states, pa.list_(_BLOCK_STATS_TYPE), "path", "start"
        ),
    )
    # Each block resets the quote state to a constant, preserves it, or flips it. An initial state
    # that fails to parse is ignored, since the file is rejected if that is the actual state.
    end_if_unquoted, end_if_quoted = (
        F.col("tally")[quoted]["ends_quoted"] for quoted in (0, 1)
    )
    reset_state = F.when(end_if_unquoted != end_if_quoted, None).otherwise(
        F.coalesce(end_if_unquoted, end_if_quoted)
    )
    file_window = Window.partitionBy("path")
    running_window = file_window.orderBy("start")
    flip_count = F.count_if(end_if_unquoted > end_if_quoted).over(running_window)
    base_state = F.last(reset_state - F.col("flips"), ignorenulls=True).over(
        running_window
    )
    return (
        blocks_df.withColumn("flips", flip_count)
        .withColumn(
            "ends_quoted", F.pmod(F.coalesce(base_state, F.lit(0)) + F.col("flips"), 2)
        )
        .withColumn(
            "quoted", F.lag("ends_quoted", default=0).over(running_window).cast("int")
        )
        .withColumn("started", F.expr("tally[quoted].started"))
        .withColumn(
            "first_number", F.sum("started").over(running_window) - F.col("started")
        )
        .withColumn("broken", F.bool_or(F.col("started").isNull()).over(file_window))
        .withColumn("unclosed", F.max_by("ends_quoted", "start").over(file_window) == 1)
        .withColumn("sound", F.expr("NOT (broken OR unclosed)"))
    )
