"""Row numbering, ranking and lag/lead without sorting a whole table or key in one task."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from revisory.operators.skew import HotKeys, find_hot_keys, salted_join
from revisory.session import materialize, get_parallelism
from revisory.settings import HOT_KEY_ROWS

type Order = Sequence[Column | str]

# monotonically_increasing_id() stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1
_CHUNK_ROWS = 4_096


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the greatest row per key, comparing ``columns`` in order with nulls lowest.

    Partial aggregation means each task shuffles one candidate per key, however large the key is.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*columns)).alias("_greatest"), *aggregates)
        .select("*", "_greatest.*")
        .drop("_greatest")
    )


def with_position_from_slices(
    df: DataFrame, row_counts: Mapping, name: str
) -> DataFrame:
    """Convert each row's number within its ``_slice``, held in ``_place``, to a global row number.

    ``row_counts`` maps each slice, which is a partition or a file, to its row count. Slices are
    numbered in ascending order.
    """
    if len(row_counts) > 1:
        slice_ids = sorted(row_counts)
        starts = accumulate((row_counts[slice_id] for slice_id in slice_ids), initial=0)
        offset_rows = [
            {"_slice": slice_id, "_start": start}
            for slice_id, start in zip(slice_ids, starts)
        ]
        schema = f"array<struct<_slice: {dict(df.dtypes)['_slice']}, _start: bigint>>"
        offsets = df.sparkSession.range(1, numPartitions=1).select(
            F.inline(F.from_json(F.lit(json.dumps(offset_rows)), schema))
        )
        df = df.join(F.broadcast(offsets), "_slice")
        df = df.withColumn("_place", F.col("_start") + F.col("_place"))
    return df.select(F.col("_place").cast("bigint").alias(name), "*").drop(
        "_slice", "_place", "_start"
    )


def with_position(df: DataFrame, order: Order, name: str = "position") -> DataFrame:
    """Number all rows from 1 in ``order`` by sorting range partitions and adding their offsets."""
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
                + 1,
            }
        )
    )
    return with_position_from_slices(
        partitioned, dict(partitioned.groupBy("_slice").count().collect()), name
    )


def top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows with their ``position``. Only those rows reach the final task."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their ``position``.

    Up to the window group limit threshold, Spark limits each group to ``n`` rows per task before
    the shuffle. For larger ``n``, a first pass over salted subgroups does the same.
    """
    spark = df.sparkSession

    def limit_per_group(input_df: DataFrame, *salt_columns: Column) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*group_keys, *salt_columns).orderBy(*order)
        )
        return input_df.withColumn("position", position).filter(F.col("position") <= n)

    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df, F.pmod(F.xxhash64(*df.columns), F.lit(get_parallelism(spark)))
        )
    return limit_per_group(df)


def split_into_overlapping_chunks(
    df: DataFrame, position_column: str, overlap: int
) -> DataFrame:
    """Split numbered rows into small chunks, each padded with ``overlap`` rows on either side.

    ``_stretch`` is the chunk ID, and ``_owns`` is false for the padding rows. For all other rows,
    a window partitioned by ``_stretch`` matches a global window up to ``overlap`` rows away.
    """
    chunk_size = min(HOT_KEY_ROWS.of(df.sparkSession), _CHUNK_ROWS)

    def chunk_id(offset: int) -> Column:
        return F.floor((F.col(position_column) + offset) / chunk_size)

    chunked = df.withColumn(
        "_stretch", F.explode(F.sequence(chunk_id(-overlap), chunk_id(overlap)))
    )
    return chunked.withColumn("_owns", F.col("_stretch") == chunk_id(0))


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    number: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``lag``, ``lead`` and ``row_number`` over keys of any size.

    Adds ``previous_<column>`` and ``next_<column>`` for the given columns, and the row number
    within each key as the column named by ``number``. Regular keys use a plain window. Hot keys
    are range-partitioned and sorted across the cluster, then windowed in small chunks.
    """

    def lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            **{f"previous_{name}": F.lag(name).over(window) for name in previous},
            **{f"next_{name}": F.lead(name).over(window) for name in following},
        }

    if hot is None:
        hot = find_hot_keys(df, keys)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    numbering = (
        {number: F.row_number().over(key_window).cast("bigint")} if number else {}
    )
    regular_df = df.filter(~hot.matches()) if hot else df
    regular_df = regular_df.withColumns(lag_lead_columns(key_window) | numbering)
    if not hot:
        return regular_df

    hot_df = with_position(df.filter(hot.matches()), [*keys, *order], "_position")
    if number:
        hot_df = hot_df.withColumn("_key", F.struct(*keys))
        first_positions = hot_df.groupBy("_key").agg(F.min("_position").alias("_first"))
        hot_df = salted_join(hot_df, first_positions, ["_key"])
        hot_df = hot_df.withColumn(number, F.col("_position") - F.col("_first") + 1)
    chunk_window = Window.partitionBy(*keys, "_stretch").orderBy("_position")
    windowed_df = (
        split_into_overlapping_chunks(hot_df, "_position", 1)
        .withColumns(lag_lead_columns(chunk_window))
        .filter("_owns")
    )
    return regular_df.union(windowed_df.select(regular_df.columns))
