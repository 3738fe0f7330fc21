"""Reducing shuffle size with Bloom filter pruning and compression-friendly partitioning."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisory.operators.skew import count_with_hot_keys
from revisory.settings import TASK_ROWS

BUCKET_COLUMN = "_bundle"

_BLOOM_FILTER_WORDS = 1 << 18


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition so windows and aggregates by ``BUCKET_COLUMN`` and ``keys`` need no new shuffle.

    Rows that share the first key column, such as one area's figures, are co-located so that their
    repeated strings compress well. Only skewed groups are distributed by the full key. The
    partition count scales with the row count, so memory per task does not grow with the table.
    ``df`` is scanned twice.
    """
    spark = df.sparkSession
    row_count, hot = count_with_hot_keys(df, keys[:1])
    bucket = F.hash(keys[0])
    if hot:
        bucket = F.when(hot.matches(), F.hash(*keys)).otherwise(bucket)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(row_count / TASK_ROWS.of(spark))
    )
    return df.withColumn(BUCKET_COLUMN, bucket).repartition(
        num_partitions, BUCKET_COLUMN
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup_df`` and the rest.

    The lookup keys are broadcast as a Bloom filter of bounded size. The first DataFrame may
    contain false positives, but the second never contains a match. Key types must be the same
    on both sides.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 6), {_BLOOM_FILTER_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int({hash_sql} & 63))")
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(might_match).select(df.columns), joined.filter(
        ~might_match
    ).select(df.columns)
