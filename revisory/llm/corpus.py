"""Corpus table access and helpers shared by several operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.operators.ordering import top_n_per_group

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_CLASSES = 500


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand the fields of ``struct_col`` into columns, replacing any with the same name.

    The struct goes through ``explode`` so that it is evaluated once per row. Otherwise Spark would
    re-evaluate it for every downstream filter on one of its fields.
    """
    name = unused_column_name(df, "_record")
    exploded = df.withColumn(name, F.explode(F.array(struct_col)))
    return (
        exploded.drop(*exploded.schema[name].dataType.names)
        .select("*", f"{name}.*")
        .drop(name)
    )


def max_rows_per_key(df: DataFrame, key: str) -> int:
    """Return the maximum row count for any single value of ``key``."""
    return df.groupBy(key).count().agg(F.max("count")).first()[0] or 0


def sample_per_label(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows per ``label``, using a hash for determinism.

    Rows are downsampled map-side, so only about twice the sample size is shuffled.
    """
    hashed = df.withColumn("draw", F.xxhash64(*df.columns) / 2.0**64 + 0.5)
    counts = (
        hashed.groupBy("label")
        .agg(F.approx_count_distinct("draw"))
        .take(_MAX_CLASSES + 1)
    )
    if len(counts) > _MAX_CLASSES:
        raise ValueError(f"A classifier can learn at most {_MAX_CLASSES} labels")
    if not counts:
        return df
    fractions = F.create_map(
        *(F.lit(x) for label, n in counts for x in (label, 2 * limit / n))
    )
    sampled = hashed.filter(F.col("draw") <= fractions[F.col("label")]).distinct()
    return top_n_per_group(sampled, ["label"], ["draw"], limit).select(df.columns)


def slice_by_budget(
    array: pa.Array, sizes: pa.Array, budget: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices whose ``sizes`` sum to about ``budget``, to bound task memory."""
    offsets = np.cumsum(sizes.to_numpy(), dtype=np.int64) - sizes.to_numpy()
    starts = np.unique(offsets // budget, return_index=True)[1]
    for start, end in zip(starts, [*starts[1:], len(array)]):
        yield array[start:end]
