"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisory.session import get_parallelism
from revisory.settings import HOT_KEY_ROWS

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SKETCH_COUNTERS = 8_000


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the keys that have too many rows for one task. Falsy if there are none."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        return F.xxhash64(*self.columns).isin(*self.hashes)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> HotKeys:
    """Find hot keys with a fixed-size sketch, in one scan of the key columns and no row shuffle.

    The estimate only routes rows between two exact strategies, so sketch error cannot affect
    results. ``at_most`` is a known upper bound on rows per key, which may allow skipping the scan.
    """
    if at_most is not None and at_most <= HOT_KEY_ROWS.of(df.sparkSession):
        return HotKeys(tuple(keys))
    return count_with_hot_keys(df, keys)[1]


def count_with_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[int, HotKeys]:
    """Return the row count and the hot keys from a single scan."""
    threshold = HOT_KEY_ROWS.of(df.sparkSession)
    sketch = F.call_function(
        "approx_top_k", F.xxhash64(*keys), F.lit(_MAX_HOT_KEYS), F.lit(_SKETCH_COUNTERS)
    )
    row_count, top_keys = df.agg(F.count("*"), sketch).first()
    return row_count, HotKeys(
        tuple(keys),
        tuple(key_hash for key_hash, count in top_keys if count > threshold),
    )


def add_salt(
    df: DataFrame, lookup_df: DataFrame, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, replicating each hot key's lookup rows for every salt value."""
    num_salts = F.when(hot.matches(), get_parallelism(df.sparkSession)).otherwise(1)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), num_salts).cast("int")
    )
    return salted_df, lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    Rows with a hot key are spread across tasks by a hash of their content, and only the lookup
    rows for hot keys are replicated. Aggregate exact duplicates first, since they would get the
    same salt. Without hot keys this is a plain join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows")
    if hot is None:
        hot = find_hot_keys(df, on)
    if not hot:
        return df.join(lookup_df, list(on), how)
    salted_df, replicated_df = add_salt(df, lookup_df, hot)
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
