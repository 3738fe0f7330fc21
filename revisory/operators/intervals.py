"""An overlap join of validity intervals whose cost scales with the size of its output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisory.operators.skew import find_hot_keys, salted_join

# Sentinel for an open-ended interval, in microseconds. Far larger than any real timestamp.
_OPEN_END_MICROS = 1 << 59
# Time grid cells are 16 times wider at each successive level.
_BITS_PER_LEVEL = 4


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    start: str = "valid_from_ts",
    end: str = "valid_to_ts",
) -> DataFrame:
    """Join rows with equal ``keys`` whose half-open intervals overlap for a positive duration.

    The result has the keys, the intersection of the intervals, and the remaining columns of both
    sides, whose names must differ. A null end means the interval is open-ended.

    Joining on the keys alone would produce a cross product of each key's versions. However, two
    intervals overlap exactly when the later start lies inside the other interval. Each interval
    is therefore indexed by the one or two cells it touches in a time grid sized to its length,
    and each start probes its own cell at every grid level in use.
    """
    keys = list(keys)
    intervals = _normalize_intervals(left, "left", keys, start, end).unionByName(
        _normalize_intervals(right, "right", keys, start, end), allowMissingColumns=True
    )
    levels, row_count = intervals.agg(F.collect_set("level"), F.count("*")).first()
    join_keys = [*keys, "side", "level", "cell"]

    def interval_struct(name: str) -> Column:
        return F.struct("since", "until", "left", "right").alias(name)

    indexed = intervals.withColumn(
        "cell",
        F.expr(
            "explode(sequence(shiftright(since, level), shiftright(until - 1, level)))"
        ),
    ).select(*join_keys, interval_struct("earlier"))
    probes = (
        intervals.withColumn("level", F.explode(F.lit(levels).cast("array<int>")))
        .withColumn("cell", F.expr("shiftright(since, level)"))
        .withColumn("side", F.expr("IF(side = 'left', 'right', 'left')"))
        .select(*join_keys, interval_struct("later"))
    )
    pairs = salted_join(
        probes,
        indexed,
        join_keys,
        hot=find_hot_keys(probes, join_keys, at_most=row_count),
    ).filter(
        # Intervals with the same start match in both directions, so keep one to avoid duplicates.
        "later.since < earlier.until"
        " AND (later.since > earlier.since OR later.since = earlier.since AND side = 'left')"
    )
    return pairs.select(
        *keys,
        F.timestamp_micros("later.since").alias(start),
        F.timestamp_micros(
            F.nullif(F.least("later.until", "earlier.until"), F.lit(_OPEN_END_MICROS))
        ).alias(end),
        F.coalesce("later.left", "earlier.left").alias("left"),
        F.coalesce("later.right", "earlier.right").alias("right"),
    ).select(*keys, start, end, "left.*", "right.*")


def _normalize_intervals(
    df: DataFrame, side: str, keys: list[str], start: str, end: str
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, start, end)]
    length_bits = F.length(F.bin(F.col("until") - F.col("since")))
    return (
        df.select(
            *keys,
            F.lit(side).alias("side"),
            F.unix_micros(start).alias("since"),
            F.coalesce(F.unix_micros(end), F.lit(_OPEN_END_MICROS)).alias("until"),
            F.struct(*value_columns).alias(side),
        )
        .filter("until > since")
        .withColumn(
            "level",
            (F.ceil(length_bits / _BITS_PER_LEVEL) * _BITS_PER_LEVEL).cast("int"),
        )
    )
