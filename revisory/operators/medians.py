"""Exact medians of groups that are too large to sort or hold in one task."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revisory.functions.numbers import lookup

# The sketch's rank error is at most n / _PERCENTILE_ACCURACY. The margin allows three times that.
_PERCENTILE_ACCURACY = 10_000
_PERCENTILE_MARGIN = 3 / _PERCENTILE_ACCURACY


def exact_medians(
    df: DataFrame, columns: Sequence[str], by: str
) -> dict[str, dict[object, Decimal | float | None]]:
    """Return ``{column: {group: median}}`` for a few groups of any size, such as years.

    Nulls are ignored and two middle values are averaged. Spark's built-in ``median`` collects
    every distinct value of a group in one task. To avoid that, a quantile sketch first finds
    bounds around the median, and all values are clamped to them. This preserves the median while
    leaving at most one value in a thousand distinct. The second pass is skipped if the bounds
    already determine the median.
    """
    percentiles = [0.5 - _PERCENTILE_MARGIN, 0.5 + _PERCENTILE_MARGIN]
    sketches = (
        F.struct(
            F.count(name), F.percentile_approx(name, percentiles, _PERCENTILE_ACCURACY)
        ).alias(name)
        for name in columns
    )
    medians = {name: {} for name in columns}
    unresolved = {}
    for row in df.groupBy(by).agg(*sketches).collect():
        for name in columns:
            count, bounds = row[name]
            if count == 0:
                medians[name][row[by]] = None
            elif bounds[0] == bounds[1] or count * _PERCENTILE_MARGIN < 0.5:
                # With a margin below half a rank, the bounds are exactly the two middle values.
                medians[name][row[by]] = sum(bounds) / 2
            else:
                unresolved.setdefault(name, {})[row[by]] = bounds

    if unresolved:
        median_exprs = (
            _clamped_median(df, name, by, group_bounds)
            for name, group_bounds in unresolved.items()
        )
        for row in df.groupBy(by).agg(*median_exprs).collect():
            for name, group_bounds in unresolved.items():
                if row[by] in group_bounds:
                    medians[name][row[by]] = row[name]
    return medians


def _clamped_median(df: DataFrame, name: str, by: str, group_bounds: dict) -> Column:
    low = lookup(
        {group: bounds[0] for group, bounds in group_bounds.items()}, F.col(by)
    )
    high = lookup(
        {group: bounds[1] for group, bounds in group_bounds.items()}, F.col(by)
    )
    value = F.col(name)
    is_included = value.isNotNull() & low.isNotNull()
    median = F.median(F.when(is_included, F.least(F.greatest(value, low), high)))
    data_type = df.schema[name].dataType
    if isinstance(data_type, DecimalType):
        median = median.cast(DecimalType(38, data_type.scale + 1))
    return median.alias(name)
