"""Exact k nearest neighbours in two dimensions, without comparing all pairs.

1. Items with the same coordinates are pruned to the k + 1 with the smallest ids, since the rest
   can never be selected as a neighbour.
2. Adjacent items on a Z-order curve give each point a search radius that is guaranteed to contain
   k other items.
3. Each point searches that radius in a grid with a similar cell size, so that both dense and
   sparse regions yield few candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisory.operators.ordering import (
    split_into_overlapping_chunks,
    top_n_per_group,
    with_position,
)
from revisory.operators.skew import find_hot_keys, salted_join
from revisory.session import materialize

# Grid coordinates are 31-bit integers in steps of 0.001. Out-of-range points are clamped to the
# edge, which only brings them closer together, so no neighbour can be missed.
_GRID_STEPS_PER_UNIT = 1_000
_GRID_BITS = 31
# Squared distances can overflow any decimal type, so they are stored as three limbs in this base.
_LIMB_BASE = 10**16


def nearest_neighbours(items: DataFrame, k: int) -> DataFrame:
    """Return ``(id, position, neighbour, distance)`` for ``items`` with columns ``(id, x, y)``.

    Coordinates are non-null decimals of up to 29 digits and three decimal places. Distances are
    compared exactly, and ties are broken by the smaller id.
    """
    points = top_n_per_group(items, ["x", "y"], ["id"], k + 1).select(
        "id",
        "x",
        "y",
        _to_grid_coordinate("x"),
        _to_grid_coordinate("y"),
        (F.col("position") == 1).alias("leads"),
    )
    points = materialize(_with_search_radius(points, k))
    nearest = top_n_per_group(
        _find_pairs_within_radius(points), ["x", "y"], ["squared", "id"], k + 1
    )
    nearest_by_point = nearest.groupBy("x", "y").agg(
        F.sort_array(F.collect_list(F.struct("position", "id", "distance"))).alias(
            "nearest"
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda other: other["id"] != F.col("id")), 1, k
    )
    return (
        salted_join(items, nearest_by_point, ["x", "y"])
        .select("id", F.posexplode(neighbours).alias("index", "other"))
        .selectExpr(
            "id", "index + 1 AS position", "other.id AS neighbour", "other.distance"
        )
    )


def _to_grid_coordinate(axis: str) -> Column:
    offset = 1 << (_GRID_BITS - 1)
    steps = F.least(
        F.greatest(F.col(axis) * _GRID_STEPS_PER_UNIT, F.lit(-offset)),
        F.lit(offset - 1),
    )
    return (steps.cast("bigint") + offset).alias(f"grid_{axis}")


def _distance_to(other: Column) -> Column:
    return F.hypot(F.col("x") - other["x"], F.col("y") - other["y"])


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add a ``radius`` containing k other points, its ``reach`` in grid steps and its ``level``."""
    # Parsing binary digits as base 4 puts a zero between the bits, so x and y can be interleaved.
    z_order = F.expr(
        "2 * bigint(conv(bin(grid_x), 4, 10)) + bigint(conv(bin(grid_y), 4, 10))"
    )
    numbered = with_position(
        points.withColumn("curve", z_order), ["curve", "x", "y", "id"], "place"
    )
    window = Window.partitionBy("_stretch").orderBy("place").rowsBetween(-k, k)
    distances = F.sort_array(F.transform("close_by", _distance_to))
    radius = F.coalesce(F.get(distances, k) * (1 + 1e-9), F.lit(float("inf")))
    radius_steps = F.ceil(
        F.least(F.col("radius") * _GRID_STEPS_PER_UNIT, F.lit(float(1 << _GRID_BITS)))
    )
    return (
        split_into_overlapping_chunks(numbered, "place", k)
        .withColumn("close_by", F.collect_list(F.struct("x", "y")).over(window))
        .filter("_owns")
        .select(*points.columns, radius.alias("radius"))
        .withColumn("reach", radius_steps)
        .withColumn("level", F.length(F.bin("reach")))
    )


def _find_pairs_within_radius(points: DataFrame) -> DataFrame:
    """Pair each distinct location with the points in its radius, with exact squared distances."""
    levels, row_count = points.agg(F.collect_set("level"), F.count("*")).first()
    cell_keys = ["level", "cell_x", "cell_y"]

    probes = points.filter("leads")
    for axis in "xy":
        low, high = (f"shiftright(grid_{axis} {sign} reach, level)" for sign in "-+")
        probes = probes.withColumn(
            f"cell_{axis}", F.expr(f"explode(sequence({low}, {high}))")
        )
    indexed = points.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    ).selectExpr(
        "level",
        "shiftright(grid_x, level) AS cell_x",
        "shiftright(grid_y, level) AS cell_y",
        "struct(id, x, y) AS other",
    )
    hot_cells = find_hot_keys(indexed, cell_keys, at_most=row_count)
    candidates = salted_join(
        indexed, probes.select(*cell_keys, "x", "y", "radius"), cell_keys, hot=hot_cells
    )

    within_radius = candidates.filter(_distance_to(F.col("other")) <= F.col("radius"))
    return _with_distance(within_radius).select(
        "x", "y", "other.id", "squared", "distance"
    )


def _with_distance(pairs: DataFrame) -> DataFrame:
    """Add the ``distance`` to ``other`` and its exact square, computed by long multiplication."""
    delta_exprs = (
        f"CAST(abs(CAST({axis} - other.{axis} AS decimal(33,3))) * {_GRID_STEPS_PER_UNIT} AS decimal(33,0))"
        f" AS gap_{axis}"
        for axis in "xy"
    )
    limb_exprs = (
        f"CAST(gap_{axis} {operation} {_LIMB_BASE} AS decimal(17,0)) AS {limb}_{axis}"
        for axis in "xy"
        for operation, limb in (("DIV", "high"), ("%", "low"))
    )
    return (
        pairs.selectExpr("*", *delta_exprs)
        .selectExpr("*", *limb_exprs)
        .selectExpr("*", "low_x * low_x + low_y * low_y AS ones")
        .selectExpr(
            "*",
            f"2 * (high_x * low_x + high_y * low_y) + ones DIV {_LIMB_BASE} AS middle",
        )
        .selectExpr(
            "*",
            f"struct(high_x * high_x + high_y * high_y + middle DIV {_LIMB_BASE} AS high,"
            f" middle % {_LIMB_BASE} AS middle, ones % {_LIMB_BASE} AS low) AS squared",
        )
        .selectExpr(
            "*",
            f"sqrt((double(squared.high) * {_LIMB_BASE} + squared.middle) * {_LIMB_BASE} + squared.low)"
            f" / {_GRID_STEPS_PER_UNIT} AS distance",
        )
    )
