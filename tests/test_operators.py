"""Compare operators with brute-force results on skewed data (one key has about 1/3 of the rows)."""

import statistics
from decimal import Decimal
from itertools import groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revisory.datasets import POPULATION
from revisory.operators import ordering, versions
from revisory.operators.components import connected_components
from revisory.operators.intervals import overlap_join
from revisory.operators.medians import exact_medians
from revisory.operators.neighbours import nearest_neighbours
from revisory.operators.skew import find_hot_keys, salted_join
from revisory.settings import HOT_KEY_ROWS
from tests.builders import at, make_dataframe, version
from tests.sequential import apply_releases
from tests.support import as_dicts, assert_same_rows, to_sorted_tuples


@pytest.fixture(params=["plain", "split"])
def either_strategy(request, configure):
    if request.param == "split":
        configure(HOT_KEY_ROWS, 20)
        configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame(pa.Table.from_pylist(rows))


def generate_skewed_key(rng: Random) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(1, 60)


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure(HOT_KEY_ROWS, 1_000)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id < 10000, 0, id) AS key")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id + 1 AS value")

    joined_df = salted_join(skewed_df, lookup_df, ["key"], "left")

    assert to_sorted_tuples(joined_df, "id", "value") == to_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left"), "id", "value"
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3_000
    )
    assert len(find_hot_keys(skewed_df, ["key"]).hashes) == 1
    assert not find_hot_keys(skewed_df, ["id"])


def test_positions_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(500).selectExpr("id", "nullif(id * 37 % 11, 0) AS score")
    ranked_df = ordering.with_position(df, [F.desc_nulls_last("score"), "id"])
    expected = sorted(range(500), key=lambda n: (-(n * 37 % 11), n))
    assert to_sorted_tuples(ranked_df, "position", "id") == list(enumerate(expected, 1))
    assert ordering.with_position(df.limit(0), ["id"]).isEmpty()


@pytest.mark.parametrize("n", [3, 1_200])
def test_top_n_per_group(spark, n):
    df = spark.range(4_000).selectExpr("id", "int(id >= 3998) AS part")
    top_df = ordering.top_n_per_group(df, ["part"], [F.desc("id")], n)
    expected = [(0, index + 1, 3997 - index) for index in range(n)] + [
        (1, 1, 3999),
        (1, 2, 3998),
    ]
    assert to_sorted_tuples(top_df, "part", "position", "id") == expected


def test_with_sequence_columns_adds_lag_lead_and_row_number(table, either_strategy):
    rng = Random(1)
    rows = [
        {"key": generate_skewed_key(rng) or None, "turn": n, "value": n % 7}
        for n in range(300)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: row["key"] or 0), lambda row: row["key"]
    ):
        group = list(group)
        values = [None, *(row["value"] for row in group), None]
        for n, row in enumerate(group, 1):
            lag_and_lead = {
                "previous_value": values[n - 1],
                "next_value": values[n + 1],
            }
            expected.append(row | lag_and_lead | {"n": n})

    result_df = ordering.with_sequence_columns(
        table(rows),
        ["key"],
        ["turn"],
        previous=["value"],
        following=["value"],
        number="n",
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("convert", [lambda n: Decimal(n).scaleb(-2), lambda n: n / 4])
def test_medians_are_exact_for_small_and_large_groups(table, convert):
    rng = Random(2)
    sizes = [1, 2, 3, 1_666, 1_667, 1_668, 20_000, 20_001]
    groups = [
        [convert(rng.randrange(-(10**8), 10**8)) for _ in range(n)] for n in sizes
    ]
    groups += [[convert(7)] * 5_000, [convert(1), convert(10**9)] * 2_500]
    rows = [
        {"g": g, "v": v}
        for g, values in enumerate([*groups, []])
        for v in (*values, None)
    ]

    actual = exact_medians(table(rows).repartition(5), ["v"], by="g")["v"]

    assert actual == dict(enumerate([*map(statistics.median, groups), None]))


def test_merge_versions_matches_applying_releases_sequentially(spark, either_strategy):
    rng = Random(3)
    history = [
        version(
            area, 2020, rng.randrange(3), end=rng.choice((None, None, "2024-06-01"))
        )
        | {"batch_id": f"old {index}"}
        for area in range(0, 60, 2)
        for index in range(rng.randrange(1, 4))
    ]
    releases = []
    for index in range(90):
        day = f"2025-01-{index // 6 + 1:02d}"
        for area in {0, rng.randrange(1, 50), rng.randrange(1, 50)}:
            row = version(
                area, 2020, rng.randrange(3), start=day, batch_id=f"new {index:02d}"
            )
            releases.append(row)
    incoming_df = make_dataframe(spark, POPULATION.history, releases).drop(
        "valid_from_ts", "valid_to_ts", "is_current"
    )

    current_df = make_dataframe(spark, POPULATION.history, history).filter("is_current")
    merged_df = versions.merge_versions(current_df, incoming_df, POPULATION.key)

    closed_rows = [row for row in history if not row["is_current"]]
    actual = [*closed_rows, *as_dicts(merged_df.drop("change_type", "closed_by"))]
    assert_same_rows(actual, apply_releases(history, releases, POPULATION.key))


def test_rows_as_of_uses_half_open_validity_intervals(spark):
    intervals = [
        ("2024-01-01", "2024-06-30"),
        ("2024-06-30", "2024-06-30"),
        ("2024-06-30", None),
    ]
    rows = [
        version(1, 2020, n, None, *interval) for n, interval in enumerate(intervals)
    ]
    history_df = make_dataframe(spark, POPULATION.history, rows)
    assert to_sorted_tuples(
        versions.rows_as_of(history_df, at("2024-06-30")), "population"
    ) == [(2,)]


def test_overlap_join(table, either_strategy):
    rng = Random(4)
    timestamps = [
        at(text) for text in ("1969-12-31", "2024-01-01", "2024-01-01T00:00:00.000001")
    ]
    timestamps += [
        at(f"{year}-0{month}-01") for year in (2024, 2031) for month in range(2, 9)
    ]

    def make_interval_rows(id_column: str) -> list[dict]:
        intervals = (
            (rng.choice(timestamps), rng.choice([None, *timestamps]))
            for _ in range(150)
        )
        return [
            {
                "key": generate_skewed_key(rng),
                id_column: n,
                "since": since,
                "until": until,
            }
            for n, (since, until) in enumerate(intervals)
        ]

    left = make_interval_rows("a")
    right = make_interval_rows("b")
    expected = []
    for left_row in left:
        for right_row in right:
            since = max(left_row["since"], right_row["since"])
            until = min(
                filter(None, (left_row["until"], right_row["until"])), default=None
            )
            if left_row["key"] == right_row["key"] and (until is None or until > since):
                expected.append(left_row | right_row | {"since": since, "until": until})

    assert_same_rows(
        overlap_join(table(left), table(right), ["key"], "since", "until"), expected
    )


def test_connected_components_on_chain_star_and_ring_graphs(table, either_strategy):
    nodes = list(range(400))
    Random(5).shuffle(nodes)
    chain = nodes[:200]
    star = sorted(nodes[200:350], reverse=True)
    ring = nodes[350:399]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges += [
        *zip(ring, ring[1:] + ring[:1]),
        *zip(ring[1:], ring),
        (nodes[-1], nodes[-1]),
    ]

    result_df = connected_components(table([{"a": a, "b": b} for a, b in edges]))

    components = (chain, star, ring)
    assert to_sorted_tuples(result_df) == sorted(
        (n, min(component))
        for component in components
        for n in component
        if n > min(component)
    )


@pytest.mark.parametrize("count", [1, 4, 300])
def test_nearest_neighbours(table, either_strategy, count):
    rng = Random(6)

    def generate_point() -> tuple[int, int]:
        scale = rng.choice((0, 0, 0, 3, 3, 10**3, 10**6, 10**11, 10**22))
        return rng.randint(-scale, scale), rng.randint(-scale, scale) // 10

    points = {f"{n:03d}": generate_point() for n in range(count)}
    rows = [
        {"id": point_id, "x": Decimal(x).scaleb(-3), "y": Decimal(y).scaleb(-3)}
        for point_id, (x, y) in points.items()
    ]
    expected = []
    for point_id, (x, y) in points.items():
        squared_distances = (
            ((x - u) ** 2 + (y - v) ** 2, other_id)
            for other_id, (u, v) in points.items()
        )
        neighbours = sorted(pair for pair in squared_distances if pair[1] != point_id)
        expected += (
            {
                "id": point_id,
                "position": rank,
                "neighbour": other_id,
                "distance": squared_distance**0.5 / 1000,
            }
            for rank, (squared_distance, other_id) in enumerate(neighbours[:5], 1)
        )

    result_df = nearest_neighbours(table(rows), 5)

    assert to_sorted_tuples(result_df) == [
        pytest.approx(row) for row in to_sorted_tuples(expected)
    ]


def test_nearest_neighbours_ranking_is_exact_beyond_double_precision(spark):
    large_x = "1" + "0" * 25
    points = [
        ("origin", "0", "0"),
        ("a", f"{large_x}.01", "0"),
        ("b", f"-{large_x}", "0.001"),
    ]
    points.append(("c", large_x, "0"))
    points_df = spark.createDataFrame(
        [(point_id, Decimal(x), Decimal(y)) for point_id, x, y in points],
        "id string, x decimal(30,2), y decimal(18,3)",
    )
    result_df = nearest_neighbours(points_df, 3).filter("id = 'origin'")
    assert to_sorted_tuples(result_df, "position", "neighbour") == [
        (1, "c"),
        (2, "b"),
        (3, "a"),
    ]
