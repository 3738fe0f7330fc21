from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from revisory.functions import layout, numbers, rules, times
from tests.builders import at


def evaluate(spark, function, *columns) -> list:
    table = pa.table({f"c{index}": values for index, values in enumerate(columns)})
    result = function(*map(F.col, table.column_names))
    return spark.createDataFrame(table).select(result).toArrow().column(0).to_pylist()


def assert_maps_to_expected(spark, function, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_parse_decimal_parses_integers_strictly_and_rounds_half_away_from_zero(spark):
    valid = {
        "2019": 2019,
        "02019": 2019,
        " \t+2.0185e3\r\n": 2019,
        "-2.5": -3,
        "5.": 5,
        ".5": 1,
    }
    rounds_to_zero = dict.fromkeys(
        ["0e100", "-0.0E+99999999999", "7e-999999999", "1e-20"], 0
    )
    invalid = [
        None,
        "",
        "..",
        "1,210",
        "1 2",
        "1e",
        "e1",
        "0x10",
        "NaN",
        "1d",
        "٢٠١٩",
        "\xa07",
    ]
    too_large = ["9999.5", "1e4", "1e999999999"]
    cases = valid | rounds_to_zero | dict.fromkeys(invalid + too_large)
    assert_maps_to_expected(spark, lambda text: numbers.parse_decimal(text, 4), cases)


def test_parse_decimal_respects_precision_and_scale(spark):
    cases = {
        "6.10": Decimal("6.1"),
        "-6.0995": Decimal("-6.1"),
        "999999999999999.9994": Decimal("999999999999999.999"),
        "999999999999999.9995": None,
    }
    assert_maps_to_expected(
        spark, lambda text: numbers.parse_decimal(text, 18, 3), cases
    )


def test_percent_change_is_exact_near_rounding_boundaries(spark):
    rng = Random(0)
    large_base = 20_000 * 10**13
    pairs = [(801, 800), (799, 800), (-801, -800), (5, 0), (None, 1), (10**18 - 1, 1)]
    pairs += [
        (large_base + 10**13 + value_offset, large_base + base_offset)
        for value_offset in (-1, 0, 1)
        for base_offset in (0, 1)
    ]
    pairs += [
        (rng.randrange(4000), rng.choice((800, 1600, 2000, 3))) for _ in range(300)
    ]

    def reference_percent_change(value, base):
        if value is None or not base:
            return None
        with localcontext(prec=80):
            return (Decimal(100) * (value - base) / base).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )

    actual = evaluate(spark, numbers.percent_change, *map(list, zip(*pairs)))
    assert actual == [reference_percent_change(*pair) for pair in pairs]


def test_parse_iso_instant(spark):
    cases = {
        "2026-01-07": at("2026-01-07"),
        " 2026-01-07 14:44 ": at("2026-01-07T14:44"),
        "2026-01-07T09:33:33-05:00": at("2026-01-07T14:33:33"),
        "2026-01-07T09:33:33+0530": at("2026-01-07T04:03:33"),
        "2026-01-07T09:33:33.1234567Z": at("2026-01-07T09:33:33.123456"),
    }
    invalid = [
        None,
        "",
        "now",
        "2026",
        "T10:00:00",
        "2026-02-30",
        "2026-01-07T25:00",
        "2026-01-07x",
    ]
    assert_maps_to_expected(
        spark, times.parse_iso_instant, cases | dict.fromkeys(invalid)
    )


def test_parse_http_date(spark):
    cases = {
        "Wed, 04 Feb 2026 16:27:11 GMT": at("2026-02-04T16:27:11"),
        "4 Feb 2026 16:27:11": at("2026-02-04T16:27:11"),
        "04 February 2026 16:27:11 GMT": at("2026-02-04T16:27:11"),
        "Monday, 4 May 2026 16:27 UTC": at("2026-05-04T16:27"),
        "4 Febuary 2026 16:27:11": None,
        "Thu, 31 Dec 2026 22:00:00 -0500": at("2027-01-01T03:00"),
    }
    invalid = [
        None,
        "not recorded",
        "30 Feb 2026 10:00:00 GMT",
        "4 Foo 2026 10:00:00",
        "2026-02-04",
    ]
    assert_maps_to_expected(
        spark, times.parse_http_date, cases | dict.fromkeys(invalid)
    )


def test_format_iso_instant_uses_utc_and_omits_zero_fractional_seconds(spark):
    cases = {
        at("2026-03-04T09:15"): "2026-03-04T09:15:00+00:00",
        at("2026-03-04T09:15:00.25"): "2026-03-04T09:15:00.250000+00:00",
        # This wall-clock time falls in a DST gap in the session time zone.
        at("2026-09-27T03:00"): "2026-09-27T03:00:00+00:00",
        None: None,
    }
    assert_maps_to_expected(spark, times.format_iso_instant, cases)


def test_utc_week_starts_on_monday_at_midnight_utc(spark):
    cases = {
        at("2026-01-11T23:59:59.999"): date(2026, 1, 5),
        at("2026-01-12"): date(2026, 1, 12),
    }
    assert_maps_to_expected(spark, times.utc_week, cases)


def test_seconds_between_counts_second_boundaries_crossed(spark):
    early = at("2026-01-01T00:00:00.9")
    late = at("2026-01-01T00:00:01.1")
    actual = evaluate(
        spark, times.seconds_between, [early, late, early], [late, early, None]
    )
    assert actual == [1, -1, None]


def test_batch_path_round_trips(spark):
    batch_df = spark.sql("SELECT '17-10-0148-01' AS table_id").withColumn(
        "batch_id", layout.batch_id(F.col("table_id"), F.lit("0123456789abcdef" * 4))
    )
    path = layout.batch_path("data.csv", "/raw.v2/tables/")
    parts = layout.parse_batch_path(path, "raw.v2/tables").values()
    assert tuple(batch_df.select(path, *parts).first()) == (
        "raw.v2/tables/17-10-0148-01/batch_id=17100148-0123456789abcdef/data.csv",
        "17-10-0148-01",
        "17100148-0123456789abcdef",
        "data.csv",
    )


def test_null_condition_fails_rule(spark):
    columns = [True, None, True], [True, False, False]
    first_failed = evaluate(
        spark, lambda a, b: rules.first_failed_rule({"A": a, "B": b}), *columns
    )
    all_failed = evaluate(
        spark, lambda a, b: rules.all_failed_rules({"A": a, "B": b}), *columns
    )
    assert (first_failed, all_failed) == ([None, "A", "B"], ["", "A,B", "B"])
