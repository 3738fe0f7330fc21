"""Numeric parsing and exact decimal arithmetic for published percentages."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA_PATTERN = r"(?:\d+(?:\.\d*)?|\.\d+)"
_NUMBER_PATTERN = rf"\A\s*[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})?\s*\z"
# Matches zero with a large exponent, or any number with a very large negative exponent. Casting
# rejects the former and takes minutes on the latter.
_ZERO_OR_UNDERFLOW_PATTERN = rf"\A\s*[+-]?(?:(?:0+(?:\.0*)?|\.0+)[eE]\+?|{_MANTISSA_PATTERN}[eE]-0*[1-9]\d{{3}})\d+\s*\z"


def parse_decimal(text: Column, precision: int, scale: int = 0) -> Column:
    """Parse an ASCII number with optional sign, fraction and exponent as a decimal.

    Surrounding whitespace is ignored and ties round away from zero. Invalid input and values that
    overflow the type return null.
    """
    decimal_type = f"decimal({precision},{scale})"
    return F.coalesce(
        F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(decimal_type)),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(decimal_type)),
    )


def percentage(part: Column, total: Column, places: int) -> Column:
    """Return ``100 * part / total`` rounded to ``places`` decimals, or null if ``total`` is 0.

    Ties round away from zero. Decimal division already rounds its result, so rounding again could
    push a value just below a tie the wrong way. To avoid double rounding, the remainder is
    subtracted first so that the division is exact.
    """
    part = part.cast("decimal(28,3)")
    total = total.cast("decimal(28,3)")
    divisor = F.abs(total) * 2
    dividend = F.abs(part) * (200 * 10**places) + F.abs(total)
    unscaled = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor).cast(
        "decimal(30,0)"
    )
    unit = Decimal(1).scaleb(-places)
    signed_unit = F.when((part < 0) == (total < 0), F.lit(unit)).otherwise(F.lit(-unit))
    return (unscaled * signed_unit).cast(f"decimal(30,{places})")


def percent_change(value: Column, base: Column, places: int = 2) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if the base is zero or null."""
    return percentage(value.cast("decimal(23,3)") - base, base, places)


def rebased_index(value: Column, base: Column, places: int = 1) -> Column:
    """Return ``value`` as an index where ``base`` is 100."""
    return percentage(value, base, places)


def percentage_point_change(rate: Column, base: Column, places: int = 1) -> Column:
    """Return the difference between two decimal rates in percentage points."""
    return F.round(rate - base, places)


def lookup(mapping: Mapping, key: Column) -> Column:
    """Look up ``key`` in a small dict of numbers, such as one per year. Missing keys return null."""
    if not mapping:
        return F.lit(None)
    literals = (F.lit(item) for entry in mapping.items() for item in entry)
    return F.try_element_at(F.create_map(*literals), key)


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, as the last step before export to tools without decimals."""
    return df.selectExpr(
        *(
            f"double({name}) AS {name}" if dtype.startswith("decimal") else name
            for name, dtype in df.dtypes
        )
    )
