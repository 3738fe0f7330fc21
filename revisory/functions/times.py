"""Timestamp parsing and formatting. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_8601 = (
    r"\A *(\d{4}-\d\d-\d\d)"
    r"(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)? *\z"
)
_MONTHS = "January February March April May June July August September October November December"
_MONTH = "|".join(f"{name}|{name[:3]}" for name in _MONTHS.split())
_HTTP_DATE = (
    r"(?i)\A\s*(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)[a-z]*,?\s*)?"
    rf"(\d\d?)\s+({_MONTH})\s+(\d{{4}})\s+(\d\d?:\d\d)(:\d\d)?"
    r"(?:\s*(?:GMT|UTC?|Z|([+-]\d{4})))?\s*\z"
)


def _extract_group(
    text: Column, pattern: str, index: int, default: str | None = None
) -> Column:
    extracted = F.nullif(F.regexp_extract(text, pattern, index), F.lit(""))
    return extracted if default is None else F.coalesce(extracted, F.lit(default))


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC. Invalid input returns null."""
    return F.concat(
        _extract_group(text, _ISO_8601, 1),
        F.lit("T"),
        _extract_group(text, _ISO_8601, 2, "00:00"),
        _extract_group(text, _ISO_8601, 3, ":00"),
        _extract_group(text, _ISO_8601, 4, "Z"),
    ).try_cast("timestamp")


def parse_http_date(text: Column) -> Column:
    """A Last-Modified header such as ``Wed, 04 Feb 2026 16:27:11 GMT``. Junk gives null."""
    month_abbrs = F.lit(",".join(name[:3].lower() for name in _MONTHS.split()))
    month = F.find_in_set(
        F.lower(_extract_group(text, _HTTP_DATE, 2)).substr(1, 3), month_abbrs
    )
    return F.concat(
        _extract_group(text, _HTTP_DATE, 3),
        F.format_string("-%s-%sT", month, _extract_group(text, _HTTP_DATE, 1)),
        _extract_group(text, _HTTP_DATE, 4),
        _extract_group(text, _HTTP_DATE, 5, ":00"),
        _extract_group(text, _HTTP_DATE, 6, "Z"),
    ).try_cast("timestamp")


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    since_epoch = F.unix_micros(instant) * F.expr("INTERVAL '0.000001' SECOND")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def format_iso_instant(instant: Column) -> Column:
    """Text like ``2026-03-04T09:15:00+00:00``, with six fraction digits unless they are zero."""
    text = F.to_csv(
        F.struct(to_utc_ntz(instant)),
        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )
    formatted = F.concat(F.replace(text, F.lit(".000000")), F.lit("+00:00"))
    return F.when(instant.isNotNull(), formatted)


def utc_week(instant: Column) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    return F.date_sub(F.next_day(to_utc_ntz(instant).cast("date"), "Mon"), 7)


def seconds_between(start: Column, end: Column) -> Column:
    """Count the second boundaries between two timestamps, so 0.9 s to 1.1 s counts as one."""
    return F.unix_seconds(end) - F.unix_seconds(start)
