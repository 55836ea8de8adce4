"""Time-zone independent time arithmetic.

Every job reports dates, months and hours in UTC whatever the session time zone,
so these helpers work on epoch microseconds rather than on session-local renderings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

_ZONE_SUFFIX = r"(Z|z|\d{2}:\d{2}\S*[+-]\d{2}(:?\d{2})?)$"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"


def parse_utc_timestamp(text: Column) -> Column:
    """ISO 8601 text to a timestamp; a text without zone designator is read as UTC, a date as its first instant.

    Unparsable or NULL text gives NULL (no row fails).
    """
    trimmed = F.trim(text)
    zoned = F.when(trimmed.rlike(_ZONE_SUFFIX), trimmed).when(trimmed.rlike(_DATE_ONLY), F.concat(trimmed, F.lit("T00:00:00Z"))).otherwise(F.concat(trimmed, F.lit("Z")))
    return zoned.try_cast("timestamp")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(float(_MICROS_PER_DAY))).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    hours = F.floor(F.unix_micros(ts) / F.lit(float(_MICROS_PER_HOUR))).cast("long")
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def underscore_date(ts: Column) -> Column:
    """'yyyy_MM_dd' of the UTC date, as used in storage paths and the ingestion log."""
    return F.date_format(utc_date(ts), "yyyy_MM_dd")


def year_month(d: Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(d, "yyyy-MM")


def year_quarter(d: Column) -> Column:
    """'YYYY-Qn' of a date."""
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def seconds_between(start: Column, end: Column) -> Column:
    """Signed seconds from start to end, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
