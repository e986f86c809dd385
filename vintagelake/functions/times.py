"""UTC date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def utc_date_sql(column: str) -> str:
    """Return SQL for a column's UTC date, using arithmetic to avoid per-row time zone lookups."""
    return f"date_from_unix_date(int(floor(unix_seconds(`{column}`) / {_SECONDS_PER_DAY})))"


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(utc_date_sql(column))


def utc_year(column: str) -> Column:
    """Return the UTC year of a timestamp column."""
    return F.year(utc_date(column))


def utc_day_start(column: str) -> Column:
    """Truncate a timestamp column to midnight UTC."""
    return F.timestamp_seconds(
        F.unix_date(utc_date(column)).cast("long") * _SECONDS_PER_DAY
    )


def format_utc_timestamp(column: Column | str) -> Column:
    """Format a timestamp in UTC for version directory names, e.g. ``20250102T030405000006``."""
    # Unlike date_format, the CSV writer takes the time zone as an option.
    options = {"timeZone": "UTC", "timestampFormat": "yyyyMMdd'T'HHmmssSSSSSS"}
    return F.to_csv(F.struct(column), options)


def parse_utc_timestamp(column: Column) -> Column:
    """Parse a string produced by ``format_utc_timestamp``, returning null if it is invalid."""
    year, month, day, hour, minute, second, micros = (
        F.substring(column, start, length).try_cast("int")
        for start, length in [
            (1, 4),
            (5, 2),
            (7, 2),
            (10, 2),
            (12, 2),
            (14, 2),
            (16, 6),
        ]
    )
    base_ts = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    return F.when(
        (year > 0) & (second < 60), F.timestamp_micros(F.unix_micros(base_ts) + micros)
    )


def epoch_hour(column: Column | str) -> Column:
    """Return whole hours since the Unix epoch, for splitting a time range into ordered buckets."""
    return F.floor(F.unix_seconds(column) / _SECONDS_PER_HOUR)


def instant_of(micros: int | None) -> Column:
    """Return a timestamp literal, which unlike a joined value allows predicate pushdown."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))
