"""Time functions.

Stored times are UTC instants. Hours, days and hour starts are computed from
whole epoch seconds, so they do not depend on the session time zone; only the
local-calendar helpers need a zone name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def seconds_between(start: Column, end: Column) -> Column:
    """``floor-seconds(end) - floor-seconds(start)``; may be zero or negative.

    Unlike ``timestampdiff`` this counts second boundaries crossed, so
    00:00:00.9 -> 00:00:01.1 gives 1.
    """
    return F.unix_seconds(end) - F.unix_seconds(start)


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 of a timestamp in UTC, as int."""
    return F.pmod(F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The timestamp cut down to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def epoch_to_timestamp(seconds: Column, unit: str = "s") -> Column:
    """Epoch number (seconds, milliseconds or microseconds) to a timestamp."""
    if unit == "s":
        return F.timestamp_seconds(seconds)
    if unit == "ms":
        return F.timestamp_millis(seconds)
    if unit == "us":
        return F.timestamp_micros(seconds)
    raise ValueError(f"unknown epoch unit {unit!r}")


def epoch_to_date(seconds: Column, unit: str = "s") -> Column:
    """UTC calendar date of an epoch number."""
    return utc_date(epoch_to_timestamp(seconds, unit))


def epoch_to_local(seconds: Column, tz: str, unit: str = "s") -> Column:
    """Epoch number to a timestamp showing the wall clock of zone ``tz``
    (under a UTC session)."""
    return F.from_utc_timestamp(epoch_to_timestamp(seconds, unit), tz)


def datehour_key(ts: Column) -> Column:
    """The ``YYYY-MM-DD-HH`` label of a timestamp's UTC hour, as used by
    hour-partitioned event directories."""
    hour_start = utc_hour_start(ts)
    return F.concat(
        F.date_format(utc_date(hour_start), "yyyy-MM-dd"),
        F.lit("-"),
        F.lpad(utc_hour(hour_start).cast("string"), 2, "0"),
    )


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of a UTC instant as seen in zone ``tz``.

    Requires the session zone to be UTC (see ``runtime.use_utc``), since
    ``from_utc_timestamp`` renders the local wall clock as a session-zone value.
    """
    return F.to_date(F.from_utc_timestamp(ts, tz))


def local_to_utc(ts: Column, tz: str) -> Column:
    """Read a timestamp's UTC wall clock as local time in ``tz`` and convert it
    to UTC (the shift the stock-out flag job applies)."""
    return F.to_utc_timestamp(ts, tz)


def parse_utc_datetime(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SSZ`` as UTC.

    Parsing is strict: any other shape, an impossible date or surrounding
    text gives NULL (``try_to_timestamp`` never raises under ANSI mode).
    """
    spaced = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    iso = F.when(text.endswith("Z"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    return F.coalesce(spaced, iso)
