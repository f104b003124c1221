"""UTC date and time arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# Epoch seconds at the start of years 1 and 10000.
_CALENDAR_START = -62_135_596_800
_CALENDAR_END = 253_402_300_800
_ISO_SECONDS_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("bigint")


def epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def slot_number(timestamp: Column | str, slot_seconds: int) -> Column:
    """Return the index of the fixed-width time slot containing ``timestamp``, from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / slot_seconds)


def slot_start(timestamp: Column | str, slot_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its time slot."""
    return F.timestamp_seconds(slot_number(timestamp, slot_seconds) * slot_seconds)


def hour_number(timestamp: Column | str) -> Column:
    """Return the number of whole hours from the epoch to ``timestamp``."""
    return slot_number(timestamp, SECONDS_PER_HOUR)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return slot_start(timestamp, SECONDS_PER_HOUR)


def date_sql(column: str) -> str:
    """Build a SQL expression for the UTC date of a timestamp column."""
    return f"date_from_unix_date(cast(floor(unix_seconds({column}) / {SECONDS_PER_DAY}) AS int))"


def date_of(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(date_sql(column))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def age_in_seconds(epoch_millis: Column, now: Column) -> Column:
    """Return the fractional seconds from ``epoch_millis`` to ``now`` (truncated to the second)."""
    return (F.unix_seconds(now) * 1_000 - epoch_millis.cast("double")) / 1_000


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; null outside years 1 to 9999."""
    return F.timestamp_micros(_null_if_out_of_range(micros, 1_000_000))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside years 1 to 9999."""
    return F.timestamp_millis(_null_if_out_of_range(millis, 1_000))


def _null_if_out_of_range(ticks: Column, ticks_per_second: int) -> Column:
    min_ticks = _CALENDAR_START * ticks_per_second
    max_ticks = _CALENDAR_END * ticks_per_second - 1
    return F.when(ticks.between(min_ticks, max_ticks), ticks)


def from_whole_second_text(text: Column) -> Column:
    """A time written exactly like 2025-03-07T18:04:59; null if written otherwise or impossible."""
    timestamp_ntz = F.when(text.rlike(_ISO_SECONDS_PATTERN), text).try_cast(
        "timestamp_ntz"
    )
    return F.timestamp_seconds(F.to_unix_timestamp(timestamp_ntz))


def to_iso_text(timestamp: Column) -> Column:
    """Text like 2025-03-07T18:04:59, with six more digits only if there is a fraction."""
    micros = F.unix_micros(timestamp)
    timestamp_ntz = (
        F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr("INTERVAL 1 MICROSECOND") * micros
    )
    fraction = F.pmod(micros, F.lit(1_000_000))
    whole_seconds = F.translate(
        F.substring_index(timestamp_ntz.cast("string"), ".", 1), " ", "T"
    )
    suffix = F.when(fraction != 0, F.format_string(".%06d", fraction)).otherwise("")
    return F.concat(whole_seconds, suffix)
