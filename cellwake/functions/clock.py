"""UTC date and time arithmetic in integer microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_QUARTER_HOUR = 900
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return micros_between(start, end) / float(MICROS_PER_SECOND)


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Return the timestamp ``seconds`` after ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS_PER_SECOND)


def _floor_to_slot_micros(ts: Column | str, slot_s: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(slot_s * MICROS_PER_SECOND))


def slot_start(ts: Column | str, slot_s: int = SECONDS_PER_HOUR) -> Column:
    """Floor ``ts`` to the start of its epoch-aligned time slot of ``slot_s`` seconds."""
    return F.timestamp_micros(_floor_to_slot_micros(ts, slot_s))


def slot_no(ts: Column | str, slot_s: int) -> Column:
    """Return the index of the ``slot_s``-second slot containing ``ts``; negative before 1970."""
    return F.call_function(
        "div", _floor_to_slot_micros(ts, slot_s), F.lit(slot_s * MICROS_PER_SECOND)
    )


def slot_indices_between(start: Column | str, end: Column | str, slot_s: int) -> Column:
    """Return an array of the slot indices from ``start`` to ``end``, inclusive."""
    return F.sequence(slot_no(start, slot_s), slot_no(end, slot_s))


def day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot_no(ts, SECONDS_PER_DAY).cast("int"))


def start_of_day(utc_date: Column | str | date) -> Column:
    """Return the timestamp of UTC midnight at the start of a date."""
    utc_date = F.lit(utc_date) if isinstance(utc_date, date) else utc_date
    return F.timestamp_seconds(F.unix_date(utc_date).cast("long") * SECONDS_PER_DAY)


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``ts``."""
    return F.date_sub(day(ts), F.weekday(day(ts)))


def time_of_day_h(ts: Column | str) -> Column:
    """Return the fractional hours since UTC midnight."""
    return F.pmod(
        F.unix_micros(ts), F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
    ) / float(SECONDS_PER_HOUR * MICROS_PER_SECOND)


def hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return time_of_day_h(ts).cast("int")


def is_weekday(ts: Column | str) -> Column:
    """Check whether a timestamp falls on Monday to Friday in UTC."""
    return F.weekday(day(ts)) < 5


def is_in_hour_range(ts: Column | str, hour_range: tuple[int, int]) -> Column:
    """Check whether ``ts`` is in an end-exclusive range of UTC hours, which may span midnight."""
    start_hour, end_hour = hour_range
    hour_of_day = hour(ts)
    if start_hour < end_hour:
        return (hour_of_day >= start_hour) & (hour_of_day < end_hour)
    return (hour_of_day >= start_hour) | (hour_of_day < end_hour)
