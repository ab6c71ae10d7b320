"""Trip times: strict parsing, clock hours, week starts and months, all without a time zone.

Trip times are wall-clock values. They are typed as ``timestamp_ntz`` and bucketed with
field arithmetic, never with ``date_trunc``, which goes through the session time zone and
would move 02:30 to 03:00 on a daylight-saving day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted trip time text: yyyy-MM-dd HH:mm:ss, ASCII digits, nothing around it.
TRIP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# The same form with minutes and seconds in range, so that only the date and hour remain
# to be checked; those are checked once per distinct hour, not once per line.
HOUR_PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_time_of_text(c: Column | str) -> Column:
    """Text of form yyyy-MM-dd HH:mm:ss naming a real calendar time, as ``timestamp_ntz``.

    Other text (``oops``, ``2024-02-30 10:00:00``, an empty string) and null give null.
    """
    c = _col(c)
    return F.when(c.rlike(TRIP_TIME_PATTERN), c.try_cast(T.TimestampNTZType()))


def trip_time(c: Column | str, dtype: T.DataType) -> Column:
    """A trip time column as ``timestamp_ntz``, whether it is stored as text or typed."""
    if isinstance(dtype, T.StringType):
        return trip_time_of_text(c)
    return _col(c).cast(T.TimestampNTZType())


def hour_bucket(ts: Column | str) -> Column:
    """Floor a ``timestamp_ntz`` to its clock hour, keeping the date."""
    ts = _col(ts)
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), zero, zero)


def hour_prefix(c: Column | str) -> Column:
    """The ``yyyy-MM-dd HH`` part of trip time text whose form and minutes and seconds are
    valid, else null. ``hour_of_prefix`` turns it into the clock hour."""
    c = _col(c)
    return F.when(c.rlike(HOUR_PREFIX_PATTERN), F.substring(c, 1, 13))


def hour_of_prefix(prefix: Column | str) -> Column:
    """The clock hour named by an ``hour_prefix``; null when the date or hour is not real."""
    return F.concat(_col(prefix), F.lit(":00:00")).try_cast(T.TimestampNTZType())


def hour_of_text(c: Column | str) -> Column:
    """The clock hour of trip time text, or null when the text is not a valid time."""
    return hour_of_prefix(hour_prefix(c))


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the date of ``ts``, as a date."""
    return F.trunc(_col(ts).cast(T.DateType()), "week")


def month_text(ts: Column | str) -> Column:
    """The ``yyyy-MM`` calendar month of ``ts``; null stays null."""
    return F.date_format(_col(ts), "yyyy-MM")
