"""Trip time arithmetic on wall-clock timestamps.

Seconds come from ``unix_timestamp``, which on ``timestamp_ntz`` values
ignores the session zone, so a trip across a daylight-saving change keeps
its wall-clock length.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from triplake.functions.money import round_half_away


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_seconds(pickup: str | Column, dropoff: str | Column) -> Column:
    """Signed whole seconds from pickup to dropoff; null if either is null."""
    return F.unix_timestamp(_c(dropoff)) - F.unix_timestamp(_c(pickup))


def trip_minutes(seconds: str | Column) -> Column:
    """Whole minutes, floored (so -1 s is -1 minute)."""
    return F.floor(_c(seconds) / 60)


def trip_hours(seconds: str | Column) -> Column:
    """Fractional hours, unrounded."""
    return _c(seconds) / 3600


def trip_days(seconds: str | Column) -> Column:
    """Fractional days, unrounded."""
    return _c(seconds) / 86400


def hours_rounded(seconds: str | Column) -> Column:
    """Hours rounded half away from zero to 2 places."""
    return round_half_away(_c(seconds) / 3600, 2)


def calendar_day_span(pickup: str | Column, dropoff: str | Column) -> Column:
    """Midnights crossed: dropoff date minus pickup date (23:55 to 00:05 is 1)."""
    return F.datediff(F.to_date(_c(dropoff)), F.to_date(_c(pickup)))


def hour_of(ts: str | Column) -> Column:
    return F.hour(_c(ts))


def year_month(ts: str | Column) -> Column:
    """``yyyy-MM`` of a timestamp.

    Taken from the text of the timestamp's date: for ``timestamp_ntz`` the
    date cast involves no zone, and formatting a date is cheaper than
    formatting the full timestamp.
    """
    return F.substring(F.to_date(_c(ts)).cast("string"), 1, 7)


def month_offset(ts: str | Column, file_month: str | Column) -> Column:
    """Absolute whole months between a timestamp's month and a ``yyyy-MM`` file month.

    Computed as 12 * year difference + month difference; ``file_month`` must
    be a valid ``yyyy-MM`` (it is validated where it enters the system).
    """
    t = _c(ts)
    fm = _c(file_month)
    file_index = F.substring(fm, 1, 4).cast("int") * 12 + F.substring(fm, 6, 2).cast("int")
    event_index = F.year(t) * 12 + F.month(t)
    return F.abs(event_index - file_index).cast("int")
