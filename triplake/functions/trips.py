"""Per-trip ratios and passenger flags."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from triplake.functions.money import round_half_away


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fare_per_mile(total_amount: str | Column, distance: str | Column) -> Column:
    """Total amount (not the fare alone) per mile, unrounded; null for zero distance."""
    return F.try_divide(_c(total_amount), _c(distance))


def speed_mph(distance: str | Column, hours: str | Column) -> Column:
    """Miles per hour, unrounded; 0 when the duration is not positive or unknown."""
    h = _c(hours)
    return F.when(h > 0, _c(distance) / h).otherwise(F.lit(0.0))


def rounded_fare_per_mile(total_amount: str | Column, distance: str | Column) -> Column:
    """Fare per mile rounded half away from zero to 2 places."""
    return round_half_away(fare_per_mile(total_amount, distance), 2)


def rounded_speed_mph(distance: str | Column, seconds: str | Column) -> Column:
    """Speed over hours that are themselves first rounded to 2 places, then rounded."""
    h = round_half_away(_c(seconds) / 3600, 2)
    return F.when(h > 0, round_half_away(_c(distance) / h, 2)).otherwise(F.lit(0.0))


def passenger_recorded_flag(passengers: str | Column) -> Column:
    """True when the passenger count is known and positive; never null."""
    return F.coalesce(_c(passengers) > 0, F.lit(False))


def passenger_missing_flag(passengers: str | Column) -> Column:
    """1 when the passenger count is null or not positive, else 0; never null."""
    return F.when(passenger_recorded_flag(passengers), F.lit(0)).otherwise(F.lit(1))
