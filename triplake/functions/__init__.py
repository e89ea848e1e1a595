"""Column expressions shared by every layer and report.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; nothing here runs Python per row.
"""

from triplake.functions.money import (
    cents, money_from_cents, rounded_mean, rounded_ratio, round_half_away,
)
from triplake.functions.time import (
    calendar_day_span, hour_of, hours_rounded, month_offset, trip_days, trip_hours,
    trip_minutes, trip_seconds, year_month,
)
from triplake.functions.trips import (
    fare_per_mile, passenger_missing_flag, passenger_recorded_flag, rounded_fare_per_mile,
    rounded_speed_mph, speed_mph,
)
from triplake.functions.percentiles import percent_labels, percentile_rank

__all__ = [
    "cents", "money_from_cents", "rounded_mean", "rounded_ratio", "round_half_away",
    "calendar_day_span", "hour_of", "hours_rounded", "month_offset", "trip_days", "trip_hours",
    "trip_minutes", "trip_seconds", "year_month",
    "fare_per_mile", "passenger_missing_flag", "passenger_recorded_flag", "rounded_fare_per_mile",
    "rounded_speed_mph", "speed_mph", "percent_labels", "percentile_rank",
]
