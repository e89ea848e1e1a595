"""Landing trips to silver rows, as one lazy Spark plan.

The exact order matters and is kept:

1. take one fleet's rows of the requested file months;
2. derive whole-second durations;
3. apply the six row rules (null amount, distance or time rejects);
4. derive unrounded fare per mile and speed;
5. compute p1/p99 bounds over the survivors, per fleet and file month;
6. apply the four fences together, once;
7. rename, add hour and month buckets and the passenger flag, and cast.

Several fleets are cleaned in one plan: their survivors are unioned and a
single aggregate computes every fleet-month's bounds. The bounds frame is
broadcast, so silver costs two column-pruned scans of landing and one tiny
shuffle, independent of how many months a run covers. A month's rows do
not depend on which other months share the run.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from triplake.contracts import DEFAULT_MONTHS, SILVER, Fleet, fleet as as_fleet
from triplake.functions import hour_of, passenger_recorded_flag, year_month
from triplake.operators.conform import conform_schema, harmonize_fleet, union_all
from triplake.operators.fences import PIPELINE_ACCURACY, outlier_filter, quantile_bounds, with_ratios
from triplake.operators.rules import rule_survivors
from triplake.sources.landing import landing_trips
from triplake.sources.requests import parse_months

GROUP_KEYS = ("taxi_color", "year_month_file")

TRIP_COLUMNS = ("VendorID", "passenger_count", "total_amount", "pickup_datetime",
                "dropoff_datetime", "trip_distance", "year_month_file")
"""Bronze columns silver needs; everything else is pruned at the scan."""


def fleet_trips(landing: DataFrame, fleet: Fleet) -> DataFrame:
    """Harmonised trip columns of one fleet's landing or bronze rows."""
    return harmonize_fleet(landing, fleet, rename_vendor=False).select(*TRIP_COLUMNS, "taxi_color")


def survivors_with_ratios(trips_by_fleet: Iterable[tuple[DataFrame, Fleet]]) -> DataFrame:
    """Rule survivors of every fleet, unioned, with ``secs`` and both ratios."""
    return union_all(with_ratios(rule_survivors(t, f)) for t, f in trips_by_fleet)


def to_silver(rows: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Rename and derive the silver columns, then cast to the silver contract."""
    out = rows.withColumnsRenamed({"VendorID": "vendor_id"}).withColumns({
        "pickup_time_hour": hour_of("pickup_datetime"),
        "pickup_time_year_month": year_month("pickup_datetime"),
        "dropoff_time_hour": hour_of("dropoff_datetime"),
        "dropoff_time_year_month": year_month("dropoff_datetime"),
        "is_passenger_count_recorded": passenger_recorded_flag("passenger_count"),
        "dt_ingestion": run_time if run_time is not None else F.current_timestamp(),
    })
    return conform_schema(out, SILVER)


def clean_trips(trips_by_fleet: Sequence[tuple[DataFrame, Fleet]], n_months: int | None,
                accuracy: int = PIPELINE_ACCURACY, run_time: Column | None = None,
                bounds: DataFrame | None = None) -> DataFrame:
    """Silver rows from harmonised trips of one or more fleets (steps 2-7).

    ``bounds`` are computed from the trips unless given.
    """
    survivors = survivors_with_ratios(trips_by_fleet)
    if bounds is None:
        bounds = quantile_bounds(survivors, GROUP_KEYS, accuracy)
    groups = None if n_months is None else len(trips_by_fleet) * n_months
    fenced = outlier_filter(survivors, bounds, GROUP_KEYS, max_groups=groups)
    return to_silver(fenced, run_time)


def silver_from_landing(spark: SparkSession, data_dir: str,
                        fleets: Sequence[Fleet | str] = ("yellow", "green"),
                        months: Sequence[str] | str | None = None,
                        accuracy: int = PIPELINE_ACCURACY,
                        run_time: Column | None = None) -> DataFrame:
    """Silver rows for the requested file months, straight from a landing folder."""
    ms = parse_months(months) if months is not None else list(DEFAULT_MONTHS)
    pairs = []
    for f in (as_fleet(x) for x in fleets):
        pairs.append((fleet_trips(landing_trips(spark, data_dir, f, ms), f), f))
    return clean_trips(pairs, len(ms), accuracy, run_time)


def silver_from_bronze(bronze_by_fleet: Sequence[tuple[DataFrame, Fleet]], n_months: int,
                       accuracy: int = PIPELINE_ACCURACY, run_time: Column | None = None,
                       bounds: DataFrame | None = None) -> DataFrame:
    """Silver rows from bronze frames already restricted to the requested months."""
    pairs = [(fleet_trips(b, f), f) for b, f in bronze_by_fleet]
    return clean_trips(pairs, n_months, accuracy, run_time, bounds)
