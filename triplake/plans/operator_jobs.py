"""Single operators applied to the whole landing tables.

Each job shows one building block of the pipeline on real input: reading a
landed file, conforming a drifted layout, stamping lineage, renaming a
fleet's columns, one row rule at a time, the fences, the flags, the unions
and the per-row time and ratio functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from triplake.contracts import FLEETS, GREEN, SILVER, YELLOW
from triplake.functions import (
    calendar_day_span, fare_per_mile as fare_expr, hour_of, month_offset as offset_expr,
    passenger_recorded_flag as recorded_expr, rounded_fare_per_mile, rounded_speed_mph,
    speed_mph as speed_expr, trip_days, trip_hours, trip_minutes, trip_seconds, year_month,
)
from triplake.operators.conform import conform_schema, union_all
from triplake.operators.conform import harmonize_fleet as harmonize_fleet_op
from triplake.operators.conform import stamp_lineage as stamp
from triplake.operators.fences import outlier_filter as fence, quantile_bounds, with_ratios
from triplake.operators.profiling import tail_percentile_table
from triplake.operators.rules import row_rules, rule_survivors, trial_survivors, with_seconds
from triplake.plans.cleaning import fleet_trips, silver_from_landing
from triplake.sources.landing import (
    all_landing_trips, file_months, landing_trips, primary_landing_trips, read_landing_table)


def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yellow landing table with the schema its file carries."""
    return read_landing_table(spark, data_dir, YELLOW.landing_tables[0])


def partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen file months of every yellow landing layout, the month filter pushed into each scan."""
    return landing_trips(spark, data_dir, YELLOW, ("2023-02", "2023-06"))


def conform_drifted_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later-layout yellow file conformed to the yellow landing contract."""
    return conform_schema(read_landing_table(spark, data_dir, "yellow_trips_drift"), YELLOW.landing)


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green landing rows with the load time and their file's month stamped."""
    return stamp(landing_trips(spark, data_dir, GREEN), F.col("year_month_file"))


def select_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven bronze columns the cleaning needs, from yellow landing rows."""
    return fleet_trips(landing_trips(spark, data_dir, YELLOW), YELLOW).drop("taxi_color")


def harmonize_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green landing rows with shared vendor and time names and the fleet tag."""
    return harmonize_fleet_op(landing_trips(spark, data_dir, GREEN), GREEN)


def _yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_seconds(harmonize_fleet_op(landing_trips(spark, data_dir, YELLOW), YELLOW,
                                           rename_vendor=False))


def _rule(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _yellow_trips(spark, data_dir).where(row_rules(YELLOW)[name]).drop("secs")
    job.__name__ = f"rule_{name}"
    job.__doc__ = f"Yellow landing rows (every layout) kept by the {name.replace('_', ' ')} rule alone."
    return job


rule_positive_amount = _rule("positive_amount")
rule_min_duration = _rule("min_duration")
rule_positive_distance = _rule("positive_distance")
rule_max_duration = _rule("max_duration")
rule_same_month = _rule("same_month")
rule_passenger_cap = _rule("passenger_cap")


def rule_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow landing rows (every layout) kept by all six rules together."""
    return rule_survivors(harmonize_fleet_op(landing_trips(spark, data_dir, YELLOW), YELLOW,
                                             rename_vendor=False), YELLOW).drop("secs")


def outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule survivors of both fleets kept by their own fleet-month fences, before renaming."""
    pairs = [(fleet_trips(landing_trips(spark, data_dir, f), f), f) for f in FLEETS]
    groups = sum(len(file_months(spark, data_dir, f)) for f in FLEETS)
    survivors = union_all(with_ratios(rule_survivors(t, f)) for t, f in pairs)
    keys = ["taxi_color", "year_month_file"]
    return fence(survivors, quantile_bounds(survivors, keys), keys, groups)


def passenger_recorded_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every yellow landing row's passenger count with the recorded flag."""
    t = all_landing_trips(spark, data_dir, YELLOW)
    return t.select("VendorID", "pickup_datetime", "passenger_count", "year_month_file",
                    recorded_expr("passenger_count").alias("is_passenger_count_recorded"))


def union_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned yellow and green trips of every file month unioned by name, repeats kept."""
    parts = [silver_from_landing(spark, data_dir, (f.color,), file_months(spark, data_dir, f)) for f in FLEETS]
    return union_all(parts).select(*SILVER.names)


def union_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-month frames of the yellow landing rows unioned back together."""
    return union_all(landing_trips(spark, data_dir, YELLOW, [m]) for m in file_months(spark, data_dir, YELLOW))


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed seconds, floored minutes, hours and days of every yellow landing row."""
    t = all_landing_trips(spark, data_dir, YELLOW)
    secs = trip_seconds("pickup_datetime", "dropoff_datetime")
    return t.select("VendorID", "pickup_datetime", "dropoff_datetime", secs.alias("secs"),
                    trip_minutes(secs).alias("minutes"), trip_hours(secs).alias("hours"),
                    trip_days(secs).alias("days"))


def calendar_day_span_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midnights crossed by every yellow landing row."""
    t = all_landing_trips(spark, data_dir, YELLOW)
    return t.select("VendorID", "pickup_datetime", "dropoff_datetime",
                    calendar_day_span("pickup_datetime", "dropoff_datetime").alias("day_span"))


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and ``yyyy-MM`` of pickup and dropoff for every yellow landing row."""
    t = all_landing_trips(spark, data_dir, YELLOW)
    return t.select("VendorID", "pickup_datetime", "dropoff_datetime",
                    hour_of("pickup_datetime").alias("pickup_hour"),
                    year_month("pickup_datetime").alias("pickup_year_month"),
                    hour_of("dropoff_datetime").alias("dropoff_hour"),
                    year_month("dropoff_datetime").alias("dropoff_year_month"))


def month_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole months between each yellow row's pickup and dropoff months and its file month."""
    t = all_landing_trips(spark, data_dir, YELLOW)
    return t.select("VendorID", "pickup_datetime", "dropoff_datetime", "year_month_file",
                    offset_expr("pickup_datetime", "year_month_file").alias("pickup_offset"),
                    offset_expr("dropoff_datetime", "year_month_file").alias("dropoff_offset"))


def fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per mile of every yellow landing row (null at zero distance)."""
    t = all_landing_trips(spark, data_dir, YELLOW)
    return t.select("VendorID", "pickup_datetime", "total_amount", "trip_distance",
                    fare_expr("total_amount", "trip_distance").alias("fare_per_mile"))


def speed_mph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles per hour of every yellow landing row (0 when the duration is not positive)."""
    t = all_landing_trips(spark, data_dir, YELLOW)
    secs = trip_seconds("pickup_datetime", "dropoff_datetime")
    return t.select("VendorID", "pickup_datetime", "dropoff_datetime", "trip_distance",
                    speed_expr("trip_distance", trip_hours(secs)).alias("speed_mph"))


def rounded_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profiling trial's rounded fare per mile and speed for every trial survivor."""
    s = trial_survivors(primary_landing_trips(spark, data_dir, YELLOW), YELLOW)
    return s.select("VendorID", "pickup_datetime", "total_amount", "trip_distance", "secs",
                    rounded_fare_per_mile("total_amount", "trip_distance").alias("fare_per_mile"),
                    rounded_speed_mph("trip_distance", "secs").alias("speed_mph"))


def percentile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper percentiles of trial survivors exploded from their vector with ``P`` labels."""
    s = trial_survivors(primary_landing_trips(spark, data_dir, YELLOW), YELLOW)
    return tail_percentile_table(s).select("label", "total_amount")
