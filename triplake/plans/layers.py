"""Layer loads: landing to bronze, bronze to silver, silver to gold.

Each load validates and deduplicates its months, builds one Spark plan per
table and replaces only the requested month partitions, so any load can be
rerun, alone or from a step onward, and reach the same tables as one clean
run. Checks that can fail (a missing contract column, a month without a
landing file) run before the first write of the load.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from triplake.contracts import (
    FLEETS, GOLD_DETAIL, GOLD_HOURLY, GOLD_MONTHLY, QUARANTINE, SILVER, Fleet, fleet as as_fleet,
)
from triplake.operators import marts
from triplake.operators.conform import conform_schema, harmonize_fleet, stamp_lineage, union_all
from triplake.operators.quality import rejected_trips
from triplake.operators.fences import PIPELINE_ACCURACY, quantile_bounds
from triplake.operators.rules import RULE_NAMES
from triplake.plans.cleaning import GROUP_KEYS, fleet_trips, silver_from_bronze, survivors_with_ratios
from triplake.sources.lake import Lake
from triplake.sources.landing import landed_months, landing_trips
from triplake.sources.requests import parse_months


class MissingLandingFile(FileNotFoundError):
    """A requested month has no landing file for a fleet."""


def bronze_rows(spark: SparkSession, data_dir: str, fleet: Fleet | str,
                months: Sequence[str], run_time: Column | None = None) -> DataFrame:
    """Landing rows of the months conformed to the bronze contract; no row dropped.

    Each landing layout is conformed before the union, so type drift between
    layouts is absorbed; ``year_month_file`` is the month of the file.
    """
    f = as_fleet(fleet)
    rows = stamp_lineage(landing_trips(spark, data_dir, f, months), run_time=run_time)
    return conform_schema(rows, f.bronze)


def check_landed(spark: SparkSession, data_dir: str, fleets: Sequence[Fleet],
                 months: Sequence[str]) -> None:
    """Raise ``MissingLandingFile`` unless every fleet has every month landed."""
    for f in fleets:
        missing = sorted(set(months) - landed_months(spark, data_dir, f, months))
        if missing:
            raise MissingLandingFile(f"{f.color}: no landing file for months {missing}")


def load_bronze(spark: SparkSession, data_dir: str, lake: Lake, fleet: Fleet | str,
                months: Sequence[str] | str | None = None,
                run_time: Column | None = None) -> DataFrame:
    """Load one fleet's requested months into its bronze table; report rows per month."""
    f = as_fleet(fleet)
    ms = parse_months(months)
    lake.ensure_tables()
    check_landed(spark, data_dir, [f], ms)
    lake.replace_partitions(bronze_rows(spark, data_dir, f, ms, run_time), f.bronze, ms)
    return lake.read(f.bronze, ms)


def bronze_load(spark: SparkSession, data_dir: str, lake: Lake,
                months: Sequence[str] | str | None = None,
                fleets: Sequence[Fleet | str] = FLEETS,
                run_time: Column | None = None) -> DataFrame:
    """Load every fleet's requested months into bronze; rows written per fleet and month."""
    ms = parse_months(months)
    fs = [as_fleet(f) for f in fleets]
    lake.ensure_tables()
    check_landed(spark, data_dir, fs, ms)
    for f in fs:
        lake.replace_partitions(bronze_rows(spark, data_dir, f, ms, run_time), f.bronze, ms)
    return union_all(
        lake.partition_counts(f.bronze, ms).select(
            F.lit(f.color).alias("taxi_color"), F.col("month").alias("year_month_file"),
            F.col("row_count").alias("rows_written"))
        for f in fs)


def silver_load(lake: Lake, months: Sequence[str] | str | None = None,
                fleets: Sequence[Fleet | str] = FLEETS, accuracy: int = PIPELINE_ACCURACY,
                run_time: Column | None = None, quarantine: bool = False) -> DataFrame:
    """Clean every fleet's bronze months, union them and replace those silver months.

    A requested month left without rows is cleared. With ``quarantine`` the
    dropped rows and their reasons replace the same months of the
    quarantine table; both are cut by one set of fences. Returns the silver rows of the requested months.
    """
    ms = parse_months(months)
    fs = [as_fleet(f) for f in fleets]
    lake.ensure_tables()
    bronze = [(lake.read(f.bronze, ms), f) for f in fs]
    bounds = None
    if quarantine:
        found = quantile_bounds(survivors_with_ratios((fleet_trips(b, f), f) for b, f in bronze), GROUP_KEYS, accuracy)
        bounds = lake.spark.createDataFrame(found.collect(), found.schema)  # one row per fleet and month
    silver = silver_from_bronze(bronze, len(ms), accuracy, run_time, bounds)
    lake.replace_partitions(silver, SILVER, ms)
    if quarantine:
        lake.create_table(QUARANTINE)
        trips = [(harmonize_fleet(b, f, rename_vendor=False), f) for b, f in bronze]
        lake.replace_partitions(rejected_trips(trips, len(ms), accuracy, bounds), QUARANTINE, ms)
    return lake.read(SILVER, ms)


def quarantine_load(lake: Lake, months: Sequence[str] | str | None = None,
                    fleets: Sequence[Fleet | str] = FLEETS, accuracy: int = PIPELINE_ACCURACY,
                    run_time: Column | None = None) -> DataFrame:
    """Refresh silver and the quarantine together; quarantined rows per fleet, month and reason, zeros included."""
    ms = parse_months(months)
    fs = [as_fleet(f) for f in fleets]
    silver_load(lake, ms, fs, accuracy, run_time, quarantine=True)
    keys = ["taxi_color", "year_month_file", "reason"]
    counts = lake.read(QUARANTINE, ms).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    wanted = lake.spark.createDataFrame(
        [(f.color, m, r) for f in fs for m in ms for r in (*RULE_NAMES, "fare_fence", "speed_fence")],
        "taxi_color string, year_month_file string, reason string")
    return wanted.join(counts, keys, "left").select(*keys, F.coalesce("rows", F.lit(0)).alias("rows"))


GOLD_TABLES = (GOLD_DETAIL, GOLD_HOURLY, GOLD_MONTHLY)


def gold_load(lake: Lake, months: Sequence[str] | str | None = None,
              run_time: Column | None = None) -> DataFrame:
    """Rebuild the three marts from the requested silver months; rows per mart and month.

    Silver rows' dropoff month equals their file month, so the requested
    months are also the marts' partitions; a requested month without silver
    rows is cleared in all three marts.
    """
    ms = parse_months(months)
    lake.ensure_tables()
    silver = lake.read(SILVER, ms)
    lake.replace_partitions(marts.gold_detail(silver, run_time), GOLD_DETAIL, ms)
    detail = lake.read(GOLD_DETAIL, ms)
    lake.replace_partitions(marts.gold_hourly(detail, run_time), GOLD_HOURLY, ms)
    lake.replace_partitions(marts.gold_monthly(detail, run_time), GOLD_MONTHLY, ms)
    return union_all(lake.partition_counts(t, ms) for t in GOLD_TABLES).select(
        "table_name", F.col("month").alias("dropoff_time_year_month"), "row_count")
