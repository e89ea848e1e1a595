"""Percentile fences on fare per mile and speed.

Bounds are percentiles over narrow value bins, counted map-side, so a group
holding a third of all rows still ships only its bins from each task, and a
month's bounds do not change with its files or with the months loaded beside
it. The bounds frame has one row per group - at most fleets x requested
months - and is broadcast back to the trips, so the trips are never shuffled.

Fences, all ends inclusive: fare per mile in [p1 / 2, p99 * 2] and speed in
[speed p1, 80 mph].
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F

from triplake.functions import fare_per_mile, speed_mph, trip_hours
from triplake.operators.percentiles import binned_percentiles

PIPELINE_ACCURACY = 5000
"""Values closer than one part in this many share a bin of the pipeline's bounds."""

SPEED_CEILING_MPH = 80.0
"""Fixed upper speed fence."""

MAX_BROADCAST_GROUPS = 100_000
"""Upper bound on bounds rows that may be broadcast; far above fleets x months."""


def with_ratios(df: DataFrame) -> DataFrame:
    """Add unrounded ``fare_per_mile`` and ``speed_mph`` (needs ``secs``)."""
    return df.withColumns({
        "fare_per_mile": fare_per_mile("total_amount", "trip_distance"),
        "speed_mph": speed_mph("trip_distance", trip_hours("secs")),
    })


def quantile_bounds(survivors: DataFrame, keys: Sequence[str],
                    accuracy: int = PIPELINE_ACCURACY) -> DataFrame:
    """p1 and p99 of fare per mile and speed per group, with the fences they imply.

    ``survivors`` carries ``fare_per_mile`` and ``speed_mph``. Groups without
    rows produce no row.
    """
    found = binned_percentiles(survivors, keys, ("fare_per_mile", "speed_mph"), (1, 99), accuracy)

    def at(measure: str, pct: int) -> F.Column:
        return F.max(F.when((F.col("measure") == measure) & (F.col("pct") == pct), F.col("value")))

    bounds = found.groupBy(*keys).agg(
        F.max("total").alias("rows"),
        at("fare_per_mile", 1).alias("fare_p01"), at("fare_per_mile", 99).alias("fare_p99"),
        at("speed_mph", 1).alias("speed_p01"), at("speed_mph", 99).alias("speed_p99"))
    return bounds.select(
        "*", (F.col("fare_p01") / 2).alias("fare_low"), (F.col("fare_p99") * 2).alias("fare_high"),
        F.col("speed_p01").alias("speed_low"), F.lit(SPEED_CEILING_MPH).alias("speed_high"))


def fence_predicate() -> F.Column:
    return (F.col("fare_per_mile").between(F.col("fare_low"), F.col("fare_high"))
            & F.col("speed_mph").between(F.col("speed_low"), F.col("speed_high")))


def attach_bounds(df: DataFrame, bounds: DataFrame, keys: Sequence[str],
                  max_groups: int | None = None) -> DataFrame:
    """Join the small bounds frame onto the trips.

    ``max_groups`` is the caller's proven bound on bounds rows (fleets x
    requested months). Within ``MAX_BROADCAST_GROUPS`` the bounds are
    broadcast; without a bound the choice is left to adaptive execution,
    which broadcasts only after measuring the bounds at run time.
    """
    cols = ["fare_low", "fare_high", "speed_low", "speed_high"]
    small = bounds.select(*keys, *cols)
    if max_groups is not None and max_groups <= MAX_BROADCAST_GROUPS:
        small = F.broadcast(small)
    return df.join(small, list(keys), "inner")


def outlier_filter(df: DataFrame, bounds: DataFrame, keys: Sequence[str],
                   max_groups: int | None = None) -> DataFrame:
    """Keep rows inside their group's fences; drops the bound columns again."""
    return (attach_bounds(df, bounds, keys, max_groups).where(fence_predicate())
            .drop("fare_low", "fare_high", "speed_low", "speed_high"))
