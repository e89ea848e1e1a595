"""The six row rules that decide which trips reach silver.

Rules are named native predicates over a harmonised trip frame (columns
``total_amount``, ``trip_distance``, ``passenger_count``,
``pickup_datetime``, ``dropoff_datetime``, ``year_month_file``). A rule
whose input is null evaluates to null, and ``rule_filter`` rejects such a
row. Amount, distance and passenger predicates reach the Parquet scan as
pushed filters; the duration and month rules run right after it.

The profiling trial uses a variant (``trial_rules``) that caps the
duration in calendar days rather than elapsed seconds; its survivors feed
the percentile reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from triplake.contracts import Fleet
from triplake.functions import calendar_day_span, trip_minutes, trip_seconds, year_month

RULE_NAMES = ("positive_amount", "min_duration", "positive_distance", "max_duration",
              "same_month", "passenger_cap")
"""Rule names in the order a rejected row reports its first failure."""


def with_seconds(df: DataFrame) -> DataFrame:
    """Add ``secs``, the signed whole seconds from pickup to dropoff."""
    return df.withColumn("secs", trip_seconds("pickup_datetime", "dropoff_datetime"))


def row_rules(fleet: Fleet) -> dict[str, Column]:
    """The silver rules as named predicates; they read ``secs`` (see ``with_seconds``)."""
    return {
        "positive_amount": F.col("total_amount") > 0,
        "min_duration": F.col("secs") >= 60,
        "positive_distance": F.col("trip_distance") > 0,
        "max_duration": F.col("secs") < fleet.max_duration_seconds,
        "same_month": year_month("dropoff_datetime") == F.col("year_month_file"),
        "passenger_cap": (F.col("passenger_count") <= 6) | F.col("passenger_count").isNull(),
    }


def trial_rules(fleet: Fleet) -> dict[str, Column]:
    """The profiling trial rules: duration capped on calendar days crossed."""
    return {
        "positive_amount": F.col("total_amount") > 0,
        "min_duration": trip_minutes(trip_seconds("pickup_datetime", "dropoff_datetime")) > 0,
        "max_day_span": calendar_day_span("pickup_datetime", "dropoff_datetime") < fleet.trial_max_day_span,
        "positive_distance": F.col("trip_distance") > 0,
        "same_month": year_month("dropoff_datetime") == F.col("year_month_file"),
        "passenger_cap": (F.col("passenger_count") <= 6) | F.col("passenger_count").isNull(),
    }


def all_rules(rules: dict[str, Column]) -> Column:
    """AND of the rules; null counts as rejection because ``where`` drops null."""
    return reduce(lambda a, b: a & b, rules.values())


def rule_filter(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    return df.where(all_rules(rules))


def passes(rule: Column) -> Column:
    """Rule outcome as a non-null boolean (null input fails)."""
    return F.coalesce(rule, F.lit(False))


def first_failure(rules: dict[str, Column]) -> Column:
    """Name of the first failing rule in order, null when all pass."""
    expr = None
    for name, rule in rules.items():
        expr = (F.when(~passes(rule), F.lit(name)) if expr is None
                else expr.when(~passes(rule), F.lit(name)))
    return expr


def rule_survivors(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """Harmonised trips with ``secs`` that pass all six silver rules."""
    return rule_filter(with_seconds(trips), row_rules(fleet))


def trial_survivors(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """Harmonised trips passing the profiling trial rules, with ``secs`` and ``minutes``."""
    return (rule_filter(trips, trial_rules(fleet))
            .withColumn("secs", trip_seconds("pickup_datetime", "dropoff_datetime"))
            .withColumn("minutes", trip_minutes("secs")))
