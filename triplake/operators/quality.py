"""Rule rejections, quarantine and per-partition quality scorecards.

These reports cover every landing layout of a fleet (for yellow, both the
regular and the later-layout tables) and are keyed by fleet and file month.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F

from triplake.contracts import CANDIDATE_KEY, Fleet
from triplake.functions import trip_minutes, trip_seconds, year_month
from triplake.operators.conform import union_all
from triplake.operators.fences import (
    PIPELINE_ACCURACY, quantile_bounds, with_ratios,
)
from triplake.operators.profiling import INSPECTION_COLUMNS, join_key_counts, key_counts
from triplake.operators.rules import RULE_NAMES, all_rules, first_failure, passes, row_rules, with_seconds

GROUP_KEYS = ("taxi_color", "year_month_file")


def rule_rejections(trips_by_fleet: Sequence[tuple[DataFrame, Fleet]]) -> DataFrame:
    """Rows each rule rejects on its own, per fleet and file month (zeros included)."""
    parts = []
    for trips, fleet in trips_by_fleet:
        rules = row_rules(fleet)
        g = with_seconds(trips).groupBy("taxi_color", "year_month_file").agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(~passes(rules[r])).alias(r) for r in RULE_NAMES])
        parts.append(g.select("taxi_color", "year_month_file", "rows", F.inline(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(r).alias("rejected")) for r in RULE_NAMES]))))
    return union_all(parts).select("taxi_color", "year_month_file", "rule", "rows", "rejected")


def rejected_trips(trips_by_fleet: Sequence[tuple[DataFrame, Fleet]], n_months: int | None,
                   accuracy: int = PIPELINE_ACCURACY, bounds: DataFrame | None = None) -> DataFrame:
    """Every row that silver drops, with the first reason.

    Reasons are the rules in order, then ``fare_fence``, then
    ``speed_fence``. Unless ``bounds`` are given, they are computed exactly
    as silver computes them (over rule survivors per fleet and file month).
    They are broadcast back onto all rows with a left join.
    """
    flagged = []
    for trips, fleet in trips_by_fleet:
        rules = row_rules(fleet)
        flagged.append(with_ratios(with_seconds(trips)).withColumns({
            "_rule": first_failure(rules), "_ok": passes(all_rules(rules))}).select(
            "taxi_color", *INSPECTION_COLUMNS, "fare_per_mile", "speed_mph", "_rule", "_ok"))
    rows = union_all(flagged)
    if bounds is None:
        bounds = quantile_bounds(rows.where(F.col("_ok")), GROUP_KEYS, accuracy)
    small = bounds.select(*GROUP_KEYS, "fare_low", "fare_high", "speed_low", "speed_high")
    if n_months is not None and len(trips_by_fleet) * n_months <= 100_000:
        small = F.broadcast(small)
    j = rows.join(small, list(GROUP_KEYS), "left")
    fare_in = F.col("fare_per_mile").between(F.col("fare_low"), F.col("fare_high"))
    speed_in = F.col("speed_mph").between(F.col("speed_low"), F.col("speed_high"))
    reason = (F.when(F.col("_rule").isNotNull(), F.col("_rule"))
              .when(~F.coalesce(fare_in, F.lit(False)), F.lit("fare_fence"))
              .when(~F.coalesce(speed_in, F.lit(False)), F.lit("speed_fence")))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("taxi_color", "reason", *INSPECTION_COLUMNS))


def bronze_quality_scorecard(trips_by_fleet: Sequence[tuple[DataFrame, Fleet]],
                             key: Sequence[str] = CANDIDATE_KEY) -> DataFrame:
    """One data-quality line per fleet and file month.

    Per-row faults are counted in one aggregate combined map-side. Key
    duplicates come from one grouping by month and candidate key. Whole-row
    repeats are counted only among rows whose key repeats (identical rows
    share their key), so whole rows are shuffled for that fraction alone.
    The three per-month results are stacked and summed, not joined.
    """
    month = ["taxi_color", "year_month_file"]
    lines = []
    for trips, fleet in trips_by_fleet:
        cols = trips.columns
        secs = trip_seconds("pickup_datetime", "dropoff_datetime")
        faults = trips.groupBy(*month).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("passenger_count").isNull()).alias("null_passengers"),
            F.count_if(F.col("total_amount") <= 0).alias("nonpositive_amount"),
            F.count_if(F.col("trip_distance") == 0).alias("zero_distance"),
            F.count_if(trip_minutes(secs) <= 0).alias("nonpositive_minutes"),
            F.count_if(secs >= 86400).alias("over_one_day"),
            F.count_if(year_month("dropoff_datetime") != F.col("year_month_file")).alias("misfiled"),
            F.count_if(F.col("passenger_count") > 6).alias("over_six_passengers"))
        counts = key_counts(trips, [*month, *key], 2)
        dup_keys = counts.groupBy(*[F.col(f"_k_{m}").alias(m) for m in month]).agg(
            F.sum("group_rows").alias("duplicate_key_rows"))
        dup = join_key_counts(trips, counts, [*month, *key])
        repeats = (dup.drop("group_rows").groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
                   .groupBy(*month).agg((F.sum("_c") - F.count(F.lit(1))).alias("repeated_rows")))
        lines += [faults, dup_keys, repeats]
    measures = ("rows", "null_passengers", "nonpositive_amount", "zero_distance",
                "nonpositive_minutes", "over_one_day", "misfiled", "over_six_passengers",
                "duplicate_key_rows", "repeated_rows")
    parts = [df.select(*month, *[(F.col(c) if c in df.columns else F.lit(0)).cast("bigint").alias(c)
                                 for c in measures]) for df in lines]
    return union_all(parts).groupBy(*month).agg(*[F.sum(c).alias(c) for c in measures])


def approx_distinct_keys(trips_by_fleet: Sequence[tuple[DataFrame, Fleet]],
                         key: Sequence[str] = CANDIDATE_KEY, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct candidate keys per fleet and month.

    ``rsd`` 0.01 keeps the estimate within a few percent of the truth while
    each task ships only a fixed-size sketch per group.
    """
    parts = [t.groupBy("taxi_color", "year_month_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct(*key), rsd).alias("approx_distinct_keys"))
        for t, _ in trips_by_fleet]
    return union_all(parts)


def pooled_fences(trips: DataFrame, fleet: Fleet, accuracy: int = PIPELINE_ACCURACY):
    """Rule survivors with ratios, and the fleet's pooled bounds as one scalar subquery.

    The bounds aggregate runs once and its single row becomes a constant
    the survivors are filtered against; no join is needed.
    """
    from triplake.operators.rules import rule_survivors
    survivors = with_ratios(rule_survivors(trips, fleet))
    bounds = quantile_bounds(survivors, [], accuracy).select(F.struct(
        "rows", "fare_low", "fare_high", "speed_low", "speed_high").alias("b")).scalar()
    return survivors, bounds


def _inside(bounds) -> F.Column:
    return (F.col("fare_per_mile").between(bounds.getField("fare_low"), bounds.getField("fare_high"))
            & F.col("speed_mph").between(bounds.getField("speed_low"), bounds.getField("speed_high")))


def outlier_filter_pooled(trips: DataFrame, fleet: Fleet,
                          accuracy: int = PIPELINE_ACCURACY) -> DataFrame:
    """Rule survivors kept by fences whose bounds pool all of the fleet's file months."""
    survivors, bounds = pooled_fences(trips, fleet, accuracy)
    return survivors.where(_inside(bounds)).select(
        "VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
        "total_amount", "PULocationID", "DOLocationID", "year_month_file", "fare_per_mile", "speed_mph")


def retention_funnel(trips: DataFrame, fleet: Fleet, accuracy: int = PIPELINE_ACCURACY) -> DataFrame:
    """Rows in, after rules, after pooled fences, removals, bounds and percent kept.

    The input count and the fenced count are two aggregates stacked and
    summed; the bounds (and the rule survivors' count) come from the pooled
    scalar subquery.
    """
    survivors, bounds = pooled_fences(trips, fleet, accuracy)
    zero = F.lit(0).cast("bigint")
    counts = (trips.agg(F.count(F.lit(1)).alias("rows_in"), zero.alias("rows_after_fences"))
              .unionByName(survivors.agg(zero.alias("rows_in"),
                                         F.count_if(_inside(bounds)).alias("rows_after_fences")))
              .agg(F.sum("rows_in").alias("rows_in"), F.sum("rows_after_fences").alias("rows_after_fences")))
    after_rules = F.coalesce(bounds.getField("rows"), zero)
    after_fences = F.col("rows_after_fences")
    return counts.select(
        "rows_in", after_rules.alias("rows_after_rules"), after_fences.alias("rows_after_fences"),
        (F.col("rows_in") - after_rules).alias("removed_by_rules"),
        (after_rules - after_fences).alias("removed_by_fences"),
        bounds.getField("fare_low").alias("fare_low"), bounds.getField("fare_high").alias("fare_high"),
        bounds.getField("speed_low").alias("speed_low"), bounds.getField("speed_high").alias("speed_high"),
        F.round(F.try_divide(after_fences * 100.0, F.col("rows_in")), 2).alias("pct_kept"))
