"""Data-quality profiles of landing trips.

Every report is a lazy DataFrame over a harmonised trip frame (one fleet's
landing rows with ``pickup_datetime`` and ``dropoff_datetime``). Reports
that count several things do so in one aggregate with ``count_if`` so the
data is read once. Repeat detection groups by the candidate key with
partial aggregation and joins the (filtered) counts back, rather than
using a window over the key: a window would put all rows of a hot key into
one task, while the join lets adaptive execution broadcast the small side
or split a skewed partition.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from triplake.contracts import CANDIDATE_KEY, Fleet
from triplake.functions import (
    calendar_day_span, hour_of, hours_rounded, month_offset, passenger_missing_flag,
    percent_labels, rounded_fare_per_mile, rounded_speed_mph, round_half_away, trip_minutes,
    trip_seconds, year_month,
)
from triplake.operators.percentiles import exact_percentiles, side_by_side
from triplake.operators.repeats import marked_rows
from triplake.operators.rules import (
    all_rules, passes, row_rules, trial_rules, trial_survivors, with_seconds,
)

INSPECTION_COLUMNS = ("VendorID", "pickup_datetime", "dropoff_datetime", "trip_distance",
                      "PULocationID", "DOLocationID", "passenger_count", "total_amount",
                      "payment_type", "year_month_file")
"""Columns shown when listing individual landing rows."""


def _spread_sort(df: DataFrame, *order) -> DataFrame:
    """Sort by ``order``, then by a hidden per-row id that is dropped again.

    The id lets the range partitioner split even a run of identical rows
    (a large group of exact copies) across tasks; order among equal keys
    is open anyway.
    """
    return (df.withColumn("_row_id", F.monotonically_increasing_id())
            .orderBy(*order, "_row_id").drop("_row_id"))


def _one_group(df: DataFrame) -> DataFrame:
    """Group on a constant so an empty input yields no row (a global agg yields one)."""
    return df.groupBy(F.lit(1).alias("_one"))


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


# Counts --------------------------------------------------------------------

def row_counts(trips: DataFrame) -> DataFrame:
    """Rows per file month plus a total row whose month is null (one pass, rollup)."""
    r = trips.rollup("year_month_file").agg(F.count(F.lit(1)).alias("rows"),
                                            F.grouping_id().alias("_g"))
    return r.select(F.when(F.col("_g") == 0, F.col("year_month_file")).alias("year_month_file"),
                    "rows")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "byte")]


def summary_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max per numeric column.

    One wide aggregate computes all but the quartiles, which are exact ranks
    over the columns' value counts; both have one row per column.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"), F.max(x).alias("max")).alias(f"m{i}"))
    moments = df.agg(*aggs).select(F.inline(F.array(*[F.col(f"m{i}") for i in range(len(cols))])))
    quartiles = exact_percentiles(df, cols, (25, 50, 75)).groupBy(F.col("measure").alias("column_name")).agg(*[
        F.max(F.when(F.col("pct") == q, F.col("value"))).alias(f"q{q}") for q in (25, 50, 75)])
    return moments.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max")


def repeated_key_rows(trips: DataFrame, key: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows whose candidate key (within ``by``) occurs more than once, with the key's row count.

    Identical whole rows share their key, so only these rows can be repeats:
    later whole-row grouping runs on them alone instead of on every row.
    The key counts are small when joined back and adaptive execution can
    broadcast them; nulls in the key compare equal.
    """
    cols = [*by, *key]
    counts = key_counts(trips, cols, 2)
    return join_key_counts(trips, counts, cols)


def distinct_rows(trips: DataFrame, fleet: Fleet, key: Sequence[str] = CANDIDATE_KEY) -> DataFrame:
    """Rows against distinct whole rows, raw and after the six rules.

    Repeated rows are counted only among rows whose candidate key repeats,
    so whole rows are shuffled for that small fraction alone. Identical rows
    pass or fail the rules together, so one grouping serves both stages.
    """
    cols = trips.columns
    flagged = with_seconds(trips).withColumn("_ok", passes(all_rules(row_rules(fleet)))).drop("secs")
    zero = F.lit(0).cast("bigint")
    totals = flagged.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col("_ok")).alias("ok_rows"),
                         zero.alias("raw_rep"), zero.alias("ok_rep"))
    whole = (repeated_key_rows(flagged, key).drop("group_rows")
             .groupBy(*cols, "_ok").agg(F.count(F.lit(1)).alias("_n")))
    reps = whole.agg(
        zero.alias("raw_rows"), zero.alias("ok_rows"),
        (F.coalesce(F.sum("_n"), zero) - F.count(F.lit(1))).alias("raw_rep"),
        (F.coalesce(F.sum(F.when(F.col("_ok"), F.col("_n"))), zero)
         - F.count_if(F.col("_ok"))).alias("ok_rep"))
    t = totals.unionByName(reps).agg(*[F.sum(c).alias(c) for c in ("raw_rows", "ok_rows", "raw_rep", "ok_rep")])
    return t.select(F.inline(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw_rows").alias("rows"),
                 (F.col("raw_rows") - F.col("raw_rep")).alias("distinct_rows")),
        F.struct(F.lit("after_rules").alias("stage"), F.col("ok_rows").alias("rows"),
                 (F.col("ok_rows") - F.col("ok_rep")).alias("distinct_rows")),
    ))).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def distinct_keys(trips: DataFrame, fleet: Fleet, key: Sequence[str] = CANDIDATE_KEY) -> DataFrame:
    """Rows against distinct candidate keys: raw, duplicate keys with positive values, after rules."""
    flagged = with_seconds(trips).select(
        *key,
        ((F.col("total_amount") > 0) & (F.col("trip_distance") > 0)).alias("_pos"),
        passes(all_rules(row_rules(fleet))).alias("_ok"))
    per_key = flagged.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"),
                                        F.count_if(F.col("_pos")).alias("_n_pos"),
                                        F.count_if(F.col("_ok")).alias("_n_ok"))
    dup = F.col("_n") > 1
    t = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("r0"), F.count(F.lit(1)).alias("k0"),
        F.coalesce(F.sum(F.when(dup, F.col("_n_pos"))), F.lit(0)).alias("r1"),
        F.count_if(dup & (F.col("_n_pos") > 0)).alias("k1"),
        F.coalesce(F.sum("_n_ok"), F.lit(0)).alias("r2"),
        F.count_if(F.col("_n_ok") > 0).alias("k2"))
    return t.select(F.inline(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("r0").alias("rows"), F.col("k0").alias("distinct_keys")),
        F.struct(F.lit("duplicate_positive").alias("stage"), F.col("r1").alias("rows"),
                 F.col("k1").alias("distinct_keys")),
        F.struct(F.lit("after_rules").alias("stage"), F.col("r2").alias("rows"),
                 F.col("k2").alias("distinct_keys")),
    )))


def value_counts(trips: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Rows per value, null as its own value, highest value first and null last."""
    return trips.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).orderBy(
        F.col(column).desc_nulls_last())


def anomaly_overlap(trips: DataFrame) -> DataFrame:
    """Null passenger counts, negative amounts, and both, in one pass."""
    null_pax = F.col("passenger_count").isNull()
    neg = F.col("total_amount") < 0
    return trips.agg(F.count_if(null_pax).alias("null_passengers"),
                     F.count_if(neg).alias("negative_amount"),
                     F.count_if(null_pax & neg).alias("both"))


def anomalies_by_partition(trips: DataFrame) -> DataFrame:
    """Per file month, non-positive amounts and null passenger counts; zero counts omitted."""
    t = trips.groupBy("year_month_file").agg(
        F.count_if(F.col("total_amount") <= 0).alias("_amt"),
        F.count_if(F.col("passenger_count").isNull()).alias("_pax"))
    long = t.select("year_month_file", F.inline(F.array(
        F.struct(F.lit("nonpositive_amount").alias("kind"), F.col("_amt").alias("rows")),
        F.struct(F.lit("null_passengers").alias("kind"), F.col("_pax").alias("rows")))))
    return long.where(F.col("rows") > 0).select("kind", "year_month_file", "rows")


NULL_PATTERN_OUTPUT = (("VendorID", "int"), ("RatecodeID", "string"), ("store_and_fwd_flag", "string"),
                       ("congestion_surcharge", "double"), ("airport_fee", "double"))


def null_pattern(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """Rows with null passengers grouped by the fields that go missing with it.

    The grouping columns come from the fleet profile; output columns the
    fleet does not group by are null.
    """
    g = (trips.where(F.col("passenger_count").isNull())
         .groupBy(*fleet.null_pattern_columns).agg(F.count(F.lit(1)).alias("rows")))
    cols = [F.col(n).cast(t).alias(n) if n in fleet.null_pattern_columns
            else F.lit(None).cast(t).alias(n) for n, t in NULL_PATTERN_OUTPUT]
    return g.select(*cols, "rows")


def amount_sign_by_group(trips: DataFrame, key: str = "passenger_count") -> DataFrame:
    """Per value of ``key``: rows, positive and non-positive amounts, and the positive share."""
    g = trips.groupBy(key).agg(F.count(F.lit(1)).alias("rows"),
                               F.count_if(F.col("total_amount") > 0).alias("positive"),
                               F.count_if(F.col("total_amount") <= 0).alias("nonpositive"))
    return g.withColumn("positive_share", _share(F.col("positive"), F.col("rows"))).orderBy(key)


def stats_by_day_span(trips: DataFrame) -> DataFrame:
    """Per calendar-day span (descending): rows and the spread of distance, amount and hours."""
    t = trips.select(
        calendar_day_span("pickup_datetime", "dropoff_datetime").alias("day_span"),
        "trip_distance", "total_amount",
        hours_rounded(trip_seconds("pickup_datetime", "dropoff_datetime")).alias("hours"))
    return t.groupBy("day_span").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("trip_distance").alias("min_trip_distance"),
        F.max("trip_distance").alias("max_trip_distance"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.min("total_amount").alias("min_total_amount"),
        F.max("total_amount").alias("max_total_amount"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.max("hours").alias("max_hours"),
        F.avg("hours").alias("avg_hours"),
    ).orderBy(F.col("day_span").desc_nulls_last())


def zero_distance_profile(trips: DataFrame) -> DataFrame:
    """Zero-distance trips: rows, amount signs, null passengers and two shares; no row if none."""
    g = _one_group(trips.where(F.col("trip_distance") == 0)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("total_amount") > 0).alias("positive"),
        F.count_if(F.col("total_amount") <= 0).alias("nonpositive"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_passengers"))
    return g.select("rows", "positive", "nonpositive",
                    _share(F.col("positive"), F.col("rows")).alias("positive_share"),
                    "null_passengers",
                    _share(F.col("null_passengers"), F.col("rows")).alias("null_passenger_share"))


# Per-row profiles ------------------------------------------------------------

def temporal_profile(trips: DataFrame) -> DataFrame:
    """Ten source columns plus hours, months, rounded hours, whole minutes and day span."""
    secs = trip_seconds("pickup_datetime", "dropoff_datetime")
    return trips.select(
        "VendorID", "passenger_count", "total_amount", "pickup_datetime", "dropoff_datetime",
        "trip_distance", "PULocationID", "DOLocationID", "year_month_file", "RatecodeID",
        hour_of("pickup_datetime").alias("pickup_hour"),
        hour_of("dropoff_datetime").alias("dropoff_hour"),
        year_month("pickup_datetime").alias("pickup_year_month"),
        year_month("dropoff_datetime").alias("dropoff_year_month"),
        hours_rounded(secs).alias("hours"),
        trip_minutes(secs).alias("minutes"),
        calendar_day_span("pickup_datetime", "dropoff_datetime").alias("day_span"),
    )


def trip_metrics(trips: DataFrame) -> DataFrame:
    """Per-row cleaning measures, unrounded: durations, month offset, fare per mile, speed."""
    secs = F.col("secs")
    hours = secs / 3600
    return (with_seconds(trips).select(
        "VendorID", "pickup_datetime", "dropoff_datetime", "trip_distance", "total_amount",
        "year_month_file", "secs",
        trip_minutes(secs).alias("minutes"),
        hours.alias("hours"),
        (secs / 86400).alias("days"),
        month_offset("dropoff_datetime", "year_month_file").alias("month_offset"),
        F.when(F.col("trip_distance") != 0, F.try_divide(F.col("total_amount"), F.col("trip_distance")))
        .alias("fare_per_mile"),
        F.when(hours > 0, F.col("trip_distance") / hours).otherwise(F.lit(0.0)).alias("speed_mph"),
    ))


# Profiling trial rules and their survivors -----------------------------------------

def rule_trial_volume(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """Rows before and after the profiling trial rules, in one pass."""
    return trips.agg(F.count(F.lit(1)).alias("rows_before"),
                     F.count_if(passes(all_rules(trial_rules(fleet)))).alias("rows_after"))


def trial_measures(survivors: DataFrame) -> DataFrame:
    """Amount, distance, whole minutes and the rounded ratios of trial survivors."""
    return survivors.select(
        "total_amount", "trip_distance", F.col("minutes").cast("double").alias("minutes"),
        rounded_fare_per_mile("total_amount", "trip_distance").alias("fare_per_mile"),
        rounded_speed_mph("trip_distance", "secs").alias("speed_mph"))


CURVE_MEASURES = ("total_amount", "trip_distance", "minutes", "fare_per_mile", "speed_mph")


def percentile_curve(survivors: DataFrame) -> DataFrame:
    """Percentiles 0-100 of every measure: one row per measure and percent."""
    return exact_percentiles(trial_measures(survivors), CURVE_MEASURES, range(101))


def align_percentiles(survivors: DataFrame) -> DataFrame:
    """One row per percent 0-100 with every measure's percentile side by side."""
    return side_by_side(percentile_curve(survivors), CURVE_MEASURES)


TAIL_PERCENTS = (50, 60, 70, 80, 90, 91, 92, 93, 94, 95, 96, 97, 98, 99, 100)
RATIO_PERCENTS = (1, 5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 91, 92, 93, 94, 95, 96, 97, 98, 99, 100)


def tail_percentile_table(survivors: DataFrame) -> DataFrame:
    """Labelled upper percentiles of amount and distance (2 places) and minutes (int)."""
    cols = ("total_amount", "trip_distance", "minutes")
    return side_by_side(exact_percentiles(trial_measures(survivors), cols, TAIL_PERCENTS), cols).select(
        percent_labels("pct").alias("label"),
        round_half_away("total_amount", 2).alias("total_amount"),
        round_half_away("trip_distance", 2).alias("trip_distance"),
        F.col("minutes").cast("int").alias("minutes"))


def ratio_percentile_table(survivors: DataFrame) -> DataFrame:
    """Labelled percentiles of rounded fare per mile and speed."""
    cols = ("fare_per_mile", "speed_mph")
    return side_by_side(exact_percentiles(trial_measures(survivors), cols, RATIO_PERCENTS), cols).select(
        percent_labels("pct").alias("label"), *cols)


def tail_exceedance(survivors: DataFrame) -> DataFrame:
    """p99 of distance, amount and minutes, and the rows strictly above each.

    The three limits are one row used as a scalar subquery (computed once,
    then a constant), so every count is taken in one more pass without
    joining.
    """
    m = survivors.select("trip_distance", "total_amount",
                         F.col("minutes").cast("double").alias("minutes"))
    cols = ("trip_distance", "total_amount", "minutes")
    limits = side_by_side(exact_percentiles(m, cols, (99,)), cols).select(F.struct(
        F.col("trip_distance").alias("d"), F.col("total_amount").alias("a"), F.col("minutes").alias("m"),
    ).alias("limits")).scalar()
    d99, a99, m99 = limits.getField("d"), limits.getField("a"), limits.getField("m")
    above_d = F.col("trip_distance") > d99
    above_a = F.col("total_amount") > a99
    above_m = F.col("minutes") > m99
    counts = m.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(above_d).alias("above_distance"),
        F.count_if(above_a).alias("above_amount"),
        F.count_if(above_m).alias("above_minutes"),
        F.count_if(above_d | above_a | above_m).alias("above_any"))
    return counts.select(d99.alias("p99_trip_distance"), a99.alias("p99_total_amount"),
                         m99.alias("p99_minutes"), "rows", "above_distance", "above_amount",
                         "above_minutes", "above_any")


def scatter_sample(survivors: DataFrame, fraction: float = 0.1, seed: int = 42,
                   cap: int = 100_000) -> DataFrame:
    """A seeded sample of amount, distance and minutes, capped at ``cap`` rows.

    Every row is drawn for itself, equal rows too: these are counted and told
    apart by number, and a hash of values, number and seed decides. So the
    sample does not depend on files or tasks; the cap keeps the lowest hashes.
    """
    cols = ("total_amount", "trip_distance", "minutes")
    copies = (survivors.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_n"))))
    draw = F.xxhash64(F.lit(seed), *cols, "_copy")
    return (copies.withColumn("_draw", draw).where(F.col("_draw") < int((fraction - 0.5) * 2**64))
            .orderBy("_draw").limit(cap).select(*cols))


def passenger_missing(survivors: DataFrame) -> DataFrame:
    """Trial survivors with ``no_passenger`` = 1 when the count is null or not positive."""
    return survivors.select(*INSPECTION_COLUMNS,
                            passenger_missing_flag("passenger_count").alias("no_passenger"))


# Repeats ---------------------------------------------------------------------------

def key_counts(df: DataFrame, key: Sequence[str], min_rows: int) -> DataFrame:
    """Rows per key (nulls equal) for keys with at least ``min_rows`` rows; key columns prefixed ``_k_``."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("group_rows"))
    return counts.where(F.col("group_rows") >= min_rows).select(
        *[F.col(k).alias(f"_k_{k}") for k in key], "group_rows")


def join_key_counts(df: DataFrame, counts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``counts``, with its ``group_rows``; nulls compare equal.

    Rows are tested against a compact filter of the counted keys first, so
    where the counts are too many to broadcast, only rows that may match are
    shuffled.
    """
    counted = [f"_k_{k}" for k in key]
    marked = marked_rows(df, counts, key, counted)
    cond = [F.col(k).eqNullSafe(F.col(c)) for k, c in zip(key, counted)]
    return marked.join(counts, cond, "inner").drop(*counted)


def duplicate_groups(trips: DataFrame, key: Sequence[str] = CANDIDATE_KEY) -> DataFrame:
    """Every row whose candidate key repeats, with its group size, ordered by key.

    Nulls in the key compare equal. Extra sort columns after the key let a
    range partition split even a very large group across tasks.
    """
    rows = trips.select(*INSPECTION_COLUMNS)
    out = join_key_counts(rows, key_counts(rows, key, 2), key)
    order = ["VendorID", "pickup_datetime", "dropoff_datetime", "trip_distance",
             "DOLocationID", "PULocationID", "total_amount", "passenger_count", "payment_type",
             "year_month_file"]
    return _spread_sort(out.select(*INSPECTION_COLUMNS, "group_rows"), *order)


def residual_duplicates(trips: DataFrame, key: Sequence[str] = CANDIDATE_KEY) -> DataFrame:
    """Repeated-key rows left after dropping non-positive distances and amounts.

    A charge and its negated refund leave nothing; exact repeats stay. A
    positive row's key repeats among kept rows exactly when it repeats among
    positive rows, so one grouping of the positive rows is enough.
    """
    kept = trips.select(*INSPECTION_COLUMNS).where(
        (F.col("trip_distance") > 0) & (F.col("total_amount") > 0))
    out = join_key_counts(kept, key_counts(kept, key, 2), key)
    return _spread_sort(out.select(*INSPECTION_COLUMNS, "group_rows"),
                        "VendorID", "pickup_datetime", "dropoff_datetime", "trip_distance",
                        "total_amount", "PULocationID", "DOLocationID", "passenger_count",
                        "payment_type", "year_month_file")


# Inspection lists --------------------------------------------------------------

def longest_trips(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` trips crossing the most midnights (a top-k, not a full sort)."""
    secs = trip_seconds("pickup_datetime", "dropoff_datetime")
    t = trips.select(calendar_day_span("pickup_datetime", "dropoff_datetime").alias("day_span"),
                     "VendorID", "pickup_datetime", "dropoff_datetime",
                     hours_rounded(secs).alias("hours"), "trip_distance", "total_amount",
                     "year_month_file").where(F.col("day_span").isNotNull())
    return t.orderBy(F.col("day_span").desc(), F.col("hours").desc(), "pickup_datetime",
                     "VendorID", "trip_distance", "total_amount").limit(k)


def ranked_inspection(trips: DataFrame) -> DataFrame:
    """Zero-distance trips, longest whole-minute duration first, nulls last."""
    t = trips.where(F.col("trip_distance") == 0).select(
        trip_minutes(trip_seconds("pickup_datetime", "dropoff_datetime")).alias("minutes"),
        "VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
        "passenger_count", "total_amount", "year_month_file")
    return _spread_sort(t, F.col("minutes").desc_nulls_last(), "pickup_datetime", "VendorID")


def _kinds(df: DataFrame, kinds: dict[str, Column]) -> DataFrame:
    """One output row per input row and kind it meets (a row can meet several).

    The kinds are also a filter of their own, which the scan can use.
    """
    tags = F.filter(F.array(*[F.when(cond, F.lit(k)) for k, cond in kinds.items()]),
                    lambda x: x.isNotNull())
    return df.where(reduce(Column.__or__, kinds.values())).withColumn("kind", F.explode(tags))


def null_rows(trips: DataFrame) -> DataFrame:
    """Rows with a missing pickup or dropoff time, and rows with missing passengers."""
    rows = _kinds(trips.select(*INSPECTION_COLUMNS), {
        "null_time": F.col("pickup_datetime").isNull() | F.col("dropoff_datetime").isNull(),
        "null_passengers": F.col("passenger_count").isNull(),
    })
    return rows.select("kind", *INSPECTION_COLUMNS)


def degenerate_trips(trips: DataFrame) -> DataFrame:
    """Zero-distance rows with null passengers, and rows lasting zero or fewer whole minutes."""
    rows = trips.select(
        trip_minutes(trip_seconds("pickup_datetime", "dropoff_datetime")).alias("minutes"),
        *INSPECTION_COLUMNS)
    rows = _kinds(rows, {
        "zero_distance_null_passengers": (F.col("trip_distance") == 0)
        & F.col("passenger_count").isNull(),
        "nonpositive_minutes": F.col("minutes") <= 0,
    })
    return rows.select("kind", "minutes", *INSPECTION_COLUMNS)


def misfiled_trips(trips: DataFrame) -> DataFrame:
    """Rows whose dropoff month differs from their file month, earliest month first."""
    t = trips.select(year_month("dropoff_datetime").alias("dropoff_year_month"),
                     *INSPECTION_COLUMNS)
    return _spread_sort(t.where(F.col("dropoff_year_month") != F.col("year_month_file")),
                        "dropoff_year_month", "pickup_datetime", "VendorID")


def month_drift_report(trips: DataFrame) -> DataFrame:
    """How many months pickups and dropoffs lie from the file month, side by side.

    Each row contributes a pickup and a dropoff offset; one aggregate counts
    both sides per offset, so no join of two histograms is needed.
    """
    sides = trips.select(F.inline(F.array(
        F.struct(F.lit("p").alias("side"),
                 month_offset("pickup_datetime", "year_month_file").alias("offset")),
        F.struct(F.lit("d").alias("side"),
                 month_offset("dropoff_datetime", "year_month_file").alias("offset")),
    ))).where(F.col("offset") > 0)
    return sides.groupBy("offset").agg(
        F.count_if(F.col("side") == "p").alias("pickup_rows"),
        F.count_if(F.col("side") == "d").alias("dropoff_rows")).orderBy("offset")


# End-to-end profile -------------------------------------------------------------

def fleet_profile(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """One long table (section, metric, value) of the facts that motivate each cleaning rule.

    Sections: volume per file month, null counts per column, repeats,
    anomalies, zero distances, misfiled months, trial-rule volume and the
    p1/p50/p99 of amount, distance and minutes over trial survivors.
    """
    def long(df: DataFrame, section: str) -> DataFrame:
        cols = df.columns
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(section).alias("section"), F.lit(c).alias("metric"),
                     F.col(c).cast("double").alias("value")) for c in cols])))

    source_cols = [c for c in trips.columns if c != "taxi_color"]
    volume = row_counts(trips).select(
        F.lit("volume").alias("section"),
        F.coalesce(F.col("year_month_file"), F.lit("total")).alias("metric"),
        F.col("rows").cast("double").alias("value"))
    nulls = long(trips.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in source_cols]), "nulls")
    repeats = distinct_rows(trips, fleet).select(
        F.lit("repeats").alias("section"), F.concat(F.col("stage"), F.lit("_repeated_rows")).alias("metric"),
        F.col("repeated_rows").cast("double").alias("value"))
    anomalies = long(anomaly_overlap(trips), "anomalies")
    zero = long(zero_distance_profile(trips), "zero_distance")
    misfiled = long(trips.agg(F.count_if(year_month("dropoff_datetime") != F.col("year_month_file"))
                              .alias("misfiled_rows")), "misfiled")
    trial = long(rule_trial_volume(trips, fleet), "trial_rules")
    s = trial_survivors(trips, fleet)
    values = s.select("total_amount", "trip_distance", "minutes")
    pct_long = exact_percentiles(values, values.columns, (1, 50, 99)).select(
        F.lit("percentiles").alias("section"), F.concat("measure", F.lit("_p"), "pct").alias("metric"), "value")
    return (volume.unionByName(nulls).unionByName(repeats).unionByName(anomalies)
            .unionByName(zero).unionByName(misfiled).unionByName(trial).unionByName(pct_long))
