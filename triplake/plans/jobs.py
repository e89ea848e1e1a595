"""Ready-made jobs over a landing folder.

Each job takes a ``SparkSession`` and the landing folder (which holds the
landing tables ``yellow_trips``, ``yellow_trips_drift`` and ``green_trips``
and the request table ``run_requests`` as Parquet) and returns a
DataFrame.

* Answer and report jobs build silver and gold as lazy plans straight from
  landing, so each job is one optimised Spark plan and nothing is written.
* Load jobs write a private lake (its own namespaces, under the session's
  shared checkpoint folder) and return what they wrote, read back.

Profiles read a fleet's main landing table, by default the yellow one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from triplake.contracts import (
    DEFAULT_MONTHS, FLEETS, GOLD_DETAIL, GOLD_HOURLY, GOLD_MONTHLY, GREEN, QUARANTINE, YELLOW,
    Fleet, fleet as as_fleet,
)
from triplake.operators import marts, profiling, quality
from triplake.operators.rules import trial_survivors
from triplake.plans import answers
from triplake.plans.cleaning import silver_from_landing
from triplake.plans.layers import bronze_load, gold_load, load_bronze, quarantine_load, silver_load
from triplake.plans.replay import replay
from triplake.plans.runs import backfill_request
from triplake.sources import requests as req
from triplake.sources.requests_sql import MANIFEST_BASE_URL, MANIFEST_LANDING_DIR
from triplake.sources.lake import Lake, data_dictionary_from_landing, documented_columns, landing_ordered_contracts
from triplake.sources.landing import (
    all_landing_trips, complete_months, file_months, landing_schema_check as _schema_check, landing_trips,
    primary_landing_trips, read_landing_table,
)
from triplake.operators.conform import harmonize_fleet, union_all
from triplake.operators.fences import quantile_bounds as _bounds, with_ratios
from triplake.operators.rules import rule_survivors


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_table(spark, data_dir, "run_requests")


# Silver and gold as lazy plans ---------------------------------------------


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips of the default months cleaned into the silver contract."""
    return silver_from_landing(spark, data_dir, ("yellow",), DEFAULT_MONTHS)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_from_landing(spark, data_dir, ("yellow", "green"), DEFAULT_MONTHS)


def gold_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail-mart rows of the default months."""
    return marts.gold_detail(_silver(spark, data_dir))


def gold_hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly-mart rows of the default months."""
    return marts.gold_hourly(_silver(spark, data_dir))


def gold_monthly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly-mart rows of the default months."""
    return marts.gold_monthly(_silver(spark, data_dir))


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare and speed bounds per fleet and file month, over every landed month."""
    keys = ["taxi_color", "year_month_file"]
    survivors = [with_ratios(rule_survivors(harmonize_fleet(landing_trips(spark, data_dir, f), f,
                                                            rename_vendor=False), f))
                 .select(*keys, "fare_per_mile", "speed_mph") for f in FLEETS]
    return _bounds(union_all(survivors), keys)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten cleaned yellow trips."""
    return silver_clean(spark, data_dir).drop("dt_ingestion").limit(10)


# Business answers -------------------------------------------------------------


def _fleet_silver(spark: SparkSession, data_dir: str, fleet: str) -> DataFrame:
    return silver_from_landing(spark, data_dir, (fleet,), DEFAULT_MONTHS)


def _month_silver(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    """Silver of the one file month that can hold the dropoffs of ``month``."""
    return silver_from_landing(spark, data_dir, ("yellow", "green"), [month])


def avg_monthly_revenue(spark: SparkSession, data_dir: str, fleet: str = YELLOW.color) -> DataFrame:
    """A fleet's mean monthly revenue from detail rows of the default months (one row)."""
    return answers.avg_monthly_revenue(marts.gold_detail(_fleet_silver(spark, data_dir, fleet)), fleet)


def avg_monthly_revenue_mart(spark: SparkSession, data_dir: str, fleet: str = YELLOW.color) -> DataFrame:
    """A fleet's mean monthly revenue from the monthly mart's rounded totals (one row)."""
    return answers.avg_monthly_revenue_mart(marts.gold_monthly(_fleet_silver(spark, data_dir, fleet)), fleet)


def avg_trip_revenue(spark: SparkSession, data_dir: str, fleet: str = YELLOW.color) -> DataFrame:
    """A fleet's mean revenue per trip for each dropoff month, from detail rows."""
    return answers.avg_trip_revenue(marts.gold_detail(_fleet_silver(spark, data_dir, fleet)), fleet)


def avg_trip_revenue_mart(spark: SparkSession, data_dir: str, fleet: str = YELLOW.color) -> DataFrame:
    """A fleet's mean revenue per trip for each dropoff month, from the monthly mart."""
    return answers.avg_trip_revenue_mart(marts.gold_monthly(_fleet_silver(spark, data_dir, fleet)), fleet)


def hourly_passengers_recorded(spark: SparkSession, data_dir: str, month: str = "2023-05") -> DataFrame:
    """Mean recorded passengers per dropoff hour of one month, from detail rows."""
    return answers.hourly_passengers_recorded(marts.gold_detail(_month_silver(spark, data_dir, month)), month)


def hourly_passengers_recorded_mart(spark: SparkSession, data_dir: str, month: str = "2023-05") -> DataFrame:
    """Mean recorded passengers per dropoff hour of one month, from the hourly mart."""
    return answers.hourly_passengers_recorded_mart(marts.gold_hourly(_month_silver(spark, data_dir, month)), month)


def hourly_passengers_nonnull(spark: SparkSession, data_dir: str, month: str = "2023-05") -> DataFrame:
    """Mean passengers per dropoff hour of one month over non-null counts, from detail rows."""
    return answers.hourly_passengers_nonnull(marts.gold_detail(_month_silver(spark, data_dir, month)), month)


def hourly_passengers_nonnull_mart(spark: SparkSession, data_dir: str, month: str = "2023-05") -> DataFrame:
    """Mean passengers per dropoff hour of one month over non-null counts, from the hourly mart."""
    return answers.hourly_passengers_nonnull_mart(marts.gold_hourly(_month_silver(spark, data_dir, month)), month)


def _three_marts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    silver = _silver(spark, data_dir)
    return marts.gold_detail(silver), marts.gold_hourly(silver), marts.gold_monthly(silver)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dropoff month, trips and revenue of the three marts and whether they agree."""
    return answers.mart_reconciliation(*_three_marts(spark, data_dir))


def answer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business answer from the detail mart beside its summary-mart form, and whether they agree."""
    return answers.answer_agreement(*_three_marts(spark, data_dir))


# Profiles of a fleet's main landing table ----------------------------------


def _trips(spark: SparkSession, data_dir: str, fleet: Fleet | str) -> DataFrame:
    return primary_landing_trips(spark, data_dir, fleet)


def _trial(spark: SparkSession, data_dir: str, fleet: Fleet | str) -> DataFrame:
    return trial_survivors(_trips(spark, data_dir, fleet), as_fleet(fleet))


def row_counts(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Rows per file month of the fleet's landing table, plus a total row."""
    return profiling.row_counts(_trips(spark, data_dir, fleet))


def distinct_rows(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Rows against distinct whole rows, raw and after the six rules."""
    return profiling.distinct_rows(_trips(spark, data_dir, fleet), as_fleet(fleet))


def distinct_keys(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Rows against distinct candidate keys: raw, duplicate keys with positive values, after rules."""
    return profiling.distinct_keys(_trips(spark, data_dir, fleet), as_fleet(fleet))


def value_counts(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Rows per passenger count, null included, highest first."""
    return profiling.value_counts(_trips(spark, data_dir, fleet))


def anomaly_overlap(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Null passenger counts, negative amounts and both together."""
    return profiling.anomaly_overlap(_trips(spark, data_dir, fleet))


def anomalies_by_partition(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Per file month, non-positive amounts and null passenger counts."""
    return profiling.anomalies_by_partition(_trips(spark, data_dir, fleet))


def null_pattern(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Rows with null passengers by vendor and the meter fields missing with it."""
    return profiling.null_pattern(_trips(spark, data_dir, fleet), as_fleet(fleet))


def amount_sign_by_group(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Per passenger count: rows, positive and non-positive amounts, positive share."""
    return profiling.amount_sign_by_group(_trips(spark, data_dir, fleet))


def stats_by_day_span(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Per calendar-day span: rows and the spread of distance, amount and hours."""
    return profiling.stats_by_day_span(_trips(spark, data_dir, fleet))


def zero_distance_profile(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Zero-distance trips: rows, amount signs, null passengers and shares."""
    return profiling.zero_distance_profile(_trips(spark, data_dir, fleet))


def rule_trial_volume(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Rows before and after the profiling trial of the six rules."""
    return profiling.rule_trial_volume(_trips(spark, data_dir, fleet), as_fleet(fleet))


def percentile_curve(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Percentiles 0-100 of five measures over trial survivors, long form."""
    return profiling.percentile_curve(_trial(spark, data_dir, fleet))


def align_percentiles(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Percentiles 0-100 of five measures over trial survivors, side by side."""
    return profiling.align_percentiles(_trial(spark, data_dir, fleet))


def tail_percentile_table(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Labelled upper percentiles of amount, distance and minutes."""
    return profiling.tail_percentile_table(_trial(spark, data_dir, fleet))


def ratio_percentile_table(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Labelled percentiles of rounded fare per mile and speed."""
    return profiling.ratio_percentile_table(_trial(spark, data_dir, fleet))


def tail_exceedance(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """p99 of distance, amount and minutes and the rows strictly above each."""
    return profiling.tail_exceedance(_trial(spark, data_dir, fleet))


def scatter_sample(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Seeded 10% sample of amount, distance and minutes, capped at 100,000 rows."""
    return profiling.scatter_sample(_trial(spark, data_dir, fleet))


def passenger_missing_flag(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Trial survivors with the integer missing-passenger flag."""
    return profiling.passenger_missing(_trial(spark, data_dir, fleet))


def temporal_profile(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Per-row time profile: hours, months, rounded hours, minutes, day span."""
    return profiling.temporal_profile(_trips(spark, data_dir, fleet))


def trip_metrics(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Per-row cleaning measures: durations, month offset, fare per mile, speed."""
    return profiling.trip_metrics(_trips(spark, data_dir, fleet))


def duplicate_groups(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Every row whose candidate key repeats, with its group size, ordered by key."""
    return profiling.duplicate_groups(_trips(spark, data_dir, fleet))


def residual_duplicates(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Repeated-key rows left after dropping non-positive distances and amounts."""
    return profiling.residual_duplicates(_trips(spark, data_dir, fleet))


def longest_trips(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """The ten trips crossing the most midnights."""
    return profiling.longest_trips(_trips(spark, data_dir, fleet))


def ranked_inspection(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Zero-distance trips, longest whole-minute duration first."""
    return profiling.ranked_inspection(_trips(spark, data_dir, fleet))


def null_rows(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Rows with a missing time, and rows with missing passengers."""
    return profiling.null_rows(_trips(spark, data_dir, fleet))


def degenerate_trips(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Zero-distance rows with null passengers, and rows of zero or fewer minutes."""
    return profiling.degenerate_trips(_trips(spark, data_dir, fleet))


def misfiled_trips(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Rows whose dropoff month differs from their file month, earliest first."""
    return profiling.misfiled_trips(_trips(spark, data_dir, fleet))


def month_drift_report(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Months pickups and dropoffs lie from their file month, side by side."""
    return profiling.month_drift_report(_trips(spark, data_dir, fleet))


def summary_stats(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Numeric summary of the fleet's landing table under its own column names."""
    return profiling.summary_stats(landing_trips(spark, data_dir, fleet,
                                                 tables=as_fleet(fleet).landing_tables[:1]))


def retention_funnel(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Rows kept by rules and by fences pooled over all months, with the bounds."""
    return quality.retention_funnel(_trips(spark, data_dir, fleet), as_fleet(fleet))


def outlier_filter_pooled(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """Rule survivors kept by fences pooled over all months."""
    return quality.outlier_filter_pooled(_trips(spark, data_dir, fleet), as_fleet(fleet))


def profile_bronze_fleet(spark: SparkSession, data_dir: str, fleet: Fleet | str = YELLOW) -> DataFrame:
    """A one-table profile of a fleet in long form (section, metric, value)."""
    return profiling.fleet_profile(_trips(spark, data_dir, fleet), as_fleet(fleet))


def profile_green_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-table profile of the green fleet, whose faults and rules differ."""
    return profile_bronze_fleet(spark, data_dir, GREEN)


# Quality over every landing layout -----------------------------------------


def _all_fleets(spark: SparkSession, data_dir: str):
    return [(all_landing_trips(spark, data_dir, f), f) for f in FLEETS]


def rule_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each rule rejects on its own, per fleet and file month."""
    return quality.rule_rejections(_all_fleets(spark, data_dir))


def bronze_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One data-quality line per fleet and file month."""
    return quality.bronze_quality_scorecard(_all_fleets(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and approximate distinct candidate keys per fleet and month."""
    return quality.approx_distinct_keys(_all_fleets(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every landing row that silver drops, with its first reason.

    Covers every landed month; the rows are written to a month-partitioned
    quarantine table in a private lake and returned as read back.
    """
    months = max(len(file_months(spark, data_dir, f)) for f in FLEETS)
    lake = Lake.private(spark)
    lake.create_table(QUARANTINE)
    lake.replace_present_partitions(quality.rejected_trips(_all_fleets(spark, data_dir), months),
                                    QUARANTINE)
    return lake.read(QUARANTINE)


# Requests --------------------------------------------------------------------------


def run_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run request resolved into ordered steps and months, or rejected with a reason."""
    return req.run_plan(_requests(spark, data_dir))


def source_manifest(spark: SparkSession, data_dir: str,
                    base_url: str = MANIFEST_BASE_URL,
                    landing_dir: str = MANIFEST_LANDING_DIR) -> DataFrame:
    """Landing files the requests need, from ``base_url`` into ``landing_dir``."""
    return req.source_manifest(_requests(spark, data_dir), base_url, landing_dir)


# Schema checks and the lake ----------------------------------------------------------


def landing_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing table's columns against its fleet contract: missing, extra, case, type or ok."""
    return _schema_check(spark, data_dir)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the six layer tables with position, type and partition flag."""
    return data_dictionary_from_landing(spark, data_dir)


def create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a private lake's namespaces and tables, bronze as the landing files have it, and list them."""
    return Lake.private(spark).create_layer_tables(landing_ordered_contracts(spark, data_dir))


def bronze_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow landing rows of the default months loaded into a private lake's bronze table, read back."""
    return load_bronze(spark, data_dir, Lake.private(spark), YELLOW)


def bronze_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green landing rows of the default months loaded into a private lake's bronze table, read back."""
    return load_bronze(spark, data_dir, Lake.private(spark), GREEN)


def bronze_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both fleets loaded into a private lake's bronze tables; rows written per fleet and month."""
    return bronze_load(spark, data_dir, Lake.private(spark))


def silver_load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both fleets loaded through bronze into a private lake's silver table, read back."""
    lake = Lake.private(spark)
    bronze_load(spark, data_dir, lake)
    return silver_load(lake)


def gold_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver and the three marts loaded into a private lake; rows per mart and month."""
    lake = Lake.private(spark)
    bronze_load(spark, data_dir, lake)
    silver_load(lake)
    return gold_load(lake)


def quarantine_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and quarantine refreshed together in a private lake; rows per fleet, month and reason."""
    lake = Lake.private(spark)
    bronze_load(spark, data_dir, lake)
    return quarantine_load(lake)


def document_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the loaded layer tables with its stored comment and how many rows fill it."""
    lake = Lake.private(spark)
    bronze_load(spark, data_dir, lake)
    silver_load(lake)
    gold_load(lake)
    return documented_columns(lake)


def _gold_table(spark: SparkSession, data_dir: str, which) -> DataFrame:
    lake = Lake.private(spark)
    lake.ensure_tables()
    silver = _silver(spark, data_dir)
    build = {GOLD_DETAIL.name: marts.gold_detail, GOLD_HOURLY.name: marts.gold_hourly,
             GOLD_MONTHLY.name: marts.gold_monthly}[which.name]
    lake.replace_present_partitions(build(silver), which)
    return lake.read(which)


def gold_detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold detail built from landing into a private lake, read back."""
    return _gold_table(spark, data_dir, GOLD_DETAIL)


def gold_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold hourly mart built from landing into a private lake, read back."""
    return _gold_table(spark, data_dir, GOLD_HOURLY)


def gold_monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold monthly mart built from landing into a private lake, read back."""
    return _gold_table(spark, data_dir, GOLD_MONTHLY)


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first valid request (by id) that goes through every layer and whose months are landed, into a private lake."""
    requests = _requests(spark, data_dir)
    absent = F.array_except("months", F.lit(complete_months(spark, data_dir)).cast("array<string>"))
    first = (req.run_plan(requests)
             .where((F.col("status") == "ok") & (F.col("steps")[0] == "landing") & (F.size(absent) == 0))
             .orderBy("request_id").select("request_id").limit(1).collect())
    if not first:
        return spark.createDataFrame([], "table_name string, month string, row_count bigint")
    return backfill_request(spark, data_dir, Lake.private(spark), requests, first[0].request_id)


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all valid requests in order against one new lake; writes, last request and rows per table and month."""
    return replay(spark, data_dir, Lake.private(spark), _requests(spark, data_dir))
