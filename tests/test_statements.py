"""Each exactly-defined job against the DuckDB statement kept beside its code."""

import datetime as dt
import math
from collections import Counter

import pytest

from triplake.operators import profiling_sql as P
from triplake.operators import quality_sql as Q
from triplake.plans import jobs, operator_jobs as O, operator_jobs_sql as S, revenue, revenue_sql as V
from triplake.sources import requests_sql as R
from triplake.streaming import hourly_sql as H
from triplake.streaming import jobs as stream_jobs
from tests.conftest import duck

PAIRS = {
    "misfiled_revenue": (revenue.misfiled_revenue, V.MISFILED_REVENUE_SQL),
    "net_revenue_after_refunds": (revenue.net_revenue_after_refunds, V.NET_REVENUE_AFTER_REFUNDS_SQL),
    "delivery_changes": (revenue.delivery_changes, V.DELIVERY_CHANGES_SQL),
    "source_manifest": (jobs.source_manifest, R.SOURCE_MANIFEST_SQL),
    "run_plan": (jobs.run_plan, R.RUN_PLAN_SQL),
    "stream_hourly_trips": (stream_jobs.stream_hourly_trips, H.HOURLY_TRIPS_SQL),
    "row_counts": (jobs.row_counts, P.ROW_COUNTS_SQL),
    "distinct_rows": (jobs.distinct_rows, P.DISTINCT_ROWS_SQL),
    "distinct_keys": (jobs.distinct_keys, P.DISTINCT_KEYS_SQL),
    "value_counts": (jobs.value_counts, P.VALUE_COUNTS_SQL),
    "anomaly_overlap": (jobs.anomaly_overlap, P.ANOMALY_OVERLAP_SQL),
    "anomalies_by_partition": (jobs.anomalies_by_partition, P.ANOMALIES_BY_PARTITION_SQL),
    "null_pattern": (jobs.null_pattern, P.NULL_PATTERN_SQL),
    "amount_sign_by_group": (jobs.amount_sign_by_group, P.AMOUNT_SIGN_BY_GROUP_SQL),
    "stats_by_day_span": (jobs.stats_by_day_span, P.STATS_BY_DAY_SPAN_SQL),
    "zero_distance_profile": (jobs.zero_distance_profile, P.ZERO_DISTANCE_PROFILE_SQL),
    "rule_trial_volume": (jobs.rule_trial_volume, P.RULE_TRIAL_VOLUME_SQL),
    "passenger_missing_flag": (jobs.passenger_missing_flag, P.PASSENGER_MISSING_FLAG_SQL),
    "temporal_profile": (jobs.temporal_profile, P.TEMPORAL_PROFILE_SQL),
    "trip_metrics": (jobs.trip_metrics, P.TRIP_METRICS_SQL),
    "duplicate_groups": (jobs.duplicate_groups, P.DUPLICATE_GROUPS_SQL),
    "residual_duplicates": (jobs.residual_duplicates, P.RESIDUAL_DUPLICATES_SQL),
    "ranked_inspection": (jobs.ranked_inspection, P.RANKED_INSPECTION_SQL),
    "null_rows": (jobs.null_rows, P.NULL_ROWS_SQL),
    "degenerate_trips": (jobs.degenerate_trips, P.DEGENERATE_TRIPS_SQL),
    "misfiled_trips": (jobs.misfiled_trips, P.MISFILED_TRIPS_SQL),
    "month_drift_report": (jobs.month_drift_report, P.MONTH_DRIFT_REPORT_SQL),
    "rule_rejections": (jobs.rule_rejections, Q.RULE_REJECTIONS_SQL),
    "bronze_quality_scorecard": (jobs.bronze_quality_scorecard, Q.BRONZE_QUALITY_SCORECARD_SQL),
    "landing_scan": (O.landing_scan, S.LANDING_SCAN_SQL),
    "partition_scan": (O.partition_scan, S.PARTITION_SCAN_SQL),
    "conform_schema": (O.conform_drifted_layout, S.CONFORM_SCHEMA_SQL),
    "select_trip_columns": (O.select_trip_columns, S.SELECT_TRIP_COLUMNS_SQL),
    "harmonize_fleet": (O.harmonize_fleet, S.HARMONIZE_FLEET_SQL),
    "rule_filter": (O.rule_filter, S.RULE_FILTER_SQL),
    "rule_positive_amount": (O.rule_positive_amount, S.RULE_POSITIVE_AMOUNT_SQL),
    "rule_min_duration": (O.rule_min_duration, S.RULE_MIN_DURATION_SQL),
    "rule_positive_distance": (O.rule_positive_distance, S.RULE_POSITIVE_DISTANCE_SQL),
    "rule_max_duration": (O.rule_max_duration, S.RULE_MAX_DURATION_SQL),
    "rule_same_month": (O.rule_same_month, S.RULE_SAME_MONTH_SQL),
    "rule_passenger_cap": (O.rule_passenger_cap, S.RULE_PASSENGER_CAP_SQL),
    "passenger_recorded_flag": (O.passenger_recorded_flag, S.PASSENGER_RECORDED_FLAG_SQL),
    "union_months": (O.union_months, S.UNION_MONTHS_SQL),
    "trip_durations": (O.trip_durations, S.TRIP_DURATIONS_SQL),
    "calendar_day_span": (O.calendar_day_span_rows, S.CALENDAR_DAY_SPAN_SQL),
    "time_buckets": (O.time_buckets, S.TIME_BUCKETS_SQL),
    "month_offset": (O.month_offset, S.MONTH_OFFSET_SQL),
    "fare_per_mile": (O.fare_per_mile, S.FARE_PER_MILE_SQL),
    "speed_mph": (O.speed_mph, S.SPEED_MPH_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_statement(spark, sf001, name):
    job, sql = PAIRS[name]
    frame = job(spark, sf001)
    assert frame.columns == [r[0] for r in duck(sf001, f"DESCRIBE SELECT * FROM ({sql})")]
    got = Counter(tuple(_norm(x) for x in r) for r in frame.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in duck(sf001, sql))
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


def test_zone_revenue_adds_up_to_the_hourly_mart(spark, sf001):
    zones = Counter()
    for r in revenue.zone_revenue_by_hour(spark, sf001).collect():
        zones[r.dropoff_time_hour] += r.trips
    hours = Counter()
    for r in jobs.gold_hourly_rows(spark, sf001).collect():
        hours[r.dropoff_time_hour] += r.total_trips
    assert zones and zones == hours
