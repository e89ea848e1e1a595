"""Percentile reports within their rank error, samples, top-k and the odd tables."""

import math
from collections import Counter

import pytest

from triplake.contracts import YELLOW
from triplake.operators import profiling
from triplake.operators.profiling_sql import TRIAL_RULES, YELLOW_TRIPS_CTE
from triplake.plans import jobs, operator_jobs
from triplake.sources.landing import primary_landing_trips
from tests.conftest import duck

TRIAL = YELLOW_TRIPS_CTE + "SELECT total_amount, trip_distance, floor(secs / 60) FROM t WHERE " + TRIAL_RULES


def _rank_ok(sorted_values, v, pct, slack):
    n = len(sorted_values)
    target = max(1, math.ceil(pct * n / 100))
    lo = sum(1 for x in sorted_values if x < v) + 1
    hi = sum(1 for x in sorted_values if x <= v)
    return lo - slack * n <= target <= hi + slack * n


def test_percentile_curve_ranks(spark, sf001):
    rows = duck(sf001, TRIAL)
    cols = {"total_amount": sorted(r[0] for r in rows), "trip_distance": sorted(r[1] for r in rows),
            "minutes": sorted(float(r[2]) for r in rows)}
    curve = jobs.percentile_curve(spark, sf001).collect()
    assert len(curve) == 505
    for r in curve:
        if r.measure in cols:
            assert _rank_ok(cols[r.measure], r.value, r.pct, 1 / 9999), r
    by_measure = {}
    for r in sorted(curve, key=lambda r: (r.measure, r.pct)):
        by_measure.setdefault(r.measure, []).append(r.value)
    assert all(v == sorted(v) for v in by_measure.values())
    wide = {r.pct: r for r in jobs.align_percentiles(spark, sf001).collect()}
    assert all(getattr(wide[r.pct], r.measure) == r.value for r in curve)


def test_labelled_tables(spark, sf001):
    tail = jobs.tail_percentile_table(spark, sf001).collect()
    assert [r.label for r in tail] == ["P50", "P60", "P70", "P80"] + [f"P{p}" for p in range(90, 101)]
    ratio = jobs.ratio_percentile_table(spark, sf001).collect()
    assert len(ratio) == 21 and ratio[0].label == "P1"


def test_tail_exceedance_counts_match_reported_limits(spark, sf001):
    r = jobs.tail_exceedance(spark, sf001).first()
    rows = duck(sf001, TRIAL)
    assert r.rows == len(rows)
    assert r.above_amount == sum(1 for x in rows if x[0] > r.p99_total_amount)
    assert r.above_distance == sum(1 for x in rows if x[1] > r.p99_trip_distance)
    assert r.above_minutes == sum(1 for x in rows if x[2] > r.p99_minutes)
    assert r.above_any == sum(1 for x in rows if x[0] > r.p99_total_amount or x[1] > r.p99_trip_distance
                              or x[2] > r.p99_minutes)


def test_scatter_sample_is_a_seeded_submultiset(spark, sf001):
    a = [tuple(r) for r in jobs.scatter_sample(spark, sf001).collect()]
    b = [tuple(r) for r in jobs.scatter_sample(spark, sf001).collect()]
    pool = Counter((x[0], x[1], int(x[2])) for x in duck(sf001, TRIAL))
    n = sum(pool.values())
    assert Counter(a) == Counter(b)
    assert not (Counter(a) - pool)
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)


def test_longest_trips_day_spans(spark, sf001):
    got = sorted((r.day_span for r in jobs.longest_trips(spark, sf001).collect()), reverse=True)
    spans = sorted((r[0] for r in duck(sf001, "SELECT date_diff('day', CAST(tpep_pickup_datetime AS DATE), "
                                       "CAST(tpep_dropoff_datetime AS DATE)) FROM yellow_trips "
                                       "WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime "
                                       "IS NOT NULL")), reverse=True)
    assert got == spans[:10]


def test_summary_stats(spark, sf001):
    s = {r.column_name: r for r in jobs.summary_stats(spark, sf001).collect()}
    assert "RatecodeID" not in s and "tpep_pickup_datetime" not in s and len(s) == 15
    n, mean, sd, lo, hi = duck(sf001, "SELECT count(total_amount), avg(total_amount), stddev_samp(total_amount), "
                                      "min(total_amount), max(total_amount) FROM yellow_trips")[0]
    r = s["total_amount"]
    assert (r["count"], r["min"], r["max"]) == (n, lo, hi)
    assert math.isclose(r.mean, mean, rel_tol=1e-9) and math.isclose(r.stddev, sd, rel_tol=1e-9)
    values = sorted(x[0] for x in duck(sf001, "SELECT total_amount FROM yellow_trips WHERE total_amount IS NOT NULL"))
    for q, pct in ((r.q25, 25), (r.q50, 50), (r.q75, 75)):
        assert _rank_ok(values, q, pct, 0.0001)


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    exact = dict(((c, m), n) for c, m, n in duck(sf001, """
        SELECT 'yellow', year_month_file, COUNT(*) FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime,
          tpep_dropoff_datetime, trip_distance, PULocationID, DOLocationID, year_month_file FROM yellow_trips)
        GROUP BY 2"""))
    for r in jobs.approx_distinct_keys(spark, sf001).collect():
        if (r.taxi_color, r.year_month_file) in exact:
            e = exact[(r.taxi_color, r.year_month_file)]
            assert abs(r.approx_distinct_keys - e) <= 0.05 * e


def test_retention_funnel_adds_up(spark, sf001):
    r = jobs.retention_funnel(spark, sf001).first()
    assert r.rows_in == r.rows_after_rules + r.removed_by_rules
    assert r.rows_after_rules == r.rows_after_fences + r.removed_by_fences
    assert r.rows_after_fences == jobs.outlier_filter_pooled(spark, sf001).count()


LIGHT_JOBS = ["row_counts", "distinct_rows", "distinct_keys", "value_counts", "anomaly_overlap",
              "anomalies_by_partition", "null_pattern", "amount_sign_by_group", "stats_by_day_span",
              "zero_distance_profile", "rule_trial_volume", "percentile_curve", "tail_exceedance",
              "duplicate_groups", "residual_duplicates", "longest_trips", "ranked_inspection", "null_rows",
              "degenerate_trips", "misfiled_trips", "month_drift_report", "rule_rejections",
              "bronze_quality_scorecard", "rejected_trips", "avg_trip_revenue", "hourly_passengers_nonnull",
              "mart_reconciliation", "profile_bronze_fleet", "trip_metrics", "summary_stats"]


@pytest.mark.parametrize("name", LIGHT_JOBS)
def test_jobs_run_on_odd_tables(spark, odd, name):
    getattr(jobs, name)(spark, odd).collect()


def test_odd_null_times_are_listed(spark, odd):
    kinds = {r.kind for r in jobs.null_rows(spark, odd).collect()}
    assert "null_passengers" in kinds


def test_equal_rows_are_sampled_one_by_one(spark):
    same = spark.range(10_000).selectExpr("10D total_amount", "2D trip_distance", "7L minutes")
    drawn = profiling.scatter_sample(same).count()
    assert abs(drawn - 1000) <= 4 * math.sqrt(900)
    assert profiling.scatter_sample(same.repartition(7)).count() == drawn
    assert profiling.scatter_sample(same, cap=50).count() == 50


def test_empty_table_has_no_keys(spark, sf0001):
    trips = primary_landing_trips(spark, sf0001, "yellow").limit(0)
    assert {tuple(r) for r in profiling.distinct_keys(trips, YELLOW).collect()} == {
        ("raw", 0, 0), ("duplicate_positive", 0, 0), ("after_rules", 0, 0)}


def test_preview_and_schema_check(spark, sf001):
    preview = jobs.preview_rows(spark, sf001)
    silver = jobs.silver_clean(spark, sf001)
    assert preview.count() == 10 and preview.exceptAll(silver.select(*preview.columns)).isEmpty()
    found = {(r.source_table, r.column_name): r.status for r in jobs.landing_schema_check(spark, sf001).collect()}
    assert {found["yellow_trips", c] for t, c in found if t == "yellow_trips"} == {"ok"}
    assert found["yellow_trips_drift", "cbd_congestion_fee"] == "extra"
    assert found["yellow_trips_drift", "VendorID"] == "type" and "missing" not in found.values()


def test_ratio_percentiles_are_ranks_of_rounded_ratios(spark, sf001):
    table = jobs.ratio_percentile_table(spark, sf001).collect()
    rows = operator_jobs.rounded_ratios(spark, sf001).select("fare_per_mile", "speed_mph").collect()
    for measure in ("fare_per_mile", "speed_mph"):
        values = sorted(r[measure] for r in rows if r[measure] is not None)
        assert all(_rank_ok(values, r[measure], float(r.label[1:]), 0.0005) for r in table)
