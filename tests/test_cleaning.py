"""Silver cleaning: fences within their rank error, silver exactly the rules plus those fences."""

import datetime as dt
import math

from pyspark.sql import functions as F

from triplake.contracts import YELLOW
from triplake.operators import quality
from triplake.operators.fences import outlier_filter, quantile_bounds, with_ratios
from triplake.operators.rules import rule_survivors
from triplake.plans import jobs
from triplake.plans.cleaning import silver_from_landing
from triplake.operators.profiling_sql import YELLOW_TRIPS_CTE, SILVER_RULES
from tests.conftest import duck
from tests.helpers import harmonized

RATIOS = """fare_per_mile AS (total_amount / trip_distance), speed_mph AS (trip_distance / (secs / 3600))"""


def _rank_ok(values, v, prob, tolerance):
    n = len(values)
    target = max(1, math.ceil(prob * n))
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_bounds_within_rank_error(spark, sf001):
    b = {r.year_month_file: r for r in jobs.quantile_bounds(spark, sf001).collect() if r.taxi_color == "yellow"}
    rows = duck(sf001, YELLOW_TRIPS_CTE + "SELECT year_month_file, total_amount / trip_distance, "
                "trip_distance / (secs / 3600) FROM t WHERE " + SILVER_RULES)
    for month in ("2023-01", "2023-03", "2023-05"):
        fare = sorted(r[1] for r in rows if r[0] == month)
        speed = sorted(r[2] for r in rows if r[0] == month)
        assert b[month].rows == len(fare)
        assert _rank_ok(fare, b[month].fare_p01, 0.01, 0.001)
        assert _rank_ok(fare, b[month].fare_p99, 0.99, 0.001)
        assert _rank_ok(speed, b[month].speed_p01, 0.01, 0.001)
        assert b[month].fare_low == b[month].fare_p01 / 2 and b[month].speed_high == 80.0


def test_silver_is_rules_then_own_fences(spark, sf001):
    bounds = jobs.quantile_bounds(spark, sf001).where("taxi_color = 'yellow'").collect()
    values = ", ".join(f"('{r.year_month_file}', {r.fare_low!r}, {r.fare_high!r}, {r.speed_low!r})" for r in bounds)
    expected = duck(sf001, YELLOW_TRIPS_CTE + f"""
        , b(m, fl, fh, sl) AS (VALUES {values})
        SELECT year_month_file, COUNT(*), SUM(CAST(round(total_amount * 100) AS BIGINT))
        FROM t JOIN b ON t.year_month_file = b.m
        WHERE {SILVER_RULES} AND total_amount / trip_distance BETWEEN fl AND fh
          AND trip_distance / (secs / 3600) BETWEEN sl AND 80 AND year_month_file <= '2023-05'
        GROUP BY 1""")
    silver = jobs.silver_clean(spark, sf001)
    got = silver.groupBy("year_month_file").agg(F.count(F.lit(1)), F.sum(F.round(F.col("total_amount") * 100)
                                                                         .cast("long"))).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in expected)
    assert silver.where("dropoff_time_year_month != year_month_file").count() == 0


def test_value_on_a_fence_is_kept(spark):
    rows = harmonized(spark, [{"trip_distance": 80.0, "total_amount": 160.0,
                               "dropoff": dt.datetime(2023, 5, 10, 11, 0, 0)}])
    survivors = with_ratios(rule_survivors(rows, YELLOW))
    bounds = spark.createDataFrame([("yellow", "2023-05", 2.0, 2.0, 80.0, 80.0)],
                                   "taxi_color string, year_month_file string, fare_low double, "
                                   "fare_high double, speed_low double, speed_high double")
    assert outlier_filter(survivors, bounds, ["taxi_color", "year_month_file"], 1).count() == 1


def test_each_month_gets_its_own_bounds(spark):
    cheap = [{"total_amount": 10.0 + i / 100, "year_month_file": "2023-04",
              "pickup": dt.datetime(2023, 4, 10, 10), "dropoff": dt.datetime(2023, 4, 10, 10, 15)} for i in range(50)]
    dear = [{"total_amount": 100.0 + i / 100} for i in range(50)]
    survivors = with_ratios(rule_survivors(harmonized(spark, cheap + dear), YELLOW))
    b = {r.year_month_file: r for r in quantile_bounds(survivors, ["year_month_file"]).collect()}
    assert b["2023-04"].fare_p99 < 4 and b["2023-05"].fare_p01 > 33


def test_month_result_independent_of_other_months(spark, sf001):
    alone = silver_from_landing(spark, sf001, ("yellow", "green"), ["2023-03"]).drop("dt_ingestion")
    batch = silver_from_landing(spark, sf001, ("yellow", "green")).drop("dt_ingestion").where(
        "year_month_file = '2023-03'")
    assert alone.exceptAll(batch).count() == 0 and batch.exceptAll(alone).count() == 0


def test_silver_plus_rejects_equal_landing(spark, sf001):
    rejected = jobs.rejected_trips(spark, sf001).groupBy("taxi_color", "year_month_file").count()
    silver = silver_from_landing(spark, sf001, ("yellow", "green"),
                                 ["2023-01", "2023-02", "2023-03", "2023-04", "2023-05", "2023-06"])
    kept = silver.groupBy("taxi_color", "year_month_file").count()
    landing = quality.rule_rejections(jobs._all_fleets(spark, sf001)).where("rule = 'min_duration'")
    j = (landing.join(kept.withColumnRenamed("count", "kept"), ["taxi_color", "year_month_file"], "left")
         .join(rejected.withColumnRenamed("count", "rej"), ["taxi_color", "year_month_file"], "left"))
    for r in j.collect():
        assert r.rows == (r.kept or 0) + (r.rej or 0), r
    reasons = {r.reason for r in jobs.rejected_trips(spark, sf001).select("reason").distinct().collect()}
    assert {"positive_amount", "min_duration", "same_month", "fare_fence"} <= reasons
