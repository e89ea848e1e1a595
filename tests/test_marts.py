"""Gold measures, business answers and their agreement."""

import datetime as dt

from triplake.operators import marts
from triplake.plans import answers, jobs
from triplake.plans.cleaning import to_silver
from triplake.operators.rules import with_seconds
from tests.helpers import harmonized


def _silver(spark, rows):
    return to_silver(with_seconds(harmonized(spark, rows)).drop("secs"))


def test_passenger_means(spark):
    s = _silver(spark, [{"passenger_count": p, "total_amount": a}
                        for p, a in ((2, 10.0), (0, 10.01), (None, 10.0), (4, 10.0))])
    r = marts.gold_monthly(s).first()
    assert (r.total_trips, r.total_passengers) == (4, 6)
    assert (r.avg_passengers_count_with_recorded_data, r.avg_passengers_count_all_data) == (3.0, 2.0)
    assert (r.total_amount_sum, r.avg_amount) == (40.01, 10.0)


def test_hour_with_only_null_passengers(spark):
    s = _silver(spark, [{"passenger_count": None}, {"passenger_count": None}])
    hourly = marts.gold_hourly(s)
    r = hourly.first()
    assert (r.total_passengers, r.avg_passengers_count_with_recorded_data, r.avg_passengers_count_all_data) == \
        (None, None, None)
    detail = marts.gold_detail(s)
    assert answers.hourly_passengers_recorded(detail).count() == 0
    assert answers.hourly_passengers_nonnull(detail).count() == 0
    assert answers.hourly_passengers_recorded_mart(hourly).count() == 1


def test_half_cent_mean_rounds_up(spark):
    s = _silver(spark, [{"total_amount": 1.00}, {"total_amount": 1.01}])
    assert answers.avg_trip_revenue(marts.gold_detail(s)).first().avg_trip_revenue == 1.01


def test_detail_and_mart_answers_agree(spark, sf001):
    rows = jobs.answer_agreement(spark, sf001).collect()
    assert rows and all(r.agree for r in rows)
    assert {r.answer for r in rows} == {"monthly_revenue", "trip_revenue", "passengers_recorded",
                                        "passengers_nonnull"}


def test_marts_reconcile(spark, sf001):
    rows = jobs.mart_reconciliation(spark, sf001).collect()
    assert len(rows) == 5 and all(r.consistent for r in rows)


def test_answer_shapes(spark, sf001):
    assert jobs.avg_monthly_revenue(spark, sf001).count() == 1
    months = [r[0] for r in jobs.avg_trip_revenue(spark, sf001).collect()]
    assert months == sorted(months) and len(months) == 5
    hours = [r.dropoff_time_hour for r in jobs.hourly_passengers_nonnull(spark, sf001).collect()]
    assert hours == sorted(hours)
