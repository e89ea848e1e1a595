import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from triplake.functions import (
    calendar_day_span, month_offset, percentile_rank, rounded_mean, rounded_ratio, round_half_away,
    speed_mph, trip_seconds, year_month,
)


def test_rounded_ratio_half_away_from_zero(spark):
    rows = [(5, 2), (-5, 2), (7, 2), (1, 3), (2, 3), (0, 4), (3, 0), (None, 2)]
    df = spark.createDataFrame(rows, "s long, n long")
    got = [r[0] for r in df.select(rounded_ratio("s", "n")).collect()]
    assert got == [3, -3, 4, 0, 1, 0, None, None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-100000, max_value=500000), min_size=1, max_size=40))
def test_rounded_mean_matches_decimal(spark, cents):
    df = spark.createDataFrame([(c,) for c in cents], "c long")
    got = df.agg(rounded_mean(F.sum("c"), F.count("c"), scale_to=1)).first()[0]
    exact = (Decimal(sum(cents)) / Decimal(len(cents)) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert got == float(exact)


def test_round_half_away_uses_decimal_text(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 2)).collect()] == [1.01, 2.68, -1.01, 0.13]


def test_time_helpers_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2023-03-12 01:50:00' p, timestamp_ntz'2023-03-12 03:10:00' d, "
                       "timestamp_ntz'2023-03-12 02:30:00' g")
        r = df.select(trip_seconds("p", "d"), year_month("g"), F.hour("g")).first()
        assert tuple(r) == (4800, "2023-03", 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_calendar_span_and_month_offset(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 5, 31, 23, 55), dt.datetime(2023, 6, 1, 0, 5), "2023-05"),
                                (dt.datetime(2022, 4, 30, 10, 0), dt.datetime(2022, 4, 30, 10, 30), "2023-05")],
                               "p timestamp_ntz, d timestamp_ntz, m string")
    rows = df.select(calendar_day_span("p", "d"), month_offset("d", "m")).collect()
    assert [tuple(r) for r in rows] == [(1, 1), (0, 13)]


def test_speed_is_zero_without_positive_hours(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, -1.0), (10.0, None), (10.0, 2.0)], "d double, h double")
    assert [r[0] for r in df.select(speed_mph("d", "h")).collect()] == [0.0, 0.0, 0.0, 5.0]


def test_percentile_rank(spark):
    df = spark.createDataFrame([(0, 100), (1, 100), (50, 7), (100, 7), (7, 100)], "p int, n long")
    assert [r[0] for r in df.select(percentile_rank("p", "n")).collect()] == [1, 1, 4, 7, 7]


def test_recommended_settings_scale_with_input():
    from triplake.session import recommended_settings
    small = recommended_settings(10 * 1024 ** 3, 64)
    big = recommended_settings(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_round_half_away_handles_extremes(spark):
    df = spark.createDataFrame([(1e25,), (float("nan"),), (float("inf"),), (None,), (-2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got[0] == 1e25 and got[1] != got[1] and got[2] == float("inf") and got[3] is None
    assert got[4] == -2.68
