"""Operator jobs without a statement: checked against the pipeline and a brute force."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from triplake.plans import operator_jobs as O
from triplake.plans.cleaning import silver_from_landing
from triplake.operators.profiling_sql import TRIAL_RULES, YELLOW_TRIPS_CTE
from triplake.sources.landing import file_months
from tests.conftest import duck


def _half_up(x, places=2):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def test_outlier_filter_and_union_equal_silver(spark, sf001):
    months = file_months(spark, sf001, "yellow")
    silver = silver_from_landing(spark, sf001, ("yellow", "green"), months)
    fenced = O.outlier_filter(spark, sf001)
    assert fenced.count() == silver.count()
    a = O.union_fleets(spark, sf001).drop("dt_ingestion")
    b = silver.drop("dt_ingestion")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stamp_lineage_keeps_rows_and_months(spark, sf001):
    df = O.stamp_lineage(spark, sf001)
    assert df.where(F.col("dt_ingestion").isNull()).count() == 0
    got = {r[0]: r[1] for r in df.groupBy("year_month_file").count().collect()}
    want = dict(duck(sf001, "SELECT year_month_file, COUNT(*) FROM green_trips GROUP BY 1"))
    assert got == want


def test_rounded_ratios_brute_force(spark, sf001):
    rows = duck(sf001, YELLOW_TRIPS_CTE + "SELECT total_amount, trip_distance, secs FROM t WHERE " + TRIAL_RULES)
    want = []
    for amount, dist, secs in rows:
        hours = _half_up(secs / 3600)
        want.append((_half_up(amount / dist), _half_up(dist / hours) if hours > 0 else 0.0))
    got = [(r.fare_per_mile, r.speed_mph) for r in O.rounded_ratios(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_percentile_labels(spark, sf001):
    rows = O.percentile_labels(spark, sf001).collect()
    assert [r.label for r in rows][:4] == ["P50", "P60", "P70", "P80"] and rows[-1].label == "P100"
    values = [r.total_amount for r in rows]
    assert values == sorted(values)
