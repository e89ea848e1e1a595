"""Results depend on the rows of a landing table, not on its files or the months loaded together."""

import tempfile

import pytest

from triplake.operators.percentiles import binned_percentiles, exact_percentiles
from triplake.plans import jobs
from triplake.plans.cleaning import silver_from_landing
from triplake.sources.requests import InvalidMonths, parse_months, request_months

TABLES = ("yellow_trips", "yellow_trips_drift", "green_trips")


@pytest.fixture(scope="module")
def repacked(spark, sf0001):
    """The same landing tables as shuffled part files."""
    folder = tempfile.mkdtemp(prefix="layout-test-")
    for table in TABLES:
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(5, "total_amount").write.parquet(f"{folder}/{table}.parquet")
    return folder


def _rows(df):
    return sorted(map(str, df.drop("dt_ingestion").collect()))


@pytest.mark.parametrize("job", [jobs.quantile_bounds, jobs.silver_clean, jobs.percentile_curve, jobs.scatter_sample])
def test_other_files_same_result(spark, sf0001, repacked, job):
    assert _rows(job(spark, sf0001)) == _rows(job(spark, repacked))


def test_month_alone_equals_month_among_others(spark, sf0001, repacked):
    alone = silver_from_landing(spark, sf0001, months=["2023-03"])
    among = silver_from_landing(spark, repacked).where("year_month_file = '2023-03'")
    assert _rows(alone) == _rows(among)


def test_percentiles_have_the_exact_rank(spark):
    df = spark.range(1, 101).selectExpr("double(id) v", "double(7) same", "cast(null as double) none")
    got = {(r.measure, r.pct): r.value for r in exact_percentiles(df, ("v", "same", "none"), range(101)).collect()}
    assert got == {("v", p): float(max(p, 1)) for p in range(101)} | {("same", p): 7.0 for p in range(101)}
    binned = binned_percentiles(df, [], ("v",), (1, 50, 99), 5000).collect()
    assert {r.pct: (r.value, r.total) for r in binned} == {1: (1.0, 100), 50: (50.0, 100), 99: (99.0, 100)}


def test_month_lists_ignore_white_space_around_pieces(spark):
    assert parse_months("\t2023-02,2023-01\n") == ["2023-01", "2023-02"]
    with pytest.raises(InvalidMonths):
        parse_months("2023-01 2023-02")
    months, invalid = request_months("t")
    row = spark.createDataFrame([("\t2023-02,2023-01\n, 2023-01",)], "t string").select(months.alias("m"), invalid.alias("bad")).first()
    assert (row.m, row.bad) == (["2023-01", "2023-02"], False)
