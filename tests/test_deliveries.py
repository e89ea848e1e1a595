"""Files delivered several times: the latest one counts, and only changed months are restated."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import DataFrameWriter

from triplake.contracts import BOUNDS_HISTORY, GREEN, LAYER_TABLES, QUARANTINE, SILVER, YELLOW
from triplake.operators.conform import ContractError
from triplake.plans import deliveries, jobs
from triplake.plans.layers import bronze_load, gold_load, quarantine_load, silver_load
from triplake.plans.revenue import delivery_changes
from triplake.sources.files import file_month, read_landing_files
from triplake.sources.lake import Lake, documented_columns
from triplake.sources.landing import read_landing_table
from triplake.sources.transfer import land_files
from tests.conftest import duck
from tests.helpers import sorts_at

LATEST = """
SELECT taxi_color, regexp_extract(file_name, '\\d{4}-\\d{2}') AS month, file_name, delivered_at,
       (SELECT count(DISTINCT x.delivered_at) FROM d x WHERE x.file_name = d.file_name),
       count(*), round(sum(total_amount), 2)
FROM d WHERE delivered_at = (SELECT max(x.delivered_at) FROM d x WHERE x.file_name = d.file_name)
GROUP BY ALL"""
BOTH = """WITH d AS (SELECT 'yellow' AS taxi_color, file_name, delivered_at, total_amount FROM yellow_deliveries
UNION ALL SELECT 'green', file_name, delivered_at, total_amount FROM green_deliveries)"""


def _content(df):
    return sorted(map(str, df.drop("dt_ingestion").collect()))


def test_latest_delivery_wins_and_a_rerun_changes_nothing(spark, sf0001):
    lake = Lake.private(spark, "t")
    report = sorted(tuple(r) for r in deliveries.load_delivered_files(spark, sf0001, lake).collect())
    expected = sorted(duck(sf0001, BOTH + LATEST))
    assert [r[:6] for r in report] == [r[:6] for r in expected]
    assert [r[6] for r in report] == pytest.approx([r[6] for r in expected])
    before = _content(lake.read(YELLOW.bronze))
    assert sorted(tuple(r) for r in deliveries.load_delivered_files(spark, sf0001, lake).collect()) == report
    assert _content(lake.read(YELLOW.bronze)) == before


def test_deliveries_land_without_sorting_the_rows(spark, sf0001, monkeypatch):
    sorts = sorts_at(monkeypatch, spark, DataFrameWriter, "parquet")
    deliveries.load_delivered_files(spark, sf0001, Lake.private(spark, "t"))
    assert sorts == [False, False]


def test_restated_months_end_as_one_load_of_the_latest_deliveries(spark, sf0001):
    restated, once = Lake.private(spark, "t"), Lake.private(spark, "t")
    rows = deliveries.restate_months(spark, sf0001, restated).collect()
    months = sorted({r.year_month_file for r in deliveries.load_delivered_files(spark, sf0001, once).collect()})
    silver_load(once, months)
    gold_load(once, months)
    for table in LAYER_TABLES:
        assert _content(restated.read(table)) == _content(once.read(table)), table.name
    assert len(rows) == len({(r.taxi_color, r.year_month_file) for r in rows}) and any(r.restatements for r in rows)
    assert all(r.restatements or (r.first_trips, r.first_revenue) == (r.final_trips, r.final_revenue) for r in rows)


def test_bounds_history_keeps_one_row_per_delivery(spark, sf0001):
    lake = Lake.private(spark, "t")
    first = deliveries.fleet_month_bounds_history(spark, sf0001, lake).collect()
    again = deliveries.fleet_month_bounds_history(spark, sf0001, lake).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    loads = duck(sf0001, BOTH + "SELECT count(DISTINCT (file_name, delivered_at)) FROM d")[0][0]
    assert len(first) == loads == lake.read(BOUNDS_HISTORY).count()
    unchanged = {(r.taxi_color, r.year_month_file, r.load_no) for r in delivery_changes(spark, sf0001).collect() if not r.reload_needed}
    for r in first:
        if (r.taxi_color, r.year_month_file, r.load_no) in unchanged:
            assert r.fare_low_drift in (0, None) and r.speed_low_drift in (0, None)
        assert (r.load_no == 1) <= (r.fare_low_drift is None)


def test_changes_of_repeated_rows_nulls_and_undated_deliveries(spark, tmp_path):
    # Made-up rows: file month, day of the delivery, zone, amount and how often the row comes.
    loads = [("01", 1, 7, 5.0, 3), ("01", 1, None, None, 1), ("01", 2, 7, 5.0, 1), ("01", 2, None, None, 1),
             ("01", 3, 7, 5.0, 1), ("01", 3, None, None, 1), ("01", 4, 7, 5.25, 1), ("01", 4, 7, None, 2),
             ("01", 5, 7, 5.25, 1), ("01", 5, 7, None, 2), ("02", 1, 7, 5.0, 4),
             ("03", None, 7, 5.0, 2), ("03", 2, 7, 5.0, 2), (None, 1, 7, 5.0, 1), (None, 2, 7, 5.0, 1)]
    rows = [(m and f"yellow_tripdata_2023-{m}.parquet", d and dt.datetime(2023, 7, d), zone, amount)
            for m, d, zone, amount, times in loads for _ in range(times)]
    frame = spark.createDataFrame(rows, "file_name string, delivered_at timestamp_ntz, PULocationID int, total_amount double")
    frame.write.parquet(f"{tmp_path}/yellow_deliveries.parquet")
    frame.limit(0).write.parquet(f"{tmp_path}/green_deliveries.parquet")
    got = sorted(tuple(r) for r in delivery_changes(spark, str(tmp_path)).collect())
    assert got == [("yellow", f"2023-{m}", n, dt.datetime(2023, 7, day), *found) for m, n, day, *found in (
        ("01", 2, 2, 2, 2, 0, -10.0, True), ("01", 3, 3, 2, 0, 0, 0.0, False), ("01", 4, 4, 0, 2, 3, 0.25, True),
        ("01", 5, 5, 3, 0, 0, 0.0, False), ("03", 2, 2, 0, 0, 2, 10.0, True))]


def test_landed_files_load_with_the_month_of_their_name(spark, sf0001, tmp_path):
    source = read_landing_table(spark, sf0001, "yellow_trips_drift").drop("year_month_file")
    name = "yellow_tripdata_2023-06.parquet"
    source.coalesce(1).write.parquet(str(tmp_path / "written"))
    part = next(p for p in os.listdir(tmp_path / "written") if re.fullmatch(r"part-.*\.parquet", p))
    manifest = spark.createDataFrame(
        [("yellow", "2023-06", name, f"file://{tmp_path}/written/{part}", f"{tmp_path}/landing/{name}", "ok")],
        "taxi_color string, year_month string, file_name string, url string, landing_path string, status string")
    landed = land_files(manifest, tasks=1).collect()
    assert [r.status for r in landed] == ["landed"]
    rows = read_landing_files(spark, [r.landing_path for r in landed], YELLOW)
    assert rows.columns == YELLOW.landing.names and rows.count() == source.count()
    assert [r[0] for r in rows.select("year_month_file").distinct().collect()] == ["2023-06"]
    with pytest.raises(ValueError):
        file_month(name, GREEN)
    with pytest.raises(ContractError):
        source.drop("tip_amount").write.parquet(str(tmp_path / name))
        read_landing_files(spark, [str(tmp_path / name)], YELLOW)


def test_quarantine_and_silver_share_every_landing_row(spark, sf0001):
    lake = Lake.private(spark, "t")
    bronze_load(spark, sf0001, lake, ["2023-01", "2023-02"])
    report = quarantine_load(lake, ["2023-01", "2023-02"]).collect()
    assert len(report) == 2 * 2 * 8
    for fleet in (YELLOW, GREEN):
        for month in ("2023-01", "2023-02"):
            dropped = sum(r.rows for r in report if (r.taxi_color, r.year_month_file) == (fleet.color, month))
            kept = lake.read(SILVER, [month]).where(f"taxi_color = '{fleet.color}'").count()
            assert kept + dropped == lake.read(fleet.bronze, [month]).count()
    assert lake.read(QUARANTINE).count() == sum(r.rows for r in report)


def test_every_column_is_documented(spark, sf0001):
    lake = Lake.private(spark, "t")
    bronze_load(spark, sf0001, lake, ["2023-01"])
    rows = documented_columns(lake).collect()
    assert len(rows) == 85 and all((r.table_comment or "").strip() and (r.column_comment or "").strip() for r in rows)
    assert all(r.filled_rows <= r.table_rows for r in rows)
    empty = next(r for r in rows if r.column_name == "ehail_fee")
    assert empty.filled_rows == 0 and empty.table_rows > 0


@pytest.mark.parametrize("profile", [
    jobs.row_counts, jobs.summary_stats, jobs.distinct_rows, jobs.distinct_keys, jobs.value_counts, jobs.null_pattern,
    jobs.percentile_curve, jobs.retention_funnel, jobs.duplicate_groups, jobs.month_drift_report, jobs.profile_bronze_fleet])
def test_profiles_of_the_green_fleet(spark, sf001, profile):
    green = profile(spark, sf001, "green")
    assert green.columns == profile(spark, sf001).columns or profile in (jobs.null_pattern, jobs.summary_stats)
    assert green.count() > 0


def test_green_counts_are_those_of_its_landing_table(spark, sf0001):
    total = duck(sf0001, "SELECT count(*) FROM green_trips")[0][0]
    assert {r.year_month_file: r.rows for r in jobs.row_counts(spark, sf0001, "green").collect()}[None] == total
