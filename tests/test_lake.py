"""Partition writes, bronze typing and the layer loads on a private lake."""

import pytest
from pyspark.sql import DataFrameWriter, functions as F

from triplake.contracts import FLEETS, GREEN, SILVER, YELLOW, Contract
from triplake.operators.conform import ContractError, conform_schema
from triplake.plans import jobs
from triplake.plans.layers import MissingLandingFile, bronze_load, gold_load, load_bronze, silver_load
from triplake.sources.lake import OPEN_FILES, Lake, PartitionError, data_dictionary_from_landing
from triplake.sources.landing import landing_trips, read_landing_table
from triplake.sources.requests import InvalidMonths
from tests.helpers import sorts_at, trips

TARGET = Contract("yellow_target", "bronze", YELLOW.landing.columns, "year_month_file")


@pytest.fixture()
def target(spark, sf0001):
    lake = Lake.private(spark, "t")
    lake.create_table(TARGET)
    rows = landing_trips(spark, sf0001, YELLOW, tables=("yellow_trips",))
    lake.replace_present_partitions(rows, TARGET)
    return lake, rows


def _counts(df):
    return {r[0]: r[1] for r in df.groupBy("year_month_file").count().collect()}


def test_replace_partitions_replaces_named_and_clears_missing(spark, target):
    lake, rows = target
    before = _counts(lake.read(TARGET))
    frame = rows.where((F.col("year_month_file") == "2023-02") & (F.col("total_amount") > 0))
    lake.replace_partitions(frame, TARGET, ["2023-02", "2023-03"])
    after = _counts(lake.read(TARGET))
    assert after.get("2023-03") is None and after["2023-02"] == frame.count()
    assert all(after[m] == before[m] for m in ("2023-01", "2023-04", "2023-05"))
    lake.replace_partitions(frame, TARGET, ["2023-02", "2023-03"])
    assert _counts(lake.read(TARGET)) == after


def test_rows_outside_named_months_are_refused_before_writing(spark, target):
    lake, rows = target
    before = _counts(lake.read(TARGET))
    with pytest.raises(PartitionError):
        lake.replace_partitions(rows.where("year_month_file in ('2023-02', '2023-04')"), TARGET, ["2023-02"])
    assert _counts(lake.read(TARGET)) == before


def test_months_are_written_without_sorting_the_rows(spark, target, monkeypatch):
    lake, rows = target
    sorts = sorts_at(monkeypatch, spark, DataFrameWriter, "insertInto")
    lake.replace_present_partitions(rows, TARGET)
    lake.replace_partitions(rows.where("year_month_file = '2023-02'"), TARGET, ["2023-02"])
    assert sorts == [False, False]
    assert _counts(lake.read(TARGET)) == _counts(rows)


@pytest.mark.parametrize("load", [
    jobs.bronze_load_report,
    jobs.bronze_yellow,
    jobs.document_layer_tables,
    jobs.gold_load_report,
    jobs.quarantine_load_report,
    jobs.silver_load_table,
])
def test_loads_write_without_sorting_the_rows(spark, tmp_path, monkeypatch, load):
    months = [{"year_month_file": f"2023-0{m}"} for m in range(1, 6)]
    for fleet in FLEETS:
        for table in fleet.landing_tables:
            trips(spark, months, fleet).write.parquet(f"{tmp_path}/{table}.parquet")
    sorts = sorts_at(monkeypatch, spark, DataFrameWriter, "insertInto")
    assert load(spark, str(tmp_path)).count() > 0
    assert sorts and not any(sorts)


def test_more_months_than_open_files_are_written_whole(spark):
    table = Contract("many_months", "bronze", (("n", "bigint"), ("month", "string")), "month")
    lake = Lake.private(spark, "t")
    lake.create_table(table)
    months = F.date_format(F.expr("add_months(date'2010-01-01', cast(id % 100 as int))"), "yyyy-MM")
    rows = spark.range(0, 1000, 1, 1).select(F.col("id").alias("n"), months.alias("month"))
    assert len(lake.replace_present_partitions(rows, table)) == 100 > OPEN_FILES
    assert sorted(lake.read(table).collect()) == sorted(rows.collect())


def test_replace_present_partitions(spark, target):
    lake, rows = target
    before = _counts(lake.read(TARGET))
    frame = rows.where("year_month_file in ('2023-02', '2023-04') and passenger_count is not null")
    lake.replace_present_partitions(frame, TARGET)
    after = _counts(lake.read(TARGET))
    assert after["2023-02"] == frame.where("year_month_file = '2023-02'").count()
    assert after["2023-01"] == before["2023-01"]
    lake.replace_present_partitions(frame.limit(0), TARGET)
    assert _counts(lake.read(TARGET)) == after


def test_bronze_absorbs_type_drift(spark, sf0001):
    lake = Lake.private(spark, "t")
    out = load_bronze(spark, sf0001, lake, YELLOW, ["2023-05", "2023-06"])
    assert out.schema.simpleString() == spark.createDataFrame([], ", ".join(
        f"`{n}` {t}" for n, t in YELLOW.bronze.columns)).schema.simpleString()
    codes = {r[0] for r in out.where("year_month_file = '2023-06'").select("RatecodeID").distinct().collect()}
    assert codes <= {"1.0", "2.0", "3.0", "4.0", "5.0", "6.0", "99.0", None}
    drift = read_landing_table(spark, sf0001, "yellow_trips_drift").count()
    assert out.where("year_month_file = '2023-06'").count() == drift


def test_missing_contract_column_fails(spark, sf0001):
    df = read_landing_table(spark, sf0001, "green_trips").drop("trip_type")
    with pytest.raises(ContractError):
        conform_schema(df, GREEN.landing)


def test_missing_month_and_bad_months_fail_before_writing(spark, sf0001):
    lake = Lake.private(spark, "t")
    with pytest.raises(MissingLandingFile):
        bronze_load(spark, sf0001, lake, ["2023-05", "2023-06"])
    assert lake.read(YELLOW.bronze).count() == 0
    with pytest.raises(InvalidMonths):
        bronze_load(spark, sf0001, lake, "2023-1")


def test_layer_loads_rerun_and_clear(spark, sf0001):
    lake = Lake.private(spark, "t")
    report = {(r.taxi_color, r.year_month_file): r.rows_written
              for r in bronze_load(spark, sf0001, lake, ["2023-01", "2023-02"]).collect()}
    landing = read_landing_table(spark, sf0001, "yellow_trips")
    assert report[("yellow", "2023-01")] == landing.where("year_month_file = '2023-01'").count()
    silver_load(lake, ["2023-01", "2023-02"])
    first = lake.read(SILVER).drop("dt_ingestion")
    n1 = first.count()
    bronze_load(spark, sf0001, lake, ["2023-02"])
    silver_load(lake, ["2023-02"])
    assert lake.read(SILVER).count() == n1
    report = {(r.table_name, r.dropoff_time_year_month): r.row_count
              for r in gold_load(lake, ["2023-01", "2023-02", "2023-03"]).collect()}
    assert report[("gold_trips_detail", "2023-03")] == 0
    assert report[("gold_trips_detail", "2023-01")] == first.where("year_month_file = '2023-01'").count()
    hourly = lake.read(__import__("triplake.contracts", fromlist=["GOLD_HOURLY"]).GOLD_HOURLY)
    assert hourly.where("dropoff_time_year_month = '2023-02'").agg(F.sum("total_trips")).first()[0] == \
        report[("gold_trips_detail", "2023-02")]


def test_create_layer_tables_is_idempotent(spark, sf0001):
    lake = Lake.private(spark, "t")
    first = lake.create_layer_tables().collect()
    assert [(r.table_name, r.column_count) for r in first] == [
        ("bronze_yellow_trips", 21), ("bronze_green_trips", 22), ("silver_trips", 14),
        ("gold_trips_detail", 10), ("gold_hourly", 9), ("gold_monthly_by_fleet", 9)]
    assert lake.create_layer_tables().collect() == first
    d = data_dictionary_from_landing(spark, sf0001)
    assert d.count() == 85 and d.where("is_partition").count() == 6


def test_silver_load_quarantines_dropped_rows(spark, sf0001):
    from triplake.contracts import QUARANTINE
    lake = Lake.private(spark, "t")
    bronze_load(spark, sf0001, lake, ["2023-01"])
    kept = silver_load(lake, ["2023-01"], quarantine=True).count()
    dropped = lake.read(QUARANTINE, ["2023-01"]).count()
    landing = sum(lake.read(f.bronze, ["2023-01"]).count() for f in (YELLOW, GREEN))
    assert kept + dropped == landing


def test_private_lakes_are_isolated_under_the_shared_folder(spark, sf0001):
    from triplake.sources.lake import shared_scratch_root
    a, b = Lake.private(spark, "t"), Lake.private(spark, "t")
    root = shared_scratch_root(spark)
    assert a.root.startswith(root) and b.root.startswith(root) and a.root != b.root
    assert a.namespace("bronze") != b.namespace("bronze")
    load_bronze(spark, sf0001, a, YELLOW, ["2023-01"])
    b.ensure_tables()
    assert a.read(YELLOW.bronze).count() > 0 and b.read(YELLOW.bronze).count() == 0
