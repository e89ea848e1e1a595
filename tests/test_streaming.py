"""Streaming ingestion survives restarts; streaming hourly counts equal the batch result."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.contracts import GREEN, YELLOW
from triplake.operators.conform import conform_schema
from triplake.sources.landing import read_landing_table
from triplake.streaming import jobs as stream_jobs
from triplake.streaming.hourly import hourly_trips, start_hourly_trips
from triplake.plans.layers import silver_load
from triplake.sources.lake import Lake
from triplake.streaming.ingest import publish_months, start_bronze_ingest
from tests.helpers import sorts_at


def _split_by_month(src, table, folder, months):
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    for m in months:
        part = t.filter(pc.equal(t["year_month_file"], m))
        pq.write_table(part, os.path.join(folder, f"{table}_{m}.parquet"))


def test_ingest_resumes_without_loss_or_repeats(spark, sf0001):
    run = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    bronze, ckpt = os.path.join(run, "bronze"), os.path.join(run, "ckpt")
    _split_by_month(sf0001, "yellow_trips", landing, ["2023-01", "2023-02"])
    start_bronze_ingest(spark, landing, YELLOW, bronze, ckpt, "yellow_trips_*.parquet", 1).awaitTermination()
    first = spark.read.parquet(bronze).count()
    _split_by_month(sf0001, "yellow_trips", landing, ["2023-03", "2023-04", "2023-05"])
    start_bronze_ingest(spark, landing, YELLOW, bronze, ckpt, "yellow_trips_*.parquet", 1).awaitTermination()
    start_bronze_ingest(spark, landing, YELLOW, bronze, ckpt, "yellow_trips_*.parquet", 1).awaitTermination()
    got = spark.read.parquet(bronze).select(*YELLOW.landing.names)
    expected = conform_schema(read_landing_table(spark, sf0001, "yellow_trips"), YELLOW.landing)
    assert 0 < first < got.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_hourly_stream_equals_batch(spark, sf0001):
    run = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    months = ["2023-01", "2023-02", "2023-03", "2023-04", "2023-05"]
    _split_by_month(sf0001, "yellow_trips", landing, months[::-1][:3])
    _split_by_month(sf0001, "green_trips", landing, months)
    globs = {"yellow": "yellow_trips_*.parquet", "green": "green_trips_*.parquet"}
    out, ckpt = os.path.join(run, "hourly"), os.path.join(run, "ckpt")
    start_hourly_trips(spark, landing, globs, out, ckpt, 2).awaitTermination()
    _split_by_month(sf0001, "yellow_trips", landing, months[:2])
    start_hourly_trips(spark, landing, globs, out, ckpt, 2).awaitTermination()
    got = spark.read.parquet(out)
    batch = hourly_trips([(read_landing_table(spark, sf0001, "yellow_trips"), YELLOW),
                          (conform_schema(read_landing_table(spark, sf0001, "green_trips"), GREEN.landing), GREEN)])
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_streams_read_tables_of_part_files(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="stream-test-")
    for table in ("yellow_trips", "green_trips"):
        read_landing_table(spark, sf0001, table).repartition(3).write.parquet(f"{landing}/{table}.parquet")
    for folder in (sf0001, landing):
        got = stream_jobs.stream_bronze_ingest(spark, folder).select(*YELLOW.landing.names)
        expected = conform_schema(read_landing_table(spark, sf0001, "yellow_trips"), YELLOW.landing)
        assert got.count() == expected.count() and got.exceptAll(expected).isEmpty()
    hours = stream_jobs.stream_hourly_trips(spark, landing)
    assert hours.count() > 0 and hours.exceptAll(stream_jobs.stream_hourly_trips(spark, sf0001)).isEmpty()


def test_streamed_months_reach_silver_once(spark, sf0001):
    lake, landing = Lake.private(spark, "t"), tempfile.mkdtemp(prefix="stream-test-")
    sink, progress = f"{lake.root}/streams/yellow", f"{lake.root}/streams/checkpoint"
    for months in (["2023-01", "2023-02"], ["2023-03"], []):
        _split_by_month(sf0001, "yellow_trips", landing, months)
        start_bronze_ingest(spark, landing, YELLOW, sink, progress, "yellow_trips_*.parquet", 1).awaitTermination()
        assert publish_months(lake, sink, YELLOW) == months
        assert publish_months(lake, sink, YELLOW) == []  # as after a stop between publishing and what follows
    months = ["2023-01", "2023-02", "2023-03"]
    landed = read_landing_table(spark, sf0001, "yellow_trips").where(F.col("year_month_file").isin(months))
    assert lake.read(YELLOW.bronze).count() == landed.count()
    cleaned = silver_load(lake, months).groupBy("year_month_file").count().collect()
    assert {r.year_month_file for r in cleaned} == set(months)


def test_the_stream_writes_months_without_sorting_the_rows(spark, sf0001, monkeypatch):
    sorts = sorts_at(monkeypatch, spark, StreamingQuery, "awaitTermination")
    rows = stream_jobs.stream_bronze_ingest(spark, sf0001)
    assert sorts == [False]
    assert rows.count() == read_landing_table(spark, sf0001, "yellow_trips").count()
