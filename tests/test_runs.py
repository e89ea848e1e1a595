"""Run requests through the layers: rerun and resume give the same tables as one clean run.

The request rows here are made up for the test.
"""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from triplake.contracts import GOLD_HOURLY, GOLD_MONTHLY, LAYER_TABLES
from triplake.plans.runs import backfill_request
from triplake.sources.lake import Lake

SCHEMA = "request_id bigint, requested_at timestamp, step string, start_from string, months_text string"
T = dt.datetime(2023, 6, 1)


def _snapshot(lake):
    out = {}
    for c in LAYER_TABLES:
        df = lake.read(c).drop("dt_ingestion")
        if c in (GOLD_HOURLY, GOLD_MONTHLY):
            df = df.select(*sorted(df.columns))
        out[c.name] = Counter(tuple(r) for r in df.collect())
    return out


def test_resume_after_stop_equals_clean_run(spark, sf0001):
    reqs = spark.createDataFrame([
        (1, T, None, None, "2023-02,2023-03"),
        (2, T, "bronze", None, "2023-02,2023-03"),
        (3, T, None, " Silver", "2023-03, 2023-02"),
        (4, T, "platinum", None, "2023-02"),
    ], SCHEMA)
    clean = Lake.private(spark, "t")
    report = backfill_request(spark, sf0001, clean, reqs, 1).collect()
    assert {r.table_name for r in report} == {c.name for c in LAYER_TABLES}
    resumed = Lake.private(spark, "t")
    backfill_request(spark, sf0001, resumed, reqs, 2).collect()
    backfill_request(spark, sf0001, resumed, reqs, 3).collect()
    assert _snapshot(resumed) == _snapshot(clean)
    backfill_request(spark, sf0001, clean, reqs, 1).collect()
    assert _snapshot(resumed) == _snapshot(clean)
    assert backfill_request(spark, sf0001, resumed, reqs, 4).count() == 0


def test_report_counts_rows_per_table_and_month(spark, sf0001):
    reqs = spark.createDataFrame([(1, T, None, "silver", "2023-04")], SCHEMA)
    lake = Lake.private(spark, "t")
    rows = {(r.table_name, r.month): r.row_count for r in backfill_request(spark, sf0001, lake, reqs, 1).collect()}
    assert rows[("silver_trips", "2023-04")] == 0
    assert rows[("gold_trips_detail", "2023-04")] == 0
    assert lake.read(LAYER_TABLES[2]).where(F.col("year_month_file") == "2023-04").count() == 0
