"""The repeated-key filter loses no match, and stands before the shuffle of whole rows."""

from pyspark.sql import functions as F

from triplake.operators import profiling
from triplake.operators.repeats import marked_rows
from triplake.plans import jobs
from tests.helpers import harmonized


def test_no_row_with_a_listed_key_is_lost(spark):
    rows = spark.range(20_000).selectExpr("if(id % 50 = 0, null, id) a", "if(id % 3 = 0, -0D, id / 7) b", "id")
    keys = rows.where("id % 100 < 4").selectExpr("a x", "b + 0D y", "id i")
    marked = marked_rows(rows, keys, ["a", "b"], ["x", "y"])
    assert keys.join(marked, F.col("i") == F.col("id"), "left_anti").isEmpty()
    assert marked.count() < 1300  # 800 listed rows, those with equal null keys, and few by chance
    full = marked_rows(rows, keys, ["a", "b"], ["x", "y"], words=1)
    assert keys.join(full, F.col("i") == F.col("id"), "left_anti").isEmpty()


def test_repeats_with_null_keys_are_found_without_broadcasts(spark):
    rows = [dict(PULocationID=None, total_amount=a) for a in (1.0, 2.0)] + [dict(PULocationID=i, total_amount=3.0) for i in range(9)]
    frame = harmonized(spark, rows)
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = profiling.duplicate_groups(frame).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [(r.PULocationID, r.total_amount, r.group_rows) for r in got] == [(None, 1.0, 2), (None, 2.0, 2)]


def test_rows_are_filtered_by_key_hash_and_scans_by_kind(spark, sf0001):
    plan = jobs.duplicate_groups(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" in plan and "strategy=broadcast" in plan
    scan = jobs.null_rows(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in scan
