"""Physical plans: pushdown, pruning, broadcast bounds and no key windows."""

import re

from triplake.plans import jobs
from triplake.plans.revenue import delivery_changes


def _plan(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_silver_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(jobs.silver_clean(spark, sf001))
    assert "GreaterThan(total_amount,0.0)" in plan and "In(year_month_file" in plan
    schemas = [line for line in plan.split("\n") if line.startswith("ReadSchema")]
    assert schemas and all("fare_amount" not in line for line in schemas)


def test_bounds_are_broadcast_and_partially_aggregated(spark, sf001):
    plan = _plan(jobs.avg_trip_revenue(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "partial_count" in plan


def test_repeat_reports_use_grouping_not_windows(spark, sf001):
    for name in ("duplicate_groups", "residual_duplicates", "distinct_keys", "bronze_quality_scorecard"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "Window" not in plan, name


def test_longest_trips_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(jobs.longest_trips(spark, sf001))


def test_answers_read_only_their_month_and_fleet(spark, sf001):
    filters = re.findall(r"PushedFilters: .*year_month_file.*", _plan(jobs.hourly_passengers_nonnull(spark, sf001)))
    assert filters and all("2023-05" in line and "2023-04" not in line for line in filters)
    assert "green_trips" not in _plan(jobs.avg_trip_revenue(spark, sf001))


def test_silver_shuffles_only_value_bins(spark, sf001):
    plan = _plan(jobs.silver_clean(spark, sf001))
    assert "partial_count" in plan
    hashed = [line for line in plan.split("\n") if line.startswith("Arguments: hashpartitioning(")]
    assert hashed and all("year_month_file" in line for line in hashed)
    shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled and all("VendorID" not in columns and "pickup" not in columns for columns in shuffled)


def test_whole_trips_of_deliveries_are_shuffled_once(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be broadcast by their size
    try:
        plan = _plan(delivery_changes(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len([columns for columns in shuffled if "trip_distance" in columns]) == 2  # one for each fleet


def _shuffled_rows(plan):
    """Rows that each shuffle of an executed plan wrote."""
    kind = plan.nodeName()
    inner = plan.executedPlan() if kind == "AdaptiveSparkPlan" else plan.plan() if kind.endswith("QueryStage") else None
    below = [inner] if inner else [plan.children().apply(i) for i in range(plan.children().size())]
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if kind == "Exchange" else []
    return own + [n for p in below for n in _shuffled_rows(p)]


def test_a_delivery_between_two_others_is_shuffled_once(spark, tmp_path):
    trips = spark.range(300).selectExpr(  # made-up trips, 100 in each of three deliveries, no two alike
        "'yellow_tripdata_2023-01.parquet' file_name", "timestamp_ntz'2023-02-01' + make_dt_interval(int(id % 3)) delivered_at",
        "id trip", "1D total_amount")
    trips.write.parquet(f"{tmp_path}/yellow_deliveries.parquet")
    trips.limit(0).write.parquet(f"{tmp_path}/green_deliveries.parquet")
    changes = delivery_changes(spark, str(tmp_path))
    assert [(r.rows_removed, r.rows_added) for r in changes.collect()] == [(100, 100)] * 2
    assert max(_shuffled_rows(changes._jdf.queryExecution().executedPlan())) == 300


def _jobs_for(spark, group, action):
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_silver_job_count_does_not_grow_with_months(spark, sf001):
    from triplake.plans.cleaning import silver_from_landing

    def run(months):
        return lambda: silver_from_landing(spark, sf001, ("yellow", "green"), months) \
            .write.format("noop").mode("overwrite").save()

    one = _jobs_for(spark, "silver-one-month", run(["2023-03"]))
    five = _jobs_for(spark, "silver-five-months", run(["2023-01", "2023-02", "2023-03", "2023-04", "2023-05"]))
    assert one == five
