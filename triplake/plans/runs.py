"""Run requests: resolve steps and months, then run them through the layers.

A request either names one step, or a step to start from, and a month
list. ``backfill`` runs the resolved steps in layer order for the months;
each step replaces only those months, so a stopped run is finished by
running the same request again, or its remaining steps via ``start_from``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from triplake.contracts import FLEETS, SILVER
from triplake.operators.conform import union_all
from triplake.plans.layers import GOLD_TABLES, bronze_load, check_landed, gold_load, silver_load
from triplake.sources.lake import Lake
from triplake.sources.requests import run_plan


class RejectedRequest(ValueError):
    """The request's step or month list is invalid."""


def resolve_request(requests: DataFrame, request_id: int) -> tuple[list[str], list[str]]:
    """Steps and months of one request; raises ``RejectedRequest`` if it is invalid."""
    rows = run_plan(requests.where(F.col("request_id") == request_id)).collect()
    if not rows:
        raise KeyError(f"no run request {request_id}")
    r = rows[0]
    if r.status != "ok":
        raise RejectedRequest(f"request {request_id}: {r.status}")
    return list(r.steps), list(r.months)


def backfill(spark: SparkSession, data_dir: str, lake: Lake, steps: list[str], months: list[str],
             run_time: Column | None = None) -> DataFrame:
    """Run ``steps`` for ``months`` and report rows per written table and month."""
    lake.ensure_tables()
    reports = []
    if "bronze" in steps:
        check_landed(spark, data_dir, FLEETS, months)
        bronze_load(spark, data_dir, lake, months, run_time=run_time)
        reports += [lake.partition_counts(f.bronze, months) for f in FLEETS]
    if "silver" in steps:
        silver_load(lake, months, run_time=run_time)
        reports.append(lake.partition_counts(SILVER, months))
    if "gold" in steps:
        gold_load(lake, months, run_time=run_time)
        reports += [lake.partition_counts(t, months) for t in GOLD_TABLES]
    if not reports:
        return spark.createDataFrame([], "table_name string, month string, row_count bigint")
    return union_all(reports)


def backfill_request(spark: SparkSession, data_dir: str, lake: Lake, requests: DataFrame,
                     request_id: int, run_time: Column | None = None) -> DataFrame:
    """Run one request; a rejected request writes nothing and returns no rows."""
    try:
        steps, months = resolve_request(requests, request_id)
    except RejectedRequest:
        return spark.createDataFrame([], "table_name string, month string, row_count bigint")
    return backfill(spark, data_dir, lake, steps, months, run_time)
