"""Monthly files that are delivered more than once.

The delivery tables hold every row of every delivery, with the file's name and
the time of the delivery. A delivery always brings the whole file, so the
latest one replaces what the earlier ones loaded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window, functions as F

from triplake.contracts import BOUNDS_HISTORY, FLEETS, GOLD_MONTHLY, Fleet
from triplake.functions import cents
from triplake.operators.conform import conform_schema, harmonize_fleet, stamp_lineage, union_all
from triplake.operators.fences import quantile_bounds, with_ratios
from triplake.operators.rules import rule_survivors
from triplake.plans.layers import gold_load, silver_load
from triplake.plans.revenue import delivery_changes
from triplake.sources.files import file_month, read_landing_files
from triplake.sources.lake import Lake, open_partition_files
from triplake.sources.landing import read_landing_table

FENCES = ("fare_low", "fare_high", "speed_low", "speed_high")


def _deliveries(spark: SparkSession, data_dir: str) -> dict[Fleet, DataFrame]:
    """Each fleet's delivery table; raises ``ContractError`` if one lacks a contract column."""
    tables = {f: read_landing_table(spark, data_dir, f"{f.color}_deliveries") for f in FLEETS}
    for f, rows in tables.items():
        conform_schema(rows, f.landing.without(f.landing.partition))
    return tables


def load_deliveries(lake: Lake, fleet: Fleet, deliveries: DataFrame, chosen: DataFrame) -> list[str]:
    """Land the chosen deliveries (file_name, delivered_at) under their file names and load them into bronze.

    ``chosen`` has one row per monthly file. Other months of the bronze table
    stay as they are. Returns the months loaded.
    """
    names = sorted(r.file_name for r in chosen.select("file_name").collect())
    if not names:
        return []
    folder = f"{lake.root}/landing/{fleet.color}-{uuid.uuid4().hex[:10]}"
    rows = deliveries.join(F.broadcast(chosen.select("file_name", "delivered_at")), ["file_name", "delivered_at"])
    with open_partition_files(lake.spark):
        rows.drop("delivered_at").write.partitionBy("file_name").parquet(folder)
    landed = read_landing_files(lake.spark, [f"{folder}/file_name={name}" for name in names], fleet)
    months = [file_month(name, fleet) for name in names]
    lake.replace_partitions(conform_schema(stamp_lineage(landed), fleet.bronze), fleet.bronze, months)
    return months


def load_delivered_files(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Load the latest delivery of every monthly file into bronze, and report what each month then holds.

    Without a ``lake`` the tables are written to a new private one.
    """
    lake = lake or Lake.private(spark)
    lake.ensure_tables()
    reports = []
    for fleet, rows in _deliveries(spark, data_dir).items():
        files = rows.groupBy("file_name").agg(
            F.max("delivered_at").alias("delivered_at"), F.count_distinct("delivered_at").alias("deliveries"))
        months = load_deliveries(lake, fleet, rows, files)
        loaded = lake.read(fleet.bronze, months).groupBy("year_month_file").agg(
            F.count(F.lit(1)).alias("rows_written"), (F.sum(cents("total_amount")) / 100.0).alias("total_amount"))
        month = F.regexp_extract("file_name", r"_(\d{4}-\d{2})\.", 1).alias("year_month_file")
        reports.append(files.select("*", month).join(loaded, "year_month_file").select(
            F.lit(fleet.color).alias("taxi_color"), "year_month_file", "file_name", "delivered_at",
            "deliveries", "rows_written", "total_amount"))
    return union_all(reports)


def _monthly_figures(lake: Lake) -> list[Row]:
    """Trips and revenue per fleet and month as published now; one row per fleet and month."""
    return lake.read(GOLD_MONTHLY).select(
        "taxi_color", F.col(GOLD_MONTHLY.partition).alias("year_month_file"),
        F.col("total_trips").cast("bigint").alias("trips"), F.col("total_amount_sum").alias("revenue")).collect()


def restate_months(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Take every delivery through all layers; first published against final monthly figures.

    All first deliveries are loaded together, then all second ones that
    changed any row, and so on, so the number of loads is that of the most
    often delivered file.
    """
    lake = lake or Lake.private(spark)
    lake.ensure_tables()
    tables = _deliveries(spark, data_dir)
    changed = delivery_changes(spark, data_dir).where("reload_needed").select(
        "taxi_color", "year_month_file", "load_no", "delivered_at").collect()  # one row per delivery
    loads = {f: [rows.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))] for f, rows in tables.items()}
    waves = sorted({r.load_no for r in changed})
    for f, rows in tables.items():
        schema = rows.select("file_name", "delivered_at").schema
        for wave in waves:
            loads[f].append(spark.createDataFrame(
                [(f"{f.color}_tripdata_{r.year_month_file}.parquet", r.delivered_at)
                 for r in changed if r.taxi_color == f.color and r.load_no == wave], schema))
    for wave in range(len(waves) + 1):
        months = sorted({m for f, rows in tables.items() for m in load_deliveries(lake, f, rows, loads[f][wave])})
        if months:
            silver_load(lake, months)
            gold_load(lake, months)
        if wave == 0:
            first = _monthly_figures(lake)

    keys = ["taxi_color", "year_month_file"]
    files = union_all(lake.read(f.bronze).select(F.lit(f.color).alias("taxi_color"), "year_month_file").distinct() for f in FLEETS)
    restated = spark.createDataFrame([(r.taxi_color, r.year_month_file) for r in changed], "taxi_color string, year_month_file string")
    out = files.join(restated.groupBy(*keys).agg(F.count(F.lit(1)).alias("restatements")), keys, "left")
    for when, figures in (("first", first), ("final", _monthly_figures(lake))):
        out = out.join(spark.createDataFrame(
            figures, f"taxi_color string, year_month_file string, {when}_trips bigint, {when}_revenue double"), keys, "left")
    return out.na.fill(0)


def record_bounds(lake: Lake, deliveries: dict[Fleet, DataFrame]) -> DataFrame:
    """Add the fences of deliveries not yet in the lake's history to it; returns the history table."""
    lake.create_table(BOUNDS_HISTORY)
    keys = ["taxi_color", "year_month_file", "delivered_at"]
    known = lake.read(BOUNDS_HISTORY).select(*keys)
    loads, survivors = [], []
    for f, rows in deliveries.items():
        month = F.regexp_extract("file_name", r"_(\d{4}-\d{2})\.", 1)
        trips = harmonize_fleet(rows.withColumns({"year_month_file": month, "delivered_at": F.col("delivered_at").cast("timestamp_ntz")}),
                                f, rename_vendor=False)
        loads.append(trips.select(*keys).distinct())
        survivors.append(with_ratios(rule_survivors(trips, f)).select(*keys, "fare_per_mile", "speed_mph"))
    new = union_all(loads).join(known, keys, "left_anti")
    bounds = quantile_bounds(union_all(survivors), keys).select(*keys, "rows", *FENCES)
    found = new.join(bounds, keys, "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    # Few rows; written as one file per month.
    found.select(*BOUNDS_HISTORY.names).repartition("year_month_file").write.insertInto(lake.table(BOUNDS_HISTORY))
    return lake.read(BOUNDS_HISTORY)


def fleet_month_bounds_history(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Cleaning fences of every delivery of a monthly file, and their drift from the delivery before."""
    lake = lake or Lake.private(spark)
    tables = _deliveries(spark, data_dir)
    history = record_bounds(lake, tables)
    order = Window.partitionBy("taxi_color", "year_month_file").orderBy("delivered_at")
    drift = [(F.col(c) - F.lag(c).over(order)).alias(f"{c}_drift") for c in FENCES[:3]]
    return history.select("taxi_color", "year_month_file", F.row_number().over(order).alias("load_no"),
                          F.col("delivered_at").cast(next(iter(tables.values())).schema["delivered_at"].dataType).alias("delivered_at"),
                          "rows", *FENCES, *drift)
