"""Landing tables: monthly trip files as the fleets deliver them.

A landing folder holds one Parquet table per delivery layout (for yellow
trips, ``yellow_trips`` and the later-layout ``yellow_trips_drift``); each
table holds one file month per ``year_month_file``. Tables are read one at a
time and conformed to the fleet contract before they are unioned, because
the same column can have different physical types in different layouts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from triplake.contracts import FLEETS, Contract, Fleet, fleet as as_fleet
from triplake.operators.conform import conform_schema, harmonize_fleet


def landing_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_landing_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One landing table with the schema its files carry."""
    return spark.read.parquet(landing_path(data_dir, table))


def landing_trips(spark: SparkSession, data_dir: str, fleet: Fleet | str,
                  months: list[str] | tuple[str, ...] | None = None,
                  tables: tuple[str, ...] | None = None,
                  contract: Contract | None = None) -> DataFrame:
    """A fleet's landing rows, conformed to its landing contract and unioned.

    ``months`` filters on ``year_month_file`` before the cast, so the filter
    reaches the Parquet scan. ``tables`` defaults to every landing table of
    the fleet.
    """
    f = as_fleet(fleet)
    target = contract or f.landing
    frames = []
    for name in (tables or f.landing_tables):
        df = read_landing_table(spark, data_dir, name)
        if months is not None:
            month_col = next(c for c in df.columns if c.lower() == "year_month_file")
            df = df.where(F.col(month_col).isin(list(months)))
        frames.append(conform_schema(df, target))
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_landing_trips(spark: SparkSession, data_dir: str, fleet: Fleet | str) -> DataFrame:
    """The fleet's main landing table (all its file months), trip times renamed.

    This is the input of the profiling reports: one landing layout, all
    months, repeated rows included, with ``pickup_datetime`` and
    ``dropoff_datetime`` in place of the fleet's own names and a constant
    ``taxi_color``.
    """
    f = as_fleet(fleet)
    return harmonize_fleet(landing_trips(spark, data_dir, f, tables=f.landing_tables[:1]), f,
                           rename_vendor=False, add_color=True)


def all_landing_trips(spark: SparkSession, data_dir: str, fleet: Fleet | str,
                      months: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Every landing layout of the fleet, trip times renamed, with ``taxi_color``."""
    f = as_fleet(fleet)
    return harmonize_fleet(landing_trips(spark, data_dir, f, months), f,
                           rename_vendor=False, add_color=True)


def landed_months(spark: SparkSession, data_dir: str, fleet: Fleet | str,
                  months: list[str] | tuple[str, ...]) -> set[str]:
    """Which of ``months`` have a landing file for the fleet.

    One job over every landing layout of the fleet, reading only the
    file-month column with the month filter pushed down; the result has at
    most ``len(months)`` values.
    """
    f = as_fleet(fleet)
    parts = []
    for name in f.landing_tables:
        df = read_landing_table(spark, data_dir, name)
        month_col = next(c for c in df.columns if c.lower() == "year_month_file")
        parts.append(df.where(F.col(month_col).isin(list(months))).select(F.col(month_col).alias("m")))
    rows = reduce(lambda a, b: a.unionByName(b), parts).distinct().collect()
    return {r.m for r in rows}


def file_months(spark: SparkSession, data_dir: str, fleet: Fleet | str) -> list[str]:
    """Every file month the fleet's landing layouts hold, ascending.

    One pass over the file-month column only; the result has at most one
    value per calendar month, so it can bound a broadcast.
    """
    f = as_fleet(fleet)
    parts = []
    for name in f.landing_tables:
        df = read_landing_table(spark, data_dir, name)
        month_col = next(c for c in df.columns if c.lower() == "year_month_file")
        parts.append(df.select(F.col(month_col).alias("m")))
    return sorted(r.m for r in reduce(lambda a, b: a.unionByName(b), parts).distinct().collect())


def complete_months(spark: SparkSession, data_dir: str) -> list[str]:
    """File months that every fleet has landed, ascending."""
    return sorted(set.intersection(*(set(file_months(spark, data_dir, f)) for f in FLEETS)))


def spark_type_name(dtype) -> str:
    """Short Spark type name; a timestamp with or without zone is ``timestamp``."""
    name = dtype.simpleString()
    return "timestamp" if name.startswith("timestamp") else name


def _schema_rows(source: str, file_fields, contract: Contract) -> list[tuple]:
    by_lower = {f.name.lower(): f for f in file_fields}
    contract_lower = {n.lower() for n in contract.names}
    rows = []
    for name, ctype in contract.columns:
        ctype_name = "timestamp" if ctype.startswith("timestamp") else ctype
        f = by_lower.get(name.lower())
        if f is None:
            rows.append((source, name, None, ctype_name, "missing"))
            continue
        ftype = spark_type_name(f.dataType)
        status = "type" if ftype != ctype_name else ("case" if f.name != name else "ok")
        rows.append((source, name, ftype, ctype_name, status))
    for f in file_fields:
        if f.name.lower() not in contract_lower:
            rows.append((source, f.name, spark_type_name(f.dataType), None, "extra"))
    return rows


def landing_schema_check(spark: SparkSession, data_dir: str,
                         fleets: tuple[Fleet | str, ...] = ("yellow", "green")) -> DataFrame:
    """Compare each landing table's columns with its fleet's contract before loading.

    Reads only file footers. One row per landing table and column name in
    the union of file and contract columns, with status ``missing``,
    ``extra``, ``type``, ``case`` or ``ok``; a table can be loaded when it
    has no ``missing`` row.
    """
    rows: list[tuple] = []
    for f in (as_fleet(x) for x in fleets):
        for name in f.landing_tables:
            schema = read_landing_table(spark, data_dir, name).schema
            rows += _schema_rows(name, schema.fields, f.landing)
    return spark.createDataFrame(
        rows, "source_table string, column_name string, file_type string, "
              "contract_type string, status string")
