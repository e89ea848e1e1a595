"""Schema conformance, fleet harmonisation, lineage and unions."""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from triplake.contracts import Contract, Fleet


class ContractError(ValueError):
    """A frame lacks a column its contract requires."""


def resolve_columns(df: DataFrame, names: Iterable[str]) -> dict[str, str | None]:
    """Map each contract name to the frame's column of the same name ignoring case."""
    by_lower = {c.lower(): c for c in df.columns}
    return {n: by_lower.get(n.lower()) for n in names}


def conform_schema(df: DataFrame, contract: Contract, allow_missing: Iterable[str] = ()) -> DataFrame:
    """Select the contract's columns in order, cast to its types.

    Names match ignoring case, extra columns are dropped and a missing
    column raises ``ContractError`` (unless listed in ``allow_missing``, in
    which case it becomes a typed null). Casts follow Spark's rules: a
    double rate code becomes text such as ``'1.0'``, whole doubles become
    int.
    """
    found = resolve_columns(df, contract.names)
    optional = set(allow_missing)
    missing = [n for n, c in found.items() if c is None and n not in optional]
    if missing:
        raise ContractError(f"{contract.name}: missing contract columns {missing}")
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    exprs = []
    for name, dtype in contract.columns:
        src = found[name]
        if src is None:
            exprs.append(f"CAST(NULL AS {dtype}) AS `{name}`")
        elif types[src] == dtype:
            exprs.append(f"`{src}` AS `{name}`" if src != name else f"`{name}`")
        else:
            exprs.append(f"CAST(`{src}` AS {dtype}) AS `{name}`")
    return df.selectExpr(*exprs)


def stamp_lineage(df: DataFrame, year_month: str | Column | None = None,
                  run_time: Column | None = None) -> DataFrame:
    """Add ``dt_ingestion`` (the run time) and, when given, the file month."""
    stamps = {"dt_ingestion": run_time if run_time is not None else F.current_timestamp()}
    if year_month is not None:
        stamps["year_month_file"] = F.lit(year_month) if isinstance(year_month, str) else year_month
    return df.withColumns(stamps)


def harmonize_fleet(df: DataFrame, fleet: Fleet, rename_vendor: bool = True,
                    add_color: bool = True) -> DataFrame:
    """Rename the fleet's own time columns to shared names and tag the fleet."""
    renames = {fleet.pickup: "pickup_datetime", fleet.dropoff: "dropoff_datetime"}
    if rename_vendor:
        renames["VendorID"] = "vendor_id"
    out = df.withColumnsRenamed(renames)
    if add_color:
        out = out.withColumn("taxi_color", F.lit(fleet.color))
    return out


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union any number of frames by column name, keeping duplicates."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_all needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b), frames)


def default_missing_column(df: DataFrame, name: str = "year_month_file",
                           value: str = "2023-01") -> DataFrame:
    """Add ``name`` as a literal only when the frame lacks it; otherwise pass through."""
    if any(c.lower() == name.lower() for c in df.columns):
        return df
    return df.withColumn(name, F.lit(value))
