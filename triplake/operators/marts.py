"""Gold measures: trips, revenue and passenger means per group.

Sums are exact (integer cents, integer passengers) and means are rounded
half away from zero with integer arithmetic, so a mart value equals the
value recomputed from detail rows to the cent at any scale. Grouping uses
partial aggregation, so hot groups are combined map-side before the
shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from triplake.contracts import GOLD_DETAIL, GOLD_HOURLY, GOLD_MONTHLY
from triplake.functions import cents, money_from_cents, rounded_mean
from triplake.operators.conform import conform_schema


def _partial_measures() -> list[Column]:
    recorded = F.col("is_passenger_count_recorded")
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(cents("total_amount")).alias("_cents"),
        F.count("total_amount").alias("_n_amount"),
        F.sum("passenger_count").alias("_pax"),
        F.count("passenger_count").alias("_n_pax"),
        F.sum(F.when(recorded, F.col("passenger_count"))).alias("_pax_rec"),
        F.count(F.when(recorded, F.col("passenger_count"))).alias("_n_pax_rec"),
    ]


def _final_measures() -> dict[str, Column]:
    return {
        "total_trips": F.col("_n").cast("int"),
        "total_amount_sum": money_from_cents("_cents"),
        "avg_amount": rounded_mean("_cents", "_n_amount", scale_to=1),
        "total_passengers": F.col("_pax").cast("int"),
        "avg_passengers_count_with_recorded_data": rounded_mean("_pax_rec", "_n_pax_rec"),
        "avg_passengers_count_all_data": rounded_mean("_pax", "_n_pax"),
    }


def trip_measures(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The six mart measures per group of ``keys`` (groups without rows are absent)."""
    agg = trips.groupBy(*keys).agg(*_partial_measures())
    return agg.select(*keys, *[c.alias(n) for n, c in _final_measures().items()])


def gold_detail(silver: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Silver narrowed to the ten detail columns; every row kept, load time restamped."""
    return conform_schema(silver.withColumn("dt_ingestion", run_time if run_time is not None
                                            else F.current_timestamp()), GOLD_DETAIL)


def gold_hourly(trips: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Measures per dropoff month and dropoff hour, fleets pooled."""
    m = trip_measures(trips, ["dropoff_time_year_month", "dropoff_time_hour"])
    m = m.withColumn("dt_ingestion", run_time if run_time is not None else F.current_timestamp())
    return conform_schema(m, GOLD_HOURLY)


def gold_monthly(trips: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Measures per fleet and dropoff month."""
    m = trip_measures(trips, ["taxi_color", "dropoff_time_year_month"])
    m = m.withColumn("dt_ingestion", run_time if run_time is not None else F.current_timestamp())
    return conform_schema(m, GOLD_MONTHLY)
