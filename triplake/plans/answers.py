"""Business answers, each from the detail mart and from a summary mart.

The detail form recomputes from trip rows; the mart form reads the
pre-aggregated row. Both are exact: sums in integer cents or passengers,
means rounded half away from zero, so the two forms agree row for row
(the monthly-revenue pair can differ by a cent because the mart's monthly
totals are rounded first).

Parameters are the fleet (default yellow) and the dropoff month (default
2023-05). Month filters are on the mart's partition column, so only that
partition is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from triplake.functions import cents, rounded_mean

MONTH = "dropoff_time_year_month"
HOUR = "dropoff_time_hour"


def avg_monthly_revenue(detail: DataFrame, fleet: str = "yellow") -> DataFrame:
    """Mean over dropoff months of the fleet's monthly revenue total (one row)."""
    monthly = (detail.where(F.col("taxi_color") == fleet)
               .groupBy(MONTH).agg(F.sum(cents("total_amount")).alias("_cents")))
    return monthly.agg(rounded_mean(F.sum("_cents"), F.count(F.lit(1)), scale_to=1)
                       .alias("avg_monthly_revenue"))


def avg_monthly_revenue_mart(monthly: DataFrame, fleet: str = "yellow") -> DataFrame:
    """The same mean read from the monthly mart's rounded totals."""
    m = monthly.where(F.col("taxi_color") == fleet)
    return m.agg(rounded_mean(F.sum(cents("total_amount_sum")), F.count(F.lit(1)), scale_to=1)
                 .alias("avg_monthly_revenue"))


def avg_trip_revenue(detail: DataFrame, fleet: str = "yellow") -> DataFrame:
    """Mean total amount per trip of the fleet for each dropoff month, ascending."""
    return (detail.where(F.col("taxi_color") == fleet)
            .groupBy(MONTH)
            .agg(rounded_mean(F.sum(cents("total_amount")), F.count("total_amount"), scale_to=1)
                 .alias("avg_trip_revenue"))
            .orderBy(MONTH))


def avg_trip_revenue_mart(monthly: DataFrame, fleet: str = "yellow") -> DataFrame:
    """The same per-month mean read from the monthly mart."""
    return (monthly.where(F.col("taxi_color") == fleet)
            .select(MONTH, F.col("avg_amount").alias("avg_trip_revenue")).orderBy(MONTH))


def _hourly_mean(rows: DataFrame, month: str) -> DataFrame:
    return (rows.where(F.col(MONTH) == month)
            .groupBy(MONTH, HOUR)
            .agg(rounded_mean(F.sum("passenger_count"), F.count("passenger_count"))
                 .alias("avg_passengers"))
            .orderBy(HOUR))


def hourly_passengers_recorded(detail: DataFrame, month: str = "2023-05") -> DataFrame:
    """Mean passengers per dropoff hour over trips with a recorded positive count."""
    return _hourly_mean(detail.where(F.col("is_passenger_count_recorded")), month)


def hourly_passengers_nonnull(detail: DataFrame, month: str = "2023-05") -> DataFrame:
    """Mean passengers per dropoff hour over every non-null count, zeros included."""
    return _hourly_mean(detail.where(F.col("passenger_count").isNotNull()), month)


def _hourly_mart(hourly: DataFrame, month: str, measure: str) -> DataFrame:
    return (hourly.where(F.col(MONTH) == month)
            .select(MONTH, HOUR, F.col(measure).alias("avg_passengers")).orderBy(HOUR))


def hourly_passengers_recorded_mart(hourly: DataFrame, month: str = "2023-05") -> DataFrame:
    return _hourly_mart(hourly, month, "avg_passengers_count_with_recorded_data")


def hourly_passengers_nonnull_mart(hourly: DataFrame, month: str = "2023-05") -> DataFrame:
    return _hourly_mart(hourly, month, "avg_passengers_count_all_data")


def mart_reconciliation(detail: DataFrame, hourly: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per dropoff month, trips and revenue from each of the three marts, and whether they agree.

    Each mart is reduced to one row per month, the three are stacked and
    summed per month (a missing side counts as 0), so no join is needed.
    """
    z = F.lit(0).cast("bigint")

    def side(df: DataFrame, trips, cents_col, slot: int) -> DataFrame:
        vals = [z] * 6
        vals[slot] = trips
        vals[slot + 3] = cents_col
        names = ["detail_trips", "hourly_trips", "monthly_trips", "_d", "_h", "_m"]
        return df.groupBy(MONTH).agg(*[v.alias(n) if v is not z else z.alias(n)
                                      for v, n in zip(vals, names)])

    stacked = (side(detail, F.count(F.lit(1)), F.sum(cents("total_amount")), 0)
               .unionByName(side(hourly, F.sum("total_trips").cast("bigint"),
                                 F.sum(cents("total_amount_sum")), 1))
               .unionByName(side(monthly, F.sum("total_trips").cast("bigint"),
                                 F.sum(cents("total_amount_sum")), 2)))
    out = stacked.groupBy(MONTH).agg(*[F.coalesce(F.sum(c), z).alias(c) for c in (
        "detail_trips", "hourly_trips", "monthly_trips", "_d", "_h", "_m")])
    return out.select(
        MONTH, "detail_trips", "hourly_trips", "monthly_trips",
        (F.col("_d") / 100.0).alias("detail_amount"),
        (F.col("_h") / 100.0).alias("hourly_amount"),
        (F.col("_m") / 100.0).alias("monthly_amount"),
        ((F.col("detail_trips") == F.col("hourly_trips"))
         & (F.col("hourly_trips") == F.col("monthly_trips"))
         & (F.col("_d") == F.col("_h")) & (F.col("_h") == F.col("_m"))).alias("consistent"),
    )


def answer_agreement(detail: DataFrame, hourly: DataFrame, monthly: DataFrame,
                     fleet: str = "yellow", month: str = "2023-05") -> DataFrame:
    """Each answer from detail rows beside its mart form, and whether they agree."""
    nul_s = F.lit(None).cast("string")
    nul_i = F.lit(None).cast("int")

    def pair(name: str, det: DataFrame, mart: DataFrame, keys: list[str], value: str,
             tolerance: float = 0.0) -> DataFrame:
        """Stack both sides and group by the keys: a full outer match without a join."""
        a = det.select(*keys, F.col(value).alias("_v"), F.lit(True).alias("_detail"))
        b = mart.select(*keys, F.col(value).alias("_v"), F.lit(False).alias("_detail"))
        g = (a.unionByName(b).groupBy(*keys)
             .agg(F.max(F.when(F.col("_detail"), F.col("_v"))).alias("detail_value"),
                  F.max(F.when(~F.col("_detail"), F.col("_v"))).alias("mart_value")))
        diff = F.abs(F.col("detail_value") - F.col("mart_value"))
        agree = (F.coalesce(diff <= tolerance + 1e-9, F.lit(False))
                 | (F.col("detail_value").isNull() & F.col("mart_value").isNull()))
        return g.select(
            F.lit(name).alias("answer"),
            (F.col(MONTH) if MONTH in keys else nul_s).alias(MONTH),
            (F.col(HOUR) if HOUR in keys else nul_i).alias(HOUR),
            "detail_value", "mart_value", agree.alias("agree"))

    return (pair("monthly_revenue", avg_monthly_revenue(detail, fleet),
                 avg_monthly_revenue_mart(monthly, fleet), [], "avg_monthly_revenue", 0.01)
            .unionByName(pair("trip_revenue", avg_trip_revenue(detail, fleet),
                              avg_trip_revenue_mart(monthly, fleet), [MONTH], "avg_trip_revenue"))
            .unionByName(pair("passengers_recorded", hourly_passengers_recorded(detail, month),
                              hourly_passengers_recorded_mart(hourly, month), [MONTH, HOUR],
                              "avg_passengers"))
            .unionByName(pair("passengers_nonnull", hourly_passengers_nonnull(detail, month),
                              hourly_passengers_nonnull_mart(hourly, month), [MONTH, HOUR],
                              "avg_passengers")))
