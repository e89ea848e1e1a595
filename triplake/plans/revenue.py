"""Revenue reports: where and when it is earned, and what cleaning and redeliveries do to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from triplake.contracts import CANDIDATE_KEY, DEFAULT_MONTHS, FLEETS
from triplake.functions import cents, hour_of, year_month
from triplake.operators.conform import harmonize_fleet, union_all
from triplake.operators.fences import outlier_filter, quantile_bounds
from triplake.operators.rules import all_rules, row_rules, with_seconds
from triplake.plans.cleaning import GROUP_KEYS, TRIP_COLUMNS, survivors_with_ratios
from triplake.sources.landing import all_landing_trips, landing_trips, read_landing_table
from triplake.sources.requests import parse_months


def _dollars(total_cents: F.Column) -> F.Column:
    """A sum of cents as dollars, 0 without rows."""
    return F.coalesce(total_cents, F.lit(0)) / 100.0


def zone_revenue_by_hour(spark: SparkSession, data_dir: str,
                         months: tuple[str, ...] | str = DEFAULT_MONTHS) -> DataFrame:
    """Trips and revenue per pickup zone and dropoff hour over both fleets' cleaned trips.

    Trips are cleaned as for silver, with the pickup zone carried along. Zones
    are counted map-side, so a hot zone is one row per hour from each task.
    """
    ms = parse_months(months)
    trips = [(harmonize_fleet(landing_trips(spark, data_dir, f, ms), f, rename_vendor=False)
              .select(*TRIP_COLUMNS, "PULocationID", "taxi_color"), f) for f in FLEETS]
    survivors = survivors_with_ratios(trips)
    kept = outlier_filter(survivors, quantile_bounds(survivors, GROUP_KEYS), GROUP_KEYS, len(FLEETS) * len(ms))
    return kept.groupBy("PULocationID", hour_of("dropoff_datetime").alias("dropoff_time_hour")).agg(
        F.count(F.lit(1)).alias("trips"), _dollars(F.sum(cents("total_amount"))).alias("revenue"))


def misfiled_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue of each month by whether they came in the month's own file.

    Rows pass the cleaning rules but for the same-month rule, which drops
    those that came in another month's file. Only months with a file of the
    fleet have a row.
    """
    parts = []
    for fleet in FLEETS:
        rules = row_rules(fleet)
        own = rules.pop("same_month")
        parts.append(with_seconds(all_landing_trips(spark, data_dir, fleet)).select(
            "taxi_color", "year_month_file", year_month("dropoff_datetime").alias("year_month"),
            own.alias("own"), F.coalesce(all_rules(rules), F.lit(False)).alias("valid"), cents("total_amount").alias("cents")))
    counts = union_all(parts).groupBy("taxi_color", "year_month_file", "year_month", "own", "valid").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("cents").alias("cents"))
    # Few rows from here on: one per file month and month of its trips.
    months = counts.select("taxi_color", F.col("year_month_file").alias("year_month")).distinct()
    joined = months.join(counts.where("valid").drop("year_month_file"), ["taxi_color", "year_month"], "left")

    def total(column: str, own: bool) -> F.Column:
        return F.sum(F.when(F.col("own") == own, F.col(column)))

    return joined.groupBy("taxi_color", "year_month").agg(
        F.coalesce(total("trips", True), F.lit(0)).alias("trips_in_own_file"),
        _dollars(total("cents", True)).alias("amount_in_own_file"),
        F.coalesce(total("trips", False), F.lit(0)).alias("trips_in_other_files"),
        _dollars(total("cents", False)).alias("amount_in_other_files"))


def net_revenue_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly charges, refunds and revenue per fleet once refunds cancel their charges.

    A refund cancels one charge of the same file month, candidate key and
    amount. Charges and refunds are counted per key, so a pair needs no join
    and a key with many repeats no window.
    """
    trips = union_all(all_landing_trips(spark, data_dir, f).select(
        "taxi_color", "year_month_file", *CANDIDATE_KEY, "total_amount") for f in FLEETS)
    matched = trips.groupBy("taxi_color", "year_month_file", *CANDIDATE_KEY, F.abs("total_amount").alias("amount")).agg(
        F.count_if(F.col("total_amount") > 0).alias("charges"), F.count_if(F.col("total_amount") < 0).alias("refunds"))
    matched = matched.withColumns({"cancelled": F.least("charges", "refunds"), "cents": cents("amount")})
    gross, cancelled = (F.coalesce(F.sum(F.col(c) * F.col("cents")), F.lit(0)) for c in ("charges", "cancelled"))
    return matched.groupBy("taxi_color", "year_month_file").agg(
        F.sum("charges").alias("charges"), F.sum("refunds").alias("refunds"),
        F.sum("cancelled").alias("cancelled_charges"),
        F.sum(F.col("refunds") - F.col("cancelled")).alias("unmatched_refunds"),
        (gross / 100.0).alias("gross_amount"), (cancelled / 100.0).alias("cancelled_amount"),
        ((gross - cancelled) / 100.0).alias("net_amount"))


def _changes(deliveries: DataFrame) -> DataFrame:
    """Each delivery of one fleet's files but the first, compared with the one before.

    Deliveries 1 to 3 of a file are counted side by side, and so are 3 to 5, 5 to 7
    and so on. So the rows of a delivery between two others are mostly shuffled
    once, although they count in two comparisons.
    """
    content = [c for c in deliveries.columns if c not in ("file_name", "delivered_at")]
    file, load_no, first = Window.partitionBy("file_name"), F.col("load_no"), F.col("first")
    loads = deliveries.select("file_name", "delivered_at").distinct().withColumns({
        "load_no": F.row_number().over(file.orderBy("delivered_at")), "loads": F.count(F.lit(1)).over(file)})
    # The number of the first delivery of each three that a delivery belongs to. These are at most
    # two rows for a delivery, however many trips it holds, so they go to the trips.
    threes = loads.withColumn("first", F.explode(
        F.when(load_no % 2 == 0, F.array(load_no - 1)).otherwise(F.array(load_no - 2, load_no)))
    ).where((first > 0) & (first < F.col("loads"))).drop("loads")
    rows = deliveries.join(F.broadcast(threes), ["file_name", "delivered_at"]).groupBy("file_name", "first", *content).agg(
        *(F.count_if(load_no == first + i).alias(f"rows_{i}") for i in range(3)))

    def compared(i: int) -> F.Column:
        earlier, later = F.col(f"rows_{i - 1}"), F.col(f"rows_{i}")
        same = F.least(later, earlier)
        change = F.sum((later - earlier) * F.coalesce(cents("total_amount"), F.lit(0)))
        return F.struct(
            (first + i).alias("load_no"), F.sum(same).alias("rows_unchanged"), F.sum(earlier - same).alias("rows_removed"),
            F.sum(later - same).alias("rows_added"), (change / 100.0).alias("amount_change"))

    found = rows.groupBy("file_name", "first").agg(F.array(compared(1), compared(2)).alias("compared"))
    name = r"^(\w+)_tripdata_(\d{4}-\d{2})\.parquet$"
    # The join also drops the comparison with a third delivery that has not come.
    return found.select("file_name", F.inline("compared")).join(F.broadcast(loads), ["file_name", "load_no"]).select(
        F.regexp_extract("file_name", name, 1).alias("taxi_color"), F.regexp_extract("file_name", name, 2).alias("year_month_file"),
        "load_no", "delivered_at", "rows_unchanged", "rows_removed", "rows_added", "amount_change",
        (F.col("rows_removed") + F.col("rows_added") > 0).alias("reload_needed"))


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each repeated delivery of a monthly file changed, and whether the month must be loaded again."""
    return union_all(_changes(read_landing_table(spark, data_dir, f"{f.color}_deliveries")) for f in FLEETS)
