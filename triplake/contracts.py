"""Table contracts and fleet profiles.

A contract is the ordered list of ``(column, Spark type)`` pairs that a
layer table promises, plus its partition column. Every column is nullable.
The layer DDL, the data dictionary and every ``conform`` step are generated
from these lists, so the order lives in exactly one place.

Trip times are wall-clock readings without a zone, so they are kept as
``timestamp_ntz``: durations, hours and months then never depend on the
session time zone. Load times (``dt_ingestion``) are instants and use
``timestamp``.
"""

from __future__ import annotations

from dataclasses import dataclass

DEFAULT_MONTHS = ("2023-01", "2023-02", "2023-03", "2023-04", "2023-05")
"""Months a run covers when a request names none."""

TS = "timestamp_ntz"

COLUMN_COMMENTS = {
    "VendorID": "Company that supplied the meter, by number",
    "tpep_pickup_datetime": "When the meter was switched on, local time",
    "tpep_dropoff_datetime": "When the meter was switched off, local time",
    "lpep_pickup_datetime": "When the meter was switched on, local time",
    "lpep_dropoff_datetime": "When the meter was switched off, local time",
    "passenger_count": "Passengers as the driver entered them; null when not recorded",
    "trip_distance": "Metered distance in miles",
    "RatecodeID": "Rate in force at the end of the trip, by code",
    "store_and_fwd_flag": "Y when the record was held in the vehicle before it was sent",
    "PULocationID": "Zone where the trip began",
    "DOLocationID": "Zone where the trip ended",
    "payment_type": "How the trip was paid, by code",
    "fare_amount": "Fare by time and distance, in dollars",
    "extra": "Surcharges by time of day, in dollars",
    "mta_tax": "Transit tax, in dollars",
    "tip_amount": "Tips paid by card, in dollars",
    "tolls_amount": "Tolls of the trip, in dollars",
    "ehail_fee": "Fee for hailing by app, in dollars",
    "improvement_surcharge": "Surcharge at the start of the trip, in dollars",
    "total_amount": "Everything charged but cash tips, in dollars; negative for refunds",
    "trip_type": "1 for a street hail, 2 for a dispatched trip",
    "congestion_surcharge": "Surcharge for the congestion zone, in dollars",
    "airport_fee": "Fee for pickups at airports, in dollars",
    "dt_ingestion": "When the row was written to this table",
    "year_month_file": "Month of the landing file, yyyy-MM",
    "vendor_id": "Company that supplied the meter, by number",
    "pickup_datetime": "When the trip began, local time",
    "dropoff_datetime": "When the trip ended, local time",
    "taxi_color": "Fleet: yellow or green",
    "pickup_time_hour": "Hour of day in which the trip began",
    "pickup_time_year_month": "Month in which the trip began, yyyy-MM",
    "dropoff_time_hour": "Hour of day in which the trip ended",
    "dropoff_time_year_month": "Month in which the trip ended, yyyy-MM",
    "is_passenger_count_recorded": "True when a positive passenger count was entered",
    "total_trips": "Number of trips",
    "total_amount_sum": "Sum of their total amounts, in dollars",
    "avg_amount": "Mean total amount of a trip, in dollars",
    "total_passengers": "Sum of their passenger counts",
    "avg_passengers_count_with_recorded_data": "Mean passengers of the trips with a positive count",
    "avg_passengers_count_all_data": "Mean passengers of the trips with any count, zeros included",
    "reason": "First rule or fence that dropped the row",
}
"""What each column of the layer tables holds; stored with the tables."""


@dataclass(frozen=True)
class Contract:
    name: str
    layer: str
    columns: tuple[tuple[str, str], ...]
    partition: str
    comment: str = ""

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def width(self) -> int:
        return len(self.columns)

    def without(self, *drop: str) -> "Contract":
        return Contract(self.name, self.layer,
                        tuple(c for c in self.columns if c[0] not in drop),
                        self.partition, self.comment)

    def ddl(self) -> str:
        """Column definitions, with a comment for every column that has one."""
        return ", ".join(f"`{c}` {t}" + (f" COMMENT '{COLUMN_COMMENTS[c]}'" if c in COLUMN_COMMENTS else "")
                         for c, t in self.columns)


# Bronze yellow: the yellow landing file's columns, typed, plus load time and file month.
BRONZE_YELLOW = Contract("bronze_yellow_trips", "bronze", (
    ("VendorID", "int"),
    ("tpep_pickup_datetime", TS),
    ("tpep_dropoff_datetime", TS),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("RatecodeID", "string"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("dt_ingestion", "timestamp"),
    ("year_month_file", "string"),
), "year_month_file", "Yellow trips as landed, typed to the contract")

# Bronze green: the green landing file's columns in that fleet's own order.
BRONZE_GREEN = Contract("bronze_green_trips", "bronze", (
    ("VendorID", "int"),
    ("lpep_pickup_datetime", TS),
    ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", "string"),
    ("RatecodeID", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "int"),
    ("trip_type", "int"),
    ("congestion_surcharge", "double"),
    ("dt_ingestion", "timestamp"),
    ("year_month_file", "string"),
), "year_month_file", "Green trips as landed, typed to the contract")

# Silver: cleaned trips of both fleets in one shape.
SILVER = Contract("silver_trips", "silver", (
    ("vendor_id", "int"),
    ("passenger_count", "int"),
    ("total_amount", "double"),
    ("pickup_datetime", TS),
    ("dropoff_datetime", TS),
    ("trip_distance", "double"),
    ("taxi_color", "string"),
    ("pickup_time_hour", "int"),
    ("pickup_time_year_month", "string"),
    ("dropoff_time_hour", "int"),
    ("dropoff_time_year_month", "string"),
    ("is_passenger_count_recorded", "boolean"),
    ("dt_ingestion", "timestamp"),
    ("year_month_file", "string"),
), "year_month_file", "Cleaned trips of every fleet")

# Gold detail: silver narrowed to what the business answers read.
GOLD_DETAIL = Contract("gold_trips_detail", "gold", (
    ("vendor_id", "int"),
    ("passenger_count", "int"),
    ("total_amount", "double"),
    ("pickup_datetime", TS),
    ("dropoff_datetime", TS),
    ("taxi_color", "string"),
    ("dropoff_time_hour", "int"),
    ("is_passenger_count_recorded", "boolean"),
    ("dt_ingestion", "timestamp"),
    ("dropoff_time_year_month", "string"),
), "dropoff_time_year_month", "Clean trips by dropoff month")

MEASURES = (
    ("total_trips", "int"),
    ("total_amount_sum", "double"),
    ("avg_amount", "double"),
    ("total_passengers", "int"),
    ("avg_passengers_count_with_recorded_data", "double"),
    ("avg_passengers_count_all_data", "double"),
)

GOLD_HOURLY = Contract("gold_hourly", "gold", (
    ("dropoff_time_hour", "int"),
    *MEASURES,
    ("dt_ingestion", "timestamp"),
    ("dropoff_time_year_month", "string"),
), "dropoff_time_year_month", "Trips, revenue and passengers per dropoff month and hour")

GOLD_MONTHLY = Contract("gold_monthly_by_fleet", "gold", (
    ("taxi_color", "string"),
    *MEASURES,
    ("dt_ingestion", "timestamp"),
    ("dropoff_time_year_month", "string"),
), "dropoff_time_year_month", "Trips, revenue and passengers per fleet and dropoff month")

LAYER_TABLES = (BRONZE_YELLOW, BRONZE_GREEN, SILVER, GOLD_DETAIL, GOLD_HOURLY, GOLD_MONTHLY)

# Journal: what each run request has written; one row per request, layer and month.
JOURNAL = Contract("run_journal", "landing", (
    ("batch", "bigint"),
    ("requested_at", "timestamp"),
    ("request_id", "bigint"),
    ("month", "string"),
    ("written_layer", "string"),
), "written_layer", "Months that run requests have written, by layer")

# Quarantine: landing rows that do not reach silver, with the first reason.
QUARANTINE = Contract("silver_rejected_trips", "silver", (
    ("taxi_color", "string"),
    ("reason", "string"),
    ("VendorID", "int"),
    ("pickup_datetime", TS),
    ("dropoff_datetime", TS),
    ("trip_distance", "double"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("passenger_count", "int"),
    ("total_amount", "double"),
    ("payment_type", "int"),
    ("year_month_file", "string"),
), "year_month_file", "Landing rows that silver drops, with the first failing rule or fence")

# One row per load of a monthly file: the fences that cleaning sets from its rows alone.
BOUNDS_HISTORY = Contract("fleet_month_bounds", "silver", (
    ("taxi_color", "string"),
    ("delivered_at", TS),
    ("rows", "bigint"),
    ("fare_low", "double"),
    ("fare_high", "double"),
    ("speed_low", "double"),
    ("speed_high", "double"),
    ("year_month_file", "string"),
), "year_month_file", "Cleaning fences of every delivery of a monthly file")

LAYERS = ("landing", "bronze", "silver", "gold")


@dataclass(frozen=True)
class Fleet:
    """What differs between fleets: names, contract, caps and landing tables."""

    color: str
    pickup: str
    dropoff: str
    bronze: Contract
    max_duration_seconds: int
    trial_max_day_span: int
    landing_tables: tuple[str, ...]
    null_pattern_columns: tuple[str, ...]

    @property
    def landing(self) -> Contract:
        """The landing file's contract: bronze without the load time."""
        return self.bronze.without("dt_ingestion")


YELLOW = Fleet(
    color="yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    bronze=BRONZE_YELLOW,
    max_duration_seconds=2 * 86400,
    trial_max_day_span=2,
    landing_tables=("yellow_trips", "yellow_trips_drift"),
    null_pattern_columns=("VendorID", "RatecodeID", "store_and_fwd_flag",
                          "congestion_surcharge", "airport_fee"),
)

GREEN = Fleet(
    color="green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    bronze=BRONZE_GREEN,
    max_duration_seconds=86400,
    trial_max_day_span=1,
    landing_tables=("green_trips",),
    null_pattern_columns=("VendorID",),
)

FLEETS = (YELLOW, GREEN)

CANDIDATE_KEY = ("VendorID", "pickup_datetime", "dropoff_datetime", "trip_distance",
                 "PULocationID", "DOLocationID")
"""Columns that identify a trip in the absence of an id; audited, never enforced."""


def fleet(color: str | Fleet) -> Fleet:
    if isinstance(color, Fleet):
        return color
    for f in FLEETS:
        if f.color == str(color).strip().lower():
            return f
    raise ValueError(f"unknown fleet {color!r}; expected one of {[f.color for f in FLEETS]}")
