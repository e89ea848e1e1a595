"""DuckDB statements that state what the single-operator jobs return.

Views are the landing tables; yellow rows of every layout are cast to the
yellow landing contract before use.
"""

YELLOW_CONTRACT_COLUMNS = """CAST(VendorID AS INTEGER) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
  CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance, CAST(RatecodeID AS VARCHAR) AS RatecodeID,
  store_and_fwd_flag, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
  CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, congestion_surcharge"""

ALL_YELLOW = """(SELECT """ + YELLOW_CONTRACT_COLUMNS + """, airport_fee, year_month_file FROM yellow_trips
  UNION ALL
  SELECT """ + YELLOW_CONTRACT_COLUMNS + """, Airport_fee AS airport_fee, year_month_file FROM yellow_trips_drift)"""

HARMONIZED_YELLOW_CTE = """
WITH y AS (
  SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, airport_fee, year_month_file, 'yellow' AS taxi_color,
         CAST(floor(epoch(tpep_dropoff_datetime)) AS BIGINT) - CAST(floor(epoch(tpep_pickup_datetime)) AS BIGINT) AS secs
  FROM """ + ALL_YELLOW + """
)
"""

RULES = {
    "positive_amount": "total_amount > 0",
    "min_duration": "secs >= 60",
    "positive_distance": "trip_distance > 0",
    "max_duration": "secs < 172800",
    "same_month": "strftime(dropoff_datetime, '%Y-%m') = year_month_file",
    "passenger_cap": "(passenger_count <= 6 OR passenger_count IS NULL)",
}

LANDING_SCAN_SQL = "SELECT * FROM yellow_trips"

PARTITION_SCAN_SQL = "SELECT * FROM " + ALL_YELLOW + " WHERE year_month_file IN ('2023-02', '2023-06')"

CONFORM_SCHEMA_SQL = ("SELECT " + YELLOW_CONTRACT_COLUMNS
                      + ", Airport_fee AS airport_fee, year_month_file FROM yellow_trips_drift")

SELECT_TRIP_COLUMNS_SQL = """
SELECT VendorID, passenger_count, total_amount, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, trip_distance, year_month_file FROM """ + ALL_YELLOW + """
"""

HARMONIZE_FLEET_SQL = """
SELECT VendorID AS vendor_id, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type,
       trip_type, congestion_surcharge, year_month_file, 'green' AS taxi_color
FROM green_trips
"""

RULE_POSITIVE_AMOUNT_SQL = HARMONIZED_YELLOW_CTE + "SELECT * EXCLUDE (secs) FROM y WHERE " + RULES["positive_amount"]
RULE_MIN_DURATION_SQL = HARMONIZED_YELLOW_CTE + "SELECT * EXCLUDE (secs) FROM y WHERE " + RULES["min_duration"]
RULE_POSITIVE_DISTANCE_SQL = HARMONIZED_YELLOW_CTE + "SELECT * EXCLUDE (secs) FROM y WHERE " + RULES["positive_distance"]
RULE_MAX_DURATION_SQL = HARMONIZED_YELLOW_CTE + "SELECT * EXCLUDE (secs) FROM y WHERE " + RULES["max_duration"]
RULE_SAME_MONTH_SQL = HARMONIZED_YELLOW_CTE + "SELECT * EXCLUDE (secs) FROM y WHERE " + RULES["same_month"]
RULE_PASSENGER_CAP_SQL = HARMONIZED_YELLOW_CTE + "SELECT * EXCLUDE (secs) FROM y WHERE " + RULES["passenger_cap"]
RULE_FILTER_SQL = (HARMONIZED_YELLOW_CTE + "SELECT * EXCLUDE (secs) FROM y WHERE "
                   + " AND ".join(RULES.values()))

PASSENGER_RECORDED_FLAG_SQL = """
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, passenger_count, year_month_file,
       coalesce(passenger_count > 0, false) AS is_passenger_count_recorded
FROM """ + ALL_YELLOW + """
"""

UNION_MONTHS_SQL = "SELECT * FROM " + ALL_YELLOW + " WHERE year_month_file BETWEEN '2023-01' AND '2023-06'"

_SECS = ("(CAST(floor(epoch(tpep_dropoff_datetime)) AS BIGINT) "
         "- CAST(floor(epoch(tpep_pickup_datetime)) AS BIGINT))")

TRIP_DURATIONS_SQL = f"""
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       {_SECS} AS secs, CAST(floor({_SECS} / 60) AS BIGINT) AS minutes, {_SECS} / 3600 AS hours,
       {_SECS} / 86400 AS days
FROM """ + ALL_YELLOW + """
"""

CALENDAR_DAY_SPAN_SQL = """
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(date_diff('day', CAST(tpep_pickup_datetime AS DATE), CAST(tpep_dropoff_datetime AS DATE)) AS INTEGER)
         AS day_span
FROM """ + ALL_YELLOW + """
"""

TIME_BUCKETS_SQL = """
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_year_month,
       CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS dropoff_hour,
       strftime(tpep_dropoff_datetime, '%Y-%m') AS dropoff_year_month
FROM """ + ALL_YELLOW + """
"""

_FILE_INDEX = ("(CAST(substr(year_month_file, 1, 4) AS INTEGER) * 12 "
               "+ CAST(substr(year_month_file, 6, 2) AS INTEGER))")

MONTH_OFFSET_SQL = f"""
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       year_month_file,
       CAST(abs(year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) - {_FILE_INDEX}) AS INTEGER)
         AS pickup_offset,
       CAST(abs(year(tpep_dropoff_datetime) * 12 + month(tpep_dropoff_datetime) - {_FILE_INDEX}) AS INTEGER)
         AS dropoff_offset
FROM """ + ALL_YELLOW + """
"""

FARE_PER_MILE_SQL = """
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, total_amount, trip_distance,
       CASE WHEN trip_distance <> 0 THEN total_amount / trip_distance END AS fare_per_mile
FROM """ + ALL_YELLOW + """
"""

SPEED_MPH_SQL = f"""
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, trip_distance,
       CASE WHEN {_SECS} / 3600 > 0 THEN trip_distance / ({_SECS} / 3600) ELSE 0.0 END AS speed_mph
FROM """ + ALL_YELLOW + """
"""
