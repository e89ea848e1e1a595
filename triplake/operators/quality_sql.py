"""DuckDB statements that state what the quality reports return.

They read the landing tables ``yellow_trips``, ``yellow_trips_drift`` and
``green_trips`` as views; yellow covers both layouts.
"""

ALL_TRIPS_CTE = """
WITH a AS (
  SELECT 'yellow' AS taxi_color, CAST(VendorID AS INTEGER) AS VendorID,
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
         CAST(RatecodeID AS VARCHAR) AS RatecodeID, store_and_fwd_flag,
         CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
         CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
         airport_fee AS fee_a, NULL::DOUBLE AS fee_b, NULL::INTEGER AS trip_type, year_month_file
  FROM yellow_trips
  UNION ALL
  SELECT 'yellow', CAST(VendorID AS INTEGER), tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS INTEGER), trip_distance, CAST(RatecodeID AS VARCHAR), store_and_fwd_flag,
         CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER), CAST(payment_type AS INTEGER),
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, Airport_fee, NULL::DOUBLE, NULL::INTEGER, year_month_file
  FROM yellow_trips_drift
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count, trip_distance,
         RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
         NULL::DOUBLE, ehail_fee, trip_type, year_month_file
  FROM green_trips
), t AS (
  SELECT *, CAST(floor(epoch(dropoff_datetime)) AS BIGINT) - CAST(floor(epoch(pickup_datetime)) AS BIGINT) AS secs
  FROM a
)
"""

RULE_REJECTIONS_SQL = ALL_TRIPS_CTE + """
, g AS (
  SELECT taxi_color, year_month_file, COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE NOT coalesce(total_amount > 0, false)) AS positive_amount,
    COUNT(*) FILTER (WHERE NOT coalesce(secs >= 60, false)) AS min_duration,
    COUNT(*) FILTER (WHERE NOT coalesce(trip_distance > 0, false)) AS positive_distance,
    COUNT(*) FILTER (WHERE NOT coalesce(secs < CASE taxi_color WHEN 'yellow' THEN 172800 ELSE 86400 END, false)) AS max_duration,
    COUNT(*) FILTER (WHERE NOT coalesce(strftime(dropoff_datetime, '%Y-%m') = year_month_file, false)) AS same_month,
    COUNT(*) FILTER (WHERE NOT coalesce(passenger_count <= 6 OR passenger_count IS NULL, false)) AS passenger_cap
  FROM t GROUP BY taxi_color, year_month_file
)
SELECT taxi_color, year_month_file, 'positive_amount' AS rule, rows, positive_amount AS rejected FROM g
UNION ALL SELECT taxi_color, year_month_file, 'min_duration', rows, min_duration FROM g
UNION ALL SELECT taxi_color, year_month_file, 'positive_distance', rows, positive_distance FROM g
UNION ALL SELECT taxi_color, year_month_file, 'max_duration', rows, max_duration FROM g
UNION ALL SELECT taxi_color, year_month_file, 'same_month', rows, same_month FROM g
UNION ALL SELECT taxi_color, year_month_file, 'passenger_cap', rows, passenger_cap FROM g
"""

BRONZE_QUALITY_SCORECARD_SQL = ALL_TRIPS_CTE + """
, k AS (
  SELECT *, COUNT(*) OVER (PARTITION BY taxi_color, year_month_file, VendorID, pickup_datetime,
                           dropoff_datetime, trip_distance, PULocationID, DOLocationID) AS key_rows
  FROM t
), d AS (
  SELECT taxi_color, year_month_file, COUNT(*) AS distinct_rows
  FROM (SELECT DISTINCT * EXCLUDE (secs) FROM t) GROUP BY taxi_color, year_month_file
)
SELECT k.taxi_color, k.year_month_file, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
  COUNT(*) FILTER (WHERE total_amount <= 0) AS nonpositive_amount,
  COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
  COUNT(*) FILTER (WHERE floor(secs / 60) <= 0) AS nonpositive_minutes,
  COUNT(*) FILTER (WHERE secs >= 86400) AS over_one_day,
  COUNT(*) FILTER (WHERE strftime(k.dropoff_datetime, '%Y-%m') <> k.year_month_file) AS misfiled,
  COUNT(*) FILTER (WHERE passenger_count > 6) AS over_six_passengers,
  COUNT(*) FILTER (WHERE key_rows > 1) AS duplicate_key_rows,
  COUNT(*) - max(d.distinct_rows) AS repeated_rows
FROM k JOIN d ON k.taxi_color = d.taxi_color AND k.year_month_file = d.year_month_file
GROUP BY k.taxi_color, k.year_month_file
"""
