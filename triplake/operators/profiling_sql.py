"""DuckDB statements that state what the yellow-fleet profiles return.

They read the landing table ``yellow_trips`` as a view and are used as
independent checks of the Spark reports; each constant is named after the
report it restates.
"""

YELLOW_TRIPS_CTE = """
WITH t AS (
  SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
         payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, airport_fee, year_month_file,
         CAST(floor(epoch(tpep_dropoff_datetime)) AS BIGINT)
           - CAST(floor(epoch(tpep_pickup_datetime)) AS BIGINT) AS secs
  FROM yellow_trips
)
"""

SILVER_RULES = """(total_amount > 0 AND secs >= 60 AND trip_distance > 0 AND secs < 172800
  AND strftime(dropoff_datetime, '%Y-%m') = year_month_file
  AND (passenger_count <= 6 OR passenger_count IS NULL))"""

TRIAL_RULES = """(total_amount > 0 AND floor(secs / 60) > 0
  AND date_diff('day', CAST(pickup_datetime AS DATE), CAST(dropoff_datetime AS DATE)) < 2
  AND trip_distance > 0 AND strftime(dropoff_datetime, '%Y-%m') = year_month_file
  AND (passenger_count <= 6 OR passenger_count IS NULL))"""

INSPECTION = """VendorID, pickup_datetime, dropoff_datetime, trip_distance, PULocationID, DOLocationID,
  passenger_count, total_amount, payment_type, year_month_file"""

ROW_COUNTS_SQL = YELLOW_TRIPS_CTE + """
SELECT year_month_file, COUNT(*) AS rows FROM t GROUP BY year_month_file
UNION ALL SELECT NULL, COUNT(*) FROM t
"""

DISTINCT_ROWS_SQL = YELLOW_TRIPS_CTE + """
, s AS (SELECT * EXCLUDE (secs) FROM t), r AS (SELECT * EXCLUDE (secs) FROM t WHERE """ + SILVER_RULES + """)
SELECT 'raw' AS stage, (SELECT COUNT(*) FROM s) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM s)) AS distinct_rows,
       (SELECT COUNT(*) FROM s) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM s)) AS repeated_rows
UNION ALL
SELECT 'after_rules', (SELECT COUNT(*) FROM r), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM r)),
       (SELECT COUNT(*) FROM r) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM r))
"""

DISTINCT_KEYS_SQL = YELLOW_TRIPS_CTE + """
, k AS (SELECT *, COUNT(*) OVER (PARTITION BY VendorID, pickup_datetime, dropoff_datetime, trip_distance,
                                 PULocationID, DOLocationID) AS n FROM t),
  d AS (SELECT * FROM k WHERE n > 1 AND total_amount > 0 AND trip_distance > 0),
  r AS (SELECT * FROM t WHERE """ + SILVER_RULES + """)
SELECT 'raw' AS stage, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT VendorID, pickup_datetime, dropoff_datetime, trip_distance,
                                              PULocationID, DOLocationID FROM t)) AS distinct_keys FROM t
UNION ALL
SELECT 'duplicate_positive', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT VendorID, pickup_datetime, dropoff_datetime, trip_distance,
                                              PULocationID, DOLocationID FROM d)) FROM d
UNION ALL
SELECT 'after_rules', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT VendorID, pickup_datetime, dropoff_datetime, trip_distance,
                                              PULocationID, DOLocationID FROM r)) FROM r
"""

VALUE_COUNTS_SQL = """
SELECT passenger_count, COUNT(*) AS rows FROM yellow_trips GROUP BY passenger_count
ORDER BY passenger_count DESC NULLS LAST
"""

ANOMALY_OVERLAP_SQL = """
SELECT COUNT(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
       COUNT(*) FILTER (WHERE total_amount < 0) AS negative_amount,
       COUNT(*) FILTER (WHERE passenger_count IS NULL AND total_amount < 0) AS both
FROM yellow_trips
"""

ANOMALIES_BY_PARTITION_SQL = """
SELECT 'nonpositive_amount' AS kind, year_month_file, COUNT(*) AS rows FROM yellow_trips
WHERE total_amount <= 0 GROUP BY year_month_file
UNION ALL
SELECT 'null_passengers', year_month_file, COUNT(*) FROM yellow_trips
WHERE passenger_count IS NULL GROUP BY year_month_file
"""

NULL_PATTERN_SQL = """
SELECT VendorID, RatecodeID, store_and_fwd_flag, congestion_surcharge, airport_fee, COUNT(*) AS rows
FROM yellow_trips WHERE passenger_count IS NULL
GROUP BY VendorID, RatecodeID, store_and_fwd_flag, congestion_surcharge, airport_fee
"""

AMOUNT_SIGN_BY_GROUP_SQL = """
SELECT passenger_count, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE total_amount > 0) AS positive,
       COUNT(*) FILTER (WHERE total_amount <= 0) AS nonpositive,
       CAST(COUNT(*) FILTER (WHERE total_amount > 0) AS DOUBLE) / COUNT(*) AS positive_share
FROM yellow_trips GROUP BY passenger_count ORDER BY passenger_count
"""

STATS_BY_DAY_SPAN_SQL = YELLOW_TRIPS_CTE + """
SELECT CAST(date_diff('day', CAST(pickup_datetime AS DATE), CAST(dropoff_datetime AS DATE)) AS INTEGER) AS day_span,
       COUNT(*) AS rows, MIN(trip_distance) AS min_trip_distance, MAX(trip_distance) AS max_trip_distance,
       AVG(trip_distance) AS avg_trip_distance, MIN(total_amount) AS min_total_amount,
       MAX(total_amount) AS max_total_amount, AVG(total_amount) AS avg_total_amount,
       MAX(CAST(round(CAST(CAST(secs / 3600 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)) AS max_hours,
       AVG(CAST(round(CAST(CAST(secs / 3600 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)) AS avg_hours
FROM t GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""

ZERO_DISTANCE_PROFILE_SQL = """
SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE total_amount > 0) AS positive,
       COUNT(*) FILTER (WHERE total_amount <= 0) AS nonpositive,
       CAST(COUNT(*) FILTER (WHERE total_amount > 0) AS DOUBLE) / COUNT(*) AS positive_share,
       COUNT(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
       CAST(COUNT(*) FILTER (WHERE passenger_count IS NULL) AS DOUBLE) / COUNT(*) AS null_passenger_share
FROM yellow_trips WHERE trip_distance = 0 HAVING COUNT(*) > 0
"""

RULE_TRIAL_VOLUME_SQL = YELLOW_TRIPS_CTE + """
SELECT COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE """ + TRIAL_RULES + """) AS rows_after FROM t
"""

PASSENGER_MISSING_FLAG_SQL = YELLOW_TRIPS_CTE + """
SELECT """ + INSPECTION + """,
       CAST(CASE WHEN passenger_count IS NULL OR passenger_count <= 0 THEN 1 ELSE 0 END AS INTEGER) AS no_passenger
FROM t WHERE """ + TRIAL_RULES + """
"""

TEMPORAL_PROFILE_SQL = YELLOW_TRIPS_CTE + """
SELECT VendorID, passenger_count, total_amount, pickup_datetime, dropoff_datetime, trip_distance,
       PULocationID, DOLocationID, year_month_file, RatecodeID,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_hour,
       strftime(pickup_datetime, '%Y-%m') AS pickup_year_month,
       strftime(dropoff_datetime, '%Y-%m') AS dropoff_year_month,
       CAST(round(CAST(CAST(secs / 3600 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS hours,
       CAST(floor(secs / 60) AS BIGINT) AS minutes,
       CAST(date_diff('day', CAST(pickup_datetime AS DATE), CAST(dropoff_datetime AS DATE)) AS INTEGER) AS day_span
FROM t
"""

TRIP_METRICS_SQL = YELLOW_TRIPS_CTE + """
SELECT VendorID, pickup_datetime, dropoff_datetime, trip_distance, total_amount, year_month_file, secs,
       CAST(floor(secs / 60) AS BIGINT) AS minutes, secs / 3600 AS hours, secs / 86400 AS days,
       CAST(abs((year(dropoff_datetime) * 12 + month(dropoff_datetime))
                - (CAST(substr(year_month_file, 1, 4) AS INTEGER) * 12
                   + CAST(substr(year_month_file, 6, 2) AS INTEGER))) AS INTEGER) AS month_offset,
       CASE WHEN trip_distance <> 0 THEN total_amount / trip_distance END AS fare_per_mile,
       CASE WHEN secs / 3600 > 0 THEN trip_distance / (secs / 3600) ELSE 0.0 END AS speed_mph
FROM t
"""

KEY_COUNT = """COUNT(*) OVER (PARTITION BY VendorID, pickup_datetime, dropoff_datetime, trip_distance,
                                PULocationID, DOLocationID)"""

DUPLICATE_GROUPS_SQL = YELLOW_TRIPS_CTE + """
SELECT * FROM (SELECT """ + INSPECTION + """, """ + KEY_COUNT + """ AS group_rows FROM t)
WHERE group_rows > 1
ORDER BY VendorID, pickup_datetime, dropoff_datetime, trip_distance, DOLocationID, PULocationID
"""

RESIDUAL_DUPLICATES_SQL = YELLOW_TRIPS_CTE + """
SELECT * FROM (SELECT """ + INSPECTION + """, """ + KEY_COUNT + """ AS group_rows
               FROM t WHERE trip_distance > 0 AND total_amount > 0)
WHERE group_rows > 1
ORDER BY VendorID, pickup_datetime, dropoff_datetime, trip_distance, total_amount
"""

RANKED_INSPECTION_SQL = YELLOW_TRIPS_CTE + """
SELECT CAST(floor(secs / 60) AS BIGINT) AS minutes, VendorID, pickup_datetime, dropoff_datetime,
       PULocationID, DOLocationID, passenger_count, total_amount, year_month_file
FROM t WHERE trip_distance = 0 ORDER BY minutes DESC NULLS LAST
"""

NULL_ROWS_SQL = YELLOW_TRIPS_CTE + """
SELECT 'null_time' AS kind, """ + INSPECTION + """ FROM t
WHERE pickup_datetime IS NULL OR dropoff_datetime IS NULL
UNION ALL
SELECT 'null_passengers', """ + INSPECTION + """ FROM t WHERE passenger_count IS NULL
"""

DEGENERATE_TRIPS_SQL = YELLOW_TRIPS_CTE + """
SELECT 'zero_distance_null_passengers' AS kind, CAST(floor(secs / 60) AS BIGINT) AS minutes, """ + INSPECTION + """
FROM t WHERE trip_distance = 0 AND passenger_count IS NULL
UNION ALL
SELECT 'nonpositive_minutes', CAST(floor(secs / 60) AS BIGINT), """ + INSPECTION + """
FROM t WHERE floor(secs / 60) <= 0
"""

MISFILED_TRIPS_SQL = YELLOW_TRIPS_CTE + """
SELECT strftime(dropoff_datetime, '%Y-%m') AS dropoff_year_month, """ + INSPECTION + """
FROM t WHERE strftime(dropoff_datetime, '%Y-%m') <> year_month_file ORDER BY 1
"""

MONTH_DRIFT_REPORT_SQL = YELLOW_TRIPS_CTE + """
, o AS (
  SELECT abs((year(pickup_datetime) * 12 + month(pickup_datetime))
             - (CAST(substr(year_month_file, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month_file, 6, 2) AS INTEGER))) AS po,
         abs((year(dropoff_datetime) * 12 + month(dropoff_datetime))
             - (CAST(substr(year_month_file, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month_file, 6, 2) AS INTEGER))) AS do_
  FROM t),
  p AS (SELECT po AS offset, COUNT(*) AS n FROM o WHERE po > 0 GROUP BY po),
  d AS (SELECT do_ AS offset, COUNT(*) AS n FROM o WHERE do_ > 0 GROUP BY do_)
SELECT CAST(coalesce(p.offset, d.offset) AS INTEGER) AS offset, coalesce(p.n, 0) AS pickup_rows,
       coalesce(d.n, 0) AS dropoff_rows
FROM p FULL OUTER JOIN d ON p.offset = d.offset ORDER BY 1
"""
