"""DuckDB statement that states what the streaming hourly counts converge to."""

HOURLY_TRIPS_SQL = """
WITH a AS (
  SELECT 'yellow' AS taxi_color, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, passenger_count,
         trip_distance, total_amount, year_month_file, 172800 AS cap FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count, trip_distance,
         total_amount, year_month_file, 86400 FROM green_trips
), t AS (
  SELECT *, CAST(floor(epoch(d)) AS BIGINT) - CAST(floor(epoch(p)) AS BIGINT) AS secs FROM a
)
SELECT taxi_color, strftime(d, '%Y-%m') AS dropoff_time_year_month,
       CAST(hour(d) AS INTEGER) AS dropoff_time_hour, COUNT(*) AS trips,
       CAST(SUM(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS amount_sum
FROM t
WHERE total_amount > 0 AND secs >= 60 AND trip_distance > 0 AND secs < cap
  AND strftime(d, '%Y-%m') = year_month_file AND (passenger_count <= 6 OR passenger_count IS NULL)
GROUP BY 1, 2, 3
"""
