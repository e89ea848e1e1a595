"""DuckDB statements that state what the exactly defined revenue reports return."""

_TRIPS = """
WITH t AS (
  SELECT 'yellow' AS taxi_color, 172800 AS longest, VendorID::INT AS VendorID, tpep_pickup_datetime AS pickup,
         tpep_dropoff_datetime AS dropoff, trip_distance, PULocationID::INT AS pu, DOLocationID::INT AS dz,
         passenger_count::INT AS passengers, total_amount, year_month_file FROM yellow_trips
  UNION ALL
  SELECT 'yellow', 172800, VendorID::INT, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
         PULocationID::INT, DOLocationID::INT, passenger_count::INT, total_amount, year_month_file FROM yellow_trips_drift
  UNION ALL
  SELECT 'green', 86400, VendorID::INT, lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance,
         PULocationID::INT, DOLocationID::INT, passenger_count::INT, total_amount, year_month_file FROM green_trips
)
"""

MISFILED_REVENUE_SQL = _TRIPS + """, valid AS (
  SELECT taxi_color, strftime(dropoff, '%Y-%m') AS m, year_month_file AS f, total_amount FROM t
  WHERE total_amount > 0 AND trip_distance > 0 AND (passengers <= 6 OR passengers IS NULL)
    AND floor(epoch(dropoff)) - floor(epoch(pickup)) >= 60 AND floor(epoch(dropoff)) - floor(epoch(pickup)) < longest
)
SELECT a.taxi_color, a.f AS year_month, count(*) FILTER (v.f = v.m) AS trips_in_own_file,
       coalesce(round(sum(total_amount) FILTER (v.f = v.m), 2), 0) AS amount_in_own_file,
       count(*) FILTER (v.f <> v.m) AS trips_in_other_files,
       coalesce(round(sum(total_amount) FILTER (v.f <> v.m), 2), 0) AS amount_in_other_files
FROM (SELECT DISTINCT taxi_color, year_month_file AS f FROM t) a
LEFT JOIN valid v ON v.taxi_color = a.taxi_color AND v.m = a.f
GROUP BY 1, 2
"""

NET_REVENUE_AFTER_REFUNDS_SQL = _TRIPS + """, numbered AS (
  SELECT *, sign(total_amount) AS s, row_number() OVER (
    PARTITION BY taxi_color, year_month_file, VendorID, pickup, dropoff, trip_distance, pu, dz, total_amount) AS n
  FROM t
), paired AS (
  SELECT c.*, r.n IS NOT NULL AS cancelled
  FROM (SELECT * FROM numbered WHERE s > 0) c LEFT JOIN (SELECT * FROM numbered WHERE s < 0) r
    ON c.taxi_color = r.taxi_color AND c.year_month_file = r.year_month_file AND c.n = r.n
    AND c.total_amount = -r.total_amount AND c.VendorID IS NOT DISTINCT FROM r.VendorID
    AND c.pickup IS NOT DISTINCT FROM r.pickup AND c.dropoff IS NOT DISTINCT FROM r.dropoff
    AND c.trip_distance IS NOT DISTINCT FROM r.trip_distance AND c.pu IS NOT DISTINCT FROM r.pu
    AND c.dz IS NOT DISTINCT FROM r.dz
)
SELECT a.*, coalesce(k, 0) AS cancelled_charges, refunds - coalesce(k, 0) AS unmatched_refunds, coalesce(gross, 0) AS gross_amount,
       coalesce(off, 0) AS cancelled_amount, coalesce(round(gross - coalesce(off, 0), 2), 0) AS net_amount
FROM (SELECT taxi_color, year_month_file, count(*) FILTER (s > 0) AS charges, count(*) FILTER (s < 0) AS refunds
      FROM numbered GROUP BY 1, 2) a
LEFT JOIN (SELECT taxi_color AS c, year_month_file AS m, count(*) FILTER (cancelled) AS k, round(sum(total_amount), 2) AS gross,
                  round(sum(total_amount) FILTER (cancelled), 2) AS off FROM paired GROUP BY 1, 2) p
  ON p.c = a.taxi_color AND p.m = a.year_month_file
"""


def _delivery_changes(fleet: str) -> str:
    """Row differences of neighbouring deliveries as multisets."""
    rows = f"(SELECT *, dense_rank() OVER (PARTITION BY file_name ORDER BY delivered_at) AS no FROM {fleet}_deliveries)"
    plain = "SELECT * EXCLUDE (delivered_at)"
    return f"""
SELECT '{fleet}' AS taxi_color, substr(l.file_name, {len(fleet) + 11}, 7) AS year_month_file, l.no::INT AS load_no, l.at AS delivered_at,
       l.n - coalesce(added, 0) AS rows_unchanged, coalesce(removed, 0) AS rows_removed, coalesce(added, 0) AS rows_added,
       round(l.amount - e.amount, 2) AS amount_change, coalesce(removed, 0) + coalesce(added, 0) > 0 AS reload_needed
FROM (SELECT file_name, no, any_value(delivered_at) AS at, count(*) AS n, coalesce(sum(total_amount), 0) AS amount FROM {rows} GROUP BY 1, 2) l
JOIN (SELECT file_name, no + 1 AS no, coalesce(sum(total_amount), 0) AS amount FROM {rows} GROUP BY 1, 2) e USING (file_name, no)
LEFT JOIN (SELECT file_name, no, count(*) AS added FROM
  ({plain} FROM {rows} WHERE no > 1 EXCEPT ALL {plain} REPLACE (no + 1 AS no) FROM {rows}) GROUP BY 1, 2) USING (file_name, no)
LEFT JOIN (SELECT file_name, no, count(*) AS removed FROM
  ({plain} REPLACE (no + 1 AS no) FROM {rows} EXCEPT ALL {plain} FROM {rows}) GROUP BY 1, 2) USING (file_name, no)
"""


DELIVERY_CHANGES_SQL = _delivery_changes("yellow") + " UNION ALL " + _delivery_changes("green")
