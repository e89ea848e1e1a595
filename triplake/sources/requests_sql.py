"""DuckDB statements that state what the request reports return (view ``run_requests``)."""

MANIFEST_BASE_URL = "https://data.example.com/trip-data"
MANIFEST_LANDING_DIR = "/lake/landing"

_PIECES = """list_transform(string_split(coalesce(months_text, '2023-01,2023-02,2023-03,2023-04,2023-05'), ','),
                            lambda x: trim(x))"""
_INVALID = "len(list_filter(" + _PIECES + ", lambda x: NOT regexp_full_match(x, '[0-9]{4}-(0[1-9]|1[0-2])'))) > 0"

SOURCE_MANIFEST_SQL = """
WITH r AS (SELECT request_id, """ + _PIECES + """ AS pieces, """ + _INVALID + """ AS bad FROM run_requests),
m AS (SELECT DISTINCT request_id, unnest(pieces) AS year_month FROM r WHERE NOT bad),
f AS (SELECT request_id, c.taxi_color, year_month FROM m, (VALUES ('yellow'), ('green')) c(taxi_color))
SELECT request_id, taxi_color, year_month,
       taxi_color || '_tripdata_' || year_month || '.parquet' AS file_name,
       '""" + MANIFEST_BASE_URL + """/' || taxi_color || '_tripdata_' || year_month || '.parquet' AS url,
       '""" + MANIFEST_LANDING_DIR + """/' || taxi_color || '_tripdata_' || year_month || '.parquet' AS landing_path,
       'ok' AS status
FROM f
UNION ALL
SELECT request_id, NULL, NULL, NULL, NULL, NULL, 'invalid_months' FROM r WHERE bad
"""

RUN_PLAN_SQL = """
WITH r AS (
  SELECT request_id, lower(trim(step)) AS s, lower(trim(start_from)) AS sf, step, start_from,
         """ + _PIECES + """ AS pieces, """ + _INVALID + """ AS bad_months
  FROM run_requests
), c AS (
  SELECT *,
    (step IS NOT NULL AND s NOT IN ('landing', 'bronze', 'silver', 'gold'))
    OR (start_from IS NOT NULL AND sf NOT IN ('landing', 'bronze', 'silver', 'gold')) AS bad_step
  FROM r
)
SELECT request_id,
  CASE WHEN bad_step OR bad_months THEN NULL
       WHEN step IS NOT NULL THEN [s]
       ELSE list_slice(['landing', 'bronze', 'silver', 'gold'],
                       coalesce(list_position(['landing', 'bronze', 'silver', 'gold'], sf), 1), 4) END AS steps,
  CASE WHEN bad_step OR bad_months THEN NULL ELSE list_sort(list_distinct(pieces)) END AS months,
  CASE WHEN bad_step THEN 'invalid_step' WHEN bad_months THEN 'invalid_months' ELSE 'ok' END AS status
FROM c
"""
