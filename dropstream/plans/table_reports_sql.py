"""DuckDB SQL that states what the table reports return, over the raw
``loc_event_rows`` view."""

ROWS_PER_INGEST_DAY = """
SELECT ingest_date, count(*) AS row_count, count(DISTINCT commit_id) AS commits,
  CAST(sum(QUANTITY) AS BIGINT) AS quantity
FROM loc_event_rows GROUP BY ingest_date"""

DISTN_INGEST_DAY_GAP = """
SELECT CAST(ingest_date - DISTN_DATE AS INTEGER) AS day_gap, count(*) AS row_count
FROM loc_event_rows GROUP BY 1"""

DAILY_QUANTITY_BY_CLIENT = """
SELECT DISTN_DATE, trim(CLIENT_ID, ' ') AS client, count(*) AS row_count, CAST(sum(QUANTITY) AS BIGINT) AS quantity
FROM loc_event_rows GROUP BY 1, 2"""

CONTRACT_TOTALS = """
SELECT trim(CONTRACT_ID, ' ') AS contract, count(*) AS row_count,
  count(DISTINCT CASE WHEN job_id <> '' THEN job_id END) AS jobs,
  CAST(sum(QUANTITY) AS BIGINT) AS quantity, min(DISTN_DATE) AS first_date, max(DISTN_DATE) AS last_date
FROM loc_event_rows GROUP BY 1"""

JOBS_PER_DAY = """
SELECT DISTN_DATE, count(DISTINCT CASE WHEN job_id <> '' THEN job_id END) AS jobs,
  count(DISTINCT CASE WHEN trim(CLIENT_ID, ' ') <> '' THEN trim(CLIENT_ID, ' ') END) AS clients
FROM loc_event_rows GROUP BY 1"""

TOP_CLIENTS_BY_QUANTITY = """
WITH t AS (
  SELECT trim(CLIENT_ID, ' ') AS client, CAST(coalesce(sum(QUANTITY), 0) AS BIGINT) AS quantity,
    count(*) AS row_count
  FROM loc_event_rows GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, client ASC) AS INTEGER) AS rank, client, quantity, row_count
FROM t ORDER BY quantity DESC, client ASC LIMIT 10"""

JOB_SUMMARY = """
SELECT job_id, count(*) AS row_count, CAST(sum(QUANTITY) AS BIGINT) AS quantity,
  min(DISTN_DATE) AS first_date, max(DISTN_DATE) AS last_date,
  min(LATITUDE) AS min_lat, max(LATITUDE) AS max_lat, min(LONGITUDE) AS min_lon, max(LONGITUDE) AS max_lon
FROM loc_event_rows WHERE job_id <> '' GROUP BY job_id"""

CLIENT_NAME_VARIANTS = """
WITH n AS (
  SELECT trim(CLIENT_ID, ' ') AS client, CONTACT_NAME, count(*) AS rows
  FROM loc_event_rows GROUP BY 1, 2
)
SELECT client, count(*) AS names, CAST(sum(rows) AS BIGINT) AS row_count,
  arg_min(CONTACT_NAME, (length(CONTACT_NAME), CONTACT_NAME)) AS shortest_name
FROM n GROUP BY client HAVING count(*) >= 2"""

DUPLICATE_TABLE_ROWS = """
SELECT job_id, DISTN_DATE, CLIENT_ID, CONTACT_NAME, QUANTITY, CONTRACT_ID, LATITUDE, LONGITUDE, ELEVATION,
  ingest_date, count(*) AS copies, count(DISTINCT commit_id) AS commits
FROM loc_event_rows GROUP BY ALL HAVING count(*) >= 2"""

DEDUPE_TABLE_ROWS = """
SELECT DISTINCT job_id, DISTN_DATE, CLIENT_ID, CONTACT_NAME, QUANTITY, CONTRACT_ID, LATITUDE, LONGITUDE,
  ELEVATION, ingest_date
FROM loc_event_rows"""

CELL_DENSITY = """
SELECT CAST(floor(LATITUDE * 10) AS BIGINT) AS cell_lat, CAST(floor(LONGITUDE * 10) AS BIGINT) AS cell_lon,
  count(*) AS row_count, CAST(sum(QUANTITY) AS BIGINT) AS quantity
FROM loc_event_rows WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL GROUP BY 1, 2"""

QUANTITY_PERCENTILES_BY_CLIENT = """
WITH v AS (
  SELECT trim(CLIENT_ID, ' ') AS client, QUANTITY AS q FROM loc_event_rows WHERE QUANTITY IS NOT NULL
), r AS (
  SELECT client, q, row_number() OVER (PARTITION BY client ORDER BY q) AS rk, count(*) OVER (PARTITION BY client) AS n
  FROM v
)
SELECT client, n,
  min(q) FILTER (WHERE rk = (50 * n + 99) // 100) AS p50,
  min(q) FILTER (WHERE rk = (90 * n + 99) // 100) AS p90,
  min(q) FILTER (WHERE rk = (99 * n + 99) // 100) AS p99
FROM r GROUP BY client, n"""

TABLE_SCHEMA_CHECK = """
WITH expected(position, column_name, expected_type) AS (VALUES
  (1, 'job_id', 'string'), (2, 'DISTN_DATE', 'date'), (3, 'CLIENT_ID', 'string'), (4, 'CONTACT_NAME', 'string'),
  (5, 'QUANTITY', 'bigint'), (6, 'CONTRACT_ID', 'string'), (7, 'LATITUDE', 'double'), (8, 'LONGITUDE', 'double'),
  (9, 'ELEVATION', 'double'), (10, 'ingest_date', 'date'), (11, 'commit_id', 'string')
), found AS (
  SELECT column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'BIGINT' THEN 'bigint'
      WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' WHEN 'FLOAT' THEN 'float'
      ELSE lower(column_type) END AS found_type
  FROM (DESCRIBE SELECT * FROM loc_event_rows)
)
SELECT CAST(e.position AS INTEGER) AS position, e.column_name, e.expected_type, f.found_type,
  coalesce(f.found_type = e.expected_type, false) AS matches
FROM expected e LEFT JOIN found f ON f.column_name = e.column_name"""

CLIENTS_SHARING_DROP_POINTS = """
WITH served AS (
  SELECT DISTINCT trim(CLIENT_ID, ' ') AS client, LATITUDE, LONGITUDE FROM loc_event_rows
  WHERE trim(CLIENT_ID, ' ') <> '' AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0 AND LONGITUDE = 0)
), points AS (
  SELECT client, count(*) AS n FROM served GROUP BY client
), pairs AS (
  SELECT a.client AS client_a, b.client AS client_b, count(*) AS shared_points
  FROM served a JOIN served b USING (LATITUDE, LONGITUDE) WHERE a.client < b.client GROUP BY 1, 2
)
SELECT client_a, client_b, shared_points, shared_points / (a.n + b.n - shared_points) AS overlap
FROM pairs JOIN points a ON a.client = client_a JOIN points b ON b.client = client_b"""
