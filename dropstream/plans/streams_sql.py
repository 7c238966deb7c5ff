"""DuckDB SQL that states the final results of the streaming jobs."""

from dropstream.plans.ingest_sql import PARSED_MESSAGES
from dropstream.plans.messages_sql import EVENT_TIME, MINUTE_START

READ_MESSAGE_STREAM = f"""
SELECT message_id, {EVENT_TIME} AS publish_time, ingest_time, payload FROM loc_messages"""

MESSAGES_PER_MINUTE = f"""
SELECT {MINUTE_START} AS window_start, {MINUTE_START} + INTERVAL 1 MINUTE AS window_end, count(*) AS messages
FROM loc_messages GROUP BY 1, 2"""

MINUTE_WINDOW_HEALTH = PARSED_MESSAGES + f"""
SELECT {MINUTE_START} AS window_start, count(*) AS messages,
  count(*) FILTER (WHERE status = 'invalid_payload') AS invalid_payloads,
  count(*) FILTER (WHERE status IN ('too_few_fields', 'bad_date')) AS parse_errors,
  count(*) FILTER (WHERE status IN ('bad_quantity', 'bad_coordinate')) AS rejected_typing,
  count(*) FILTER (WHERE status = 'ok') AS ok_rows
FROM parsed GROUP BY 1"""

SLIDING_WINDOW_COUNTS = PARSED_MESSAGES + f"""
, ok AS (SELECT {MINUTE_START} AS m, q_value FROM parsed WHERE status = 'ok')
SELECT m - to_minutes(k) AS window_start, m - to_minutes(k) + INTERVAL 5 MINUTE AS window_end,
  count(*) AS row_count, CAST(sum(q_value) AS BIGINT) AS quantity
FROM ok, range(0, 5) r(k) GROUP BY 1, 2"""

DEVICE_SESSIONS = f"""
WITH e AS (
  SELECT ordering_key, {EVENT_TIME} AS t FROM loc_messages WHERE ordering_key IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM e WINDOW w AS (PARTITION BY ordering_key ORDER BY t)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY ordering_key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT ordering_key, min(t) AS session_start, max(t) + INTERVAL 30 MINUTE AS session_end, count(*) AS messages
FROM s GROUP BY ordering_key, sid"""

STREAM_DEDUP_FIRST_RECEIPT = """
SELECT message_id, min(ingest_time) AS first_ingest_time, min(publish_time) AS publish_time, count(*) AS receipts
FROM loc_messages GROUP BY message_id"""

RUNNING_CLIENT_TOTALS = PARSED_MESSAGES + """
SELECT trim(client_id, ' ') AS client, count(*) AS row_count, CAST(sum(q_value) AS BIGINT) AS quantity,
  max(ingest_time) AS last_ingest_time
FROM parsed WHERE status = 'ok' GROUP BY 1"""

DEVICE_LAST_POSITION = PARSED_MESSAGES + f"""
, r AS (
  SELECT ordering_key, {EVENT_TIME} AS event_time, message_id, job_id, lat_value AS LATITUDE, lon_value AS LONGITUDE,
    row_number() OVER (PARTITION BY ordering_key
      ORDER BY {EVENT_TIME} DESC, ingest_time DESC, message_id DESC, payload ASC) AS rn
  FROM parsed
  WHERE status = 'ok' AND ordering_key IS NOT NULL AND lat_value IS NOT NULL AND lon_value IS NOT NULL
)
SELECT ordering_key, event_time, message_id, job_id, LATITUDE, LONGITUDE FROM r WHERE rn = 1"""

CLIENT_MINUTE_QUANTITY = PARSED_MESSAGES + f"""
SELECT {MINUTE_START} AS window_start, trim(client_id, ' ') AS client, count(*) AS row_count,
  CAST(sum(q_value) AS BIGINT) AS quantity
FROM parsed WHERE status = 'ok' GROUP BY 1, 2"""

INGEST_DEDUP_REDELIVERIES = PARSED_MESSAGES + """
, firsts AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ingest_time, payload NULLS FIRST) AS rn FROM parsed
)
SELECT job_id, sched_date AS DISTN_DATE, client_id AS CLIENT_ID, contact_name AS CONTACT_NAME,
  q_value AS QUANTITY, contract_id AS CONTRACT_ID, lat_value AS LATITUDE, lon_value AS LONGITUDE,
  CAST(0.0 AS DOUBLE) AS ELEVATION, ingest_date
FROM firsts WHERE rn = 1 AND status = 'ok'"""

INGEST_ONCE_WITH_QUARANTINE = PARSED_MESSAGES + """
, firsts AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ingest_time, payload NULLS FIRST) AS rn FROM parsed
)
SELECT f.message_id, f.ingest_date, f.status, f.job_id, f.sched_date AS DISTN_DATE, f.client_id AS CLIENT_ID,
  f.contact_name AS CONTACT_NAME, f.q_value AS QUANTITY, f.contract_id AS CONTRACT_ID, f.lat_value AS LATITUDE,
  f.lon_value AS LONGITUDE,
  CASE WHEN g.elevation > 0 AND NOT isnan(g.elevation)
       THEN CAST(CAST(CAST(g.elevation AS FLOAT) AS VARCHAR) AS DOUBLE) ELSE 0.0 END AS ELEVATION,
  CAST(NULL AS BLOB) AS rejected_payload
FROM firsts f LEFT JOIN elevation_cells g
  ON g.cell_lat = CAST(floor(f.lat_value * 10) AS BIGINT) AND g.cell_lon = CAST(floor(f.lon_value * 10) AS BIGINT)
WHERE f.rn = 1 AND f.status = 'ok'
UNION ALL
SELECT message_id, ingest_date, status, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, payload
FROM firsts WHERE rn = 1 AND status <> 'ok'"""
