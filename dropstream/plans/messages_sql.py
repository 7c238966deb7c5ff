"""DuckDB SQL that states what the message reports return."""

from dropstream.plans.ingest_sql import INVALID_BYTES, PARSED_MESSAGES, TYPED_ROWS

EVENT_TIME = "coalesce(publish_time, ingest_time)"
MINUTE_START = "to_timestamp(floor(epoch_us(" + EVENT_TIME + ") / 60000000) * 60)"

ASSIGN_MINUTE_WINDOW = f"""
SELECT message_id, {EVENT_TIME} AS event_time, {MINUTE_START} AS window_start,
  {MINUTE_START} + INTERVAL 1 MINUTE AS window_end
FROM loc_messages"""

LATE_ARRIVALS = """
SELECT message_id, publish_time, ingest_time,
  (epoch_us(ingest_time) - epoch_us(publish_time)) / 1000000.0 AS lateness_seconds
FROM loc_messages
WHERE publish_time IS NOT NULL
  AND epoch_us(ingest_time) >= (floor(epoch_us(publish_time) / 60000000) + 1) * 60000000"""

LATENESS_HISTOGRAM = """
SELECT CAST(timezone('UTC', ingest_time) AS DATE) AS ingest_date,
  CASE WHEN publish_time IS NULL THEN 'unknown'
       WHEN epoch_us(ingest_time) - epoch_us(publish_time) < 1000000 THEN 'under_1s'
       WHEN epoch_us(ingest_time) - epoch_us(publish_time) < 60000000 THEN '1s_1m'
       WHEN epoch_us(ingest_time) - epoch_us(publish_time) < 3600000000 THEN '1m_1h'
       WHEN epoch_us(ingest_time) - epoch_us(publish_time) < 86400000000 THEN '1h_1d'
       ELSE 'over_1d' END AS bucket,
  count(*) AS messages
FROM loc_messages GROUP BY 1, 2"""

INGEST_THROUGHPUT_PER_HOUR = """
WITH m AS (SELECT * FROM loc_messages UNION ALL SELECT * FROM backlog_messages)
SELECT to_timestamp(floor(epoch_us(ingest_time) / 3600000000) * 3600) AS hour_start,
  count(*) AS messages, CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS payload_bytes,
  count(*) FILTER (WHERE payload IS NULL) AS null_payloads,
  max((epoch_us(ingest_time) - epoch_us(publish_time)) / 1000000.0) AS max_delay_seconds
FROM m GROUP BY 1"""

TOP_DEVICES_PER_DAY = f"""
WITH c AS (
  SELECT CAST(timezone('UTC', {EVENT_TIME}) AS DATE) AS day, ordering_key, count(*) AS messages
  FROM loc_messages WHERE ordering_key IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY messages DESC, ordering_key ASC) AS INTEGER) AS rank
  FROM c
)
SELECT day, rank, ordering_key, messages FROM r WHERE rank <= 3"""

PARSE_ERRORS_PER_DEVICE = PARSED_MESSAGES + """
SELECT ordering_key, count(*) AS messages,
  count(*) FILTER (WHERE status = 'invalid_payload') AS invalid_payloads,
  count(*) FILTER (WHERE status IN ('too_few_fields', 'bad_date')) AS parse_errors,
  count(*) FILTER (WHERE status IN ('bad_quantity', 'bad_coordinate')) AS rejected_typing,
  count(*) FILTER (WHERE status = 'ok') AS ok_rows
FROM parsed GROUP BY ordering_key"""

PARSE_STATUS_COUNTS = PARSED_MESSAGES + """
SELECT ingest_date, status, count(*) AS messages FROM parsed GROUP BY 1, 2"""

QUARANTINE_REJECTED_MESSAGES = PARSED_MESSAGES + """
SELECT message_id, publish_time, ingest_time, status, payload FROM parsed WHERE status <> 'ok'"""

INVALID_UTF8_MESSAGES = """
SELECT message_id, ordering_key, ingest_time, """ + INVALID_BYTES + """ AS invalid_bytes
FROM loc_messages WHERE payload IS NOT NULL AND try(decode(payload)) IS NULL"""

LATE_ROWS_BY_DAY_PARTITION = PARSED_MESSAGES + """
SELECT CAST(timezone('UTC', publish_time) AS DATE) AS publish_date, ingest_date, count(*) AS row_count
FROM parsed WHERE status = 'ok' AND publish_time IS NOT NULL
  AND CAST(timezone('UTC', publish_time) AS DATE) <> ingest_date
GROUP BY 1, 2"""

SUSPECT_COORDINATES = PARSED_MESSAGES + """
SELECT * FROM (
  SELECT message_id, lat_value AS LATITUDE, lon_value AS LONGITUDE,
    CASE WHEN lat_value IS NULL OR lon_value IS NULL THEN 'missing'
         WHEN lat_value < -90 OR lat_value > 90 OR lon_value < -180 OR lon_value > 180 THEN 'out_of_range'
         WHEN lat_value = 0.0 AND lon_value = 0.0 THEN 'zero' END AS reason
  FROM parsed WHERE status = 'ok'
) WHERE reason IS NOT NULL"""

REDELIVERED_MESSAGES = """
SELECT message_id, count(*) AS receipts, min(ingest_time) AS first_ingest_time, max(ingest_time) AS last_ingest_time
FROM loc_messages GROUP BY message_id HAVING count(*) >= 2"""

DUPLICATE_PAYLOADS = """
SELECT payload, count(DISTINCT message_id) AS distinct_ids, count(*) AS receipts, min(message_id) AS first_message_id
FROM loc_messages WHERE payload IS NOT NULL AND octet_length(payload) > 0
GROUP BY payload HAVING count(DISTINCT message_id) >= 2"""

DEVICE_DAILY_TRAVEL = PARSED_MESSAGES + f"""
, fixes AS (
  SELECT message_id, ordering_key, {EVENT_TIME} AS event_time, lat_value AS lat, lon_value AS lon,
    row_number() OVER (PARTITION BY message_id ORDER BY ingest_time, payload NULLS FIRST) AS rn
  FROM parsed
  WHERE status = 'ok' AND ordering_key IS NOT NULL AND lat_value IS NOT NULL AND lon_value IS NOT NULL
), legs AS (
  SELECT ordering_key, CAST(timezone('UTC', event_time) AS DATE) AS day, lat, lon,
    lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM fixes WHERE rn = 1
  WINDOW w AS (PARTITION BY ordering_key, CAST(timezone('UTC', event_time) AS DATE) ORDER BY event_time, message_id)
)
SELECT ordering_key, day, count(*) AS points,
  coalesce(sum(2 * 6371.0088 * asin(sqrt(pow(sin(radians(lat - plat) / 2), 2)
    + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))), 0.0) AS km
FROM legs GROUP BY 1, 2"""

CREWS_CROSSING_PATHS = PARSED_MESSAGES + f"""
, fixes AS (
  SELECT DISTINCT ordering_key, message_id, epoch_us({EVENT_TIME}) AS t, lat_value AS lat, lon_value AS lon
  FROM parsed
  WHERE status = 'ok' AND ordering_key IS NOT NULL AND lat_value BETWEEN -90 AND 90 AND lon_value BETWEEN -180 AND 180
    AND NOT (lat_value = 0.0 AND lon_value = 0.0)
), met AS (
  SELECT a.ordering_key AS device_a, b.ordering_key AS device_b, a.message_id AS message_a, b.message_id AS message_b,
    2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(a.lat - b.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) AS km
  FROM fixes a JOIN fixes b ON a.ordering_key < b.ordering_key AND b.t BETWEEN a.t - 1800000000 AND a.t + 1800000000
)
SELECT device_a, device_b, count(DISTINCT (message_a, message_b)) AS meetings, min(km) AS nearest_km
FROM met WHERE km <= 1 GROUP BY 1, 2"""

JOB_SPAN = PARSED_MESSAGES + f"""
SELECT job_id, min({EVENT_TIME}) AS first_event_time, max({EVENT_TIME}) AS last_event_time, count(*) AS row_count,
  CAST(sum(q_value) AS BIGINT) AS quantity, count(DISTINCT ordering_key) AS devices
FROM parsed WHERE status = 'ok' AND job_id <> '' GROUP BY job_id"""

DROP_POINT_REGISTER = PARSED_MESSAGES + f"""
, r AS (
  SELECT trim(coalesce(replace(tok[14], '"', ''), ''), ' ') AS address, trim(coalesce(replace(tok[17], '"', ''), ''), ' ') AS suburb,
    trim(coalesce(replace(tok[18], '"', ''), ''), ' ') AS postcode, message_id, {EVENT_TIME} AS event_time, lat_value, lon_value,
    trim(client_id, ' ') AS client
  FROM parsed
  WHERE status = 'ok' AND lat_value BETWEEN -90 AND 90 AND lon_value BETWEEN -180 AND 180 AND NOT (lat_value = 0 AND lon_value = 0)
), newest AS (
  SELECT *, row_number() OVER (PARTITION BY address, suburb, postcode ORDER BY event_time DESC, lat_value DESC, lon_value DESC) AS rn
  FROM r WHERE address <> ''
)
SELECT address, suburb, postcode, max(lat_value) FILTER (WHERE rn = 1) AS latitude, max(lon_value) FILTER (WHERE rn = 1) AS longitude,
  max(event_time) AS last_event_time, count(DISTINCT message_id) AS deliveries, count(DISTINCT nullif(client, '')) AS clients
FROM newest GROUP BY address, suburb, postcode"""

# The same parse, with fields cut at commas outside quotes, over the messages it rejects at first.
_COMMAS_OUTSIDE_QUOTES = """
array_to_string(list_transform(string_split(rtrim(text, ','), '"'),
  lambda run, i: CASE WHEN i % 2 = 1 THEN replace(run, ',', '"') ELSE run END), '')"""
RECOVER_QUOTED_RECORDS = (
    PARSED_MESSAGES.replace("string_split(rtrim(text, ','), ',')", f"string_split({_COMMAS_OUTSIDE_QUOTES}, '\"')").replace(
        "FROM loc_messages", "FROM (" + PARSED_MESSAGES + "SELECT message_id, ingest_time, payload FROM parsed WHERE status <> 'ok')"
    )
    + TYPED_ROWS + ", ingest_date, message_id FROM parsed WHERE status = 'ok'"
)
