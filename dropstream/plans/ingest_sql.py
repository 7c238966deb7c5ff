"""DuckDB SQL that states what the parsing jobs return, over the raw tables
registered as views by name. Used to test the Spark jobs against an
independent engine.

DuckDB refuses to decode ill-formed UTF-8, so ``PARSED_MESSAGES`` repairs the
bytes first on their hex form: pass one cuts the hex into units (a well-formed
sequence, a truncated prefix of one, or a single byte), pass two turns every
unit that is not well-formed into EF BF BD (U+FFFD), one per maximal
ill-formed subsequence.
"""

# Well-formed UTF-8 sequences, as uppercase hex (Unicode Table 3-7).
UTF8_WELL_FORMED_HEX = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
# Truncated prefixes of well-formed multi-byte sequences, longest first.
UTF8_TRUNCATED_HEX = (
    "E0[AB][0-9A-F]"
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F]"
    "|ED[89][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F]|F48[0-9A-F]"
)
# Units that are not well-formed: truncated prefixes and single bytes 80-FF.
UTF8_ILL_FORMED_UNIT_HEX = UTF8_TRUNCATED_HEX + "|[89A-F][0-9A-F]"

UTF8_UNITS = (
    "regexp_replace(hex(payload), '(" + UTF8_WELL_FORMED_HEX + "|" + UTF8_TRUNCATED_HEX + "|..)', ' \\1 ', 'g')"
)
DECODED_TEXT = (
    "decode(unhex(replace(regexp_replace(" + UTF8_UNITS + ", ' (?:" + UTF8_ILL_FORMED_UNIT_HEX
    + ") ', ' EFBFBD ', 'g'), ' ', '')))"
)
INVALID_BYTES = (
    "CAST(length(replace(regexp_replace(" + UTF8_UNITS + ", ' (?:" + UTF8_WELL_FORMED_HEX
    + ") ', '', 'g'), ' ', '')) / 2 AS BIGINT)"
)

COORDINATE_OK = (
    "({f} = '' OR (regexp_full_match({f}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    " AND isfinite(TRY_CAST({f} AS DOUBLE))))"
)

# Every message with its text, tokens, fields, date, typed values and status.
PARSED_MESSAGES = """
WITH decoded AS (
  SELECT *, CASE WHEN payload IS NULL THEN NULL ELSE """ + DECODED_TEXT + """ END AS text
  FROM loc_messages
), tokens AS (
  SELECT *, string_split(rtrim(text, ','), ',') AS tok FROM decoded
), fields AS (
  SELECT *,
    CAST(len(tok) AS INTEGER) AS token_count,
    replace(tok[1], '"', '') AS job_id,
    replace(tok[2], '"', '') AS sched_date_text,
    replace(tok[3], '"', '') AS distn_time,
    replace(tok[4], '"', '') AS client_id,
    replace(tok[5], '"', '') AS contact_name,
    replace(tok[10], '"', '') AS quantity,
    replace(tok[11], '"', '') AS contract_id,
    replace(tok[12], '"', '') AS latitude,
    replace(tok[13], '"', '') AS longitude
  FROM tokens
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(sched_date_text, '[0-9]{8}') AND NOT starts_with(sched_date_text, '0000')
         THEN CAST(try_strptime(sched_date_text, '%Y%m%d') AS DATE) END AS sched_date,
    CASE WHEN quantity <> '' THEN TRY_CAST(regexp_extract(quantity, '^[+-]?[0-9]+') AS BIGINT) END AS q_value,
    CASE WHEN latitude <> '' THEN TRY_CAST(latitude AS DOUBLE) END AS lat_value,
    CASE WHEN longitude <> '' THEN TRY_CAST(longitude AS DOUBLE) END AS lon_value
  FROM fields
), parsed AS (
  SELECT *,
    CASE WHEN text IS NULL OR NOT contains(text, ',') THEN 'invalid_payload'
         WHEN token_count < 13 THEN 'too_few_fields'
         WHEN sched_date IS NULL THEN 'bad_date'
         WHEN NOT (quantity = '' OR (regexp_full_match(quantity, '[+-]?[0-9]+([.]0*)?') AND q_value IS NOT NULL))
           THEN 'bad_quantity'
         WHEN NOT (""" + COORDINATE_OK.format(f="latitude") + " AND " + COORDINATE_OK.format(f="longitude") + """)
           THEN 'bad_coordinate'
         ELSE 'ok' END AS status,
    CAST(timezone('UTC', ingest_time) AS DATE) AS ingest_date
  FROM typed
)
"""

PARSE_STATUS_PER_MESSAGE = PARSED_MESSAGES + "SELECT message_id, ingest_time, status FROM parsed"

DECODE_PAYLOADS = PARSED_MESSAGES + "SELECT message_id, text FROM parsed"

FILTER_PAYLOADS = PARSED_MESSAGES + "SELECT message_id, text FROM parsed WHERE status <> 'invalid_payload'"

EXTRACT_FIELDS = PARSED_MESSAGES + """
SELECT message_id, token_count, job_id, sched_date_text, distn_time, client_id, contact_name,
  quantity, contract_id, latitude, longitude
FROM parsed WHERE status <> 'invalid_payload'"""

NORMALIZE_DATES = PARSED_MESSAGES + """
SELECT message_id, sched_date_text AS date_text, sched_date FROM parsed WHERE status <> 'invalid_payload'"""

PARSE_EVENTS = PARSED_MESSAGES + """
SELECT message_id, job_id, sched_date, distn_time, client_id, contact_name, quantity, contract_id,
  latitude, longitude, CAST(0.0 AS FLOAT) AS elevation
FROM parsed WHERE status IN ('ok', 'bad_quantity', 'bad_coordinate')"""

PARSE_ERROR_COUNT = PARSED_MESSAGES + """
SELECT CAST(count(*) FILTER (WHERE status IN ('too_few_fields', 'bad_date')) AS BIGINT) AS parse_errors FROM parsed"""

PROJECT_ROWS = PARSED_MESSAGES + """
SELECT job_id, sched_date AS DISTN_DATE, client_id AS CLIENT_ID, contact_name AS CONTACT_NAME,
  quantity AS QUANTITY, contract_id AS CONTRACT_ID, latitude AS LATITUDE, longitude AS LONGITUDE,
  CAST(0.0 AS FLOAT) AS ELEVATION
FROM parsed WHERE status IN ('ok', 'bad_quantity', 'bad_coordinate')"""

TYPED_ROWS = """
SELECT job_id, sched_date AS DISTN_DATE, client_id AS CLIENT_ID, contact_name AS CONTACT_NAME,
  q_value AS QUANTITY, contract_id AS CONTRACT_ID, lat_value AS LATITUDE, lon_value AS LONGITUDE,
  CAST(0.0 AS DOUBLE) AS ELEVATION"""

ENFORCE_SCHEMA = PARSED_MESSAGES + TYPED_ROWS + " FROM parsed WHERE status = 'ok'"

INGEST_LOCATION_BATCH = PARSED_MESSAGES + TYPED_ROWS + ", ingest_date FROM parsed WHERE status = 'ok'"

PARTITION_BY_INGEST_DAY = PARSED_MESSAGES + """
SELECT ingest_date, count(*) AS row_count FROM parsed WHERE status = 'ok' GROUP BY ingest_date"""
