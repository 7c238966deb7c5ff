"""Fixed schemas and record layout.

Nothing here is inferred: the message envelope, the record positions and the
table columns are declared once and used by every job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Broker message envelope, as read from the subscription.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("ordering_key", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

# Record positions (0-based) of the fields the ingest reads.
POS_JOB_ID = 0
POS_SCHED_DATE = 1
POS_DISTN_TIME = 2
POS_CLIENT_ID = 3
POS_CONTACT_NAME = 4
POS_QUANTITY = 9
POS_CONTRACT_ID = 10
POS_LATITUDE = 11
POS_LONGITUDE = 12

# A record needs this many tokens, once trailing commas are removed.
MIN_TOKENS = POS_LONGITUDE + 1

# Scheduled dates are written as yyyyMMdd.
SCHED_DATE_PATTERN = "yyyyMMdd"

# Patterns a numeric field must match in full before it is typed.
QUANTITY_REGEX = r"[+-]?[0-9]+([.]0*)?"
COORDINATE_REGEX = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

# Parse statuses in precedence order: the first that applies wins.
STATUS_INVALID_PAYLOAD = "invalid_payload"
STATUS_TOO_FEW_FIELDS = "too_few_fields"
STATUS_BAD_DATE = "bad_date"
STATUS_BAD_QUANTITY = "bad_quantity"
STATUS_BAD_COORDINATE = "bad_coordinate"
STATUS_OK = "ok"
STATUSES = (
    STATUS_INVALID_PAYLOAD,
    STATUS_TOO_FEW_FIELDS,
    STATUS_BAD_DATE,
    STATUS_BAD_QUANTITY,
    STATUS_BAD_COORDINATE,
    STATUS_OK,
)
# Statuses that count as ParseErrors.
PARSE_ERROR_STATUSES = (STATUS_TOO_FEW_FIELDS, STATUS_BAD_DATE)
# Statuses whose record still becomes an event (typing fails later or not at all).
EVENT_STATUSES = (STATUS_OK, STATUS_BAD_QUANTITY, STATUS_BAD_COORDINATE)

# Event columns after parsing (text fields untyped, date typed).
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("sched_date", T.DateType()),
        T.StructField("distn_time", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("contact_name", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("contract_id", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("elevation", T.FloatType()),
    ]
)

# The target table's data columns, in table order and letter case.
ROW_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("DISTN_DATE", T.DateType()),
        T.StructField("CLIENT_ID", T.StringType()),
        T.StructField("CONTACT_NAME", T.StringType()),
        T.StructField("QUANTITY", T.LongType()),
        T.StructField("CONTRACT_ID", T.StringType()),
        T.StructField("LATITUDE", T.DoubleType()),
        T.StructField("LONGITUDE", T.DoubleType()),
        T.StructField("ELEVATION", T.DoubleType()),
    ]
)
ROW_COLUMNS = tuple(f.name for f in ROW_SCHEMA.fields)

# Partition columns of the table on disk: UTC ingest day, then the write that added the row.
INGEST_DATE = "ingest_date"
COMMIT_ID = "commit_id"
PARTITION_COLUMNS = (INGEST_DATE, COMMIT_ID)

# Rows as users read them: data columns plus the ingest day.
DAY_ROW_SCHEMA = T.StructType(ROW_SCHEMA.fields + [T.StructField(INGEST_DATE, T.DateType())])
DAY_ROW_COLUMNS = tuple(f.name for f in DAY_ROW_SCHEMA.fields)

# The full stored layout, as checked before any write.
TABLE_SCHEMA = T.StructType(
    DAY_ROW_SCHEMA.fields + [T.StructField(COMMIT_ID, T.StringType())]
)
TABLE_COLUMNS = tuple(f.name for f in TABLE_SCHEMA.fields)

# Elevation grid: one row per tenth-of-a-degree cell.
GRID_SCHEMA = T.StructType(
    [
        T.StructField("cell_id", T.LongType()),
        T.StructField("cell_lat", T.LongType()),
        T.StructField("cell_lon", T.LongType()),
        T.StructField("elevation", T.DoubleType()),
    ]
)
CELLS_PER_DEGREE = 10
