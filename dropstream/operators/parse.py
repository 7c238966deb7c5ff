"""From raw messages to typed table rows.

The steps follow the ingest order: decode the payload, keep texts that could
be records, split them into fields, validate the scheduled date, give each
message one parse status, and type the rows that pass. All of it is built-in
column expressions in one narrow stage: no shuffle, no Python per row.

Statuses, first match wins:

============== ============================================== ==========
status         condition                                      ParseError
============== ============================================== ==========
invalid_payload null text, or no comma                           no
too_few_fields fewer than 13 tokens                              yes
bad_date       field 1 not an exact, real yyyyMMdd date          yes
bad_quantity   field 9 set but not a whole 64-bit number         no
bad_coordinate field 11 or 12 set but not a finite number        no
ok             otherwise                                         no
============== ============================================== ==========
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstream import schema as S
from dropstream.functions import record as R
from dropstream.functions.text import decode_utf8
from dropstream.functions.time import utc_date

# Event field name -> record position.
FIELD_POSITIONS = {
    "job_id": S.POS_JOB_ID,
    "sched_date_text": S.POS_SCHED_DATE,
    "distn_time": S.POS_DISTN_TIME,
    "client_id": S.POS_CLIENT_ID,
    "contact_name": S.POS_CONTACT_NAME,
    "quantity": S.POS_QUANTITY,
    "contract_id": S.POS_CONTRACT_ID,
    "latitude": S.POS_LATITUDE,
    "longitude": S.POS_LONGITUDE,
}
FIELD_COLUMNS = tuple(FIELD_POSITIONS)

_TOKENS = "_tokens"


def decode_payloads(messages: DataFrame, payload: str = "payload", text: str = "text") -> DataFrame:
    """Add ``text``: the payload decoded as UTF-8, bad bytes as U+FFFD."""
    return messages.withColumn(text, decode_utf8(F.col(payload)))


def is_candidate(text: str = "text"):
    """A text could be a record when it is not null and holds a comma."""
    return F.coalesce(F.col(text).contains(","), F.lit(False))


def filter_payloads(decoded: DataFrame, text: str = "text") -> DataFrame:
    """Keep messages whose text is not null and contains a comma."""
    return decoded.filter(is_candidate(text))


def extract_fields(decoded: DataFrame, text: str = "text", quoted: bool = False, extra: Optional[dict] = None) -> DataFrame:
    """Add ``token_count`` and the nine read fields, double quotes deleted.

    With ``quoted``, a comma inside double quotes does not separate fields. ``extra``
    names further fields by position; a missing one is null.

    The split runs once per row: it is produced by a generator, which Catalyst
    does not inline into later filters and projections.
    """
    positions = FIELD_POSITIONS | (extra or {})
    trimmed, separator = R.trim_trailing_commas(F.col(text)), ","
    if quoted:
        trimmed, separator = R.heed_quotes(trimmed), '"'
    with_tokens = decoded.select(
        "*",
        R.token_count(trimmed, separator).alias("token_count"),
        F.explode(F.array(R.head_tokens(trimmed, separator, max(positions.values())))).alias(_TOKENS),
    )
    fields = [R.field(F.col(_TOKENS), pos).alias(name) for name, pos in positions.items()]
    return with_tokens.select(*[c for c in with_tokens.columns if c != _TOKENS], *fields)


def normalize_dates(fields: DataFrame, date_text: str = "sched_date_text") -> DataFrame:
    """Add ``sched_date``: the date of an exact, real yyyyMMdd field, else null."""
    return fields.withColumn("sched_date", R.sched_date(F.col(date_text)))


# Typed values, computed once per row and shared by the status and the table columns.
QUANTITY_VALUE = "_quantity_value"
LATITUDE_VALUE = "_latitude_value"
LONGITUDE_VALUE = "_longitude_value"


def _status_from_values():
    """The status expression over precomputed typed values."""
    q, lat, lon = F.col("quantity"), F.col("latitude"), F.col("longitude")
    qv, latv, lonv = F.col(QUANTITY_VALUE), F.col(LATITUDE_VALUE), F.col(LONGITUDE_VALUE)

    def coord_ok(text, value):
        return (text == "") | (R.full_match(text, S.COORDINATE_REGEX) & value.isNotNull() & R.is_finite(value))

    return (
        F.when(~is_candidate(), F.lit(S.STATUS_INVALID_PAYLOAD))
        .when(F.col("token_count") < S.MIN_TOKENS, F.lit(S.STATUS_TOO_FEW_FIELDS))
        .when(F.col("sched_date").isNull(), F.lit(S.STATUS_BAD_DATE))
        .when(~((q == "") | (R.full_match(q, S.QUANTITY_REGEX) & qv.isNotNull())), F.lit(S.STATUS_BAD_QUANTITY))
        .when(~(coord_ok(lat, latv) & coord_ok(lon, lonv)), F.lit(S.STATUS_BAD_COORDINATE))
        .otherwise(F.lit(S.STATUS_OK))
    )


def classify_messages(messages: DataFrame, quoted: bool = False, extra: Optional[dict] = None) -> DataFrame:
    """Decode, split and validate every message, keeping every row.

    Adds ``text``, ``token_count``, the nine fields, ``sched_date`` and
    ``status`` to the envelope columns (plus the typed values used by
    :func:`enforce_schema`). Rows that would be dropped keep their status, so
    users can query why a message did not become a row. ``quoted`` and ``extra`` are
    those of :func:`extract_fields`.

    The date, the typed numbers and the status are each computed once per row:
    the status comes out of a generator, so a later filter on it is not
    inlined by Catalyst into a second evaluation of the same expressions.
    """
    decoded = decode_payloads(messages)
    parsed = normalize_dates(extract_fields(decoded, quoted=quoted, extra=extra)).select(
        "*",
        R.quantity_value(F.col("quantity")).alias(QUANTITY_VALUE),
        R.coordinate_value(F.col("latitude")).alias(LATITUDE_VALUE),
        R.coordinate_value(F.col("longitude")).alias(LONGITUDE_VALUE),
    )
    return parsed.select("*", F.explode(F.array(_status_from_values())).alias("status"))


def parse_events(classified: DataFrame) -> DataFrame:
    """Events: rows that parse (status ok, bad_quantity or bad_coordinate).

    Quantity and coordinates stay unchecked text; elevation starts at 0.0.
    Envelope columns are carried along.
    """
    return classified.filter(F.col("status").isin(*S.EVENT_STATUSES)).withColumn(
        "elevation", F.lit(0.0).cast("float")
    )


EVENT_COLUMNS = tuple(f.name for f in S.EVENT_SCHEMA.fields)


def project_rows(events: DataFrame, keep: tuple = ()) -> DataFrame:
    """Rename events to the nine table columns, in table order; drop the time slot."""
    return events.select(
        *keep,
        F.col("job_id"),
        F.col("sched_date").alias("DISTN_DATE"),
        F.col("client_id").alias("CLIENT_ID"),
        F.col("contact_name").alias("CONTACT_NAME"),
        F.col("quantity").alias("QUANTITY"),
        F.col("contract_id").alias("CONTRACT_ID"),
        F.col("latitude").alias("LATITUDE"),
        F.col("longitude").alias("LONGITUDE"),
        F.col("elevation").alias("ELEVATION"),
    )


def typed_columns():
    """The nine table columns with their declared types, from a classified row."""
    return [
        F.col("job_id"),
        F.col("sched_date").alias("DISTN_DATE"),
        F.col("client_id").alias("CLIENT_ID"),
        F.col("contact_name").alias("CONTACT_NAME"),
        F.col(QUANTITY_VALUE).alias("QUANTITY"),
        F.col("contract_id").alias("CONTRACT_ID"),
        F.col(LATITUDE_VALUE).alias("LATITUDE"),
        F.col(LONGITUDE_VALUE).alias("LONGITUDE"),
        F.lit(0.0).alias("ELEVATION"),
    ]


def enforce_schema(classified: DataFrame, keep: tuple = ()) -> DataFrame:
    """Typed table rows: only status ok, each column in its declared type.

    Rows whose quantity or coordinates cannot be typed are absent. ``keep``
    names envelope columns to carry along (for reports and the sink).
    """
    return classified.filter(F.col("status") == S.STATUS_OK).select(*keep, *typed_columns())


def with_ingest_date(rows: DataFrame, ingest_time: str = "ingest_time") -> DataFrame:
    """Add ``ingest_date``, the UTC calendar date of ``ingest_time``."""
    return rows.withColumn(S.INGEST_DATE, utc_date(F.col(ingest_time)))


def table_rows(messages: DataFrame, keep: tuple = ()) -> DataFrame:
    """Messages to the rows they add to the table: nine typed columns plus
    ``ingest_date``. ``keep`` carries extra envelope columns in front."""
    typed = enforce_schema(classify_messages(messages), keep=tuple(keep) + ("ingest_time",))
    out = with_ingest_date(typed)
    drop = [] if "ingest_time" in keep else ["ingest_time"]
    return out.drop(*drop)
