"""Each job against DuckDB SQL that states its result, on sf0.01 and on the odd tables."""

import pytest

from dropstream.plans import (
    elevation,
    elevation_sql,
    ingest,
    ingest_sql,
    messages,
    messages_sql,
    streams,
    streams_sql,
    table_reports,
    table_reports_sql,
)
from tests.compare import assert_same, data_dir, duck

PAIRS = {
    "parse_status_per_message": (ingest.parse_status_per_message, ingest_sql.PARSE_STATUS_PER_MESSAGE),
    "decode_payloads": (ingest.decode_payloads, ingest_sql.DECODE_PAYLOADS),
    "filter_payloads": (ingest.filter_payloads, ingest_sql.FILTER_PAYLOADS),
    "extract_fields": (ingest.extract_fields, ingest_sql.EXTRACT_FIELDS),
    "normalize_dates": (ingest.normalize_dates, ingest_sql.NORMALIZE_DATES),
    "parse_events": (ingest.parse_events, ingest_sql.PARSE_EVENTS),
    "parse_error_count": (ingest.parse_error_count, ingest_sql.PARSE_ERROR_COUNT),
    "project_rows": (ingest.project_rows, ingest_sql.PROJECT_ROWS),
    "enforce_schema": (ingest.enforce_schema, ingest_sql.ENFORCE_SCHEMA),
    "ingest_location_batch": (ingest.ingest_location_batch, ingest_sql.INGEST_LOCATION_BATCH),
    "partition_by_ingest_day": (ingest.partition_by_ingest_day, ingest_sql.PARTITION_BY_INGEST_DAY),
    "assign_minute_window": (messages.assign_minute_window, messages_sql.ASSIGN_MINUTE_WINDOW),
    "late_arrivals": (messages.late_arrivals, messages_sql.LATE_ARRIVALS),
    "lateness_histogram": (messages.lateness_histogram, messages_sql.LATENESS_HISTOGRAM),
    "ingest_throughput_per_hour": (messages.ingest_throughput_per_hour, messages_sql.INGEST_THROUGHPUT_PER_HOUR),
    "top_devices_per_day": (messages.top_devices_per_day, messages_sql.TOP_DEVICES_PER_DAY),
    "parse_errors_per_device": (messages.parse_errors_per_device, messages_sql.PARSE_ERRORS_PER_DEVICE),
    "parse_status_counts": (messages.parse_status_counts, messages_sql.PARSE_STATUS_COUNTS),
    "quarantine_rejected_messages": (messages.quarantine_rejected_messages, messages_sql.QUARANTINE_REJECTED_MESSAGES),
    "invalid_utf8_messages": (messages.invalid_utf8_messages, messages_sql.INVALID_UTF8_MESSAGES),
    "late_rows_by_day_partition": (messages.late_rows_by_day_partition, messages_sql.LATE_ROWS_BY_DAY_PARTITION),
    "suspect_coordinates": (messages.suspect_coordinates, messages_sql.SUSPECT_COORDINATES),
    "redelivered_messages": (messages.redelivered_messages, messages_sql.REDELIVERED_MESSAGES),
    "duplicate_payloads": (messages.duplicate_payloads, messages_sql.DUPLICATE_PAYLOADS),
    "device_daily_travel": (messages.device_daily_travel, messages_sql.DEVICE_DAILY_TRAVEL),
    "job_span": (messages.job_span, messages_sql.JOB_SPAN),
    "lookup_elevation": (elevation.lookup_elevation, elevation_sql.LOOKUP_ELEVATION),
    "default_elevation": (elevation.default_elevation, elevation_sql.DEFAULT_ELEVATION),
    "elevation_coverage": (elevation.elevation_coverage, elevation_sql.ELEVATION_COVERAGE),
    "ingest_with_elevation": (elevation.ingest_with_elevation, elevation_sql.INGEST_WITH_ELEVATION),
    "grid_integrity_check": (elevation.grid_integrity_check, elevation_sql.GRID_INTEGRITY_CHECK),
    "cells_missing_from_grid": (elevation.cells_missing_from_grid, elevation_sql.CELLS_MISSING_FROM_GRID),
    "read_message_stream": (streams.read_message_stream_job, streams_sql.READ_MESSAGE_STREAM),
    "messages_per_minute": (streams.messages_per_minute, streams_sql.MESSAGES_PER_MINUTE),
    "minute_window_health": (streams.minute_window_health, streams_sql.MINUTE_WINDOW_HEALTH),
    "sliding_window_counts": (streams.sliding_window_counts, streams_sql.SLIDING_WINDOW_COUNTS),
    "device_sessions": (streams.device_sessions, streams_sql.DEVICE_SESSIONS),
    "stream_dedup_first_receipt": (streams.stream_dedup_first_receipt, streams_sql.STREAM_DEDUP_FIRST_RECEIPT),
    "running_client_totals": (streams.running_client_totals, streams_sql.RUNNING_CLIENT_TOTALS),
    "device_last_position": (streams.device_last_position, streams_sql.DEVICE_LAST_POSITION),
    "client_minute_quantity": (streams.client_minute_quantity, streams_sql.CLIENT_MINUTE_QUANTITY),
    "ingest_dedup_redeliveries": (streams.ingest_dedup_redeliveries, streams_sql.INGEST_DEDUP_REDELIVERIES),
    "ingest_once_with_quarantine": (streams.ingest_once_with_quarantine, streams_sql.INGEST_ONCE_WITH_QUARANTINE),
    "drop_point_register": (messages.drop_point_register, messages_sql.DROP_POINT_REGISTER),
    "crews_crossing_paths": (messages.crews_crossing_paths, messages_sql.CREWS_CROSSING_PATHS),
    "recover_quoted_records": (messages.recover_quoted_records, messages_sql.RECOVER_QUOTED_RECORDS),
    "clients_sharing_drop_points": (table_reports.clients_sharing_drop_points, table_reports_sql.CLIENTS_SHARING_DROP_POINTS),
    "rows_per_ingest_day": (table_reports.rows_per_ingest_day, table_reports_sql.ROWS_PER_INGEST_DAY),
    "distn_ingest_day_gap": (table_reports.distn_ingest_day_gap, table_reports_sql.DISTN_INGEST_DAY_GAP),
    "daily_quantity_by_client": (table_reports.daily_quantity_by_client, table_reports_sql.DAILY_QUANTITY_BY_CLIENT),
    "contract_totals": (table_reports.contract_totals, table_reports_sql.CONTRACT_TOTALS),
    "jobs_per_day": (table_reports.jobs_per_day, table_reports_sql.JOBS_PER_DAY),
    "top_clients_by_quantity": (table_reports.top_clients_by_quantity, table_reports_sql.TOP_CLIENTS_BY_QUANTITY),
    "job_summary": (table_reports.job_summary, table_reports_sql.JOB_SUMMARY),
    "client_name_variants": (table_reports.client_name_variants, table_reports_sql.CLIENT_NAME_VARIANTS),
    "duplicate_table_rows": (table_reports.duplicate_table_rows, table_reports_sql.DUPLICATE_TABLE_ROWS),
    "dedupe_table_rows": (table_reports.dedupe_table_rows, table_reports_sql.DEDUPE_TABLE_ROWS),
    "cell_density": (table_reports.cell_density, table_reports_sql.CELL_DENSITY),
    "quantity_percentiles_by_client": (
        table_reports.quantity_percentiles_by_client,
        table_reports_sql.QUANTITY_PERCENTILES_BY_CLIENT,
    ),
    "table_schema_check": (table_reports.table_schema_check, table_reports_sql.TABLE_SCHEMA_CHECK),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb(spark, name, folder):
    job, sql = PAIRS[name]
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)
