"""Locations of the input tables inside a data folder."""

from __future__ import annotations

MESSAGES = "loc_messages"
BACKLOG = "backlog_messages"
TABLE_ROWS = "loc_event_rows"
BACKFILL_ROWS = "backfill_event_rows"
GRID = "elevation_cells"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
