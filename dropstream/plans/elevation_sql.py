"""DuckDB SQL that states what the elevation jobs return."""

from dropstream.plans.ingest_sql import PARSED_MESSAGES

LOOKED_UP = PARSED_MESSAGES + """
, ok AS (
  SELECT message_id, q_value, lat_value, lon_value, ingest_date, job_id, sched_date, client_id, contact_name,
    contract_id, CAST(floor(lat_value * 10) AS BIGINT) AS cell_lat, CAST(floor(lon_value * 10) AS BIGINT) AS cell_lon
  FROM parsed WHERE status = 'ok'
), looked AS (
  SELECT ok.*, g.elevation AS grid_elevation, g.cell_id IS NOT NULL AS has_cell,
    CASE WHEN g.elevation > 0 AND NOT isnan(g.elevation)
         THEN CAST(CAST(CAST(g.elevation AS FLOAT) AS VARCHAR) AS DOUBLE) ELSE 0.0 END AS final_elevation
  FROM ok LEFT JOIN elevation_cells g ON g.cell_lat = ok.cell_lat AND g.cell_lon = ok.cell_lon
)
"""

LOOKUP_ELEVATION = LOOKED_UP + "SELECT message_id, cell_lat, cell_lon, grid_elevation FROM looked"

DEFAULT_ELEVATION = LOOKED_UP + "SELECT message_id, final_elevation AS ELEVATION FROM looked"

ELEVATION_COVERAGE = LOOKED_UP + """
SELECT CASE WHEN NOT has_cell THEN 'no_cell'
            WHEN grid_elevation > 0 AND NOT isnan(grid_elevation) THEN 'positive'
            ELSE 'not_positive' END AS outcome,
  count(*) AS row_count, sum(final_elevation) AS elevation_sum
FROM looked GROUP BY 1"""

INGEST_WITH_ELEVATION = LOOKED_UP + """
SELECT job_id, sched_date AS DISTN_DATE, client_id AS CLIENT_ID, contact_name AS CONTACT_NAME, q_value AS QUANTITY,
  contract_id AS CONTRACT_ID, lat_value AS LATITUDE, lon_value AS LONGITUDE, final_elevation AS ELEVATION, ingest_date
FROM looked"""

GRID_INTEGRITY_CHECK = """
WITH g AS (
  SELECT *, count(*) OVER (PARTITION BY cell_lat, cell_lon) AS copies FROM elevation_cells
)
SELECT cell_id, cell_lat, cell_lon, 'duplicate_cell' AS problem FROM g WHERE copies > 1
UNION ALL
SELECT cell_id, cell_lat, cell_lon, 'bad_cell_id' FROM g WHERE cell_id <> (cell_lat + 900) * 4000 + (cell_lon + 1800)
UNION ALL
SELECT cell_id, cell_lat, cell_lon, 'null_elevation' FROM g WHERE elevation IS NULL
UNION ALL
SELECT cell_id, cell_lat, cell_lon, 'nan_elevation' FROM g WHERE isnan(elevation)"""

CELLS_MISSING_FROM_GRID = PARSED_MESSAGES + """
, cells AS (
  SELECT CAST(floor(lat_value * 10) AS BIGINT) AS cell_lat, CAST(floor(lon_value * 10) AS BIGINT) AS cell_lon,
    count(*) AS row_count
  FROM parsed WHERE status = 'ok' AND lat_value IS NOT NULL AND lon_value IS NOT NULL GROUP BY 1, 2
)
SELECT c.* FROM cells c ANTI JOIN elevation_cells g ON g.cell_lat = c.cell_lat AND g.cell_lon = c.cell_lon"""
