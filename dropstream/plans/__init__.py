"""Ready-to-run jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds
the Parquet tables by name (``loc_messages.parquet``, ``loc_event_rows.parquet``,
``elevation_cells.parquet``, ``backlog_messages.parquet``), and returns a DataFrame."""
