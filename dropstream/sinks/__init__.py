"""The day-partitioned target table: create, check, append, compact, rewrite."""
