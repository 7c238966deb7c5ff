"""Reports over the location table as earlier runs left it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstream.config import run_dir
from dropstream.operators import clustering as CL
from dropstream.operators import drop_points as DP
from dropstream.operators import reports as R
from dropstream.operators import routes as RT
from dropstream.plans.paths import TABLE_ROWS, table_path
from dropstream.sinks import table as TBL


def _table(spark: SparkSession, data_dir: str, with_commit: bool = False) -> DataFrame:
    return TBL.read_table(spark, table_path(data_dir, TABLE_ROWS), with_commit=with_commit)


def rows_per_ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each ingest-day partition: rows, commits and quantity."""
    return R.rows_per_ingest_day(_table(spark, data_dir, with_commit=True))


def distn_ingest_day_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of days between the scheduled date and the ingest day."""
    return R.distn_ingest_day_gap(_table(spark, data_dir))


def daily_quantity_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items delivered per client and scheduled day (billing)."""
    return R.daily_quantity_by_client(_table(spark, data_dir))


def contract_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract: rows, distinct jobs, items and scheduled-date range."""
    return R.contract_totals(_table(spark, data_dir))


def jobs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct jobs and clients per scheduled day."""
    return R.jobs_per_day(_table(spark, data_dir))


def top_clients_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten clients with the most items delivered."""
    return R.top_clients_by_quantity(_table(spark, data_dir))


def job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per job: rows, items, date range, bounding box."""
    return R.job_summary(_table(spark, data_dir))


def client_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose contact name is spelled in more than one way."""
    return R.client_name_variants(_table(spark, data_dir))


def duplicate_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored more than once, with copies and distinct commits."""
    return R.duplicate_table_rows(_table(spark, data_dir, with_commit=True))


def dedupe_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A clean copy of the table, each distinct data row once, written as a
    new day-partitioned table and read back."""
    out = f"{run_dir(spark, 'dedupe_table_rows')}/table"
    rows = R.dedupe_rows(_table(spark, data_dir)).hint("rebalance", F.col("ingest_date"))
    TBL.write_commit(rows, out, TBL.new_commit_id("dedupe"))
    return TBL.read_table(spark, out)


def cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and quantity per tenth-of-a-degree cell."""
    return R.cell_density(_table(spark, data_dir))


def quantity_percentiles_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank p50, p90 and p99 of quantity per client."""
    return R.quantity_percentiles_by_client(_table(spark, data_dir))


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based p50, p90 and p99 of quantity per client."""
    return R.approx_quantity_quantiles(_table(spark, data_dir))


def approx_distinct_jobs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct jobs per scheduled day."""
    return R.approx_distinct_jobs_per_day(_table(spark, data_dir))


def heavy_hitter_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients holding at least 2% of the table's rows."""
    return R.heavy_hitter_clients(_table(spark, data_dir))


def table_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's columns and types against the declared layout."""
    return TBL.schema_report(spark, table_path(data_dir, TABLE_ROWS))


def drop_point_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery areas: connected dense cells of drop points, with size, centre and extent."""
    return CL.drop_point_clusters(_table(spark, data_dir))


def clients_sharing_drop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of clients with common drop points, and how far they overlap."""
    return DP.clients_sharing_drop_points(_table(spark, data_dir))


def plan_drop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drop points of each delivery job in the order of a short walk."""
    return RT.plan_drop_routes(_table(spark, data_dir))
