"""Aggregations over the typed table.

Every report is a grouped aggregation with map-side partial aggregation, so a
hot client or day is pre-aggregated inside each task before the shuffle and no
group is ever collected into one task. Percentiles go through value counts
first: a client's partition then holds its distinct quantities, not its rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropstream.functions.geo import cell_index
from dropstream.schema import DAY_ROW_COLUMNS, INGEST_DATE


def client_key(column: str = "CLIENT_ID"):
    """A client is its id with leading and trailing spaces removed."""
    return F.trim(F.col(column), F.lit(" "))


def non_empty(column: str):
    return F.when(F.col(column) != "", F.col(column))


def quantity_sum():
    """Sum of non-null quantities, negatives included; null when all are null."""
    return F.sum("QUANTITY").cast("bigint")


def rows_per_ingest_day(table: DataFrame) -> DataFrame:
    return table.groupBy(INGEST_DATE).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("commit_id").alias("commits"),
        quantity_sum().alias("quantity"),
    )


def distn_ingest_day_gap(table: DataFrame) -> DataFrame:
    gap = F.datediff(F.col(INGEST_DATE), F.col("DISTN_DATE")).cast("int")
    return table.groupBy(gap.alias("day_gap")).agg(F.count(F.lit(1)).alias("row_count"))


def daily_quantity_by_client(table: DataFrame) -> DataFrame:
    return table.groupBy("DISTN_DATE", client_key().alias("client")).agg(
        F.count(F.lit(1)).alias("row_count"), quantity_sum().alias("quantity")
    )


def contract_totals(table: DataFrame) -> DataFrame:
    return table.groupBy(F.trim(F.col("CONTRACT_ID"), F.lit(" ")).alias("contract")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(non_empty("job_id")).alias("jobs"),
        quantity_sum().alias("quantity"),
        F.min("DISTN_DATE").alias("first_date"),
        F.max("DISTN_DATE").alias("last_date"),
    )


def jobs_per_day(table: DataFrame) -> DataFrame:
    clients = client_key()
    return table.groupBy("DISTN_DATE").agg(
        F.countDistinct(non_empty("job_id")).alias("jobs"),
        F.countDistinct(F.when(clients != "", clients)).alias("clients"),
    )


def top_clients_by_quantity(table: DataFrame, k: int = 10) -> DataFrame:
    """The k clients with most items: a top-k over per-client totals."""
    totals = table.groupBy(client_key().alias("client")).agg(
        F.coalesce(quantity_sum(), F.lit(0)).alias("quantity"),
        F.count(F.lit(1)).alias("row_count"),
    )
    order = [F.col("quantity").desc(), F.col("client").asc()]
    top = totals.orderBy(*order).limit(k)
    # At most k rows reach the ranking window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "client", "quantity", "row_count")


def job_summary(table: DataFrame) -> DataFrame:
    return (
        table.filter(F.col("job_id") != "")
        .groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            quantity_sum().alias("quantity"),
            F.min("DISTN_DATE").alias("first_date"),
            F.max("DISTN_DATE").alias("last_date"),
            F.min("LATITUDE").alias("min_lat"),
            F.max("LATITUDE").alias("max_lat"),
            F.min("LONGITUDE").alias("min_lon"),
            F.max("LONGITUDE").alias("max_lon"),
        )
    )


def client_name_variants(table: DataFrame) -> DataFrame:
    """Clients with more than one spelling of the contact name."""
    names = table.groupBy(client_key().alias("client"), F.col("CONTACT_NAME")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_client = names.groupBy("client").agg(
        F.count(F.lit(1)).alias("names"),
        F.sum("rows").cast("bigint").alias("row_count"),
        F.min(F.struct(F.length("CONTACT_NAME").alias("len"), F.col("CONTACT_NAME").alias("name"))).alias("_s"),
    )
    return per_client.filter(F.col("names") >= 2).select(
        "client", "names", "row_count", F.col("_s.name").alias("shortest_name")
    )


DATA_COLUMNS = DAY_ROW_COLUMNS


def duplicate_table_rows(table_with_commit: DataFrame) -> DataFrame:
    return (
        table_with_commit.groupBy(*DATA_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("commit_id").alias("commits"))
        .filter(F.col("copies") >= 2)
    )


def dedupe_rows(table: DataFrame) -> DataFrame:
    return table.select(*DATA_COLUMNS).distinct()


def cell_density(table: DataFrame) -> DataFrame:
    located = table.filter(F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull())
    return located.groupBy(
        cell_index(F.col("LATITUDE")).alias("cell_lat"), cell_index(F.col("LONGITUDE")).alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("row_count"), quantity_sum().alias("quantity"))


def nearest_rank_percentiles(
    values: DataFrame, group: str, value: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``group``.

    The p-th percentile is the smallest v with at least p% of the values at
    most v, i.e. the value at rank ceil(p*n/100). Values are counted per
    (group, value) first, so each group's window runs over its distinct
    values, and a hot group costs no more than its value range.
    """
    counts = values.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    cum = counts.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(whole))
    aggs = [F.max("_n").cast("bigint").alias("n")]
    for p in percents:
        rank = F.floor((F.lit(p) * F.col("_n") + F.lit(99)) / F.lit(100))
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(f"p{p}"))
    return cum.groupBy(group).agg(*aggs)


def quantity_percentiles_by_client(table: DataFrame) -> DataFrame:
    rows = table.select(client_key().alias("client"), F.col("QUANTITY"))
    return nearest_rank_percentiles(rows, "client", "QUANTITY")


def approx_quantity_quantiles(table: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-client quantiles from a mergeable quantile sketch (relative rank
    error 1/accuracy); the count n stays exact."""
    q = F.percentile_approx("QUANTITY", [0.5, 0.9, 0.99], accuracy)
    out = (
        table.select(client_key().alias("client"), F.col("QUANTITY"))
        .filter(F.col("QUANTITY").isNotNull())
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return out.select(
        "client",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_distinct_jobs_per_day(table: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty jobs per scheduled day."""
    return table.groupBy("DISTN_DATE").agg(
        F.approx_count_distinct(non_empty("job_id"), rsd).cast("bigint").alias("jobs_estimate")
    )


def heavy_hitter_clients(table: DataFrame, share: float = 0.02, support: float = 0.015) -> DataFrame:
    """Clients holding at least ``share`` of all rows, found with bounded memory.

    A frequent-items summary (Spark's ``freqItems``: at most ``1/support``
    counters per task, merged) returns every client above ``support`` of the
    rows, possibly with a few false candidates. Only those candidates, a list
    bounded by ``1/support``, are then counted exactly, so ``rows_estimate``
    is the exact count and false candidates fall under the threshold.
    """
    clients = table.select(client_key().alias("client"))
    total = clients.count()
    candidates = clients.stat.freqItems(["client"], support).collect()[0][0]
    candidates = [c for c in candidates if c is not None]
    if not candidates:
        return table.sparkSession.createDataFrame([], "client string, rows_estimate bigint")
    counts = (
        clients.filter(F.col("client").isin(candidates))
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("rows_estimate"))
    )
    return counts.filter(F.col("rows_estimate") >= F.lit(share * total))
