"""Running sums that do not put a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropstream.llm.common import written


def with_running_sums(rows: DataFrame, key: str, order: list[str], sums: dict[str, Column], job: str) -> DataFrame:
    """``rows`` with the sums of ``sums`` over all rows of the same ``key`` up to each row
    in ``order``, and ``piece``, which numbers runs of neighbouring rows.

    Rows are dealt out by ranges of ``key`` and ``order``. A key with very many rows
    thus spans several pieces; each piece is summed alone and then raised by the sums of those before it.
    """
    dealt = rows.repartitionByRange(key, *order).select("*", F.spark_partition_id().alias("piece"), *(c.alias(n) for n, c in sums.items()))
    dealt = written(dealt, job)
    totals = dealt.groupBy(key, "piece").agg(*(F.sum(n).alias(n) for n in sums))
    before = Window.partitionBy(key).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    raised = totals.select(key, "piece", *(F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_{n}") for n in sums))
    so_far = Window.partitionBy(key, "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = dealt.select(*rows.columns, "piece", *(F.sum(n).over(so_far).alias(n) for n in sums))
    return inside.join(raised, [key, "piece"]).select(*rows.columns, "piece", *((F.col(n) + F.col(f"_{n}")).alias(n) for n in sums))
