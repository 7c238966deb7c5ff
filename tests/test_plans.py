"""Physical plans keep their scale properties: no shuffle in the parse, one
split per row, pruned scans, a broadcast grid, partial top-k."""

from dropstream.operators import parse as P
from dropstream.plans import elevation, messages, table_reports
from dropstream.plans.paths import MESSAGES, table_path
from dropstream.sources.messages import read_messages
from tests.compare import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_is_one_narrow_stage(spark):
    rows = P.table_rows(read_messages(spark, table_path(data_dir("sf0.01"), MESSAGES)))
    plan = plan_of(rows)
    assert "Exchange" not in plan
    assert plan.count("split(") == 1
    assert "ReadSchema: struct<ingest_time:timestamp,payload:binary>" in plan


def test_status_and_typing_are_not_evaluated_twice(spark):
    rows = P.table_rows(read_messages(spark, table_path(data_dir("sf0.01"), MESSAGES)))
    plan = plan_of(rows)
    assert plan.count("yyyyMMdd") == 1


def test_grid_is_broadcast(spark):
    plan = plan_of(elevation.lookup_elevation(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_devices_limits_before_the_shuffle(spark):
    plan = plan_of(messages.top_devices_per_day(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_aggregate_partially(spark):
    plan = plan_of(table_reports.daily_quantity_by_client(spark, data_dir("sf0.01")))
    assert "partial_sum" in plan and "partial_count" in plan


def test_percentiles_window_over_value_counts(spark):
    plan = plan_of(table_reports.quantity_percentiles_by_client(spark, data_dir("sf0.01")))
    below_window = plan[plan.index("Window ["):]
    # The window's input is the per-(client, quantity) count, not the rows.
    assert "HashAggregate(keys=[" in below_window and "count(1)" in below_window
