"""Physical plans: no nested-loop joins, no single-partition shuffles, no Python evaluation,
and the readings are scanned and shuffled once even when a query stitches buckets."""

import pytest

from stationwise.plans import on_tables

SHAPED = ["wind_streaks", "label_runs", "assign_segments", "daily_rollup", "hourly_rollup", "station_extremes",
          "reporting_cadence", "late_arrivals", "parse_reports", "carry_forward", "correction_audit"]


def executed_plan(df) -> str:
    """The final adaptive plan, which exists once this DataFrame itself has run."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


# Arrival-order buckets take their width from a global min/max/count, whose final merge of
# one partial row per partition is the only single-partition exchange allowed.
GLOBAL_STATS = {"late_arrivals", "carry_forward"}


@pytest.mark.parametrize("name", SHAPED)
def test_plan_shape(spark, sf0001, name):
    plan = executed_plan(getattr(on_tables, name)(spark, sf0001))
    bad = ["BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct"]
    if name not in GLOBAL_STATS:
        bad.append("SinglePartition")
    for node in bad:
        assert node not in plan, f"{name}: {node}"


@pytest.mark.parametrize("name", ["label_runs", "wind_streaks", "assign_segments"])
def test_readings_scanned_once(spark, sf0001, name):
    plan = executed_plan(getattr(on_tables, name)(spark, sf0001))
    assert plan.count("observations.parquet") == 1
    assert "ReusedExchange" in plan


def test_reports_are_read_once_whatever_filters_follow(spark, sf0001):
    readings = on_tables.parse_reports(spark, sf0001).where("station_id IS NOT NULL AND dateutc IS NOT NULL")
    plan = readings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
    assert plan.count("split(") == 1
