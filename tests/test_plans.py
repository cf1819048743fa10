"""Physical plans: no Python UDFs or cartesian products in the marts, filters reach the scans,
and skew-prone steps run as partial aggregates."""

import pytest
from pyspark.sql import functions as F

from shoplake.plans import marts, reports
from shoplake.sources.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    names = ["customers", "shop_orders", "payments", "support_tickets", "web_events",
             "products", "order_items", "shipments"]
    return {n: load(spark, sf001, n) for n in names}


def test_customer_360_plan(tables):
    t = tables
    df = marts.customer_360(t["customers"], t["shop_orders"], t["payments"],
                            t["support_tickets"], t["web_events"])
    plan = _plan(df)
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"]:
        assert bad not in plan
    # Map-side partial aggregation before the shuffles of every per-customer reduction.
    assert "partial_count" in plan
    # Only the needed columns are read from web_events (metadata is pruned).
    events_scan = [line for line in plan.splitlines() if "web_events" in line]
    assert events_scan and all("metadata" not in line for line in events_scan)


def test_latest_event_is_an_aggregate(tables):
    plan = _plan(reports.latest_event_per_customer(tables["web_events"]))
    assert "Window" not in plan and "max_by" in plan


def test_filters_reach_the_scan(tables):
    df = tables["web_events"].where(F.col("event_id") >= 100)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(event_id), GreaterThanOrEqual(event_id,100)]" in plan


def test_order_ops_overview_has_no_cartesian(tables):
    t = tables
    plan = _plan(marts.order_ops_overview(t["shop_orders"], t["payments"], t["shipments"]))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
