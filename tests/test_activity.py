"""Visits, retention, the service report and the churn forecast. Small rows are made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from shoplake import session
from shoplake.plans import activity, forecast, monitoring
from shoplake.plans.context import Sources
from shoplake.plans.orders import cart_additions
from shoplake.plans.sql import read_sql

CASES = [("customer_visits", activity.customer_visits_job),
         ("retention_cohorts", activity.retention_cohorts_job),
         ("scoring_service_report", monitoring.scoring_service_report_job)]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, read_sql(name), rel=1e-9)


def test_visits_pass_midnight_and_take_gaps_of_exactly_the_limit(spark):
    start = dt.datetime(2024, 3, 1, 23, 30)
    rows = [(i, 1, "page_view" if i else "checkout", start + dt.timedelta(minutes=30 * i))
            for i in range(100)]
    rows.append((200, 1, "x", rows[-1][3] + dt.timedelta(minutes=30, microseconds=1)))
    events = spark.createDataFrame(rows + rows[:3], "event_id BIGINT, customer_id BIGINT, "
                                                    "event_type STRING, event_ts TIMESTAMP_NTZ")
    found = sorted((r.events, r.page_views, r.reached) for r in activity.customer_visits(events).collect())
    assert found == [(1, 0, "none"), (100, 99, "checkout")]


def test_more_events_make_more_tasks(spark, monkeypatch):
    """The busiest task of the plan gets no more rows when there are ten times the events."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    most = []
    for n in (2000, 20000):
        events = spark.range(n).select(
            F.col("id").alias("event_id"), (F.col("id") % (n // 10)).alias("customer_id"),
            F.lit("page_view").alias("event_type"),
            F.expr("timestamp_ntz'2024-03-01 08:00:00' + make_dt_interval(id % 7)").alias("event_ts"))
        found = activity.customer_visits(events)
        most.append(found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        assert found.agg(F.sum("events")).first()[0] == n
    assert most[1] < 2 * most[0]


def test_nothing_later_changes_a_dates_features(spark, sf001):
    src, date = Sources(spark, sf001), forecast.TEST_DATE
    orders, tickets, events = src["shop_orders"], src["support_tickets"], src["web_events"]

    def features(*tables):
        found = forecast.outcome_rows(src["customers"], *tables, date)
        return sorted(map(tuple, found.drop("churned").collect())), found
    known, rows = features(orders.where(orders.order_date <= date),
                           tickets.where(tickets.created_at <= date), events.where(events.event_ts <= date))
    whole, later = features(orders, tickets, events)
    assert known == whole and whole
    assert rows.where("churned = 0").isEmpty() and not later.where("churned = 0").isEmpty()
    bought = {r.customer_id for r in orders.where(
        (orders.order_date > date) & (orders.order_date <= date + forecast.HORIZON)).collect()}
    assert {r.customer_id for r in later.where("churned = 0").collect()} == bought & {
        r[0] for r in whole}


def test_forecast_beats_chance_on_a_later_date(spark, sf001, tmp_path):
    rows = forecast.churn_forecast_training_job(spark, sf001, root=str(tmp_path)).collect()
    assert sorted((r.as_of, r.part) for r in rows) == [
        *[(d, "train") for d in forecast.TRAIN_DATES], (forecast.TEST_DATE, "test")]
    assert all(0 < r.churned_customers < r.customers and r.rule_hits <= r.customers for r in rows)
    assert next(r.roc_auc for r in rows if r.part == "test") > 0.5
    assert {p.name for run in tmp_path.iterdir() for p in run.iterdir()} == {"rows", "model", "results"}
    with pytest.raises(ValueError):
        forecast.churn_forecast_training_job(spark, sf001, test_date=forecast.TRAIN_DATES[1])


def test_only_whole_json_objects_name_a_product(spark):
    texts = {1: '{"product_id": 7}', 2: "{'product_id': 7}", 3: '{"product_id": 7} tail', 4: None,
             5: '{"product_id": "7"}', 6: ' {"a": [1, {}], "product_id": 7}\n', 7: "[7]",
             8: '{"product_id": 7}, {"product_id": 7}', 9: '{"product_id": 7.5}', 10: "{"}
    rows = [(i, 1, "add_to_cart", dt.datetime(2024, 6, 20), t) for i, t in texts.items()]
    events = spark.createDataFrame(rows, "event_id BIGINT, customer_id BIGINT, event_type STRING, "
                                         "event_ts TIMESTAMP_NTZ, metadata STRING")
    found = {r.event_id: r.product_id for r in cart_additions(events).collect()}
    assert found == {i: 7 if i in (1, 6) else None for i in texts}
