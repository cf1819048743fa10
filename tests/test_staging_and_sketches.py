"""Columns, types and rows of staging tables, and the rank error of approximate quantiles."""

import random

import pytest

from shoplake.operators.profile import column_quantiles_approx
from shoplake.plans.context import Sources
from shoplake.plans.feature_jobs import feature_publish_job
from shoplake.plans.staging import STAGING_MODELS

STAGED = {
    "stg_customers": "customer_id bigint, first_name string, last_name string, email string, country string, "
                     "age int, signup_date date, is_premium boolean",
    "stg_products": "product_id bigint, name string, category string, unit_price double, stock_qty int",
    "stg_orders": "order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, "
                  "total_amount double",
    "stg_order_items": "item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price double",
    "stg_events": "event_id bigint, customer_id bigint, event_type string, event_ts timestamp_ntz",
    "stg_payments": "payment_id bigint, order_id bigint, payment_method string, payment_status string, "
                    "amount double, paid_at timestamp_ntz",
    "stg_shipments": "shipment_id bigint, order_id bigint, carrier string, shipment_status string, "
                     "shipped_at timestamp_ntz, delivered_at timestamp_ntz",
    "stg_support_tickets": "ticket_id bigint, customer_id bigint, priority string, status string, "
                           "issue_type string, created_at timestamp_ntz, resolved_at timestamp_ntz",
}


@pytest.mark.parametrize("model", STAGED)
def test_staging_keeps_rows_and_values(spark, odd, model):
    source, build = STAGING_MODELS[model]
    table = Sources(spark, odd)[source]
    staged = build(table)
    assert ", ".join(f"{n} {t}" for n, t in staged.dtypes) == STAGED[model]
    assert staged.exceptAll(table.select(*[table[n].cast(t).alias(n) for n, t in staged.dtypes])).isEmpty()
    assert staged.count() == table.count()


def test_quantiles_stay_within_their_rank_error(spark):
    rng = random.Random(6)
    values = [float(rng.choice([5, rng.randint(0, 10 ** 6)])) for _ in range(20_000)]
    rows = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "x double")
    ordered, accuracy = sorted(values), 100
    found = column_quantiles_approx(rows, ["x"], accuracy=accuracy).collect()
    assert len(found) == 5 and {r["count"] for r in found} == {len(values)}
    for r in found:
        below = sum(v < r.value for v in ordered)
        upto = sum(v <= r.value for v in ordered)
        slack = len(values) / accuracy + 1
        assert below - slack <= r.q * len(values) <= upto + slack


def test_published_features_hold_every_customer_and_product(spark, sf001, tmp_path):
    found = {r.view_name: r.row_count for r in
             feature_publish_job(spark, sf001, feature_root=str(tmp_path)).collect()}
    src = Sources(spark, sf001)
    active = src["web_events"].where("customer_id IS NOT NULL").select("customer_id").distinct().count()
    assert found == {"customer_stats": src["customers"].count(), "customer_behavior": active,
                     "product_stats": src["products"].count()}
