"""Hand-built edge cases of the marts: churn thresholds, behaviour ratios, join gaps and the
analyst view's fan-out. All rows are made up for these tests."""

import datetime as dt

import pytest

from shoplake.plans import marts

AS_OF = "2024-03-01 00:00:00"
CUSTOMERS = "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, country STRING, age INT, signup_date DATE, is_premium BOOLEAN"
ORDERS = "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, status STRING, total_amount DECIMAL(10,2)"
TICKETS = "ticket_id BIGINT, customer_id BIGINT, issue_type STRING, priority STRING, status STRING, created_at TIMESTAMP_NTZ, resolved_at TIMESTAMP_NTZ"
EVENTS = "event_id BIGINT, customer_id BIGINT, event_type STRING, event_ts TIMESTAMP_NTZ, metadata STRING"
PAYMENTS = "payment_id BIGINT, order_id BIGINT, payment_method STRING, payment_status STRING, amount DECIMAL(10,2), paid_at TIMESTAMP_NTZ"


def _day(days_before):
    return dt.datetime(2024, 3, 1, 12) - dt.timedelta(days=days_before)


def _customers(spark, ids, last_names=None):
    last_names = last_names or {}
    return spark.createDataFrame(
        [(i, f"F{i}", last_names.get(i, f"L{i}"), f"c{i}@x.test", "DE", 30, dt.date(2023, 1, 1),
          False) for i in ids], CUSTOMERS)


@pytest.fixture(scope="module")
def churn_case(spark):
    from decimal import Decimal as D
    orders, oid = [], 0

    def add(cust, days, status="completed", amount="10.00"):
        nonlocal oid
        oid += 1
        orders.append((oid, cust, _day(days), status, D(amount) if amount else None))

    add(1, 35)                       # recency exactly 35: not churned
    add(2, 36)                       # recency 36: churned
    add(3, 1)                        # one ticket: not churned
    add(4, 1)                        # two tickets: churned
    for i in range(4):               # return rate 1/4: below 0.30
        add(5, 1, "returned" if i == 0 else "completed")
    for i in range(7):               # return rate 2/7 = 0.2857: below 0.30
        add(6, 1, "returned" if i < 2 else "completed")
    for i in range(10):              # return rate 3/10: exactly 0.30, churned
        add(7, 1, "returned" if i < 3 else "completed")
    add(9, 2, "pending", "50.00")    # only a pending order: no completed value
    add(None, 1)                     # order without customer
    add(99, 1)                       # customer unknown to customers
    tickets = [(1, 3, None, "low", "open", _day(1), None),
               (2, 4, "x", "low", "resolved", _day(1), _day(0)),
               (3, 4, "y", "high", "open", _day(1), None)]
    customers = _customers(spark, range(1, 11))
    return (customers, spark.createDataFrame(orders, ORDERS),
            spark.createDataFrame(tickets, TICKETS))


def test_churn_rule_thresholds(spark, churn_case):
    customers, orders, tickets = churn_case
    rows = {r.customer_id: r for r in
            marts.churn_labels(customers, orders, tickets, AS_OF).collect()}
    assert [rows[i].churn_label for i in range(1, 11)] == [0, 1, 0, 1, 0, 0, 1, 1, 0, 1]
    assert rows[1].days_since_last_order == 35 and rows[2].days_since_last_order == 36
    assert rows[8].days_since_last_order == 999 and rows[8].return_rate == 0.0
    assert rows[6].return_rate == pytest.approx(2 / 7)
    assert 99 not in rows


def test_customer_360_defaults(spark, churn_case):
    customers, orders, tickets = churn_case
    events = spark.createDataFrame([], EVENTS)
    payments = spark.createDataFrame([], PAYMENTS)
    rows = {r.customer_id: r for r in
            marts.customer_360(customers, orders, payments, tickets, events, AS_OF).collect()}
    assert len(rows) == 10
    nine = rows[9]
    assert (nine.total_orders, nine.lifetime_value, nine.avg_order_value) == (1, 0.0, 0.0)
    none = rows[8]
    assert (none.total_orders, none.days_since_last_order, none.successful_payments,
            none.page_views_30d, none.checkout_rate, none.churn_label) == (0, 999, 0, 0, 0.0, 1)


def test_behavior_ratios_and_exact_types(spark):
    ev = [(1, 1, "checkout", _day(1), None),           # checkout without add-to-cart
          (2, 2, "add_to_cart", _day(1), None), (3, 2, "checkout", _day(1), None),
          (4, 2, "checkout", _day(1), None),           # more checkouts than add-to-carts
          (4, 2, "checkout", _day(1), None),           # replayed copy counts once
          (5, 3, None, _day(1), None), (6, 3, "Page_View", _day(1), None),
          (7, 3, "page_view ", _day(1), None), (8, None, "page_view", _day(1), None)]
    rows = {r.customer_id: r for r in
            marts.customer_behavior(spark.createDataFrame(ev, EVENTS), AS_OF).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].checkout_rate == 0.0 and rows[1].checkout_events_30d == 1
    assert rows[2].checkout_rate == 2.0
    assert rows[3].page_views_30d == 0


def test_windowed_behavior_edges(spark):
    as_of = dt.datetime(2024, 3, 1)
    ev = [(1, 1, "page_view", as_of - dt.timedelta(days=30), None),        # exactly 30 days: out
          (2, 1, "page_view", as_of - dt.timedelta(days=30) + dt.timedelta(seconds=1), None),
          (3, 1, "page_view", as_of, None),                                 # at as_of: in
          (4, 1, "page_view", as_of + dt.timedelta(seconds=1), None),       # later: out
          (5, 1, "support_ticket", as_of - dt.timedelta(days=90), None)]    # lifetime
    r = marts.customer_behavior_windowed(spark.createDataFrame(ev, EVENTS), AS_OF, 30).collect()[0]
    assert (r.page_views_30d, r.support_tickets) == (2, 1)


def test_summary_fanout_multiplies(spark):
    from decimal import Decimal as D
    customers = _customers(spark, [1, 2], last_names={2: None})
    orders = spark.createDataFrame([(1, 1, _day(1), "completed", D("10.00")),
                                    (2, 1, _day(2), "completed", D("5.50")),
                                    (3, 1, _day(3), "returned", D("7.00"))], ORDERS)
    events = spark.createDataFrame([(1, 1, "support_ticket", _day(1), None),
                                    (2, 1, "page_view", _day(1), None)], EVENTS)
    plain = {r.customer_id: r for r in marts.customer_summary(customers, orders, events).collect()}
    fan = {r.customer_id: r for r in
           marts.customer_summary(customers, orders, events, fanout=True).collect()}
    assert float(plain[1].total_spend) == 15.5 and float(fan[1].total_spend) == 31.0
    assert plain[1].support_tickets == 1 and fan[1].support_tickets == 3
    assert plain[2].full_name is None and float(plain[2].total_spend) == 0.0
    assert plain[1].total_orders == fan[1].total_orders == 3


def test_order_overview_pairs(spark):
    from decimal import Decimal as D
    orders = spark.createDataFrame([(1, 1, _day(1), "completed", D("10.00")),
                                    (2, 1, _day(1), "pending", None)], ORDERS)
    payments = spark.createDataFrame([(1, 1, "card", "failed", None, None),
                                      (2, 1, "card", "captured", D("10.00"), _day(1)),
                                      (3, 9, "card", "captured", D("1.00"), _day(1))], PAYMENTS)
    shipments = spark.createDataFrame([], "shipment_id BIGINT, order_id BIGINT, carrier STRING, shipment_status STRING, shipped_at TIMESTAMP_NTZ, delivered_at TIMESTAMP_NTZ")
    rows = marts.order_ops_overview(orders, payments, shipments).collect()
    assert sorted((r.order_id, r.payment_status) for r in rows) == [
        (1, "captured"), (1, "failed"), (2, None)]
    assert all(r.shipment_status is None for r in rows)
