"""Customer and product marts: the business logic of the warehouse.

Every mart aggregates each input on its own key first and joins the small per-key results
afterwards, so no join ever multiplies raw rows (orders x events would otherwise fan out), and
every aggregation is partial on the map side, which keeps very active customers (one account can
hold a large share of all events) from landing in a single task. Money is summed in exact
decimal and turned into double only at the end. ``as_of`` replaces the wall clock everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake import DEFAULT_AS_OF
from shoplake.functions.columns import as_of_date, as_of_lit, count_where, ratio
from shoplake.session import dealt_by

# Churn rule thresholds: recency above 35 days, two or more tickets, or a return rate of 30%.
CHURN_RECENCY_DAYS = 35
CHURN_MIN_TICKETS = 2
CHURN_RETURN_RATE = 0.30
# Recency given to customers without any order.
NO_ORDER_RECENCY = 999

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "country", "age",
                    "signup_date", "is_premium"]

BEHAVIOR_COUNTS = [
    ("page_views_30d", "page_view"),
    ("add_to_cart_30d", "add_to_cart"),
    ("checkout_events_30d", "checkout"),
    ("support_tickets", "support_ticket"),
]


# Event types counted by the behaviour marts, with the small integer code each gets internally.
EVENT_CODES = {"page_view": 1, "add_to_cart": 2, "checkout": 3, "support_ticket": 4}


def event_code(event_type) -> Column:
    """The tracked event type as a small integer (exact match), 0 for anything else or NULL."""
    code = F.lit(0)
    for kind, value in reversed(EVENT_CODES.items()):
        code = F.when(event_type == F.lit(kind), F.lit(value)).otherwise(code)
    return code


def distinct_events(events: DataFrame, *extra: str) -> DataFrame:
    """(event_id, customer_id, code, *extra), one row per event_id.

    Replayed deliveries repeat whole rows (rows equal in event_id are copies), so a DISTINCT
    over these fixed-width columns removes them exactly. The rows are first hash-partitioned by
    event_id, a uniform key, so the de-duplication runs spread over the cluster instead of as
    a map-side pre-aggregation that would find almost nothing to combine. The events are counted
    first, so that more of them make more tasks, not larger ones.
    """
    rows = events.select("event_id", "customer_id",
                         event_code(F.col("event_type")).alias("code"), *extra)
    return dealt_by(rows, events.count(), "event_id").distinct()


def customer_behavior(events: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer with events: counts of the four tracked event types and the checkout rate.

    Event types match exactly; there is no time filter (the ``_30d`` names are historical).
    """
    per_customer = (
        distinct_events(events)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*[count_where(F.col("code") == F.lit(EVENT_CODES[kind])).alias(name)
               for name, kind in BEHAVIOR_COUNTS])
    )
    return per_customer.select(
        "customer_id", "page_views_30d", "add_to_cart_30d", "checkout_events_30d",
        "support_tickets",
        ratio(F.col("checkout_events_30d"), F.col("add_to_cart_30d")).alias("checkout_rate"),
        as_of_lit(as_of).alias("event_timestamp"),
    )


def customer_behavior_windowed(events: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """As ``customer_behavior`` but page views, add-to-carts and checkouts only count events with
    ``as_of - days < event_ts <= as_of``; support-ticket events stay lifetime."""
    ts = F.col("event_ts")
    in_window = (ts > as_of_lit(as_of) - F.make_dt_interval(F.lit(days))) & (ts <= as_of_lit(as_of))
    code = F.col("code")
    per_customer = (
        distinct_events(events, "event_ts")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(count_where(in_window & (code == EVENT_CODES["page_view"])).alias("page_views_30d"),
             count_where(in_window & (code == EVENT_CODES["add_to_cart"]))
             .alias("add_to_cart_30d"),
             count_where(in_window & (code == EVENT_CODES["checkout"]))
             .alias("checkout_events_30d"),
             count_where(code == EVENT_CODES["support_ticket"]).alias("support_tickets"))
    )
    return per_customer.select(
        "customer_id", "page_views_30d", "add_to_cart_30d", "checkout_events_30d",
        "support_tickets",
        ratio(F.col("checkout_events_30d"), F.col("add_to_cart_30d")).alias("checkout_rate"),
        as_of_lit(as_of).alias("event_timestamp"),
    )


def _item_totals(items: DataFrame) -> DataFrame:
    """Order lines reduced to one row per product before any join (partial aggregation)."""
    return (items.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("times_ordered"),
                 F.sum("quantity").alias("units_sold"),
                 F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue")))


def product_performance(products: DataFrame, items: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every product with its attributes, line count, units sold and revenue; zeros if unsold."""
    totals = _item_totals(items)
    return (products.join(totals, "product_id", "left")
            .select("product_id", "name", "category",
                    F.col("unit_price").cast("double").alias("unit_price"), "stock_qty",
                    F.coalesce("times_ordered", F.lit(0)).cast("bigint").alias("times_ordered"),
                    F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
                    F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
                    as_of_lit(as_of).alias("event_timestamp")))


def product_sales(products: DataFrame, items: DataFrame) -> DataFrame:
    """The source database's product view: exact decimal revenue, NULL sums when unsold."""
    totals = _item_totals(items)
    return (products.join(totals, "product_id", "left")
            .select("product_id", "name", "category",
                    F.coalesce("times_ordered", F.lit(0)).cast("bigint").alias("times_ordered"),
                    F.col("units_sold").cast("bigint").alias("units_sold"),
                    F.col("revenue").cast("decimal(31,2)").alias("revenue")))


def order_stats(orders: DataFrame, as_of=DEFAULT_AS_OF, extra: dict | None = None) -> DataFrame:
    """Per customer: orders of any status, completed value and mean, recency, return rate.

    ``extra`` maps names to further per-customer aggregates computed in the same pass.
    """
    extra = extra or {}
    completed = F.col("status") == "completed"
    completed_amount = F.when(completed, F.col("total_amount"))
    agg = (orders.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.sum(completed_amount).alias("completed_sum"),
                F.count(completed_amount).alias("completed_n"),
                F.max("order_date").alias("last_order"),
                count_where(F.col("status") == "returned").alias("returned"),
                *[agg_expr.alias(name) for name, agg_expr in extra.items()]))
    return agg.select(
        "customer_id", "total_orders",
        F.coalesce(F.col("completed_sum").cast("double"), F.lit(0.0)).alias("lifetime_value"),
        ratio(F.col("completed_sum"), F.col("completed_n"), when_zero=None).alias("avg_order_value"),
        F.datediff(as_of_date(as_of), F.to_date("last_order")).alias("days_since_last_order"),
        ratio(F.col("returned"), F.col("total_orders")).alias("return_rate"),
        *[F.col(name) for name in extra],
    )


def payment_stats(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer, captured payments on their orders (payments of unknown orders drop out)."""
    per_order = (payments.where(F.col("order_id").isNotNull())
                 .groupBy("order_id")
                 .agg(count_where(F.col("payment_status") == "captured").alias("captured")))
    owners = orders.select("order_id", "customer_id").where(F.col("customer_id").isNotNull())
    return (per_order.join(owners, "order_id", "inner")
            .groupBy("customer_id")
            .agg(F.sum("captured").cast("bigint").alias("successful_payments")))


def ticket_stats(tickets: DataFrame) -> DataFrame:
    """Per customer, all support tickets whatever their status."""
    return (tickets.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("opened_tickets")))


def churn_rule(days_since_last_order, support_tickets, return_rate):
    """1 if recency > 35 days, or 2+ tickets, or return rate >= 0.30 (unrounded); else 0."""
    return (F.when((days_since_last_order > CHURN_RECENCY_DAYS)
                   | (support_tickets >= CHURN_MIN_TICKETS)
                   | (return_rate >= CHURN_RETURN_RATE), F.lit(1))
            .otherwise(F.lit(0)).cast("int"))


def churn_labels(customers: DataFrame, orders: DataFrame, tickets: DataFrame,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    stats = order_stats(orders, as_of).select("customer_id", "days_since_last_order", "return_rate")
    t = ticket_stats(tickets)
    joined = (customers.select("customer_id")
              .join(stats, "customer_id", "left")
              .join(t, "customer_id", "left"))
    days = F.coalesce("days_since_last_order", F.lit(NO_ORDER_RECENCY)).cast("int")
    tick = F.coalesce("opened_tickets", F.lit(0)).cast("bigint")
    rate = F.coalesce("return_rate", F.lit(0.0))
    return joined.select("customer_id", days.alias("days_since_last_order"),
                         tick.alias("support_tickets"), rate.alias("return_rate"),
                         churn_rule(days, tick, rate).alias("churn_label"))


def order_and_payment_stats(orders: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF
                            ) -> DataFrame:
    """order_stats plus successful_payments in one pass over the orders.

    Payments are first reduced to one row per order, joined one-to-one to the orders on
    order_id (a uniform key), and everything per customer is then a single aggregation, so the
    orders are scanned and shuffled by customer once instead of twice.
    """
    per_order = (payments.where(F.col("order_id").isNotNull())
                 .groupBy("order_id")
                 .agg(count_where(F.col("payment_status") == "captured").alias("captured")))
    stats = order_stats(orders.join(per_order, "order_id", "left"), as_of,
                        extra={"successful_payments": F.sum("captured")})
    return stats


def customer_360(customers: DataFrame, orders: DataFrame, payments: DataFrame | None,
                 tickets: DataFrame, events: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per customer: profile, order, payment, ticket and behaviour metrics and churn label.

    Each side is aggregated to one row per customer before the left joins, so the joins are
    one-to-one and co-partitioned on customer_id. With ``payments=None`` the payment metric is
    left out (the lighter variant of the mart pinned to a snapshot date).
    """
    per_customer_orders = (order_stats(orders, as_of) if payments is None
                           else order_and_payment_stats(orders, payments, as_of))
    joined = (customers.select(*CUSTOMER_COLUMNS)
              .join(per_customer_orders, "customer_id", "left"))
    joined = (joined.join(ticket_stats(tickets), "customer_id", "left")
              .join(customer_behavior(events, as_of).drop("event_timestamp")
                    .withColumnRenamed("support_tickets", "ticket_events"), "customer_id", "left"))
    zero = F.lit(0)
    days = F.coalesce("days_since_last_order", F.lit(NO_ORDER_RECENCY)).cast("int")
    tickets_col = F.coalesce("opened_tickets", zero).cast("bigint")
    rate = F.coalesce("return_rate", F.lit(0.0))
    columns = [*CUSTOMER_COLUMNS,
               F.coalesce("total_orders", zero).cast("bigint").alias("total_orders"),
               F.coalesce("lifetime_value", F.lit(0.0)).alias("lifetime_value"),
               F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
               days.alias("days_since_last_order"),
               rate.alias("return_rate")]
    if payments is not None:
        columns.append(F.coalesce("successful_payments", zero).cast("bigint")
                       .alias("successful_payments"))
    columns += [tickets_col.alias("support_tickets"),
                F.coalesce("page_views_30d", zero).cast("bigint").alias("page_views_30d"),
                F.coalesce("add_to_cart_30d", zero).cast("bigint").alias("add_to_cart_30d"),
                F.coalesce("checkout_events_30d", zero).cast("bigint").alias("checkout_events_30d"),
                F.coalesce("checkout_rate", F.lit(0.0)).alias("checkout_rate"),
                churn_rule(days, tickets_col, rate).alias("churn_label"),
                as_of_lit(as_of).alias("event_timestamp")]
    return joined.select(*columns)


TRAINING_COLUMNS = ["customer_id", "age", "total_orders", "lifetime_value", "avg_order_value",
                    "days_since_last_order", "page_views_30d", "support_tickets", "return_rate",
                    "churn_label", "event_timestamp"]

# The model's eight input features, in the order the model expects them.
MODEL_FEATURES = ["age", "total_orders", "lifetime_value", "avg_order_value",
                  "days_since_last_order", "page_views_30d", "support_tickets", "return_rate"]


def churn_training_dataset(c360: DataFrame) -> DataFrame:
    """The model's rows: key, the eight features, label and snapshot time."""
    return c360.select(*TRAINING_COLUMNS)


def customer_summary(customers: DataFrame, orders: DataFrame, events: DataFrame,
                     fanout: bool = False) -> DataFrame:
    """The analyst view of customers.

    By default every side is aggregated before joining, which gives true numbers. With
    ``fanout=True`` spend is multiplied by max(1, event rows) and ticket events by
    max(1, order rows), reproducing the source database's view, which joins orders and events
    before aggregating; the multiplication gives the same result without materialising the
    orders x events product.
    """
    o = (orders.where(F.col("customer_id").isNotNull())
         .groupBy("customer_id")
         .agg(F.count_distinct("order_id").alias("total_orders"),
              F.count(F.lit(1)).alias("order_rows"),
              F.sum(F.when(F.col("status") == "completed", F.col("total_amount"))).alias("spend"),
              F.max("order_date").alias("last_order_date")))
    e = (distinct_events(events)
         .where(F.col("customer_id").isNotNull())
         .groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("event_rows"),
              count_where(F.col("code") == EVENT_CODES["support_ticket"]).alias("ticket_events")))
    joined = (customers.select("customer_id", "first_name", "last_name", "country", "age",
                               "is_premium")
              .join(o, "customer_id", "left").join(e, "customer_id", "left"))
    spend = F.coalesce("spend", F.lit(0).cast("decimal(20,2)"))
    tickets = F.coalesce("ticket_events", F.lit(0))
    if fanout:
        spend = spend * F.greatest(F.coalesce("event_rows", F.lit(0)), F.lit(1))
        tickets = tickets * F.greatest(F.coalesce("order_rows", F.lit(0)), F.lit(1))
    return joined.select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "country", "age", "is_premium",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        spend.cast("decimal(20,2)").alias("total_spend"),
        "last_order_date",
        tickets.cast("bigint").alias("support_tickets"),
    )


def order_ops_overview(orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each order with its payment and shipment statuses, one row per payment x shipment pair.

    An order has at most a couple of payments and shipments, so the pairs stay a small,
    bounded multiple of the orders.
    """
    p = payments.select("order_id", "payment_status").where(F.col("order_id").isNotNull())
    s = shipments.select("order_id", "shipment_status").where(F.col("order_id").isNotNull())
    return (orders.select("order_id", "customer_id", F.col("status").alias("order_status"),
                          "total_amount", "order_date")
            .join(p, "order_id", "left").join(s, "order_id", "left")
            .select("order_id", "customer_id", "order_status", "payment_status",
                    "shipment_status", "total_amount", "order_date"))
