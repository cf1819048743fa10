"""Staging models: one projection per source table, every row kept, types normalised.

Staging never filters, trims or case-folds; it only selects and casts so that downstream
models see stable names and types. Money becomes double here for consumers that want it;
``staged_sources`` turns it back into the exact decimals that the marts sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.schemas import schema_of


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "first_name", "last_name", "email", "country", "age",
                            "signup_date", "is_premium")


def stg_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "name", "category",
                           F.col("unit_price").cast("double").alias("unit_price"), "stock_qty")


def stg_orders(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "customer_id",
                         F.col("order_date").cast("timestamp_ntz").alias("order_date"), "status",
                         F.col("total_amount").cast("double").alias("total_amount"))


def stg_order_items(items: DataFrame) -> DataFrame:
    return items.select("item_id", "order_id", "product_id", "quantity",
                        F.col("unit_price").cast("double").alias("unit_price"))


def stg_events(events: DataFrame) -> DataFrame:
    return events.select("event_id", "customer_id", "event_type",
                         F.col("event_ts").cast("timestamp_ntz").alias("event_ts"))


def stg_payments(payments: DataFrame) -> DataFrame:
    return payments.select("payment_id", "order_id", "payment_method", "payment_status",
                           F.col("amount").cast("double").alias("amount"),
                           F.col("paid_at").cast("timestamp_ntz").alias("paid_at"))


def stg_shipments(shipments: DataFrame) -> DataFrame:
    return shipments.select("shipment_id", "order_id", "carrier", "shipment_status",
                            "shipped_at", "delivered_at")


def stg_support_tickets(tickets: DataFrame) -> DataFrame:
    return tickets.select("ticket_id", "customer_id", "priority", "status", "issue_type",
                          F.col("created_at").cast("timestamp_ntz").alias("created_at"),
                          F.col("resolved_at").cast("timestamp_ntz").alias("resolved_at"))


# Staging model name -> (source table, builder), in build order.
STAGING_MODELS = {
    "stg_customers": ("customers", stg_customers),
    "stg_products": ("products", stg_products),
    "stg_orders": ("shop_orders", stg_orders),
    "stg_order_items": ("order_items", stg_order_items),
    "stg_events": ("web_events", stg_events),
    "stg_payments": ("payments", stg_payments),
    "stg_shipments": ("shipments", stg_shipments),
    "stg_support_tickets": ("support_tickets", stg_support_tickets),
}


def staged_sources(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staging models under their source tables' names, with the source's types.

    A double holds every DECIMAL(10,2) closely enough for the cast to give the same cents.
    """
    return {source: staged[model].select(
        *[F.col(f.name).cast(f.dataType) for f in schema_of(source) if f.name in staged[model].columns])
        for model, (source, _) in STAGING_MODELS.items()}
