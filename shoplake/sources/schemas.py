"""Declared schemas of the shop's source tables.

Sources are always read with these schemas, never inferred, so a changed upstream type fails
loudly instead of silently changing results.
"""

from pyspark.sql.types import StructType

SOURCE_DDL = {
    "customers": "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, "
                 "country STRING, age INT, signup_date DATE, is_premium BOOLEAN",
    "products": "product_id BIGINT, name STRING, category STRING, unit_price DECIMAL(10,2), "
                "stock_qty INT",
    "shop_orders": "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, status STRING, "
                   "total_amount DECIMAL(10,2)",
    "order_items": "item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, "
                   "unit_price DECIMAL(10,2)",
    "payments": "payment_id BIGINT, order_id BIGINT, payment_method STRING, payment_status STRING, "
                "amount DECIMAL(10,2), paid_at TIMESTAMP_NTZ",
    "shipments": "shipment_id BIGINT, order_id BIGINT, carrier STRING, shipment_status STRING, "
                 "shipped_at TIMESTAMP_NTZ, delivered_at TIMESTAMP_NTZ",
    "support_tickets": "ticket_id BIGINT, customer_id BIGINT, issue_type STRING, priority STRING, "
                       "status STRING, created_at TIMESTAMP_NTZ, resolved_at TIMESTAMP_NTZ",
    "web_events": "event_id BIGINT, customer_id BIGINT, event_type STRING, event_ts TIMESTAMP_NTZ, "
                  "metadata STRING",
    "order_changes": "change_id BIGINT, op STRING, order_id BIGINT, customer_id BIGINT, "
                     "order_date TIMESTAMP_NTZ, status STRING, total_amount DECIMAL(10,2), "
                     "changed_at TIMESTAMP_NTZ",
    "score_requests": "request_id BIGINT, customer_id BIGINT, received_at TIMESTAMP_NTZ, age DOUBLE, "
                      "total_orders DOUBLE, lifetime_value DOUBLE, avg_order_value DOUBLE, "
                      "days_since_last_order DOUBLE, page_views_30d DOUBLE, support_tickets DOUBLE, "
                      "return_rate DOUBLE",
    "metric_samples": "metric STRING, job STRING, instance STRING, ts TIMESTAMP_NTZ, value DOUBLE",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

# The eight tables of the operational database, in the order the syncs report them.
OPERATIONAL_TABLES = [
    "customers", "products", "shop_orders", "order_items",
    "web_events", "payments", "shipments", "support_tickets",
]

# Primary key of each operational table (its first column).
PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "shop_orders": "order_id",
    "order_items": "item_id",
    "web_events": "event_id",
    "payments": "payment_id",
    "shipments": "shipment_id",
    "support_tickets": "ticket_id",
}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("web_events", "customer_id", "customers", "customer_id"),
    ("support_tickets", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("shipments", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
]

# Enumerated columns and their allowed values, as the source database declares them.
ENUMERATIONS = [
    ("shop_orders", "status", ["completed", "returned", "pending"]),
    ("payments", "payment_status", ["captured", "failed", "refunded"]),
    ("shipments", "shipment_status", ["pending", "shipped", "delivered", "returned"]),
    ("support_tickets", "priority", ["low", "medium", "high"]),
    ("support_tickets", "status", ["open", "resolved"]),
]

# Event types the tracker is expected to send (not enforced at the source).
EVENT_TYPES = ["page_view", "add_to_cart", "checkout", "support_ticket"]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SOURCE_DDL[name])
