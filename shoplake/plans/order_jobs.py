"""Entry points for the order jobs: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake import DEFAULT_AS_OF
from shoplake.plans import orders
from shoplake.plans.context import Sources, run_store
from shoplake.session import run_concurrently


def abandoned_carts_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30,
                        store_root: str | None = None) -> DataFrame:
    """Products left in carts; additions without a readable product go to a table of their own."""
    store, src = run_store(spark, "carts", store_root), Sources(spark, data_dir)
    store.replace("cart_additions", orders.cart_additions(src["web_events"], as_of, days))
    additions = store.read("cart_additions")
    store.replace("quarantine_cart_additions", additions.where("product_id is null"))
    return orders.abandoned_carts(additions, src["shop_orders"], src["order_items"], as_of, days)


def order_reconciliation_job(spark: SparkSession, data_dir: str, store_root: str | None = None
                             ) -> DataFrame:
    """Orders against their lines, payments and deliveries; records without an order are set aside."""
    store, src = run_store(spark, "reconciliation", store_root), Sources(spark, data_dir)
    run_concurrently([
        lambda t=t: store.replace(f"quarantine_{t}", orders.without_order(src[t], src["shop_orders"]))
        for t in ("order_items", "payments", "shipments")])
    return orders.order_reconciliation(src["shop_orders"], src["order_items"], src["payments"],
                                       src["shipments"])


def order_history_job(spark: SparkSession, data_dir: str, snapshot_at=DEFAULT_AS_OF,
                      store_root: str | None = None) -> DataFrame:
    """Write the table of all order versions; a rerun gives the same table."""
    store, src = run_store(spark, "order_history", store_root), Sources(spark, data_dir)
    store.replace("order_history", orders.order_history(src["shop_orders"], src["order_changes"],
                                                        snapshot_at))
    return store.read("order_history")


def bought_together_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The products most often bought with each product, for recommendations."""
    return orders.bought_together(Sources(spark, data_dir)["order_items"], k)
