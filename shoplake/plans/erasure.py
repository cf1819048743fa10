"""Erase customers who ask for it: their rows, and everything that belongs to their orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.context import Sources, run_store
from shoplake.session import run_concurrently
from shoplake.sources.sync import raw_name
from shoplake.sources.tables import TableStore

TABLES = ["customers", "shop_orders", "order_items", "payments", "shipments", "support_tickets",
          "web_events", "order_changes", "score_requests"]


def orders_of(customer_ids: list[int], *tables: DataFrame) -> DataFrame:
    """The order_ids that any row of the tables gives to one of the customers."""
    theirs = [t.where(F.col("customer_id").isin(customer_ids)).select("order_id") for t in tables]
    return reduce(DataFrame.union, theirs).where("order_id IS NOT NULL").distinct()


def without_customers(table: DataFrame, customer_ids: list[int], orders: DataFrame) -> DataFrame:
    """The rows that neither name one of the customers nor one of their ``orders``."""
    if "customer_id" in table.columns:
        named = F.col("customer_id").isin(customer_ids)
        table = table.where(~F.coalesce(named, F.lit(False)))
    return table.join(orders, "order_id", "left_anti") if "order_id" in table.columns else table


def erase_stored(store: TableStore, customer_ids: list[int], orders: DataFrame,
                 skip: list[str]) -> None:
    """Replace every stored table that holds the customers, such as marts, features and scores."""
    def erase(name: str) -> None:
        table = store.read(name)
        kept = without_customers(table, customer_ids, orders).select(table.columns)
        if kept.count() < table.count():
            store.replace(name, kept, cursor=store.cursor(name),
                          note=store.last_commit(name).get("note"))
    run_concurrently([lambda n=n: erase(n) for n in store.names() if n not in skip])


def customer_erasure_job(spark: SparkSession, data_dir: str, customer_ids=(42,),
                         store_root: str | None = None) -> DataFrame:
    """Write the source tables to the raw layer without the customers, and count what was erased.

    Other tables stored below ``store_root`` lose the customers too. A rerun gives the same tables.
    Earlier versions of a table stay in their folders until these are removed.
    """
    src, store, ids = Sources(spark, data_dir), run_store(spark, "erasure", store_root), list(customer_ids)
    orders = orders_of(ids, src["shop_orders"], src["order_changes"])
    raw = {t: raw_name(t) for t in TABLES}
    run_concurrently([lambda t=t: store.replace(raw[t], without_customers(src[t], ids, orders)
                                                .select(src[t].columns)) for t in TABLES])
    erase_stored(store, ids, orders, list(raw.values()))

    def rows(table: DataFrame, name: str, sign: int) -> DataFrame:
        return table.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(sign).alias("side"), "rows")
    counted = reduce(DataFrame.union, [rows(df, t, side) for t in TABLES
                                       for side, df in enumerate((src[t], store.read(raw[t])))])
    before, left = (F.sum(F.when(F.col("side") == side, F.col("rows"))) for side in (0, 1))
    return counted.groupBy("table_name").agg(
        before.alias("rows_before"), (before - left).alias("rows_erased"), left.alias("rows_left"))
