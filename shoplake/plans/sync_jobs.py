"""Entry points for the raw layer: syncs, the gate, change-log application, staging, imports
and exports. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.plans import marts
from shoplake.plans.context import Sources, run_store
from shoplake.plans.staging import STAGING_MODELS
from shoplake.session import new_run_dir, run_concurrently
from shoplake.sources import sync
from shoplake.sources.schemas import OPERATIONAL_TABLES
from shoplake.sources.tables import TableStore, load

CHANGE_WINDOW_END = "2024-07-08 00:00:00"


def raw_full_sync_job(spark: SparkSession, data_dir: str, store_root: str | None = None
                      ) -> DataFrame:
    """Copy the eight source tables over their raw copies; rows copied per table."""
    store = run_store(spark, "raw", store_root)
    return sync.full_sync(spark, data_dir, store)


def raw_tables_gate_job(spark: SparkSession, data_dir: str, store_root: str | None = None
                        ) -> DataFrame:
    """Sync, then list the expected raw tables that are missing (none after a full sync)."""
    store = run_store(spark, "raw", store_root)
    sync.full_sync(spark, data_dir, store)
    return sync.missing_tables(spark, sync.raw_tables_present(store))


def check_row_counts(spark: SparkSession, data_dir: str, store: TableStore,
                     tables=OPERATIONAL_TABLES) -> DataFrame:
    """Source row counts against the raw copies; a missing raw table has loaded NULL."""
    present = set(sync.raw_tables_present(store))
    parts = []
    for table in tables:
        parts.append(load(spark, data_dir, table).agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(table).alias("table_name"), F.lit("expected").alias("kind"),
                             "n"))
        if table in present:
            parts.append(store.read(sync.raw_name(table)).agg(F.count(F.lit(1)).alias("n"))
                         .select(F.lit(table).alias("table_name"),
                                 F.lit("loaded").alias("kind"), "n"))
    counts = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.max(F.when(F.col("kind") == "expected", F.col("n"))).alias("expected"),
        F.max(F.when(F.col("kind") == "loaded", F.col("n"))).alias("loaded"))
    return counts.select("table_name", "expected", "loaded",
                         F.coalesce(F.col("expected") == F.col("loaded"), F.lit(False))
                         .alias("matches"))


def check_row_counts_job(spark: SparkSession, data_dir: str, store_root: str | None = None
                         ) -> DataFrame:
    """Source row counts reconciled with the raw copies written by a full sync."""
    store = run_store(spark, "raw", store_root)
    sync.full_sync(spark, data_dir, store)
    return check_row_counts(spark, data_dir, store)


def events_incremental_sync_job(spark: SparkSession, data_dir: str,
                                store_root: str | None = None) -> DataFrame:
    """Sync web_events by its event_id cursor; a second run with nothing new is a no-op."""
    store = run_store(spark, "events_sync", store_root)
    source = Sources(spark, data_dir)["web_events"]
    sync.incremental_sync(source, store, "raw_web_events", "event_id", "event_id")
    return sync.incremental_sync(source, store, "raw_web_events", "event_id", "event_id")


def orders_cdc_apply_job(spark: SparkSession, data_dir: str, store_root: str | None = None
                         ) -> DataFrame:
    """The order table after applying the whole change log to the synced snapshot."""
    store = run_store(spark, "orders_cdc", store_root)
    src = Sources(spark, data_dir)
    return sync.apply_cdc_batch(store, src["shop_orders"], src["order_changes"])


def customer_360_current_job(spark: SparkSession, data_dir: str, as_of=CHANGE_WINDOW_END,
                             store_root: str | None = None) -> DataFrame:
    """customer_360 refreshed after the change log is applied, at the end of the window."""
    store = run_store(spark, "customer_360_current", store_root)
    src = Sources(spark, data_dir)
    orders = sync.apply_cdc_batch(store, src["shop_orders"], src["order_changes"])
    store.replace("customer_360", marts.customer_360(
        src["customers"], orders, src["payments"], src["support_tickets"], src["web_events"],
        as_of))
    return store.read("customer_360")


def build_staging(store: TableStore) -> DataFrame:
    """Write the eight staging tables from the raw copies; one row per model with its rows."""
    run_concurrently([lambda m=m, src=src, build=build:
                      store.replace(m, build(store.read(sync.raw_name(src))))
                      for m, (src, build) in STAGING_MODELS.items()])
    counts = [store.read(m).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(m).alias("model"), "row_count") for m in STAGING_MODELS]
    return reduce(DataFrame.unionByName, counts)


def staging_build_job(spark: SparkSession, data_dir: str, store_root: str | None = None
                      ) -> DataFrame:
    """Write the eight staging tables from the raw layer; rows per model."""
    store = run_store(spark, "staging", store_root)
    sync.full_sync(spark, data_dir, store)
    return build_staging(store)


def import_parquet_job(spark: SparkSession, data_dir: str, store_root: str | None = None
                       ) -> DataFrame:
    """Register the landed change-log Parquet files as the raw table raw_order_changes."""
    store = run_store(spark, "import", store_root)
    store.replace("raw_order_changes", load(spark, data_dir, "order_changes"))
    return store.read("raw_order_changes")


EXPORT_COLUMNS = ["customer_id", "first_name", "last_name", "email", "country", "age",
                  "lifetime_value", "churn_label"]


def export_csv_snapshot_job(spark: SparkSession, data_dir: str, as_of=marts.DEFAULT_AS_OF,
                            out_dir: str | None = None) -> DataFrame:
    """Write customer_360 as a headed CSV snapshot and read it back with its schema."""
    src = Sources(spark, data_dir)
    c360 = marts.customer_360(src["customers"], src["shop_orders"], src["payments"],
                              src["support_tickets"], src["web_events"], as_of)
    path = f"{out_dir or new_run_dir(spark, 'export')}/customer_360_csv"
    sync.write_csv(c360, path)
    schema: StructType = c360.schema
    return sync.read_csv(spark, path, schema).select(*EXPORT_COLUMNS)


# An analyst's question across the lake copy of the orders and the operational customers table:
# completed revenue and customers by country and premium flag.
AD_HOC_SQL = """
SELECT c.country, c.is_premium, count(DISTINCT o.customer_id) AS customers,
       count(*) AS orders, sum(o.total_amount) AS revenue
FROM lake_orders o JOIN source_customers c ON o.customer_id = c.customer_id
WHERE o.status = 'completed'
GROUP BY c.country, c.is_premium
"""


def federated_ad_hoc_sql_job(spark: SparkSession, data_dir: str, sql: str = AD_HOC_SQL,
                             store_root: str | None = None) -> DataFrame:
    """Ad hoc SQL over a lake table (the raw orders copy) and a source table in one session."""
    store = run_store(spark, "federated", store_root)
    store.replace("raw_shop_orders", load(spark, data_dir, "shop_orders"))
    views = {"lake_orders": store.read("raw_shop_orders"),
             "source_customers": load(spark, data_dir, "customers")}
    return sync.federated_sql(spark, views, sql)
