"""Entry points for the feature store jobs: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import DEFAULT_AS_OF
from shoplake.operators.asof import point_in_time_join, time_span, within_reach
from shoplake.plans import features as fs
from shoplake.plans import marts
from shoplake.plans.context import Sources, run_store
from shoplake.session import new_run_dir
from shoplake.sources.tables import TableStore


def _c360(src: Sources, as_of) -> DataFrame:
    return marts.customer_360(src["customers"], src["shop_orders"], src["payments"],
                              src["support_tickets"], src["web_events"], as_of)


def _snapshot_of(spark: SparkSession, path: str, as_of) -> DataFrame:
    """The rows of one published snapshot, read back (partition pruned by snapshot_date)."""
    day = str(as_of)[:10]
    return (spark.read.parquet(path).where(F.col("snapshot_date") == F.lit(day).cast("date"))
            .drop("snapshot_date"))


def publish_customer_stats(spark, src, root: str, as_of) -> str:
    path = f"{root}/customer_stats"
    fs.publish_snapshot(fs.customer_stats_features(_c360(src, as_of)), path)
    return path


def publish_customer_behavior(spark, src, root: str, as_of) -> str:
    path = f"{root}/customer_behavior"
    fs.publish_snapshot(fs.customer_behavior_features(
        marts.customer_behavior(src["web_events"], as_of)), path)
    return path


def publish_product_stats(spark, src, root: str, as_of) -> str:
    path = f"{root}/product_stats"
    fs.publish_snapshot(fs.product_stats_features(
        marts.product_performance(src["products"], src["order_items"], as_of)), path)
    return path


def customer_stats_features_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                feature_root: str | None = None) -> DataFrame:
    """Publish the customer_stats feature snapshot (TTL 30 days) for as_of."""
    root = feature_root or new_run_dir(spark, "features")
    path = publish_customer_stats(spark, Sources(spark, data_dir), root, as_of)
    return _snapshot_of(spark, path, as_of)


def customer_behavior_features_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                   feature_root: str | None = None) -> DataFrame:
    """Publish the customer_behavior feature snapshot (TTL 14 days) for as_of."""
    root = feature_root or new_run_dir(spark, "features")
    path = publish_customer_behavior(spark, Sources(spark, data_dir), root, as_of)
    return _snapshot_of(spark, path, as_of)


def customer_behavior_lab_features_job(spark: SparkSession, data_dir: str,
                                       snapshot_date: str = "2024-07-01",
                                       feature_root: str | None = None) -> DataFrame:
    """Publish page views, tickets and return rate of every customer (TTL 30 days) for a date."""
    view, src = fs.CUSTOMER_BEHAVIOR_LAB, Sources(spark, data_dir)
    path = f"{feature_root or new_run_dir(spark, 'features')}/{view.name}"
    customers = marts.customer_360(src["customers"], src["shop_orders"], None,
                                   src["support_tickets"], src["web_events"],
                                   f"{snapshot_date} 00:00:00")
    fs.publish_snapshot(customers.select(view.key, "event_timestamp", *view.features), path)
    return _snapshot_of(spark, path, snapshot_date)


def product_stats_features_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                               feature_root: str | None = None) -> DataFrame:
    """Publish the product_stats feature snapshot (TTL 7 days) for as_of."""
    root = feature_root or new_run_dir(spark, "features")
    path = publish_product_stats(spark, Sources(spark, data_dir), root, as_of)
    return _snapshot_of(spark, path, as_of)


def feature_publish_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        feature_root: str | None = None) -> DataFrame:
    """Publish the three feature sources for ``as_of``; one row per view with rows written."""
    root = feature_root or new_run_dir(spark, "features")
    src = Sources(spark, data_dir)
    written = []
    for view, publish in [("customer_stats", publish_customer_stats),
                          ("customer_behavior", publish_customer_behavior),
                          ("product_stats", publish_product_stats)]:
        path = publish(spark, src, root, as_of)
        written.append(_snapshot_of(spark, path, as_of).agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(view).alias("view_name"), "row_count"))
    out = written[0]
    for part in written[1:]:
        out = out.unionByName(part)
    return out


def history_snapshots(spark: SparkSession, src: Sources, store: TableStore,
                      dates=fs.HISTORY_DATES) -> DataFrame:
    """Backfilled weekly snapshots, written once for the same dates and read back by every user."""
    asked = ", ".join(map(str, dates))
    if not store.exists("customer_stats_history", asked):
        hist = fs.customer_stats_history(src["customers"], src["shop_orders"], src["payments"],
                                         src["support_tickets"], src["web_events"], dates)
        store.replace("customer_stats_history",
                      hist.withColumn("snapshot_date", F.to_date("event_timestamp")),
                      note=asked, partition_by=["snapshot_date"])
    return store.read("customer_stats_history")


def customer_stats_history_job(spark: SparkSession, data_dir: str, dates=fs.HISTORY_DATES,
                               store_root: str | None = None) -> DataFrame:
    """Backfill weekly customer feature snapshots, each from data known at its date."""
    store = run_store(spark, "feature_history", store_root)
    return history_snapshots(spark, Sources(spark, data_dir), store, dates).drop("snapshot_date")


def engineer_customer_features_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
                                   ) -> DataFrame:
    """Log-scaled lifetime value and order count, and a recency bucket per customer."""
    return fs.engineer_customer_features(_c360(Sources(spark, data_dir), as_of))


def normalize_features_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Z-scores of the eight model features over the whole training set."""
    store = run_store(spark, "normalize")
    store.replace("training", marts.churn_training_dataset(_c360(Sources(spark, data_dir), as_of)))
    return fs.normalize_features(store.read("training"), marts.MODEL_FEATURES,
                                 ["customer_id", "churn_label"])


def request_last_order_asof_job(spark: SparkSession, data_dir: str, ttl_days: int = 30
                                ) -> DataFrame:
    """Each scoring request with its customer's newest order at or before the request time."""
    src = Sources(spark, data_dir)
    requests = src["score_requests"].select("request_id", "customer_id", "received_at")
    orders = src["shop_orders"].select(
        "customer_id", "order_id", "status", "total_amount", "order_date")
    orders = within_reach(orders, "order_date", time_span(requests, "received_at"),
                          ttl_days * 86400)
    return point_in_time_join(requests, orders, "customer_id", "received_at", "order_date",
                              ttl_days * 86400, ["order_id", "status", "total_amount"],
                              order_cols=["order_id"], feature_ts_alias="order_date")


def historical_features_job(spark: SparkSession, data_dir: str, store_root: str | None = None
                            ) -> DataFrame:
    """Training frame for the scoring requests from two views, each with its own TTL."""
    src = Sources(spark, data_dir)
    store = run_store(spark, "historical_features", store_root)
    snaps = history_snapshots(spark, src, store)
    entities = src["score_requests"].select("request_id", "customer_id", "received_at")
    views = [
        (fs.CUSTOMER_STATS.ttl_days,
         ["total_orders", "lifetime_value", "days_since_last_order", "is_premium"], {}),
        (fs.CUSTOMER_BEHAVIOR.ttl_days, ["behavior_support_tickets", "page_views_30d"],
         {"behavior_support_tickets": "support_tickets"}),
    ]
    return fs.historical_features(entities, snaps, views, "customer_id", "received_at")


# Materialization runs of the online customer_stats table: their end times.
MATERIALIZE_ENDS = ["2024-06-10 00:00:00", "2024-06-24 00:00:00", "2024-07-01 00:00:00"]

STATS_COLUMNS = ["customer_id", "event_timestamp", "age", "country", "is_premium", "total_orders",
                 "lifetime_value", "days_since_last_order", "avg_order_value"]


def materialize_run(store: TableStore, snapshots: DataFrame, end: str,
                    ttl_days: int = fs.CUSTOMER_STATS.ttl_days, table: str = "online_customer_stats"
                    ) -> DataFrame:
    """One incremental run: fold snapshot rows since the last run into the online table.

    The run's start is the end saved by the previous run (or end - TTL for the first). The new
    end is committed together with the table, after the write, so a failed run is simply
    repeated and a repeated run folds the same rows into the same result.
    """
    last = store.last_commit(table)
    first = last is None
    end_ts = dt.datetime.fromisoformat(end)
    if first:
        start = (end_ts - dt.timedelta(days=ttl_days)).isoformat(sep=" ")
    else:
        start = last["cursor"]
        if dt.datetime.fromisoformat(start) >= end_ts:
            return store.read(table)
    new_rows = fs.materialize_window(snapshots, start, end, first).select(*STATS_COLUMNS)
    online = None if first else store.read(table)
    store.replace(table, fs.fold_into_online(online, new_rows, "customer_id"),
                  cursor=end_ts.isoformat(sep=" "))
    return store.read(table)


def materialize_incremental_job(spark: SparkSession, data_dir: str, ends=MATERIALIZE_ENDS,
                                store_root: str | None = None) -> DataFrame:
    """Fold feature snapshots into the online customer_stats table, run by run."""
    store = run_store(spark, "materialize", store_root)
    snaps = history_snapshots(spark, Sources(spark, data_dir), store)
    online = None
    for end in ends:
        online = materialize_run(store, snaps, end)
    return online.select(*STATS_COLUMNS)


def online_features(keys: DataFrame, online: DataFrame, columns: list[str]) -> DataFrame:
    """Latest materialized values for a table of keys; NULL when never materialized."""
    return keys.join(online.select("customer_id", *columns), "customer_id", "left")


def online_features_job(spark: SparkSession, data_dir: str, store_root: str | None = None
                        ) -> DataFrame:
    """Latest materialized customer features for the customers of the scoring requests."""
    store = run_store(spark, "online", store_root)
    src = Sources(spark, data_dir)
    snaps = history_snapshots(spark, src, store)
    for end in MATERIALIZE_ENDS:
        materialize_run(store, snaps, end)
    keys = (src["score_requests"].select("customer_id").where(F.col("customer_id").isNotNull())
            .distinct())
    return online_features(keys, store.read("online_customer_stats"),
                           ["total_orders", "lifetime_value", "days_since_last_order",
                            "is_premium"])


# Length of the stored embeddings.
EMBEDDING_DIM = 64


def vector_top_k_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each stored embedding, its k nearest other embeddings: the online store's vector
    search run as one exact batch job."""
    from shoplake.operators.knn import exact_top_k, valid_vectors
    vectors = valid_vectors(Sources(spark, data_dir)["embeddings"], "vec_id", "embedding",
                            EMBEDDING_DIM)
    return exact_top_k(vectors, k)
