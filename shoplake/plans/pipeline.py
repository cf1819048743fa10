"""The daily job end to end, and the quality assets it produces.

One plain function calls the steps in order: sync, gate, staging, marts, data tests, feature
publishing, training and scoring, online materialization and quality. Every step writes through
the run's table store, so rerunning after a stop at any step rebuilds the same tables.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import DEFAULT_AS_OF
from shoplake.plans import features as fs
from shoplake.plans import marts
from shoplake.plans import quality_jobs as qj
from shoplake.plans.context import Sources, run_store
from shoplake.plans.drift_jobs import drift_report, split_reference_current
from shoplake.plans.feature_jobs import STATS_COLUMNS
from shoplake.plans.model_jobs import churn_model_training_job, scored_set
from shoplake.plans.staging import STAGING_MODELS, staged_sources
from shoplake.plans.sync_jobs import build_staging
from shoplake.session import run_concurrently
from shoplake.sources import sync
from shoplake.sources.schemas import OPERATIONAL_TABLES
from shoplake.sources.tables import TableStore

SUITES = {"customer_360_suite": "customer_360", "churn_training_suite": "churn_training_dataset"}


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("output_name"), "row_count")


def ensure_marts(spark: SparkSession, data_dir: str, store: TableStore, as_of) -> None:
    if not store.exists("churn_training_dataset", str(as_of)):
        qj.build_marts(store, Sources(spark, data_dir), as_of)


def quality_assets(spark: SparkSession, store: TableStore, out_dir: str) -> DataFrame:
    """Both expectation suites (stored), CSV snapshots of both tables, and the drift report of
    the scored set (stored). Returns the suite results. The independent parts run as
    concurrent Spark jobs."""
    run = uuid.uuid4().hex[:12]

    def suite_task(suite, table):
        df = store.read(table)
        # Each run exports into a folder of its own, so a rerun never meets a half-written one.
        sync.write_csv(df, f"{out_dir}/csv/{table}/run-{run}")
        result = qj.run_expectation_suite(df)
        qj.store_suite_result(result, suite, store)
        return result.select(F.lit(suite).alias("suite"), "*")

    def drift_task():
        scored = split_reference_current(store.read("scored_set"))
        ref = scored.where(F.col("part") == "reference")
        cur = scored.where(F.col("part") == "current")
        store.replace("scored_drift_report",
                      drift_report(spark, ref, cur, [*marts.MODEL_FEATURES, "churn_label",
                                                     "prediction"]))

    tasks = [lambda s=s, t=t: suite_task(s, t) for s, t in SUITES.items()]
    if store.exists("scored_set"):
        tasks.append(drift_task)
    results = run_concurrently(tasks)[:len(SUITES)]
    return reduce(DataFrame.unionByName, results)


def quality_assets_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       store_root: str | None = None) -> DataFrame:
    """Expectation suites on customer_360 and the training set, CSV snapshots, drift report."""
    store = run_store(spark, "quality_assets", store_root)
    ensure_marts(spark, data_dir, store, as_of)
    scored_set(spark, data_dir, store, as_of)
    return quality_assets(spark, store, store.root)


def daily_run(spark: SparkSession, data_dir: str, store: TableStore, as_of=DEFAULT_AS_OF
              ) -> DataFrame:
    """Run the daily job; returns one row per output with its row count."""
    counts = []
    # 1. Sync the sources into the raw layer, then gate on the raw namespace.
    sync.full_sync(spark, data_dir, store)
    sync.enforce_gate(sync.missing_tables(spark, sync.raw_tables_present(store)))
    counts += [_count(store.read(sync.raw_name(t)), sync.raw_name(t)) for t in OPERATIONAL_TABLES]
    # 2. Staging from the raw copies.
    build_staging(store)
    staging_of = {"customers": "stg_customers", "products": "stg_products",
                  "shop_orders": "stg_orders", "order_items": "stg_order_items",
                  "web_events": "stg_events", "payments": "stg_payments",
                  "shipments": "stg_shipments", "support_tickets": "stg_support_tickets"}
    counts += [_count(store.read(staging_of[t]), f"stg_{t}") for t in OPERATIONAL_TABLES]
    # 3. Marts from staging, then the data tests gate the rest.
    qj.build_marts(store, staged_sources({m: store.read(m) for m in STAGING_MODELS}), as_of)
    tests = qj.run_data_tests(store.read("customer_360"))
    failed = tests.where(F.col("status") == "fail").collect()
    if failed:
        raise qj.QualityFailure(f"mart tests failed: {[r.test_name for r in failed]}", failed)
    for name in ["customer_behavior", "product_performance", "customer_360",
                 "churn_training_dataset"]:
        counts.append(_count(store.read(name), name))
    # 4. Feature sources for this snapshot, from the marts just written.
    feature_root = f"{store.root}/feature_sources"
    sources = {"customer_stats": fs.customer_stats_features(store.read("customer_360")),
               "customer_behavior": fs.customer_behavior_features(store.read("customer_behavior")),
               "product_stats": fs.product_stats_features(store.read("product_performance"))}
    run_concurrently([lambda v=v, df=df: fs.publish_snapshot(df, f"{feature_root}/{v}")
                      for v, df in sources.items()])
    views = {}
    day = str(as_of)[:10]
    for view in sources:
        views[view] = spark.read.parquet(f"{feature_root}/{view}").where(
            F.col("snapshot_date") == F.lit(day).cast("date")).drop("snapshot_date")
        counts.append(_count(views[view], f"feature_{view}"))
    # 5. Train, score every customer, evaluate and record the metrics (table training_run).
    churn_model_training_job(spark, data_dir, as_of, store.root)
    counts.append(_count(store.read("scored_set"), "scored_set"))
    # 6. Materialize this snapshot into the online table.
    snapshot = views["customer_stats"].select(*STATS_COLUMNS)
    online = (store.read("online_customer_stats") if store.exists("online_customer_stats")
              else None)
    store.replace("online_customer_stats", fs.fold_into_online(online, snapshot, "customer_id"),
                  cursor=str(as_of))
    counts.append(_count(store.read("online_customer_stats"), "online_customer_stats"))
    # 7. Quality: suites, CSV snapshots, drift report of the scored set.
    suites = quality_assets(spark, store, store.root)
    counts.append(_count(suites, "suite_results"))
    return reduce(DataFrame.unionByName, counts)


def daily_retail_run_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         store_root: str | None = None) -> DataFrame:
    """The whole daily job; one row per output with its row count."""
    store = run_store(spark, "daily", store_root)
    result = daily_run(spark, data_dir, store, as_of)
    store.replace("run_report", result)
    return store.read("run_report")
