"""Sales per day and country, kept current while orders still change after their snapshot.

The sales folder holds one row per day and batch of changes that touched the day, with the day's
countries in it. A batch adds rows for the days whose orders it changes and leaves the rest alone;
the newest row of a day counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import count_where
from shoplake.plans.context import Sources
from shoplake.session import new_run_dir
from shoplake.sources.sync import apply_changes, cdc_state, current_orders, latest_changes

MONEY = "decimal(20,2)"


def sales_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_day, country, orders, returned_orders, sales); only completed orders are sales."""
    completed = F.when(F.col("status") == "completed", F.col("total_amount"))
    # Orders are reduced to one row per customer and day before they meet the customers.
    per_customer = (orders.groupBy("customer_id", F.to_date("order_date").alias("order_day"))
                    .agg(F.count(F.lit(1)).alias("orders"),
                         count_where(F.col("status") == "returned").alias("returned_orders"),
                         F.sum(completed).alias("sales")))
    return (per_customer.join(customers.select("customer_id", "country"), "customer_id", "left")
            .groupBy("order_day", "country")
            .agg(F.sum("orders").alias("orders"), F.sum("returned_orders").alias("returned_orders"),
                 F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY).alias("sales")))


def _add_days(folder: str, days: DataFrame, sales: DataFrame, batch: int) -> None:
    """Append a row for each of ``days``; a day without orders gets one without countries."""
    countries = sales.groupBy("order_day").agg(F.collect_list(
        F.struct("country", "orders", "returned_orders", "sales")).alias("countries"))
    same_day = F.col("order_day").eqNullSafe(F.col("day"))
    (days.select(F.col("order_day").alias("day")).join(countries, same_day, "left")
     .select(F.col("day").alias("order_day"), "countries", F.lit(batch).alias("batch"))
     .write.mode("append").parquet(f"{folder}/sales"))


def start_sales(folder: str, orders: DataFrame, customers: DataFrame) -> None:
    """Begin a sales folder with the synced snapshot of the orders."""
    _add_days(folder, orders.select(F.to_date("order_date").alias("order_day")).distinct(),
              sales_by_country(orders, customers), 0)
    cdc_state(orders).limit(0).write.parquet(f"{folder}/applied")


def add_changes(folder: str, orders: DataFrame, customers: DataFrame, changes: DataFrame) -> None:
    """Apply a batch of the order change log to the sales folder.

    Only changes newer than those applied to the same order count, so batches can come in any
    order and more than once. What was applied is noted last: a batch that was interrupted is
    simply applied again.
    """
    spark = orders.sparkSession
    applied = spark.read.parquet(f"{folder}/applied")
    before = latest_changes(cdc_state(orders).unionByName(applied), "order_id", "_seq")
    after = apply_changes(before, changes)
    old = before.select("order_id", F.col("_seq").alias("old_seq"),
                        F.col("order_date").alias("old_date"))
    path = new_run_dir(spark, "order_changes")
    (after.where("_seq >= 0").join(old, "order_id", "left")
     .where("old_seq IS NULL OR old_seq < _seq").write.parquet(path))
    news = spark.read.parquet(path)
    days = news.select(F.explode(F.array(F.to_date("order_date"), F.to_date("old_date")))
                       .alias("order_day")).distinct()
    day = F.to_date("order_date")
    touched = current_orders(after).join(days, day.eqNullSafe(days.order_day), "left_semi")
    batch = spark.read.parquet(f"{folder}/sales").agg(F.max("batch")).first()[0] or 0
    _add_days(folder, days, sales_by_country(touched, customers), batch + 1)
    news.select(applied.columns).write.mode("append").parquet(f"{folder}/applied")


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table: each day as its newest batch left it."""
    newest = (spark.read.parquet(f"{folder}/sales").groupBy("order_day")
              .agg(F.max_by(F.struct("countries"), "batch").alias("newest")))
    return newest.select("order_day", F.explode("newest.countries").alias("c")).select(
        "order_day", "c.*")


def daily_sales_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Sales per day and country after the whole change log."""
    src, folder = Sources(spark, data_dir), folder or new_run_dir(spark, "daily_sales")
    start_sales(folder, src["shop_orders"], src["customers"])
    add_changes(folder, src["shop_orders"], src["customers"], src["order_changes"])
    return read_sales(spark, folder)
