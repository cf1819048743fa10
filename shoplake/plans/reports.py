"""Reports and previews over sources and marts.

Top-k reports sort with a total order (ties broken by key, NULLs last) and take k rows, which
Spark runs as a per-partition top-k followed by a k-row merge instead of a full sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked_top(df: DataFrame, order: list, k: int, columns: list[str]) -> DataFrame:
    """The first k rows in ``order`` with rank 1..k; ``order`` must be a total order."""
    top = df.orderBy(*order).limit(k)
    # The window runs over at most k rows, so one partition is fine here.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *columns)


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Order count and exact total amount per status; NULL status is its own group."""
    return (orders.groupBy("status")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").cast("decimal(20,2)").alias("total_amount")))


def ltv_by_country(c360: DataFrame) -> DataFrame:
    """Customers and mean lifetime value per exact country value, highest mean first."""
    return (c360.groupBy("country")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("lifetime_value").alias("avg_lifetime_value"))
            .orderBy(F.col("avg_lifetime_value").desc(), F.col("country").asc_nulls_last()))


def ltv_by_country_rounded(c360: DataFrame) -> DataFrame:
    """Customers and mean lifetime value per country, exactly rounded to cents, highest first."""
    cents = (F.col("lifetime_value").cast("decimal(20,2)") * 100).cast("long")
    return (c360.groupBy("country").agg(F.count(F.lit(1)).alias("customers"),
                                        F.sum(cents).alias("cents"))
            .selectExpr("country", "customers", "sign(cents) * ((2 * abs(cents) + customers) "
                        "div (2 * customers)) / 100 as avg_ltv")
            .orderBy(F.col("avg_ltv").desc(), F.col("country").asc_nulls_last()))


def label_distribution(training: DataFrame, label: str = "churn_label") -> DataFrame:
    return training.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def top_customers(c360: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("lifetime_value").desc_nulls_last(), F.col("customer_id").asc()]
    return _ranked_top(c360, order, k, ["customer_id", "first_name", "last_name", "country",
                                        "lifetime_value", "total_orders",
                                        "days_since_last_order", "churn_label"])


def top_products(performance: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    return _ranked_top(performance, order, k, ["product_id", "name", "category", "unit_price",
                                               "stock_qty", "times_ordered", "units_sold",
                                               "revenue"])


def top_orders(overview: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_amount").desc_nulls_last(), F.col("order_id").asc_nulls_last(),
             F.col("payment_status").asc_nulls_last(), F.col("shipment_status").asc_nulls_last(),
             F.col("order_status").asc_nulls_last()]
    return _ranked_top(overview, order, k, ["order_id", "order_status", "payment_status",
                                            "shipment_status", "total_amount"])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, stacked into one result (one scan per table)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def preview_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The n rows with the smallest key, with rank 1..n."""
    return _ranked_top(df, [F.col(key).asc_nulls_last()], n, df.columns)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key (NULL keys dropped).

    Runs as an aggregate (max_by over a struct) rather than a window, so it is reduced on the
    map side: a key holding a large share of the rows never lands whole in one task.
    """
    value = F.struct(*[F.col(c) for c in df.columns if c not in keys])
    rank_key = F.struct(*[F.col(c) for c in order])
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (df.where(cond).groupBy(*keys)
            .agg(F.max_by(value, rank_key).alias("latest"))
            .select(*keys, "latest.*"))


def latest_event_per_customer(events: DataFrame) -> DataFrame:
    """The newest web event of each customer: greatest event_ts, ties by greatest event_id.

    The newest ones are found on narrow rows; the wide metadata is read for these alone.
    """
    newest = latest_per_key(events.select("customer_id", "event_ts", "event_id"), ["customer_id"],
                            ["event_ts", "event_id"]).select("event_id")
    return (events.join(newest, "event_id", "left_semi").dropDuplicates(["event_id"])
            .select("customer_id", "event_id", "event_type", "event_ts", "metadata"))
