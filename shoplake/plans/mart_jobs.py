"""Entry points for the marts and reports: each takes (spark, data_dir) and returns a DataFrame.

Jobs whose purpose is to publish a table write it to a table store and return the table as
read back, so the result is what downstream readers see and the lineage is cut at the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake import DEFAULT_AS_OF
from shoplake.plans import marts, reports
from shoplake.plans.context import Sources, run_store


def _c360(src: Sources, as_of) -> DataFrame:
    return marts.customer_360(src["customers"], src["shop_orders"], src["payments"],
                              src["support_tickets"], src["web_events"], as_of)


def customer_behavior_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer with events: counts of the four tracked event types and checkout rate."""
    return marts.customer_behavior(Sources(spark, data_dir)["web_events"], as_of)


def customer_behavior_windowed_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                   days: int = 30) -> DataFrame:
    """Behaviour counts over the trailing window before as_of; ticket events lifetime."""
    return marts.customer_behavior_windowed(Sources(spark, data_dir)["web_events"], as_of, days)


def product_performance_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every product with line count, units sold and revenue; zeros if unsold."""
    src = Sources(spark, data_dir)
    return marts.product_performance(src["products"], src["order_items"], as_of)


def product_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source database's product view with exact decimal revenue; NULL sums if unsold."""
    src = Sources(spark, data_dir)
    return marts.product_sales(src["products"], src["order_items"])


def order_stats_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer order metrics: count, lifetime value, mean order, recency, return rate."""
    return marts.order_stats(Sources(spark, data_dir)["shop_orders"], as_of)


def payment_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, captured payments on their orders."""
    src = Sources(spark, data_dir)
    return marts.payment_stats(src["payments"], src["shop_orders"])


def ticket_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, all support tickets."""
    return marts.ticket_stats(Sources(spark, data_dir)["support_tickets"])


def churn_labels_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn label per customer: recency over 35 days, two or more tickets, or 30% returns."""
    src = Sources(spark, data_dir)
    return marts.churn_labels(src["customers"], src["shop_orders"], src["support_tickets"], as_of)


def customer_360_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     store_root: str | None = None) -> DataFrame:
    """Build customer_360 and publish it as a table; returns the published table."""
    store = run_store(spark, "customer_360", store_root)
    store.replace("customer_360", _c360(Sources(spark, data_dir), as_of))
    return store.read("customer_360")


def churn_training_dataset_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                               store_root: str | None = None) -> DataFrame:
    """Publish the model's training rows (key, eight features, label, snapshot time)."""
    store = run_store(spark, "churn_training", store_root)
    store.replace("churn_training_dataset",
                  marts.churn_training_dataset(_c360(Sources(spark, data_dir), as_of)))
    return store.read("churn_training_dataset")


def customer_360_lab_job(spark: SparkSession, data_dir: str, snapshot_date: str = "2024-07-01"
                         ) -> DataFrame:
    """customer_360 without the payment metric, pinned to a snapshot date's midnight."""
    src = Sources(spark, data_dir)
    return marts.customer_360(src["customers"], src["shop_orders"], None, src["support_tickets"],
                              src["web_events"], f"{snapshot_date} 00:00:00")


def customer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analyst customer view, aggregated before joining (no fan-out)."""
    src = Sources(spark, data_dir)
    return marts.customer_summary(src["customers"], src["shop_orders"], src["web_events"])


def customer_summary_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analyst customer view as the source database computes it (join fan-out)."""
    src = Sources(spark, data_dir)
    return marts.customer_summary(src["customers"], src["shop_orders"], src["web_events"],
                                  fanout=True)


def order_ops_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its payment and shipment statuses, one row per pair."""
    src = Sources(spark, data_dir)
    return marts.order_ops_overview(src["shop_orders"], src["payments"], src["shipments"])


def order_status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and exact total amount per status."""
    return reports.order_status_summary(Sources(spark, data_dir)["shop_orders"])


def ltv_by_country_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers and mean lifetime value per country, highest mean first."""
    return reports.ltv_by_country(_c360(Sources(spark, data_dir), as_of))


def ltv_by_country_rounded_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
                               ) -> DataFrame:
    """Customers and mean lifetime value per country, rounded to cents, highest first."""
    return reports.ltv_by_country_rounded(_c360(Sources(spark, data_dir), as_of))


def label_distribution_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows per churn class in the training set."""
    training = marts.churn_training_dataset(_c360(Sources(spark, data_dir), as_of))
    return reports.label_distribution(training)


def top_customers_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 10
                      ) -> DataFrame:
    """The customers with the highest lifetime value, with their churn label."""
    return reports.top_customers(_c360(Sources(spark, data_dir), as_of), k)


def top_products_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 10
                     ) -> DataFrame:
    """The products with the highest revenue."""
    src = Sources(spark, data_dir)
    return reports.top_products(marts.product_performance(src["products"], src["order_items"],
                                                          as_of), k)


def top_orders_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The largest order rows of the operations overview with their statuses."""
    src = Sources(spark, data_dir)
    overview = marts.order_ops_overview(src["shop_orders"], src["payments"], src["shipments"])
    return reports.top_orders(overview, k)


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row count per source table."""
    from shoplake.sources.schemas import OPERATIONAL_TABLES
    src = Sources(spark, data_dir)
    return reports.table_row_counts({name: src[name] for name in OPERATIONAL_TABLES})


def preview_rows_job(spark: SparkSession, data_dir: str, table: str = "customers", n: int = 5
                     ) -> DataFrame:
    """The first rows of a source table in key order, ranked."""
    from shoplake.sources.schemas import PRIMARY_KEYS
    return reports.preview_rows(Sources(spark, data_dir)[table], PRIMARY_KEYS[table], n)


def latest_event_per_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest web event of each customer."""
    return reports.latest_event_per_customer(Sources(spark, data_dir)["web_events"])
