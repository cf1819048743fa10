"""What customers do over time: visits to the shop, and orders in the months after the first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake import DEFAULT_AS_OF
from shoplake.functions.columns import as_of_lit
from shoplake.plans.context import Sources
from shoplake.plans.marts import EVENT_CODES, distinct_events
from shoplake.session import dealt_by

STEPS = {"page_views": "page_view", "add_to_carts": "add_to_cart", "checkouts": "checkout"}


def _visit_number(groups: list[str], begins: str, ended: str, gap: dt.timedelta) -> Column:
    """Numbers the rows of a group by visit: one begins where the row before ended too long ago."""
    in_order = Window.partitionBy(*groups).orderBy(begins, ended)
    waited = F.col(begins) - F.lag(ended).over(in_order) > F.lit(gap)
    return F.sum(F.coalesce(waited, F.lit(False)).cast("int")).over(in_order)


def customer_visits(events: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each customer's visits: runs of events that follow each other within ``gap``.

    Events are first joined to visits day by day, and these then across midnight, so that the
    events of a very active customer spread over as many tasks as they have days. More events make
    more tasks, not larger ones.
    """
    code, count = F.col("code"), events.count()
    rows = (distinct_events(events, "event_ts")
            .where("customer_id IS NOT NULL AND event_ts IS NOT NULL")
            .withColumns({"day": F.to_date("event_ts"), "until": F.col("event_ts")}))
    sums = {"events": F.count(F.lit(1)),
            **{name: F.count_if(code == EVENT_CODES[kind]) for name, kind in STEPS.items()}}
    in_day = (dealt_by(rows, count, "customer_id", "day")
              .select("*", _visit_number(["customer_id", "day"], "event_ts", "until", gap)
                      .alias("part"))
              .groupBy("customer_id", "day", "part")
              .agg(F.min("event_ts").alias("started_at"), F.max("event_ts").alias("ended_at"),
                   *[total.alias(name) for name, total in sums.items()]))
    visits = (dealt_by(in_day, count, "customer_id")
              .select("*", _visit_number(["customer_id"], "started_at", "ended_at", gap)
                      .alias("visit"))
              .groupBy("customer_id", "visit")
              .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                   *[F.sum(name).alias(name) for name in sums]))
    reached = (F.when(F.col("checkouts") > 0, "checkout").when(F.col("add_to_carts") > 0, "cart")
               .when(F.col("page_views") > 0, "page").otherwise("none"))
    return visits.select("customer_id", "started_at", "ended_at", *sums, reached.alias("reached"))


def retention_cohorts(orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For the customers who first ordered in a month, the share that ordered in each later one.

    A customer's orders are reduced to the months they fall in before anything else.
    """
    months = (orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") < as_of_lit(as_of)))
              .groupBy("customer_id")
              .agg(F.collect_set(F.trunc("order_date", "month")).alias("months")))
    buyers = (months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("buyers")))
    # From here on there is one row per pair of months.
    everyone = Window.partitionBy(F.lit(0))
    later = (buyers.withColumn("latest", F.max("month").over(everyone)).where("month = cohort")
             .select("cohort", F.col("buyers").alias("customers"), F.posexplode(F.expr(
                 "sequence(cohort, latest, INTERVAL 1 MONTH)")).alias("months_since", "month")))
    ordered = F.coalesce("buyers", F.lit(0))
    return later.join(buyers, ["cohort", "month"], "left").select(
        "cohort", "months_since", "customers", ordered.alias("buyers"),
        (ordered / F.col("customers")).alias("retention"))


def customer_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's visits and how far each got."""
    return customer_visits(Sources(spark, data_dir)["web_events"])


def retention_cohorts_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each month's new buyers that ordered again, month by month."""
    return retention_cohorts(Sources(spark, data_dir)["shop_orders"], as_of)
