"""Feature views: publishing snapshots, backfilling history, point-in-time training frames,
the online latest-value table, and engineered or scaled model inputs.

A feature source is a Parquet folder partitioned by ``snapshot_date``. Publishing overwrites only
the partition of the snapshot being written (dynamic partition overwrite), so history is kept
and a rerun for the same date leaves the same contents.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import (as_of_lit, count_where, log1p_or_null, ratio,
                                        recency_bucket)
from shoplake.operators.asof import point_in_time_join, time_span, within_reach
from shoplake.plans import marts


@dataclass(frozen=True)
class FeatureView:
    """A named set of features about one entity key, with the TTL a reader may look back."""
    name: str
    key: str
    ttl_days: int
    features: tuple


CUSTOMER_STATS = FeatureView(
    "customer_stats", "customer_id", 30,
    ("age", "country", "is_premium", "total_orders", "lifetime_value", "days_since_last_order",
     "avg_order_value"))
CUSTOMER_BEHAVIOR = FeatureView(
    "customer_behavior", "customer_id", 14,
    ("page_views_30d", "add_to_cart_30d", "support_tickets", "checkout_rate"))
CUSTOMER_BEHAVIOR_LAB = FeatureView(
    "customer_behavior_lab", "customer_id", 30,
    ("page_views_30d", "support_tickets", "return_rate"))
PRODUCT_STATS = FeatureView(
    "product_stats", "product_id", 7,
    ("category", "unit_price", "times_ordered", "units_sold", "revenue", "stock_qty"))

# Default snapshot dates of the weekly feature history.
HISTORY_DATES = ["2024-06-03", "2024-06-10", "2024-06-17", "2024-06-24", "2024-07-01"]


def customer_stats_features(c360: DataFrame) -> DataFrame:
    return c360.select("customer_id", "event_timestamp", F.col("age").cast("bigint").alias("age"),
                       "country", "is_premium", "total_orders", "lifetime_value",
                       F.col("days_since_last_order").cast("bigint")
                       .alias("days_since_last_order"),
                       "avg_order_value")


def customer_behavior_features(behavior: DataFrame) -> DataFrame:
    return behavior.select("customer_id", "event_timestamp", "page_views_30d", "add_to_cart_30d",
                           "support_tickets", "checkout_rate")


def product_stats_features(performance: DataFrame) -> DataFrame:
    return performance.select("product_id", "event_timestamp", "category", "unit_price",
                              "times_ordered", "units_sold", "revenue",
                              F.col("stock_qty").cast("bigint").alias("stock_qty"))


def publish_snapshot(df: DataFrame, path: str) -> None:
    """Write a feature snapshot into ``path``, replacing only its own snapshot_date partition."""
    (df.withColumn("snapshot_date", F.to_date("event_timestamp"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(path))


def inputs_known_at(orders: DataFrame, tickets: DataFrame, events: DataFrame, as_of
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Only rows dated at or before ``as_of``: the inputs a snapshot at that time could see."""
    t = as_of_lit(as_of)
    return (orders.where(F.col("order_date") <= t), tickets.where(F.col("created_at") <= t),
            events.where(F.col("event_ts") <= t))


def customer_history_snapshot(customers, orders, payments, tickets, events, as_of) -> DataFrame:
    """customer_stats columns plus behaviour page views and ticket events, as known at as_of."""
    o, t, e = inputs_known_at(orders, tickets, events, as_of)
    c360 = marts.customer_360(customers, o, payments, t, e, as_of)
    behavior = marts.customer_behavior(e, as_of).select(
        "customer_id", F.col("support_tickets").alias("behavior_support_tickets"))
    return (c360.select("customer_id", "event_timestamp",
                        F.col("age").cast("bigint").alias("age"), "country", "is_premium",
                        "total_orders", "lifetime_value",
                        F.col("days_since_last_order").cast("bigint")
                        .alias("days_since_last_order"),
                        "avg_order_value", "page_views_30d")
            .join(behavior, "customer_id", "left")
            .select("customer_id", "event_timestamp", "age", "country", "is_premium",
                    "total_orders", "lifetime_value", "days_since_last_order", "avg_order_value",
                    "page_views_30d",
                    F.coalesce("behavior_support_tickets", F.lit(0)).cast("bigint")
                    .alias("behavior_support_tickets")))


def _snapshot_index(ts, dates: list[str]):
    """Index of the first snapshot date at or after ``ts`` (NULL when after the last one)."""
    expr = F.lit(None).cast("int")
    for i in reversed(range(len(dates))):
        expr = F.when(ts <= as_of_lit(f"{dates[i]} 00:00:00"), F.lit(i)).otherwise(expr)
    return expr


def customer_stats_history(customers, orders, payments, tickets, events,
                           dates=HISTORY_DATES) -> DataFrame:
    """Snapshots at several dates, each computed only from data known at that date.

    All the snapshot metrics are additive over time (counts and sums) or a running maximum
    (last order date), so each order and event is assigned once to the first snapshot that can
    see it, reduced per (customer, snapshot) in one pass, and accumulated over the snapshots of
    each customer with a short window. Work grows with the data, not with data x snapshots.
    ``payments`` and ``tickets`` are accepted for symmetry with customer_360; the published
    columns do not depend on them.
    """
    dates = sorted(dates)
    completed = F.col("status") == "completed"
    per_order = (orders.where(F.col("customer_id").isNotNull())
                 .withColumn("_i", _snapshot_index(F.col("order_date"), dates))
                 .where(F.col("_i").isNotNull())
                 .groupBy("customer_id", "_i")
                 .agg(F.count(F.lit(1)).alias("n_orders"),
                      F.sum(F.when(completed, F.col("total_amount"))).alias("completed_sum"),
                      F.count(F.when(completed, F.col("total_amount"))).alias("completed_n"),
                      F.max("order_date").alias("last_order")))
    per_event = (marts.distinct_events(events, "event_ts")
                 .where(F.col("customer_id").isNotNull())
                 .withColumn("_i", _snapshot_index(F.col("event_ts"), dates))
                 .where(F.col("_i").isNotNull())
                 .groupBy("customer_id", "_i")
                 .agg(count_where(F.col("code") == marts.EVENT_CODES["page_view"])
                      .alias("page_views"),
                      count_where(F.col("code") == marts.EVENT_CODES["support_ticket"])
                      .alias("ticket_events"),
                      F.count(F.lit(1)).alias("n_events")))
    snapshot_days = F.array(*[F.lit(i) for i in range(len(dates))])
    grid = customers.select("customer_id", "age", "country", "is_premium",
                            F.explode(snapshot_days).alias("_i"))
    cells = (grid.join(per_order, ["customer_id", "_i"], "left")
             .join(per_event, ["customer_id", "_i"], "left"))
    upto = Window.partitionBy("customer_id").orderBy("_i").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total_orders = F.coalesce(F.sum("n_orders").over(upto), F.lit(0))
    spent = F.sum("completed_sum").over(upto)
    spent_n = F.sum("completed_n").over(upto)
    last_order = F.max("last_order").over(upto)
    event_ts = F.element_at(F.array(*[as_of_lit(f"{d} 00:00:00") for d in dates]),
                            F.col("_i") + 1)
    days = F.datediff(F.to_date(event_ts), F.to_date(last_order))
    return cells.select(
        "customer_id", event_ts.alias("event_timestamp"),
        F.col("age").cast("bigint").alias("age"), "country", "is_premium",
        total_orders.cast("bigint").alias("total_orders"),
        F.coalesce(spent.cast("double"), F.lit(0.0)).alias("lifetime_value"),
        F.coalesce(days, F.lit(marts.NO_ORDER_RECENCY)).cast("bigint")
        .alias("days_since_last_order"),
        F.coalesce(ratio(spent, spent_n, when_zero=None), F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(F.sum("page_views").over(upto), F.lit(0)).cast("bigint")
        .alias("page_views_30d"),
        F.coalesce(F.sum("ticket_events").over(upto), F.lit(0)).cast("bigint")
        .alias("behavior_support_tickets"))


def engineer_customer_features(c360: DataFrame) -> DataFrame:
    """Log-scaled lifetime value and order count, and a recency bucket."""
    return c360.select("customer_id", "days_since_last_order",
                       log1p_or_null(F.col("lifetime_value")).alias("log_lifetime_value"),
                       log1p_or_null(F.col("total_orders")).alias("log_total_orders"),
                       recency_bucket(F.col("days_since_last_order")).alias("recency_bucket"))


def normalize_features(df: DataFrame, columns: list[str], keep: list[str],
                       method: str = "zscore") -> DataFrame:
    """Scale ``columns`` over the whole table: z-score (population deviation) or min-max.

    Statistics use the non-null values; NULL stays NULL and a constant column gives 0.0.
    One aggregate pass produces two numbers per column; they reach the driver as a single row
    and are applied as literals, so the scaling pass is a plain projection.
    """
    if method not in ("zscore", "minmax"):
        raise ValueError(f"unknown scaling method {method}")
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        if method == "zscore":
            aggs += [F.avg(v).alias(f"a_{c}"), F.stddev_pop(v).alias(f"b_{c}")]
        else:
            aggs += [F.min(v).alias(f"a_{c}"), (F.max(v) - F.min(v)).alias(f"b_{c}")]
    stats = df.agg(*aggs).collect()[0]
    scaled = []
    for c in columns:
        shift, spread = stats[f"a_{c}"], stats[f"b_{c}"]
        v = F.col(c).cast("double")
        if shift is None or spread is None or spread == 0.0 or spread != spread:
            expr = F.when(v.isNotNull(), F.lit(0.0))
        else:
            expr = (v - F.lit(shift)) / F.lit(spread)
        scaled.append(expr.alias(c))
    return df.select(*keep[:1], *scaled, *keep[1:])


def latest_rows(df: DataFrame, key: str) -> DataFrame:
    """The row with the latest event_timestamp per key (reduced map-side, not a window)."""
    value = F.struct(*[F.col(c) for c in df.columns if c != key])
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(value, F.col("event_timestamp")).alias("r"))
            .select(key, "r.*"))


def materialize_window(snapshots: DataFrame, start, end, first: bool) -> DataFrame:
    """Snapshot rows a materialization run folds in: start < event_timestamp <= end (the first
    run also takes rows exactly at start). Only the partitions of those days are read."""
    days = F.col("snapshot_date").between(F.lit(str(start)[:10]).cast("date"),
                                          F.lit(str(end)[:10]).cast("date"))
    ts = F.col("event_timestamp")
    lower = ts >= as_of_lit(start) if first else ts > as_of_lit(start)
    return snapshots.where(days & lower & (ts <= as_of_lit(end)))


def fold_into_online(online: DataFrame | None, new_rows: DataFrame, key: str) -> DataFrame:
    """The online table after folding in new rows: latest row per key over both."""
    both = new_rows if online is None else online.unionByName(new_rows)
    return latest_rows(both, key)


def historical_features(entities: DataFrame, snapshots: DataFrame,
                        views: list[tuple[int, list[str], dict]], key: str, entity_ts: str
                        ) -> DataFrame:
    """One point-in-time join per view, each with its own TTL, on the requested columns only.

    ``views`` holds (ttl_days, snapshot columns, {snapshot column: output name}). Snapshots are
    partitioned by snapshot_date; only the dates that the entities can reach are read.
    """
    out, span = entities, time_span(entities, entity_ts)
    for ttl_days, cols, rename in views:
        feats = within_reach(snapshots, "snapshot_date", span, ttl_days * 86400).select(
            key, "event_timestamp", *cols)
        out = point_in_time_join(out, feats, key, entity_ts, "event_timestamp",
                                 ttl_days * 86400, cols)
        for src, dst in rename.items():
            out = out.withColumnRenamed(src, dst)
    return out
