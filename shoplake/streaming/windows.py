"""The 30-day behaviour features, kept current from the event stream.

The stream counts each customer's events per day and appends every count that changed to a folder.
The features of a date are sums over the days before it, so they fall again when a customer stays
away, and an event that arrives late counts for every date it belongs to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import count_where, ratio
from shoplake.plans.marts import BEHAVIOR_COUNTS
from shoplake.streaming.jobs import _run, _use_rocksdb_state, read_stream

COUNTS = [name for name, _ in BEHAVIOR_COUNTS]
FEATURE_DATES = (dt.date(2024, 5, 22), dt.date(2024, 7, 1))


def _append_to(folder: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(folder)
    return append


def stream_daily_behavior(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          available_now: bool = True, files_per_trigger: int | None = None,
                          file_pattern: str | None = None):
    """Count events per customer and day, and append each changed count to ``sink``.

    A day is named by the midnight that ends it, which belongs to it. Events that repeat an
    event_id count once, however late. After a failure a batch may be appended again, in part or
    whole; the counts in it are the same, so ``daily_behavior`` reads the same table.
    """
    _use_rocksdb_state(spark)
    events = read_stream(spark, source, "web_events", files_per_trigger, file_pattern)
    until = F.date_add(F.to_date(F.col("event_ts") - F.expr("INTERVAL '0.000001' SECOND")), 1)
    counts = (events.where("customer_id IS NOT NULL AND event_ts IS NOT NULL")
              .select("event_id", "customer_id", "event_type", until.alias("until"))
              .dropDuplicates(["event_id"]).groupBy("customer_id", "until")
              .agg(*[count_where(F.col("event_type") == F.lit(kind)).alias(name)
                     for name, kind in BEHAVIOR_COUNTS]))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_append_to(sink)))
    return _run(writer, available_now)


def daily_behavior(spark: SparkSession, sink: str) -> DataFrame:
    """(customer_id, until, counts). Counts only grow, so the largest one is the newest."""
    return (spark.read.parquet(sink).groupBy("customer_id", "until")
            .agg(*[F.max(name).alias(name) for name in COUNTS]))


def behavior_at(daily: DataFrame, dates: tuple[dt.date, ...] = FEATURE_DATES,
                days: int = 30) -> DataFrame:
    """The behaviour features at the midnight that begins each date.

    Every customer with an event by then has a row. Views, carts and checkouts are those of the
    last ``days`` days, support tickets those of all time.
    """
    date = F.col("date")
    recent = F.col("until") > F.date_sub(date, days)
    sums = [F.sum(F.when(recent, F.col(name)).otherwise(0)).alias(name) for name in COUNTS[:3]]
    ended = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: d >= F.col("until"))
    return (daily.withColumn("date", F.explode(ended)).groupBy("customer_id", "date")
            .agg(*sums, F.sum("support_tickets").alias("support_tickets"))
            .select("customer_id", date.cast("timestamp_ntz").alias("event_timestamp"), *COUNTS,
                    ratio(F.col("checkout_events_30d"), F.col("add_to_cart_30d"))
                    .alias("checkout_rate")))


def publish_behavior(features: DataFrame, folder: str) -> DataFrame:
    """Write the features with one partition for each date, and read them back."""
    (features.withColumn("feature_date", F.to_date("event_timestamp"))
     .write.partitionBy("feature_date").parquet(folder))
    return features.sparkSession.read.parquet(folder).drop("feature_date")
