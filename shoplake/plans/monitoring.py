"""Monitoring queries over scraped metric samples (metric, job, instance, ts, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import as_of_lit
from shoplake.operators.asof import micros
from shoplake.plans.context import Sources

SERIES = ["metric", "job", "instance"]


def metric_latest(samples: DataFrame, at) -> DataFrame:
    """Latest non-null value of every series at ``at``, with the series count of its metric.

    The latest sample is an aggregate (max_by), reduced on the map side per series.
    """
    latest = (samples.where(F.col("value").isNotNull() & (F.col("ts") <= as_of_lit(at)))
              .groupBy(*SERIES)
              .agg(F.max("ts").alias("last_ts"),
                   F.max_by("value", "ts").alias("last_value")))
    per_metric = latest.groupBy("metric").agg(F.count(F.lit(1)).alias("series_count"))
    return latest.join(per_metric, "metric").select(*SERIES, "last_ts", "last_value",
                                                    "series_count")


def counter_rate(samples: DataFrame, metric: str, window_seconds: int = 300,
                 bucket_seconds: int = 86400) -> DataFrame:
    """Per-second increase of a counter over a trailing window, one row per sample.

    Consecutive samples contribute their difference, or the later value after a drop (a reset).
    The increase over the samples in [ts - window, ts] is divided by the seconds between the
    first and last of them; no extrapolation. Each series is cut into day-long time buckets
    that also carry the last ``window_seconds`` of the previous bucket as context, so a long
    series is spread over many tasks while every window still sees all its samples.
    """
    window_us = window_seconds * 1_000_000
    bucket_us = bucket_seconds * 1_000_000
    rows = (samples.where((F.col("metric") == metric) & F.col("value").isNotNull())
            .select("job", "instance", "ts", "value", micros(F.col("ts")).alias("_t")))
    bucket = F.floor(F.col("_t") / F.lit(bucket_us))
    native = rows.withColumn("_b", bucket).withColumn("_native", F.lit(True))
    context = (rows.where(F.col("_t") - bucket * F.lit(bucket_us) >= F.lit(bucket_us - window_us))
               .withColumn("_b", bucket + 1).withColumn("_native", F.lit(False)))
    both = native.unionByName(context)
    ordered = Window.partitionBy("job", "instance", "_b").orderBy("_t")
    prev = F.lag("value").over(ordered)
    step = F.when(prev.isNull(), F.lit(None).cast("double")) \
        .when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value"))
    frame = ordered.rangeBetween(-window_us, 0)
    scanned = (both.withColumn("_d", step)
               .withColumn("_sum", F.sum("_d").over(frame))
               .withColumn("_first_d", F.first("_d").over(frame))
               .withColumn("_first_t", F.min("_t").over(frame))
               .withColumn("_n", F.count(F.lit(1)).over(frame)))
    increase = F.coalesce(F.col("_sum"), F.lit(0.0)) - F.coalesce(F.col("_first_d"), F.lit(0.0))
    seconds = (F.col("_t") - F.col("_first_t")) / F.lit(1_000_000.0)
    return scanned.where("_native").select(
        "job", "instance", "ts",
        F.when(F.col("_n") >= 2, F.try_divide(increase, seconds)).alias("rate"))


def metric_latest_job(spark: SparkSession, data_dir: str, at="2024-07-15 00:00:00"
                      ) -> DataFrame:
    """Latest non-null value of every monitoring series at a time, with series per metric."""
    return metric_latest(Sources(spark, data_dir)["metric_samples"], at)


def counter_rate_job(spark: SparkSession, data_dir: str, metric: str = "scorer_requests_total",
                     window_seconds: int = 300) -> DataFrame:
    """Per-second request rate of each counter series over a trailing window, resets handled."""
    return counter_rate(Sources(spark, data_dir)["metric_samples"], metric, window_seconds)


def targets_up(samples: DataFrame, at, metric: str = "target_up") -> DataFrame:
    """Per job, the scrape targets known at ``at`` and how many are up (latest value 1).

    The dashboard's target count: the latest non-null sample of every target series, then one
    aggregate per job.
    """
    latest = metric_latest(samples.where(F.col("metric") == metric), at)
    return latest.groupBy("job").agg(
        F.count(F.lit(1)).alias("targets"),
        F.count_if(F.col("last_value") == 1.0).alias("up"))


def targets_up_job(spark: SparkSession, data_dir: str, at="2024-07-15 00:00:00") -> DataFrame:
    """Per job, the scrape targets known at a time and how many are up."""
    return targets_up(Sources(spark, data_dir)["metric_samples"], at)


def _rises(samples: DataFrame) -> DataFrame:
    """(job, day, metric, rise): by how much each series of a counter rose on each day.

    The samples of a series are compared day by day, so that a long series spreads over many
    tasks; then each day's first one is compared with the last of the day before it.
    """
    def step(value, before):
        return F.when(value >= before, value - before).when(before.isNotNull(), value).otherwise(0.0)
    in_day = Window.partitionBy(*SERIES, "day").orderBy("ts")
    days = (samples.withColumn("rise", step(F.col("value"), F.lag("value").over(in_day)))
            .groupBy(*SERIES, "day").agg(F.sum("rise").alias("rise"),
                                         F.min_by("value", "ts").alias("first"),
                                         F.max_by("value", "ts").alias("last")))
    last = F.lag("last").over(Window.partitionBy(*SERIES).orderBy("day"))
    return days.select("job", "day", "metric", (F.col("rise") + step(F.col("first"), last)).alias("rise"))


def scoring_service_report(samples: DataFrame) -> DataFrame:
    """Requests, errors, latency and availability of each service and day.

    A counter that drops was reset, so its new value counts as the rise. Quantiles are exact.
    """
    value = F.col("value")
    known = samples.where(value.isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf"))
                          ).withColumn("day", F.to_date("ts"))
    counters = {"requests": "scorer_requests_total", "errors": "scorer_errors_total"}
    rises = _rises(known.where(F.col("metric").isin(*counters.values()))).groupBy("job", "day").agg(
        *[F.sum(F.when(F.col("metric") == metric, F.col("rise"))).alias(name)
          for name, metric in counters.items()])
    latency = F.when(F.col("metric") == "scorer_latency_seconds", value)
    gauges = known.where("metric IN ('scorer_latency_seconds', 'target_up')").groupBy("job", "day").agg(
        F.percentile(latency, [0.5, 0.95]).alias("latency"),
        F.avg(F.when(F.col("metric") == "target_up", (value == 1).cast("int"))).alias("up_share"))
    requests, errors = (F.coalesce(name, F.lit(0.0)) for name in counters)
    return rises.join(gauges, ["job", "day"], "full").select(
        "job", "day", requests.alias("requests"), errors.alias("errors"),
        F.try_divide(errors, requests).alias("error_share"), F.col("latency")[0].alias("latency_p50"),
        F.col("latency")[1].alias("latency_p95"), "up_share")


def scoring_service_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report of each scoring service."""
    return scoring_service_report(Sources(spark, data_dir)["metric_samples"])
