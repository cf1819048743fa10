"""Profiles of trailing weeks, put together from one stored summary per day and column.

A summary holds exact counts, extremes and sums, and two mergeable sketches: one for quantiles and
one for distinct values. A profile reads the summaries alone, so following a year of weeks costs one
pass over the rows and a few summaries a day. With ``QUANTILE_SIZE`` the rank of a quantile is off
by less than 0.01 of the rows, and distinct counts by less than 10%, also after merging.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUANTILE_SIZE = 1000  # items a quantile sketch keeps on its largest level
DISTINCT_BITS = 12
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def store_summaries(rows: DataFrame, time_col: str, columns: list[str], folder: str,
                    days: list[dt.date] | None = None) -> None:
    """Add a summary of each day and column to ``folder``; ``days`` limits it to those to renew.

    ``rows`` must hold all rows of these days, as a later summary replaces the earlier one.
    NULL and NaN count as missing.
    """
    day = F.to_date(time_col)
    if days is not None:
        rows = rows.where(day.isin(days))
    values = F.array(*[F.struct(F.lit(c).alias("column"),
                                F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("value"))
                       for c in columns])
    value = F.col("value") + F.lit(0.0)  # minus zero is zero
    (rows.select(day.alias("day"), F.explode(values).alias("v")).select("day", "v.*")
     .groupBy("day", "column").agg(
         F.count("value").alias("count"), F.count_if(F.col("value").isNull()).alias("missing"),
         F.min("value").alias("min"), F.max("value").alias("max"), F.sum("value").alias("sum"),
         F.hll_sketch_agg(value.cast("string"), DISTINCT_BITS).alias("distinct"),
         F.kll_sketch_agg_double("value", QUANTILE_SIZE).alias("quantiles"))
     .withColumn("stored_at", F.current_timestamp()).write.mode("append").parquet(folder))


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The newest summary of each day and column."""
    stored = spark.read.parquet(folder)
    whole = F.struct(*[c for c in stored.columns if c not in ("day", "column", "stored_at")])
    return stored.groupBy("day", "column").agg(F.max_by(whole, "stored_at").alias("s")).select(
        "day", "column", "s.*")


def trailing_profile(summaries: DataFrame, columns: list[str], days: int = 7) -> DataFrame:
    """For each column and day from the first to the last: a profile of the ``days`` up to it.

    Days without rows have a profile too. Without values all but the counts is NULL.
    """
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = (span.where("first IS NOT NULL")
                .select(F.explode(F.sequence("first", "last")).alias("day"))
                .select("day", F.explode(F.array(*map(F.lit, columns))).alias("column")))
    merged = (summaries.withColumn("day", F.explode(F.sequence(
                  "day", F.date_add("day", days - 1))))
              .groupBy("day", "column").agg(
                  F.sum("count").alias("count"), F.sum("missing").alias("missing"),
                  F.min("min").alias("min"), F.max("max").alias("max"), F.sum("sum").alias("sum"),
                  F.hll_union_agg("distinct").alias("sketch"),
                  F.kll_merge_agg_double("quantiles", QUANTILE_SIZE).alias("quantiles")))
    some = F.col("count") > 0

    def quantile(name: str):
        found = F.kll_sketch_get_quantile_double("quantiles", F.lit(QUANTILES[name]))
        return F.when(some, found).alias(name)
    zero = F.lit(0).cast("long")
    return calendar.join(merged, ["day", "column"], "left").select(
        "day", "column", F.coalesce("count", zero).alias("count"),
        F.coalesce("missing", zero).alias("missing"),
        F.coalesce(F.hll_sketch_estimate("sketch"), zero).alias("distinct"), "min",
        *map(quantile, QUANTILES), "max",
        F.when(some, F.col("sum") / F.col("count")).alias("mean"))
