"""Point-in-time (as-of) join.

For each entity row (key, time) it finds the newest feature row of the same key with
``time - ttl <= feature_time <= time`` and attaches that row's features, or NULLs. Every entity
row is kept, repeats included, and a feature from after the entity time is never used.

Plan: entity and feature rows are unioned and scanned in time order per key with a running
``last(..., ignorenulls)`` over the feature payload, which Spark evaluates while streaming
through each sorted group. A key with very many rows is cut into spans of time, as many as its
number of rows asks for, and each span is scanned by itself. One small aggregate tells what the
newest feature before each span is, for the entity rows that find none within it. No row is
copied. The feature payload travels as one struct, so a NULL field in the newest feature row is
never filled from an older row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit(_EPOCH)),
                            col.cast("timestamp_ntz"))


def time_span(entities: DataFrame, entity_ts: str) -> tuple[str | None, str | None]:
    """First and last time of the entity rows, as text in the session's time zone."""
    time = F.col(entity_ts).cast("timestamp_ntz")
    return tuple(entities.agg(F.min(time).cast("string"), F.max(time).cast("string")).first())


def within_reach(features: DataFrame, time_col: str, span: tuple[str | None, str | None],
                 ttl_seconds: int) -> DataFrame:
    """The feature rows that entities of this time span can match.

    The bounds are literals, so they reach the scan, and prune partitions where ``time_col`` is a
    date that the table is partitioned by. A day is left on both sides for clock changes.
    """
    margin, kind = dt.timedelta(days=1), features.schema[time_col].dataType
    if span[0] is None:
        return features.where(F.lit(False))
    first, last = map(dt.datetime.fromisoformat, span)
    low, high = first - dt.timedelta(seconds=ttl_seconds) - margin, last + margin
    return features.where(F.col(time_col).between(F.lit(low.isoformat(sep=" ")).cast(kind),
                                                  F.lit(high.isoformat(sep=" ")).cast(kind)))


def with_spans(rows: DataFrame, rows_per_span: int) -> DataFrame:
    """Adds ``_span``, the span of time a row of key ``_k`` and time ``_t`` is in, and ``_spans``,
    how many its key has. Only keys with over ``rows_per_span`` rows have more than one."""
    busy = (rows.groupBy("_k").agg(F.count("*").alias("_n"), F.min("_t").alias("_low"),
                                   F.max("_t").alias("_high"))
            .where(F.col("_n") > rows_per_span)
            .select("_k", "_low", F.ceil(F.col("_n") / rows_per_span).alias("_spans"),
                    (F.col("_high") - F.col("_low") + 1).alias("_length")))
    span = F.floor((F.col("_t") - F.col("_low")) / F.col("_length") * F.col("_spans"))
    return rows.join(busy, "_k", "left").withColumns({
        "_span": F.coalesce(F.least(span, F.col("_spans") - 1), F.lit(0)),
        "_spans": F.coalesce("_spans", F.lit(1))}).drop("_low", "_length")


def point_in_time_join(entities: DataFrame, features: DataFrame, key: str, entity_ts: str,
                       feature_ts: str, ttl_seconds: int, feature_cols: list[str],
                       order_cols: list[str] | None = None,
                       feature_ts_alias: str | None = None,
                       rows_per_span: int = 1_000_000) -> DataFrame:
    """Attach to every entity row the newest feature row within the TTL.

    ``order_cols`` break ties between feature rows with the same time (the greatest wins).
    ``feature_ts_alias`` also returns the matched feature time under that name.
    A key with more than ``rows_per_span`` rows is cut into equally long spans of time, with about
    so many rows each if they are spread evenly.
    Output: the entity columns followed by ``feature_cols`` (and the alias).
    """
    order_cols = order_cols or []
    ttl_us = int(ttl_seconds) * 1_000_000
    entity_cols = entities.columns
    tie_names = [f"_o{i}" for i in range(len(order_cols))]

    valid_entity = F.col(key).isNotNull() & F.col(entity_ts).isNotNull()
    entity_payload = F.struct(*[F.col(c) for c in entity_cols])
    feature_payload = F.struct(F.col(feature_ts).alias("_ft"), *[F.col(c) for c in feature_cols])
    entity_type = entities.select(entity_payload.alias("e")).schema["e"].dataType
    feature_type = features.select(feature_payload.alias("f")).schema["f"].dataType

    ent = entities.where(valid_entity).select(
        F.col(key).alias("_k"), micros(F.col(entity_ts)).alias("_t"), F.lit(1).alias("_side"),
        *[F.lit(None).cast(features.schema[c].dataType).alias(n)
          for c, n in zip(order_cols, tie_names)],
        entity_payload.alias("_e"), F.lit(None).cast(feature_type).alias("_f"))
    feat = features.where(F.col(key).isNotNull() & F.col(feature_ts).isNotNull()).select(
        F.col(key).alias("_k"), micros(F.col(feature_ts)).alias("_t"), F.lit(0).alias("_side"),
        *[F.col(c).alias(n) for c, n in zip(order_cols, tie_names)],
        F.lit(None).cast(entity_type).alias("_e"), feature_payload.alias("_f"))

    rows = with_spans(ent.unionByName(feat), rows_per_span)
    # Features sort before entities at the same time, so a feature at exactly the entity time
    # counts; among features with the same time the greatest tie columns come last and win.
    w = (Window.partitionBy("_k", "_span").orderBy("_t", "_side", *tie_names)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    newest = rows.where("_side = 0 and _spans > 1").groupBy("_k", "_span", "_spans").agg(
        F.max_by("_f", F.struct("_t", *tie_names)).alias("_f"))
    # The newest feature before span s is that of the last span before s that has any.
    before = (newest.withColumn("_next", F.coalesce(F.lead("_span").over(
                  Window.partitionBy("_k").orderBy("_span")), F.col("_spans") - 1))
              .where("_next > _span")
              .select("_k", F.explode(F.sequence(F.col("_span") + 1, "_next")).alias("_span"),
                      F.col("_f").alias("_before")))
    scanned = (rows.withColumn("_m", F.last("_f", ignorenulls=True).over(w))
               .where(F.col("_side") == 1).join(before, ["_k", "_span"], "left")
               .withColumn("_m", F.coalesce("_m", "_before")))
    in_ttl = F.col("_m").isNotNull() & (F.col("_t") - micros(F.col("_m._ft")) <= F.lit(ttl_us))
    matched = scanned.select("_e", F.when(in_ttl, F.col("_m")).alias("_m"))
    out_cols = [F.col(f"_e.{c}").alias(c) for c in entity_cols]
    out_cols += [F.col(f"_m.{c}").alias(c) for c in feature_cols]
    if feature_ts_alias:
        out_cols.append(F.col("_m._ft").alias(feature_ts_alias))
    joined = matched.select(*out_cols)
    # Entity rows without key or time cannot match; they are kept with NULL features.
    missing = [F.lit(None).cast(features.schema[c].dataType).alias(c) for c in feature_cols]
    if feature_ts_alias:
        missing.append(F.lit(None).cast(features.schema[feature_ts].dataType)
                       .alias(feature_ts_alias))
    unmatched = entities.where(~valid_entity).select(*[F.col(c) for c in entity_cols], *missing)
    return joined.unionByName(unmatched)
