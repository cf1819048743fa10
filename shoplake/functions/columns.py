"""Column expressions shared by the jobs. All are built-in Spark expressions (codegen, no UDF)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_lit(as_of) -> Column:
    """A snapshot time as a TIMESTAMP_NTZ literal; it replaces the wall clock in every job."""
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, dt.date):
        as_of = as_of.strftime("%Y-%m-%d 00:00:00")
    return F.to_timestamp_ntz(F.lit(str(as_of)))


def as_of_date(as_of) -> Column:
    return F.to_date(as_of_lit(as_of))


def ratio(numerator: Column, denominator: Column, when_zero: float | None = 0.0) -> Column:
    """numerator / denominator as double; ``when_zero`` when the denominator is 0 or NULL."""
    quotient = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if when_zero is None:
        return quotient
    return F.when(denominator.isNull() | (denominator == 0), F.lit(when_zero)).otherwise(quotient)


def count_where(condition: Column) -> Column:
    """Rows where ``condition`` is true (NULL counts as false), as bigint."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def clip_upper(value: Column, upper) -> Column:
    """Caps a value at ``upper`` and keeps NULL as NULL (``least`` would turn NULL into the cap)."""
    return F.when(value > F.lit(upper), F.lit(upper)).otherwise(value)


def log1p_or_null(value: Column) -> Column:
    """ln(1 + x); NULL when 1 + x is at most 0."""
    x = value.cast("double")
    return F.when(x > -1.0, F.log1p(x))


def recency_bucket(days: Column) -> Column:
    """'recent' up to 7 days, 'active' up to 30, 'lapsed' otherwise (NULL included)."""
    return (F.when(days <= 7, F.lit("recent"))
            .when(days <= 30, F.lit("active"))
            .otherwise(F.lit("lapsed")))


def seeded_unit_hash(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) fixed by the seed and the keys alone (not by partitioning or reruns).

    Uses the first 52 bits of SHA-256 over '<seed>:<key>...', so the same value is computable
    anywhere (SQL engines, Python) from the same text.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    head = F.substring(F.sha2(text, 256), 1, 13)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(2 ** 52))
