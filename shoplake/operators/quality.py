"""Data-quality checks that return one result row per (check, table, column).

Result rows: ``check, table_name, column, element_count, unexpected_count, success``.

All rules on one table share one scan. Values (uniqueness, accepted values, foreign keys) are
first reduced to one row per distinct value with map-side partial aggregation, so a value that
fills a third of a table never lands whole in one task, and only per-value counts are shuffled or
joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

RESULT_DDL = ("check STRING, table_name STRING, column STRING, element_count BIGINT, "
              "unexpected_count BIGINT, success BOOLEAN")


@dataclass(frozen=True)
class Rule:
    """One check on one column. ``kind`` is not_null, between, unique or accepted_values."""
    kind: str
    column: str
    min_value: float | None = None
    max_value: float | None = None
    values: tuple = ()


def not_null(column: str) -> Rule:
    return Rule("not_null", column)


def between(column: str, min_value=None, max_value=None) -> Rule:
    return Rule("between", column, min_value, max_value)


def unique(column: str) -> Rule:
    return Rule("unique", column)


def accepted_values(column: str, values) -> Rule:
    return Rule("accepted_values", column, values=tuple(values))


def _out_of_bounds(col: Column, lo, hi) -> Column:
    """Non-null values below lo or above hi, and NaN (which Spark orders above every number)."""
    bad = F.isnan(col.cast("double"))
    if lo is not None:
        bad = bad | (col < F.lit(lo))
    if hi is not None:
        bad = bad | (col > F.lit(hi))
    return col.isNotNull() & bad


def _result(check: str, table: str, column: str, total: Column, unexpected: Column) -> Column:
    return F.struct(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                    F.lit(column).alias("column"), total.cast("bigint").alias("element_count"),
                    unexpected.cast("bigint").alias("unexpected_count"))


def _as_text(df: DataFrame, column: str) -> Column:
    """The value as text, equal for equal values: minus zero becomes zero."""
    col = F.col(column)
    if isinstance(df.schema[column].dataType, (FloatType, DoubleType)):
        col = col + F.lit(0).cast(df.schema[column].dataType)
    return col.cast("string")


def run_rules(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """Evaluate all ``rules`` in one scan of ``df`` and one shuffle.

    Each row gives one entry per rule: whether it is bad, and its value where the rule is about
    values. Entries are counted on the map side, so only distinct values are shuffled.
    """
    entries = []
    for i, r in enumerate(rules):
        col, value, bad = F.col(r.column), F.lit(None).cast("string"), F.lit(False)
        if r.kind == "not_null":
            bad = col.isNull()
        elif r.kind == "between":
            bad = _out_of_bounds(col, r.min_value, r.max_value)
        else:
            value = _as_text(df, r.column)
        if r.kind == "accepted_values":
            bad = col.isNotNull() & ~col.isin(list(r.values))
        entries.append(F.struct(F.lit(i).alias("rule"), value.alias("value"), bad.alias("bad")))
    counts = (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
              .groupBy("rule", "value", "bad").agg(F.count(F.lit(1)).alias("rows"))
              .groupBy("rule").agg(
                  F.sum("rows").alias("rows"), F.sum(F.when(F.col("bad"), F.col("rows"))).alias("bad"),
                  F.count_if(F.col("bad")).alias("bad_values"),
                  F.count_if(F.col("value").isNotNull() & (F.col("rows") > 1)).alias("repeated")))
    # One row with the counts of each rule, so that an empty table has results too.
    by_rule = counts.agg(F.map_from_entries(F.collect_list(
        F.struct("rule", F.struct("rows", "bad", "bad_values", "repeated")))).alias("counts"))
    count_of = {"unique": "repeated", "accepted_values": "bad_values"}

    def count(i: int, name: str) -> Column:
        return F.coalesce(F.try_element_at("counts", F.lit(i))[name], F.lit(0))
    results = [_result(r.kind, table, r.column, count(i, "rows"),
                       count(i, count_of.get(r.kind, "bad"))) for i, r in enumerate(rules)]
    return (by_rule.select(F.explode(F.array(*results)).alias("r")).select("r.*")
            .withColumn("success", F.col("unexpected_count") == 0))


def foreign_key_orphans(child: DataFrame, child_table: str, child_col: str,
                        parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-null key is absent from the parent, counted per row.

    The child is reduced to (key, rows) before the join, so a hot key is a single row.
    """
    keys = child.groupBy(F.col(child_col).alias("k")).agg(F.count(F.lit(1)).alias("rows"))
    parent_keys = (parent.select(F.col(parent_col).alias("k")).where(F.col("k").isNotNull())
                   .distinct().withColumn("found", F.lit(True)))
    orphan = F.col("k").isNotNull() & F.col("found").isNull()
    return (keys.join(parent_keys, "k", "left")
            .agg(_result("foreign_key", child_table, child_col,
                         F.coalesce(F.sum("rows"), F.lit(0)),
                         F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0))).alias("r"))
            .select("r.*")
            .withColumn("success", F.col("unexpected_count") == 0))


def distinct_values(df: DataFrame, column: str, allowed) -> DataFrame:
    """(value, expected): every distinct non-null value as text, and whether it is allowed."""
    allowed_text = [str(v) for v in allowed]
    return (df.select(F.col(column).cast("string").alias("value")).where(F.col("value").isNotNull())
            .distinct().withColumn("expected", F.col("value").isin(allowed_text)))


def distinct_in_set(df: DataFrame, table: str, column: str, allowed) -> DataFrame:
    """All of ``distinct_values`` folded into one row of sorted lists, for columns such as labels
    whose values are few. Use ``distinct_values`` itself where there may be many."""
    return distinct_values(df, column, allowed).agg(
        F.sort_array(F.collect_list("value")).alias("observed"),
        F.sort_array(F.collect_list(F.when(~F.col("expected"), F.col("value"))))
        .alias("unexpected"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column"), "observed",
             "unexpected", (F.size("unexpected") == 0).alias("success"))


def union_results(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
