"""Running totals in a global order without funnelling the data through one task.

A window ordered over a whole table (or over a handful of groups) runs in a single task. Here
the rows are range-partitioned by group and order, so that every task gets about as many rows as
the others, and each task adds up its own rows in order. The result is written to the shared
folder; one small aggregate over it gives each partition the total of the partitions before it.
The rows are shuffled once, and the number of ranges is that of the shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, FloatType, IntegerType, StructField, StructType)

from shoplake.session import new_run_dir


def _starts_of_groups(batch: pa.RecordBatch, groups: list[str]) -> np.ndarray:
    """True for each row whose group differs from that of the row before it."""
    changed = np.zeros(batch.num_rows, bool)
    for name in groups:
        column = batch.column(name)
        now, before = column.slice(1), column.slice(0, len(column) - 1)
        differs = pc.fill_null(pc.not_equal(now, before), False)
        nulls = pc.not_equal(pc.is_null(now), pc.is_null(before))
        changed[1:] |= pc.or_(differs, nulls).to_numpy(zero_copy_only=False)
    return changed


def _same_group(last: pa.RecordBatch, batch: pa.RecordBatch, groups: list[str]) -> bool:
    return all(last.column(g)[-1].as_py() == batch.column(g)[0].as_py() for g in groups)


def _local_totals(groups: list[str], names: list[str], first: str):
    """Running totals, and each row's following value, within the rows of one task."""
    def totals_of(batch, before, carried):
        starts = _starts_of_groups(batch, groups)
        carries = before is not None and _same_group(before, batch, groups)
        begin = np.maximum.accumulate(np.where(starts, np.arange(batch.num_rows), 0))
        out = []
        for i, name in enumerate(names):
            weights = pc.fill_null(batch.column(f"_w_{name}"), 0).to_numpy(zero_copy_only=False)
            sums = np.concatenate([[0], np.cumsum(weights)]).astype(weights.dtype)
            own = sums[1:] - sums[begin]
            own[begin == 0] += carried[i] if carries else 0
            out.append(own)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held, carried = TaskContext.get().partitionId(), None, None, []

        def finished(batch, sums, following):
            """The batch with its new columns; ``following`` is the batch after it."""
            values = batch.column(first)
            last = (following.column(first).slice(0, 1)
                    if following is not None and _same_group(batch, following, groups)
                    else pa.nulls(1, values.type))
            after = pa.concat_arrays([values.slice(1), last])
            ends = np.append(_starts_of_groups(batch, groups)[1:], False)
            after = pc.if_else(pa.array(ends), pa.scalar(None, values.type), after)
            return pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(batch.num_rows, part, np.int32)), after,
                 *map(pa.array, sums)],
                [*batch.schema.names, "_part", "_after", *[f"_run_{n}" for n in names]])

        for batch in batches:
            if not batch.num_rows:
                continue
            sums = totals_of(batch, before, carried)
            if held is not None:
                yield finished(*held, batch)
            held, before, carried = (batch, sums), batch, [s[-1] for s in sums]
        if held is not None:
            yield finished(*held, None)
    return run


def running_sums(df: DataFrame, order_cols: list[str], sums: dict[str, Column],
                 groups: list[str] | None = None, n_buckets: int | None = None,
                 inclusive: bool = True, next_value: str | None = None,
                 totals_suffix: str | None = None) -> DataFrame:
    """Adds, for each name in ``sums``, the running total of that expression in the order
    ``order_cols`` (ascending, NULLs first) within ``groups``.

    The expressions are whole numbers or doubles; NULL counts as 0. ``inclusive`` includes the
    current row; otherwise the total of the rows strictly before it. ``order_cols`` should make a
    total order (append a key): the results are then the same on every run, and rows that share a
    value spread over several tasks. With ``next_value`` set, that column also receives the next
    row's value of the first order column (NULL for the last row). With ``totals_suffix`` set,
    each name also gets ``<name><suffix>``: its group's grand total. ``n_buckets`` sets the
    number of ranges.
    """
    groups, names, first = groups or [], list(sums), order_cols[0]
    weighed = df.select("*", *[expr.alias(f"_w_{n}") for n, expr in sums.items()])
    kinds = {n: "double" if isinstance(weighed.schema[f"_w_{n}"].dataType, (DoubleType, FloatType))
             else "bigint" for n in names}
    weighed = weighed.withColumns({f"_w_{n}": F.col(f"_w_{n}").cast(k) for n, k in kinds.items()})
    order = [*groups, *[c for c in order_cols if c not in groups]]
    ranged = (weighed.repartitionByRange(n_buckets, *order) if n_buckets
              else weighed.repartitionByRange(*order)).sortWithinPartitions(*order)
    schema = StructType([*ranged.schema, StructField("_part", IntegerType()),
                         StructField("_after", ranged.schema[first].dataType),
                         *[StructField(f"_run_{n}", ranged.schema[f"_w_{n}"].dataType)
                           for n in names]])
    path = new_run_dir(df.sparkSession, "ordered")
    ranged.mapInArrow(_local_totals(groups, names, first), schema).write.parquet(path)
    rows = df.sparkSession.read.schema(schema).parquet(path)

    # One row per partition and group in it: the partitions are in order, so that is no more
    # than partitions and groups together.
    totals = rows.groupBy(*groups, "_part").agg(
        F.min(first).alias("_least"), *[F.sum(f"_w_{n}").alias(f"_t_{n}") for n in names])
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups], F.col("_part").alias("_of"),
        F.lead("_least").over(whole.orderBy("_part")).alias("_next_least"),
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in names],
        *([F.sum(f"_t_{n}").over(whole).alias(f"{n}{totals_suffix}") for n in names]
          if totals_suffix else []))
    same = F.col("_part") == F.col("_of")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    own = {n: F.lit(0) if inclusive else F.coalesce(f"_w_{n}", F.lit(0)) for n in names}
    return rows.join(offsets, same).select(
        *df.columns, *[(F.col(f"_off_{n}") + F.col(f"_run_{n}") - own[n]).alias(n) for n in names],
        *([F.coalesce("_after", "_next_least").alias(next_value)] if next_value else []),
        *([f"{n}{totals_suffix}" for n in names] if totals_suffix else []))


def with_row_number(df: DataFrame, order_cols: list[str], groups: list[str] | None = None,
                    name: str = "row_number", n_buckets: int | None = None,
                    count_name: str | None = None) -> DataFrame:
    """1-based position in the order ``order_cols`` within ``groups``, computed distributed.
    With ``count_name`` the group's row count is added under that name as well."""
    out = running_sums(df, order_cols, {name: F.lit(1)}, groups, n_buckets,
                       totals_suffix="_total" if count_name else None)
    return out.withColumnRenamed(f"{name}_total", count_name) if count_name else out
