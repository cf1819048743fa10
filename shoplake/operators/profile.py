"""Table and column profiles: summaries, exact and approximate quantiles, correlations and
histograms, each computed in a few aggregate passes over the cluster."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shoplake.operators.ordered import running_sums


def _is_missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def dataset_summary(df: DataFrame) -> DataFrame:
    """Rows, columns, missing cells (NULL or NaN), duplicate rows, empty and constant columns.

    The table is first reduced to its distinct rows with their multiplicities (one shuffle);
    every figure is then an aggregate over that reduced table: row count and distinct count
    directly, per-column missing and non-null counts weighted by multiplicity, and per-column
    minimum and maximum. A column is empty when it has no non-null value, and constant when it
    holds a single value, NULL counting as one (all NULL, or no NULL and minimum = maximum).
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    weight = F.col("_c")
    aggs = [F.sum(weight).alias("n"), F.count(F.lit(1)).alias("d")]
    for i, c in enumerate(cols):
        aggs += [F.sum(F.when(_is_missing(df, c), weight).otherwise(0)).alias(f"miss{i}"),
                 F.sum(F.when(F.col(c).isNotNull(), weight).otherwise(0)).alias(f"nn{i}"),
                 F.min(F.col(c)).alias(f"min{i}"), F.max(F.col(c)).alias(f"max{i}")]
    stats = grouped.agg(*aggs)
    n = F.coalesce(F.col("n"), F.lit(0))
    missing = sum((F.col(f"miss{i}") for i in range(len(cols))), F.lit(0))
    empty = sum((F.when(F.coalesce(F.col(f"nn{i}"), F.lit(0)) == 0, 1).otherwise(0)
                 for i in range(len(cols))), F.lit(0))
    constant = sum((F.when((n > 0) & ((F.coalesce(F.col(f"nn{i}"), F.lit(0)) == 0)
                           | (F.col(f"nn{i}") == n)
                              & (F.col(f"min{i}") == F.col(f"max{i}"))), 1).otherwise(0)
                    for i in range(len(cols))), F.lit(0))
    return stats.select(n.cast("bigint").alias("n_rows"), F.lit(len(cols)).alias("n_columns"),
                        F.coalesce(missing, F.lit(0)).cast("bigint").alias("missing_cells"),
                        (n - F.col("d")).cast("bigint").alias("duplicate_rows"),
                        empty.cast("int").alias("empty_columns"),
                        constant.cast("int").alias("constant_columns"))


def melt_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value) rows of the given columns as double, NULL and NaN kept."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    return df.select(F.explode(pairs).alias("p")).select("p.column", "p.value")


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact per-column profile: count, missing, missing_share, distinct, mode, min, p25, p50,
    p75, max (linear interpolation between order statistics), mean, sample std."""
    long = melt_numeric(df, columns)
    valid = F.col("value").isNotNull() & ~F.isnan("value")
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    counts = long.where(valid).groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    per_column = counts.groupBy("column").agg(
        F.sum("c").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.max_by("value", F.struct(F.col("c"), -F.col("value"))).alias("mode"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    moments = long.where(valid).groupBy("column").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("_std"))
    ranked = running_sums(counts, ["value"], {"cum": F.col("c")}, groups=["column"])
    with_n = ranked.join(F.broadcast(per_column.select("column", "count")), "column")

    def at(q):
        h = (F.col("count") - 1) * F.lit(q)
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("count") - 1)
        covers = lambda idx: (F.col("cum") - F.col("c") <= idx) & (idx < F.col("cum"))
        return (F.max(F.when(covers(lo), F.col("value"))).alias(f"lo{int(q * 100)}"),
                F.max(F.when(covers(hi), F.col("value"))).alias(f"hi{int(q * 100)}"),
                F.max(h - lo).alias(f"fr{int(q * 100)}"))

    quant = with_n.groupBy("column").agg(*[e for q in (0.25, 0.5, 0.75) for e in at(q)])
    names = F.array(*[F.lit(c) for c in columns])
    base = (df.sparkSession.range(1).select(F.posexplode(names).alias("pos", "column"))
            .join(per_column, "column", "left").join(quant, "column", "left")
            .join(moments, "column", "left"))
    total = rows.collect()[0]["rows"]
    n = F.coalesce(F.col("count"), F.lit(0))

    def interp(q):
        k = int(q * 100)
        return F.col(f"lo{k}") + F.col(f"fr{k}") * (F.col(f"hi{k}") - F.col(f"lo{k}"))

    return base.orderBy("pos").select(
        "column", n.cast("bigint").alias("count"),
        (F.lit(total) - n).cast("bigint").alias("missing"),
        F.try_divide((F.lit(total) - n).cast("double"), F.lit(total)).alias("missing_share"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        "mode", "min", interp(0.25).alias("p25"), interp(0.5).alias("p50"),
        interp(0.75).alias("p75"), "max", "mean",
        F.when(n >= 2, F.col("_std")).alias("std"))


def column_quantiles_approx(df: DataFrame, columns: list[str],
                            probabilities=(0.1, 0.25, 0.5, 0.75, 0.9),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per column (rank error about count / accuracy) and exact counts."""
    long = melt_numeric(df, columns).where(F.col("value").isNotNull() & ~F.isnan("value"))
    qs = list(probabilities)
    agg = long.groupBy("column").agg(
        F.percentile_approx("value", qs, accuracy).alias("values"),
        F.count(F.lit(1)).alias("count"))
    return agg.select("column", F.posexplode("values").alias("i", "value"), "count").select(
        "column", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        "value", "count")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation for every ordered pair (diagonal included).

    Each pair uses the rows where both values are present and not NaN. Two passes keep it both
    cheap and accurate: one aggregate gives each column's mean, which is subtracted so that the
    second pass only needs plain sums of centred values and their products per pair (shifting a
    column does not change a correlation). NULL when a column is constant over the pair's rows
    or fewer than two rows remain; the diagonal is 1.0 unless NULL. The many aggregate
    expressions are written as SQL text, which Spark parses once.
    """
    cleaned = df.selectExpr(*[f"CASE WHEN isnan(CAST(`{c}` AS DOUBLE)) THEN NULL "
                              f"ELSE CAST(`{c}` AS DOUBLE) END AS c{i}"
                              for i, c in enumerate(columns)])
    means = cleaned.selectExpr(*[f"avg(c{i}) AS m{i}" for i in range(len(columns))]).collect()[0]
    centred = cleaned.selectExpr(*[f"c{i} - CAST({float(means[f'm{i}'] or 0.0)!r} AS DOUBLE) AS d{i}"
                                   for i in range(len(columns))])
    aggs = []
    for i in range(len(columns)):
        for j in range(i, len(columns)):
            xm = f"CASE WHEN d{j} IS NOT NULL THEN d{i} END"
            ym = f"CASE WHEN d{i} IS NOT NULL THEN d{j} END"
            k = f"{i}_{j}"
            aggs += [f"count({xm}) AS n_{k}", f"sum({xm}) AS sx_{k}", f"sum({ym}) AS sy_{k}",
                     f"sum({xm} * {xm}) AS sxx_{k}", f"sum({ym} * {ym}) AS syy_{k}",
                     f"sum({xm} * {ym}) AS sxy_{k}",
                     f"min({xm}) < max({xm}) AND min({ym}) < max({ym}) AS varies_{k}"]
    stats = centred.selectExpr(*aggs).collect()[0]
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            k = f"{min(i, j)}_{max(i, j)}"
            n = float(stats[f"n_{k}"] or 0)
            sx, sy = stats[f"sx_{k}"] or 0.0, stats[f"sy_{k}"] or 0.0
            vx = n * (stats[f"sxx_{k}"] or 0.0) - sx * sx
            vy = n * (stats[f"syy_{k}"] or 0.0) - sy * sy
            cov = n * (stats[f"sxy_{k}"] or 0.0) - sx * sy
            value = None
            if n >= 2 and stats[f"varies_{k}"] and vx > 0 and vy > 0:
                value = 1.0 if i == j else max(-1.0, min(1.0, cov / math.sqrt(vx * vy)))
            rows.append((a, b, value))
    # The matrix is columns x columns numbers computed from one aggregate row.
    return df.sparkSession.createDataFrame(rows, "col_a STRING, col_b STRING, corr DOUBLE")


def shared_histogram(spark: SparkSession, ref: DataFrame, cur: DataFrame, column: str,
                     bins: int = 10) -> DataFrame:
    """Both samples counted on the same equal-width bins over their joint range.

    The maximum falls into the last bin; when all values are equal everything is bin 0.
    """
    def valid(df, side):
        v = F.col(column).cast("double")
        return df.select(v.alias("v"), F.lit(side).alias("side")).where(
            F.col("v").isNotNull() & ~F.isnan("v"))

    both = valid(ref, 0).unionByName(valid(cur, 1))
    lo, hi = both.agg(F.min("v"), F.max("v")).collect()[0]
    if lo is None:
        lo = hi = 0.0
    width = (hi - lo) / bins
    if width > 0:
        idx = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    else:
        idx = F.lit(0)
    counts = both.groupBy(idx.cast("int").alias("bin")).agg(
        F.count_if(F.col("side") == 0).alias("ref_count"),
        F.count_if(F.col("side") == 1).alias("cur_count"))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(width)).alias("upper"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper",
                    F.coalesce("ref_count", F.lit(0)).cast("bigint").alias("ref_count"),
                    F.coalesce("cur_count", F.lit(0)).cast("bigint").alias("cur_count"))
            .orderBy("bin"))
