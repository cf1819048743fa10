"""Distribution drift between a reference and a current sample, for many columns at once.

Both samples are unpivoted once into (column, side, value) rows and reduced to one row per
(column, value) with the reference and current counts. Every statistic is an aggregate over
that reduced table: category shares (chi-square, Jensen-Shannon, two-proportion z), and running
totals over the sorted values (Kolmogorov-Smirnov, Wasserstein) computed with the distributed
running-sum operator. Only a handful of numbers per column reach the driver, which applies the
p-value formulas and picks the test for each column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.stats import chi_square_sf, ks_two_sample_p_value, normal_two_sided
from shoplake.operators.ordered import running_sums

# Thresholds of the drift tests.
P_VALUE_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1
WASSERSTEIN_MIN_SCALE = 0.001
# Up to this many reference rows the statistical tests are used, above it the distances.
SMALL_REFERENCE_ROWS = 1000
# Numeric columns with at most this many distinct values are treated as categories.
MAX_CATEGORIES = 5


def long_values(ref: DataFrame, cur: DataFrame, columns: list[str]) -> DataFrame:
    """(column, side, value) rows of both samples; NULL and NaN left out. side 0 is reference."""
    def melt(df, side):
        pairs = F.array(*[F.struct(F.lit(c).alias("column"),
                                   F.col(c).cast("double").alias("value")) for c in columns])
        return (df.select(F.lit(side).alias("side"), F.explode(pairs).alias("p"))
                .select(F.col("p.column").alias("column"), "side", F.col("p.value").alias("value")))
    both = melt(ref, 0).unionByName(melt(cur, 1))
    return both.where(F.col("value").isNotNull() & ~F.isnan("value"))


def value_counts(long: DataFrame) -> DataFrame:
    """One row per (column, value) with reference count r and current count c."""
    return long.groupBy("column", "value").agg(
        F.count_if(F.col("side") == 0).alias("r"), F.count_if(F.col("side") == 1).alias("c"))


def _ordered_statistics(shares: DataFrame) -> DataFrame:
    """The largest gap and the area between both distribution functions of each column."""
    cdf = running_sums(shares, ["value"], {"cum_r": F.col("r"), "cum_c": F.col("c")},
                       groups=["column"], next_value="next_value")
    gap = F.abs(F.try_divide(F.col("cum_r").cast("double"), F.col("n_ref"))
                - F.try_divide(F.col("cum_c").cast("double"), F.col("n_cur")))
    return cdf.groupBy("column").agg(
        F.max(gap).alias("ks"),
        F.sum(F.when(F.col("next_value").isNotNull(),
                     gap * (F.col("next_value") - F.col("value")))).alias("wasserstein"))


def column_statistics(ref: DataFrame, cur: DataFrame, columns: list[str], ordered: bool = True
                      ) -> dict[str, dict]:
    """All drift statistics of every column, as plain numbers keyed by column name.

    Without ``ordered`` the statistics that need the values in order, Kolmogorov-Smirnov and
    Wasserstein, are left out together with their sorted pass.
    """
    counts = value_counts(long_values(ref, cur, columns)).persist()
    try:
        base = counts.groupBy("column").agg(
            F.sum("r").alias("n_ref"), F.sum("c").alias("n_cur"),
            F.count(F.lit(1)).alias("distinct"), F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.sum(F.when(F.col("value") == 1.0, F.col("r")).otherwise(0)).alias("ones_ref"),
            F.sum(F.when(F.col("value") == 1.0, F.col("c")).otherwise(0)).alias("ones_cur"),
            F.count_if(F.col("r") > 0).alias("ref_categories"),
            F.count_if((F.col("r") == 0) & (F.col("c") > 0)).alias("new_categories"),
            # For the deviation of the reference, the scale of the Wasserstein distance.
            F.try_divide(F.sum(F.col("r") * F.col("value")), F.sum("r")).alias("ref_mean"),
        )
        totals = base.select("column", "n_ref", "n_cur", "ref_mean")
        shares = counts.join(F.broadcast(totals), "column").withColumns({
            "p": F.try_divide(F.col("r").cast("double"), F.col("n_ref")),
            "q": F.try_divide(F.col("c").cast("double"), F.col("n_cur")),
        })
        expected = F.col("n_cur") * F.col("p")
        m = (F.col("p") + F.col("q")) / 2

        def kl(a):
            return F.when(a > 0, a * F.log(F.try_divide(a, m))).otherwise(F.lit(0.0))

        category_stats = shares.groupBy("column").agg(
            F.sum(F.when(F.col("r") > 0, F.try_divide((F.col("c") - expected) ** 2, expected)))
            .alias("chi_square"),
            F.sum(F.col("r") * (F.col("value") - F.col("ref_mean")) ** 2).alias("ref_squares"),
            F.sum(0.5 * kl(F.col("p")) + 0.5 * kl(F.col("q"))).alias("js_divergence"))
        rows = base.join(category_stats, "column", "left")
        if ordered:
            rows = rows.join(_ordered_statistics(shares), "column", "left")
        rows = rows.collect()
    finally:
        counts.unpersist()
    out = {c: {"n_ref": 0, "n_cur": 0, "distinct": 0} for c in columns}
    for row in rows:
        out[row["column"]] = row.asDict()
    return out


def kind_of(stats: dict) -> str:
    """binary when the values are exactly {0, 1}; categorical with at most 5 distinct values."""
    if stats.get("distinct") == 2 and stats.get("min") == 0.0 and stats.get("max") == 1.0:
        return "binary"
    if stats.get("distinct", 0) <= MAX_CATEGORIES:
        return "categorical"
    return "numeric"


def ks_result(s: dict) -> dict:
    n_ref, n_cur = s.get("n_ref") or 0, s.get("n_cur") or 0
    if n_ref == 0 or n_cur == 0:
        return {"n_ref": n_ref, "n_cur": n_cur, "statistic": None, "p_value": None, "drift": None}
    d = float(s["ks"] or 0.0)
    p = ks_two_sample_p_value(d, n_ref, n_cur)
    return {"n_ref": n_ref, "n_cur": n_cur, "statistic": d, "p_value": p,
            "drift": p < P_VALUE_THRESHOLD}


def chi_square_result(s: dict) -> dict:
    n_ref, n_cur = s.get("n_ref") or 0, s.get("n_cur") or 0
    new = int(s.get("new_categories") or 0)
    if n_ref == 0 or n_cur == 0:
        return {"n_ref": n_ref, "n_cur": n_cur, "statistic": None, "new_categories": new,
                "p_value": None, "drift": None}
    stat = float(s["chi_square"] or 0.0)
    p = chi_square_sf(stat, int(s["ref_categories"]) - 1)
    return {"n_ref": n_ref, "n_cur": n_cur, "statistic": stat, "new_categories": new,
            "p_value": p, "drift": p < P_VALUE_THRESHOLD or new > 0}


def z_test_result(s: dict) -> dict:
    n_ref, n_cur = s.get("n_ref") or 0, s.get("n_cur") or 0
    if n_ref == 0 or n_cur == 0:
        return {"n_ref": n_ref, "n_cur": n_cur, "p_ref": None, "p_cur": None, "z": None,
                "p_value": None, "drift": None}
    p_ref, p_cur = s["ones_ref"] / n_ref, s["ones_cur"] / n_cur
    pooled = (s["ones_ref"] + s["ones_cur"]) / (n_ref + n_cur)
    denom = math.sqrt(pooled * (1 - pooled) * (1 / n_ref + 1 / n_cur))
    if denom == 0:
        z, p = 0.0, 1.0
    else:
        z = (p_cur - p_ref) / denom
        p = normal_two_sided(z)
    return {"n_ref": n_ref, "n_cur": n_cur, "p_ref": p_ref, "p_cur": p_cur, "z": z,
            "p_value": p, "drift": p < P_VALUE_THRESHOLD}


def wasserstein_result(s: dict) -> dict:
    n_ref, n_cur = s.get("n_ref") or 0, s.get("n_cur") or 0
    if n_ref == 0 or n_cur == 0:
        return {"distance": None, "scale": None, "statistic": None, "drift": None}
    scale = max(math.sqrt(s["ref_squares"] / n_ref), WASSERSTEIN_MIN_SCALE)
    distance = float(s["wasserstein"] or 0.0)
    stat = distance / scale
    return {"distance": distance, "scale": scale, "statistic": stat,
            "drift": stat >= DISTANCE_THRESHOLD}


def jensen_shannon_result(s: dict) -> dict:
    if not s.get("n_ref") or not s.get("n_cur"):
        return {"statistic": None, "drift": None}
    stat = math.sqrt(max(0.0, float(s["js_divergence"] or 0.0)))
    return {"statistic": stat, "drift": stat >= DISTANCE_THRESHOLD}


def drift_report_rows(stats: dict[str, dict], columns: list[str], reference_rows: int
                      ) -> list[tuple]:
    """(column, kind, test, statistic, p_value, drift, dataset_drift) per column."""
    small = reference_rows <= SMALL_REFERENCE_ROWS
    rows = []
    for c in columns:
        s = stats[c]
        kind = kind_of(s)
        if small:
            if kind == "binary":
                test, r = "z", z_test_result(s)
                stat = r["z"]
            elif kind == "categorical":
                test, r = "chi_square", chi_square_result(s)
                stat = r["statistic"]
            else:
                test, r = "ks", ks_result(s)
                stat = r["statistic"]
            p = r["p_value"]
        else:
            if kind in ("binary", "categorical"):
                test, r = "jensen_shannon", jensen_shannon_result(s)
            else:
                test, r = "wasserstein", wasserstein_result(s)
            stat, p = r["statistic"], None
        rows.append([c, kind, test, stat, p, bool(r["drift"]) if r["drift"] is not None else None])
    drifted = sum(1 for r in rows if r[5])
    dataset = drifted * 2 >= len(rows) if rows else False
    return [tuple(r + [dataset]) for r in rows]


REPORT_DDL = ("column STRING, kind STRING, test STRING, statistic DOUBLE, p_value DOUBLE, "
              "drift BOOLEAN, dataset_drift BOOLEAN")
