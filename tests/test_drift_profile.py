"""Drift statistics and profiles against brute-force computations on small rows built here."""

import itertools
import math
import random

import numpy as np
import pytest

from shoplake.functions import stats
from shoplake.operators import drift as dr
from shoplake.operators import profile as pr
from shoplake.operators.ordered import running_sums
from shoplake.plans import drift_jobs as dj


def _frame(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} DOUBLE")


def _ecdf_gap(a, b):
    grid = sorted(set(a) | set(b))
    fa = [sum(x <= g for x in a) / len(a) for g in grid]
    fb = [sum(x <= g for x in b) / len(b) for g in grid]
    ks = max(abs(x - y) for x, y in zip(fa, fb))
    w = sum(abs(fa[i] - fb[i]) * (grid[i + 1] - grid[i]) for i in range(len(grid) - 1))
    return ks, w


def test_numeric_statistics_match_brute_force(spark):
    rnd = random.Random(3)
    a = [round(rnd.gauss(10, 3), 1) for _ in range(300)] + [float("nan"), None]
    b = [round(rnd.gauss(11, 3), 1) for _ in range(250)]
    s = dr.column_statistics(_frame(spark, a), _frame(spark, b), ["x"])["x"]
    clean_a = [x for x in a if x is not None and not math.isnan(x)]
    ks, w = _ecdf_gap(clean_a, b)
    assert (s["n_ref"], s["n_cur"]) == (300, 250)
    assert s["ks"] == pytest.approx(ks, abs=1e-12)
    res = dr.wasserstein_result(s)
    assert res["distance"] == pytest.approx(w, rel=1e-9)
    assert res["scale"] == pytest.approx(float(np.std(clean_a)), rel=1e-9)


def test_identical_and_disjoint_samples(spark):
    same = [1.0, 2.0, 2.0, 3.0, 7.5]
    s = dr.column_statistics(_frame(spark, same), _frame(spark, same), ["x"])["x"]
    assert dr.ks_result(s)["statistic"] == 0.0 and not dr.ks_result(s)["drift"]
    assert dr.jensen_shannon_result(s)["statistic"] == pytest.approx(0.0, abs=1e-12)
    assert dr.wasserstein_result(s)["distance"] == 0.0
    s = dr.column_statistics(_frame(spark, [1.0, 2.0]), _frame(spark, [5.0, 6.0]), ["x"])["x"]
    assert dr.ks_result(s)["statistic"] == 1.0
    assert dr.jensen_shannon_result(s)["statistic"] == pytest.approx(math.sqrt(math.log(2)))


def test_empty_current_side(spark):
    s = dr.column_statistics(_frame(spark, [1.0, 2.0, 3.0, 4.0]), _frame(spark, []), ["x"])["x"]
    assert dr.ks_result(s)["statistic"] is None and dr.ks_result(s)["n_ref"] == 4


def test_category_statistics(spark):
    ref = [0.0] * 50 + [1.0] * 30 + [2.0] * 20
    cur = [0.0] * 40 + [1.0] * 40 + [2.0] * 15 + [3.0] * 5
    s = dr.column_statistics(_frame(spark, ref), _frame(spark, cur), ["x"])["x"]
    n_cur = len(cur)
    exp = {0.0: 0.5 * n_cur, 1.0: 0.3 * n_cur, 2.0: 0.2 * n_cur}
    chi = sum((cur.count(k) - e) ** 2 / e for k, e in exp.items())
    r = dr.chi_square_result(s)
    assert r["statistic"] == pytest.approx(chi) and r["new_categories"] == 1 and r["drift"]
    p = np.array([ref.count(k) / len(ref) for k in (0, 1, 2, 3)])
    q = np.array([cur.count(k) / len(cur) for k in (0, 1, 2, 3)])
    m = (p + q) / 2
    kl = lambda x: sum(xi * math.log(xi / mi) for xi, mi in zip(x, m) if xi > 0)
    assert dr.jensen_shannon_result(s)["statistic"] == pytest.approx(
        math.sqrt(0.5 * kl(p) + 0.5 * kl(q)))


def test_z_test(spark):
    ref = [1.0] * 30 + [0.0] * 70
    cur = [1.0] * 45 + [0.0] * 55
    r = dr.z_test_result(dr.column_statistics(_frame(spark, ref), _frame(spark, cur), ["x"])["x"])
    pooled = 75 / 200
    z = (0.45 - 0.30) / math.sqrt(pooled * (1 - pooled) * (2 / 100))
    assert r["z"] == pytest.approx(z) and r["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
    const = dr.z_test_result(dr.column_statistics(_frame(spark, [1.0] * 5),
                                                  _frame(spark, [1.0] * 3), ["x"])["x"])
    assert const["z"] == 0.0 and const["p_value"] == 1.0


def test_p_value_functions():
    assert stats.chi_square_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert stats.chi_square_sf(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-9)
    assert stats.chi_square_sf(18.307038053275146, 10) == pytest.approx(0.05, abs=1e-9)
    assert stats.normal_two_sided(1.959963984540054) == pytest.approx(0.05, abs=1e-12)


@pytest.mark.parametrize("a, b", [
    ([1.0, 2.5, 3.0, 4.0, 4.5, 8.0], [2.0, 2.6, 5.0, 6.0, 7.0, 9.0, 10.0]),
    ([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0], [6.5, 8.0, 9.0, 10.0, 11.0, 12.0, 13.0]),
])
def test_ks_p_value_near_enumeration(a, b):
    pooled = a + b
    d_obs, _ = _ecdf_gap(a, b)
    total = hits = 0
    for idx in itertools.combinations(range(len(pooled)), len(a)):
        x = [pooled[i] for i in idx]
        y = [pooled[i] for i in range(len(pooled)) if i not in idx]
        d, _ = _ecdf_gap(x, y)
        total += 1
        hits += d >= d_obs - 1e-12
    assert stats.ks_two_sample_p_value(d_obs, len(a), len(b)) == pytest.approx(hits / total, abs=0.1)


def test_one_method_at_every_size():
    values = [stats.ks_two_sample_p_value(0.05, 500, n) for n in (499, 500, 501, 502)]
    assert max(values) - min(values) < 0.002


def test_running_sums_global_order(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice("ab"), float(rnd.randint(0, 50))) for i in range(500)]
    df = spark.createDataFrame(rows, "id BIGINT, g STRING, v DOUBLE")
    got = {r.id: r.cum for r in running_sums(df, ["v", "id"], {"cum": df.v}, groups=["g"],
                                             n_buckets=7).collect()}
    for i, g, v in rows:
        assert got[i] == sum(x[2] for x in rows if x[1] == g and (x[2], x[0]) <= (v, i))


def test_column_profile_against_numpy(spark):
    rnd = random.Random(9)
    xs = [float(rnd.randint(0, 20)) for _ in range(101)] + [None, float("nan")]
    df = spark.createDataFrame([(x, 1.0) for x in xs], "a DOUBLE, b DOUBLE")
    rows = {r.column: r for r in pr.column_profile(df, ["a", "b"]).collect()}
    clean = np.array([x for x in xs if x is not None and not math.isnan(x)])
    r = rows["a"]
    assert (r["count"], r.missing, r.distinct) == (101, 2, len(set(clean)))
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        assert r[name] == pytest.approx(float(np.quantile(clean, q)))
    vals, counts = np.unique(clean, return_counts=True)
    assert r.mode == vals[np.argmax(counts)]
    assert r.mean == pytest.approx(clean.mean()) and r.std == pytest.approx(clean.std(ddof=1))
    assert rows["b"].std == 0.0 and rows["b"].mode == 1.0


def test_correlation_and_histogram(spark):
    rnd = random.Random(11)
    pts = [(rnd.random(), rnd.random(), 2.0) for _ in range(200)]
    df = spark.createDataFrame(pts, "x DOUBLE, y DOUBLE, c DOUBLE")
    cells = {(r.col_a, r.col_b): r.corr for r in pr.correlation_matrix(df, ["x", "y", "c"]).collect()}
    xs, ys = np.array([p[0] for p in pts]), np.array([p[1] for p in pts])
    assert cells[("x", "y")] == pytest.approx(np.corrcoef(xs, ys)[0, 1])
    assert cells[("y", "x")] == cells[("x", "y")] and cells[("x", "x")] == 1.0
    assert cells[("c", "x")] is None and cells[("c", "c")] is None
    ref, cur = _frame(spark, [float(v) for v in xs[:100]]), _frame(spark, [float(v) for v in xs[100:]])
    hist = pr.shared_histogram(spark, ref, cur, "x", 10).collect()
    edges = np.linspace(xs.min(), xs.max(), 11)
    assert [h.ref_count for h in hist] == list(np.histogram(xs[:100], edges)[0])
    assert [h.cur_count for h in hist] == list(np.histogram(xs[100:], edges)[0])


def test_split_reference_current(spark):
    df = spark.range(0, 21).withColumnRenamed("id", "customer_id")
    parts = {r.customer_id: r.part for r in dj.split_reference_current(df).collect()}
    assert [k for k, v in parts.items() if v == "reference"] == list(range(10))
    tiny = spark.range(0, 3).withColumnRenamed("id", "customer_id")
    assert {r.part for r in dj.split_reference_current(tiny).collect()} == {"reference"}


def test_report_picks_tests_by_kind_and_size(spark):
    stats_small = {"b": {"distinct": 2, "min": 0.0, "max": 1.0, "n_ref": 10, "n_cur": 10,
                         "ones_ref": 5, "ones_cur": 5},
                   "c": {"distinct": 3, "min": 0.0, "max": 2.0, "n_ref": 10, "n_cur": 10,
                         "chi_square": 0.0, "ref_categories": 3, "new_categories": 0},
                   "n": {"distinct": 9, "min": 0.0, "max": 9.0, "n_ref": 10, "n_cur": 10,
                         "ks": 0.9}}
    rows = {r[0]: r for r in dr.drift_report_rows(stats_small, ["b", "c", "n"], 1000)}
    assert [rows[c][2] for c in "bcn"] == ["z", "chi_square", "ks"]
    assert rows["n"][5] and not rows["b"][5] and not rows["n"][6]
    big = dict(stats_small)
    big["n"] = dict(stats_small["n"], wasserstein=0.0, ref_squares=82.5)
    big["b"] = dict(stats_small["b"], js_divergence=0.0)
    big["c"] = dict(stats_small["c"], js_divergence=0.0)
    rows = {r[0]: r for r in dr.drift_report_rows(big, ["b", "c", "n"], 1001)}
    assert [rows[c][2] for c in "bcn"] == ["jensen_shannon", "jensen_shannon", "wasserstein"]
    assert all(rows[c][4] is None for c in "bcn")


def test_running_sums_next_value(spark):
    rows = [(i, float(v)) for i, v in enumerate([5, 1, 9, 3, 3, 7, 12, 0, 4, 8, 2, 6])]
    df = spark.createDataFrame(rows, "id BIGINT, v DOUBLE")
    got = {r.id: r.nxt for r in running_sums(df, ["v", "id"], {"c": df.v}, n_buckets=4,
                                              next_value="nxt").collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    for pos, (i, v) in enumerate(ordered):
        assert got[i] == (ordered[pos + 1][1] if pos + 1 < len(ordered) else None)


def test_scored_set_drift_report(spark, sf001, tmp_path):
    rows = {r.column: r for r in dj.scored_set_drift_job(spark, sf001, store_root=str(tmp_path)).collect()}
    assert set(rows) == set(dj.SCORED_DRIFT_COLUMNS)
    assert rows["prediction"].kind == "binary" and rows["prediction"].test == "z"
    assert len({r.dataset_drift for r in rows.values()}) == 1
