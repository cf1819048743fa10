"""Monitoring queries and the exact nearest-neighbour job against DuckDB and brute force."""

import math

import numpy as np
import pytest

from conftest import assert_matches_sql
from shoplake.operators.knn import block_pairs, exact_top_k, valid_vectors
from shoplake.plans import feature_jobs as fj
from shoplake.plans import monitoring as mo
from shoplake.plans.sql import read_sql

CASES = [("metric_latest", mo.metric_latest_job), ("counter_rate", mo.counter_rate_job),
         ("vector_top_k", fj.vector_top_k_job)]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, read_sql(name), rel=1e-9)


def test_counter_rate_reset_and_single_sample(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 7, 1, 23, 58)  # crosses midnight, so two time buckets take part
    rows = [("m", "j", "i", t0 + dt.timedelta(seconds=s), v)
            for s, v in [(0, 10.0), (60, 20.0), (120, 5.0), (180, 15.0), (900, 16.0)]]
    df = spark.createDataFrame(rows, "metric STRING, job STRING, instance STRING, ts TIMESTAMP_NTZ, value DOUBLE")
    got = {r.ts: r.rate for r in mo.counter_rate(df, "m").collect()}
    assert got[t0] is None
    assert got[t0 + dt.timedelta(seconds=120)] == pytest.approx((10 + 5) / 120)  # reset counts 5
    assert got[t0 + dt.timedelta(seconds=180)] == pytest.approx((10 + 5 + 10) / 180)
    assert got[t0 + dt.timedelta(seconds=900)] is None  # alone in its window


def test_knn_blocks_and_ties(spark):
    # Points on a line, several at equal distances, split over many small blocks.
    pts = [(i, [float(i % 7), 0.0]) for i in range(40)] + [(99, None), (98, [1.0, float("nan")])]
    df = spark.createDataFrame(pts, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    vectors = valid_vectors(df, "vec_id", "embedding", 2)
    got = {(r.query_id, r.rank): (r.neighbor_id, r.distance)
           for r in exact_top_k(vectors, k=3, block_rows=6).collect()}
    valid = [(i, v) for i, v in pts if v is not None and not any(math.isnan(x) for x in v)]
    for qi, qv in valid:
        cands = sorted((math.dist(qv, v), j) for j, v in valid if j != qi)[:3]
        for rank, (d, j) in enumerate(cands, start=1):
            assert got[(qi, rank)] == (j, pytest.approx(d))


def grouped_vectors(spark, groups, repeated=0):
    """Made-up vectors in groups of 40, far from each other, with copies of the first one."""
    rng = np.random.default_rng(3)
    points = np.repeat(rng.normal(size=(groups, 16)), 40, axis=0)
    points += 0.01 * rng.normal(size=points.shape)
    points[:repeated] = points[0]
    return points, spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)],
                                         "id BIGINT, vec ARRAY<DOUBLE>")


def test_knn_of_groups_matches_brute_force(spark):
    points, vectors = grouped_vectors(spark, 30, repeated=400)
    points[-1] = np.inf
    points[-2] = 1e200
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)],
                                    vectors.schema)
    got = {}
    for r in exact_top_k(vectors, k=4, block_rows=50).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.neighbor_id, r.distance)
    assert len(got) == len(points)
    with np.errstate(all="ignore"):
        for i, p in enumerate(points):
            dist = np.sqrt(((points - p) ** 2).sum(1))
            dist[np.isnan(dist)] = np.inf
            order = [j for j in np.lexsort((np.arange(len(points)), dist)) if j != i][:4]
            assert [got[i][r][0] for r in (1, 2, 3, 4)] == order


def test_knn_rules_out_far_blocks(spark):
    compared = [block_pairs(grouped_vectors(spark, groups)[1], 4, 50)[1].count()
                for groups in (10, 100)]
    assert compared[1] < 30 * compared[0]  # ten times the vectors; all pairs would be 100 times


def test_knn_far_from_the_origin(spark):
    """Rounding in large products doesn't change the order, and blocks travel as single rows."""
    points = 1e6 + np.random.default_rng(4).normal(size=(300, 8)) * 1e-3
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)],
                                    "id BIGINT, vec ARRAY<DOUBLE>")
    got = {(r.query_id, r.rank): r.neighbor_id for r in exact_top_k(vectors, 3, 40).collect()}
    for i, p in enumerate(points):
        order = np.argsort(((points - p) ** 2).sum(1))[1:4]
        assert [got[i, r] for r in (1, 2, 3)] == order.tolist()
    assert block_pairs(vectors, 3, 40)[0].count() < 30


def test_knn_without_vectors(spark):
    assert exact_top_k(spark.createDataFrame([], "id BIGINT, vec ARRAY<DOUBLE>")).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_targets_up_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(mo.targets_up_job(spark, data_dir), data_dir, read_sql("targets_up"))
