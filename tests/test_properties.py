"""Property tests on small random inputs built here: the as-of join against brute force, and
hash splits that are disjoint and independent of partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplake.operators.asof import point_in_time_join
from shoplake.plans import model as m

T0 = dt.datetime(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(min_value=0, max_value=40)),
    min_size=0, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(entities=rows_strategy, features=rows_strategy, ttl_days=st.integers(min_value=1, max_value=10))
def test_asof_join_matches_brute_force(spark, entities, features, ttl_days):
    ent = [(k, T0 + dt.timedelta(days=d), i) for i, (k, d) in enumerate(entities)]
    feat = [(k, T0 + dt.timedelta(days=d), 100 + i) for i, (k, d) in enumerate(features)]
    ent_df = spark.createDataFrame(ent, "k BIGINT, t TIMESTAMP_NTZ, eid BIGINT")
    feat_df = spark.createDataFrame(feat, "k BIGINT, ft TIMESTAMP_NTZ, fid BIGINT")
    got = sorted((r.eid, r.fid) for r in point_in_time_join(
        ent_df, feat_df, "k", "t", "ft", ttl_days * 86400, ["fid"], order_cols=["fid"]).collect())
    ttl = dt.timedelta(days=ttl_days)
    expected = []
    for k, t, eid in ent:
        best = None
        for fk, ft, fid in feat:
            if k is not None and fk == k and t - ttl <= ft <= t:
                if best is None or (ft, fid) > best:
                    best = (ft, fid)
        expected.append((eid, None if best is None else best[1]))
    assert got == sorted(expected)  # one row per entity row, never a future feature


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(min_value=1, max_value=400), parts=st.integers(min_value=1, max_value=9))
def test_split_is_a_partition_of_rows(spark, n, parts):
    df = spark.range(0, n).withColumnRenamed("id", "customer_id")
    a = {r.customer_id: r.split for r in m.train_test_split(df.repartition(parts)).collect()}
    b = {r.customer_id: r.split for r in m.train_test_split(df.coalesce(1)).collect()}
    assert a == b and len(a) == n and set(a.values()) <= {"train", "test"}
