"""Feature jobs against DuckDB statements, and the as-of join against a brute-force version."""

import datetime as dt

import pytest

from conftest import assert_same_rows
from shoplake.operators.asof import point_in_time_join
from shoplake.plans import feature_jobs as fj
from shoplake.plans import features as fs

CASES = [
    ("customer_stats_features", fj.customer_stats_features_job),
    ("customer_behavior_features", fj.customer_behavior_features_job),
    ("product_stats_features", fj.product_stats_features_job),
    ("engineer_customer_features", fj.engineer_customer_features_job),
    ("normalize_features", fj.normalize_features_job),
    ("request_last_order_asof", fj.request_last_order_asof_job),
    ("customer_stats_history", fj.customer_stats_history_job),
    ("historical_features", fj.historical_features_job),
    ("materialize_incremental", fj.materialize_incremental_job),
    ("online_features", fj.online_features_job),
]


def _brute_asof(entities, features, ttl):
    out = []
    for k, t, tag in entities:
        best = None
        for fk, ft, fid, val in features:
            if k is None or t is None or fk != k or ft is None:
                continue
            if t - ttl <= ft <= t and (best is None or (ft, fid) > (best[0], best[1])):
                best = (ft, fid, val)
        out.append((k, t, tag, None if best is None else best[1],
                    None if best is None else best[2]))
    return out


@pytest.mark.parametrize("rows_per_span", [1_000_000, 3, 1])
def test_asof_join_edges(spark, rows_per_span):
    t0 = dt.datetime(2024, 1, 10)
    day = dt.timedelta(days=1)
    features = [
        (1, t0, 10, "exact"),                 # at the entity time: counts
        (1, t0 - 2 * day, 11, "old"),
        (2, t0 - 3 * day, 20, "edge"),        # exactly at the TTL edge: counts
        (3, t0 - 3 * day - dt.timedelta(seconds=1), 30, "past"),  # just past the TTL
        (4, t0 + dt.timedelta(seconds=1), 40, "future"),          # never used
        (5, t0, 50, "tie-low"), (5, t0, 51, "tie-high"),          # tied times: greater id wins
        (6, t0 - day, 60, None),              # NULL in the newest row is not filled
        (6, t0 - 2 * day, 61, "older"),
        (None, t0, 70, "nullkey"),
    ]
    entities = [(1, t0, "a"), (1, t0, "a-dup"), (2, t0, "b"), (3, t0, "c"), (4, t0, "d"),
                (5, t0, "e"), (6, t0, "f"), (None, t0, "g"), (7, None, "h"),
                (1, t0 + 40 * day, "far")]
    ent = spark.createDataFrame(entities, "k BIGINT, t TIMESTAMP_NTZ, tag STRING")
    feat = spark.createDataFrame(features, "k BIGINT, ft TIMESTAMP_NTZ, fid BIGINT, val STRING")
    got = point_in_time_join(ent, feat, "k", "t", "ft", 3 * 86400, ["fid", "val"],
                             order_cols=["fid"], rows_per_span=rows_per_span)
    expected = _brute_asof(entities, features, 3 * day)
    assert_same_rows(got, ["k", "t", "tag", "fid", "val"], expected)


def test_materialize_rerun_changes_nothing(spark, sf001, tmp_path):
    from shoplake.plans.context import Sources
    from shoplake.sources.tables import TableStore
    store = TableStore(spark, str(tmp_path / "store"))
    snaps = fj.history_snapshots(spark, Sources(spark, sf001), store)
    first = fj.materialize_run(store, snaps, fj.MATERIALIZE_ENDS[0]).collect()
    again = fj.materialize_run(store, snaps, fj.MATERIALIZE_ENDS[0]).collect()
    assert sorted(first) == sorted(again)
    for end in fj.MATERIALIZE_ENDS[1:]:
        fj.materialize_run(store, snaps, end)
    final = sorted(store.read("online_customer_stats").select(*fj.STATS_COLUMNS).collect())
    rebuild_store = TableStore(spark, str(tmp_path / "rebuild"))
    one_shot = fj.materialize_run(rebuild_store, snaps.where("event_timestamp >= '2024-05-11'"),
                                  fj.MATERIALIZE_ENDS[-1], ttl_days=51)
    assert final == sorted(one_shot.select(*fj.STATS_COLUMNS).collect())


def test_publish_keeps_earlier_snapshots(spark, sf001, tmp_path):
    root = str(tmp_path / "features")
    fj.customer_behavior_features_job(spark, sf001, "2024-06-01 00:00:00", feature_root=root)
    fj.customer_behavior_features_job(spark, sf001, "2024-07-01 00:00:00", feature_root=root)
    again = fj.customer_behavior_features_job(spark, sf001, "2024-07-01 00:00:00",
                                              feature_root=root)
    all_rows = spark.read.parquet(f"{root}/customer_behavior")
    dates = {r.snapshot_date.isoformat() for r in all_rows.select("snapshot_date").distinct().collect()}
    assert dates == {"2024-06-01", "2024-07-01"}
    assert all_rows.count() == 2 * again.count()


def test_recency_buckets(spark):
    df = spark.createDataFrame([(1, 7, 0.0, 0), (2, 8, -1.0, 1), (3, 30, 5.0, 2), (4, 31, 1.0, 3),
                                (5, None, 1.0, 4)],
                               "customer_id BIGINT, days_since_last_order INT, lifetime_value DOUBLE, total_orders BIGINT")
    rows = {r.customer_id: r for r in fs.engineer_customer_features(df).collect()}
    assert [rows[i].recency_bucket for i in range(1, 6)] == ["recent", "active", "active", "lapsed", "lapsed"]
    assert rows[2].log_lifetime_value is None and rows[1].log_lifetime_value == 0.0


def test_normalize_methods(spark):
    df = spark.createDataFrame([(1, 2.0, 5.0, 0), (2, 4.0, 5.0, 1), (3, None, 5.0, 0), (4, 6.0, 5.0, 1)],
                               "customer_id BIGINT, a DOUBLE, c DOUBLE, churn_label INT")
    z = {r.customer_id: r for r in fs.normalize_features(df, ["a", "c"], ["customer_id", "churn_label"]).collect()}
    sd = (((2 - 4) ** 2 + 0 + (6 - 4) ** 2) / 3) ** 0.5
    assert z[1].a == pytest.approx(-2 / sd) and z[3].a is None and z[2].c == 0.0
    mm = {r.customer_id: r for r in fs.normalize_features(df, ["a", "c"], ["customer_id", "churn_label"], "minmax").collect()}
    assert (mm[1].a, mm[2].a, mm[4].a) == (0.0, 0.5, 1.0) and mm[4].c == 0.0


def test_history_equals_one_snapshot_per_date(spark, odd):
    from functools import reduce
    from pyspark.sql import DataFrame
    from shoplake.sources.tables import load
    t = {n: load(spark, odd, n) for n in ["customers", "shop_orders", "payments",
                                          "support_tickets", "web_events"]}
    args = (t["customers"], t["shop_orders"], t["payments"], t["support_tickets"], t["web_events"])
    fast = fs.customer_stats_history(*args)
    slow = reduce(DataFrame.unionByName, [fs.customer_history_snapshot(*args, f"{d} 00:00:00")
                                          for d in fs.HISTORY_DATES])
    assert fast.count() == slow.count()
    assert fast.exceptAll(slow.select(*fast.columns)).count() == 0


def test_history_of_other_dates_is_computed_anew(spark, sf001, tmp_path):
    for date in ("2024-06-03", "2024-06-10"):
        found = fj.customer_stats_history_job(spark, sf001, [date], store_root=str(tmp_path))
        assert {str(r[0]) for r in found.select("event_timestamp").distinct().collect()} == {
            f"{date} 00:00:00"}
