"""Profiles by part, drift under a shift and the behaviour view with the return rate."""

from shoplake.plans import drift_jobs, feature_jobs, mart_jobs
from shoplake.sources.tables import TableStore


def test_profiles_of_both_parts(spark, sf001, tmp_path):
    rows = drift_jobs.quality_profile_by_part_job(spark, sf001, store_root=str(tmp_path)).collect()
    assert len(rows) == 18
    total = mart_jobs.churn_training_dataset_job(spark, sf001)
    by_part = {(r.part, r["column"]): r for r in rows}
    for column in drift_jobs.DRIFT_COLUMNS:
        both = [by_part[part, column] for part in ("reference", "current")]
        assert sum(r["count"] + r.missing for r in both) == total.count()
        known = [r for r in both if r["count"]]
        low, high = total.selectExpr(f"min(`{column}`)", f"max(`{column}`)").first()
        assert (min(r["min"] for r in known), max(r["max"] for r in known)) == (low, high)
    assert TableStore(spark, str(tmp_path)).read("quality_profile").count() == 22


def test_only_the_shifted_column_changes(spark, sf001, tmp_path):
    plain = {r["column"]: tuple(r)[:6] for r in drift_jobs.drift_report_job(spark, sf001).collect()}
    shifted = drift_jobs.drift_under_shift_job(spark, sf001, factor=3.0,
                                               store_root=str(tmp_path)).collect()
    assert {r["column"]: r.drift_unshifted for r in shifted} == {c: r[5] for c, r in plain.items()}
    assert [r["column"] for r in shifted if tuple(r)[:6] != plain[r["column"]]] == ["avg_order_value"]
    assert {r["column"]: r.drift for r in shifted}["avg_order_value"]


def test_behaviour_view_with_return_rate(spark, odd, tmp_path):
    got = feature_jobs.customer_behavior_lab_features_job(spark, odd, feature_root=str(tmp_path))
    again = feature_jobs.customer_behavior_lab_features_job(spark, odd, feature_root=str(tmp_path))
    want = mart_jobs.customer_360_lab_job(spark, odd).select(*got.columns)
    assert got.columns == ["customer_id", "event_timestamp", "page_views_30d", "support_tickets",
                           "return_rate"]
    assert sorted(again.collect()) == sorted(want.collect())
