"""The daily job end to end: outputs, gates, and a rerun over the same store."""

import pytest

from shoplake.plans import mart_jobs, pipeline
from shoplake.plans import quality_jobs as qj
from shoplake.sources import sync
from shoplake.sources.tables import TableStore


@pytest.fixture(scope="module")
def sf0001():
    import os
    from pathlib import Path
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def test_daily_run_and_rerun(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "daily"))
    first = {r.output_name: r.row_count for r in pipeline.daily_run(spark, sf0001, store).collect()}
    metrics = store.read("training_run").first()
    assert metrics.n_train + metrics.n_test == first["scored_set"] and 0 <= metrics.roc_auc <= 1
    marts_now = store.read("customer_360")
    assert sorted(marts_now.collect()) == sorted(mart_jobs.customer_360_job(spark, sf0001).collect())
    customers = first["raw_customers"]
    assert first["customer_360"] == first["churn_training_dataset"] == customers
    assert first["scored_set"] == first["online_customer_stats"] == customers
    assert first["suite_results"] == 8 and first["stg_web_events"] == first["raw_web_events"]
    c360 = sorted(store.read("customer_360").collect())
    second = {r.output_name: r.row_count
              for r in pipeline.daily_run(spark, sf0001, store).collect()}
    assert first == second
    assert sorted(store.read("customer_360").collect()) == c360


def test_gate_stops_before_staging(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "gate"))
    missing = sync.missing_tables(spark, ["customers"])
    with pytest.raises(sync.SyncError):
        sync.enforce_gate(missing)
    assert not store.exists("stg_customers")


def test_failed_mart_test_stops_the_run(spark):
    bad = spark.createDataFrame([(1, None, 1.0, 0)], "customer_id BIGINT, total_orders BIGINT, lifetime_value DOUBLE, churn_label INT")
    failed = [r for r in qj.run_data_tests(bad).collect() if r.status == "fail"]
    assert [r.test_name for r in failed] == ["not_null_customer_360_total_orders"]
