"""Quality checks: DuckDB statements on the test tables, and hand-built edge cases."""

import math

import pytest
from shoplake.operators import quality as q
from shoplake.plans import quality_jobs as qj

CASES = [
    ("check_not_null", qj.check_not_null_job),
    ("check_unique", qj.check_unique_job),
    ("check_accepted_values", qj.check_accepted_values_job),
    ("check_foreign_keys", qj.check_foreign_keys_job),
    ("check_between", qj.check_between_job),
    ("expectation_suite_customer_360", qj.expectation_suite_customer_360_job),
    ("expectation_suite_training", qj.expectation_suite_training_job),
    ("mart_build_and_test", qj.mart_build_and_test_job),
]


def test_rules_on_edge_rows(spark):
    df = spark.createDataFrame(
        [(1, "a", 1.0), (1, "A", float("nan")), (2, None, -1.0), (None, "a", None), (3, "x", 5.0)],
        "k BIGINT, s STRING, v DOUBLE")
    rows = {(r.check, r.column): r for r in q.run_rules(df, "t", [
        q.not_null("k"), q.unique("k"), q.unique("s"), q.between("v", 0, 4),
        q.accepted_values("s", ["a", "x"])]).collect()}
    assert rows[("not_null", "k")].unexpected_count == 1
    assert rows[("unique", "k")].unexpected_count == 1      # value 1 twice; NULL ignored
    assert rows[("unique", "s")].unexpected_count == 1      # 'a' twice; 'A' differs by case
    assert rows[("between", "v")].unexpected_count == 3     # NaN, -1 and 5; NULL skipped
    assert rows[("accepted_values", "s")].unexpected_count == 1  # 'A'
    assert all(r.element_count == 5 for r in rows.values())
    assert not rows[("between", "v")].success


def test_empty_table_passes(spark):
    df = spark.createDataFrame([], "k BIGINT, v DOUBLE")
    rows = q.run_rules(df, "t", [q.not_null("k"), q.unique("k"), q.between("v", 0)]).collect()
    assert all(r.element_count == 0 and r.unexpected_count == 0 and r.success for r in rows)


def test_foreign_key_orphans(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (9,), (9,)], "p BIGINT")
    parent = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    r = q.foreign_key_orphans(child, "c", "p", parent, "id").collect()[0]
    assert (r.element_count, r.unexpected_count, r.success) == (6, 2, False)


def test_distinct_in_set_reports_values(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,), (1,)], "label INT")
    r = q.distinct_in_set(df, "t", "label", [0, 1]).collect()[0]
    assert r.observed == ["0", "1", "2"] and r.unexpected == ["2"] and not r.success


def test_distinct_in_set_job(spark, sf001):
    r = qj.check_distinct_in_set_job(spark, sf001).collect()[0]
    assert r.table_name == "customer_360" and r.success and set(r.observed) <= {"0", "1"}


def test_source_constraints_cover_all_declared_checks(spark, odd):
    rows = qj.source_constraint_checks_job(spark, odd).collect()
    kinds = {(r.check, r.table_name, r.column) for r in rows}
    assert len(rows) == len(kinds) == 8 * 2 + 1 + 5 + 7
    # Replayed events repeat event_id by design; that is reported, not fatal.
    qj.enforce_primary_keys(spark.createDataFrame(
        [(r.check, r.table_name, r.column, r.element_count, r.unexpected_count, r.success)
         for r in rows], q.RESULT_DDL))


def test_data_tests_fail_the_run(spark):
    c360 = spark.createDataFrame([(1, 1, 1.0, 0), (1, None, 2.0, 2)],
                                 "customer_id BIGINT, total_orders BIGINT, lifetime_value DOUBLE, churn_label INT")
    rows = {r.test_name: r for r in qj.run_data_tests(c360).collect()}
    assert rows["unique_customer_360_customer_id"].status == "fail"
    assert rows["not_null_customer_360_total_orders"].failures == 1
    assert rows["accepted_values_customer_360_churn_label"].failures == 1
    assert rows["not_null_customer_360_lifetime_value"].status == "pass"


def test_suite_skips_missing_columns(spark):
    df = spark.createDataFrame([(1, -1.0), (2, math.nan)], "customer_id BIGINT, lifetime_value DOUBLE")
    rows = {(r.expectation, r.column): r for r in qj.run_expectation_suite(df).collect()}
    assert set(rows) == {("not_null", "customer_id"), ("between", "lifetime_value")}
    assert rows[("between", "lifetime_value")].unexpected_count == 2


def test_suite_results_are_appended(spark, sf001, tmp_path):
    from shoplake.sources.tables import TableStore
    root = str(tmp_path / "suites")
    qj.expectation_suite_customer_360_job(spark, sf001, store_root=root)
    qj.expectation_suite_customer_360_job(spark, sf001, store_root=root)
    stored = TableStore(spark, root).read("suite_results")
    assert stored.count() == 8
    assert {r.suite for r in stored.select("suite").distinct().collect()} == {"customer_360_suite"}


def test_distinct_in_set_reports_every_value(spark):
    r = q.distinct_in_set(spark.range(1500), "t", "id", [0]).collect()[0]
    assert len(r.observed) == 1500 and len(r.unexpected) == 1499


def test_null_event_ids_stop_the_run(spark):
    rows = [("unique", "web_events", "event_id", 5, 2, False), ("not_null", "web_events", "event_id", 5, 0, True)]
    qj.enforce_primary_keys(spark.createDataFrame(rows, q.RESULT_DDL))
    rows[1] = ("not_null", "web_events", "event_id", 5, 1, False)
    with pytest.raises(qj.QualityFailure):
        qj.enforce_primary_keys(spark.createDataFrame(rows, q.RESULT_DDL))


def test_rules_share_one_scan(spark, tmp_path):
    spark.sql("select id, cast(if(id = 3, '-0.0', '0.0') as double) as v from range(9)"
              ).write.parquet(f"{tmp_path}/t")
    checked = q.run_rules(spark.read.parquet(f"{tmp_path}/t"), "t", [
        q.unique("id"), q.unique("v"), q.not_null("id"), q.accepted_values("id", [1, 2])])
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    assert [r.unexpected_count for r in checked.collect()] == [0, 1, 0, 7]  # zeros are equal
