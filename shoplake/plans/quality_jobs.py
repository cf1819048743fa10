"""Data-quality jobs: source constraint checks, mart data tests and expectation suites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import DEFAULT_AS_OF
from shoplake.operators import quality as q
from shoplake.plans import marts
from shoplake.plans.context import Sources, run_store
from shoplake.plans.staging import STAGING_MODELS, staged_sources
from shoplake.session import new_run_dir, run_concurrently
from shoplake.sources.schemas import ENUMERATIONS, EVENT_TYPES, FOREIGN_KEYS, PRIMARY_KEYS


class QualityFailure(RuntimeError):
    """Raised when a gating check fails; carries the failing result rows."""

    def __init__(self, message: str, rows):
        super().__init__(message)
        self.rows = rows


def _c360(src: Sources, as_of) -> DataFrame:
    return marts.customer_360(src["customers"], src["shop_orders"], src["payments"],
                              src["support_tickets"], src["web_events"], as_of)


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts for customers.email, shop_orders.customer_id and web_events.customer_id."""
    src = Sources(spark, data_dir)
    return q.union_results([
        q.run_rules(src["customers"], "customers", [q.not_null("email")]),
        q.run_rules(src["shop_orders"], "shop_orders", [q.not_null("customer_id")]),
        q.run_rules(src["web_events"], "web_events", [q.not_null("customer_id")]),
    ])


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated values (not rows) of key columns; NULLs ignored, exact comparison."""
    src = Sources(spark, data_dir)
    return q.union_results([
        q.run_rules(src["customers"], "customers", [q.unique("customer_id"), q.unique("email")]),
        q.run_rules(src["order_items"], "order_items", [q.unique("item_id")]),
        q.run_rules(src["web_events"], "web_events", [q.unique("event_id")]),
    ])


def check_accepted_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values outside each enumerated column's list; NULL passes."""
    src = Sources(spark, data_dir)
    parts = [q.run_rules(src[table], table, [q.accepted_values(column, values)])
             for table, column, values in ENUMERATIONS]
    parts.append(q.run_rules(src["web_events"], "web_events",
                             [q.accepted_values("event_type", EVENT_TYPES)]))
    return q.union_results(parts)


def check_between_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows outside inclusive bounds (NaN fails) on customer_360 and the scoring requests."""
    src = Sources(spark, data_dir)
    return q.union_results([
        q.run_rules(_c360(src, as_of), "customer_360",
                    [q.between("total_orders", 0), q.between("lifetime_value", 0)]),
        q.run_rules(src["score_requests"], "score_requests",
                    [q.between("lifetime_value", 0), q.between("avg_order_value", 0)]),
    ])


def check_distinct_in_set_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
                              ) -> DataFrame:
    """Observed churn_label values of customer_360 and those outside {0, 1}."""
    return q.distinct_in_set(_c360(Sources(spark, data_dir), as_of), "customer_360",
                             "churn_label", [0, 1])


def check_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan child rows of the seven declared foreign keys of the source database."""
    src = Sources(spark, data_dir)
    return q.union_results([q.foreign_key_orphans(src[child], child, col, src[parent], pcol)
                            for child, col, parent, pcol in FOREIGN_KEYS])


def source_constraint_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """All declared constraints of the source database in one result: keys, unique email,
    enumerations and foreign keys."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        rules = [q.not_null(key), q.unique(key)]
        if table == "customers":
            rules.append(q.unique("email"))
        rules += [q.accepted_values(c, v) for t, c, v in ENUMERATIONS if t == table]
        parts.append(q.run_rules(tables[table], table, rules))
    parts += [q.foreign_key_orphans(tables[child], child, col, tables[parent], pcol)
              for child, col, parent, pcol in FOREIGN_KEYS]
    return q.union_results(parts)


def enforce_primary_keys(results: DataFrame, exempt=("web_events",)) -> None:
    """Raise when a primary key is NULL or repeated. Tables listed in ``exempt`` carry replayed
    copies of whole rows by design (the web tracker); there only a NULL key is fatal, repeats are
    just reported."""
    failed = (results.where((F.col("check").isin("not_null", "unique")) & ~F.col("success"))
              .join(F.broadcast(results.sparkSession.createDataFrame(
                  list(PRIMARY_KEYS.items()), "table_name STRING, column STRING")),
                  ["table_name", "column"])
              .where((F.col("check") == "not_null") | ~F.col("table_name").isin(list(exempt)))
              .collect())
    if failed:
        raise QualityFailure(f"primary key violated: {[(r.table_name, r.check) for r in failed]}",
                             failed)


def source_constraint_checks_job(spark: SparkSession, data_dir: str,
                                 fail_on_key_violation: bool = True) -> DataFrame:
    """All declared source constraints in one result: keys, email, enumerations, FKs.

    A violated primary key stops the run, unless ``fail_on_key_violation`` is off.
    """
    src = Sources(spark, data_dir)
    path = new_run_dir(spark, "constraint_checks")
    source_constraint_checks({t: src[t] for t in PRIMARY_KEYS}).write.parquet(path)
    results = spark.read.parquet(path)
    if fail_on_key_violation:
        enforce_primary_keys(results)
    return results


# The expectation suite run on customer_360 and on the training set.
SUITE_RULES = [
    ("not_null", "customer_id", None),
    ("between", "total_orders", (0, None)),
    ("between", "lifetime_value", (0, None)),
    ("distinct_in_set", "churn_label", (0, 1)),
]


def run_expectation_suite(df: DataFrame, rules=SUITE_RULES) -> DataFrame:
    """One row per applicable rule: expectation, column, element_count, unexpected_count,
    success. A rule on a column the table lacks is skipped."""
    present = set(df.columns)
    row_rules, set_rules = [], []
    for kind, column, arg in rules:
        if column not in present:
            continue
        if kind == "not_null":
            row_rules.append(q.not_null(column))
        elif kind == "between":
            row_rules.append(q.between(column, *arg))
        elif kind == "distinct_in_set":
            set_rules.append((column, arg))
    parts = []
    if row_rules:
        parts.append(q.run_rules(df, "t", row_rules)
                     .select(F.col("check").alias("expectation"), "column", "element_count",
                             "unexpected_count"))
    for column, allowed in set_rules:
        values = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("c"))
        bad = F.col("v").isNotNull() & ~F.col("v").isin(list(allowed))
        parts.append(values.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("element_count"),
                                F.count_if(bad).cast("bigint").alias("unexpected_count"))
                     .select(F.lit("distinct_in_set").alias("expectation"),
                             F.lit(column).alias("column"), "element_count", "unexpected_count"))
    out = q.union_results(parts)
    return out.withColumn("success", F.col("unexpected_count") == 0)


def store_suite_result(result: DataFrame, suite: str, store, table: str = "suite_results"
                       ) -> None:
    """Append a suite result, stamped with run time and suite name, to a results table.

    Each result is its own committed part, so several suites may append at the same time.
    """
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    store.append(table, result.select(F.lit(suite).alias("suite"),
                                      F.lit(run_time).alias("run_time"), "*"))


def expectation_suite_customer_360_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                       store_root: str | None = None) -> DataFrame:
    """Run the four-rule suite on customer_360 and store the result."""
    store = run_store(spark, "suite_customer_360", store_root)
    store.replace("customer_360", _c360(Sources(spark, data_dir), as_of))
    result = run_expectation_suite(store.read("customer_360"))
    store_suite_result(result, "customer_360_suite", store)
    return result


def expectation_suite_training_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                   store_root: str | None = None) -> DataFrame:
    """Run the four-rule suite on the training set and store the result."""
    store = run_store(spark, "suite_training", store_root)
    store.replace("churn_training_dataset",
                  marts.churn_training_dataset(_c360(Sources(spark, data_dir), as_of)))
    result = run_expectation_suite(store.read("churn_training_dataset"))
    store_suite_result(result, "churn_training_suite", store)
    return result


# The five declared data tests of the customer mart: (test, column, accepted values).
MART_TESTS = [
    ("not_null", "customer_id", None),
    ("unique", "customer_id", None),
    ("not_null", "total_orders", None),
    ("not_null", "lifetime_value", None),
    ("accepted_values", "churn_label", (0, 1)),
]


def run_data_tests(c360: DataFrame, table: str = "customer_360") -> DataFrame:
    """test_name, failures, status for the five declared tests of the customer mart."""
    rules = []
    for test, column, values in MART_TESTS:
        if test == "not_null":
            rules.append(q.not_null(column))
        elif test == "unique":
            rules.append(q.unique(column))
        else:
            rules.append(q.accepted_values(column, values))
    results = q.run_rules(c360, table, rules)
    return results.select(
        F.concat_ws("_", "check", "table_name", "column").alias("test_name"),
        F.col("unexpected_count").alias("failures"),
        F.when(F.col("unexpected_count") == 0, F.lit("pass")).otherwise(F.lit("fail"))
        .alias("status"))


def build_marts(store, src, as_of) -> None:
    """Write the four marts of the warehouse at ``as_of``; independent marts are written
    concurrently, the training set after customer_360 (which it reads)."""
    run_concurrently([
        lambda: store.replace("customer_behavior",
                              marts.customer_behavior(src["web_events"], as_of)),
        lambda: store.replace("product_performance",
                              marts.product_performance(src["products"], src["order_items"],
                                                        as_of)),
        lambda: store.replace("customer_360", _c360(src, as_of)),
    ])
    store.replace("churn_training_dataset",
                  marts.churn_training_dataset(store.read("customer_360")), note=str(as_of))


def mart_build_and_test_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            store_root: str | None = None) -> DataFrame:
    """Write the four marts from staging, run the data tests and stop (raise) when any test fails."""
    store, src = run_store(spark, "marts", store_root), Sources(spark, data_dir)
    staged = {model: build(src[source]) for model, (source, build) in STAGING_MODELS.items()}
    build_marts(store, staged_sources(staged), as_of)
    tests = run_data_tests(store.read("customer_360"))
    failed = tests.where(F.col("status") == "fail").collect()
    if failed:
        raise QualityFailure(f"mart tests failed: {[r.test_name for r in failed]}", failed)
    return tests
