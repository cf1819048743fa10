"""A churn forecast learnt from what customers did next.

The training rows of several past dates are labelled by the orders of the weeks after each date,
and the model is tested on a date later than all of these. Features only see what was known at
their date.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import as_of_lit
from shoplake.plans import marts
from shoplake.plans import model as m
from shoplake.plans.context import Sources
from shoplake.session import new_run_dir

TRAIN_DATES = (dt.datetime(2024, 3, 17), dt.datetime(2024, 4, 21))
TEST_DATE = dt.datetime(2024, 5, 26)
HORIZON = dt.timedelta(days=35)


def features_at(customers: DataFrame, orders: DataFrame, tickets: DataFrame, events: DataFrame,
                as_of: dt.datetime) -> DataFrame:
    """The model's features of all customers, from rows dated at or before ``as_of``."""
    date = as_of_lit(as_of)
    return marts.churn_training_dataset(marts.customer_360(
        customers, orders.where(F.col("order_date") <= date), None,
        tickets.where(F.col("created_at") <= date), events.where(F.col("event_ts") <= date), as_of))


def outcome_rows(customers: DataFrame, orders: DataFrame, tickets: DataFrame, events: DataFrame,
                 as_of: dt.datetime, horizon: dt.timedelta = HORIZON) -> DataFrame:
    """The features at ``as_of`` of the customers who had ordered by then, with ``churned``.

    A customer churned if no order of any status follows within ``horizon``.
    """
    date = as_of_lit(as_of)
    features = features_at(customers, orders, tickets, events, as_of)
    stayed = (orders.where((F.col("order_date") > date) & (F.col("order_date") <= date + F.lit(horizon)))
              .groupBy("customer_id").agg(F.lit(0).alias("churned")))
    return (features.where("total_orders > 0").join(stayed, "customer_id", "left")
            .withColumn("churned", F.coalesce("churned", F.lit(1))))


def churn_forecast_training_job(spark: SparkSession, data_dir: str, train_dates=TRAIN_DATES,
                                test_date: dt.datetime = TEST_DATE, horizon: dt.timedelta = HORIZON,
                                root: str | None = None) -> DataFrame:
    """Fit the forest on the outcomes of the training dates; one row of results for each date.

    Below ``root`` each run has a folder of its own with the labelled ``rows`` (partitioned by
    date), the fitted ``model``, and its ``results`` with the forest's parameters.
    """
    if max(train_dates) + horizon > test_date:
        raise ValueError("outcomes of the training dates must be known at the test date")
    src = Sources(spark, data_dir)
    run = new_run_dir(spark, "churn_forecast") if root is None else (
        f"{root}/run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}")
    dated = [outcome_rows(src["customers"], src["shop_orders"], src["support_tickets"],
                          src["web_events"], d, horizon).withColumn("part", F.lit(part))
             for part, dates in (("train", train_dates), ("test", [test_date])) for d in dates]
    labelled = reduce(DataFrame.unionByName, dated)
    (labelled.withColumn("as_of_date", F.to_date("event_timestamp"))
     .write.partitionBy("part", "as_of_date").parquet(f"{run}/rows"))
    rows = spark.read.schema(labelled.schema).parquet(f"{run}/rows")
    model = m.train_random_forest(rows.where("part = 'train'"), label="churned")
    model.write().save(f"{run}/model")

    counts = rows.groupBy(F.col("event_timestamp").alias("as_of"), "part").agg(
        F.count("*").alias("customers"), F.count_if(F.col("churned") == 1).alias("churned_customers"),
        F.count_if(F.col("churned") == F.col("churn_label")).alias("rule_hits"))
    scored = m.score(model, rows)
    areas = reduce(DataFrame.union, [
        m.roc_auc(scored.where(F.col("event_timestamp") == as_of_lit(d)), label="churned")
        .select(as_of_lit(d).alias("as_of"), "roc_auc") for d in (*train_dates, test_date)])
    parameters = {**m.forest_params(model), "horizon_days": horizon.days}
    (counts.join(areas, "as_of", "left").withColumns({k: F.lit(v) for k, v in parameters.items()})
     .write.parquet(f"{run}/results"))
    return spark.read.parquet(f"{run}/results").drop(*parameters)


CANDIDATES = ((20, 5), (20, 10), (50, 5), (50, 10))  # trees and depth


def best_candidate(tried: list[tuple[int, int, float | None]]) -> tuple[int, int]:
    """Trees and depth with the highest area; no area is the lowest, ties go to the smaller."""
    trees, depth, _ = max(tried, key=lambda c: (-1.0 if c[2] is None else c[2], -c[0], -c[1]))
    return trees, depth


def churn_model_selection_job(spark: SparkSession, data_dir: str, candidates=CANDIDATES,
                              as_of: dt.datetime = dt.datetime(2024, 7, 1),
                              root: str | None = None) -> DataFrame:
    """Compare forests on real outcomes, keep the best and score every customer with it.

    Candidates learn from the first training date and are compared on the second. The chosen one
    learns again from both and is tested on the test date, which has no part in the choice. Each
    run's folder holds the labelled ``rows``, the chosen ``model``, the ``scores`` of all customers
    at ``as_of`` and the ``results``, one row for each candidate.
    """
    src = Sources(spark, data_dir)
    tables = [src[t] for t in ("customers", "shop_orders", "support_tickets", "web_events")]
    run = new_run_dir(spark, "churn_selection") if root is None else (
        f"{root}/run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}")
    labelled = reduce(DataFrame.unionByName, [outcome_rows(*tables, d)
                                              for d in (*TRAIN_DATES, TEST_DATE)])
    labelled.write.parquet(f"{run}/rows")
    rows = spark.read.schema(labelled.schema).parquet(f"{run}/rows")
    first, second, last = (rows.where(F.col("event_timestamp") == as_of_lit(d))
                           for d in (*TRAIN_DATES, TEST_DATE))

    def area(model, part: DataFrame) -> float | None:
        return m.roc_auc(m.score(model, part), label="churned").first()["roc_auc"]
    tried = [(trees, depth, area(m.train_random_forest(first, trees, depth, label="churned"), second))
             for trees, depth in candidates]
    best = best_candidate(tried)
    model = m.train_random_forest(first.union(second), *best, label="churned")
    model.write().save(f"{run}/model")
    m.score(model, features_at(*tables, as_of)).write.parquet(f"{run}/scores")

    n_train, n_validation = (part.where(m.features_valid()).count() for part in (first, second))
    test_area = area(model, last)
    spark.createDataFrame(
        [(trees, depth, n_train, n_validation, found, (trees, depth) == best,
          test_area if (trees, depth) == best else None) for trees, depth, found in tried],
        "num_trees INT, max_depth INT, n_train BIGINT, n_validation BIGINT, validation_auc DOUBLE, "
        "chosen BOOLEAN, test_auc DOUBLE").coalesce(1).write.parquet(f"{run}/results")
    return spark.read.parquet(f"{run}/results")
