"""Model jobs: splits against DuckDB, metrics against brute force and MLlib, scoring laws."""

import itertools
import random

import pytest
from shoplake.plans import model as m
from shoplake.plans import model_jobs as mj


def test_split_ignores_partitioning(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "customer_id")
    a = m.train_test_split(df.repartition(1)).collect()
    b = m.train_test_split(df.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    share = sum(r.split == "test" for r in a) / len(a)
    assert abs(share - 0.3) < 0.03


def _scored_rows():
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        label = rnd.random() < 0.4
        score = round(rnd.random() * 0.5 + (0.4 if label else 0.0), 1)  # coarse: many ties
        rows.append((i, float(label), float(score >= 0.5), score))
    rows += [(1000, None, 1.0, 0.9), (1001, 1.0, None, None)]  # ignored rows
    return rows


def test_metrics_against_brute_force(spark):
    rows = _scored_rows()
    df = spark.createDataFrame(rows, "customer_id BIGINT, churn_label DOUBLE, prediction DOUBLE, "
                                     "prediction_probability DOUBLE")
    valid = [r for r in rows if r[1] is not None and r[2] is not None]
    acc = m.accuracy(df).collect()[0]
    assert acc.n == len(valid) and acc.correct == sum(r[1] == r[2] for r in valid)
    pos = [r[3] for r in rows if r[1] == 1.0 and r[3] is not None]
    neg = [r[3] for r in rows if r[1] == 0.0 and r[3] is not None]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    auc = m.roc_auc(df).collect()[0]
    assert (auc.positives, auc.negatives) == (len(pos), len(neg))
    assert auc.roc_auc == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F
    ev = BinaryClassificationEvaluator(rawPredictionCol="prediction_probability",
                                       labelCol="churn_label", numBins=0)
    assert auc.roc_auc == pytest.approx(ev.evaluate(df.where(
        F.col("churn_label").isNotNull() & F.col("prediction_probability").isNotNull())), rel=1e-9)
    tp = sum(r[1] == 1 and r[2] == 1 for r in valid)
    fp = sum(r[1] == 0 and r[2] == 1 for r in valid)
    fn = sum(r[1] == 1 and r[2] == 0 for r in valid)
    f1 = m.f1_score(df).collect()[0]
    assert (f1.tp, f1.fp, f1.fn) == (tp, fp, fn)
    assert f1.f1 == pytest.approx(2 * tp / (2 * tp + fp + fn))


def test_metrics_degenerate(spark):
    one_class = spark.createDataFrame([(1, 1.0, 1.0, 0.7), (2, 1.0, 0.0, 0.2)],
                                      "customer_id BIGINT, churn_label DOUBLE, prediction DOUBLE, "
                                      "prediction_probability DOUBLE")
    assert m.roc_auc(one_class).collect()[0].roc_auc is None
    none = one_class.where("customer_id < 0")
    assert m.accuracy(none).collect()[0].accuracy is None
    no_pos = spark.createDataFrame([(1, 0.0, 0.0, 0.1)], one_class.schema)
    assert m.f1_score(no_pos).collect()[0].f1 is None


def test_training_needs_both_classes(spark):
    df = spark.createDataFrame([(float(i), 1) for i in range(10)], "age DOUBLE, churn_label INT")
    for c in m.MODEL_FEATURES[1:]:
        df = df.withColumn(c, df.age)
    with pytest.raises(ValueError):
        m.train_random_forest(df)


def test_scoring_laws(spark, sf001, tmp_path):
    store_root = str(tmp_path / "model")
    params = mj.train_random_forest_job(spark, sf001, store_root=store_root).collect()[0]
    assert (params.num_trees, params.max_depth, params.seed, params.num_features) == (20, 5, 42, 8)
    assert params.train_accuracy >= 0.9
    scored = mj.score_batch_job(spark, sf001, store_root=store_root).collect()
    with_pred = [r for r in scored if r.prediction is not None]
    assert all(0.0 <= r.prediction_probability <= 1.0 for r in with_pred)
    assert all((r.prediction == 1.0) == (r.prediction_probability > 0.5) for r in with_pred
               if r.prediction_probability != 0.5)
    assert sum(r.prediction == r.churn_label for r in with_pred) >= 0.9 * len(with_pred)
    # Reloaded model scores equal the in-memory model's.
    served = mj.score_saved_model_job(spark, sf001, store_root=store_root)
    model = mj.fitted_model(spark, sf001, mj.run_store(spark, "x", store_root))
    from shoplake.sources.tables import load
    direct = mj.score_requests(model, load(spark, sf001, "score_requests"))
    assert sorted(served.collect()) == sorted(direct.collect())
    run = mj.churn_model_training_job(spark, sf001, store_root=store_root).collect()[0]
    assert run.n_train + run.n_test == len(scored)
    assert abs(run.n_test / len(scored) - 0.3) <= 0.03
    assert run.accuracy >= 0.9 and run.roc_auc >= 0.95
