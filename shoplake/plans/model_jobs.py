"""Entry points for the churn model jobs: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import DEFAULT_AS_OF
from shoplake.plans import marts
from shoplake.plans import model as m
from shoplake.plans.context import Sources, run_store
from shoplake.sources.tables import TableStore

SCORED_COLUMNS = ["customer_id", *marts.MODEL_FEATURES, "churn_label", "prediction",
                  "prediction_probability"]


def training_set(spark: SparkSession, data_dir: str, store: TableStore, as_of=DEFAULT_AS_OF
                 ) -> DataFrame:
    """The training rows at ``as_of``, written once per run and read back."""
    if not store.exists("churn_training_dataset", str(as_of)):
        src = Sources(spark, data_dir)
        c360 = marts.customer_360(src["customers"], src["shop_orders"], src["payments"],
                                  src["support_tickets"], src["web_events"], as_of)
        store.replace("churn_training_dataset", marts.churn_training_dataset(c360),
                      note=str(as_of))
    return store.read("churn_training_dataset")


def _rows_used(store: TableStore, as_of) -> str:
    """Names the training rows that a split, model or score is from: their date and version."""
    return f"{as_of} {store.last_commit('churn_training_dataset')['version']}"


def split_training_set(training: DataFrame, store: TableStore, as_of=DEFAULT_AS_OF) -> DataFrame:
    if not store.exists("training_split", _rows_used(store, as_of)):
        store.replace("training_split", m.train_test_split(training), note=_rows_used(store, as_of))
    return store.read("training_split")


def fitted_model(spark: SparkSession, data_dir: str, store: TableStore, as_of=DEFAULT_AS_OF
                 ) -> PipelineModel:
    """Fit the forest on the train part, or reload the one that this store has for these rows.

    Each fit is saved to a folder of its own before it is registered, so one that was stopped in
    between doesn't stand in the way of the next.
    """
    path = f"{store.root}/models/churn_forest-{uuid.uuid4().hex[:12]}"
    training = training_set(spark, data_dir, store, as_of)
    if store.exists("churn_model_registry", _rows_used(store, as_of)):
        return PipelineModel.load(store.read("churn_model_registry").collect()[0]["path"])
    split = split_training_set(training, store, as_of)
    model = m.train_random_forest(split.where(F.col("split") == "train"))
    model.write().save(path)
    store.replace("churn_model_registry", spark.createDataFrame(
        [(path, *m.forest_params(model).values())],
        "path STRING, num_trees INT, max_depth INT, seed BIGINT, num_features INT"),
        note=_rows_used(store, as_of))
    return model


def scored_set(spark: SparkSession, data_dir: str, store: TableStore, as_of=DEFAULT_AS_OF
               ) -> DataFrame:
    """Every training row scored, written once for the same rows; keeps the key and the split."""
    training = training_set(spark, data_dir, store, as_of)
    if not store.exists("scored_set", _rows_used(store, as_of)):
        model = fitted_model(spark, data_dir, store, as_of)
        split = split_training_set(training, store, as_of)
        scored = m.score(model, split.select(
            "customer_id", *[F.col(c).cast("double").alias(c) for c in marts.MODEL_FEATURES],
            F.col("churn_label").cast("double").alias("churn_label"), "split"))
        store.replace("scored_set", scored, note=_rows_used(store, as_of))
    return store.read("scored_set")


def assemble_features_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each training row as key, the ordered array of the eight features (NULL as NaN) and label."""
    store = run_store(spark, "assemble")
    return m.assemble_features(training_set(spark, data_dir, store, as_of))


def train_test_split_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Seeded 70/30 split of the training rows by a hash of the key."""
    store = run_store(spark, "split")
    return m.train_test_split(training_set(spark, data_dir, store, as_of)).select(
        "customer_id", "split")


def stratified_split_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Seeded 70/30 split keeping the churn class shares exactly."""
    store = run_store(spark, "stratified")
    return m.stratified_split(training_set(spark, data_dir, store, as_of)).select(
        "customer_id", "churn_label", "split")


def train_random_forest_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            store_root: str | None = None) -> DataFrame:
    """Fit and save the forest; report the fitted parameters, rows used and train accuracy."""
    store = run_store(spark, "train", store_root)
    model = fitted_model(spark, data_dir, store, as_of)
    train = split_training_set(training_set(spark, data_dir, store, as_of), store, as_of).where(
        (F.col("split") == "train") & m.features_valid())
    acc = m.accuracy(m.score(model, train)).collect()[0]
    params = m.forest_params(model)
    return spark.createDataFrame(
        [(params["num_trees"], params["max_depth"], params["seed"], params["num_features"],
          acc["n"], acc["accuracy"])],
        "num_trees INT, max_depth INT, seed BIGINT, num_features INT, n_train BIGINT, "
        "train_accuracy DOUBLE")


def score_batch_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    store_root: str | None = None) -> DataFrame:
    """Score every training row with the fitted forest, keeping the key; stored."""
    store = run_store(spark, "score_batch", store_root)
    return scored_set(spark, data_dir, store, as_of).select(*SCORED_COLUMNS)


def _test_rows(spark, data_dir, as_of) -> DataFrame:
    store = run_store(spark, "evaluate")
    return scored_set(spark, data_dir, store, as_of).where(F.col("split") == "test")


def model_accuracy_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accuracy of the forest on the held-out part of the training set."""
    return m.accuracy(_test_rows(spark, data_dir, as_of))


def model_roc_auc_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact ROC AUC (ties count half) on the held-out part of the training set."""
    return m.roc_auc(_test_rows(spark, data_dir, as_of))


def model_f1_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """F1 of the churn class on the held-out part of the training set."""
    return m.f1_score(_test_rows(spark, data_dir, as_of))


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score incoming requests, each carrying the eight features; one row per request row."""
    return m.score(model, requests).select("request_id", "customer_id", "received_at",
                                            "prediction", "prediction_probability")


def score_saved_model_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          store_root: str | None = None) -> DataFrame:
    """Reload the saved forest and score every scoring request."""
    store = run_store(spark, "serve", store_root)
    fitted_model(spark, data_dir, store, as_of)
    reloaded = PipelineModel.load(store.read("churn_model_registry").collect()[0]["path"])
    return score_requests(reloaded, Sources(spark, data_dir)["score_requests"])


def churn_model_training_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             store_root: str | None = None) -> DataFrame:
    """Train, evaluate on the held-out part, save the model, score every customer and record
    parameters and metrics."""
    store = run_store(spark, "churn_training", store_root)
    model = fitted_model(spark, data_dir, store, as_of)
    scored = scored_set(spark, data_dir, store, as_of)
    test = scored.where(F.col("split") == "test")
    acc = m.accuracy(test).collect()[0]
    auc = m.roc_auc(test).collect()[0]
    counts = {r["split"]: r["n"] for r in
              scored.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    params = m.forest_params(model)
    result = spark.createDataFrame(
        [(counts.get("train", 0), counts.get("test", 0), acc["accuracy"], auc["roc_auc"],
          params["num_trees"], params["max_depth"])],
        "n_train BIGINT, n_test BIGINT, accuracy DOUBLE, roc_auc DOUBLE, num_trees INT, "
        "max_depth INT")
    store.replace("training_run", result)
    return store.read("training_run")
