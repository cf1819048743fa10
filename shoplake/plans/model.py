"""The churn model: feature vectors, reproducible splits, random-forest training, scoring and
evaluation.

Splits depend only on a seeded hash of the key, so they are the same on any partitioning and on
reruns. Metrics are aggregates computed on the cluster; only their few numbers reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import seeded_unit_hash
from shoplake.operators.ordered import running_sums, with_row_number
from shoplake.plans.marts import MODEL_FEATURES

LABEL = "churn_label"


def features_valid(columns=MODEL_FEATURES):
    """True when every feature is non-NULL and not NaN."""
    cond = F.lit(True)
    for c in columns:
        v = F.col(c).cast("double")
        cond = cond & v.isNotNull() & ~F.isnan(v)
    return cond


def assemble_features(df: DataFrame, key: str = "customer_id", columns=MODEL_FEATURES,
                      label: str = LABEL) -> DataFrame:
    """key, the ordered feature array (NULL becomes NaN, the row is kept) and the label."""
    values = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in columns]
    return df.select(key, F.array(*values).alias("features"),
                     F.col(label).cast("double").alias("label"))


def train_test_split(df: DataFrame, key: str = "customer_id", test: float = 0.3,
                     seed: int = 42) -> DataFrame:
    """Adds ``split``: 'test' when the seeded hash of the key falls below ``test``."""
    return df.withColumn("split", F.when(seeded_unit_hash(seed, F.col(key)) < F.lit(test),
                                         F.lit("test")).otherwise(F.lit("train")))


def stratified_split(df: DataFrame, key: str = "customer_id", label: str = LABEL,
                     test: float = 0.3, seed: int = 42) -> DataFrame:
    """Adds ``split`` so that each label class of n rows has exactly ceil(test * n) test rows,
    chosen by the seeded hash of the key (ties by key), independent of partitioning."""
    counts = {r[label]: r["n"] for r in
              df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    ranked = with_row_number(df.withColumn("_h", seeded_unit_hash(seed, F.col(key))),
                             ["_h", key], groups=[label], name="_pos")
    limit = F.lit(0)
    for cls, n in counts.items():
        cond = F.col(label).isNull() if cls is None else F.col(label) == F.lit(cls)
        limit = F.when(cond, F.lit(math.ceil(test * n - 1e-9))).otherwise(limit)
    return (ranked.withColumn("split", F.when(F.col("_pos") <= limit, F.lit("test"))
                              .otherwise(F.lit("train")))
            .drop("_h", "_pos"))


def random_forest_pipeline(trees: int = 20, depth: int = 5, seed: int = 42,
                           columns=MODEL_FEATURES) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features_vec",
                                handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="features_vec", labelCol="_label",
                                    numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[assembler, forest])


def training_rows(df: DataFrame, columns=MODEL_FEATURES, label: str = LABEL) -> DataFrame:
    """Rows usable for fitting: every feature present and a label, features as doubles."""
    return df.where(features_valid(columns) & F.col(label).isNotNull()).select(
        *[F.col(c).cast("double").alias(c) for c in columns],
        F.col(label).cast("double").alias("_label"))


def train_random_forest(train: DataFrame, trees: int = 20, depth: int = 5, seed: int = 42,
                        columns=MODEL_FEATURES, label: str = LABEL) -> PipelineModel:
    """Fit the forest. Fails when the training rows do not hold both classes."""
    rows = training_rows(train, columns, label).persist()
    try:
        zeros, ones, n = rows.agg(F.count_if(F.col("_label") == 0), F.count_if(F.col("_label") == 1),
                                  F.count("*")).first()
        if not zeros or not ones or zeros + ones != n:
            raise ValueError(f"training needs labels 0 and 1 alone, found {zeros} of 0, {ones} of 1 "
                             f"and {n - zeros - ones} others")
        return random_forest_pipeline(trees, depth, seed, columns).fit(rows)
    finally:
        rows.unpersist()


def forest_params(model: PipelineModel) -> dict:
    forest = model.stages[-1]
    return {"num_trees": int(forest.getNumTrees), "max_depth": int(forest.getMaxDepth()),
            "seed": int(forest.getSeed()), "num_features": int(forest.numFeatures)}


def score(model: PipelineModel, df: DataFrame, columns=MODEL_FEATURES) -> DataFrame:
    """Adds ``prediction`` and the class-1 ``prediction_probability``; both NULL when a feature
    is NULL or NaN. The input columns are kept."""
    keep = df.columns
    prepared = df.withColumns({c: F.col(c).cast("double") for c in columns})
    scored = model.transform(prepared)
    valid = features_valid(columns)
    return scored.select(
        *[F.col(c) for c in keep],
        F.when(valid, F.col("prediction")).alias("prediction"),
        F.when(valid, vector_to_array("probability")[1]).alias("prediction_probability"))


def accuracy(scored: DataFrame, label: str = LABEL) -> DataFrame:
    ok = F.col(label).isNotNull() & F.col("prediction").isNotNull()
    return scored.agg(F.count_if(ok).alias("n"),
                      F.count_if(ok & (F.col("prediction") == F.col(label))).alias("correct")
                      ).select("n", "correct",
                               F.try_divide(F.col("correct").cast("double"), F.col("n"))
                               .alias("accuracy"))


def f1_score(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """F1 of the positive class: 2tp / (2tp + fp + fn), NULL when that is 0/0."""
    ok = F.col(label).isNotNull() & F.col("prediction").isNotNull()
    y, p = F.col(label) == 1, F.col("prediction") == 1
    counts = scored.where(ok).agg(F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
                                  F.count_if(y & ~p).alias("fn"))
    return counts.select("tp", "fp", "fn", F.try_divide(
        (2 * F.col("tp")).cast("double"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"))


def roc_auc(scored: DataFrame, label: str = LABEL, score_col: str = "prediction_probability"
            ) -> DataFrame:
    """Exact area under the ROC curve with tied scores counted half (Mann-Whitney).

    Rows are reduced to (score, positives, negatives); the negatives ranked below each score
    come from a distributed running total over the distinct scores, never a one-task sort.
    """
    rows = scored.where(F.col(label).isNotNull() & F.col(score_col).isNotNull())
    per_score = rows.groupBy(F.col(score_col).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    ranked = running_sums(per_score, ["s"], {"neg_below": F.col("neg")}, inclusive=False)
    wins = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("w"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return wins.select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("w") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("roc_auc"))
