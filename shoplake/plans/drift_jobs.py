"""Profiling and drift jobs over the training set, the scored set and the scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import DEFAULT_AS_OF
from shoplake.functions.columns import clip_upper
from shoplake.operators import drift as dr
from shoplake.operators import profile as pr
from shoplake.operators import trend
from shoplake.operators.ordered import with_row_number
from shoplake.plans import marts
from shoplake.plans.context import Sources, run_store
from shoplake.plans.model_jobs import score_batch_job, training_set
from shoplake.session import new_run_dir
from shoplake.sources.tables import TableStore

DRIFT_COLUMNS = [*marts.MODEL_FEATURES, "churn_label"]


def split_reference_current(df: DataFrame, key: str = "customer_id",
                            n_reference: int | None = None) -> DataFrame:
    """Adds ``part``: the first max(4, floor(n / 2)) rows in key order are 'reference' (or
    ``n_reference`` rows when given), the rest 'current'. The key order is computed with
    distributed running counts, not a one-task window."""
    ranked = with_row_number(df, [key], name="_pos", count_name="_n")
    limit = (F.lit(n_reference) if n_reference is not None
             else F.greatest(F.lit(4), F.floor(F.col("_n") / 2)))
    return ranked.withColumn("part", F.when(F.col("_pos") <= limit, F.lit("reference"))
                             .otherwise(F.lit("current"))).drop("_pos", "_n")


def reference_and_current(spark: SparkSession, data_dir: str, store: TableStore,
                          as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """The training rows split into the reference and the current part, written once."""
    if not store.exists("drift_parts", str(as_of)):
        store.replace("drift_parts",
                      split_reference_current(training_set(spark, data_dir, store, as_of)),
                      note=str(as_of))
    parts = store.read("drift_parts")
    return parts.where(F.col("part") == "reference"), parts.where(F.col("part") == "current")


def split_reference_current_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                n_reference: int | None = None) -> DataFrame:
    """Reference and current parts of the training rows by key order."""
    store = run_store(spark, "split_parts")
    return split_reference_current(training_set(spark, data_dir, store, as_of),
                                   n_reference=n_reference).select("customer_id", "part")


def dataset_summary_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whole-table summary of customer_360: rows, missing cells, duplicates, empty columns."""
    store = run_store(spark, "summary")
    src = Sources(spark, data_dir)
    store.replace("customer_360", marts.customer_360(
        src["customers"], src["shop_orders"], src["payments"], src["support_tickets"],
        src["web_events"], as_of))
    return pr.dataset_summary(store.read("customer_360"))


def column_profile_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact profile of the eight model features: counts, distinct, mode, quartiles, mean, std."""
    store = run_store(spark, "profile")
    return pr.column_profile(training_set(spark, data_dir, store, as_of), marts.MODEL_FEATURES)


def column_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of the scoring requests' features, exact counts."""
    return pr.column_quantiles_approx(Sources(spark, data_dir)["score_requests"],
                                      marts.MODEL_FEATURES)


def correlation_matrix_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pearson correlation of every pair of the eight model features."""
    store = run_store(spark, "correlation")
    return pr.correlation_matrix(training_set(spark, data_dir, store, as_of),
                                 marts.MODEL_FEATURES)


def column_histogram_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         column: str = "avg_order_value", bins: int = 10) -> DataFrame:
    """avg_order_value of the reference and current parts on ten shared equal-width bins."""
    ref, cur = reference_and_current(spark, data_dir, run_store(spark, "histogram"), as_of)
    return pr.shared_histogram(spark, ref, cur, column, bins)


def _single_test(spark, data_dir, as_of, column, label, ordered=False):
    ref, cur = reference_and_current(spark, data_dir, run_store(spark, label), as_of)
    return dr.column_statistics(ref, cur, [column], ordered)[column]


def drift_ks_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                 column: str = "avg_order_value") -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test of avg_order_value, reference against current."""
    r = dr.ks_result(_single_test(spark, data_dir, as_of, column, "drift_ks", ordered=True))
    return spark.createDataFrame(
        [(r["n_ref"], r["n_cur"], r["statistic"], r["p_value"], r["drift"])],
        "n_ref BIGINT, n_cur BIGINT, statistic DOUBLE, p_value DOUBLE, drift BOOLEAN")


def drift_chi_square_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         column: str = "support_tickets") -> DataFrame:
    """Chi-square test of current support_tickets counts against reference shares."""
    r = dr.chi_square_result(_single_test(spark, data_dir, as_of, column, "drift_chi"))
    return spark.createDataFrame(
        [(r["n_ref"], r["n_cur"], r["statistic"], r["new_categories"], r["p_value"],
          r["drift"])],
        "n_ref BIGINT, n_cur BIGINT, statistic DOUBLE, new_categories INT, p_value DOUBLE, "
        "drift BOOLEAN")


def drift_z_test_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     column: str = "churn_label") -> DataFrame:
    """Two-proportion z-test of the churn label share, reference against current."""
    r = dr.z_test_result(_single_test(spark, data_dir, as_of, column, "drift_z"))
    return spark.createDataFrame(
        [(r["n_ref"], r["n_cur"], r["p_ref"], r["p_cur"], r["z"], r["p_value"], r["drift"])],
        "n_ref BIGINT, n_cur BIGINT, p_ref DOUBLE, p_cur DOUBLE, z DOUBLE, p_value DOUBLE, "
        "drift BOOLEAN")


def drift_wasserstein_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          column: str = "lifetime_value") -> DataFrame:
    """Wasserstein distance of lifetime_value, scaled by the reference deviation."""
    r = dr.wasserstein_result(_single_test(spark, data_dir, as_of, column, "drift_wd", ordered=True))
    return spark.createDataFrame([(r["distance"], r["scale"], r["statistic"], r["drift"])],
                                 "distance DOUBLE, scale DOUBLE, statistic DOUBLE, drift BOOLEAN")


def drift_jensen_shannon_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             column: str = "support_tickets") -> DataFrame:
    """Jensen-Shannon distance of support_tickets shares between reference and current."""
    r = dr.jensen_shannon_result(_single_test(spark, data_dir, as_of, column, "drift_js"))
    return spark.createDataFrame([(r["statistic"], r["drift"])],
                                 "statistic DOUBLE, drift BOOLEAN")


def drift_report(spark: SparkSession, ref: DataFrame, cur: DataFrame, columns: list[str]
                 ) -> DataFrame:
    """Per-column drift with the test chosen by column kind and reference size."""
    reference_rows = ref.count()
    stats = dr.column_statistics(ref, cur, columns)
    return spark.createDataFrame(dr.drift_report_rows(stats, columns, reference_rows),
                                 dr.REPORT_DDL)


def drift_report_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     store_root: str | None = None) -> DataFrame:
    """Per-column drift of the features and label with a test chosen by kind and size; stored."""
    store = run_store(spark, "drift_report", store_root)
    ref, cur = reference_and_current(spark, data_dir, store, as_of)
    store.replace("drift_report", drift_report(spark, ref, cur, DRIFT_COLUMNS))
    return store.read("drift_report")


def request_feature_drift_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
                              ) -> DataFrame:
    """Serving drift: incoming request features against the training set's."""
    store = run_store(spark, "serving_drift")
    ref = training_set(spark, data_dir, store, as_of)
    cur = Sources(spark, data_dir)["score_requests"]
    return drift_report(spark, ref, cur, marts.MODEL_FEATURES)


SCORED_DRIFT_COLUMNS = [*marts.MODEL_FEATURES, "churn_label", "prediction"]


def scored_parts(spark: SparkSession, data_dir: str, store: TableStore, as_of=DEFAULT_AS_OF
                 ) -> tuple[DataFrame, DataFrame]:
    """The reference and the current part of the scored customers, written before they are read."""
    store.replace("scored_parts", split_reference_current(
        score_batch_job(spark, data_dir, as_of, store.root)), note=str(as_of))
    parts = store.read("scored_parts")
    return parts.where(F.col("part") == "reference"), parts.where(F.col("part") == "current")


def scored_set_drift_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         store_root: str | None = None) -> DataFrame:
    """Drift between the first and second half (key order) of the scored set, over the
    features, the label and the model's prediction: the report the quality step publishes."""
    store = run_store(spark, "scored_drift", store_root)
    ref, cur = scored_parts(spark, data_dir, store, as_of)
    store.replace("scored_drift_report", drift_report(spark, ref, cur, SCORED_DRIFT_COLUMNS))
    return store.read("scored_drift_report")


def quality_profile_by_part_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                store_root: str | None = None) -> DataFrame:
    """Profiles of the reference and the current part of the scored customers, column by column.

    The stored table ``quality_profile`` covers the model's outputs too.
    """
    store = run_store(spark, "quality_profile", store_root)
    ref, cur = scored_parts(spark, data_dir, store, as_of)
    columns = [*SCORED_DRIFT_COLUMNS, "prediction_probability"]
    reference, current = (pr.column_profile(df, columns).select(F.lit(part).alias("part"), "*")
                          for part, df in (("reference", ref), ("current", cur)))
    store.replace("quality_profile", reference.unionByName(current))
    return store.read("quality_profile").where(F.col("column").isin(DRIFT_COLUMNS))


def drift_under_shift_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          factor: float = 1.15, store_root: str | None = None) -> DataFrame:
    """Does the drift report notice that current average order values are ``factor`` times as high?

    ``drift_unshifted`` is the verdict without the shift. The stored table ``drift_under_shift``
    covers the model's outputs too, with probabilities of 1 at most.
    """
    store = run_store(spark, "drift_under_shift", store_root)
    ref, cur = scored_parts(spark, data_dir, store, as_of)
    moved = "avg_order_value"
    shifted = cur.withColumn(moved, F.col(moved) * factor).withColumn(
        "prediction_probability", clip_upper(F.col("prediction_probability"), 1.0))
    everything = [*SCORED_DRIFT_COLUMNS, "prediction_probability"]
    n = ref.count()
    stats = dr.column_statistics(ref, shifted, everything)
    before = dr.drift_report_rows(dr.column_statistics(ref, cur, [moved]), [moved], n)[0][5]

    def report(columns: list[str]) -> DataFrame:
        return spark.createDataFrame(
            [(*row, before if row[0] == moved else row[5])
             for row in dr.drift_report_rows(stats, columns, n)],
            f"{dr.REPORT_DDL}, drift_unshifted BOOLEAN")
    store.replace("drift_under_shift", report(everything))
    return report(DRIFT_COLUMNS)


def request_profile_trend_job(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Profiles of the scoring requests of every trailing week, from stored daily summaries."""
    folder = new_run_dir(spark, "request_summaries")
    trend.store_summaries(Sources(spark, data_dir)["score_requests"], "received_at",
                          marts.MODEL_FEATURES, folder)
    return trend.trailing_profile(trend.read_summaries(spark, folder), marts.MODEL_FEATURES, days)
