"""Entry points for the streaming jobs over a data folder: each streams the given table from
its Parquet file or folder, runs until everything present is processed, and returns the sink's table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake import DEFAULT_AS_OF
from shoplake.plans.context import run_store
from shoplake.plans.model_jobs import fitted_model
from shoplake.session import new_run_dir
from shoplake.streaming import jobs as st
from shoplake.streaming import windows


def event_stream_dedup_ingest_job(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Stream web events into the raw layer, dropping replayed deliveries."""
    store = run_store(spark, "event_stream", out_dir)
    sink, checkpoint = f"{store.root}/raw_web_events", f"{store.root}/_checkpoints/events"
    st.ingest_events(spark, f"{data_dir}/web_events.parquet*", sink, checkpoint)
    return spark.read.parquet(sink)


def behavior_stream_counts_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                               out_dir: str | None = None) -> DataFrame:
    """Customer behaviour counts kept up to date from web events read as a stream."""
    store = run_store(spark, "behavior_stream", out_dir)
    st.stream_behavior_counts(spark, f"{data_dir}/web_events.parquet*", store,
                              f"{store.root}/_checkpoints/behavior")
    return st.running_behavior(store, as_of)


def behavior_window_stream_job(spark: SparkSession, data_dir: str, dates=windows.FEATURE_DATES,
                               days: int = 30) -> DataFrame:
    """Behaviour of the last 30 days at several dates, from web events read as a stream."""
    folder = new_run_dir(spark, "behavior_window")
    windows.stream_daily_behavior(spark, f"{data_dir}/web_events.parquet*", f"{folder}/daily",
                                  f"{folder}/checkpoint")
    daily = windows.daily_behavior(spark, f"{folder}/daily")
    return windows.publish_behavior(windows.behavior_at(daily, dates, days), f"{folder}/features")


def score_stream_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Score the scoring requests as a stream with the saved forest."""
    store = run_store(spark, "score_stream", out_dir)
    fitted_model(spark, data_dir, store, as_of)
    model_path = store.read("churn_model_registry").collect()[0]["path"]
    sink = f"{store.root}/scored_requests"
    st.stream_scores(spark, model_path, f"{data_dir}/score_requests.parquet*", sink,
                     f"{store.root}/_checkpoints/scores")
    return spark.read.parquet(sink)
