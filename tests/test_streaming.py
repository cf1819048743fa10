"""Streaming jobs fed in several micro-batches with a stop and restart equal the batch jobs."""

from pyspark.sql import functions as F

from shoplake.plans import marts
from shoplake.plans import model_jobs as mj
from shoplake.sources.tables import TableStore, load
from shoplake.streaming import jobs as st


def _land(df, folder, key, cuts):
    """Write ``df`` as several Parquet files in ``folder``, split at the given key values, with
    the first part landed twice (a replayed delivery)."""
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(key) >= lo)
        if hi is not None:
            part = part.where(F.col(key) < hi)
        parts.append(part)
    return parts + [parts[0]]


def _write_part(part, folder, i):
    part.coalesce(1).write.parquet(f"{folder}/batch-{i}")


def test_event_ingest_with_restart(spark, odd, tmp_path):
    events = load(spark, odd, "web_events")
    parts = _land(events, None, "event_id", events.approxQuantile("event_id", [0.5], 0.0))
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_part(parts[0], landing, 0)
    st.ingest_events(spark, landing + "/*", sink, ckpt)  # first run, then a stop
    for i, part in enumerate(parts[1:], start=1):
        _write_part(part, landing, i)
    st.ingest_events(spark, landing + "/*", sink, ckpt, files_per_trigger=1)  # restart
    result = spark.read.parquet(sink)
    expected = events.dropDuplicates(["event_id"])
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0


def test_behavior_counts_stream_equals_batch(spark, odd, tmp_path):
    events = load(spark, odd, "web_events")
    parts = _land(events, None, "event_id", events.approxQuantile("event_id", [0.3, 0.7], 0.0))
    landing, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    store = TableStore(spark, str(tmp_path / "store"))
    _write_part(parts[0], landing, 0)
    _write_part(parts[1], landing, 1)
    st.stream_behavior_counts(spark, landing + "/*", store, ckpt, files_per_trigger=1)
    for i, part in enumerate(parts[2:], start=2):
        _write_part(part, landing, i)
    st.stream_behavior_counts(spark, landing + "/*", store, ckpt, files_per_trigger=1)
    got = st.running_behavior(store)
    expected = marts.customer_behavior(events)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_score_stream_equals_batch_scoring(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "model"))
    model = mj.fitted_model(spark, sf001, store)
    path = store.read("churn_model_registry").collect()[0]["path"]
    requests = load(spark, sf001, "score_requests")
    parts = _land(requests, None, "request_id",
                  requests.approxQuantile("request_id", [0.5], 0.0))[:-1]
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_part(parts[0], landing, 0)
    st.stream_scores(spark, path, landing + "/*", sink, ckpt)
    _write_part(parts[1], landing, 1)
    st.stream_scores(spark, path, landing + "/*", sink, ckpt)
    got = spark.read.parquet(sink)
    expected = mj.score_requests(model, requests)
    assert got.count() == requests.count()
    assert got.exceptAll(expected).count() == 0
