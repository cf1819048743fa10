"""Inputs on which rounding or special values once gave wrong figures."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import drift, knn, profile
from shoplake.plans import stream_jobs
from shoplake.sources.sync import is_narrowing


def test_constant_pairs_have_no_correlation(spark):
    rows = [(0.1 + i, 98765.4321 if i % 2 else None) for i in range(50)]
    got = {(r.col_a, r.col_b): r["corr"] for r in profile.correlation_matrix(
        spark.createDataFrame(rows, "a double, b double"), ["a", "b"]).collect()}
    assert got["a", "a"] == 1.0 and got["a", "b"] is None and got["b", "b"] is None


def test_wasserstein_scale_of_a_narrow_column(spark):
    near = spark.createDataFrame([(98765 + s * 0.5,) for s in (-1, 1)] * 10, "v double")
    stats = drift.column_statistics(near, near, ["v"])["v"]
    assert drift.wasserstein_result(stats)["scale"] == pytest.approx(0.5, rel=1e-9)


def test_empty_table_has_no_constant_columns(spark):
    empty = spark.createDataFrame([], "a int, b string")
    assert profile.dataset_summary(empty).first().constant_columns == 0


def test_infinite_vectors_are_neighbours(spark):
    rows = [(1, [0.0]), (2, [1.0]), (3, [float("inf")])]
    got = knn.exact_top_k(spark.createDataFrame(rows, "id long, vec array<double>"), k=2).collect()
    assert sorted((r.query_id, r.neighbor_id) for r in got) == [(1, 2), (1, 3), (2, 1), (2, 3),
                                                                (3, 1), (3, 2)]


def test_lossy_type_changes_are_narrowing():
    assert is_narrowing(T.LongType(), T.DoubleType()) and is_narrowing(T.IntegerType(), T.FloatType())
    assert not is_narrowing(T.IntegerType(), T.DoubleType())
    assert not is_narrowing(T.ShortType(), T.FloatType())


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/web_events.parquet")
    events.repartition(3).write.parquet(f"{tmp_path}/web_events.parquet")
    found = stream_jobs.event_stream_dedup_ingest_job(spark, str(tmp_path))
    assert found.count() == events.agg(F.countDistinct("event_id")).first()[0]
