"""Behaviour features from the event stream: windows that move on, late rows, replays, restarts."""

import datetime as dt

import pytest

from conftest import assert_matches_sql
from shoplake.plans.stream_jobs import behavior_window_stream_job
from shoplake.plans.sql import read_sql
from shoplake.sources.schemas import schema_of
from shoplake.streaming.windows import behavior_at, daily_behavior, stream_daily_behavior


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(behavior_window_stream_job(spark, data_dir), data_dir,
                       read_sql("behavior_at_dates"))


def test_counts_fall_and_late_rows_count(spark, tmp_path):
    def arrive(*events):  # made-up events: (event_id, customer_id, type, time)
        rows = [(i, c, kind, time and dt.datetime.fromisoformat(time), None)
                for i, c, kind, time in events]
        spark.createDataFrame(rows, schema_of("web_events")).coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/events")

    def features(*dates):
        stream_daily_behavior(spark, f"{tmp_path}/events", f"{tmp_path}/daily",
                              f"{tmp_path}/checkpoint", files_per_trigger=1)
        daily = daily_behavior(spark, f"{tmp_path}/daily")
        return {(r.customer_id, str(r.event_timestamp.date())): tuple(r)[2:]
                for r in behavior_at(daily, tuple(map(dt.date.fromisoformat, dates))).collect()}

    arrive((1, 7, "page_view", "2024-05-02 00:00:00"), (2, 7, "add_to_cart", "2024-05-20 10:00:00"),
           (3, 7, "support_ticket", "2024-01-05 10:00:00"), (4, None, "page_view", "2024-05-03"),
           (5, 8, "page_view", None), (6, 9, "page_view", "2024-06-10 00:00:00"))
    got = features("2024-06-01", "2024-07-11")
    assert got == {(7, "2024-06-01"): (0, 1, 0, 1, 0.0),  # the page view is 30 days old
                   (7, "2024-07-11"): (0, 0, 0, 1, 0.0), (9, "2024-07-11"): (0, 0, 0, 0, 0.0)}
    arrive((2, 7, "add_to_cart", "2024-05-20 10:00:00"), (9, 7, "checkout", "2024-05-20 11:00:00"))
    arrive((10, 9, "page_view", "2024-06-11 00:00:01"), (11, 9, "page_view", "2024-07-11 00:00:00"))
    spark.read.parquet(f"{tmp_path}/daily").limit(2).write.parquet(f"{tmp_path}/again")
    spark.read.parquet(f"{tmp_path}/again").write.mode("append").parquet(f"{tmp_path}/daily")
    got = features("2024-06-01", "2024-07-11")
    assert got[7, "2024-06-01"] == (0, 1, 1, 1, 1.0)
    assert got[9, "2024-07-11"] == (2, 0, 0, 0, 0.0)
    assert features("2024-06-01")[7, "2024-06-01"] == got[7, "2024-06-01"]
