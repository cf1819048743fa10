"""Weekly profiles from daily summaries, against the rows themselves."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right

import pytest

from shoplake.operators import trend
from shoplake.plans.context import Sources
from shoplake.plans.drift_jobs import request_profile_trend_job
from shoplake.plans.marts import MODEL_FEATURES


def check(profile, rows, days=7):
    """``rows`` maps a column to its (day, value) pairs."""
    seen = sorted({d for pairs in rows.values() for d, _ in pairs})
    got = {(r.day, r["column"]): r for r in profile.collect()}
    assert len(got) == len(rows) * ((seen[-1] - seen[0]).days + 1)
    for (day, column), r in got.items():
        week = [v for d, v in rows[column] if day - dt.timedelta(days=days) < d <= day]
        values = sorted(v for v in week if v is not None and not math.isnan(v))
        assert (r["count"], r.missing) == (len(values), len(week) - len(values))
        if not values:
            assert r.distinct == 0 and {r.min, r.p25, r.p50, r.p75, r.max, r.mean} == {None}
            continue
        assert (r.min, r.max) == (values[0], values[-1])
        assert r.mean == pytest.approx(sum(values) / len(values))
        assert abs(r.distinct - len(set(values))) <= 0.1 * len(set(values))
        for name, q in trend.QUANTILES.items():
            low, high = bisect_left(values, r[name]) + 1, bisect_right(values, r[name])
            wanted, off = math.ceil(q * len(values)), 0.01 * len(values)
            assert low <= high and low - off <= wanted <= high + off


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_requests_by_week(spark, request, which):
    data_dir = request.getfixturevalue(which)
    requests = Sources(spark, data_dir)["score_requests"].collect()
    check(request_profile_trend_job(spark, data_dir),
          {c: [(r.received_at.date(), r[c]) for r in requests] for c in MODEL_FEATURES})


def test_late_rows_renew_only_their_day(spark, tmp_path):
    rows = [(dt.datetime(2024, 1, 1 + i % 3 * 4, 9), float(i * 7919 % 30011)) for i in range(30000)]
    rows += [(dt.datetime(2024, 1, 1), None), (dt.datetime(2024, 1, 5), math.nan)]
    late = [(dt.datetime(2024, 1, 5, 1), -5.0)] * 9
    kind = "at timestamp_ntz, v double"
    folder = str(tmp_path / "summaries")
    trend.store_summaries(spark.createDataFrame(rows, kind), "at", ["v"], folder)
    trend.store_summaries(spark.createDataFrame(rows + late, kind), "at", ["v"], folder,
                          [dt.date(2024, 1, 5)])
    assert spark.read.parquet(folder).count() == 4
    profile = trend.trailing_profile(trend.read_summaries(spark, folder), ["v"], 3)
    check(profile, {"v": [(t.date(), v) for t, v in rows + late]}, 3)


def test_no_rows(spark, tmp_path):
    trend.store_summaries(spark.createDataFrame([], "at timestamp_ntz, v double"), "at", ["v"],
                          f"{tmp_path}/summaries")
    summaries = trend.read_summaries(spark, f"{tmp_path}/summaries")
    assert trend.trailing_profile(summaries, ["v"]).count() == 0
