"""Point-in-time reads take only the feature rows that the requests can reach."""

from shoplake.operators.asof import point_in_time_join, time_span, with_spans, within_reach

REQUESTS = "request_id long, customer_id long, at timestamp"


def test_pruned_join_equals_the_whole_one(spark, tmp_path):
    features = spark.sql("""
        select id % 3 as customer_id, id as value, timestamp '2024-01-01' + make_interval(
            0, 0, 0, cast(id as int)) as made from range(200)""")
    path = f"{tmp_path}/features"
    features.selectExpr("*", "to_date(made) as day").write.partitionBy("day").parquet(path)
    saved = spark.read.parquet(path)
    requests = spark.sql("""select id as request_id, id % 4 as customer_id,
        timestamp '2024-05-01 12:00:00' + make_interval(0, 0, 0, cast(id as int)) as at
        from range(10)""")
    span = time_span(requests, "at")
    near = within_reach(saved, "day", span, 5 * 86400)
    assert near.count() == 5 + 1 + 10 + 1
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan

    def joined(rows):
        return sorted(map(str, point_in_time_join(requests, rows, "customer_id", "at", "made",
                                                  5 * 86400, ["value"]).collect()))
    assert joined(near) == joined(within_reach(saved, "made", span, 5 * 86400)) == joined(saved)
    assert any("value=None" not in r for r in joined(near))


def test_no_requests_reach_nothing(spark):
    requests = spark.createDataFrame([(1, 1, None)], REQUESTS)
    assert within_reach(requests, "at", time_span(requests, "at"), 60).count() == 0


def test_busy_key_is_cut_into_spans(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 1, id) as _k", "id * 1000 as _t")
    sizes = with_spans(rows, 100).groupBy("_k", "_span").count()
    assert sizes.where("_k = 1").count() == 11  # 1,001 rows
    assert sizes.agg({"count": "max"}).first()[0] <= 101
