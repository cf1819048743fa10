"""The choice among churn forests."""

from shoplake.plans import forecast


def test_best_candidate():
    assert forecast.best_candidate([(20, 5, None), (20, 10, 0.7), (50, 5, 0.7)]) == (20, 10)
    assert forecast.best_candidate([(50, 5, 0.8), (50, 10, 0.8), (20, 5, 0.1)]) == (50, 5)
    assert forecast.best_candidate([(50, 5, None), (20, 10, None)]) == (20, 10)


def test_selection(spark, sf001, tmp_path):
    rows = forecast.churn_model_selection_job(spark, sf001, ((5, 3), (8, 2)),
                                              root=str(tmp_path)).collect()
    chosen = [r for r in rows if r.chosen]
    assert len(rows) == 2 and len(chosen) == 1
    assert chosen[0].validation_auc == max(r.validation_auc for r in rows)
    assert [r.test_auc is not None for r in rows] == [r.chosen for r in rows]
    assert 0.5 < chosen[0].test_auc <= 1
    run = next(tmp_path.iterdir())
    customers = spark.read.parquet(f"{sf001}/customers.parquet").count()
    assert 0 < spark.read.parquet(f"{run}/scores").count() <= customers
    labelled = spark.read.parquet(f"{run}/rows")
    assert labelled.select("event_timestamp").distinct().count() == 3
