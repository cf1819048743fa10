"""Erasing customers from the raw layer and from tables stored beside it."""

import pytest

from conftest import assert_matches_sql
from shoplake.plans.context import run_store
from shoplake.plans.erasure import customer_erasure_job
from shoplake.plans.sql import read_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(customer_erasure_job(spark, data_dir), data_dir, read_sql("customer_erasure"))


def test_stored_tables_lose_the_customers(spark, sf001, tmp_path):
    store = run_store(spark, "test", str(tmp_path))
    scores = spark.sql("select if(id = 3, null, id) as customer_id, id as score from range(60)")
    store.replace("scored_set", scores, cursor="7")
    store.replace("countries", spark.sql("select 'NO' as country"))
    first = customer_erasure_job(spark, sf001, [42, 43, 10**12], str(tmp_path)).collect()
    left = store.read("scored_set")
    assert left.count() == 58 and left.where("customer_id in (42, 43)").count() == 0
    assert (store.cursor("scored_set"), len(store.commits("countries"))) == ("7", 1)
    again = customer_erasure_job(spark, sf001, [42, 43, 10**12], str(tmp_path))
    assert sorted(again.collect()) == sorted(first)
    assert len(store.commits("scored_set")) == 2  # nothing left to erase
