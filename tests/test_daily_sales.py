"""Sales per day: against SQL, and the same table whatever the batches and their order."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from shoplake.plans import daily_sales as ds
from shoplake.plans.context import Sources
from shoplake.plans.sql import read_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(ds.daily_sales_job(spark, data_dir), data_dir, read_sql("daily_sales"))


def test_batches_in_any_order_and_replays(spark, sf001, tmp_path):
    src, folder = Sources(spark, sf001), f"{tmp_path}/sales"
    tables = src["shop_orders"], src["customers"]
    parts = [src["order_changes"].where(F.pmod("change_id", F.lit(3)) == i) for i in range(3)]
    ds.start_sales(folder, *tables)
    for i in (2, 0, 2, 1):
        ds.add_changes(folder, *tables, parts[i])
    assert_matches_sql(ds.read_sales(spark, folder), sf001, read_sql("daily_sales"))
    written = spark.read.parquet(f"{folder}/sales").groupBy("batch").count()
    ds.add_changes(folder, *tables, parts[0])
    again = spark.read.parquet(f"{folder}/sales").groupBy("batch").count()
    assert sorted(again.collect()) == sorted(written.collect())  # a replay writes nothing


def test_only_touched_days_are_written(spark, tmp_path):
    orders = spark.sql("""select id as order_id, 1L as customer_id, timestamp_ntz '2024-01-01'
        + make_dt_interval(cast(id as int)) as order_date, 'completed' as status,
        cast(5 as decimal(10,2)) as total_amount from range(50)""")
    customers = spark.sql("select 1L as customer_id, 'NO' as country")
    changes = spark.sql("""select 1L as change_id, 7L as order_id, 'd' as op, 1L as customer_id,
        timestamp_ntz '2024-01-08' as order_date, 'completed' as status,
        cast(5 as decimal(10,2)) as total_amount""")
    ds.start_sales(str(tmp_path), orders, customers)
    ds.add_changes(str(tmp_path), orders, customers, changes)
    days = spark.read.parquet(f"{tmp_path}/sales").where("batch = 1").collect()
    assert [str(r.order_day) for r in days] == ["2024-01-08"]
    assert ds.read_sales(spark, str(tmp_path)).count() == 49  # its last order is gone
