"""Raw layer: syncs, gate, change log, staging, exports, against DuckDB and brute force."""

import pytest
from pyspark.sql import functions as F
from shoplake.plans import sync_jobs as sj
from shoplake.sources import sync
from shoplake.sources.tables import TableStore, load

CASES = [
    ("raw_full_sync", sj.raw_full_sync_job),
    ("raw_tables_gate", sj.raw_tables_gate_job),
    ("check_row_counts", sj.check_row_counts_job),
    ("events_incremental_sync", sj.events_incremental_sync_job),
    ("orders_cdc_apply", sj.orders_cdc_apply_job),
    ("customer_360_current", sj.customer_360_current_job),
    ("staging_build", sj.staging_build_job),
    ("import_parquet", sj.import_parquet_job),
    ("export_csv_snapshot", sj.export_csv_snapshot_job),
]


def test_full_sync_rerun_is_identical(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = sorted(sync.full_sync(spark, odd, store).collect())
    before = store.read("raw_web_events")
    second = sorted(sync.full_sync(spark, odd, store).collect())
    assert first == second
    assert before.exceptAll(store.read("raw_web_events")).count() == 0


def test_gate_reports_missing_tables(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("raw_customers", load(spark, odd, "customers"))
    missing = sync.missing_tables(spark, sync.raw_tables_present(store))
    assert {r.table_name for r in missing.collect()} == set(sync.OPERATIONAL_TABLES) - {"customers"}
    with pytest.raises(sync.SyncError):
        sync.enforce_gate(missing)
    present = sync.missing_tables(spark, ["Customers"], ["customers"])
    assert present.count() == 1  # names compare case-sensitively


def test_incremental_sync_any_split_equals_full_copy(spark, odd, tmp_path):
    source = load(spark, odd, "web_events")
    store = TableStore(spark, str(tmp_path))
    cuts = source.approxQuantile("event_id", [0.3, 0.6], 0.0)
    # Runs see the source growing: each run's view ends at a cut; the first batch is replayed.
    for upper in [cuts[0], cuts[0], cuts[1], None]:
        view = source if upper is None else source.where(F.col("event_id") <= upper)
        sync.incremental_sync(view, store, "raw_web_events", "event_id", "event_id")
    # An interrupted run leaves an uncommitted folder behind; it is invisible.
    (source.limit(5).write.parquet(f"{tmp_path}/raw_web_events/version-interrupted"))
    result = store.read("raw_web_events")
    assert result.count() == source.select("event_id").distinct().count()
    assert result.exceptAll(source.dropDuplicates(["event_id"])).count() == 0


def test_cdc_batches_replays_and_order_equal_one_pass(spark, odd, tmp_path):
    snapshot = load(spark, odd, "shop_orders")
    changes = load(spark, odd, "order_changes")
    once = sync.apply_cdc_batch(TableStore(spark, str(tmp_path / "once")), snapshot, changes)
    store = TableStore(spark, str(tmp_path / "batched"))
    ids = [r.change_id for r in changes.select("change_id").distinct().collect()]
    mid = sorted(ids)[len(ids) // 2]
    late = changes.where(F.col("change_id") >= mid)
    early = changes.where(F.col("change_id") < mid)
    for batch in [late, early, late, early]:  # newer first, then older, then replays
        batched = sync.apply_cdc_batch(store, snapshot, batch)
    assert sorted(once.collect()) == sorted(batched.collect())
    assert store.cursor("orders_cdc_state") == str(max(ids))


def test_delete_then_reinsert(spark, tmp_path):
    snapshot = spark.createDataFrame([(1, 10, None, "pending", None)], "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, status STRING, total_amount DECIMAL(10,2)")
    changes = spark.createDataFrame(
        [(1, "d", 1, None, None, None, None, None), (2, "c", 1, 11, None, "completed", None, None),
         (3, "u", 2, 12, None, None, None, None), (3, "u", 2, 12, None, None, None, None),
         (4, "d", 2, None, None, None, None, None)],
        "change_id BIGINT, op STRING, order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, status STRING, total_amount DECIMAL(10,2), changed_at TIMESTAMP_NTZ")
    store = TableStore(spark, str(tmp_path))
    rows = sync.apply_cdc_batch(store, snapshot, changes.where("change_id >= 3")).collect()
    rows = sync.apply_cdc_batch(store, snapshot, changes).collect()
    assert [(r.order_id, r.customer_id, r.status) for r in rows] == [(1, 11, "completed")]


def test_schema_evolution_rejects_narrowing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    sync.evolve_append(store, "t", spark.createDataFrame([(1, 2.5)], "id BIGINT, v DOUBLE"))
    sync.evolve_append(store, "t", spark.createDataFrame([(2, "x")], "id BIGINT, extra STRING"))
    with pytest.raises(sync.SyncError):
        sync.evolve_append(store, "t", spark.createDataFrame([(3, 1)], "id INT, v INT"))
    rows = sorted(store.read("t").collect(), key=lambda r: r.id)
    assert [(r.id, r.v, r.extra) for r in rows] == [(1, 2.5, None), (2, None, "x")]


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up rows with the awkward text a CSV export must survive.
    rows = [(1, "a,b", 'say "hi"', "line1\nline2", "  padded  ", "Zoë Ærø", None),
            (2, "", None, "", " ", "plain", 1.5)]
    schema = "id BIGINT, a STRING, b STRING, c STRING, d STRING, e STRING, x DOUBLE"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "snap")
    sync.write_csv(df, path)
    back = sync.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_federated_sql_runs(spark, sf001):
    rows = sj.federated_ad_hoc_sql_job(spark, sf001).collect()
    assert rows and all(r.orders >= r.customers for r in rows)


def test_read_csv_picks_files_by_pattern(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id BIGINT, s STRING")
    sync.write_csv(df.where("id = 1"), str(tmp_path / "snap" / "part-one"))
    sync.write_csv(df.where("id = 2"), str(tmp_path / "snap" / "part-two"))
    every = sync.read_csv(spark, str(tmp_path / "snap" / "*"), df.schema)
    assert sorted(r.id for r in every.collect()) == [1, 2]
    only_csv = sync.read_csv(spark, str(tmp_path / "snap" / "part-one"), df.schema, pattern="*.csv")
    assert [r.id for r in only_csv.collect()] == [1]
