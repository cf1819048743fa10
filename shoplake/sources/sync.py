"""Syncing source tables into the raw layer: full copies, cursor-based increments, change-log
application, schema evolution, and the file formats and connections the sources arrive in.

Every sync writes through a ``TableStore``: data first, then the commit that makes it visible,
carrying the cursor or last applied change. A run that stops half way leaves no visible trace
and is simply run again; a run repeated with nothing new changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DecimalType, DoubleType, FloatType,
                               IntegerType, LongType, ShortType)

from shoplake.session import run_concurrently
from shoplake.sources.schemas import OPERATIONAL_TABLES
from shoplake.sources.tables import TableStore, load


class SyncError(RuntimeError):
    pass


def raw_name(table: str) -> str:
    return f"raw_{table}"


def full_sync(spark: SparkSession, data_dir: str, store: TableStore,
              tables=OPERATIONAL_TABLES) -> DataFrame:
    """Copy every source table (declared schema, every row) over its raw copy.

    Each raw table is replaced only after its new copy is completely written. Returns one row
    per source with the rows copied, counted from the written table.
    """
    run_concurrently([lambda t=t: store.replace(raw_name(t), load(spark, data_dir, t))
                      for t in tables])
    counts = [store.read(raw_name(t)).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    return reduce(DataFrame.unionByName, counts)


def missing_tables(spark: SparkSession, present: list[str], expected=OPERATIONAL_TABLES
                   ) -> DataFrame:
    """Expected names absent from ``present`` (exact, case-sensitive comparison)."""
    expected_df = spark.createDataFrame([(t,) for t in expected], "table_name STRING")
    present_df = spark.createDataFrame([(t,) for t in present], "table_name STRING")
    return expected_df.join(present_df, "table_name", "left_anti")


def raw_tables_present(store: TableStore) -> list[str]:
    """Source names whose raw copy exists in the store."""
    return [n[len("raw_"):] for n in store.names() if n.startswith("raw_")]


def enforce_gate(missing: DataFrame) -> None:
    names = [r["table_name"] for r in missing.collect()]
    if names:
        raise SyncError(f"raw tables missing, stopping before staging: {sorted(names)}")


def incremental_sync(source: DataFrame, store: TableStore, table: str, cursor_col: str,
                     key: str) -> DataFrame:
    """One cursor-based run: rows with cursor >= the saved cursor, each key kept once.

    Only rows at or past the saved cursor are read (the filter reaches the Parquet scan). They
    are deduplicated on the key and anti-joined with the already synced rows at or past the
    cursor (the only ones they can collide with), then appended as a new committed part with
    the new cursor. Rows that equal in key are copies, so keeping any one is exact.
    """
    saved = store.cursor(table) if store.exists(table) else None
    fresh = source if saved is None else source.where(F.col(cursor_col) >= F.lit(int(saved)))
    fresh = fresh.dropDuplicates([key])
    if saved is not None:
        synced = store.read(table).where(F.col(cursor_col) >= F.lit(int(saved))).select(key)
        fresh = fresh.join(synced, key, "left_anti")
    fresh = fresh.persist()
    try:
        top = fresh.agg(F.max(cursor_col).alias("m")).collect()[0]["m"]
        if top is None and saved is not None:
            return store.read(table)
        new_cursor = str(top if top is not None else 0)
        if saved is not None and int(saved) > int(new_cursor):
            new_cursor = saved
        store.append(table, fresh, cursor=new_cursor)
    finally:
        fresh.unpersist()
    return store.read(table)


CDC_STATE_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount"]


def latest_changes(changes: DataFrame, key: str, seq: str) -> DataFrame:
    """Per key, the change with the highest sequence number, whatever the arrival order.

    Reduced on the map side (max_by over a struct), so a key with many changes is one row.
    """
    payload = F.struct(*[F.col(c) for c in changes.columns if c != key])
    return (changes.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(payload, F.col(seq)).alias("c")).select(key, "c.*"))


def cdc_state(snapshot: DataFrame) -> DataFrame:
    """The snapshot as change state: sequence -1 (before any change), not deleted."""
    return snapshot.select(*CDC_STATE_COLUMNS, F.lit(-1).cast("bigint").alias("_seq"),
                           F.lit(False).alias("_deleted"))


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Fold a batch of order changes into the change state.

    The state keeps, per order, the last applied sequence number and a deletion mark, so a
    replayed or late older change never overrides a newer one and a deleted order is not
    resurrected by an old update. The result equals applying all changes at once.
    """
    batch = latest_changes(changes, "order_id", "change_id").select(
        *CDC_STATE_COLUMNS, F.col("change_id").alias("_seq"),
        (F.col("op") == "d").alias("_deleted"))
    both = state.unionByName(batch)
    return latest_changes(both, "order_id", "_seq").select(*CDC_STATE_COLUMNS, "_seq",
                                                            "_deleted")


def current_orders(state: DataFrame) -> DataFrame:
    return state.where(~F.col("_deleted")).select(*CDC_STATE_COLUMNS)


def apply_cdc_batch(store: TableStore, snapshot: DataFrame, changes: DataFrame,
                    table: str = "orders_cdc_state") -> DataFrame:
    """Apply one batch of the change log, commit the state and the last applied change_id."""
    state = store.read(table) if store.exists(table) else cdc_state(snapshot)
    new_state = apply_changes(state, changes)
    top = changes.agg(F.max("change_id").alias("m")).collect()[0]["m"]
    saved = store.cursor(table) if store.exists(table) else None
    last = max(int(x) for x in [top, saved] if x is not None) if (top or saved) else None
    store.replace(table, new_state, cursor=None if last is None else str(last))
    return current_orders(store.read(table))


_NUMERIC_WIDTH = {ByteType: 1, ShortType: 2, IntegerType: 4, LongType: 8, FloatType: 4,
                  DoubleType: 8}


def is_narrowing(old: DataType, new: DataType) -> bool:
    """True when ``new`` cannot hold every value of ``old`` (a narrower numeric or decimal)."""
    if type(old) is type(new) and not isinstance(old, DecimalType):
        return False
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        return (new.precision - new.scale < old.precision - old.scale) or new.scale < old.scale
    if type(old) in _NUMERIC_WIDTH and type(new) in _NUMERIC_WIDTH:
        if isinstance(old, (FloatType, DoubleType)) and not isinstance(new, (FloatType,
                                                                             DoubleType)):
            return True
        if isinstance(new, (FloatType, DoubleType)) and not isinstance(old, (FloatType,
                                                                             DoubleType)):
            # A float holds whole numbers of 24 bits exactly, a double those of 53.
            return _NUMERIC_WIDTH[type(old)] > (2 if isinstance(new, FloatType) else 4)
        return _NUMERIC_WIDTH[type(new)] < _NUMERIC_WIDTH[type(old)]
    return old != new


def evolve_append(store: TableStore, table: str, batch: DataFrame) -> DataFrame:
    """Append a batch whose columns may be added or missing relative to the table.

    Missing columns become NULL, added columns are added (NULL for earlier rows). A column
    whose type would narrow is rejected with an error and the table stays as it was; a widened
    type is cast up. The whole table is rewritten only when its schema changes.
    """
    if not store.exists(table):
        store.replace(table, batch)
        return store.read(table)
    current = store.read(table)
    old_types = {f.name: f.dataType for f in current.schema.fields}
    for field in batch.schema.fields:
        old = old_types.get(field.name)
        if old is not None and is_narrowing(old, field.dataType):
            raise SyncError(f"column {field.name} would narrow from {old.simpleString()} "
                            f"to {field.dataType.simpleString()}")
    merged = current.unionByName(batch, allowMissingColumns=True)
    store.replace(table, merged)
    return store.read(table)


# CSV options that keep text exactly: no trimming, quotes doubled, line breaks allowed.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# NULL is written as an unquoted empty field and "" as a quoted one. On reading, the parser
# reports an unquoted empty field as the NUL character, which then becomes NULL, while a quoted
# empty field stays "" (a NUL-only text field cannot occur in exported text).
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV snapshot that reads back unchanged with ``read_csv`` and the schema."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema, pattern: str | None = None) -> DataFrame:
    """Read a headed CSV snapshot with an explicit schema (never inferred)."""
    reader = spark.read.options(**CSV_READ_OPTIONS).schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.csv(path)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
              properties: dict | None = None, schema_ddl: str | None = None) -> DataFrame:
    """Scan a database table over ``num_partitions`` parallel connections.

    With a partition column and bounds, each connection reads one stride of the key range;
    filters on the returned DataFrame are pushed into the database's WHERE clause.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if schema_ddl:
        reader = reader.option("customSchema", schema_ddl)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def federated_sql(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run ad hoc SQL over frames from any source (lake tables, database scans) in one session.

    Each frame is registered as a temporary view under its name; Catalyst plans the query over
    all of them and pushes filters into each source.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
