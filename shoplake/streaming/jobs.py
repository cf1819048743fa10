"""Structured Streaming jobs: event ingest with replay removal, running behaviour counts, and
request scoring. Each keeps a checkpoint, so a stopped query resumes where it left off and a
restart neither loses nor doubles rows.

Sources are folders (or single files) of Parquet read incrementally; each job can run
continuously or, with ``available_now=True``, process everything present and stop.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import DEFAULT_AS_OF
from shoplake.functions.columns import as_of_lit, count_where, ratio
from shoplake.plans.marts import BEHAVIOR_COUNTS
from shoplake.plans.model import score
from shoplake.sources.schemas import schema_of
from shoplake.sources.tables import TableStore

# State for replay removal and running counts lives in RocksDB, on local disk with
# checkpointed changelogs, so it may grow beyond executor memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb_state(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, STATE_STORE)


def read_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None,
                file_pattern: str | None = None) -> DataFrame:
    """A Parquet stream of one source table (files in ``folder`` matching ``file_pattern``)
    with its declared schema."""
    reader = spark.readStream.schema(schema_of(table))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


def _run(writer, available_now: bool, sink: str | None = None):
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    query = writer.start(sink) if sink else writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def ingest_events(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  available_now: bool = True, files_per_trigger: int | None = None,
                  file_pattern: str | None = None):
    """Append web events to the raw events folder, dropping replayed event_ids however late.

    Replay removal keeps every seen event_id in the (RocksDB) state, since a replay may arrive
    at any distance; the file sink's commit log makes each micro-batch land exactly once.
    """
    _use_rocksdb_state(spark)
    events = read_stream(spark, source, "web_events", files_per_trigger, file_pattern)
    deduped = events.dropDuplicates(["event_id"])
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now, sink)


def behavior_counts_update(store: TableStore, table: str = "customer_behavior_running"):
    """foreachBatch handler: upsert the customers whose counts changed in this micro-batch.

    Rerunning a batch after a failure writes the same rows again, so the upsert is idempotent.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read twice (its keys and its rows): keep it instead of
        # recomputing it.
        batch = batch.persist()
        try:
            if store.exists(table):
                kept = store.read(table).join(batch.select("customer_id"), "customer_id",
                                              "left_anti")
                merged = kept.unionByName(batch)
            else:
                merged = batch
            store.replace(table, merged, cursor=str(batch_id))
        finally:
            batch.unpersist()
    return upsert


def stream_behavior_counts(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                           available_now: bool = True, files_per_trigger: int | None = None,
                           file_pattern: str | None = None):
    """Keep the per-customer behaviour counts up to date from the event stream."""
    _use_rocksdb_state(spark)
    events = read_stream(spark, source, "web_events", files_per_trigger, file_pattern)
    counts = (events.select("event_id", "customer_id", "event_type")
              .dropDuplicates(["event_id"])
              .where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(*[count_where(F.col("event_type") == F.lit(kind)).alias(name)
                     for name, kind in BEHAVIOR_COUNTS]))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(behavior_counts_update(store)))
    return _run(writer, available_now)


def running_behavior(store: TableStore, as_of=DEFAULT_AS_OF,
                     table: str = "customer_behavior_running") -> DataFrame:
    """The running counts in the customer_behavior layout."""
    counts = store.read(table)
    return counts.select(
        "customer_id", "page_views_30d", "add_to_cart_30d", "checkout_events_30d",
        "support_tickets",
        ratio(F.col("checkout_events_30d"), F.col("add_to_cart_30d")).alias("checkout_rate"),
        as_of_lit(as_of).alias("event_timestamp"))


def stream_scores(spark: SparkSession, model_path: str, source: str, sink: str, checkpoint: str,
                  available_now: bool = True, files_per_trigger: int | None = None,
                  file_pattern: str | None = None):
    """Score scoring requests as they arrive with a saved model; stateless, row by row."""
    model = PipelineModel.load(model_path)
    requests = read_stream(spark, source, "score_requests", files_per_trigger, file_pattern)
    scored = score(model, requests).select("request_id", "customer_id", "received_at",
                                           "prediction", "prediction_probability")
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now, sink)
