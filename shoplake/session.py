"""Session settings and the shared working folder.

Jobs that write tables put them under one shared folder. On a cluster that folder is the one
named by ``spark.checkpoint.dir`` (it must be visible to every executor); a session that has none
set, such as a local test session, gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (skew splits, partition
# coalescing), and ANSI arithmetic with explicit try_divide in the code.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
ROWS_PER_TASK = 500_000  # of narrow rows that a task sorts or de-duplicates


def build_session(master: str | None = None, app_name: str = "shoplake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. Only when it is unset (local and test
    sessions) a private folder is created and registered as the checkpoint folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="shoplake-")
        spark.sparkContext.setCheckpointDir(current)
        spark.conf.set("spark.checkpoint.dir", current)
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def dealt_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about that many rows, partitioned by ``keys``.

    The number of tasks grows with the rows, so none has to hold more of a larger table. Few rows
    are left to adaptive execution.
    """
    if rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism,
                              -(-rows // ROWS_PER_TASK)), *keys)


def run_concurrently(tasks, max_workers: int = 8) -> list:
    """Run independent Spark actions from driver threads and return their results in order.

    Each action becomes its own Spark job; running them together lets small jobs (one per
    table of a sync, say) share the executors instead of queueing one after another.
    """
    from concurrent.futures import ThreadPoolExecutor
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]
