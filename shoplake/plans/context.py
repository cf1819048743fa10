"""Shared plumbing for job entry points: source access and per-run table stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.session import new_run_dir
from shoplake.sources.tables import TableStore, load


class Sources:
    """Lazy, cached-by-name access to the source tables under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = load(self.spark, self.data_dir, name)
        return self._frames[name]


def run_store(spark: SparkSession, label: str, root: str | None = None) -> TableStore:
    """A table store for one run: under ``root`` when given, else a fresh shared folder."""
    return TableStore(spark, root or new_run_dir(spark, label))
