"""Reading source tables and keeping written tables replaceable.

``load`` reads one Parquet source with its declared schema. ``TableStore`` keeps named tables
under a root folder as immutable versions: a new version is written completely into a fresh
folder, and only then a commit row naming it (plus an optional cursor) is appended to the
table's commit log. Readers take the newest committed version, so the previous copy stays
readable until its replacement is complete, an interrupted write is invisible, and nothing is
ever deleted or overwritten in place.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.schemas import schema_of


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(source_path(data_dir, name))


class TableStore:
    """Named tables under ``root``, each a series of committed immutable versions.

    A commit is one small JSON file in the table's ``_commits`` folder, written under a hidden
    name and renamed into place once complete, so readers see whole commits only. Metadata is
    read through the Hadoop file system API; no Spark job is spent on it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, hpath):
        return hpath.getFileSystem(self._conf)

    def _commits_dir(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def commits(self, name: str) -> list[dict]:
        """All commits of ``name``, oldest first."""
        folder = self._path(self._commits_dir(name))
        fs = self._fs(folder)
        if not fs.exists(folder):
            return []
        files = sorted(st.getPath().toString() for st in fs.listStatus(folder)
                       if st.getPath().getName().endswith(".json")
                       and not st.getPath().getName().startswith("."))
        out = []
        for f in files:
            stream = fs.open(self._path(f))
            try:
                text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            out.append(json.loads(text))
        return sorted(out, key=lambda c: c["version"])

    def _live_paths(self, name: str) -> list[str]:
        """Folders of the newest replace commit and of every append committed after it."""
        rows = self.commits(name)
        start = max((i for i, r in enumerate(rows) if r["kind"] != "append"), default=0)
        return [r["path"] for r in rows[start:]]

    def last_commit(self, name: str) -> dict | None:
        rows = self.commits(name)
        return rows[-1] if rows else None

    def exists(self, name: str, note: str | None = None) -> bool:
        """Whether the table has a committed version, and if given, one whose note is ``note``."""
        commit = self.last_commit(name)
        return commit is not None and (note is None or commit.get("note") == note)

    def names(self) -> list[str]:
        """Table names that have at least one committed version."""
        root = self._path(self.root)
        fs = self._fs(root)
        if not fs.exists(root):
            return []
        found = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
        return sorted(n for n in found if self.exists(n))

    def read(self, name: str) -> DataFrame:
        paths = self._live_paths(name)
        if not paths:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(*paths)

    def cursor(self, name: str) -> str | None:
        commit = self.last_commit(name)
        return None if commit is None else commit.get("cursor")

    def replace(self, name: str, df: DataFrame, cursor: str | None = None,
                note: str | None = None, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new version of ``name``; commit only after the write finished."""
        return self._write(name, df, cursor, note, partition_by, "replace")

    def append(self, name: str, df: DataFrame, cursor: str | None = None,
               note: str | None = None) -> str:
        """Add the rows of ``df`` to ``name`` as a new committed part (the old parts stay)."""
        return self._write(name, df, cursor, note, None, "append")

    def _write(self, name, df, cursor, note, partition_by, kind) -> str:
        now = dt.datetime.now(dt.timezone.utc)
        version = now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        path = f"{self.root}/{name}/version-{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        record = {"version": version, "path": path, "kind": kind, "cursor": cursor,
                  "note": note, "committed_at": now.isoformat()}
        folder = self._commits_dir(name)
        hidden, final = self._path(f"{folder}/.{version}.tmp"), self._path(f"{folder}/{version}.json")
        fs = self._fs(final)
        out = fs.create(hidden, False)
        try:
            out.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(hidden, final):
            raise OSError(f"could not commit {final}")
        return path
