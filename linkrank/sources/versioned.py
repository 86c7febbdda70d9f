"""Tables kept as numbered versions in a shared folder, without ever deleting.

Each commit writes its rows to a fresh folder ``<root>/v=<n>-<tag>``; only after
that write has completed is ``(n, folder, commit time)`` appended to the small log
table ``<root>/_log``. Readers take, for each version, the folder of its last
commit. A crash mid-write leaves an unlogged folder that nobody reads, and
committing a version again (a replayed batch, a restarted job) simply logs a newer
folder for it, so nothing is removed and nothing is counted twice.

A version can be a state snapshot (read the highest version) or one batch of an
append-only table (read the last commit of every version).
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version BIGINT, path STRING, committed BIGINT"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException:
            return None

    def _latest_paths(self, before: int | None = None) -> list[tuple[int, str]]:
        log = self._log()
        if log is None:
            return []
        if before is not None:
            log = log.where(F.col("version") < before)
        last = log.groupBy("version").agg(F.max_by("path", "committed").alias("path"))
        return sorted((int(r["version"]), r["path"]) for r in last.collect())

    def latest_version(self, before: int | None = None) -> int | None:
        log = self._log()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        value = log.agg(F.max("version")).first()[0]
        return None if value is None else int(value)

    def read(self, version: int) -> DataFrame:
        log = self._log()
        row = None if log is None else (
            log.where(F.col("version") == version).agg(F.max_by("path", "committed")).first()
        )
        if row is None or row[0] is None:
            raise KeyError(f"version {version} was never committed under {self.root}")
        return self.spark.read.parquet(row[0])

    def latest(self, before: int | None = None) -> DataFrame | None:
        version = self.latest_version(before)
        return None if version is None else self.read(version)

    def read_all(self, schema: str) -> DataFrame:
        """The union of the last commit of every version (an append-only table of batches)."""
        paths = [p for _, p in self._latest_paths()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` into a fresh folder, log it, and return the stored copy."""
        path = f"{self.root}/v={int(version):012d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        entry = [(int(version), path, time.time_ns())]
        self.spark.createDataFrame(entry, LOG_SCHEMA).write.mode("append").parquet(f"{self.root}/_log")
        return self.spark.read.parquet(path)
