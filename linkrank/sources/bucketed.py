"""State tables that a stream of small changes keeps current, without ever deleting.

Rows are dealt into a fixed number of buckets by a hash of their key. A change rewrites the
buckets of its keys, each as a whole, into a fresh folder; all others stay as they are. Only
after that write has completed does the small log table ``<root>/_log`` name the new place of
each rewritten bucket. So a crash mid-write changes nothing, and a change that is made again
under its number starts from the state before it and takes its own place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version BIGINT, bucket BIGINT, path STRING, committed BIGINT, buckets BIGINT"


class BucketedTable:
    """Rows of ``schema`` below ``root``, found by ``key``. ``buckets`` is fixed from the first change on."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, buckets: int = 32):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root.rstrip("/"), schema, key, buckets

    def places(self, before: int | None = None) -> dict[int, str]:
        """Each filled bucket's folder, as it was before the change numbered ``before``."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException:
            return {}
        if before is not None:
            log = log.where(F.col("version") < before)
        last = log.groupBy("bucket").agg(F.max_by("path", F.struct("version", "committed")).alias("path"), F.max("buckets").alias("buckets"))
        rows = last.collect()
        if any(r["buckets"] != self.buckets for r in rows):
            raise ValueError(f"{self.root} has {rows[0]['buckets']} buckets, not {self.buckets}")
        return {r["bucket"]: r["path"] for r in rows}

    def _rows(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._rows(list(self.places().values()))

    def read_keys(self, keys: DataFrame, before: int) -> DataFrame:
        """The rows under the keys of ``keys``, from their buckets alone, before the change numbered ``before``."""
        return self._matched(self._near(self._touched(keys), self.places(before)), keys, "left_semi")

    def _matched(self, stored: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return stored.join(keys.select(F.col(self.key).alias("_key")), F.col(self.key).eqNullSafe(F.col("_key")), how)

    def _touched(self, rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(self._bucket()).distinct().collect()]

    def _near(self, touched: list[int], places: dict[int, str]) -> DataFrame:
        return self._rows([places[b] for b in touched if b in places])

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).alias("bucket")

    def put(self, rows: DataFrame, version: int, replace: bool = True) -> DataFrame:
        """Add ``rows`` as change number ``version``; with ``replace``, in place of all rows under their keys.

        ``rows`` is read more than once. Without rows nothing is written. Returns the whole table
        as this change leaves it.
        """
        touched, places = self._touched(rows), self.places(version)
        if not touched:
            return self._rows(list(places.values()))
        old = self._near(touched, places)
        if replace:
            old = self._matched(old, rows, "left_anti")
        path = f"{self.root}/v={int(version):012d}-{uuid.uuid4().hex[:12]}"
        merged = old.unionByName(rows).withColumn("bucket", self._bucket()).repartition("bucket")
        merged.write.mode("errorifexists").partitionBy("bucket").parquet(path)
        entries = [(int(version), b, f"{path}/bucket={b}", time.time_ns(), self.buckets) for b in touched]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        return self._rows(list((places | {b: f"{path}/bucket={b}" for b in touched}).values()))
