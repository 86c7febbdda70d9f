"""The stored run report, refreshed by merging batches of newly finished runs.

The store keeps two versioned tables under one folder: the report rows and the
index of complete runs (their manifest lines). Merging a batch replaces every stored
row of a manifest line the batch mentions, adds the batch's rows, and renumbers the
ids over the merged index of complete runs, so the stored report always equals the
report computed over everything merged so far. Merging the same batch again changes
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import runs as R
from linkrank.sources.versioned import VersionedTable

REPORT_SCHEMA = (
    "manifest_line BIGINT, rank_output STRING, urlid STRING, rank DOUBLE, size_input_Go DOUBLE, "
    "type_implemantation STRING, nb_workers INT, type_machine STRING, time DOUBLE, iterations INT"
)


@dataclass
class RunLogBatch:
    """The four run-log inputs of one batch, as raw rows."""

    manifest: DataFrame
    listing: DataFrame
    timing_rows: DataFrame
    rank_rows: DataFrame


def report_parts(batch: RunLogBatch, outputs_root: str) -> tuple[DataFrame, DataFrame]:
    """The batch's report rows (without ids) and its complete manifest lines."""
    man = R.manifest(batch.manifest)
    complete = R.complete_runs(man, R.artefacts(batch.listing, outputs_root))
    timed = R.join_run_timings(complete, R.timings(batch.timing_rows, outputs_root))
    top = R.top_page_per_run(R.rank_outputs(batch.rank_rows, outputs_root))
    t = top.select(F.col("rank_output").alias("_top_output"), "urlid", "rank")
    from linkrank.functions.columns import strip_one_slash

    rows = timed.join(t, strip_one_slash(timed["rank_output"]) == strip_one_slash(t["_top_output"]))
    report = rows.select(*[c for c in R.REPORT_COLUMNS if c != "id"])
    return report, complete.select("manifest_line")


class ReportStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.report = VersionedTable(spark, f"{root.rstrip('/')}/report")
        self.index = VersionedTable(spark, f"{root.rstrip('/')}/complete_runs")

    def current(self) -> DataFrame:
        """The stored report ordered by id (empty before the first merge)."""
        stored = self.report.latest()
        if stored is None:
            return self.spark.createDataFrame([], "id BIGINT, " + REPORT_SCHEMA)
        return stored.select(*R.REPORT_COLUMNS).orderBy("id", "manifest_line")

    def merge(self, batch: RunLogBatch, outputs_root: str, version: int | None = None) -> DataFrame:
        """Merge one batch and return the new stored report."""
        if version is None:
            version = (self.report.latest_version() or 0) + 1
        rows, complete = report_parts(batch, outputs_root)
        touched = R.manifest(batch.manifest).select("manifest_line").distinct()
        old_rows = self.report.latest(before=version)
        old_index = self.index.latest(before=version)
        if old_rows is None:
            old_rows = self.spark.createDataFrame([], "id BIGINT, " + REPORT_SCHEMA)
            old_index = self.spark.createDataFrame([], "manifest_line BIGINT")
        index = old_index.join(touched, "manifest_line", "left_anti").unionByName(complete)
        index = self.index.commit(index, version)
        ids = R.number_runs(index)
        merged = (
            old_rows.drop("id")
            .join(touched, "manifest_line", "left_anti")
            .unionByName(rows)
            .join(ids, "manifest_line")
            .select(*R.REPORT_COLUMNS)
        )
        self.report.commit(merged, version)
        return self.current()
