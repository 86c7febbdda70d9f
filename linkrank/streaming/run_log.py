"""Keep the run report and each run's top page current as run-log files arrive.

All state lies in bucketed tables, and a micro-batch rewrites only the buckets of the runs
that it brings news of. A replayed batch takes its own place again, so a restart resumes from
the checkpoint and nothing counts twice.

Top pages. Rank rows stream in, in any file and line order; a streaming
aggregation keeps, per run, the minimum of (-rank, urlid) as its state, and each
micro-batch upserts the changed runs.

Run report. The four run-log inputs (manifest lines, output listing, timing rows,
rank rows) land in their own folders and arrive in any order relative to each
other. They are read as one stream of tagged rows. Each micro-batch adds its manifest
lines, artefact names and timings to their tables and folds its rank rows into the per-run
top pages. Then it works out the report rows of the manifest lines that this touched.
Run numbers depend on all earlier lines, so they are given when the report is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.columns import strip_one_slash
from linkrank.operators import runs as R
from linkrank.plans.report_store import REPORT_SCHEMA
from linkrank.sources.bucketed import BucketedTable
from linkrank.sources.tables import SCHEMAS

KINDS = ("run_manifest", "output_listing", "timing_rows", "rank_rows")
TOP_SCHEMA = "rank_output STRING, urlid STRING, rank DOUBLE"


def _top_pages(spark: SparkSession, root: str) -> BucketedTable:
    return BucketedTable(spark, root, TOP_SCHEMA, "rank_output")


def _report_state(spark: SparkSession, store_dir: str) -> dict[str, BucketedTable]:
    root = store_dir.rstrip("/")
    return {
        "manifest": BucketedTable(spark, f"{root}/manifest", SCHEMAS["run_manifest"], "manifest_line"),
        "artefacts": BucketedTable(spark, f"{root}/artefacts", "name STRING", "name"),
        "timings": BucketedTable(spark, f"{root}/timings", "time_output STRING, time DOUBLE, iterations INT", "time_output"),
        "top_pages": _top_pages(spark, f"{root}/top_pages"),
        "report": BucketedTable(spark, f"{root}/report", REPORT_SCHEMA, "manifest_line"),
    }


def start_top_page_stream(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    outputs_root: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain rank_output, urlid, rank of each run's best page in ``store_dir``."""
    rows = spark.readStream.schema(SCHEMAS["rank_rows"]).parquet(landing_dir)
    ranked = R.rank_outputs(rows, outputs_root).where(F.col("rank").isNotNull())
    best = F.min(F.struct((-F.col("rank")).alias("k"), F.col("urlid").isNull().alias("n"), F.col("urlid").alias("u")))
    state = ranked.groupBy("rank_output").agg(best.alias("_b"))
    store = _top_pages(spark, store_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("rank_output", F.col("_b.u").alias("urlid"), (-F.col("_b.k")).alias("rank")).persist()
        store.put(changed, batch_id)
        changed.unpersist()

    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_top_pages(spark: SparkSession, store_dir: str) -> DataFrame:
    return _top_pages(spark, store_dir).read()


def _tagged_stream(spark: SparkSession, landing: dict[str, str]) -> DataFrame:
    streams = []
    for kind in KINDS:
        s = spark.readStream.schema(SCHEMAS[kind]).parquet(landing[kind])
        streams.append(s.select(F.lit(kind).alias("kind"), F.to_json(F.struct(*s.columns)).alias("payload")))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def _rows(batch: DataFrame, kind: str) -> DataFrame:
    return batch.where(F.col("kind") == kind).select(F.from_json("payload", SCHEMAS[kind]).alias("r")).select("r.*")


def start_run_log_stream(
    spark: SparkSession,
    landing: dict[str, str],
    store_dir: str,
    checkpoint_dir: str,
    outputs_root: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the run report in ``store_dir`` current as the run log arrives.

    ``landing`` maps each of ``KINDS`` to the folder its rows land in.
    """
    state = _report_state(spark, store_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines = _rows(batch, "run_manifest").persist()
        names = R.artefacts(_rows(batch, "output_listing"), outputs_root).persist()
        times = R.timings(_rows(batch, "timing_rows"), outputs_root).persist()
        ranked = R.rank_outputs(_rows(batch, "rank_rows"), outputs_root)
        best = R.top_page_per_run(ranked).persist()
        known = state["top_pages"].read_keys(best, batch_id)
        tops = R.top_page_per_run(known.unionByName(best)).persist()
        manifest = state["manifest"].put(lines, batch_id, replace=False)
        artefacts = state["artefacts"].put(names, batch_id)
        timings = state["timings"].put(times, batch_id, replace=False)
        top_pages = state["top_pages"].put(tops, batch_id)

        new = tops.select(strip_one_slash("rank_output").alias("_new"))
        new = new.union(names).union(times.select("time_output")).distinct()
        named = F.explode(F.array(strip_one_slash("rank_output"), strip_one_slash("time_output"))).alias("_new")
        touched = manifest.select("manifest_line", named).join(new, "_new", "left_semi").select("manifest_line")
        changed = manifest.join(touched.union(lines.select("manifest_line")), "manifest_line", "left_semi")
        timed = R.join_run_timings(R.complete_runs(changed, artefacts), timings)
        rows = R.report_rows(timed, top_pages).persist()
        state["report"].put(rows, batch_id)
        for held in (rows, tops, best, times, names, lines, batch):
            held.unpersist()

    writer = (
        _tagged_stream(spark, landing)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(step)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current run report, ordered by id."""
    state = {name: table.read() for name, table in _report_state(spark, store_dir).items()}
    ids = R.number_runs(R.complete_runs(state["manifest"], state["artefacts"]))
    return state["report"].join(ids, "manifest_line").select(*R.REPORT_COLUMNS).orderBy("id", "manifest_line")
