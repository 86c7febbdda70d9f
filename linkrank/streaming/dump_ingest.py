"""Ingest dump files as they land, into a links table and a quarantine table.

Two landing formats are supported.

* Line rows: Parquet files of (dump_file, line_no, line), read with a declared
  schema. Two file-sink queries share the source: one appends the links of complete
  triples, the other the lines set aside with their reason. File sinks commit each
  micro-batch through their metadata log and the checkpoint records source progress,
  so a restart neither loses nor repeats a row, whatever order the files arrive in.
* Raw text: the dump files themselves. The file source hands each file whole to one
  micro-batch, where its lines are numbered as in a batch read; links and set-aside
  lines are committed as that batch's version of an append-only table, so a replayed
  batch replaces its own earlier copy for readers instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators import ingest
from linkrank.sources.lines import number_lines, valid_lines
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.versioned import VersionedTable


def dump_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["dump_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return valid_lines(reader.parquet(landing_dir))


def start_dump_ingest(
    spark: SparkSession,
    landing_dir: str,
    links_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the links and quarantine queries; returns both handles.

    With ``available_now`` the queries process what has landed and stop; otherwise
    they keep running and pick up new files as they arrive.
    """
    lines = dump_line_stream(spark, landing_dir, max_files_per_trigger)
    outputs = [
        (ingest.dump_links(lines), links_dir, "links"),
        (ingest.quarantine(lines).select("dump_file", "line_no", "line", "reason"), quarantine_dir, "quarantine"),
    ]
    started = []
    for df, path, name in outputs:
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        started.append(writer.start())
    return started


def read_links(spark: SparkSession, links_dir: str) -> DataFrame:
    """The committed links: dump_file, line_no, src, dst."""
    return spark.read.schema("dump_file STRING, line_no BIGINT, src STRING, dst STRING").parquet(links_dir)


def start_text_dump_ingest(
    spark: SparkSession,
    landing_dir: str,
    links_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest raw dump text files as they land; one query writes both tables."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    text = reader.text(landing_dir).select("value", "_metadata")

    def step(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch, "dump_file").persist()
        VersionedTable(spark, links_dir).commit(ingest.dump_links(lines), batch_id)
        quarantined = ingest.quarantine(lines).select("dump_file", "line_no", "line", "reason")
        VersionedTable(spark, quarantine_dir).commit(quarantined, batch_id)
        lines.unpersist()

    writer = text.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(step)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_batched(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows written by ``start_text_dump_ingest`` into ``folder``, each batch once."""
    return VersionedTable(spark, folder).read_all(schema)
