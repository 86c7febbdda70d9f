"""End-to-end jobs: ingest a dump, rank an adjacency file, leave run artefacts.

A ranking run writes its rank output folder and timing artefact into an outputs
folder, named with the run's start time (``yyyy-MM-dd_HH-mm-ss``) and a run tag, and
returns the manifest row that names them, so the run-log reports can pick the run
up. A job can also publish its ranking in a folder of its own, whose earlier ranking it
replaces. An adjacency file carries a note on the dump it was made from, so that it stands
in for another ingest only while that dump is unchanged.

The ``*_query`` style functions at the end take (spark, tables_dir), run a job over
the tables and write into a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

import json
import platform
import time
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph, ingest, ranking
from linkrank.operators.numbering import PageNumbers
from linkrank.plans import graph_queries as _gq
from linkrank.plans import ingest_queries as _iq
from linkrank.plans import run_queries as _rq
from linkrank.session import new_work_dir
from linkrank.sources import rankfiles
from linkrank.sources.adjacency import (
    parse_adjacency,
    parse_adjacency_raw,
    read_adjacency as read_adjacency_file,
    write_adjacency,
)
from linkrank.sources.lines import read_triple_lines, valid_lines
from linkrank.sources.published import data_files, read_note, replace_folder, write_note
from linkrank.sources.runlog import append_manifest, read_outputs_folder
from linkrank.sources.tables import read_table

STAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"


@dataclass
class RunResult:
    """What a ranking run leaves: its final ranks (as written) and its manifest row."""

    ranks: DataFrame
    manifest_row: dict
    rank_path: str
    time_path: str
    seconds: float
    extra: dict = field(default_factory=dict)


def _stamp(start: float) -> str:
    return datetime.fromtimestamp(start, tz=timezone.utc).strftime(STAMP_FORMAT)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a completed Spark output (with its _SUCCESS marker) or a single file."""
    path = path.rstrip("/")
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        pass
    try:
        found = spark.read.format("binaryFile").load(path).select("path").first()
    except AnalysisException:
        return False
    return found is not None and found["path"].rsplit("/", 1)[-1] == path.rsplit("/", 1)[-1]


def dump_snapshot(spark: SparkSession, dump: str | DataFrame) -> dict:
    """What tells a dump from any other: its files' paths, lengths and times, or its lines, and its bytes."""
    if isinstance(dump, str):
        parts = spark.read.format("binaryFile").load(dump).select("length", F.xxhash64("path", "length", "modificationTime").alias("key"))
    else:
        parts = dump.select((F.octet_length("line") + 1).alias("length"), F.xxhash64("dump_file", "line_no", "line").alias("key"))
    total = parts.agg(F.count("*").alias("parts"), F.sum("length").alias("bytes"), F.sum(F.col("key").cast("decimal(20,0)")).alias("checksum"))
    row = total.first()
    return {"dump": dump if isinstance(dump, str) else None, "parts": row["parts"], "bytes": row["bytes"] or 0, "checksum": str(row["checksum"])}


def _finish_run(
    spark: SparkSession,
    ranks: DataFrame,
    out_dir: str,
    variant: str,
    iterations: int,
    start: float,
    single_file: bool,
    size_input_gb: float | None,
    nb_workers: int | None,
    machine: str | None,
) -> RunResult:
    stamp = f"{_stamp(start)}-{uuid.uuid4().hex[:7]}"
    rank_name, time_name = f"ranks-{variant}-{stamp}/", f"time-{variant}-{stamp}.csv"
    rank_path = f"{out_dir.rstrip('/')}/{rank_name}"
    ranks = ranks.select("urlid", "rank").checkpoint()  # sorting reads them twice, and the caller again
    time_path = f"{out_dir.rstrip('/')}/{time_name}"
    rankfiles.write_ranks(ranks, rank_path, single_file)
    seconds = time.time() - start  # the clock stops only after the rank output is written
    rankfiles.write_timings(spark, seconds, iterations, time_path)
    row = {
        "size_input_Go": size_input_gb,
        "type_implemantation": variant,
        "nb_workers": nb_workers,
        "type_machine": machine,
        "rank_output": rank_name,
        "time_output": time_name,
    }
    return RunResult(ranks, row, rank_path, time_path, seconds)


def rank_adjacency_job(
    spark: SparkSession,
    adjacency: str | DataFrame,
    out_dir: str,
    iterations: int = ranking.ITERATIONS,
    raw: bool = False,
    single_file: bool = False,
    strategy: str = "auto",
    size_input_gb: float | None = None,
    nb_workers: int | None = None,
    machine: str | None = None,
) -> RunResult:
    """Rank an adjacency file (path or parsed lines) and write ranks and a timing record.

    ``raw`` selects the quote-unaware reading and the per-line strategy of older
    runs (variant 'rdd'); otherwise the quote-aware reading and the edge-table
    strategy (variant 'df') are used.
    """
    ranking.check_iterations(iterations)
    start = time.time()
    if isinstance(adjacency, str):
        from linkrank.sources.adjacency import read_adjacency_raw

        rows = read_adjacency_raw(spark, adjacency) if raw else read_adjacency_file(spark, adjacency)
    else:
        rows = adjacency
    if raw:
        ranks = ranking.rank_adjacency(rows, iterations, strategy=strategy)
    else:
        ranks = ranking.rank_edges(graph.adjacency_to_edges(rows), iterations, strategy=strategy)
    return _finish_run(
        spark, ranks, out_dir, "rdd" if raw else "df", iterations, start, single_file, size_input_gb, nb_workers, machine
    )


def ingest_job(
    spark: SparkSession,
    dump: str | DataFrame,
    adjacency_path: str,
    budget=None,
    allow_truncated: bool = False,
    snapshot: dict | None = None,
) -> tuple[DataFrame, dict]:
    """Ingest a triple dump into a subject-grouped adjacency file.

    ``dump`` is a path (read split across tasks, failing on a cut-off archive unless
    ``allow_truncated``) or a DataFrame of (dump_file, line_no, line). ``budget`` is
    a character budget; a missing or non-numeric value means no limit. Returns the
    adjacency rows, read from the file, and the ingest summary.

    An adjacency file that an earlier ingest left at the path is replaced; anything else
    there is refused. ``snapshot``, that of the dump, is taken here unless it is given.
    """
    limit = ingest.parse_budget(budget)
    note = _ingest_note(snapshot or dump_snapshot(spark, dump), limit)
    if read_note(spark, adjacency_path) is None and data_files(spark, adjacency_path):
        raise ValueError(f"{adjacency_path} holds data that no ingest wrote; choose another path")
    lines = read_triple_lines(spark, dump, allow_truncated, numbered=False) if isinstance(dump, str) else valid_lines(dump)
    kept = links = ingest.dump_links(lines)
    if limit is not None:
        sized = ingest.sized_links(links, budget=limit).checkpoint()  # a few blocks at most
        kept = ingest.take_by_size(sized, limit)

    def write(folder: str) -> None:
        write_adjacency(ingest.links_to_adjacency(kept), folder)
        write_note(spark, folder, note)

    replace_folder(spark, adjacency_path, write)
    summary = (ingest.whole_summary(links) if limit is None else ingest.ingest_summary(sized, limit)).first().asDict()
    return _read_ingested(spark, adjacency_path), summary


def _ingest_note(snapshot: dict, limit: int | None) -> str:
    return json.dumps({**snapshot, "budget": limit}, sort_keys=True)


def _read_ingested(spark: SparkSession, adjacency_path: str) -> DataFrame:
    """Adjacency rows that an ingest wrote. It writes no NULLs, so those stand for empty IDs."""
    children = F.coalesce("urlchildren", F.array(F.lit("")))
    return read_adjacency_file(spark, adjacency_path).select(F.coalesce("urlid", F.lit("")).alias("urlid"), children.alias("urlchildren"))


def dump_to_rankings_job(
    spark: SparkSession,
    dump: str | DataFrame,
    out_dir: str,
    adjacency_path: str | None = None,
    iterations: int = ranking.ITERATIONS,
    budget=None,
    allow_truncated: bool = False,
    single_file: bool = False,
    strategy: str = "auto",
    raw: bool = False,
    size_input_gb: float | None = None,
    nb_workers: int | None = None,
    machine: str | None = None,
) -> RunResult:
    """Dump to ranking: ingest (skipped when the adjacency file exists), rank, write artefacts.

    Ranks come from the adjacency file. One that is there already is used as it is, unless
    an earlier ingest made it from another dump, an older state of this one or with another
    budget; then the dump is ingested again.

    ``raw`` ranks by adjacency line instead (variant 'rdd'). The manifest row takes the
    input size from the dump, the workers from ``spark.executor.instances`` and the
    machine from this host, unless they are given.
    """
    ranking.check_iterations(iterations)
    start = time.time()
    snapshot = dump_snapshot(spark, dump)
    adjacency, extra = _dump_graph(spark, dump, snapshot, out_dir, adjacency_path, budget, allow_truncated)
    attributes = _run_attributes(spark, snapshot, size_input_gb, nb_workers, machine)
    return _rank_dump_graph(spark, adjacency, extra, out_dir, raw, iterations, start, single_file, strategy, attributes)


def republish_ranking_job(
    spark: SparkSession,
    dump: str | DataFrame,
    published: str,
    adjacency_path: str,
    iterations: int = ranking.ITERATIONS,
    budget=None,
    allow_truncated: bool = False,
    single_file: bool = False,
    strategy: str = "auto",
) -> bool:
    """Keep the ranking in the folder ``published`` up to date with a dump.

    Nothing happens while the dump, the budget and the iteration count are those of the
    ranking in the folder; returns whether it was replaced. Otherwise the dump is ingested
    and ranked as in ``dump_to_rankings_job``, and the new ranking takes the place of the
    earlier one, which stays complete until then. A folder with other data is refused
    before any work is done.
    """
    ranking.check_iterations(iterations)
    rankfiles.check_replaceable(spark, published)
    snapshot = dump_snapshot(spark, dump)
    note = json.dumps({"ingest": _ingest_note(snapshot, ingest.parse_budget(budget)), "iterations": iterations})
    if read_note(spark, published) == note:
        return False
    adjacency, _ = _dump_graph(spark, dump, snapshot, published, adjacency_path, budget, allow_truncated)
    ranks = ranking.rank_edges(graph.adjacency_to_edges(adjacency), iterations, strategy=strategy)
    rankfiles.write_ranks(ranks, published, single_file, note)
    return True


def rank_dump_both_variants_job(
    spark: SparkSession,
    dump: str | DataFrame,
    out_dir: str,
    manifest_path: str,
    adjacency_path: str | None = None,
    iterations: int = ranking.ITERATIONS,
    budget=None,
    allow_truncated: bool = False,
    single_file: bool = False,
    strategy: str = "auto",
    size_input_gb: float | None = None,
    nb_workers: int | None = None,
    machine: str | None = None,
) -> list[RunResult]:
    """Ingest a dump once, rank it with both variants and add both runs to the manifest.

    Options are those of ``dump_to_rankings_job``. The adjacency file is read and its pages
    are numbered once, for both variants. Each variant's time covers its ranking and rank
    output only, so the two can be compared.
    """
    ranking.check_iterations(iterations)
    snapshot = dump_snapshot(spark, dump)
    adjacency, extra = _dump_graph(spark, dump, snapshot, out_dir, adjacency_path, budget, allow_truncated)
    attributes = _run_attributes(spark, snapshot, size_input_gb, nb_workers, machine)
    numbered, pages = ranking.numbered_adjacency(adjacency)
    results = [
        _rank_dump_graph(spark, numbered, extra, out_dir, raw, iterations, time.time(), single_file, strategy, attributes, pages)
        for raw in (False, True)
    ]
    append_manifest(spark, [r.manifest_row for r in results], manifest_path)
    return results


def _dump_graph(
    spark: SparkSession, dump: str | DataFrame, snapshot: dict, out_dir: str, adjacency_path: str | None, budget, allow_truncated: bool
) -> tuple[DataFrame, dict]:
    """Adjacency rows of a dump, read from its adjacency file, and how that came about."""
    path = adjacency_path or f"{out_dir.rstrip('/')}/adjacency"
    if exists(spark, path):
        note = read_note(spark, path)
        if note is None and adjacency_path:
            return read_adjacency_file(spark, path), {"ingested": False}
        if note == _ingest_note(snapshot, ingest.parse_budget(budget)):
            return _read_ingested(spark, path), {"ingested": False}
    adjacency, summary = ingest_job(spark, dump, path, budget, allow_truncated, snapshot)
    return adjacency, {"ingested": True, "summary": summary}


def _run_attributes(
    spark: SparkSession, snapshot: dict, size_input_gb: float | None, nb_workers: int | None, machine: str | None
) -> tuple[float, int, str]:
    size = snapshot["bytes"] / 1e9 if size_input_gb is None else size_input_gb
    workers = nb_workers or int(spark.conf.get("spark.executor.instances", "1"))
    return size, workers, machine or platform.machine()


def _rank_dump_graph(
    spark: SparkSession,
    adjacency: DataFrame,
    extra: dict,
    out_dir: str,
    raw: bool,
    iterations: int,
    start: float,
    single_file: bool,
    strategy: str,
    attributes: tuple[float, int, str],
    pages: PageNumbers | None = None,
) -> RunResult:
    if raw:
        ranks = ranking.rank_adjacency(adjacency, iterations, strategy=strategy, pages=pages)
    else:
        ranks = ranking.rank_edges(graph.adjacency_to_edges(adjacency), iterations, strategy=strategy, pages=pages)
    result = _finish_run(spark, ranks, out_dir, "rdd" if raw else "df", iterations, start, single_file, *attributes)
    result.extra.update(extra)
    return result


# ---------------------------------------------------------------------------
# Named queries over a tables folder.
# ---------------------------------------------------------------------------


def write_adjacency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the dump's links by subject, write the adjacency file and read it back."""
    lines = valid_lines(read_table(spark, tables_dir, "dump_lines"))
    path = new_work_dir(spark, "adjacency")
    write_adjacency(ingest.links_to_adjacency(ingest.dump_links(lines)), path)
    return read_adjacency_file(spark, path).select("urlid", "urlchildren")


def ingest_dump_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the whole dump (no budget) into an adjacency file; return its rows."""
    out = new_work_dir(spark, "ingest")
    adjacency, _ = ingest_job(spark, read_table(spark, tables_dir, "dump_lines"), f"{out}/adjacency")
    return adjacency


def dump_to_rankings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump to ranks, ten rounds; returns the written ranks."""
    out = new_work_dir(spark, "dump-run")
    return dump_to_rankings_job(spark, read_table(spark, tables_dir, "dump_lines"), out).ranks


def rank_dump_both_variants_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the dump with both variants; returns both written rankings, told apart by type_implemantation."""
    out = new_work_dir(spark, "both-runs")
    dump = read_table(spark, tables_dir, "dump_lines")
    df, rdd = rank_dump_both_variants_job(spark, dump, out, f"{out}-manifest")
    ranks = [r.ranks.select(F.lit(r.manifest_row["type_implemantation"]).alias("type_implemantation"), "*") for r in (df, rdd)]
    return ranks[0].unionByName(ranks[1])


def refresh_adjacency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored adjacency up to date with the dump, written as a new adjacency file."""
    stored = parse_adjacency(read_table(spark, tables_dir, "adjacency_lines"))
    links = ingest.dump_links(valid_lines(read_table(spark, tables_dir, "dump_lines")))
    fresh = ingest.refresh_adjacency(stored, ingest.links_to_adjacency(links)).checkpoint()
    write_adjacency(fresh, new_work_dir(spark, "adjacency"))
    return fresh


def rank_dump_prefix_query(spark: SparkSession, tables_dir: str, budget: int = 2_000_000) -> DataFrame:
    """Rank the graph of the dump prefix cut at ``budget`` characters."""
    out = new_work_dir(spark, "prefix-run")
    return dump_to_rankings_job(spark, read_table(spark, tables_dir, "dump_lines"), out, budget=budget).ranks


def rank_adjacency_file_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge-table ranking job over the adjacency lines; returns the written ranks."""
    rows = parse_adjacency(read_table(spark, tables_dir, "adjacency_lines"))
    return rank_adjacency_job(spark, rows, new_work_dir(spark, "df-run")).ranks


def rank_adjacency_file_raw_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-line ranking job over the quote-unaware reading; returns the written ranks."""
    rows = parse_adjacency_raw(read_table(spark, tables_dir, "adjacency_lines"))
    return rank_adjacency_job(spark, rows, new_work_dir(spark, "rdd-run"), raw=True).ranks


def write_ranks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ten-round ranks as ordered part files and read them back with positions."""
    edges = graph.adjacency_to_edges(parse_adjacency(read_table(spark, tables_dir, "adjacency_lines")))
    path = new_work_dir(spark, "ranks")
    rankfiles.write_ranks(ranking.rank_edges(edges, ranking.ITERATIONS), path)
    return rankfiles.read_ranks(spark, path)


def write_timings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the edge-table job and read back the timing artefact it wrote."""
    rows = parse_adjacency(read_table(spark, tables_dir, "adjacency_lines"))
    result = rank_adjacency_job(spark, rows, new_work_dir(spark, "timed-run"))
    return rankfiles.read_timing(spark, result.time_path)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the tables registered as views.
# ---------------------------------------------------------------------------


def _ranks_over(edges_sql: str, rounds: int = ranking.ITERATIONS) -> str:
    ctes = [
        f"e AS ({edges_sql})",
        "r0 AS (SELECT DISTINCT urlid, CAST(1.0 AS DOUBLE) AS rank "
        "FROM (SELECT src AS urlid FROM e UNION ALL SELECT dst FROM e) v)",
    ]
    for k in range(1, rounds + 1):
        ctes.append(
            f"r{k} AS (SELECT e.dst AS urlid, 0.15 + 0.85 * sum(p.rank / e.out_degree) AS rank "
            f"FROM e JOIN r{k - 1} p ON e.src = p.urlid GROUP BY e.dst)"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT urlid, rank FROM r{rounds}"


def _grouped_link_edges(links_sql: str) -> str:
    return f"SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree FROM ({links_sql}) l"


_KEPT_LINKS_SQL = _iq._SIZED + "SELECT dump_file, line_no, src, dst FROM z WHERE running_size - cost < 2000000"
_RAW_EDGES_SQL = (
    "SELECT urlid AS src, unnest(urlchildren) AS dst, len(urlchildren) AS out_degree "
    f"FROM ({_gq.READ_ADJACENCY_RAW_SQL}) a"
)

DUMP_TO_RANKINGS_SQL = _ranks_over(_grouped_link_edges(_iq.TRIPLES_TO_LINKS_SQL))
RANK_DUMP_BOTH_VARIANTS_SQL = f"""
SELECT v.type_implemantation, r.urlid, r.rank
FROM ({DUMP_TO_RANKINGS_SQL}) r, (VALUES ('df'), ('rdd')) v(type_implemantation)
"""
REFRESH_ADJACENCY_SQL = f"""
WITH n AS ({_iq.LINKS_TO_ADJACENCY_SQL})
SELECT urlid, urlchildren FROM n
UNION ALL
SELECT urlid, flatten(list(urlchildren ORDER BY adj_file, line_no)) AS urlchildren
FROM ({_gq.READ_ADJACENCY_SQL}) a
WHERE urlid IS NOT NULL AND urlchildren IS NOT NULL AND urlid NOT IN (SELECT urlid FROM n) GROUP BY urlid
"""
RANK_DUMP_PREFIX_SQL = _ranks_over(_grouped_link_edges(_KEPT_LINKS_SQL))
INGEST_DUMP_SQL = _iq.LINKS_TO_ADJACENCY_SQL
WRITE_ADJACENCY_SQL = (
    "SELECT NULLIF(urlid, '') AS urlid, CASE WHEN urlchildren = [''] THEN NULL ELSE urlchildren END AS urlchildren "
    f"FROM ({_iq.LINKS_TO_ADJACENCY_SQL}) a"
)
RANK_ADJACENCY_FILE_SQL = _gq.RANK_TEN_ROUNDS_SQL
RANK_ADJACENCY_FILE_RAW_SQL = _ranks_over(_RAW_EDGES_SQL)
WRITE_RANKS_SQL = _gq.SORT_RANKS_SQL
INGEST_QUARANTINE_SQL = _iq.INGEST_QUARANTINE_SQL
REPAIR_MANIFEST_SQL = _rq.REPAIR_MANIFEST_SQL
MANIFEST_QUARANTINE_SQL = _rq.MANIFEST_QUARANTINE_SQL
RUN_HISTORY_REPORT_SQL = _rq.RUN_HISTORY_REPORT_SQL
RUNTIME_CHART_DATA_SQL = _rq.RUNTIME_CHART_DATA_SQL

# ---------------------------------------------------------------------------
# Reports written as tables.
# ---------------------------------------------------------------------------


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the stored table.

    The write fails if ``path`` already exists; nothing is ever written over.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def ingest_quarantine_job(spark: SparkSession, dump: str | DataFrame, path: str, allow_truncated: bool = False) -> DataFrame:
    """Set aside every dump line that is not a complete triple, with its reason, as a table."""
    lines = read_triple_lines(spark, dump, allow_truncated) if isinstance(dump, str) else valid_lines(dump)
    return write_table(ingest.quarantine(lines).select("dump_file", "line_no", "line", "reason"), path)


def manifest_quarantine_job(manifest: DataFrame, path: str) -> DataFrame:
    """Set aside manifest lines unfit for the report (null, variant, repeat) as a table."""
    from linkrank.operators import runs as R

    return write_table(R.manifest_quarantine(manifest), path)


def repair_manifest_job(manifest: DataFrame, listing: DataFrame, outputs_root: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Write a manifest with every finished run and its gaps filled, as CSV like the old one.

    Runs keep their order; those without a line come last. The new manifest goes to
    ``<path>/manifest``, and old lines that name no run to the table ``<path>/set_aside``.
    Returns the repaired rows and those set aside.
    """
    from linkrank.operators import runs as R

    repaired = R.repaired_manifest(manifest, R.artefacts(listing, outputs_root)).checkpoint()
    ordered = repaired.orderBy(F.asc_nulls_last("first_line"), "rank_output").select(*R.MANIFEST_COLUMNS[1:])
    ordered.write.option("header", "true").option("escape", '"').csv(f"{path.rstrip('/')}/manifest")
    return repaired.drop("first_line"), write_table(R.lines_without_run(manifest), f"{path.rstrip('/')}/set_aside")


def run_report_job(
    manifest: DataFrame,
    listing: DataFrame,
    timing_rows: DataFrame,
    rank_rows: DataFrame,
    out_dir: str,
    outputs_root: str,
) -> tuple[DataFrame, DataFrame]:
    """Write the run history report and the list of missing artefacts as tables.

    Returns (report ordered by id, missing artefacts), both read from the tables.
    """
    from linkrank.operators import runs as R

    man = R.manifest(manifest)
    arts = R.artefacts(listing, outputs_root)
    complete = R.complete_runs(man, arts)
    report = R.run_history_report(
        R.join_run_timings(complete, R.timings(timing_rows, outputs_root)),
        R.top_page_per_run(R.rank_outputs(rank_rows, outputs_root)),
        R.number_runs(complete),
    )
    missing = write_table(R.missing_artefacts(man, arts), f"{out_dir.rstrip('/')}/missing_artefacts")
    stored = write_table(report, f"{out_dir.rstrip('/')}/run_report").orderBy("id", "manifest_line")
    return stored, missing


def load_outputs_job(
    spark: SparkSession, manifest: str, outputs_dir: str, tables_dir: str, recorded_root: str | None = None
) -> None:
    """Load a manifest file and its outputs folder into run-log tables in the folder ``tables_dir``.

    All run-log queries run on that folder. See ``read_outputs_folder`` for ``recorded_root``.
    """
    for name, rows in read_outputs_folder(spark, manifest, outputs_dir, recorded_root).items():
        write_table(rows, f"{tables_dir.rstrip('/')}/{name}.parquet")


def runtime_chart_job(comparable: DataFrame, path: str) -> DataFrame:
    """Write the run-time chart series as a table with one partition (series) per variant."""
    from linkrank.operators import runs as R

    return write_table(R.runtime_chart_data(comparable), path, ["type_implemantation"])


def ingest_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_quarantine_job(spark, read_table(spark, tables_dir, "dump_lines"), new_work_dir(spark, "quarantine"))


def manifest_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_quarantine_job(read_table(spark, tables_dir, "run_manifest"), new_work_dir(spark, "manifest-quarantine"))


def repair_manifest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linkrank.plans.run_queries import OUTPUTS_ROOT

    log = [read_table(spark, tables_dir, name) for name in ("run_manifest", "output_listing")]
    return repair_manifest_job(*log, OUTPUTS_ROOT, new_work_dir(spark, "manifest"))[0]


def run_history_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linkrank.plans.run_queries import OUTPUTS_ROOT

    report, _ = run_report_job(
        read_table(spark, tables_dir, "run_manifest"),
        read_table(spark, tables_dir, "output_listing"),
        read_table(spark, tables_dir, "timing_rows"),
        read_table(spark, tables_dir, "rank_rows"),
        new_work_dir(spark, "run-report"),
        OUTPUTS_ROOT,
    )
    return report


def runtime_chart_data_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linkrank.plans import run_queries

    return runtime_chart_job(run_queries.comparable_runs(spark, tables_dir), new_work_dir(spark, "runtime-chart"))
