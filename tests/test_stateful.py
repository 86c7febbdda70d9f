"""Resumable ranking, the report merge store and the streaming jobs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from linkrank.operators import graph, ranking
from linkrank.operators import runs as R
from linkrank.plans import run_queries
from linkrank.plans.report_store import ReportStore, RunLogBatch
from linkrank.plans.resume import resumable_ranking
from linkrank.sources.adjacency import parse_adjacency
from linkrank.sources.bucketed import BucketedTable
from linkrank.sources.tables import SCHEMAS, read_table
from linkrank.streaming import dump_ingest, run_log
from tests.conftest import assert_same_rows


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("stop", [0, 3, 9])
def test_resume_equals_uninterrupted(spark, sf0001, stop):
    edges = graph.adjacency_to_edges(parse_adjacency(read_table(spark, sf0001, "adjacency_lines")))
    expected = _rows(ranking.rank_edges(edges, 10))
    state = _scratch()
    assert resumable_ranking(edges, state, state + "/final", 10, stop_after=stop) is None
    assert_same_rows(_rows(resumable_ranking(edges, state, state + "/final", 10)), expected)
    assert_same_rows(_rows(resumable_ranking(edges, state, state + "/final", 10)), expected)


def test_report_merge_is_idempotent(spark, sf0001):
    tables = {k: read_table(spark, sf0001, k) for k in ("run_manifest", "output_listing", "timing_rows", "rank_rows")}
    everything = RunLogBatch(tables["run_manifest"], tables["output_listing"], tables["timing_rows"], tables["rank_rows"])
    early = RunLogBatch(tables["run_manifest"].where(F.col("manifest_line") <= 8), tables["output_listing"], tables["timing_rows"], tables["rank_rows"])
    store = ReportStore(spark, _scratch())
    root = run_queries.OUTPUTS_ROOT
    store.merge(early, root)
    once = _rows(store.merge(everything, root))
    twice = _rows(store.merge(everything, root))
    expected = _rows(run_queries.run_history_report(spark, sf0001))
    assert_same_rows(once, expected)
    assert_same_rows(twice, expected)


def test_stream_ingest_exactly_once(spark, sf0001):
    lines = read_table(spark, sf0001, "dump_lines")
    work = _scratch()
    landing = work + "/landing"
    spark.createDataFrame([], SCHEMAS["dump_lines"]).write.parquet(landing)
    halves = F.pmod(F.xxhash64("dump_file", F.floor(F.col("line_no") / 500)), F.lit(2))
    for h in (1, 0):
        lines.where(halves == h).write.mode("append").parquet(landing)
        for q in dump_ingest.start_dump_ingest(spark, landing, work + "/links", work + "/q", work + "/ckpt"):
            q.awaitTermination()
    for q in dump_ingest.start_dump_ingest(spark, landing, work + "/links", work + "/q", work + "/ckpt"):
        q.awaitTermination()
    from linkrank.plans import ingest_queries

    assert_same_rows(_rows(dump_ingest.read_links(spark, work + "/links")), _rows(ingest_queries.triples_to_links(spark, sf0001)))
    quarantined = spark.read.parquet(work + "/q").count()
    assert quarantined == ingest_queries.ingest_quarantine(spark, sf0001).count()


def test_stream_top_pages_and_report(spark, sf0001):
    work = _scratch()
    kinds = run_log.KINDS
    tables = {k: read_table(spark, sf0001, k) for k in kinds}
    landing = {k: f"{work}/landing/{k}" for k in kinds}
    for k in kinds:
        spark.createDataFrame([], SCHEMAS[k]).write.parquet(landing[k])
    rank_landing = work + "/ranks-only"
    spark.createDataFrame([], SCHEMAS["rank_rows"]).write.parquet(rank_landing)
    root = run_queries.OUTPUTS_ROOT
    for w in (2, 0, 1):
        for k, t in tables.items():
            t.where(F.pmod(F.xxhash64(*t.columns[:2]), F.lit(3)) == w).write.mode("append").parquet(landing[k])
        t = tables["rank_rows"]
        t.where(F.pmod(F.xxhash64("line_no"), F.lit(3)) == w).write.mode("append").parquet(rank_landing)
        run_log.start_top_page_stream(spark, rank_landing, work + "/top", work + "/ckpt-top", root).awaitTermination()
        run_log.start_run_log_stream(spark, landing, work + "/store", work + "/ckpt", root).awaitTermination()
    assert_same_rows(_rows(run_log.read_top_pages(spark, work + "/top")), _rows(run_queries.top_page_per_run(spark, sf0001)))
    assert_same_rows(_rows(run_log.read_report(spark, work + "/store")), _rows(run_queries.run_history_report(spark, sf0001)))


def test_a_batch_looks_up_its_state_once_per_change(spark, monkeypatch):
    # a made-up run log with a repeated line, lines without names, and a run without artefacts
    root = run_queries.OUTPUTS_ROOT
    log = {
        "run_manifest": [
            (1, 2.0, "df", 2, "m", "ranks-a/", "time-a.csv"), (1, 2.0, "df", 2, "m", "ranks-b", "time-a.csv"),
            (2, None, None, None, None, None, "time-a.csv"), (3, 2.0, "df", 2, "m", "ranks-a", None), (4, 1.0, "rdd", 4, "m", "ranks-c/", "time-c.csv"),
        ],
        "output_listing": [(f"{root}{name}", 1, None) for name in ("ranks-a/part-0.csv", "ranks-b/part-0.csv", "time-a.csv")],
        "timing_rows": [(f"{root}time-a.csv", 2, 5.0, 10), ("/elsewhere/time-a.csv", 2, 6.0, 10)],
        "rank_rows": [(f"{root}ranks-{run}/part-0.csv", n, page, rank) for run in "abc" for n, (page, rank) in enumerate([("p", 1.0), (None, 2.0), ("q", None)], 2)],
    }
    tables = {k: spark.createDataFrame(log[k], SCHEMAS[k]) for k in run_log.KINDS}
    work, looked_up, places = _scratch(), [], BucketedTable.places
    monkeypatch.setattr(BucketedTable, "places", lambda self, before=None: looked_up.append(self.root) or places(self, before))
    landing = {k: f"{work}/landing/{k}" for k in run_log.KINDS}
    for k in run_log.KINDS:
        spark.createDataFrame([], SCHEMAS[k]).write.parquet(landing[k])
    for landed in (("run_manifest", "rank_rows"), ("output_listing", "timing_rows")):
        for k in landed:
            tables[k].write.mode("append").parquet(landing[k])
        run_log.start_run_log_stream(spark, landing, work + "/store", work + "/ckpt", root).awaitTermination()
    assert len(looked_up) == 2 * 6  # one for each of five tables, and one to fetch the known top pages

    complete = R.complete_runs(tables["run_manifest"], R.artefacts(tables["output_listing"], root))
    timed = R.join_run_timings(complete, R.timings(tables["timing_rows"], root))
    expected = _rows(R.run_history_report(timed, R.top_page_per_run(R.rank_outputs(tables["rank_rows"], root)), R.number_runs(complete)))
    assert len(expected) == 4
    assert_same_rows(_rows(run_log.read_report(spark, work + "/store")), expected)


def test_a_change_rewrites_only_its_buckets(spark):
    root = _scratch() + "/state"
    table = BucketedTable(spark, root, "k BIGINT, v STRING", "k", buckets=8)
    rows = lambda *made: spark.createDataFrame(made, "k long, v string")
    assert _rows(table.read()) == []
    table.put(rows(*[(k, "old") for k in range(100)], (None, "old")), 0)
    before = table.places()
    left = table.put(rows((5, "new"), (5, "newer")), 1)
    after = table.places()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    expected = {(k, "old") for k in range(100) if k != 5} | {(None, "old"), (5, "new"), (5, "newer")}
    assert set(_rows(table.read())) == set(_rows(left)) == expected
    # a repeated change takes its own place; without replacement, rows are added
    table.put(rows((5, "again")), 1)
    table.put(rows((6, "more")), 2, replace=False)
    assert table.put(rows(), 3).count() == table.read().count()
    table.put(rows((None, "known")), 4)
    assert _rows(table.read_keys(rows((None, "")), 5)) == [(None, "known")]
    assert sorted(v for k, v in _rows(table.read()) if k in (5, 6)) == ["again", "more", "old"]
    with pytest.raises(ValueError):
        BucketedTable(spark, root, "k BIGINT, v STRING", "k", buckets=4).read()


def test_stream_ingest_of_raw_text_files(spark):
    import os

    from linkrank.operators import ingest
    from linkrank.sources.lines import read_triple_lines

    work = _scratch()
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    # Made-up dump files: complete triples, a comment, an incomplete line and a repeat.
    files = {
        "b.ttl": ["<b> <p> <c> .", "# note", "<b> <p> <d> .", "<b> <p>"],
        "a.ttl": ["<a> <p> <b> .", "<a> <p> <b> .", "<a> <q> <c> ."],
        "c.ttl": ["<c> <p> <a> ." for _ in range(5)],
    }
    links, quarantine, ckpt = work + "/links", work + "/q", work + "/ckpt"
    for wave in (["b.ttl"], ["c.ttl", "a.ttl"]):
        for name in wave:
            with open(os.path.join(landing, name), "w") as f:
                f.write("\n".join(files[name]) + "\n")
        dump_ingest.start_text_dump_ingest(spark, landing, links, quarantine, ckpt).awaitTermination()
    dump_ingest.start_text_dump_ingest(spark, landing, links, quarantine, ckpt).awaitTermination()
    got = _rows(dump_ingest.read_batched(spark, links, "dump_file STRING, line_no BIGINT, src STRING, dst STRING"))
    expected = _rows(ingest.dump_links(read_triple_lines(spark, landing)))
    assert_same_rows(got, expected)
    assert len(got) == 2 + 3 + 5
    q = _rows(dump_ingest.read_batched(spark, quarantine, "dump_file STRING, line_no BIGINT, line STRING, reason STRING"))
    assert sorted((r[0], r[1], r[3]) for r in q) == [("b.ttl", 2, "comment"), ("b.ttl", 4, "incomplete")]


def test_resume_with_other_round_counts(spark, sf0001):
    edges = graph.adjacency_to_edges(parse_adjacency(read_table(spark, sf0001, "adjacency_lines")))
    state = _scratch()
    for rounds in (4, 2, 6):
        assert_same_rows(_rows(resumable_ranking(edges, state, state + "/final", rounds)), _rows(ranking.rank_edges(edges, rounds)))
