"""Ranking runs leave artefacts that the run report reads back from files."""

from __future__ import annotations

import os
import tempfile

import pytest
from linkrank.operators import runs as R
from linkrank.plans import jobs
from linkrank.sources.adjacency import parse_adjacency
from linkrank.sources.runlog import (
    qualified_outputs_root,
    read_manifest_file,
    read_output_listing,
    read_rank_rows,
    read_timing_rows,
)
from linkrank.sources.tables import read_table


def test_runs_feed_the_report(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    outputs = os.path.join(work, "outputs") + "/"
    rows = parse_adjacency(read_table(spark, sf0001, "adjacency_lines"))
    df_run = jobs.rank_adjacency_job(spark, rows, outputs, iterations=2, size_input_gb=1.3, nb_workers=2, machine="local")
    raw_lines = read_table(spark, sf0001, "adjacency_lines")
    from linkrank.sources.adjacency import parse_adjacency_raw

    rdd_run = jobs.rank_adjacency_job(spark, parse_adjacency_raw(raw_lines), outputs, iterations=2, raw=True, single_file=True)
    manifest_path = os.path.join(work, "manifest.csv")
    with open(manifest_path, "w") as f:
        f.write("size_input_Go,type_implemantation,nb_workers,type_machine,rank_output,time_output\n")
        for run in (df_run, rdd_run):
            m = run.manifest_row
            f.write(",".join("" if m[k] is None else str(m[k]) for k in ("size_input_Go", "type_implemantation", "nb_workers", "type_machine", "rank_output", "time_output")) + "\n")
        f.write("1.3,df,2,local,ranks-missing/,time-missing.csv\n")
    manifest = read_manifest_file(spark, manifest_path)
    assert [r["manifest_line"] for r in manifest.orderBy("manifest_line").collect()] == [1, 2, 3]
    listing = read_output_listing(spark, outputs)
    root = qualified_outputs_root(listing, outputs)
    assert root.endswith(outputs) and root.startswith("file:")
    timing = read_timing_rows(spark, outputs + "time-*")
    ranks = read_rank_rows(spark, outputs + "ranks-*/part-*")
    arts = R.artefacts(listing, root)
    complete = R.complete_runs(manifest, arts)
    assert sorted(r["manifest_line"] for r in complete.collect()) == [1, 2]
    missing = sorted(tuple(r) for r in R.missing_artefacts(manifest, arts).collect())
    assert missing == [(3, "rank", "ranks-missing/"), (3, "time", "time-missing.csv")]
    report = R.run_history_report(
        R.join_run_timings(complete, R.timings(timing, root)),
        R.top_page_per_run(R.rank_outputs(ranks, root)),
        R.number_runs(complete),
    ).collect()
    assert [(r["id"], r["iterations"]) for r in report] == [(0, 2), (1, 2)]
    for r, run in zip(report, (df_run, rdd_run)):
        best = run.ranks.orderBy(run.ranks["rank"].desc(), run.ranks["urlid"]).first()
        assert (r["urlid"], r["rank"]) == (best["urlid"], best["rank"])
        assert r["time"] > 0


def test_cut_adjacency_is_not_taken_for_the_whole_graph(spark, sf0001):
    dump = read_table(spark, sf0001, "dump_lines")
    outputs = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cut = jobs.dump_to_rankings_job(spark, dump, outputs, iterations=1, budget=5000)
    assert all(cut.manifest_row[k] for k in ("size_input_Go", "nb_workers", "type_machine"))
    whole = jobs.dump_to_rankings_job(spark, dump, outputs, iterations=1)
    assert whole.extra["ingested"] and whole.ranks.count() > cut.ranks.count()
    assert jobs.dump_to_rankings_job(spark, dump, outputs, iterations=1, budget=5000).extra["ingested"]
    again = jobs.dump_to_rankings_job(spark, dump, outputs, iterations=1, budget=5000, raw=True)
    assert not again.extra["ingested"] and again.manifest_row["type_implemantation"] == "rdd"
    assert again.ranks.count() == cut.ranks.count()


def test_single_file_adjacency_is_ranked(spark, sf0001, tmp_path):
    (tmp_path / "links.csv").write_text('"<a>";"<b> <c>"\n"<b>";"<a>"\n')  # made up for this test
    dump = read_table(spark, sf0001, "dump_lines")
    run = jobs.dump_to_rankings_job(spark, dump, f"{tmp_path}/out", f"{tmp_path}/links.csv", iterations=1)
    assert {r.urlid for r in run.ranks.collect()} == {"<a>", "<b>", "<c>"}


def test_outputs_folder_loads_as_tables(spark, tmp_path):
    # made-up outputs: one rank folder, one that holds only a marker, one timing file
    outputs = tmp_path / "outputs"
    for folder in ("ranks-df-1", "ranks-df-2"):
        (outputs / folder).mkdir(parents=True)
        (outputs / folder / "_SUCCESS").touch()
    (outputs / "ranks-df-1" / "part-0.csv").write_text('urlid,rank\n"<a,""b"">",1.5\n"",0.15\n,0.1\n')
    (outputs / "time-df-1.csv").write_text("time,iterations\n2.5,10\n")
    header = "size_input_Go,type_implemantation,nb_workers,type_machine,rank_output,time_output\n"
    (tmp_path / "manifest.csv").write_text(header + "1.3,df,2,m,ranks-df-1/,time-df-1.csv\n,df,2,m,ranks-df-2/,time-df-1.csv\n")
    tables = f"{tmp_path}/tables"
    jobs.load_outputs_job(spark, f"{tmp_path}/manifest.csv", str(outputs), tables, "/runs")
    ranks = sorted((tuple(r) for r in read_table(spark, tables, "rank_rows").collect()), key=lambda r: r[1])
    path = "/runs/ranks-df-1/part-0.csv"
    assert ranks == [(path, 2, '<a,"b">', 1.5), (path, 3, "", 0.15), (path, 4, None, 0.1)]
    assert [tuple(r) for r in read_table(spark, tables, "timing_rows").collect()] == [("/runs/time-df-1.csv", 2, 2.5, 10)]
    complete = R.complete_runs(read_table(spark, tables, "run_manifest"), R.artefacts(read_table(spark, tables, "output_listing"), "/runs/"))
    assert sorted(r["manifest_line"] for r in complete.collect()) == [1, 2]
