"""Every named query with equivalent SQL, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from linkrank.plans import graph_queries, ingest_queries, jobs, run_queries, site_queries
from tests.conftest import compare_with_sql

ORDERED = {"sort_ranks", "top_pages"}
ORDERED_BY_ID = {"run_history_report", "run_history_report_query"}

CASES = []
for module in (graph_queries, ingest_queries, run_queries, site_queries):
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_"):
            query = name[: -len("_SQL")].lower()
            if callable(getattr(module, query, None)):
                CASES.append((module, query, name))
for query in ("write_adjacency", "ingest_dump", "dump_to_rankings", "rank_dump_prefix", "rank_adjacency_file", "rank_adjacency_file_raw", "write_ranks",
              "rank_dump_both_variants", "refresh_adjacency"):
    CASES.append((jobs, query + "_query", query.upper() + "_SQL"))
CASES.append((graph_queries, "rank_by_adjacency_rows", "RANK_TEN_ROUNDS_SQL"))
CASES.append((jobs, "ingest_quarantine_query", "INGEST_QUARANTINE_SQL"))
CASES.append((jobs, "manifest_quarantine_query", "MANIFEST_QUARANTINE_SQL"))
CASES.append((jobs, "repair_manifest_query", "REPAIR_MANIFEST_SQL"))
CASES.append((jobs, "run_history_report_query", "RUN_HISTORY_REPORT_SQL"))
CASES.append((jobs, "runtime_chart_data_query", "RUNTIME_CHART_DATA_SQL"))

# Quick queries also run on the table copy with nulls, repeats and dirty rows.
ODD = {
    "read_adjacency", "read_adjacency_raw", "adjacency_dialect_diff", "graph_profile", "split_sources",
    "rank_ten_rounds", "complete_triples", "ingest_quarantine", "subject_segments", "running_size",
    "links_to_adjacency", "complete_runs", "missing_artefacts", "orphan_artefacts", "manifest_quarantine",
    "run_history_report", "time_by_workers", "rank_spread_by_config", "rank_output_order_check",
    "rank_changes_between_snapshots", "rank_stability_across_iterations", "refresh_adjacency_query",
    "rank_dump_both_variants_query", "repair_manifest_query", "related_pages",
}


def _id(case):
    return case[1]


@pytest.mark.parametrize("case", CASES, ids=_id)
def test_query_matches_sql(spark, sf0001, case):
    module, query, sql = case
    df = getattr(module, query)(spark, sf0001)
    rows = compare_with_sql(df, sf0001, getattr(module, sql), ordered=query in ORDERED)
    if query in ORDERED_BY_ID:
        ids = [r[0] for r in rows]
        assert ids == sorted(ids)


@pytest.mark.parametrize("case", [c for c in CASES if c[1] in ODD], ids=_id)
def test_query_matches_sql_on_odd_tables(spark, odd, case):
    module, query, sql = case
    df = getattr(module, query)(spark, odd)
    rows = compare_with_sql(df, odd, getattr(module, sql), ordered=query in ORDERED)
    if query in ORDERED_BY_ID:
        ids = [r[0] for r in rows]
        assert ids == sorted(ids)


def test_approximate_queries(spark, sf001):
    exact = graph_queries.vertices(spark, sf001).where("urlid IS NOT NULL").count()
    estimate = graph_queries.approx_vertex_count(spark, sf001).first()["vertices"]
    assert abs(estimate - exact) <= 0.02 * exact
    edges = graph_queries.adjacency_to_edges(spark, sf001).where("src IS NOT NULL")
    n = edges.count()
    counts = {r["dst"]: r["count"] for r in edges.groupBy("dst").count().collect()}
    heavy = {r["urlid"]: r["in_links_estimate"] for r in graph_queries.approx_in_degree_heavy_hitters(spark, sf001).collect()}
    for page, c in counts.items():
        if c >= 0.001 * n:
            assert page in heavy
        if c < 0.0005 * n:
            assert page not in heavy
    for page, est in heavy.items():
        assert abs(est - counts[page]) <= 0.0005 * n
    q = run_queries.approx_time_quantiles_by_workers(spark, sf001).collect()
    times = {}
    for r in run_queries.comparable_runs(spark, sf001).where("time IS NOT NULL").collect():
        times.setdefault((r["type_implemantation"], r["nb_workers"]), []).append(r["time"])
    import math

    for r in q:
        ts = sorted(times[(r[0], r[1])])
        assert r["runs"] == len(ts)
        for value, p in ((r["median_time"], 0.5), (r["p90_time"], 0.9)):
            target = math.ceil(p * len(ts))
            slack = max(1, int(0.01 * len(ts)))
            assert any(abs(i + 1 - target) <= slack and t == value for i, t in enumerate(ts))
