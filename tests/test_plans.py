"""Plan checks: no Python evaluation, no cartesian products, edges never re-shuffled per round."""

from __future__ import annotations

import pytest

from linkrank.operators import ranking
from linkrank.plans import graph_queries, ingest_queries, run_queries
from tests.conftest import conf_set

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _without_cached_subtree(plan: str) -> str:
    """The plan text with the subtree under each InMemoryRelation removed."""
    out, skip_below = [], None
    for line in plan.splitlines():
        marker = max(line.find("+- "), line.find(":- "))
        if skip_below is not None and marker > skip_below:
            continue
        skip_below = None
        out.append(line)
        if "InMemoryRelation" in line:
            skip_below = marker
    return "\n".join(out)


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        graph_queries.graph_profile,
        graph_queries.adjacency_dialect_diff,
        graph_queries.dangling_vertices,
        graph_queries.approx_in_degree_heavy_hitters,
        ingest_queries.subject_segments,
        ingest_queries.links_to_adjacency,
        ingest_queries.ingest_summary,
        run_queries.run_history_report,
        run_queries.manifest_quarantine,
        run_queries.rank_spread_by_config,
        run_queries.time_interval_by_workers,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_or_cartesian_nodes(spark, sf0001, query):
    plan = _executed_plan(query(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in plan


def test_partitioned_round_streams_persisted_edges(spark, sf0001):
    edges = graph_queries._edges(spark, sf0001)
    units = ranking._edge_units(edges)
    ranks = ranking.initial_ranks(ranking.edge_vertices(edges)).checkpoint(eager=True)
    with conf_set(spark, spark__sql__shuffle__partitions=4):
        join = ranking._RoundJoin(units, ranking.vertex_stats(ranks), "partitioned")
        plan = _executed_plan(ranking._round(join, ranks, 0.85))
        join.release()
    lines = _without_cached_subtree(plan).splitlines()
    scan = next(i for i, line in enumerate(lines) if "InMemoryTableScan" in line)
    # Between the join and the persisted edges there is no exchange.
    join_line = max(i for i in range(scan) if "Join" in lines[i])
    assert not any("Exchange" in line for line in lines[join_line:scan])
    assert "ShuffledHashJoin" in lines[join_line]
    for node in FORBIDDEN:
        assert node not in plan


def test_broadcast_round_broadcasts_only_ranks(spark, sf0001):
    edges = graph_queries._edges(spark, sf0001)
    units = ranking._edge_units(edges)
    ranks = ranking.initial_ranks(ranking.edge_vertices(edges)).checkpoint(eager=True)
    join = ranking._RoundJoin(units, ranking.vertex_stats(ranks), "broadcast")
    plan = _executed_plan(ranking._round(join, ranks, 0.85))
    join.release()
    top = _without_cached_subtree(plan)
    assert "BroadcastHashJoin" in top and "BroadcastExchange" in top
    assert top.count("Exchange hashpartitioning") == 1  # only the partial sums move


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _executed_plan(run_queries.complete_runs(spark, sf0001))
    listing_scans = [line for line in plan.splitlines() if "output_listing" in line and "ReadSchema" in line]
    assert listing_scans and all("ReadSchema: struct<path:string>" in line for line in listing_scans)
    plan = _executed_plan(run_queries.top_page_per_run(spark, sf0001))
    rank_scans = [line for line in plan.splitlines() if "rank_rows" in line and "ReadSchema" in line]
    assert rank_scans and all("line_no" not in line.split("ReadSchema")[1] for line in rank_scans)


def test_top_k_per_run_limits_before_the_shuffle(spark, sf0001):
    lines = _executed_plan(run_queries.top_k_pages_per_run(spark, sf0001)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(rank_output" in line)
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange + 1 :])
