"""Graph statistics and the steps of a ranking round, worked out by hand on one small graph."""

from __future__ import annotations

import pytest

from linkrank.operators import graph, ranking
from tests.conftest import adjacency_df


@pytest.fixture(scope="module")
def adjacency(spark):
    # a is written on two lines, b links to itself, c sends nothing, nothing reaches a and d
    return adjacency_df(spark, "a:bbc b:b d:b a:c")


@pytest.fixture(scope="module")
def edges(adjacency):
    return graph.adjacency_to_edges(adjacency)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_pages(adjacency, edges):
    assert [u for (u,) in rows(graph.endpoints(edges))] == list("aaaabbbbbccd")
    assert [u for (u,) in rows(graph.vertices(edges))] == list("abcd")
    assert rows(graph.vertex_count(edges)) == [(4,)]
    assert rows(graph.split_sources(adjacency)) == [("a", 2, 4)]


def test_degrees(edges):
    assert graph.graph_profile(edges).first().asDict() == {
        "links": 6, "distinct_links": 4, "self_loops": 1, "vertices": 4, "source_only": 2, "dangling": 1, "max_in_degree": 4,
    }
    assert rows(graph.in_degree_top(edges)) == [(1, "b", 4), (2, "c", 2)]
    assert rows(graph.out_degree_distribution(edges)) == [(1, 2), (4, 1)]
    assert rows(graph.in_degree_distribution(edges)) == [(2, 1), (4, 1)]
    assert rows(graph.dangling_vertices(edges)) == [("c", 2)]
    assert rows(graph.source_only_vertices(edges)) == [("a", 4), ("d", 1)]
    assert rows(graph.repeated_links(edges)) == [("a", "b", 2), ("a", "c", 2)]
    assert rows(graph.skewed_sources(edges, 0.5)) == [("a", 4, pytest.approx(4 / 6))]


def test_steps_of_a_round(adjacency, edges):
    ranks = ranking.initial_ranks(graph.vertices(edges))
    ranked = ranking.join_edge_ranks(edges, ranks)
    assert rows(ranked) == [("a", "b", 3, 1.0)] * 2 + [("a", "c", 1, 1.0), ("a", "c", 3, 1.0), ("b", "b", 1, 1.0), ("d", "b", 1, 1.0)]
    shares = ranking.contributions(ranked)
    assert rows(shares) == [("b", pytest.approx(x)) for x in (1 / 3, 1 / 3, 1, 1)] + [("c", pytest.approx(x)) for x in (1 / 3, 1)]
    sums = ranking.sum_contributions(shares)
    assert rows(sums) == [("b", pytest.approx(8 / 3)), ("c", pytest.approx(4 / 3))]
    assert rows(ranking.apply_damping(sums)) == [("b", pytest.approx(0.15 + 0.85 * 8 / 3)), ("c", pytest.approx(0.15 + 0.85 * 4 / 3))]
    lines = ranking.join_adjacency_ranks(adjacency, ranks).select("urlid", "rank")
    assert rows(lines) == [("a", 1.0), ("a", 1.0), ("b", 1.0), ("d", 1.0)]
