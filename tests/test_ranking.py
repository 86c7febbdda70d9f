"""Ranking semantics: golden graphs, both strategies, both join plans, and properties."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linkrank.operators import graph, ranking
from tests.conftest import adjacency_df, brute_force_ranks, conf_set

# Golden graphs: 'a:bc' is one adjacency row from a to b and c. Values follow the
# ranking recurrence in exact fractions, rounded to nine places. A vertex that is
# not listed must be absent.
GOLDEN = {
    "cycle": ("a:b b:c c:a", {1: dict(a=1, b=1, c=1), 2: dict(a=1, b=1, c=1), 10: dict(a=1, b=1, c=1)}),
    "core": (
        "a:bc b:c c:a",
        {
            1: dict(a=1, b=0.575, c=1.425),
            2: dict(a=1.36125, b=0.575, c=1.06375),
            10: dict(a=1.166739176, b=0.643249412, c=1.190011412),
        },
    ),
    "mixed": (
        "s:a a:bc b:ad c:a",
        {
            1: dict(a=2.275, b=0.575, c=0.575, d=0.575),
            2: dict(a=0.883125, b=1.116875, c=1.116875, d=0.394375),
            10: dict(a=0.756802857, b=0.522643028, c=0.522643028, d=0.352267619),
        },
    ),
    "chain": ("a:b b:c", {1: dict(b=1, c=1), 2: dict(c=1), 10: {}}),
    "multi": (
        "a:bbc b:a c:ac",
        {
            1: dict(a=1.425, b=0.716666667, c=0.858333333),
            2: dict(a=1.123958333, b=0.9575, c=0.918541667),
            10: dict(a=1.244485243, b=0.872071841, c=0.883442916),
        },
    ),
    "split": (
        "a:bc b:a a:d c:a d:a",
        {
            1: dict(a=2.7, b=0.575, c=0.575, d=1),
            2: dict(a=1.9775, b=1.2975, c=1.2975, d=2.445),
            10: dict(a=12.642092961, b=6.861635458, c=6.861635458, d=13.573270916),
        },
    ),
    "merged": (
        "a:bcd b:a c:a d:a",
        {
            1: dict(a=2.7, b=0.433333333, c=0.433333333, d=0.433333333),
            2: dict(a=1.255, b=0.915, c=0.915, d=0.915),
            10: dict(a=1.738007304, b=0.753997565, c=0.753997565, d=0.753997565),
        },
    ),
}


def _as_dict(df):
    return {r["urlid"]: r["rank"] for r in df.collect()}


def _check(got, expected):
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-8)


def _check_rounds(rounds, expected):
    seen = set()
    for k, ranks in rounds:
        if k in expected:
            _check(_as_dict(ranks), expected[k])
            seen.add(k)
    assert seen == set(expected)


@pytest.mark.parametrize("name", sorted(GOLDEN))
@pytest.mark.parametrize("strategy", ["broadcast", "partitioned"])
def test_golden_edges(spark, name, strategy):
    text, expected = GOLDEN[name]
    edges = graph.adjacency_to_edges(adjacency_df(spark, text))
    _check_rounds(ranking.edge_rank_rounds(edges, 10, strategy=strategy), expected)


@pytest.mark.parametrize("name", sorted(GOLDEN))
def test_golden_adjacency_rows(spark, name):
    text, expected = GOLDEN[name]
    _check_rounds(ranking.adjacency_rank_rounds(adjacency_df(spark, text), 10), expected)


def test_golden_final_ranks(spark):
    text, expected = GOLDEN["split"]
    _check(_as_dict(ranking.rank_edges(graph.adjacency_to_edges(adjacency_df(spark, text)), 10)), expected[10])
    _check(_as_dict(ranking.rank_adjacency(adjacency_df(spark, text), 2)), expected[2])


def test_zero_rounds_is_every_vertex_at_one(spark):
    edges = graph.adjacency_to_edges(adjacency_df(spark, "a:bc b:c"))
    assert _as_dict(ranking.rank_edges(edges, 0)) == {"a": 1.0, "b": 1.0, "c": 1.0}


def test_negative_rounds_rejected(spark):
    edges = graph.adjacency_to_edges(adjacency_df(spark, "a:b"))
    with pytest.raises(ValueError):
        ranking.rank_edges(edges, -1)


def test_null_source_is_a_vertex_that_never_sends(spark):
    rows = [("g", 1, None, ["a", "b"]), ("g", 2, "a", ["b"]), ("g", 3, "", ["a"])]
    adj = spark.createDataFrame(rows, "adj_file string, line_no bigint, urlid string, urlchildren array<string>")
    edges = graph.adjacency_to_edges(adj)
    zero = ranking.rank_edges(edges, 0).collect()
    assert sorted((r["urlid"] is None, r["urlid"] or "") for r in zero) == [(False, ""), (False, "a"), (False, "b"), (True, "")]
    one = _as_dict(ranking.rank_edges(edges, 1))
    assert one == pytest.approx({"a": 0.15 + 0.85 * 1.0, "b": 0.15 + 0.85 * 1.0})


def _random_rows(seed: int, vertices: int = 40, rows: int = 70, hub_children: int = 300):
    """A made-up random graph with awkward IDs and one hub source on two rows."""
    rnd = random.Random(seed)
    names = [f"v{i}" for i in range(vertices)] + ["", "x,y", 'q"t', "é"]
    out = []
    for _ in range(rows):
        src = rnd.choice(names)
        out.append((src, [rnd.choice(names) for _ in range(rnd.randint(1, 6))]))
    out.append(("hub", [rnd.choice(names) for _ in range(hub_children)]))
    out.append(("hub", [rnd.choice(names) for _ in range(hub_children // 2)]))
    out.append((rnd.choice(names), ["hub"]))
    return out


def _rows_df(spark, rows):
    data = [("r", i, s, kids) for i, (s, kids) in enumerate(rows, 1)]
    return spark.createDataFrame(data, "adj_file string, line_no bigint, urlid string, urlchildren array<string>")


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs_match_brute_force(spark, seed):
    rows = _random_rows(seed)
    adj = _rows_df(spark, rows)
    edges = graph.adjacency_to_edges(adj)
    expected = {k: brute_force_ranks(rows, k) for k in (1, 3, 10)}
    with conf_set(spark, spark__sql__shuffle__partitions=3):
        runs = [
            ranking.edge_rank_rounds(edges, 10, strategy="partitioned"),
            ranking.adjacency_rank_rounds(adj, 10, strategy="partitioned"),
        ]
        for rounds in runs:
            _check_rounds(rounds, expected)
    _check_rounds(ranking.edge_rank_rounds(edges, 10, strategy="broadcast"), expected)


def test_properties_on_random_graph(spark):
    rows = _random_rows(7)
    edges = graph.adjacency_to_edges(_rows_df(spark, rows))
    rounds = list(ranking.edge_rank_rounds(edges, 6))
    for (k, ranks), (_, nxt) in zip(rounds, rounds[1:]):
        now = _as_dict(ranks)
        later = _as_dict(nxt)
        assert set(later) <= set(now)
        assert all(r >= 0.15 - 1e-12 for r in later.values())
        # With the per-row degree, every row with children sends its source's whole rank.
        sent = sum(now[s] for s, kids in rows if s in now and kids)
        assert sum(later.values()) == pytest.approx(0.15 * len(later) + 0.85 * sent, rel=1e-9)


def test_relabelling_changes_nothing(spark):
    rows = _random_rows(11)
    relabel = {}
    renamed = [(relabel.setdefault(s, f"n{len(relabel)}"), [relabel.setdefault(c, f"n{len(relabel)}") for c in kids]) for s, kids in rows]
    a = _as_dict(ranking.rank_edges(graph.adjacency_to_edges(_rows_df(spark, rows)), 10))
    b = _as_dict(ranking.rank_edges(graph.adjacency_to_edges(_rows_df(spark, renamed)), 10))
    assert {relabel[k]: v for k, v in a.items()} == pytest.approx(b, rel=1e-9)


def test_result_does_not_depend_on_partitioning(spark):
    rows = _random_rows(5)
    edges = graph.adjacency_to_edges(_rows_df(spark, rows))
    base = _as_dict(ranking.rank_edges(edges, 10))
    for parts in (1, 2, 7):
        with conf_set(spark, spark__sql__shuffle__partitions=parts):
            got = _as_dict(ranking.rank_edges(edges.repartition(parts), 10, strategy="partitioned"))
        assert got == pytest.approx(base, rel=1e-9)


def test_sort_and_top_pages_order(spark):
    ranks = spark.createDataFrame(
        [("b", 2.0), ("a", 2.0), (None, 2.0), ("c", 5.0), ("", 1.0)], "urlid string, rank double"
    )
    rows = [tuple(r) for r in ranking.sort_ranks(ranks, partitions=3).collect()]
    assert rows == [(1, "c", 5.0), (2, "a", 2.0), (3, "b", 2.0), (4, None, 2.0), (5, "", 1.0)]
    top = [tuple(r) for r in ranking.top_pages(ranks, 2).collect()]
    assert top == [(1, "c", 5.0), (2, "a", 2.0)]


def test_strategies_agree_on_tables(spark, sf0001):
    from linkrank.plans import graph_queries as G

    row = G.strategy_agreement(spark, sf0001).first()
    assert row["pages_a"] == row["pages_b"] and row["only_one"] == 0 and row["max_rel_diff"] <= 1e-9


def test_round_statistics_laws(spark):
    rows = _random_rows(3)
    edges = graph.adjacency_to_edges(_rows_df(spark, rows))
    surv = {r["round"]: r for r in ranking.surviving_by_round(ranking.edge_rank_rounds(edges, 4)).collect()}
    assert surv[0]["vertices"] == surv[0]["rank_sum"]
    assert [surv[k]["vertices"] for k in range(5)] == sorted((surv[k]["vertices"] for k in range(5)), reverse=True)
    delta = ranking.delta_by_round(ranking.edge_rank_rounds(edges, 4)).where(F.col("round") == 1).first()
    assert delta["l1_change"] >= delta["max_change"] >= 0


def test_hot_source_is_spread_over_partitions(spark):
    # A made-up graph where one source sends a third of all links.
    rows = [("hub", [f"t{i % 50}" for i in range(600)])] + [(f"s{i}", [f"t{i % 50}", "hub"]) for i in range(600)]
    edges = graph.adjacency_to_edges(_rows_df(spark, rows))
    with conf_set(spark, spark__sql__shuffle__partitions=6):
        units = ranking._edge_units(edges)
        ranks = ranking.initial_ranks(ranking.edge_vertices(edges)).checkpoint(eager=True)
        join = ranking._RoundJoin(units, ranking.vertex_stats(ranks), "partitioned")
        hot = {r["src"]: r["_nsalt"] for r in join.hot.collect()}
        assert hot.get("hub", 0) >= 2
        spread = join.static.where(F.col("src") == "hub").select(F.spark_partition_id().alias("p")).distinct().count()
        assert spread >= 2
        got = _as_dict(ranking._round(join, ranks, 0.85))
        join.release()
    expected = brute_force_ranks(rows, 1)
    assert got == pytest.approx(expected, rel=1e-12)


def test_checkpoint_interval_changes_nothing(spark):
    rows = _random_rows(9)
    edges = graph.adjacency_to_edges(_rows_df(spark, rows))
    base = _as_dict(ranking.rank_edges(edges, 7, checkpoint_every=1))
    for every in (0, 3):
        assert _as_dict(ranking.rank_edges(edges, 7, checkpoint_every=every)) == pytest.approx(base, rel=1e-12)
