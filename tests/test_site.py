"""Where rank comes from, how it moves, and how far pages lie from the centre."""

from __future__ import annotations

from collections import defaultdict, deque
from random import Random
from urllib.parse import unquote

import numpy as np
import pytest
import regex

from linkrank.operators import graph, ingest, ranking, site
from linkrank.plans import graph_queries, site_queries
from linkrank.sources.lines import valid_lines
from linkrank.sources.tables import read_table
from tests.conftest import adjacency_df


def edges_of(spark, text):
    return graph.adjacency_to_edges(adjacency_df(spark, text))


def rows_by_id(df):
    return {r["urlid"]: r for r in df.collect()}


def test_rank_sources_by_hand(spark):
    # one round: a gives c 2/3, b gives c 1, c gives a 1
    got = rows_by_id(site.rank_sources(edges_of(spark, "a:ccb b:c c:a"), 1))
    assert set(got) == {"a", "b", "c"}
    c = got["c"]
    assert (c["sources"], c["main_source"]) == (2, "b")
    assert c["rank"] == pytest.approx(0.15 + 0.85 * 5 / 3)
    assert c["main_share"] == pytest.approx(3 / 5)
    assert got["b"]["main_share"] == 1.0


def test_rank_sources_agree_with_the_ranking(spark, odd):
    got = rows_by_id(site_queries.rank_sources(spark, odd))
    ranks = {r["urlid"]: r["rank"] for r in graph_queries.rank_ten_rounds(spark, odd).collect()}
    assert {u: r["rank"] for u, r in got.items()} == pytest.approx(ranks, rel=1e-9)
    assert all(1 / r["sources"] - 1e-9 <= r["main_share"] <= 1 + 1e-9 for r in got.values())


def test_clicks_along_a_chain_and_off_it(spark):
    edges = edges_of(spark, "a:ab b:bc c:d d:a x:a a:y")
    got = site.clicks_to(edges, spark.createDataFrame([("a",)], "urlid string")).collect()
    assert dict(map(tuple, got)) == {"a": 0, "d": 1, "x": 1, "c": 2, "b": 3, "y": None}


def test_clicks_without_a_centre(spark):
    edges = edges_of(spark, "a:b")
    none = site.centre(spark.createDataFrame([], "urlid string, rank double"))
    assert dict(map(tuple, site.clicks_to(edges, none).collect())) == {"a": None, "b": None}


def test_clicks_match_a_plain_search(spark, sf0001):
    got = dict(map(tuple, site_queries.clicks_to_centre(spark, sf0001).collect()))
    into, pages = defaultdict(set), set()
    for r in graph_queries.adjacency_to_edges(spark, sf0001).where("src is not null").collect():
        into[r["dst"]].add(r["src"])
        pages |= {r["src"], r["dst"]}
    (start,) = [u for u, n in got.items() if n == 0]
    assert start == graph_queries.top_pages(spark, sf0001).first()["urlid"]
    clicks, queue = {start: 0}, deque([start])
    while queue:
        page = queue.popleft()
        for source in into[page] - clicks.keys():
            clicks[source] = clicks[page] + 1
            queue.append(source)
    assert got == {u: clicks.get(u) for u in pages}


def test_changes_include_new_and_gone_pages(spark):
    old = spark.createDataFrame([("a", 2.0), ("b", 1.0)], "urlid string, rank double")
    new = spark.createDataFrame([("a", 1.0), ("c", 3.0)], "urlid string, rank double")
    got = {tuple(r) for r in site.rank_changes(old, new).collect()}
    assert got == {("a", 2.0, 1.0, 0.5), ("b", 1.0, None, None), ("c", None, 3.0, None)}


def settled_by_brute_force(links, damping=0.85):
    """Solve the equations of all ranks at once."""
    pages = sorted({p for link in links for p in link})
    place, n = {p: i for i, p in enumerate(pages)}, len(pages)
    moves = np.zeros((n, n))
    for src, dst in links:
        moves[place[dst], place[src]] += 1
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(pages, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))))


@pytest.mark.parametrize("strategy", ["broadcast", "partitioned"])
def test_settled_ranks_solve_their_equations(spark, strategy):
    draw = Random(5)
    # a cycle that readers seldom leave, a chain to a dead end, a hub and an empty ID
    links = [("x", "y"), ("y", "x"), ("", "a"), ("a", "b"), ("b", "c"), ("c", "c"), ("c", "end")]
    links += [(f"p{draw.randrange(40)}", f"p{draw.randrange(60)}") for _ in range(150)] + [(f"p{i}", "hub") for i in range(40)] * 2
    links += [("p3", "x"), ("hub", "p1"), ("", "a")]
    frame = spark.createDataFrame(links, "src string, dst string")
    got = {r["urlid"]: r["rank"] for r in ranking.settled_ranks(frame, strategy=strategy).collect()}
    assert got == pytest.approx(settled_by_brute_force(links), rel=1e-5)
    assert sum(got.values()) == pytest.approx(1)


def test_settled_pages_stop_passing_on_rank(spark, monkeypatch):
    passed = []
    for name in ("join", "join_few"):
        before = getattr(ranking._RoundJoin, name, None)
        monkeypatch.setattr(ranking._RoundJoin, name, lambda self, ranks, before=before: passed.append(ranks.count()) or before(self, ranks), raising=False)
    # two pages that readers seldom leave take many rounds, all others few
    draw = Random(8)
    links = [("x", "y"), ("y", "x"), ("p1", "x")] + [(f"p{draw.randrange(50)}", f"p{draw.randrange(100)}") for _ in range(300)]
    got = ranking.settled_ranks(spark.createDataFrame(links, "src string, dst string"), strategy="partitioned").collect()
    assert {r["urlid"]: r["rank"] for r in got} == pytest.approx(settled_by_brute_force(links), rel=1e-5)
    assert len(passed) > 40 and sum(passed) < 20 * len(got)


def test_settled_ranks_of_no_links(spark):
    assert ranking.settled_ranks(spark.createDataFrame([], "src string, dst string")).isEmpty()


def _expected_index(pages, ranks):
    """The index by its definition: for each word, count the pages ranked higher."""
    by_word = {}
    for page in pages:
        if page and page[0] == "<" and page[-1] == ">" and page.count("/") >= 4:
            title = unquote(page[:-1].split("/", 4)[4], errors="replace")
            for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", title):
                by_word.setdefault(word.lower(), set()).add(page)
    rank = lambda p: ranks.get(p, -1.0)
    return {
        (w, p): 1 + sum(rank(q) > rank(p) * (1 + 1e-9) if p in ranks else q in ranks for q in found)
        for w, found in by_word.items() for p in found
    }


def test_title_index_by_its_definition(spark, tmp_path):
    # made-up pages with escapes, broken escapes, other scripts and IDs without a title
    titles = ["Big_Apple", "big+apple%21", "%C3%89t%C3%A9_big", "E\u0301te\u0301", "a%C3b", "100%_big", "%%41b", "x/big>y", "", "\u6771\u4eac big BIG", "a\nbig"]
    pages = [f"<http://k.example/p/{t}>" for t in titles] + ["<http://k.example/big>", "big", None, "http://k.example/p/big"]
    near = 0.3 * (1 + 1e-15)
    ranks = dict(zip(pages, [0.3, near, 0.5, 0.2, 0.15, 0.3 * (1 + 1e-6), 0.3, 0.9]))
    index = site.title_index(spark.createDataFrame([(p,) for p in pages], "urlid string"), spark.createDataFrame(list(ranks.items()), "urlid string, rank double"))
    site.write_title_index(index, f"{tmp_path}/index")
    stored = spark.read.parquet(f"{tmp_path}/index").collect()
    assert {(r.word, r.urlid): r.position for r in stored} == _expected_index(pages, ranks)
    assert len(stored) == len({(r.word, r.urlid) for r in stored}) and all(r.rank == ranks.get(r.urlid) for r in stored)
    best = site.pages_titled(spark, f"{tmp_path}/index", "BIG").collect()
    assert [r.position for r in best] == sorted(r.position for r in best) and best[0].urlid == pages[7]


def test_title_index_of_a_dump(spark, odd):
    links = ingest.dump_links(valid_lines(read_table(spark, odd, "dump_lines")))
    ranks = {r.urlid: r.rank for r in ranking.rank_edges(ingest.links_to_edges(links.select("src", "dst"))).collect()}
    pages = {p for r in links.collect() for p in (r.src, r.dst)}
    got = site_queries.title_search_index(spark, odd).collect()
    assert {(r.word, r.urlid): r.position for r in got} == _expected_index(pages, ranks)
