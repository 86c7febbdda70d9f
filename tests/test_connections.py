"""Related pages and the structure of a site, against plain versions over made-up links."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from linkrank.operators import connections, ranking
from linkrank.plans import ingest_queries, site_queries


def frame(spark, links):
    return spark.createDataFrame(links, "src string, dst string")


def related_by_brute_force(links, k):
    into = defaultdict(set)
    for src, dst in links:
        if src != dst:
            into[dst].add(src)
    out = set()
    for page, linkers in into.items():
        near = [(-len(linkers & o) / len(linkers | o), q, len(linkers & o)) for q, o in into.items() if q != page and len(linkers & o) >= 2]
        out |= {(page, n, q, common, -s) for n, (s, q, common) in enumerate(sorted(near)[:k], 1)}
    return out


@pytest.mark.parametrize("hub_links", [5, 1000])
def test_related_pages_with_and_without_hubs(spark, monkeypatch, hub_links):
    draw = Random(3)
    monkeypatch.setattr(connections, "BLOCK", 7)
    monkeypatch.setattr(connections, "SHARE", 2)
    # three hubs that share most of their pages, small lists, repeated links and self-loops
    links = [(f"h{h}", f"p{i:02}") for h in range(3) for i in range(60) if draw.random() < 0.8]
    links += [(f"s{draw.randrange(25)}", f"p{draw.randrange(70):02}") for _ in range(90)]
    links += links[:20] + [("p01", "p01"), ("p02", "é"), ("p03", "é"), ("p02", ""), ("p03", "")]
    got = connections.related_pages(frame(spark, links), 4, hub_links).collect()
    assert {tuple(r) for r in got} == related_by_brute_force(links, 4)
    assert len(got) == len({(r.urlid, r.position) for r in got})


def test_more_pairs_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_PARTITION", 500)
    shared = []
    closest = connections._closest
    monkeypatch.setattr(connections, "_closest", lambda pairs, page, k: shared.append(pairs.rdd.getNumPartitions()) or closest(pairs, page, k))
    links = [(f"s{s}", f"p{i:02}") for s in range(5) for i in range(40 + s)]
    got = connections.related_pages(frame(spark, links), 3).collect()
    assert {tuple(r) for r in got} == related_by_brute_force(links, 3)
    assert shared[0] >= 8  # 4,305 pairs


def test_only_the_closest_pairs_move_on_from_where_they_are_counted(spark, monkeypatch):
    moved = []
    closest = connections._closest
    monkeypatch.setattr(connections, "_closest", lambda pairs, page, k: moved.append(pairs.count()) or closest(pairs, page, k))
    links = [(f"s{s}", f"p{i:02}") for s in range(5) for i in range(40)]
    got = connections.related_pages(frame(spark, links), 3).collect()
    assert {tuple(r) for r in got} == related_by_brute_force(links, 3)
    assert moved[0] <= 780 + 3 * 40  # 780 pairs, each seen from two pages


def test_links_without_an_end_relate_nothing(spark):
    links = [(s, p) for s in ("s", "t", "") for p in ("a", "b", "", "c")]
    odd = [(None, "a"), (None, "b"), ("s", None), ("t", None), (None, None), *links[:3]]
    got = connections.related_pages(frame(spark, links + odd), 3).collect()
    assert {tuple(r) for r in got} == related_by_brute_force(links, 3)
    assert len(got) == 12


def structure_by_brute_force(links):
    pages = sorted({p for link in links for p in link})

    def reach(start, steps):
        seen, todo = set(start), list(start)
        while todo:
            fresh = steps[todo.pop()] - seen
            seen |= fresh
            todo += fresh
        return seen

    forth, back, either = defaultdict(set), defaultdict(set), defaultdict(set)
    for a, b in links:
        forth[a].add(b), back[b].add(a), either[a].add(b), either[b].add(a)
    core, placed = set(), set()
    for page in pages:
        if page not in placed:
            own = reach([page], forth) & reach([page], back)
            placed |= own
            core = own if len(own) > len(core) else core
    into, out, near = reach(core, back), reach(core, forth), reach(core, either)
    return {p: "core" if p in core else "in" if p in into else "out" if p in out else "side" if p in near else "apart" for p in pages}


def structure(spark, links):
    got = connections.site_structure(frame(spark, links)).collect()
    assert len(got) == len({r.urlid for r in got})
    return {r.urlid: r.place for r in got}


def test_places_around_two_equal_circles(spark):
    # the well-linked circle x-y-z comes later in the order of IDs than a-b-c
    links = ["ab", "bc", "ca", "xy", "yz", "zx", "xz", "zy", "ia", "co", "is", "xi", "qq", "rt"]
    got = structure(spark, [tuple(link) for link in links])
    places = dict(a="core", b="core", c="core", i="in", x="in", y="in", z="in", o="out", s="side", q="apart", r="apart", t="apart")
    assert got == places


def test_places_without_a_circle(spark):
    assert structure(spark, [("b", "a"), ("b", "c"), ("d", "d")]) == {"a": "core", "b": "in", "c": "side", "d": "apart"}


@pytest.mark.parametrize("seed", [1, 2])
def test_places_in_random_sites(spark, seed):
    draw = Random(seed)
    links = [(f"p{draw.randrange(60)}", f"p{draw.randrange(60)}") for _ in range(65)]
    assert structure(spark, links) == structure_by_brute_force(links)


def test_places_in_a_dump(spark, sf0001):
    links = [(r.src, r.dst) for r in ingest_queries.triples_to_links(spark, sf0001).collect()]
    got = {r.urlid: r.place for r in site_queries.site_structure(spark, sf0001).collect()}
    assert got == structure_by_brute_force(links)
    assert Counter(got.values())["core"] > 1


def test_no_links(spark):
    none = frame(spark, [])
    assert connections.related_pages(none).isEmpty() and connections.site_structure(none).isEmpty()
