"""Dump ingest: triples, stretches, running size, budgets and grouping, across blocks and files."""

from __future__ import annotations

import pytest

from linkrank.operators import ingest

# A made-up dump for the test; the expected stretches and sizes follow from it.
LINES = [
    "# a comment line .",
    "<a> <p> <b> .",
    "<a> <q> <c> .",
    "<b> <p> <a> .",
    "<a> <p> <d> .",
    "<c> <p> <a> .",
    "<d> <p> <a> .",
    "<d> <p> <b",
]
EXPECTED = [  # line_no, src, dst, segment, cost, running size
    (2, "<a>", "<b>", 1, 6, 6),
    (3, "<a>", "<c>", 1, 3, 9),
    (4, "<b>", "<a>", 2, 6, 15),
    (5, "<a>", "<d>", 3, 6, 21),
    (6, "<c>", "<a>", 4, 6, 27),
    (7, "<d>", "<a>", 5, 6, 33),
]


def _df(spark, lines, file="dump.ttl", first=1):
    return spark.createDataFrame(
        [(file, i, line) for i, line in enumerate(lines, first)], "dump_file string, line_no bigint, line string"
    )


@pytest.mark.parametrize("block_lines", [1, 2, 3, 1 << 20])
def test_stretches_and_sizes(spark, block_lines):
    links = ingest.dump_links(_df(spark, LINES))
    got = sorted(
        (r["line_no"], r["src"], r["dst"], r["segment"], r["cost"], r["running_size"])
        for r in ingest.sized_links(links, block_lines).collect()
    )
    assert got == EXPECTED


def test_stretch_spanning_files(spark):
    # The same dump cut into two files; file names give the order.
    two = _df(spark, LINES[:3], "part-1.ttl").unionByName(_df(spark, LINES[3:], "part-2.ttl", 4))
    got = sorted(
        (r["dump_file"], r["line_no"], r["segment"], r["running_size"])
        for r in ingest.sized_links(ingest.dump_links(two), 2).collect()
    )
    assert [g[2:] for g in got] == [(e[3], e[5]) for e in EXPECTED]


@pytest.mark.parametrize("budget,kept,chars,cut", [(10, 3, 15, True), (9, 2, 9, True), (0, 0, 0, True), (None, 6, 33, False)])
def test_budgets(spark, budget, kept, chars, cut):
    sized = ingest.sized_links(ingest.dump_links(_df(spark, LINES)))
    assert ingest.take_by_size(sized, budget).count() == kept
    row = ingest.ingest_summary(sized, budget).first()
    assert (row["chars"], row["mb"], row["truncated"]) == (chars, chars / 1e6, cut)


def test_budget_parsing():
    assert ingest.parse_budget(None) is None
    assert ingest.parse_budget("abc") is None
    assert ingest.parse_budget("12") == 12


def test_grouping_global_and_consecutive(spark):
    links = ingest.dump_links(_df(spark, LINES))
    merged = {r["urlid"]: r["urlchildren"] for r in ingest.links_to_adjacency(links).collect()}
    assert merged == {"<a>": ["<b>", "<c>", "<d>"], "<b>": ["<a>"], "<c>": ["<a>"], "<d>": ["<a>"]}
    split = sorted(
        (r["segment"], r["urlid"], r["urlchildren"])
        for r in ingest.links_to_adjacency_consecutive(ingest.subject_segments(links, 2)).collect()
    )
    assert split == [
        (1, "<a>", ["<b>", "<c>"]),
        (2, "<b>", ["<a>"]),
        (3, "<a>", ["<d>"]),
        (4, "<c>", ["<a>"]),
        (5, "<d>", ["<a>"]),
    ]


def test_dirty_lines(spark):
    # Made-up dump lines covering each way a line can fail or be cut oddly.
    lines = [
        "# comment ending like a triple .",
        "",
        "<a> <p> <b> . ",
        "<a> <p> <b> .\r",
        "<a> <p> .",
        "<a>  <p> <b> .",
        '<a> <p> "Some words"@en .',
        "<é,x> <p> <ü;y> .",
        "<a> <p> <b> .",
        "<a> <p> <b> .",
    ]
    df = _df(spark, lines)
    reasons = {r["line_no"]: r["reason"] for r in ingest.quarantine(df).collect()}
    assert reasons == {1: "comment", 2: "incomplete", 3: "incomplete", 4: "incomplete", 5: "short"}
    links = {r["line_no"]: (r["src"], r["dst"]) for r in ingest.dump_links(df).collect()}
    assert links == {
        6: ("<a>", "<p>"),
        7: ("<a>", '"Some'),
        8: ("<é,x>", "<ü;y>"),
        9: ("<a>", "<b>"),
        10: ("<a>", "<b>"),
    }
    assert set(links) | set(reasons) == set(range(1, 11))
    rep = {r["line"]: r["copies"] for r in ingest.repeated_triples(ingest.complete_triples(df)).collect()}
    assert rep == {"<a> <p> <b> .": 2}


def test_links_to_edges_matches_grouped_degree(spark):
    links = ingest.dump_links(_df(spark, LINES))
    edges = sorted(tuple(r) for r in ingest.links_to_edges(links).select("src", "dst", "out_degree").collect())
    assert edges == sorted(
        [("<a>", "<b>", 3), ("<a>", "<c>", 3), ("<a>", "<d>", 3), ("<b>", "<a>", 1), ("<c>", "<a>", 1), ("<d>", "<a>", 1)]
    )


def test_consecutive_grouping_equals_global_when_subjects_are_clustered(spark):
    # Made-up dump where each subject forms a single stretch.
    clustered = ["<a> <p> <b> .", "<a> <p> <a> .", "<a> <p> <b> .", "<b> <p> <c> .", "<c> <p> <a> .", "<c> <p> <c> ."]
    links = ingest.dump_links(_df(spark, clustered))
    by_subject = {r["urlid"]: r["urlchildren"] for r in ingest.links_to_adjacency(links).collect()}
    by_stretch = ingest.links_to_adjacency_consecutive(ingest.subject_segments(links, 2)).collect()
    assert {r["urlid"]: r["urlchildren"] for r in by_stretch} == by_subject
    assert sorted(r["segment"] for r in by_stretch) == [1, 2, 3]
