"""Adjacency dialects, edges, and the adjacency file round trip."""

from __future__ import annotations

import tempfile

from linkrank.operators import graph
from linkrank.sources.adjacency import parse_adjacency, parse_adjacency_raw, read_adjacency, write_adjacency

# Made-up adjacency lines for the test, one per dialect case.
CASES = [
    # line, quote-aware result, quote-unaware result (None: skipped)
    ('"";""', (None, None), ("", [""])),
    ('"a";"b x;y c"', ("a", ["b", "x;y", "c"]), ("a", ["b", "x"])),
    ('"p;q";"a"', ("p;q", ["a"]), ("p", ["q"])),
    ('"lonely";""', ("lonely", None), ("lonely", [""])),
    ('"d";"a  b"', ("d", ["a", "", "b"]), ("d", ["a", "", "b"])),
    ('"";"a"', (None, ["a"]), ("", ["a"])),
    ("nosep", ("nosep", None), None),
    ('"t";"a b "', ("t", ["a", "b", ""]), ("t", ["a", "b", ""])),
]


def _lines(spark):
    return spark.createDataFrame(
        [("f.csv", i, line) for i, (line, _, _) in enumerate(CASES, 1)], "adj_file string, line_no bigint, line string"
    )


def test_quote_aware_dialect(spark):
    got = {r["line_no"]: (r["urlid"], r["urlchildren"]) for r in parse_adjacency(_lines(spark)).collect()}
    for i, (_, aware, _) in enumerate(CASES, 1):
        assert got[i] == aware


def test_quote_unaware_dialect(spark):
    got = {r["line_no"]: (r["urlid"], r["urlchildren"]) for r in parse_adjacency_raw(_lines(spark)).collect()}
    for i, (_, _, raw) in enumerate(CASES, 1):
        if raw is None:
            assert i not in got
        else:
            assert got[i] == raw


def test_edges_carry_row_degree(spark):
    edges = graph.adjacency_to_edges(parse_adjacency(_lines(spark))).collect()
    per_line = {}
    for e in edges:
        per_line.setdefault(e["line_no"], []).append(e)
        assert e["dst"] is not None
    for rows in per_line.values():
        assert all(r["out_degree"] == len(rows) for r in rows)


def test_adjacency_file_round_trip(spark):
    rows = [
        ("<a;b>", ["<c,d>", 'say"hi"', ""]),
        ("plain", ["x"]),
        ("", ["y"]),  # an empty ID reads back as NULL
        ("only-empty", [""]),  # a single empty child reads back as NULL children
        ("é", ["ü", "ß"]),
    ]
    df = spark.createDataFrame(rows, "urlid string, urlchildren array<string>")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/adj"
    write_adjacency(df, path)
    back = {(r["urlid"], tuple(r["urlchildren"]) if r["urlchildren"] is not None else None) for r in read_adjacency(spark, path).collect()}
    assert back == {
        ("<a;b>", ("<c,d>", 'say"hi"', "")),
        ("plain", ("x",)),
        (None, ("y",)),
        ("only-empty", None),
        ("é", ("ü", "ß")),
    }
    text = "".join(open(p).read() for p in __import__("glob").glob(path + "/part-*"))
    assert not text.startswith('"";""')
