"""Block-wise order operators against brute force on random inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkrank.operators import ingest
from linkrank.operators.ordered import global_positions

SUBJECTS = ["<a>", "<b>", "<é>", "<c,d>", ""]
OBJECTS = ["<x>", "<yy>", "", "<ü;z>"]

# Made-up link streams: files, line numbers with gaps, subjects that recur.
link_streams = st.lists(
    st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.sampled_from(SUBJECTS), st.sampled_from(OBJECTS)),
    min_size=1,
    max_size=40,
)


def _brute_force(rows):
    out, prev, segment, size = [], None, 0, 0
    for file, line_no, src, dst in sorted(rows, key=lambda r: (r[0], r[1])):
        start = prev is None or src != prev
        segment += start
        cost = len(dst) + (len(src) if start else 0)
        size += cost
        out.append((file, line_no, start, segment, cost, size))
        prev = src
    return sorted(out)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stream=link_streams, block=st.sampled_from([1, 2, 3, 5, 1 << 20]), gap=st.integers(1, 3))
def test_stretches_and_sizes_match_brute_force(spark, stream, block, gap):
    rows = [(f, i * gap + 1, s, d) for i, (f, s, d) in enumerate(stream)]
    df = spark.createDataFrame(rows, "dump_file string, line_no bigint, src string, dst string")
    got = sorted(
        (r["dump_file"], r["line_no"], r["is_start"], r["segment"], r["cost"], r["running_size"])
        for r in ingest.sized_links(df, block).collect()
    )
    assert got == _brute_force(rows)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["p", "q", "", "r"])), min_size=1, max_size=60), parts=st.integers(1, 7))
def test_global_positions_match_sorted_order(spark, values, parts):
    rows = [(float(v), k, i) for i, (v, k) in enumerate(values)]
    df = spark.createDataFrame(rows, "rank double, urlid string, i bigint")
    order = [F.desc("rank"), F.asc("urlid"), F.asc("i")]
    got = [(r["position"], r["i"]) for r in global_positions(df, order, parts).collect()]
    expected = sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    assert sorted(got) == [(n, r[2]) for n, r in enumerate(expected, 1)]
