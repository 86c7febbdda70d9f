"""Rankings and adjacency files that a newer dump replaces, and dumps read up to a budget."""

from __future__ import annotations

import bz2
import tempfile
from pathlib import Path

import pytest

from linkrank.operators import ingest, ordered
from linkrank.operators.ordered import up_to_budget
from linkrank.plans import ingest_queries, jobs
from linkrank.sources.adjacency import read_adjacency
from linkrank.sources.lines import read_triple_lines
from tests.conftest import brute_force_ranks

# Made-up dumps; the second has an empty subject, an empty object and IDs with ',' and '"'.
OLD = ["<a> <p> <b> .", "<b> <p> <a> ."]
NEW = ["<a> <p> <c,1> .", '<c,1> <p> <d"2> .', '<d"2> <p> <a> .', "<a> <p>  <x> .", " <p> <a> <x> .", " <p> <a> <x> ."]


@pytest.fixture
def work():
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _links(lines):
    return [(line.split(" ")[0], [line.split(" ")[2]]) for line in lines]


def _expected(lines, iterations=3):
    rows = {}
    for src, children in _links(lines):
        rows.setdefault(src, []).extend(children)
    return pytest.approx(brute_force_ranks(rows.items(), iterations))


def _publish(spark, work):
    return jobs.republish_ranking_job(spark, f"{work}/dump.txt", f"{work}/ranking", f"{work}/adjacency", iterations=3)


def test_foreign_adjacency_folder_is_refused(spark, work):
    (work / "adjacency").mkdir()
    (work / "adjacency" / "mine.csv").write_text('"<a>";"<b>"\n')
    (work / "dump.txt").write_text(OLD[0] + "\n")
    with pytest.raises(ValueError, match="no ingest wrote"):
        jobs.ingest_job(spark, f"{work}/dump.txt", f"{work}/adjacency")
    assert read_adjacency(spark, f"{work}/adjacency").count() == 1


@pytest.mark.parametrize("budget", [0, 1, 50, 2000, 10**9])
def test_only_blocks_before_the_budget_are_kept(spark, budget):
    lines = [(f"f{i // 500}", i % 500, f"<s{i // 7}> <p> <t{i}> .") for i in range(1500)]
    links = ingest.dump_links(spark.createDataFrame(lines, "dump_file string, line_no bigint, line string"))
    near = up_to_budget(links, budget, block_lines=100)
    blocks_needed = -(-budget // 400) + 2  # a block's targets have at least 400 characters
    assert near.count() <= 100 * blocks_needed
    pruned, whole = ingest.sized_links(links, 100, budget), ingest.sized_links(links, 100)
    kept = [sorted(map(tuple, ingest.take_by_size(sized, budget).collect())) for sized in (pruned, whole)]
    assert kept[0] == kept[1]
    assert ingest.ingest_summary(pruned, budget).first() == ingest.ingest_summary(whole, budget).first()
    assert ingest.whole_summary(links).first() == ingest.ingest_summary(whole, None).first()


def test_whole_summary_sorts_no_ids(spark, monkeypatch):
    lines = [("f", i, f"<s{i // 3}> <p> <t{i}> .") for i in range(40)]
    links = ingest.dump_links(spark.createDataFrame(lines, "dump_file string, line_no bigint, line string"))
    sorted_columns, within_blocks = {}, ordered._within_blocks
    monkeypatch.setattr(ordered, "_within_blocks", lambda rows, *args, **options: sorted_columns.update(rows.dtypes) or within_blocks(rows, *args, **options))
    summary = ingest.whole_summary(links).first()
    assert summary["chars"] == sum(len(f"<t{i}>") for i in range(40)) + sum(len(f"<s{i}>") for i in range(14))
    assert not any("string" in sorted_columns[c] for c in ("src", "dst"))


def test_budget_reaches_the_table_scan(spark, sf001):
    links = ingest.dump_links(ingest_queries._lines(spark, sf001))
    plan = up_to_budget(links, 20_000, block_lines=1000)._jdf.queryExecution().executedPlan().toString()
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line).split("PushedFilters")[1]
    assert pushed.startswith(": [Or(LessThan(dump_file,")


def test_split_dump_gives_the_same_ingest_without_line_numbers(spark, work):
    lines = [f"<s{i // 3 % 40}> <p> <t{i * i % 997}> ." for i in range(4000)]
    (work / "dump").mkdir()
    (work / "dump" / "a.txt").write_text("\n".join(lines[:2500]) + "\n")
    (work / "dump" / "b.bz2").write_bytes(bz2.compress(("\n".join(lines[2500:]) + "\n").encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        results = []
        for numbered in (True, False):
            links = ingest.dump_links(read_triple_lines(spark, f"{work}/dump", numbered=numbered))
            sized = ingest.sized_links(links, 300).orderBy("dump_file", "line_no")
            results.append([tuple(r) for r in sized.select("src", "dst", "is_start", "segment", "cost", "running_size").collect()])
        rows, summary = jobs.ingest_job(spark, f"{work}/dump", f"{work}/adjacency", budget=9000)
        kept = {r["urlid"]: r["urlchildren"] for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert results[0] == results[1]
    assert [r[:2] for r in results[0]] == [tuple(line.split(" ")[::2][:2]) for line in lines]
    expected = {}
    for src, dst, _, _, cost, size in results[0]:
        if size - cost < 9000:
            expected.setdefault(src, []).append(dst)
    assert kept == expected and summary["truncated"]
