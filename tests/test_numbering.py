"""Page numbers, also where IDs share a hash."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.operators import graph, numbering, ranking
from tests.conftest import adjacency_df, brute_force_ranks


@pytest.mark.parametrize("hashes", [None, 3, 1])
def test_pages_that_share_a_hash_are_told_apart(spark, monkeypatch, hashes):
    if hashes:
        monkeypatch.setattr(numbering, "id_hash", lambda urlid: F.pmod(F.length(urlid) + F.ascii(urlid), F.lit(2 * hashes)).cast("long"))
    ids = [None, "", "a", "b", "c", "dd", "é"]
    pages = numbering.PageNumbers(spark.createDataFrame([(i,) for i in ids], "urlid string"))
    rows = pages.table.collect()
    assert len({r["number"] for r in rows}) == len(ids)
    assert {r["urlid"]: r["number"] for r in rows}[None] is None
    numbered = pages.table.select(pages.of(F.col("urlid")).alias("page"), "urlid")
    assert all(r["page"] == r["urlid"] for r in pages.named(numbered, "page").collect())

    text = "a:bcb b:ac c:a d:a b:d"
    rows = [(item.split(":")[0], list(item.split(":")[1])) for item in text.split()]
    adjacency = adjacency_df(spark, text)
    for ranks in (ranking.rank_edges(graph.adjacency_to_edges(adjacency), 5), ranking.rank_adjacency(adjacency, 5)):
        assert {r["urlid"]: r["rank"] for r in ranks.collect()} == pytest.approx(brute_force_ranks(rows, 5))


def test_rounds_shuffle_no_strings(spark, sf0001, monkeypatch):
    from linkrank.plans import graph_queries

    seen = []
    joined = ranking._RoundJoin.join
    monkeypatch.setattr(ranking._RoundJoin, "join", lambda self, ranks: seen.append((self.static, ranks)) or joined(self, ranks))
    ranking.rank_edges(graph_queries._edges(spark, sf0001), 2, strategy="partitioned")
    types = {f.dataType.typeName() for pair in seen for rows in pair for f in rows.schema}
    assert len(seen) == 2 and "string" not in types
