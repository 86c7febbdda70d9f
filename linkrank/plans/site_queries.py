"""Named queries that explain a site's ranking, follow its changes and measure its shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import connections, graph, ingest, ranking, runs, site
from linkrank.plans import ingest_queries as _iq
from linkrank.plans.graph_queries import ADJACENCY_TO_EDGES_SQL
from linkrank.plans.jobs import _grouped_link_edges, _ranks_over
from linkrank.plans.run_queries import OUTPUTS_ROOT
from linkrank.session import new_work_dir
from linkrank.sources.adjacency import parse_adjacency
from linkrank.sources.lines import valid_lines
from linkrank.sources.tables import read_table


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.adjacency_to_edges(parse_adjacency(read_table(spark, tables_dir, "adjacency_lines")))


def rank_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each ranked page: how many pages feed it, which one most, and that one's share."""
    return site.rank_sources(_edges(spark, tables_dir))


def settled_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank every page of the dump by how often an endless random reader visits it."""
    return ranking.settled_ranks(ingest.dump_links(valid_lines(read_table(spark, tables_dir, "dump_lines"))))


def title_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store an index of the words in page titles, best-ranked pages first, and return its rows."""
    links = ingest.dump_links(valid_lines(read_table(spark, tables_dir, "dump_lines"))).select("src", "dst")
    ranks = ranking.rank_edges(ingest.links_to_edges(links))
    path = new_work_dir(spark, "titles")
    site.write_title_index(site.title_index(graph.vertices(links), ranks), path)
    return spark.read.parquet(path)


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest the ten pages most closely related to each page, by the pages that link to both."""
    return connections.related_pages(ingest.dump_links(valid_lines(read_table(spark, tables_dir, "dump_lines"))))


def site_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the core of pages that all reach each other, and where every other page stands towards it."""
    return connections.site_structure(ingest.dump_links(valid_lines(read_table(spark, tables_dir, "dump_lines"))))


def clicks_to_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks from every page to the page with the highest rank."""
    edges = _edges(spark, tables_dir).where("src is not null")
    return site.clicks_to(edges, site.centre(ranking.rank_edges(edges)))


def rank_changes_between_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the stored adjacency and the newer dump, and compare every page's two ranks."""
    old = _edges(spark, tables_dir).where("src is not null").select("src", "dst")
    new = ingest.dump_links(valid_lines(read_table(spark, tables_dir, "dump_lines")))
    return site.rank_changes(*(ranking.rank_edges(ingest.links_to_edges(links)) for links in (old, new)))


def rank_stability_across_iterations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How ranks and positions move between the iteration counts of a sweep."""
    ranks = runs.rank_outputs(read_table(spark, tables_dir, "sweep_ranks"), OUTPUTS_ROOT)
    return runs.rank_stability_across_iterations(ranks, read_table(spark, tables_dir, "sweep_manifest"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the tables registered as views.
# ---------------------------------------------------------------------------

_OLD_LINKS_SQL = f"SELECT src, dst FROM ({ADJACENCY_TO_EDGES_SQL}) e WHERE src IS NOT NULL"

RANK_CHANGES_BETWEEN_SNAPSHOTS_SQL = f"""
SELECT urlid, o.rank AS old_rank, n.rank AS new_rank, n.rank / o.rank AS ratio
FROM ({_ranks_over(_grouped_link_edges(_OLD_LINKS_SQL))}) o
FULL OUTER JOIN ({_ranks_over(_grouped_link_edges(_iq.TRIPLES_TO_LINKS_SQL))}) n USING (urlid)
"""

RELATED_PAGES_SQL = f"""
WITH l AS (SELECT DISTINCT src, dst FROM ({_iq.TRIPLES_TO_LINKS_SQL}) t WHERE src <> dst),
n AS (SELECT dst, count(*) AS linkers FROM l GROUP BY dst),
p AS (SELECT a.dst AS urlid, b.dst AS related, count(*) AS common FROM l a JOIN l b USING (src)
      WHERE a.dst <> b.dst GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT p.*, common / (x.linkers + y.linkers - common) AS similarity
      FROM p JOIN n x ON x.dst = urlid JOIN n y ON y.dst = related)
SELECT urlid, row_number() OVER (PARTITION BY urlid ORDER BY similarity DESC, related) AS position, related, common, similarity
FROM s QUALIFY position <= 10
"""

RANK_STABILITY_ACROSS_ITERATIONS_SQL = f"""
WITH m AS (SELECT DISTINCT regexp_replace(rank_output, '/$', '') AS run, input_file, type_implemantation, iterations
           FROM sweep_manifest WHERE rank_output IS NOT NULL AND input_file IS NOT NULL
             AND type_implemantation IS NOT NULL AND iterations IS NOT NULL),
p AS (SELECT split_part(substr(file_path, {len(OUTPUTS_ROOT) + 1}), '/', 1) AS run, urlid, max(rank) AS rank
      FROM sweep_ranks WHERE urlid IS NOT NULL AND rank IS NOT NULL GROUP BY ALL),
q AS (SELECT *, rank() OVER (PARTITION BY run ORDER BY rank DESC) AS position FROM p),
a AS (SELECT input_file, type_implemantation, iterations, urlid, avg(rank) AS rank, avg(position) AS position
      FROM q JOIN m USING (run) GROUP BY ALL),
s AS (SELECT *, lead(iterations) OVER (PARTITION BY input_file, type_implemantation ORDER BY iterations) AS next
      FROM (SELECT DISTINCT input_file, type_implemantation, iterations FROM a)),
b AS (SELECT a.*, next FROM a JOIN s USING (input_file, type_implemantation, iterations) WHERE next IS NOT NULL),
c AS (SELECT a.*, s.iterations AS before FROM a JOIN s
      ON a.input_file = s.input_file AND a.type_implemantation = s.type_implemantation AND a.iterations = s.next)
SELECT coalesce(b.input_file, c.input_file) AS input_file,
       coalesce(b.type_implemantation, c.type_implemantation) AS type_implemantation,
       coalesce(b.urlid, c.urlid) AS urlid, coalesce(b.iterations, c.before) AS from_iterations,
       coalesce(b.next, c.iterations) AS to_iterations, b.rank AS from_rank, c.rank AS to_rank,
       b.position AS from_position, c.position AS to_position
FROM b FULL OUTER JOIN c ON b.input_file = c.input_file AND b.type_implemantation = c.type_implemantation
  AND b.urlid = c.urlid AND b.iterations = c.before
"""
