"""Named queries over the adjacency table of a tables folder.

Each function takes (spark, tables_dir) and returns a DataFrame. The SQL constants
below state the same results for DuckDB over the raw tables registered as views;
the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph, ranking
from linkrank.sources.adjacency import parse_adjacency, parse_adjacency_raw
from linkrank.sources.tables import read_table

ITERATIONS = 10


def _adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_adjacency(read_table(spark, tables_dir, "adjacency_lines"))


def _adjacency_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_adjacency_raw(read_table(spark, tables_dir, "adjacency_lines"))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.adjacency_to_edges(_adjacency(spark, tables_dir))


# --- readers -----------------------------------------------------------------


def read_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote-aware reading of every adjacency line: adj_file, line_no, urlid, urlchildren."""
    return _adjacency(spark, tables_dir)


def read_adjacency_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote-unaware reading, as older per-line runs did; lines without ';' are skipped."""
    return _adjacency_raw(spark, tables_dir)


def adjacency_dialect_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the two dialects parse differently: adj_file, line_no, line.

    Both parses are per-line expressions, so they are computed side by side in one
    projection; no join is needed.
    """
    lines = read_table(spark, tables_dir, "adjacency_lines")
    aware = parse_adjacency(lines.withColumn("_line", F.col("line")), "_line")
    raw_fields = F.split(F.col("line"), ";", -1)
    quote = F.lit('"')
    raw_id = F.btrim(F.get(raw_fields, 0), quote)
    raw_children = F.split(F.btrim(F.get(raw_fields, 1), quote), " ", -1)
    kept = F.col("line").contains(";")
    differs = (~kept) | ~F.col("urlid").eqNullSafe(raw_id) | ~F.col("urlchildren").eqNullSafe(raw_children)
    return aware.where(differs).select("adj_file", "line_no", "line")


# --- edges and vertices -------------------------------------------------------


def adjacency_to_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _edges(spark, tables_dir).select("adj_file", "line_no", "src", "dst", "out_degree")


def endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.endpoints(_edges(spark, tables_dir))


def vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.vertices(_edges(spark, tables_dir))


def vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.vertex_count(_edges(spark, tables_dir))


def approx_vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.approx_vertex_count(_edges(spark, tables_dir))


def split_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.split_sources(_adjacency(spark, tables_dir))


def graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_profile(_edges(spark, tables_dir))


def in_degree_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.in_degree_top(_edges(spark, tables_dir), 20)


def out_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.out_degree_distribution(_edges(spark, tables_dir))


def in_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.in_degree_distribution(_edges(spark, tables_dir))


def dangling_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.dangling_vertices(_edges(spark, tables_dir))


def source_only_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.source_only_vertices(_edges(spark, tables_dir))


def repeated_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.repeated_links(_edges(spark, tables_dir))


def approx_in_degree_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.heavy_in_degree(_edges(spark, tables_dir), 0.001)


def skewed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources sending at least 1% of all links: the hot keys of a shuffle by source."""
    return graph.skewed_sources(_edges(spark, tables_dir), 0.01)


# --- one round, step by step ------------------------------------------------------


def initial_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.initial_ranks(graph.vertices(_edges(spark, tables_dir)))


def join_edge_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = _edges(spark, tables_dir)
    return ranking.join_edge_ranks(edges, ranking.initial_ranks(graph.vertices(edges)))


def contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.contributions(join_edge_ranks(spark, tables_dir))


def sum_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.sum_contributions(contributions(spark, tables_dir))


def apply_damping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.apply_damping(sum_contributions(spark, tables_dir), ranking.DAMPING)


def join_adjacency_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    adjacency = _adjacency(spark, tables_dir)
    ranks = ranking.initial_ranks(graph.vertices(graph.adjacency_to_edges(adjacency)))
    return ranking.join_adjacency_ranks(adjacency, ranks).select(
        "adj_file", "line_no", "urlid", "urlchildren", "rank"
    )


# --- full rankings -------------------------------------------------------------------


def rank_one_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_edges(_edges(spark, tables_dir), 1)


def rank_ten_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_edges(_edges(spark, tables_dir), ITERATIONS)


def rank_by_adjacency_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_adjacency(_adjacency(spark, tables_dir), ITERATIONS)


def strategy_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.compare_rankings(rank_ten_rounds(spark, tables_dir), rank_by_adjacency_rows(spark, tables_dir))


def surviving_vertices_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.surviving_by_round(ranking.edge_rank_rounds(_edges(spark, tables_dir), ITERATIONS))


def rank_delta_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.delta_by_round(ranking.edge_rank_rounds(_edges(spark, tables_dir), ITERATIONS))


def sort_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.sort_ranks(rank_ten_rounds(spark, tables_dir))


def top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_pages(rank_ten_rounds(spark, tables_dir), 10)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the tables registered as views.
# ---------------------------------------------------------------------------

# Quote-aware parse of an adjacency line: a line of two quoted fields, a line
# without ';' (the whole line is the ID), anything else split on ';'.
_TWO_QUOTED = r"""'^"((?:[^"]|"")*)";"((?:[^"]|"")*)"$'"""
READ_ADJACENCY_SQL = f"""
WITH parsed AS (
  SELECT adj_file, line_no, line,
    CASE WHEN regexp_matches(line, {_TWO_QUOTED})
           THEN NULLIF(replace(regexp_extract(line, {_TWO_QUOTED}, 1), '""', '"'), '')
         WHEN strpos(line, ';') = 0
           THEN NULLIF(CASE WHEN regexp_matches(line, '^"(.*)"$') THEN replace(regexp_extract(line, '^"(.*)"$', 1), '""', '"') ELSE line END, '')
         ELSE NULLIF(split_part(line, ';', 1), '') END AS urlid,
    CASE WHEN regexp_matches(line, {_TWO_QUOTED})
           THEN NULLIF(replace(regexp_extract(line, {_TWO_QUOTED}, 2), '""', '"'), '')
         WHEN strpos(line, ';') = 0 THEN NULL
         ELSE NULLIF(split_part(line, ';', 2), '') END AS children
  FROM adjacency_lines)
SELECT adj_file, line_no, urlid,
       CASE WHEN children IS NULL THEN NULL ELSE string_split(children, ' ') END AS urlchildren
FROM parsed
"""

READ_ADJACENCY_RAW_SQL = """
SELECT adj_file, line_no,
       trim(split_part(line, ';', 1), '"') AS urlid,
       string_split(trim(split_part(line, ';', 2), '"'), ' ') AS urlchildren
FROM adjacency_lines WHERE strpos(line, ';') > 0
"""

ADJACENCY_TO_EDGES_SQL = f"""
SELECT adj_file, line_no, urlid AS src, unnest(urlchildren) AS dst,
       CAST(len(urlchildren) AS INTEGER) AS out_degree
FROM ({READ_ADJACENCY_SQL}) a WHERE urlchildren IS NOT NULL
"""

ADJACENCY_DIALECT_DIFF_SQL = f"""
SELECT l.adj_file, l.line_no, l.line
FROM adjacency_lines l
JOIN ({READ_ADJACENCY_SQL}) a USING (adj_file, line_no)
LEFT JOIN ({READ_ADJACENCY_RAW_SQL}) r USING (adj_file, line_no)
WHERE r.line_no IS NULL
   OR a.urlid IS DISTINCT FROM r.urlid
   OR a.urlchildren IS DISTINCT FROM r.urlchildren
"""

ENDPOINTS_SQL = f"""
WITH e AS ({ADJACENCY_TO_EDGES_SQL})
SELECT src AS urlid FROM e UNION ALL SELECT dst FROM e
"""

VERTICES_SQL = f"SELECT DISTINCT urlid FROM ({ENDPOINTS_SQL}) v"

VERTEX_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS vertices FROM ({VERTICES_SQL}) v"

SPLIT_SOURCES_SQL = f"""
SELECT urlid, count(*) AS rows, CAST(sum(coalesce(len(urlchildren), 0)) AS BIGINT) AS children
FROM ({READ_ADJACENCY_SQL}) a WHERE urlid IS NOT NULL
GROUP BY urlid HAVING count(*) >= 2
"""

GRAPH_PROFILE_SQL = f"""
WITH e AS (SELECT * FROM ({ADJACENCY_TO_EDGES_SQL}) x WHERE src IS NOT NULL),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
o AS (SELECT DISTINCT src AS id FROM e),
i AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY dst)
SELECT (SELECT count(*) FROM e) AS links,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e) d) AS distinct_links,
       (SELECT count(*) FROM e WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM v) AS vertices,
       (SELECT count(*) FROM o WHERE id NOT IN (SELECT id FROM i)) AS source_only,
       (SELECT count(*) FROM i WHERE id NOT IN (SELECT id FROM o)) AS dangling,
       (SELECT coalesce(max(n), 0) FROM i) AS max_in_degree
"""

IN_DEGREE_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY in_links DESC, urlid) AS BIGINT) AS position, urlid, in_links
FROM (SELECT dst AS urlid, count(*) AS in_links FROM ({ADJACENCY_TO_EDGES_SQL}) e WHERE src IS NOT NULL GROUP BY dst) d
ORDER BY in_links DESC, urlid LIMIT 20
"""

OUT_DEGREE_DISTRIBUTION_SQL = f"""
SELECT n AS out_degree, count(*) AS pages
FROM (SELECT src, count(*) AS n FROM ({ADJACENCY_TO_EDGES_SQL}) e WHERE src IS NOT NULL GROUP BY src) d GROUP BY n
"""

IN_DEGREE_DISTRIBUTION_SQL = f"""
SELECT n AS in_degree, count(*) AS pages
FROM (SELECT dst, count(*) AS n FROM ({ADJACENCY_TO_EDGES_SQL}) e WHERE src IS NOT NULL GROUP BY dst) d GROUP BY n
"""

DANGLING_VERTICES_SQL = f"""
WITH e AS (SELECT * FROM ({ADJACENCY_TO_EDGES_SQL}) x WHERE src IS NOT NULL)
SELECT dst AS urlid, count(*) AS in_links FROM e
WHERE dst NOT IN (SELECT src FROM e) GROUP BY dst
"""

SOURCE_ONLY_VERTICES_SQL = f"""
WITH e AS ({ADJACENCY_TO_EDGES_SQL})
SELECT src AS urlid, count(*) AS out_links FROM e
WHERE src IS NOT NULL AND src NOT IN (SELECT dst FROM e) GROUP BY src
"""

REPEATED_LINKS_SQL = f"""
SELECT src, dst, count(*) AS copies FROM ({ADJACENCY_TO_EDGES_SQL}) e WHERE src IS NOT NULL
GROUP BY src, dst HAVING count(*) >= 2
"""

INITIAL_RANKS_SQL = f"SELECT urlid, CAST(1.0 AS DOUBLE) AS rank FROM ({VERTICES_SQL}) v"

JOIN_EDGE_RANKS_SQL = f"""
SELECT e.src, e.dst, e.out_degree, r.rank
FROM ({ADJACENCY_TO_EDGES_SQL}) e JOIN ({INITIAL_RANKS_SQL}) r ON e.src = r.urlid
"""

CONTRIBUTIONS_SQL = f"SELECT dst, rank / out_degree AS share FROM ({JOIN_EDGE_RANKS_SQL}) j"

SUM_CONTRIBUTIONS_SQL = f"SELECT dst, sum(share) AS total FROM ({CONTRIBUTIONS_SQL}) c GROUP BY dst"

APPLY_DAMPING_SQL = f"SELECT dst AS urlid, 0.15 + 0.85 * total AS rank FROM ({SUM_CONTRIBUTIONS_SQL}) s"

JOIN_ADJACENCY_RANKS_SQL = f"""
SELECT a.adj_file, a.line_no, a.urlid, a.urlchildren, r.rank
FROM ({READ_ADJACENCY_SQL}) a JOIN ({INITIAL_RANKS_SQL}) r ON a.urlid = r.urlid
WHERE a.urlchildren IS NOT NULL
"""


def _rounds_sql(rounds: int, final: str = "SELECT urlid, rank FROM r{n}") -> str:
    ctes = [
        f"e AS ({ADJACENCY_TO_EDGES_SQL})",
        "r0 AS (SELECT DISTINCT urlid, CAST(1.0 AS DOUBLE) AS rank "
        "FROM (SELECT src AS urlid FROM e UNION ALL SELECT dst FROM e) v)",
    ]
    for k in range(1, rounds + 1):
        ctes.append(
            f"r{k} AS (SELECT e.dst AS urlid, 0.15 + 0.85 * sum(p.rank / e.out_degree) AS rank "
            f"FROM e JOIN r{k - 1} p ON e.src = p.urlid GROUP BY e.dst)"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + final.format(n=rounds)


RANK_ONE_ROUND_SQL = _rounds_sql(1)
RANK_TEN_ROUNDS_SQL = _rounds_sql(10)

SURVIVING_VERTICES_BY_ROUND_SQL = _rounds_sql(
    10,
    " UNION ALL ".join(
        f"SELECT CAST({k} AS INTEGER) AS round, count(*) AS vertices, coalesce(sum(rank), 0.0) AS rank_sum FROM r{k}"
        for k in range(11)
    ),
)

RANK_DELTA_BY_ROUND_SQL = _rounds_sql(
    10,
    " UNION ALL ".join(
        f"SELECT CAST({k} AS INTEGER) AS round, "
        f"coalesce(sum(abs(coalesce(b.rank, 0) - coalesce(a.rank, 0))), 0.0) AS l1_change, "
        f"coalesce(max(abs(coalesce(b.rank, 0) - coalesce(a.rank, 0))), 0.0) AS max_change "
        f"FROM r{k - 1} a FULL OUTER JOIN r{k} b ON a.urlid IS NOT DISTINCT FROM b.urlid"
        for k in range(1, 11)
    ),
)

SORT_RANKS_SQL = _rounds_sql(
    10,
    "SELECT CAST(row_number() OVER (ORDER BY rank DESC, urlid NULLS LAST) AS BIGINT) AS position, urlid, rank "
    "FROM r{n} ORDER BY position",
)

TOP_PAGES_SQL = _rounds_sql(
    10,
    "SELECT CAST(row_number() OVER (ORDER BY rank DESC, urlid NULLS LAST) AS BIGINT) AS position, urlid, rank "
    "FROM r{n} ORDER BY position LIMIT 10",
)

STRATEGY_AGREEMENT_SQL = _rounds_sql(
    10,
    "SELECT count(*) AS pages_a, count(*) AS pages_b, CAST(0 AS BIGINT) AS only_one, 0.0 AS max_rel_diff FROM r{n}",
)

SKEWED_SOURCES_SQL = f"""
WITH e AS (SELECT * FROM ({ADJACENCY_TO_EDGES_SQL}) x WHERE src IS NOT NULL)
SELECT src AS urlid, count(*) AS out_links, count(*) / (SELECT count(*) FROM e) AS link_share
FROM e GROUP BY src HAVING count(*) >= 0.01 * (SELECT count(*) FROM e)
"""
