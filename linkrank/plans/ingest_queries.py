"""Named queries over the triple dump of a tables folder.

Each function takes (spark, tables_dir) and returns a DataFrame. The SQL constants
state the same results for DuckDB over the raw tables registered as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import ingest
from linkrank.sources.lines import valid_lines
from linkrank.sources.tables import read_table

# Character budget of the prefix queries, as benchmark runs on part of a dump use.
PREFIX_BUDGET = 2_000_000


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_lines(read_table(spark, tables_dir, "dump_lines"))


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.dump_links(_lines(spark, tables_dir))


def read_triple_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump line as text: dump_file, line_no, line (invalid UTF-8 as U+FFFD)."""
    return _lines(spark, tables_dir).select("dump_file", "line_no", "line")


def complete_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.complete_triples(_lines(spark, tables_dir)).select("dump_file", "line_no", "line")


def ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.quarantine(_lines(spark, tables_dir)).select("dump_file", "line_no", "line", "reason")


def triples_to_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _links(spark, tables_dir)


def repeated_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.repeated_triples(ingest.complete_triples(_lines(spark, tables_dir)))


def subject_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.subject_segments(_links(spark, tables_dir))


def running_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.running_size(_links(spark, tables_dir))


def take_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    sized = ingest.sized_links(_links(spark, tables_dir), budget=PREFIX_BUDGET)
    return ingest.take_by_size(sized, PREFIX_BUDGET).select("dump_file", "line_no", "src", "dst")


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_summary(ingest.sized_links(_links(spark, tables_dir), budget=PREFIX_BUDGET), PREFIX_BUDGET)


def links_to_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.links_to_adjacency(_links(spark, tables_dir))


def links_to_adjacency_consecutive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.links_to_adjacency_consecutive(ingest.subject_segments(_links(spark, tables_dir)))


def dump_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest check per dump file: lines, triples, set-aside lines by reason, distinct subjects."""
    return ingest.dump_file_profile(_lines(spark, tables_dir))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the tables registered as views.
# ---------------------------------------------------------------------------

READ_TRIPLE_LINES_SQL = "SELECT dump_file, line_no, line FROM dump_lines"

_IS_TRIPLE = "NOT starts_with(line, '#') AND suffix(line, ' .') AND len(string_split(line, ' ')) >= 4"

COMPLETE_TRIPLES_SQL = f"SELECT dump_file, line_no, line FROM dump_lines WHERE {_IS_TRIPLE}"

INGEST_QUARANTINE_SQL = """
SELECT dump_file, line_no, line,
       CASE WHEN starts_with(line, '#') THEN 'comment'
            WHEN NOT suffix(line, ' .') THEN 'incomplete'
            ELSE 'short' END AS reason
FROM dump_lines
WHERE starts_with(line, '#') OR NOT suffix(line, ' .') OR len(string_split(line, ' ')) < 4
"""

TRIPLES_TO_LINKS_SQL = f"""
SELECT dump_file, line_no, string_split(line, ' ')[1] AS src, string_split(line, ' ')[3] AS dst
FROM dump_lines WHERE {_IS_TRIPLE}
"""

REPEATED_TRIPLES_SQL = f"""
SELECT line, count(*) AS copies FROM dump_lines WHERE {_IS_TRIPLE}
GROUP BY line HAVING count(*) >= 2
"""

_SIZED = f"""
WITH l AS ({TRIPLES_TO_LINKS_SQL}),
s AS (SELECT *, (lag(src) OVER (ORDER BY dump_file, line_no)) IS DISTINCT FROM src AS is_start FROM l),
c AS (SELECT *,
        sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (ORDER BY dump_file, line_no ROWS UNBOUNDED PRECEDING) AS segment,
        CAST(length(dst) + CASE WHEN is_start THEN length(src) ELSE 0 END AS BIGINT) AS cost
      FROM s),
z AS (SELECT *, sum(cost) OVER (ORDER BY dump_file, line_no ROWS UNBOUNDED PRECEDING) AS running_size FROM c)
"""

SUBJECT_SEGMENTS_SQL = _SIZED + "SELECT dump_file, line_no, src, dst, is_start, CAST(segment AS BIGINT) AS segment FROM z"

RUNNING_SIZE_SQL = _SIZED + "SELECT dump_file, line_no, cost, CAST(running_size AS BIGINT) AS running_size FROM z"

TAKE_BY_SIZE_SQL = _SIZED + f"SELECT dump_file, line_no, src, dst FROM z WHERE running_size - cost < {PREFIX_BUDGET}"

INGEST_SUMMARY_SQL = _SIZED + f"""
SELECT CAST(coalesce(sum(cost) FILTER (WHERE running_size - cost < {PREFIX_BUDGET}), 0) AS BIGINT) AS chars,
       coalesce(sum(cost) FILTER (WHERE running_size - cost < {PREFIX_BUDGET}), 0) / 1000000.0 AS mb,
       count(*) FILTER (WHERE running_size - cost >= {PREFIX_BUDGET}) > 0 AS truncated
FROM z
"""

LINKS_TO_ADJACENCY_SQL = f"""
SELECT src AS urlid, list(dst ORDER BY dump_file, line_no) AS urlchildren
FROM ({TRIPLES_TO_LINKS_SQL}) l GROUP BY src
"""

LINKS_TO_ADJACENCY_CONSECUTIVE_SQL = _SIZED + """
SELECT CAST(segment AS BIGINT) AS segment, any_value(src) AS urlid, list(dst ORDER BY dump_file, line_no) AS urlchildren
FROM z GROUP BY segment
"""

DUMP_FILE_PROFILE_SQL = f"""
SELECT dump_file, count(*) AS lines,
       count(*) FILTER (WHERE {_IS_TRIPLE}) AS triples,
       count(*) FILTER (WHERE starts_with(line, '#')) AS comment_lines,
       count(*) FILTER (WHERE NOT starts_with(line, '#') AND NOT suffix(line, ' .')) AS incomplete_lines,
       count(*) FILTER (WHERE NOT starts_with(line, '#') AND suffix(line, ' .') AND len(string_split(line, ' ')) < 4) AS short_lines,
       count(DISTINCT CASE WHEN {_IS_TRIPLE} THEN string_split(line, ' ')[1] END) AS distinct_subjects
FROM dump_lines GROUP BY dump_file
"""
