"""Named queries over the run log of a tables folder.

Each function takes (spark, tables_dir) and returns a DataFrame. Paths in the run
log are recorded under ``OUTPUTS_ROOT``; every function takes another root as a
keyword. The SQL constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import runs as R
from linkrank.sources.tables import read_table

# The outputs folder the run log's paths are recorded under.
OUTPUTS_ROOT = "/data/ranking/outputs/links/"
BOOTSTRAP_RESAMPLES = 1000
BOOTSTRAP_SEED = 0


def _manifest(spark, d):
    return R.manifest(read_table(spark, d, "run_manifest"))


def _artefacts(spark, d, root):
    return R.artefacts(read_table(spark, d, "output_listing"), root)


def _timings(spark, d, root):
    return R.timings(read_table(spark, d, "timing_rows"), root)


def _rank_outputs(spark, d, root):
    return R.rank_outputs(read_table(spark, d, "rank_rows"), root)


def _complete(spark, d, root):
    return R.complete_runs(_manifest(spark, d), _artefacts(spark, d, root))


def _runs(spark, d, root):
    return R.join_run_timings(_complete(spark, d, root), _timings(spark, d, root))


def _comparable(spark, d, root):
    return R.comparable_runs(_runs(spark, d, root), 1.0, 10)


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _manifest(spark, tables_dir)


def read_timings(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return _timings(spark, tables_dir, outputs_root)


def read_rank_outputs(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return _rank_outputs(spark, tables_dir, outputs_root)


def complete_runs(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return _complete(spark, tables_dir, outputs_root)


def missing_artefacts(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.missing_artefacts(_manifest(spark, tables_dir), _artefacts(spark, tables_dir, outputs_root))


def orphan_artefacts(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.orphan_artefacts(_manifest(spark, tables_dir), read_table(spark, tables_dir, "output_listing"), outputs_root)


def timing_file_anomalies(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.timing_file_anomalies(
        _manifest(spark, tables_dir), _artefacts(spark, tables_dir, outputs_root), _timings(spark, tables_dir, outputs_root)
    )


def manifest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.manifest_quarantine(_manifest(spark, tables_dir))


def join_run_timings(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return _runs(spark, tables_dir, outputs_root)


def top_page_per_run(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.top_page_per_run(_rank_outputs(spark, tables_dir, outputs_root))


def top_k_pages_per_run(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.top_k_pages_per_run(_rank_outputs(spark, tables_dir, outputs_root), 10)


def number_runs(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.number_runs(_complete(spark, tables_dir, outputs_root))


def join_top_pages(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.join_top_pages(top_page_per_run(spark, tables_dir, outputs_root), _runs(spark, tables_dir, outputs_root))


def run_history_report(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    complete = _complete(spark, tables_dir, outputs_root)
    return R.run_history_report(
        R.join_run_timings(complete, _timings(spark, tables_dir, outputs_root)),
        top_page_per_run(spark, tables_dir, outputs_root),
        R.number_runs(complete),
    )


def comparable_runs(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return _comparable(spark, tables_dir, outputs_root)


def time_by_workers(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.time_by_workers(_comparable(spark, tables_dir, outputs_root))


def runtime_chart_data(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.runtime_chart_data(_comparable(spark, tables_dir, outputs_root))


def approx_time_quantiles_by_workers(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.approx_time_quantiles(_comparable(spark, tables_dir, outputs_root))


def fastest_worker_count(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.fastest_worker_count(time_by_workers(spark, tables_dir, outputs_root))


def speedup_by_workers(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.speedup_by_workers(time_by_workers(spark, tables_dir, outputs_root), 2)


def variant_time_ratio(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.variant_time_ratio(_runs(spark, tables_dir, outputs_root))


def runtime_scaling_fit(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.runtime_scaling_fit(_comparable(spark, tables_dir, outputs_root))


def time_interval_by_workers(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.time_interval_by_workers(_comparable(spark, tables_dir, outputs_root), BOOTSTRAP_RESAMPLES, BOOTSTRAP_SEED)


def run_agreement(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.run_agreement(run_history_report(spark, tables_dir, outputs_root))


def page_rank_across_runs(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.page_rank_across_runs(_rank_outputs(spark, tables_dir, outputs_root))


def rank_spread_by_config(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    return R.rank_spread_by_config(_rank_outputs(spark, tables_dir, outputs_root), _complete(spark, tables_dir, outputs_root))


def run_time_outliers(spark: SparkSession, tables_dir: str, outputs_root: str = OUTPUTS_ROOT) -> DataFrame:
    """Timed runs far from the median time of their configuration."""
    return R.run_time_outliers(_runs(spark, tables_dir, outputs_root), 3.0)


def rank_output_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rank_output_order_check(read_table(spark, tables_dir, "rank_rows"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the tables registered as views.
# ---------------------------------------------------------------------------


def _name(path: str) -> str:
    rest = f"substr({path}, {len(OUTPUTS_ROOT) + 1})"
    return (
        f"(CASE WHEN starts_with({path}, '{OUTPUTS_ROOT}') AND split_part({rest}, '/', 1) <> '' "
        f"THEN split_part({rest}, '/', 1) END)"
    )


def _strip(value: str) -> str:
    return f"(CASE WHEN suffix({value}, '/') THEN left({value}, length({value}) - 1) ELSE {value} END)"


_ARTEFACTS = f"SELECT DISTINCT {_name('path')} AS name FROM output_listing WHERE {_name('path')} IS NOT NULL"
_MANIFEST = (
    "SELECT manifest_line, size_input_Go, type_implemantation, nb_workers, type_machine, rank_output, time_output "
    "FROM run_manifest"
)

READ_MANIFEST_SQL = _MANIFEST

READ_TIMINGS_SQL = f"SELECT {_name('file_path')} AS time_output, time, iterations FROM timing_rows"

READ_RANK_OUTPUTS_SQL = f"SELECT {_name('file_path')} || '/' AS rank_output, urlid, rank FROM rank_rows"

COMPLETE_RUNS_SQL = f"""
SELECT * FROM ({_MANIFEST}) m
WHERE {_strip('rank_output')} IN ({_ARTEFACTS}) AND {_strip('time_output')} IN ({_ARTEFACTS})
"""

MISSING_ARTEFACTS_SQL = f"""
SELECT manifest_line, 'time' AS kind, time_output AS name FROM run_manifest
WHERE time_output IS NULL OR {_strip('time_output')} NOT IN ({_ARTEFACTS})
UNION ALL
SELECT manifest_line, 'rank' AS kind, rank_output AS name FROM run_manifest
WHERE rank_output IS NULL OR {_strip('rank_output')} NOT IN ({_ARTEFACTS})
"""

ORPHAN_ARTEFACTS_SQL = f"""
SELECT name, count(*) AS files, CAST(coalesce(sum(length), 0) AS BIGINT) AS bytes
FROM (SELECT {_name('path')} AS name, length FROM output_listing) l
WHERE name IS NOT NULL
  AND name NOT IN (SELECT {_strip('rank_output')} FROM run_manifest WHERE rank_output IS NOT NULL
                   UNION SELECT {_strip('time_output')} FROM run_manifest WHERE time_output IS NOT NULL)
GROUP BY name
"""

TIMING_FILE_ANOMALIES_SQL = f"""
WITH names AS (SELECT DISTINCT {_strip('time_output')} AS time_output FROM run_manifest
               WHERE time_output IS NOT NULL AND {_strip('time_output')} IN ({_ARTEFACTS})),
t AS ({READ_TIMINGS_SQL})
SELECT n.time_output, (SELECT count(*) FROM t WHERE t.time_output = n.time_output) AS data_rows
FROM names n WHERE (SELECT count(*) FROM t WHERE t.time_output = n.time_output) <> 1
"""

MANIFEST_QUARANTINE_SQL = f"""
SELECT manifest_line,
  CASE WHEN size_input_Go IS NULL OR type_implemantation IS NULL OR nb_workers IS NULL OR type_machine IS NULL
            OR rank_output IS NULL OR time_output IS NULL THEN 'null'
       WHEN type_implemantation NOT IN ('df', 'rdd') THEN 'variant'
       ELSE 'repeat' END AS reason
FROM run_manifest m
WHERE size_input_Go IS NULL OR type_implemantation IS NULL OR nb_workers IS NULL OR type_machine IS NULL
   OR rank_output IS NULL OR time_output IS NULL OR type_implemantation NOT IN ('df', 'rdd')
   OR EXISTS (SELECT 1 FROM run_manifest p WHERE p.manifest_line < m.manifest_line
              AND {_strip('p.rank_output')} = {_strip('m.rank_output')})
"""

JOIN_RUN_TIMINGS_SQL = f"""
SELECT c.*, t.time, t.iterations
FROM ({COMPLETE_RUNS_SQL}) c JOIN ({READ_TIMINGS_SQL}) t ON {_strip('c.time_output')} = t.time_output
"""

TOP_PAGE_PER_RUN_SQL = f"""
SELECT rank_output, urlid, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY rank_output ORDER BY rank DESC, urlid NULLS LAST) AS rn
  FROM ({READ_RANK_OUTPUTS_SQL}) r WHERE rank IS NOT NULL) x
WHERE rn = 1
"""

TOP_K_PAGES_PER_RUN_SQL = f"""
SELECT rank_output, position, urlid, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY rank_output ORDER BY rank DESC, urlid NULLS LAST) AS BIGINT) AS position
  FROM ({READ_RANK_OUTPUTS_SQL}) r WHERE rank IS NOT NULL) x
WHERE position <= 10
"""

NUMBER_RUNS_SQL = f"""
SELECT manifest_line, CAST(row_number() OVER (ORDER BY manifest_line) - 1 AS BIGINT) AS id
FROM ({COMPLETE_RUNS_SQL}) c
"""

JOIN_TOP_PAGES_SQL = f"""
SELECT t.rank_output, t.urlid, t.rank, r.manifest_line, r.size_input_Go, r.type_implemantation, r.nb_workers,
       r.type_machine, r.time_output, r.time, r.iterations
FROM ({TOP_PAGE_PER_RUN_SQL}) t LEFT JOIN ({JOIN_RUN_TIMINGS_SQL}) r ON {_strip('t.rank_output')} = {_strip('r.rank_output')}
"""

RUN_HISTORY_REPORT_SQL = f"""
SELECT n.id, r.manifest_line, r.rank_output, t.urlid, t.rank, r.size_input_Go, r.type_implemantation,
       r.nb_workers, r.type_machine, r.time, r.iterations
FROM ({JOIN_RUN_TIMINGS_SQL}) r
JOIN ({TOP_PAGE_PER_RUN_SQL}) t ON {_strip('r.rank_output')} = {_strip('t.rank_output')}
JOIN ({NUMBER_RUNS_SQL}) n ON n.manifest_line = r.manifest_line
ORDER BY n.id
"""

COMPARABLE_RUNS_SQL = f"SELECT * FROM ({JOIN_RUN_TIMINGS_SQL}) r WHERE size_input_Go > 1.0 AND iterations = 10"

TIME_BY_WORKERS_SQL = f"""
SELECT type_implemantation, nb_workers, avg(time) AS mean_time, count(time) AS runs
FROM ({COMPARABLE_RUNS_SQL}) c GROUP BY type_implemantation, nb_workers
"""

RUNTIME_CHART_DATA_SQL = f"""
SELECT type_implemantation, nb_workers, avg(time) AS mean_time, min(time) AS min_time, max(time) AS max_time,
       count(*) AS runs
FROM ({COMPARABLE_RUNS_SQL}) c
WHERE type_implemantation IN ('df', 'rdd') AND nb_workers IS NOT NULL AND time IS NOT NULL
GROUP BY type_implemantation, nb_workers
"""

FASTEST_WORKER_COUNT_SQL = f"""
SELECT type_implemantation, nb_workers, mean_time, runs FROM (
  SELECT *, row_number() OVER (PARTITION BY type_implemantation ORDER BY mean_time, nb_workers) AS rn
  FROM ({TIME_BY_WORKERS_SQL}) t WHERE nb_workers IS NOT NULL AND mean_time IS NOT NULL) x
WHERE rn = 1
"""

SPEEDUP_BY_WORKERS_SQL = f"""
WITH t AS (SELECT * FROM ({TIME_BY_WORKERS_SQL}) x WHERE nb_workers IS NOT NULL AND mean_time IS NOT NULL)
SELECT t.type_implemantation, t.nb_workers, t.mean_time, b.mean_time / t.mean_time AS speedup
FROM t LEFT JOIN (SELECT * FROM t WHERE nb_workers = 2) b
  ON t.type_implemantation IS NOT DISTINCT FROM b.type_implemantation
"""

VARIANT_TIME_RATIO_SQL = f"""
SELECT size_input_Go, iterations, nb_workers,
       avg(time) FILTER (WHERE type_implemantation = 'df') AS df_mean,
       avg(time) FILTER (WHERE type_implemantation = 'rdd') AS rdd_mean,
       count(*) FILTER (WHERE type_implemantation = 'df') AS df_runs,
       count(*) FILTER (WHERE type_implemantation = 'rdd') AS rdd_runs,
       avg(time) FILTER (WHERE type_implemantation = 'rdd') / avg(time) FILTER (WHERE type_implemantation = 'df') AS ratio
FROM ({JOIN_RUN_TIMINGS_SQL}) r
WHERE time IS NOT NULL AND size_input_Go IS NOT NULL AND iterations IS NOT NULL AND nb_workers IS NOT NULL
  AND type_implemantation IN ('df', 'rdd')
GROUP BY size_input_Go, iterations, nb_workers
HAVING count(*) FILTER (WHERE type_implemantation = 'df') > 0 AND count(*) FILTER (WHERE type_implemantation = 'rdd') > 0
"""

RUNTIME_SCALING_FIT_SQL = f"""
WITH c AS (SELECT type_implemantation, 1.0 / nb_workers AS x, time AS y, nb_workers
           FROM ({COMPARABLE_RUNS_SQL}) r WHERE time IS NOT NULL AND nb_workers > 0),
f AS (SELECT type_implemantation, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
             count(*) AS runs, count(DISTINCT nb_workers) AS w FROM c GROUP BY type_implemantation)
SELECT f.type_implemantation, f.intercept, f.slope, f.runs,
       sqrt(avg((c.y - f.intercept - f.slope * c.x) * (c.y - f.intercept - f.slope * c.x))) AS rmse
FROM f JOIN c ON c.type_implemantation IS NOT DISTINCT FROM f.type_implemantation
WHERE f.w >= 2
GROUP BY f.type_implemantation, f.intercept, f.slope, f.runs
"""

RUN_AGREEMENT_SQL = f"""
SELECT size_input_Go, iterations, count(*) AS runs, count(DISTINCT urlid) AS distinct_pages,
       min(rank) AS min_rank, max(rank) AS max_rank
FROM ({RUN_HISTORY_REPORT_SQL}) r GROUP BY size_input_Go, iterations
"""

PAGE_RANK_ACROSS_RUNS_SQL = f"""
SELECT urlid, count(DISTINCT rank_output) AS runs, min(rank) AS min_rank, max(rank) AS max_rank, avg(rank) AS mean_rank
FROM ({READ_RANK_OUTPUTS_SQL}) r WHERE urlid IS NOT NULL AND rank IS NOT NULL GROUP BY urlid
"""

RANK_SPREAD_BY_CONFIG_SQL = f"""
WITH firsts AS (
  SELECT name, size_input_Go, type_implemantation FROM (
    SELECT {_strip('rank_output')} AS name, size_input_Go, type_implemantation,
           row_number() OVER (PARTITION BY {_strip('rank_output')} ORDER BY manifest_line) AS rn
    FROM ({COMPLETE_RUNS_SQL}) c WHERE rank_output IS NOT NULL) x WHERE rn = 1)
SELECT f.size_input_Go, f.type_implemantation, r.urlid, count(DISTINCT f.name) AS runs,
       min(r.rank) AS min_rank, max(r.rank) AS max_rank
FROM ({READ_RANK_OUTPUTS_SQL}) r JOIN firsts f ON {_strip('r.rank_output')} = f.name
WHERE r.rank IS NOT NULL
GROUP BY f.size_input_Go, f.type_implemantation, r.urlid
HAVING max(r.rank) > min(r.rank)
"""

RANK_OUTPUT_ORDER_CHECK_SQL = """
WITH nn AS (SELECT file_path, line_no, rank,
                   lag(rank) OVER (PARTITION BY file_path ORDER BY line_no) AS prev
            FROM rank_rows WHERE rank IS NOT NULL),
inv AS (SELECT file_path, count(*) FILTER (WHERE rank > prev) AS inversions FROM nn GROUP BY file_path)
SELECT r.file_path, count(*) AS data_rows, any_value(inv.inversions) AS inversions
FROM rank_rows r JOIN inv USING (file_path)
WHERE inv.inversions > 0
GROUP BY r.file_path
"""

_SAME_CONFIG = " AND ".join(
    f"r.{k} IS NOT DISTINCT FROM m.{k}" for k in ("type_implemantation", "nb_workers", "size_input_Go", "iterations")
)

RUN_TIME_OUTLIERS_SQL = f"""
WITH r AS (SELECT * FROM ({JOIN_RUN_TIMINGS_SQL}) x WHERE time IS NOT NULL),
m AS (SELECT type_implemantation, nb_workers, size_input_Go, iterations, median(time) AS median_time, count(*) AS runs
      FROM r GROUP BY type_implemantation, nb_workers, size_input_Go, iterations),
d AS (SELECT m.type_implemantation, m.nb_workers, m.size_input_Go, m.iterations, m.median_time, m.runs,
             median(abs(r.time - m.median_time)) AS mad
      FROM r JOIN m ON {_SAME_CONFIG}
      GROUP BY m.type_implemantation, m.nb_workers, m.size_input_Go, m.iterations, m.median_time, m.runs)
SELECT r.manifest_line, r.type_implemantation, r.nb_workers, r.size_input_Go, r.iterations, r.time, m.median_time, m.mad
FROM r JOIN d m ON {_SAME_CONFIG}
WHERE m.runs >= 3 AND m.mad > 0 AND abs(r.time - m.median_time) > {3.0 * 1.4826} * m.mad
"""

REPAIR_MANIFEST_SQL = r"""
WITH m AS (
  SELECT *, regexp_extract(regexp_replace(rank_output, '/$', ''), '^ranks-(df|rdd)-(.+)$', 1, 's') AS v,
    regexp_extract(regexp_replace(rank_output, '/$', ''), '^ranks-(df|rdd)-(.+)$', 2, 's') AS s FROM run_manifest
), l AS (
  SELECT v, s, arg_min(time_output, manifest_line) FILTER (time_output IS NOT NULL) AS t,
    arg_min(size_input_Go, manifest_line) FILTER (size_input_Go IS NOT NULL) AS size,
    arg_min(nb_workers, manifest_line) FILTER (nb_workers IS NOT NULL) AS workers,
    arg_min(type_machine, manifest_line) FILTER (type_machine IS NOT NULL) AS machine
  FROM m WHERE s <> '' GROUP BY v, s
), a AS (
  SELECT DISTINCT split_part(substr(path, length('/data/ranking/outputs/links/') + 1), '/', 1) AS name
  FROM output_listing WHERE starts_with(path, '/data/ranking/outputs/links/')
), r AS (
  SELECT v, s FROM l UNION
  SELECT regexp_extract(name, '^ranks-(df|rdd)-(.+)$', 1, 's'), regexp_extract(name, '^ranks-(df|rdd)-(.+)$', 2, 's')
  FROM a WHERE regexp_matches(name, '^ranks-(df|rdd)-.+$', 's') AND 'time-' || substr(name, 7) || '.csv' IN (SELECT name FROM a)
)
SELECT 'ranks-' || r.v || '-' || r.s || '/' AS rank_output, r.v AS type_implemantation,
  coalesce(l.t, 'time-' || r.v || '-' || r.s || '.csv') AS time_output, coalesce(l.size, o.size) AS size_input_Go,
  coalesce(l.workers, o.workers) AS nb_workers, coalesce(l.machine, o.machine) AS type_machine, l.s IS NOT NULL AS listed
FROM r LEFT JOIN l ON l.v = r.v AND l.s = r.s LEFT JOIN l o ON o.v <> r.v AND o.s = r.s
"""
