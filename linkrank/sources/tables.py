"""The project's tables, read with declared schemas.

A folder of tables holds one Parquet file (or folder) per table:

- ``dump_lines``: raw triple dump, one row per text line, keyed by file and line number.
- ``adjacency_lines``: raw lines of ``;``-separated adjacency CSV files.
- ``run_manifest``: one row per manifest line of the run log.
- ``timing_rows``: data rows of timing artefacts (``time,iterations``).
- ``rank_rows``: data rows of rank output part files (``urlid,rank``).
- ``output_listing``: every file under the outputs folder, with size and time.
- ``sweep_manifest``, ``sweep_ranks``: log and rank rows of runs that repeat one input
  with different iteration counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "dump_lines": "dump_file STRING, line_no BIGINT, line STRING",
    "adjacency_lines": "adj_file STRING, line_no BIGINT, line STRING",
    "run_manifest": (
        "manifest_line BIGINT, size_input_Go DOUBLE, type_implemantation STRING, "
        "nb_workers INT, type_machine STRING, rank_output STRING, time_output STRING"
    ),
    "timing_rows": "file_path STRING, line_no BIGINT, time DOUBLE, iterations INT",
    "rank_rows": "file_path STRING, line_no BIGINT, urlid STRING, rank DOUBLE",
    "output_listing": "path STRING, length BIGINT, modification_time TIMESTAMP",
    "sweep_manifest": (
        "sweep_line BIGINT, input_file STRING, iterations INT, size_input_Go DOUBLE, type_implemantation STRING, "
        "nb_workers INT, type_machine STRING, rank_output STRING"
    ),
    "sweep_ranks": "file_path STRING, line_no BIGINT, urlid STRING, rank DOUBLE",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its declared schema.

    Declaring the schema makes a file whose column types drifted fail at scan time
    instead of flowing through with a silently changed type.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
