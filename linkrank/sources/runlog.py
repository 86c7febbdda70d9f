"""Run-log files as written by ranking runs: manifest CSV, outputs folder, artefacts.

The readers return the same shapes as the project's run-log tables, so every
run-log operator works on either.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.ordered import global_positions
from linkrank.session import shuffle_partitions
from linkrank.sources.lines import read_text_lines

MANIFEST_FIELDS = (
    "size_input_Go DOUBLE, type_implemantation STRING, nb_workers INT, "
    "type_machine STRING, rank_output STRING, time_output STRING"
)
#: An empty field is NULL and a quoted empty one the empty string.
CSV_OPTIONS = {"escape": '"', "nullValue": "\u0000", "mode": "FAILFAST"}


def read_manifest_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest CSV (header line first) keeping line order.

    ``manifest_line`` numbers the data lines from 1 in file-name then line order.
    Values are parsed with a declared schema in FAILFAST mode, so a value that does
    not fit its type fails the read.
    """
    lines = read_text_lines(spark, path, "_file").where((F.col("line_no") > 1) & (F.length("line") > 0))
    parsed = lines.select("_file", "line_no", F.from_csv(F.col("line"), MANIFEST_FIELDS, CSV_OPTIONS).alias("_m"))
    numbered = global_positions(parsed, [F.asc("_file"), F.asc("line_no")], shuffle_partitions(spark), "manifest_line")
    return numbered.select("manifest_line", "_m.*")


def append_manifest(spark: SparkSession, rows: list[dict], path: str) -> None:
    """Add manifest rows, given by column name, to the manifest folder ``path`` as CSV with header."""
    new = spark.createDataFrame(rows, MANIFEST_FIELDS).coalesce(1)
    new.write.mode("append").option("header", "true").csv(path)


#: Where markers and hidden files of an outputs folder lie.
HIDDEN = "{_*,.*,*/_*,*/.*,.*/*}"


def _hidden_files(spark: SparkSession, outputs_dir: str) -> list[tuple[str, int]]:
    """Path and length of files that Spark's own sources never list."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{outputs_dir.rstrip('/')}/{HIDDEN}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return [(f.getPath().toString(), f.getLen()) for f in found or [] if f.isFile()]


def read_output_listing(spark: SparkSession, outputs_dir: str) -> DataFrame:
    """Every file under the outputs folder: path, length, modification_time.

    A path-only ``binaryFile`` scan: file contents are never read. The scan passes over
    empty files and hidden ones such as ``_SUCCESS``; these are added without a time, hidden
    ones up to one folder deep. So a folder holding only a marker exists. Empty folders do
    not appear and count as missing.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(outputs_dir)
    listed = [(path, 0) for path in files.inputFiles()] + _hidden_files(spark, outputs_dir)
    # both sides write local paths with one slash
    path = F.regexp_replace("path", r"^(\w+):///", "$1:/")
    scanned = files.select(path.alias("path"), F.col("length").alias("_length"), F.col("modificationTime").alias("modification_time"))
    names = spark.createDataFrame(listed, "path string, length bigint").select(path.alias("path"), "length").distinct()
    return names.join(scanned, "path", "left").select("path", F.coalesce("_length", "length").alias("length"), "modification_time")


def _csv_rows(spark: SparkSession, pattern: str, fields: str) -> DataFrame:
    """Data rows of CSV files with a header line: file_path, line_no (the header is line 1) and the fields."""
    try:
        lines = read_text_lines(spark, pattern, "file_path", full_path=True)
    except AnalysisException:
        return spark.createDataFrame([], f"file_path STRING, line_no BIGINT, {fields}")
    # The parser must not see headers, also where a later filter on its fields moves before this one.
    data = F.when(F.col("line_no") > 1, F.col("line"))
    rows = lines.where((F.col("line_no") > 1) & (F.length("line") > 0))
    return rows.select("file_path", "line_no", F.from_csv(data, fields, CSV_OPTIONS).alias("_r")).select("file_path", "line_no", "_r.*")


def read_timing_rows(spark: SparkSession, pattern: str) -> DataFrame:
    """Data rows of timing artefacts matched by ``pattern``: file_path, line_no, time, iterations."""
    return _csv_rows(spark, pattern, "time DOUBLE, iterations INT")


def read_rank_rows(spark: SparkSession, pattern: str) -> DataFrame:
    """Data rows of rank output part files matched by ``pattern``: file_path, line_no, urlid, rank.

    IDs holding commas or quotes stay whole; an empty-string ID stays distinct from NULL.
    """
    return _csv_rows(spark, pattern, "urlid STRING, rank DOUBLE")


def read_outputs_folder(spark: SparkSession, manifest: str, outputs_dir: str, recorded_root: str | None = None) -> dict[str, DataFrame]:
    """A manifest file and its outputs folder as the four run-log tables, by table name.

    ``recorded_root`` replaces the folder's own place in every path, so that folders that
    were moved or copied give the same rows.
    """
    outputs = outputs_dir.rstrip("/") + "/"
    bare = "/" + outputs.split(":", 1)[-1].lstrip("/")

    def placed(rows: DataFrame, column: str) -> DataFrame:
        if recorded_root is None:
            return rows
        below = F.col(column).substr(F.instr(column, bare) + F.lit(len(bare)), F.length(column))
        return rows.withColumn(column, F.concat(F.lit(recorded_root.rstrip("/") + "/"), below))

    return {
        "run_manifest": read_manifest_file(spark, manifest),
        "output_listing": placed(read_output_listing(spark, outputs), "path"),
        "timing_rows": placed(read_timing_rows(spark, outputs + "time-*"), "file_path"),
        "rank_rows": placed(read_rank_rows(spark, outputs + "ranks-*/part-*"), "file_path"),
    }


def qualified_outputs_root(listing: DataFrame, outputs_dir: str) -> str:
    """The outputs folder as it appears in the listing's fully qualified paths.

    A listing holds paths such as ``file:/data/out/ranks-x/part-0.csv`` or
    ``hdfs://nn/data/out/...`` even when the folder was given as ``/data/out``; artefact
    names are cut after this qualified prefix.
    """
    bare = outputs_dir.split(":", 1)[-1].lstrip("/").rstrip("/") + "/"
    first = listing.select("path").first()
    if first is None or bare not in first[0]:
        return outputs_dir.rstrip("/") + "/"
    path = first[0]
    return path[: path.index(bare) + len(bare)]
