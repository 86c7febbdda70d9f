"""Text files as ordered lines: (file, line_no, line).

Spark splits large text files, including bz2-compressed ones, across many tasks.
Line numbers are rebuilt without a global window: each split counts its own lines,
a small table (one row per split) turns the counts into per-split starting line
numbers, and those are joined back.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(
    spark: SparkSession,
    path: str,
    file_col: str = "file",
    allow_truncated: bool = False,
    full_path: bool = False,
    numbered: bool = True,
) -> DataFrame:
    """Read text files as one row per line: ``file_col``, line_no (from 1), line.

    Numbering reads every file twice, once to count the lines of each split. Where only
    their order matters, ``numbered=False`` makes ``line_no`` a struct of the split's offset
    and the line's place within it, which sorts alike and takes one pass.


    A file is named by its path below the folder ``path``, or below the part of a pattern
    without wildcards, so equal names in different folders stay apart. A single file gives
    its base name, and ``full_path`` whole paths.
    Only ``\\n`` ends a line, so a trailing carriage return stays part of the line.
    Bytes that are not valid UTF-8 become U+FFFD; valid text is unchanged. A cut-off
    compressed file fails the read unless ``allow_truncated`` is set, in which case
    the lines before the cut are kept.
    """
    text = (
        spark.read.option("lineSep", "\n")
        .option("ignoreCorruptFiles", "true" if allow_truncated else "false")
        .text(path)
    )
    name = F.col("_path")
    if not full_path:
        below = rf"^.*?/\Q{_folder(path)}\E/+(.*)$"
        name = F.when(name.rlike(below), F.regexp_extract(name, below, 1)).otherwise(_base_name())
    return number_lines(text, file_col, name) if numbered else place_lines(text, file_col, name)


def _folder(path: str) -> str:
    """The folder that holds everything ``path`` matches, without scheme and outer slashes."""
    plain = re.split(r"[*?\[{]", path, maxsplit=1)[0]
    folder = path if plain == path else plain.rpartition("/")[0]
    return folder.split(":", 1)[-1].strip("/")


def _base_name() -> Column:
    return F.substring_index(F.col("_path"), "/", -1)


def number_lines(text: DataFrame, file_col: str = "file", name: Column | None = None) -> DataFrame:
    """Number the lines of a text scan (batch or one streaming micro-batch).

    ``text`` is the output of Spark's text source, with its ``value`` column and the
    hidden ``_metadata`` column. Each split counts its own lines; the per-split counts
    become starting line numbers through a window over one row per split. ``name`` makes
    the file's name from its path in column ``_path``; without it, the base name is used.
    """
    raw = text.select(
        F.col("_metadata.file_path").alias("_path"),
        F.xxhash64(F.col("_metadata.file_path")).alias("_pkey"),
        F.hash(F.col("_metadata.file_path")).alias("_pkey2"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_mid"),
        F.make_valid_utf8(F.col("value")).alias("line"),
    )
    keys = ["_pkey", "_pkey2"]
    splits = raw.groupBy(*keys, "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first_mid"))
    before = Window.partitionBy(*keys).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        *keys, "_split", "_first_mid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row of a few numbers per input split, keyed by two independent hashes of
    # the path, so the table is bounded by the scan's split count (about 40 MB for a
    # million splits) and is broadcast rather than joined by shuffling every line.
    out = raw.join(F.broadcast(splits), [*keys, "_split"])
    return out.select(
        (_base_name() if name is None else name).alias(file_col),
        (F.col("_offset") + (F.col("_mid") - F.col("_first_mid")) + 1).alias("line_no"),
        "line",
    )


def place_lines(text: DataFrame, file_col: str, name: Column) -> DataFrame:
    """Lines of a text scan with their places as ``line_no``: struct<split bigint, seq bigint>.

    A split's lines are read in order by one task, whose row numbers rise along it.
    """
    place = F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("seq"))
    raw = text.select(F.col("_metadata.file_path").alias("_path"), place.alias("line_no"), F.make_valid_utf8("value").alias("line"))
    return raw.select(name.alias(file_col), "line_no", "line")


def read_triple_lines(spark: SparkSession, path: str, allow_truncated: bool = False, numbered: bool = True) -> DataFrame:
    """Scan a (possibly bz2-compressed) triple dump: dump_file, line_no, line."""
    return read_text_lines(spark, path, "dump_file", allow_truncated, numbered=numbered)


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines with invalid UTF-8 replaced by U+FFFD, everything else unchanged."""
    return lines.withColumn("line", F.make_valid_utf8("line"))
