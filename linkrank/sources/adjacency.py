"""Adjacency files: one line per source, ``"<src>";"<child1> <child2> ..."``.

Two dialects exist. The quote-aware one reads each line as CSV with separator
``;`` and quote ``"`` (a doubled quote inside a field is a literal quote), and
gives NULL for an empty field. The quote-unaware one, used by older per-line
ranking runs, splits on every ``;`` and strips quotes from both ends of the first
two fields; it never gives NULL and skips lines with no ``;``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.columns import split_on_spaces
from linkrank.sources.lines import read_text_lines

ADJACENCY_FIELDS = "urlid STRING, children STRING"
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def parse_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Quote-aware parse of adjacency lines into ``urlid`` and ``urlchildren``.

    The line is parsed by Spark's CSV parser with a declared two-field schema. The
    child field is split on single spaces with empty tokens kept; a NULL child field
    gives NULL children. Other input columns are kept in front.
    """
    keep = [c for c in lines.columns if c != line_col]
    parsed = F.from_csv(F.col(line_col), ADJACENCY_FIELDS, CSV_OPTIONS)
    return lines.select(*keep, parsed.alias("_p")).select(
        *keep,
        F.col("_p.urlid").alias("urlid"),
        F.when(F.col("_p.children").isNotNull(), split_on_spaces(F.col("_p.children"))).alias("urlchildren"),
    )


def parse_adjacency_raw(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Quote-unaware parse: split on every ';', strip '"' from both ends, split children.

    Lines without ';' are skipped. Fields after the second are ignored.
    """
    keep = [c for c in lines.columns if c != line_col]
    fields = F.split(F.col(line_col), ";", -1)
    quote = F.lit('"')
    return lines.where(F.col(line_col).contains(";")).select(
        *keep,
        F.btrim(F.get(fields, 0), quote).alias("urlid"),
        split_on_spaces(F.btrim(F.get(fields, 1), quote)).alias("urlchildren"),
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read adjacency files quote-aware: adj_file, line_no, urlid, urlchildren."""
    return parse_adjacency(read_text_lines(spark, path, "adj_file"))


def read_adjacency_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read adjacency files in the quote-unaware dialect: adj_file, line_no, urlid, urlchildren."""
    return parse_adjacency_raw(read_text_lines(spark, path, "adj_file"))


def write_adjacency(adjacency: DataFrame, path: str) -> None:
    """Write (urlid, urlchildren) as a ';'-separated, fully quoted file, no header.

    Children are joined by single spaces; the writer's default trimming is turned
    off, so a trailing empty child survives. Quotes inside IDs are doubled, so
    ``parse_adjacency`` reads every ID back unchanged, including IDs holding ';', ','
    or '"'. No empty first line is written. The write fails if ``path`` exists.
    """
    (
        adjacency.select("urlid", F.array_join("urlchildren", " ").alias("children"))
        .write.mode("errorifexists")
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("header", "false")
        .csv(path)
    )
