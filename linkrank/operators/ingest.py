"""From triple-dump lines to links and adjacency rows.

A dump line is a triple when it does not start with '#', ends with the two
characters space and full stop, and has at least four space-separated tokens
(empty tokens count). The link of a triple is token 1 -> token 3, both kept
verbatim: the predicate is ignored, a doubled space shifts the tokens, and a literal
object is cut at its first space.

Order-dependent steps (subject stretches, running size, size budget) follow dump
order, file name then line number, and run block-wise (see ``ordered``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import split_on_spaces
from linkrank.operators.ordered import DEFAULT_BLOCK_LINES, segments_and_sizes, total_size, up_to_budget

# Reasons a dump line is set aside, checked in this order.
COMMENT, INCOMPLETE, SHORT = "comment", "incomplete", "short"


def _tokens(line: str | Column = "line") -> Column:
    return split_on_spaces(line)


def non_triple_reason(line: str | Column = "line") -> Column:
    """The first rule a line fails ('comment', 'incomplete', 'short'), or NULL for a triple."""
    c = F.col(line) if isinstance(line, str) else line
    return (
        F.when(c.startswith("#"), F.lit(COMMENT))
        .when(~c.endswith(" ."), F.lit(INCOMPLETE))
        .when(F.array_size(_tokens(c)) < 4, F.lit(SHORT))
    )


def complete_triples(lines: DataFrame) -> DataFrame:
    """Lines that are complete triples, unchanged."""
    return lines.where(non_triple_reason().isNull())


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not triples, with the reason; together with complete_triples they cover the input."""
    return lines.withColumn("reason", non_triple_reason()).where(F.col("reason").isNotNull())


def triples_to_links(triples: DataFrame) -> DataFrame:
    """dump_file, line_no, src (token 1), dst (token 3) for each triple."""
    t = _tokens("line")
    return triples.select("dump_file", "line_no", F.get(t, 0).alias("src"), F.get(t, 2).alias("dst"))


def dump_links(lines: DataFrame) -> DataFrame:
    """Links of the complete triples of a dump."""
    return triples_to_links(complete_triples(lines))


def repeated_triples(triples: DataFrame) -> DataFrame:
    """line, copies for every triple text that occurs at least twice (across files too)."""
    return triples.groupBy("line").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def sized_links(links: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES, budget: int | None = None) -> DataFrame:
    """Links with is_start, segment, cost and running_size in dump order.

    With a ``budget``, links are left out that lie well beyond it, but for a few that show
    that the dump goes on.
    """
    if budget is not None:
        links = up_to_budget(links, budget, block_lines=block_lines)
    return segments_and_sizes(links, "dump_file", "line_no", "src", "dst", block_lines)


def subject_segments(links: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """dump_file, line_no, src, dst, is_start, segment: stretches of one subject in dump order."""
    return sized_links(links, block_lines).select("dump_file", "line_no", "src", "dst", "is_start", "segment")


def running_size(links: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """dump_file, line_no, cost, running_size of the ingested output in dump order."""
    return sized_links(links, block_lines).select("dump_file", "line_no", "cost", "running_size")


def _kept(budget: int | None) -> Column:
    if budget is None:
        return F.lit(True)
    return (F.col("running_size") - F.col("cost")) < F.lit(int(budget))


def take_by_size(sized: DataFrame, budget: int | None) -> DataFrame:
    """Links whose running size before them is under ``budget`` (all links when None).

    The size before a link never decreases along dump order, so the kept links are
    always a prefix of the stream.
    """
    return sized.where(_kept(budget))


def ingest_summary(sized: DataFrame, budget: int | None) -> DataFrame:
    """One row: chars kept, mb (chars / 1e6) and whether any link was dropped."""
    kept = _kept(budget)
    chars = F.coalesce(F.sum(F.when(kept, F.col("cost"))), F.lit(0)).cast("bigint")
    return sized.agg(
        chars.alias("chars"),
        (chars / F.lit(1_000_000.0)).alias("mb"),
        F.coalesce(F.bool_or(~kept), F.lit(False)).alias("truncated"),
    )


def whole_summary(links: DataFrame) -> DataFrame:
    """The ingest summary of all links, with no budget, without sizing each link."""
    size = F.col("size")
    return total_size(links).select(size.alias("chars"), (size / F.lit(1_000_000.0)).alias("mb"), F.lit(False).alias("truncated"))


def parse_budget(value) -> int | None:
    """A budget in characters; a missing or non-numeric value means no limit."""
    if value is None:
        return None
    text = str(value).strip()
    return int(text) if text.isdigit() else None


def links_to_adjacency(links: DataFrame) -> DataFrame:
    """urlid, urlchildren: one row per distinct subject, children in dump order, repeats kept.

    The collection is partially aggregated per map task before the shuffle.
    """
    entries = F.sort_array(F.collect_list(F.struct("dump_file", "line_no", "dst")))
    return links.groupBy(F.col("src").alias("urlid")).agg(F.transform(entries, lambda e: e["dst"]).alias("urlchildren"))


def refresh_adjacency(stored: DataFrame, newer: DataFrame) -> DataFrame:
    """urlid, urlchildren: sources of ``newer`` take its children, all others keep their stored ones.

    A stored source on several lines gets one row, its lists joined in line order. Stored
    rows without a source or children are left out.
    """
    rows = stored.where("urlid is not null and urlchildren is not null")
    kept = rows.join(newer.select("urlid"), "urlid", "left_anti")
    lists = F.sort_array(F.collect_list(F.struct("adj_file", "line_no", "urlchildren")))
    joined = kept.groupBy("urlid").agg(F.flatten(F.transform(lists, lambda e: e["urlchildren"])).alias("urlchildren"))
    return newer.select("urlid", "urlchildren").unionByName(joined)


def links_to_adjacency_consecutive(segmented: DataFrame) -> DataFrame:
    """segment, urlid, urlchildren: one row per consecutive stretch of a subject."""
    entries = F.sort_array(F.collect_list(F.struct("dump_file", "line_no", "dst")))
    return segmented.groupBy("segment").agg(
        F.any_value("src").alias("urlid"), F.transform(entries, lambda e: e["dst"]).alias("urlchildren")
    )


def links_to_edges(links: DataFrame) -> DataFrame:
    """Edges (src, dst, out_degree) equal to those of the subject-grouped adjacency.

    One row per distinct subject means a subject's out-degree is its total link
    count, which a partially aggregated count gives without building any array.
    """
    degree = links.groupBy("src").agg(F.count(F.lit(1)).cast("int").alias("out_degree"))
    return links.select("src", "dst").join(degree, "src")


def dump_file_profile(lines: DataFrame) -> DataFrame:
    """Per dump file: lines, complete triples, set-aside lines by reason, distinct subjects."""
    reason = non_triple_reason()
    subject = F.when(reason.isNull(), F.get(_tokens("line"), 0))
    return lines.groupBy("dump_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(reason.isNull(), 1)).alias("triples"),
        F.count(F.when(reason == COMMENT, 1)).alias("comment_lines"),
        F.count(F.when(reason == INCOMPLETE, 1)).alias("incomplete_lines"),
        F.count(F.when(reason == SHORT, 1)).alias("short_lines"),
        F.count_distinct(subject).alias("distinct_subjects"),
    )
