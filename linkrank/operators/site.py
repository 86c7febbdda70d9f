"""What a ranking says about a site: where rank comes from, how it moves, how far pages lie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph, ranking
from linkrank.operators.ordered import global_positions
from linkrank.session import broadcast_limit_bytes, shuffle_partitions

#: Ranks this close, relative to the highest, count as equal.
TIE = 1e-9
#: Levels of a search that are kept apart before they are stored together.
LEVELS = 16


def rank_sources(edges: DataFrame, iterations: int = ranking.ITERATIONS, damping: float = ranking.DAMPING) -> DataFrame:
    """urlid, rank, sources, main_source, main_share: who gives each page its rank in the last round.

    All edges of one source into a page count together. ``main_share`` is the main
    source's part of everything that the page receives.
    """
    before = ranking.rank_edges(edges, iterations - 1, damping)
    shares = ranking.join_edge_ranks(edges, before).select("src", "dst", (F.col("rank") / F.col("out_degree")).alias("share"))
    given = shares.groupBy("dst", "src").agg(F.sum("share").alias("share"))
    total = F.sum("share")
    return given.groupBy(F.col("dst").alias("urlid")).agg(
        (F.lit(ranking.teleport(damping)) + F.lit(damping) * total).alias("rank"),
        F.count(F.lit(1)).alias("sources"),
        F.max_by("src", "share").alias("main_source"),
        (F.max("share") / total).alias("main_share"),
    )


def rank_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """urlid, old_rank, new_rank, ratio for every page that either ranking holds."""
    old = old.select("urlid", F.col("rank").alias("old_rank"))
    both = old.join(new.select("urlid", F.col("rank").alias("new_rank")), "urlid", "full_outer")
    return both.select("urlid", "old_rank", "new_rank", F.try_divide("new_rank", "old_rank").alias("ratio"))


def centre(ranks: DataFrame) -> DataFrame:
    """The highest-ranked page as one row; of equal ranks, the first urlid. No ranks give no row."""
    top = ranks.select(F.max("rank")).scalar()
    first = ranks.where(F.col("rank") >= top * F.lit(1 - TIE)).agg(F.min("urlid").alias("urlid"))
    return first.where(F.col("urlid").isNotNull())


def clicks_to(edges: DataFrame, target: DataFrame) -> DataFrame:
    """urlid, clicks: the fewest links to follow from every page to the ``target`` page.

    Pages without a path have NULL. The search goes backwards from the target, one level
    a round. Each page is on one level only, so rounds stay small and stop by themselves.
    """
    limit = broadcast_limit_bytes(edges.sparkSession)

    def sized(pages: DataFrame, size: int) -> DataFrame:
        return F.broadcast(pages) if size <= limit else pages

    links = edges.select("src", "dst").where("src != dst").distinct().persist()
    level = target.select("urlid", F.lit(0).alias("clicks")).checkpoint()
    reached, reached_size, clicks = level, 0, 0
    try:
        while True:
            count, id_bytes = ranking.vertex_stats(level)
            if not count:
                break
            size = id_bytes + 48 * count
            reached_size, clicks = reached_size + size, clicks + 1
            next_pages = links.join(sized(level.select(F.col("urlid").alias("dst")), size), "dst").select(F.col("src").alias("urlid"))
            fresh = next_pages.distinct().join(sized(reached.select("urlid"), reached_size), "urlid", "left_anti")
            level = fresh.select("urlid", F.lit(clicks).alias("clicks")).checkpoint()
            reached = reached.unionByName(level)
            if clicks % LEVELS == 0:
                reached = reached.checkpoint()
    finally:
        links.unpersist()
    return graph.vertices(edges).join(reached, "urlid", "left")


def title_words(pages: DataFrame) -> DataFrame:
    """word, urlid: every different word in the title of each page in ``pages`` (column urlid).

    A title is what follows the fourth slash of an IRI in angle brackets; other IDs have none.
    ``%`` and two hex digits stand for a byte of UTF-8. Words are runs of letters, marks and
    digits in lower case.
    """
    title = F.regexp_extract("urlid", r"(?s)^<(?:[^/]*/){4}(.*)>$", 1)
    # what the decoder would take for an escape or refuse
    literal = F.replace(F.regexp_replace(title, "%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B"))
    words = F.regexp_extract_all(F.url_decode(literal), F.lit(r"([\p{L}\p{M}\p{N}]+)"))
    return pages.select(F.explode(F.array_distinct(F.transform(words, F.lower))).alias("word"), "urlid")


def _tie_levels(ranks: DataFrame) -> DataFrame:
    """rank, level: the highest rank that counts as equal to each different one.

    Ranks are compared within narrow bands of their logarithm, so no task sees them all.
    Every rank also visits the band below its own, whose highest ranks it may equal.
    """
    band = F.floor(F.col("size") / (1000 * TIE))
    sized = ranks.select("rank").distinct().withColumn("size", F.log("rank"))
    visits = sized.select("rank", "size", F.posexplode(F.array(band, band - 1)).alias("visitor", "band"))
    level = F.expr(f"max(rank) over (partition by band order by size range between current row and {TIE}D following)")
    return visits.withColumn("level", level).where("visitor = 0").select("rank", "level")


def title_index(pages: DataFrame, ranks: DataFrame) -> DataFrame:
    """word, urlid, rank, position: the pages with each word in their titles, best-ranked first.

    ``position`` is 1 + the number of the word's pages with a higher rank. Pages without a
    rank come last, with NULL. All words are numbered at once, so that a word of very many
    titles needs no task of its own.
    """
    levels = ranks.where("rank is not null").join(_tie_levels(ranks.where("rank is not null")), "rank")
    found = title_words(pages).join(levels, "urlid", "left")
    numbered = global_positions(found, [F.asc("word"), F.desc_nulls_last("level")], shuffle_partitions(pages.sparkSession))
    # no rank is below 0
    numbered = numbered.withColumn("level", F.coalesce("level", F.lit(-1.0)))
    ties = numbered.groupBy("word", "level").agg(F.min("position").alias("_first"))
    starts = ties.groupBy("word").agg(F.min("_first").alias("_start"))
    places = ties.join(starts, "word").select("word", "level", (F.col("_first") - F.col("_start") + 1).alias("place"))
    return numbered.join(places, ["word", "level"]).select("word", "urlid", "rank", F.col("place").alias("position"))


def write_title_index(index: DataFrame, path: str) -> None:
    """Store the index in the new folder ``path`` by word, so that a search skips all other words' blocks."""
    order = ["word", "position", "urlid"]
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)


def pages_titled(spark: SparkSession, path: str, word: str) -> DataFrame:
    """urlid, rank and position of the pages whose title holds ``word``, best first."""
    found = spark.read.parquet(path).where(F.col("word") == F.lower(F.lit(word)))
    return found.select("urlid", "rank", "position").orderBy("position", "urlid")
