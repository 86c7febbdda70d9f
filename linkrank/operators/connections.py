"""How the pages of a site hang together: related pages, and the core that all others lie around."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators import graph
from linkrank.operators.numbering import PageNumbers
from linkrank.operators.ordered import global_positions
from linkrank.operators.ranking import partitions_for
from linkrank.session import broadcast_limit_bytes, shuffle_partitions

#: Most pages that count as hubs; each takes one bit of a number.
HUBS = 16
#: Links of one page that meet in one piece of work.
BLOCK = 1000
#: Links to one page whose pairs are counted in one task.
SHARE = 100


def _different_links(links: DataFrame) -> DataFrame:
    return links.select("src", "dst").where("src <> dst").distinct()


def _pages_linked_to(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """urlid and its number ``page`` in the order of IDs, how many pages link to it, and which hubs do."""
    marked = links.join(F.broadcast(hubs), "src", "left").groupBy(F.col("dst").alias("urlid"))
    pages = marked.agg(F.count(F.lit(1)).alias("linkers"), F.expr("coalesce(bit_or(shiftleft(1L, hub)), 0L)").alias("hubs"))
    return global_positions(pages, ["urlid"], shuffle_partitions(links.sparkSession), "page")


def _linked_together(links: DataFrame, block: int) -> tuple[DataFrame, int]:
    """Every two pages (a before b) that some page links to both, and how many do (n); and the tasks for them.

    ``links`` has src and the linked page's number, linkers and hubs; the pairs have these three
    for a and for b. The links of one page are dealt into blocks, and every two blocks meet on
    their own, so no task gets all pairs of a long list. The more pairs there are, the more tasks
    share them. Those of one a and ``share`` are in one task; the more linkers, the more shares.
    """
    listed = links.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("src"))).checkpoint()
    pairs = listed.agg(F.sum(F.col("n") - 1) / 2).first()[0] or 0
    parts = partitions_for(links.sparkSession, pairs)
    dealt = listed.withColumn("blocks", F.ceil(F.col("n") / block)).withColumn("own", F.pmod(F.xxhash64("page"), "blocks"))
    dealt = dealt.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select(*links.columns, "own", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"))
    dealt = dealt.repartition(parts, "src", "low", "high")
    # renamed as a whole, both sides read the same shuffled links
    left, right = (dealt.toDF(*(f"{side}_{c}" for c in dealt.columns)) for side in "ab")
    met = left.join(right, F.expr("a_src = b_src and a_low = b_low and a_high = b_high"))
    met = met.where("a_page < b_page and (a_low = a_high or a_own <> b_own)")
    met = met.withColumn("share", F.pmod("b_page", F.floor(F.col("a_linkers") / SHARE) + 1))
    pair = ["a_page", "a_linkers", "a_hubs", "share", "b_page", "b_linkers", "b_hubs"]
    met = met.select(*pair).repartition(parts, "a_page", "share")
    return met.groupBy(*pair).agg(F.count(F.lit(1)).alias("n")), parts


def _closest(pairs: DataFrame, page: list[str], k: int) -> DataFrame:
    """The first k of each page's pairs, most similar first."""
    order = Window.partitionBy(*page).orderBy(F.desc("similarity"), "related")
    return pairs.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)


def _similarity(common: str, linkers: str, others: str) -> F.Column:
    return F.col(common) / (F.col(linkers) + F.col(others) - F.col(common))


def _related_by_hubs(pages: DataFrame, k: int) -> DataFrame:
    """page, related, common, similarity as far as hubs alone relate pages; the closest k of each page.

    Pages with the same hubs differ only in how many pages link to them. Those with the
    fewest are the most similar to any other page, so k + 1 of them stand for all, and pages
    with equal hubs and equally many linkers share one list.
    """
    pages = pages.where("bit_count(hubs) >= 2")
    fewest = Window.partitionBy("hubs").orderBy("linkers", "page")
    best = pages.withColumn("nth", F.row_number().over(fewest)).where(F.col("nth") <= k + 1)
    best = best.select(F.col("hubs").alias("their_hubs"), F.col("linkers").alias("others"), F.col("page").alias("related"))
    kinds = pages.select("hubs", "linkers").distinct()
    bits = lambda hubs: F.explode(F.expr(f"filter(sequence(0, {HUBS - 1}), b -> getbit({hubs}, b) = 1)")).alias("hub")
    met = kinds.select("*", bits("hubs")).join(best.select("*", bits("their_hubs")), "hub")
    # two kinds meet at each hub they share; the first one counts
    met = met.where("hubs & their_hubs & (shiftleft(1L, hub) - 1) = 0").withColumn("common", F.expr("bit_count(hubs & their_hubs)").cast("long"))
    met = met.where("common >= 2").withColumn("similarity", _similarity("common", "linkers", "others"))
    lists = _closest(met, ["hubs", "linkers"], k + 1).select("hubs", "linkers", "related", "common", "similarity")
    return pages.join(lists, ["hubs", "linkers"]).where("page <> related").select("page", "related", "common", "similarity")


def related_pages(links: DataFrame, k: int = 10, hub_links: int = BLOCK) -> DataFrame:
    """urlid, position, related, common, similarity: the k pages most closely related to each page.

    Pages are related if two pages or more link to both (``common``); the similarity is
    ``common`` divided by the number of pages that link to either. Ties go to the smaller ID.
    Repeated links count once, links of a page to itself not at all. No links give no rows.

    A page that links to a large part of the site relates all of that part. The pages with the
    most links, if over ``hub_links``, are therefore kept as bits of the pages they link to
    and never paired out. This changes the work, not the result. What remains grows with the
    squares of the other pages' link counts.
    """
    links = _different_links(links).checkpoint()
    degrees = links.groupBy("src").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    numbers = PageNumbers(degrees.select(F.col("src").alias("urlid")))
    degrees, links = (rows.withColumn("src", numbers.of(F.col("src"))) for rows in (degrees, links))
    most = degrees.where(F.col("n") > hub_links).orderBy(F.desc("n"), "src").limit(HUBS)
    hubs = most.select("src", (F.row_number().over(Window.orderBy(F.desc("n"), "src")) - 1).alias("hub")).checkpoint()

    pages = _pages_linked_to(links, hubs).checkpoint()
    to = pages.withColumnRenamed("urlid", "dst")
    # a page that only one other links to has nothing in common with any page
    others = links.join(F.broadcast(hubs), "src", "left_anti").join(to.where("linkers >= 2"), "dst").select("src", "page", "linkers", "hubs")
    pairs, parts = _linked_together(others, BLOCK)
    pairs = pairs.withColumn("common", F.expr("n + bit_count(a_hubs & b_hubs)")).where("common >= 2")
    pairs = pairs.withColumn("similarity", _similarity("common", "a_linkers", "b_linkers"))
    # a's pairs are together here, so only its closest move on; b may have closer ones in other tasks
    order = Window.partitionBy("a_page", "share").orderBy(F.desc("similarity"), "b_page")
    pairs = pairs.withColumn("nth", F.row_number().over(order)).withColumn("either", F.expr("a_linkers + b_linkers - common"))
    way = lambda x, y: F.struct(F.col(f"{x}_page").alias("page"), F.col(f"{y}_page").alias("related"))
    ways = F.inline(F.array(way("b", "a"), F.when(F.col("nth") <= k, way("a", "b"))))
    near = pairs.select(ways, "common", "either").where("page is not null").repartition(parts, "page")
    near = near.select("page", "related", "common", (F.col("common") / F.col("either")).alias("similarity"))
    near = _closest(near, ["page"], k).drop("position")

    # a pair found both ways has its full count in the first
    both = near.unionByName(_related_by_hubs(pages, k)).groupBy("page", "related").agg(F.max("common").alias("common"), F.max("similarity").alias("similarity"))
    names = pages.select("page", "urlid")
    found = _closest(both, ["page"], k).join(names, "page").join(names.toDF("related", "other"), "related")
    return found.select("urlid", F.col("position").cast("long").alias("position"), F.col("other").alias("related"), "common", "similarity")


def _turned(links: DataFrame) -> DataFrame:
    return links.select(F.col("v").alias("u"), F.col("u").alias("v"))


def _spread(links: DataFrame, marks: DataFrame) -> DataFrame:
    """page, mark: the smallest mark among each page's own and those of all pages that reach it.

    ``links`` are (u, v). Each round passes on only the marks that the last one lowered.
    """
    limit = broadcast_limit_bytes(links.sparkSession)
    lowered, count = marks, marks.count()
    while count:
        news = lowered.select(F.col("page").alias("u"), "mark")
        passed = links.join(F.broadcast(news) if 48 * count <= limit else news, "u").select(F.col("v").alias("page"), "mark", F.lit(None).cast("long").alias("had"))
        both = marks.select("page", "mark", F.col("mark").alias("had")).unionByName(passed)
        marks = both.groupBy("page").agg(F.min("mark").alias("mark"), F.max("had").alias("had")).checkpoint()
        lowered = marks.where("mark < had")
        count = lowered.count()
    return marks.select("page", "mark")


def _between_links(links: DataFrame) -> DataFrame:
    """The links left after taking away, again and again, pages that nothing links to or that link nowhere."""
    links, before = links.checkpoint(), -1
    while (count := links.count()) != before:
        entered, left = links.select(F.col("v").alias("u")).distinct(), links.select(F.col("u").alias("v")).distinct()
        links, before = links.join(entered, "u", "left_semi").join(left, "v", "left_semi").select("u", "v").checkpoint(), count
    return links


def _core(links: DataFrame, names: DataFrame) -> DataFrame:
    """The pages of the largest set that all reach each other; of equal sets, that with the first ID.

    Every page takes the smallest number among the pages that reach it. Such a set never spans
    two numbers, and the pages that reach the one they are numbered after form a set with it.
    These are settled, and the rest is numbered anew until too few pages are left.
    """
    size, first = 1, names.agg(F.min("urlid")).first()[0]
    core = names.where(F.col("urlid") == first).select("page")
    while not (links := _between_links(links)).isEmpty():
        pages = links.select(F.explode(F.array("u", "v")).alias("page")).distinct()
        groups = _spread(links, pages.withColumn("mark", F.col("page"))).withColumnRenamed("mark", "group")
        of = lambda end: groups.select(F.col("page").alias(end), F.col("group").alias(f"{end}_group"))
        inner = links.join(of("u"), "u").join(of("v"), "v").where("u_group = v_group").select("u", "v").checkpoint()
        back = _spread(_turned(inner), groups.select("page", F.when(F.col("page") == F.col("group"), 0).otherwise(1).cast("long").alias("mark")))
        groups = groups.join(back, "page").checkpoint()

        settled = groups.where("mark = 0")
        sizes = settled.groupBy("group").agg(F.count(F.lit(1)).alias("n")).checkpoint()
        largest = sizes.agg(F.max("n")).first()[0]
        if largest >= size:
            sets = settled.join(sizes.where(F.col("n") == largest), "group").join(names, "page")
            found = sets.groupBy("group").agg(F.min("urlid").alias("first")).orderBy("first").first()
            if largest > size or found["first"] < first:
                size, first = largest, found["first"]
                core = settled.where(F.col("group") == found["group"]).select("page")

        rest = groups.where("mark = 1")
        enough = rest.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= size)
        rest = rest.join(enough, "group", "left_semi").select("page").checkpoint()
        links = inner.join(rest.toDF("u"), "u", "left_semi").join(rest.toDF("v"), "v", "left_semi").select("u", "v")
    return core


def site_structure(links: DataFrame) -> DataFrame:
    """urlid, place: where each page stands towards the core, the largest set of pages that all reach each other.

    ``core`` pages belong to it, ``in`` pages reach it, ``out`` pages are reached from it,
    ``side`` pages are connected with it in some other way and ``apart`` pages are not. Of
    equally large sets, the one with the first ID is the core; without any circle of links that is
    the first page alone. No links give no rows. Paths are followed one link a round.
    """
    different = _different_links(links)
    ends = different.select(F.explode(F.array(F.struct(F.col("src").alias("urlid"), F.lit(1).alias("out"), F.lit(0).alias("in")),
                                              F.struct(F.col("dst").alias("urlid"), F.lit(0).alias("out"), F.lit(1).alias("in")))).alias("end"))
    counted = ends.groupBy("end.urlid").agg(F.least(F.sum("end.out"), F.sum("end.in")).alias("ways"))
    everyone = graph.vertices(links).join(counted, "urlid", "left")
    # well-linked pages get the smallest numbers, so that the first search starts from the core
    names = global_positions(everyone, [F.desc_nulls_last("ways"), F.asc("urlid")], shuffle_partitions(links.sparkSession), "page").select("page", "urlid").checkpoint()
    numbered = different.join(names.toDF("u", "src"), "src").join(names.toDF("v", "dst"), "dst").select("u", "v").checkpoint()

    core = _core(numbered, names).withColumn("mark", F.lit(0).cast("long"))
    start = names.select("page").join(core, "page", "left").fillna(1, "mark").checkpoint()
    reached = lambda links, name: _spread(links, start).select("page", (F.col("mark") == 0).alias(name))
    places = start.join(reached(_turned(numbered), "into"), "page").join(reached(numbered, "from"), "page")
    places = places.join(reached(numbered.unionByName(_turned(numbered)), "near"), "page").join(names, "page")
    place = F.when(F.col("mark") == 0, "core").when(F.col("into"), "in").when(F.col("from"), "out").when(F.col("near"), "side")
    return places.select("urlid", place.otherwise("apart").alias("place"))
