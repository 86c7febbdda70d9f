"""Mix sources to target weights by entropy balancing.

A mix should hit each source's token target while staying as close as it can to taking
every document once. The closest rates in the sense of relative entropy are an
exponential tilt of the documents' sizes, min(most, exp(lambda * size)), with one lambda per source;
Newton steps on the convex dual find it. The rates are then rounded to whole copies so
that the copies' tokens still meet the target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.corpus import read_corpus, space_words, stored

#: Steps of the rounding threshold, and how many shuffles of the rows it may choose from.
BINS, SHUFFLES = 4096, 8
#: A table of up to this many sources, a few dozen bytes each, goes to every task whole.
BROADCAST_SOURCES = 100_000


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Token target of each source, from rows (source, known, source_size).

    Sources in code-point order, NULL last, weigh ``weights`` in turn and divide ``share``
    times all tokens. A target stops at ``most`` times its source's size; the excess goes
    to the others by weight until none is above. This equals pouring tokens at a common
    level per weight, so the level follows from running sums over sources by the level at
    which each is full. The table has one row per source.
    """
    by_name = Window.orderBy(F.desc("known"), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    rows = rows.withColumn("full_at", F.col("cap") / F.col("weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", F.desc("known"), "source").rowsBetween(Window.unboundedPreceding, -1)
    capped, weighed = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("cap", "weight"))
    level = (share * F.sum("source_size").over(everything) - capped) / (F.sum("weight").over(everything) - weighed)
    rows = rows.withColumn("level", level)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return rows.select("source", "known", "source_size", F.least("cap", F.coalesce(level, F.lit(math.inf)) * F.col("weight")).alias("target"))


def _rate(size: Column, tilt: Column, most: int) -> Column:
    return F.when(tilt * size >= math.log(most), F.lit(float(most))).otherwise(F.exp(tilt * size))


def balance(sizes: DataFrame, targets: DataFrame, most: int, tolerance: float = 1e-4, max_steps: int = 200) -> DataFrame:
    """Add each source's ``tilt``: the rates' tokens then meet its target.

    ``sizes`` has one row per source and document size, with ``n`` documents. Each step
    sums tokens and their slope per source, in parallel over sizes. A Newton step that
    leaves the bracket known to hold the root is replaced by the bracket's middle. An error
    is raised if a source is still off its target after ``max_steps``.
    """
    by = ["source", "known"]
    state = targets.withColumns({"tilt": F.lit(0.0), "low": F.lit(-60.0), "high": F.lit(math.log(most)), "gap": F.lit(1.0)})
    keyed = sizes.where("size > 0").withColumnRenamed("source", "s").withColumnRenamed("known", "k")
    for _ in range(max_steps):
        rate = _rate(F.col("size"), F.col("tilt"), most)
        tokens = F.col("n") * F.col("size") * rate
        slope = F.when(rate < most, tokens * F.col("size")).otherwise(0.0)
        both = state.join(keyed, F.col("source").eqNullSafe(F.col("s")) & (F.col("known") == F.col("k")))
        keep = ["target", "source_size", "tilt", "low", "high"]
        sums = both.groupBy(*by, *keep).agg(F.sum(tokens).alias("tokens"), F.sum(slope).alias("slope"))
        sums = sums.withColumn("low", F.when(F.col("tokens") < F.col("target"), F.col("tilt")).otherwise(F.col("low")))
        sums = sums.withColumn("high", F.when(F.col("tokens") >= F.col("target"), F.col("tilt")).otherwise(F.col("high")))
        # Newton on log(tokens), which is close to a straight line in the tilt
        newton = F.col("tilt") + F.try_divide(F.col("tokens") * F.log(F.col("target") / F.col("tokens")), F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        gap = F.abs(F.col("tokens") / F.col("target") - 1)
        tilt = F.when(gap < tolerance, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = stored(sums.select(*by, "target", "source_size", tilt.alias("tilt"), "low", "high", gap.alias("gap")))
        if (state.agg(F.max("gap")).first()[0] or 0.0) < tolerance:
            break
    else:
        raise RuntimeError(f"sources did not meet their targets in {max_steps} steps")
    return state.select(*by, "source_size", "target", "tilt")


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """How often the mix takes each row; one output row per input row.

    Returns ``document`` (the whole input row as a struct), ``size`` (words), and its
    source's ``source_size`` and ``target``, with ``copies`` from 0 to ``most``.

    A row's place in the rounding follows from a hash of its key and text, so reruns agree.
    Each source has one shuffle of these places and one threshold, chosen where the copies'
    tokens come nearest to the target. A NULL source is a source of its own. NULL and blank texts have size 0 and are
    taken once. Repeated rows fall on the same side of the threshold.
    """
    rows = docs.select(F.struct("*").alias("document"))
    rows = rows.select("document", F.col(f"document.`{source}`").alias("source"), F.col(f"document.`{text}`").alias("_t"), F.col(f"document.`{key}`").alias("_k"))
    sized = lambda t: t.select(*t.columns, F.size(space_words(F.col("_t"))).cast("long").alias("size"), F.col("source").isNotNull().cast("int").alias("known"))
    by = ["source", "known"]

    sizes = stored(sized(rows.select("source", "_t")).groupBy(*by, "size").agg(F.count("*").alias("n")))
    totals = sizes.groupBy(*by).agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = stored(source_targets(totals, weights, share, most))
    tilts = balance(sizes, targets.where("target > 0"), most).select(*by, "tilt")
    plan = targets.join(tilts, targets["source"].eqNullSafe(tilts["source"]) & (targets["known"] == tilts["known"]), "left")
    plan = stored(plan.select(targets["source"], targets["known"], "source_size", "target", F.coalesce("tilt", F.lit(0.0)).alias("tilt")))

    few = plan.count() <= BROADCAST_SOURCES

    rows = sized(rows).withColumn("hash", F.xxhash64("_k", "_t")).drop("_t", "_k")

    def with_rates(rows: DataFrame, plan: DataFrame) -> DataFrame:
        """Whole copies, and the threshold above which a row gains one more."""
        p = plan.withColumnRenamed("source", "s").withColumnRenamed("known", "k")
        rate = _rate(F.col("size"), F.col("tilt"), most)
        rows = rows.join(F.broadcast(p) if few else p, F.col("source").eqNullSafe(F.col("s")) & (F.col("known") == F.col("k"))).drop("s", "k")
        rows = rows.withColumn("rate", rate).withColumn("whole", F.least(F.floor("rate"), F.lit(most - 1)))
        draw = F.pmod(F.xxhash64("shuffle", "hash"), F.lit(1 << 52)) / F.lit(float(1 << 52))
        return rows.withColumn("bin", F.floor((draw - F.col("rate") + F.col("whole") + 1) * (BINS / 2)))

    shuffled = rows.drop("document").withColumn("shuffle", F.explode(F.array(*map(F.lit, range(SHUFFLES)))))
    placed = with_rates(shuffled, plan).groupBy(*by, "target", "shuffle", "bin")
    bins = placed.agg(F.sum("size").alias("gain"), F.sum(F.col("size") * F.col("whole")).alias("base"))
    source = Window.partitionBy(*by, "shuffle")
    bins = bins.withColumn("base", F.sum("base").over(source))
    bins = bins.withColumn("taken", F.col("base") + F.sum("gain").over(source.orderBy("bin")))
    none = bins.groupBy(*by, "shuffle").agg(F.first("target").alias("target"), F.first("base").alias("taken")).withColumn("bin", F.lit(-1).cast("long"))
    choices = bins.select(*by, "shuffle", "target", "taken", "bin").unionByName(none)
    best = F.min(F.struct(F.abs(F.col("taken") - F.col("target")), "shuffle", F.col("bin").alias("cut")))
    cuts = choices.groupBy(*by).agg(best.alias("best")).select(*by, "best.shuffle", "best.cut").withColumnRenamed("source", "s").withColumnRenamed("known", "k")
    plan = stored(plan.join(cuts, F.col("source").eqNullSafe(F.col("s")) & (F.col("known") == F.col("k"))).drop("s", "k"))

    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + (F.col("bin") <= F.col("cut")).cast("int")).cast("int")
    return with_rates(rows, plan).select("document", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself, in the input's columns: each row as often as the mix takes it."""
    taken = mix_sources(docs).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "source", "text")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix_sources(docs).select("document.doc_id", "size", "source_size", "target", taken)
