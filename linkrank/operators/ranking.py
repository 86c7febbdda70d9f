"""Damped link ranking with the project's vertex-dropping rules.

Let E be the bag of edges (src, dst, out_degree), where out_degree is the length of
the adjacency row the edge came from. V0 is every src and dst of E (a NULL src
counts as one vertex), and every vertex starts at rank 1.0. Round k+1 keeps only the
vertices that receive something::

    V(k+1)    = { dst : (src, dst, deg) in E, src in Vk }
    r(k+1)(v) = (1 - d) + d * SUM(rk(src) / deg)  over those edges into v

Ranks are never normalised, rank held by pages without out-links is lost, repeated
links and self-loops count, and a source on two rows sends its whole rank once per
row. The round count is fixed; there is no convergence test.

Execution. Whole rankings run on 64-bit page numbers and name the pages at the end
(``numbering``). The edges are static, so they are prepared once and persisted; only the
ranks move each round:

* ``broadcast``: when V0 (which bounds every later round, since V(k+1) is a subset
  of Vk) is under a checked byte size, each round broadcasts the ranks to the
  persisted edges, spread evenly over the shuffle partitions once. The only shuffle
  per round is the partially aggregated sum.
* ``partitioned``: otherwise edges are hash-partitioned once by (src, salt). A
  source with more edges than an average partition holds is a hot key: its edges are
  spread over several salts, and its rank row is replicated to each salt. The hot-key
  table has at most as many rows as there are shuffle partitions, so broadcasting it
  is bounded. Each round shuffles only the ranks and the partial sums, never the
  edges.

The loop runs on at most ``spark.sql.shuffle.partitions`` partitions, fewer when the
edges are few (about ``ROWS_PER_PARTITION`` edges each, but at least the cluster's
parallelism).

Each round's ranks are checkpointed into the shared checkpoint folder (every
``checkpoint_every`` rounds, and always the last), which cuts the lineage so a lost
executor costs at most those rounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from typing import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.numbering import PageNumbers
from linkrank.session import broadcast_limit_bytes, shared_dir, shuffle_partitions

DAMPING = 0.85
ITERATIONS = 10
# Rows of an adjacency line are cut into chunks of at most this many children, so a
# hub's line never has to be carried as one array through the ranking rounds.
ADJACENCY_CHUNK = 4096


def teleport(damping: float) -> float:
    """The constant term 1 - d, rounded so that d = 0.85 gives exactly 0.15."""
    return round(1.0 - damping, 12)


def check_iterations(iterations: int) -> int:
    if iterations is None or int(iterations) != iterations or iterations < 0:
        raise ValueError(f"iteration count must be a non-negative integer, got {iterations!r}")
    return int(iterations)


# ---------------------------------------------------------------------------
# The single steps of one round, as separate operators.
# ---------------------------------------------------------------------------


def initial_ranks(vertices: DataFrame) -> DataFrame:
    """Every vertex at rank 1.0; also the ranking after zero rounds."""
    return vertices.select("urlid", F.lit(1.0).alias("rank"))


def contributions(ranked_edges: DataFrame) -> DataFrame:
    """Each edge's share of its source's rank: rank / out_degree."""
    return ranked_edges.select("dst", (F.col("rank") / F.col("out_degree")).alias("share"))


def sum_contributions(contribs: DataFrame) -> DataFrame:
    """Total share received per target (a partial + final hash aggregate)."""
    return contribs.groupBy("dst").agg(F.sum("share").alias("total"))


def apply_damping(sums: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Next round's ranks: (1 - d) + d * total, renaming the target to urlid."""
    return sums.select(
        F.col("dst").alias("urlid"), (F.lit(teleport(damping)) + F.lit(damping) * F.col("total")).alias("rank")
    )


def join_adjacency_ranks(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """Attach each adjacency row's source rank before fanning out to its children."""
    r = ranks.select(F.col("urlid").alias("_rid"), "rank")
    rows = adjacency.where(F.col("urlid").isNotNull() & F.col("urlchildren").isNotNull())
    return rows.join(r, rows["urlid"] == r["_rid"]).drop("_rid")


# ---------------------------------------------------------------------------
# The round loop.
# ---------------------------------------------------------------------------


@dataclass
class _Units:
    """Rows that send rank: keyed by ``src``, with a payload the fan-out turns into shares."""

    rows: DataFrame  # src plus payload; src is never NULL
    weight: Column  # work per row, used to find hot sources
    fanout: Callable[[DataFrame], DataFrame]  # joined rows (with rank) -> (dst, share)
    per_src: DataFrame | None = None  # src and its whole weight _w, if already known


def _edge_units(edges: DataFrame) -> _Units:
    rows = edges.where(F.col("src").isNotNull()).select("src", "dst", "out_degree")
    return _Units(
        rows=rows,
        weight=F.lit(1),
        fanout=lambda j: j.select("dst", (F.col("rank") / F.col("out_degree")).alias("share")),
    )


def _adjacency_units(adjacency: DataFrame, chunk: int = ADJACENCY_CHUNK) -> _Units:
    rows = adjacency.where(F.col("urlid").isNotNull() & F.col("urlchildren").isNotNull())
    n = F.array_size("urlchildren")
    chunks = F.transform(
        F.sequence(F.lit(0), F.floor((n - 1) / F.lit(chunk)).cast("int")),
        lambda i: F.slice("urlchildren", i * chunk + 1, chunk),
    )
    rows = rows.select(F.col("urlid").alias("src"), n.alias("out_degree"), F.explode(chunks).alias("children"))
    return _Units(
        rows=rows,
        weight=F.array_size("children"),
        fanout=lambda j: j.select(
            F.explode("children").alias("dst"), (F.col("rank") / F.col("out_degree")).alias("share")
        ),
    )


# Work per partition: about a million edges (or children).
ROWS_PER_PARTITION = 1 << 20


def partitions_for(spark, rows: int) -> int:
    """Partitions for so many rows of work: as many as the rows need, and enough to use the
    cluster's parallelism unless the session asks for fewer shuffle partitions."""
    floor = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return max(1, floor, math.ceil(rows / ROWS_PER_PARTITION))


class _RoundJoin:
    """Prepares the static side once and joins it with each round's ranks."""

    def __init__(self, units: _Units, vertex_stats: tuple[int, int], strategy: str):
        spark = units.rows.sparkSession
        self.units = units
        count, id_bytes = vertex_stats
        # UTF-8 bytes of the IDs plus the row overhead of a (urlid, rank) pair.
        est_bytes = id_bytes + 48 * count
        if strategy == "auto":
            strategy = "broadcast" if est_bytes <= broadcast_limit_bytes(spark) else "partitioned"
        if strategy not in ("broadcast", "partitioned"):
            raise ValueError(f"unknown join strategy {strategy!r}")
        self.strategy = strategy
        parts = shuffle_partitions(spark)
        if strategy == "broadcast":
            # Spread the rows evenly once: a hub's exploded row would otherwise sit in
            # the one task that read it, in every round. Counting the persisted rows
            # fills the cache; small inputs then run on fewer, merged partitions.
            self._cached = self.static = units.rows.repartition(parts).persist()
            wanted = partitions_for(spark, self._cached.count())
            if wanted < parts:
                self.static = self._cached.coalesce(wanted)
            elif wanted > parts:
                self._cached.unpersist()
                self._cached = self.static = units.rows.repartition(wanted).persist()
            self.hot = None
            return
        # One pass over the rows gives every source's weight (partially aggregated);
        # the total and the hot sources then come from that much smaller table.
        per_src = units.per_src
        if per_src is None:
            per_src = units.rows.withColumn("_w", units.weight).groupBy("src").agg(F.sum("_w").alias("_w")).checkpoint(eager=True)
        total = per_src.agg(F.sum("_w")).first()[0] or 0
        parts = partitions_for(spark, total)
        target = max(1, math.ceil(total / parts))
        # Sources heavier than an average partition; at most `parts` of them.
        self.hot = (
            per_src.where(F.col("_w") > target)
            .select("src", F.ceil(F.col("_w") / F.lit(target)).cast("int").alias("_nsalt"))
            .checkpoint(eager=True)
        )
        salted = units.rows.join(F.broadcast(self.hot), "src", "left").withColumn(
            "_salt",
            F.when(F.col("_nsalt").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*units.rows.columns), F.col("_nsalt")).cast("int")
            ),
        )
        self.parts = parts
        self.static = self._cached = salted.drop("_nsalt").repartition(parts, "src", "_salt").persist()

    def join_few(self, ranks: DataFrame) -> DataFrame:
        """Join with ranks that are known to be few enough for a broadcast."""
        r = ranks.where(F.col("urlid").isNotNull()).select(F.col("urlid").alias("_rid"), "rank")
        return self.static.join(F.broadcast(r), self.static["src"] == r["_rid"])

    def join(self, ranks: DataFrame) -> DataFrame:
        if self.strategy == "broadcast":
            return self.join_few(ranks)
        r = ranks.where(F.col("urlid").isNotNull()).select(F.col("urlid").alias("_rid"), "rank")
        hot = self.hot.select(F.col("src").alias("_hsrc"), "_nsalt")
        r = (
            r.join(F.broadcast(hot), r["_rid"] == hot["_hsrc"], "left")
            .select(
                "_rid",
                "rank",
                F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_nsalt"), F.lit(1)) - 1)).alias("_rsalt"),
            )
            .repartition(self.parts, "_rid", "_rsalt")
            .hint("shuffle_hash")
        )
        # The ranks are hashed exactly like the persisted edges, so the edges are
        # streamed in place and each task builds a hash table of its share of ranks.
        s = self.static
        return s.join(r, (s["src"] == r["_rid"]) & (s["_salt"] == r["_rsalt"]))

    def release(self) -> None:
        self._cached.unpersist()


def _round(join: _RoundJoin, ranks: DataFrame, damping: float) -> DataFrame:
    shares = join.units.fanout(join.join(ranks))
    return apply_damping(sum_contributions(shares), damping)


def vertex_stats(v0: DataFrame) -> tuple[int, int]:
    """Number of pages and total bytes of their IDs, in UTF-8 or as numbers."""
    if v0.schema["urlid"].dataType.typeName() == "long":
        return v0.count(), 8 * v0.count()
    row = v0.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("urlid")).alias("c")).first()
    return int(row["n"]), int(row["c"] or 0)


def iterate_ranks(
    units: _Units,
    v0: DataFrame,
    iterations: int,
    damping: float = DAMPING,
    strategy: str = "auto",
    checkpoint_every: int = 1,
    start: tuple[int, DataFrame] | None = None,
    save: Callable[[int, DataFrame], DataFrame] | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield (k, ranks after round k) for k = start .. iterations.

    Round 0 is V0 at rank 1.0 unless ``start`` gives a saved (round, ranks) pair to
    resume from. Each yielded DataFrame is checkpointed when ``k`` is a multiple of
    ``checkpoint_every`` and at the last round. ``save``, when given, replaces the
    checkpoint: it stores round ``k`` and returns the stored copy to continue from.
    """
    iterations = check_iterations(iterations)
    shared_dir(units.rows.sparkSession)  # fail early if there is nowhere to checkpoint
    if start is None:
        k, ranks = 0, initial_ranks(v0).checkpoint(eager=True)
    else:
        k, ranks = start
    yield k, ranks
    if k >= iterations:
        return
    # Every later round is a subset of this one, so its size bounds what a
    # broadcast of the ranks will ever carry.
    join = _RoundJoin(units, vertex_stats(ranks), strategy)
    try:
        while k < iterations:
            k += 1
            ranks = _round(join, ranks, damping)
            if save is not None:
                ranks = save(k, ranks)
            elif k == iterations or (checkpoint_every and k % checkpoint_every == 0):
                ranks = ranks.checkpoint(eager=True)
            yield k, ranks
    finally:
        join.release()


def edge_vertices(edges: DataFrame) -> DataFrame:
    """Distinct src and dst of the edges; a NULL src is one vertex."""
    return edges.select(F.col("src").alias("urlid")).unionByName(edges.select(F.col("dst").alias("urlid"))).distinct()


def adjacency_vertices(adjacency: DataFrame) -> DataFrame:
    """V0 of the per-line strategy: the endpoints of the edges the lines give."""
    rows = adjacency.where(F.col("urlchildren").isNotNull())
    return (
        rows.select(F.col("urlid"))
        .unionByName(rows.select(F.explode("urlchildren").alias("urlid")))
        .distinct()
    )


def _last(it: Iterator[tuple[int, DataFrame]]) -> DataFrame:
    ranks = None
    for _, ranks in it:
        pass
    return ranks


def numbered_adjacency(adjacency: DataFrame) -> tuple[DataFrame, PageNumbers]:
    """urlid, urlchildren with page numbers in place of IDs, stored, and those numbers.

    Several rankings of one graph can use them, so that its IDs are read and compared once.
    """
    shared_dir(adjacency.sparkSession)
    rows = adjacency.select("urlid", "urlchildren").persist()
    try:
        pages = PageNumbers(adjacency_vertices(rows))
        numbered = rows.select(pages.of(F.col("urlid")).alias("urlid"), F.transform("urlchildren", pages.of).alias("urlchildren"))
        return numbered.checkpoint(), pages
    finally:
        rows.unpersist()


def _named_ranks(units: _Units, pages: PageNumbers, *options) -> DataFrame:
    start = pages.table.select(F.col("number").alias("urlid"))
    return pages.named(_last(iterate_ranks(units, start, *options)))


def rank_edges(
    edges: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    strategy: str = "auto",
    checkpoint_every: int = 1,
    pages: PageNumbers | None = None,
) -> DataFrame:
    """Ranks after ``iterations`` rounds over an edge table (src, dst, out_degree).

    Edges that hold page numbers already come with these ``pages``.
    """
    options = check_iterations(iterations), damping, strategy, checkpoint_every
    if pages is not None:
        return _named_ranks(_edge_units(edges), pages, *options)
    edges = edges.select("src", "dst", "out_degree").persist()
    try:
        pages = PageNumbers(edge_vertices(edges))
        numbered = edges.select(pages.of(F.col("src")).alias("src"), pages.of(F.col("dst")).alias("dst"), "out_degree")
        return _named_ranks(_edge_units(numbered), pages, *options)
    finally:
        edges.unpersist()


def rank_adjacency(
    adjacency: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    strategy: str = "auto",
    checkpoint_every: int = 1,
    pages: PageNumbers | None = None,
) -> DataFrame:
    """The same ranks from one row per adjacency line (urlid, urlchildren).

    Each line joins its source's rank once and fans out to its children afterwards;
    long lines are cut into chunks of at most ``ADJACENCY_CHUNK`` children first. Lines
    that hold page numbers already come with these ``pages``.
    """
    options = check_iterations(iterations), damping, strategy, checkpoint_every
    if pages is None:
        adjacency, pages = numbered_adjacency(adjacency)
    return _named_ranks(_adjacency_units(adjacency), pages, *options)


def settled_ranks(
    links: DataFrame, damping: float = DAMPING, tolerance: float = 1e-5, strategy: str = "auto", max_rounds: int = 400
) -> DataFrame:
    """urlid, rank: the share of its visits that an endless random reader pays each page.

    The reader follows a random link of the page, or jumps to a random page with
    probability 1 - ``damping`` and where there are no links. So every page keeps a rank
    and all ranks sum to 1. Repeated links and self-loops count.

    Jumps reach all pages alike, so ranks are in proportion to the visits x that solve
    x = 1 + ``damping`` * (the shares of x that a page receives). Rounds pass on only what the
    last one changed, between pages that have links; all others get their visits at the end.
    Changes too small to matter are left out. What is left out over all rounds, and what
    remains after the last, is at most half of ``tolerance`` for each visit by a jump, so no
    rank is further off than ``tolerance``. An error is raised if that takes more than
    ``max_rounds``.
    """
    limit = broadcast_limit_bytes(links.sparkSession)
    links = links.select("src", "dst").persist()
    try:
        pages = PageNumbers(edge_vertices(links))
        numbered = links.select(pages.of(F.col("src")).alias("src"), pages.of(F.col("dst")).alias("dst"))
        degrees = numbered.where("src is not null").groupBy("src").agg(F.count("*").alias("out_degree")).checkpoint()
        linking = degrees.select(F.col("src").alias("urlid"))
        count = linking.count()
        onward = linking.select(F.col("urlid").alias("dst"), F.lit(True).alias("onward"))
        edges = numbered.join(degrees, "src").join(onward, "dst", "left").fillna(False, "onward")
        units = _Units(edges, F.lit(1), _edge_units(edges).fanout, degrees.select("src", F.col("out_degree").alias("_w")))
        join = _RoundJoin(units, (count, 8 * count), strategy)
        join.static.count()
    finally:
        links.unpersist()

    def passed_on(visits: DataFrame, to: str = "onward", few: bool = False) -> DataFrame:
        joined = join.join_few(visits) if few else join.join(visits)
        return sum_contributions(units.fanout(joined.where(to))).select(F.col("dst").alias("urlid"), (damping * F.col("total")).alias("rank"))

    def added(parts: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, parts).groupBy("urlid").agg(F.sum("rank").alias("rank"))

    try:
        # with this many visits to each page, the changes of the first round sum to 0 and soon fade
        kept = join.static.where("onward").agg(F.sum(1 / F.col("out_degree"))).first()[0] or 0.0
        level = count / (count - damping * kept) if count else 1.0
        visits = [linking.withColumn("rank", F.lit(level))]
        change = added([linking.withColumn("rank", F.lit(1 - level)), passed_on(visits[0])])
        for _ in range(max_rounds):
            change = change.where(F.abs("rank") > tolerance / (4 * max_rounds)).checkpoint()
            visits.append(change)
            moved, most = change.agg(F.count("*"), F.max(F.abs("rank"))).first()
            if not moved or most <= tolerance / 4:
                break
            change = passed_on(change, few=56 * moved <= limit)
        else:
            raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")
        settled = added(visits).checkpoint()
        # each page without links has some to it, or it would not be known
        settled = settled.unionByName(passed_on(settled, "not onward").withColumn("rank", 1 + F.col("rank"))).checkpoint()
    finally:
        join.release()
    total = settled.agg(F.sum("rank")).first()[0]
    return pages.named(settled.withColumn("rank", F.col("rank") / F.lit(total)))


def join_edge_ranks(edges: DataFrame, ranks: DataFrame, strategy: str = "auto") -> DataFrame:
    """src, dst, out_degree, rank: each edge with its source's current rank, stored once.

    NULL sources never match. Hot sources are spread as in the ranking rounds.
    """
    join = _RoundJoin(_edge_units(edges), vertex_stats(ranks), strategy)
    try:
        return join.join(ranks).select("src", "dst", "out_degree", "rank").checkpoint()
    finally:
        join.release()


def edge_rank_rounds(
    edges: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    strategy: str = "auto",
    start: tuple[int, DataFrame] | None = None,
    save: Callable[[int, DataFrame], DataFrame] | None = None,
):
    """Iterator over (round, ranks) for rounds 0..iterations, every round checkpointed or saved."""
    return iterate_ranks(_edge_units(edges), edge_vertices(edges), iterations, damping, strategy, 1, start, save)


def adjacency_rank_rounds(adjacency: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING, strategy: str = "auto"):
    """Iterator over (round, ranks) of the per-line strategy, every round checkpointed."""
    return iterate_ranks(_adjacency_units(adjacency), adjacency_vertices(adjacency), iterations, damping, strategy, 1)


# ---------------------------------------------------------------------------
# Per-round statistics and ordering.
# ---------------------------------------------------------------------------


def surviving_by_round(rounds: Iterator[tuple[int, DataFrame]]) -> DataFrame:
    """One row per round: round, vertices (|Vk|) and rank_sum (sum of rk)."""
    parts = []
    for k, ranks in rounds:
        parts.append(
            ranks.agg(
                F.lit(k).cast("int").alias("round"),
                F.count(F.lit(1)).alias("vertices"),
                F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_sum"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delta_by_round(rounds: Iterator[tuple[int, DataFrame]]) -> DataFrame:
    """One row per round k >= 1: l1_change and max_change of ranks against round k-1.

    A vertex absent from a round counts as rank 0 there; the NULL vertex matches
    itself.
    """
    parts = []
    prev = None
    for k, ranks in rounds:
        if prev is not None:
            a = prev.select(F.col("urlid").alias("_u0"), F.col("rank").alias("_r0"))
            b = ranks.select(F.col("urlid").alias("_u1"), F.col("rank").alias("_r1"))
            d = F.abs(F.coalesce(F.col("_r1"), F.lit(0.0)) - F.coalesce(F.col("_r0"), F.lit(0.0)))
            parts.append(
                a.join(b, a["_u0"].eqNullSafe(b["_u1"]), "full_outer").agg(
                    F.lit(k).cast("int").alias("round"),
                    F.coalesce(F.sum(d), F.lit(0.0)).alias("l1_change"),
                    F.coalesce(F.max(d), F.lit(0.0)).alias("max_change"),
                )
            )
        prev = ranks
    if not parts:
        raise ValueError("round statistics need at least one round")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rank_order() -> list[Column]:
    """Rank descending, then urlid ascending in binary order with NULL last."""
    return [F.desc("rank"), F.asc_nulls_last("urlid")]


def sort_ranks(ranks: DataFrame, partitions: int | None = None) -> DataFrame:
    """position (from 1), urlid, rank in the order rank descending, then urlid.

    The result is range-partitioned and sorted, so it can be written as ordered
    part files without another sort.
    """
    from linkrank.operators.ordered import global_positions

    parts = partitions or shuffle_partitions(ranks.sparkSession)
    return global_positions(ranks.select("urlid", "rank"), rank_order(), parts).select("position", "urlid", "rank")


def top_pages(ranks: DataFrame, k: int = 10) -> DataFrame:
    """The k best-ranked pages with their 1-based position (a top-k, not a full sort)."""
    top = ranks.orderBy(*rank_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*rank_order())).cast("bigint").alias("position"), "urlid", "rank")


def compare_rankings(a: DataFrame, b: DataFrame) -> DataFrame:
    """pages_a, pages_b, only_one and max_rel_diff between two rankings (NULL matches NULL)."""
    x = a.select(F.col("urlid").alias("_ua"), F.col("rank").alias("_ra"), F.lit(1).alias("_ia"))
    y = b.select(F.col("urlid").alias("_ub"), F.col("rank").alias("_rb"), F.lit(1).alias("_ib"))
    j = x.join(y, x["_ua"].eqNullSafe(y["_ub"]), "full_outer")
    rel = F.abs(F.col("_ra") - F.col("_rb")) / F.col("_ra")
    return j.agg(
        F.count("_ia").alias("pages_a"),
        F.count("_ib").alias("pages_b"),
        F.count(F.when(F.col("_ia").isNull() | F.col("_ib").isNull(), 1)).alias("only_one"),
        F.coalesce(F.max(F.when(F.col("_ia").isNotNull() & F.col("_ib").isNotNull(), rel)), F.lit(0.0)).alias(
            "max_rel_diff"
        ),
    )
