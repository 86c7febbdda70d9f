"""Edge tables and graph statistics.

Edges come from adjacency rows: one edge per child element, repeats and empty
strings included, each carrying its row's child count as ``out_degree``. A source
on two rows keeps a separate degree per row. Statistics count edges with a NULL
source out unless stated otherwise. Every statistic is a partially aggregated
group-by, so a page with a huge degree is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """One row per child: [adj_file, line_no,] src, dst, out_degree. NULL children give none."""
    ids = [c for c in ("adj_file", "line_no") if c in adjacency.columns]
    return adjacency.select(
        *ids,
        F.col("urlid").alias("src"),
        F.explode("urlchildren").alias("dst"),
        F.array_size("urlchildren").cast("int").alias("out_degree"),
    )


def endpoints(edges: DataFrame) -> DataFrame:
    """Bag union of sources and targets: two rows per edge, column urlid."""
    return edges.select(F.col("src").alias("urlid")).unionByName(edges.select(F.col("dst").alias("urlid")))


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct vertex IDs; a NULL source is one vertex with a NULL urlid."""
    return endpoints(edges).distinct()


def vertex_count(edges: DataFrame) -> DataFrame:
    """One row: vertices, the NULL vertex included if present."""
    return vertices(edges).agg(F.count(F.lit(1)).alias("vertices"))


def approx_vertex_count(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: an HyperLogLog++ estimate of the distinct non-NULL vertex IDs.

    With a relative standard deviation of 0.5%, a 2% error bound is four standard
    deviations. The sketch is merged map-side, so repeats never inflate it.
    """
    return endpoints(edges).agg(F.approx_count_distinct("urlid", rsd).cast("bigint").alias("vertices"))


def _sent(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src").isNotNull())


def out_degrees(edges: DataFrame) -> DataFrame:
    """urlid, out_links: edge rows per non-NULL source over all its lines."""
    return _sent(edges).groupBy(F.col("src").alias("urlid")).agg(F.count(F.lit(1)).alias("out_links"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """urlid, in_links: edge rows into each target, NULL sources ignored."""
    return _sent(edges).groupBy(F.col("dst").alias("urlid")).agg(F.count(F.lit(1)).alias("in_links"))


def graph_profile(edges: DataFrame) -> DataFrame:
    """One row: links, distinct_links, self_loops, vertices, source_only, dangling, max_in_degree.

    Per-source and per-target aggregates are computed once and joined on the vertex
    ID; a final one-row aggregate over vertices gives every figure.
    """
    e = _sent(edges)
    per_src = e.groupBy(F.col("src").alias("v")).agg(
        F.count(F.lit(1)).alias("_out"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("_self"),
        F.count_distinct("dst").alias("_dout"),
    )
    per_dst = e.groupBy(F.col("dst").alias("v")).agg(F.count(F.lit(1)).alias("_in"))
    per_v = per_src.join(per_dst, "v", "full_outer")
    zero = F.lit(0).cast("bigint")
    return per_v.agg(
        F.coalesce(F.sum("_out"), zero).alias("links"),
        F.coalesce(F.sum("_dout"), zero).alias("distinct_links"),
        F.coalesce(F.sum("_self"), zero).alias("self_loops"),
        F.count(F.lit(1)).alias("vertices"),
        F.count(F.when(F.col("_in").isNull(), 1)).alias("source_only"),
        F.count(F.when(F.col("_out").isNull(), 1)).alias("dangling"),
        F.coalesce(F.max("_in"), zero).alias("max_in_degree"),
    )


def in_degree_top(edges: DataFrame, k: int = 20) -> DataFrame:
    """position, urlid, in_links for the k pages with most in-links (ties by urlid)."""
    order = [F.desc("in_links"), F.asc_nulls_last("urlid")]
    top = in_degrees(edges).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), "urlid", "in_links")


def out_degree_distribution(edges: DataFrame) -> DataFrame:
    """out_degree, pages: how many sources have each total out-degree."""
    return (
        out_degrees(edges)
        .groupBy(F.col("out_links").alias("out_degree"))
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def in_degree_distribution(edges: DataFrame) -> DataFrame:
    """in_degree, pages: how many pages receive each number of in-links (>= 1)."""
    return (
        in_degrees(edges).groupBy(F.col("in_links").alias("in_degree")).agg(F.count(F.lit(1)).alias("pages"))
    )


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """urlid, in_links of targets that are never a (non-NULL) source."""
    srcs = _sent(edges).select(F.col("src").alias("urlid")).distinct()
    return in_degrees(edges).join(srcs, "urlid", "left_anti")


def source_only_vertices(edges: DataFrame) -> DataFrame:
    """urlid, out_links of non-NULL sources that are never the target of any edge."""
    dsts = edges.select(F.col("dst").alias("urlid")).distinct()
    return out_degrees(edges).join(dsts, "urlid", "left_anti")


def repeated_links(edges: DataFrame) -> DataFrame:
    """src, dst, copies for every link that occurs on two or more edge rows."""
    return (
        _sent(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    )


def split_sources(adjacency: DataFrame) -> DataFrame:
    """urlid, rows, children for sources written on two or more adjacency lines."""
    return (
        adjacency.where(F.col("urlid").isNotNull())
        .groupBy("urlid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.coalesce(F.array_size("urlchildren"), F.lit(0))).cast("bigint").alias("children"),
        )
        .where(F.col("rows") >= 2)
    )


def heavy_in_degree(edges: DataFrame, share: float = 0.001) -> DataFrame:
    """urlid, in_links_estimate for pages receiving at least ``share`` of all links.

    Counts are combined map-side in the same pass that totals the links; the total
    is a scalar subquery, so no row passes through the Spark driver.
    """
    e = _sent(edges)
    total = e.select(F.count(F.lit(1))).scalar()
    return (
        in_degrees(edges)
        .where(F.col("in_links") >= F.lit(share) * total)
        .select("urlid", F.col("in_links").alias("in_links_estimate"))
    )


def skewed_sources(edges: DataFrame, share: float = 0.01) -> DataFrame:
    """urlid, out_links, link_share for sources sending at least ``share`` of all links.

    These are the keys a shuffle by source would pile into one task; the partitioned
    ranking spreads exactly such sources over several partitions.
    """
    total = _sent(edges).select(F.count(F.lit(1))).scalar()
    return (
        out_degrees(edges)
        .where(F.col("out_links") >= F.lit(share) * total)
        .select("urlid", "out_links", (F.col("out_links") / total).alias("link_share"))
    )
