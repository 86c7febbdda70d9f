"""Order-dependent scans, done block by block.

Dump order is (file, line number). One window over the whole dump would put every
line into a single task, so each scan here works in three steps:

1. rows are cut into blocks of consecutive line numbers within a file, and a window
   partitioned by block does the local work;
2. one summary row per block goes into a small table, where the values that cross
   block and file boundaries are settled and prefix sums are taken;
3. the per-block results are joined back; adaptive execution turns that join into a
   broadcast when the block table is small, which it is by construction (one row
   per ``block_lines`` input rows).

The only window without a partition key runs over the per-file table, one row per
input file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_BLOCK_LINES = 1 << 20


def _block(rows: DataFrame, pos: str, block_lines: int) -> Column:
    """The block of a line number, or of a place within an input split."""
    if isinstance(rows.schema[pos].dataType, StructType):
        return F.struct(F.col(f"{pos}.split"), F.floor(F.col(f"{pos}.seq") / F.lit(block_lines)).cast("bigint").alias("part"))
    return F.floor(F.col(pos) / F.lit(block_lines)).cast("bigint")


def up_to_budget(
    links: DataFrame,
    budget: int,
    file_col: str = "dump_file",
    pos_col: str = "line_no",
    dst_col: str = "dst",
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """The links of an ordered stream from its start to just beyond a size budget.

    One pass totals the target lengths of each block, which never exceed its cost. Blocks
    that start at or beyond the budget by these totals hold no link under it, so only the
    first of them is kept, to show that links were left out. What is left needs sorting
    and exact sizes; the rest of the dump is read once and never shuffled.
    """
    blocks = links.groupBy(file_col, _block(links, pos_col, block_lines).alias("_blk")).agg(
        F.sum(F.length(dst_col)).alias("_least"), F.max(pos_col).alias("_last")
    )
    # files first, so that no window spans more than one row per file or the blocks of one
    files = blocks.groupBy(file_col).agg(F.sum("_least").alias("_file_least"))
    before_file = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(file_col, F.coalesce(F.sum("_file_least").over(before_file), F.lit(0)).alias("_before_file"))
    before_block = Window.partitionBy(file_col).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_before_file") + F.coalesce(F.sum("_least").over(before_block), F.lit(0))
    beyond = blocks.join(files, file_col).withColumn("_before", before).where(F.col("_before") >= budget)
    end = beyond.orderBy(file_col, "_blk").select(file_col, "_last").first()
    if end is None:
        return links
    last = F.struct(*[F.lit(v).cast("bigint") for v in end["_last"]]) if isinstance(end["_last"], tuple) else F.lit(end["_last"])
    return links.where((F.col(file_col) < end[file_col]) | ((F.col(file_col) == end[file_col]) & (F.col(pos_col) <= last)))


def _within_blocks(
    links: DataFrame, file_col: str, pos_col: str, src_col: str, dst_col: str, block_lines: int,
    length: Callable[[str], Column] = F.length, store: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Links with stretches and sizes counted within their block, and the totals of each block.

    ``length`` gives the length of the ID in a column. With ``store``, the totals are stored, so
    that the links are read once; that pays only where the first result is not used.
    """
    w = Window.partitionBy(file_col, "_blk").orderBy(pos_col)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (
        links.withColumn("_blk", _block(links, pos_col, block_lines))
        .withColumn("_prev", F.lag(src_col).over(w))
        .withColumn("_first", F.row_number().over(w) == 1)
        .withColumn("_start_l", ~F.col("_first") & (F.col(src_col) != F.col("_prev")))
        .withColumn(
            "_cost_l",
            length(dst_col).cast("bigint")
            + F.when(F.col("_start_l"), length(src_col)).otherwise(0).cast("bigint"),
        )
        .withColumn("_starts_cum", F.sum(F.col("_start_l").cast("bigint")).over(w_run))
        .withColumn("_cost_cum", F.sum("_cost_l").over(w_run))
    )

    blocks = local.groupBy(file_col, "_blk").agg(
        F.min_by(src_col, pos_col).alias("_first_src"),
        F.max_by(src_col, pos_col).alias("_last_src"),
        F.sum(F.col("_start_l").cast("bigint")).alias("_starts"),
        F.sum("_cost_l").alias("_cost"),
    )
    if store:
        blocks = blocks.checkpoint()
    # The subject before each file's first link is the last subject of the previous
    # non-empty file; one row per file, so a global window here is small.
    files = blocks.groupBy(file_col).agg(F.max_by("_last_src", "_blk").alias("_file_last"))
    files = files.withColumn("_prev_file_last", F.lag("_file_last").over(Window.orderBy(file_col)))

    wb = Window.partitionBy(file_col).orderBy("_blk")
    blocks = (
        blocks.join(files.select(file_col, "_prev_file_last"), file_col)
        .withColumn("_prev_blk_last", F.lag("_last_src").over(wb))
        .withColumn(
            "_before", F.when(F.row_number().over(wb) == 1, F.col("_prev_file_last")).otherwise(F.col("_prev_blk_last"))
        )
        .withColumn("_first_is_start", F.col("_before").isNull() | (F.col("_first_src") != F.col("_before")))
        .withColumn("_start_add", F.col("_first_is_start").cast("bigint"))
        .withColumn("_cost_add", F.when(F.col("_first_is_start"), length("_first_src")).otherwise(0).cast("bigint"))
        .withColumn("_starts_tot", F.col("_starts") + F.col("_start_add"))
        .withColumn("_cost_tot", F.col("_cost") + F.col("_cost_add"))
    )
    return local, blocks


def total_size(
    links: DataFrame,
    file_col: str = "dump_file",
    pos_col: str = "line_no",
    src_col: str = "src",
    dst_col: str = "dst",
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """One row, ``size``: the ingest size of a whole link stream, from its blocks' totals alone.

    Only lengths and, to tell subjects apart, 64-bit hashes are sorted, not the IDs.
    """
    src, dst = F.struct(F.length(src_col).alias("length"), F.xxhash64(src_col).alias("hash")), F.struct(F.length(dst_col).alias("length"))
    short = links.select(file_col, pos_col, src.alias(src_col), dst.alias(dst_col))
    _, blocks = _within_blocks(short, file_col, pos_col, src_col, dst_col, block_lines, lambda c: F.col(c)["length"], store=True)
    return blocks.agg(F.coalesce(F.sum("_cost_tot"), F.lit(0)).cast("bigint").alias("size"))


def segments_and_sizes(
    links: DataFrame,
    file_col: str = "dump_file",
    pos_col: str = "line_no",
    src_col: str = "src",
    dst_col: str = "dst",
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """Mark subject stretches and the running ingest size of an ordered link stream.

    Adds ``is_start`` (the link's subject differs from the previous link's, or it is
    the first link), ``segment`` (the stretch number from 1), ``cost`` (length of the
    target, plus the subject's length at a stretch start) and ``running_size`` (the
    sum of costs up to and including the link). Order is file name, then position.
    """
    local, blocks = _within_blocks(links, file_col, pos_col, src_col, dst_col, block_lines)
    wb = Window.partitionBy(file_col).orderBy("_blk")
    # Prefix sums: across files (one row per file), then across blocks in a file.
    file_tot = blocks.groupBy(file_col).agg(
        F.sum("_starts_tot").alias("_f_starts"), F.sum("_cost_tot").alias("_f_cost")
    )
    before_file = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    file_tot = file_tot.select(
        file_col,
        F.coalesce(F.sum("_f_starts").over(before_file), F.lit(0)).alias("_fo_starts"),
        F.coalesce(F.sum("_f_cost").over(before_file), F.lit(0)).alias("_fo_cost"),
    )
    before_blk = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.join(file_tot, file_col).select(
        file_col,
        "_blk",
        "_first_is_start",
        (F.col("_fo_starts") + F.coalesce(F.sum("_starts_tot").over(before_blk), F.lit(0)) + F.col("_start_add")).alias(
            "_o_starts"
        ),
        (F.col("_fo_cost") + F.coalesce(F.sum("_cost_tot").over(before_blk), F.lit(0)) + F.col("_cost_add")).alias(
            "_o_cost"
        ),
        "_cost_add",
    )
    out = local.join(offsets, [file_col, "_blk"])
    return out.select(
        *[c for c in links.columns],
        F.when(F.col("_first"), F.col("_first_is_start")).otherwise(F.col("_start_l")).alias("is_start"),
        (F.col("_o_starts") + F.col("_starts_cum")).alias("segment"),
        (F.col("_cost_l") + F.when(F.col("_first"), F.col("_cost_add")).otherwise(0)).alias("cost"),
        (F.col("_o_cost") + F.col("_cost_cum")).alias("running_size"),
    )


def inversions_per_file(
    rows: DataFrame,
    file_col: str,
    pos_col: str,
    value_col: str,
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """Count adjacent pairs, in position order within each file, where the value rises.

    Rows with a NULL value are skipped. Within-block pairs are counted by a window per
    block; pairs that straddle a block boundary are counted from the block summaries,
    so no per-file window and no join back to the rows is needed.
    Returns (file, inversions) for every file that has at least one non-NULL value.
    """
    w = Window.partitionBy(file_col, "_blk").orderBy(pos_col)
    local = (
        rows.where(F.col(value_col).isNotNull())
        .withColumn("_blk", _block(rows, pos_col, block_lines))
        .withColumn("_prev", F.lag(value_col).over(w))
        .withColumn("_inv", (F.col(value_col) > F.col("_prev")).cast("bigint"))
    )
    blocks = local.groupBy(file_col, "_blk").agg(
        F.coalesce(F.sum("_inv"), F.lit(0)).alias("_inv"),
        F.min_by(value_col, pos_col).alias("_first"),
        F.max_by(value_col, pos_col).alias("_last"),
    )
    wb = Window.partitionBy(file_col).orderBy("_blk")
    blocks = blocks.withColumn(
        "_cross", F.coalesce((F.col("_first") > F.lag("_last").over(wb)).cast("bigint"), F.lit(0))
    )
    return blocks.groupBy(file_col).agg((F.sum("_inv") + F.sum("_cross")).alias("inversions"))


def global_positions(df: DataFrame, order: list, partitions: int, position_col: str = "position") -> DataFrame:
    """Number rows 1..n in a total order without a single-task window.

    The rows are range-partitioned and sorted, each partition is counted, and the
    running count of earlier partitions (one row per partition, so its size is bounded
    by ``partitions``) is broadcast back. The result keeps the sorted layout, so
    writing it out or reading it in partition order gives the global order.

    Range bounds come from sampling, so two evaluations of the sort may cut the
    partitions differently. The sorted, numbered partitions are therefore
    checkpointed once, and both the counts and the numbering read that copy.
    """
    sorted_df = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    out = sorted_df.join(F.broadcast(offsets), "_pid")
    pos = F.col("_off") + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)) + 1
    return out.select(pos.cast("bigint").alias(position_col), *df.columns)
