"""Deal a corpus into shards with a consistent-hash ring and bounded loads.

Every shard owns many points on a ring, every row hashes to a place on it and goes to the
next point clockwise. A shard that is full passes what overflows on to the next point, so
the shards end up near equal while most rows stay put when the shard count changes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.corpus import read_corpus

#: Places on the ring. All rows of a place move together, so a shard's size is right to
#: about one part in CELLS / shards, and the table of places has this many rows at most.
CELLS = 1 << 16


def _ring(spark: SparkSession, shards: int, points: int) -> list[tuple[int, int]]:
    """The shards' points as sorted (place, shard) pairs; more shards only add points."""
    place = F.pmod(F.xxhash64(F.lit("shard"), F.col("id")), F.lit(CELLS))
    rows = spark.range(shards * points).select(place.alias("cell"), F.floor(F.col("id") / points).cast("int").alias("shard"))
    return sorted((r["cell"], r["shard"]) for r in rows.collect())


def _clockwise(ring: list[tuple[int, int]], cell: int, shards: int) -> Iterator[int]:
    """All shards in the order in which their points follow a place."""
    at, seen = bisect_left(ring, (cell, -1)), set()
    for k in range(len(ring)):
        shard = ring[(at + k) % len(ring)][1]
        if shard not in seen:
            yield shard
            seen.add(shard)
            if len(seen) == shards:
                return


def place_cells(loads: list[tuple[int, int]], ring: list[tuple[int, int]], shards: int, load_factor: float) -> dict[int, int]:
    """Shard of every place, given (place, bytes) loads: the first clockwise with room.

    Large places go first and small ones fill the gaps. If no shard has room for a place,
    the emptiest takes it.
    """
    room = [load_factor * sum(size for _, size in loads) / shards] * shards
    placed = {}
    for cell, size in sorted(loads, key=lambda x: (-x[1], x[0])):
        shard = next((s for s in _clockwise(ring, cell, shards) if room[s] >= size), None)
        placed[cell] = shard = max(range(shards), key=lambda s: (room[s], -s)) if shard is None else shard
        room[shard] -= size
    return placed


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", points: int = 128,
                  load_factor: float = 1.001) -> DataFrame:
    """Shard and position of every row; one output row per input row.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``shard``
    and ``slot`` (gapless from 0 within the shard). No shard holds more than
    ``load_factor`` times the mean size, up to the size of one place on the ring.

    A NULL text has no bytes. Rows with a NULL key are spread by their text. Repeated rows
    share a place and take neighbouring slots. An empty table gives no rows.
    """
    spark = docs.sparkSession
    data = F.encode(F.coalesce(F.col(f"`{text}`"), F.lit("")), "UTF-8")
    items = docs.select(F.col(f"`{key}`").alias(key), (F.octet_length(data) + F.lit(8)).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    spread = F.xxhash64(F.coalesce(F.col(key).cast("string"), F.concat(F.lit("text "), "text_crc32")))
    items = items.withColumn("hash", spread).withColumn("cell", F.pmod("hash", F.lit(CELLS)).cast("int"))

    cells = items.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()  # CELLS rows at most
    placed = place_cells([(r["cell"], r["size"]) for r in cells], _ring(spark, shards, points), shards, load_factor)
    taken, plan = [0] * shards, []
    for r in sorted(cells, key=lambda r: r["cell"]):
        shard = placed[r["cell"]]
        plan.append((r["cell"], shard, taken[shard]))
        taken[shard] += r["n"]
    plan = F.broadcast(spark.createDataFrame(plan, "cell int, shard int, before long"))

    order = Window.partitionBy("cell").orderBy("hash", key, "text_crc32", "size")
    numbered = items.withColumn("nth", F.row_number().over(order)).join(plan, "cell")
    return numbered.select(key, "size", "text_crc32", "shard", (F.col("before") + F.col("nth") - 1).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = assign_shards(read_corpus(spark, tables_dir, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
