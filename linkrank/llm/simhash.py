"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

Two texts with most shingles in common get fingerprints that differ in few bits. Each
covering table compares fingerprints under one bit mask, and the masks are built so that
any pair within the radius agrees under at least one of them. No near pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.corpus import read_corpus, stored

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BITS = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: a bit is set if more than half of the shingles' hashes set it."""
    from xxhash import xxh64_intdigest

    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *(ends[: max(len(words) - shingle, 0)]).tolist()]
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        bits = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """Rows (``key``, ``bits``), the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            bits = [fingerprint(t.as_py() or b"", shingle) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], names=[key, "bits"])

    rows = docs.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, bits long")


def covering_masks(radius: int, hidden: int = (1 << BITS) - 1) -> list[int]:
    """Masks of which at least one leaves out any given ``radius`` bits of ``hidden``.

    Each bit gets a vector of radius + 1 binary digits. A non-zero vector v makes a mask of
    the bits whose vectors have an odd product with v. Any ``radius`` vectors span too
    little to exclude every v, so some mask has none of their bits. Bits outside ``hidden``
    are always compared.
    """
    places = [i for i in range(BITS) if hidden >> i & 1]
    vectors = list(product((0, 1), repeat=radius + 1))[1:]
    own = {bit: vectors[k % len(vectors)] for k, bit in enumerate(places)}
    odd = lambda v, bit: sum(a * b for a, b in zip(v, own[bit])) % 2
    always = ~hidden & ((1 << BITS) - 1)
    return sorted({always | sum(1 << bit for bit in places if odd(v, bit)) for v in vectors})


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def spanning_links(bits: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join everything joined by pairs within ``radius``, one a node at most."""
    left, links = bits, []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.bitwise_count(left ^ node) <= radius
            links += [(node, other) for other in left[near]]
            queue += list(left[near])
            left = left[~near]
    return links


def near_links(prints: DataFrame, radius: int, max_bucket: int = 1024) -> DataFrame:
    """Links (u, v) that join all distinct fingerprints connected within ``radius`` bits.

    A bucket holds the fingerprints that agree under one mask. One with more than
    ``max_bucket`` of them is hashed again by covering masks of the bits its mask left out,
    until every bucket is small. No pair is lost on the way, and none is listed within a
    bucket beyond what keeps it connected.
    """
    masks = covering_masks(radius)
    rows, links = prints.select("bits", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask")), None

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for bucket in batch.column(0) for x in spanning_links(bucket.values.to_numpy().view(np.uint64), radius)]
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["u", "v"])

    while True:
        rows = rows.withColumn("bucket", F.col("bits").bitwiseAND(F.col("mask")))
        sizes = stored(rows.groupBy("mask", "bucket").agg(F.count("*").alias("n")).where("n > 1"))
        small = rows.join(sizes.where(F.col("n") <= max_bucket), ["mask", "bucket"])
        buckets = small.groupBy("mask", "bucket").agg(F.sort_array(F.collect_list("bits")).alias("bits"))
        found = buckets.select("bits").mapInArrow(link, "u long, v long")
        links = found if links is None else links.unionByName(found)
        large = sizes.where(F.col("n") > max_bucket)
        if large.isEmpty():
            return links
        finer = {m: covering_masks(radius, ~m & ((1 << BITS) - 1)) for m in masks}
        choice = F
        for m, inner in finer.items():
            choice = choice.when(F.col("mask") == _signed(m), F.array(*[F.lit(_signed(x)) for x in inner]))
        rows = stored(rows.join(large, ["mask", "bucket"]).select("bits", F.explode(choice).alias("mask")).distinct())
        masks = sorted({x for inner in finer.values() for x in inner})


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint and group of every row; one output row per input row.

    Returns ``key``, ``bits`` and ``component_id``, the smallest key that links of
    ``radius`` bits or fewer reach. A text shorter than a shingle is one shingle; a NULL or
    blank text has fingerprint 0, which links like any other. Keys that are NULL name no
    group: a group with only such rows has a NULL ``component_id``.
    """
    prints = stored(fingerprints(docs, key, text, shingle))
    distinct = stored(prints.groupBy("bits").agg(F.min(key).alias("first")))
    groups = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "bits")
    names = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = names.groupBy("component").agg(F.min("first").alias("component_id"))
    names = names.join(smallest, "component").select("bits", "component_id")
    return prints.join(names, "bits").select(key, "bits", "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each near-duplicate group, that of the smallest key, in the input's columns.

    Different texts under one key are judged each on its own. Rows with a NULL key come last
    in their group. Rows repeated with key and text count once.
    """
    row = F.struct(F.col(f"`{key}`").isNull().alias("unnamed"), F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{text}`").alias("text"))
    groups = near_duplicate_groups(docs.select(row.alias("row"), F.col(f"`{text}`").alias("text")), "row", "text")
    others = groups.where(F.col("row") != F.col("component_id")).select(F.col("row").alias("_other"))
    return docs.join(others, row == F.col("_other"), "left_anti").dropDuplicates([key, text])


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus(spark, tables_dir, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
