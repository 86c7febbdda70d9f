"""Exact nearest vectors by inner product, computed tile by tile.

Candidates stay where they are stored. Queries visit them in groups of bounded size, and each
batch of candidates with some queries is one matrix product. A task keeps only its best
candidates per query; the tasks' short lists are then merged in a tree, so no task ever holds
all scores or all lists of a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.corpus import read_corpus, stored
from linkrank.session import new_work_dir

LONG = np.iinfo(np.int64)
ROWS_AT_ONCE = 256
TOPS = "query_id long, mark long, part long, top array<struct<loss: long, vec_id: long>>"


def scaled(vector: Column, scale: int) -> Column:
    """Each component as floor(scale * x); NULL where the vector takes no part."""
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows, the short ones filled with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    components = vectors.flatten().to_numpy()
    out = np.zeros((len(vectors), lengths.max(initial=0)), components.dtype)
    out[np.arange(out.shape[1]) < lengths[:, None]] = components
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; those beyond 64 bits stop at the limit."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    bound = width * float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0))
    for real, whole in ((np.float32, 2**24), (np.float64, 2**53)):
        if bound < whole:
            return (a.astype(real) @ b.T.astype(real)).astype(np.int64)
    exact = np.clip(a.astype(object) @ b.T.astype(object), LONG.min, LONG.max) if width else np.zeros((len(a), len(b)))
    return exact.astype(np.int64)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores per row, ties to the earlier column."""
    n = scores.shape[1]
    if n > k:
        edge = np.partition(scores, n - k, axis=1)[:, n - k, None]
        above = scores > edge
        tied = scores == edge
        keep = above | (tied & (np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True)))
        columns = np.nonzero(keep)[1].reshape(-1, k)
    else:
        columns = np.broadcast_to(np.arange(n), scores.shape)
    order = np.argsort(~np.take_along_axis(scores, columns, axis=1), axis=1, kind="stable")
    return np.take_along_axis(columns, order, axis=1)


def _search(queries: Broadcast, k: int):
    """Compare a task's candidates with a group of queries and return its ``k`` best for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q_ids, q_marks, q_all = queries.value
        # per query the best so far: absent places last, then by loss, which is ~score, and id
        absent = np.ones((len(q_ids), k), bool)
        losses, ids = np.zeros((2, len(q_ids), k), np.int64)
        for batch in batches:
            batch = batch.sort_by("id")
            c_ids, c_marks = (batch.column(j).to_numpy() for j in range(2))
            c_all = _matrix(batch.column(2))
            for at in range(0, len(q_ids), ROWS_AT_ONCE):
                some = slice(at, at + ROWS_AT_ONCE)
                scores = _products(q_all[some], c_all)
                # one place more, for the query's own row
                best = _best(scores, k + 1)
                own = (c_ids[best] == q_ids[some, None]) & (c_marks[best] == q_marks[some, None])
                gone = np.hstack([absent[some], own])
                loss = np.hstack([losses[some], ~np.take_along_axis(scores, best, axis=1)])
                found = np.hstack([ids[some], c_ids[best]])
                order = np.lexsort((found, loss, gone))[:, :k]
                absent[some], losses[some], ids[some] = (np.take_along_axis(x, order, axis=1) for x in (gone, loss, found))
        part = TaskContext.get().partitionId()
        for at in range(0, len(q_ids), ROWS_AT_ONCE):
            some = slice(at, at + ROWS_AT_ONCE)
            held = ~absent[some]
            hits = pa.StructArray.from_arrays([pa.array(losses[some][held]), pa.array(ids[some][held])], ["loss", "vec_id"])
            tops = pa.ListArray.from_arrays(np.append(0, np.cumsum(held.sum(axis=1))).astype(np.int32), hits)
            columns = [pa.array(q_ids[some]), pa.array(q_marks[some]), pa.array(np.full(len(held), part, np.int64)), tops]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "mark", "part", "top"])

    return run


def _smallest_type(vectors: DataFrame) -> str:
    """The smallest integer type that holds every component."""
    ends = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, high = (x or 0 for x in ends)
    fits = (name for name, bits in (("tinyint", 7), ("smallint", 15), ("int", 31)) if -(1 << bits) <= low and high < 1 << bits)
    return next(fits, "bigint")


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = 64,
          group_queries: int = 16384, fan_in: int = 16) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer ranks if there
    are fewer candidates. Components count as floor(``scale`` * x). Equal scores rank by
    id. A row is no candidate for itself as a query. Vectors that are NULL or hold NULL or
    non-finite components take no part, nor do rows with a NULL id. Short vectors count as
    filled with zeros. Rows repeated with id and vector count once. Different vectors under
    one id are candidates and queries of their own, each query with its own ranks. Without
    queries or candidates the result is empty.

    About ``group_queries`` queries at a time are sent to every task, so only they and the
    short lists move, never the candidates. Each group's lists are written before the next
    one starts.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("given"))
        # the mark tells the vectors of one id apart
        rows = rows.where("id is not null").select("id", F.xxhash64("given").alias("mark"), scaled(F.col("given"), scale).alias("vector"))
        return rows.where("vector is not null")

    def distinct(rows: DataFrame) -> DataFrame:
        narrow = F.col("vector").cast(f"array<{_smallest_type(rows)}>")
        return stored(rows.withColumn("vector", narrow).dropDuplicates(["id", "mark"]))

    candidates, asked = distinct(usable(vectors)), distinct(usable(queries))
    groups = max(1, -(-asked.count() // group_queries))
    path = new_work_dir(spark, "nearest")
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("id", "mark"), F.lit(groups)) == group).toArrow().combine_chunks()
        ids, marks, held = (rows.column(j).combine_chunks() for j in range(3))
        sent = spark.sparkContext.broadcast((ids.to_numpy(), marks.to_numpy(), _matrix(held)))
        candidates.mapInArrow(_search(sent, k), TOPS).write.mode("append").parquet(path)
        sent.unpersist()

    tops, parts = spark.read.schema(TOPS).parquet(path), candidates.rdd.getNumPartitions()
    while True:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k)
        tops = tops.groupBy("query_id", "mark", F.floor(F.col("part") / fan_in).alias("part")).agg(merged.alias("top"))
        parts = -(-parts // fan_in)
        if parts <= 1:
            break
    ranked = tops.select("query_id", F.posexplode("top").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", F.bitwise_not("hit.loss").alias("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_corpus(spark, tables_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)
