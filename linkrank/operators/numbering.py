"""Short numbers for page IDs, so that long-running graph jobs move no strings.

A page's number is a 64-bit hash of its ID with the last bit cleared, which any task can
compute by itself. Among billions of pages a few share a hash. These are found once and all
but the first of each group get odd numbers, which no hash can have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: More pages than this that share a hash cannot come about by chance.
MAX_SHARED = 10_000


def id_hash(urlid: Column) -> Column:
    return F.xxhash64(urlid)


def _even(urlid: Column) -> Column:
    return F.when(urlid.isNotNull(), id_hash(urlid).bitwiseAND(F.lit(-2).cast("long")))


class PageNumbers:
    """Numbers for the distinct IDs in ``pages`` (column urlid); a NULL ID has a NULL number.

    ``table`` has one row per page, (number, urlid), and is stored in the shared checkpoint
    folder.
    """

    def __init__(self, pages: DataFrame):
        hashed = pages.select(_even(F.col("urlid")).alias("number"), "urlid").checkpoint()
        shared = hashed.groupBy("number").agg(F.count("*").alias("n")).where("n > 1").select("number")
        others = F.row_number().over(Window.partitionBy("number").orderBy("urlid"))
        shared = hashed.join(shared, "number").withColumn("_nth", others).where("_nth > 1").select("urlid")
        self.exceptions = {r["urlid"]: 2 * k + 1 for k, r in enumerate(shared.limit(MAX_SHARED + 1).collect())}
        if len(self.exceptions) > MAX_SHARED:
            raise ValueError("too many page IDs share a hash; were they made to?")
        self.table = hashed
        if self.exceptions:
            self.table = hashed.select(self.of(F.col("urlid")).alias("number"), "urlid")

    def of(self, urlid: Column) -> Column:
        """The number of a page, which must be one of those given at the start."""
        if not self.exceptions:
            return _even(urlid)
        own = F.create_map(*[F.lit(x) for pair in self.exceptions.items() for x in pair])
        return F.when(urlid.isNotNull(), F.coalesce(F.try_element_at(own, urlid), _even(urlid)))

    def named(self, rows: DataFrame, column: str = "urlid") -> DataFrame:
        """``rows`` with page IDs in place of the numbers in ``column``."""
        names = self.table.select(F.col("number").alias("_number"), F.col("urlid").alias("_name"))
        joined = rows.join(names, F.col(column).eqNullSafe(F.col("_number")))
        return joined.select(*[F.col("_name").alias(c) if c == column else F.col(c) for c in rows.columns])
