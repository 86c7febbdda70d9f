"""Shared fixtures: one local Spark session, table folders and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from linkrank.sources.tables import SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("linkrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is None else "", x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel=1e-9, ordered=False):
    """Compare two bags of rows, floats within a relative tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for x, y in zip(a, e):
        assert _close(x, y, rel), f"rows differ:\n  spark:  {x}\n  duckdb: {y}"


def compare_with_sql(spark_df, tables_dir: str, sql: str, rel=1e-9, ordered=False):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    assert_same_rows(actual, expected, rel, ordered)
    return actual


def adjacency_df(spark, text: str):
    """Adjacency rows from compact text such as 'a:bc b:a' (one row per item, one-letter IDs)."""
    rows = []
    for i, item in enumerate(text.split(), 1):
        src, kids = item.split(":")
        rows.append(("g", i, src, list(kids)))
    return spark.createDataFrame(rows, "adj_file string, line_no bigint, urlid string, urlchildren array<string>")


def brute_force_ranks(rows, iterations, damping=0.85):
    """The ranking recurrence evaluated directly in Python over adjacency rows (src, children)."""
    edges = [(src, dst, len(kids)) for src, kids in rows if kids is not None for dst in kids]
    ranks = {}
    for s, d, _ in edges:
        ranks[s] = 1.0
        ranks[d] = 1.0
    for _ in range(iterations):
        nxt = {}
        for s, d, deg in edges:
            if s is not None and s in ranks:
                nxt[d] = nxt.get(d, 0.0) + ranks[s] / deg
        ranks = {v: 0.15 + damping * t for v, t in nxt.items()}
    return ranks


class conf_set:
    """Temporarily set session configuration values."""

    def __init__(self, spark, **values):
        self.spark = spark
        self.values = {k.replace("__", "."): str(v) for k, v in values.items()}

    def __enter__(self):
        self.old = {k: self.spark.conf.get(k, None) for k in self.values}
        for k, v in self.values.items():
            self.spark.conf.set(k, v)

    def __exit__(self, *exc):
        for k, v in self.old.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)
