"""URL verdicts and exact look-ups in cascades of Bloom filters."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from linkrank.llm.url_filter import PAGE_VERDICTS_SQL, Cascade, judge_urls, page_verdicts

#: The last two columns clash with names that the operator computes itself.
SCHEMA = "page_id long, url string, rule string, host long"


def test_cascade_is_exact_for_every_key_it_was_built_for(spark):
    keys = spark.range(60_000).selectExpr("concat('site', id) as key")
    listed = keys.where("hash(key) % 3 = 0").unionByName(spark.createDataFrame([("elsewhere",), (None,)], "key string"))
    cascade = Cascade(listed, keys.unionByName(keys))
    assert len(cascade.levels) > 2
    wrong = keys.where(cascade.holds(F.col("key")) != F.expr("hash(key) % 3 = 0"))
    assert wrong.isEmpty()


def test_longest_rule_decides_and_lists_cover_subdomains(spark):
    urls = {
        None: ("", "", None, "allow"),
        "no scheme.org/x": ("", "", None, "allow"),
        "http://ORG/x": ("org", "/x", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://a.org?x/y": ("a.org", "", None, "allow"),
        "https://www.Bad.org/in/deep/a?b#c": ("www.bad.org", "/in/deep/a", "bad.org/in/", "block"),
        "https://notbad.org/in/": ("notbad.org", "/in/", "org/", "allow"),
        "x://y://z.org/1": ("y:", "//z.org/1", None, "allow"),
        "http://shop.listed.com/": ("shop.listed.com", "/", None, "block"),
        "http://listed.com": ("listed.com", "", None, "block"),
        "http://unlisted.com/": ("unlisted.com", "/", None, "allow"),
        "http://listed.com/both": ("listed.com", "/both", "listed.com/both", "block"),
        "http://" + "a." * 20_000 + "org/" + "é" * 20_000: ("a." * 20_000 + "org", "/" + "é" * 20_000, "org/", "allow"),
    }
    rows = [(i, url, "r", 1) for i, url in enumerate(urls)]
    pages = spark.createDataFrame([*rows, rows[2]], SCHEMA)
    listed = [("org/", "allow"), ("bad.org/in/", "block"), ("listed.com/both", "allow"), ("listed.com/both", "block"), (None, "block")]
    rules = spark.createDataFrame(listed, "key string, verdict string")
    sites = spark.createDataFrame([("listed.com",), (None,), ("listed.com",)], "key string")
    got = sorted((r.page.page_id, (r.host, r.path, r.rule, r.verdict)) for r in judge_urls(pages, rules, sites).collect())
    expected = list(enumerate(urls.values()))
    assert got == sorted([*expected, expected[2]])
    assert judge_urls(pages.limit(0), rules, sites).isEmpty()
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), sites.limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_page_verdicts_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{folder}/pages.parquet')")
    got = sorted(map(tuple, page_verdicts(spark, folder).collect()), key=str)
    assert got == sorted(con.execute(PAGE_VERDICTS_SQL).fetchall(), key=str)
