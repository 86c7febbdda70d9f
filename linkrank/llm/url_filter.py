"""Allow or block pages by their URLs, with exact look-ups in Bloom filters.

One Bloom filter of listed keys also lets some others through. Since all keys that will be
looked up are known beforehand, those false positives can be listed too and put in a second
filter, what that one wrongly holds in a third, and so on until nothing is wrong. The
cascade then answers exactly for every page, and the pages are neither joined nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.corpus import read_corpus, stored
from linkrank.session import broadcast_limit_bytes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Listed keys for each 64-bit word of a filter, and bits that a key sets in its word.
KEYS_PER_WORD, BITS_PER_KEY = 4, 4

#: Rules as (site, start of the path, verdict). They hold for the site and its subdomains.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Words that give away advertising, gambling, pharmacy spam and adult sites by their names.
SPAM_WORDS = """
ad ads adult advert adverts bet bets betting casino casinos jackpot pharmacy pill pills poker porn roulette sex slots
spam tracker tracking viagra warez xxx
""".split()


def _place(key: Column, level: int, words: int) -> Column:
    """Which word of a filter a key belongs to."""
    return F.pmod(F.xxhash64(key, F.lit(level)), F.lit(words))


def _mask(key: Column, level: int) -> Column:
    """The bits that a key sets in its word."""
    draw, mask = F.xxhash64(F.lit(level), key), F.lit(0).cast("long")
    for k in range(BITS_PER_KEY):
        bit = F.shiftrightunsigned(draw, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


class BloomFilter:
    """One level of a cascade: a single row that Spark hands to every task."""

    def __init__(self, keys: DataFrame, level: int):
        spark, self.level = keys.sparkSession, level
        self.words = keys.count() // KEYS_PER_WORD + 1
        if 8 * self.words > broadcast_limit_bytes(spark):
            raise ValueError(f"a filter of {8 * self.words} bytes is above linkrank.broadcastLimitBytes")
        key, zero = F.col("key"), F.lit(0).cast("long").alias("bits")
        filled = keys.select(_place(key, level, self.words).alias("word"), _mask(key, level).alias("bits"))
        every = filled.unionByName(spark.range(self.words).select(F.col("id").alias("word"), zero))
        row = every.groupBy("word").agg(F.bit_or("bits").alias("bits")).agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
        self.bits = stored(row.select("words.bits"))

    def holds(self, key: Column) -> Column:
        """True for every key of the filter, and for a few others."""
        mask = _mask(key, self.level)
        return F.get(self.bits.scalar(), _place(key, self.level, self.words).cast("int")).bitwiseAND(mask) == mask


class Cascade:
    """Exact membership in ``listed`` for all keys of ``universe``, both tables of one column ``key``."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        listed = stored(listed.select("key").where("key is not null").distinct())
        self.levels = [BloomFilter(listed, 0)]
        through = universe.where(F.col("key").isNotNull() & self.levels[0].holds(F.col("key"))).distinct()
        inside, outside = listed, stored(through.join(listed, "key", "left_anti"))
        while not outside.isEmpty():
            self.levels.append(BloomFilter(outside, len(self.levels)))
            inside, outside = outside, stored(inside.where(self.levels[-1].holds(F.col("key"))))

    def holds(self, key: Column) -> Column:
        """Whether ``key`` is listed. Even levels hold listed keys, odd ones hold others."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for k, level in reversed(list(enumerate(self.levels))):
            answer = F.when(level.holds(key), answer).otherwise(k % 2 == 1)
        return F.when(key.isNotNull(), answer).otherwise(False)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both empty for a NULL or one without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _site(host: Column, labels: int) -> Column:
    """The last ``labels`` parts of a host, or NULL if it has fewer."""
    return F.when(F.regexp_count(host, F.lit(r"\.")) >= labels - 1, F.substring_index(host, ".", -labels))


def _shapes(listed: DataFrame) -> list[tuple[int, int]]:
    """Distinct (parts of the site, characters of the path) of listed keys, a few numbers."""
    site = F.substring_index("key", "/", 1)
    shape = (F.regexp_count(site, F.lit(r"\.")) + 1).alias("labels"), (F.length("key") - F.length(site)).alias("chars")
    rows = listed.where("key is not null").select(*shape).distinct().collect()
    return sorted((r["labels"], r["chars"]) for r in rows)


def _keys(shapes: list[tuple[int, int]], host: Column, path: Column) -> list[Column]:
    """What a page with this host and path must look up, one key for each shape or NULL."""
    return [F.when(F.length(path) >= chars, F.concat(_site(host, labels), F.substring(path, 1, chars))) for labels, chars in shapes]


def judge_urls(pages: DataFrame, rules: DataFrame, blocked_sites: DataFrame, url: str = "url") -> DataFrame:
    """Verdict on every page by its URL; one output row per input row.

    Returns ``page`` (the whole input row as a struct), ``host``, ``path``, ``rule`` and
    ``verdict``. ``rules`` has rows (``key``, ``verdict``), where a key is a site directly
    followed by the start of a path. A rule fits pages of its site and all subdomains whose
    path starts so. The longest one decides, of equally long ones that with the longer site.
    Where none fits, a page is blocked if its host is listed in ``blocked_sites`` (rows
    ``key``) or lies below a listed one, and allowed otherwise.

    A NULL URL, or one without ``://``, has an empty host and path, fits no rule and is
    allowed. Repeated rows are judged alike. Empty lists fit nothing; an empty table gives no
    rows. A key listed with both verdicts blocks. A filter may take
    ``linkrank.broadcastLimitBytes``, which is two bytes for each key; more raise an error.
    """
    pages = pages.select(F.struct("*").alias("page"))
    host, path = url_parts(F.col(f"page.`{url}`"))
    pages = pages.select("page", host.alias("host"), path.alias("path"))

    def cascade(listed: DataFrame) -> tuple[list[tuple[int, int]], list[Column], Cascade]:
        shapes = _shapes(listed)
        keys = _keys(shapes, F.col("host"), F.col("path"))
        looked_up = F.explode(F.array(*keys) if keys else F.array().cast("array<string>"))
        return shapes, keys, Cascade(listed, pages.select(looked_up.alias("key")))

    shapes, keys, fitting = cascade(rules)
    blocking = Cascade(rules.where("verdict = 'block'"), rules.select("key"))
    _, sites, listed = cascade(blocked_sites)
    fits = [F.when(fitting.holds(key), F.struct(F.length(key).alias("chars"), F.lit(labels).alias("labels"), key.alias("rule"))) for key, (labels, _) in zip(keys, shapes)]
    rule = F.array_max(F.array(*fits))["rule"] if fits else F.lit(None).cast("string")
    blocked = F.lit(False)
    for site in sites:
        blocked = blocked | listed.holds(site)
    judged = pages.select("*", rule.alias("rule"), blocked.alias("_blocked"))
    is_blocked = F.when(F.col("rule").isNull(), F.col("_blocked")).otherwise(blocking.holds(F.col("rule")))
    return judged.select("page", "host", "path", "rule", F.when(is_blocked, "block").otherwise("allow").alias("verdict"))


def spam_sites(pages: DataFrame, url: str = "url") -> DataFrame:
    """Sites of the pages with a spam word in their name, as rows (``key``).

    A part of the host counts if one of its pieces between hyphens is such a word. The site
    runs from the last such part to the end of the host, so its subdomains are covered.
    """
    host, _ = url_parts(F.col(f"`{url}`"))
    word = "|".join(SPAM_WORDS)
    named = F.regexp_extract("host", rf"^(?:.*\.)?((?:[^.]*-)?(?:{word})(?:-[^.]*)?\..+)$", 1)
    return pages.select(host.alias("host")).distinct().select(named.alias("key")).where("key <> ''").distinct()


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = read_corpus(spark, tables_dir, "pages")
    rules = spark.createDataFrame([(site + path, verdict) for site, path, verdict in RULES], "key string, verdict string")
    return judge_urls(pages, rules, spam_sites(pages)).select("page.page_id", "host", "path", "rule", "verdict")


_SPAM = "|".join(SPAM_WORDS)
PAGE_VERDICTS_SQL = f"""
WITH p AS (
  SELECT page_id, coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), '') AS h,
    coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
  FROM pages
), q AS (
  SELECT page_id, translate(h, '{UPPER}', '{LOWER}') AS host, path FROM p
), r(site, start, verdict) AS (VALUES {", ".join(map(str, RULES))}), fit AS (
  SELECT page_id, max_by(site || start, length(site || start)) AS rule, max_by(verdict, length(site || start)) AS verdict
  FROM q JOIN r ON (host = site OR ends_with(host, '.' || site)) AND starts_with(path, start) GROUP BY page_id
)
SELECT page_id, host, path, rule, CASE WHEN rule IS NOT NULL THEN fit.verdict
  WHEN regexp_matches(host, '(^|[.-])({_SPAM})(-[^.]*)?[.]') THEN 'block' ELSE 'allow' END AS verdict
FROM q LEFT JOIN fit USING (page_id)
"""
