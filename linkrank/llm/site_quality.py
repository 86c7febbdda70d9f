"""Judge documents by their own text and by the company they keep.

A classifier reads each text; hosts and their sections add what their other documents
suggest. A host with few documents says little, so every rate is shrunk toward the level
above it: sections toward their host, hosts toward the whole corpus. How strongly follows
from how much the sites really differ (empirical Bayes).
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.corpus import read_corpus, stored

#: Everything that separates words: ASCII other than digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FEATURES = ("marked", "symbols", "capitals", "repeats", "word_length", "words")


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _worded(rows: DataFrame) -> DataFrame:
    """Add ``_words``: the words of the lower-case text without punctuation."""
    body = F.coalesce("_text", F.lit(""))
    return rows.withColumn("_words", F.array_remove(F.split(F.lower(body), SEPARATORS), ""))


def marker_words(labelled: DataFrame, most: int = 1000, min_share: float = 0.005, min_ratio: float = 4.0) -> list[str]:
    """Words that betray poor documents: far more frequent in them than in good ones.

    A word's ratio uses its document counts with half a document added to either side. It
    must stand in ``min_share`` of the poor documents, and in three at least. The
    ``most`` words of highest weight are returned, which bounds what is sent to the tasks.
    """
    totals = labelled.agg(F.sum("good"), F.count("*")).first()
    good, poor = totals[0] or 0, totals[1] - (totals[0] or 0)
    words = _worded(labelled).select("good", F.explode(F.array_distinct("_words")).alias("word"))
    counts = words.groupBy("word").agg(F.sum("good").alias("g"), F.sum(1 - F.col("good")).alias("p"))
    ratio = (F.col("p") + 0.5) / (poor + 1) / ((F.col("g") + 0.5) / (good + 1))
    marked = counts.withColumn("ratio", ratio).where((F.col("p") >= max(3, min_share * poor)) & (F.col("ratio") >= min_ratio))
    return [r["word"] for r in marked.orderBy(F.desc(F.col("p") * F.log("ratio")), "word").limit(most).collect()]


def with_features(rows: DataFrame, markers: list[str]) -> DataFrame:
    """Add the classifier's FEATURES, all finite for any text."""
    rows = _worded(rows)
    n, chars = F.greatest(F.size("_words"), F.lit(1)), F.greatest(F.length("_text"), F.lit(1))
    marked = F.size(F.filter("_words", lambda w: w.isin(markers))) if markers else F.lit(0)
    return rows.withColumns(
        {
            "marked": F.log1p(marked),
            "symbols": F.coalesce(F.regexp_count("_text", F.lit(r"[#*$%&|<>!]")) / chars, F.lit(0.0)),
            "capitals": F.coalesce(F.regexp_count("_text", F.lit(r"[A-Z]")) / chars, F.lit(0.0)),
            "repeats": 1 - F.size(F.array_distinct("_words")) / n,
            "word_length": F.log1p(F.length(F.array_join("_words", "")) / n),
            "words": F.log1p(F.size("_words")),
        }
    ).drop("_words")


def fit_evidence(labelled: DataFrame) -> tuple[list[str], dict[str, float], float]:
    """Marker words, feature weights and intercept of the document classifier.

    ``labelled`` has ``_text`` and ``good`` (0 or 1). With one class only, every document
    gets that class's smoothed rate.
    """
    labelled = stored(labelled)
    good, n = labelled.agg(F.coalesce(F.sum("good"), F.lit(0)), F.count("*")).first()
    if good in (0, n):
        return [], dict.fromkeys(FEATURES, 0.0), math.log((good + 1) / (n - good + 1))
    markers = marker_words(labelled)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_features(labelled, markers))
    rows = stored(rows.select("features", F.col("good").cast("double").alias("label")))
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(rows)
    return markers, dict(zip(FEATURES, model.coefficients.tolist())), model.intercept


def _strength(rates: DataFrame, prior: Column) -> float:
    """How many documents the level above counts for, by the method of moments.

    ``rates`` has the documents ``n`` and their summed probability ``good`` per site. The
    sites' spread beyond what chance explains is their real difference.
    """
    mean, chance = F.col("good") / F.col("n"), prior * (1 - prior)
    found = rates.agg(F.avg(chance).alias("chance"), F.sum(F.col("n") * (mean - prior) ** 2 - chance).alias("real"), F.sum("n").alias("n")).first()
    if not found["n"] or found["real"] <= 0:
        return 1e4
    return min(1e4, max(1.0, found["chance"] / (found["real"] / found["n"])))


def judge_by_site(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                  path: str = "lang", most_labelled: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """Probability that each document is good; one output row per input row.

    Returns ``key``, ``evidence`` (log-odds from the text alone), ``host_rate`` and
    ``path_rate`` (shrunk shares of good documents on the host and in its section),
    ``quality`` and ``kept``.

    ``labels`` has ``quality`` and ``toxic``; a document is good if it has quality and is
    not toxic. The classifier learns from ``most_labelled`` labelled documents at most,
    chosen by a hash; all other figures come from all documents. A NULL host or path is a
    site of its own, and a NULL text counts as empty. Labels with NULLs are left out.
    Repeated rows are judged alike. A document's own evidence is taken out of its section's rate.
    """
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")
    chosen = labels.select(F.col(f"`{key}`").alias("_k"), good.alias("good")).dropna().dropDuplicates(["_k"])
    chosen = chosen.orderBy(F.xxhash64("_k"), "_k").limit(most_labelled)
    texts = docs.select(F.col(f"`{key}`").alias("_k"), F.col(f"`{text}`").alias("_text"))
    markers, weights, intercept = fit_evidence(texts.join(F.broadcast(chosen), "_k").select("_text", "good"))

    site = lambda c: F.coalesce(F.concat(F.lit("="), F.col(f"`{c}`").cast("string")), F.lit(""))
    rows = docs.select(F.col(f"`{key}`").alias(key), site(host).alias("_host"), site(path).alias("_path"), F.col(f"`{text}`").alias("_text"))
    rows = with_features(rows, markers)
    evidence = sum((F.col(f) * w for f, w in weights.items()), F.lit(intercept))
    rows = stored(rows.select(key, "_host", "_path", evidence.alias("evidence")).withColumn("p", 1 / (1 + F.exp(-F.col("evidence")))))

    paths = stored(rows.groupBy("_host", "_path").agg(F.count("*").alias("n"), F.sum("p").alias("good")))
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = F.lit(0.5 if total is None else total)
    shrunk = lambda good, n, prior, m: (good + m * prior) / (n + m)
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    hosts = hosts.select("_host", shrunk(F.col("good"), F.col("n"), overall, _strength(hosts, overall)).alias("host_rate"))
    paths = stored(paths.join(hosts, "_host"))
    m = _strength(paths, F.col("host_rate"))

    rows = rows.join(paths, ["_host", "_path"])
    others = shrunk(F.col("good") - F.col("p"), F.col("n") - 1, F.col("host_rate"), m)
    log_odds = F.col("evidence") - _logit(overall) + _logit(others)
    rows = rows.withColumn("path_rate", others).withColumn("quality", 1 / (1 + F.exp(-log_odds)))
    return rows.select(key, "evidence", "host_rate", "path_rate", "quality", (F.col("quality") >= threshold).alias("kept"))


def document_site_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document. Sources are the hosts, and their languages the sections."""
    return judge_by_site(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))
