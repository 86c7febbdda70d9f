"""Find licence notices in texts with a positional index of rare licence words.

Most words of a notice are common; a few ("apache", "mit", "sublicense") give it away.
The index holds the rarest words of every notice together with their positions in it.
A text's occurrences of those words each vote for "this notice starts here"; a start with
enough votes counts once the notice's mandatory key phrase stands where it should.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.corpus import read_corpus, stored

#: Phrases that are counted wherever their words stand consecutively, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Standard notices of licences by label: the words of each and its mandatory key phrase.
NOTICES = {
    "apache-2.0": [
        ("licensed under the apache license version 2 0", "apache license version 2 0"),
        ("licenses this file to you under the apache license version 2 0", "apache license version 2 0"),
    ],
    "bsd": [
        (
            "redistribution and use in source and binary forms with or without modification are permitted",
            "source and binary forms",
        ),
        ("use of this source code is governed by a bsd style license", "governed by a bsd style license"),
        (
            "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
            "redistributions of source code must retain",
        ),
        ("bsd 2 clause license", "bsd 2 clause license"),
        ("bsd 3 clause license", "bsd 3 clause license"),
    ],
    "bsl-1.0": [("distributed under the boost software license version 1 0", "boost software license version 1 0")],
    "cc0-1.0": [("has waived all copyright and related or neighboring rights to", "waived all copyright and related")],
    "epl-1.0": [("made available under the terms of the eclipse public license v1 0", "eclipse public license v1 0")],
    "epl-2.0": [
        ("made available under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
        ("made available under the terms of the eclipse public license v 2 0", "eclipse public license v 2 0"),
    ],
    "isc": [
        (
            "permission to use copy modify and or distribute this software for any purpose with or without fee",
            "with or without fee",
        ),
        (
            "permission to use copy modify and distribute this software for any purpose with or without fee",
            "with or without fee",
        ),
    ],
    "mit": [("mit license", "mit license")],
    "mit-text": [
        (
            "permission is hereby granted free of charge to any person obtaining a copy of this software",
            "free of charge to any person",
        )
    ],
    "mpl-2.0": [
        (
            "this source code form is subject to the terms of the mozilla public license v 2 0",
            "mozilla public license",
        )
    ],
    "unlicense": [("this is free and unencumbered software released into the public domain", "free and unencumbered software")],
    "zlib": [
        (
            "this software is provided as is without any express or implied warranty in no event will the authors be held liable",
            "in no event will the authors be held liable",
        )
    ],
}

#: Creative Commons licences by label, by the short and the long form of their terms.
for _label, _short, _long in [
    ("cc-by-4.0", "by", "attribution"),
    ("cc-by-nc-4.0", "by nc", "attribution noncommercial"),
    ("cc-by-nc-nd-4.0", "by nc nd", "attribution noncommercial noderivatives"),
    ("cc-by-nc-sa-4.0", "by nc sa", "attribution noncommercial sharealike"),
    ("cc-by-nd-4.0", "by nd", "attribution noderivatives"),
    ("cc-by-sa-4.0", "by sa", "attribution sharealike"),
]:
    NOTICES[_label] = [
        (f"licensed under cc {_short} 4 0", f"cc {_short} 4 0"),
        (f"creative commons {_long} 4 0 international", f"creative commons {_long} 4 0"),
    ]

#: GNU licences by label, by name and version. Source files name the version after the
#: publisher, or before it where no later version is allowed.
for _label, _name, _version in [
    ("agpl-3.0", "gnu affero general public license", "3"),
    ("gpl-2.0", "gnu general public license", "2"),
    ("gpl-3.0", "gnu general public license", "3"),
    ("lgpl-2.0", "gnu library general public license", "2"),
    ("lgpl-2.1", "gnu lesser general public license", "2 1"),
    ("lgpl-3.0", "gnu lesser general public license", "3"),
]:
    _published = f"{_name} as published by the free software foundation"
    NOTICES[_label] = [
        (f"licensed under the {_name} version {_version}", f"{_name} version {_version}"),
        (f"under the terms of the {_published} either version {_version} of the license", f"{_published} either version {_version}"),
        (f"under the terms of the {_published} version {_version} of the license", f"{_published} version {_version}"),
        (f"under the terms of the {_name} version {_version} as published by the free software foundation", f"{_name} version {_version}"),
    ]

#: Older Creative Commons licences are named in full.
for _label, _terms in {"cc-by-3.0": "attribution", "cc-by-sa-3.0": "attribution sharealike", "cc-by-nc-sa-3.0": "attribution noncommercial sharealike"}.items():
    NOTICES[_label] = [(f"creative commons {_terms} 3 0 unported", f"{_terms} 3 0 unported")]

#: Source files may name their licence by a short identifier, which is mostly the label itself.
IDENTIFIERS = {label: [label] for label in NOTICES if label != "mit-text"} | {"bsd": ["bsd-2-clause", "bsd-3-clause"]}
for _label, _names in IDENTIFIERS.items():
    for _name in _names:
        _words = "license identifier " + _name.replace("-", " ").replace(".", " ")
        NOTICES[_label].append((f"spdx {_words}", _words))

#: Everything that separates words: ASCII other than digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A vote is one number: the notice's number, then the start position above this margin.
START_BITS, MARGIN = 40, 1 << 20


def licence_words() -> list[str]:
    phrases = [*PHRASES, *(words for notices in NOTICES.values() for words, _ in notices)]
    return sorted({w for phrase in phrases for w in phrase.split()})


def _hits(docs: DataFrame, text: Column) -> DataFrame:
    """Each row's word count and its licence words with their positions."""
    rows = docs.select(F.struct("*").alias("row"), F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER).alias("text"))
    rows = rows.select("row", F.array_remove(F.split("text", SEPARATORS), "").alias("words"))
    hit = F.transform("words", lambda w, i: F.when(w.isin(licence_words()), F.struct(w.alias("w"), i.alias("i"))))
    return rows.select("row", F.size("words").cast("long").alias("n_words"), F.array_compact(hit).alias("hits"))


def _idf(hits: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every licence word over all rows.

    At most one row per licence word reaches the driver.
    """
    words = hits.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["w"]))).alias("w"))
    n, found = hits.count(), {r["w"]: r["n"] for r in words.groupBy("w").agg(F.count("*").alias("n")).collect()}
    return {w: math.log((n + 1) / (found.get(w, 0) + 1)) for w in licence_words()}


def _phrase_starts(phrase: str) -> Column:
    """Positions in the text where the words of ``phrase`` stand consecutively.

    All its words are licence words, so consecutive words are neighbours among the hits.
    """
    first, *rest = phrase.split()

    def start(h: Column, j: Column) -> Column:
        whole = h["w"] == first
        for k, word in enumerate(rest, 1):
            after = F.get("hits", j + k)
            whole = whole & (after["w"] == word) & (after["i"] == h["i"] + k)
        return F.when(whole, h["i"])

    return F.array_compact(F.transform("hits", start))


def _vote(notice: int, start: Column) -> Column:
    return start.cast("long") + F.lit((notice << START_BITS) + MARGIN)


def _notice_starts(key: str, notices: list[tuple[int, int]]) -> Column:
    """Votes from the places of a key phrase for its notices, each with the words before it."""
    return F.flatten(F.transform(_phrase_starts(key), lambda i: F.array(*[_vote(k, i - at) for k, at in notices])))


def scan_licences(docs: DataFrame, text: str = "text", rare_words: int = 4, min_share: float = 0.75) -> DataFrame:
    """Licence phrases and notices of every row; one output row per input row.

    Returns ``document`` (the input row without its text, as a struct), ``n_words``,
    ``n_base`` (places of the plain phrases), ``first_word`` and ``last_word`` (their
    smallest and largest start, NULL without any), ``base_labels``, ``labels`` (with those
    of whole notices; both sorted and comma-joined, empty without any) and ``score``, the
    largest share of a verified notice's rare words found in place.

    ``rare_words`` words of highest inverse document frequency stand for each notice, and
    ``min_share`` of them must agree on its start. A NULL text counts as empty. Repeated
    rows are scanned alike, each on its own.
    """
    slim = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text] or [F.lit(None).alias("_none")]).alias("_d"), F.col(f"`{text}`").alias("_t"))
    hits = stored(_hits(slim, F.col("_t")).withColumn("row", F.col("row._d")))
    idf = _idf(hits)

    postings: dict[str, list[tuple[int, int]]] = {}
    labels, sizes, keys = [], [], {}
    for k, (label, words, key) in enumerate((label, *notice) for label, notices in NOTICES.items() for notice in notices):
        words, key_words = words.split(), key.split()
        rare = sorted(set(words), key=lambda w: (-idf[w], w))[:rare_words]
        places = [(w, p) for p, w in enumerate(words) if w in rare]
        for w, p in places:
            postings.setdefault(w, []).append((k, p))
        sizes.append(len(places))
        at = next(p for p in range(len(words)) if words[p : p + len(key_words)] == key_words)
        labels.append(label)
        keys.setdefault(key, []).append((k, at))

    def votes(h: Column) -> Column:
        cases = F
        for w, posting in postings.items():
            cases = cases.when(h["w"] == w, F.array(*[_vote(k, h["i"] - p) for k, p in posting]))
        return F.when(h["w"].isin(list(postings)), cases)

    found = hits.select(
        "row",
        "n_words",
        "hits",
        *[_phrase_starts(p).alias(label) for p, label in PHRASES.items()],
        F.sort_array(F.flatten(F.array_compact(F.transform("hits", votes)))).alias("votes"),
    )
    # votes are sorted, so equal ones stand together; the first of each run counts the run
    first = F.transform("votes", lambda v, j: F.when(~v.eqNullSafe(F.get("votes", j - 1)), j))
    found = found.withColumn("firsts", F.array_compact(first)).withColumn("n_votes", F.size("votes"))
    share = lambda j, end: (end - j) / F.get(F.array(*map(F.lit, sizes)), F.shiftright(F.get("votes", j), START_BITS).cast("int"))
    starts = F.transform("firsts", lambda j, m: F.struct(F.get("votes", j).alias("v"), share(j, F.coalesce(F.get("firsts", m + 1), F.col("n_votes"))).alias("s")))
    found = found.withColumn("starts", F.filter(starts, lambda x: x["s"] >= min_share))
    # few texts have a start with enough votes, so key phrases are looked up for those only
    verified = F.flatten(F.array(*[_notice_starts(key, notices) for key, notices in keys.items()]))
    sure = F.array_intersect(F.transform("starts", lambda x: x["v"]), verified)
    found = found.withColumn("sure", F.when(F.size("starts") > 0, sure).otherwise(F.array().cast("array<bigint>")))
    found = found.withColumn("scores", F.transform(F.filter("starts", lambda x: F.array_contains("sure", x["v"])), lambda x: x["s"]))

    base = F.concat(*PHRASES.values())
    base_labels = F.array_compact(F.array(*[F.when(F.size(label) > 0, F.lit(label)) for label in PHRASES.values()]))
    names = F.array(*map(F.lit, labels))
    notice_labels = F.transform("sure", lambda v: F.get(names, F.shiftright(v, START_BITS).cast("int")))
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return found.select(
        F.col("row").alias("document"),
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"),
        F.array_max(base).cast("long").alias("last_word"),
        joined(base_labels).alias("base_labels"),
        joined(F.concat(base_labels, notice_labels)).alias("labels"),
        F.coalesce(F.array_max("scores"), F.lit(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licences(docs).select("document.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
