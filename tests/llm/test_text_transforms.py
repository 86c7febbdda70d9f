"""Runs of repeated phrases and fill-in-the-middle texts against brute force."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm.fill_in_middle import MARKERS, UnitIndex, document_middles, fill_in_middle, restored_text
from linkrank.llm.periodic_runs import find_runs, periodic_runs, run_report

#: The last two columns clash with names that the operators compute themselves.
SCHEMA = "doc_id long, text string, runs string, output long"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: NULLs, blanks, loops, markers, several scripts, long and repeated ones."""
    texts = [None, "", " \n\t", "one", "a b c Éa\nx\nx", "spam " * 400, "la la la la la di " * 9, "naïve 日本語 text, twice. " * 6]
    texts += ["a <P> stays", "<S", "half <", "x" * 70_000, "".join(f"w{i * i % 100_003} " for i in range(40_000)), "\x1c\x85 a\x1cb " * 5]
    made = [(i, t, "r", 7) for i, t in enumerate(texts)]
    return [*made, made[6], (6, "another text under this key", None, None), (None, "to be or " * 5, None, None), (None, None, None, None)]


def runs_by_brute_force(words, min_length=6, min_exponent=4):
    """Longest stretches of equal words q apart, for every q; smaller periods come first."""
    found = {}
    for q in range(1, len(words) // min_exponent + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(min_length, min_exponent * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((*run, q) for run, q in found.items())


@pytest.mark.parametrize("least", [(6, 4), (2, 2), (3, 2), (10, 3)])
def test_runs_match_brute_force_on_few_words(least):
    draw = Random(7)
    for _ in range(300):
        words = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(60))]
        symbols = [0, *[w + 2 for w in words], 1]
        assert [(s - 1, n, q) for s, n, q in find_runs(np.array(symbols), *least)] == runs_by_brute_force(words, *least)


def test_periodic_runs_of_odd_rows(spark, rows):
    got = periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = []
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_brute_force(words) if len(words) < 10_000 else []  # the long text has none
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((key, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert sorted([(r.doc_id, r.n_words, list(map(tuple, r.runs)), r.collapsed_text) for r in got], key=str) == sorted(expected, key=str)


def test_longest_run_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "y " + "c " * 8 + "z", "", 1), (2, "no run here", "", 1)], SCHEMA)
    first, second = sorted(run_report(docs).collect())
    assert first[1:6] == (2, 1, 8, 2, 4000)
    assert first.runs_sha256 == sha256(b"1,8,2\n10,8,1\n").hexdigest()
    assert first.collapsed_sha256 == sha256(b"x a b y c z").hexdigest()
    assert second[1:7] == (0, None, None, None, None, sha256(b"").hexdigest())
    assert run_report(docs.limit(0)).count() == fill_in_middle(docs.limit(0)).count() == 0


def rearranged(key, text, seed=1):
    text, name = text or "", "" if key is None else key
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(sha256(f"{seed}:{name}".encode()).hexdigest()[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in MARKERS) or h[2] % 100 >= 90:
        return key, len(units), "plain", None, None, text
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return key, len(units), "spm" if h[3] % 100 < 20 else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_middles_match_brute_force_and_restore(spark, rows, seed):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = fill_in_middle(docs, seed=seed).withColumn("restored", restored_text("output", "form")).collect()
    assert sorted((tuple(r[:6]) for r in got), key=str) == sorted((rearranged(key, text, seed) for key, text, *_ in rows), key=str)
    assert sorted((r.doc_id or -1, r.restored) for r in got) == sorted((r[0] or -1, r[1] or "") for r in rows)


def test_units_are_counted_and_found_at_every_place():
    texts = ["", "ab, cd", "é", "日本 x", "a" * 100 + " " + "b" * 100]
    index = UnitIndex([t.encode() for t in texts])
    for k, text in enumerate(texts):
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        assert index.units[k] == len(units)
        for n in range(len(units) + 1):
            wanted = index.units.copy()
            wanted[k] = n
            assert index.place_after(wanted)[k] - index.starts[k] == len("".join(units[:n]).encode())


def test_documents_are_restored_exactly(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("restored_sha256"))
    got = document_middles(spark, odd).select("doc_id", "restored_sha256")
    assert got.exceptAll(docs).isEmpty() and docs.exceptAll(got).isEmpty()
