"""Stretches of a text that repeat one phrase over and over.

A run with period q shows up as a maximal pair: two suffixes, q words apart, that share
more than a multiple of q words and have different words before them. The pair's distance
and shared length give the run's start, length and period at once, so nothing has to be
extended word by word afterwards. Pairs are read off the tree of longest common prefixes,
from the deepest intervals up.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.wordspans import in_pieces

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def suffix_levels(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted suffixes, and their ranks by their first 1, 2, 4, 8, ... symbols.

    The last symbol must stand nowhere else. A suffix that is alone under its rank is in its
    final place, so every doubling sorts only those that still share theirs.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank, levels, at, key, width = np.zeros(n, np.int64), [], np.arange(n), symbols[order], 1
    while True:
        new = np.ones(len(at), bool)
        new[1:] = key[1:] != key[:-1]
        starts = np.flatnonzero(new)
        rank[order[at]] = np.repeat(at[starts], np.diff(starts, append=len(at)))
        levels.append(rank.astype(np.int32 if n < 1 << 31 else np.int64))
        shared = ~new
        shared[:-1] |= ~new[1:]
        at = at[shared]
        if not len(at):
            return order, levels
        suffixes = order[at]
        key = rank[suffixes] * (n + 1) + rank[suffixes + width]
        by_key = np.argsort(key, kind="stable")
        order[at], key, width = suffixes[by_key], key[by_key], 2 * width


def common_prefixes(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Number of symbols that suffixes ``a`` and ``b`` share, pair by pair."""
    shared = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        shared += (levels[k][a + shared] == levels[k][b + shared]) * (1 << k)
    return shared


def find_runs(symbols: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """All runs as sorted (start, length, period), from symbols between unique end marks.

    An interval of the tree holds its suffixes in text order, each classed by the word before
    it. When two intervals join, only neighbours of different classes can bound a run: a
    suffix between the two would give the run a shorter period. The smaller interval is
    inserted into the larger one, so no suffix moves more than a logarithmic number of times.
    """
    order, levels = suffix_levels(symbols)
    # the least that both suffixes of a pair share, whatever the period
    least = min(max(min_length - q, (min_exponent - 1) * q) for q in range(1, min_length + 1))
    rough = levels[min(least.bit_length(), len(levels)) - 1]
    close = np.flatnonzero(rough[order[1:]] == rough[order[:-1]])
    depth = np.zeros(len(order), np.int64)
    depth[close] = common_prefixes(order[close], order[close + 1], levels)
    depth[depth < least] = 0
    inside = depth > 0
    inside[1:] |= depth[:-1] > 0

    before, found, open_intervals = symbols, {}, []
    for suffix, next_depth in zip(order[inside].tolist(), depth[inside].tolist()):
        held = [suffix]
        while open_intervals and open_intervals[-1][1] > next_depth:
            other, shared = open_intervals.pop()
            few, many = (held, other) if len(held) < len(other) else (other, held)
            for x in few:
                k = bisect_left(many, x)
                for y in many[max(k - 1, 0) : k + 1]:
                    period = abs(x - y)
                    if (min_exponent - 1) * period <= shared and shared + period >= min_length and before[x - 1] != before[y - 1]:
                        run = (min(x, y), shared + period)
                        found[run] = min(period, found.get(run, period))
            if len(few) == 1:
                insort(many, few[0])
            else:
                many += few
                many.sort()
            held = many
        if next_depth:
            open_intervals.append((held, next_depth))
    return sorted((start, length, period) for (start, length), period in found.items())


def _runs_of_texts(texts: list[list[bytes]], min_length: int, min_exponent: int) -> list[list[tuple[int, int, int]]]:
    """Runs of each text; words are numbered anew for every text, so none reaches into another."""
    symbols, starts, used = [0], [], 1
    for words in texts:
        starts.append(len(symbols))
        ids: dict[bytes, int] = {}
        symbols += [ids.setdefault(word, used + len(ids)) for word in words]
        used += len(ids) + 1
        symbols.append(used - 1)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    found = find_runs(np.array(symbols, np.int64), min_length, min_exponent)
    owners = np.searchsorted(starts, [start for start, _, _ in found], "right") - 1
    for (start, length, period), owner in zip(found, owners.tolist()):
        runs[owner].append((start - starts[owner], length, period))
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: its first period stays."""
    if not runs:
        return words
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Runs of every text and the text with each run cut to its first period.

    Returns ``key``, ``n_words``, ``runs`` (start, length and period in words, in that order)
    and ``collapsed_text`` (the words left, joined by one space); one output row per input
    row. A run is a stretch with smallest period q of at least ``min_length`` words and
    ``min_exponent`` periods that no neighbouring word extends. Runs may overlap.

    A NULL or blank text has no words and no runs. Rows with a NULL key and repeated rows are
    treated like any other. An empty table gives no rows. Other columns are not read.
    """
    if min_length < 2 or min_exponent < 2:
        raise ValueError("a run has at least two words and two periods")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1)]
            for piece in in_pieces(texts):
                words = [t.split() for t in texts[piece]]  # bytes split at ASCII white space only
                runs = _runs_of_texts(words, min_length, min_exponent)
                rows = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
                columns = [
                    batch.column(0)[piece],
                    pa.array(map(len, words), pa.int64()),
                    pa.array(rows, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                    pa.array([b" ".join(collapse(w, r)) for w, r in zip(words, runs)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "n_words", "runs", "collapsed_text"])

    rows = docs.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").cast("binary").alias("text"))
    found = rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed_text binary")
    return found.withColumn("collapsed_text", F.col("collapsed_text").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and digests of all runs and of the collapsed text, for every document.

    Of runs of equal length, the first one counts, then the one with the shorter period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs).withColumn("_longest", longest)
    start, length, period = -F.col("_longest.col2"), F.col("_longest.length"), -F.col("_longest.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
