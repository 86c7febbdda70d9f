"""Remove passages that repeat anywhere in a corpus, keeping their first occurrence.

A run of ``width`` words repeats if the same words also start at an earlier place. To find
such runs, the corpus's suffixes (the texts from each word on) are split by their prefixes
into groups that fit in memory, and every group builds its part of the suffix tree. Leaves
below one node of ``width`` words or more start with the same run. Runs that follow each
other in a document join into repeats of any length.

The prefixes vary in length. A suffix's prefix ends with its landmark: among the short word
sequences in its first ``width`` words, the one with the smallest hash. Suffixes go where
their landmark goes, so neighbours mostly go together and travel as one piece of text.
Where a landmark is so common that its group could outgrow a task, the prefix is the whole
run. Suffixes whose landmark occurs once in the corpus repeat nowhere and stay behind.

Tasks exchange packed arrays instead of one row a word, which keeps the shuffles small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import wordspans as W
from linkrank.llm.corpus import read_corpus, space_words
from linkrank.session import shuffle_partitions

#: Words in a landmark.
LANDMARK = 8
#: Landmarks that a task gathers before it sends them on.
GATHERED = 1 << 20
#: Stands for a NULL key, which sorts last.
NO_ID = np.iinfo(np.int64).max
#: Places of a second text under the same key start here, and so on.
VERSION = 40
#: Words on an edge of the suffix trees.
EDGE = 5
PACKED = "part int, settled boolean, n long, packed binary"
NAMES = ["part", "settled", "n", "packed"]
#: Packed rows that may also carry text.
PIECES = f"{PACKED}, size long, text binary"


def pack(*columns: np.ndarray) -> bytes:
    """64-bit columns of equal length, compressed; the first should rise slowly.

    The first column is stored as differences. The bytes of one place stand together, so
    the zeros of small numbers compress away.
    """
    first, *rest = (c.view(np.int64) for c in columns)
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8).T.tobytes() for c in (np.diff(first, prepend=0), *rest)]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def unpack(rows: pa.Table, columns: int) -> list[np.ndarray]:
    """The columns of all packed rows, one row's entries after the other's."""
    parts = [np.zeros((columns, 0), np.int64)]
    for n, data in zip(rows["n"].to_pylist(), rows["packed"].to_pylist()):
        raw = pa.decompress(data, decompressed_size=8 * n * columns, codec="zstd", asbytes=True)
        planes = np.frombuffer(raw, np.uint8).reshape(columns, 8, n).transpose(0, 2, 1)
        part = np.array(planes, order="C").view(np.int64)[:, :, 0]
        part[0] = np.cumsum(part[0])
        parts.append(part)
    return list(np.concatenate(parts, axis=1))


def dealt(part: np.ndarray, *columns: np.ndarray, settled: bool = False) -> pa.Table:
    """Entries as one packed row for each part, in the order of the first columns."""
    order = np.lexsort((*reversed(columns), part))
    parts, starts = np.unique(part[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    packed = [pack(*(c[order[a:b]] for c in columns)) for a, b in zip(starts, ends)]
    arrays = [pa.array(parts, pa.int32()), pa.array([settled] * len(parts), pa.bool_()), pa.array(ends[: len(parts)] - starts, pa.int64()), pa.array(packed, pa.binary())]
    return pa.table(arrays, names=NAMES)


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """An even deal of the keys, apart from the order of the keys themselves."""
    return W.mixed(keys.view(np.uint64) ^ np.uint64(0xA5A5A5A5)) % np.uint64(parts)


class Runs:
    """All runs of ``width`` words within single texts: text, first word and landmark."""

    def __init__(self, texts: list[bytes], width: int):
        data = b"\n".join(texts)
        starts, ends = W.word_spans(data)
        self.words, self.width = W.word_hashes(data, starts, ends), width
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        word_text = np.searchsorted(text_ends, starts, side="right")
        first_words = np.searchsorted(word_text, np.arange(len(texts)))
        n = max(len(starts) - width + 1, 0)
        self.whole = word_text[:n] == word_text[width - 1 :]
        self.at = np.flatnonzero(self.whole)
        self.text = word_text[self.at]
        text_starts = np.concatenate([[0], text_ends])[self.text]
        self.begin, self.end = starts[self.at] - text_starts, ends[self.at + width - 1] - text_starts
        self.place = self.at - first_words[self.text]
        self.word_text, self.short = word_text, W.window_hashes(self.words, LANDMARK)
        smallest = self.short[:n].copy()
        for k in range(1, width - LANDMARK + 1):
            np.minimum(smallest, self.short[k : k + n], out=smallest)
        self._smallest = smallest
        self.landmark = smallest[self.at].view(np.int64)

    def landmark_places(self) -> np.ndarray:
        """Words where the landmark of some run starts."""
        n, marked = len(self.whole), np.zeros(len(self.short), bool)
        for k in range(self.width - LANDMARK + 1):
            marked[k : k + n] |= self.whole & (self.short[k : k + n] == self._smallest)
        return np.flatnonzero(marked)

    def keys(self) -> np.ndarray:
        return W.window_hashes(self.words, self.width)[self.at].view(np.int64)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Which entries differ from the one before in some column; the first does."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _repeated(values: np.ndarray) -> np.ndarray:
    """For sorted values, which of them equal a neighbour."""
    same = np.append(~_changes(values), False)
    return same[1:] | same[:-1]


def _send_landmarks(width: int, parts: int):
    """How often each landmark occurs in the texts of each part."""

    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
        home, mark = map(np.concatenate, zip(*held))
        order = np.lexsort((mark, home))
        home, mark = home[order], mark[order]
        heads = np.flatnonzero(_changes(home, mark))
        return dealt(part_of(mark[heads], parts), home[heads], mark[heads], np.diff(heads, append=len(home)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            homes = part_of(batch["id"].to_numpy(), parts).astype(np.int64)
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            for piece in W.in_pieces(texts):
                runs = Runs(texts[piece], width)
                at = runs.landmark_places()
                held.append((homes[piece][runs.word_text[at]], runs.short[at].view(np.int64)))
            if sum(len(x[0]) for x in held) >= GATHERED:
                yield from counted(held).to_batches()
                held.clear()
        if held:
            yield from counted(held).to_batches()

    return run


def _repeated_landmarks(crowd: int):
    """Landmarks that occur twice or more, back to the parts whose texts hold them.

    The second column says whether a landmark occurs more than ``crowd`` times.
    """

    def run(table: pa.Table) -> pa.Table:
        home, mark, count = unpack(table, 3)
        order = np.lexsort((home, mark))
        home, mark, count = home[order], mark[order], count[order]
        new = _changes(mark)
        total = np.add.reduceat(count, np.flatnonzero(new))[np.cumsum(new) - 1]
        again = (total > 1) & _changes(mark, home)
        return dealt(home[again], mark[again], (total[again] > crowd).astype(np.int64))

    return run


def tree_leaves(words: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share their first ``depth`` words with another one, and their tree nodes.

    ``starts`` says where in ``words`` each suffix starts. The tree grows from the root, one
    edge of EDGE words at a time; a suffix alone below a node repeats no further and leaves.
    Returns indexes into ``starts``, node by node, and the node of each.
    """
    edges = W.window_hashes(words, min(EDGE, depth))
    leaves, node = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in range(0, depth, EDGE):
        # the last edge may overlap the one above it
        edge = edges[starts[leaves] + max(0, min(at, depth - EDGE))]
        order = np.lexsort((edge, node))
        leaves, node = leaves[order], np.cumsum(_changes(node[order], edge[order]))
        shared = _repeated(node)
        leaves, node = leaves[shared], node[shared]
    return leaves, node


def later_suffixes(words: np.ndarray, starts: np.ndarray, doc: np.ndarray, place: np.ndarray, depth: int) -> np.ndarray:
    """Which suffixes start with ``depth`` words that also start earlier among them."""
    leaves, node = tree_leaves(words, starts, depth)
    order = np.lexsort((place[leaves], doc[leaves], node))
    later = np.zeros(len(starts), bool)
    later[leaves[order[~_changes(node[order])]]] = True
    return later


def _versions(ids: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Number of each text among the different texts of its key, from 0."""
    versions = np.zeros(len(ids), np.int64)
    order = np.argsort(ids, kind="stable")
    several = order[_repeated(ids[order])]
    under: dict[int, set[bytes]] = {}
    for i in several.tolist():
        under.setdefault(int(ids[i]), set()).add(texts[i])
    for i in several.tolist():
        versions[i] = sorted(under[int(ids[i])]).index(texts[i])
    return versions


def _texts(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    texts = [pa.decompress(z, decompressed_size=n, codec="zstd", asbytes=True) if n else b"" for z, n in zip(table["packed"].to_pylist(), table["n"].to_pylist())]
    return table["id"].to_numpy(), texts


def _with_text(rows: pa.Table, sizes: list[int] | None = None, texts: list[bytes] | None = None) -> pa.Table:
    """Packed rows in the columns of PIECES."""
    rows = rows.append_column("size", pa.array(sizes or [None] * len(rows), pa.int64()))
    return rows.append_column("text", pa.array(texts or [None] * len(rows), pa.binary()))


def _send_suffixes(width: int, parts: int):
    """Suffixes with a repeated landmark. Those that repeat within the part are settled here."""

    def held_suffixes(texts: list[bytes], marks: np.ndarray, crowded: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        n_words = 0
        for piece in W.in_pieces(texts):
            runs = Runs(texts[piece], width)
            may = np.isin(runs.landmark, marks)
            at, landmark = runs.at[may], runs.landmark[may]
            target = part_of(landmark, parts)
            if len(crowded):
                target = np.where(np.isin(landmark, crowded), part_of(runs.keys()[may], parts), target)
            depth = np.zeros(len(runs.words) + 1, np.int64)
            np.add.at(depth, at, 1)
            np.add.at(depth, at + width, -1)
            used = np.cumsum(depth)[:-1] > 0
            starts = np.cumsum(used)[at] - 1 + n_words
            n_words += int(used.sum())
            small = (x.astype(np.int32) for x in (runs.text[may] + piece.start, runs.place[may], runs.begin[may], runs.end[may], target))
            yield runs.words[used], starts, *small

    def run(texts: pa.Table, landmarks: pa.Table) -> pa.Table:
        marks, crowd = unpack(landmarks, 2)
        ids, texts = _texts(texts)
        numbers = _versions(ids, texts)
        once = {(i, v): k for k, (i, v) in enumerate(zip(ids.tolist(), numbers.tolist()))}
        chosen = sorted(once.values())
        ids, numbers, texts = ids[chosen], numbers[chosen], [texts[k] for k in chosen]
        held = list(held_suffixes(texts, marks, marks[crowd > 0])) if len(marks) else []
        if not held:
            return _with_text(dealt(*[np.zeros(0, np.int64)] * 3))
        words, starts, text, place, begin, end, target = map(np.concatenate, zip(*held))
        held.clear()
        doc, place = ids[text], place + (numbers[text] << VERSION)
        later = later_suffixes(words, starts, doc, place, width)
        settled = dealt(part_of(doc[later], parts), doc[later], place[later], settled=True)

        # neighbours with one target leave as one piece of text
        text, doc, place, begin, end, target = (x[~later] for x in (text, doc, place, begin, end, target))
        heads = np.flatnonzero(_changes(text, place - np.arange(len(place)), target))
        n = np.diff(heads, append=len(text))
        order = np.argsort(target[heads], kind="stable")
        heads, n = heads[order], n[order]
        own, cuts = target[heads], zip(text[heads].tolist(), begin[heads].tolist(), end[heads + n - 1].tolist())
        pieces = [texts[t][a:b] for t, a, b in cuts]
        firsts = np.flatnonzero(_changes(own)).tolist()
        spans = [slice(a, b) for a, b in zip(firsts, [*firsts[1:], len(own)])]
        joined = [b" ".join(pieces[x]) for x in spans]
        packed = [pack(doc[heads[x]], place[heads[x]], n[x]) for x in spans]
        columns = [own[firsts], [False] * len(spans), [x.stop - x.start for x in spans], packed]
        rows = pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.bool_(), pa.int64(), pa.binary()))], names=NAMES)
        texts = [pa.compress(t, codec="zstd", asbytes=True) for t in joined]
        return pa.concat_tables([_with_text(rows, [len(t) for t in joined], texts), _with_text(settled)])

    return run


def _later_runs(width: int, parts: int):
    """Every run that has an equal one earlier, sent to the part of its text."""

    def words_of(text: bytes) -> np.ndarray:
        return W.word_hashes(text, *W.word_spans(text))

    def run(table: pa.Table) -> pa.Table:
        settled, sent = table.filter(table["settled"]).select(NAMES), table.filter(pc.invert(table["settled"]))
        if not len(sent):
            return settled
        doc, place, n = unpack(sent, 3)
        texts = zip(sent["text"].to_pylist(), sent["size"].to_pylist())
        words = np.concatenate([words_of(pa.decompress(t, decompressed_size=size, codec="zstd", asbytes=True)) for t, size in texts])
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        starts = np.repeat(np.cumsum(n + width - 1) - (n + width - 1), n) + nth
        doc, place = np.repeat(doc, n), np.repeat(place, n) + nth
        later = later_suffixes(words, starts, doc, place, width)
        return pa.concat_tables([settled, dealt(part_of(doc[later], parts), doc[later], place[later], settled=True)])

    return run


def _cut(text: bytes, places: np.ndarray, width: int) -> tuple[bytes, int, int]:
    """The text without the words of the runs at ``places``; its words and those removed."""
    starts, ends = W.word_spans(text)
    n = len(starts)
    if not len(places):
        return text, n, 0
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, places, 1)
    np.add.at(depth, places + width, -1)
    gone = np.concatenate([[False], np.cumsum(depth)[:n] > 0, [False]])
    begins, stops = np.flatnonzero(gone[1:] & ~gone[:-1]), np.flatnonzero(~gone[1:] & gone[:-1])
    kept, at, edges = [], 0, np.append(starts, len(text))
    for a, b in zip(begins.tolist(), stops.tolist()):
        kept.append(text[at : edges[a]])
        at = int(edges[b])
    return b"".join([*kept, text[at:]]), n, int(gone.sum())


def _remove(width: int, text_column: str):
    def run(rows: pa.Table, later: pa.Table) -> pa.Table:
        doc, place = unpack(later, 2)
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        ids, texts = _texts(rows)
        numbers, out = _versions(ids, texts), []
        for i, v, text in zip(ids.tolist(), numbers.tolist(), texts):
            own = place[slice(*np.searchsorted(doc, [i, i + 1]))] if i < NO_ID else place[np.searchsorted(doc, i) :]
            out.append(_cut(text, own[own >> VERSION == v] & ((1 << VERSION) - 1), width))
        shortened, n_words, n_removed = zip(*out) if out else ([], [], [])
        missing = rows["missing"].to_pylist()
        shortened = [None if m else t.decode("utf-8", "replace") for m, t in zip(missing, shortened)]
        return pa.table([rows["row"], pa.array(shortened, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], names=["document", text_column, "n_words", "n_removed"])

    return run


def _compressed(parts: int):
    """Texts ready to travel: compressed, and with the part that their key belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"].cast(pa.large_binary()).to_pylist()]
            packed = pa.array([pa.compress(t, codec="zstd", asbytes=True) for t in texts], pa.binary())
            part = pa.array(part_of(batch["id"].to_numpy(), parts).astype(np.int32))
            arrays = [part, batch["id"], batch["row"], batch["text"].is_null(), pa.array(map(len, texts), pa.int64()), packed]
            yield pa.RecordBatch.from_arrays(arrays, names=["part", "id", "row", "missing", "n", "packed"])

    return run


def part_count(docs: DataFrame, text: str, part_bytes: int) -> int:
    """Groups of about ``part_bytes`` of text each, and enough of them to keep all tasks busy."""
    size = docs.agg(F.sum(F.octet_length(f"`{text}`"))).first()[0] or 0
    return max(2 * shuffle_partitions(docs.sparkSession), -(-size // part_bytes))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 20, crowd: int = 1 << 16,
                   part_bytes: int = 1 << 27) -> DataFrame:
    """Cut every run of ``width`` words that also starts earlier; one output row per input row.

    Earlier means under a smaller key, or further up in the same text. All runs are judged
    on the input, not on what is left. Returns ``document`` (the other input columns as a
    struct), the shortened ``text`` with its spacing, ``n_words`` and ``n_removed``.
    ``width`` is 8 or more. Suffixes whose landmark occurs more than ``crowd`` times are split
    by their whole first run, which bounds the groups and changes no result. Texts and
    suffixes are worked on in groups that each stand for about ``part_bytes`` of the input.

    NULL texts stay NULL and have no words. NULL keys sort last, as one key. Rows repeated
    with key and text are one document; different texts under one key are ordered by text.
    """
    parts = part_count(docs, text, part_bytes)
    others = [F.col(f"`{c}`") for c in docs.columns if c != text] or [F.lit(None).cast("int").alias("none")]
    rows = docs.select(F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(NO_ID)).alias("id"), F.struct(*others).alias("row"), F.col(f"`{text}`").alias("text"))
    row_type = rows.schema["row"].dataType.simpleString()

    filled = rows.select("id", F.coalesce("text", F.lit("")).alias("text"))
    landmarks = filled.mapInArrow(_send_landmarks(width, parts), PACKED).groupBy("part").applyInArrow(_repeated_landmarks(crowd), PACKED)
    packed = lambda r: r.mapInArrow(_compressed(parts), f"part int, id long, row {r.schema['row'].dataType.simpleString()}, missing boolean, n long, packed binary").groupBy("part")
    slim = rows.select("id", F.struct(F.lit(0).alias("none")).alias("row"), "text")
    suffixes = packed(slim).cogroup(landmarks.groupBy("part")).applyInArrow(_send_suffixes(width, parts), PIECES)
    later = suffixes.groupBy("part").applyInArrow(_later_runs(width, parts), PACKED)
    return packed(rows).cogroup(later.groupBy("part")).applyInArrow(_remove(width, text), f"document {row_type}, `{text}` string, n_words long, n_removed long")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without their repeated passages, in the input's columns.

    Documents of which nothing is left are dropped. A column ``n_chars``, if present, is
    brought up to date.
    """
    cut = remove_repeats(docs, key, text).where("n_words = 0 or n_removed < n_words")
    new = {text: F.col(text), "n_chars": F.length(text).cast("long")}
    return cut.select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that repeated passages of 20 words and more take from every document."""
    cut = remove_repeats(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.sha2(F.array_join(space_words(F.col("text")), " "), 256)
    return cut.select("document.doc_id", "n_words", "n_removed", F.coalesce(kept, F.sha2(F.lit(""), 256)).alias("kept_sha256"))
