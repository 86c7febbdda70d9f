"""Pack tokenised documents into fixed-length training sequences.

Training wants sequences of one length and as few of them as possible. Pieces arrive one
after another and go to the open sequence that they fill best. Only a fixed number of
sequences is open at a time; the fullest closes when a new one is needed.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.corpus import read_corpus, stored

#: Punctuation that often closes a word, and the bytes of a token id.
CLOSING, ID_BYTES = ".,!?;:", 4
#: Python takes these for white space, but the tokenizer has ids for them.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
SPACE_BETWEEN = re.compile(rf"[^\S{NOT_SPACE}]+")
#: Characters that Python might put in lower case in another way than the tokenizer.
OTHER_CASE = re.compile("[^\x00-\xff\u2010-\u203a]")
#: Lower-case words that need no preparation before the vocabulary is applied.
LETTERS = re.compile("[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff]+")
PIECES = "piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, found when first asked for.

    The tokenizer sets runs of punctuation apart from letters and digits. So a word whose
    closing punctuation follows a plain letter or digit is put together from its stem and
    that punctuation. Words of plain letters go straight to the vocabulary, and all others
    through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, prepared = self.tokenizer.model, self.tokenizer.pre_tokenizer.pre_tokenize_str
        # the vocabulary spells letters beyond ASCII by their bytes
        self.spelling = {i: prepared(chr(i))[0][0] for i in range(0x80, 0x100) if LETTERS.fullmatch(chr(i))}

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(CLOSING)
        # other letters may end in a mark once normalised, which joins the punctuation
        if len(stem) < len(word) and "0" <= stem[-1:] <= "\xff" and stem[-1].isalnum():
            ids = self[stem] + self[word[len(stem) :]]
        elif LETTERS.fullmatch(word):
            ids = array("I", [token.id for token in self.model.tokenize(word.translate(self.spelling))]).tobytes()
        elif word.isascii() and word.isalpha():
            ids = self[word.lower()]
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit numbers, looked up word by word.

    The tokenizer never joins characters across white space, so a text's ids are those of
    its words in a row. It also lower-cases. Words are remembered, about ``remembered`` of
    them.
    """

    def __init__(self, path: str, remembered: int = 500_000):
        self.known, self.remembered = WordIds(path), remembered

    def encode(self, text: str) -> bytes:
        if len(self.known) > self.remembered:
            self.known.clear()
        if not OTHER_CASE.search(text):
            text = text.lower()
        words = text.split() if not any(c in text for c in NOT_SPACE) else [w for w in SPACE_BETWEEN.split(text) if w]
        return b"".join(map(self.known.__getitem__, words))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, key: str, text: str, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Each row's tokens and a closing ``end_id``, cut every ``length`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_tokenizer(tokenizer), array("I", [end_id]).tobytes()
        for batch in batches:
            rows, pieces = [], []
            for i, t in enumerate(batch.column(1)):
                ids = words.encode(t.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids) // ID_BYTES, length)):
                    part = ids[ID_BYTES * start : ID_BYTES * (start + length)]
                    rows.append(i)
                    pieces.append((piece, start, len(part) // ID_BYTES, zlib.crc32(part)))
            columns = zip(*pieces) if pieces else [[]] * 4
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))]
            yield pa.RecordBatch.from_arrays(arrays, names=[key, "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, {PIECES}")


class OpenBins:
    """At most ``most`` open sequences, found by free space in one step.

    Bit f of ``spaces`` says whether a sequence with f free places is open. The best fit
    for a piece is the lowest set bit from its length on, and the fullest is the lowest.
    """

    def __init__(self, length: int, most: int):
        self.most, self.free, self.spaces, self.open, self.made = most, [[] for _ in range(length + 1)], 0, 0, 0
        self.length = length

    def _take(self, space: int) -> int:
        bins = self.free[space]
        bin_id = bins.pop()
        if not bins:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return bin_id

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``size`` tokens."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            bin_id = self._take(space)
        else:
            if self.open == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, bin_id = self.length, self.made
            self.made += 1
        if left := space - size:
            self.free[left].append(bin_id)
            self.spaces |= 1 << left
            self.open += 1
        return bin_id, self.length - space


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = 2048,
                   end_id: int = 0, open_bins: int = 64, pieces_per_task: int = 32768) -> DataFrame:
    """Sequence and offset of every piece of every row.

    Returns ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Only rows longer than a sequence are cut. Tasks pack about
    ``pieces_per_task`` pieces each, whatever the size of the corpus, in an order shuffled by
    a checksum of their tokens. At most ``open_bins`` sequences are open in a task; the
    fullest closes when another is needed.

    A NULL or blank text is its closing token alone. Repeated rows are packed one by one.
    An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, key, text, tokenizer, length, end_id))
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))
    order = F.xxhash64(key, "piece", "ids_crc32")
    dealt = pieces.withColumn("task", F.pmod(order, F.lit(tasks)).cast("int"))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("ids_crc32", "ascending"), ("length", "ascending"), ("piece", "ascending"), (key, "ascending")])
        bins = OpenBins(length, open_bins)
        placed = np.array([bins.place(n) for n in table["length"].to_pylist()], np.int64).reshape(-1, 2)
        first = table["task"][0].as_py() << 32
        return table.drop(["task"]).append_column("sequence_id", pa.array(placed[:, 0] + first)).append_column("offset", pa.array(placed[:, 1]))

    kind = pieces.schema[key].dataType.simpleString()
    return dealt.groupBy("task").applyInArrow(run, f"`{key}` {kind}, {PIECES}, sequence_id long, offset long")


def word_tokenizer_path() -> str:
    """The word tokenizer among the files in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_corpus(spark, tables_dir, "documents"), word_tokenizer_path())
