"""Rearrange texts for fill-in-the-middle training.

A text is cut into prefix, middle and suffix at unit boundaries, and the middle moves to
the end, so that a model learns to write what fits between two given parts. All texts of a
piece share one wavelet matrix over the classes of their bytes. Rank queries on it count
units and characters up to any place, and bisection on the same ranks finds the place
where a given unit starts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.corpus import read_corpus
from linkrank.llm.wordspans import in_pieces

#: Classes of UTF-8 bytes: later bytes of a character, letters within a word, letters that
#: begin a word, and first bytes of all other characters.
CONTINUED, WITHIN_WORD, WORD_START, OTHER = range(4)
#: A unit is a word of ASCII letters or any other single character.
UNIT_STARTS = (WORD_START, OTHER)
MARKERS = ("<P>", "<S>", "<M>")


class RankedBits:
    """Bits with the number of ones before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Ones before each position in ``end``."""
        word = end >> 6
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A sequence of two-bit classes that counts any class up to any position in constant time.

    The first level holds the high bits in order. The second holds the low bits, those with
    high bit 0 before those with high bit 1.
    """

    def __init__(self, classes: np.ndarray):
        high = classes > 1
        self.levels = RankedBits(high), RankedBits(np.concatenate([classes[~high], classes[high]]) & 1)
        self.zeros = int(np.count_nonzero(~high))

    def rank(self, symbol: int, end: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each position in ``end``."""
        ones = self.levels[0].ones(end)
        first, last = (self.zeros, self.zeros + ones) if symbol > 1 else (0, end - ones)
        set_bits = self.levels[1].ones(last) - self.levels[1].ones(np.array(first))
        return set_bits if symbol & 1 else last - first - set_bits


def byte_classes(data: np.ndarray) -> np.ndarray:
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    return np.select([(data & 0xC0) == 0x80, starts, letter], [CONTINUED, WORD_START, WITHIN_WORD], OTHER).astype(np.uint8)


class UnitIndex:
    """Counts units and characters of texts that stand one after another."""

    def __init__(self, texts: list[bytes]):
        data = b"\n".join([*texts, b""])
        self.ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        self.starts = self.ends - [len(t) for t in texts]
        self.matrix = WaveletMatrix(byte_classes(np.frombuffer(data, np.uint8)))
        self.units = self.units_before(self.ends) - self.units_before(self.starts)

    def units_before(self, place: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(c, place) for c in UNIT_STARTS)

    def characters(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return end - start - self.matrix.rank(CONTINUED, end) + self.matrix.rank(CONTINUED, start)

    def place_after(self, units: np.ndarray) -> np.ndarray:
        """Where the first ``units`` units of each text end, by bisection on the ranks."""
        low, high = self.starts.copy(), self.ends.copy()
        wanted = self.units_before(self.starts) + units
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.units_before(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Cut and rearrange every text; one output row per input row.

    Returns ``key``, ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` (code points)
    and ``output``. Both cuts, the choice of texts (``percent`` of them) and their order come
    from a hash of ``seed`` and the key, so reruns agree. Forms are ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) and ``plain``, the text as it is, without cuts.

    An empty or NULL text stays plain, as does one that holds a marker, which could not be
    told from those added. Rows with a NULL key share one draw, as do rows that repeat a key.
    An empty table gives no rows. Other columns are not read.
    """
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in MARKERS)
    marked = re.compile(b"|".join(re.escape(m.encode()) for m in MARKERS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1)]
            names = batch.column(2).to_pylist()
            for piece in in_pieces(texts):
                index, part = UnitIndex(texts[piece]), texts[piece]
                draws = np.array([unpack(">4I", sha256(f"{seed}:{name}".encode()).digest()[:16]) for name in names[piece]], np.int64)
                cuts = np.sort(draws[:, :2] % (index.units[:, None] + 1), axis=1)
                first, second = index.place_after(cuts[:, 0]), index.place_after(cuts[:, 1])
                moved = (index.units > 0) & (draws[:, 2] % 100 < percent) & np.array([not marked.search(t) for t in part])
                forms = np.where(moved, np.where(draws[:, 3] % 100 < suffix_first_percent, "spm", "psm"), "plain").tolist()
                outputs = []
                for body, form, a, b in zip(part, forms, (first - index.starts).tolist(), (second - index.starts).tolist()):
                    prefix, suffix = prefix_mark + body[:a], suffix_mark + body[b:]
                    given = prefix + suffix if form == "psm" else suffix + prefix
                    outputs.append(body if form == "plain" else given + middle_mark + body[a:b])
                sizes = [index.characters(index.starts, first), index.characters(first, second)]
                columns = [
                    batch.column(0)[piece],
                    pa.array(index.units, pa.int64()),
                    pa.array(forms, pa.string()),
                    *[pa.array(size, pa.int64(), mask=~moved) for size in sizes],
                    pa.array(outputs, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "n_units", "form", "prefix_chars", "middle_chars", "output"])

    name = F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").cast("binary").alias("text"), name.alias("name"))
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, n_units long, form string, prefix_chars long, middle_chars long, output binary"
    return rows.mapInArrow(run, schema).withColumn("output", F.col("output").cast("string"))


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in MARKERS))
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    whole = {name: F.concat(*[F.get(parts, k) for k in places]) for name, places in in_order.items()}
    return F.when(form == "psm", whole["psm"]).when(form == "spm", whole["spm"]).otherwise(output)


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts of every document, with digests of the rearranged text and of the text rebuilt from it."""
    return fill_in_middle(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"),
    )
