"""Line-first quality rules: clean each text line by line, then judge what is left.

Web text mixes prose with menus and notices. Judging lines first saves a good article
from its page furniture: lines that break a rule are removed, and only a document that
loses too much of its text that way is rejected as a whole.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.corpus import SPACE_CHARS, read_corpus, space_words

#: Code points that close a sentence or clause, in all scripts. Thai and Lao write no such
#: marks, so their letters count too.
SENTENCE_END_POINTS = """
21 2E 3A-3B 3F 37E 387 589 5C3 61B 61D-61F 6D4 700-702 7F9 837 839 83D-83E 964-965 E01-E5B E81-EDF F0D-F12 104A-104B
1362 1364-1368 166E 1735-1736 17D4-17D6 1803 1809 1944-1945 1AA8-1AAB 1B5A-1B5B 1B5E-1B5F 1B7D-1B7E 1C3B-1C3C 1C7E-1C7F
2026 203C-203D 2047-2049 22EF 2E2E 2E3C 2E53-2E54 3002 A4FF A60E-A60F A6F3 A6F7 A876-A877 A8CE-A8CF A92F A9C8-A9C9
AA5D-AA5F AAF0-AAF1 ABEB FE52 FE54-FE57 FF01 FF0E FF1A-FF1B FF1F FF61 10A56-10A57 10F55-10F59 10F86-10F89 11047-11048
110BE-110C1 11141-11143 111C5-111C6 111CD 111DE-111DF 11238-11239 1123B-1123C 112A9 1144B-1144C 115C2-115C3 115C9-115D7
11641-11642 1173C-1173E 11944 11946 11A42-11A43 11A9B-11A9C 11C41-11C42 11EF7-11EF8 16A6E-16A6F 16AF5 16B37-16B38 16B44
16E98 1BC9F 1DA88
"""
SENTENCE_END = [chr(c) for r in SENTENCE_END_POINTS.split() for c in range(int(r.split("-")[0], 16), int(r.split("-")[-1], 16) + 1)]
#: What may follow the end of a sentence: closing quotes and brackets, spaces of any kind and
#: invisible marks. Some languages close a quotation with what opens it in others.
AFTER_END = SPACE_CHARS + "\x85\"'＂＇" + "".join(
    c for c in map(chr, range(1 << 16)) if unicodedata.category(c) in ("Pe", "Pf", "Pi", "Zs", "Zl", "Zp", "Cf")
)
#: Signs of a menu or table row: bars, bullets or arrows that divide cells, and the most
#: characters that such cells have on average.
DIVIDERS, CELL = r"\s[|»›·•>](?=\s)", 30
#: A quotation whose closing sign would look like a divider.
QUOTATION = "«[^«»]*»|‹[^‹›]*›"
#: A word repeated with decoration, as in shouted or symbol-ridden spam lines, and one such
#: decoration with the word after it. A search starts once in each stretch of signs and never
#: goes back within it, so that long stretches take no longer than other text.
SHOUTING = r"(?<!\W)(?>\W*?[!?#*$%&]{2}\W++)\w++([!?#*$%&]{2}\W++\w++){2}|[#*$%&]{3}.*[#*$%&]{3}"
SHOUTED = r"[!?#*$%&]{2,}+(\W{1,99}+\w++)?"
#: Phrases of page furniture that say nothing about the page's subject.
BOILERPLATE = (
    "accept all cookies",
    "enable javascript",
    "privacy policy",
    "terms of use",
    "terms of service",
    "sign up for our newsletter",
    "click here to",
    "skip to content",
)
#: Furniture fails a line if it holds this share of the line's characters. A long paragraph
#: may mention a privacy policy.
LARGE_SHARE = 0.2
WINDOW = 5


def _without_quotations(line: Column) -> Column:
    """The line without quotations between angle signs, nor those that hold another."""
    return F.regexp_replace(F.regexp_replace(line, QUOTATION, ""), QUOTATION, "")


def _mostly(line: Column, pattern: str) -> Column:
    """Whether the places of ``pattern`` make up a large share of the line."""
    return F.length(line) - F.length(F.regexp_replace(line, pattern, "")) >= LARGE_SHARE * F.length(line)


def _is_menu(line: Column) -> Column:
    dividers = F.regexp_count(_without_quotations(line), F.lit(DIVIDERS))
    return (dividers >= 2) & (F.length(line) <= CELL * (dividers + 1))


def _line_passes(line: Column) -> Column:
    # a quick search comes first, as few lines need to be measured
    prose = F.substring(F.rtrim(line, F.lit(AFTER_END)), -1, 1).isin(SENTENCE_END)
    navigation = line.rlike(DIVIDERS) & _is_menu(line)
    phrases = "|".join(BOILERPLATE)
    boilerplate = F.lower(line).rlike(phrases) & _mostly(F.lower(line), phrases)
    shouting = line.rlike(SHOUTING) & _mostly(line, SHOUTED)
    return prose & ~navigation & ~boilerplate & ~shouting


def _covered_by_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside five-word windows that occur twice or more.

    Works on 64-bit window hashes within one text. Only texts with a repeated hash are
    sorted to find where the repeats stand.
    """
    windows = F.slice(
        F.transform("_words", lambda w, i: F.xxhash64(w, *[F.get("_words", i + k) for k in range(1, WINDOW)])),
        1,
        F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0)),
    )
    docs = docs.withColumn("_windows", windows)
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_placed", F.when(repeats, placed))

    def start_if_repeated(x: Column, j: Column) -> Column:
        before, after = F.get("_placed", j - 1)["h"], F.get("_placed", j + 1)["h"]
        return F.when((x["h"] == before) | (x["h"] == after), x["i"])

    starts = F.sort_array(F.array_compact(F.transform("_placed", start_if_repeated)))
    docs = docs.withColumn("_starts", starts)
    # each start covers the words up to the next start, five at most
    covered = F.transform("_starts", lambda p, j: F.least(F.lit(WINDOW), F.get("_starts", j + 1) - p))
    total = F.aggregate(covered, F.lit(0), lambda a, x: a + x)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))


def judge_documents(docs: DataFrame, text: str = "text", min_words: int = 10, max_repeat_percent: int = 20,
                    max_removed_share: float = 0.5) -> DataFrame:
    """Measure and judge every text; one output row per input row.

    Returns ``document`` (the whole input row as a struct, so no input column can clash
    with a measure), ``cleaned_text`` (the lines that pass, in order), the counts
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, and
    ``base_failed`` and ``kept``.

    A document fails outright with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` percent of them in repeated five-word windows. Otherwise it is
    kept unless failing lines hold more than ``max_removed_share`` of its non-blank
    characters. A NULL or blank text has no words and fails. Repeated rows are judged
    alike, each on its own.
    """
    body = F.coalesce(F.col(f"document.{text}"), F.lit(""))
    docs = docs.select(F.struct("*").alias("document"))
    docs = docs.select("document", body.alias("_text"))
    docs = docs.select("document", "_text", space_words(F.col("_text")).alias("_words"), F.split("_text", "\n").alias("_all_lines"))
    docs = docs.withColumn("_lines", F.filter("_all_lines", lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != ""))
    docs = docs.withColumn("_passing", F.filter("_lines", _line_passes))
    docs = _covered_by_repeats(docs)
    size = lambda lines: F.length(F.array_join(lines, ""))
    measures = F.struct(
        F.array_join("_passing", "\n").alias("cleaned_text"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        (size("_passing") < (1 - max_removed_share) * size("_lines")).alias("_loses_too_much"),
    )
    # a filter on generated columns stays above them, so no measure is computed twice
    docs = docs.select("document", F.inline(F.array(measures)))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return docs.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.col("_loses_too_much")).drop("_loses_too_much")


def clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Kept documents with their failing lines removed, in the input's columns.

    A column ``n_chars``, if present, is brought up to date with the shortened text.
    """
    judged = judge_documents(docs, text).where("kept")
    new = {text: F.col("cleaned_text"), "n_chars": F.length("cleaned_text").cast("long")}
    return judged.select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_documents(read_corpus(spark, tables_dir, "documents")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
