"""Corpus operators against brute force on small tables, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import time
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from linkrank.llm.components import connected_components
from linkrank.llm.licences import scan_licences
from linkrank.llm.mixing import mix_sources, mixed_documents
from linkrank.llm.packing import OpenBins, WordTokenizer, pack_documents, word_tokenizer_path
from linkrank.llm.quality_rules import clean_documents, judge_documents
from linkrank.llm.repeats import part_count, remove_repeats, without_repeats
from linkrank.llm.sharding import assign_shards, place_cells
from linkrank.llm.simhash import covering_masks, fingerprint, near_duplicate_groups, near_links, without_near_duplicates
from linkrank.llm.site_quality import judge_by_site
from linkrank.llm.vector_search import top_k
from linkrank.llm.warc import members, read_archives, write_archives

#: The last column clashes with a name that operators compute themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_words long"
PROSE = " ".join(f"word{i % 97} and{i % 89}" for i in range(60)) + "."


@pytest.fixture(scope="module")
def rows():
    """Invented texts: NULLs, blanks, long and repeated ones, and repeated rows."""
    texts = [None, "", " \n\t", "one", PROSE, PROSE, PROSE.upper(), "cc by x CC-BY. All rights reserved", "a b c Éa\nx\nx"]
    texts += ["Released under the MIT License.\nLicensed under the Apache License, Version 2.0.", "spam spam " * 300]
    texts += [" ".join(f"v{i * j % 1009}" for i in range(1, 3000)) for j in (3, 7)]
    made = [(i, t, "en", [None, "a", "b"][i % 3], 7) for i, t in enumerate(texts)]
    return [*made, made[4], (None, "no key here", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_match_brute_force(docs, rows):
    got = Counter(
        (r.document.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        for r in judge_documents(docs).collect()
    )
    expected = Counter()
    for key, text, *_ in rows:
        words, lines = _words(text), [x for x in (text or "").split("\n") if _words(x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected[key, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed] += 1
    assert got == expected


def test_cleaning_removes_page_furniture_and_keeps_prose(spark):
    menu = "Home | News | Sport | Weather | Contact"
    docs = spark.createDataFrame([(1, f"{menu}\n{PROSE}", "en", "a", 1), (2, menu * 4, "en", "a", 1)], SCHEMA)
    assert [(r.doc_id, r.text, r.n_words) for r in clean_documents(docs).collect()] == [(1, PROSE, 1)]


def test_clean_prose_passes_in_any_language(spark):
    lines = [
        "Sie sagte leise: „Wir kommen morgen wieder.“",
        "»Wir kommen morgen wieder.«",
        "Il répondit : « Nous reviendrons demain. »",
        "Il répondit : «\u00a0Nous reviendrons demain.\u00a0»",
        "Elle a dit « oui » puis « non » et « peut-être » avant de partir.",
        "Elle écrit : « Il a dit « oui » hier » et « non » aujourd'hui.",
        "वह कल अपने गाँव वापस जाएगा।",
        "هل ستعود إلى القرية غدا؟",
        "他说：「我们明天回来。」",
        "เราจะกลับมาพรุ่งนี้",
    ]
    menus = ["Accueil » Sport » Tennis » Résultats.", "« Le Monde » » Politique » France » Paris.", "हमारे बारे में"]
    docs = spark.createDataFrame([(1, "\n".join([*lines, *menus]), "", "", 1)], SCHEMA)
    assert judge_documents(docs).first().cleaned_text.split("\n") == lines


def test_furniture_fails_a_line_only_if_it_fills_much_of_it(spark):
    mentions = ["The new privacy policy and terms of use came later.", "Prices rose | fell | rose again.", "He wrote *** and then *** once more."]
    articles = [f"{PROSE} {mention} {PROSE}" for mention in mentions]
    short = ["Read our privacy policy.", "Home | News | Sport | Weather.", "*** Buy now ***.", "Wow!! buy!! this!! now."]
    docs = spark.createDataFrame([(i, t, "", "", 1) for i, t in enumerate([*articles, "\n".join([PROSE, *short])])], SCHEMA)
    assert {r.document.doc_id: r.cleaned_text for r in judge_documents(docs).collect()} == dict(enumerate([*articles, PROSE]))


@pytest.mark.parametrize("signs", ["!", "?", "#", "!! ", "!!,a", "a!!", "## a", " | ", "«", "»", "- "])
def test_long_stretches_of_signs_take_linear_time(spark, signs):
    """Backtracking over so many signs would take hours."""
    docs = spark.createDataFrame([(1, signs * 100_000 + "\n" + PROSE, "", "", 1)], SCHEMA)
    start = time.monotonic()
    assert judge_documents(docs).first().cleaned_text.endswith(PROSE)
    assert time.monotonic() - start < 20


def test_licence_phrases_and_notices(docs, rows):
    got = {r.document.doc_id: r for r in scan_licences(docs).collect()}
    assert (got[7].n_base, got[7].first_word, got[7].last_word, got[7].base_labels) == (3, 0, 5, "cc-by,reserved")
    assert (got[9].base_labels, got[9].labels, got[9].score) == ("", "apache-2.0,mit", 1.0)
    assert (got[0].n_words, got[0].first_word, got[0].labels, got[0].score) == (0, None, "", 0.0)
    separate = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    assert all(got[k].n_words == len(re.findall(separate, t or "")) for k, t, *_ in rows)


def test_short_and_full_licence_texts_get_labels(spark):
    notices = {
        "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "// SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0",
        "The MIT License (MIT)": "mit",
        "MIT License": "mit",
        "BSD 3-Clause License": "bsd",
        "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.": "bsd",
        "Creative Commons Attribution-ShareAlike 3.0 Unported": "cc-by-sa-3.0",
        "We came mit a license to paint.": "",
    }
    docs = spark.createDataFrame([(i, t, "", "", 1) for i, t in enumerate(notices)], SCHEMA)
    assert {r.document.doc_id: r.labels for r in scan_licences(docs).collect()} == dict(enumerate(notices.values()))


GNU_HEADER = """
 * This program is free software{0} you can redistribute it and/or modify
 * it under the terms of the GNU {1}General Public License as published by
 * the Free Software Foundation{2} either version {3} of the License, or
 * (at your option) any later version.
"""


@pytest.mark.parametrize("alone", [False, True])
def test_standard_headers_name_their_licence(spark, alone):
    headers = {
        GNU_HEADER.format(";", "", ";", "2"): "gpl,gpl-2.0",
        GNU_HEADER.format(":", "", ",", "3"): "gpl,gpl-3.0",
        GNU_HEADER.format(";", "Lesser ", ";", "2.1"): "gpl,lgpl-2.1",
        GNU_HEADER.format(":", "Lesser ", ",", "3"): "gpl,lgpl-3.0",
        GNU_HEADER.format(":", "Affero ", ",", "3"): "agpl-3.0,gpl",
        "# under the terms of the GNU General Public License version 2 as\n# published by the Free Software Foundation.": "gpl,gpl-2.0",
        "Licensed under the GNU Lesser General Public License, version 3": "gpl,lgpl-3.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
        "The Atlas by A. Author is licensed under CC BY 4.0": "cc-by,cc-by-4.0",
        "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa-4.0",
        "// The ASF licenses this file to You under the Apache License, Version 2.0\n// (the \"License\")": "apache-2.0",
        "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.": "bsd",
    }
    tables = [[x] for x in list(headers)[1:4:2]] if alone else [[*headers, *["plain text"] * 50]]
    for texts in tables:
        got = scan_licences(spark.createDataFrame([(t, t) for t in texts], "name string, text string")).collect()
        assert {r.document.name: r.labels for r in got} == {t: headers.get(t, "") for t in texts}
        assert all(r.score >= 0.75 for r in got if r.document.name in headers)


def test_shards_are_even_and_slots_gapless(spark):
    docs = spark.createDataFrame([(i, "x" * (i * 37 % 500)) for i in range(3000)], "doc_id long, text string")
    slots, sizes = defaultdict(list), Counter()
    for r in assign_shards(docs, shards=7).collect():
        text = b"x" * (r.doc_id * 37 % 500)
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 7 and max(sizes.values()) < 1.02 * min(sizes.values())


def test_full_shards_pass_on_clockwise_to_the_first_with_room():
    draw = Random(3)
    ring = sorted((draw.randrange(1000), shard) for shard in range(6) for _ in range(20))
    loads = [(cell, draw.randrange(1, 90)) for cell in range(0, 1000, 3)]
    room = dict.fromkeys(range(6), 1.02 * sum(size for _, size in loads) / 6)
    placed = place_cells(loads, ring, 6, 1.02)
    for cell, size in sorted(loads, key=lambda x: (-x[1], x[0])):
        after = [s for place, s in ring if place >= cell] + [s for place, s in ring if place < cell]
        expected = next((s for s in after if room[s] >= size), None)
        assert placed[cell] == (max(room, key=lambda s: (room[s], -s)) if expected is None else expected)
        room[placed[cell]] -= size


def test_few_rows_move_when_a_shard_is_added(spark):
    docs = spark.createDataFrame([(i, "text") for i in range(4000)], "doc_id long, text string")
    before, after = ({r.doc_id: r.shard for r in assign_shards(docs, shards=n, load_factor=1.2).collect()} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.4 * len(before)


def test_mix_meets_targets(spark):
    made = [(i, "w " * (1 + i * i % 211), "en", [None, "a", "b", "c"][i % 4], 0) for i in range(2000)]
    taken, target, sizes = Counter(), {}, Counter()
    for r in mix_sources(spark.createDataFrame(made, SCHEMA)).collect():
        source = r.document.source
        assert 0 <= r.copies <= 2
        taken[source] += r.copies * r.size
        sizes[source] += r.size
        target[source] = r.target
    assert math.isclose(sum(target.values()), 1.5 * sum(sizes.values()), rel_tol=1e-9)
    assert all(target[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] / target[s] - 1) < 0.01 for s in target)


def test_covering_masks_leave_out_any_two_bits():
    masks = covering_masks(2)
    assert all(any(not (m >> a & 1 or m >> b & 1) for m in masks) for a in range(64) for b in range(a))


def test_near_links_join_exactly_what_near_pairs_join(spark):
    base = 0x0123456789ABCDEF
    prints = sorted({base ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(0, 40, 7)} | {5, 4, 1 << 40})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "bits long")
    root = {p: p for p in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in signed:
        for b in signed:
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    # small buckets force the finer masks that split crowded ones
    for most in (16, 1024):
        got = {r.node: r.component for r in connected_components(near_links(table, 2, max_bucket=most)).collect()}
        assert {p: got.get(p, p) for p in signed} == {p: find(p) for p in signed}


def test_near_duplicates_group_copies(docs):
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert [groups[i] for i in (0, 1, 2, 4, 5, 6)] == [0, 0, 0, 4, 4, 4]
    assert fingerprint(b"", 3) == 0
    kept = [r.doc_id for r in without_near_duplicates(docs).collect()]
    assert kept.count(4) == 1 and not {1, 2, 5, 6} & set(kept) and {0, 3, 11, 12} <= set(kept)


def test_each_group_keeps_one_row_whatever_its_keys(spark):
    other = " ".join(f"other{i}" for i in range(50))
    made = [(1, PROSE), (5, PROSE), (5, other), (5, other), (None, PROSE), (None, "no key"), (None, "no key")]
    kept = without_near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, PROSE), (5, other), (None, "no key")])


@pytest.mark.parametrize(("width", "crowd"), [(8, 1 << 16), (20, 1 << 16), (20, 2)])
def test_repeats_match_brute_force(docs, rows, width, crowd):
    seen, expected = set(), {}
    for key, text, *_ in sorted({r for r in rows if r[0] is not None}, key=lambda r: r[0]):
        words = _words(text)
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            gone |= set(range(i, i + width)) if window in seen else set()
            seen.add(window)
        expected[key] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    for r in remove_repeats(docs, width=width, crowd=crowd).collect():
        if r.document.doc_id is not None:
            assert (r.document.n_words is None or r.document.n_words == 7) and expected[r.document.doc_id] == (r.n_words, r.n_removed, _words(r.text))


def test_groups_of_repeats_follow_the_size_of_the_input(docs):
    text = docs.select("text")
    assert part_count(text, "text", 1000) > part_count(text.limit(5), "text", 1000)
    results = [sorted(map(str, remove_repeats(docs, part_bytes=size).collect())) for size in (1000, 1 << 27)]
    assert results[0] == results[1]


def test_packing_places_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(word_tokenizer_path()).encode
    ids = {k: [*encode(t or "", add_special_tokens=False).ids, 0] for k, t, *_ in rows}
    bins, lengths = defaultdict(list), Counter()
    for r in pack_documents(docs, word_tokenizer_path(), length=256).collect():
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
        bins[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] += r.length
    assert lengths[3] == len(ids[3]) and lengths[12] == len(ids[12]) and lengths[4] == 2 * len(ids[4])
    for places in bins.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256


def test_fullest_sequence_closes_when_too_many_are_open():
    bins = OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 9, 4, 1)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 9)]
    assert bins.open == 0 and bins.made == 3


def test_words_get_the_ids_of_the_plain_tokenizer():
    from tokenizers import Tokenizer

    plain, words = Tokenizer.from_file(word_tokenizer_path()), WordTokenizer(word_tokenizer_path())
    # made-up words with control characters and rare letters among them
    texts = ["word),", "word).", 'said".', "(x):", "100%.", "...", "It's, don't.", "a\x1cb", " \x1f. a\x1d \x85b\u3000c", "É. İ. \u0958."]
    for text in [*texts, " ".join(texts)]:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert words.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), text


def test_a_word_is_learnt_once_whatever_its_case():
    from tokenizers import Tokenizer

    plain, words = Tokenizer.from_file(word_tokenizer_path()), WordTokenizer(word_tokenizer_path())
    text = "Über über ÜBER. Word “word” WORD."
    ids = plain.encode(text, add_special_tokens=False).ids
    assert words.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)
    assert set(words.known) == {"über", "über.", ".", "word", "“word”", "word."}


def test_top_k_matches_brute_force(spark):
    vectors = [(i, [math.sin(i * k) for k in range(1, 5)]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 4), (303, []), (304, [1e30] * 4), vectors[9]]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>")
    whole = {i: [math.floor(64 * x) for x in v] for i, v in [*vectors, odd[3], odd[4]]}
    clip = lambda x: max(-(2**63), min(2**63 - 1, x))
    expected = set()
    for q in range(0, 300, 50):
        scores = sorted((-clip(sum(a * b for a, b in zip(whole[q], v))), i) for i, v in whole.items() if i != q)
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:9], 1)}
    got = top_k(table, table.where("vec_id < 300 and vec_id % 50 = 0"), k=9, group_queries=2, fan_in=2)
    assert expected == set(map(tuple, got.collect()))


def test_different_vectors_under_one_id_are_all_searched(spark):
    made = [(1, [1.0, 0.0]), (1, [3.0, 0.0]), (1, [3.0, 0.0]), (2, [2.0, 0.0]), (2, [2.001, 0.0]), (3, [1.0, 0.0])]
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    got = top_k(table, table.where("vec_id = 3"), k=9, scale=1, group_queries=1, fan_in=2).collect()
    assert sorted(map(tuple, got)) == [(3, 1, 1, 3), (3, 2, 2, 2), (3, 3, 2, 2), (3, 4, 1, 1)]
    own = top_k(table, table.where("vec_id = 1"), k=1, scale=1).collect()
    assert sorted(map(tuple, own)) == [(1, 1, 1, 3), (1, 1, 2, 6)]


def test_archives_round_trip(spark, tmp_path):
    big = "".join(map(chr, range(256, 9000)))
    pages = [(1, "http://a.example/x y", "<p>1</p>"), (2, None, "<p>1</p>"), (3, "u", None), (4, "u", ""), (5, "u", big), (None, "u", "<p>1</p>")]
    path = f"{tmp_path}/archives"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert len(got) == 6 and all(r.valid for r in got.values())
    assert {k: r.refers_to for k, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: None}
    sha = base64.b32encode(hashlib.sha1(big.encode()).digest()).decode()
    assert (got[5].payload.decode(), got[5].payload_bytes, got[5].payload_digest) == (big, len(big.encode()), sha)
    with pytest.raises(ValueError):
        list(members(zlib.compress(b"x", wbits=31)[:-4]))


def test_archives_are_cut_by_size(spark, tmp_path):
    pages = spark.range(12).selectExpr("id page_id", "'u' url", "concat_ws(' ', transform(sequence(1, 150000), x -> hash(x, id))) html")
    write_archives(pages.coalesce(1), f"{tmp_path}/archives", archive_bytes=2_000_000)
    sizes = [f.stat().st_size for f in (tmp_path / "archives").glob("part-*")]
    # a page takes 0.7 to 0.9 MB when compressed
    assert len(sizes) == 6 and max(sizes) <= 2_000_000
    got = read_archives(spark, f"{tmp_path}/archives")
    assert got.where("valid").join(pages, "page_id").where("payload = cast(html as binary)").count() == 12


def test_site_quality_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    truth = {r.doc_id: r.quality == 1 and r.toxic == 0 for r in labels.where("doc_id % 4 = 0").collect()}
    judged = {r.doc_id: r.kept for r in judge_by_site(docs, labels.where("doc_id % 4 <> 0")).collect()}
    assert len(judged) == docs.count()
    assert sum(judged[i] == good for i, good in truth.items()) >= 0.9 * len(truth)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [judge_documents(none), scan_licences(none), assign_shards(none, 3), mixed_documents(none), near_duplicate_groups(none)]
    results += [without_repeats(none), pack_documents(none, word_tokenizer_path()), judge_by_site(none, labels), top_k(vectors, vectors, 3)]
    assert [r.count() for r in results] == [0] * len(results)
