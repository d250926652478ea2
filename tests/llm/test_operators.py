"""Each operator against a brute-force version, on small made-up rows that include odd ones."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from cartwise.llm import (
    decontamination, language_model, licenses, line_quality, near_duplicates, packing, site_quality, toxicity,
    unigram_tokens, url_rules,
)
from cartwise.llm.url_rules import UrlRule

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Columns whose names the operators use inside; they must do no harm.
SCHEMA = "doc_id long, text string, lang string, source string, n long, size long, node string"


def sentence(rng, n):
    return " ".join(rng.choice(["Ab", "cd", "éf", "Gh", "ij", "kl", "mn"]) + str(rng.randrange(40)) for _ in range(n))


def texts():
    """Made-up texts: copies, near copies, a shared passage, short, empty, null and long ones."""
    rng = random.Random(5)
    shared = sentence(rng, 60)
    found = [None, "", "  \n\t ", "one", "One", "a b c", "x" * 5000, "under the MIT license.", "Ünder the mit license"]
    for _ in range(12):
        base = sentence(rng, rng.choice([8, 60, 300])).split()
        for changes in (0, 0, 1, 2, 5):
            words = list(base)
            for _ in range(changes):
                words[rng.randrange(len(words))] = "new" + str(rng.randrange(1000))
            found.append(" ".join(words))
    found += [shared + " " + sentence(rng, 30) + "\n" + shared for _ in range(30)]
    return found


@pytest.fixture(scope="module")
def rows():
    found = [(i, text, "en", f"host{i % 3}" if i % 7 else None, 1, 2, "x") for i, text in enumerate(texts())]
    return [*found, found[20], (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def brute_components(rows, words, percent):
    sets = {}
    for doc, text, *_ in rows:
        found = SPACED.findall((text or "").translate(LOWER))
        size = min(words, len(found))
        sets[doc] = {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if found else set()
    group = {doc: doc for doc in sets}
    for a, b in itertools.combinations([d for d in sets if d is not None], 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {doc: low if g == high else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


@pytest.mark.parametrize("words,percent,tile", [(4, 85, 2000), (5, 80, 4)])
def test_near_duplicates_equal_all_pairs(docs, rows, monkeypatch, words, percent, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    found = near_duplicates.near_duplicate_components(docs, words=words, percent=percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(rows, words, percent)


def test_similar_sizes_share_one_tile(spark):
    sizes = [100, 104, 110, 10, 1000, 900, 130, 125]
    rows = [(1, node, n) for node, n in enumerate(sizes[:3])] + [(2, node, n) for node, n in enumerate(sizes)]
    members = near_duplicates.comparable(spark.createDataFrame(rows, "grp long, node long, n long"), "grp", 80)
    tiles = near_duplicates.tiled(members, 80).select("grp", "tile", "node").collect()
    assert sorted(r.node for r in tiles if r.grp == 1) == [0, 1, 2]
    assert len({r.tile for r in tiles if r.grp == 1}) == 1
    together = {(a.node, b.node) for a in tiles for b in tiles if a.grp == b.grp == 2 and a.tile == b.tile}
    for a, b in itertools.combinations(range(len(sizes)), 2):
        if min(sizes[a], sizes[b]) * 100 >= 80 * max(sizes[a], sizes[b]):
            assert (a, b) in together


def test_language_model_base_is_exact_and_passes_do_not_matter(docs, rows, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT_TOKENS", 2000)
    training = F.coalesce(F.col("doc_id") % 4 != 0, F.lit(False))
    whole = language_model.score_texts(docs, training)
    parts = by_id(language_model.score_texts(docs, training, max_words=30, max_filter_bytes=1))
    tokens = {doc: SPACED.findall((text or "").translate(LOWER)) + [None] for doc, text, *_ in rows}
    counts = Counter(t for doc, text, *_ in rows if doc is not None and doc % 4 for t in tokens[doc])
    n, v = sum(counts.values()), len(counts)
    assert whole.count() == len(rows)
    for doc, row in by_id(whole).items():
        expected = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens[doc])
        for found in (row, parts[doc]):
            assert found.base_score == pytest.approx(expected)
            assert (found.n_tokens, found.train_tokens) == (len(tokens[doc]), n)
            assert found.n_known == sum(counts[t] > 0 for t in tokens[doc])
            assert found.score == pytest.approx(row.score)
        assert row.score >= row.base_score - math.log10(2) - 1e-9


def test_language_model_credits_wording_seen_once(spark):
    rng = random.Random(4)
    learned = [(i, sentence(rng, 300)) for i in range(20)] + [(20, "grey owls sleep near quiet mills")]
    held = [(21, "grey owls sleep near quiet mills"), (22, "mills near owls quiet grey sleep")]
    docs = spark.createDataFrame(learned + held, "doc_id long, text string")
    found = by_id(language_model.score_texts(docs, F.col("doc_id") <= 20))
    assert found[21].base_score == pytest.approx(found[22].base_score)
    assert found[21].score > found[22].score + 5


def test_pair_filter_returns_the_stored_levels():
    pairs = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    counts = np.random.default_rng(2).integers(1, 70, 10_000)
    found = language_model.PairFilter([language_model.PairFilter.build_segment(pairs[:10_000], counts)]).levels(pairs)
    stored = np.floor(np.log2(counts)) + 1
    assert (found[:10_000] >= stored).all() and (found[:10_000] == stored).mean() > 0.95
    assert (found[10_000:] == 0).mean() > 0.95


def test_contamination_equals_window_search(spark, docs, rows):
    whole = rows[40][1]
    items = [(1, " ".join(whole.split()[3:20])), (2, "One"), (3, None), (4, ""), (11, whole.upper()), (1, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = docs.select("doc_id", decontamination.contamination(benchmark, F.col("text")).alias("f"))
    for doc, text, *_ in rows:
        words = LETTERS.findall((text or "").translate(LOWER))
        hit, matched = set(), set()
        for item, passage in items:
            own = LETTERS.findall((passage or "").translate(LOWER))
            size = min(13, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                for j in range(len(words) - size + 1):
                    if words[j:j + size] == own[i:i + size]:
                        hit.update(range(j, j + size))
                        matched.add(str(item))
        row = found.where(F.col("doc_id").eqNullSafe(F.lit(doc))).first().f if doc in (None, 3, 4, 20, 31, 40) else None
        if row:
            digest = hashlib.sha256(",".join(sorted(matched)).encode()).hexdigest()
            assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(words), len(hit), len(matched), digest)
            assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_contamination_is_the_same_in_parts_of_the_benchmark(spark, docs, rows, monkeypatch):
    items = [(i, rows[i][1]) for i in range(3, 60, 4)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = docs.select("doc_id", decontamination.contamination(benchmark, F.col("text")).alias("f")).collect()
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_WORDS", 100)
    parts = docs.select("doc_id", decontamination.contamination(benchmark, F.col("text")).alias("f")).collect()
    assert sorted(map(str, parts)) == sorted(map(str, whole)) and any(row.f.n_items > 1 for row in whole)


def test_packing_keeps_every_token_and_limit(docs, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.token_pieces(docs, file, max_tokens=256)
    packed = packing.pack_pieces(pieces, packing.Capacity(tokens=256, documents=5, attention=70_000), group_pieces=40)
    by_doc, by_sequence = {}, {}
    for row in packed.collect():
        by_doc.setdefault(row.doc_id, set()).add((row.piece, row.start, row.length, row.ids_crc32))
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert sum(length for _, _, length, _ in by_doc[doc]) == len(ids)
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == crc for _, s, n, crc in by_doc[doc])
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and len(places) <= 5 and sum(length**2 for _, length in places) <= 70_000


def test_text_counts_equal_plain_python(docs, rows):
    found = by_id(line_quality.judge_documents(docs))
    for doc, text, *_ in rows:
        text = text or ""
        words = SPACED.findall(text)
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        row = found[doc]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_boilerplate_lines_go_and_depleted_documents_fail(spark):
    rng = random.Random(3)
    menu = "home products about contact " * 12
    made = [(i, sentence(rng, rng.randrange(60, 400)) + "\n" + menu, "en", "shop", 0, 0, "") for i in range(60)]
    made.append((99, menu + "\n" + " ".join(f"w{i}" for i in range(12)), "en", "shop", 0, 0, ""))
    found = by_id(line_quality.judge_documents(spark.createDataFrame(made, SCHEMA), max_repeat_percent=100))
    assert all(found[i].kept and "contact" not in found[i].clean_text for i in range(60))
    assert not found[99].kept


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    rng = random.Random(6)
    notice = "all rights reserved by the owners of this page"
    small = [(i, sentence(rng, rng.randrange(60, 400)) + "\n" + notice, "small") for i in range(12)]
    large = [(100 + i, sentence(rng, rng.randrange(60, 400)) + "\n" * (i < 40) + notice * (i < 40), "large") for i in range(400)]
    page = sentence(rng, 80) + "\nonly on this page"
    copies = [(1000 + i, page, "large") for i in range(60)]
    docs = spark.createDataFrame(small + large + copies, "doc_id long, text string, source string")
    found = by_id(line_quality.judge_documents(docs, max_share=0.5, max_docs=40))
    assert not any(notice in found[i].clean_text for i in [*range(12), *range(100, 140)])
    assert all(found[i].clean_text == page and found[i].kept for i in range(1000, 1060))


def test_licences_by_phrase_and_by_damaged_notice(spark, docs, rows):
    found = by_id(licenses.scan_licenses(docs))
    assert len(found) == len({row[0] for row in rows})
    assert (found[7].base_labels, found[7].n_base, found[7].first_word) == ("mit", 1, 0)
    assert (found[8].labels, found[8].score > 0.5) == ("", False) or found[8].base_labels == ""
    notice = dict(licenses.NOTICES)["bsd"].split()
    notice.insert(9, "inserted")
    texts = [(1, "intro words " + " ".join(notice) + " end"), (2, " ".join(notice[:6])), (3, None)]
    spans = by_id(licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")))
    assert [spans[i].labels for i in (1, 2, 3)] == ["bsd", "", ""]


def test_licences_by_any_part_of_their_text(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation"
    parts = {
        "mit": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
               "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
               "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN "
               "AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE "
               "OR OTHER DEALINGS IN THE SOFTWARE.",
        "apache-2": "\"Contributor\" shall mean Licensor and any individual or Legal Entity on behalf of whom a Contribution "
                    "has been received by Licensor and subsequently incorporated within the Work.",
        "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                     "modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
                     "compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        "gpl": gnu.format(""), "lgpl": gnu.format("Lesser"), "agpl": gnu.format("Affero"),
    }
    docs = spark.createDataFrame([(i, f"some words {part} and more") for i, part in enumerate(parts.values())], "doc_id long, text string")
    found = by_id(licenses.scan_licenses(docs))
    assert [found[i].labels for i in range(len(parts))] == list(parts)


def test_url_rules_prefer_the_longest_match(spark):
    rules = [
        UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
        UrlRule("block", "net", "/es/"),
    ]
    cases = {
        "http://example.com/en/a": ("example.com/en/", "block"), "http://A.WWW.example.com/en/?x": ("www.example.com/en/", "allow"),
        "http://example.com/fr": ("com/", "allow"), "http://x.net/es": (None, "allow"), "x://b.net/es/1#/": ("net/es/", "block"),
        "http://notexample.com/en/": ("com/", "allow"), "no url": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {row.page_id: (row.rule, row.verdict) for row in url_rules.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(cases.values()))


def test_unigram_counts_equal_the_tokenizer_library(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = unigram_tokens.zipf_vocabulary(file)
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    counter = unigram_tokens.TokenCounter([("<unk>", 0.0), *vocabulary][1:])
    for text in ["", "hello world", "  a  b", "日本語 Ωmega", "naïve\n\tcafé ▁ x", "aaaaaaaaaaaa" * 9, "the end "]:
        assert counter.count_text(text) == len(library.encode(text, add_special_tokens=False).ids), text
    assert docs.select(unigram_tokens.token_count(F.col("text"), file).alias("n")).where("n is null").count() == 0


def labelled(spark):
    """Made-up documents: insults mark toxic ones, shouting marks bad ones."""
    rng = random.Random(9)
    made, labels = [], []
    for i in range(600):
        toxic, bad = i % 6 == 0, i % 5 == 0
        words = sentence(rng, 60) + (" wretched nitwit" if toxic else "")
        made.append((i, words.upper().replace(" ", "!! ") if bad else words + ".", "en", f"h{i % 4}", 0, 0, ""))
        labels.append((i, int(not bad), int(toxic)))
    labels += [(None, 1, 1), (3, None, None), (7, 1, 0)]
    return spark.createDataFrame(made, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_documents(spark):
    made, labels = labelled(spark)
    model = toxicity.train(made.where("doc_id % 4 <> 0"), labels.where("doc_id % 4 <> 0"))
    held = made.where("doc_id % 4 = 0")
    scored = held.select("doc_id", toxicity.toxicity_score(held, F.col("text"), model).alias("score")).collect()
    assert np.mean([(row.score >= 0.5) == (row.doc_id % 6 == 0) for row in scored]) > 0.95


def test_quality_on_held_out_documents(spark):
    made, labels = labelled(spark)
    judged = site_quality.judge_quality(made, labels.where("doc_id % 4 <> 0")).where("doc_id % 4 = 0").collect()
    assert np.mean([row.kept == (row.doc_id % 5 != 0) for row in judged]) > 0.95


def test_operators_accept_empty_tables_and_odd_rows(spark, docs, rows, empty):
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    no_items = spark.createDataFrame([], "item_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for table, n in ((empty, 0), (docs, len(rows))):
        assert site_quality.judge_quality(table, no_labels).count() == n
        assert line_quality.judge_documents(table).count() == n
        assert licenses.scan_licenses(table).count() == n
        model = toxicity.train(table, no_labels)
        assert table.select(toxicity.toxicity_score(table, F.col("text"), model).alias("s")).where("s between 0 and 1").count() == n
        assert table.select(decontamination.contamination(no_items, F.col("text")).alias("f")).where("not f.contaminated").count() == n
    assert near_duplicates.near_duplicate_components(empty).count() == 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    assert packing.pack_pieces(packing.token_pieces(empty, file)).count() == 0
