"""Phrase counts against a word-by-word search, and notices in long texts.  All texts are made up."""

import random
import re
import time

from cartwise.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, spans string, notice int"


def made_up_texts():
    rng = random.Random(8)
    pieces = ["Under the MIT License", "apache license, version 2", "CC-BY-NC", "cc by", "the", "mit license", "under", "é",
              "version 2\u0085", "nc ", ".\n", "under the mit licenses", "CC BY NC CC BY NC"]
    texts = [None, "", " . ", "under the mit license\u0085", "cc by nc ", "cc by nc\n", "under the mit license"]
    return texts + [rng.choice([" ", "-", "\n"]).join(rng.choices(pieces, k=rng.randrange(1, 9))) for _ in range(300)]


def test_phrases_equal_a_search_word_by_word(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").translate(LOWER))
        places = sorted(
            (at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
            if words[at:at + len(phrase.split())] == phrase.split()
        )
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}
        assert 0 <= row.score <= 1


def test_time_grows_with_the_text_not_its_square(spark):
    notice = dict(reversed(licenses.NOTICES))["bsd"]
    filler = " ".join(f"w{i % 977}x{i}" for i in range(150_000))
    taken = []
    for times in (1, 4):
        docs = spark.createDataFrame([(1, f"{filler} {notice} " * times, "x", 1)], SCHEMA)
        start = time.time()
        row = licenses.scan_licenses(docs).first()
        taken.append(time.time() - start)
        assert "bsd" in row.labels and len({span.start for span in row.spans}) == times
    assert taken[1] < 8 * taken[0]


def test_texts_do_not_move_to_their_matches(spark, monkeypatch):
    monkeypatch.setattr(licenses, "sized", lambda df, **_: df)  # as with too many matches to broadcast
    notice = dict(licenses.NOTICES)["cc-by"]
    docs = spark.createDataFrame([(1, 1, notice.split()), (2, 2, ["no", "such", "notice"])], "_id long, _text long, _words array<string>")
    spans = licenses.notice_spans(docs, licenses.NOTICES)
    plan = spans._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [(r._id, r.label, r.cover) for r in spans.filter("cover = 1").collect()] == [(1, "cc-by", 1.0)]
