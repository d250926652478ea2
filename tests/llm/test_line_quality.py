"""Frequent lines: menus go, near copies stay, and the whole verdict equals a plain count.  All texts are made up."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartwise.llm import line_quality

SCHEMA = "doc_id long, source string, text string, _frequent int, host string, lines string"
MENU = "home news contact and more"


def sentence(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(words))


def page(rng, *extra, lines=4):
    return "\n".join([*extra, *[sentence(rng, 20) for _ in range(lines)]])


def corpus():
    rng = random.Random(2)
    # Pages of one shape, of which 80 in 200 hold a menu.
    rows = [("shop", page(rng, *[MENU] * (i % 5 < 2))) for i in range(200)]
    # Pages with little beside the menu and a notice.
    notice = sentence(rng, 45)
    rows += [("shop", page(rng, notice)) for _ in range(90)]
    rows += [("shop", "\n".join([MENU, notice, sentence(rng, 5)])) for _ in range(3)]
    # Near copies of one page: a line of ten changes.
    article = page(rng, lines=10).split("\n")
    for i in range(120):
        copy = list(article)
        copy[i % 10] = sentence(rng, 20)
        rows.append(("mirror", "\n".join(copy)))
    rows += [("mirror", page(rng)) for _ in range(40)]
    rows += [(None, page(rng, MENU)) for _ in range(6)] + [(None, None), ("shop", ""), ("shop", "one\n\none")]
    rows += [rows[0]] * 3
    return [(i, source, text, 1, "x", "y") for i, (source, text) in enumerate(rows)]


def expected(rows, max_share=0.005, max_docs=100, min_docs=20, min_usual=5, max_copied=0.5, min_left=0.3):
    """Text that is left and whether the document is kept; the made-up texts hold only letters and spaces."""
    pages = defaultdict(set)
    for _, host, text, *_ in rows:
        pages[host].add(text or "")
    frequent = {}
    for host, texts in pages.items():
        held = Counter(line for text in texts for line in set(text.split("\n")) if line.strip())
        repeated = {
            line for line, n in held.items()
            if n >= max_docs or n >= min_docs and n > max_share * len(texts) or n >= min_usual and 2 * n > len(texts)
        }
        copied = defaultdict(list)
        for text in texts:
            lines = set(text.split("\n"))
            size = {line: len(line.replace(" ", "")) for line in lines}
            for line in lines & repeated:
                copied[line].append(sum(size[x] for x in lines & repeated) / sum(size.values()))
        frequent[host] = {line for line, shares in copied.items() if sum(shares) / len(shares) <= max_copied}
    found = {}
    for doc, host, text, *_ in rows:
        text = text or ""
        words = text.split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeats = len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})
        clean = "\n".join(line for line in text.split("\n") if line not in frequent[host])
        failed = len(words) < 50 or 2 * repeats > len(words)
        letters = [len("".join(t.split())) for t in (clean, text)]
        found[doc] = clean, not failed and letters[0] >= min_left * letters[1]
    return found


@pytest.mark.parametrize("max_host_lines", [1000, 0])
def test_lines_are_judged_by_the_documents_that_hold_them(spark, max_host_lines):
    rows = corpus()
    judged = line_quality.judge_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), max_host_lines=max_host_lines)
    assert judged.columns[:6] == ["doc_id", "source", "text", "_frequent", "host", "lines"]
    found = {r.doc_id: (r.clean_text, r.kept) for r in judged.collect()}
    wanted = expected(rows)
    assert found == wanted
    assert not any(MENU in clean for doc, (clean, _) in found.items() if rows[doc][1] == "shop")
    assert [found[i][1] for i in (290, 291, 292)] == [False] * 3
    assert all(found[i] == (rows[i][2], True) for i in range(293, 413))


def test_symbols_and_repeated_lines_are_counted(spark):
    text = "# a|b & <c>\nsame line\n\n  \nsame line\nsame line 100%"
    docs = spark.createDataFrame([(1, "h", text)], "doc_id long, source string, text string")
    row = line_quality.judge_documents(docs).first()
    assert (row.n_symbols, row.n_dup_lines, row.n_words) == (sum(text.count(c) for c in "#*$%&|<>"), 1, 11)


def test_empty_table(spark):
    assert line_quality.judge_documents(spark.createDataFrame([], SCHEMA)).where(F.col("kept")).count() == 0
