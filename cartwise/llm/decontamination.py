"""Find benchmark passages in documents with one Aho-Corasick automaton.

Texts are reduced to lower-case words.  Every run of ``window`` words of a
benchmark item is a pattern (an item with fewer words is one pattern), and
the automaton reads each document's words once.  Words are numbered by a
table of the benchmark's vocabulary, so the automaton stays small.  A large
benchmark is searched in parts, one automaton after another.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.text import letter_words

WINDOW = 13
# The automaton takes about a kilobyte per word in every Python worker.
MAX_BENCHMARK_WORDS = 1_000_000
# Characters of text that are held while the parts of a large benchmark are searched.
HELD_TEXT = 32 << 20
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
MATCH_TYPE = (
    "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
    "spans array<struct<start: int, end: int>>"
)


class BenchmarkMatcher:
    """The automaton over all items, given as (item id, text) pairs."""

    def __init__(self, items: list[tuple[object, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        patterns: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in letter_words(text)]
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                patterns.setdefault(tuple(words[i:i + size]), set()).add(str(item))
        self.sizes = {len(pattern) for pattern in patterns}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for pattern, found in patterns.items():
            self.automaton.add_word(pattern, (len(pattern), found))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[list[list[int]], set[str]]:
        """Runs of words (first, last) inside patterns, and the items these belong to."""
        words = letter_words(text)
        runs: list[list[int]] = []
        items: set[str] = set()
        if self.sizes and len(words) >= min(self.sizes):
            numbers = tuple([self.numbers.get(word, 0) for word in words])
            for last, (size, found) in self.automaton.iter(numbers):
                items |= found
                first = last - size + 1
                while runs and first <= runs[-1][0]:
                    runs.pop()
                if runs and first <= runs[-1][1] + 1:
                    runs[-1][1] = last
                else:
                    runs.append([first, last])
        return runs, items


def merged(runs: list[list[int]]) -> list[list[int]]:
    """Runs in text order, with those that overlap or touch made one."""
    whole: list[list[int]] = []
    for first, last in sorted(runs):
        if whole and first <= whole[-1][1] + 1:
            whole[-1][1] = max(whole[-1][1], last)
        else:
            whole.append([first, last])
    return whole


def summary(text: str | None, runs: list[list[int]], items: set[str]) -> tuple:
    """Values of ``MATCH_TYPE`` for one text; spans are character offsets in it."""
    n_words = len(letter_words(text))
    hit = sum(last - first + 1 for first, last in runs)
    spans = []
    if runs:
        offsets = [found.span() for found in WORD.finditer(text)]
        spans = [{"start": offsets[first][0], "end": offsets[last][1]} for first, last in runs]
    digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
    return n_words, hit, len(items), digest, hit > 0 and 20 * hit >= n_words, spans


def benchmark_parts(
    items: Iterable[tuple[object, str | None]], window: int, max_words: int,
) -> Iterator[list[tuple[object, str | None]]]:
    """The items in parts of about ``max_words`` words; longer items are cut so that each window stays whole."""
    part, used = [], 0
    for item, text in items:
        words = letter_words(text)
        pieces = [(text, len(words))]
        if len(words) > max_words + window:
            cuts = [words[i:i + max_words + window - 1] for i in range(0, len(words) - window + 1, max_words)]
            pieces = [(b" ".join(cut).decode(), len(cut)) for cut in cuts]
        for piece, size in pieces:
            if part and used + size > max_words:
                yield part
                part, used = [], 0
            part.append((item, piece))
            used += size
    yield part


def held(batches: Iterator[pd.Series], max_chars: int) -> Iterator[pd.Series]:
    """Batches put together until they have ``max_chars`` characters."""
    waiting, size = [], 0
    for texts in batches:
        waiting.append(texts)
        size += int(texts.str.len().sum()) if len(texts) and texts.notna().any() else 0
        if size >= max_chars:
            yield pd.concat(waiting)
            waiting, size = [], 0
    if waiting:
        yield pd.concat(waiting)


@functools.lru_cache(maxsize=1)
def _matcher(items: Broadcast, window: int) -> BenchmarkMatcher:
    """Built once per Python worker, not once per task."""
    return BenchmarkMatcher(items.value, window)


def contamination(benchmark: DataFrame, text: Column, *, window: int = WINDOW) -> Column:
    """Column with the benchmark passages found in ``text``.

    A document counts as contaminated when at least a twentieth of its words
    lie in benchmark windows.  Null and empty texts have no words and are
    clean; null benchmark texts match nothing, repeated items count once.
    The benchmark (columns item_id, text) is broadcast in parts of about
    ``MAX_BENCHMARK_WORDS`` words; the parts do not change the result.
    """
    rows = benchmark.select("item_id", "text").distinct()
    n_words = benchmark.agg(F.sum(F.regexp_count("text", F.lit(WORD.pattern)))).first()[0] or 0
    items = ((row.item_id, row.text) for row in (rows.collect() if n_words <= MAX_BENCHMARK_WORDS else rows.toLocalIterator()))
    context = benchmark.sparkSession.sparkContext
    shared = [context.broadcast(part) for part in benchmark_parts(items, window, MAX_BENCHMARK_WORDS)]
    held_text = HELD_TEXT

    @F.pandas_udf(MATCH_TYPE)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans"]
        for texts in batches if len(shared) == 1 else held(batches, held_text):
            found = [([], set()) for _ in texts]
            for part in shared:
                matcher = _matcher(part, window)
                for (runs, items), text in zip(found, texts):
                    more, matched = matcher.find(text)
                    runs += more
                    items |= matched
                if len(shared) > 1:
                    del matcher
                    _matcher.cache_clear()
            yield pd.DataFrame([summary(t, merged(runs), items) for t, (runs, items) in zip(texts, found)], columns=names)

    return match(text)
