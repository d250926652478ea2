"""Count the tokens of a unigram tokenizer without producing them.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character; dynamic programming carries the best score and, instead of a back
pointer, the number of pieces on the best path.  Ties and unknown characters
follow the ``Unigram`` model of the ``tokenizers`` library: of equal scores
the longest last piece wins, a run of unknown characters is one token, and
words are split before each space, which becomes the mark ``▁``.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
UNKNOWN_PENALTY = 10.0


def zipf_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file with log probabilities by Zipf's law on their rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    total = math.log(sum(1 / (rank + 3) for rank in range(len(pieces))))
    return [(piece, -math.log(rank + 3) - total) for rank, piece in enumerate(pieces)]


class TokenCounter(dict):
    """Token count per space-delimited word, remembered for the words seen lately."""

    def __init__(self, vocabulary: list[tuple[str, float]], limit: int = 400_000):
        super().__init__()
        self.limit = limit
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        count = self[word] = self.best_path(MARK + word)
        return count

    def best_path(self, word: str) -> int:
        """Pieces on the best path; unknown runs count once."""
        size = len(word)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for last, match in self.automaton.iter(word):
            matches[last].append(match)
        score, count, open_unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(1, size + 1):
            best, pieces, unknown, single = -math.inf, 0, False, False
            for length, value in matches[end - 1]:
                single = single or length == 1
                candidate = value + score[end - length]
                if candidate > best:
                    best, pieces = candidate, count[end - length] + 1
            if not single:
                candidate = self.unknown + score[end - 1]
                if candidate > best:
                    best, unknown = candidate, True
                    pieces = count[end - 1] + (not open_unknown[end - 1])
            score[end], count[end], open_unknown[end] = best, pieces, unknown
        return count[size]

    def count_text(self, text: str | None) -> int:
        """Tokens of a whole text; none for null and empty texts."""
        if not text:
            return 0
        words = text.replace(MARK, " ").split(" ")
        return sum(map(self.__getitem__, words if words[0] or len(words) == 1 else words[1:]))


@functools.lru_cache(maxsize=2)
def _counter(model_file: str) -> TokenCounter:
    return TokenCounter(zipf_vocabulary(model_file))


def token_count(text: Column, model_file: str) -> Column:
    """Column with each text's number of tokens; ``model_file`` must exist on every worker."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_file)
        for texts in batches:
            yield pd.Series([counter.count_text(text) for text in texts], dtype="int64")

    return count(text)
