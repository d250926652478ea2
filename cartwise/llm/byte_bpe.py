"""Byte-level BPE: encoding by a finite-state transducer, decoding as a stream.

Merging pairs by rank has one property that makes a left-to-right encoder
possible: a row of tokens is the result of merging if and only if each two
neighbours are what their own bytes merge to.  Reading a word byte by byte,
the encoder therefore follows every split of what it has read into such
tokens, each with the start of a further token.  A set of these splits is a
state.  Once all of them agree on their first tokens, those are emitted, after
no more bytes than the longest token has.  States and moves are worked out
when a text first needs them, and remembered.

Decoding takes token ids one at a time.  A character whose bytes are spread
over several tokens is held back until its last byte has come.
"""

from __future__ import annotations

import array
import base64
import functools
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.text import small_batches, trimmed

# Contractions, then letters, digits or other signs with the space before them, then white space.
WORD_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_STATES = 50_000
MAX_PAIRS = 200_000
MAX_WORDS = 100_000
LONG_WORD = 100
SLICE = 1 << 20
BROKEN = "\ufffd"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a line per token, base64 and decimal."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """Which tokens come out of merging, and which of them can be neighbours."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.halves = {rank: self.last_merge(token) for token, rank in ranks.items()}

    def last_merge(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens merged last to make this one; None for a byte, or if merging never makes it."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            due = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            first = min(due)
            if first == math.inf:
                return None
            i = due.index(first)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def made(self) -> dict[bytes, int]:
        """The tokens that merging makes, and single bytes."""
        return {token: rank for token, rank in self.ranks.items() if len(token) == 1 or self.halves[rank]}

    def neighbours(self, left: int, right: int) -> bool:
        """Whether the bytes of the two tokens merge to just these two."""
        # Go back in time: undo the merge that came last, until single bytes
        # touch.  No two parts that ever touched may have a merge that was due
        # before the one that ended their time.  Of equal merges the left one comes first.
        ranks, bytes_of, halves, due = self.ranks, self.bytes_of, self.halves, math.inf
        while True:
            if ranks.get(bytes_of[left] + bytes_of[right], math.inf) < due:
                return False
            of_left, of_right = halves[left], halves[right]
            if of_left and (not of_right or left > right):
                due, left = left, of_left[1]
            elif of_right:
                due, right = right + 1, of_right[0]
            else:
                return True


class Transducer:
    """Token ids of a word in one pass over its bytes.

    A state is a tuple of splits (tokens, rest): the last emitted token, those
    still held back, and the start of a further token.  The first
    ``max_states`` states that texts lead to are kept with their moves; other
    moves are worked out each time, until they lead back to a state that is kept.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.merges = Merges(ranks)
        # Every start of a token: the token it is itself, if any, and whether a longer one begins so.
        made = self.merges.made()
        longer = {token[:i] for token in made for i in range(1, len(token))}
        self.starts = {start: (made.get(start), start in longer) for start in longer | made.keys()}
        self.bytes = [bytes([i]) for i in range(256)]
        self.max_states = max_states
        self.pairs: dict[tuple, bool] = {}
        self.states: list[tuple] = [(((None,), b""),)]
        self.numbers: dict[tuple, int] = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, tuple]] = {}

    def _fit(self, left: int | None, right: int) -> bool:
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        found = self.pairs[left, right] = left is None or self.merges.neighbours(left, right)
        return found

    def _follow(self, state: tuple, byte: int) -> tuple[tuple, tuple]:
        """Next state, and the tokens that all of its splits agree on."""
        splits, letter, starts, pairs = [], self.bytes[byte], self.starts, self.pairs
        for tokens, rest in state:
            rest += letter
            start = starts.get(rest)
            if start:
                token, goes_on = start
                if token is not None:
                    fits = pairs.get((tokens[-1], token))
                    if fits or fits is None and self._fit(tokens[-1], token):
                        splits.append(((*tokens, token), b""))
                if goes_on:
                    splits.append((tokens, rest))
        agreed, first = 1, splits[0][0]
        while len(first) > agreed:
            token = first[agreed]
            for tokens, _ in splits:
                if len(tokens) <= agreed or tokens[agreed] != token:
                    break
            else:
                agreed += 1
                continue
            break
        if agreed == 1:
            return tuple(splits), ()
        return tuple([(tokens[agreed - 1:], rest) for tokens, rest in splits]), first[1:agreed]

    def encode(self, word: Iterable[int]) -> list[int]:
        number, state, found = 0, self.states[0], []
        for byte in word:
            move = self.moves.get(number << 8 | byte)
            if move:
                number, ready = move
            else:
                before = number
                state, ready = self._follow(state if before < 0 else self.states[before], byte)
                number = self.numbers.get(state, -1)
                if before >= 0:
                    if number < 0 and len(self.states) < self.max_states:
                        number = self.numbers[state] = len(self.states)
                        self.states.append(state)
                    if number >= 0:
                        self.moves[before << 8 | byte] = number, ready
            if ready:
                found += ready
        for tokens, rest in state if number < 0 else self.states[number]:
            if not rest:
                return [*found, *tokens[1:]]
        raise ValueError("the token file lacks single bytes")


class Encoder(dict):
    """Little-endian 32-bit token ids of texts, remembered for short words.

    When the memory is full, words that were not met since it was last full are forgotten.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = WORD_PARTS):
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        self.ranks = ranks
        self.transducer = Transducer(ranks)
        self.split = regex.compile(pattern).findall
        self.cut = regex.compile(r"(?<=\S)\s")

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            data = word.encode()
            whole = self.ranks.get(data)
            ids = array.array("I", self.transducer.encode(data) if whole is None else [whole]).tobytes()
        if len(word) <= LONG_WORD:
            if len(self) >= MAX_WORDS:
                self.earlier = self.copy()
                self.clear()
            self[word] = ids
        return ids

    def slices(self, text: str) -> Iterator[str]:
        """The text in parts of about ``SLICE`` characters; white space after a sign always starts a new word."""
        start = 0
        while len(text) - start > SLICE and (found := self.cut.search(text, start + SLICE)):
            yield text[start:found.start()]
            start = found.start()
        yield text[start:]

    def encode(self, text: str | None) -> bytes:
        return b"".join([b"".join(map(self.__getitem__, self.split(part))) for part in self.slices(text or "")])


def whole_characters(data: bytes) -> tuple[str, bytes]:
    """Text of UTF-8 bytes, and the bytes of a last character that is not complete.

    The state is how many bytes the character lacks and the range of the next
    one.  Bytes that cannot go on become U+FFFD.
    """
    text, first, lacking, low, high = [], 0, 0, 0x80, 0xBF
    for i, byte in enumerate(data):
        if lacking and low <= byte <= high:
            lacking, low, high = lacking - 1, 0x80, 0xBF
            if not lacking:
                text.append(data[first:i + 1].decode())
            continue
        if lacking:
            text.append(BROKEN)
        first, lacking = i, 0
        if byte < 0x80:
            text.append(chr(byte))
        elif 0xC2 <= byte <= 0xF4:
            lacking = 1 if byte < 0xE0 else 2 if byte < 0xF0 else 3
            low = {0xE0: 0xA0, 0xF0: 0x90}.get(byte, 0x80)
            high = {0xED: 0x9F, 0xF4: 0x8F}.get(byte, 0xBF)
        else:
            text.append(BROKEN)
    return "".join(text), data[first:] if lacking else b""


class Decoder:
    """Text of token ids, as a stream: ``feed`` returns what is complete, ``close`` ends the text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.known: dict[bytes, dict[int, tuple[str, bytes]]] = {b"": {}}
        self.open = b""

    def feed(self, ids: Iterable[int]) -> str:
        text, known = [], self.known[self.open]
        for token in ids:
            step = known.get(token)
            if step is None:
                step = known[token] = whole_characters(self.open + self.bytes_of[token])
            text.append(step[0])
            if step[1] != self.open:
                self.open = step[1]
                known = self.known.setdefault(self.open, {})
        return "".join(text)

    def close(self) -> str:
        rest, self.open = self.open, b""
        return BROKEN if rest else ""

    def decode(self, ids: bytes) -> str:
        numbers = memoryview(ids).cast("I")
        parts = [self.feed(numbers[i:i + SLICE]) for i in range(0, len(numbers), SLICE)]
        return "".join([*parts, self.close()])


@functools.lru_cache(maxsize=1)
def _coders(ranks_file: str) -> tuple[Encoder, Decoder]:
    ranks = read_ranks(ranks_file)
    return Encoder(ranks), Decoder(ranks)


def encode_texts(
    docs: DataFrame, ranks_file: str, *, id_col: str = "doc_id", text_col: str = "text", with_decoded: bool = False,
) -> DataFrame:
    """One row per row of ``docs``: id, ids (little-endian 32-bit token ids) and decoded.

    ``decoded`` is the text decoded from the ids, and left out unless asked
    for.  Null texts count as empty and have no tokens; special tokens are
    ordinary text.  Other columns are ignored.  ``ranks_file`` must exist on
    every worker.
    """
    names = ["_id", "ids", "decoded"][:3 if with_decoded else 2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coders(ranks_file)
        for batch in trimmed(small_batches(batches, 1)):
            ids = [encoder.encode(text.as_py()) for text in batch.column(1)]
            columns = [batch.column(0), pa.array(ids, pa.binary())]
            if with_decoded:
                columns.append(pa.array(map(decoder.decode, ids), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"_id {docs.schema[id_col].dataType.simpleString()}, ids binary" + ", decoded string" * with_decoded
    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string")).mapInArrow(
        encode, schema
    ).withColumnRenamed("_id", id_col)


def decode_ids(ids: Iterable[bytes], ranks_file: str) -> Iterator[str]:
    """Texts of little-endian 32-bit token ids."""
    return map(_coders(ranks_file)[1].decode, ids)
