"""Word splitting and word hashing shared by the Python-side operators.

Both word definitions work on UTF-8 bytes, where ASCII letters can be
lower-cased and ASCII separators replaced without touching other letters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEPARATORS = [b for b in range(128) if not chr(b).isalnum()]
_LETTERS_AND_DIGITS = bytes(
    32 if b in _SEPARATORS else ord(chr(b).lower()) if b < 128 else b for b in range(256)
)


SPACES = b" \t\n\x0b\x0c\r"
_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space; none for null."""
    return text.encode().lower().split() if text else []


def letter_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode().translate(_LETTERS_AND_DIGITS).split() if text else []


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that sums and moduli behave."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def gram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, in text order."""
    count = len(word_hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    grams = np.zeros(count, np.uint64)
    for i in range(size):
        grams = mix(grams + word_hashes[i:i + count])
    return grams


def small_batches(batches: Iterable[pa.RecordBatch], text: int, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``max_bytes`` in column number ``text``, to bound a worker's memory."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def trimmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches; after the last one, memory that the task has freed goes back to the system.

    Workers live on between tasks, and what they keep adds up with the JVM's heap.
    """
    yield from batches
    release_memory()


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class WordHasher:
    """64-bit hashes of all lower-cased (A-Z) words between ASCII white space.

    A word's hash is a polynomial in its bytes, taken from running sums over
    the whole buffer, so there is no Python call per word.
    """

    def __init__(self) -> None:
        self.inside = np.ones(256, bool)
        self.inside[list(SPACES)] = False
        self.value = mix(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1))
        self._grow(_CHUNK + 1)

    def _grow(self, size: int) -> None:
        self.up = _powers(_BASE, size)
        self.down = _powers(pow(_BASE, -1, 1 << 64), size)

    def hash(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes in text order, and bounds: text i has the words bounds[i] to bounds[i + 1]."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if not len(texts) or offsets[0] == offsets[-1]:
            return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)
        hashes, counts, row = [], [np.zeros(1, np.int64)], 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _CHUNK, "right")) - 1)
            end = min(end, len(texts))
            found, n_words = self._hash_bytes(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
            hashes.append(found)
            counts.append(n_words)
            row = end
        return np.concatenate(hashes), np.cumsum(np.concatenate(counts))

    def _hash_bytes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(data)
        if size > len(self.up):
            self._grow(size)
        inside = np.zeros(size + 2, bool)
        inside[1:-1] = self.inside[data]
        border = np.zeros(size + 1, bool)
        border[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.value[data] * self.up[:size], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts])
        return hashes, np.diff(np.searchsorted(starts, offsets))
