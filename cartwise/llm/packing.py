"""Best-fit packing of tokenized documents into training sequences.

Documents are tokenized where they lie; only the sizes of their pieces move.
Pieces are dealt at random into groups of bounded size, and each group packs
its pieces in falling order of length.  A sequence has three capacities:
tokens, documents, and attention cost (the sum of squared piece lengths).  Of
the open sequences that can take a piece under all three, the piece joins the
one that fits best: least norm of what is left over, or greatest dot product
of demand and residual capacity.
"""

from __future__ import annotations

import array
import functools
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwise.config import checkpoint_dir
from cartwise.llm.text import small_batches, trimmed

END_OF_DOCUMENT = 0
GROUP_PIECES = 20_000
SPACE_RUN = re.compile(r"\s\s")
# How the byte-level tokenizer splits text before merging.
WORD_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence and the weight of each limit in choosing a sequence."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "norm"


def byte_level_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The same byte-level vocabulary for tiktoken, which is faster on single words."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(map(byte_of.get, t)): i for t, i in tokenizer.get_vocab().items() if t not in special}
    return tiktoken.Encoding("words", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={})


class TokenBytes(dict):
    """Little-endian 32-bit token ids of a text, remembered per word.

    The byte-level tokenizer never merges across a single space, so a text
    without runs of white space can be tokenized word by word, each word with
    the space before it.  Other texts are tokenized whole.
    """

    def __init__(self, tokenizer_file: str, limit: int = 250_000):
        super().__init__()
        self.limit = limit
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.words = byte_level_encoding(self.tokenizer)

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self[chunk] = array.array("I", self.words.encode_ordinary(chunk)).tobytes()
        return ids

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if SPACE_RUN.search(text) or "<|" in text:
            return self.encode_whole(text)
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


@functools.lru_cache(maxsize=2)
def _token_bytes(tokenizer_file: str) -> TokenBytes:
    return TokenBytes(tokenizer_file)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text",
    max_tokens: int = 2048, with_ids: bool = False,
) -> DataFrame:
    """Tokenized pieces of each document: id, piece, start, length, ids_crc32 (and ids).

    A document is its token ids and one end id; a null text counts as empty,
    so every row has at least one piece.  A document of more than
    ``max_tokens`` ids is cut into pieces of that length, the first of which
    takes the remainder.  ``tokenizer_file`` must exist on every worker.
    """
    schema = f"_id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    if with_ids:
        schema += ", ids binary"

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _token_bytes(tokenizer_file)
        for batch in trimmed(small_batches(batches, 1)):
            source, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                data = encoder.encode(text.as_py()) + END_OF_DOCUMENT.to_bytes(4, "little")
                total = len(data) // 4
                cut = (total - 1) % max_tokens + 1
                bounds = [0, *range(cut, total + 1, max_tokens)]
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    part = data[4 * a:4 * b]
                    source.append(row)
                    piece.append(i)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(part)
            columns = [
                batch.column(0).take(pa.array(source, pa.int32())), pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
            ]
            names = ["_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string")).mapInArrow(
        tokenize, schema
    ).withColumnRenamed("_id", id_col)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed in falling order of length."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left = np.empty((len(lengths), 3))
    open_bins = np.empty(0, np.int64)
    used, smallest = 0, lengths.min(initial=capacity.tokens)
    for i in np.argsort(-lengths, kind="stable"):
        demand = np.array([lengths[i], 1, lengths[i] ** 2], float)
        if (demand > limits).any():
            raise ValueError(f"a piece of {lengths[i]} tokens exceeds the capacity of an empty sequence")
        residual = left[open_bins]
        fits = np.flatnonzero((residual >= demand).all(axis=1))
        if len(fits):
            if capacity.rule == "dot":
                score = -((residual[fits] / limits) * (demand / limits)) @ weights
            else:
                score = ((residual[fits] - demand) / limits) ** 2 @ weights
            position = fits[np.argmin(score)]
            target = open_bins[position]
        else:
            target, position = used, len(open_bins)
            left[target] = limits
            open_bins = np.append(open_bins, target)
            used += 1
        sequence[i], offset[i] = target, capacity.tokens - left[target, 0]
        left[target] -= demand
        if left[target, 0] < smallest or left[target, 1] < 1:
            open_bins = np.delete(open_bins, position)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity(), *, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``.

    The rows are checkpointed first, so that each keeps its place if an
    executor is lost.  Groups are dealt by row, whatever the ids hold, and an
    empty input gives an empty result.
    """
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(frame["length"].to_numpy(), capacity)
        frame["sequence_id"] = frame["_group"].to_numpy() * (1 << 32) + sequence
        frame["offset"] = offset
        return frame.drop(columns="_group")

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack, f"{fields}, sequence_id long, offset long")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence with its token ids; ``packed`` must carry ``ids``."""
    placed = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(placed.alias("placed")).select(
        "sequence_id", F.expr("aggregate(placed, cast('' as binary), (a, p) -> concat(a, p.ids))").alias("ids")
    )
