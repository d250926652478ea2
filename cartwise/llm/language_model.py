"""Language-model scores from a log-frequency Bloom filter of word pairs.

A pair seen c times is stored floor(log2 c) + 1 times, each time with another
level number, so its count is read back by probing level after level until
one is missing.  The word model gives each token its exact add-0.1 estimate;
the pair model mixes that with the token's share of what followed the word
before it.  A text's probability is the mean of both models', so known wording
raises it, while other texts lose no more than a factor of two.

Memory is bounded at every corpus size.  The most frequent words are broadcast
with their exact counts, the others are joined, and pairs found in the filter
that hold such a word are weighed after that join.  The filter is built in
segments, and scored in as many passes as it takes for each part of it to fit
``MAX_FILTER_BYTES``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.joins import stored
from cartwise.llm.text import WordHasher, mix, release_memory, small_batches, trimmed

END = np.uint64(1)
ADDED = 0.1
PAIR_SHARE = 0.3
MAX_WORDS = 500_000
MAX_FILTER_BYTES = 96 << 20
SEGMENT_TOKENS = 1_000_000
BITS_PER_ENTRY = 10
PROBES = 6
# Count that each level stands for: level 1 is a single occurrence, level k about the middle of 2**(k-1) to 2**k.
LEVEL_COUNTS = np.array([0.0, 1.0, *(1.4 * 2.0 ** np.arange(1, 63))])


def tokens(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and the bounds of each text."""
    hashes, bounds = hasher.hash(texts)
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def in_parts(batch: pa.RecordBatch, use: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Values of all texts in the first column, worked out on a few MB at a time."""
    return np.concatenate([np.empty(0, np.uint64), *[use(part.column(0)) for part in small_batches([batch], 0)]])


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; the first follows an end token."""
    before = np.append(END, words[:-1])
    return mix(mix(before) + words)


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, sorted, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], np.diff(np.append(first, len(values)))


class PairFilter:
    """Bloom filter over (pair, level), with a bit array for each leading part of the hash."""

    def __init__(self, segments: list[np.ndarray]):
        sizes = np.array([len(bits) for bits in segments])
        self.sizes = np.maximum(sizes * 8, 1).astype(np.uint64)
        self.offsets = (np.cumsum(sizes) - sizes).astype(np.uint64) * np.uint64(8)
        self.bits = np.concatenate(segments)
        self.present = sizes > 0

    @staticmethod
    def segment_of(pairs: np.ndarray, n_segments: int) -> np.ndarray:
        return ((pairs >> np.uint64(32)) * np.uint64(n_segments) >> np.uint64(32)).astype(np.int64)

    @staticmethod
    def build_segment(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        levels = np.floor(np.log2(counts)).astype(np.int64) + 1
        size = 8 * max(8, -(-int(levels.sum()) * BITS_PER_ENTRY // 8))
        bits = np.zeros(size, bool)
        for level in range(1, levels.max(initial=0) + 1):
            for place in PairFilter.places(pairs[levels >= level], level):
                bits[(place % np.uint64(size)).astype(np.int64)] = True
        return np.packbits(bits, bitorder="little")

    @staticmethod
    def places(pairs: np.ndarray, level: int) -> Iterator[np.ndarray]:
        start = mix(pairs + np.uint64(level))
        step = mix(start) | np.uint64(1)
        for probe in range(PROBES):
            yield start + np.uint64(probe) * step

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """Highest stored level of each pair, 0 for pairs that are not stored."""
        result = np.zeros(len(pairs), np.int64)
        segment = self.segment_of(pairs, len(self.present))
        left = np.flatnonzero(self.present[segment])
        level = 0
        while len(left):
            level += 1
            start = mix(pairs[left] + np.uint64(level))
            step = mix(start) | np.uint64(1)
            for probe in range(PROBES):
                own = segment[left]
                place = (start + np.uint64(probe) * step) % self.sizes[own] + self.offsets[own]
                hit = self.bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1
                kept = hit.astype(bool)
                left, start, step = left[kept], start[kept], step[kept]
            result[left] = level
        return result


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """Columns word (hash) and n over all tokens; sums per batch are formed before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in trimmed(batches):
            words, times = counted(in_parts(batch, lambda texts: tokens(texts, hasher)[0]))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], names=["word", "n"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")
    )


def frequent_words(counts: DataFrame, max_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of all words above a count that at most ``max_words`` words reach."""
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toArrow().to_pandas()
    fitting = by_count["n"][by_count["words"].cumsum() <= max_words]
    least = int(fitting.min()) if len(fitting) else 1 << 62
    table = counts.where(F.col("n") >= least).toArrow()
    words, times = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(words)
    return words[order], times[order]


def filter_segments(docs: DataFrame, text_col: str, n_segments: int) -> DataFrame:
    """Columns segment and bits: the filter over all pairs."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in trimmed(batches):
            pairs, times = counted(in_parts(batch, lambda texts: pair_hashes(tokens(texts, hasher)[0])))
            borders = np.searchsorted(PairFilter.segment_of(pairs, n_segments), np.arange(n_segments + 1))
            parts = [(pairs[a:b], times[a:b]) for a, b in zip(borders, borders[1:])]
            yield pa.RecordBatch.from_arrays([
                pa.array(range(n_segments), pa.int32()),
                pa.array([p[t == 1].tobytes() for p, t in parts], pa.binary()),
                pa.array([p[t > 1].tobytes() for p, t in parts], pa.binary()),
                pa.array([t[t > 1].astype(np.uint32).tobytes() for _, t in parts], pa.binary()),
            ], names=["segment", "once", "more", "times"])

    def build(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        once = np.frombuffer(b"".join(frame["once"]), np.uint64)
        more = np.frombuffer(b"".join(frame["more"]), np.uint64)
        times = np.frombuffer(b"".join(frame["times"]), np.uint32)
        pairs = np.concatenate([once, more])
        order = np.argsort(pairs)
        pairs, times = pairs[order], np.concatenate([np.ones(len(once), np.int64), times])[order]
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
        sums = np.add.reduceat(times, first) if len(first) else times
        bits = PairFilter.build_segment(pairs[first], sums)
        release_memory()
        return pd.DataFrame({"segment": [key[0]], "bits": [bits.tobytes()]})

    collected = docs.select(F.col(text_col).cast("string")).mapInArrow(
        collect, "segment int, once binary, more binary, times binary"
    )
    return collected.groupBy("segment").applyInPandas(build, "segment int, bits binary")


def filter_parts(segments: DataFrame, n_segments: int, max_bytes: int) -> Iterator[PairFilter]:
    """The filter in parts of at most ``max_bytes`` (or one segment), each with the other segments left empty."""
    sizes = segments.select("segment", F.length("bits").alias("size")).orderBy("segment").collect()
    part, used = 0, 0
    numbers: list[list[int]] = [[]]
    for row in sizes:
        if used + row["size"] > max_bytes and numbers[part]:
            numbers.append([])
            part, used = part + 1, 0
        numbers[part].append(row["segment"])
        used += row["size"]
    for chosen in numbers:
        bits = [np.empty(0, np.uint8)] * n_segments
        for row in segments.where(F.col("segment").isin(chosen)).toLocalIterator():
            bits[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
        yield PairFilter(bits)


def score_texts(
    docs: DataFrame, training: Column, *, id_col: str = "doc_id", text_col: str = "text",
    pair_share: float = PAIR_SHARE, max_words: int = MAX_WORDS, max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """One row per row of ``docs``: id, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from rows where ``training`` holds.  Tokens are lower-cased
    (A-Z) words between ASCII white space and one end token per text.
    base_score sums log10 of each token's add-0.1 probability, from exact
    counts; score is the log10 probability under the mean of both models.  Null texts
    count as empty: one end token.  Repeated rows are scored alike; without
    training rows every token is unknown.
    """
    learned = docs.where(training)
    counts = stored(word_counts(learned, text_col))
    n_train, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_segments = max(1, -(-n_train // SEGMENT_TOKENS))
    segments = stored(filter_segments(learned, text_col, n_segments))
    mass = n_train + ADDED * (n_distinct + 1)
    odds = pair_share / (1 - pair_share)
    open_pairs = ["words", "befores", "levels"]
    context = docs.sparkSession.sparkContext
    table = context.broadcast(frequent_words(counts, max_words))
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("string").alias("text")
    )

    def scan(part: PairFilter) -> DataFrame:
        shared = context.broadcast(part)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher()
            known_words, known_counts = table.value
            for batch in trimmed(small_batches(batches, 2)):
                words, bounds = tokens(batch.column(2), hasher)
                distinct, place = np.unique(words, return_inverse=True)
                found = np.minimum(np.searchsorted(known_words, distinct), max(len(known_words) - 1, 0))
                times = np.zeros(len(distinct), np.int64)
                if len(known_words):
                    times = np.where(known_words[found] == distinct, known_counts[found], 0)
                times = times[place]
                # What is known of each token: its count, or -1 - its place among the text's words to be joined.
                known, rest = times.copy(), []
                for a, b in zip(bounds, bounds[1:]):
                    rare = a + np.flatnonzero(times[a:b] == 0)
                    found, place, n = np.unique(words[rare].view(np.int64), return_inverse=True, return_counts=True)
                    known[rare] = -1 - place
                    rest.append((found, n))
                starts = bounds[:-1]
                before = np.append(0, known[:-1])
                before[starts] = known[bounds[1:] - 1]
                levels = shared.value.levels(pair_hashes(words))
                ready = np.flatnonzero((levels > 0) & (known > 0) & (before > 0))
                pairs_share = np.minimum(LEVEL_COUNTS[levels[ready]], before[ready]) / before[ready]
                gain = np.zeros(len(words))
                gain[ready] = np.log10(1 + odds * pairs_share * mass / (known[ready] + ADDED))
                later = (levels > 0) & ((known < 0) | (before < 0))
                ends = pa.array(np.append(0, np.cumsum(np.add.reduceat(later, starts, dtype=np.int64))), pa.int32())
                logs = np.where(times > 0, np.log10(times + ADDED), 0.0)
                entries = pa.StructArray.from_arrays([
                    pa.array(np.concatenate([w for w, _ in rest])), pa.array(np.concatenate([n for _, n in rest])),
                ], names=["word", "n"])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(1), pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat(times > 0, starts, dtype=np.int64)),
                    pa.array(np.add.reduceat(logs, starts)), pa.array(np.add.reduceat(gain, starts)),
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *[len(w) for w, _ in rest]]), pa.int32()), entries),
                    *[pa.ListArray.from_arrays(ends, pa.array(values[later])) for values in (known, before)],
                    pa.ListArray.from_arrays(ends, pa.array(levels[later].astype(np.int8))),
                ], names=["id", "text_hash", "n_tokens", "known", "logs", "gain", "rest", *open_pairs])

        return texts.mapInArrow(
            score, f"id {id_type}, text_hash long, n_tokens long, known long, logs double, gain double, "
                   "rest array<struct<word: long, n: long>>, words array<long>, befores array<long>, levels array<tinyint>"
        )

    same_text = ["id", "text_hash"]
    first, *others = [
        stored(scan(part) if number == 0 else scan(part).select(*same_text, "gain", *open_pairs))
        for number, part in enumerate(filter_parts(segments, n_segments, max_filter_bytes))
    ]
    rest = first.select(*same_text, F.explode("rest").alias("rest")).select(*same_text, "rest.word", "rest.n").distinct()
    rare = counts.select(F.col("word").alias("_word"), F.col("n").alias("times"))
    times = F.coalesce("times", F.lit(0))
    added = rest.join(rare, F.col("word") == F.col("_word"), "left").groupBy(
        F.col("id").alias("_id"), F.col("text_hash").alias("_text")
    ).agg(
        F.sum(F.when(times > 0, F.col("n")).otherwise(0)).alias("_known"),
        F.sum(F.col("n") * F.log10(times + ADDED)).alias("_logs"),
        F.sort_array(F.collect_list(F.struct("word", times.alias("times"))))["times"].alias("_times"),
    )
    scored = first.join(added, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_text")), "left")
    if others:
        more = functools.reduce(DataFrame.union, [other.distinct() for other in others]).groupBy(
            F.col("id").alias("_id2"), F.col("text_hash").alias("_text2")
        ).agg(F.sum("gain").alias("_gain"), *[F.flatten(F.collect_list(c)).alias(f"_{c}") for c in open_pairs])
        scored = scored.join(
            more, F.col("id").eqNullSafe(F.col("_id2")) & (F.col("text_hash") == F.col("_text2"))
        ).withColumns({"gain": F.col("gain") + F.col("_gain")} | {c: F.concat(c, f"_{c}") for c in open_pairs})

    def joined_gain(total: Column, pair: Column) -> Column:
        word, before = [
            F.when(pair[c] > 0, pair[c]).otherwise(F.get("_times", (-1 - pair[c]).cast("int"))) for c in open_pairs[:2]
        ]
        seen = F.get(F.lit(LEVEL_COUNTS.tolist()), pair["levels"].cast("int"))
        share = F.least(seen, before) / before
        return total + F.when((word > 0) & (before > 0), F.log10(1 + odds * share * mass / (word + ADDED))).otherwise(0.0)

    scored = scored.withColumn("gain", F.aggregate(F.arrays_zip(*open_pairs), F.col("gain"), joined_gain))
    base = F.col("logs") + F.coalesce("_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(mass))
    gain = F.col("gain") + F.col("n_tokens") * float(np.log10(1 - pair_share))
    mean_gain = F.greatest(gain, F.lit(0.0)) + F.log10((1 + F.pow(F.lit(10.0), -F.abs(gain))) / 2)
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), base.alias("base_score"), (base + mean_gain).alias("score"),
    )
