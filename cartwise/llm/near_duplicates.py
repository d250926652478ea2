"""Exact similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their sets reaches a
threshold.  No link is missed:

1. Documents with equal sets form one class; only classes are compared.
2. Classes that can link share one of their first few n-grams in a common
   order (prefix filter).  N-grams found in many documents come last in that
   order, so a shared passage does not bring unrelated documents together.
3. The classes under one n-gram are cut into tiles of similar set size.  In a
   tile, hashed bitmaps are compared: the bits in which two of them differ
   bound the overlap from above.  Classes that may link form a cluster.
4. The n-gram sets themselves move once, to their cluster, where the sorted
   arrays are intersected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.joins import sized, stored
from cartwise.llm.text import WordHasher, gram_hashes, mix, release_memory, small_batches, trimmed

WORDS = 5
PERCENT = 80
COMMON_DOCS = 20
MAX_COMMON = 200_000
TILE = 2_000
ROW_GRAMS = 2_000
COMPARED = 1 << 19
BUCKET_ROWS = 20_000
BROADCAST_ROWS = 500_000


def shingle_sets(texts: pa.Array, hasher: WordHasher, words: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes per text; a shorter text is one n-gram, an empty one has none."""
    hashes, bounds = hasher.hash(texts)
    grams = gram_hashes(hashes, words)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= words:
            found = np.sort(grams[start:end - words + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        else:
            sets.append(gram_hashes(hashes[start:end], end - start) if end > start else hashes[:0])
    return sets


def set_hash(grams: np.ndarray) -> int:
    """Signed 64-bit hash of a set, the same for any order."""
    total = mix(grams + np.uint64(len(grams))).sum(dtype=np.uint64)
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def bitmap(grams: np.ndarray) -> bytes:
    """Parity of the n-grams per hashed bit; a bit for every one or two n-grams.

    Every differing bit of two bitmaps needs an n-gram that only one set has.
    """
    size = 64
    while 2 * size < len(grams):
        size *= 2
    counts = np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def common_shingles(docs: DataFrame, text_col: str, words: int) -> np.ndarray:
    """Sorted hashes of n-grams that many documents share, at most ``MAX_COMMON``.

    Only the order of n-grams depends on this list, and with it the number of
    comparisons; the links found do not.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in trimmed(batches):
            seen, sets = set(), [np.empty(0, np.uint64)]
            for part in small_batches([batch], 0):
                for grams in shingle_sets(part.column(0), hasher, words):
                    key = hash(grams.tobytes())
                    if key not in seen:
                        seen.add(key)
                        sets.append(grams)
            grams = np.concatenate(sets)
            del sets
            grams.sort()
            first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
            times = np.diff(np.append(first, len(grams)))
            often = times >= 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[first[often]].view(np.int64)), pa.array(times[often])], names=["gram", "n"]
            )

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "gram long, n long")
    common = counted.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_DOCS)
    top = common.orderBy(F.desc("n"), "gram").limit(MAX_COMMON).toArrow()
    return np.sort(top["gram"].to_numpy().view(np.uint64))


def signatures(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Per row: id, text_hash, node (hash of the n-gram set, null if empty), n, bits and prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, text_col, words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, common = WordHasher(), shared.value
        for batch in trimmed(small_batches(batches, 2)):
            sets = shingle_sets(batch.column(2), hasher, words)
            prefixes = []
            for grams in sets:
                size = len(grams) - -(-percent * len(grams) // 100) + 1
                if len(common) and len(grams):
                    place = np.minimum(np.searchsorted(common, grams), len(common) - 1)
                    often = common[place] == grams
                    grams = np.concatenate([grams[~often], grams[often]])
                prefixes.append(grams[:size].view(np.int64))
            offsets = np.cumsum([0, *map(len, prefixes)])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.array([set_hash(grams) if len(grams) else None for grams in sets], pa.int64()),
                pa.array([len(grams) for grams in sets], pa.int64()),
                pa.array([bitmap(grams) for grams in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate([np.empty(0, np.int64), *prefixes])),
            ], names=["id", "text_hash", "node", "n", "bits", "prefix"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("string").alias("text")
    ).mapInArrow(sign, f"id {id_type}, text_hash long, node long, n long, bits binary, prefix array<long>")


def tiled(members: DataFrame, percent: int) -> DataFrame:
    """Deal the members of each group (columns grp, size, low, high, node, n) to tiles of bounded size.

    A tile takes two neighbouring bands of set sizes, outside of which no pair
    can link.  The group's least and greatest n, low and high, tell its first
    and last band; a tile of only one of them would repeat a part of the next
    tile, so it is left out.  Large groups are also split by a hash into parts,
    with a tile for each pair of parts.
    """
    def band(n: str) -> Column:
        return F.floor(F.log(F.col(n).cast("double")) / (math.log(100 / percent) * 1.001))

    first, last = band("low"), F.greatest(band("low"), band("high") - 1)
    parts = F.ceil(F.col("size") / TILE).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    dealt = members.withColumns({"_own": own, "_other": F.explode(F.sequence(F.lit(0), parts - 1))})
    bands = F.sequence(F.greatest(band("n") - 1, first), F.least(band("n"), last))
    return dealt.withColumn("_low", F.explode(bands)).withColumn(
        "tile", F.xxhash64("grp", "_low", F.least("_own", "_other"), F.greatest("_own", "_other"))
    ).drop("_own", "_other", "_low")


def may_link(n: np.ndarray, bits: list[bytes], percent: int) -> np.ndarray:
    """Square matrix: whether bit counts leave room for the overlap that a link needs."""
    width = min(map(len, bits))
    rows = np.zeros((len(bits), width // 8), np.uint64)
    for i, row in enumerate(bits):
        rows[i] = np.bitwise_xor.reduce(np.frombuffer(row, np.uint64).reshape(-1, width // 8))
    result = np.empty((len(n), len(n)), bool)
    step = max(1, 4_000_000 // rows.size)
    for i in range(0, len(n), step):
        differing = np.bitwise_count(rows[i:i + step, None] ^ rows).sum(axis=2, dtype=np.int64)
        total = n[i:i + step, None] + n
        overlap = np.minimum((total - differing) // 2, np.minimum(n[i:i + step, None], n))
        result[i:i + step] = 100 * overlap >= percent * (total - overlap)
    return result


def clusters(near: np.ndarray) -> np.ndarray:
    """Number of the component of each row of a symmetric matrix."""
    labels = np.full(len(near), -1)
    for i in range(len(near)):
        if labels[i] < 0:
            reached = near[i].copy()
            reached[i] = True
            front = reached
            while front.any():
                front = near[front].any(axis=0) & ~reached
                reached = reached | front
            labels[reached] = i
    return labels


def links(near: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Components by exact similarity, given which pairs may link."""
    labels = np.arange(len(sets))
    sizes = np.array([len(grams) for grams in sets])
    for i, grams in enumerate(sets):
        others = np.flatnonzero(near[i, i + 1:] & (labels[i + 1:] != labels[i])) + i + 1
        if not len(others):
            continue
        for part in np.split(others, np.flatnonzero(np.diff(np.cumsum(sizes[others]) // COMPARED)) + 1):
            joined = np.concatenate([sets[j] for j in part])
            found = grams[np.minimum(np.searchsorted(grams, joined), len(grams) - 1)] == joined
            overlap = np.add.reduceat(found, np.cumsum(sizes[part]) - sizes[part], dtype=np.int64)
            linked = part[100 * overlap >= percent * (sizes[part] + sizes[i] - overlap)]
            if len(linked):
                labels[np.isin(labels, labels[linked])] = labels[i]
    return labels


def join_tiles(tiles: DataFrame, rows: int, components: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """Edges (node, root) from each tile, one per member that is in a component with others.

    Many small tiles share a task's group; a tile is never split.
    """
    buckets = max(1, rows // BUCKET_ROWS)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["tile", "node"], kind="stable").drop_duplicates(["tile", "node"])
        tile, node = frame["tile"].to_numpy(), frame["node"].to_numpy()
        borders = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1], True])
        found, roots = [], []
        for start, end in zip(borders, borders[1:]):
            if end - start > 1:
                labels = components(frame.iloc[start:end])
                _, first, member = np.unique(labels, return_index=True, return_inverse=True)
                found.append(node[start:end])
                roots.append(node[start:end][first][member])
        result = pd.DataFrame({
            "node": np.concatenate([node[:0], *found]), "root": np.concatenate([node[:0], *roots])
        })
        release_memory()
        return result[result["node"] != result["root"]]

    bucket = F.pmod(F.xxhash64("tile", F.lit(1)), F.lit(buckets))
    return tiles.groupBy(bucket).applyInPandas(compare, "node long, root long")


def comparable(rows: DataFrame, key: str, percent: int) -> DataFrame:
    """Rows whose key has other members; a pair must be close in n.

    Adds the key's number of rows as ``size`` and its least and greatest n as
    ``low`` and ``high``.  The rows move once, to their key.
    """
    same = Window.partitionBy(key)
    known = rows.withColumns({
        "size": F.count("*").over(same), "low": F.min("n").over(same), "high": F.max("n").over(same)
    })
    return known.where((F.col("size") > 2) | (F.col("size") == 2) & (100 * F.col("low") >= percent * F.col("high")))


def candidate_clusters(classes: DataFrame, percent: int) -> DataFrame:
    """Columns node and root: classes that may link, directly or through others."""
    keyed = classes.select("node", "n", F.explode("prefix").alias("grp"))
    dealt = tiled(comparable(keyed, "grp", percent), percent).select("tile", "node", "n")
    members = stored(comparable(dealt, "tile", percent).select("tile", "node", "n"))
    bits = classes.select(F.col("node").alias("_node"), "bits")
    # Sorted by class, the bitmap that a class has in all its tiles compresses well on its way there.
    tiles = members.join(bits.hint("merge"), F.col("node") == F.col("_node")).drop("_node")

    def by_bits(tile: pd.DataFrame) -> np.ndarray:
        return clusters(may_link(tile["n"].to_numpy(), tile["bits"].tolist(), percent))

    return connected_components(join_tiles(tiles, members.count(), by_bits))


def exact_components(
    docs: DataFrame, id_col: str, text_col: str, classes: DataFrame, candidates: DataFrame, words: int, percent: int,
) -> DataFrame:
    """Columns node and root: components of classes by exact similarity."""
    candidates = stored(candidates)
    members = stored(candidates.join(
        classes.select(F.col("node").alias("_node"), "first_id", "text_hash", "n"), F.col("node") == F.col("_node")
    ).select("node", F.col("root").alias("grp"), "first_id", "text_hash", "n"))
    # A member with many n-grams takes the room of several.
    sizes = members.groupBy(F.col("grp").alias("_root")).agg(
        F.sum(F.ceil(F.col("n") / ROW_GRAMS)).alias("size"), F.min("n").alias("low"), F.max("n").alias("high")
    )
    wanted = sized(members.join(sizes, F.col("grp") == F.col("_root")).drop("_root", "n"), BROADCAST_ROWS)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text")).join(
        wanted, F.col("_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("text_hash"))
    ).select("node", "grp", "size", "low", "high", "text")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in trimmed(small_batches(batches, 5)):
            sets = shingle_sets(batch.column(5), hasher, words)
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:5], pa.array([len(grams) for grams in sets], pa.int64()),
                pa.array([grams.tobytes() for grams in sets], pa.binary()),
            ], names=["node", "grp", "size", "low", "high", "n", "grams"])

    members = texts.mapInArrow(with_sets, "node long, grp long, size long, low long, high long, n long, grams binary")
    tiles = tiled(members, percent).select("tile", "node", "n", "grams")

    def by_sets(tile: pd.DataFrame) -> np.ndarray:
        sets = [np.frombuffer(grams, np.uint64) for grams in tile["grams"]]
        return links(may_link(tile["n"].to_numpy(), [bitmap(grams) for grams in sets], percent), sets, percent)

    return connected_components(join_tiles(tiles, 20 * candidates.count(), by_sets))


def near_duplicate_components(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT,
) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles and component_id.

    Words are runs of characters other than ASCII white space, lower-cased in
    A-Z.  Documents link when their sets of ``words``-word n-grams have a
    Jaccard similarity of ``percent`` per cent or more; component_id is the
    smallest id reachable by links.  A text of fewer words is one n-gram.
    Null and empty texts have no n-grams and keep their own id; a null id is
    never the smallest unless all are null.  Other columns are ignored.
    """
    signed = stored(signatures(docs, id_col, text_col, words, percent))
    classes = stored(signed.where("n > 0").groupBy("node").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "n", "bits", "prefix")).alias("first")
    ).select("node", F.col("first.id").alias("first_id"), "first.text_hash", "first.n", "first.bits", "first.prefix"))
    candidates = candidate_clusters(classes, percent)
    linked = stored(exact_components(docs, id_col, text_col, classes, candidates, words, percent))
    ids = classes.select(F.col("node").alias("_node"), "first_id")
    members = stored(linked.join(ids, F.col("node") == F.col("_node")).select("node", "root", "first_id"))
    smallest = members.groupBy(F.col("root").alias("_root")).agg(F.min("first_id").alias("component_id"))
    renamed = members.join(smallest, F.col("root") == F.col("_root")).select(F.col("node").alias("_linked"), "component_id")
    named = ids.join(renamed, F.col("_node") == F.col("_linked"), "left").select(
        "_node", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return signed.select("id", "n", "node").join(named, F.col("node") == F.col("_node"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
