"""Merkle manifest: one hash for a dataset, and a proof for each of its rows.

Every row is hashed; rows of a group form a tree in order of their ids, and the
group's roots form the tree of the dataset.  Only hashes are sorted and moved,
never the rows.  A tree is cut into aligned blocks, each small enough for one
task.  Above them the blocks swap roots as in a butterfly network: in every
round, aligned subtrees of equal size exchange their roots place by place, and
each block hashes the common ancestor for itself.  After the last round every
block knows all hashes beside its path, so nothing has to be sent back down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.ordering import sorted_row_number
from cartwise.llm.joins import sized, stored

FANOUT = 3
BLOCK_LEVELS = 7
BUCKET_ROWS = 20_000


def row_hash(values: list[Column]) -> Column:
    """Hex SHA-256 of the values' texts, each after its length in bytes and a colon; ``-`` for null."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def exchange_roots(nodes: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Climb all trees at once: add ``lefts`` and ``rights`` (joined siblings, level by level) and ``root``.

    ``nodes`` has the columns tree, place (from 0), size (nodes in the tree)
    and digest.  Where the last subtree of a tree has fewer nodes than its
    neighbours, its last node answers for the missing ones too.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    none = F.array().cast("array<string>")
    nodes = nodes.withColumns({"lefts": none, "rights": none, "root": F.col("digest")})
    span = 1
    while span < largest:
        nodes = nodes.withColumns({
            "_slot": F.col("place") % span, "_turn": F.floor(F.col("place") / span) % fanout,
            "_above": F.floor(F.col("place") / (span * fanout)),
        })
        stands_in = (F.col("place") == F.col("size") - 1) & (F.col("_turn") > 0) & (F.col("_slot") < span - 1)
        slots = F.when(stands_in, F.sequence("_slot", F.lit(span - 1))).otherwise(F.array("_slot"))
        group = Window.partitionBy("tree", "_above", "_at")
        met = F.array_sort(F.collect_list(F.struct("_turn", "root")).over(group))
        nodes = nodes.withColumn("_at", F.explode(slots)).withColumn("_met", met).where(F.col("_at") == F.col("_slot"))
        left, right = [
            F.array_join(F.filter("_met", side)["root"], "")
            for side in (lambda other: other["_turn"] < F.col("_turn"), lambda other: other["_turn"] > F.col("_turn"))
        ]
        nodes = nodes.withColumns({"_left": left, "_right": right})
        climbs = F.col("size") > span
        nodes = nodes.withColumns({
            "lefts": F.when(climbs, F.array_append("lefts", F.col("_left"))).otherwise(F.col("lefts")),
            "rights": F.when(climbs, F.array_append("rights", F.col("_right"))).otherwise(F.col("rights")),
            "root": F.when(climbs, F.sha2(F.concat("_left", "root", "_right"), 256)).otherwise(F.col("root")),
        }).drop("_slot", "_turn", "_above", "_at", "_met", "_left", "_right")
        span *= fanout
    return stored(nodes)


def tree_levels(leaves: list[str], fanout: int, height: int | None) -> list[list[str]]:
    """Hashes level by level up to ``height``, or up to a single node."""
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + fanout])) for i in range(0, len(below), fanout)])
    return levels


def blocks_of(rows: pa.Table, fanout: int, block_levels: int) -> Iterator[tuple[tuple[int, int], pa.Table, list[list[str]]]]:
    """Key (tree, block), rows and hash levels of each block in a table of whole blocks."""
    rows = rows.sort_by([("tree", "ascending"), ("place", "ascending")])
    keys = list(zip(rows["tree"].to_pylist(), rows["block"].to_pylist()))
    leaves, sizes = rows["leaf"].to_pylist(), rows["size"].to_pylist()
    start = 0
    while start < len(keys):
        end = min(start + fanout ** block_levels, len(keys))
        while keys[end - 1] != keys[start]:
            end -= 1
        height = block_levels if sizes[start] > fanout ** block_levels else None
        yield keys[start], rows.slice(start, end - start), tree_levels(leaves[start:end], fanout, height)
        start = end


def siblings(levels: list[list[str]], place: int, fanout: int) -> Iterator[tuple[str, str]]:
    """Joined hashes left and right of the path from a leaf to the top, level by level."""
    for level in levels[:-1]:
        first = place - place % fanout
        yield "".join(level[first:place]), "".join(level[place + 1:first + fanout])
        place //= fanout


def prove_rows(
    docs: DataFrame, columns: list[str], *, id_col: str = "doc_id", group_col: str = "source",
    found: Mapping[str, Column] | None = None, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """One row per row of ``docs``: id, leaf, subroot, root, proof_sha256, folded_root and verified.

    ``leaf`` hashes ``columns`` of the row.  Leaves of one ``group_col`` value
    ascend by id (nulls first; equal ids by hash); every ``fanout``
    neighbours, the last ones perhaps fewer, are hashed together, level by
    level, to ``subroot``.  The subroots, in order of the groups (null first,
    else bytewise), give ``root`` in the same way.  ``proof_sha256`` hashes
    all siblings on the way from leaf to root.  ``found`` replaces columns by
    what is stored now; ``folded_root`` is the root that follows from that
    row and its old siblings, and ``verified`` tells whether it is ``root``.
    An empty table has no rows and no root.
    """
    leaf = row_hash([F.col(c) for c in columns])
    found = found or {}
    same = F.lit(True)
    for name, value in found.items():
        same &= value.eqNullSafe(F.col(name))
    now = F.when(same, leaf).otherwise(row_hash([found.get(c, F.col(c)) for c in columns]))
    hashed = docs.select(F.col(id_col).alias("_id"), F.col(group_col).alias("_group"), leaf.alias("leaf"), now.alias("now"))
    by_group = F.col("_group").asc_nulls_first()
    ordered = sorted_row_number(hashed, [by_group, F.col("_id").asc_nulls_first(), F.col("leaf")], "_row")
    sizes = ordered.groupBy(F.col("_group").alias("_name")).agg(F.min("_row").alias("_first"), F.count("*").alias("size"))
    trees = sized(sorted_row_number(sizes, [F.col("_first")], "tree"))
    rows = ordered.join(trees, F.col("_group").eqNullSafe(F.col("_name"))).withColumn(
        "place", F.col("_row") - F.col("_first")
    ).withColumn("block", F.floor(F.col("place") / fanout ** block_levels))
    buckets = max(1, ordered.count() // BUCKET_ROWS)
    bucket = F.pmod(F.xxhash64("tree", "block"), F.lit(buckets))

    def block_roots(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [{"tree": tree, "place": block, "digest": levels[-1][0]}
             for (tree, block), _, levels in blocks_of(table, fanout, block_levels)],
            schema=pa.schema([("tree", pa.int64()), ("place", pa.int64()), ("digest", pa.string())]),
        )

    leaves = rows.select("tree", "block", "place", "size", "leaf")
    roots = leaves.groupBy(bucket).applyInArrow(block_roots, "tree long, place long, digest string")
    blocks = exchange_roots(roots.join(
        trees.select("tree", F.ceil(F.col("size") / fanout ** block_levels).alias("size")), "tree"
    ), fanout)
    tops = exchange_roots(blocks.where("place = 0").select(
        F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(trees.count()).alias("size"),
        F.col("root").alias("digest"),
    ), fanout).select((F.col("place") + 1).alias("tree"), "lefts", "rights", F.col("root").alias("top"))
    paths = blocks.select("tree", F.col("place").alias("block"), "lefts", "rights", "root").join(
        tops.withColumnsRenamed({"lefts": "_lefts", "rights": "_rights"}), "tree"
    ).select(
        "tree", "block", F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("lefts", "_lefts").alias("lefts"), F.concat("rights", "_rights").alias("rights"),
    )
    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]

    def prove(table: pa.Table, above: pa.Table) -> pa.Table:
        known = {(path["tree"], path["block"]): path for path in above.to_pylist()}
        ids, columns = [table["_id"].slice(0, 0)], {name: [] for name in names}
        for key, block, levels in blocks_of(table, fanout, block_levels):
            path = known[key]
            upper = list(zip(path["lefts"], path["rights"]))
            ids.append(block["_id"])
            for place, (leaf, folded) in enumerate(zip(levels[0], block["now"].to_pylist())):
                beside = [*siblings(levels, place, fanout), *upper]
                for left, right in beside:
                    folded = sha256(left + folded + right)
                proof = sha256("".join([left + right for left, right in beside]))
                for name, value in zip(names, (leaf, path["subroot"], path["root"], proof, folded)):
                    columns[name].append(value)
        chunks = [chunk for column in ids for chunk in column.chunks]
        return pa.table({"_id": pa.chunked_array(chunks, table["_id"].type)} | {
            name: pa.array(values, pa.string()) for name, values in columns.items()
        })

    proven = rows.select("_id", "tree", "block", "place", "size", "leaf", "now").groupBy(bucket).cogroup(
        paths.groupBy(bucket)
    ).applyInArrow(prove, f"_id {docs.schema[id_col].dataType.simpleString()}, " + ", ".join(f"{n} string" for n in names))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("_id", id_col)
