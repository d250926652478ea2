"""Merkle proofs against a tree built in plain Python, on made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cartwise.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place int, root string"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def joined_hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return joined_hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def climb(nodes):
    """Root, and for each node the hashes left and right of its path, level by level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                beside = "".join(nodes[run.start:i]), "".join(nodes[i + 1:run.stop])
                for member in below[i]:
                    paths[member].append(beside)
        nodes = [joined_hash(nodes[run.start:run.stop]) for run in runs]
        below = [sum(below[run.start:run.stop], []) for run in runs]
    return nodes[0], paths


def made_up_rows():
    rng = random.Random(3)
    sizes = {None: 4, "": 1, "a": 2, "b": 61, "é": 28, "z": 3, "zz": 9}
    rows = [(source, rng.choice([None, "en"]), rng.choice([None, 7]), rng.choice([None, "", "ü x\ny", "line\n" * 9]))
            for source, size in sizes.items() for _ in range(size)]
    rng.shuffle(rows)
    return [(i - 5, *row) for i, row in enumerate(rows)]


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_proofs_equal_a_plain_tree(spark, block_levels):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "x", 1, "y") for row in rows], SCHEMA).repartition(4)
    text = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = {r.doc_id: r for r in merkle.prove_rows(docs, COLUMNS, found={"text": text}, block_levels=block_levels).collect()}
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: climb([leaf(row) for row in groups[name]]) for name in names}
    root, tops = climb([trees[name][0] for name in names])
    assert len(found) == len(rows)
    for name, top in zip(names, tops):
        for row, path in zip(groups[name], trees[name][1]):
            got, path = found[row[0]], path + top
            folded = leaf((*row[:4], row[4].replace("\n", "") if row[4] and row[0] % 2 == 0 else row[4]))
            for left, right in path:
                folded = joined_hash([left, folded, right])
            assert (got.leaf, got.subroot, got.root) == (leaf(row), trees[name][0], root)
            assert got.proof_sha256 == joined_hash(left + right for left, right in path)
            assert (got.folded_root, got.verified) == (folded, folded == root)
            assert got.verified == (row[0] % 2 != 0 or "\n" not in (row[4] or ""))


def test_single_row_repeated_rows_and_empty_table(spark):
    one = (1, None, None, None, None, "x", 1, "y")
    row = merkle.prove_rows(spark.createDataFrame([one], SCHEMA), COLUMNS).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == joined_hash([])
    copies = merkle.prove_rows(spark.createDataFrame([one] * 5, SCHEMA), COLUMNS).collect()
    assert len(copies) == 5 and all(r.verified for r in copies)
    assert merkle.prove_rows(spark.createDataFrame([], SCHEMA), COLUMNS).collect() == []
