"""Merkle trees and proofs against trees built in one place."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from scanhouse.llm.merkle import folded, leaf_hash, with_proofs


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def root_of(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout, block_levels", [(2, 1), (3, 1), (8, 4)])
def test_roots_and_proofs(spark, fanout, block_levels):
    sizes = {None: 1, "a": 1, "b": 27, "c": 50, "é": 7, "\U0001f600": 13, "￮": 2}
    rows = [(i if i % 11 else None, group, f"text {i}", "Leaf") for group, n in sizes.items() for i in range(n)]
    rows += [(5, "c", "text 5", "Leaf")] * 4  # repeated rows
    df = spark.createDataFrame(rows, "id long, group string, text string, tree string")
    leaves = df.withColumn("leaf", leaf_hash(F.col("id"), F.col("text")))
    found = with_proofs(leaves, "group", "id", fanout=fanout, block_levels=block_levels)
    found = found.withColumn("led_to", folded(F.col("row.leaf"), F.col("proof"))).collect()
    assert len(found) == len(rows)

    groups = defaultdict(list)
    for i, group, text, _ in rows:
        name = "-" if i is None else f"{len(str(i))}:{i}"
        groups[group].append(((i is not None, i or 0), digest(f"{name}{len(text)}:{text}")))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: root_of([leaf for _, leaf in sorted(groups[g])], fanout) for g in order}
    root = root_of([subroots[g] for g in order], fanout)
    for r in found:
        assert (r.subroot, r.root, r.led_to) == (subroots[r.row.group], root, root)
    assert sorted(r.row.leaf for r in found) == sorted(leaf for g in groups.values() for _, leaf in g)


def test_empty_and_single(spark):
    df = spark.createDataFrame([(1, None, "", 0)], "id long, group string, text string, place int")
    leaves = df.withColumn("leaf", leaf_hash(F.col("id"), F.col("text")))
    only = with_proofs(leaves, "group", "id").first()
    assert only.row.leaf == only.subroot == only.root == digest("1:10:") and only.proof == []
    assert with_proofs(leaves.limit(0), "group", "id").count() == 0
