"""Near-duplicate texts by SimHash, linked exactly through vantage-point trees.

A fingerprint keeps, for each of 64 bits, what most word shingles of a text hash
to; texts with few differing words differ in few bits. Fingerprints form a metric
space under the Hamming distance, so a vantage-point tree can search it: a node
splits fingerprints by their distance to one of them, and the triangle inequality
tells which side can hold neighbours. A small top tree deals all fingerprints out
to shards. One that lies within reach of a shard's boundary is also sent across it,
so every pair within the distance meets in some shard, where a local tree finds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scanhouse.operators.components import connected_components
from scanhouse.llm.frames import keyed_rows, read_table
from scanhouse.llm.words import word_lists
from scanhouse.session import checkpoint

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Distinct fingerprints that place the vantage points of the top tree.
SAMPLE = 20_000
#: Fingerprints that a shard should hold.
SHARD = 32_768
#: Below this many fingerprints, comparing all is faster than splitting further.
LEAF = 512
BLOCK = 8_192

#: A tree is a shard number, or (vantage point, radius, tree within it, tree beyond it).
Tree = int | tuple


def simhash(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text, A-Z in lower case; 0 if it has no words.

    A text of fewer words than a shingle is one shingle.
    """
    votes, total, rest = np.zeros(64, np.int64), 0, []
    for words in word_lists((text or b"").lower()):
        words = rest + words
        rest = words[max(0, len(words) - width + 1):]
        if len(words) >= width:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(words) - width + 1)
            votes += _bits(hashes)
            total += len(hashes)
    if not total and rest:
        votes, total = _bits(np.array([xxh64_intdigest(b" ".join(rest), HASH_SEED)], np.uint64)), 1
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def _bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    flags = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return flags.sum(axis=0, dtype=np.int64)


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row, the fingerprint as a signed long. A NULL text has no words."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py()) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary")).mapInArrow(
        hashed, f"id {kind}, fingerprint bigint")


def distances(keys: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(keys ^ vantage).astype(np.int16)


def plant(sample: np.ndarray, share: float, numbers: Iterator[int], rng: np.random.Generator) -> Tree:
    """A tree over a sample whose shards each hold ``share`` of it at most.

    ``numbers`` are the shard numbers. A split that leaves one side empty ends the branch.
    """
    if share >= 1 or len(sample) < 8:
        return next(numbers)
    vantage = sample[rng.integers(len(sample))]
    away = distances(sample, vantage)
    radius = int(np.median(away))
    if (away <= radius).all():
        return next(numbers)
    near, far = sample[away <= radius], sample[away > radius]
    return (vantage, radius, plant(near, share * len(sample) / len(near), numbers, rng),
            plant(far, share * len(sample) / len(far), numbers, rng))


def shards_within(tree: Tree, keys: np.ndarray, reach: int, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Shards that can hold anything within ``reach`` bits of ``keys[at]``, each with those positions."""
    if not isinstance(tree, tuple):
        yield tree, at
    elif len(at):
        vantage, radius, near, far = tree
        away = distances(keys[at], vantage)
        yield from shards_within(near, keys, reach, at[away <= radius + reach])
        yield from shards_within(far, keys, reach, at[away > radius - reach])


def near_pairs(
    keys: np.ndarray, held: np.ndarray, asked: np.ndarray, reach: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``reach`` bits, one from ``held`` and one from ``asked``, in blocks."""
    if not len(held) or not len(asked):
        return
    away = radius = None
    if len(held) > LEAF:
        vantage = keys[held[rng.integers(len(held))]]
        away = distances(keys[held], vantage)
        radius = np.median(away)
    if away is None or (away <= radius).all():
        for i in range(0, len(held), LEAF):
            for j in range(0, len(asked), BLOCK):
                a, b = held[i:i + LEAF], asked[j:j + BLOCK]
                x, y = np.nonzero(np.bitwise_count(keys[a][:, None] ^ keys[b][None, :]) <= reach)
                yield a[x], b[y]
        return
    asked_away = distances(keys[asked], vantage)
    yield from near_pairs(keys, held[away <= radius], asked[asked_away <= radius + reach], reach, rng)
    yield from near_pairs(keys, held[away > radius], asked[asked_away > radius - reach], reach, rng)


class Groups:
    """Which of n things are linked, directly or through others."""

    def __init__(self, n: int) -> None:
        self.first = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        n, a, b = len(self.first), self.first[a], self.first[b]
        joined: dict[int, int] = {}

        def find(x: int) -> int:
            while x in joined:
                x = joined[x]
            return x

        for pair in np.unique(np.minimum(a, b)[a != b] * n + np.maximum(a, b)[a != b]).tolist():
            x, y = sorted((find(pair // n), find(pair % n)))
            if x != y:
                joined[y] = x
        if joined:
            to = np.arange(n)
            for x in joined:
                to[x] = find(x)
            self.first = to[self.first]


def near_links(keys: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_bits`` of each other into groups.

    ``keys`` has the distinct fingerprints. A shard returns each linked fingerprint
    once, with the first of its group there, and not all pairs of a group.
    """
    count = keys.count()
    sample = keys.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toArrow()["fingerprint"].to_numpy().view(np.uint64)
    tree = plant(sample, SHARD / max(count, 1), iter(range(count + 1)), np.random.default_rng(0))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            everything, home = np.arange(len(found)), np.zeros(len(found), np.int64)
            for shard, at in shards_within(tree, found, 0, everything):
                home[at] = shard
            for shard, at in shards_within(tree, found, max_bits, everything):
                at = at[home[at] <= shard]  # of two shards, the lower one's fingerprints visit the other
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), shard)), pa.array(found[at].view(np.int64)), pa.array(home[at] == shard)],
                    ["shard", "fingerprint", "held"])

    def linked(table: pa.Table) -> pa.Table:
        found = table["fingerprint"].to_numpy().view(np.uint64)
        held = np.flatnonzero(table["held"].to_numpy(zero_copy_only=False))
        groups = Groups(len(found))
        for a, b in near_pairs(found, held, np.arange(len(found)), max_bits, np.random.default_rng(0)):
            groups.link(a, b)
        rest = np.flatnonzero(groups.first != np.arange(len(found)))
        return pa.table({"a": found[rest].view(np.int64), "b": found[groups.first[rest]].view(np.int64)})

    shards = keys.select("fingerprint").mapInArrow(dealt, "shard bigint, fingerprint bigint, held boolean")
    return shards.groupBy("shard").applyInArrow(linked, "a bigint, b bigint")


def near_duplicate_groups(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS
) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``df``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links. NULL and empty texts
    share fingerprint 0. Rows with a NULL id link others, but are no one's
    smallest id. Only id and text are read, so other columns can't clash.
    """
    found = checkpoint(fingerprints(df, id_col, text_col))
    keys = checkpoint(found.groupBy("fingerprint").agg(F.min("id").alias("first")))
    roots = connected_components(near_links(keys, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = keys.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return found.join(groups, "fingerprint").select("id", "fingerprint", "component_id")


def without_near_copies(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", key: Column | None = None, **options
) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, NULL last.

    Of rows that share the smallest id, one stays. ``key`` is as in ``keyed_rows``.
    """
    rows = keyed_rows(df, key)
    rank = F.struct(F.col("row")[id_col].isNull().alias("last"), F.col("row")[id_col].alias("id"), "key")
    groups = near_duplicate_groups(rows.select(rank.alias("id"), F.col("row")[text_col].alias("text")), "id", "text", **options)
    copies = groups.filter(F.col("id.key") != F.col("component_id.key")).select("id.key")
    return rows.join(copies, "key", "left_anti").select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its group of near copies."""
    docs = read_table(spark, folder, "documents")
    return near_duplicate_groups(docs).select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )
