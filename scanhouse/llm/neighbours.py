"""Nearest neighbours by inner product through a tree of k-means clusters.

A tree of cluster centres, fitted on a bounded sample, assigns every vector to a
leaf. A query visits leaves best-bin-first: a priority queue always opens the
nearest centre next. How many leaves it must visit is calibrated: exact neighbours
of some queries are found by scanning all vectors, and the visits are widened until
those would have been found. Leaves are searched where their vectors lie.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanhouse.llm.frames import read_table
from scanhouse.session import checkpoint

#: Vectors that the tree is fitted on, and queries that calibrate it.
SAMPLE = 20_000
CALIBRATION = 200
RECALL = 0.97
#: Children of a node, and the sampled vectors below which a node is a leaf.
BRANCHES = 8
LEAF = 200
#: Vectors, and queries, that one task compares at a time.
BLOCK = 8_192


@dataclass
class Tree:
    """Cluster centres by node number; node 0 is the root, and leaves have no children."""

    longest: float
    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component that gives all the same length.

        The nearest of them to a query are then those with the largest inner product.
        """
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors * vectors).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def grow(self, points: np.ndarray, rng: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(points.mean(axis=0))
        self.children.append([])
        if len(points) > LEAF:
            centres = points[rng.choice(len(points), BRANCHES, replace=False)]
            for _ in range(12):
                nearest = _distances(points, centres).argmin(axis=1)
                used = np.unique(nearest)
                centres = np.stack([points[nearest == i].mean(axis=0) for i in used])
            nearest = _distances(points, centres).argmin(axis=1)
            parts = [points[nearest == i] for i in np.unique(nearest)]
            if len(parts) > 1:
                self.children[node] = [self.grow(part, rng) for part in parts]
        return node

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector falls into, by the nearest centre at each node."""
        points, leaf = self.lifted(vectors), np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, at = waiting.pop()
            leaf[at] = node
            if self.children[node] and len(at):
                nearest = _distances(points[at], np.stack([self.centres[c] for c in self.children[node]])).argmin(axis=1)
                waiting += [(c, at[nearest == i]) for i, c in enumerate(self.children[node])]
        return leaf

    def visits(self, queries: np.ndarray, most: int | None = None) -> Iterator[list[int]]:
        """The first leaves that each query visits, best first; all of them without ``most``."""
        away = _distances(np.column_stack([queries, np.zeros(len(queries))]), np.stack(self.centres))
        for row in away:
            queue, found = [(0.0, 0)], []
            while queue and (most is None or len(found) < most):
                _, node = heapq.heappop(queue)
                if not self.children[node]:
                    found.append(node)
                for child in self.children[node]:
                    heapq.heappush(queue, (row[child], child))
            yield found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (b * b).sum(axis=1)[None, :] - 2 * a @ b.T


def best(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, positions and scores of its ``k`` best vectors, ties to smaller ids, without its ``own`` id.

    A matrix product finds all that could be among them; their scores are then
    summed the same way for every vector, so that equal vectors tie exactly.
    """
    slack = 1e-9 * (1 + np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0))
    for start in range(0, len(queries), 256):
        rough = queries[start : start + 256] @ vectors.T
        for i, row in enumerate(rough, start):
            row[ids == own[i]] = -np.inf
            limit = np.partition(row, len(row) - k)[len(row) - k] - slack[i] if len(row) > k else -np.inf
            at = np.flatnonzero((row >= limit) & (row > -np.inf))
            scores = (vectors[at] * queries[i]).sum(axis=1)
            first = np.lexsort((ids[at], -scores))[:k]
            yield at[first], scores[first]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, no NULL or non-finite component, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(
    df: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    recall: float = RECALL,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors found nearest to each query row, among all other rows.

    Vectors that are not ``usable``, and those of another than the most frequent
    length, take no part, nor do rows with a NULL id. Fewer than ``k`` candidates
    are all returned. Ids must be of an integer type. Only the id and vector columns
    are kept, so others can't clash.
    """
    given = df.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    length = given.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    given = given.filter(F.size("vector") == (length["n"] if length else 0))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    longest = given.agg(F.max(norm)).first()[0] or 1.0

    tree = Tree(longest)
    sample = given.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    tree.grow(tree.lifted(_matrix(sample)) if len(sample) else np.zeros((1, 1)), np.random.default_rng(0))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = pa.array(tree.leaves_of(_matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([*batch.columns, leaf], ["id", "vector", "asks", "leaf"])

    index = checkpoint(given.mapInArrow(placed, "id bigint, vector array<double>, asks boolean, leaf bigint"))
    visits, page_of = calibrated_visits(index, tree, k, recall), pages(index)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                visited = [sorted({page_of[v] for v in found if v in page_of}) for found in tree.visits(_matrix(batch.column(1)), visits)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visited, pa.list_(pa.int64()))], ["query_id", "vector", "pages"])

    asked = index.filter("asks").select("id", "vector").mapInArrow(
        opened, "query_id bigint, vector array<double>, pages array<bigint>")
    asked = checkpoint(asked.select("query_id", "vector", F.explode("pages").alias("page")))
    listed = df.sparkSession.createDataFrame([*page_of.items()], "leaf bigint, page bigint")
    return _ranked(_searched(index.join(F.broadcast(listed), "leaf"), asked, k), k)  # a row per leaf of the tree


def pages(index: DataFrame) -> dict[int, int]:
    """Page of each leaf. Neighbouring leaves share a page until it holds BLOCK vectors, and are searched together."""
    page_of, before = {}, 0
    for leaf, count in sorted(map(tuple, index.groupBy("leaf").count().collect())):
        page_of[leaf] = before // BLOCK
        before += count
    return page_of


def calibrated_visits(index: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """How many leaves queries must visit to find ``recall`` of their neighbours, by CALIBRATION queries compared with all rows."""
    rows = index.filter("asks").orderBy(F.xxhash64("id", F.lit(1)), "id").limit(CALIBRATION).select("id", "vector").toArrow()
    if not len(rows):
        return 1
    ids, queries = rows["id"].to_numpy(), _matrix(rows["vector"].combine_chunks())

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = best(queries, batch.column(0).to_numpy(), _matrix(batch.column(1)), ids, k)
            for i, (at, scores) in enumerate(found):
                at = pa.array(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), ids[i])), batch.column(0).take(at), pa.array(scores), batch.column(2).take(at)],
                    ["query_id", "id", "score", "leaf"])

    true = _ranked(index.select("id", "vector", "leaf").mapInArrow(
        scanned, "query_id bigint, id bigint, score double, leaf bigint"), k, "leaf").toArrow()
    orders = {q: {leaf: n for n, leaf in enumerate(order, 1)} for q, order in zip(ids.tolist(), tree.visits(queries))}
    needed = sorted(orders[q][leaf] for q, leaf in zip(true["query_id"].to_pylist(), true["leaf"].to_pylist()))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def _searched(index: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best of each visited page for each query. A page with many vectors or queries is searched in several blocks."""
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("page").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    sizes = F.broadcast(checkpoint(blocks(index, "held").join(blocks(asked, "asking"), "page")))  # no more rows than leaves

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        rows = rows.join(sizes, "page").withColumn(own, F.pmod(F.xxhash64(key), F.col(own)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    def compared(held: pa.Table, asking: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if len(held) and len(asking):
            ids, queries = held["id"].to_numpy(), asking["query_id"].to_numpy()
            vectors = _matrix(held["vector"].combine_chunks())
            for i, (at, scores) in enumerate(best(_matrix(asking["vector"].combine_chunks()), ids, vectors, queries, k)):
                out["query_id"].append(np.full(len(at), queries[i]))
                out["id"].append(ids[at])
                out["score"].append(scores)
        kinds = {"query_id": np.int64, "id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.zeros(0, kinds[c]), *v]) for c, v in out.items()})

    key = ["page", "held", "asking"]
    held = dealt(index.select("id", "vector", "page"), "id", "held", "asking").groupBy(*key)
    asking = dealt(asked, "query_id", "asking", "held").groupBy(*key)
    return held.cogroup(asking).applyInArrow(compared, "query_id bigint, id bigint, score double")


def _ranked(found: DataFrame, k: int, *more: str) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score", *more)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
