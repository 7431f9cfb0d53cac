"""A Merkle tree over a dataset, with a proof for every row.

Rows hash to leaves; the leaves of each group, such as a language, form a tree in the
order of a key, and the groups' roots form the tree above. A proof holds the siblings on
the way from a leaf to the root, so a holder of one row and its proof can check the row
against the root alone.

Leaves are cut into aligned blocks, each hashed in one task. Blocks then learn what lies
above them by a butterfly exchange: in each round, blocks whose nodes have the same parent
swap these nodes, and every block hashes the parent for itself. After the last round every
block knows its way to the root, and nothing has to be sent down again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanhouse.session import checkpoint, work_dir

FANOUT = 8
#: Levels of the tree below a block's root: 8**4 leaves fill a block.
BLOCK_LEVELS = 4
STEP = "struct<left: string, right: string>"


def field_text(value: Column) -> Column:
    """A value's UTF-8 length and text, or ``-`` for NULL, so that joined fields can't be mistaken for others."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of a row's values in lower-case hex."""
    return F.sha2(F.concat(*map(field_text, values)).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]).cast("binary"), 256))


def numbered(df: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """Add ``place``, the row's position from 0 among the rows with its ``within`` values.

    Rows are sorted by range over all tasks, and each range starts where those before it end.
    """
    path = f"{work_dir(df.sparkSession)}/places/{uuid.uuid4()}"
    keys = [F.col(c).asc_nulls_first() for c in [*within, *order]]
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_range", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    ranges = df.sparkSession.read.parquet(path)
    sizes = ranges.groupBy(*within, "_range").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.struct(*within, "_range").alias("_at"), (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (ranges.withColumn("_at", F.struct(*within, "_range")).join(starts, "_at")
            .withColumn("place", F.col("_row") + F.col("_shift")).drop("_at", "_range", "_row", "_shift"))


def levels(leaves: int, fanout: int = FANOUT) -> int:
    """Levels between that many leaves and their root."""
    return 0 if leaves <= 1 else 1 + levels(-(-leaves // fanout), fanout)


def runs(nodes: list[str], fanout: int) -> Iterator[tuple[int, list[str]]]:
    return ((i, nodes[i:i + fanout]) for i in range(0, len(nodes), fanout))


def exchanged(blocks: DataFrame, fanout: int) -> DataFrame:
    """One round: every block learns the siblings of its node, and hashes their parent.

    ``blocks`` has (tree, place, nodes, seat, seats, node, proof): the place of the block's node
    among the nodes of this level, and the block's seat among the blocks below that node. The
    blocks with the same seat swap nodes; where a node has fewer seats, its blocks take turns to
    stand in for the missing ones.
    """
    parent = F.call_function("div", F.col("place"), F.lit(fanout).cast("long"))
    widths = blocks.groupBy("tree", parent.alias("parent")).agg(F.max("seats").alias("width"))
    sent = blocks.withColumn("parent", parent).join(widths, ["tree", "parent"]).withColumn(
        "to", F.explode(F.sequence(F.col("seat"), F.col("width") - 1, F.col("seats"))))
    met = F.sort_array(F.collect_list(F.struct("place", "node", "seats")).over(Window.partitionBy("tree", "parent", "to")))
    own = sent.withColumn("met", met).filter("to = seat")
    before, after = (F.filter("met", lambda m: m["place"] < F.col("place")), F.filter("met", lambda m: m["place"] > F.col("place")))
    joined = lambda side: F.array_join(F.transform(side, lambda m: m["node"]), "")
    total = lambda side: F.aggregate(side, F.lit(0).cast("long"), lambda n, m: n + m["seats"])
    step = F.struct(joined(before).alias("left"), joined(after).alias("right"))
    alone = F.col("nodes") == 1
    moved = own.withColumn("step", step).select(
        "tree", "block", "parent", F.when(alone, 1).otherwise(F.ceil(F.col("nodes") / fanout)).cast("long").alias("nodes"),
        (F.col("seat") + total(before)).alias("seat"), total(F.col("met")).alias("seats"),
        F.when(alone, F.col("node")).otherwise(folded(F.col("node"), F.array("step"))).alias("node"),
        F.when(alone, F.col("proof")).otherwise(F.concat("proof", F.array("step"))).alias("proof"),
        *[c for c in ("subroot", "number") if c in blocks.columns])
    return moved.withColumnRenamed("parent", "place")


def with_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Rows with their group's root, the root of all and a proof: (row, subroot, root, proof).

    ``row`` holds the columns of ``leaves``, ``leaf`` among them, and should be narrow. Groups and rows
    ascend by their values, NULL first; rows with equal keys by their leaves. A proof has one
    (left, right) pair per level, from the leaf up: the joined siblings on either side, which
    :func:`folded` turns back into the root. A single leaf is its group's root, and a single group's root the root of
    all. An empty table gives no rows.
    """
    rows = leaves.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(order).alias("order"),
                         F.col(leaf).alias("leaf"), F.monotonically_increasing_id().alias("tie"))  # keeps repeated rows apart
    placed = numbered(rows, ["group"], ["order", "leaf", "tie"])
    sizes = checkpoint(placed.groupBy("group").agg(F.count("*").alias("leaves")))
    groups = checkpoint(numbered(sizes, [], ["group"]).withColumnRenamed("place", "tree"))
    size = fanout ** block_levels
    blocked = placed.join(groups.withColumnRenamed("group", "_g"), F.col("group").eqNullSafe(F.col("_g"))).select(
        "tree", F.call_function("div", F.col("place"), F.lit(size).cast("long")).alias("block"), "place", "leaf", "leaves", "row")

    def up(nodes: list[str], leaves: int) -> Iterator[list[str]]:
        """The nodes of a block on every level from its leaves to its root."""
        yield nodes
        for _ in range(min(levels(leaves, fanout), block_levels)):
            nodes = [sha256("".join(run).encode()).hexdigest() for _, run in runs(nodes, fanout)]
            yield nodes

    def hashed(table: pa.Table) -> pa.Table:
        *_, (root,) = up(table.sort_by("place")["leaf"].to_pylist(), table["leaves"][0].as_py())
        return table.slice(0, 1).select(["tree", "block", "leaves"]).append_column("node", pa.array([root]))

    roots = blocked.select("tree", "block", "place", "leaf", "leaves").groupBy("tree", "block").applyInArrow(
        hashed, "tree bigint, block bigint, leaves bigint, node string")
    zero, none = F.lit(0).cast("long"), F.array().cast(f"array<{STEP}>")
    blocks = checkpoint(roots.select(
        "tree", "block", F.col("block").alias("place"), F.ceil(F.col("leaves") / size).cast("long").alias("nodes"),
        zero.alias("seat"), (zero + 1).alias("seats"), "node", none.alias("proof")))
    trees, most = groups.count(), blocks.agg(F.max("nodes")).first()[0] or 0
    for _ in range(levels(most, fanout)):
        blocks = checkpoint(exchanged(blocks, fanout))
    blocks = blocks.select(zero.alias("tree"), "block", F.col("tree").alias("number"), F.col("tree").alias("place"), F.lit(trees).cast("long").alias("nodes"),
                           "seat", "seats", "node", "proof", F.col("node").alias("subroot"))
    for _ in range(levels(trees, fanout)):
        blocks = checkpoint(exchanged(blocks, fanout))

    def proved(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        upper = above["proof"][0].as_py()
        proofs = [[] for _ in range(table.num_rows)]
        *below, _ = up(table["leaf"].to_pylist(), table["leaves"][0].as_py())
        for level, nodes in enumerate(below):
            steps = [{"left": "".join(run[:i]), "right": "".join(run[i + 1:])} for _, run in runs(nodes, fanout) for i in range(len(run))]
            for i, proof in enumerate(proofs):
                proof.append(steps[i // fanout ** level])
        proof = pa.array([p + upper for p in proofs], pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
        same = lambda name: pa.array([above[name][0].as_py()] * len(table))
        return pa.table([table["row"], same("subroot"), same("node"), proof], ["row", "subroot", "root", "proof"])

    kind = leaves.select(F.struct("*").alias("row")).schema["row"].dataType.simpleString()
    above = blocks.select(F.col("number").alias("tree"), "block", "subroot", "node", "proof")
    return blocked.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        proved, f"row {kind}, subroot string, root string, proof array<{STEP}>")
