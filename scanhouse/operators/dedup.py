"""First-wins deduplication in export order.

Most operators pick rows by aggregating narrow (key, order) pairs and joining the
winners back on the order column, which is unique per line. Aggregation combines
map-side, so a key that holds a third of all rows costs one partial row per task,
and the join back is on a unique column, so it cannot skew. Windows partitioned by
the key would instead pull every row of a hot key into one task.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanhouse.operators.components import connected_components
from scanhouse.session import checkpoint

#: Rows that one task may walk in order; it holds their keys in memory.
WALK_ROWS = 1_000_000


def first_per_key(df: DataFrame, key: str, order: str = "line_no") -> DataFrame:
    """Keep the first row (smallest ``order``) per value of ``key``.

    Rows whose key is NULL are not duplicates of each other and are all kept;
    ``order`` must be unique.
    """
    firsts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(order).alias(order))
        .select(order, F.lit(True).alias("_first"))
    )
    return (
        df.join(firsts, order, "left")
        .filter(F.col("_first") | F.col(key).isNull())
        .drop("_first")
    )


def earliest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the row with the smallest ``order`` tuple per ``keys`` (NULL keys form one group).

    ``order`` must be unique. The whole row goes through the aggregation, so each task hands
    on one row per key, and no other row is shuffled.
    """
    rest = [c for c in df.columns if c not in keys]
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    return first.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])


def first_per_either_key(
    df: DataFrame, key_a: str, key_b: str, order: str = "line_no", walk_rows: int = WALK_ROWS
) -> DataFrame:
    """Keep a row only if no earlier *kept* row shares its ``key_a`` or its ``key_b``.

    This is the one-pass rule "walk rows in order; keep a row unless a kept row
    already holds one of its keys", where a dropped row reserves nothing. Two
    successive single-key dedups give a different, wrong answer. Keys compare
    null-safely: a NULL equals another NULL.

    A round keeps every open row that is the earliest open row for both of its keys,
    and drops every open row that shares a key with a row just kept. That decides
    all independent rows and all repeats at once, however many rows share a key.
    What stays open are chains of rows that each wait for the one before. They are
    walked in order: together if they are at most ``walk_rows``, else each group of
    rows that share keys by itself, in a task of its own. Groups of more rows than
    that go through further rounds, so no task ever holds more.
    """
    open_rows = checkpoint(df.select(order, key_a, key_b))
    left = open_rows.count()
    kept = [open_rows.select(order).limit(0)]
    while left:
        status = checkpoint(_decide_round(open_rows, key_a, key_b, order))
        kept.append(status.filter("_status = 'kept'").select(order))
        open_rows, before = status.filter("_status = 'open'").select(order, key_a, key_b), left
        left = open_rows.count()
        if 0 < left <= walk_rows:
            kept.append(_walked(open_rows.withColumn("_group", F.lit("")), key_a, key_b, order))
            break
        if left > before / 2:  # rounds have become slow
            grouped = checkpoint(_with_group(open_rows, key_a, key_b))
            large = grouped.groupBy("_group").count().filter(F.col("count") > walk_rows).select("_group")
            kept.append(_walked(grouped.join(large, "_group", "left_anti"), key_a, key_b, order))
            open_rows = checkpoint(grouped.join(large, "_group", "left_semi").drop("_group"))
            left = open_rows.count()
    return df.join(reduce(DataFrame.unionByName, kept), order, "left_semi")


def _with_group(rows: DataFrame, key_a: str, key_b: str) -> DataFrame:
    """Add ``_group``, equal for all rows that are linked through shared keys."""
    def node(side: str, key: str) -> Column:
        return F.concat(F.lit(side), F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")))

    linked = rows.withColumns({"_a": node("a", key_a), "_b": node("b", key_b)})
    roots = connected_components(linked.select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    return linked.join(roots.select(F.col("node").alias("_a"), F.col("root").alias("_group")), "_a").drop("_a", "_b")


def _walked(rows: DataFrame, key_a: str, key_b: str, order: str) -> DataFrame:
    """The ``order`` of the rows that the one-pass rule keeps in each ``_group``."""
    def walk(group: pa.Table) -> pa.Table:
        group = group.sort_by("_nth")
        held_a, held_b, keep = set(), set(), []
        for a, b in zip(group[key_a].to_pylist(), group[key_b].to_pylist()):
            keep.append(a not in held_a and b not in held_b)
            if keep[-1]:
                held_a.add(a)
                held_b.add(b)
        return group.filter(pa.array(keep, pa.bool_())).select([order])

    numbered = rows.withColumn("_nth", F.row_number().over(Window.partitionBy("_group").orderBy(order)))
    return numbered.groupBy("_group").applyInArrow(walk, rows.select(order).schema)


def _decide_round(remaining: DataFrame, key_a: str, key_b: str, order: str) -> DataFrame:
    """Mark each remaining row ``kept``, ``dropped`` or still ``open`` for one round."""
    min_a = remaining.groupBy(key_a).agg(F.min(order).alias("_min_a"))
    min_b = remaining.groupBy(key_b).agg(F.min(order).alias("_min_b"))
    r = remaining.alias("r")
    flagged = (
        r.join(min_a.alias("a"), F.col(f"r.{key_a}").eqNullSafe(F.col(f"a.{key_a}")))
        .join(min_b.alias("b"), F.col(f"r.{key_b}").eqNullSafe(F.col(f"b.{key_b}")))
        .select(
            F.col(f"r.{order}").alias(order), F.col(f"r.{key_a}").alias(key_a), F.col(f"r.{key_b}").alias(key_b),
            ((F.col(f"r.{order}") == F.col("_min_a")) & (F.col(f"r.{order}") == F.col("_min_b"))).alias("_win"),
        )
    )
    # Winners hold distinct values of each key, so these joins never multiply rows.
    wins = flagged.filter("_win")
    win_a = wins.select(F.col(key_a).alias("_wa"), F.lit(True).alias("_hit_a"))
    win_b = wins.select(F.col(key_b).alias("_wb"), F.lit(True).alias("_hit_b"))
    marked = flagged.join(win_a, F.col(key_a).eqNullSafe(F.col("_wa")), "left").join(
        win_b, F.col(key_b).eqNullSafe(F.col("_wb")), "left"
    )
    status = (
        F.when(F.col("_win"), F.lit("kept"))
        .when(F.coalesce(F.col("_hit_a"), F.lit(False)) | F.coalesce(F.col("_hit_b"), F.lit(False)), F.lit("dropped"))
        .otherwise(F.lit("open"))
    )
    return marked.select(order, key_a, key_b, status.alias("_status"))
