"""Ranking operators: top-k with a deterministic tie-break, and ranks within groups.

``top_k`` plans as a distributed TakeOrderedAndProject: each task keeps its own
k best rows and only those reach the final merge. ``rank_within`` ranks rows of
an already aggregated table per group; ``limit`` lets Spark cut each group's
window to the first rows (WindowGroupLimit) before ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k(df: DataFrame, metric: str, k: int, tie_break: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``metric``, ties broken by ``tie_break`` ascending."""
    order: list[Column] = [F.col(metric).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)


def rank_within(
    df: DataFrame, group: list[str], metric: str, tie_break: list[str], name: str = "rank", limit: int | None = None
) -> DataFrame:
    """Number rows 1, 2, 3 per group by ``metric`` descending, ties by ``tie_break`` ascending."""
    w = Window.partitionBy(*group).orderBy(
        F.col(metric).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_break]
    )
    out = df.withColumn(name, F.row_number().over(w))
    if limit is not None:
        out = out.filter(F.col(name) <= limit)
    return out
