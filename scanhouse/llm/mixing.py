"""Mix the sources of a corpus to target weights by repeating and dropping documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanhouse.llm.frames import broadcast_up_to, read_table, word_count
from scanhouse.session import checkpoint

WEIGHTS = (5, 2, 1)
#: A source is repeated this many times at most.
MAX_REPEATS = 3
SEEDS = 16
BROADCAST_SOURCES = 100_000


def source_targets(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Size and target of every source of (source, size) rows: (source, source_size, target).

    Sources in code point order, NULL last, take the weights in turn. They share
    the size of the whole corpus by weight; none gets more than ``max_repeats``
    times its own size, and what that leaves over is shared again by weight. In the
    end all sources below their limit hold the same amount per unit of weight, the
    ``level``: with sources ordered by limit per weight, the first level that the
    source at hand can hold is the one that holds for all after it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    nth = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth + 1).cast("int"))
    sources = checkpoint(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ).withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats))

    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    level = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    holds = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    place = F.struct(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")  # the order of ``filling``
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.min_by(holds, F.when(holds.isNotNull(), place)).over(everything))
        .select("source", "source_size",
                F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))
    )


def uniform(key: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on ``key`` and ``seed`` only."""
    return F.shiftrightunsigned(F.xxhash64(seed.cast("long"), key), 11) / F.lit(float(1 << 53))


def extra_copy(key: Column, rate: Column, seed: Column) -> Column:
    """Whether a row is taken once more than floor(rate) times: true with the probability of the fraction."""
    return uniform(key, seed=seed) < rate - F.floor(rate)


def source_plan(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """What decides a row's copies, per source: (source, source_size, target, rate, seed).

    ``sized`` has (key, source, size). A few long rows can carry a small source far
    from its target, so each source tries SEEDS seeds and keeps the one whose draws
    come nearest.
    """
    targets = checkpoint(source_targets(sized, weights=weights, max_repeats=max_repeats))
    rate = F.when(F.col("source_size") == 0, F.lit(1.0)).otherwise(F.col("target") / F.col("source_size"))
    rated = targets.withColumn("rate", rate)
    drawn = sized.withColumnRenamed("source", "of").join(
        broadcast_up_to(rated, BROADCAST_SOURCES), F.col("of").eqNullSafe(F.col("source"))
    )
    seeds = [seed * SEEDS + i for i in range(SEEDS)]
    more = [F.sum(F.when(extra_copy(F.col("key"), F.col("rate"), F.lit(s)), F.col("size")).otherwise(0)) for s in seeds]
    missed = [
        F.struct(F.abs(F.floor("rate") * F.col("source_size") + m - F.col("target")).alias("by"), F.lit(s).alias("seed"))
        for m, s in zip(more, seeds)
    ]
    return checkpoint(
        drawn.groupBy("source", "source_size", "target", "rate").agg(F.array_min(F.array(*missed))["seed"].alias("seed"))
    )


def with_copies(
    df: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0,
) -> DataFrame:
    """Say how often the mix takes each row: (row, size, source_size, target, copies).

    ``row`` holds the columns of ``df``, so none can clash. The rate of a source is
    its target over its size. Each row is taken floor(rate) times, and once more
    with a probability of the remaining fraction, drawn from a hash of the row's id.
    NULL and empty texts have size 0; rows of a source of size 0 are taken once.
    Rows that share an id share the draw. An empty table gives an empty mix.
    """
    sized = df.select(F.struct("*").alias("row"), word_count(F.col(text_col)).alias("size"))
    key, source = F.col("row")[id_col], F.col("row")[source_col]
    narrow = checkpoint(sized.select(key.alias("key"), source.alias("source"), "size"))
    plan = source_plan(narrow, weights, max_repeats, seed)
    copies = F.floor("rate") + extra_copy(key, F.col("rate"), F.col("seed")).cast("int")
    return sized.join(broadcast_up_to(plan, BROADCAST_SOURCES), source.eqNullSafe(F.col("source"))).select(
        "row", "size", "source_size", "target", F.least(copies, F.lit(max_repeats)).cast("int").alias("copies")
    )


def mix(df: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: the rows of ``df``, each as often as the mix takes it."""
    taken = with_copies(df, **options)
    repeated = taken.select(F.explode(F.array_repeat(F.lit(0), F.col("copies"))), "row")
    return repeated.select(*[F.col("row")[c].alias(c) for c in df.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes, repeats counted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return with_copies(docs).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )
