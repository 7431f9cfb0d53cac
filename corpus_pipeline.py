"""Prepare a folder's documents for training: filter, deduplicate, decontaminate, mix and shard.

Every stage is written as a Parquet table in the session's shared folder and read
again by the next, so a lost executor costs the stage at hand and no more. Stages
tell rows apart by their place in these files, so ``docs`` must be read from Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from scanhouse.llm.decontamination import without_benchmark
from scanhouse.llm.frames import place_in_file, read_table
from scanhouse.llm.mixing import mix
from scanhouse.llm.quality import good_documents
from scanhouse.llm.sharding import assign_shards
from scanhouse.llm.simhash import without_near_copies
from scanhouse.session import work_dir

SHARDS = 40


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"), key=place_in_file(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs, key=place_in_file(docs))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"), key=place_in_file(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents until the sources have their target weights."""
    return mix(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard and slot of every document."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("source mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the sharded corpus."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{work_dir(spark)}/corpus/{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
