"""The corpus pipeline as a whole, on a small folder made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from scanhouse.llm.frames import keyed_rows, place_in_file

QUESTION = "Tom Baker buys 12 apples for 3 dollars and gives Anna 4 of them. How many apples does Tom have left now?"


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)

    def text(good: bool) -> str:
        words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(120, 200))]
        return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)

    texts = [text(i % 4 > 0) for i in range(240)]
    labels = [(i, int(i % 4 > 0)) for i in range(240)]
    copies = [texts[1]] * 12 + [texts[2] + " more"] * 3
    questions = [f"{text(True)} {QUESTION} {text(True)}" for _ in range(5)]
    rows = [*enumerate(texts + copies + questions), (None, text(True)), (900, None), (900, "")]
    pq.write_table(pa.table({
        "doc_id": pa.array([i for i, _ in rows], pa.int64()), "text": pa.array([t for _, t in rows], pa.string()),
        "lang": ["en"] * len(rows), "source": [("web", "book", None)[n % 3] for n in range(len(rows))],
        "Shard": ["x"] * len(rows)}), tmp_path / "documents.parquet")
    pq.write_table(pa.table({"doc_id": [i for i, _ in labels], "quality": [q for _, q in labels]}), tmp_path / "labels.parquet")
    pq.write_table(pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.text for r in found}
    assert sum(t in kept for t in texts[::4]) <= 3  # nearly all bad texts go
    assert not kept & set(questions) and texts[2] + " more" not in kept
    assert {r.doc_id for r in found if r.text == texts[1]} <= {1}
    good = [t for i, t in enumerate(texts) if i % 4]
    assert sum(t in kept for t in good) > len(good) / 2  # mixing drops some
    slots = [(r.shard, r.slot) for r in found]
    assert len(set(slots)) == len(slots) and max(s for s, _ in slots) < corpus_pipeline.SHARDS


def test_rows_keep_their_keys_by_place(spark, tmp_path):
    path = str(tmp_path / "rows")
    same = spark.range(0, 60, 1, 4).selectExpr("CAST(NULL AS BIGINT) AS doc_id", "'same' AS text", "id AS _metadata")
    same.write.parquet(path)
    keys = []
    for split in ("128m", "300b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        df = spark.read.parquet(path)
        keys.append({(tuple(r.key), r.row["_metadata"]) for r in keyed_rows(df, place_in_file(df)).collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert keys[0] == keys[1] and len({key for key, _ in keys[0]}) == 60
