"""Nearest neighbours against brute force, and archives by an exact round trip, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict

import numpy as np
import zstandard
from pyspark.sql import functions as F

from scanhouse.llm import neighbours, warc

VECTORS = "vec_id long, embedding array<float>, score string"


def test_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(40, 12))[rng.integers(0, 40, 1500)] + rng.normal(size=(1500, 12)) / 3).astype(np.float32)
    vectors[100:400] = vectors[0]  # a large group of equal vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, None), (5020, [0.0] * 12, None), (5040, [None] * 12, None), (5060, [float("nan")] * 12, None), (None, [1.0] * 12, None)]
    found = defaultdict(list)
    for r in neighbours.nearest(spark.createDataFrame(rows + odd, VECTORS), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.id)
    exact, hits = vectors.astype(np.float64), 0
    for q in range(0, 1500, 20):
        order = np.lexsort((np.arange(1500), -(exact * exact[q]).sum(axis=1)))
        hits += len(set(order[order != q][:20].tolist()) & set(found[q]))
    assert len(found) == 75 and hits / (75 * 20) >= 0.9


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], None), (1, [0.5, 1.0], None)], VECTORS)
    assert [(r.query_id, r.rank, r.id, r.score) for r in neighbours.nearest(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0.5)]
    assert neighbours.nearest(two.limit(0), F.lit(True)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    pages = [(3, "http://a/\r\nx", "<p>same"), (1, None, "<p>same"), (2, "http://b", None), (4, "http://c", ""), (5, "u", "é" * 3_000_000), (6, "u", "\r\n\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("sha1", F.lit("clash"))
    index = warc.write_bundles(df, f"file://{tmp_path}/archive")
    found = {r.page_id: r for r in warc.read_bundles(index).collect()}
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {3: 1, 4: 2}
    fields, block = warc.read_record(index, 5)
    assert fields["WARC-Type"] == "response" and block.endswith(("é" * 3_000_000).encode())
    bundle = index.first().bundle.removeprefix("file://")
    with open(bundle, "rb") as file:  # any reader of Zstandard frames can unpack a bundle
        assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read(8) == b"WARC/1.1"
    assert warc.read_bundles(warc.write_bundles(df.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_page_numbers_survive_in_record_ids():
    assert all(warc.page_of(warc.record_uri(i)) == i for i in (0, 7, None, -3, 2**63 - 1, -(2**63)))
