"""Streaming ingest against the batch loads, over an export split into several files."""

from __future__ import annotations

import collections
import json
import os

import pyarrow.parquet as pq
from conftest import write_exports

from scanhouse import jobs, schemas
from scanhouse.plans import warehouse as W
from scanhouse.sources.warehouse import Warehouse


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Write the receipts export as ``parts`` files of consecutive lines; return their paths."""
    table = pq.read_table(os.path.join(src, "receipts_export.parquet")).sort_by("line_no")
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def _snapshot(wh_like: Warehouse) -> dict:
    keyed = {
        "fact_receipts": {tuple(r) for r in wh_like.table("fact_receipts").collect()},
        "dim_items": {tuple(r) for r in wh_like.table("dim_items").collect()},
    }
    cols = [c for c in schemas.column_names("fact_receipt_items")]
    keyed["fact_receipt_items"] = collections.Counter(
        tuple(r) for r in wh_like.table("fact_receipt_items").select(*cols).collect()
    )
    return keyed


def test_stream_job_returns_fact_receipts(spark, odd):
    got = jobs.stream_ingest_receipts(spark, odd)
    want = W.warehouse_for(spark, odd).table("fact_receipts")
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty()


def test_grown_exports_are_answered_from_their_new_state(spark, tmp_path):
    def user(i: int) -> str:  # made up for the test
        return json.dumps({"_id": {"$oid": f"{i:024x}"}, "createdDate": {"$date": 1603000000000}, "active": True})

    write_exports(str(tmp_path), users=[user(1 << 40)])
    assert jobs.load_users(spark, str(tmp_path)).count() == 1
    write_exports(str(tmp_path), users=[user(1 << 40), user(1 << 50)])
    assert jobs.load_users(spark, str(tmp_path)).count() == 2
    assert jobs.parse_users_export(spark, str(tmp_path)).count() == 2
