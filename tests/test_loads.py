"""The warehouse loads against the per-row model, on the sf0.01 tables and the odd-rows copy."""

from __future__ import annotations

import collections
import datetime
import os

import pyarrow.parquet as pq
import pytest
from conftest import read_lines, write_exports
from model import Model, parse_line, text_of
from pyspark.sql import functions as F

from scanhouse import jobs, schemas
from scanhouse.plans import loads as L
from scanhouse.plans import warehouse as W
from scanhouse.sources.warehouse import Warehouse


def _ts(ms):
    return None if ms is None else datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)


def _keyed(rows, key, cols):
    return {r[key]: tuple(r[c] for c in cols) for r in rows}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def loaded(request, spark):
    folder = request.getfixturevalue(request.param)
    counts = {r.table_name: r.stored_rows for r in jobs.load_warehouse(spark, folder).collect()}
    model = Model(read_lines(folder, "users"), read_lines(folder, "brands"), read_lines(folder, "receipts"))
    return folder, counts, model


def test_row_counts_match_model(loaded):
    _, counts, m = loaded
    assert counts == {
        "dim_users": len(m.users),
        "dim_brands": len(m.brands),
        "fact_receipts": len(m.receipts),
        "dim_items": len(m.items),
        "fact_receipt_items": len(m.receipt_items),
    }


def test_users_match_model(spark, loaded):
    folder, _, m = loaded
    for u in m.users:
        u["created_date"], u["last_login"] = _ts(u["created_ms"]), _ts(u["last_login_ms"])
    cols = ["state", "created_date", "last_login", "role", "active", "sign_up_source"]
    got = [r.asDict() for r in jobs.load_users(spark, folder).collect()]
    assert _keyed(got, "_id", cols) == _keyed(m.users, "_id", cols)


def test_brands_match_model(spark, loaded):
    folder, _, m = loaded
    cols = ["barcode", "brand_code", "category", "category_code", "cpg", "top_brand", "name", "line_no"]
    got = [r.asDict() for r in jobs.load_brands(spark, folder).collect()]
    assert _keyed(got, "_id", cols) == _keyed(m.brands, "_id", cols)


def test_receipts_match_model(spark, loaded):
    folder, _, m = loaded
    dates = ["purchase_date", "date_scanned", "create_date", "modify_date", "finished_date", "points_awarded_date"]
    for r in m.receipts:
        for c in dates:
            r[c] = _ts(r[c + "_ms"])
    cols = ["user_id", *dates, "points_earned", "bonus_points_earned", "bonus_points_reason",
            "purchased_item_count", "total_spent", "rewards_receipt_status"]
    got = [r.asDict() for r in jobs.load_receipts(spark, folder).collect()]
    assert _keyed(got, "_id", cols) == _keyed(m.receipts, "_id", cols)


def test_items_match_model(spark, loaded):
    folder, _, m = loaded
    got = [r.asDict() for r in jobs.load_items(spark, folder).collect()]
    cols = ["description", "category", "brand_id"]
    assert _keyed(got, "barcode", cols) == _keyed(m.items, "barcode", cols)
    assert len({r["_id"] for r in got}) == len(got)


def test_receipt_items_match_model(spark, loaded):
    folder, _, m = loaded
    cols = ["receipt_id", "final_price", "item_price", "quantity_purchased", "user_flagged_barcode",
            "user_flagged_new_item", "user_flagged_price", "user_flagged_quantity", "needs_fetch_review",
            "rewards_group", "rewards_product_partner_id"]
    got = jobs.load_receipt_items(spark, folder).collect()
    assert collections.Counter(tuple(r[c] for c in cols) for r in got) == collections.Counter(
        tuple(r[c] for c in cols) for r in m.receipt_items
    )
    items = {r.barcode: r._id for r in jobs.load_items(spark, folder).collect()}
    model_items = {i["_id"]: i["barcode"] for i in m.items}
    assert sorted(r.item_id is None for r in got) == sorted(r["item_id"] is None for r in m.receipt_items)
    assert all(r.item_id is None or r.item_id in items.values() for r in got)
    assert len(model_items) == len(items)


def test_rejects_match_model(spark, loaded):
    folder, _, m = loaded
    got = {(r.table_name, r.line_no, r.position): r.kind for r in jobs.load_rejects(spark, folder).collect()}
    assert got == m.rejects


def test_rerun_adds_nothing(spark, loaded):
    folder, counts, _ = loaded
    again = {r.table_name: r.stored_rows for r in jobs.load_warehouse(spark, folder).collect()}
    assert again == counts
    wh = W.warehouse_for(spark, folder)
    assert wh.rejects().count() == jobs.load_rejects(spark, folder).count()


def test_restart_after_partial_load(spark, odd, tmp_path):
    """Stop after two of five loads, start again: the result equals one clean run."""
    folder = odd
    from scanhouse.sources.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    run = W.Run(wh)
    W.stage_exports(W.export_lines(spark, folder), run)
    W.write_quarantine(run)
    W.load_users_step(run)
    W.load_brands_step(run)
    W.build_warehouse(spark, folder, wh)
    full = W.warehouse_for(spark, folder)
    for t in schemas.TABLES:
        key = schemas.TABLE_KEY[t]
        a = {tuple(r) for r in wh.table(t).select(*key).collect()}
        b = {tuple(r) for r in full.table(t).select(*key).collect()}
        assert a == b, t
        assert wh.table(t).count() == full.table(t).count(), t


def test_warehouse_keys_and_references_hold(spark, loaded):
    folder, _, _ = loaded
    assert jobs.key_violations(spark, folder).count() == 0
    assert jobs.foreign_key_violations(spark, folder).count() == 0


def test_merge_users_matches_model(spark, loaded):
    """Users landed up to the cutoff, plus later users whose id they do not hold, unchanged."""
    folder, _, _ = loaded
    t = pq.read_table(os.path.join(folder, "users_export.parquet"), columns=["line_no", "landed_at", "line"]).to_pydict()
    cutoff = datetime.datetime(2020, 12, 1, tzinfo=datetime.timezone.utc)
    lines = list(zip(t["line_no"], t["landed_at"], t["line"]))
    before = Model([(n, x) for n, at, x in lines if at <= cutoff], [], []).users
    after = Model([(n, x) for n, at, x in lines if at > cutoff], [], []).users
    held = {u["_id"] for u in before}
    merged = before + [u for u in after if u["_id"] not in held]
    for u in merged:
        u["created_date"], u["last_login"] = _ts(u["created_ms"]), _ts(u["last_login_ms"])
    cols = ["state", "created_date", "last_login", "role", "active", "sign_up_source"]
    got = [r.asDict() for r in jobs.merge_users_export(spark, folder).collect()]
    assert len(got) == len(merged)
    assert _keyed(got, "_id", cols) == _keyed(merged, "_id", cols)
    assert jobs.merge_users_export(spark, folder).count() == len(merged)


def test_backfill_item_brands_matches_brute_force(spark, loaded):
    """Unbranded items take the brand of the earliest later sighting whose code a stored brand owns."""
    folder, _, m = loaded
    owner = {}
    for b in sorted(m.brands, key=lambda b: b["line_no"]):
        if b["brand_code"] is not None:
            owner.setdefault(b["brand_code"], b["_id"])
    fill = {}
    for ln, line in sorted(read_lines(folder, "receipts")):
        o = parse_line(line)
        if o is None:
            continue
        for it in m._item_list(o):
            if not isinstance(it, dict):
                continue
            bc, code = text_of(it.get("barcode")), text_of(it.get("brandCode"))
            if bc and code in owner and bc not in fill:
                fill[bc] = (owner[code], code)
    want = {}
    for i in m.items:
        if i["brand_id"] is not None:
            want[i["barcode"]] = (i["brand_id"], i["brand_id"], "first_sighting", None)
        elif i["barcode"] in fill:
            want[i["barcode"]] = (None, *fill[i["barcode"]][:1], "later_sighting", fill[i["barcode"]][1])
        else:
            want[i["barcode"]] = (None, None, None, None)
    got = {r.barcode: (r.original_brand_id, r.brand_id, r.brand_source, r.backfill_brand_code)
           for r in jobs.backfill_item_brands(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("most", [0, 100])
def test_lines_are_split_by_receipt_without_moving_their_items(spark, monkeypatch, most):
    monkeypatch.setattr(L, "BROADCAST_LINES", most)
    rows = [(i, None if i % 7 == 0 else f"r{i % 10}", [{"barcode": str(i)}]) for i in range(40)]
    lines = spark.createDataFrame(rows, "line_no long, receipt_id string, items array<map<string,string>>")
    receipts = spark.createDataFrame([(f"r{i}",) for i in range(8)], "receipt_id string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored, others = L.split_by_receipt(lines, receipts)
        moved = ["Exchange hashpartitioning" in df._jdf.queryExecution().executedPlan().toString() for df in (stored, others)]
        assert moved == [most == 0] * 2
        in_receipts = {i for i, r, _ in rows if r and int(r[1:]) < 8}
        assert sorted(map(tuple, stored.collect())) == [r for r in rows if r[0] in in_receipts]
        assert sorted(map(tuple, others.collect())) == [r for r in rows if r[0] not in in_receipts]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stored_tables_shorten_hexadecimal_ids(spark, tmp_path):
    ids = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("_id")).coalesce(1)
    wh = Warehouse(spark, str(tmp_path))
    wh.write_new("new", ids)
    wh.insert_if_absent("added", ids, ["_id"], "_id string")
    for name in ("new", "added"):
        assert sum(f.stat().st_size for f in (tmp_path / name).glob("*.parquet")) < 0.7 * 64 * 20_000


def test_receipts_load_alone_and_a_build_after_it(spark, tmp_path):
    """The receipts load needs no items, and a later build gives what it would have given from empty."""
    oid = lambda n: f'{{"$oid": "{n:024x}"}}'
    item = '"rewardsReceiptItemList": [{"barcode": "12", "finalPrice": "1.50"}]'
    # Export lines made up for this test, a broken one among them.
    users = [f'{{"_id": {oid(1 << 60)}}}', "{broken"]
    receipts = [f'{{"_id": {oid(n << 60)}, "userId": "{u << 60:024x}", {item}}}' for n, u in ((2, 1), (3, 1), (2, 1), (4, 9))]
    folders = []
    for name in ("alone", "whole"):
        (tmp_path / name).mkdir()
        folders.append(write_exports(str(tmp_path / name), users, [], receipts))
    first = sorted(jobs.load_receipts(spark, folders[0]).collect())
    wh = Warehouse(spark, W.location_for(spark, folders[0]))
    assert len(first) == 2 and not wh.has("dim_items") and not wh.is_complete()
    assert {(r.table_name, r.kind) for r in wh.rejects().collect()} == {("dim_users", "malformed"), ("fact_receipts", "orphan")}
    assert sorted(jobs.load_receipts(spark, folders[0]).collect()) == first
    built = [sorted(jobs.load_warehouse(spark, f).collect()) for f in folders]
    assert built[0] == built[1] and sorted(jobs.load_receipts(spark, folders[1]).collect()) == first
    rejects = [sorted(map(str, jobs.load_rejects(spark, f).collect())) for f in folders]
    assert rejects[0] == rejects[1] and len(rejects[0]) == 3
