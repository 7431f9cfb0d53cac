"""Export reports against brute-force passes over the raw lines in Python."""

from __future__ import annotations

import collections
import hashlib

import pytest
from conftest import read_lines
from model import HEX24, Model, parse_line, raw_text, uuid_of

from scanhouse import jobs

EXPORTS = ("users", "brands", "receipts")


@pytest.fixture(scope="module")
def raw(odd):
    return {e: read_lines(odd, e) for e in EXPORTS}


def _objects(raw, export):
    for ln, line in sorted(raw[export]):
        o = parse_line(line)
        if o is not None:
            yield ln, o


def _items(raw):
    for ln, o in _objects(raw, "receipts"):
        items = o.get("rewardsReceiptItemList")
        if isinstance(items, list):
            for pos, it in enumerate(items):
                if isinstance(it, dict):
                    yield ln, pos, o, it


def test_malformed_lines(spark, odd, raw):
    got = {(r.export, r.line_no) for r in jobs.malformed_export_lines(spark, odd).collect()}
    want = {(e, ln) for e in EXPORTS for ln, line in raw[e] if parse_line(line) is None}
    assert got == want


def test_parse_receipts_export(spark, odd, raw):
    got = {r.line_no: tuple(r) for r in jobs.parse_receipts_export(spark, odd).collect()}
    want = {}
    for ln, o in _objects(raw, "receipts"):
        oid = o.get("_id", {}).get("$oid") if isinstance(o.get("_id"), dict) else None
        dates = []
        for k in ("dateScanned", "purchaseDate"):
            w = o.get(k)
            d = w.get("$date") if isinstance(w, dict) else None
            dates.append(d if isinstance(d, int) and not isinstance(d, bool) else None)
        items = o.get("rewardsReceiptItemList")
        want[ln] = (ln, oid, raw_text(o.get("userId")), o.get("rewardsReceiptStatus"), *dates,
                    raw_text(o.get("totalSpent")), raw_text(o.get("pointsEarned")),
                    len(items) if isinstance(items, list) else None)
    assert got == want


def test_explode_and_missing_barcodes(spark, odd, raw):
    got = {(r.line_no, r.position): (r.barcode, r.final_price_raw, r.quantity_raw)
           for r in jobs.explode_receipt_items(spark, odd).collect()}
    want = {(ln, pos): (raw_text(it.get("barcode")), raw_text(it.get("finalPrice")), raw_text(it.get("quantityPurchased")))
            for ln, pos, _, it in _items(raw)}
    assert got == want
    missing = {(r.line_no, r.position): r.barcode_state for r in jobs.items_without_barcode(spark, odd).collect()}
    want_missing = {}
    for ln, pos, _, it in _items(raw):
        if "barcode" not in it:
            want_missing[(ln, pos)] = "absent"
        elif it["barcode"] is None:
            want_missing[(ln, pos)] = "null"
        elif it["barcode"] == "":
            want_missing[(ln, pos)] = "empty"
    assert missing == want_missing


def test_field_presence(spark, odd, raw):
    got = {(r.export, r.field): (r.objects, r.present, r.null_count, r.absent)
           for r in jobs.field_presence_profile(spark, odd).collect()}
    want = {}
    for e in EXPORTS:
        objs = [o for _, o in _objects(raw, e)]
        keys = {k for o in objs for k in o}
        for k in keys:
            p = sum(1 for o in objs if k in o and o[k] is not None)
            n = sum(1 for o in objs if k in o and o[k] is None)
            want[(e, k)] = (len(objs), p, n, len(objs) - p - n)
    items = [it for _, _, _, it in _items(raw)]
    for k in {k for it in items for k in it}:
        p = sum(1 for it in items if k in it and it[k] is not None)
        n = sum(1 for it in items if k in it and it[k] is None)
        want[("receipts", "rewardsReceiptItemList." + k)] = (len(items), p, n, len(items) - p - n)
    assert got == want


def test_repeated_keys_and_collisions(spark, odd, raw):
    got = {(r.export, r.oid): (r.occurrences, r.distinct_lines, r.first_line_no, r.last_line_no)
           for r in jobs.repeated_export_keys(spark, odd).collect()}
    want, coll = {}, {}
    for e in EXPORTS:
        by = collections.defaultdict(list)
        for ln, o in _objects(raw, e):
            w = o.get("_id")
            if isinstance(w, dict) and isinstance(w.get("$oid"), str):
                by[w["$oid"]].append(ln)
        text = dict(raw[e])
        for oid, lns in by.items():
            if len(lns) > 1:
                distinct = {hashlib.sha256(text[ln].strip(" \t\n\r\x0b\x0c").encode()).hexdigest() for ln in lns}
                want[(e, oid)] = (len(lns), len(distinct), min(lns), max(lns))
        per_uuid = collections.defaultdict(list)
        for oid, lns in by.items():
            if HEX24.match(oid):
                per_uuid[uuid_of(oid)].append((min(lns), oid))
        for u, pairs in per_uuid.items():
            if len(pairs) > 1:
                coll[(e, u)] = (len(pairs), min(pairs)[1], min(pairs)[0])
    assert got == want
    got_coll = {(r.export, r.uuid): (r.oids, r.first_oid, r.first_line_no)
                for r in jobs.truncated_id_collisions(spark, odd).collect()}
    assert got_coll == coll


def test_orphans_and_skipped_lines(spark, odd, raw):
    m = Model(raw["users"], raw["brands"], raw["receipts"])
    got = {r.line_no: (r.receipt_oid, r.user_oid) for r in jobs.orphan_receipts(spark, odd).collect()}
    assert got == {o["line_no"]: (o["receipt_oid"], o["user_oid"]) for o in m.orphans}
    dq = jobs.dq_orphan_receipts(spark, odd).first()
    assert dq.orphan_receipts == len(m.orphans)
    assert dq.unknown_users == len({uuid_of(o["user_oid"]) for o in m.orphans} - {None})
    skipped = {r.line_no for r in jobs.skipped_receipt_lines(spark, odd).collect()}
    assert skipped == {k[1] for k, kind in m.rejects.items() if kind == "skipped"}
    kept = {r._id: r for r in jobs.load_receipts_keep_orphans(spark, odd).collect()}
    stored = {r["_id"] for r in m.receipts}
    assert len(kept) == jobs.load_receipts_keep_orphans(spark, odd).count()
    assert stored <= set(kept) and {i for i, r in kept.items() if not r.orphan} <= stored
    assert {i for i, r in kept.items() if r.orphan} <= {uuid_of(o["receipt_oid"]) for o in m.orphans}


def test_object_id_map(spark, odd, raw):
    got = {(r.export, r.role, r.oid): (r.valid, r.uuid) for r in jobs.object_id_to_uuid(spark, odd).collect()}
    want = {}
    for e in EXPORTS:
        for _, o in _objects(raw, e):
            w = o.get("_id")
            if isinstance(w, dict) and isinstance(w.get("$oid"), str):
                want[(e, "_id", w["$oid"])] = None
            if e == "receipts" and isinstance(o.get("userId"), str):
                want[(e, "userId", o["userId"])] = None
            if e == "brands" and isinstance(o.get("cpg"), dict) and isinstance(o["cpg"].get("$id"), dict):
                cid = o["cpg"]["$id"].get("$oid")
                if isinstance(cid, str):
                    want[(e, "cpg", cid)] = None
    for _, _, _, it in _items(raw):
        if isinstance(it.get("rewardsProductPartnerId"), str):
            want[("receipts", "partner", it["rewardsProductPartnerId"])] = None
    want = {k: (bool(HEX24.match(k[2])), uuid_of(k[2])) for k in want}
    assert got == want


def test_item_attribute_conflicts(spark, odd, raw):
    by = collections.defaultdict(list)
    for ln, pos, _, it in _items(raw):
        bc = raw_text(it.get("barcode"))
        if bc:
            by[bc].append(it)
    want = {}
    for bc, its in by.items():
        descs = {raw_text(i.get("description")) for i in its} - {None}
        codes = [raw_text(i.get("brandCode")) for i in its]
        present = {c for c in codes if c is not None}
        if len(descs) > 1 or len(present) > 1 or (present and None in codes):
            want[bc] = (len(its), len(descs), len(present), codes[0], bool(present))
    got = {r.barcode: (r.sightings, r.descriptions, r.brand_codes, r.first_brand_code, r.any_brand_code)
           for r in jobs.item_attribute_conflicts(spark, odd).collect()}
    assert got == want


def test_numeric_coercion_failures(spark, odd, raw):
    from model import integer, money

    want = set()
    conv = {"totalSpent": money, "pointsEarned": money, "bonusPointsEarned": integer, "purchasedItemCount": integer}
    for ln, o in _objects(raw, "receipts"):
        for k, f in conv.items():
            if k in o and f(raw_text(o[k])) is None:
                want.add((ln, None, k))
    iconv = {"finalPrice": money, "itemPrice": money, "userFlaggedPrice": money,
             "quantityPurchased": integer, "userFlaggedQuantity": integer}
    for ln, pos, _, it in _items(raw):
        for k, f in iconv.items():
            if k in it and f(raw_text(it[k])) is None:
                want.add((ln, pos, k))
    got = {(r.line_no, r.position, r.field) for r in jobs.numeric_coercion_failures(spark, odd).collect()}
    assert got == want


def test_shared_brand_codes(spark, odd, raw):
    m = Model(raw["users"], raw["brands"], raw["receipts"])
    by = collections.defaultdict(list)
    for b in m.brands:
        if b["brand_code"] is not None:
            by[b["brand_code"]].append(b)
    want = {c: (len(bs), min(bs, key=lambda b: b["line_no"])["_id"], len({b["name"] for b in bs}))
            for c, bs in by.items() if len(bs) > 1}
    got = {r.brand_code: (r.brands, r.chosen_brand_id, r.names) for r in jobs.shared_brand_codes(spark, odd).collect()}
    assert got == want
