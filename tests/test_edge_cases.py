"""Hand-derived cases for the load rules, on tiny export tables written by the test.

All ids, names and values below are made up for the tests.
"""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from conftest import write_exports

from scanhouse import jobs, schemas
from scanhouse.functions import json_text as J
from scanhouse.plans import behaviour as B
from scanhouse.plans import loads as L
from scanhouse.plans import quality as QA
from scanhouse.sources import exports as X
from scanhouse.sources.warehouse import Warehouse, location_for


def user(oid, **kw):
    import json

    d = {"_id": {"$oid": oid}, "createdDate": {"$date": 1609459200123}}
    d.update(kw)
    return json.dumps(d)


def receipt(oid, user_oid=None, items=None, **kw):
    import json

    d = {"_id": {"$oid": oid}, "dateScanned": {"$date": 1612137600000}}
    if user_oid is not None:
        d["userId"] = user_oid
    if items is not None:
        d["rewardsReceiptItemList"] = items
    d.update(kw)
    return json.dumps(d)


def brand(oid, barcode, code=None, name="Brand", **kw):
    import json

    d = {"_id": {"$oid": oid}, "barcode": barcode, "name": name}
    if code is not None:
        d["brandCode"] = code
    d.update(kw)
    return json.dumps(d)


U1, U2 = "0123456789abcdef00000001", "0123456789abcdef00000002"
U3 = "aaaaaaaaaaaaaaaa00000003"


def oid(prefix: str, tail: str = "") -> str:
    return (prefix + "0" * 24)[: 24 - len(tail)] + tail


B1, B2, B3, B4 = oid("b1"), oid("b2"), oid("b3"), oid("b4")
R1, R2, R3, R4, R5 = oid("c1"), oid("c2"), oid("c3"), oid("c4"), oid("c5")
R1_TWIN = oid("c1", "9")  # shares its first 16 hex digits with R1


@pytest.fixture(scope="module")
def case_dir(tmp_path_factory, spark):
    folder = tmp_path_factory.mktemp("edge")
    users = [
        user(U1, state="CA"),
        user(U2, state="NY"),
        user(U3, role=None),
        user("bbbbbbbbbbbbbbbb00000004", active=None, lastLogin={"$date": 0}),
        user("cccccccccccccccc00000005", state="ABC"),
        "",
        "{'_id': 1}",
    ]
    brands = [
        brand(B1, "1", code="X"),
        brand(B2, "1", code="Y"),
        brand(B2, "2", code="X"),
        brand(B3, "3"),
        brand(B3, "4"),
        brand(B4, "4", code="Z"),
    ]
    items_a = [{"barcode": "I1", "finalPrice": "2.675", "quantityPurchased": 2.9, "userFlaggedNewItem": "false"},
               {"barcode": "I2", "brandCode": "X", "finalPrice": 1}, {"barcode": ""}, {"barcode": " "}, {"barcode": None}, {}]
    items_b = [{"barcode": "I1", "brandCode": "X", "finalPrice": "99999999.995"}]
    receipts = [
        receipt(R1, U1.upper(), items_a, totalSpent="10.00", rewardsReceiptStatus="FINISHED"),
        receipt(R1, U1, items_a),
        receipt(R2, "ffffffffffffffffffffffff", items_b),
        receipt(R3, None, items_b, rewardsReceiptStatus="FINISHED"),
        receipt(R4, ""),
        receipt(R5, U2, [], rewardsReceiptStatus="PENDING", totalSpent=5),
        receipt(R1_TWIN, U1),
    ]
    return write_exports(str(folder), users=users, brands=brands, receipts=receipts,
                         requests=[(1, " User ", U1.upper()), (2, "brand", B1), (3, "planet", U2), (4, "user", "nothex")])


def test_users(spark, case_dir):
    got = {r._id: r for r in jobs.load_users(spark, case_dir).collect()}
    assert set(got) == {"00000000-0000-0000-0123-456789abcdef", "00000000-0000-0000-bbbb-bbbbbbbbbbbb"}
    assert got["00000000-0000-0000-0123-456789abcdef"].state == "CA"
    assert got["00000000-0000-0000-0123-456789abcdef"].role == "CONSUMER"
    assert got["00000000-0000-0000-bbbb-bbbbbbbbbbbb"].active is None
    assert got["00000000-0000-0000-bbbb-bbbbbbbbbbbb"].last_login is None
    kinds = {(r.line_no, r.kind) for r in jobs.load_rejects(spark, case_dir).filter("table_name='dim_users'").collect()}
    assert kinds == {(1, "collision"), (2, "rejected"), (4, "rejected"), (5, "malformed"), (6, "malformed")}


def test_brands_two_keys(spark, case_dir):
    got = sorted((r.line_no, r.barcode) for r in jobs.load_brands(spark, case_dir).collect())
    assert got == [(0, "1"), (2, "2"), (3, "3"), (5, "4")]
    assert [r.line_no for r in jobs.dedup_brands_two_keys(spark, case_dir).orderBy("line_no").collect()] == [0, 2, 3, 5]


def test_receipts_orphans_and_defaults(spark, case_dir):
    got = {r._id: r for r in jobs.load_receipts(spark, case_dir).collect()}
    uuid = lambda o: "00000000-0000-0000-" + o[:4] + "-" + o[4:16]
    assert set(got) == {uuid(R1), uuid(R3), uuid(R5)}
    r = got[uuid(R1)]
    assert r.user_id == "00000000-0000-0000-0123-456789abcdef"
    assert r.total_spent == Decimal("10.00") and r.points_earned == Decimal("0.00")
    assert got[uuid(R3)].user_id is None
    assert got[uuid(R5)].user_id == "00000000-0000-0000-0123-456789abcdef"
    assert got[uuid(R5)].total_spent == Decimal("5.00")
    kinds = {(x.line_no, x.kind) for x in jobs.load_rejects(spark, case_dir).filter("table_name='fact_receipts'").collect()}
    assert kinds == {(2, "orphan"), (4, "rejected"), (6, "collision")}
    skipped = {x.line_no for x in jobs.load_rejects(spark, case_dir).filter("kind='skipped'").collect()}
    assert skipped == {2, 4}


def test_items_first_sighting_and_barcodes(spark, case_dir):
    got = {r.barcode: r for r in jobs.load_items(spark, case_dir).collect()}
    assert set(got) == {"I1", "I2", " "}
    assert got["I1"].brand_id is None
    assert got["I2"].brand_id == "00000000-0000-0000-b100-000000000000"
    assert got["I1"].description == "UNKNOWN"


def test_receipt_items_repeats_and_coercion(spark, case_dir):
    rows = jobs.load_receipt_items(spark, case_dir).collect()
    assert len(rows) == 6
    i1 = [r for r in rows if r.final_price == Decimal("2.68")]
    assert len(i1) == 2 and all(r.quantity_purchased == 2 and r.user_flagged_new_item is False for r in i1)
    rejected = jobs.load_rejects(spark, case_dir).filter("table_name='fact_receipt_items' and kind='rejected'")
    assert {(r.line_no, r.position) for r in rejected.collect()} == {(3, 0)}
    assert jobs.load_receipt_items(spark, case_dir).count() == 6


def test_deletions(spark, case_dir):
    got = {r.table_name: (r.rows_before, r.rows_after, r.rows_nulled) for r in jobs.apply_deletions(spark, case_dir).collect()}
    assert got["dim_users"] == (2, 1, 0)
    assert got["fact_receipts"] == (3, 1, 0)
    assert got["fact_receipt_items"] == (6, 0, 0)
    assert got["dim_items"] == (3, 3, 1)
    assert got["dim_brands"] == (4, 3, 0)


def test_month_anchored_brand_rankings(spark, case_dir):
    """Only item I2 (code X, so brand B1) is branded; its two lines are R1 and R1's repeat, scanned 2021-02-01."""
    b1 = "00000000-0000-0000-b100-000000000000"
    latest = [tuple(r) for r in jobs.top_brands_latest_month(spark, case_dir).collect()]
    assert [(r[0], r[1], r[3]) for r in latest] == [(b1, "Brand", 2)]
    assert str(latest[0][2]) == "2021-02-01 00:00:00"
    assert jobs.top_brands_previous_month(spark, case_dir).count() == 0
    change = [tuple(r) for r in jobs.brand_rank_change(spark, case_dir).collect()]
    assert change == [(b1, "Brand", 1, None, 2, 0, None)]


def test_month_anchored_rankings_without_branded_lines(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("unbranded")
    write_exports(str(folder), users=[user(U1)], receipts=[receipt(R1, U1, [{"barcode": "I9"}])])
    assert jobs.top_brands_latest_month(spark, str(folder)).count() == 0
    assert jobs.top_brands_previous_month(spark, str(folder)).count() == 0
    assert jobs.brand_rank_change(spark, str(folder)).count() == 0


def test_item_brands_by_barcode_and_scan_delays(spark, tmp_path_factory):
    """Brands whose own barcodes equal item barcodes: one agreeing, one differing and one filling link."""
    day = 86_400_000
    scan = 1612137600000
    folder = tmp_path_factory.mktemp("barcodes")
    brands = [
        brand(B1, "I1", code="X", name="One"),
        brand(B2, "I2", name="Two"),
        brand(B3, "I3", code="Y", name="Three"),
    ]
    items = [{"barcode": "I1", "brandCode": "X"}, {"barcode": "I2", "brandCode": "Y"}, {"barcode": "I3"}, {"barcode": "I4"}]
    receipts = [
        receipt(R1, U1, items, purchaseDate={"$date": scan}),
        receipt(R2, U1, purchaseDate={"$date": scan - 5 * day}),
        receipt(R3, U1, purchaseDate={"$date": scan + 2 * day}),
        receipt(R4, U1, purchaseDate={"$date": scan - 2000 * day}),
        receipt(R5, U1),
    ]
    write_exports(str(folder), users=[user(U1)], brands=brands, receipts=receipts)
    uuid = lambda o: "00000000-0000-0000-" + o[:4] + "-" + o[4:16]
    got = {r.barcode: (r.code_brand_id, r.barcode_brand_id, r.barcode_brand_name, r.link)
           for r in jobs.item_brands_by_barcode(spark, str(folder)).collect()}
    assert got == {
        "I1": (uuid(B1), uuid(B1), "One", "agrees"),
        "I2": (uuid(B3), uuid(B2), "Two", "differs"),
        "I3": (None, uuid(B3), "Three", "fills"),
    }
    buckets = {r.bucket: (r.min_days, r.max_days, r.receipts) for r in jobs.scan_delay_distribution(spark, str(folder)).collect()}
    assert buckets == {
        "0": (0, 0, 1), "1-7": (1, 7, 1), "negative": (None, -1, 1), "over 1000": (1001, None, 1), "unknown": (None, None, 1),
    }


def test_brand_names_are_found_as_whole_words_in_order(spark):
    items = [("1", "NOR-VALE oats", None), ("2", "Norvale oats", None), ("3", "Vale Nor", None), ("4", "cafe\u0301 Nor Vale, nor vale", None),
             ("5", "Nor Vale", "b"), ("6", None, None), ("7", "UNKNOWN", None)]
    brands = [("x", "Nor Vale"), ("y", "Caf\u00c9"), ("z", "--"), ("w", None), ("u", "unknown")]
    found = B.suggest_item_brands(
        spark.createDataFrame(items, "barcode string, description string, brand_id string"), spark.createDataFrame(brands, "_id string, name string"))
    assert sorted((r.barcode, r.brand_id) for r in found.collect()) == [("1", "x"), ("4", "x"), ("4", "y")]


def test_bad_lines_never_stop_a_load(spark, tmp_path_factory):
    """Text after an object, however it closes, and a date beyond the calendar."""
    folder = tmp_path_factory.mktemp("bad-lines")
    lines = [user(U1), '{"a":1},0] x {"b":2}', '{"a":1}} x {"b":2}', '{"a":1},"b":0} {"c":1}', user(U3, lastLogin={"$date": 2**63 - 1})]
    write_exports(str(folder), users=lines)
    assert jobs.load_users(spark, str(folder)).count() == 1
    kinds = {r.line_no: r.kind for r in jobs.load_rejects(spark, str(folder)).collect()}
    assert kinds == {1: "malformed", 2: "malformed", 3: "malformed", 4: "rejected"}


def test_planted_violations_are_reported(spark):
    tables = {name: spark.createDataFrame([], ddl) for name, ddl in schemas.TABLE_DDL.items()}

    def rows(table, *values):
        made = spark.createDataFrame(list(values), "_id string, other string")
        other = {"dim_items": "brand_id", "dim_brands": "barcode", "fact_receipts": "user_id"}[table]
        return tables[table].unionByName(made.withColumnRenamed("other", other), allowMissingColumns=True)

    tables["dim_brands"] = rows("dim_brands", ("b1", "1"), ("b2", "1"), ("b3", None), ("b4", None))
    tables["dim_items"] = rows("dim_items", ("i1", "b1"), ("i2", "gone"), ("i3", "gone"), ("i4", None))
    tables["fact_receipts"] = rows("fact_receipts", ("r1", None), ("r1", "nobody"))
    assert {tuple(r) for r in QA.key_violations(tables).collect()} == {("dim_brands", "barcode", "1", 2), ("fact_receipts", "_id", "r1", 2)}
    assert {tuple(r) for r in QA.foreign_key_violations(tables).collect()} == {
        ("dim_items", "brand_id", "gone", 2), ("fact_receipts", "user_id", "nobody", 1)}


def test_values_of_another_json_type_read_as_null(spark):
    # Made-up lines with numbers, flags and objects where text is expected, and the reverse.
    def lines(*texts):
        return spark.createDataFrame([(i, "f", None, t) for i, t in enumerate(texts)], "line_no long, file_name string, landed_at timestamp, line string")

    users = X.parse_users(lines(
        '{"_id":{"$oid":7},"role":5,"state":true,"createdDate":{"$date":1609459200123.0}}',
        '{"_id":{"$oid":"7"},"role":"5","state":"","createdDate":{"$date":"1609459200123"}}',
        '{"_id":"7","role":{"a":"b"},"createdDate":{"$date":9223372036854775807}}')).orderBy("line_no").collect()
    assert [(r.oid, r.role, r.has_role, r.state, r.created_ms, r.created_bad) for r in users] == [
        (None, None, True, None, 1609459200123, False), ("7", "5", True, "", None, True), (None, None, True, None, None, True)]

    receipt = X.parse_receipts(lines(
        '{"userId":12,"totalSpent":"3.5","rewardsReceiptItemList":[{"barcode":4011,"finalPrice":2.5,"description":"4011"},5,{"barcode":"a"}]}')).first()
    assert (receipt.user_oid, receipt.has_user, receipt.total_spent_raw) == (None, True, "3.5")
    assert receipt["items"] == [{"barcode": None, "finalPrice": "2.5", "description": "4011"}, None, {"barcode": "a"}]


def test_receipt_items_are_decided_in_one_pass_of_compiled_code(spark, tmp_path, capsys):
    items = [{"barcode": "1", "finalPrice": "2.005"}, {"barcode": "2", "quantityPurchased": "x"}, {"barcode": ""}]
    folder = write_exports(str(tmp_path), receipts=[receipt("5ff1e1eb0a720f0523000501", items=items)])
    path = str(tmp_path / "parsed")
    X.parse_receipts(X.read_export_lines(spark, folder, "receipts")).write.parquet(path)
    outcome = L.receipt_item_outcome(L.receipt_lines(spark.read.parquet(path)))
    found = {r.position: (r.disposition, r.reason, r.final_price) for r in outcome.collect()}
    assert found == {
        0: ("stored", None, Decimal("2.01")),
        1: ("rejected", "quantityPurchased null, non-numeric or out of range", Decimal("0.00")),
    }
    outcome.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods instead of compiling them
    outcome.explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_one_pass_reports_need_no_warehouse(spark, tmp_path):
    items = [{"barcode": "1"}, {"barcode": ""}, {"barcode": None}, 7, {"description": "x"}]
    folder = write_exports(str(tmp_path), receipts=[receipt("5ff1e1eb0a720f0523000502", items=items), "text", receipt("a")])
    reports = (jobs.items_without_barcode, jobs.explode_receipt_items, jobs.parse_receipts_export)
    before = [sorted(report(spark, folder).collect(), key=str) for report in reports]
    assert [(r.position, r.barcode_state) for r in before[0]] == [(1, "empty"), (2, "null"), (4, "absent")]
    wh = Warehouse(spark, location_for(spark, folder))
    assert not wh.is_complete() and not wh.has("fact_receipts")
    jobs.load_warehouse(spark, folder)
    assert [sorted(report(spark, folder).collect(), key=str) for report in reports] == before


def test_item_lists_keep_positions_and_only_texts_as_texts(spark):
    # Lists made up for the test: plain ones are read in one parse, all others element by element.
    expected = {
        '[{"barcode":"1","finalPrice":1.5},{}]': [{"barcode": "1", "finalPrice": "1.5"}, {}],
        '[{"barcode":null},null]': [{"barcode": None}, None],
        '[{"barcode":5,"finalPrice":"2"},7,{"barcode":"x"}]': [{"barcode": None, "finalPrice": "2"}, None, {"barcode": "x"}],
        '[{"barcode" : {"a":1}}]': [{"barcode": None}],
        r'[{"\u0062arcode":5}]': [{"barcode": None}],
        r'[{"description":"say \"barcode\":5"}]': [{"description": 'say "barcode":5'}],
        '[{"finalPrice":1},"x"]': [{"finalPrice": "1"}, None],
        "[]": [],
        '{"barcode":"1"}': None,
    }
    rows = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(rows.select("text", J.item_maps(rows.text, X.ITEM_TEXTS)).collect()) == expected


def test_dates_are_whole_numbers_however_written(spark):
    numbers = {"1609459200123": 1609459200123, "1609459200123.5": 1609459200123, "1.609459200123E12": 1609459200123,
               '"1609459200123"': None, "null": None, "99999999999999999999": None, "{}": None}
    lines = [(i, "f", None, f' {{"createdDate":{{"$date":{n}}},"state":"CA"}}\t') for i, n in enumerate(numbers)]
    parsed = X.parse_users(spark.createDataFrame(lines, "line_no bigint, file_name string, landed_at timestamp, line string"))
    got = parsed.orderBy("line_no").select("created_ms", "created_bad", "state", "well_formed").collect()
    assert [tuple(r) for r in got] == [(ms, ms is None, "CA", True) for ms in numbers.values()]
