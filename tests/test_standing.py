"""Loads into a standing warehouse. All export lines are made up for the tests."""

from __future__ import annotations

import datetime

import pytest

from scanhouse.plans import standing as S
from scanhouse.sources.standing import StandingWarehouse
from test_intake import brand, oid, receipt, user


def key(n: int) -> str:
    return f"00000000-0000-0000-{oid(n)[:4]}-{oid(n)[4:16]}"


def lines(spark, files: dict[str, list[str]], first: int = 0):
    landed = datetime.datetime(2020, 6, 1)
    rows, number = [], first
    for name, held in files.items():
        for line in held:
            rows.append((number, name, landed, line))
            number += 1
    return spark.createDataFrame(rows, "line_no long, file_name string, landed_at timestamp, line string")


@pytest.fixture
def wh(spark, tmp_path):
    return StandingWarehouse(spark, str(tmp_path), buckets=2)


def ids(wh, snapshot, table: str, column: str = "_id") -> list[str]:
    return sorted(r[0] for r in S.tables(wh, snapshot)[table].select(column).collect())


def rejects(wh, snapshot) -> set:
    return {(r.table_name, r.kind, r.line_no) for r in wh.read(snapshot, "rejects", "table_name string, kind string, line_no long").collect()}


def test_receipts_wait_for_users_and_files_are_read_once(spark, wh):
    receipts = {"r1": [receipt(11, 1, "p"), "{bad"], "r2": [receipt(12, 2, "q"), receipt(12, 2, "q")]}
    first = S.load(wh, {"receipts": lines(spark, receipts)})
    assert ids(wh, first, "fact_receipts") == ids(wh, first, "fact_receipt_items") == [] and ids(wh, first, "dim_items", "barcode") == ["p", "q"]
    second = S.load(wh, {"users": lines(spark, {"u1": [user(2)]})})
    assert ids(wh, second, "fact_receipts") == [key(12)] and ids(wh, second, "fact_receipt_items", "receipt_id") == [key(12)] * 2
    assert S.load(wh, {"receipts": lines(spark, receipts)}).number == second.number
    receipts["r2"].append(receipt(12, 2, "s"))  # the file has grown
    third = S.load(wh, {"receipts": lines(spark, receipts), "users": lines(spark, {"u1": [user(2)], "u2": [user(1)]})})
    assert ids(wh, third, "fact_receipts") == [key(11), key(12)]
    assert ids(wh, third, "fact_receipt_items", "receipt_id") == [key(11)] + [key(12)] * 3
    staged = set(third.folders["staged_receipts"]) - set(second.folders["staged_receipts"])
    assert spark.read.parquet(*staged).count() == 1
    assert ("fact_receipts", "malformed", 1) in rejects(wh, third)


def test_receipts_of_several_loads_wait_and_survive_compaction(spark, wh):
    S.load(wh, {"receipts": lines(spark, {"r1": [receipt(11, 1, "p")]})})
    S.load(wh, {"receipts": lines(spark, {"r2": [receipt(12, 2, "q")]}, first=10)})
    users_alone = S.load(wh, {"users": lines(spark, {"u1": [user(2)]})})
    assert ids(wh, users_alone, "fact_receipts") == ids(wh, users_alone, "fact_receipt_items", "receipt_id") == [key(12)]
    packed = S.compact(wh, most_folders=1)
    assert packed.number == users_alone.number + 1 and len(packed.folders["seen_ids"]) == len(packed.folders["waiting_receipts"]) == 1
    last = S.load(wh, {"users": lines(spark, {"u2": [user(1), user(2)]}, first=10)})
    assert ids(wh, last, "dim_users") == [key(1), key(2)]
    assert ids(wh, last, "fact_receipts") == ids(wh, last, "fact_receipt_items", "receipt_id") == [key(11), key(12)]
    assert ids(wh, last, "dim_items", "barcode") == ["p", "q"]


def test_stored_rows_win_over_earlier_lines_that_land_late(spark, wh):
    first = S.load(wh, {"users": lines(spark, {"b": [user(1), '{"_id":{"$oid":"%s"},"role":null}' % oid(2)]}, first=10)})
    late = {"a": [user(1).replace("00000000\"", "00000001\""), user(2), user(1)]}
    second = S.load(wh, {"users": lines(spark, late)})
    assert ids(wh, first, "dim_users") == [key(1)] and ids(wh, second, "dim_users") == [key(1), key(2)]
    assert rejects(wh, second) == {("dim_users", "rejected", 11), ("dim_users", "collision", 0)}


def test_of_two_loads_at_once_one_starts_over(spark, wh):
    users = {"users": lines(spark, {"u": [user(1), user(2)]})}
    wh.publish(wh.latest().after({}))
    slow = S.Load(wh, wh.latest()).run(users)
    quick = S.load(wh, users)
    assert not wh.publish(slow) and wh.latest() == quick
    assert ids(wh, S.load(wh, users), "dim_users") == [key(1), key(2)]


def test_deleted_rows_stay_out(spark, wh):
    def request(*rows):
        return spark.createDataFrame([(i, None, e, o, None) for i, (e, o) in enumerate(rows)],
                                     "request_id long, requested_at timestamp, entity string, object_id string, reason string")

    exports = {
        "users": {"u": [user(1), user(2), user(3)]}, "brands": {"b": [brand(1, "x", "A"), brand(2, "y", "A"), brand(3, "z", "B")]},
        "receipts": {"r": [receipt(11, 1, "p", "A"), receipt(12, 2, "q", "B"), receipt(13, 3, "r", "B"), receipt(14, 1, "s")]},
    }
    S.forget(wh, request(("User ", oid(1).upper()), ("brand", oid(1)), ("shop", oid(3))))
    first = S.load(wh, {e: lines(spark, f) for e, f in exports.items()})
    assert ids(wh, first, "dim_users") == [key(2), key(3)] and ids(wh, first, "fact_receipts") == [key(12), key(13)]
    S.forget(wh, request(("receipt", oid(12)), ("brand", oid(3))))
    again = {"users": {"u2": [user(1), user(1)]}, "brands": {"b2": [brand(1, "x", "A"), brand(4, "x", "C")]},
             "receipts": {"r2": [receipt(11, 1, "p", "A"), receipt(12, 2, "q", "B"), receipt(15, 1, "t", "A"), receipt(16, 2, "u", "B")]}}
    last = S.load(wh, {e: lines(spark, f, first=100) for e, f in again.items()})
    assert ids(wh, last, "dim_users") == [key(2), key(3)] and ids(wh, last, "dim_brands") == [key(2)]
    assert ids(wh, last, "fact_receipts") == [key(13), key(16)] and ids(wh, last, "fact_receipt_items", "receipt_id") == [key(13), key(16)]
    items = {r.barcode: r.brand_id for r in S.tables(wh, last)["dim_items"].collect()}
    assert items == dict.fromkeys("pqrstu")
