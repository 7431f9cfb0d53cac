"""Loads from raw files and from exports that grow between two loads."""

from __future__ import annotations

import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import write_exports
from scanhouse import jobs
from scanhouse.sources import exports as X

# All export lines below are made up for the tests.


def oid(n: int) -> str:
    return f"{n:016x}00000000"


def user(n: int) -> str:
    return '{"_id":{"$oid":"%s"},"role":"consumer"}' % oid(n)


def brand(n: int, barcode: str, code: str = "X") -> str:
    return '{"_id":{"$oid":"%s"},"barcode":"%s","brandCode":"%s","name":"n"}' % (oid(n), barcode, code)


def receipt(n: int, user_id: int, barcode: str, code: str = "X") -> str:
    return '{"_id":{"$oid":"%s"},"userId":"%s","rewardsReceiptItemList":[{"barcode":"%s","brandCode":"%s"}]}' % (
        oid(n), oid(user_id), barcode, code)


def test_files_in_several_splits_load_like_tables(spark, tmp_path):
    users = [user(n % 40) if n % 7 else "{bad" for n in range(90)]
    brands = [brand(n, str(n % 5)) for n in range(9)]
    receipts = [receipt(n, n % 50, str(n % 6)) for n in range(60)]
    files, tables = tmp_path / "raw files", tmp_path / "tables"
    tables.mkdir()
    write_exports(str(tables), users, brands, receipts)
    for export, lines in (("users", users), ("brands", brands), ("receipts", receipts)):
        for part, some in (("1/b c.json", lines[:50]), ("2/a+%.json", lines[50:])):
            if some:
                path = files / export / part
                path.parent.mkdir(parents=True)
                path.write_bytes("".join(f"{line}\r\n" for line in some).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        assert spark.read.text(str(files / "users/1")).rdd.getNumPartitions() > 2
        numbered = X.read_ndjson_lines(spark, str(files / "users")).orderBy("line_no").collect()
        found = {(r.export, r.file_name): r for r in jobs.load_export_files(spark, str(files)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line for r in numbered] == users
    assert [divmod(r.line_no, X.LINES_PER_FILE) for r in numbered] == [divmod(n, 50) for n in range(90)]
    assert set(found) == {(e, f"{e}/1/b c.json") for e in X.EXPORTS} | {(e, f"{e}/2/a+%.json") for e in ("users", "receipts")}
    stored = {r.table_name: r.stored_rows for r in jobs.load_warehouse(spark, str(tables)).collect()}
    for export, lines in (("users", users), ("brands", brands), ("receipts", receipts)):
        rows = [r for (e, _), r in found.items() if e == export]
        assert sum(r.lines for r in rows) == len(lines)
        assert sum(r.malformed for r in rows) == lines.count("{bad")
        assert sum(r.stored for r in rows) == stored[X.EXPORT_TABLE[export]]
        assert all(r.lines == r.malformed + r.stored + r.dropped for r in rows)


def write_landed(folder, export, early, late):
    when = [datetime.datetime(2020, m, 1, tzinfo=datetime.timezone.utc) for m in (6, 12)]
    lines = [*early, *late]
    pq.write_table(pa.table({
        "line_no": pa.array(range(len(lines)), pa.int64()), "file_name": pa.array(["x"] * len(lines), pa.string()),
        "landed_at": pa.array([when[0]] * len(early) + [when[1] + datetime.timedelta(days=1)] * len(late), pa.timestamp("us", tz="UTC")),
        "line": pa.array(lines, pa.string())}), folder / f"{export}_export.parquet")


def test_grown_exports_add_rows_and_change_none(spark, tmp_path):
    write_landed(tmp_path, "users", [user(1)], [user(1), user(2)])
    write_landed(tmp_path, "brands", [brand(1, "a", "A")], [brand(2, "a", "B"), brand(3, "c", "B"), brand(1, "d", "B")])
    # Receipt 12 is an orphan until its user lands; item "q" has no brand until one lands, and keeps none.
    write_landed(tmp_path, "receipts", [receipt(11, 1, "p", "A"), receipt(11, 1, "p", "A"), receipt(12, 2, "q", "B")], [receipt(13, 3, "r", "B")])
    rows = {(r.table_name, r.row_key): (r.rows_before, r.rows_after, r.parent_id) for r in jobs.load_later_exports(spark, str(tmp_path)).collect()}

    def key(n):
        return f"00000000-0000-0000-{oid(n)[:4]}-{oid(n)[4:16]}"

    assert rows == {
        ("dim_users", key(1)): (1, 1, None), ("dim_users", key(2)): (0, 1, None),
        ("dim_brands", key(1)): (1, 1, None), ("dim_brands", key(3)): (0, 1, None),
        ("fact_receipts", key(11)): (1, 1, key(1)), ("fact_receipts", key(12)): (0, 1, key(2)),
        ("dim_items", "p"): (1, 1, key(1)), ("dim_items", "q"): (1, 1, None), ("dim_items", "r"): (0, 1, key(3)),
        ("fact_receipt_items", key(11)): (2, 2, None), ("fact_receipt_items", key(12)): (0, 1, None),
    }
