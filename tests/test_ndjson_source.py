"""Raw NDJSON export files read as numbered export lines."""

from __future__ import annotations

from scanhouse.sources import exports as X


def test_lines_numbered_in_file_and_line_order(spark, tmp_path):
    # Made-up export files: two files, the second with a blank and a malformed line.
    (tmp_path / "users-000.json").write_text('{"_id":{"$oid":"a"}}\n{"_id":{"$oid":"b"}}\n')
    (tmp_path / "users-001.json").write_text('{"_id":{"$oid":"c"}}\n\n{bad\n{"_id":{"$oid":"d"}}\n')
    rows = X.read_ndjson_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [r.line for r in rows] == ['{"_id":{"$oid":"a"}}', '{"_id":{"$oid":"b"}}', '{"_id":{"$oid":"c"}}', "", "{bad",
                                      '{"_id":{"$oid":"d"}}']
    assert len({r.line_no for r in rows}) == len(rows)
    assert [r.file_name.rsplit("/", 1)[1] for r in rows] == ["users-000.json"] * 2 + ["users-001.json"] * 4
    parsed = X.parse_users(X.read_ndjson_lines(spark, str(tmp_path))).filter("well_formed").orderBy("line_no")
    assert [r.oid for r in parsed.collect()] == ["a", "b", "c", "d"]
