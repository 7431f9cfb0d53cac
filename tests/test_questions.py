"""Questions and checks over the warehouse against their SQL statements run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pytest

from scanhouse import jobs, schemas
from scanhouse.plans import behaviour as B
from scanhouse.plans import history as H
from scanhouse.plans import maintenance as M
from scanhouse.plans import quality as QA
from scanhouse.plans import questions as Q
from scanhouse.plans import warehouse as W


@pytest.fixture(scope="module")
def con(spark, sf001):
    wh = W.warehouse_for(spark, sf001)
    c = duckdb.connect()
    for t in schemas.TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{wh.path(t)}/*.parquet')")
    return c


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


CASES = [
    ("top_brands_latest_month", Q.TOP_BRANDS_LATEST_MONTH_SQL, True),
    ("top_brands_previous_month", Q.TOP_BRANDS_PREVIOUS_MONTH_SQL, True),
    ("avg_spend_by_status", Q.AVG_SPEND_BY_STATUS_SQL, False),
    ("items_by_status", Q.ITEMS_BY_STATUS_SQL, False),
    ("new_user_cohort", Q.NEW_USER_COHORT_SQL, False),
    ("top_brands_by_new_user_spend", Q.TOP_BRANDS_BY_NEW_USER_SPEND_SQL, True),
    ("top_brands_by_new_user_receipts", Q.TOP_BRANDS_BY_NEW_USER_RECEIPTS_SQL, True),
    ("top_brands_every_month", Q.TOP_BRANDS_EVERY_MONTH_SQL, False),
    ("brand_rank_change", Q.BRAND_RANK_CHANGE_SQL, False),
    ("brand_month_summary", Q.BRAND_MONTH_SUMMARY_SQL, False),
    ("branded_receipt_lines", Q.BRANDED_LINES_SQL, False),
    ("dq_missing_last_login", QA.DQ_MISSING_LAST_LOGIN_SQL, False),
    ("dq_missing_brand_code", QA.DQ_MISSING_BRAND_CODE_SQL, False),
    ("dq_late_scans", QA.DQ_LATE_SCANS_SQL, False),
    ("dq_unbranded_items", QA.DQ_UNBRANDED_ITEMS_SQL, False),
    ("late_scanned_receipts", QA.LATE_SCANNED_RECEIPTS_SQL, False),
    ("scan_delay_distribution", QA.SCAN_DELAY_DISTRIBUTION_SQL, False),
    ("item_brands_by_barcode", M.ITEM_BRANDS_BY_BARCODE_SQL, False),
    ("brands_bought_together", B.BRANDS_BOUGHT_TOGETHER_SQL, False),
    ("user_activity_profile", B.USER_ACTIVITY_PROFILE_SQL, False),
    ("brand_reach_by_period", H.BRAND_REACH_BY_PERIOD_SQL, False),
    ("signup_cohort_retention", B.SIGNUP_COHORT_RETENTION_SQL, False),
    ("receipt_total_mismatches", B.RECEIPT_TOTAL_MISMATCHES_SQL, False),
    ("suggest_item_brands", B.SUGGEST_ITEM_BRANDS_SQL, False),
    ("partition_receipts_by_month", M.PARTITION_RECEIPTS_BY_MONTH_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, con, name, sql, ordered):
    df = getattr(jobs, name)(spark, sf001)
    got = _rows(df.collect())
    want = _rows(con.execute(sql).fetchall())
    assert len(got) == len(want)
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_dq_report_is_the_four_checks(spark, sf001):
    row = jobs.dq_report(spark, sf001).first()
    assert row.proportion_null_lastlogin == jobs.dq_missing_last_login(spark, sf001).first()[0]
    assert row.proportion_null_brand_code == jobs.dq_missing_brand_code(spark, sf001).first()[0]
    assert row.late_scan_count == jobs.dq_late_scans(spark, sf001).first()[0]
    assert row.proportion_of_brand_id_null == jobs.dq_unbranded_items(spark, sf001).first()[0]


def test_approx_receipts_within_bound(spark, sf001, con):
    got = dict(jobs.approx_new_user_brand_receipts(spark, sf001).collect())
    want = dict(con.execute(Q.NEW_USER_BRAND_RECEIPTS_SQL).fetchall())
    assert got.keys() == want.keys()
    for name, exact in want.items():
        if exact <= 100:
            assert got[name] == exact
        else:
            assert math.isclose(got[name], exact, rel_tol=0.05)


def test_null_profile_and_alerts(spark, sf001, con):
    prof = {(r.table_name, r.column_name): r for r in jobs.null_ratio_profile(spark, sf001).collect()}
    assert len(prof) == sum(len(schemas.column_names(t)) for t in schemas.TABLES)
    for (t, c), r in prof.items():
        n, nulls = con.execute(f"SELECT count(*), count(*) FILTER (WHERE {c} IS NULL) FROM {t}").fetchone()
        assert (r.rows, r.null_count) == (n, nulls)
    alerts = {(r.table_name, r.column_name) for r in jobs.null_rate_alerts(spark, sf001).collect()}
    assert alerts == {k for k, r in prof.items() if r.null_ratio is not None and r.null_ratio > 0.05}


def test_late_list_matches_count(spark, sf001):
    assert jobs.late_scanned_receipts(spark, sf001).count() == jobs.dq_late_scans(spark, sf001).first()[0]


def test_scan_delay_buckets_cover_every_receipt(spark, sf001):
    rows = jobs.scan_delay_distribution(spark, sf001).collect()
    assert sum(r.receipts for r in rows) == jobs.load_receipts(spark, sf001).count()
    assert math.isclose(sum(r.share for r in rows), 1.0)
    late = sum(r.receipts for r in rows if r.min_days is not None and r.min_days > 100)
    assert late == jobs.dq_late_scans(spark, sf001).first()[0]


def test_quality_by_landing_month_adds_up(spark, sf001):
    rows = jobs.quality_by_landing_month(spark, sf001, limit=0.2).collect()
    report = jobs.dq_report(spark, sf001).first()
    last, failing = {}, {}
    for r in sorted(rows, key=lambda r: (r.check_name, r.landed_month)):
        before = last.get(r.check_name)
        assert r.share == r.failing / r.rows and r.crossed == (r.share > 0.2 and (before is None or before.share <= 0.2))
        last[r.check_name] = r
        failing[r.check_name] = failing.get(r.check_name, 0) + r.failing
    assert failing["late_scans"] == report.late_scan_count
    assert math.isclose(last["missing_last_login"].total_share, report.proportion_null_lastlogin)
    assert math.isclose(last["missing_brand_code"].total_share, report.proportion_null_brand_code)
    assert math.isclose(last["unbranded_items"].total_share, report.proportion_of_brand_id_null)
