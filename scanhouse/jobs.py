"""Named jobs: each takes a Spark session and the folder of landed exports.

These are the entry points a scheduler runs. Every job reads the export tables
under ``source_dir`` (``users_export``, ``brands_export``, ``receipts_export`` and
``deletion_requests``, Parquet) or the warehouse Spark builds from them, and
returns a DataFrame. The warehouse lives in the session's shared checkpoint
folder and is built once for each state of the export files; jobs that change tables write to new
locations beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse import schemas
from scanhouse.plans import behaviour as B
from scanhouse.plans import history as H
from scanhouse.plans import intake as I
from scanhouse.plans import loads as L
from scanhouse.plans import maintenance as M
from scanhouse.plans import quality as QA
from scanhouse.plans import questions as Q
from scanhouse.plans import reports as R
from scanhouse.plans import warehouse as W
from scanhouse.session import checkpoint
from scanhouse.sources.exports import EXPORTS, export_path, for_staging, read_export_lines
from scanhouse.sources.warehouse import Warehouse, location_for
from scanhouse.streaming import receipts as S


def _table_after(spark: SparkSession, source_dir: str, table: str, step, build=None) -> DataFrame:
    """Run one load and return its table.

    Without a complete warehouse ``build`` runs, or else the full build, this load among
    the others in dependency order; otherwise the load runs again over the latest staging,
    where insert-if-absent skips every stored row.
    """
    wh = Warehouse(spark, location_for(spark, source_dir))
    with W.build_lock:
        if wh.is_complete():
            W.rerun_step(wh, step)
        elif build:
            build(wh, source_dir)
        else:
            W.build_warehouse(spark, source_dir, wh)
    return wh.table(table).select(*schemas.column_names(table))


def load_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the users export into dim_users and return the stored table."""
    return _table_after(spark, source_dir, "dim_users", W.load_users_step)


def load_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the brands export into dim_brands and return the stored table."""
    return _table_after(spark, source_dir, "dim_brands", W.load_brands_step)


def load_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the receipts export into fact_receipts and return the stored table."""
    return _table_after(spark, source_dir, "fact_receipts", W.load_receipts_step, W.load_receipts_alone)


def load_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build dim_items from every receipt's item list and return the stored table."""
    return _table_after(spark, source_dir, "dim_items", W.load_items_step)


def load_receipt_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build fact_receipt_items from the lines of stored receipts and return the stored table."""
    return _table_after(spark, source_dir, "fact_receipt_items", W.load_receipt_items_step)


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all five loads in dependency order and report the stored row count per table."""
    wh = W.Warehouse(spark, W.location_for(spark, source_dir))
    with W.build_lock:
        W.build_warehouse(spark, source_dir, wh)
    return W.stored_counts(wh)


def load_export_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """Load raw NDJSON files into a new warehouse and report what became of each file's lines.

    The files lie in or below ``users``, ``brands`` and ``receipts`` in ``files_dir``.
    """
    return I.load_files(spark, files_dir)


def load_later_exports(spark: SparkSession, source_dir: str, cutoff: str = "2020-12-01 00:00:00+00:00") -> DataFrame:
    """Load the lines landed up to ``cutoff``, then the grown exports, and report the rows of each key after both."""
    return I.load_in_two_steps(spark, source_dir, cutoff)


def load_without_deleted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse without what completed deletion requests removed, and keep it out of a repeated load."""
    requests, done = (spark.read.parquet(f"{source_dir.rstrip('/')}/deletion_{t}.parquet") for t in ("requests", "completions"))
    return I.load_without_deleted(spark, source_dir, requests.join(done.select("request_id"), "request_id", "left_semi"))


def load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every export record the loads did not store, with its kind, table and reason."""
    return W.warehouse_for(spark, source_dir).rejects()


# ----------------------------------------------------------------------------- shared inputs


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return W.warehouse_for(spark, source_dir)


def _tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.table(name) for name in schemas.TABLES}


def _staged(wh: Warehouse) -> dict[str, DataFrame]:
    return {e: W.latest_staging(wh, e) for e in EXPORTS}


def _parsed(spark: SparkSession, source_dir: str, export: str) -> DataFrame:
    """The parsed lines of one export, for reports that read it once and need no warehouse.

    The latest build has them stored; without one they are parsed here, and nothing is built.
    """
    wh = Warehouse(spark, location_for(spark, source_dir))
    if wh.is_complete():
        return W.latest_staging(wh, export)
    return for_staging(W.PARSERS[export](read_export_lines(spark, source_dir, export)))


def _lines(wh: Warehouse) -> DataFrame:
    t = _tables(wh)
    return Q.branded_lines(t["fact_receipt_items"], t["fact_receipts"], t["dim_items"], t["dim_brands"])


def _month_counts(wh: Warehouse) -> DataFrame:
    """Branded lines per scan month and brand, aggregated in one pass and checkpointed.

    The month-anchored questions read this twice (for the anchor and the answer);
    materialising the small aggregate keeps the line tables to a single scan.
    """
    return checkpoint(Q.brand_month_counts(_lines(wh)))


def _flagged_receipts(wh: Warehouse) -> DataFrame:
    return L.with_orphan_flag(L.first_receipt_lines(W.latest_staging(wh, "receipts")), wh.table("dim_users"))


# ----------------------------------------------------------------------------- parsing and quarantine


def parse_users_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the well-formed users export lines, wrappers lifted, no defaults."""
    return R.parse_users_export(_parsed(spark, source_dir, "users"))


def parse_brands_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the well-formed brands export lines, manufacturer id lifted out."""
    return R.parse_brands_export(_parsed(spark, source_dir, "brands"))


def parse_receipts_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed top-level fields of the well-formed receipts export lines, with item counts."""
    return R.parse_receipts_export(_parsed(spark, source_dir, "receipts"))


def malformed_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine: every export line that is not exactly one JSON object."""
    return R.malformed_export_lines(_staged(_wh(spark, source_dir)))


def explode_receipt_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per object in every receipt's item list, with its position and raw fields."""
    return R.explode_receipt_items(_parsed(spark, source_dir, "receipts"))


def items_without_barcode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item objects skipped by the loads for want of a usable barcode."""
    return R.items_without_barcode(_parsed(spark, source_dir, "receipts"))


def field_presence_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export field: present with a value, present as null, or absent."""
    return R.field_presence_profile(_staged(_wh(spark, source_dir)))


def repeated_export_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids exported on more than one line, and whether those lines differ."""
    return R.repeated_export_keys(_staged(_wh(spark, source_dir)))


def truncated_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ids that collapse to one warehouse UUID."""
    return R.truncated_id_collisions(_staged(_wh(spark, source_dir)))


def object_id_to_uuid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every object id in the exports with the UUID the loads give it."""
    return R.object_id_to_uuid_map(_staged(_wh(spark, source_dir)))


def numeric_coercion_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt and item numbers that cannot become their warehouse type."""
    return R.numeric_coercion_failures(W.latest_staging(_wh(spark, source_dir), "receipts"))


def item_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Barcodes whose sightings disagree on description or brand code."""
    return R.item_attribute_conflicts(W.latest_staging(_wh(spark, source_dir), "receipts"))


def dedup_brands_two_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand lines kept by the two-key (id or barcode) first-wins rule."""
    return R.dedup_brands_two_keys(W.latest_staging(_wh(spark, source_dir), "brands"))


def skipped_receipt_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt lines whose items are not loaded because their receipt is not stored."""
    wh = _wh(spark, source_dir)
    return R.skipped_receipt_lines(W.latest_staging(wh, "receipts"), wh.table("fact_receipts"))


def shared_brand_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand codes held by several brands, and the brand item links resolve to."""
    return R.shared_brand_codes(_wh(spark, source_dir).table("dim_brands"))


# ----------------------------------------------------------------------------- questions


def branded_receipt_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt lines that resolve to a brand, with receipt, user and brand."""
    return _lines(_wh(spark, source_dir))


def top_brands_latest_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five brands by branded lines in the latest branded scan month."""
    return Q.top_brands_latest_month(_month_counts(_wh(spark, source_dir)))


def top_brands_previous_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five brands by branded lines in the month before the latest branded month."""
    return Q.top_brands_previous_month(_month_counts(_wh(spark, source_dir)))


def avg_spend_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average total spent for FINISHED and REJECTED receipts."""
    return Q.avg_spend_by_status(_wh(spark, source_dir).table("fact_receipts"))


def items_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total purchased item count for FINISHED and REJECTED receipts."""
    return Q.items_by_status(_wh(spark, source_dir).table("fact_receipts"))


def new_user_cohort(spark: SparkSession, source_dir: str, months: int = 6) -> DataFrame:
    """Users created within ``months`` calendar months of the newest user."""
    return Q.new_user_cohort(_wh(spark, source_dir).table("dim_users"), months)


def top_brands_by_new_user_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five brand names by new-cohort spend."""
    wh = _wh(spark, source_dir)
    return Q.top_brands_by_new_user_spend(_lines(wh), wh.table("dim_users"))


def top_brands_by_new_user_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five brand names by distinct new-cohort receipts."""
    wh = _wh(spark, source_dir)
    return Q.top_brands_by_new_user_receipts(_lines(wh), wh.table("dim_users"))


def approx_new_user_brand_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct new-cohort receipts for every brand name."""
    wh = _wh(spark, source_dir)
    cohort = checkpoint(Q.cohort_lines(_lines(wh), wh.table("dim_users")).select("brand_name", "receipt_id"))
    return Q.approx_brand_receipts(cohort)


def brand_rank_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leading brands' ranks in the latest branded month and the month before."""
    return Q.brand_rank_change(_month_counts(_wh(spark, source_dir)))


def top_brands_every_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five brands with the most branded lines in every scan month."""
    return Q.top_brands_every_month(_lines(_wh(spark, source_dir)))


def brand_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the brand-by-scan-month aggregate, partitioned by month."""
    wh = _wh(spark, source_dir)
    return M.store_brand_month_summary(wh, _lines(wh))


def brand_reach_by_period(spark: SparkSession, source_dir: str, months: int = 3) -> DataFrame:
    """Estimated different users per brand in every period of some months, from stored monthly sketches."""
    wh = _wh(spark, source_dir)
    return H.brand_reach_by_period(wh, _lines(wh), months)


# ----------------------------------------------------------------------------- behaviour over time


def brands_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of brands that share a receipt, with their lift over chance."""
    wh = _wh(spark, source_dir)
    return B.brands_bought_together(checkpoint(B.baskets(_lines(wh))), wh.table("dim_brands"))


def signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each sign-up month's users who scanned a receipt in each month since."""
    wh = _wh(spark, source_dir)
    return B.signup_cohort_retention(wh.table("dim_users"), wh.table("fact_receipts"))


def user_activity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts, scans, spend and favourite brand of every stored user, with or without receipts."""
    wh = _wh(spark, source_dir)
    return B.user_activity_profile(wh.table("dim_users"), wh.table("fact_receipts"), _lines(wh))


def receipt_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts whose own total or item count disagrees with their stored lines."""
    wh = _wh(spark, source_dir)
    return B.receipt_total_mismatches(wh.table("fact_receipts"), wh.table("fact_receipt_items"))


def receipt_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every status a receipt had over repeated exports, and since when."""
    return B.receipt_status_history(W.latest_staging(_wh(spark, source_dir), "receipts"))


def records_after_deletion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export lines that carry a user, receipt or brand after its deletion took effect."""
    requests, completions = (
        spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet") for name in ("deletion_requests", "deletion_completions"))
    return B.records_after_deletion(_staged(_wh(spark, source_dir)), requests, completions)


def suggest_item_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brands whose name stands in the description of an item that has no brand."""
    wh = _wh(spark, source_dir)
    return B.suggest_item_brands(wh.table("dim_items"), wh.table("dim_brands"))


# ----------------------------------------------------------------------------- data quality


def dq_missing_last_login(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of stored users with no last login."""
    return QA.dq_missing_last_login(_wh(spark, source_dir).table("dim_users"))


def dq_missing_brand_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of stored brands with no brand code."""
    return QA.dq_missing_brand_code(_wh(spark, source_dir).table("dim_brands"))


def dq_late_scans(spark: SparkSession, source_dir: str, days: int = 100) -> DataFrame:
    """Number of receipts scanned more than ``days`` days after purchase."""
    return QA.dq_late_scans(_wh(spark, source_dir).table("fact_receipts"), days)


def dq_unbranded_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of distinct item barcodes linked to no brand."""
    return QA.dq_unbranded_items(_wh(spark, source_dir).table("dim_items"))


def dq_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four stored-table checks in one row."""
    t = _tables(_wh(spark, source_dir))
    return QA.dq_report(t["dim_users"], t["dim_brands"], t["fact_receipts"], t["dim_items"])


def quality_by_landing_month(spark: SparkSession, source_dir: str, limit: float = 0.05) -> DataFrame:
    """The four data-quality checks per month of landing, kept as a table, with months where a share crossed its limit."""
    return H.quality_by_landing_month(_wh(spark, source_dir), limit)


def dq_orphan_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts dropped for an unknown user, the users they name, and their share."""
    return QA.dq_orphan_receipts(_flagged_receipts(_wh(spark, source_dir)))


def orphan_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The receipts the load drops because their user is unknown."""
    return QA.orphan_receipts(_flagged_receipts(_wh(spark, source_dir)))


def late_scanned_receipts(spark: SparkSession, source_dir: str, days: int = 100) -> DataFrame:
    """Stored receipts scanned more than ``days`` days after purchase, with the gap."""
    return QA.late_scanned_receipts(_wh(spark, source_dir).table("fact_receipts"), days)


def scan_delay_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored receipts per bucket of the purchase-to-scan gap in days."""
    return QA.scan_delay_distribution(_wh(spark, source_dir).table("fact_receipts"))


def null_ratio_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of NULLs in every column of every warehouse table."""
    return QA.null_ratio_profile(_tables(_wh(spark, source_dir)))


def null_rate_alerts(spark: SparkSession, source_dir: str, threshold: float = 0.05) -> DataFrame:
    """Warehouse columns whose share of NULLs is above ``threshold``."""
    return QA.null_rate_alerts(QA.null_ratio_profile(_tables(_wh(spark, source_dir))), threshold)


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values held by more than one row in a key or unique column."""
    return QA.key_violations(_tables(_wh(spark, source_dir)))


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """References with no parent row."""
    return QA.foreign_key_violations(_tables(_wh(spark, source_dir)))


# ----------------------------------------------------------------------------- maintenance


def load_receipts_keep_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The receipt load with receipts of unknown users kept and flagged instead of dropped."""
    wh = _wh(spark, source_dir)
    out = L.build_receipts(W.latest_staging(wh, "receipts"), wh.table("dim_users"), keep_orphans=True)
    return out.filter(F.col("disposition") == "stored").select(*schemas.column_names("fact_receipts"), "orphan")


def merge_users_export(spark: SparkSession, source_dir: str, cutoff: str = "2020-12-01 00:00:00+00:00") -> DataFrame:
    """Merge users landed after ``cutoff`` into the users landed before it, never updating."""
    wh = _wh(spark, source_dir)
    return M.merge_users(wh, W.latest_staging(wh, "users"), cutoff)


def apply_deletions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the deletion requests with cascades; write the tables anew and report row counts."""
    wh = _wh(spark, source_dir)
    requests = spark.read.parquet(f"{source_dir.rstrip('/')}/deletion_requests.parquet")
    return M.apply_deletions(wh, requests, Warehouse.new_run_id())


def partition_receipts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lay out both fact tables by scan month and report rows per partition."""
    return M.partition_receipts_by_month(_wh(spark, source_dir))


def backfill_item_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items with their brand filled from later sightings' brand codes where the first had none."""
    wh = _wh(spark, source_dir)
    return M.backfill_item_brands(wh.table("dim_items"), wh.table("dim_brands"), W.latest_staging(wh, "receipts"))


def item_brands_by_barcode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items whose barcode matches a stored brand's barcode, with how that link compares to the code link."""
    wh = _wh(spark, source_dir)
    return M.item_brands_by_barcode(wh.table("dim_items"), wh.table("dim_brands"))


def stream_ingest_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the receipts export as a stream into the three receipt tables; return fact_receipts."""
    wh = _wh(spark, source_dir)
    stream = S.ReceiptStream(wh)
    return S.ingest(spark, export_path(source_dir, "receipts"), stream).select(*schemas.column_names("fact_receipts"))
