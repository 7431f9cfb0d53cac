"""Building the warehouse: stage the exports, run the five loads in order, keep rejects.

Order matters: users and brands first, then receipts (which need the stored users),
items (which need the stored brands) and receipt items (which need both stored
receipts and items). Every step writes through insert-if-absent, so running the
whole build again, or restarting it after a stop at any point, leaves every table
as a single uninterrupted run would.
"""

from __future__ import annotations

import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse import schemas
from scanhouse.plans import loads as L
from scanhouse.sources import exports as X
from scanhouse.sources.warehouse import Warehouse, location_for

PARSERS = {"users": X.parse_users, "brands": X.parse_brands, "receipts": X.parse_receipts}

QUARANTINE_DDL = "export string, line_no bigint, file_name string, line string"

build_lock = threading.Lock()


class Run:
    """One build of the warehouse: its id, and the staging of the exports it reads."""

    def __init__(self, wh: Warehouse, staging_run: str | None = None, exports: tuple[str, ...] = tuple(X.EXPORTS)):
        self.wh = wh
        self.exports = exports
        self.run_id = Warehouse.new_run_id()
        self.staging_run = staging_run or self.run_id

    def staged(self, export: str) -> DataFrame:
        return self.wh.spark.read.parquet(self.wh.path(self.wh.run_path(self.staging_run, f"staging/{export}")))

    def work(self, table: str) -> str:
        return self.wh.run_path(self.run_id, f"work/{table}")


def export_lines(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The raw lines of the three export tables under ``source_dir``."""
    return {export: X.read_export_lines(spark, source_dir, export) for export in X.EXPORTS}


def stage_exports(lines: dict[str, DataFrame], run: Run, unread: tuple[str, ...] = ()) -> None:
    """Parse each export once and store the parsed lines, less columns that no step reads; later steps never re-parse JSON."""
    for export in run.exports:
        parsed = X.for_staging(PARSERS[export](lines[export]))
        run.wh.write_new(run.wh.run_path(run.run_id, f"staging/{export}"), parsed.drop(*unread))


def latest_staging(wh: Warehouse, export: str) -> DataFrame:
    """The parsed lines of an export, from the latest completed build."""
    return Run(wh, wh.latest_run()).staged(export)


def malformed_rejects(run: Run) -> DataFrame:
    """Quarantined lines of the exports as rejects of the table each export feeds."""
    parts = [
        run.staged(export).filter(~F.col("well_formed")).select(
            F.lit(X.EXPORT_TABLE[export]).alias("table_name"),
            F.lit("malformed").alias("kind"),
            "line_no",
            F.lit(None).cast("int").alias("position"),
            F.lit("not exactly one JSON object").alias("reason"),
        )
        for export in run.exports
    ]
    return reduce(DataFrame.unionByName, parts)


def write_quarantine(run: Run) -> None:
    """Append the malformed lines of every export to the quarantine table."""
    parts = [
        run.staged(export).filter(~F.col("well_formed")).select(
            F.lit(export).alias("export"), "line_no", "file_name", "line"
        )
        for export in run.exports
    ]
    run.wh.insert_if_absent("quarantine", reduce(DataFrame.unionByName, parts), ["export", "line_no"], QUARANTINE_DDL)


def write_rejects(run: Run, outcomes: dict[str, DataFrame], name: str = "rejects") -> None:
    """Append every not-stored record of this run, malformed lines included, in one job."""
    rejects = malformed_rejects(run)
    for table, outcome in outcomes.items():
        rejects = rejects.unionByName(L.outcome_rejects(outcome, table))
    run.wh.insert_if_absent(name, rejects, schemas.REJECTS_KEY, schemas.REJECTS_DDL)


def apply_outcome(run: Run, table: str, outcome: DataFrame) -> DataFrame:
    """Write an outcome once, then append its stored rows; rejects are appended by the caller."""
    wh = run.wh
    written = wh.write_new(run.work(table), outcome)
    wh.insert_if_absent(table, written.filter(F.col("disposition") == "stored"), schemas.TABLE_KEY[table])
    return written


def load_users_step(run: Run) -> DataFrame:
    return apply_outcome(run, "dim_users", L.build_users(run.staged("users")))


def load_brands_step(run: Run) -> DataFrame:
    stored = run.wh.table("dim_brands") if run.wh.has("dim_brands") else None
    return apply_outcome(run, "dim_brands", L.build_brands(run.staged("brands"), stored))


def load_receipts_step(run: Run) -> DataFrame:
    return apply_outcome(run, "fact_receipts", L.build_receipts(run.staged("receipts"), run.wh.table("dim_users")))


def load_items_step(run: Run) -> DataFrame:
    return apply_outcome(run, "dim_items", L.build_items(run.staged("receipts"), run.wh.table("dim_brands")))


def load_receipt_items_step(run: Run) -> DataFrame:
    wh = run.wh
    return apply_outcome(
        run,
        "fact_receipt_items",
        L.build_receipt_items(run.staged("receipts"), wh.table("fact_receipts")),
    )


STEPS = (load_users_step, load_brands_step, load_receipts_step, load_items_step, load_receipt_items_step)


def build_warehouse(spark: SparkSession, source_dir: str, wh: Warehouse) -> Warehouse:
    """Load the export tables under ``source_dir`` into a warehouse."""
    load_lines(wh, export_lines(spark, source_dir))
    return wh


def load_lines(wh: Warehouse, lines: dict[str, DataFrame], rejects: str = "rejects") -> Run:
    """Run the whole load: staging, quarantine, the five tables in dependency order.

    Stored rows stay as they are. Lines that the warehouse took in before must be among
    ``lines`` with the numbers they had then.
    """
    run = Run(wh)
    stage_exports(lines, run)
    outcomes = {}
    for table, step in zip(schemas.TABLES, STEPS):
        outcomes[table] = step(run)
    write_quarantine(run)
    write_rejects(run, outcomes, rejects)
    wh.mark_complete(run.run_id)
    return run


def load_receipts_alone(wh: Warehouse, source_dir: str) -> None:
    """Load users and receipts, with their quarantine and rejects, into a warehouse that has no complete build.

    Receipts depend on no other table. A later build adds what is missing and leaves these rows as they are.
    """
    run = Run(wh, exports=("users", "receipts"))
    stage_exports(export_lines(wh.spark, source_dir), run, unread=("items",))
    outcomes = {"dim_users": load_users_step(run), "fact_receipts": load_receipts_step(run)}
    write_quarantine(run)
    write_rejects(run, outcomes)


def rerun_step(wh: Warehouse, step) -> DataFrame:
    """Run one load again over the latest build's staging; stored rows and rejects are skipped."""
    run = Run(wh, wh.latest_run())
    table = schemas.TABLES[STEPS.index(step)]
    outcome = step(run)
    run.wh.insert_if_absent(
        "rejects", L.outcome_rejects(outcome, table), schemas.REJECTS_KEY, schemas.REJECTS_DDL
    )
    return outcome


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse built from the exports under ``source_dir``; built first if not complete."""
    wh = Warehouse(spark, location_for(spark, source_dir))
    with build_lock:
        if not wh.is_complete():
            build_warehouse(spark, source_dir, wh)
    return wh


def stored_counts(wh: Warehouse) -> DataFrame:
    """One row per warehouse table: its name and stored row count."""
    parts = [
        wh.table(t).groupBy().agg(F.count(F.lit(1)).alias("stored_rows")).select(
            F.lit(t).alias("table_name"), "stored_rows"
        )
        for t in schemas.TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
