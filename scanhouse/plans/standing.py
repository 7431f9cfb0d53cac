"""Loads into a standing warehouse: new export lines are added, stored rows stay as they are.

A load parses only lines that no load has read before, of whichever exports it is given,
and leaves the tables as one load of all lines would, but that stored rows come first:

* the first line of each user and receipt id decides, whenever it lands (``seen_ids``);
* a receipt of an unknown user waits, with its lines, until a load stores the user
  (``waiting_receipts``, ``waiting_lines``);
* what was deleted stays out, however often it is exported again, and keeps its keys
  (``deleted_ids``, ``removed_keys``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanhouse import schemas
from scanhouse.functions.ids import object_id_to_uuid
from scanhouse.plans import loads as L
from scanhouse.plans.maintenance import normalize_requests
from scanhouse.plans.warehouse import PARSERS
from scanhouse.sources import exports as X
from scanhouse.sources.standing import Snapshot, StandingWarehouse

FILES = "export string, file_name string, last_line bigint"
SEEN = "export string, oid string, line_no bigint, stored boolean"
WAITING_LINES = "line_no bigint, oid string, receipt_id string, items array<map<string,string>>"
REMOVED = "table_name string, key string"
REMOVED_BRANDS = "_id string, brand_code string, line_no bigint"
DELETED = "entity string, _id string"
#: Column that the rows of each table are bucketed by.
KEYS = {
    "dim_users": "_id", "dim_brands": "_id", "fact_receipts": "_id", "dim_items": "barcode", "fact_receipt_items": "receipt_id",
    "seen_ids": "oid", "waiting_receipts": "user_id", "waiting_lines": "receipt_id", "removed_keys": "key",
}
#: Up to so many new files are named to the scan, which then skips the others.
NAMED_FILES = 1000


def union(*parts: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def receipt_headers(parsed: DataFrame) -> DataFrame:
    """What decides about receipts: their lines without items, and the warehouse key of their user."""
    return parsed.select(*L.RECEIPT_HEADER, object_id_to_uuid(F.col("user_oid")).alias("user_id"))


def waiting_receipts_schema(spark: SparkSession) -> StructType:
    none = spark.createDataFrame([], "line_no bigint, file_name string, landed_at timestamp, line string")
    return receipt_headers(X.for_staging(PARSERS["receipts"](none))).schema


class Load:
    """One load into a warehouse, decided against the snapshot it started from."""

    def __init__(self, wh: StandingWarehouse, before: Snapshot):
        self.wh, self.before, self.added = wh, before, {}
        self.rejects: list[DataFrame] = []

    def old(self, name: str, schema: str, keys: DataFrame | None = None) -> DataFrame:
        return self.wh.read(self.before, name, schema, keys)

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows of a table, to appear with the load's snapshot, and read them back."""
        folder = self.wh.write(self.before, name, rows, KEYS.get(name))
        self.added.setdefault(name, []).append(folder)
        return self.wh.spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)

    def new_lines(self, export: str, lines: DataFrame) -> DataFrame | None:
        """The parsed lines that no load has read, or None. A file may have grown at its end."""
        read = self.old("files", FILES).filter(F.col("export") == export).groupBy("file_name").agg(F.max("last_line").alias("last_line"))
        last = lines.groupBy("file_name").agg(F.max("line_no").alias("newest"))
        grown = last.join(read, "file_name", "left").filter("last_line IS NULL OR newest > last_line")
        names = [r.file_name for r in grown.select("file_name").limit(NAMED_FILES + 1).collect()]
        if not names:
            return None
        if len(names) <= NAMED_FILES:
            lines = lines.filter(F.col("file_name").isin(names))
        unread = lines.join(read, "file_name", "left").filter("last_line IS NULL OR line_no > last_line").drop("last_line")
        parsed = self.add(f"staged_{export}", X.for_staging(PARSERS[export](unread)))
        self.add("files", parsed.groupBy("file_name").agg(F.max("line_no").alias("last_line")).select(F.lit(export).alias("export"), "file_name", "last_line"))
        malformed = parsed.filter(~F.col("well_formed"))
        self.add("quarantine", malformed.select(F.lit(export).alias("export"), "line_no", "file_name", "line"))
        self.rejects.append(malformed.select(
            F.lit(X.EXPORT_TABLE[export]).alias("table_name"), F.lit("malformed").alias("kind"), "line_no",
            F.lit(None).cast("int").alias("position"), F.lit("not exactly one JSON object").alias("reason")))
        return parsed.filter("well_formed")

    def undecided(self, export: str, lines: DataFrame) -> DataFrame:
        """Lines that can still be the first of their id: no stored line has it, and no earlier line."""
        seen = self.old("seen_ids", SEEN, lines.select("oid")).filter(F.col("export") == export)
        firsts = seen.groupBy("oid").agg(F.min("line_no").alias("_first"), F.max("stored").alias("_stored"))
        return lines.join(firsts, "oid", "left").filter("_first IS NULL OR (NOT _stored AND line_no <= _first)").drop("_first", "_stored")

    def remember(self, export: str, lines: DataFrame, decided: DataFrame) -> None:
        """Keep the first line of every new id, and whether it was stored."""
        firsts = lines.filter("oid IS NOT NULL").groupBy("oid").agg(F.min("line_no").alias("line_no"))
        kept = decided.filter(F.col("disposition").isin("stored", "deleted")).select("line_no", F.lit(True).alias("stored"))
        self.add("seen_ids", firsts.join(kept, "line_no", "left").select(
            F.lit(export).alias("export"), "oid", "line_no", F.coalesce("stored", F.lit(False)).alias("stored")))

    def removed(self, table: str, keys: DataFrame) -> DataFrame:
        return self.old("removed_keys", REMOVED, keys).filter(F.col("table_name") == table).select("key")

    def store(self, table: str, outcome: DataFrame, deleted: Column | None = None) -> DataFrame:
        """Write what is decided: rows to store, unless their key is taken or they were deleted, and rejects."""
        key = schemas.TABLE_KEY[table][0]
        if table != "fact_receipt_items":  # whose keys are new, since every line is loaded once
            keys = outcome.filter("disposition = 'stored'").select(key)
            held = self.old(table, f"{key} string", keys).unionByName(self.removed(table, keys).toDF(key)).distinct()
            outcome = outcome.join(held.withColumn("_held", F.lit(True)), key, "left")
            taken = (F.col("disposition") == "stored") & F.col("_held").isNotNull()
            outcome = outcome.withColumns({
                "reason": F.when(taken, F.concat(F.lit("warehouse key taken by a stored row: "), F.col(key))).otherwise(F.col("reason")),
                "disposition": F.when(taken, "collision").otherwise(F.col("disposition"))}).drop("_held")
        if deleted is not None:
            outcome = outcome.withColumn("disposition", F.when((F.col("disposition") == "stored") & deleted, "deleted").otherwise(F.col("disposition")))
        decided = self.add(f"decided_{table}", outcome)
        self.add(table, decided.filter("disposition = 'stored'").select(*schemas.column_names(table)))
        if deleted is not None:
            self.add("removed_keys", decided.filter("disposition = 'deleted'").select(F.lit(table).alias("table_name"), F.col(key).alias("key")))
        if table != "dim_items":
            self.rejects.append(L.outcome_rejects(decided.filter("disposition != 'deleted'"), table))
        else:  # a barcode that is stored already is no news
            self.rejects.append(L.outcome_rejects(decided.filter("disposition = 'rejected'"), table))
        return decided

    def is_deleted(self, entity: str, ids: Column, rows: DataFrame, name: str) -> DataFrame:
        """Add a flag ``name`` to rows whose id was deleted."""
        gone = self.old("deleted_ids", DELETED).filter(F.col("entity") == entity).select(F.col("_id").alias("_gone")).distinct()
        return rows.join(gone, ids == F.col("_gone"), "left").withColumn(name, F.col("_gone").isNotNull()).drop("_gone")

    def users(self, lines: DataFrame) -> DataFrame:
        """Decide new users; returns the ids that are known from now on."""
        outcome = L.build_users(self.undecided("users", lines).withColumn("well_formed", F.lit(True)))
        decided = self.store("dim_users", self.is_deleted("user", F.col("_id"), outcome, "_del"), F.col("_del"))
        self.remember("users", lines, decided)
        return decided.filter("disposition IN ('stored', 'deleted')").select("_id")

    def brands(self, lines: DataFrame) -> None:
        """All brand lines are decided again, since brands are a catalogue of limited size."""
        lines = self.add("brand_lines", lines.drop("keys", "null_keys"))
        every = union(self.old("brand_lines", lines.schema), lines).withColumn("well_formed", F.lit(True))
        stored = union(self.old("dim_brands", schemas.TABLE_DDL["dim_brands"]).select("line_no"), self.old("removed_brands", REMOVED_BRANDS).select("line_no"))
        outcome = L.build_brands(every, stored).join(lines.select("line_no"), "line_no", "left_semi")
        decided = self.store("dim_brands", self.is_deleted("brand", F.col("_id"), outcome, "_del"), F.col("_del"))
        self.add("removed_brands", decided.filter("disposition = 'deleted'").select("_id", "brand_code", "line_no"))

    def receipts(self, lines: DataFrame | None, new_users: DataFrame | None) -> None:
        candidates = [] if lines is None else [receipt_headers(lines)]
        if new_users is not None and self.before.folders.get("waiting_receipts"):
            like = waiting_receipts_schema(self.wh.spark)
            candidates.append(self.wh.read(self.before, "waiting_receipts", like, new_users.select("_id")).join(
                new_users.select(F.col("_id").alias("user_id")), "user_id", "left_semi").select(*like.names))
        if not candidates:
            return
        undecided = self.undecided("receipts", union(*candidates))
        users = self.old("dim_users", "_id string", undecided.select("user_id"))
        users = union(users, self.removed("dim_users", undecided.select("user_id")).toDF("_id"), *([new_users.select("_id")] if new_users is not None else []))
        outcome = L.build_receipts(undecided.withColumn("well_formed", F.lit(True)), users.distinct())
        outcome = self.is_deleted("user", F.col("user_id"), self.is_deleted("receipt", F.col("_id"), outcome, "_del"), "_user_del")
        decided = self.store("fact_receipts", outcome, F.col("_del") | F.col("_user_del"))
        orphans = decided.filter("disposition = 'orphan'").select("line_no")
        self.add("waiting_receipts", undecided.join(orphans, "line_no", "left_semi"))
        self.remember("receipts", undecided, decided)
        self.receipt_lines(lines, decided)

    def receipt_lines(self, lines: DataFrame | None, receipts: DataFrame) -> None:
        """Items of new lines whose receipt is stored, and of waiting lines whose receipt was stored just now."""
        new = receipts.filter("disposition = 'stored'").select(F.col("_id").alias("receipt_id"))
        ready = [self.old("waiting_lines", WAITING_LINES, new).join(new, "receipt_id", "left_semi")]
        if lines is not None:
            parsed = L.receipt_lines(lines.withColumn("well_formed", F.lit(True)))
            stored = union(self.old("fact_receipts", "_id string", parsed.select("receipt_id")).toDF("receipt_id"), new)
            contributing, others = L.split_by_receipt(parsed, stored)
            ready.append(contributing)
            gone = union(self.removed("fact_receipts", parsed.select("receipt_id")).toDF("receipt_id"),
                         receipts.filter("disposition = 'deleted'").select(F.col("_id").alias("receipt_id")))
            waiting = others.join(gone, "receipt_id", "left_anti")
            self.rejects.append(L.outcome_rejects(L.skipped_outcome(waiting), "fact_receipt_items"))
            self.add("waiting_lines", waiting.filter("receipt_id IS NOT NULL").select("line_no", "oid", "receipt_id", "items"))
        self.store("fact_receipt_items", L.receipt_item_outcome(union(*ready)))

    def items(self, lines: DataFrame) -> None:
        brands = union(self.wh.read(self.so_far(), "dim_brands", "_id string, brand_code string, line_no bigint"),
                       self.wh.read(self.so_far(), "removed_brands", REMOVED_BRANDS))
        outcome = self.is_deleted("brand", F.col("brand_id"), L.build_items(lines.withColumn("well_formed", F.lit(True)), brands), "_del")
        self.store("dim_items", outcome.withColumn("brand_id", F.when(~F.col("_del"), F.col("brand_id"))))

    def so_far(self) -> Snapshot:
        return self.before.after(self.added)

    def run(self, lines: dict[str, DataFrame]) -> Snapshot | None:
        """The snapshot after this load, not published yet; None if there is nothing new."""
        new = {export: parsed for export, df in lines.items() if (parsed := self.new_lines(export, df)) is not None}
        if not new:
            return None
        users = self.users(new["users"]) if "users" in new else None
        if "brands" in new:
            self.brands(new["brands"])
        self.receipts(new.get("receipts"), users)
        if "receipts" in new:
            self.items(new["receipts"])
        self.add("rejects", union(*self.rejects).select(*[c.split()[0] for c in schemas.REJECTS_DDL.split(", ")]))
        return self.so_far()


def load(wh: StandingWarehouse, lines: dict[str, DataFrame]) -> Snapshot:
    """Load what is new in some exports (users, brands, receipts) and return the latest snapshot.

    If another application publishes a load meanwhile, this one is decided again after it.
    """
    while True:
        before = wh.latest()
        after = Load(wh, before).run(lines)
        if after is None:
            return before
        if wh.publish(after):
            return after


def tables(wh: StandingWarehouse, snapshot: Snapshot) -> dict[str, DataFrame]:
    """The five warehouse tables of a snapshot."""
    return {t: wh.read(snapshot, t, schemas.TABLE_DDL[t]) for t in schemas.TABLES}


def compact(wh: StandingWarehouse, most_folders: int = 32) -> Snapshot:
    """Write every table that lies in more than ``most_folders`` folders, one for each load, into a single one.

    Rows stay as they are, in the same buckets, and reads open fewer files. The old
    folders stay for readers of earlier snapshots.
    """
    schemas_of = schemas.TABLE_DDL | {
        "files": FILES, "seen_ids": SEEN, "waiting_lines": WAITING_LINES, "removed_keys": REMOVED,
        "waiting_receipts": waiting_receipts_schema(wh.spark)}
    while True:
        before = wh.latest()
        replaced = {
            name: [wh.write(before, name, wh.read(before, name, schema), KEYS.get(name))]
            for name, schema in schemas_of.items() if len(before.folders.get(name, [])) > most_folders}
        if not replaced:
            return before
        after = before.after({}, replaced)
        if wh.publish(after):
            return after


def forget(wh: StandingWarehouse, requests: DataFrame) -> Snapshot:
    """Delete users, receipts and brands for good: from the tables, and from all later loads.

    A user goes with all receipts, a receipt with its lines; items of a deleted brand
    keep no brand. Requests that name nothing known are kept too, for what may still land.
    """
    while True:
        before = wh.latest()
        load = Load(wh, before)
        wanted = normalize_requests(requests).filter("usable").select(F.col("_entity").alias("entity"), F.col("_target").alias("_id")).distinct()
        ids = load.add("deleted_ids", wanted.join(load.old("deleted_ids", DELETED), ["entity", "_id"], "left_anti"))
        gone = {e: ids.filter(F.col("entity") == e).select("_id") for e in ("user", "receipt", "brand")}
        now = tables(wh, before)
        replaced = {}

        def rewrite(table: str, kept: DataFrame) -> None:
            if before.folders.get(table):
                replaced[table] = [wh.write(before, table, kept.select(*schemas.column_names(table)), KEYS[table])]

        def remove(table: str, rows: DataFrame) -> None:
            if rows.isEmpty():
                return
            load.add("removed_keys", rows.select(F.lit(table).alias("table_name"), F.col("_id").alias("key")))
            rewrite(table, now[table].join(rows.select("_id"), "_id", "left_anti"))

        remove("dim_users", now["dim_users"].join(gone["user"], "_id", "left_semi"))
        brands = now["dim_brands"].join(gone["brand"], "_id", "left_semi")
        load.add("removed_brands", brands.select("_id", "brand_code", "line_no"))
        remove("dim_brands", brands)
        if not gone["brand"].isEmpty():
            items = now["dim_items"].join(gone["brand"].select(F.col("_id").alias("brand_id"), F.lit(True).alias("_gone")), "brand_id", "left")
            rewrite("dim_items", items.withColumn("brand_id", F.when(F.col("_gone").isNull(), F.col("brand_id"))))
        receipts = union(now["fact_receipts"].join(gone["receipt"], "_id", "left_semi"),
                         now["fact_receipts"].join(gone["user"].toDF("user_id"), "user_id", "left_semi")).select("_id").distinct()
        remove("fact_receipts", receipts)
        if not receipts.isEmpty():
            rewrite("fact_receipt_items", now["fact_receipt_items"].join(receipts.toDF("receipt_id"), "receipt_id", "left_anti"))
        after = before.after(load.added, replaced)
        if wh.publish(after):
            return after
