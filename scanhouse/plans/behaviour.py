"""How shoppers and records behave over time: shared baskets, retention, totals that
disagree with their lines, status changes, and records that outlive their deletion."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scanhouse.functions import values as V
from scanhouse.plans.maintenance import normalize_requests
from scanhouse.plans.reports import _OID, _WF_LINES, _wf_sql
from scanhouse.session import checkpoint


def baskets(lines: DataFrame) -> DataFrame:
    """(receipt_id, brands): the distinct brands of every receipt with a branded line."""
    return lines.groupBy("receipt_id").agg(F.array_sort(F.collect_set("brand_id")).alias("brands"))


def brands_bought_together(baskets: DataFrame, dim_brands: DataFrame) -> DataFrame:
    """Pairs of brands that share a receipt, with how much more often they do than by chance.

    Pairs are formed within a receipt, whose brands are few, so no join of lines with
    lines is needed. ``baskets`` is read several times; callers materialise it.
    """
    held = baskets.select(F.explode("brands").alias("brand_id")).groupBy("brand_id").agg(F.count("*").alias("receipts"))
    held = held.join(dim_brands.select(F.col("_id").alias("brand_id"), "name"), "brand_id")
    both = (
        baskets.select(F.explode("brands").alias("brand_a"), "brands")
        .select("brand_a", F.explode(F.filter("brands", lambda b: b > F.col("brand_a"))).alias("brand_b"))
        .groupBy("brand_a", "brand_b").agg(F.count("*").alias("receipts_both"))
    )
    for side in ("a", "b"):
        both = both.join(held.toDF(f"brand_{side}", f"receipts_{side}", f"name_{side}"), f"brand_{side}")
    n = baskets.select(F.count("*")).scalar().cast("double")
    lift = F.col("receipts_both") * n / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return both.select("brand_a", "brand_b", "name_a", "name_b", "receipts_a", "receipts_b", "receipts_both", lift.alias("lift"))


def signup_cohort_retention(dim_users: DataFrame, fact_receipts: DataFrame) -> DataFrame:
    """Share of each sign-up month's users who scanned a receipt, by months since sign-up."""
    users = dim_users.filter("created_date IS NOT NULL").select(
        F.col("_id").alias("user_id"), V.month_start_date(F.col("created_date")).alias("cohort_month"))
    active = fact_receipts.filter("date_scanned IS NOT NULL AND user_id IS NOT NULL").select(
        "user_id", V.month_start_date(F.col("date_scanned")).alias("month")).distinct()
    number = lambda month: F.year(month) * 12 + F.month(month)
    since = (number("month") - number("cohort_month")).alias("months_since")
    sizes = users.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return (
        active.join(users, "user_id").groupBy("cohort_month", since).agg(F.count("*").alias("active_users"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_users",
                (F.col("active_users") / F.col("cohort_size")).alias("retention"))
    )


def receipt_total_mismatches(fact_receipts: DataFrame, fact_receipt_items: DataFrame) -> DataFrame:
    """Receipts whose stored total or item count differs from the sums of their stored lines."""
    lines = fact_receipt_items.groupBy("receipt_id").agg(
        F.coalesce(F.sum("final_price"), F.lit(0)).cast("decimal(20,2)").alias("line_total"),
        F.coalesce(F.sum("quantity_purchased"), F.lit(0)).cast("bigint").alias("line_quantity"))
    own = fact_receipts.select(F.col("_id").alias("receipt_id"), "total_spent", "purchased_item_count")
    return own.join(lines, "receipt_id").select(
        "receipt_id", "total_spent", "line_total",
        (F.col("total_spent") - F.col("line_total")).cast("decimal(20,2)").alias("total_gap"),
        "purchased_item_count", "line_quantity",
        (F.col("purchased_item_count") - F.col("line_quantity")).alias("count_gap"),
    ).filter("total_gap != 0 OR count_gap != 0")


def receipt_status_history(receipts: DataFrame) -> DataFrame:
    """Versions of each receipt's status over its repeated export lines, the latest one current."""
    in_order = Window.partitionBy("oid").orderBy("line_no")
    lines = receipts.filter("well_formed AND oid IS NOT NULL").select("oid", "line_no", "landed_at", "status")
    changes = lines.withColumn("n", F.row_number().over(in_order)).withColumn("before", F.lag("status").over(in_order))
    changes = changes.filter((F.col("n") == 1) | ~F.col("status").eqNullSafe(F.col("before")))
    following = F.lead("line_no").over(in_order)
    return changes.select(
        F.col("oid").alias("receipt_oid"), F.row_number().over(in_order).alias("version_no"), "status",
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_order).alias("valid_to"),
        following.isNull().alias("is_current"))


def records_after_deletion(staged: dict[str, DataFrame], requests: DataFrame, completions: DataFrame) -> DataFrame:
    """Export lines that landed after the user, receipt or brand they carry was deleted.

    Ids are compared in full, ignoring case. An object is deleted from the first
    completion of any request for it; open requests delete nothing.
    """
    deleted = (
        normalize_requests(requests).filter("usable").select("request_id", F.col("_entity").alias("entity"), F.col("_oid").alias("object_id"))
        .join(completions, "request_id").groupBy("entity", "object_id").agg(F.min("completed_at").alias("effective_at"))
        .filter("effective_at IS NOT NULL")
    )

    def carried(export: str, *objects: tuple[str, str]) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(e).alias("entity"), F.lower(c).alias("object_id")) for e, c in objects]))
        return staged[export].filter("well_formed").select(F.lit(export).alias("export"), "line_no", "landed_at", each.alias("o"))

    lines = carried("users", ("user", "oid")).union(carried("brands", ("brand", "oid"))).union(
        carried("receipts", ("receipt", "oid"), ("user", "user_oid")))
    return (
        lines.select("export", "line_no", "landed_at", "o.*").join(deleted, ["entity", "object_id"])
        .filter("landed_at > effective_at")
        .select("export", "line_no", "entity", "object_id", "effective_at", "landed_at")
    )


def name_words(text: Column) -> Column:
    """Words of a name or description: runs of letters, digits and marks, lower-cased, in composed Unicode."""

    @F.pandas_udf("string")
    def composed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

    return F.regexp_extract_all(F.lower(composed(text)), F.lit(r"[\p{L}\p{Nd}\p{M}]+"), F.lit(0))


def suggest_item_brands(dim_items: DataFrame, dim_brands: DataFrame) -> DataFrame:
    """Brands whose whole name stands in the description of an item that has no brand.

    Items and brands meet on the first word of the name, then the rest is compared.
    Both tables are catalogues; the words are materialised so that the text
    functions run once a row.
    """
    items = checkpoint(dim_items.filter("brand_id IS NULL AND description != 'UNKNOWN'").select(
        "barcode", "description", name_words(F.col("description")).alias("said")))
    brands = checkpoint(dim_brands.select(
        F.col("_id").alias("brand_id"), F.col("name").alias("brand_name"), name_words(F.col("name")).alias("named")))
    spaced = lambda words: F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    return (
        items.withColumn("word", F.explode(F.array_distinct("said")))
        .join(brands.withColumn("word", F.get("named", F.lit(0))), "word")
        .filter(F.contains(spaced("said"), spaced("named")))
        .select("barcode", "description", "brand_id", "brand_name")
    )


BRANDS_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT l.receipt_id, b._id AS brand_id, b.name
  FROM fact_receipt_items l JOIN fact_receipts r ON r._id = l.receipt_id
  JOIN dim_items i ON i._id = l.item_id JOIN dim_brands b ON b._id = i.brand_id
), sizes AS (SELECT brand_id, count(*) AS n FROM held GROUP BY brand_id)
SELECT a.brand_id, b.brand_id, any_value(a.name), any_value(b.name), any_value(x.n), any_value(y.n), count(*),
       count(*) * (SELECT count(DISTINCT receipt_id) FROM held)::DOUBLE / (any_value(x.n) * any_value(y.n))
FROM held a JOIN held b ON a.receipt_id = b.receipt_id AND a.brand_id < b.brand_id
JOIN sizes x ON x.brand_id = a.brand_id JOIN sizes y ON y.brand_id = b.brand_id
GROUP BY a.brand_id, b.brand_id
"""

SIGNUP_COHORT_RETENTION_SQL = """
WITH users AS (SELECT _id, date_trunc('month', created_date)::DATE AS cohort FROM dim_users WHERE created_date IS NOT NULL),
sizes AS (SELECT cohort, count(*) AS n FROM users GROUP BY cohort)
SELECT u.cohort, date_diff('month', u.cohort, date_trunc('month', r.date_scanned)::DATE) AS since, any_value(s.n),
       count(DISTINCT u._id), count(DISTINCT u._id) / any_value(s.n)
FROM users u JOIN fact_receipts r ON r.user_id = u._id JOIN sizes s ON s.cohort = u.cohort
WHERE r.date_scanned IS NOT NULL GROUP BY u.cohort, since
"""

RECEIPT_TOTAL_MISMATCHES_SQL = """
SELECT r._id, r.total_spent, l.total, r.total_spent - l.total, r.purchased_item_count, l.quantity, r.purchased_item_count - l.quantity
FROM fact_receipts r JOIN (
  SELECT receipt_id, sum(final_price) AS total, sum(quantity_purchased)::BIGINT AS quantity FROM fact_receipt_items GROUP BY receipt_id
) l ON l.receipt_id = r._id
WHERE r.total_spent != l.total OR r.purchased_item_count != l.quantity
"""

SUGGEST_ITEM_BRANDS_SQL = r"""
WITH items AS (
  SELECT barcode, description, ' ' || array_to_string(regexp_extract_all(lower(nfc_normalize(description)), '[\p{L}\p{Nd}\p{M}]+'), ' ') || ' ' AS said
  FROM dim_items WHERE brand_id IS NULL AND description != 'UNKNOWN'
), brands AS (
  SELECT _id, name, ' ' || array_to_string(regexp_extract_all(lower(nfc_normalize(name)), '[\p{L}\p{Nd}\p{M}]+'), ' ') || ' ' AS named
  FROM dim_brands
)
SELECT barcode, description, _id, name FROM items JOIN brands ON contains(said, named) WHERE trim(named) != ''
"""

RECEIPT_STATUS_HISTORY_SQL = f"""
WITH lines AS (
  SELECT {_OID} AS oid, line_no, e.landed_at,
         CASE WHEN json_type(w.line, '$.rewardsReceiptStatus') = 'VARCHAR' THEN json_extract_string(w.line, '$.rewardsReceiptStatus') END AS status
  FROM {_wf_sql("receipts_export")} w JOIN (SELECT line_no, landed_at FROM receipts_export) e USING (line_no)
), marked AS (
  SELECT *, lag(status) OVER o IS DISTINCT FROM status OR row_number() OVER o = 1 AS changed
  FROM lines WHERE oid IS NOT NULL WINDOW o AS (PARTITION BY oid ORDER BY line_no)
)
SELECT oid AS receipt_oid, row_number() OVER o::INT AS version_no, status, landed_at AS valid_from,
       lead(landed_at) OVER o AS valid_to, lead(line_no) OVER o IS NULL AS is_current
FROM marked WHERE changed WINDOW o AS (PARTITION BY oid ORDER BY line_no)
"""

RECORDS_AFTER_DELETION_SQL = f"""
WITH deleted AS (
  SELECT lower(trim(entity)) AS entity, lower(trim(object_id)) AS object_id, min(completed_at) AS effective_at
  FROM deletion_requests JOIN deletion_completions USING (request_id)
  WHERE regexp_full_match(lower(trim(object_id)), '[0-9a-f]{{24}}') GROUP BY ALL
), landed AS (
  SELECT 'users' AS export, line_no, landed_at FROM users_export
  UNION ALL SELECT 'brands', line_no, landed_at FROM brands_export
  UNION ALL SELECT 'receipts', line_no, landed_at FROM receipts_export
), carried AS (
  SELECT export, line_no, rtrim(export, 's') AS entity, lower({_OID}) AS object_id FROM ({_WF_LINES})
  UNION ALL SELECT export, line_no, 'user', lower(json_extract_string(line, '$.userId')) FROM ({_WF_LINES}) WHERE export = 'receipts'
)
SELECT export, line_no, entity, object_id, effective_at, landed_at
FROM carried JOIN deleted USING (entity, object_id) JOIN landed USING (export, line_no) WHERE landed_at > effective_at
"""


def user_activity_profile(dim_users: DataFrame, fact_receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """What each stored user did by their receipts, one row per user, with or without receipts.

    ``days_inactive`` counts calendar days from the user's last scan to the latest scan of
    anyone; ``top_brand_id`` is the brand with the most branded lines, the smallest id first.
    Receipts are summed up before they are joined, so a user with very many is one row by then.
    """
    receipts = fact_receipts.filter("user_id IS NOT NULL")
    with_login = receipts.join(dim_users.select(F.col("_id").alias("user_id"), "last_login"), "user_id")
    active = with_login.groupBy("user_id").agg(
        F.count("*").alias("receipts"), F.min("date_scanned").alias("first_scan"), F.max("date_scanned").alias("last_scan"),
        F.count_if(F.col("date_scanned").isNotNull() & F.coalesce(F.col("date_scanned") > F.col("last_login"), F.lit(True))).alias("scans_after_login"),
        F.sum("total_spent").alias("total_spent"), F.sum("points_earned").alias("points_earned"))
    counts = lines.filter("user_id IS NOT NULL").groupBy("user_id", "brand_id").agg(F.count("*").alias("n"))
    favourite = counts.groupBy("user_id").agg(F.min(F.struct(-F.col("n"), "brand_id"))["brand_id"].alias("top_brand_id"))
    latest = fact_receipts.select(F.max("date_scanned")).scalar()
    none = {c: F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in {
        "receipts": "bigint", "scans_after_login": "bigint", "total_spent": "decimal(20,2)", "points_earned": "decimal(20,2)"}.items()}
    return dim_users.select(F.col("_id").alias("user_id"), "last_login").join(active, "user_id", "left").join(favourite, "user_id", "left").select(
        "user_id", "last_login", none["receipts"], "first_scan", "last_scan", none["scans_after_login"],
        F.date_diff(latest, F.col("last_scan")).alias("days_inactive"), none["total_spent"], none["points_earned"], "top_brand_id")


USER_ACTIVITY_PROFILE_SQL = """
WITH counts AS (
  SELECT r.user_id, i.brand_id, count(*) AS n
  FROM fact_receipt_items l JOIN fact_receipts r ON l.receipt_id = r._id JOIN dim_items i ON l.item_id = i._id
  WHERE i.brand_id IN (SELECT _id FROM dim_brands) GROUP BY ALL),
favourite AS (SELECT user_id, brand_id FROM counts QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, brand_id) = 1)
SELECT u._id AS user_id, u.last_login, count(r._id) AS receipts, min(r.date_scanned) AS first_scan, max(r.date_scanned) AS last_scan,
  count(*) FILTER (r.date_scanned > u.last_login OR (u.last_login IS NULL AND r.date_scanned IS NOT NULL)) AS scans_after_login,
  date_diff('day', max(r.date_scanned), (SELECT max(date_scanned) FROM fact_receipts)) AS days_inactive,
  CAST(coalesce(sum(r.total_spent), 0) AS DECIMAL(20,2)) AS total_spent, CAST(coalesce(sum(r.points_earned), 0) AS DECIMAL(20,2)) AS points_earned,
  any_value(f.brand_id) AS top_brand_id
FROM dim_users u LEFT JOIN fact_receipts r ON r.user_id = u._id LEFT JOIN favourite f ON f.user_id = u._id
GROUP BY u._id, u.last_login
"""
