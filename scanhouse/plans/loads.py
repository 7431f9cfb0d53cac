"""The five loads: raw export lines to warehouse tables, with rejects.

Each ``build_*`` function is a pure DataFrame plan from parsed export lines (and
the parent tables it needs) to an *outcome*: one row per record with its
``disposition`` and, for stored rows, the table columns:

* ``stored``    the row goes into the table;
* ``rejected``  a rule of the table fails (``reason`` says which);
* ``collision`` valid, but an earlier row already took its warehouse key;
* ``orphan``    a receipt whose user is in no users export;
* ``skipped``   a receipt line whose receipt is not stored (receipt items only).

Records dropped only as repeats of an earlier id are not in the outcome.
``load_warehouse`` writes each outcome once, then appends its stored rows and
its rejects with insert-if-absent, so reruns and restarts add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanhouse import schemas
from scanhouse.functions import values as V
from scanhouse.functions.ids import is_object_id, object_id_to_uuid, stable_uuid
from scanhouse.operators.dedup import earliest_per_key, first_per_either_key, first_per_key
from scanhouse.session import checkpoint

BAD_ID = "_id absent or not 24 hex digits"


def reasons(*checks: tuple[Column, str]) -> Column:
    """Join the texts of the failing checks with '; '; '' when every check passes.

    ``array_compact`` is no part of whole-stage code. A select with it is compiled column by
    column, where one method for all columns and checks would be too long for the JVM to compile.
    """
    return F.array_join(F.array_compact(F.array(*[F.when(cond, F.lit(text)) for cond, text in checks])), "; ")


def too_long(c: Column, n: int) -> Column:
    return F.coalesce(F.length(c) > n, F.lit(False))


def _split_collisions(valid: DataFrame, key: str) -> DataFrame:
    """Mark the first valid row per warehouse key ``stored`` and the later ones ``collision``."""
    firsts = valid.groupBy(key).agg(F.min("line_no").alias("line_no")).select("line_no", F.lit(True).alias("_w"))
    return (
        valid.join(firsts, "line_no", "left")
        .withColumn("disposition", F.when(F.col("_w"), F.lit("stored")).otherwise(F.lit("collision")))
        .withColumn("reason", F.when(F.col("_w"), F.lit(None).cast("string")).otherwise(
            F.concat(F.lit("warehouse key taken by an earlier row: "), F.col(key))))
        .drop("_w")
    )


def _outcome(checked: DataFrame, table: str, key: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """From rows carrying ``_reason`` and the table columns to the full outcome."""
    cols = schemas.column_names(table) + list(carry)
    extra = [c for c in ("line_no", "position") if c not in cols]
    if not key:  # no row depends on another, so one pass decides them all
        accepted = F.col("_reason") == ""
        return checked.select(
            *cols,
            *[c for c in extra if c in checked.columns],
            F.when(accepted, F.lit("stored")).otherwise(F.lit("rejected")).alias("disposition"),
            F.when(~accepted, F.col("_reason")).alias("reason"),
        )
    rejected = checked.filter(F.col("_reason") != "").select(
        *cols,
        *[c for c in extra if c in checked.columns],
        F.lit("rejected").alias("disposition"),
        F.col("_reason").alias("reason"),
    )
    valid = checked.filter(F.col("_reason") == "").select(*cols, *[c for c in extra if c in checked.columns])
    return _split_collisions(valid, key).unionByName(rejected, allowMissingColumns=True)


# ----------------------------------------------------------------------------- users


def build_users(users: DataFrame) -> DataFrame:
    """Outcome of the users load: first line per exact id, defaults, upper-cased role, UUID key."""
    wf = first_per_key(users.filter("well_formed"), "oid")
    role = F.when(F.col("has_role"), F.upper("role")).otherwise(F.lit("CONSUMER"))
    checked = wf.select(
        "line_no",
        object_id_to_uuid(F.col("oid")).alias("_id"),
        F.col("state"),
        V.epoch_millis_to_ts(F.col("created_ms")).alias("created_date"),
        V.epoch_millis_to_ts(F.col("last_login_ms")).alias("last_login"),
        role.alias("role"),
        F.when(F.col("has_active"), F.col("active")).otherwise(F.lit(False)).alias("active"),
        F.col("sign_up_source"),
        reasons(
            (~is_object_id(F.col("oid")), BAD_ID),
            (F.col("has_role") & F.col("role").isNull(), "role is null"),
            (too_long(role, 20), "role over 20 characters"),
            (too_long(F.col("state"), 2), "state over 2 characters"),
            (F.col("created_bad"), "createdDate null or $date not a number"),
            (F.col("last_login_bad"), "lastLogin null or $date not a number"),
        ).alias("_reason"),
    )
    return _outcome(checked, "dim_users", "_id")


# ----------------------------------------------------------------------------- brands


def build_brands(brands: DataFrame, dim_brands: DataFrame | None = None) -> DataFrame:
    """Outcome of the brands load: two-key first-wins dedup, then column rules and UUID key.

    A line without a barcode key is rejected and blocks nothing; a kept line that
    breaks a column rule is rejected but still blocks later lines with its keys.
    Lines already stored in ``dim_brands`` come before all others, so a grown export
    never adds a brand that shares an id or barcode with a stored one.
    """
    wf = brands.filter("well_formed")
    no_barcode = wf.filter(~F.col("has_barcode")).select(
        "line_no", F.lit("rejected").alias("disposition"), F.lit("barcode key absent").alias("reason")
    )
    candidates = wf.filter("has_barcode")
    if dim_brands is None:
        kept = first_per_either_key(candidates, "oid", "barcode")
    else:
        stored = dim_brands.select("line_no", F.lit(False).alias("_new"))
        turn = F.struct(F.coalesce("_new", F.lit(True)).alias("new"), "line_no")
        kept = first_per_either_key(candidates.join(stored, "line_no", "left").withColumn("_turn", turn), "oid", "barcode", "_turn")
    kept = wf.join(kept.select("line_no"), "line_no", "left_semi")
    checked = kept.select(
        "line_no",
        object_id_to_uuid(F.col("oid")).alias("_id"),
        "barcode",
        "brand_code",
        "category",
        "category_code",
        object_id_to_uuid(F.col("cpg_oid")).alias("cpg"),
        F.when(F.col("has_top_brand"), F.col("top_brand")).otherwise(F.lit(False)).alias("top_brand"),
        "name",
        reasons(
            (~is_object_id(F.col("oid")), BAD_ID),
            (F.col("name").isNull(), "name absent or null"),
            (too_long(F.col("barcode"), 50), "barcode over 50 characters"),
            (too_long(F.col("brand_code"), 50), "brand_code over 50 characters"),
            (too_long(F.col("category_code"), 50), "category_code over 50 characters"),
            (too_long(F.col("category"), 100), "category over 100 characters"),
            (too_long(F.col("name"), 100), "name over 100 characters"),
        ).alias("_reason"),
    )
    return _outcome(checked, "dim_brands", "_id").unionByName(no_barcode, allowMissingColumns=True)


# ----------------------------------------------------------------------------- receipts

_MEASURES = [
    ("points_earned", "pointsEarned", V.to_money, "0"),
    ("bonus_points_earned", "bonusPointsEarned", V.to_int_truncated, "0"),
    ("purchased_item_count", "purchasedItemCount", V.to_int_truncated, "0"),
    ("total_spent", "totalSpent", V.to_money, "0"),
]
_DATES = [
    ("purchase_date", "purchaseDate"),
    ("date_scanned", "dateScanned"),
    ("create_date", "createDate"),
    ("modify_date", "modifyDate"),
    ("finished_date", "finishedDate"),
    ("points_awarded_date", "pointsAwardedDate"),
]
RECEIPT_HEADER = (
    ["line_no", "oid", "user_oid", "has_user", "status", "bonus_reason"]
    + [f"{c}_{s}" for c, _ in _DATES for s in ("ms", "bad")]
    + [f"{s}{c}" for c, _, _, _ in _MEASURES for s in ("has_",)]
    + [f"{c}_raw" for c, _, _, _ in _MEASURES]
)


def first_receipt_lines(receipts: DataFrame) -> DataFrame:
    """The first well-formed line per exact receipt id, top-level fields only."""
    return first_per_key(receipts.filter("well_formed").select(*RECEIPT_HEADER), "oid")


def with_orphan_flag(first_lines: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Flag receipts whose userId is non-empty text and whose UUID is no stored user.

    Receipts with an absent or null userId are never orphans.
    """
    known = dim_users.select(F.col("_id").alias("_uid"), F.lit(True).alias("_known"))
    user_uuid = object_id_to_uuid(F.col("user_oid"))
    j = first_lines.withColumn("_user_uuid", user_uuid).join(
        known, F.col("_user_uuid") == F.col("_uid"), "left"
    )
    non_empty = F.col("user_oid").isNotNull() & (F.col("user_oid") != "")
    return j.withColumn("orphan", non_empty & F.col("_known").isNull()).drop("_uid", "_known")


def receipt_columns(with_reason: bool = True) -> list[Column]:
    cols = [
        "line_no",
        object_id_to_uuid(F.col("oid")).alias("_id"),
        object_id_to_uuid(F.col("user_oid")).alias("user_id"),
    ]
    cols += [V.epoch_millis_to_ts(F.col(f"{c}_ms")).alias(c) for c, _ in _DATES]
    for c, _, conv, default in _MEASURES:
        cols.append(F.when(F.col(f"has_{c}"), conv(F.col(f"{c}_raw"))).otherwise(conv(F.lit(default))).alias(c))
    cols += [F.col("bonus_reason").alias("bonus_points_reason"), F.col("status").alias("rewards_receipt_status")]
    if with_reason:
        checks = [
            (~is_object_id(F.col("oid")), BAD_ID),
            (F.col("has_user") & (F.col("user_oid") == ""), "userId is ''"),
        ]
        checks += [
            (F.col(f"has_{c}") & conv(F.col(f"{c}_raw")).isNull(), f"{src} null, non-numeric or out of range")
            for c, src, conv, _ in _MEASURES
        ]
        checks += [(F.col(f"{c}_bad"), f"{src} null or $date not a number") for c, src in _DATES]
        cols.append(reasons(*checks).alias("_reason"))
    return cols


def build_receipts(receipts: DataFrame, dim_users: DataFrame, keep_orphans: bool = False) -> DataFrame:
    """Outcome of the receipts load: first line per id, orphans out, dates and measures converted.

    With ``keep_orphans`` the orphans are decided like all other receipts, in line
    order, and each row carries ``orphan``: an orphan can take the place of a later
    receipt with the same shortened id.
    """
    flagged = with_orphan_flag(first_receipt_lines(receipts), dim_users)
    if keep_orphans:
        return _outcome(flagged.select(*receipt_columns(), "orphan"), "fact_receipts", "_id", carry=("orphan",))
    orphans = flagged.filter("orphan").select(
        "line_no",
        F.lit("orphan").alias("disposition"),
        F.concat(F.lit("unknown user "), F.col("user_oid")).alias("reason"),
    )
    checked = flagged.filter(~F.col("orphan")).select(*receipt_columns())
    return _outcome(checked, "fact_receipts", "_id").unionByName(orphans, allowMissingColumns=True)


# ----------------------------------------------------------------------------- items


def item_objects(receipts: DataFrame) -> DataFrame:
    """One row per object element of every well-formed receipt's item list, with its position."""
    return (
        receipts.filter("well_formed")
        .select("line_no", "oid", F.posexplode("items").alias("position", "item"))
        .filter(F.col("item").isNotNull())
    )


def has_key(item: Column, key: str) -> Column:
    return F.map_contains_key(item, F.lit(key))


def usable_barcode(item: Column) -> Column:
    bc = item["barcode"]
    return bc.isNotNull() & (bc != "")


ITEM_BARCODE_MAX = 50


def item_barcode_too_long(barcode: Column) -> Column:
    return too_long(barcode, ITEM_BARCODE_MAX)


def item_key(barcode: Column) -> Column:
    """The dim_items ``_id`` of a receipt line's barcode; NULL when the items load rejects it.

    The items load stores every usable barcode of every well-formed receipt line
    under ``stable_uuid(barcode)`` and rejects only barcodes over the length limit.
    Receipt items come from those same lines, so their link is computed from the
    barcode instead of looked up: no shuffle of every item row by barcode, and no
    skew when one barcode is on a third of all lines. ``foreign_key_violations``
    checks the links against the stored items.
    """
    return F.when(~item_barcode_too_long(barcode), stable_uuid(barcode))


def brand_code_owner(dim_brands: DataFrame) -> DataFrame:
    """For each brand code, the brand loaded first (smallest line_no): one row per code."""
    return (
        dim_brands.filter(F.col("brand_code").isNotNull())
        .groupBy("brand_code")
        .agg(F.min_by("_id", "line_no").alias("brand_id"))
    )


def build_items(receipts: DataFrame, dim_brands: DataFrame) -> DataFrame:
    """Outcome of the items load: each distinct barcode from its first sighting in (line, position) order."""
    item = F.col("item")
    sightings = (
        item_objects(receipts)
        .filter(usable_barcode(F.col("item")))
        .select(
            "line_no",
            "position",
            F.col("item")["barcode"].alias("barcode"),
            F.when(has_key(item, "description"), item["description"]).otherwise(F.lit("UNKNOWN")).alias("description"),
            F.col("item")["category"].alias("category"),
            F.col("item")["brandCode"].alias("brand_code"),
        )
    )
    first = earliest_per_key(sightings, ["barcode"], ["line_no", "position"])
    linked = first.join(brand_code_owner(dim_brands), "brand_code", "left")
    checked = linked.select(
        "line_no",
        "position",
        stable_uuid(F.col("barcode")).alias("_id"),
        "barcode",
        "description",
        "category",
        "brand_id",
        reasons((item_barcode_too_long(F.col("barcode")), f"barcode over {ITEM_BARCODE_MAX} characters")).alias("_reason"),
    )
    return _outcome(checked, "dim_items", "")


# ----------------------------------------------------------------------------- receipt items

_ITEM_NUMBERS = [
    ("final_price", "finalPrice", V.to_money, "0"),
    ("item_price", "itemPrice", V.to_money, "0"),
    ("user_flagged_price", "userFlaggedPrice", V.to_money, None),
    ("quantity_purchased", "quantityPurchased", V.to_int_truncated, "1"),
    ("user_flagged_quantity", "userFlaggedQuantity", V.to_int_truncated, "1"),
]
_ITEM_FIELDS = (
    "barcode", "userFlaggedBarcode", "userFlaggedNewItem", "needsFetchReview", "rewardsGroup", "rewardsProductPartnerId",
)


def build_receipt_items(receipts: DataFrame, fact_receipts: DataFrame) -> DataFrame:
    """Outcome of the receipt-items load: every barcoded item of every line of a stored receipt.

    A receipt exported twice contributes its items twice; lines of receipts that
    are not stored are ``skipped``. Items link to dim_items as the items load
    builds it from the same export (see :func:`item_key`).
    """
    stored = fact_receipts.select(F.col("_id").alias("receipt_id"))
    contributing, others = split_by_receipt(receipt_lines(receipts), stored)
    return receipt_item_outcome(contributing).unionByName(skipped_outcome(others), allowMissingColumns=True)


#: Up to so many line numbers are broadcast, about 100 MB.
BROADCAST_LINES = 2_000_000


def split_by_receipt(lines: DataFrame, receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``lines`` whose ``receipt_id`` is in ``receipts``, and all others.

    Only ids are shuffled to find the others. These are few as a rule, so their numbers are
    broadcast, and the lines with their item lists stay where they are. If there are too many
    for that, the lines are shuffled by their number.
    """
    others = checkpoint(lines.select("line_no", "receipt_id").join(receipts, "receipt_id", "left_anti").select("line_no"))
    if others.count() <= BROADCAST_LINES:
        others = F.broadcast(others)
    return lines.join(others, "line_no", "left_anti"), lines.join(others, "line_no", "left_semi")


def receipt_lines(receipts: DataFrame) -> DataFrame:
    """Well-formed receipt lines with the UUID their receipt would be stored under."""
    return receipts.filter("well_formed").select(
        "line_no", "oid", "items", object_id_to_uuid(F.col("oid")).alias("receipt_id")
    )


def skipped_outcome(lines: DataFrame) -> DataFrame:
    return lines.select(
        "line_no",
        F.lit("skipped").alias("disposition"),
        F.concat(F.lit("receipt not stored: "), F.coalesce(F.col("oid"), F.lit("<no id>"))).alias("reason"),
    )


def receipt_item_outcome(contributing: DataFrame) -> DataFrame:
    """One outcome row per barcoded item object of the given lines (``line_no``, ``receipt_id``, ``items``).

    Fields are looked up in the item's map, then converted, then checked, each step once
    per item. As one step, the code that Spark generates for it is too long for the JVM to compile.
    So are the look-ups by themselves as whole-stage code, which ``filter`` over an array is no part of.
    """
    item = F.col("item")
    fields = (
        contributing.select("line_no", "receipt_id", F.posexplode("items").alias("position", "item"))
        .filter(item.isNotNull() & usable_barcode(item))
        .select(
            "line_no", "position", "receipt_id",
            *[F.element_at(item, F.lit(f)).alias(f) for f in _ITEM_FIELDS],
            *[F.element_at(item, F.lit(src)).alias(src) for _, src, _, _ in _ITEM_NUMBERS],
            F.filter(F.array(*[F.lit(src) for _, src, _, _ in _ITEM_NUMBERS]), lambda key: F.map_contains_key(item, key)).alias("present"),
        )
    )
    converted = fields.withColumns({
        **{c: conv(F.col(src)) for c, src, conv, _ in _ITEM_NUMBERS},
        **{f"has_{c}": F.array_contains("present", src) for c, src, _, _ in _ITEM_NUMBERS},
    })
    checks = [
        (F.col(f"has_{c}") & F.col(c).isNull(), f"{src} null, non-numeric or out of range") for c, src, _, _ in _ITEM_NUMBERS
    ]
    checks.append((too_long(F.col("userFlaggedBarcode"), 50), "userFlaggedBarcode over 50 characters"))
    checked = converted.select(
        "line_no",
        "position",
        stable_uuid(F.col("line_no"), F.col("position")).alias("_id"),
        "receipt_id",
        item_key(F.col("barcode")).alias("item_id"),
        *[F.when(F.col(f"has_{c}"), F.col(c)).otherwise(conv(F.lit(default))).alias(c) for c, _, conv, default in _ITEM_NUMBERS],
        F.col("userFlaggedBarcode").alias("user_flagged_barcode"),
        V.to_flag(F.col("userFlaggedNewItem")).alias("user_flagged_new_item"),
        V.to_flag(F.col("needsFetchReview")).alias("needs_fetch_review"),
        F.col("rewardsGroup").alias("rewards_group"),
        object_id_to_uuid(F.col("rewardsProductPartnerId")).alias("rewards_product_partner_id"),
        reasons(*checks).alias("_reason"),
    )
    return _outcome(checked, "fact_receipt_items", "")


def outcome_rejects(outcome: DataFrame, table: str) -> DataFrame:
    """The not-stored records of an outcome as rows of the rejects table."""
    pos = F.col("position").cast("int") if "position" in outcome.columns else F.lit(None).cast("int")
    return outcome.filter(F.col("disposition") != "stored").select(
        F.lit(table).alias("table_name"),
        F.col("disposition").alias("kind"),
        F.col("line_no").cast("bigint").alias("line_no"),
        pos.alias("position"),
        F.col("reason"),
    )


# SQL statements of the users and receipts loads over the raw export tables (DuckDB
# dialect), used to check the DataFrame plans above from a second engine.


def _well_formed_sql(table: str) -> str:
    return f"""(SELECT line_no, line FROM (
  SELECT line_no, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS line
  FROM {table}) WHERE line IS NOT NULL)"""


def _uuid_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(coalesce({x}, ''), '[0-9a-fA-F]{{24}}') THEN "
        f"'00000000-0000-0000-' || substr(lower({x}), 1, 4) || '-' || substr(lower({x}), 5, 12) END"
    )


def _date_sql(key: str, out: str) -> str:
    path = f"'$.{key}.\"$date\"'"
    return (
        f"json_exists(line, '$.{key}') AS has_{out}, "
        f"CASE WHEN json_type(line, {path}) IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(line, {path}) AS BIGINT) END AS {out}_ms"
    )


def _ts_sql(out: str) -> str:
    return f"CASE WHEN {out}_ms <> 0 THEN epoch_ms({out}_ms) END AS {out}"


_OID_SQL = "CASE WHEN json_type(line, '$._id.\"$oid\"') = 'VARCHAR' THEN json_extract_string(line, '$._id.\"$oid\"') END AS oid"

USERS_LOAD_SQL = f"""
WITH p AS (
  SELECT line_no, {_OID_SQL}, {_date_sql('createdDate', 'created_date')}, {_date_sql('lastLogin', 'last_login')},
         json_exists(line, '$.role') AS has_role, json_extract_string(line, '$.role') AS role_raw,
         json_extract_string(line, '$.state') AS state, json_extract_string(line, '$.signUpSource') AS sign_up_source,
         json_exists(line, '$.active') AS has_active,
         CASE WHEN json_type(line, '$.active') = 'BOOLEAN' THEN CAST(json_extract(line, '$.active') AS BOOLEAN) END AS active_raw
  FROM {_well_formed_sql('users_export')}
),
firsts AS (SELECT * FROM p QUALIFY oid IS NULL OR line_no = min(line_no) OVER (PARTITION BY oid)),
valid AS (
  SELECT *, CASE WHEN has_role THEN upper(role_raw) ELSE 'CONSUMER' END AS role, {_uuid_sql('oid')} AS _id
  FROM firsts
  WHERE {_uuid_sql('oid')} IS NOT NULL
    AND NOT (has_role AND role_raw IS NULL)
    AND length(CASE WHEN has_role THEN upper(role_raw) ELSE 'CONSUMER' END) <= 20
    AND coalesce(length(state), 0) <= 2
    AND NOT (has_created_date AND created_date_ms IS NULL)
    AND NOT (has_last_login AND last_login_ms IS NULL)
)
SELECT _id, state, {_ts_sql('created_date')}, {_ts_sql('last_login')}, role,
       CASE WHEN has_active THEN active_raw ELSE false END AS active, sign_up_source
FROM valid QUALIFY line_no = min(line_no) OVER (PARTITION BY _id)
"""

_MONEY_SQL = "TRY_CAST({x} AS DECIMAL(10,2))"
_INT_SQL = "TRY_CAST(trunc(TRY_CAST({x} AS DECIMAL(38,18))) AS INTEGER)"
_RECEIPT_MEASURES_SQL = [
    ("points_earned", "pointsEarned", _MONEY_SQL),
    ("bonus_points_earned", "bonusPointsEarned", _INT_SQL),
    ("purchased_item_count", "purchasedItemCount", _INT_SQL),
    ("total_spent", "totalSpent", _MONEY_SQL),
]



def _measure_sql(col: str) -> str:
    conv = {c: f for c, _, f in _RECEIPT_MEASURES_SQL}[col]
    return f"CASE WHEN has_{col} THEN {conv.format(x=col + '_raw')} ELSE {conv.format(x=repr('0'))} END AS {col}"


# First line per receipt id with its orphan flag; needs ``dim_users`` in scope.
RECEIPT_FIRST_LINES_SQL = f"""
WITH p AS (
  SELECT line_no, {_OID_SQL}, json_extract_string(line, '$.userId') AS user_oid, json_exists(line, '$.userId') AS has_user,
         json_extract_string(line, '$.rewardsReceiptStatus') AS status,
         json_extract_string(line, '$.bonusPointsEarnedReason') AS bonus_reason,
         {', '.join(_date_sql(src, col) for col, src in _DATES)},
         {', '.join(f"json_exists(line, '$.{src}') AS has_{col}, json_extract_string(line, '$.{src}') AS {col}_raw"
                    for col, src, _ in _RECEIPT_MEASURES_SQL)}
  FROM {_well_formed_sql('receipts_export')}
),
firsts AS (SELECT * FROM p QUALIFY oid IS NULL OR line_no = min(line_no) OVER (PARTITION BY oid))
SELECT *, coalesce(user_oid <> '' AND coalesce({_uuid_sql('user_oid')} NOT IN (SELECT _id FROM dim_users), true), false) AS orphan
FROM firsts
"""

RECEIPTS_LOAD_SQL = f"""
WITH flagged AS ({RECEIPT_FIRST_LINES_SQL}),
valid AS (
  SELECT * FROM flagged
  WHERE NOT orphan AND {_uuid_sql('oid')} IS NOT NULL AND NOT (has_user AND user_oid = '')
    AND {' AND '.join(f"NOT (has_{col} AND {conv.format(x=col + '_raw')} IS NULL)" for col, _, conv in _RECEIPT_MEASURES_SQL)}
    AND {' AND '.join(f"NOT (has_{col} AND {col}_ms IS NULL)" for col, _ in _DATES)}
)
SELECT {_uuid_sql('oid')} AS _id, {_uuid_sql('user_oid')} AS user_id,
       {', '.join(_ts_sql(col) for col, _ in _DATES)},
       {_measure_sql('points_earned')}, {_measure_sql('bonus_points_earned')}, bonus_reason AS bonus_points_reason,
       {_measure_sql('purchased_item_count')}, {_measure_sql('total_spent')}, status AS rewards_receipt_status
FROM valid QUALIFY line_no = min(line_no) OVER (PARTITION BY {_uuid_sql('oid')})
"""

LOAD_RECEIPTS_FROM_EXPORTS_SQL = f"WITH dim_users AS ({USERS_LOAD_SQL}), fact_receipts AS ({RECEIPTS_LOAD_SQL}) SELECT * FROM fact_receipts"

WAREHOUSE_USERS_RECEIPTS_SQL = f"dim_users AS ({USERS_LOAD_SQL}), fact_receipts AS ({RECEIPTS_LOAD_SQL})"
