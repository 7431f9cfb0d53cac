"""Schemas of the five warehouse tables, their keys and the declared column rules.

UUID and varchar columns are strings; the declared lengths are checked by the
loads, since Parquet does not enforce them.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Load order: parents before the tables that reference them.
TABLES = ("dim_users", "dim_brands", "fact_receipts", "dim_items", "fact_receipt_items")

TABLE_DDL = {
    "dim_users": (
        "_id string, state string, created_date timestamp_ntz, last_login timestamp_ntz, "
        "role string, active boolean, sign_up_source string"
    ),
    "dim_brands": (
        "_id string, barcode string, brand_code string, category string, category_code string, "
        "cpg string, top_brand boolean, name string, line_no bigint"
    ),
    "fact_receipts": (
        "_id string, user_id string, purchase_date timestamp_ntz, date_scanned timestamp_ntz, "
        "create_date timestamp_ntz, modify_date timestamp_ntz, finished_date timestamp_ntz, "
        "points_awarded_date timestamp_ntz, points_earned decimal(10,2), bonus_points_earned int, "
        "bonus_points_reason string, purchased_item_count int, total_spent decimal(10,2), "
        "rewards_receipt_status string"
    ),
    "dim_items": "_id string, barcode string, description string, category string, brand_id string",
    "fact_receipt_items": (
        "_id string, receipt_id string, item_id string, final_price decimal(10,2), item_price decimal(10,2), "
        "quantity_purchased int, user_flagged_barcode string, user_flagged_new_item boolean, "
        "user_flagged_price decimal(10,2), user_flagged_quantity int, needs_fetch_review boolean, "
        "rewards_group string, rewards_product_partner_id string"
    ),
}

# Key each load skips when it is already stored, so reruns add nothing.
TABLE_KEY = {
    "dim_users": ["_id"],
    "dim_brands": ["_id"],
    "fact_receipts": ["_id"],
    "dim_items": ["barcode"],
    "fact_receipt_items": ["_id"],
}

# Primary keys and unique columns the warehouse declares.
UNIQUE_COLUMNS = [
    ("dim_users", "_id"),
    ("dim_brands", "_id"),
    ("dim_brands", "barcode"),
    ("fact_receipts", "_id"),
    ("dim_items", "_id"),
    ("dim_items", "barcode"),
    ("fact_receipt_items", "_id"),
]

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("fact_receipts", "user_id", "dim_users", "_id"),
    ("dim_items", "brand_id", "dim_brands", "_id"),
    ("fact_receipt_items", "receipt_id", "fact_receipts", "_id"),
    ("fact_receipt_items", "item_id", "dim_items", "_id"),
]

REJECTS_DDL = "table_name string, kind string, line_no bigint, position int, reason string"
REJECTS_KEY = ["table_name", "line_no", "position"]


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])


def column_names(name: str) -> list[str]:
    return [f.name for f in table_schema(name).fields]
