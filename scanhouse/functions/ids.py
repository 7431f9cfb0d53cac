"""Identifier expressions: object ids to warehouse UUIDs, and stable surrogate keys.

Everything here is a built-in Column expression, so it stays inside whole-stage
codegen and runs wherever the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An object id is 24 hexadecimal digits, in either case.
OBJECT_ID_PATTERN = "^[0-9a-fA-F]{24}$"

# Warehouse UUIDs keep only the first 16 hex digits of an object id, behind a zero prefix.
UUID_PREFIX = "00000000-0000-0000-"


def is_object_id(oid: Column) -> Column:
    """True when the text is exactly 24 hex digits; NULL input gives false."""
    return F.coalesce(oid.rlike(OBJECT_ID_PATTERN), F.lit(False))


def object_id_to_uuid(oid: Column) -> Column:
    """Map an object id to its warehouse UUID, or NULL when it is not a valid id.

    The UUID is the zero prefix, then hex digits 1-4, a dash and digits 5-16 of the
    lower-cased id; the last 8 digits are dropped, so ids that share their first
    16 digits collapse to one UUID.
    """
    low = F.lower(oid)
    return F.when(
        is_object_id(oid),
        F.concat(F.lit(UUID_PREFIX), F.substring(low, 1, 4), F.lit("-"), F.substring(low, 5, 12)),
    )


def stable_uuid(*parts: Column) -> Column:
    """A deterministic UUID-shaped key from the MD5 of the given parts.

    Used for surrogate keys (items by barcode, receipt lines by line and position)
    so that reruns and restarts produce the same key and can be skipped. The key
    depends only on the values and their order, never on the columns' names. Each
    part is written as ``<length>:<text>`` (``~`` for NULL) before hashing, so no
    two different value lists give the same input, and every step is a built-in
    string function that runs inside generated code.
    """
    tokens = []
    for p in parts:
        text = p.cast("string")
        tokens.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~")))
    key = F.md5(F.concat_ws(",", *tokens))
    for end in (20, 16, 12, 8):  # insert the dashes from the back; the hash is computed once
        key = F.overlay(key, F.lit("-"), F.lit(end + 1), F.lit(0))
    return key
