"""A brute-force, single-process model of the warehouse loads, for tests only.

It walks the export lines one by one in line order, as a person would apply the
load rules by hand, and builds the five tables and the rejects as Python lists.
Spark's results are compared with it on small inputs.
"""

from __future__ import annotations

import hashlib
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

HEX24 = re.compile(r"^[0-9a-fA-F]{24}$")
WS = " \t\n\r\x0b\x0c"


def uuid_of(oid):
    if not isinstance(oid, str) or not HEX24.match(oid):
        return None
    h = oid.lower()
    return "00000000-0000-0000-" + h[:4] + "-" + h[4:16]


def _no_constants(name):
    raise ValueError(name)


def parse_line(line):
    """The object on a line, or None when the line is not exactly one JSON object."""
    try:
        obj = json.loads(line.strip(WS), parse_constant=_no_constants)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def raw_text(v):
    """A value's text as the export wrote it: strings unquoted, numbers spelled, objects as JSON."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"))


def oid_of(obj, key="_id"):
    w = obj.get(key)
    if isinstance(w, dict) and isinstance(w.get("$oid"), str):
        return w["$oid"]
    return None


def date_of(obj, key):
    """(ok, epoch ms or None): ok is False when the key holds null or a non-number $date."""
    if key not in obj:
        return True, None
    w = obj[key]
    if not isinstance(w, dict):
        return False, None
    d = w.get("$date")
    if isinstance(d, bool) or not isinstance(d, int):
        return False, None
    return True, (d or None)


def money(raw):
    if raw is None:
        return None
    try:
        d = Decimal(raw.strip())
    except (InvalidOperation, AttributeError):
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal("100000000") else None


def integer(raw):
    if raw is None:
        return None
    try:
        d = Decimal(raw.strip())
    except (InvalidOperation, AttributeError):
        return None
    if not d.is_finite():
        return None
    i = int(d)
    return i if -(2**31) <= i < 2**31 else None


def flag(v):
    return v is True or (isinstance(v, str) and v.lower() == "true")


def text_of(v):
    return None if v is None else raw_text(v)


class Model:
    def __init__(self, users, brands, receipts):
        """Each argument is a list of (line_no, line) pairs."""
        self.rejects = {}
        self.users = self._users(sorted(users))
        self.brands = self._brands(sorted(brands))
        self.receipts, self.orphans = self._receipts(sorted(receipts))
        self.items = self._items(sorted(receipts))
        self.receipt_items = self._receipt_items(sorted(receipts))

    def _reject(self, table, kind, line_no, position=None):
        self.rejects.setdefault((table, line_no, position), kind)

    def _users(self, lines):
        seen, out, taken = set(), [], set()
        for ln, line in lines:
            o = parse_line(line)
            if o is None:
                self._reject("dim_users", "malformed", ln)
                continue
            oid = oid_of(o)
            if oid is not None:
                if oid in seen:
                    continue
                seen.add(oid)
            ok_c, created = date_of(o, "createdDate")
            ok_l, last = date_of(o, "lastLogin")
            role = o["role"].upper() if isinstance(o.get("role"), str) else ("CONSUMER" if "role" not in o else None)
            state = o.get("state")
            bad = (
                uuid_of(oid) is None
                or role is None
                or len(role) > 20
                or (isinstance(state, str) and len(state) > 2)
                or not ok_c
                or not ok_l
            )
            if bad:
                self._reject("dim_users", "rejected", ln)
                continue
            u = uuid_of(oid)
            if u in taken:
                self._reject("dim_users", "collision", ln)
                continue
            taken.add(u)
            active = o["active"] if isinstance(o.get("active"), bool) else (False if "active" not in o else None)
            out.append(dict(_id=u, state=state, created_ms=created, last_login_ms=last, role=role,
                            active=active, sign_up_source=o.get("signUpSource"), line_no=ln))
        return out

    def _brands(self, lines):
        ids, codes, out, taken = set(), set(), [], set()
        for ln, line in lines:
            o = parse_line(line)
            if o is None:
                self._reject("dim_brands", "malformed", ln)
                continue
            if "barcode" not in o:
                self._reject("dim_brands", "rejected", ln)
                continue
            oid, bc = oid_of(o), o.get("barcode")
            if oid in ids or bc in codes:
                continue
            ids.add(oid)
            codes.add(bc)
            name = o.get("name")
            long = lambda k, n: isinstance(o.get(k), str) and len(o[k]) > n
            if (uuid_of(oid) is None or name is None or long("barcode", 50) or long("brandCode", 50)
                    or long("categoryCode", 50) or long("category", 100) or long("name", 100)):
                self._reject("dim_brands", "rejected", ln)
                continue
            u = uuid_of(oid)
            if u in taken:
                self._reject("dim_brands", "collision", ln)
                continue
            taken.add(u)
            cpg = o.get("cpg")
            cpg_oid = oid_of(cpg, "$id") if isinstance(cpg, dict) else None
            tb = o["topBrand"] if isinstance(o.get("topBrand"), bool) else (False if "topBrand" not in o else None)
            out.append(dict(_id=u, barcode=bc, brand_code=o.get("brandCode"), category=o.get("category"),
                            category_code=o.get("categoryCode"), cpg=uuid_of(cpg_oid), top_brand=tb,
                            name=name, line_no=ln))
        return out

    def _receipts(self, lines):
        user_ids = {u["_id"] for u in self.users}
        seen, out, orphans, taken = set(), [], [], set()
        for ln, line in lines:
            o = parse_line(line)
            if o is None:
                self._reject("fact_receipts", "malformed", ln)
                continue
            oid = oid_of(o)
            if oid is not None:
                if oid in seen:
                    continue
                seen.add(oid)
            uid = o.get("userId")
            if isinstance(uid, str) and uid != "" and uuid_of(uid) not in user_ids:
                orphans.append(dict(line_no=ln, receipt_oid=oid, user_oid=uid, obj=o))
                self._reject("fact_receipts", "orphan", ln)
                continue
            bad = uuid_of(oid) is None or uid == ""
            row = dict(_id=uuid_of(oid), user_id=uuid_of(uid) if isinstance(uid, str) else None, line_no=ln)
            for col, key in (("purchase_date", "purchaseDate"), ("date_scanned", "dateScanned"),
                             ("create_date", "createDate"), ("modify_date", "modifyDate"),
                             ("finished_date", "finishedDate"), ("points_awarded_date", "pointsAwardedDate")):
                ok, ms = date_of(o, key)
                bad = bad or not ok
                row[col + "_ms"] = ms
            for col, key, conv in (("points_earned", "pointsEarned", money), ("bonus_points_earned", "bonusPointsEarned", integer),
                                   ("purchased_item_count", "purchasedItemCount", integer), ("total_spent", "totalSpent", money)):
                if key in o:
                    v = conv(raw_text(o[key]))
                    bad = bad or v is None
                else:
                    v = conv("0")
                row[col] = v
            row["bonus_points_reason"] = o.get("bonusPointsEarnedReason")
            row["rewards_receipt_status"] = o.get("rewardsReceiptStatus")
            if bad:
                self._reject("fact_receipts", "rejected", ln)
                continue
            if row["_id"] in taken:
                self._reject("fact_receipts", "collision", ln)
                continue
            taken.add(row["_id"])
            out.append(row)
        return out, orphans

    @staticmethod
    def _item_list(o):
        items = o.get("rewardsReceiptItemList")
        return items if isinstance(items, list) else []

    def _items(self, lines):
        owner = {}
        for b in sorted(self.brands, key=lambda b: b["line_no"]):
            if b["brand_code"] is not None:
                owner.setdefault(b["brand_code"], b["_id"])
        seen, out = set(), []
        for ln, line in lines:
            o = parse_line(line)
            if o is None:
                continue
            for pos, it in enumerate(self._item_list(o)):
                if not isinstance(it, dict):
                    continue
                bc = text_of(it.get("barcode"))
                if bc is None or bc == "" or bc in seen:
                    continue
                seen.add(bc)
                if len(bc) > 50:
                    self._reject("dim_items", "rejected", ln, pos)
                    continue
                desc = text_of(it["description"]) if "description" in it else "UNKNOWN"
                code = text_of(it.get("brandCode"))
                out.append(dict(_id=hashlib.md5(bc.encode()).hexdigest(), barcode=bc, description=desc,
                                category=text_of(it.get("category")), brand_id=owner.get(code)))
        return out

    def _receipt_items(self, lines):
        stored = {r["_id"] for r in self.receipts}
        item_of = {i["barcode"]: i["_id"] for i in self.items}
        out = []
        for ln, line in lines:
            o = parse_line(line)
            if o is None:
                continue
            rid = uuid_of(oid_of(o))
            if rid not in stored:
                self._reject("fact_receipt_items", "skipped", ln)
                continue
            for pos, it in enumerate(self._item_list(o)):
                if not isinstance(it, dict):
                    continue
                bc = text_of(it.get("barcode"))
                if bc is None or bc == "":
                    continue
                row, bad = dict(receipt_id=rid, item_id=item_of.get(bc), line_no=ln, position=pos), False
                for col, key, conv, default in (("final_price", "finalPrice", money, "0"), ("item_price", "itemPrice", money, "0"),
                                                ("user_flagged_price", "userFlaggedPrice", money, None),
                                                ("quantity_purchased", "quantityPurchased", integer, "1"),
                                                ("user_flagged_quantity", "userFlaggedQuantity", integer, "1")):
                    if key in it:
                        v = conv(raw_text(it[key]))
                        bad = bad or v is None
                    else:
                        v = conv(default)
                    row[col] = v
                ufb = text_of(it.get("userFlaggedBarcode"))
                bad = bad or (ufb is not None and len(ufb) > 50)
                if bad:
                    self._reject("fact_receipt_items", "rejected", ln, pos)
                    continue
                row.update(user_flagged_barcode=ufb, user_flagged_new_item=flag(it.get("userFlaggedNewItem")),
                           needs_fetch_review=flag(it.get("needsFetchReview")), rewards_group=text_of(it.get("rewardsGroup")),
                           rewards_product_partner_id=uuid_of(it.get("rewardsProductPartnerId")))
                out.append(row)
        return out
