"""Operators and expressions on small rows built here, against brute-force versions."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

from pyspark.sql import functions as F

from scanhouse.functions import json_text as J
from scanhouse.functions import values as V
from scanhouse.functions.ids import object_id_to_uuid, stable_uuid
from scanhouse.operators import dedup
from scanhouse.operators.dedup import earliest_per_key, first_per_either_key, first_per_key
from scanhouse.sources import exports as X


def one_pass(rows):
    """The two-key rule walked row by row."""
    ids, codes, kept = set(), set(), []
    for ln, a, b in sorted(rows):
        if a in ids or b in codes:
            continue
        ids.add(a)
        codes.add(b)
        kept.append(ln)
    return kept


def test_two_key_example(spark):
    rows = [(0, "A", "1"), (1, "B", "1"), (2, "B", "2"), (3, "C", "3"), (4, "C", "4"), (5, "D", "4")]
    df = spark.createDataFrame(rows, "line_no long, oid string, barcode string")
    got = sorted(r.line_no for r in first_per_either_key(df, "oid", "barcode").collect())
    assert got == [0, 2, 3, 5]


def test_two_key_matches_one_pass_on_random_rows(spark):
    rnd = random.Random(7)
    for trial in range(4):
        n = 60
        rows = [(i, rnd.choice("ABCDEFGHIJ"), rnd.choice(["1", "2", "3", "4", "5", "6", None])) for i in range(n)]
        rnd.shuffle(rows)
        df = spark.createDataFrame(rows, "line_no long, oid string, barcode string").repartition(3)
        got = sorted(r.line_no for r in first_per_either_key(df, "oid", "barcode").collect())
        assert got == one_pass(rows), trial


def test_two_key_chains_need_few_rounds(spark, monkeypatch):
    chain = [(i, f"a{i // 2}", f"b{(i + 1) // 2}") for i in range(1000)]  # each row shares a key with the next
    rnd = random.Random(3)
    hot = [(1000 + i, f"c{i}", "hot") for i in range(500)]
    loose = [(2000 + i, f"d{rnd.randrange(90)}", rnd.choice([None, *(f"e{k}" for k in range(90))])) for i in range(300)]
    rows = [*chain, *hot, *loose]
    df = spark.createDataFrame(rows, "line_no long, oid string, barcode string").repartition(3)
    rounds = []
    decide = dedup._decide_round
    monkeypatch.setattr(dedup, "_decide_round", lambda *a: rounds.append(1) or decide(*a))
    want = one_pass(rows)
    assert sorted(r.line_no for r in first_per_either_key(df, "oid", "barcode").collect()) == want
    assert len(rounds) == 1
    # Too many rows for one walk: the chain is a group of its own, and is walked as such.
    by_group = first_per_either_key(df, "oid", "barcode", walk_rows=998)
    assert sorted(r.line_no for r in by_group.collect()) == want
    assert len(rounds) <= 5


def test_two_key_groups_beyond_one_task_take_rounds(spark):
    rows = [(i, f"a{i // 2}", f"b{(i + 1) // 2}") for i in range(6)] + [(20, None, "x"), (21, None, "y"), (22, "z", "y")]
    df = spark.createDataFrame(rows, "line_no long, oid string, barcode string")
    assert sorted(r.line_no for r in first_per_either_key(df, "oid", "barcode", walk_rows=3).collect()) == one_pass(rows)
    assert first_per_either_key(df.limit(0), "oid", "barcode").isEmpty()


def test_first_per_key_keeps_null_keys(spark):
    rows = [(3, "a"), (1, "a"), (2, None), (4, None), (5, "b")]
    df = spark.createDataFrame(rows, "line_no long, k string")
    assert sorted(r.line_no for r in first_per_key(df, "k").collect()) == [1, 2, 4, 5]


def test_value_coercions(spark):
    df = spark.createDataFrame(
        [("2.675", "2.9", "TRUE", 1609459200123), ("99999999.995", "-2.9", "no", 0), ("N/A", "1e3", None, None)],
        "m string, i string, f string, ms long",
    )
    rows = df.select(
        V.to_money(F.col("m")), V.to_int_truncated(F.col("i")), V.to_flag(F.col("f")), V.epoch_millis_to_ts(F.col("ms"))
    ).collect()
    assert [tuple(r) for r in rows] == [
        (Decimal("2.68"), 2, True, datetime.datetime(2021, 1, 1, 0, 0, 0, 123000)),
        (None, -2, False, None),
        (None, 1000, False, None),
    ]


def test_month_shift_clamps_and_keeps_time(spark):
    df = spark.createDataFrame([(datetime.datetime(2021, 8, 31, 10, 0),)], "t timestamp_ntz")
    got = df.select(V.shift_months(F.col("t"), -6)).first()[0]
    assert got == datetime.datetime(2021, 2, 28, 10, 0)


def test_object_id_to_uuid(spark):
    df = spark.createDataFrame([("0123456789ABCDEF00000001",), ("xyz",), (None,)], "o string")
    got = [r[0] for r in df.select(object_id_to_uuid(F.col("o"))).collect()]
    assert got == ["00000000-0000-0000-0123-456789abcdef", None, None]


def test_well_formed_lines(spark):
    # Lines made up for the test: one good object and the malformed shapes exports can hold.
    lines = ['{"a":1}', '  {"a":1}  ', "", "   ", "{bad", "{'a':1}", "[]", "null", "42", '"text"',
             '{"a":1} {"_id":', '{"a":1}]', '{"a":NaN}']
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = [r.well_formed for r in X.framed(df).orderBy("line_no").collect()]
    assert got == [True, True] + [False] * (len(lines) - 2)


def test_item_maps_keep_positions(spark):
    df = spark.createDataFrame([('[{"b":"1"}, 5, null, {"b":null}]',)], "t string")
    got = df.select(J.item_maps(F.col("t"), ("barcode",))).first()[0]
    assert got == [{"b": "1"}, None, None, {"b": None}]


def test_stable_uuid_depends_on_values_only(spark):
    df = spark.createDataFrame([("A1", {"barcode": "A1"}), (" ", {"barcode": " "})], "barcode string, item map<string,string>")
    rows = df.select(
        stable_uuid(F.col("barcode")).alias("by_column"),
        stable_uuid(F.col("item")["barcode"]).alias("by_map"),
        stable_uuid(F.col("barcode"), F.lit(1)).alias("two_parts"),
    ).collect()
    assert all(r.by_column == r.by_map for r in rows)
    assert all(r.by_column != r.two_parts for r in rows)
    assert len({r.by_column for r in rows}) == 2
    assert all(len(r.by_column) == 36 and r.by_column.count("-") == 4 for r in rows)


def test_earliest_rows_come_from_one_aggregation(spark):
    rnd = random.Random(5)
    rows = [(i // 3, i % 3, rnd.choice(["a", "b", "c", None]), rnd.choice(["x", None])) for i in range(90)]
    df = spark.createDataFrame(rows, "line_no long, position int, code string, text string").repartition(4)
    first = earliest_per_key(df, ["code"], ["line_no", "position"])
    want = {}
    for row in rows:
        want.setdefault(row[2], row)
    assert first.columns == df.columns
    assert sorted(map(tuple, first.collect())) == sorted(want.values())
    assert "Join" not in first._jdf.queryExecution().executedPlan().toString()
