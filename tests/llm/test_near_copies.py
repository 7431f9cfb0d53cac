"""SimHash groups and benchmark matches against brute force, on small texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scanhouse.llm import decontamination, simhash, words
from scanhouse.operators.components import connected_components

DOCS = "doc_id long, text string, component_id string"


def plain_fingerprint(text: str | None) -> int:
    w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(w[i : i + 4]) for i in range(len(w) - 3)] or ([b" ".join(w)] if w else [])
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def texts() -> list[tuple]:
    rng = random.Random(3)
    rows = [(1, None, "x"), (2, "", None), (3, " \n", "x"), (4, "One two", "x"), (5, "one TWO", "x"), (6, "É é", "x")]
    for i in range(10, 60, 5):
        base = [f"w{rng.randrange(500)}" for _ in range(300)]
        rows += [(i + k, " ".join(base[:150] + ["other"] * (k > 1) + base[150:]), None) for k in range(4)]
    return rows


def test_groups_match_brute_force(spark):
    rows = texts()
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {r.id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}


def test_one_of_each_group_stays(spark):
    kept = simhash.without_near_copies(spark.createDataFrame([(1, "a b", "x"), (2, "A b", "y"), (None, "a b", "z"), (4, "c", "x")], DOCS))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, "A b", "y"), (2, "c", "z"), (None, "d", "x"), (None, "D", "x")]
    kept = simhash.without_near_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, "d"), (1, "a b"), (2, "c")]
    assert simhash.without_near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_trees_find_all_pairs_across_shards(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 100)
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 2**64, 700, dtype=np.uint64)
    keys = np.unique(np.concatenate([keys, keys[:300] ^ np.uint64(0b1011), keys[:300] ^ np.uint64(0b11111)]))
    near = {(int(a), int(b)) for a, b in zip(*np.nonzero(np.bitwise_count(keys[:, None] ^ keys) <= 4)) if a < b}
    links = simhash.near_links(spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "fingerprint long"))
    root = {r.node % 2**64: r.root for r in connected_components(links).collect()}
    assert near and all(root[int(keys[a])] == root[int(keys[b])] for a, b in near)
    assert len(root) == len({i for pair in near for i in pair})


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{100 + i: 100 for i in range(30)}}


def test_pieces_keep_all_words():
    text = b"ab cd\tef  gh\n" * 50
    assert [w for ws in words.word_lists(text, 7) for w in ws] == text.split()


QUESTION = "Tom Baker buys 12 apples for 3 dollars and gives Anna 4 of them. How many apples does Tom have left now?"


def test_question_with_new_parameters_is_found(spark):
    docs = spark.createDataFrame([
        (1, "so: Max Baker buys 17 apples for 5 dollars and gives Nina 9 of them. How many apples does Max have left now?", None),
        (2, None, "x"), (3, "", "x"), (4, "Something else with 12 apples for 3 dollars", "x"), (5, QUESTION * 2, "x")], DOCS)
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, "too short")], "item_id int, text string")
    found = decontamination.benchmark_matches(docs, items).collect()
    assert {(r.id, r.item) for r in found} == {(1, 7), (5, 7)}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, items).collect()} == {2, 3, 4}
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == 0


def test_copies_in_other_cases_and_with_new_names_at_the_start_are_found(spark):
    item = "Tom buys 12 red apples. Tom gives 4 apples to Anna. Tom eats 2 apples. How many apples does Tom have?"
    other = item.replace("Tom", "Max").replace("Anna", "Nina").replace("12", "15").replace(" 4 ", " 6 ")
    docs = spark.createDataFrame([
        (1, f"So. {item.lower()}", None), (2, item.upper(), None), (3, f"And so on. {other}", None),
        (4, "Max buys 12 red cars. The man gives 4 apples to a friend. How many are there?", None)], DOCS)
    items = spark.createDataFrame([(7, item), (8, QUESTION)], "item_id int, text string")
    assert {(r.id, r.item) for r in decontamination.benchmark_matches(docs, items).collect()} == {(1, 7), (2, 7), (3, 7)}


def test_slots_must_agree(spark):
    items = spark.createDataFrame([(1, " ".join(f"on day 5 we saw w{i}" for i in range(12)))], "item_id int, text string")
    same = " ".join(f"on day 8 we saw w{i}" for i in range(12))
    mixed = " ".join(f"on day {i} we saw w{i}" for i in range(12))
    found = decontamination.benchmark_matches(spark.createDataFrame([(1, same, None), (2, mixed, None)], DOCS), items)
    assert [r.id for r in found.filter(F.col("share") == 1).collect()] == [1]


def test_each_copy_of_a_question_is_judged_by_itself(spark):
    other = "Max Baker buys 17 apples for 2 dollars and gives Zoe 1 of them. How many apples does Max have left now?"
    longer = QUESTION.replace("Anna", "her friend Anna")
    docs = spark.createDataFrame([
        (1, f"{QUESTION} {other}", None), (2, f"{other} {QUESTION}", None), (3, f"{QUESTION} {'and so on ' * 50} {other}", None),
        (4, f"{longer} {other} {other.replace('17', '8').replace('Zoe', 'Ida')}", None)], DOCS)
    items = spark.createDataFrame([(7, QUESTION)], "item_id int, text string")
    found = {r.id: r.share for r in decontamination.benchmark_matches(docs, items).collect()}
    assert found.keys() == {1, 2, 3, 4} and all(found[i] == 1 for i in (1, 2, 3))


def test_rows_with_benchmark_passages_go_whatever_their_id(spark):
    docs = spark.createDataFrame([(None, QUESTION, None), (None, "fine", None), (1, QUESTION, None), (1, "also fine", None)], DOCS)
    items = spark.createDataFrame([(7, QUESTION)], "item_id int, text string")
    assert {r.text for r in decontamination.without_benchmark(docs, items).collect()} == {"fine", "also fine"}
