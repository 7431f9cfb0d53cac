"""Removal of repeated passages against a plain pass over all windows."""

from __future__ import annotations

import random

import numpy as np

from scanhouse.llm import repeats


def plain(rows, window):
    """The kept words of every text, by comparing all windows."""
    first = {}
    last = max((i for i, _ in rows if i is not None), default=0) + 1
    split = [(last if i is None else i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            first[key] = min(first.get(key, i), i)
    for i, words in split:
        gone = {s + k for s in range(len(words) - window + 1) if first[tuple(words[s:s + window])] < i for k in range(window)}
        yield len(words), len(gone), b" ".join(w for s, w in enumerate(words) if s not in gone).decode()


def texts(seed=4, n=400):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(50)] + ["the", "é", "The", "a b"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randrange(8, 60))] for _ in range(12)]
    passages += [["same"] * 30, ["x", "y"] * 12, ["same"] * 13]
    out = []
    for i in range(n):
        words = []
        for _ in range(rng.randrange(0, 6)):
            new = [rng.choice(vocabulary) for _ in range(rng.randrange(0, 30))]
            words += rng.choice(passages) if rng.random() < .5 else new
        out.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    out += [(n + i, out[5][1]) for i in range(60)]  # a group of copies
    out += [(None, out[8][1]), (None, None), (n + 90, ""), (n + 91, None), (3, out[9][1]), (3, out[9][1])]
    rng.shuffle(out)
    return out


def test_same_words_go_as_by_comparing_all(spark, monkeypatch):
    rows = texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, Part string")
    for size, window in ((1 << 30, 13), (4096, 13), (9000, 5)):
        monkeypatch.setattr(repeats, "PART_BYTES", size)
        found = sorted(((r.id is None, r.id or 0), r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(df, window=window).collect())
        wanted = sorted(((i is None, i or 0), *made) for (i, _), made in zip(rows, plain(rows, window)))
        assert found == wanted
    assert sum(r[2] for r in found)


def test_equal_windows_pick_equal_symbols():
    rng = np.random.default_rng(1)
    for window in (3, 13):
        words = rng.integers(0, 4, 4000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        rows = np.sort(rng.integers(0, 30, 4000))
        starts = np.flatnonzero(rows[window - 1:] == rows[:len(rows) - window + 1])
        names = {}
        for start, name in zip(starts, repeats.picked(words, rows, starts, window)):
            assert names.setdefault(words[start:start + window].tobytes(), name) == name


def test_long_and_empty(spark):
    long = " ".join(f"n{i}" for i in range(400_000))
    df = spark.createDataFrame([(1, long), (2, "before " + long + " after")], "doc_id long, text string")
    found = {r.id: (r.n_words, r.n_removed, r.kept[:20]) for r in repeats.without_repeats(df).collect()}
    assert found == {1: (400_000, 0, long[:20]), 2: (400_002, 400_000, "before after")}
    assert repeats.without_repeats(df.limit(0)).count() == 0
