"""Remove passages that earlier documents already hold, found by recompression.

Recompression shortens texts in rounds: runs of one symbol and pairs of symbols are
replaced by new ones, named by a hash of what they stand for. So the same words get the
same symbols in every text, but for a few at the ends of a passage. Every window of words
picks one symbol from the highest round that lies safely inside it, and equal windows pick
equal symbols. There are far fewer picked symbols than windows: exchanging them shows which
passages can repeat, and only the windows there are compared.

The texts are dealt out once to parts that fit into a task. All steps read that exchange,
and parts tell each other of a symbol or window at most once, however many copies they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.llm.frames import read_table
from scanhouse.llm.words import exact_hashes, mixed, powers

WINDOW = 13
ROUNDS = 2
#: Bytes of text that a part should hold.
PART_BYTES = 16 << 20
SLICE_BYTES = 1 << 18
MESSAGE = "bucket int, part int, hashes array<bigint>, firsts array<bigint>"
REPLY = "part int, hashes array<bigint>, firsts array<bigint>"


#: Names, the words that each depends on (from low up to high), and the texts they belong to.
Symbols = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def symbols_of(words: np.ndarray, texts: np.ndarray) -> Symbols:
    """One symbol per word, between two borders that belong to no text."""
    at = np.arange(-1, len(words) + 1)
    return np.pad(words, 1), at, at + 1, np.pad(texts, 1, constant_values=(-1, -2))


def next_round(symbols: Symbols, number: int) -> Symbols:
    """Name the runs of equal symbols, and then pairs of neighbours.

    A bit of its name tells whether a symbol may open a pair or close one, so pairs never
    overlap. What a symbol becomes depends on its neighbours, which widens its bounds.
    """
    names, low, high, texts = symbols
    odd = np.uint64(2 * number + 3)
    head = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (texts[1:] != texts[:-1])))
    count = np.diff(np.append(head, len(names)))
    low, high = low[np.maximum(head - 1, 0)], high[np.minimum(head + count, len(names) - 1)]
    names, texts = np.where(count > 1, mixed(names[head] + odd * count.astype(np.uint64)), names[head]), texts[head]

    at = np.arange(len(names))
    before, after = np.maximum(at - 1, 0), np.minimum(at + 1, len(at) - 1)
    opens = mixed(names ^ odd) >> np.uint64(63) == 0
    pair = opens & ~opens[after] & (texts == texts[after])
    low, high = np.where(opens, low, low[before]), np.where(opens, high[after], high)
    names = np.where(pair, mixed(names * odd + mixed(names[after])), names)
    kept = ~np.append(False, pair[:-1])
    return names[kept], low[kept], high[kept], texts[kept]


def least_between(names: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``names[first:end]`` for every pair of places; no range is empty."""
    power = np.frexp(end - first)[1] - 1  # the largest power of two that fits into a range
    least = np.empty(len(first), np.uint64)
    for k in range(int(power.max(initial=-1)) + 1):
        at = power == k
        least[at] = np.minimum(names[first[at]], names[end[at] - (1 << k)])
        names = np.minimum(names[:-(1 << k)], names[1 << k:])
    return least


def picked(words: np.ndarray, texts: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """For the window at each of ``starts``, one of its symbols from the highest round that has any.

    Symbols go by a hash of all words that decide about them, so that few others share it.
    """
    up, down = powers(1 << max(18, len(words).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(words * up[:len(words)]))
    rounds = [symbols_of(words, texts)]
    for number in range(ROUNDS):
        rounds.append(next_round(rounds[-1], number))
    found, left = np.zeros(len(starts), np.uint64), np.arange(len(starts))
    for _, low, high, _ in reversed(rounds):
        from_word, to_word = np.maximum(low, 0), np.minimum(high, len(words))
        names = mixed((sums[to_word] - sums[from_word]) * down[from_word])
        # How many symbols begin before each word, and how many end by it.
        begun, ended = (np.cumsum(np.bincount(bound, minlength=len(words) + 3)) for bound in (low + 2, high + 1))
        first, end = begun[starts[left] + 1], ended[starts[left] + window + 1]
        some = first < end
        found[left[some]] = least_between(names, first[some], end[some])
        left = left[~some]
        if not len(left):
            break
    return found


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """A hash of every ``window`` words in a row, put together from hashes of 1, 2, 4 .. words."""
    count, whole, done, size = max(0, len(words) - window + 1), np.zeros(1, np.uint64), 0, 1
    while True:
        if window & size:
            whole, done = mixed(whole * np.uint64(3) + words[done:done + count]), done + size
        if done == window:
            return whole
        words, size = mixed(words[:-size] * np.uint64(5) + words[size:]), 2 * size


class Windows:
    """All windows of a part's texts: their hashes, their texts' ids and, if asked for, their symbols."""

    def __init__(self, table: pa.Table, window: int, symbols: bool = False) -> None:
        ids = table["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        columns, sizes, self.starts, before = [], [], [], 0
        for row, texts in slices(table["text"]):
            words, begins = exact_hashes(b" ".join(texts))
            ends = np.cumsum([len(t) + 1 for t in texts])
            size = np.diff(np.searchsorted(begins, ends), prepend=0)
            rows = np.repeat(np.arange(row, row + len(texts)), size)
            starts = np.flatnonzero(rows[window - 1:] == rows[:max(0, len(rows) - window + 1)])
            columns.append((window_hashes(words, window)[starts], ids[rows[starts]],
                            picked(words, rows, starts, window) if symbols else starts))
            self.starts.append(starts + before)
            sizes.append(size)
            before += len(words)
        self.hashes, self.ids, self.symbols = map(np.concatenate, zip(*columns))
        self.sizes, self.starts, self.words = np.concatenate(sizes), np.concatenate(self.starts), before


def slices(texts: pa.ChunkedArray) -> Iterator[tuple[int, list[bytes]]]:
    """Whole texts in slices of about ``SLICE_BYTES``, small enough for a processor's cache, with the row of the first."""
    row, taken, size = 0, [], 0
    for text in texts:
        taken.append(text.as_py())
        size += len(taken[-1])
        if size >= SLICE_BYTES:
            yield row, taken
            row, taken, size = row + len(taken), [], 0
    yield row, taken


def firsts(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, the smallest id that each occurs with, and whether it occurs with others."""
    new = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))[:len(keys)]
    keys, ids = keys[new], ids[new]
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(new):
        return keys, ids, ids.astype(bool)
    first = np.minimum.reduceat(ids, new)
    return keys[new], first, first != np.maximum.reduceat(ids, new)


def places(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` are among the sorted ``known``, and their places there."""
    if not len(known):
        return (np.zeros(0, np.int64),) * 2
    seen = np.zeros(1 << 22, bool)  # most keys are told apart by 22 bits
    seen[known >> np.uint64(42)] = True
    likely = np.flatnonzero(seen[keys >> np.uint64(42)])
    place = np.minimum(np.searchsorted(known, keys[likely]), len(known) - 1)
    same = known[place] == keys[likely]
    return likely[same], place[same]


def by_group(groups: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Distinct groups, and each column as one list per group."""
    order = np.argsort(groups, kind="stable")
    found, first = np.unique(groups[order], return_index=True)
    cuts = pa.array(np.append(first, len(groups)), pa.int32())
    return found, [pa.ListArray.from_arrays(cuts, pa.array(c[order].view(np.int64))) for c in columns]


def messages(table: pa.Table, parts: int, hashes: np.ndarray, firsts: np.ndarray, several: np.ndarray) -> pa.Table:
    """Hashes of a part, addressed to the buckets where equal ones of all parts meet.

    Each has the first id that it occurs with in the part, made negative if there are others.
    """
    marks = np.where(several, ~firsts, firsts)
    buckets, lists = by_group((hashes % np.uint64(parts)).astype(np.int32), hashes, marks)
    part = pa.array(np.full(len(buckets), table["part"][0].as_py() if len(table) else 0, np.int32))
    return pa.table([pa.array(buckets), part, *lists], ["bucket", "part", "hashes", "firsts"])


def met(sent: DataFrame) -> DataFrame:
    """Tell each part which of its hashes occur with several ids anywhere, and the smallest of these."""
    def answered(table: pa.Table) -> pa.Table:
        hashes, marks = flat(table["hashes"]), flat(table["firsts"])
        parts = np.repeat(table["part"].to_numpy(), pc.list_value_length(table["hashes"]).to_numpy())
        order = np.argsort(hashes)
        hashes, marks, parts = hashes[order], marks[order], parts[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        ids = np.where(marks < 0, ~marks, marks)
        least, most = np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first)
        several = (least != most) | (np.minimum.reduceat(marks, first) < 0)
        count = np.diff(np.append(first, len(hashes)))
        told = np.repeat(several, count)
        found, lists = by_group(parts[told], hashes[told], np.repeat(least, count)[told])
        return pa.table([pa.array(found, pa.int32()), *lists], ["part", "hashes", "firsts"])

    return sent.groupBy("bucket").applyInArrow(answered, REPLY)


def flat(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def told(reply: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hashes that a part was told of, sorted, and the smallest id of each."""
    hashes, least = flat(reply["hashes"]).view(np.uint64), flat(reply["firsts"])
    order = np.argsort(hashes)
    return hashes[order], least[order]


def without_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """(id, n_words, n_removed, kept): each text less the passages that texts with smaller ids hold too.

    A word goes if one of the ``window`` words in a row around it also stands somewhere in a text with a
    smaller id; texts are compared as they were. ``kept`` has the other words, joined by one space.
    Ids are whole numbers from 0. A NULL id counts as larger than all others, and texts that share an
    id don't take words from each other. A NULL text has no words. Other columns are not read,
    and an empty table gives no rows. Windows are compared by 64-bit hashes: among n windows, each
    has a chance of n / 2**64 to be taken for another.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    # All three steps below group the same rows alike, so Spark runs this exchange once for them.
    dealt = df.select(
        F.col(id_col).cast("long").alias("id"), text.alias("text"), F.pmod(F.xxhash64(id_col, text), F.lit(parts)).cast("int").alias("part")
    ).groupBy("part")

    def symbols(table: pa.Table) -> pa.Table:
        all_windows = Windows(table, window, symbols=True)
        return messages(table, parts, *firsts(all_windows.symbols, all_windows.ids))

    def windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        all_windows = Windows(table, window, symbols=True)
        may_repeat, _ = places(all_windows.symbols, told(shared)[0])
        return messages(table, parts, *firsts(all_windows.hashes[may_repeat], all_windows.ids[may_repeat]))

    def kept(table: pa.Table, repeated: pa.Table) -> pa.Table:
        all_windows, (known, least) = Windows(table, window), told(repeated)
        at, place = places(all_windows.hashes, known)
        start = all_windows.starts[at[all_windows.ids[at] > least[place]]]
        change = np.zeros(all_windows.words + 1, np.int32)
        change[start] += 1
        change[start + window] -= 1
        stays = np.cumsum(change[:-1]) == 0
        ends = np.cumsum(all_windows.sizes)
        texts, left = [], []
        for words, size, end in zip((t.as_py().split() for t in table["text"]), all_windows.sizes, ends):
            stay = stays[end - size:end]
            left.append(int(stay.sum()))
            texts.append(b" ".join(words if left[-1] == size else compress(words, stay)))
        removed = all_windows.sizes - np.array(left, np.int64)
        return pa.table([table["id"], pa.array(all_windows.sizes), pa.array(removed), pa.array(texts, pa.binary())],
                        ["id", "n_words", "n_removed", "kept"])

    shared = met(dealt.applyInArrow(symbols, MESSAGE))
    repeated = met(dealt.cogroup(shared.groupBy("part")).applyInArrow(windows, MESSAGE))
    return dealt.cogroup(repeated.groupBy("part")).applyInArrow(
        kept, "id bigint, n_words bigint, n_removed bigint, kept binary").withColumn("kept", F.col("kept").cast("string"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them repeat earlier documents, and a digest of the others."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
