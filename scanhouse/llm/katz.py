"""Score texts by a Katz backoff model of word n-grams.

N-grams that were seen keep their share of what follows their context, less a
Good-Turing discount. What the discounts free goes to all words not seen there, in
proportion to the next shorter model; the backoff weight of a context makes its
probabilities sum to one exactly.

The texts are dealt out once to parts that fit into a task. A part asks for the counts of
its n-grams, each once however often it holds them, and then knows its texts' scores but for
the backoff weights. These are found where all parts' sums for a context meet. Counts and
weights are stored as a model that can be read as tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.llm.frames import read_table
from scanhouse.llm.words import exact_hashes, mixed, pieces
from scanhouse.session import work_dir

ORDER = 2
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Bytes of text that a part should hold, and that are split into words at once.
PART_BYTES, SLICE_BYTES = 10 << 20, 1 << 18
#: The words of a part are so many that Parquet's usual dictionary, of 1 MB, would not hold them. Contexts are sorted and need none.
STORED = {"compression": "zstd", "parquet.dictionary.page.size": 8 << 20, "parquet.enable.dictionary#contexts.list.element": False}
#: Hashes that stand for the end of a text, and for what comes before its first word.
END, START = np.uint64(1), np.uint64(2)
#: The least probability that is left to words not seen.
LEAST = 1e-12

KINDS = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
         "array<bigint>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64())}
ASKED = {"bucket": "int", "part": "int", "size": "int", "n": "int", "keys": "binary", "counts": "binary"}
ANSWERED = {"part": "int", "bucket": "int", "size": "int", "n": "int", "counts": "binary", "tally": "array<bigint>"}
#: What a part makes of its texts, in three kinds of rows: scores (size 0), n-grams, and sums for contexts (with a bucket).
SCORED = {
    "part": "int", "size": "int", "trained": "bigint", "tokens": "array<bigint>", "known": "array<bigint>", "base": "array<double>", "score": "array<double>",
    "contexts": "array<bigint>", "words": "array<bigint>", "counts": "array<bigint>", "shares": "array<double>",
    "bucket": "int", "n": "int", "keys": "binary", "parents": "binary", "totals": "binary", "kept": "binary", "lower": "binary",
    "waiting": "array<int>",
}
SUMMED = {"tokens": "bigint", "known": "bigint", "base": "double", "score": "double"}
#: Weights of contexts, and in other rows what they change about the scores of a part's texts.
WEIGHED = {"part": "int", "size": "int", "contexts": "array<bigint>", "totals": "array<bigint>", "weights": "array<double>", "score": "array<double>"}


def ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def as_table(rows: list[dict], columns: dict[str, str], **others: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema({name: KINDS[kind] for name, kind in columns.items()} | others))


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with the first bytes of all before the second ones, and so on."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: pa.Scalar, n: int, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data.as_buffer(), 8 * n, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(kind).reshape(n)


def bounds(buckets: int) -> np.ndarray:
    """Where each of so many equal ranges of 64-bit hashes begins."""
    return np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, where each distinct key begins in it, and how often each occurs."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(keys)])
    return order, first, np.diff(np.append(first, len(keys)))


def totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first) if len(first) else values[:0]


def dealt_texts(df: DataFrame, id_col: str, text_col: str, parts: int) -> DataFrame:
    """(part, ids, trains, lengths, texts): the texts in lower case, those of a part joined and compressed together."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order, first, count = groups(batch["part"].to_numpy())
            batch = batch.take(pa.array(order))
            texts = batch["text"].to_pylist()
            cuts = pa.array(np.append(first, len(texts)), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, c) for c in (batch["id"], batch["trains"], pa.array([len(t) for t in texts], pa.int64()))]
            data = [pa.compress(b" ".join(texts[at:at + n]).lower(), "zstd", asbytes=True) for at, n in zip(first, count)]
            yield pa.RecordBatch.from_arrays([batch["part"].take(pa.array(first)), *lists, pa.array(data, pa.binary())],
                                             ["part", "ids", "trains", "lengths", "texts"])

    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    kind = df.schema[id_col].dataType.simpleString()
    return df.select(
        F.col(id_col).alias("id"), text.alias("text"), (~held_out(F.col(id_col))).alias("trains"),
        F.pmod(F.xxhash64(id_col, text), F.lit(parts)).cast("int").alias("part"),
    ).mapInArrow(joined, f"part int, ids array<{kind}>, trains array<boolean>, lengths array<bigint>, texts binary")


class Tokens:
    """The words of a part's texts, each text closed by an end token, with hashes of the words before them."""

    def __init__(self, table: pa.Table, order: int) -> None:
        words, sizes = [], []
        for data, lengths in zip(table["texts"], table["lengths"]):
            ends = np.cumsum(lengths.values.to_numpy() + 1)
            begins, start = [np.zeros(0, np.int64)], 0
            for piece in pieces(pa.decompress(data.as_buffer(), int(ends[-1]) - 1, "zstd", asbytes=True), SLICE_BYTES):
                found, at = exact_hashes(piece)
                words.append(found)
                begins.append(at + start)
                start += len(piece)
            sizes.append(np.diff(np.searchsorted(np.concatenate(begins), ends), prepend=0) + 1)
        self.sizes = np.concatenate(sizes)
        self.ends = np.cumsum(self.sizes)
        self.words = np.full(self.ends[-1], END)
        inside = np.ones(len(self.words), bool)
        inside[self.ends - 1] = False
        self.words[inside] = np.concatenate([np.zeros(0, np.uint64), *words])
        self.place = np.arange(len(self.words), dtype=np.int32) - np.repeat((self.ends - self.sizes).astype(np.int32), self.sizes)
        self.trains = np.repeat(table["trains"].combine_chunks().flatten().to_numpy(zero_copy_only=False), self.sizes)
        #: For n-grams of 1 .. ``order`` words, the hash of all but the last.
        self.contexts = [np.zeros(len(self.words), np.uint64)]
        for k in range(1, order):
            before = np.where(self.place >= k, np.roll(self.words, k), START)
            self.contexts.append(mixed(self.contexts[-1] + before))

    def ngrams(self, size: int) -> np.ndarray:
        return mixed(self.contexts[size - 1] + np.uint64(3) * self.words)


def discounts(of_count: dict[int, int], most: int = DISCOUNTED) -> list[float]:
    """What n-grams seen 1 .. ``most`` times keep of their count, from how many n-grams have each count.

    The Good-Turing estimate, scaled so that larger counts need no discount. Where few
    n-grams make it useless, half an occurrence is taken off each count.
    """
    n = [of_count.get(r, 0) for r in range(most + 2)]
    if all(n[1:]):
        beyond = (most + 1) * n[most + 1] / n[1]
        kept = [((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if beyond < 1 else 0 for r in range(1, most + 1)]
        if all(0 < d < 1 for d in kept):
            return kept
    return [(r - 0.5) / r for r in range(1, most + 1)]


def questions(parts: int, order: int) -> Callable[[pa.Table], pa.Table]:
    """A part's distinct n-grams with their counts in its training texts, for the buckets where equal ones meet."""
    def asked(table: pa.Table) -> pa.Table:
        tokens, rows = Tokens(table, order), []
        for size in range(1, order + 1):
            keys = tokens.ngrams(size)
            by_key, first, _ = groups(keys)
            counts, keys = totals(tokens.trains[by_key].astype(np.int64), first), keys[by_key[first]]
            cuts = np.append(np.searchsorted(keys, bounds(parts)), len(keys))
            for bucket, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                rows.append({"bucket": bucket, "part": table["part"][0].as_py(), "size": size, "n": b - a,
                             "keys": packed(np.diff(keys[a:b], prepend=np.uint64(0))), "counts": packed(counts[a:b])})
        return as_table(rows, ASKED)

    return asked


def answers(table: pa.Table) -> pa.Table:
    """Counts of a bucket's n-grams over all parts, for every part that asked.

    Counts are doubled, and one more for the first part that has the n-gram. The tally says how
    many n-grams have counts of 1, 2 .. and how many there are, and sums up all counts.
    """
    table, rows = table.sort_by([("size", "ascending"), ("part", "ascending")]), []
    sizes = table["size"].to_numpy()
    for size in np.unique(sizes):
        of_size = table.slice(np.searchsorted(sizes, size), int((sizes == size).sum()))
        lengths = of_size["n"].to_pylist()
        keys = np.concatenate([np.cumsum(unpacked(k, n, np.uint64), dtype=np.uint64) for k, n in zip(of_size["keys"], lengths)])
        counts = np.concatenate([unpacked(c, n) for c, n in zip(of_size["counts"], lengths)])
        by_key, first, times = groups(keys)
        found = totals(counts[by_key], first)
        counts[by_key] = np.repeat(2 * found, times)
        counts[by_key[first]] += 1
        tally = [*np.bincount(np.minimum(found, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1], (found > 0).sum(), found.sum()]
        for part, bucket, n, end in zip(of_size["part"].to_pylist(), of_size["bucket"].to_pylist(), lengths, np.cumsum(lengths)):
            rows.append({"part": part, "bucket": bucket, "size": size, "n": n, "counts": packed(counts[end - n:end]), "tally": tally})
    return as_table(rows, ANSWERED)


def counted(tokens: Tokens, size: int, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every token, how often the n-gram that it ends was seen in training, and what a discount leaves of that.

    Then whether the token stands for its n-gram, as one token of all parts does, and the tally of all n-grams.
    """
    replies = replies.filter(pc.equal(replies["size"], size)).sort_by("bucket")
    marks = np.concatenate([unpacked(c, n) for c, n in zip(replies["counts"], replies["n"].to_pylist())])
    tally = np.sum(replies["tally"].to_pylist(), axis=0)
    by_key, first, times = groups(tokens.ngrams(size))
    counts, stands = np.empty(len(by_key), np.int64), np.zeros(len(by_key), bool)
    counts[by_key] = np.repeat(marks >> 1, times)
    stands[by_key[first]] = (marks & 1 == 1) & (marks > 1)
    share = np.array([0, *discounts({r: int(n) for r, n in enumerate(tally[:-2], 1)}), 1])
    return counts, counts * share[np.minimum(counts, DISCOUNTED + 1)], stands, tally


def partial_scores(buckets: int, order: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores of a part's texts without backoff weights, its share of the model, and its sums for every context."""
    def scored(table: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = Tokens(table, order)
        found = [counted(tokens, size, replies) for size in range(1, order + 1)]
        ids = table["ids"].combine_chunks().flatten()
        text_of = np.repeat(np.arange(len(ids), dtype=np.int32), tokens.sizes)
        counts, kept, stands, tally = found[0]
        distinct, everything = int(tally[-2]), int(tally[-1])
        share = discounts({r: int(n) for r, n in enumerate(tally[:-2], 1)})
        freed = sum(r * n * (1 - d) for r, (n, d) in enumerate(zip(tally, share), 1))
        # If all counts are too large to be discounted, one occurrence is left to other words. So it is for contexts.
        whole = everything + (freed <= 0)
        unknown = max(1 - (everything - freed) / whole, LEAST)
        shares = kept / whole
        rows = [{"size": 1, "words": tokens.words[stands].view(np.int64), "counts": counts[stands], "shares": shares[stands]}]
        log_p, left = np.zeros(len(counts)), np.ones(len(counts), bool)
        for size in range(order, 1, -1):
            counts, kept, stands, _ = found[size - 1]
            shorter = found[size - 2]
            total = np.where(tokens.place > 0, np.roll(shorter[0], 1), found[0][0][-1])
            seen = left & (counts > 0)
            log_p[seen] += np.log10(kept[seen] / total[seen])
            left &= ~seen

            contexts = tokens.contexts[size - 1]
            by_context, first, times = groups(contexts)
            least = np.minimum.reduceat(np.where(counts > 0, counts, everything + 1)[by_context], first)
            waits = (left & (total > 0))[by_context] | seen[by_context] & np.repeat(least > DISCOUNTED, times)
            counts_here = stands[by_context]
            at = by_context[counts_here]
            rows.append({"size": size, "contexts": contexts[at].view(np.int64), "words": tokens.words[at].view(np.int64),
                         "counts": counts[at], "shares": kept[at]})
            sent = np.logical_or.reduceat(counts_here | waits, first)
            lower = shares if size == 2 else shorter[1]
            sums = [np.add.reduceat(np.where(counts_here, c[by_context], 0), first)[sent] for c in (kept, lower)]
            one = by_context[first[sent]]
            waiting = np.repeat(np.cumsum(sent) - 1, times)[waits]
            texts, known = text_of[by_context[waits]], seen[by_context[waits]]
            # Longer contexts go where those that they end in go.
            bucket = np.searchsorted(bounds(buckets), tokens.contexts[1][one], "right") - 1
            columns = [contexts[one], tokens.contexts[size - 2][one], total[one], *sums]
            for b in np.unique(bucket):
                here = bucket == b
                place, of_bucket = np.cumsum(here) - 1, here[waiting]
                rows.append({"size": size, "bucket": b, "n": int(here.sum()), "keys": packed(np.diff(columns[0][here], prepend=np.uint64(0))),
                             **{name: packed(c[here]) for name, c in zip(("parents", "totals", "kept", "lower"), columns[1:])},
                             "waiting": 2 * place[waiting[of_bucket]] + known[of_bucket], "ids": ids.take(pa.array(texts[of_bucket])).to_pylist()})
        counts = found[0][0]
        log_p[left] += np.log10(np.where(counts > 0, shares, unknown)[left])
        base = np.log10((counts + 1) / (everything + distinct + 1))
        starts = tokens.ends - tokens.sizes
        rows.append({"size": 0, "trained": everything, "ids": ids.to_pylist(), "tokens": tokens.sizes, "known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                     "base": np.add.reduceat(base, starts), "score": np.add.reduceat(log_p, starts)})
        return as_table([{"part": table["part"][0].as_py()} | row for row in rows], SCORED, ids=table["ids"].type)

    return scored


def backoff_weights(order: int) -> Callable[[pa.Table], pa.Table]:
    """Weights of a bucket's contexts, and what they change about the scores of the texts that wait for them."""
    def weighed(table: pa.Table) -> pa.Table:
        rows, found, known, wholes = [], [], np.zeros(1, np.uint64), np.ones(1)
        for size in range(2, order + 1):
            of_size = table.filter(pc.equal(table["size"], size))
            if not len(of_size):
                break
            lengths = of_size["n"].to_pylist()
            keys = np.concatenate([np.cumsum(unpacked(k, n, np.uint64), dtype=np.uint64) for k, n in zip(of_size["keys"], lengths)])
            parents, total, kept, lower = (
                np.concatenate([unpacked(c, n, kind) for c, n in zip(of_size[name], lengths)])
                for name, kind in (("parents", np.uint64), ("totals", np.int64), ("kept", np.float64), ("lower", np.float64)))
            by_key, first, times = groups(keys)
            one = by_key[first]
            kept, lower, total = totals(kept[by_key], first), totals(lower[by_key], first), total[one]
            lower = lower / wholes[np.searchsorted(known, parents[one])]
            known, wholes = keys[one], total + (kept >= total)
            weights = np.maximum(1 - kept / wholes, LEAST) / np.maximum(1 - lower, LEAST)
            changes = np.empty((len(keys), 2))
            changes[by_key] = np.repeat(np.log10(np.stack([weights, total / wholes], 1)), times, axis=0)
            waits = pc.list_value_length(of_size["waiting"]).to_numpy()
            waiting = of_size["waiting"].combine_chunks().flatten().to_numpy()
            found.append(pa.table({
                "part": np.repeat(of_size["part"].to_numpy(), waits), "id": of_size["ids"].combine_chunks().flatten(),
                "score": changes[np.repeat(np.cumsum(lengths) - lengths, waits) + waiting // 2, waiting % 2]}))
            rows.append({"size": size, "contexts": known.view(np.int64), "totals": wholes, "weights": weights})
        if found:
            change = pa.concat_tables(found).group_by(["part", "id"]).aggregate([("score", "sum")]).sort_by("part")
            _, first, times = groups(change["part"].to_numpy())
            for of_part in (change.slice(at, n) for at, n in zip(first, times)):
                rows.append({"part": of_part["part"][0].as_py(), "ids": of_part["id"].to_pylist(), "score": of_part["score_sum"].to_numpy()})
        return as_table(rows, WEIGHED, ids=table["ids"].type)

    return weighed


def whole_scores(texts: pa.Table, changes: pa.Table) -> pa.Table:
    """Scores of a part's texts, one row for each id, with all that backoff weights change about them."""
    flat = lambda table, names: pa.table({name: table[name].combine_chunks().flatten() for name in names})
    scores = pa.concat_tables([flat(texts, ["ids", *SUMMED]), flat(changes, ["ids", "score"])], promote_options="default")
    scores = scores.group_by("ids").aggregate([(name, "sum") for name in SUMMED]).select(["ids", *(f"{name}_sum" for name in SUMMED)])
    return scores.rename_columns(["id", *SUMMED]).append_column("trained", pa.repeat(texts["trained"][0], len(scores)))


class KatzModel:
    """A model in a folder, as tables of n-grams by size and, from size 2, of their contexts' backoff weights."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def table(self, kind: str, size: int) -> DataFrame:
        """``ngrams``: (context, word, count, p), or ``weights``: (context, total, weight)."""
        if kind == "weights":
            rows = self.spark.read.parquet(f"{self.folder}/contexts").filter(F.col("size") == size)
            return rows.select(F.inline(F.arrays_zip("contexts", "totals", "weights"))).toDF("context", "total", "weight")
        rows = self.spark.read.parquet(f"{self.folder}/texts").filter((F.col("size") == size) & F.col("words").isNotNull())
        if size == 1:
            return rows.select(F.inline(F.arrays_zip("words", "counts", "shares"))).toDF("word", "count", "p")
        ngrams = rows.select(F.inline(F.arrays_zip("contexts", "words", "counts", "shares"))).toDF("context", "word", "count", "kept")
        return ngrams.join(self.table("weights", size), "context").select("context", "word", "count", (F.col("kept") / F.col("total")).alias("p"))

    def totals(self) -> tuple[int, int, float]:
        """Training tokens, distinct ones, and the probability left for unknown words."""
        row = self.table("ngrams", 1).agg(F.sum("count"), F.count("*"), F.sum("p")).first()
        return row[0] or 0, row[1], max(1 - (row[2] or 0), LEAST)


def held_out(id_column: Column) -> Column:
    """True for the seventh of the ids that never trains the model."""
    return F.coalesce(F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))


def score_texts(df: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """Train on the rows of ``df`` that are not held out, and score all of them.

    Returns (id, held_out, n_tokens, n_known, train_tokens, base_score, score): the
    log10 probability of each text by the model, and by its words' own frequencies with
    one added to each count. A NULL or blank text is an end token alone. Rows that share
    an id are scored as one text. ``folder`` keeps the model.
    """
    size = df.agg(F.sum(F.octet_length(F.col(text_col).cast("binary")))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    # Both steps below group the same rows alike, so Spark runs this exchange once for them.
    dealt = dealt_texts(df, id_col, text_col, parts).groupBy("part")
    replies = dealt.applyInArrow(questions(parts, order), ddl(ASKED)).groupBy("bucket").applyInArrow(answers, ddl(ANSWERED))
    kind = df.schema[id_col].dataType.simpleString()
    ids = f", ids array<{kind}>"
    scored = dealt.cogroup(replies.groupBy("part")).applyInArrow(partial_scores(parts, order), ddl(SCORED) + ids)
    scored.write.options(**STORED).parquet(f"{folder}/texts")
    scored = df.sparkSession.read.parquet(f"{folder}/texts")
    sums = scored.filter(F.col("bucket").isNotNull()).select("part", "size", "bucket", "n", "keys", "parents", "totals", "kept", "lower", "waiting", "ids")
    sums.groupBy("bucket").applyInArrow(backoff_weights(order), ddl(WEIGHED) + ids).write.options(**STORED).parquet(f"{folder}/contexts")

    texts = scored.filter(F.col("size") == 0).select("part", "trained", "ids", *SUMMED)
    changes = df.sparkSession.read.parquet(f"{folder}/contexts").filter(F.col("part").isNotNull()).select("part", "ids", "score")
    scores = texts.groupBy("part").cogroup(changes.groupBy("part")).applyInArrow(whole_scores, f"id {kind}, {ddl(SUMMED)}, trained bigint")
    return scores.groupBy("id").agg(
        F.sum("tokens").alias("n_tokens"), F.sum("known").alias("n_known"), F.max("trained").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score"),
    ).select("id", held_out(F.col("id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model trained on six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs, f"{work_dir(spark)}/katz/{uuid.uuid4()}").withColumnRenamed("id", "doc_id")
