"""A quality classifier that learns which passages of a document tell its quality.

Attention-based multiple-instance learning: every passage of a document is encoded,
a gated attention network weighs the passages, and the document is scored by its
weighted passage encoding. Only documents carry labels; the attention learns which
passages speak for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.llm.frames import keyed_rows, read_table
from scanhouse.llm.words import pieces, word_hashes

PASSAGE_WORDS = 100
#: Labelled documents to learn from, at most. All of their passages are learnt from.
TRAINING_DOCUMENTS = 4_000
#: A document is kept from this score on.
KEEP_FROM = 0.3
#: Byte classes whose shares describe a passage.
CLASSES = {
    "capital": bytes(range(65, 91)), "small": bytes(range(97, 123)), "digit": b"0123456789", "space": b" \t\n\r\x0b\x0c",
    "stop": b".,;:", "shout": b"!?", "quote": b"'\"()-", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
#: Every other byte, those of letters beyond ASCII among them, has the last class.
CLASS_OF = np.full(256, len(CLASSES), np.int64)
for number, members in enumerate(CLASSES.values()):
    CLASS_OF[list(members)] = number
#: Words are counted in this many buckets by hash.
HASHED = 16
FEATURES = len(CLASSES) + 1 + HASHED + 4


def encode_passages(text: bytes) -> np.ndarray:
    """A row of features for each run of PASSAGE_WORDS words of ``text``."""
    words, begins, _ = word_hashes(text)
    if not len(words):
        return np.zeros((0, FEATURES), np.float32)
    starts = np.arange(0, len(words), PASSAGE_WORDS)
    passage = np.arange(len(words)) // PASSAGE_WORDS
    sizes = np.bincount(passage).astype(np.float32)

    cuts, n = np.append(begins[starts], len(text)), len(CLASSES) + 1
    kinds = CLASS_OF[np.frombuffer(text, np.uint8)[cuts[0] :]]
    within = np.repeat(np.arange(len(starts)) * n, np.diff(cuts))
    shares = np.bincount(within + kinds, minlength=n * len(starts)).reshape(-1, n) / np.diff(cuts)[:, None]

    buckets = (words % np.uint64(HASHED)).astype(np.int64)
    bag = np.bincount(passage * HASHED + buckets, minlength=HASHED * len(starts)).reshape(-1, HASHED) / sizes[:, None]
    again = np.bincount(passage[1:], words[1:] == words[:-1], len(starts)) / sizes
    listed = words.tolist()
    distinct = np.array([len(set(listed[i : i + PASSAGE_WORDS])) for i in starts]) / sizes
    return np.column_stack([shares, bag, again, distinct, np.log1p(sizes) / 5, np.diff(cuts) / sizes / 10]).astype(np.float32)


def passages_of(text: bytes | None) -> Iterator[np.ndarray]:
    """Features of all passages of a text, a piece at a time; one zero row for a text without words."""
    some = False
    for piece in pieces(text):
        if len(encoded := encode_passages(piece)):
            some = True
            yield encoded
    if not some:
        yield np.zeros((1, FEATURES), np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder W, gated attention V, U, w and document scorer c; see ``fit``."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def attended(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encodings of passages, and their attention before it is normalised."""
        p = self.weights
        h = np.tanh((passages - self.mean) / self.spread @ p["W"] + p["b"])
        return h, np.exp((np.tanh(h @ p["V"]) * sigmoid(h @ p["U"])) @ p["w"])

    def score(self, pieces: Iterator[np.ndarray]) -> float:
        """Score of a document whose passages come in pieces."""
        weighted, total = 0.0, 0.0
        for passages in pieces:
            h, a = self.attended(passages)
            weighted, total = weighted + a @ h, total + a.sum()
        return float(sigmoid(weighted / total @ self.weights["c"] + self.weights["c0"])[0])


def fit(
    passages: np.ndarray, first: np.ndarray, labels: np.ndarray, hidden: int = 16, steps: int = 250, seed: int = 0
) -> AttentionModel:
    """Learn from documents whose passages start at rows ``first``, by Adam on the log loss."""
    rng = np.random.default_rng(seed)
    mean, spread = passages.mean(axis=0), passages.std(axis=0) + 1e-3
    shapes = {"W": (passages.shape[1], hidden), "b": (hidden,), "V": (hidden, hidden), "U": (hidden, hidden),
              "w": (hidden,), "c": (hidden, 1), "c0": (1,)}
    p = {k: (rng.normal(0, 1 / np.sqrt(s[0]), s) if k not in ("b", "c0") else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
    x, sizes = (passages - mean) / spread, np.diff(np.append(first, len(passages)))
    document = np.repeat(np.arange(len(first)), sizes)
    seen = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    for step in range(1, steps + 1):
        h = np.tanh(x @ p["W"] + p["b"])
        v, u = np.tanh(h @ p["V"]), sigmoid(h @ p["U"])
        e = np.exp((v * u) @ p["w"])
        a = e / np.add.reduceat(e, first)[document]
        z = np.add.reduceat(a[:, None] * h, first, axis=0)
        off = (sigmoid(z @ p["c"] + p["c0"])[:, 0] - labels)[:, None] / len(labels)
        dz = (off @ p["c"].T)[document]
        da = (h * dz).sum(axis=1)
        ds = (a * (da - np.add.reduceat(a * da, first)[document]))[:, None]
        dv, du = ds * p["w"] * u * (1 - v * v), ds * p["w"] * v * u * (1 - u)
        dh = (a[:, None] * dz + dv @ p["V"].T + du @ p["U"].T) * (1 - h * h)
        slopes = {"W": x.T @ dh, "b": dh.sum(axis=0), "V": h.T @ dv, "U": h.T @ du, "w": ((v * u).T @ ds)[:, 0],
                  "c": z.T @ off, "c0": off.sum(axis=0)}
        for k, g in slopes.items():
            g = g + 1e-4 * p[k]
            m, s = seen[k] = (0.9 * seen[k][0] + 0.1 * g, 0.999 * seen[k][1] + 0.001 * g * g)
            p[k] = (p[k] - 0.02 * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return AttentionModel(mean, spread, p)


def held_out(id_col: str = "doc_id"):
    """True for the fifth of the ids that never trains a model."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def train(
    df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    documents: int = TRAINING_DOCUMENTS,
) -> AttentionModel | None:
    """Learn from up to ``documents`` labelled rows that are not held out, chosen by a hash of the id.

    Every passage of these rows is learnt from. Without rows of both labels there is
    nothing to learn, and no model.
    """
    chosen = (
        labels.filter(F.col(label_col).isin(0, 1) & ~held_out(id_col) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(documents)
    )

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.concatenate(list(passages_of(text.as_py()))).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "passages"])

    rows = (
        df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
        .join(F.broadcast(chosen), "id").select("label", "text")  # at most ``documents`` rows
        .mapInArrow(encoded, "label double, passages binary").toArrow()
    )
    y = rows["label"].to_numpy()
    if len(set(y.tolist())) < 2:
        return None
    order = sorted(range(len(y)), key=lambda i: rows["passages"][i].as_py())  # the same model whatever order rows arrive in
    each = [np.frombuffer(rows["passages"][i].as_py(), np.float32).reshape(-1, FEATURES) for i in order]
    first = np.cumsum([0, *map(len, each[:-1])])
    return fit(np.concatenate(each), first, y[order])


def score(df: DataFrame, model: AttentionModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row, 0 to 1. NULL and blank texts are scored as one empty passage; without a model all get 1."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [1.0 if model is None else model.score(passages_of(t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["id", "score"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary")).mapInArrow(scored, f"id {kind}, score double")


def good_documents(
    df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_from: float = KEEP_FROM,
    key: Column | None = None,
) -> DataFrame:
    """The rows of ``df`` that a model trained on ``labels`` scores ``keep_from`` or more, each by its own text.

    NULL and empty texts are scored as one empty passage. Without labels all rows stay,
    and an empty table stays empty. ``key`` is as in ``keyed_rows``.
    """
    rows = keyed_rows(df, key)
    texts = rows.select("key", F.col("row")[text_col].alias("text"))
    scores = score(texts, train(df, labels, id_col, text_col), "key")
    bad = scores.filter(F.col("score") < keep_from).select(F.col("id").alias("key"))
    return rows.join(bad, "key", "left_anti").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    return score(docs, train(docs, read_table(spark, folder, "labels"))).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
