"""Find documents that hold benchmark passages, also with other numbers, names or units.

Passages and documents are rewritten as templates: numbers, units after numbers and
names become typed placeholders. Windows of template words are joined by hash. What
stood in a passage's slots must then map to one value each in the document, which tells
a question with new parameters from a chance likeness. Windows of the plain words are
joined too, so that a copy is found in whatever case it is written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.llm.frames import broadcast_up_to, keyed_rows, read_table
from scanhouse.llm.words import SKIPPED, mixed, pieces, word_hashes
from scanhouse.session import checkpoint

WINDOW = 5
#: Share of a passage's windows that a document must hold.
MIN_SHARE = 0.6
#: Window hashes that one scan of the documents looks for; more take several scans.
HASHES_PER_SCAN = 4_000_000

UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles g kg mg gram grams kilogram kilograms lb lbs pound"
    " pounds oz ounce ounces ton tons tonnes l ml liter liters litre litres gallon gallons s sec second seconds min minute"
    " minutes h hour hours day days week weeks month months year years dollar dollars euro euros cent cents usd eur percent"
    " degree degrees celsius fahrenheit watt watts volt volts amp amps hz khz mhz ghz mph kmh joule joules newton newtons".split()
)
UNIT_HASHES = np.sort(word_hashes(" ".join(UNITS).encode())[0])
#: Bytes after which a sentence begins.
STOPS = np.zeros(256, bool)
STOPS[list(b".!?:")] = True
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = word_hashes(b"<number> <unit> <name>")[0]


#: Sets the hashes of plain windows apart from those of templates.
PLAIN = np.uint64(0x5851F42D4C957F2D)


def small_words(df: DataFrame, text_col: str) -> np.ndarray:
    """Sorted hashes of the words that occur without capitals in the texts of a benchmark."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.zeros(0, np.uint64)]
            for text in batch.column(0):
                for piece in pieces(text.as_py()):
                    hashes, begin, _ = word_hashes(piece, SKIPPED)
                    words.append(hashes[~is_capital(np.frombuffer(piece, np.uint8)[begin])])
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(words)).view(np.int64))], ["word"])

    words = df.select(F.col(text_col).cast("binary")).mapInArrow(found, "word bigint").distinct().toArrow()["word"]
    return np.sort(words.to_numpy().view(np.uint64))


def is_capital(data: np.ndarray) -> np.ndarray:
    return (data >= 65) & (data <= 90)


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are in a sorted array."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def template(text: bytes, small: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a text and its template by hash, which of them fill a slot, and where they begin and end.

    A number is a word that begins with a digit; a unit follows a number; a name is a
    word whose first letter alone is a capital (A-Z). The first word of a sentence is
    one only if it is not among the ``small`` words.
    """
    words, begin, end = word_hashes(text, SKIPPED)
    if not len(words):
        return words, words, begin.astype(bool), begin, end
    plain = words.copy()
    data = np.frombuffer(text + b" ", np.uint8)
    capital = is_capital(data)
    capitals = np.cumsum(capital)
    name = capital[begin] & (capitals[end - 1] == capitals[begin]) & (end - begin > 1)
    opens = np.append(True, STOPS[data[end[:-1]]])
    first = np.flatnonzero(name & opens)
    name[first] = ~among(words[first], small)
    number = (data[begin] >= 48) & (data[begin] <= 57)
    unit = np.zeros(len(words), bool)
    after = np.flatnonzero(number[:-1]) + 1
    unit[after] = among(words[after], UNIT_HASHES)
    words[name], words[number], words[unit] = NAME_SLOT, NUMBER_SLOT, UNIT_SLOT
    return plain, words, name | number | unit, begin, end


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        hashes = mixed(hashes + words[i : i + len(hashes)])
    return hashes


def template_windows(
    df: DataFrame, id_col: str, text_col: str, small: np.ndarray, width: int = WINDOW, wanted: np.ndarray | None = None
) -> DataFrame:
    """(id, at, hash, plain, slots) of the template and plain windows of every text, or of those with a ``wanted`` hash.

    ``slots`` lists what stands in the window's placeholders; plain windows have none.
    Long texts are read in pieces that overlap by a window.
    """
    sent = df.sparkSession.sparkContext.broadcast((small, wanted))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small, looked_for = sent.value
        for batch in batches:
            ids, places, hashes, kinds, slots = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                before, rest = 0, b""
                for piece in pieces(text.as_py()):
                    piece = rest + piece
                    plain, words, slot, begin, end = template(piece, small)
                    keys = np.concatenate([window_hashes(words, width), window_hashes(plain, width) ^ PLAIN])
                    count = len(keys) // 2
                    hits = np.arange(len(keys))
                    if looked_for is not None:
                        hits = np.flatnonzero(among(keys, looked_for))
                    for hit in hits.tolist():
                        i = hit % count
                        ids.append(row)
                        places.append(before + i)
                        hashes.append(keys[hit])
                        kinds.append(hit >= count)
                        filled = [k for k in range(i, i + width) if slot[k]] if hit < count else []
                        slots.append([piece[begin[k] : end[k]].decode("utf-8", "replace") for k in filled])
                    before += count
                    rest = piece[begin[-width + 1] :] if len(words) >= width else piece
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids, pa.int64())), pa.array(places, pa.int64()),
                 pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(kinds, pa.bool_()), pa.array(slots, pa.list_(pa.string()))],
                ["id", "at", "hash", "plain", "slots"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary")).mapInArrow(
        found, f"id {kind}, at bigint, hash bigint, plain boolean, slots array<string>")


def occurrences(shift: Column, windows: Column) -> Column:
    """The parts of a text in which a window may belong to a copy of the passage, as (width, number).

    ``shift`` is the window's place in the text minus that in the passage. It is the
    same for all windows of a copy with as many words, which is the part of width 1.
    Longer or shorter values and inserted words move it, so there are also
    overlapping parts of half a passage's width, too narrow for two copies in a row.
    Width 0 is the whole text, for passages whose sentences stand in another order.
    """
    step = F.greatest(F.floor(windows / 4), F.lit(1))
    part = lambda width, number: F.struct(width.cast("long").alias("width"), number.cast("long").alias("number"))
    band = F.floor(shift / step)
    return F.array(part(F.lit(0), F.lit(0)), part(F.lit(1), shift), part(step * 2, band), part(step * 2, band - 1))


def benchmark_matches(
    df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", min_share: float = MIN_SHARE,
) -> DataFrame:
    """Pairs (id, item, share, windows) of texts and the benchmark passages that they hold.

    ``share`` is the part of the passage's distinct windows that the text holds, of the
    plain ones or of the template's, whichever is more. Template windows need
    consistent slots: each slot value of the passage stands for the value it has in
    most windows, and windows with another value don't count. A text can hold a
    passage several times with different values, so each of the ``occurrences`` is
    judged by itself and the best share counts. Texts with the same id count as one. NULL and empty texts, and passages
    of fewer words than a window, match nothing.
    """
    small = small_words(benchmark, item_text_col)
    passages = checkpoint(
        template_windows(benchmark, item_col, item_text_col, small)
        .groupBy(F.struct("id", "plain").alias("item"), "hash").agg(F.min(F.struct("at", "slots")).alias("first"))
        .select("item", "hash", F.col("first.at").alias("place"), F.col("first.slots").alias("was")))
    hashes = passages.select("hash").distinct()
    scans = max(1, -(-hashes.count() // HASHES_PER_SCAN))
    found = template_windows(df.limit(0), id_col, text_col, small)
    for scan in range(scans if passages.take(1) else 0):
        part = hashes.filter(F.pmod("hash", F.lit(scans)) == scan)
        wanted = np.sort(part.toArrow()["hash"].to_numpy().view(np.uint64))
        found = found.union(template_windows(df, id_col, text_col, small, wanted=wanted))
    hits = checkpoint(
        found.drop("plain").join(broadcast_up_to(passages, HASHES_PER_SCAN // 4), "hash")
        .select("id", "item", "hash", (F.col("at") - F.col("place")).alias("shift"), F.arrays_zip("was", "slots").alias("slots")))

    # Slots can only lower a share, so pairs with too few windows are out whatever their slots.
    sizes = passages.groupBy("item").agg(F.count("*").alias("windows"))
    enough = (
        hits.groupBy("id", "item").agg(F.count_distinct("hash").alias("held")).join(sizes, "item")
        .filter(F.col("held") / F.col("windows") >= min_share).select("id", "item", "windows")
    )
    pairs = checkpoint(
        hits.join(enough, ["id", "item"])
        .select("id", "item", "windows", F.explode(occurrences(F.col("shift"), F.col("windows"))).alias("part"), "hash", "slots")
        .distinct())

    usual = (
        pairs.select("id", "item", "part", F.explode("slots").alias("s")).groupBy("id", "item", "part", "s").count()
        .groupBy("id", "item", "part", F.col("s.was").alias("was")).agg(F.max_by("s.slots", F.struct("count", "s.slots")).alias("now"))
        .groupBy("id", "item", "part").agg(F.map_from_entries(F.collect_list(F.struct("was", "now"))).alias("usual"))
    )
    return (
        pairs.join(usual, ["id", "item", "part"], "left")
        .filter(F.forall("slots", lambda s: F.col("usual")[s["was"]] == s["slots"]))
        .groupBy("id", "item", "windows", "part").agg(F.count_distinct("hash").alias("held"))
        .groupBy("id", "item", "windows").agg((F.max("held") / F.col("windows")).alias("share"))
        .filter(F.col("share") >= min_share)
        .groupBy("id", F.col("item.id").alias("item")).agg(F.max(F.struct("share", "windows")).alias("best"))
        .select("id", "item", "best.share", "best.windows")
    )


def without_benchmark(df: DataFrame, benchmark: DataFrame, text_col: str = "text", key: Column | None = None, **options) -> DataFrame:
    """The rows of ``df`` that hold no benchmark passage, each judged by its own text. ``key`` is as in ``keyed_rows``."""
    rows = keyed_rows(df, key)
    texts = rows.select("key", F.col("row")[text_col].alias("text"))
    matches = checkpoint(benchmark_matches(texts, benchmark, "key", "text", **options).select(F.col("id").alias("key")).distinct())
    return rows.join(matches, "key", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages: (doc_id, item_id, share, windows)."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).select(
        F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "share", "windows")
