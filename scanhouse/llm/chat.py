"""Turn chat records of different layouts into one training format with a loss mask.

Records come as JSON objects, each in one of several layouts (a prompt with its
completion, an instruction with input and output, or lists of messages). A hash of
the nested field paths present in a record selects the mapping that reads it. The
turns are then written in one template; control strings inside texts are escaped,
so a text can never end a turn or open one, and reading the output back gives the
texts unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Layouts with one field per turn, in the order of the turns: field -> role.
FIELD_LAYOUTS = {
    "prompt": {"prompt": "user", "completion": "assistant"},
    "instruction": {"instruction": "system", "input": "user", "output": "assistant"},
    "task": {"instruction": "user", "output": "assistant"},
}
#: Layouts with a list of turns: list -> (field of the role, field of the text).
LIST_LAYOUTS = {"messages": ("role", "content"), "conversations": ("from", "value")}
#: Role names that a layout uses for the canonical ones.
ROLE_NAMES = {"conversations": {"human": "user", "gpt": "assistant"}}
#: Fields that repeat a part of the listed turns in some records.
REPEATED = {"messages": ("prompt",)}
#: A line break within a role's name; escaped texts can't hold this.
BREAK = "<|n|>"
#: Texts may be as long as a string can be.
JSON = {"maxStringLen": str(2**31 - 1)}

TURNS = "array<struct<role:string,text:string>>"


def _paths(layout: str) -> list[str]:
    if layout in FIELD_LAYOUTS:
        return sorted(FIELD_LAYOUTS[layout])
    return sorted(f"{layout}[].{field}" for field in LIST_LAYOUTS[layout])


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.concat_ws("\n", F.array_sort(paths)))


def _prefixed(prefix: str) -> Callable[[Column], Column]:
    return lambda field: F.concat(F.lit(prefix), field)


def schema_fingerprint(record: Column) -> Column:
    """Hash of the nested field paths in a JSON record that some layout uses.

    Fields unknown to every layout don't count, so extra metadata changes nothing.
    An empty list counts as having all fields of its turns.
    """
    fields = F.coalesce(F.json_object_keys(record), F.array().cast("array<string>"))
    known = F.array_distinct(F.array(*[F.lit(f) for layout in FIELD_LAYOUTS.values() for f in layout]))
    nested = []
    for name, of_turn in LIST_LAYOUTS.items():
        turns = F.from_json(record, f"`{name}` array<map<string,string>>", JSON)[name]
        used = F.array_distinct(F.flatten(F.transform(turns, lambda t: F.map_keys(t))))
        of_turn = F.array(*[F.lit(f) for f in of_turn])
        present = F.when(F.size(turns) == 0, of_turn).otherwise(F.array_intersect(of_turn, F.array_compact(used)))
        paths = F.transform(present, _prefixed(f"{name}[]."))
        nested.append(F.coalesce(paths, F.array().cast("array<string>")))
    return _fingerprint(F.concat(F.array_intersect(fields, known), *nested))


def _turn_reader(layout: str) -> Callable[[Column], Column]:
    role, text = LIST_LAYOUTS[layout]

    def read(t: Column) -> Column:
        name = t[role]
        for used, canonical in ROLE_NAMES.get(layout, {}).items():
            name = F.when(t[role] == used, canonical).otherwise(name)
        return F.struct(F.coalesce(name, F.lit("")).alias("role"), F.coalesce(t[text], F.lit("")).alias("text"))

    return read


def canonical_turns(record: Column, fingerprint: Column) -> Column:
    """The turns of a record, NULL texts as empty ones; NULL for an unknown fingerprint."""
    turns = F.lit(None).cast(TURNS)
    for name, fields in FIELD_LAYOUTS.items():
        read = F.from_json(record, ", ".join(f"`{f}` string" for f in fields), JSON)
        mapped = F.array(*[
            F.struct(F.lit(role).alias("role"), F.coalesce(read[f], F.lit("")).alias("text")) for f, role in fields.items()
        ])
        turns = F.when(fingerprint == _layout_fingerprint(name), mapped).otherwise(turns)
    for name, (role, text) in LIST_LAYOUTS.items():
        read = F.from_json(record, f"`{name}` array<struct<`{role}`: string, `{text}`: string>>", JSON)[name]
        known = fingerprint.isin(_layout_fingerprint(name), _layout_fingerprint(name, REPEATED.get(name, ())))
        turns = F.when(known, F.transform(read, _turn_reader(name))).otherwise(turns)
    return turns


def _layout_fingerprint(layout: str, repeated: tuple[str, ...] = ()) -> Column:
    return _fingerprint(F.array(*[F.lit(p) for p in [*_paths(layout), *repeated]]))


def escape(text: Column) -> Column:
    """Break up every ``<|``, with which all control strings begin, by one more bar."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_chats(df: DataFrame, record_col: str = "record", trained_role: str = "assistant") -> DataFrame:
    """Add ``fingerprint``, ``segments`` and ``formatted`` to rows with a JSON record.

    ``formatted`` is the training text. ``segments`` cuts it into (text, trained)
    pieces: the loss counts on those pieces alone, which are the texts of the
    trained role without their control strings. A record that is NULL, malformed or
    of an unknown layout gets NULL for both; one without turns gets an empty text.
    Turns are read from a list of messages even if the prompt stands beside it once more.
    Columns of ``df`` with these names are replaced.
    """
    def pieces(turn: Column) -> Column:
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(BREAK))
        piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
        return F.array(
            piece(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
            piece(escape(turn["text"]), turn["role"] == trained_role),
            piece(F.lit(END + "\n"), F.lit(False)),
        )

    record = F.col(record_col)
    return (
        df.withColumn("fingerprint", schema_fingerprint(record))
        .withColumn("segments", F.flatten(F.transform(canonical_turns(record, F.col("fingerprint")), pieces)))
        .withColumn("formatted", F.array_join(F.col("segments.text"), ""))
    )


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds."""
    closed = F.slice(F.split(formatted, r"<\|im_end\|>\n", -1), 1, F.size(F.split(formatted, r"<\|im_end\|>\n", -1)) - 1)

    def turn(written: Column) -> Column:
        role = F.substring_index(written, "\n", 1)
        text = F.substring(written, F.length(role) + 2, F.length(written))
        name = F.replace(F.substring(role, F.lit(len(START) + 1), F.length(role)), F.lit(BREAK), F.lit("\n"))
        return F.struct(unescape(name).alias("role"), unescape(text).alias("text"))

    return F.transform(closed, turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    trained = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")


def chat_digests(df: DataFrame, id_col: str = "conv_id", record_col: str = "record") -> DataFrame:
    """Format the records of ``df`` and sum up what the output holds, read back from it."""
    turns, trained = read_turns(F.col("formatted")), trained_text(F.col("segments"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        format_chats(df.select(id_col, record_col), record_col)
        .withColumns({"turns": turns, "trained": trained})
        .select(
            id_col,
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(said, 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "fingerprint",
        )
    )
