"""Expressions that decide whether an export line is one JSON object, and read it.

A line is well-formed when, trimmed of white space, it is exactly one JSON object
under strict JSON: double quotes only, no NaN, no unescaped control characters and
nothing after the closing brace. Built-in parses decide it:

* a strict ``from_json`` into ``map<string,string>`` rejects syntax errors and
  non-objects, and keeps every top-level key, so an absent key and a JSON null stay
  apart (``map_contains_key``), and each value's text as written;
* ``json_array_length`` over ``[line,0]`` must count exactly two elements, and the line
  must also parse as the value of a wrapping object; Spark's JSON readers stop at the
  first value, and no text after the object can close both an array and an object;
* a typed ``from_json`` per export reads nested ids, texts, dates and booleans with their
  JSON types: a value of another type becomes NULL for that field only. Texts and dates
  are read as variants, since Spark would turn a number into text where text is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space plus vertical tab and form feed, trimmed from both ends of a line.
WHITESPACE = " \t\n\r\x0b\x0c"

STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowNumericLeadingZeros": "false",
    "mode": "PERMISSIVE",
}


def trimmed(line: Column) -> Column:
    """The line without white space at its ends. Most lines have none, and ``btrim`` walks through every character."""
    return F.when(line.startswith("{") & line.endswith("}"), line).otherwise(F.btrim(line, F.lit(WHITESPACE)))


def object_frame(text: Column) -> Column:
    """Top-level keys to the text of their values; NULL unless the text starts with an object."""
    return F.from_json(text, "map<string,string>", STRICT)


def nothing_after_value(text: Column) -> Column:
    """True when the text holds a single JSON value with nothing after it."""
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    return F.coalesce(in_array & in_object, F.lit(False))


def is_one_object(text: Column, frame: Column) -> Column:
    return (
        frame.isNotNull()
        & text.startswith("{")
        & text.endswith("}")
        & nothing_after_value(text)
    )


def typed(text: Column, schema: str) -> Column:
    return F.from_json(text, schema, STRICT)


def has_key(frame: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(frame, F.lit(key)), F.lit(False))


def text_of(value: Column) -> Column:
    """The text of a JSON string held as a variant; NULL for a value of any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def whole_number_of(value: Column) -> Column:
    """A JSON number held as a variant, truncated to a bigint; NULL for other types and beyond its range."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get(value, "$", "bigint"))


def item_maps(items_text: Column, text_keys: tuple[str, ...]) -> Column:
    """Parse a JSON array's text into one key-to-text map per element.

    Elements that are not objects give NULL in their position, so positions stay
    those of the original list. NULL when the text is not an array. Values of
    ``text_keys`` that are not JSON strings become NULL.

    Most lists hold nothing but objects whose texts are texts, and are read in one parse.
    That parse gives NULL for a list with any other element.
    """
    # A value other than text or null behind one of the keys, which may be written with escapes.
    suspect = items_text.rlike(rf'"(?:{"|".join(text_keys)})"\s*:\s*[^"n\s]|\\u[^"]*"\s*:')
    return F.coalesce(F.when(~suspect, F.from_json(items_text, "array<map<string,string>>", STRICT)), _item_maps_by_element(items_text, text_keys))


def _item_maps_by_element(items_text: Column, text_keys: tuple[str, ...]) -> Column:
    elements = F.from_json(items_text, "array<string>", STRICT)
    kinds = ", ".join(f"{k} variant" for k in text_keys)
    # Each step binds its result, so that every element is parsed once by each schema.
    parsed = F.transform(elements, lambda e: F.struct(
        F.from_json(e, "map<string,string>", STRICT).alias("values"), F.from_json(e, f"struct<{kinds}>", STRICT).alias("typed")))
    checked = F.transform(parsed, lambda p: F.struct(p["values"].alias("values"), F.array_compact(F.array(*[
        F.when(F.schema_of_variant(p["typed"][k]) != "STRING", F.lit(k)) for k in text_keys])).alias("wrong")))
    return F.transform(checked, lambda c: F.when(F.size(c["wrong"]) == 0, c["values"]).otherwise(
        F.transform_values(c["values"], lambda k, v: F.when(~F.array_contains(c["wrong"], k), v))))
