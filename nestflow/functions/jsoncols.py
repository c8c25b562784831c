"""JSON text to typed team records and string maps, and records back to JSON.

Rules for a team object (one line, one message or one array element):

* it must be one JSON object; empty text, ``null``, truncation, an array,
  single quotes, or an int field holding non-numeric or out-of-range text make
  it malformed;
* unknown or wrong-case keys and text after the object are ignored, and a
  repeated key keeps its last value;
* int fields accept numbers and numeric strings, truncating decimals toward
  zero; absent or null ints become 0, also inside the scorer list;
* null scorer elements stay null and an absent list stays null;
* a non-string team name becomes its JSON text.

Int fields are first read as text so that one ``from_json`` call decides all of
this; the conversion to INT is a ``try_cast`` through DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestflow.schemas import RAW_TEAM

_CORRUPT = "_corrupt"
# A code point that no text may hold.
STRING_MARK = "\uffff"
_TEXT_SCORER = ("struct<scorerFirstName: string, scorerLastName: string, "
                "goals: string, goalAssists: string, games: string>")
TEXT_TEAM = f"teamName string, teamScore string, scorers array<{_TEXT_SCORER}>"
_TEAM_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                 "allowSingleQuotes": "false"}
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def _try_int(text: Column) -> Column:
    """Numeric text to INT, truncating toward zero; null when not a 32-bit number."""
    whole = text.try_cast("int")
    # A cast alone would also read forms such as 5d, 5f and 0x1p3.
    other = F.when(text.rlike(r"^[\s0-9.eE+-]*$"), text.try_cast("double").try_cast("int"))
    # Most numbers are plain ones, which need neither the pattern nor the way through DOUBLE.
    return F.when(whole.cast("string") == text, whole).otherwise(other)


def _int_field(text: Column) -> Column:
    """An int field: 0 when absent or null, null when its text is no 32-bit number."""
    return F.when(text.isNull(), F.lit(0)).otherwise(_try_int(text))


def _typed_scorer(x: Column) -> Column:
    return F.when(x.isNotNull(), F.struct(
        x["scorerFirstName"].alias("scorerFirstName"),
        x["scorerLastName"].alias("scorerLastName"),
        _int_field(x["goals"]).alias("goals"),
        _int_field(x["goalAssists"]).alias("goalAssists"),
        _int_field(x["games"]).alias("games"),
    ))


def parse_team_text(text: Column) -> Column:
    """JSON text to an untyped team struct (ints still text) plus a corrupt marker.

    Project this once into its own column, then apply ``typed_team``; that keeps
    a single parse per row in the plan.
    """
    return F.from_json(text, f"{TEXT_TEAM}, {_CORRUPT} string", _TEAM_OPTIONS)


def typed_team(parsed: Column) -> Column:
    """The raw-team struct of a parsed object; an int field that holds no int is null.

    Project it into its own column as well, so that each number is read once.
    """
    return F.struct(
        parsed["teamName"].alias("teamName"),
        _int_field(parsed["teamScore"]).alias("teamScore"),
        F.transform(parsed["scorers"], _typed_scorer).alias("scorers"),
    )


def team_is_malformed(text: Column, parsed: Column, typed: Column) -> Column:
    """True unless the text is one JSON object with usable int fields."""
    bad_scorer = F.exists(typed["scorers"], lambda x: x.isNotNull() & (
        x["goals"].isNull() | x["goalAssists"].isNull() | x["games"].isNull()))
    return (text.isNull() | parsed.isNull() | parsed[_CORRUPT].isNotNull()
            | typed["teamScore"].isNull() | F.coalesce(bad_scorer, F.lit(False)))


def team_array_json(text: Column) -> Column:
    """Parse a document meant to hold one JSON array into the JSON texts of its elements.

    The body is wrapped in one more array so that trailing text, a second
    value or a bare object all fail the parse instead of being tolerated.
    Strings that begin like an object are marked, as an element's text no longer tells them apart.
    Project the result into its own column and pass it to ``team_array_texts``.
    """
    marked = F.regexp_replace(text, r'"(\s*\{)', f'"{STRING_MARK}$1')
    wrapped = F.concat(F.lit("["), marked, F.lit("]"))
    return F.from_json(wrapped, "array<array<string>>", _STRICT)


def team_array_texts(parsed: Column, text: Column) -> Column:
    """The texts of the array's elements, or null when the document is malformed.

    A string element that holds an object keeps its mark, so that it is malformed as it would be on a line.
    """
    texts = F.transform(parsed[0], lambda t: F.when(t.startswith(STRING_MARK), t).otherwise(F.replace(t, F.lit(STRING_MARK), F.lit(""))))
    return F.when((F.size(parsed) == 1) & text.rlike(r"^\s*\["), texts)


def string_map_json(text: Column) -> Column:
    """Parse a document meant to hold exactly one JSON object of string (or null) values.

    Wrapped in one more array, so that truncated text, a second object or
    trailing text fail the parse. Project the result into its own column.
    """
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    return F.from_json(wrapped, "array<map<string, variant>>", _STRICT)


def string_map_ok(parsed: Column) -> Column:
    """True for exactly one object whose values are all strings or null."""
    obj = parsed[0]
    values_ok = F.forall(F.map_values(obj), lambda v: F.schema_of_variant(v).isin("STRING", "VOID"))
    return F.coalesce((F.size(parsed) == 1) & obj.isNotNull() & values_ok, F.lit(False))


def string_map_sorted_entries(parsed: Column) -> Column:
    """The object's entries as (key, position in the text, string value), sorted by key."""
    return F.array_sort(F.transform(
        F.map_entries(parsed[0]),
        lambda e, i: F.struct(e["key"].alias("key"), i.alias("pos"),
                              F.try_variant_get(e["value"], "$", "string").alias("value"))))


def last_value_per_key(keyed: Column) -> Column:
    """From key-sorted entries, each key once with the value of its last occurrence."""
    # Pair each entry with the next one in key order; the last of a run of equal
    # keys is the last occurrence in the text.
    following = F.slice(keyed, 2, F.greatest(F.size(keyed) - 1, F.lit(0)))
    pairs = F.arrays_zip(keyed.alias("cur"), following.alias("nxt"))
    last = F.filter(pairs, lambda p: p["nxt"].isNull() | (p["nxt"]["key"] != p["cur"]["key"]))
    return F.transform(last, lambda p: F.struct(p["cur"]["key"].alias("key"),
                                                p["cur"]["value"].alias("value")))


def to_compact_json(struct_col: Column, timestamp_format: str | None = None) -> Column:
    """Compact JSON text with every field present and nulls written as null."""
    options = {"ignoreNullFields": "false"}
    if timestamp_format:
        options |= {"timestampFormat": timestamp_format, "timeZone": "UTC"}
    return F.to_json(struct_col, options)


def raw_team_struct() -> Column:
    """The raw-team struct built from top-level columns, fields in schema order."""
    return F.struct(*[F.col(f.name).alias(f.name) for f in RAW_TEAM.fields])
