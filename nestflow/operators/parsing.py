"""Typed team records from JSON text columns: lines, messages, array documents, maps.

These steps keep every input row: a line that is not a usable team object is
marked ``malformed`` rather than dropped or guessed at, so the job can send it
to the dead-letter table at step ``Deserialize``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions import jsoncols as J
from nestflow.operators.routing import Rule
from nestflow.schemas import EXC_MALFORMED, MSG_MALFORMED, STEP_DESERIALIZE

RAW_FIELDS = ["teamName", "teamScore", "scorers"]


def parse_team_lines(df: DataFrame, text: str) -> DataFrame:
    """Add ``malformed`` and the typed ``teamName``, ``teamScore``, ``scorers``.

    The JSON is parsed once per row, and each number read once: the parsed and the typed
    struct are projected on their own before anything is derived from them.
    """
    parsed = df.withColumn("_p", J.parse_team_text(F.col(text)))
    typed = parsed.withColumn("_t", J.typed_team(F.col("_p")))
    flagged = typed.withColumn("malformed", J.team_is_malformed(F.col(text), F.col("_p"), F.col("_t")))
    usable = flagged.withColumn("_t", F.when(~F.col("malformed"), F.col("_t")))
    return usable.select(*[c for c in df.columns], "malformed",
                         *[F.col(f"_t.{f}").alias(f) for f in RAW_FIELDS])


def deserialize_rule(text: str) -> Rule:
    """Malformed text fails at ``Deserialize``; the raw text is the failed input."""
    return Rule(STEP_DESERIALIZE, EXC_MALFORMED, F.col("malformed"), F.lit(MSG_MALFORMED),
                F.coalesce(F.col(text), F.lit("null")))


def explode_team_documents(df: DataFrame, body: str, *, keep_empty: bool = False,
                           text: str | None = None) -> DataFrame:
    """One row per element of each document's JSON array, in array order.

    A document that is not exactly one JSON array yields one row with
    ``element_pos`` null and ``malformed`` true; ``[]`` yields no rows, or such a row with ``keep_empty``.
    Each element is judged as a line would be; a null one is malformed. ``text`` names an optional
    column for the element's JSON text, or the whole body of such a document.
    """
    keep = [c for c in df.columns if c != body]
    # One parse per document and one per element, each projected on its own.
    parsed = df.withColumn("_json", J.team_array_json(F.col(body)))
    parsed = parsed.withColumn("_texts", J.team_array_texts(F.col("_json"), F.col(body)))
    # A malformed document becomes a single item without a position, and `[]` no item at all.
    marker = F.array(F.struct(F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("text")))
    unusable = F.col("_texts").isNull() | (F.lit(keep_empty) & (F.size("_texts") == 0))
    items = F.when(unusable, marker).otherwise(
        F.transform("_texts", lambda e, i: F.struct((i + 1).alias("pos"), e.alias("text"))))
    exploded = parsed.select(*keep, F.when(unusable, F.col(body)).alias("_body"), F.explode(items).alias("_i")).select(
        *keep, F.col("_i.pos").alias("element_pos"), F.col("_i.text").alias("_text"), "_body")
    rows = parse_team_lines(exploded, "_text")
    if text:
        rows = rows.withColumn(text, F.coalesce(F.translate("_text", J.STRING_MARK, ""), "_body"))
    return rows.drop("_text", "_body")


def single_line(body: Column) -> Column:
    """The body's only line, or null when it has zero or several lines.

    Lines are the text split at line feeds, ignoring one final empty piece
    after a trailing line feed.
    """
    without_final = F.when(body.endswith("\n"), F.substring(body, F.lit(1), F.length(body) - 1)) \
        .otherwise(body)
    one = (F.length(without_final) > 0) & (F.instr(without_final, "\n") == 0)
    return F.when(one, without_final)


def string_map_rows(df: DataFrame, body: Column) -> DataFrame:
    """One row per distinct key of each usable map document; one ``ok`` false row otherwise.

    Columns: the input columns, ``ok``, ``teamName`` (the key), ``teamSlogan``.
    ``{}`` yields no rows.
    """
    keep = df.columns
    # Each stage reads the column projected by the one before, so the document
    # is parsed once and its entries sorted once.
    parsed = df.withColumn("_json", J.string_map_json(body))
    staged = parsed.withColumns({"ok": J.string_map_ok(F.col("_json")),
                                 "_keyed": J.string_map_sorted_entries(F.col("_json"))})
    none = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    entries = F.when(F.col("ok"), J.last_value_per_key(F.col("_keyed"))).otherwise(none)
    return staged.select(*keep, "ok", F.explode(entries).alias("_e")) \
        .select(*keep, "ok", F.col("_e.key").alias("teamName"), F.col("_e.value").alias("teamSlogan"))
